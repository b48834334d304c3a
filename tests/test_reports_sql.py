import datetime as dt

import pytest
from zone_data import data_dir
from lakeledger.plans import reports

SOURCE = "SIA"
RUN_DATE = dt.date(2024, 1, 31)
FILL = {"source": SOURCE, "batch_size": 3, "run_date": RUN_DATE.isoformat()}


def test_sql_backlog_binds_the_source_as_a_value(spark):
    folder = data_dir("sf0.01")
    # A made-up source value that would change the query if spliced into it.
    hostile = "SIA' OR '1'='1"
    assert reports.ledger_sql_backlog(spark, folder, hostile).count() == 0
    assert reports.ledger_sql_backlog(spark, folder, "SIA").count() == reports.pending_loads(spark, folder).count()
