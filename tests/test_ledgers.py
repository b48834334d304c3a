import datetime as dt

import pytest

from lakeledger.schemas import CURATED_FILES, CURATED_FILES_SCHEMA
from lakeledger.sources.ledgers import LedgerRejected, LedgerStore

DAY = dt.date(2024, 1, 31)


def test_append_refuses_batch_with_null_required_column(spark, scratch_dir):
    # The ledger rows are made up for the test.
    store = LedgerStore(spark, "file:" + scratch_dir).create()
    good = spark.createDataFrame([("file:/r/a.dbf", "file:/c/a.dbf.parquet", "SIA", DAY, True, None)] * 2,
                                 CURATED_FILES_SCHEMA)
    store.append(CURATED_FILES, good)
    store.append(CURATED_FILES, good)
    assert store.curated_files.count() == 4
    nullable = CURATED_FILES_SCHEMA.fromJson(CURATED_FILES_SCHEMA.jsonValue())
    for f in nullable.fields:
        f.nullable = True
    bad = spark.createDataFrame([("file:/r/b.dbf", None, "SIA", None, False, "x -- y"),
                                 (None, None, "SIA", None, False, "x -- y")], nullable)
    with pytest.raises(LedgerRejected):
        store.append(CURATED_FILES, bad)
    assert store.curated_files.count() == 4
