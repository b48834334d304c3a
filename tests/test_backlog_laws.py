"""Short backlog forms (one anti-join) equal the attempt-history forms."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from lakeledger.operators import backlog
from lakeledger.schemas import CURATED_FILES_SCHEMA, DISCOVERED_FILES_SCHEMA, WAREHOUSE_DATASETS_SCHEMA

# Ledger rows are generated and made up for the test.
URIS = ["file:/r/a.dbc", "file:///r/a.dbc", "file:/r/B.dbf", "file:/r/b.dbf", "file:/r/c d.dbf"]
SOURCES = ["SIA", "SUS", "OTHER"]
DAY = dt.date(2024, 1, 31)

discovered_rows = st.lists(st.tuples(st.sampled_from(URIS), st.sampled_from(SOURCES)), max_size=12)
curated_rows = st.lists(st.tuples(st.sampled_from(URIS), st.sampled_from(SOURCES), st.booleans()), max_size=12)
load_rows = st.lists(st.tuples(st.sampled_from(URIS), st.sampled_from(SOURCES), st.booleans()), max_size=8)


def out_uri(uri):
    return "file:/c/" + uri.rsplit("/", 1)[1] + ".parquet"


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(discovered_rows, curated_rows, load_rows)
def test_short_and_long_forms_agree(spark, d_rows, c_rows, w_rows):
    d = spark.createDataFrame([(u, s, DAY) for u, s in d_rows], DISCOVERED_FILES_SCHEMA)
    c = spark.createDataFrame([(u, out_uri(u) if ok else None, s, DAY if ok else None, ok, None if ok else "e -- x")
                               for u, s, ok in c_rows], CURATED_FILES_SCHEMA)
    w = spark.createDataFrame([(out_uri(u), s, ok, "d" if ok else None, "t" if ok else None, 1 if ok else None,
                                DAY if ok else None, None if ok else "e -- x") for u, s, ok in w_rows],
                              WAREHOUSE_DATASETS_SCHEMA)
    for source in ("SIA", "SUS"):
        short = sorted(backlog.pending_conversions(d, c, source).collect())
        long_ = sorted(backlog.pending_conversions_long(d, c, source).collect())
        assert short == long_
        assert sorted(backlog.pending_loads(c, w, source).collect()) == \
            sorted(backlog.pending_loads_long(c, w, source).collect())
        plan = backlog.batch_plan(backlog.pending_conversions(d, c, source), 2).collect()
        ranks = sorted((r.file_uri, r.batch) for r in plan)
        expected = [(u, i // 2 + 1) for i, u in enumerate(sorted(r.file_uri for r in short))]
        assert ranks == expected
