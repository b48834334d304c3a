"""Field names and number formats that no typed table expects."""

from __future__ import annotations

import datetime as dt
import os

import dbfwriter as w
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from lakeledger.operators.backlog import with_global_rank
from lakeledger.plans import jobs
from lakeledger.sources import dbf


def test_odd_headers_convert_beside_a_good_file(spark, scratch_dir):
    # The headers are made up for the test.
    headers = {
        "good.dbf": [("A", "C", 3, 0)],
        "reserved.dbf": [("TARGET", "C", 3, 0), ("record_no", "C", 3, 0), ("_marker", "C", 3, 0)],
        "repeated.dbf": [("A", "C", 3, 0), ("a", "C", 3, 0)],
        "marks.dbf": [("A.B", "C", 3, 0), ("C,D:1", "C", 3, 0)],
        "digits.dbf": [("N", "N", 45, 40)],
    }
    rows = []
    for name, fields in headers.items():
        path = os.path.join(scratch_dir, name)
        with open(path, "wb") as out:
            out.write(w.dbf(fields, [["1.5" if f[1] == "N" else "abc" for f in fields]]))
        rows.append((f"file:{path}",))
    outcomes = jobs.convert_files(spark, spark.createDataFrame(rows, "file_uri string"), "SIA", f"file:{scratch_dir}/curated",
                                  dt.date(2024, 1, 31), len(rows)).collect()
    assert sorted(os.path.basename(r["source_file_uri"]) for r in outcomes if r["success"]) == sorted(headers)
    written = {name: pq.read_table(f"{scratch_dir}/curated/{name}.parquet").to_pylist() for name in headers}
    assert written["reserved.dbf"] == [{"TARGET": "abc", "record_no": "abc", "_marker": "abc"}]
    assert written["repeated.dbf"] == [{"A": "abc", "a_2": "abc"}]
    assert written["marks.dbf"] == [{"A.B": "abc", "C,D:1": "abc"}]
    assert written["digits.dbf"] == [{"N": "1.5"}]


def test_numbers_of_any_scale_as_text(spark):
    cases = [("1.5", 19, "1.5" + "0" * 18), ("-007.25", 2, "-7.25"), ("-0", 1, "0.0"), ("+12", 0, "12"), (".5", 1, "0.5"),
             ("1" * 38, 2, "1" * 38 + ".00"), ("***", 2, None), ("", 0, None), ("1,5", 1, None)]
    rows = spark.createDataFrame([(t.rjust(40), d, e) for t, d, e in cases], "text string, decimals long, expected string")
    found = rows.select(dbf._number_text(F.col("text"), F.col("decimals")).alias("found"), "expected").collect()
    assert [r["found"] for r in found] == [e for _, _, e in cases]


def test_ranks_are_dense_over_many_partitions(spark):
    rows = spark.range(200_000).select(F.sha2(F.col("id").cast("string"), 256).alias("k"), "id", F.lit("x").alias("other"))
    ranked = with_global_rank(rows, "k")
    facts = ranked.agg(F.min("rank"), F.max("rank"), F.countDistinct("rank")).first()
    assert tuple(facts) == (1, 200_000, 200_000)
