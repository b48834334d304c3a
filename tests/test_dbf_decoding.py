import datetime as dt
import decimal

import dbfwriter as w
from bruteforce import decode_file
from pyspark.sql import functions as F

from lakeledger.operators import raw_zone
from lakeledger.schemas import PA_LAYOUT, ST_LAYOUT
from lakeledger.sources import dbf

# Field lists, rows and broken files below are made up for the tests.
FIELDS = [("NAME", "C", 4, 0), ("CODE", "C", 7, 0), ("AMT", "N", 6, 2), ("N", "N", 4, 0),
          ("DAY", "D", 8, 0), ("OK", "L", 1, 0), ("F", "F", 6, 2)]
ROWS = [
    [b"S\xe3o ", "0000042", "-12.50", "  17", "20231031", "T", "  1.50"],
    ["    ", "       ", "      ", "****", "00000000", "n", "      "],
    ["x", " lead", "abc", "+7", "20230230", "?", "bad"],
    ["del", "1", "1.00", "1", "20200101", "Y", "0"],
]


def frame(spark, files):
    return spark.createDataFrame([(u, bytearray(c)) for u, c in files], "file_uri string, content binary")


def test_same_rows_with_or_without_eof_and_as_dbc(spark):
    plain = w.dbf(FIELDS, ROWS, deleted={3}, eof=False)
    marked = w.dbf(FIELDS, ROWS, deleted={3}, eof=True)
    files = [("file:/z/a.dbf", plain), ("file:/z/b.dbf", marked), ("file:/z/c.DBC", w.dbc(marked)),
             ("file:/z/d.dbc", w.dbc(marked, coded_literals=True))]
    out = raw_zone.read_dbf_any_layout(frame(spark, files))
    per_file = {}
    for r in out.collect():
        per_file.setdefault(r.file_uri, set()).add((r.record_no, r.position, r.value))
    assert len(per_file) == 4
    assert len({frozenset(v) for v in per_file.values()}) == 1
    values = {(p, v) for (n, p, v) in per_file["file:/z/a.dbf"] if n == 1}
    assert values == {(1, "São"), (2, "0000042"), (3, "-12.50"), (4, "17"), (5, "2023-10-31"),
                      (6, "true"), (7, "1.50")}


def test_truncated_and_junk_files_give_no_rows(spark):
    good = w.dbf(FIELDS, ROWS)
    files = [("file:/z/cut.dbf", good[:-20]), ("file:/z/junk.dbf", b"not a dbf at all" * 4),
             ("file:/z/empty.dbf", b""), ("file:/z/cut.dbc", w.dbc(good)[:-3]),
             ("file:/z/none.dbf", w.dbf(FIELDS, []))]
    df = frame(spark, files)
    assert raw_zone.read_dbf_any_layout(df).count() == 0
    heads = {r.file_uri: r for r in raw_zone.dbf_headers(df).collect()}
    assert heads["file:/z/cut.dbf"].valid and heads["file:/z/cut.dbf"].record_count == 4
    assert not heads["file:/z/junk.dbf"].valid and heads["file:/z/junk.dbf"].record_count is None
    assert not heads["file:/z/empty.dbf"].valid
    codec = {r.file_uri: r.ok for r in raw_zone.dbc_to_dbf(df).collect()}
    assert codec == {"file:/z/cut.dbc": False}


def test_large_file_is_decoded_by_many_tasks(spark):
    rows = [["r%03d" % i, "%07d" % i, "%6.2f" % (i / 4), str(i % 1000), "20230101", "T", "0"]
            for i in range(500)]
    content = w.dbf(FIELDS, rows, deleted={7, 99})
    ready = raw_zone.decode_ready(frame(spark, [("file:/z/big.dbf", content)]), dbc_tasks=0)
    chunks = dbf.record_chunks(ready, chunk_bytes=1000, partitions=8)
    assert chunks.count() > 10
    assert chunks.select(F.spark_partition_id()).distinct().count() > 1
    recs = dbf.records(chunks)
    got = sorted(r.record_no for r in recs.where(~F.col("deleted")).collect())
    assert got == [i + 1 for i in range(500) if i not in (7, 99)]


def test_pa_and_st_decoders_match_plain_python(spark):
    pa_fields = [(f.name, f.type, f.width, f.decimals) for f in PA_LAYOUT.fields]
    st_fields = [(f.name, f.type, f.width, f.decimals) for f in ST_LAYOUT.fields]
    pa_rows = [["2000001", "110010", "202307", "0101014062", "K291", "52", "M", "2", "2", "156.18",
                "20230722", "F"],
               ["       ", "      ", "      ", "          ", "    ", "   ", " ", "********", "", "",
                "        ", " "]]
    st_rows = [["0000042", b"Hospital S\xc3O Jos\xe9", "355030", "05", "120", "19990101", "T", "-23.550520"]]
    files = [("file:/z/PA1.dbf", w.dbf(pa_fields, pa_rows)), ("file:/z/PA2.dbc", w.dbc(w.dbf(pa_fields, pa_rows))),
             ("file:/z/ST1.dbc", w.dbc(w.dbf(st_fields, st_rows)))]
    df = frame(spark, files)
    got_pa = {(r[0],) + tuple(r[1:]) for r in raw_zone.read_dbf_pa(df).union(raw_zone.read_dbc_pa(df)).collect()}
    exp_pa = set()
    for uri, content in files[:2]:
        for rec in decode_file(uri, content, pa_fields):
            exp_pa.add((uri,) + rec)
    assert got_pa == exp_pa
    st = raw_zone.read_st_registry(df).collect()
    assert len(st) == 1 and st[0].NAME == "Hospital SÃO José" and st[0].LAT == decimal.Decimal("-23.550520")
