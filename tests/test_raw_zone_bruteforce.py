"""Raw-zone analyses against plain-Python readings of the same bytes."""

import decimal
import hashlib
import urllib.parse

import bruteforce as bf
import duckdb
import pytest
from zone_data import data_dir

from lakeledger.plans import reports

PA = [("FACILITY", "C", 7, 0), ("MUNICIP", "C", 6, 0), ("COMPET", "C", 6, 0), ("PROC", "C", 10, 0),
      ("CID", "C", 4, 0), ("AGE", "N", 3, 0), ("SEX", "C", 1, 0), ("QTY_PRES", "N", 8, 0),
      ("QTY_APPR", "N", 8, 0), ("VAL_APPR", "N", 12, 2), ("DT_PROC", "D", 8, 0), ("URGENT", "L", 1, 0)]
ST_NAMES = ["FACILITY", "NAME", "MUNICIP", "KIND", "BEDS", "OPENED", "ACTIVE", "LAT"]


def raw_rows(folder):
    return duckdb.sql(f"SELECT file_uri, source, content FROM '{folder}/raw_files.parquet'").fetchall()


def dirs(folder):
    return dict(duckdb.sql(f"SELECT source, raw_dir FROM '{folder}/source_dirs.parquet'").fetchall())


def facts(folder):
    """file_uri -> (class, header, records, deleted, live, fields)"""
    raw_dir = dirs(folder)
    out = {}
    for uri, source, content in raw_rows(folder):
        content = bytes(content) if content is not None else b""
        rd = raw_dir.get(source)
        name = uri.rsplit("/", 1)[1].lower()
        if rd is not None and uri.startswith(rd) and "/" in uri[len(rd):]:
            out[uri] = ("nested", None, None, None, None, None)
            continue
        if not (name.endswith(".dbf") or name.endswith(".dbc")):
            out[uri] = ("not_dbf", None, None, None, None, None)
            continue
        head = bf.header(content)
        if head is None:
            out[uri] = ("bad_header", None, None, None, None, None)
            continue
        data = bf.dbf_bytes(uri, content)
        recs = bf.records(data) if data is not None else None
        if recs is None:
            out[uri] = ("truncated", head, None, None, None, None)
            continue
        deleted = sum(1 for r in recs if r[1])
        fields = [(f[1], f[2], f[3], f[4]) for f in bf.header(data)[3]]
        out[uri] = ("ok", head, len(recs), deleted, len(recs) - deleted, fields)
    return out


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_classify_counts_headers_layouts(spark, scale):
    folder = data_dir(scale)
    f = facts(folder)
    got = {r.file_uri: (r["class"], r.live_records) for r in reports.classify_raw_files(spark, folder).collect()}
    assert got == {u: (v[0], v[4]) for u, v in f.items()}
    counts = {r.file_uri: (r.records, r.deleted, r.live) for r in reports.deleted_record_counts(spark, folder).collect()}
    assert counts == {u: v[2:5] for u, v in f.items() if v[0] == "ok"}
    heads = {r.file_uri: (r.valid, r.record_count, r.header_length, r.record_length, r.field_count)
             for r in reports.dbf_headers(spark, folder).collect()}
    exp_heads = {}
    for uri, _, content in raw_rows(folder):
        name = uri.rsplit("/", 1)[1].lower()
        if name.endswith(".dbf") or name.endswith(".dbc"):
            h = bf.header(bytes(content) if content is not None else b"")
            exp_heads[uri] = (True, h[0], h[1], h[2], len(h[3])) if h else (False, None, None, None, None)
    assert heads == exp_heads
    src = {u: s for u, s, _ in raw_rows(folder)}
    groups = {}
    for uri, v in f.items():
        if v[0] == "ok":
            key = (src[uri], ",".join(f"{n}:{t}:{w}:{d}" for n, t, w, d in v[5]))
            files, recs = groups.get(key, (0, 0))
            groups[key] = (files + 1, recs + v[4])
    got_groups = {(r.source, r.layout): (r.files, r.records) for r in reports.layout_groups(spark, folder).collect()}
    assert got_groups == groups


def test_dbc_to_dbf_digests(spark):
    folder = data_dir("sf0.01")
    exp = {}
    for uri, _, content in raw_rows(folder):
        if uri.lower().endswith(".dbc"):
            data = bf.dbf_bytes(uri, bytes(content) if content is not None else None)
            exp[uri] = (False, None, None) if data is None else (True, len(data), hashlib.sha256(data).hexdigest())
    got = {r.file_uri: (r.ok, r.dbf_length, r.dbf_sha256) for r in reports.dbc_to_dbf(spark, folder).collect()}
    assert got == exp


def test_field_values_and_null_profile(spark):
    folder = data_dir("sf0.01")
    exp_values = 0
    nulls = {n: 0 for n, *_ in PA}
    blanks = dict(nulls)
    records = 0
    for uri, _, content in raw_rows(folder):
        name = uri.rsplit("/", 1)[1].lower()
        if not (name.endswith(".dbf") or name.endswith(".dbc")):
            continue
        data = bf.dbf_bytes(uri, bytes(content) if content is not None else None)
        recs = bf.records(data) if data is not None else None
        if recs is None:
            continue
        fields = bf.header(data)[3]
        live = [r for r in recs if not r[1]]
        exp_values += len(live) * len(fields)
        if [(x[1], x[2], x[3], x[4]) for x in fields] == PA:
            records += len(live)
            for _, _, rec in live:
                for (n, t, w, d), x in zip(PA, fields):
                    text = rec[x[5]: x[5] + w].decode("latin-1")
                    nulls[n] += bf.typed(text, t, w, d) is None
                    blanks[n] += text.strip(" ") == ""
    assert reports.read_dbf_any_layout(spark, folder).count() == exp_values
    prof = {r.field: (r.records, r.nulls, r.blanks) for r in reports.pa_field_null_profile(spark, folder).collect()}
    assert prof == {n: (records, nulls[n], blanks[n]) for n, *_ in PA}


def test_schema_drift_and_entries(spark):
    folder = data_dir("sf0.01")
    f = facts(folder)
    src = {u: s for u, s, _ in raw_rows(folder)}
    routes = {(s, p): (d, t) for s, p, d, t in duckdb.sql(f"SELECT * FROM '{folder}/routes.parquet'").fetchall()}
    expected = {}
    for uri, v in f.items():
        if v[0] != "ok":
            continue
        prefix = urllib.parse.unquote(uri.rsplit("/", 1)[1])[:2]
        route = routes.get((src[uri], prefix))
        if route is None:
            continue
        want = [n for n, *_ in PA] if route[1] == "producao_ambulatorial" else ST_NAMES
        names = [x[0] for x in v[5]]
        want_fields = PA if route[1] == "producao_ambulatorial" else None
        if (want_fields is not None and v[5] != want_fields) or (want_fields is None and names != want):
            expected[uri] = (route, sorted(set(names) - set(want)), sorted(set(want) - set(names)))
    got = {r.file_uri: ((r.dataset, r.table), list(r.extra_fields), list(r.missing_fields))
           for r in reports.schema_drift(spark, folder).collect()}
    assert got == expected
    rec = reports.entries_reconciliation(spark, folder).collect()
    for r in rec:
        assert r.actual is None or r.actual != r.entries_count
    assert all(isinstance(r.entries_count, (int, type(None))) for r in reports.count_entries(spark, folder).collect())


def test_typed_values_use_decimal(spark):
    rows = reports.read_dbf_pa(spark, data_dir("sf0.001")).limit(5).collect()
    assert all(r.VAL_APPR is None or isinstance(r.VAL_APPR, decimal.Decimal) for r in rows)


def test_competence_coverage(spark):
    folder = data_dir("sf0.01")
    groups = {}
    for uri, source, content in raw_rows(folder):
        recs = bf.decode_file(uri, bytes(content) if content is not None else None, PA)
        for rec in recs or []:
            key = (source, rec[3])
            files, n = groups.get(key, (set(), 0))
            files.add(uri)
            groups[key] = (files, n + 1)
    got = {(r.source, r.COMPET): (r.files, r.records) for r in reports.competence_coverage(spark, folder).collect()}
    assert got == {k: (len(v[0]), v[1]) for k, v in groups.items()}
