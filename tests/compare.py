"""Multiset comparison of Spark rows with DuckDB rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

ZONE_TABLES = ("raw_files", "discovered_files", "curated_files", "warehouse_datasets", "routes", "source_dirs",
               "curated_objects", "producao_ambulatorial", "estabelecimentos")


def norm(v):
    if v is None or (isinstance(v, float) and math.isnan(v)):
        return None
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, (bytearray, memoryview)):
        return bytes(v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def rows(seq):
    return sorted((tuple(norm(x) for x in r) for r in seq), key=_key)


def duck(folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in ZONE_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def same(df, con, sql: str) -> tuple[bool, str]:
    got = rows(df.collect())
    rel = con.sql(sql)
    exp = rows(rel.fetchall())
    if [c.lower() for c in df.columns] != [c.lower() for c in rel.columns]:
        return False, f"columns {df.columns} vs {rel.columns}"
    if got != exp:
        return False, f"spark only {sorted(set(got) - set(exp), key=str)[:3]} sql only {sorted(set(exp) - set(got), key=str)[:3]}"
    return True, ""
