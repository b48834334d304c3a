"""Reload warehouse partitions that no longer agree with the ledger or the raw zone.

A partition is suspect when the table holds another number of rows for a file than its
last load recorded (a partial, repeated or unrecorded write), or when the raw file changed after
that load. Suspects are decoded anew from the raw zone and replaced whole.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeledger.functions.uris import curated_file_name, curated_file_uri, has_dbf_extension
from lakeledger.operators.ledger_reports import stale_files
from lakeledger.operators.warehouse_reports import partition_audit
from lakeledger.schemas import DEFAULT_ROUTES, TABLE_LAYOUTS, WAREHOUSE_DATASETS, Layout
from lakeledger.session import materialize, task_count
from lakeledger.sources import dbf
from lakeledger.sources.files import read_contents
from lakeledger.sources.ledgers import LedgerStore
from lakeledger.sources.listing import list_folder
from lakeledger.sources.warehouse import append_warehouse_table, clear_partitions, read_warehouse_table, table_path


def suspect_partitions(tables: dict[tuple[str, str], DataFrame], ledgers: LedgerStore, raw: DataFrame) -> DataFrame:
    """Partitions to reload, ``(dataset, table, ingest_file, rows)``, with the ``file_uri`` and
    ``source`` of their raw file where there is one.

    ``raw`` lists the files directly in the raw folders: ``file_uri``, ``modified_at``,
    ``source``, and the ``dataset`` and ``table`` that source feeds."""
    loads = ledgers.warehouse_datasets
    changed = stale_files(raw, ledgers.curated_files, loads).select("file_uri", F.lit(True).alias("changed"))
    files = (raw.join(changed, "file_uri", "left").withColumn("ingest_file", curated_file_name("file_uri"))
             .select("dataset", "table", "ingest_file", "file_uri", "source", "changed"))
    audit = partition_audit(tables, loads).select("dataset", "table", "ingest_file", "rows", "matches")
    return (audit.join(files, ["dataset", "table", "ingest_file"], "left")
            .where(~F.col("matches") | F.coalesce("changed", F.lit(False))).drop("matches", "changed"))


def _reload(spark: SparkSession, files: DataFrame, layout: Layout, path: str) -> DataFrame:
    """Replace the partitions of those ``files`` (``file_uri``, ``ingest_file``) that decode with
    the table's layout; returns their ``ingest_file`` and ``rows``."""
    read = read_contents(files, task_count(spark, 1 << 30), keep=("ingest_file",))
    whole = (F.col("read_error").isNull() & has_dbf_extension("file_uri") & dbf.is_complete()
             & (F.col("header")["layout"] == F.lit(layout.signature)))
    good = materialize(read.where(whole))
    rows = materialize(dbf.decode_layout(dbf.records(dbf.record_chunks(good, keep=("ingest_file",)), keep=("ingest_file",)),
                                         layout, keep=("ingest_file",)).drop("file_uri", "record_no"))
    counts = good.select("ingest_file").join(rows.groupBy("ingest_file").agg(F.count("*").alias("n")), "ingest_file", "left")
    healed = materialize(counts.select("ingest_file", F.coalesce("n", F.lit(0)).cast("long").alias("healed_rows")))
    append_warehouse_table(rows.select(*[f.name for f in layout.fields], "ingest_file"), path)
    clear_partitions(spark, path, layout, healed.where("healed_rows = 0").select("ingest_file"))
    return healed


def heal_warehouse(spark: SparkSession, ledgers: LedgerStore, warehouse_dir: str, source_dirs: DataFrame,
                   run_date: dt.date | None = None, routes: list[tuple[str, str, str, str]] | None = None,
                   layouts: dict[tuple[str, str], Layout] | None = None) -> DataFrame:
    """Reload every suspect partition whose raw file is complete and has the table's layout.

    Each healed partition gets a success row in ``warehouse_datasets`` after its data is
    written; one that cannot be reloaded stays as it is. Returns ``(dataset, table,
    ingest_file, healed, rows)`` per suspect, ``rows`` being what the table holds afterwards. Running
    it again replaces partitions by the same rows, so it can be repeated after a crash."""
    run_date = run_date or dt.date.today()
    layouts = TABLE_LAYOUTS if layouts is None else layouts
    fed = {source: (dataset, table) for source, _, dataset, table in routes or DEFAULT_ROUTES}
    tables = {key: read_warehouse_table(spark, table_path(warehouse_dir, *key), layout) for key, layout in layouts.items()}
    folders = {r["source"]: r for r in source_dirs.collect() if r["source"] in fed}
    raw = None
    for source, folder in folders.items():
        dataset, table = fed[source]
        listed = list_folder(spark, folder["raw_dir"]).select(
            "file_uri", "modified_at", F.lit(source).alias("source"), F.lit(dataset).alias("dataset"), F.lit(table).alias("table"))
        raw = listed if raw is None else raw.unionByName(listed)
    suspects = materialize(suspect_partitions(tables, ledgers, materialize(raw)))
    out = None
    for (dataset, table), layout in layouts.items():
        own = suspects.where((F.col("dataset") == dataset) & (F.col("table") == table))
        healed = _reload(spark, own.where(F.col("file_uri").isNotNull()).select("file_uri", "ingest_file"), layout,
                         table_path(warehouse_dir, dataset, table))
        own = own.join(healed, "ingest_file", "left")
        out = own if out is None else out.unionByName(own)
    out = materialize(out)
    dirs = F.broadcast(source_dirs.select("source", "curated_dir"))
    ledgers.append(WAREHOUSE_DATASETS, materialize(out.where(F.col("healed_rows").isNotNull()).join(dirs, "source").select(
        curated_file_uri("curated_dir", "file_uri").alias("parquet_file_uri"), "source", F.lit(True).alias("success"),
        "dataset", "table", F.col("healed_rows").alias("entries_count"), F.lit(run_date).alias("load_date"),
        F.lit(None).cast("string").alias("error_message"))))
    return out.select("dataset", "table", "ingest_file", F.col("healed_rows").isNotNull().alias("healed"),
                      F.coalesce("healed_rows", "rows").alias("rows"))
