"""The ingestion jobs: discover, convert, load, and ingest (all three).

Each job finds its work as a backlog over the ledgers, does it as set-based
Spark work, then appends one ledger row per file, after the data it
describes is written. Data writes are idempotent per file (a curated file is
replaced, a warehouse partition ``ingest_file=<name>`` is overwritten), so a
run that stops between a data write and its ledger append is completed by
simply running again.

Results that are appended to a ledger the plan itself reads are cut from
their lineage first (:func:`lakeledger.session.materialize`), so the
returned rows do not change after the append.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeledger.functions.errors import format_error_message
from lakeledger.functions.uris import (
    base_name, canonical_file_uri, curated_file_uri, decoded_base_name, file_type_prefix, has_dbf_extension,
)
from lakeledger.operators import backlog
from lakeledger.schemas import (
    CURATED_FILES, CURATED_FILES_SCHEMA, DEFAULT_ROUTES, DISCOVERED_FILES, ROUTES_SCHEMA,
    TABLE_LAYOUTS, WAREHOUSE_DATASETS, WAREHOUSE_DATASETS_SCHEMA, layout_schema,
)
from lakeledger.session import materialize, task_count
from lakeledger.sources import dbf
from lakeledger.sources.curated import write_curated
from lakeledger.sources.files import file_sizes, parquet_footers, read_contents, schema_signature
from lakeledger.sources.ledgers import LedgerStore
from lakeledger.sources.listing import list_folder
from lakeledger.sources.warehouse import append_outputs, named_table, register_partitions, table_path

FRAME = "lakeledger.plans.jobs"
log = logging.getLogger(__name__)

# Stored bytes per core of the cluster in one conversion wave.
WAVE_BYTES_PER_CORE = 64 << 20
# The driver sees the sizes of at most this many ranges of batches.
BATCH_RANGES = 10_000


def _run_date(run_date: dt.date | None) -> dt.date:
    return run_date or dt.date.today()


# ------------------------------------------------------------------ discover


def discover(spark: SparkSession, raw_dir: str, source: str, ledgers: LedgerStore,
             run_date: dt.date | None = None) -> DataFrame:
    """Record every file directly in ``raw_dir`` that the discovery ledger
    lacks for ``source``; returns the appended rows. A rerun appends nothing.

    Listing reads names, sizes and times only, never contents.
    """
    listing = list_folder(spark, raw_dir)
    new = backlog.tag_discovered_files(backlog.new_files(listing, ledgers.discovered_files, source),
                                       source, _run_date(run_date))
    new = materialize(new)
    ledgers.append(DISCOVERED_FILES, new)
    return new


# ------------------------------------------------------------------- convert


def _file_status(read: DataFrame) -> F.Column:
    """Error text of a file that cannot be converted, NULL when it can."""
    h = F.col("header")

    def fail(msg: str, exc: str) -> F.Column:
        return format_error_message(F.lit(msg), exc, (f"{FRAME}.convert_files",))

    return F.coalesce(
        F.col("read_error"),
        F.when(~has_dbf_extension("file_uri"), fail("not a DBF or DBC file name", "lakeledger.NotDbfFile")),
        F.when(~F.coalesce(h["valid"], F.lit(False)), fail("invalid DBF header", "lakeledger.BadHeader")),
        F.when(~dbf.is_complete(), fail("file ends before its last record", "lakeledger.TruncatedFile")),
        F.when(~dbf.has_supported_types(), fail("unsupported DBF field type", "lakeledger.UnsupportedField")),
    )


def convert_files(spark: SparkSession, files: DataFrame, source: str, curated_dir: str,
                  run_date: dt.date, num_files: int,
                  chunk_bytes: int = dbf.DEFAULT_CHUNK_BYTES) -> DataFrame:
    """Convert the files named in ``files`` (``file_uri``) and return one
    ``curated_files`` row per file; writes one Parquet output per good file.

    Files are read, their headers parsed and DBC files expanded in one task
    per group of files, and kept for the stages that follow; each distinct
    field layout is decoded and written as one set.
    """
    batch = F.col("batch") if "batch" in files.columns else F.lit(None)
    target = curated_file_uri(F.lit(curated_dir), "file_uri")
    manifest = files.select("file_uri", batch.cast("long").alias("batch"), target.alias("target")).withColumn(
        "shared", F.count("*").over(Window.partitionBy("target")) > 1)
    read = read_contents(manifest, task_count(spark, num_files, per_core=4), keep=("batch", "target", "shared"))
    read = read.withColumn("error", _file_status(read))
    read = read.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        good = read.where(F.col("error").isNull())
        results = write_curated(spark, good, num_files, chunk_bytes)
        results = materialize(results)
        outcomes = conversion_outcomes(read.join(results, read["target"] == results["target_uri"], "left"),
                                       source, run_date)
        return materialize(outcomes)
    finally:
        read.unpersist()


def conversion_outcomes(tried: DataFrame, source: str, run_date: dt.date) -> DataFrame:
    """One ``curated_files`` row per tried file: a success carries its output
    URI and the run date and no error; a failure carries only the error."""
    ok = F.col("error").isNull() & F.col("write_error").isNull()
    return tried.select(
        F.col("file_uri").alias("source_file_uri"),
        F.when(ok, F.col("target")).alias("parquet_file_uri"),
        F.lit(source).alias("source"),
        F.when(ok, F.lit(run_date)).alias("converted_date"),
        ok.alias("success"),
        F.when(~ok, F.coalesce(F.col("error"), F.col("write_error"))).alias("error_message"),
        "batch",
    )


def _warn_of_shared_names(plan: DataFrame) -> None:
    """Log the outputs that several different files would be written to."""
    shared = (plan.groupBy(base_name("file_uri").alias("name"))
              .agg(F.count_distinct(canonical_file_uri("file_uri")).alias("files")).where("files > 1"))
    examples = [r["name"] for r in shared.orderBy("name").limit(10).collect()]
    if examples:
        log.warning("different files share a name, and only one of each is kept as output: %s", ", ".join(examples))


def _waves(plan: DataFrame, batches: int, wave_bytes: int) -> list[tuple[int, int]]:
    """First and last batch of each wave: consecutive batches with at most ``wave_bytes``
    together, or a single range of batches that has more."""
    width = -(-batches // BATCH_RANGES) or 1
    sizes = plan.groupBy(F.floor((F.col("batch") - 1) / width).alias("n")).agg(F.sum("length").alias("length"))
    waves, first, held = [], 1, 0
    for n, length in sizes.orderBy("n").collect():
        if held and held + length > wave_bytes:
            waves.append((first, n * width))
            first, held = n * width + 1, 0
        held += length
    return [*waves, (first, batches)] if batches else []


def convert(spark: SparkSession, source: str, curated_dir: str, ledgers: LedgerStore,
            batch_size: int | None = None, run_date: dt.date | None = None,
            chunk_bytes: int = dbf.DEFAULT_CHUNK_BYTES, stop_after_batch=None,
            only: DataFrame | None = None, wave_bytes: int | None = None,
            run_id: str | None = None, append_each_batch: bool = False) -> DataFrame:
    """Convert every pending file of ``source`` once, in batches of at most
    ``batch_size`` files in URI order, appending each batch's outcomes to
    ``curated_files`` after its outputs are written. Returns the appended rows.

    Consecutive batches are converted together in waves of at most
    ``wave_bytes`` stored bytes (default: 64 MB per core of the cluster), so
    neither a small batch size nor small files leave the cluster idle, while a
    wave's decoded files, kept for its stages, stay within the executors'
    memory and disk. Every output of a wave
    is written before any of its batches is recorded; the wave's outcomes
    are then appended in one write (or batch by batch with
    ``append_each_batch``), which keeps the ledger from filling with tiny
    files. A file that fails is tried once per run (the next run tries
    again), so a file that always fails cannot keep the run from finishing.
    ``stop_after_batch(batch)`` is called after a batch's outputs are written
    and before its outcomes are appended.
    ``only`` (``file_uri``) limits the run to those pending files.

    With ``run_id``, calling again with the same id resumes a run that
    stopped: files that already got an outcome row in that run are not tried
    again, so every file pending at the start ends with exactly one row.
    """
    run_date = _run_date(run_date)
    pending = backlog.pending_conversions(ledgers.discovered_files, ledgers.curated_files, source)
    if only is not None:
        pending = pending.join(only.select("file_uri").distinct(), "file_uri", "left_semi")
    if run_id is not None:
        done = ledgers.appended_since(CURATED_FILES, ledgers.run_start(CURATED_FILES, f"convert-{source}-{run_id}"))
        pending = pending.join(done.select(F.col("source_file_uri").alias("file_uri")), "file_uri", "left_anti")
    size = batch_size if batch_size and batch_size > 0 else 1 << 30
    plan = materialize(file_sizes(backlog.batch_plan(pending, size), keep=("batch",)))
    _warn_of_shared_names(plan)
    batches = plan.agg(F.max("batch")).first()[0] or 0
    limit = wave_bytes or WAVE_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    appended = []
    for first, last in _waves(plan, batches, limit):
        wave = plan.where(F.col("batch").between(first, last)).select("file_uri", "batch")
        n_files = min(size * (last - first + 1), 1 << 16)
        outcomes = convert_files(spark, wave, source, curated_dir, run_date, n_files, chunk_bytes)
        for b in range(first, last + 1):
            if stop_after_batch is not None:
                stop_after_batch(b)
            if append_each_batch:
                ledgers.append(CURATED_FILES, outcomes.where(F.col("batch") == b).drop("batch"))
        if not append_each_batch:
            ledgers.append(CURATED_FILES, outcomes.drop("batch"))
        appended.append(outcomes.drop("batch"))
    if not appended:
        return spark.createDataFrame([], CURATED_FILES_SCHEMA)
    out = appended[0]
    for more in appended[1:]:
        out = out.unionByName(more)
    return out


# ---------------------------------------------------------------------- load


def routes_frame(spark: SparkSession, routes: DataFrame | None = None) -> DataFrame:
    if routes is not None:
        return routes.select("source", "prefix", "dataset", "table")
    return spark.createDataFrame(DEFAULT_ROUTES, ROUTES_SCHEMA)


def _expected_tables(spark: SparkSession, layouts: dict) -> DataFrame:
    rows = [(ds, tb, schema_signature(layout_schema(lay))) for (ds, tb), lay in layouts.items()]
    return spark.createDataFrame(rows, "dataset string, table string, expected string")


def load(spark: SparkSession, source: str, ledgers: LedgerStore, warehouse_dir: str,
         routes: DataFrame | None = None, run_date: dt.date | None = None,
         layouts: dict | None = None, stop_before_ledger=None, only: DataFrame | None = None,
         named_tables: bool = False) -> DataFrame:
    """Load every converted, not yet loaded output of ``source`` into its
    routed warehouse table; append one ``warehouse_datasets`` row per file.

    Routing is a join with the routing map; each output's footer is checked on
    executors (readable, schema equal to the target layout) and gives
    ``entries_count``. The outputs of a table are then read and written together;
    only if a damaged one stops that are they split (:func:`append_outputs`). A file
    that fails gets a failure row and the rest still load. Rows land in
    ``<warehouse_dir>/<dataset>/<table>/ingest_file=<name>`` with dynamic
    partition overwrite, so loading a file again replaces its rows. With
    ``named_tables`` each target is also the table ``dataset.table`` of the session's catalog.
    ``stop_before_ledger()`` runs after the warehouse writes and before the
    ledger append. ``only`` (``parquet_file_uri``) limits the run to those
    pending outputs.
    """
    run_date = _run_date(run_date)
    layouts = TABLE_LAYOUTS if layouts is None else layouts
    pending = backlog.pending_loads(ledgers.curated_files, ledgers.warehouse_datasets, source)
    if only is not None:
        pending = pending.join(only.select("parquet_file_uri").distinct(), "parquet_file_uri", "left_semi")
    pending = materialize(pending)
    n_files = pending.count()
    if n_files == 0:
        return spark.createDataFrame([], WAREHOUSE_DATASETS_SCHEMA)
    r = routes_frame(spark, routes).distinct()
    routed = pending.withColumn("prefix", file_type_prefix("parquet_file_uri")).join(r, ["source", "prefix"], "left")
    footers = parquet_footers(pending, n_files)
    expected = F.broadcast(_expected_tables(spark, layouts))
    checked = routed.join(footers, "parquet_file_uri", "left").join(expected, ["dataset", "table"], "left")

    def fail(msg: F.Column, exc: str) -> F.Column:
        return format_error_message(msg, exc, (f"{FRAME}.load",))

    error = F.coalesce(
        F.when(F.col("dataset").isNull(),
               fail(F.concat(F.lit("no route for source "), F.lit(source), F.lit(" and prefix "),
                             F.coalesce(F.col("prefix"), F.lit(""))), "lakeledger.NoRoute")),
        F.col("footer_error"),
        F.when(F.col("expected").isNull(),
               fail(F.concat(F.lit("no layout known for "), F.col("dataset"), F.lit("."), F.col("table")),
                    "lakeledger.UnknownTable")),
        F.when(F.col("schema_signature") != F.col("expected"),
               fail(F.concat(F.lit("schema differs from "), F.col("dataset"), F.lit("."), F.col("table")),
                    "lakeledger.SchemaMismatch")),
    )
    checked = materialize(checked.withColumn("error", error).withColumn(
        "ingest_file", decoded_base_name("parquet_file_uri")))
    good = checked.where(F.col("error").isNull())
    damaged: dict[str, str] = {}
    for dataset, table in good.select("dataset", "table").distinct().collect():
        layout = layouts[(dataset, table)]
        name = named_table(spark, dataset, table, layout, warehouse_dir) if named_tables else None
        files = (good.where((F.col("dataset") == dataset) & (F.col("table") == table) & (F.col("num_rows") > 0))
                 .select("parquet_file_uri", "ingest_file").orderBy("parquet_file_uri").collect())
        errors = append_outputs(spark, [f["parquet_file_uri"] for f in files], layout,
                                table_path(warehouse_dir, dataset, table))
        if name is not None:
            register_partitions(spark, name, [f["ingest_file"] for f in files if f["parquet_file_uri"] not in errors])
        damaged |= errors
    if damaged:
        found = spark.createDataFrame(list(damaged.items()), "parquet_file_uri string, read_error string")
        checked = materialize(checked.join(found, "parquet_file_uri", "left")
                              .withColumn("error", F.coalesce("error", "read_error")).drop("read_error"))
    if stop_before_ledger is not None:
        stop_before_ledger()
    outcomes = load_outcomes(checked, source, run_date)
    ledgers.append(WAREHOUSE_DATASETS, outcomes)
    return outcomes


def load_outcomes(checked: DataFrame, source: str, run_date: dt.date) -> DataFrame:
    """One ``warehouse_datasets`` row per tried output. On failure dataset,
    table, count and date are all NULL, even when routing worked."""
    ok = F.col("error").isNull()
    return checked.select(
        "parquet_file_uri", F.lit(source).alias("source"), ok.alias("success"),
        F.when(ok, F.col("dataset")).alias("dataset"), F.when(ok, F.col("table")).alias("table"),
        F.when(ok, F.col("num_rows")).alias("entries_count"),
        F.when(ok, F.lit(run_date)).alias("load_date"),
        F.when(~ok, F.col("error")).alias("error_message"))


# -------------------------------------------------------------------- ingest


def ingest(spark: SparkSession, raw_dir: str, curated_dir: str, source: str, ledgers: LedgerStore,
           warehouse_dir: str, batch_size: int | None = None, routes: DataFrame | None = None,
           run_date: dt.date | None = None, stop_before_load_ledger=None, named_tables: bool = False) -> DataFrame:
    """Raw folder to warehouse tables for one source: discover, convert, then
    load, each seeing the ledger rows the previous step appended. Returns the
    rows load appended to ``warehouse_datasets``."""
    run_date = _run_date(run_date)
    discover(spark, raw_dir, source, ledgers, run_date)
    convert(spark, source, curated_dir, ledgers, batch_size, run_date)
    return load(spark, source, ledgers, warehouse_dir, routes, run_date,
                stop_before_ledger=stop_before_load_ledger, named_tables=named_tables)


def ingest_all_sources(spark: SparkSession, source_dirs: DataFrame, ledgers: LedgerStore, warehouse_dir: str,
                       routes: DataFrame | None = None, run_date: dt.date | None = None,
                       named_tables: bool = False) -> DataFrame:
    """Run :func:`ingest` for every configured source in ascending order,
    against the same ledgers, and report what each run appended."""
    run_date = _run_date(run_date)
    configs = source_dirs.select("source", "raw_dir", "curated_dir", "batch_size").orderBy("source").collect()
    reports = []
    for cfg in configs:
        found = discover(spark, cfg["raw_dir"], cfg["source"], ledgers, run_date)
        converted = convert(spark, cfg["source"], cfg["curated_dir"], ledgers, int(cfg["batch_size"]), run_date)
        loaded = load(spark, cfg["source"], ledgers, warehouse_dir, routes, run_date, named_tables=named_tables)
        zero = F.lit(0).cast("long")
        one = F.lit(1).cast("long")
        counts = (
            found.select(one.alias("discovered"), zero.alias("converted_ok"), zero.alias("converted_failed"),
                         zero.alias("loaded_ok"), zero.alias("loaded_failed"), zero.alias("rows_loaded"))
            .unionByName(converted.select(
                zero.alias("discovered"), F.col("success").cast("long").alias("converted_ok"),
                (~F.col("success")).cast("long").alias("converted_failed"), zero.alias("loaded_ok"),
                zero.alias("loaded_failed"), zero.alias("rows_loaded")))
            .unionByName(loaded.select(
                zero.alias("discovered"), zero.alias("converted_ok"), zero.alias("converted_failed"),
                F.col("success").cast("long").alias("loaded_ok"),
                (~F.col("success")).cast("long").alias("loaded_failed"),
                F.when(F.col("success"), F.col("entries_count")).otherwise(zero).alias("rows_loaded"))))
        report = counts.agg(*[F.coalesce(F.sum(c), zero).alias(c) for c in (
            "discovered", "converted_ok", "converted_failed", "loaded_ok", "loaded_failed", "rows_loaded")])
        reports.append(materialize(report.select(F.lit(cfg["source"]).alias("source"), "*")))
    out = reports[0]
    for more in reports[1:]:
        out = out.unionByName(more)
    return out.select("source", *[F.col(c).cast("long").alias(c) for c in (
        "discovered", "converted_ok", "converted_failed", "loaded_ok", "loaded_failed", "rows_loaded")])
