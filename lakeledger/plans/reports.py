"""Entry points that answer one question over a folder of zone tables.

Each function takes a SparkSession and the folder holding the zone's tables
(``raw_files``, the three ledgers, ``routes``, ``source_dirs``, each as
``<folder>/<name>.parquet``) and returns a lazy DataFrame. They only read;
jobs that write live in :mod:`lakeledger.plans.jobs`.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeledger.functions.uris import curated_file_name, file_type_prefix
from lakeledger.operators import backlog, ledger_reports, raw_zone, warehouse_reports
from lakeledger.schemas import DEFAULT_SOURCE, LEDGER_NAMES, TABLE_LAYOUTS
from lakeledger.sources.ledgers import ledger_check
from lakeledger.sources.tables import Tables, table_path


def _batch_size(t: Tables, source: str) -> int:
    row = t.source_dirs.where(F.col("source") == source).select("batch_size").first()
    return int(row[0]) if row and row[0] else 1


# ------------------------------------------------------------------ backlogs


def conversion_attempts(spark: SparkSession, folder: str, source: str = DEFAULT_SOURCE) -> DataFrame:
    t = Tables(spark, folder)
    return backlog.conversion_attempts(t.discovered_files, t.curated_files, source)


def load_attempts(spark: SparkSession, folder: str, source: str = DEFAULT_SOURCE) -> DataFrame:
    t = Tables(spark, folder)
    return backlog.load_attempts(t.curated_files, t.warehouse_datasets, source)


def untried_or_failed_conversions(spark: SparkSession, folder: str, source: str = DEFAULT_SOURCE) -> DataFrame:
    t = Tables(spark, folder)
    return backlog.untried_or_failed_conversions(t.discovered_files, t.curated_files, source)


def untried_or_failed_loads(spark: SparkSession, folder: str, source: str = DEFAULT_SOURCE) -> DataFrame:
    t = Tables(spark, folder)
    return backlog.untried_or_failed_loads(t.curated_files, t.warehouse_datasets, source)


def exclude_succeeded(spark: SparkSession, folder: str, source: str = DEFAULT_SOURCE) -> DataFrame:
    t = Tables(spark, folder)
    return backlog.exclude_succeeded(t.discovered_files, t.curated_files, source)


def succeeded_conversions(spark: SparkSession, folder: str) -> DataFrame:
    return backlog.succeeded_conversions(Tables(spark, folder).curated_files)


def succeeded_loads(spark: SparkSession, folder: str) -> DataFrame:
    return backlog.succeeded_loads(Tables(spark, folder).warehouse_datasets)


def pending_conversions(spark: SparkSession, folder: str, source: str = DEFAULT_SOURCE) -> DataFrame:
    t = Tables(spark, folder)
    return backlog.pending_conversions(t.discovered_files, t.curated_files, source)


def pending_loads(spark: SparkSession, folder: str, source: str = DEFAULT_SOURCE) -> DataFrame:
    t = Tables(spark, folder)
    return backlog.pending_loads(t.curated_files, t.warehouse_datasets, source)


def count_backlog(spark: SparkSession, folder: str, source: str = DEFAULT_SOURCE) -> DataFrame:
    t = Tables(spark, folder)
    return backlog.count_backlog(t.discovered_files, t.curated_files, t.warehouse_datasets, source)


def distinct_work_items(spark: SparkSession, folder: str) -> DataFrame:
    return backlog.distinct_work_items(Tables(spark, folder).discovered_files)


def next_batch(spark: SparkSession, folder: str, source: str = DEFAULT_SOURCE) -> DataFrame:
    t = Tables(spark, folder)
    pending = backlog.pending_conversions(t.discovered_files, t.curated_files, source)
    return backlog.next_batch(pending, _batch_size(t, source))


def batch_plan(spark: SparkSession, folder: str, source: str = DEFAULT_SOURCE) -> DataFrame:
    t = Tables(spark, folder)
    pending = backlog.pending_conversions(t.discovered_files, t.curated_files, source)
    return backlog.batch_plan(pending, _batch_size(t, source))


def new_files(spark: SparkSession, folder: str, source: str = DEFAULT_SOURCE) -> DataFrame:
    """Files directly in the source's raw folder (as recorded in ``raw_files``)
    that the discovery ledger lacks for the source."""
    t = Tables(spark, folder)
    listing = raw_zone.direct_children(t.raw_files, t.source_dirs, source)
    return backlog.new_files(listing, t.discovered_files, source)


LEDGER_SQL_BACKLOG = """
SELECT DISTINCT c.parquet_file_uri, c.source
FROM curated_files AS c
WHERE c.source = :source
  AND c.success = TRUE
  AND c.parquet_file_uri IS NOT NULL
  AND NOT EXISTS (
    SELECT 1 FROM warehouse_datasets AS w
    WHERE w.success = TRUE AND w.parquet_file_uri = c.parquet_file_uri
  )
"""


def ledger_sql_backlog(spark: SparkSession, folder: str, source: str = DEFAULT_SOURCE) -> DataFrame:
    """The load backlog as SQL text over views named after the ledgers, with
    the source bound as a named parameter (never spliced into the text)."""
    t = Tables(spark, folder)
    t.curated_files.createOrReplaceTempView("curated_files")
    t.warehouse_datasets.createOrReplaceTempView("warehouse_datasets")
    return spark.sql(LEDGER_SQL_BACKLOG, args={"source": source})


# ------------------------------------------------------------------- reports


def attempt_counts(spark: SparkSession, folder: str) -> DataFrame:
    return ledger_reports.attempt_counts(Tables(spark, folder).curated_files)


def poison_files(spark: SparkSession, folder: str, min_failures: int = 3) -> DataFrame:
    return ledger_reports.poison_files(Tables(spark, folder).curated_files, min_failures)


def parse_error_messages(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return ledger_reports.parse_error_messages(t.curated_files, t.warehouse_datasets)


def error_summary(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return ledger_reports.error_summary(t.curated_files, t.warehouse_datasets)


def duplicate_loads(spark: SparkSession, folder: str) -> DataFrame:
    return ledger_reports.duplicate_loads(Tables(spark, folder).warehouse_datasets)


def warehouse_table_totals(spark: SparkSession, folder: str) -> DataFrame:
    return ledger_reports.warehouse_table_totals(Tables(spark, folder).warehouse_datasets)


def stale_files(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return ledger_reports.stale_files(t.raw_files, t.curated_files, t.warehouse_datasets)


def orphan_ledger_uris(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return ledger_reports.orphan_ledger_uris(t.raw_files, t.discovered_files, t.curated_files)


def cross_source_files(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return ledger_reports.cross_source_files(t.discovered_files, t.curated_files)


def retry_effectiveness(spark: SparkSession, folder: str) -> DataFrame:
    return ledger_reports.retry_effectiveness(Tables(spark, folder).curated_files)


def file_stage_status(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return ledger_reports.file_stage_status(t.discovered_files, t.curated_files, t.warehouse_datasets)


def ingestion_status_by_source(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return ledger_reports.ingestion_status_by_source(t.discovered_files, t.curated_files, t.warehouse_datasets)


def daily_ingestion_activity(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return ledger_reports.daily_ingestion_activity(t.discovered_files, t.curated_files, t.warehouse_datasets)


def backlog_age(spark: SparkSession, folder: str, run_date: dt.date | None = None) -> DataFrame:
    t = Tables(spark, folder)
    return ledger_reports.backlog_age(t.discovered_files, t.curated_files, t.warehouse_datasets,
                                      run_date or dt.date.today())


def time_to_load(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return ledger_reports.time_to_load(t.discovered_files, t.curated_files, t.warehouse_datasets)


def base_name_collisions(spark: SparkSession, folder: str) -> DataFrame:
    return ledger_reports.base_name_collisions(Tables(spark, folder).discovered_files)


def uri_spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return ledger_reports.uri_spelling_variants(t.discovered_files, t.curated_files)


def canonical_file_uri(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return ledger_reports.canonical_uris(t.discovered_files, t.curated_files)


def route_to_table(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return ledger_reports.route_to_table(t.curated_files, t.routes)


def unrouted_files(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return ledger_reports.unrouted_files(t.curated_files, t.warehouse_datasets, t.routes)


def scan_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Each stored ledger read with its own schema, counted and checked
    against its declared schema and required columns."""
    out = None
    for name in LEDGER_NAMES:
        checked = ledger_check(spark.read.parquet(table_path(folder, name)), name)
        out = checked if out is None else out.unionByName(checked)
    return out


# ----------------------------------------------------------------- warehouse


def _stored_tables(t: Tables) -> dict[tuple[str, str], DataFrame]:
    """The stored rows of every warehouse table, by dataset and table."""
    return {(dataset, table): getattr(t, table) for dataset, table in TABLE_LAYOUTS}


def curated_orphans(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return warehouse_reports.curated_orphans(t.curated_objects, t.curated_files, t.source_dirs)


def records_by_municipality(spark: SparkSession, tables: list[tuple[str, str]]) -> DataFrame:
    """Records per municipality (MUNICIP) in warehouse tables, which are queried by name."""
    out = None
    for dataset, table in tables:
        rows = spark.sql(f"SELECT MUNICIP, count(*) AS records FROM `{dataset}`.`{table}` GROUP BY MUNICIP").select(
            F.lit(dataset).alias("dataset"), F.lit(table).alias("table"), "MUNICIP", "records")
        out = rows if out is None else out.unionByName(rows)
    return out


def warehouse_partition_audit(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return warehouse_reports.partition_audit(_stored_tables(t), t.warehouse_datasets)


def facility_history(spark: SparkSession, folder: str) -> DataFrame:
    return warehouse_reports.facility_history(Tables(spark, folder).estabelecimentos)


def facility_production(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    production = {k: rows for k, rows in _stored_tables(t).items() if k[1] == "producao_ambulatorial"}
    return warehouse_reports.facility_production(
        t.producao_ambulatorial, warehouse_reports.partition_audit(production, t.warehouse_datasets),
        warehouse_reports.facility_history(t.estabelecimentos))


# ------------------------------------------------------------------ raw zone


def file_type_prefix_of_raw_files(spark: SparkSession, folder: str) -> DataFrame:
    return Tables(spark, folder).raw_files.select("file_uri", file_type_prefix("file_uri").alias("prefix"))


def curated_file_names(spark: SparkSession, folder: str) -> DataFrame:
    return Tables(spark, folder).raw_files.select("file_uri", curated_file_name("file_uri").alias("curated_name"))


def listing_exceptions(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return raw_zone.listing_exceptions(t.raw_files, t.source_dirs)


def dbf_headers(spark: SparkSession, folder: str) -> DataFrame:
    return raw_zone.dbf_headers(Tables(spark, folder).raw_files)


def dbf_field_layouts(spark: SparkSession, folder: str) -> DataFrame:
    return raw_zone.dbf_field_layouts(Tables(spark, folder).raw_files)


def dbc_to_dbf(spark: SparkSession, folder: str) -> DataFrame:
    return raw_zone.dbc_to_dbf(Tables(spark, folder).raw_files)


def classify_raw_files(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return raw_zone.classify_raw_files(t.raw_files, t.source_dirs).select("file_uri", "class", "live_records")


def deleted_record_counts(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return raw_zone.deleted_record_counts(t.raw_files, t.source_dirs)


def layout_groups(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return raw_zone.layout_groups(t.raw_files, t.source_dirs)


def schema_drift(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return raw_zone.schema_drift(t.raw_files, t.routes, t.source_dirs)


def read_dbf_pa(spark: SparkSession, folder: str) -> DataFrame:
    return raw_zone.read_dbf_pa(Tables(spark, folder).raw_files)


def read_dbc_pa(spark: SparkSession, folder: str) -> DataFrame:
    return raw_zone.read_dbc_pa(Tables(spark, folder).raw_files)


def read_st_registry(spark: SparkSession, folder: str) -> DataFrame:
    return raw_zone.read_st_registry(Tables(spark, folder).raw_files)


def read_dbf_any_layout(spark: SparkSession, folder: str) -> DataFrame:
    return raw_zone.read_dbf_any_layout(Tables(spark, folder).raw_files)


def competence_coverage(spark: SparkSession, folder: str) -> DataFrame:
    return raw_zone.competence_coverage(Tables(spark, folder).raw_files)


def pa_field_null_profile(spark: SparkSession, folder: str) -> DataFrame:
    return raw_zone.pa_field_null_profile(Tables(spark, folder).raw_files)


def count_entries(spark: SparkSession, folder: str, source: str = DEFAULT_SOURCE) -> DataFrame:
    """Live records each pending load of ``source`` would append, counted from
    the raw file its successful conversion names."""
    t = Tables(spark, folder)
    pending = backlog.pending_loads(t.curated_files, t.warehouse_datasets, source)
    return raw_zone.entries_for_outputs(pending.select("parquet_file_uri"), t.curated_files, t.raw_files) \
        .select("parquet_file_uri", F.col("live").alias("entries_count"))


def entries_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Recorded ``entries_count`` values that differ from the live records the
    raw file holds now (or whose raw file no longer decodes)."""
    t = Tables(spark, folder)
    recorded = (t.warehouse_datasets.where(F.col("success"))
                .select("parquet_file_uri", "entries_count").distinct())
    actual = raw_zone.entries_for_outputs(recorded.select("parquet_file_uri").distinct(),
                                          t.curated_files, t.raw_files)
    return (recorded.join(actual, "parquet_file_uri", "left")
            .select("parquet_file_uri", "entries_count", F.col("live").alias("actual"))
            .where(F.col("actual").isNull() | ~F.col("actual").eqNullSafe(F.col("entries_count"))))
