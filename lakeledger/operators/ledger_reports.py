"""Operational reports over the three ledgers.

These answer the questions an ingestion team asks of its control tables:
what is stuck, what keeps failing and why, what was loaded twice, how long
files take to arrive in the warehouse. They are plain aggregations and
equi-joins; every ``groupBy`` aggregates partially before its shuffle, so a
file with a very large number of attempt rows does not land whole in one
task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeledger.functions.errors import error_parts
from lakeledger.functions.uris import canonical_file_uri, decoded_base_name, file_type_prefix
from lakeledger.operators import backlog


def _count_if(cond) -> F.Column:
    return F.coalesce(F.sum(F.when(cond, 1).otherwise(0)), F.lit(0)).cast("long")


def attempt_counts(curated: DataFrame) -> DataFrame:
    """Per raw URI: attempts, failures, successes, first success date and the
    number of sources it was attempted under."""
    return curated.groupBy("source_file_uri").agg(
        F.count(F.lit(1)).alias("attempts"),
        _count_if(~F.col("success")).alias("failures"),
        _count_if(F.col("success")).alias("successes"),
        F.min(F.when(F.col("success"), F.col("converted_date"))).alias("first_success"),
        F.countDistinct("source").alias("sources"),
    )


def poison_files(curated: DataFrame, min_failures: int = 3) -> DataFrame:
    """Files with at least ``min_failures`` failed conversions and no success
    under any source: they keep a conversion run from finishing."""
    per_file = curated.groupBy("source_file_uri").agg(
        _count_if(~F.col("success")).alias("failures"),
        _count_if(F.col("success")).alias("_ok"),
        F.countDistinct(F.when(~F.col("success"), F.col("error_message"))).alias("distinct_errors"),
    )
    return (per_file.where((F.col("failures") >= min_failures) & (F.col("_ok") == 0))
            .select("source_file_uri", "failures", "distinct_errors"))


def parse_error_messages(curated: DataFrame, loads: DataFrame) -> DataFrame:
    """Every failure row split into message, exception class and frame count."""
    conv = curated.where(~F.col("success")).select(
        F.lit("convert").alias("stage"), F.col("source_file_uri").alias("uri"), "error_message")
    load = loads.where(~F.col("success")).select(
        F.lit("load").alias("stage"), F.col("parquet_file_uri").alias("uri"), "error_message")
    rows = conv.unionByName(load)
    message, exception, frames = error_parts(F.col("error_message"))
    return rows.select("stage", "uri", message.alias("message"), exception.alias("exception"),
                       frames.alias("trace_lines"))


def error_summary(curated: DataFrame, loads: DataFrame) -> DataFrame:
    """Failure rows and distinct files per (stage, exception class)."""
    return parse_error_messages(curated, loads).groupBy("stage", "exception").agg(
        F.count(F.lit(1)).alias("failures"), F.countDistinct("uri").alias("files"))


def duplicate_loads(loads: DataFrame) -> DataFrame:
    """Outputs loaded successfully more than once into the same table; their
    rows sit in the table that many times."""
    n = F.coalesce(F.col("entries_count"), F.lit(0))
    return (loads.where(F.col("success"))
            .groupBy("parquet_file_uri", "dataset", "table")
            .agg(F.count(F.lit(1)).alias("loads"), F.sum(n).alias("rows_loaded"), F.max(n).alias("_max"))
            .where(F.col("loads") > 1)
            .select("parquet_file_uri", "dataset", "table", "loads",
                    F.col("rows_loaded").cast("long").alias("rows_loaded"),
                    (F.col("rows_loaded") - F.col("_max")).cast("long").alias("extra_rows")))


def warehouse_table_totals(loads: DataFrame) -> DataFrame:
    """Per warehouse table: files loaded, rows appended (duplicates included)
    and rows counting each file once at its largest count."""
    per_file = (loads.where(F.col("success"))
                .groupBy("dataset", "table", "parquet_file_uri")
                .agg(F.sum("entries_count").alias("_rows"), F.max("entries_count").alias("_max")))
    return per_file.groupBy("dataset", "table").agg(
        F.count(F.lit(1)).alias("files"),
        F.sum("_rows").cast("long").alias("load_rows"),
        F.sum("_max").cast("long").alias("unique_rows"))


def _utc_date(ts) -> F.Column:
    return F.to_date(F.to_utc_timestamp(ts, F.current_timezone()))


def file_outcomes(discovered: DataFrame, curated: DataFrame, loads: DataFrame) -> DataFrame:
    """What became of each discovered file: ``converted``, ``loaded`` and the rows loaded."""
    outputs = (curated.where(F.col("success")).groupBy(F.col("source_file_uri").alias("file_uri"))
               .agg(F.max("parquet_file_uri").alias("parquet_file_uri")))
    loaded = loads.where(F.col("success")).groupBy("parquet_file_uri").agg(F.max("entries_count").alias("entries_count"), F.lit(True).alias("loaded"))
    return (discovered.select("file_uri", "source").distinct().join(outputs, "file_uri", "left").join(loaded, "parquet_file_uri", "left")
            .select("file_uri", "source", F.col("parquet_file_uri").isNotNull().alias("converted"),
                    F.coalesce("loaded", F.lit(False)).alias("loaded"), "entries_count"))


def stale_files(raw: DataFrame, curated: DataFrame, loads: DataFrame) -> DataFrame:
    """Raw files rewritten after their last successful load. Identity is the
    name, so ingestion ignores the new content."""
    outputs = (curated.where(F.col("success") & F.col("parquet_file_uri").isNotNull())
               .select(canonical_file_uri("source_file_uri").alias("curi"), "parquet_file_uri").distinct())
    loaded = (loads.where(F.col("success")).groupBy("parquet_file_uri")
              .agg(F.max("load_date").alias("_last")))
    last = (outputs.join(loaded, "parquet_file_uri")
            .groupBy("curi").agg(F.max("_last").alias("last_load_date")))
    files = raw.select("file_uri", "modified_at", canonical_file_uri("file_uri").alias("curi"))
    return (files.join(last, "curi")
            .where(_utc_date(F.col("modified_at")) > F.col("last_load_date"))
            .select("file_uri", "last_load_date", "modified_at"))


def ledger_uris(discovered: DataFrame, curated: DataFrame) -> DataFrame:
    """Distinct URI strings recorded in either ledger, with where they occur."""
    d = discovered.select(F.col("file_uri").alias("uri"), F.lit(True).alias("d"), F.lit(False).alias("c"))
    c = curated.select(F.col("source_file_uri").alias("uri"), F.lit(False).alias("d"), F.lit(True).alias("c"))
    return d.unionByName(c).groupBy("uri").agg(
        F.max("d").alias("in_discovered"), F.max("c").alias("in_curated"))


def canonical_uris(discovered: DataFrame, curated: DataFrame) -> DataFrame:
    """Every ledger URI string with its canonical spelling."""
    return ledger_uris(discovered, curated).select("uri", canonical_file_uri("uri").alias("canonical_uri"))


def uri_spelling_variants(discovered: DataFrame, curated: DataFrame) -> DataFrame:
    """Canonical URIs that the ledgers spell in two or more ways."""
    return (canonical_uris(discovered, curated)
            .groupBy("canonical_uri").agg(F.sort_array(F.collect_set("uri")).alias("spellings"))
            .where(F.size("spellings") >= 2))


def orphan_ledger_uris(raw: DataFrame, discovered: DataFrame, curated: DataFrame) -> DataFrame:
    """Canonical ledger URIs that name no file in the raw zone any more."""
    d = discovered.select(canonical_file_uri("file_uri").alias("uri"),
                          F.lit(True).alias("d"), F.lit(False).alias("c"))
    c = curated.select(canonical_file_uri("source_file_uri").alias("uri"),
                       F.lit(False).alias("d"), F.lit(True).alias("c"))
    known = d.unionByName(c).groupBy("uri").agg(
        F.max("d").alias("in_discovered"), F.max("c").alias("in_curated"))
    return known.join(raw.select(F.col("file_uri").alias("uri")), "uri", "left_anti")


def cross_source_files(discovered: DataFrame, curated: DataFrame) -> DataFrame:
    """URIs recorded under more than one source across both ledgers."""
    pairs = discovered.select("file_uri", "source").unionByName(
        curated.select(F.col("source_file_uri").alias("file_uri"), "source"))
    return (pairs.groupBy("file_uri").agg(F.sort_array(F.collect_set("source")).alias("sources"))
            .where(F.size("sources") > 1))


def retry_effectiveness(curated: DataFrame) -> DataFrame:
    """Per source: files that failed conversion, how many later converted
    (under any source) and how many still fail."""
    failed = curated.where(~F.col("success")).select("source", "source_file_uri").distinct()
    ok = curated.where(F.col("success")).select("source_file_uri").distinct().withColumn("_ok", F.lit(1))
    return (failed.join(ok, "source_file_uri", "left")
            .groupBy("source").agg(F.count(F.lit(1)).alias("files_failed"),
                                   F.count("_ok").alias("recovered"))
            .withColumn("still_failing", F.col("files_failed") - F.col("recovered")))


def file_stage_status(discovered: DataFrame, curated: DataFrame, loads: DataFrame) -> DataFrame:
    """Every discovered (file, source) with its stage and failure counts.

    stage is 'loaded' when some output of the file loaded successfully,
    'pending_load' when it converted successfully (under any source),
    otherwise 'pending_conversion'. A later failure never undoes a success.
    """
    items = discovered.select("file_uri", "source").distinct()
    conv_fail = (curated.where(~F.col("success"))
                 .groupBy(F.col("source_file_uri").alias("file_uri"), "source")
                 .agg(F.count(F.lit(1)).alias("conversion_failures")))
    outputs = (curated.where(F.col("success"))
               .select(F.col("source_file_uri").alias("file_uri"), "parquet_file_uri").distinct())
    load_stats = loads.groupBy("parquet_file_uri").agg(
        F.max(F.col("success").cast("int")).alias("_loaded"),
        _count_if(~F.col("success")).alias("_fails"))
    per_file = (outputs.join(load_stats, "parquet_file_uri", "left")
                .groupBy("file_uri").agg(
                    F.coalesce(F.max("_loaded"), F.lit(0)).alias("_loaded"),
                    F.coalesce(F.sum("_fails"), F.lit(0)).cast("long").alias("load_failures")))
    joined = (items.join(conv_fail, ["file_uri", "source"], "left")
              .join(per_file, "file_uri", "left"))
    stage = (F.when(F.col("_loaded") == 1, F.lit("loaded"))
             .when(F.col("_loaded").isNotNull(), F.lit("pending_load"))
             .otherwise(F.lit("pending_conversion")))
    return joined.select(
        "file_uri", "source", stage.alias("stage"),
        F.coalesce(F.col("conversion_failures"), F.lit(0)).cast("long").alias("conversion_failures"),
        F.coalesce(F.col("load_failures"), F.lit(0)).cast("long").alias("load_failures"))


def ingestion_status_by_source(discovered: DataFrame, curated: DataFrame, loads: DataFrame) -> DataFrame:
    """Per source: discovered files and how many wait for conversion, wait
    for load or are loaded."""
    s = file_stage_status(discovered, curated, loads)
    return s.groupBy("source").agg(
        F.count(F.lit(1)).alias("files"),
        _count_if(F.col("stage") == "pending_conversion").alias("pending_conversion"),
        _count_if(F.col("stage") == "pending_load").alias("pending_load"),
        _count_if(F.col("stage") == "loaded").alias("loaded"))


def daily_ingestion_activity(discovered: DataFrame, curated: DataFrame, loads: DataFrame) -> DataFrame:
    """Per (day, source): files discovered, converted, loaded and rows loaded."""
    zero = F.lit(0).cast("long")
    d = discovered.select(F.col("discovery_date").alias("day"), "source",
                          F.lit(1).cast("long").alias("discovered"), zero.alias("converted"),
                          zero.alias("loaded"), zero.alias("rows_loaded"))
    c = (curated.where(F.col("success") & F.col("converted_date").isNotNull())
         .select(F.col("converted_date").alias("day"), "source", zero.alias("discovered"),
                 F.lit(1).cast("long").alias("converted"), zero.alias("loaded"), zero.alias("rows_loaded")))
    w = (loads.where(F.col("success") & F.col("load_date").isNotNull())
         .select(F.col("load_date").alias("day"), "source", zero.alias("discovered"), zero.alias("converted"),
                 F.lit(1).cast("long").alias("loaded"),
                 F.coalesce(F.col("entries_count"), zero).alias("rows_loaded")))
    return d.unionByName(c).unionByName(w).groupBy("day", "source").agg(
        *[F.sum(x).cast("long").alias(x) for x in ("discovered", "converted", "loaded", "rows_loaded")])


def backlog_age(discovered: DataFrame, curated: DataFrame, loads: DataFrame, run_date: dt.date) -> DataFrame:
    """Every backlog item of every source with the day it entered its stage
    and its age in days at ``run_date`` (negative under clock skew)."""
    run = F.lit(run_date)
    conv = backlog.all_pending_conversions(discovered, curated).select(
        F.lit("conversion").alias("stage"), F.col("file_uri").alias("uri"), "source", "since")
    load = backlog.all_pending_loads(curated, loads).select(
        F.lit("load").alias("stage"), F.col("parquet_file_uri").alias("uri"), "source", "since")
    return conv.unionByName(load).withColumn("age_days", F.datediff(run, F.col("since")).cast("long"))


def time_to_load(discovered: DataFrame, curated: DataFrame, loads: DataFrame) -> DataFrame:
    """Days from a file's first discovery to its first successful load."""
    first_seen = discovered.groupBy("file_uri").agg(F.min("discovery_date").alias("first_discovered"))
    outputs = (curated.where(F.col("success"))
               .select(F.col("source_file_uri").alias("file_uri"), "parquet_file_uri").distinct())
    first_load = (loads.where(F.col("success") & F.col("load_date").isNotNull())
                  .groupBy("parquet_file_uri").agg(F.min("load_date").alias("_first")))
    per_file = (outputs.join(first_load, "parquet_file_uri")
                .groupBy("file_uri").agg(F.min("_first").alias("first_loaded")))
    return (first_seen.join(per_file, "file_uri")
            .select("file_uri", "first_discovered", "first_loaded",
                    F.datediff("first_loaded", "first_discovered").cast("long").alias("days")))


def base_name_collisions(discovered: DataFrame) -> DataFrame:
    """Distinct URIs of one source sharing a decoded base name; their curated
    outputs would overwrite each other."""
    return (discovered.select("source", "file_uri", decoded_base_name("file_uri").alias("base_name"))
            .groupBy("source", "base_name").agg(F.sort_array(F.collect_set("file_uri")).alias("uris"))
            .where(F.size("uris") >= 2))


def route_to_table(curated: DataFrame, routes: DataFrame) -> DataFrame:
    """Target table of each successful conversion by (source, name prefix);
    NULL dataset and table when no route exists. Routes are broadcast after
    a size check."""
    outputs = (curated.where(F.col("success") & F.col("parquet_file_uri").isNotNull())
               .select("parquet_file_uri", "source").distinct()
               .withColumn("prefix", file_type_prefix("parquet_file_uri")))
    r = routes.select("source", "prefix", "dataset", "table").distinct()
    return outputs.join(r, ["source", "prefix"], "left").select(
        "parquet_file_uri", "source", "prefix", "dataset", "table")


def unrouted_files(curated: DataFrame, loads: DataFrame, routes: DataFrame) -> DataFrame:
    """Converted files whose (source, prefix) has no route, and whether they
    still wait in the load backlog."""
    loaded = loads.where(F.col("success")).select("parquet_file_uri").distinct().withColumn("_l", F.lit(True))
    return (route_to_table(curated, routes).where(F.col("dataset").isNull())
            .join(loaded, "parquet_file_uri", "left")
            .select("parquet_file_uri", "source", "prefix", F.col("_l").isNull().alias("pending")))


# SQL (DuckDB dialect) stating what each report returns, over views
# named after the tables. ``{run_date}`` is filled in where used.

ATTEMPT_COUNTS_SQL = """
SELECT source_file_uri, count(*) AS attempts,
       count(*) FILTER (WHERE NOT success) AS failures,
       count(*) FILTER (WHERE success) AS successes,
       min(converted_date) FILTER (WHERE success) AS first_success,
       count(DISTINCT source) AS sources
FROM curated_files GROUP BY 1
"""

POISON_FILES_SQL = """
SELECT source_file_uri, count(*) FILTER (WHERE NOT success) AS failures,
       count(DISTINCT error_message) FILTER (WHERE NOT success) AS distinct_errors
FROM curated_files GROUP BY 1
HAVING count(*) FILTER (WHERE NOT success) >= 3 AND count(*) FILTER (WHERE success) = 0
"""

PARSE_ERROR_MESSAGES_SQL = """
WITH f AS (
  SELECT 'convert' AS stage, source_file_uri AS uri, error_message AS e FROM curated_files WHERE NOT success
  UNION ALL
  SELECT 'load', parquet_file_uri, error_message FROM warehouse_datasets WHERE NOT success
), p AS (
  SELECT stage, uri, e,
         CASE WHEN strpos(e, ' -- ') > 0 THEN substr(e, 1, strpos(e, ' -- ') - 1) ELSE e END AS head,
         CASE WHEN strpos(e, ' -- ') > 0 THEN substr(e, strpos(e, ' -- ') + 4) END AS trace
  FROM f
)
SELECT stage, uri, CASE WHEN head = 'null' THEN NULL ELSE head END AS message,
       CASE WHEN trace IS NULL THEN NULL
            ELSE split_part(split_part(trace, chr(10), 1), ': ', 1) END AS exception,
       CASE WHEN trace IS NULL THEN 0
            ELSE len(list_filter(string_split(trace, chr(10)), lambda x: starts_with(x, chr(9) || 'at '))) END
         AS trace_lines
FROM p
"""

ERROR_SUMMARY_SQL = """
SELECT stage, exception, count(*) AS failures, count(DISTINCT uri) AS files
FROM (""" + PARSE_ERROR_MESSAGES_SQL + """) GROUP BY 1, 2
"""

DUPLICATE_LOADS_SQL = """
SELECT parquet_file_uri, dataset, "table", count(*) AS loads,
       sum(coalesce(entries_count, 0)) AS rows_loaded,
       sum(coalesce(entries_count, 0)) - max(coalesce(entries_count, 0)) AS extra_rows
FROM warehouse_datasets WHERE success GROUP BY 1, 2, 3 HAVING count(*) > 1
"""

WAREHOUSE_TABLE_TOTALS_SQL = """
SELECT dataset, "table", count(*) AS files, sum(r) AS load_rows, sum(m) AS unique_rows
FROM (SELECT dataset, "table", parquet_file_uri, sum(entries_count) AS r, max(entries_count) AS m
      FROM warehouse_datasets WHERE success GROUP BY 1, 2, 3)
GROUP BY 1, 2
"""

STALE_FILES_SQL = """
WITH links AS (
  SELECT DISTINCT regexp_replace(source_file_uri, '^file:/+', 'file:/') AS curi, parquet_file_uri
  FROM curated_files WHERE success AND parquet_file_uri IS NOT NULL
), last AS (
  SELECT l.curi, max(w.load_date) AS last_load_date
  FROM links l JOIN warehouse_datasets w ON w.parquet_file_uri = l.parquet_file_uri AND w.success
  GROUP BY 1
)
SELECT r.file_uri, last.last_load_date, r.modified_at
FROM raw_files r JOIN last ON last.curi = regexp_replace(r.file_uri, '^file:/+', 'file:/')
WHERE CAST(timezone('UTC', r.modified_at) AS DATE) > last.last_load_date
"""

ORPHAN_LEDGER_URIS_SQL = """
WITH u AS (
  SELECT regexp_replace(file_uri, '^file:/+', 'file:/') AS uri, true AS d, false AS c FROM discovered_files
  UNION ALL
  SELECT regexp_replace(source_file_uri, '^file:/+', 'file:/'), false, true FROM curated_files
)
SELECT uri, bool_or(d) AS in_discovered, bool_or(c) AS in_curated FROM u
WHERE uri NOT IN (SELECT file_uri FROM raw_files) GROUP BY 1
"""

CROSS_SOURCE_FILES_SQL = """
SELECT file_uri, list_sort(list(DISTINCT source)) AS sources FROM (
  SELECT file_uri, source FROM discovered_files
  UNION ALL SELECT source_file_uri, source FROM curated_files
) GROUP BY 1 HAVING count(DISTINCT source) > 1
"""

RETRY_EFFECTIVENESS_SQL = """
WITH failed AS (SELECT DISTINCT source, source_file_uri FROM curated_files WHERE NOT success),
     ok AS (SELECT DISTINCT source_file_uri FROM curated_files WHERE success)
SELECT f.source, count(*) AS files_failed, count(ok.source_file_uri) AS recovered,
       count(*) - count(ok.source_file_uri) AS still_failing
FROM failed f LEFT JOIN ok ON ok.source_file_uri = f.source_file_uri GROUP BY 1
"""

FILE_STAGE_STATUS_SQL = """
WITH items AS (SELECT DISTINCT file_uri, source FROM discovered_files),
outputs AS (SELECT DISTINCT source_file_uri, parquet_file_uri FROM curated_files WHERE success),
per_file AS (
  SELECT o.source_file_uri,
         bool_or(coalesce(w.success, false)) AS loaded,
         count(w.parquet_file_uri) FILTER (WHERE NOT w.success) AS load_failures
  FROM outputs o LEFT JOIN warehouse_datasets w ON w.parquet_file_uri = o.parquet_file_uri
  GROUP BY 1
)
SELECT i.file_uri, i.source,
       CASE WHEN p.loaded THEN 'loaded' WHEN p.source_file_uri IS NOT NULL THEN 'pending_load'
            ELSE 'pending_conversion' END AS stage,
       (SELECT count(*) FROM curated_files c
        WHERE c.source_file_uri = i.file_uri AND c.source = i.source AND NOT c.success) AS conversion_failures,
       coalesce(p.load_failures, 0) AS load_failures
FROM items i LEFT JOIN per_file p ON p.source_file_uri = i.file_uri
"""

INGESTION_STATUS_BY_SOURCE_SQL = """
SELECT source, count(*) AS files,
       count(*) FILTER (WHERE stage = 'pending_conversion') AS pending_conversion,
       count(*) FILTER (WHERE stage = 'pending_load') AS pending_load,
       count(*) FILTER (WHERE stage = 'loaded') AS loaded
FROM (""" + FILE_STAGE_STATUS_SQL + """) GROUP BY 1
"""

DAILY_INGESTION_ACTIVITY_SQL = """
SELECT day, source, sum(d) AS discovered, sum(c) AS converted, sum(l) AS loaded, sum(r) AS rows_loaded FROM (
  SELECT discovery_date AS day, source, 1 AS d, 0 AS c, 0 AS l, 0 AS r FROM discovered_files
  UNION ALL SELECT converted_date, source, 0, 1, 0, 0 FROM curated_files
    WHERE success AND converted_date IS NOT NULL
  UNION ALL SELECT load_date, source, 0, 0, 1, coalesce(entries_count, 0) FROM warehouse_datasets
    WHERE success AND load_date IS NOT NULL
) GROUP BY 1, 2
"""

BACKLOG_AGE_SQL = """
WITH conv AS (
  SELECT 'conversion' AS stage, file_uri AS uri, source, min(discovery_date) AS since
  FROM discovered_files
  WHERE file_uri NOT IN (SELECT source_file_uri FROM curated_files WHERE success)
  GROUP BY 2, 3
), load AS (
  SELECT 'load' AS stage, parquet_file_uri AS uri, source, min(converted_date) AS since
  FROM curated_files
  WHERE success AND parquet_file_uri IS NOT NULL
    AND parquet_file_uri NOT IN (SELECT parquet_file_uri FROM warehouse_datasets WHERE success)
  GROUP BY 2, 3
)
SELECT stage, uri, source, since, date_diff('day', since, DATE '{run_date}') AS age_days
FROM (SELECT * FROM conv UNION ALL SELECT * FROM load)
"""

TIME_TO_LOAD_SQL = """
WITH first_seen AS (SELECT file_uri, min(discovery_date) AS first_discovered FROM discovered_files GROUP BY 1),
loaded AS (
  SELECT c.source_file_uri AS file_uri, min(w.load_date) AS first_loaded
  FROM curated_files c JOIN warehouse_datasets w
    ON w.parquet_file_uri = c.parquet_file_uri AND w.success AND w.load_date IS NOT NULL
  WHERE c.success GROUP BY 1
)
SELECT f.file_uri, f.first_discovered, l.first_loaded,
       date_diff('day', f.first_discovered, l.first_loaded) AS days
FROM first_seen f JOIN loaded l USING (file_uri)
"""

URI_SPELLING_VARIANTS_SQL = """
SELECT regexp_replace(uri, '^file:/+', 'file:/') AS canonical_uri, list_sort(list(DISTINCT uri)) AS spellings
FROM (SELECT file_uri AS uri FROM discovered_files UNION SELECT source_file_uri FROM curated_files)
GROUP BY 1 HAVING count(DISTINCT uri) >= 2
"""

CANONICAL_FILE_URI_SQL = """
SELECT uri, regexp_replace(uri, '^file:/+', 'file:/') AS canonical_uri
FROM (SELECT file_uri AS uri FROM discovered_files UNION SELECT source_file_uri FROM curated_files)
"""

ROUTE_TO_TABLE_SQL = """
SELECT o.parquet_file_uri, o.source, o.prefix, r.dataset, r."table"
FROM (SELECT DISTINCT parquet_file_uri, source,
             substr(regexp_extract(parquet_file_uri, '[^/]*$'), 1, 2) AS prefix
      FROM curated_files WHERE success AND parquet_file_uri IS NOT NULL) o
LEFT JOIN (SELECT DISTINCT source, prefix, dataset, "table" FROM routes) r
  ON r.source = o.source AND r.prefix = o.prefix
"""

UNROUTED_FILES_SQL = """
SELECT parquet_file_uri, source, prefix,
       parquet_file_uri NOT IN (SELECT parquet_file_uri FROM warehouse_datasets WHERE success) AS pending
FROM (""" + ROUTE_TO_TABLE_SQL + """) WHERE dataset IS NULL
"""
