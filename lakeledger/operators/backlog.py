"""Backlog operators: which files still need discovery, conversion or load.

Every stage finds its work by subtracting what is already done. Attempts
cannot be ordered, so a file is done once any attempt succeeded. The keys
differ by stage:

* discovery keys on (URI, source): a file recorded under another source, or
  under another spelling of its URI, is new for this source;
* "already converted" and "already loaded" key on the URI alone, under any
  source.

Each backlog is one anti-join (``left_anti``) plus a ``distinct``; the longer
attempt-history forms (outer join, keep untried or failed pairs) are kept as
views and must agree with the short forms. All joins are equi-joins that the
optimizer may broadcast by size or shuffle on the URI.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeledger.session import materialize


def filter_by_source(df: DataFrame, source: str) -> DataFrame:
    """Rows of one source system; exact, case-sensitive match."""
    return df.where(F.col("source") == F.lit(source))


def filter_succeeded(df: DataFrame, uri: str) -> DataFrame:
    """URIs (column ``uri``) of successful attempts in a ledger."""
    return df.where(F.col("success")).select(uri)


def tag_discovered_files(listing: DataFrame, source: str, run_date) -> DataFrame:
    """Shape listed files as discovery rows: ``(file_uri, source, discovery_date)``."""
    date = run_date if isinstance(run_date, Column) else F.lit(run_date)
    return listing.select("file_uri", F.lit(source).alias("source"), date.alias("discovery_date"))


def succeeded_conversions(curated: DataFrame) -> DataFrame:
    """``(source_file_uri, successes)`` for every raw URI with at least one
    successful conversion, under any source."""
    return (curated.where(F.col("success"))
            .groupBy("source_file_uri").agg(F.count(F.lit(1)).alias("successes")))


def succeeded_loads(loads: DataFrame) -> DataFrame:
    """``(parquet_file_uri, successes)`` for every curated output with at
    least one successful load, under any source."""
    return (loads.where(F.col("success"))
            .groupBy("parquet_file_uri").agg(F.count(F.lit(1)).alias("successes")))


def _converted_uris(curated: DataFrame) -> DataFrame:
    return filter_succeeded(curated, "source_file_uri").withColumnRenamed("source_file_uri", "file_uri")


def _loaded_uris(loads: DataFrame) -> DataFrame:
    return filter_succeeded(loads, "parquet_file_uri")


def new_files(listing: DataFrame, discovered: DataFrame, source: str) -> DataFrame:
    """Listed files whose (URI, source) pair the discovery ledger lacks."""
    known = filter_by_source(discovered, source).select("file_uri")
    return (listing.select("file_uri").distinct()
            .join(known, "file_uri", "left_anti")
            .select("file_uri", F.lit(source).alias("source")))


def conversion_attempts(discovered: DataFrame, curated: DataFrame, source: str) -> DataFrame:
    """Each discovery row of ``source`` with each conversion attempt of that
    file under that source; untried files appear once with NULL attempts.

    A file that keeps failing may hold a large part of all attempts. Tried and
    untried files are separate joins, since Spark can split such a key in an
    inner join but not on the right of an outer one."""
    d = filter_by_source(discovered, source).alias("d")
    c = filter_by_source(curated, source).alias("c")
    tried = d.join(c, F.col("d.file_uri") == F.col("c.source_file_uri")).select(
        F.col("d.file_uri").alias("file_uri"),
        F.col("d.source").alias("source"),
        F.col("d.discovery_date").alias("discovery_date"),
        F.col("c.parquet_file_uri").alias("parquet_file_uri"),
        F.col("c.converted_date").alias("converted_date"),
        F.col("c.success").alias("success"),
        F.col("c.error_message").alias("error_message"),
    )
    attempted = c.select(F.col("source_file_uri").alias("file_uri")).distinct()
    untried = d.join(attempted, "file_uri", "left_anti").select("file_uri", "source", "discovery_date")
    return tried.unionByName(untried, allowMissingColumns=True)


def untried_or_failed(success: Column) -> Column:
    return success.isNull() | ~success


def untried_or_failed_conversions(discovered: DataFrame, curated: DataFrame, source: str) -> DataFrame:
    """Attempt history behind the conversion backlog: pairs never tried or failed."""
    return conversion_attempts(discovered, curated, source).where(untried_or_failed(F.col("success")))


def load_attempts(curated: DataFrame, loads: DataFrame, source: str) -> DataFrame:
    """Each successful conversion of ``source`` with every load attempt of its
    output, whatever source the load ran under."""
    c = filter_by_source(curated, source).where(F.col("success")).alias("c")
    w = loads.alias("w")
    return c.join(w, F.col("c.parquet_file_uri") == F.col("w.parquet_file_uri"), "left").select(
        F.col("c.parquet_file_uri").alias("parquet_file_uri"),
        F.col("c.source").alias("source"),
        F.col("w.source").alias("load_source"),
        F.col("w.success").alias("load_success"),
        F.col("w.entries_count").alias("entries_count"),
        F.col("w.load_date").alias("load_date"),
        F.col("w.error_message").alias("error_message"),
    )


def untried_or_failed_loads(curated: DataFrame, loads: DataFrame, source: str) -> DataFrame:
    """Attempt history behind the load backlog: outputs never loaded or failed."""
    return load_attempts(curated, loads, source).where(untried_or_failed(F.col("load_success")))


def exclude_succeeded(discovered: DataFrame, curated: DataFrame, source: str) -> DataFrame:
    """Discovery rows of ``source`` (repeats kept) whose file never converted
    successfully under any source."""
    return filter_by_source(discovered, source).join(_converted_uris(curated), "file_uri", "left_anti")


def pending_conversions(discovered: DataFrame, curated: DataFrame, source: str) -> DataFrame:
    """The conversion backlog of ``source``: ``(file_uri, source)``, one row per
    discovered file that never converted successfully under any source.

    Distinct first, then one anti-join; both shuffle on the URI, so the
    aggregate's partitioning is reused by the join.
    """
    items = filter_by_source(discovered, source).select("file_uri").distinct()
    return (items.join(_converted_uris(curated), "file_uri", "left_anti")
            .select("file_uri", F.lit(source).alias("source")))


def pending_conversions_long(discovered: DataFrame, curated: DataFrame, source: str) -> DataFrame:
    """The same backlog from the attempt history: untried or failed pairs,
    minus URIs with any success, without duplicates."""
    hist = untried_or_failed_conversions(discovered, curated, source)
    return (hist.select("file_uri", "source").distinct()
            .join(_converted_uris(curated), "file_uri", "left_anti"))


def pending_loads(curated: DataFrame, loads: DataFrame, source: str) -> DataFrame:
    """The load backlog of ``source``: ``(parquet_file_uri, source)`` of
    successful conversions whose output never loaded under any source."""
    outputs = (filter_by_source(curated, source)
               .where(F.col("success") & F.col("parquet_file_uri").isNotNull())
               .select("parquet_file_uri").distinct())
    return (outputs.join(_loaded_uris(loads), "parquet_file_uri", "left_anti")
            .select("parquet_file_uri", F.lit(source).alias("source")))


def pending_loads_long(curated: DataFrame, loads: DataFrame, source: str) -> DataFrame:
    hist = untried_or_failed_loads(curated, loads, source).where(F.col("parquet_file_uri").isNotNull())
    return (hist.select("parquet_file_uri", "source").distinct()
            .join(_loaded_uris(loads), "parquet_file_uri", "left_anti"))


def all_pending_conversions(discovered: DataFrame, curated: DataFrame) -> DataFrame:
    """Conversion backlog of every source at once, with the earliest
    discovery date of each (file, source): ``(file_uri, source, since)``."""
    items = discovered.groupBy("file_uri", "source").agg(F.min("discovery_date").alias("since"))
    return items.join(_converted_uris(curated), "file_uri", "left_anti")


def all_pending_loads(curated: DataFrame, loads: DataFrame) -> DataFrame:
    """Load backlog of every source, with the earliest conversion date of the
    output's success rows under that source: ``(parquet_file_uri, source, since)``."""
    outputs = (curated.where(F.col("success") & F.col("parquet_file_uri").isNotNull())
               .groupBy("parquet_file_uri", "source").agg(F.min("converted_date").alias("since")))
    return outputs.join(_loaded_uris(loads), "parquet_file_uri", "left_anti")


def count_backlog(discovered: DataFrame, curated: DataFrame, loads: DataFrame, source: str) -> DataFrame:
    """Exactly one row: ``(source, pending_conversions, pending_loads)``."""
    conv = pending_conversions(discovered, curated, source).select(
        F.lit(1).alias("c"), F.lit(0).alias("l"))
    load = pending_loads(curated, loads, source).select(F.lit(0).alias("c"), F.lit(1).alias("l"))
    return conv.unionByName(load).agg(
        F.coalesce(F.sum("c"), F.lit(0)).cast("long").alias("pending_conversions"),
        F.coalesce(F.sum("l"), F.lit(0)).cast("long").alias("pending_loads"),
    ).select(F.lit(source).alias("source"), "pending_conversions", "pending_loads")


def distinct_work_items(discovered: DataFrame) -> DataFrame:
    """One row per (file_uri, source) with its ledger row count and earliest date."""
    return discovered.groupBy("file_uri", "source").agg(
        F.count(F.lit(1)).alias("ledger_rows"),
        F.min("discovery_date").alias("first_discovered"))


def with_global_rank(df: DataFrame, order_col: str, name: str = "rank") -> DataFrame:
    """Add a dense 1-based rank in ``order_col`` order without gathering rows
    into one task.

    The rows are range-partitioned, sorted and written once with their
    partition and place. Counts and ranks both come from that copy: each
    partition's row count (one small row per partition) gives its starting
    offset, and the rank is that offset plus the row's place.
    """
    ordered = materialize(df.orderBy(order_col).withColumns({
        "_pid": F.spark_partition_id(),
        "_mid": F.monotonically_increasing_id(),
    }))
    counts = ordered.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_pid",
        F.coalesce(F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_offset"))
    within = F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33)
    return (ordered.join(F.broadcast(offsets), "_pid")
            .withColumn(name, (F.col("_offset") + within + 1).cast("long"))
            .drop("_pid", "_mid", "_offset"))


def batch_plan(pending: DataFrame, batch_size: int) -> DataFrame:
    """Number every pending file into conversion batches of ``batch_size`` in
    ascending URI (code point) order: ``(file_uri, source, batch)``."""
    ranked = with_global_rank(pending.select("file_uri", "source"), "file_uri")
    return ranked.select("file_uri", "source",
                         (F.floor((F.col("rank") - 1) / F.lit(batch_size)) + 1).cast("long").alias("batch"))


def next_batch(pending: DataFrame, batch_size: int) -> DataFrame:
    """At most ``batch_size`` pending files, the first in URI order."""
    return pending.select("file_uri", "source").orderBy("file_uri").limit(batch_size)


# SQL (DuckDB dialect) stating what each backlog query returns, over
# views named after the tables; ``{source}`` and ``{batch_size}`` are filled in.

CONVERSION_ATTEMPTS_SQL = """
SELECT d.file_uri, d.source, d.discovery_date, c.parquet_file_uri, c.converted_date, c.success, c.error_message
FROM discovered_files d
LEFT JOIN curated_files c ON c.source_file_uri = d.file_uri AND c.source = '{source}'
WHERE d.source = '{source}'
"""

UNTRIED_OR_FAILED_CONVERSIONS_SQL = """
SELECT * FROM (""" + CONVERSION_ATTEMPTS_SQL + """) a WHERE a.success IS NULL OR NOT a.success
"""

LOAD_ATTEMPTS_SQL = """
SELECT c.parquet_file_uri, c.source, w.source AS load_source, w.success AS load_success,
       w.entries_count, w.load_date, w.error_message
FROM curated_files c
LEFT JOIN warehouse_datasets w ON w.parquet_file_uri = c.parquet_file_uri
WHERE c.source = '{source}' AND c.success
"""

UNTRIED_OR_FAILED_LOADS_SQL = """
SELECT * FROM (""" + LOAD_ATTEMPTS_SQL + """) a WHERE a.load_success IS NULL OR NOT a.load_success
"""

EXCLUDE_SUCCEEDED_SQL = """
SELECT d.* FROM discovered_files d
WHERE d.source = '{source}'
  AND d.file_uri NOT IN (SELECT source_file_uri FROM curated_files WHERE success)
"""

SUCCEEDED_CONVERSIONS_SQL = """
SELECT source_file_uri, count(*) AS successes FROM curated_files WHERE success GROUP BY 1
"""

SUCCEEDED_LOADS_SQL = """
SELECT parquet_file_uri, count(*) AS successes FROM warehouse_datasets WHERE success GROUP BY 1
"""

PENDING_CONVERSIONS_SQL = """
SELECT DISTINCT file_uri, source FROM discovered_files
WHERE source = '{source}'
  AND file_uri NOT IN (SELECT source_file_uri FROM curated_files WHERE success)
"""

PENDING_LOADS_SQL = """
SELECT DISTINCT parquet_file_uri, source FROM curated_files
WHERE source = '{source}' AND success AND parquet_file_uri IS NOT NULL
  AND parquet_file_uri NOT IN (SELECT parquet_file_uri FROM warehouse_datasets WHERE success)
"""

COUNT_BACKLOG_SQL = """
SELECT '{source}' AS source,
       (SELECT count(*) FROM (""" + PENDING_CONVERSIONS_SQL + """)) AS pending_conversions,
       (SELECT count(*) FROM (""" + PENDING_LOADS_SQL + """)) AS pending_loads
"""

DISTINCT_WORK_ITEMS_SQL = """
SELECT file_uri, source, count(*) AS ledger_rows, min(discovery_date) AS first_discovered
FROM discovered_files GROUP BY 1, 2
"""

BATCH_PLAN_SQL = """
SELECT file_uri, source, (row_number() OVER (ORDER BY file_uri) - 1) // {batch_size} + 1 AS batch
FROM (""" + PENDING_CONVERSIONS_SQL + """)
"""

NEW_FILES_SQL = """
SELECT r.file_uri, '{source}' AS source
FROM raw_files r JOIN source_dirs s ON s.source = r.source
WHERE r.source = '{source}' AND starts_with(r.file_uri, s.raw_dir)
  AND length(r.file_uri) > length(s.raw_dir)
  AND position('/' IN substr(r.file_uri, length(s.raw_dir) + 1)) = 0
  AND r.file_uri NOT IN (SELECT file_uri FROM discovered_files WHERE source = '{source}')
"""
