"""Analyses and decoders over a raw zone of DBF and DBC files.

Input is a DataFrame with one row per stored object: ``file_uri``,
``content`` (binary) and, where a rule needs them, ``source``, ``length`` and
``modified_at`` -- the shape of a ``binaryFile`` scan or of a raw-files
table. The shared stage :func:`decode_ready` parses headers from the stored
bytes, expands DBC files to their DBF equivalent (one file per task) and marks
which files are complete; the typed decoders and counts build on it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeledger.functions.uris import (
    canonical_file_uri, decoded_base_name, has_dbf_extension, is_dbc_name, is_dbf_name, is_direct_child,
    relative_to,
)
from lakeledger.schemas import PA_LAYOUT, ST_LAYOUT, TABLE_LAYOUTS, Layout
from lakeledger.session import task_count
from lakeledger.sources import dbf
from lakeledger.sources.dbc import expand_dbc

CLASS_NESTED = "nested"
CLASS_NOT_DBF = "not_dbf"
CLASS_BAD_HEADER = "bad_header"
CLASS_TRUNCATED = "truncated"
CLASS_OK = "ok"


def dbc_task_count(files: DataFrame) -> int:
    """Number of DBC files among ``files`` (reads names only): the task count
    that gives each file its own decompression task."""
    return files.where(is_dbc_name("file_uri")).select("file_uri").count()


def decode_ready(raw: DataFrame, keep: tuple[str, ...] = (), dbc_tasks: int | None = None,
                 one_file_per_task: bool = False) -> DataFrame:
    """DBF- and DBC-named files ready for record decoding, from one scan.

    Columns: ``file_uri``, ``keep``..., ``header`` (parsed from the stored
    bytes), ``content`` (DBF bytes; for DBC the expansion, NULL when the
    stream is broken), ``codec_error`` and ``complete`` (valid header, stream
    intact, every header-counted record present).

    Files are first spread over tasks of similar bytes, as expanding a DBC file
    takes far longer than moving it. ``one_file_per_task`` gives each file its own task;
    ``dbc_tasks=0`` declares that there are no DBC files, so nothing goes
    through Python but the header bytes.
    """
    named = dbf.with_header(raw.where(has_dbf_extension("file_uri")).select("file_uri", *keep, "content"))
    if dbc_tasks == 0:
        ready = named.withColumn("codec_error", F.lit(None).cast("string"))
    else:
        if dbc_tasks is not None:
            tasks = dbc_tasks
        elif one_file_per_task:
            tasks = dbc_task_count(raw.where(has_dbf_extension("file_uri")))
        else:
            tasks = None
        ready = expand_dbc(named, tasks)
    return ready.withColumn("complete", dbf.is_complete() & F.col("codec_error").isNull())


def live_record_counts(ready: DataFrame) -> DataFrame:
    """Per file: ``header``, ``complete`` and, for complete files, ``records``
    (from the header), ``deleted`` and ``live``. Contents go no further."""
    whole = F.col("complete")
    return ready.select(
        "file_uri", "header", "complete", F.when(whole, F.col("header")["record_count"]).alias("records"),
        F.when(whole, dbf.deleted_records()).alias("deleted"),
    ).withColumn("live", F.col("records") - F.col("deleted"))


def with_raw_dir(raw: DataFrame, source_dirs: DataFrame) -> DataFrame:
    """Attach each object's raw folder (``raw_dir`` of its source)."""
    dirs = source_dirs.select("source", "raw_dir")
    return raw.join(dirs, "source", "left")


def _nested(uri: F.Column, raw_dir: F.Column) -> F.Column:
    rest = relative_to(uri, raw_dir)
    return F.coalesce(rest.contains("/"), F.lit(False))


def direct_children(raw: DataFrame, source_dirs: DataFrame, source: str) -> DataFrame:
    """``file_uri`` of the objects of ``source`` lying directly in its raw folder."""
    files = with_raw_dir(raw.where(F.col("source") == source).select("file_uri", "source"), source_dirs)
    return files.where(is_direct_child("file_uri", "raw_dir")).select("file_uri")


def entries_for_outputs(outputs: DataFrame, curated: DataFrame, raw: DataFrame) -> DataFrame:
    """``(parquet_file_uri, live)`` for the curated outputs in ``outputs``:
    live records of the raw file their successful conversion names, matched
    on canonical URIs; NULL when no raw file matches or it is not complete.
    Only the matched raw files are decoded."""
    links = (curated.where(F.col("success") & F.col("parquet_file_uri").isNotNull())
             .select("parquet_file_uri", canonical_file_uri("source_file_uri").alias("curi")).distinct())
    wanted = outputs.select("parquet_file_uri").distinct().join(links, "parquet_file_uri", "left")
    files = raw.select("file_uri", "content", canonical_file_uri("file_uri").alias("curi"))
    needed = files.join(wanted.select("curi").distinct(), "curi", "left_semi")
    counts = live_record_counts(decode_ready(needed.select("file_uri", "content"))).where("complete")
    per_uri = files.select("curi", "file_uri").join(counts.select("file_uri", "live"), "file_uri")
    return (wanted.join(per_uri.select("curi", "live"), "curi", "left")
            .groupBy("parquet_file_uri").agg(F.max("live").alias("live")))


def listing_exceptions(raw: DataFrame, source_dirs: DataFrame) -> DataFrame:
    """Objects a plain folder listing treats specially: nested files it skips,
    and empty or hidden files it still records."""
    files = with_raw_dir(raw.select("file_uri", "source", "length"), source_dirs)
    name = decoded_base_name("file_uri")
    reason = (F.when(_nested(F.col("file_uri"), F.col("raw_dir")), F.lit("nested"))
              .when(F.col("length") == 0, F.lit("empty"))
              .when(name.startswith("_") | name.startswith("."), F.lit("hidden")))
    return files.select("file_uri", reason.alias("reason")).where(F.col("reason").isNotNull())


def dbf_headers(raw: DataFrame) -> DataFrame:
    """Header facts of every DBF- or DBC-named file; record bytes are not read
    (only the first ``header_length`` bytes reach the parser)."""
    named = dbf.with_header(raw.where(has_dbf_extension("file_uri")).select("file_uri", "content"))
    h = F.col("header")
    return named.select("file_uri", h["valid"].alias("valid"), h["record_count"].alias("record_count"),
                        h["header_length"].alias("header_length"), h["record_length"].alias("record_length"),
                        h["field_count"].alias("field_count"))


def dbf_field_layouts(raw: DataFrame) -> DataFrame:
    """Every field descriptor of every valid header, with its byte offset."""
    named = dbf.with_header(raw.where(has_dbf_extension("file_uri")).select("file_uri", "content"))
    return dbf.field_list(named)


def dbc_to_dbf(raw: DataFrame, dbc_tasks: int | None = None) -> DataFrame:
    """Length and SHA-256 of each DBC file's DBF equivalent; ``ok`` false when
    the file is too short or its stream does not decode to its end code."""
    packed = raw.where(is_dbc_name("file_uri")).select("file_uri", "content")
    tasks = task_count(raw.sparkSession, 1 << 30, per_core=4) if dbc_tasks is None else dbc_tasks
    expanded = expand_dbc(packed, max(tasks, 1), with_digest=True)
    ok = F.col("codec_error").isNull()
    return expanded.select("file_uri", ok.alias("ok"),
                           F.when(ok, F.length("content").cast("long")).alias("dbf_length"),
                           F.when(ok, F.col("dbf_sha256")).alias("dbf_sha256"))


def classify_raw_files(raw: DataFrame, source_dirs: DataFrame) -> DataFrame:
    """Sort every raw object into one class, first rule that holds:
    nested, not_dbf, bad_header, truncated, ok. ``live_records`` is the count
    of records not flagged deleted for class ok, else NULL. Also carries
    ``source``, ``header`` and ``records``/``deleted`` for later stages."""
    files = with_raw_dir(raw.select("file_uri", "source"), source_dirs)
    joined = files.join(live_record_counts(decode_ready(raw)), "file_uri", "left")
    cls = (F.when(_nested(F.col("file_uri"), F.col("raw_dir")), F.lit(CLASS_NESTED))
           .when(~has_dbf_extension("file_uri"), F.lit(CLASS_NOT_DBF))
           .when(~F.coalesce(F.col("header")["valid"], F.lit(False)), F.lit(CLASS_BAD_HEADER))
           .when(~F.coalesce(F.col("complete"), F.lit(False)), F.lit(CLASS_TRUNCATED))
           .otherwise(F.lit(CLASS_OK)))
    return joined.select(
        "file_uri", "source", cls.alias("class"),
        F.when(cls == CLASS_OK, F.col("live")).alias("live_records"),
        F.when(cls == CLASS_OK, F.col("records")).alias("records"),
        F.when(cls == CLASS_OK, F.col("deleted")).alias("deleted"),
        "header")


def quarantine(classified: DataFrame, path: str) -> DataFrame:
    """Write the objects whose class is not ok, with their class, to ``path``
    (replacing an earlier list) and return them."""
    rejected = classified.where(F.col("class") != CLASS_OK).select("file_uri", "source", "class")
    rejected.write.mode("overwrite").parquet(path)
    return rejected.sparkSession.read.parquet(path)


def deleted_record_counts(raw: DataFrame, source_dirs: DataFrame) -> DataFrame:
    """Records, deleted records and live records of every class-ok file."""
    c = classify_raw_files(raw, source_dirs).where(F.col("class") == CLASS_OK)
    return c.select("file_uri", "records", "deleted", F.col("live_records").alias("live"))


def layout_groups(raw: DataFrame, source_dirs: DataFrame) -> DataFrame:
    """Class-ok files grouped by (source, exact field layout), with file and
    live record counts; each group can be decoded and written as one set."""
    c = classify_raw_files(raw, source_dirs).where(F.col("class") == CLASS_OK)
    return c.groupBy("source", F.col("header")["layout"].alias("layout")).agg(
        F.count(F.lit(1)).alias("files"), F.sum("live_records").cast("long").alias("records"))


def _expected_layouts(spark) -> DataFrame:
    rows = [(ds, tb, lay.signature, [f.name for f in lay.fields]) for (ds, tb), lay in TABLE_LAYOUTS.items()]
    schema = T.StructType([
        T.StructField("dataset", T.StringType()), T.StructField("table", T.StringType()),
        T.StructField("expected_layout", T.StringType()),
        T.StructField("expected_names", T.ArrayType(T.StringType())),
    ])
    return spark.createDataFrame(rows, schema)


def schema_drift(raw: DataFrame, routes: DataFrame, source_dirs: DataFrame) -> DataFrame:
    """Decodable, routed files whose field layout differs from their target
    table's, with the extra and missing field names."""
    c = classify_raw_files(raw, source_dirs).where(F.col("class") == CLASS_OK)
    c = c.withColumn("prefix", F.substring(decoded_base_name("file_uri"), 1, 2))
    r = routes.select("source", "prefix", "dataset", "table").distinct()
    routed = c.join(r, ["source", "prefix"])
    expected = F.broadcast(_expected_layouts(raw.sparkSession))
    both = routed.join(expected, ["dataset", "table"])
    names = F.transform(F.col("header")["fields"], lambda f: f["name"])
    return (both.where(F.col("header")["layout"] != F.col("expected_layout"))
            .select("file_uri", "dataset", "table",
                    F.sort_array(F.array_except(names, F.col("expected_names"))).alias("extra_fields"),
                    F.sort_array(F.array_except(F.col("expected_names"), names)).alias("missing_fields")))


# ------------------------------------------------------------------ decoders


def read_layout(ready: DataFrame, layout: Layout, chunk_bytes: int = dbf.DEFAULT_CHUNK_BYTES,
                keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed live records of the complete files whose layout is ``layout``."""
    matching = ready.where(F.col("complete") & (F.col("header")["layout"] == F.lit(layout.signature)))
    recs = dbf.records(dbf.record_chunks(matching, chunk_bytes, keep=keep), keep=keep)
    return dbf.decode_layout(recs, layout, keep=keep)


def read_dbf_pa(raw: DataFrame, chunk_bytes: int = dbf.DEFAULT_CHUNK_BYTES) -> DataFrame:
    """Outpatient records from every complete PA-layout ``.dbf`` file."""
    ready = decode_ready(raw.where(is_dbf_name("file_uri")), dbc_tasks=0)
    return read_layout(ready, PA_LAYOUT, chunk_bytes)


def read_dbc_pa(raw: DataFrame, chunk_bytes: int = dbf.DEFAULT_CHUNK_BYTES) -> DataFrame:
    """Outpatient records from every PA-layout ``.dbc`` file whose stream
    decodes completely; the same rows as its DBF equivalent would give."""
    return read_layout(decode_ready(raw.where(is_dbc_name("file_uri")), one_file_per_task=True),
                       PA_LAYOUT, chunk_bytes)


def read_st_registry(raw: DataFrame, chunk_bytes: int = dbf.DEFAULT_CHUNK_BYTES) -> DataFrame:
    """Facility rows from every complete ST-layout file, DBF or DBC; names
    keep their accents (ISO-8859-1)."""
    return read_layout(decode_ready(raw), ST_LAYOUT, chunk_bytes)


def read_dbf_any_layout(raw: DataFrame, chunk_bytes: int = dbf.DEFAULT_CHUNK_BYTES) -> DataFrame:
    """One row per field value of every live record of every complete file
    whose field types are all decodable, as text."""
    ready = decode_ready(raw)
    usable = ready.where(F.col("complete") & dbf.has_supported_types())
    chunks = dbf.record_chunks(usable, chunk_bytes, keep=("header",))
    return dbf.field_values(dbf.records(chunks, keep=("header",)))


def competence_coverage(raw: DataFrame, chunk_bytes: int = dbf.DEFAULT_CHUNK_BYTES) -> DataFrame:
    """Per source and competence month (``COMPET``) of outpatient records:
    the files holding such records and the live records, to spot months that
    are missing or thin. DBF and DBC files count alike; a NULL month is kept
    as its own group."""
    ready = decode_ready(raw.select("file_uri", "source", "content"), keep=("source",))
    recs = read_layout(ready, PA_LAYOUT, chunk_bytes, keep=("source",))
    return recs.groupBy("source", "COMPET").agg(
        F.countDistinct("file_uri").alias("files"), F.count(F.lit(1)).alias("records"))


def pa_field_null_profile(raw: DataFrame, chunk_bytes: int = dbf.DEFAULT_CHUNK_BYTES) -> DataFrame:
    """For each PA field: live records, NULL decoded values, and how many of
    those came from all-blank field bytes."""
    ready = decode_ready(raw)
    matching = ready.where(F.col("complete") & (F.col("header")["layout"] == F.lit(PA_LAYOUT.signature)))
    recs = dbf.records(dbf.record_chunks(matching, chunk_bytes)).where(~F.col("deleted"))
    record = F.col("record")
    aggs = [F.count(F.lit(1)).alias("records")]
    for f, off in zip(PA_LAYOUT.fields, PA_LAYOUT.offsets()):
        value = dbf.typed_value(record, f, off)
        text = dbf.field_text(record, off, f.width)
        aggs.append(F.sum(value.isNull().cast("long")).alias(f"n_{f.name}"))
        aggs.append(F.sum((F.length(F.rtrim(text)) == 0).cast("long")).alias(f"b_{f.name}"))
    totals = recs.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(f.name).alias("field"),
                              F.coalesce(F.col(f"n_{f.name}"), F.lit(0)).cast("long").alias("nulls"),
                              F.coalesce(F.col(f"b_{f.name}"), F.lit(0)).cast("long").alias("blanks"))
                     for f in PA_LAYOUT.fields])
    return totals.select(F.col("records").cast("long").alias("records"), F.inline(rows)).select(
        "field", "records", "nulls", "blanks")


# SQL (DuckDB dialect) stating the rules that need no decoding.

LISTING_EXCEPTIONS_SQL = """
WITH f AS (
  SELECT r.file_uri, r.length, s.raw_dir,
         url_decode(replace(regexp_extract(r.file_uri, '[^/]*$'), '+', '%2B')) AS name
  FROM raw_files r LEFT JOIN source_dirs s ON s.source = r.source
)
SELECT file_uri,
       CASE WHEN starts_with(file_uri, raw_dir) AND position('/' IN substr(file_uri, length(raw_dir) + 1)) > 0
              THEN 'nested'
            WHEN length = 0 THEN 'empty'
            WHEN starts_with(name, '_') OR starts_with(name, '.') THEN 'hidden' END AS reason
FROM f WHERE reason IS NOT NULL
"""

FILE_TYPE_PREFIX_SQL = """
SELECT file_uri, substr(regexp_extract(file_uri, '[^/]*$'), 1, 2) AS prefix FROM raw_files
"""

CURATED_FILE_NAME_SQL = """
SELECT file_uri, url_decode(replace(regexp_extract(file_uri, '[^/]*$'), '+', '%2B')) || '.parquet'
       AS curated_name
FROM raw_files
"""
