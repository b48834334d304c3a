"""File access inside Spark tasks.

Ledgers name files by URI, and a raw zone holds names Spark's own file index
skips (``_SUCCESS*``, ``.hidden*``) and zero-byte objects that a data source
must still see. Raw files are therefore read, and curated outputs written under
their exact names, inside tasks: a manifest DataFrame of URIs is spread over
tasks with ``repartition`` and each task opens only its own files, in the store that
the session's settings name (:mod:`lakeledger.sources.storage`). Every
error is caught per file and returned as data, so one bad file never fails
the stage. Parquet outputs are read back by Spark's own reader.
"""

from __future__ import annotations

import os
import urllib.parse
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeledger.functions.errors import format_error
from lakeledger.functions.uris import decoded_base_name
from lakeledger.session import new_work_dir, task_count
from lakeledger.sources.dbc import dbf_equivalent
from lakeledger.sources.dbf_header import ARROW_HEADER_TYPE, HEADER_TYPE, parse_header
from lakeledger.sources.implode import ImplodeError
from lakeledger.sources.storage import Storage, session_storage

LISTING_TASKS_CONF = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def _error(exc: BaseException, frame: str) -> str:
    return format_error(str(exc) or None, f"{type(exc).__module__}.{type(exc).__qualname__}", (frame,))


def _one_row(columns: dict[str, pa.Array]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(list(columns.values()), names=list(columns.keys()))


# ------------------------------------------------------------------ reading


READ_SCHEMA = T.StructType([
    T.StructField("file_uri", T.StringType()),
    T.StructField("content", T.BinaryType()),
    T.StructField("read_error", T.StringType()),
    T.StructField("header", HEADER_TYPE),
])


def _reader(expand: bool, storage: Storage, keep: tuple[str, ...]):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, uri in enumerate(batch.column("file_uri").to_pylist()):
                content, error, header = None, None, parse_header(None)
                try:
                    fs, path = storage.locate(uri)
                    with fs.open_input_stream(path) as f:
                        content = f.read()
                    header = parse_header(content)
                    if expand and uri.lower().endswith(".dbc"):
                        content = dbf_equivalent(content)
                except ImplodeError as exc:
                    content, error = None, _error(exc, "lakeledger.sources.dbc.dbf_equivalent")
                except (OSError, ValueError) as exc:
                    content, error = None, _error(exc, "lakeledger.sources.files.read_contents")
                yield _one_row({"file_uri": pa.array([uri], pa.string()),
                                "content": pa.array([content], pa.binary()),
                                "read_error": pa.array([error], pa.string()),
                                "header": pa.array([header], ARROW_HEADER_TYPE),
                                **{name: batch.column(name).slice(row, 1) for name in keep}})
    return read


def read_contents(manifest: DataFrame, num_tasks: int, expand_dbc: bool = True,
                  keep: tuple[str, ...] = ()) -> DataFrame:
    """``(file_uri, content, read_error, header)`` and the ``keep`` columns for every row of ``manifest``.

    Files are spread over ``num_tasks`` tasks by URI. The task that reads a
    file also parses its header from the stored bytes and, when
    ``expand_dbc``, expands a DBC file to its DBF equivalent. A missing or
    unreadable file, or a broken DBC stream, gives NULL content and an error.
    """
    spread = manifest.select("file_uri", *keep).repartition(max(1, num_tasks), "file_uri")
    schema = T.StructType([*READ_SCHEMA.fields, *[manifest.schema[c] for c in keep]])
    return spread.mapInArrow(_reader(expand_dbc, session_storage(manifest.sparkSession), keep), schema)


def file_sizes(manifest: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """``file_uri``, the ``keep`` columns and the stored ``length`` of every file in ``manifest``,
    0 for one that is missing or out of reach. Contents are not read."""
    storage = session_storage(manifest.sparkSession)

    def size(uri: str) -> int:
        try:
            fs, path = storage.locate(uri)
            return fs.get_file_info(path).size or 0
        except (OSError, ValueError):
            return 0

    def sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column("length", pa.array(map(size, batch.column("file_uri").to_pylist()), pa.int64()))

    files = manifest.select("file_uri", *keep)
    return files.mapInArrow(sizes, T.StructType([*files.schema.fields, T.StructField("length", T.LongType())]))


# ------------------------------------------------------------------ writing


WRITE_RESULT_SCHEMA = T.StructType([
    T.StructField("target_uri", T.StringType()),
    T.StructField("rows", T.LongType()),
    T.StructField("write_error", T.StringType()),
])


def _runs(values: pa.Array) -> list[tuple[int, int]]:
    """``(start, end)`` of each run of equal adjacent values, found with
    vectorized compares (the rows arrive sorted by target)."""
    n = len(values)
    if n == 0:
        return []
    changed = pc.not_equal(values.slice(1), values.slice(0, n - 1))
    cuts = pc.indices_nonzero(pc.fill_null(changed, True)).to_pylist()
    bounds = [0] + [c + 1 for c in cuts] + [n]
    return list(zip(bounds[:-1], bounds[1:]))


def _writer(begin, storage: Storage):
    """``begin(row)`` gives a file's schema from its first row, and the function that makes tables of its rows."""
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, writer, tmp, fs, path, rows, error, table_of = None, None, None, None, None, 0, None, None

        def finish():
            nonlocal writer
            err = error
            if writer is not None:
                try:
                    writer.close()
                    if err is None:
                        fs.move(tmp, path)
                except OSError as exc:
                    err = _error(exc, "lakeledger.sources.files.write_parquet_files")
                writer = None
            if err is not None and tmp is not None:
                try:
                    fs.delete_file(tmp)
                except OSError:
                    pass
            return _one_row({"target_uri": pa.array([current], pa.string()),
                             "rows": pa.array([rows if err is None else None], pa.int64()),
                             "write_error": pa.array([err], pa.string())})

        for batch in batches:
            targets = batch.column("target_uri")
            for start, end in _runs(targets):
                target = targets[start].as_py()
                if target != current:
                    if current is not None:
                        yield finish()
                    current, rows, error = target, 0, None
                    try:
                        fs, path = storage.locate(target)
                        parent = os.path.dirname(path)
                        fs.create_dir(parent, recursive=True)
                        tmp = f"{parent}/.{os.path.basename(path)}.{uuid.uuid4().hex}.tmp"
                        schema, table_of = begin(batch.slice(start, 1))
                        writer = pq.ParquetWriter(tmp, schema, filesystem=fs, write_page_checksum=True)
                    except OSError as exc:
                        writer, tmp, error = None, None, _error(exc, "lakeledger.sources.files.write_parquet_files")
                piece = batch.slice(start, end - start)
                keep = pc.invert(piece.column("_marker"))
                data = piece.filter(keep)
                if writer is not None and error is None and data.num_rows:
                    try:
                        writer.write_table(table_of(data))
                        rows += data.num_rows
                    except (OSError, pa.ArrowException) as exc:
                        error = _error(exc, "lakeledger.sources.files.write_parquet_files")
        if current is not None:
            yield finish()
    return write


def write_parquet_files(rows: DataFrame, data_columns: list[str], num_tasks: int) -> DataFrame:
    """Write one Parquet file per distinct ``target_uri``.

    ``rows`` holds ``target_uri``, ``_marker`` (true on one extra row per
    target, so a target without data rows still gets a file with its
    columns), an ordering column ``record_no`` and the ``data_columns``.
    Each file is written to a hidden temporary name beside the target and
    then moved over it, so a rewrite replaces the earlier file and a task
    retry leaves no partial output. Returns ``(target_uri, rows, write_error)``.
    """
    data_schema = T.StructType([rows.schema[c] for c in data_columns])
    written = pa.schema([pa.field(name, _arrow_type(f.dataType)) for name, f in zip(data_columns, data_schema.fields)])
    ordered = (rows.repartition(max(1, num_tasks), "target_uri")
               .sortWithinPartitions("target_uri", "_marker", "record_no"))

    def table_of(data: pa.RecordBatch) -> pa.Table:
        return pa.Table.from_batches([data.select(data_columns)]).rename_columns(written.names).cast(written)

    return ordered.mapInArrow(_writer(lambda row: (written, table_of), session_storage(rows.sparkSession)), WRITE_RESULT_SCHEMA)


def write_described_files(rows: DataFrame, schema_of, table_of, num_tasks: int) -> DataFrame:
    """Like :func:`write_parquet_files` for files that each have their own columns.

    ``rows`` holds ``target_uri``, ``record_no``, ``record`` and ``description``, which is set only
    on one extra row per target with ``record_no`` 0. ``schema_of(description)`` gives a file's
    columns, and ``table_of(records, description, schema)`` their values."""
    def begin(row: pa.RecordBatch):
        description = row.column("description")[0].as_py()
        schema = arrow_schema(schema_of(description))
        return schema, lambda data: table_of(data.column("record"), description, schema)

    marked = rows.withColumn("_marker", F.col("description").isNotNull())
    ordered = marked.repartition(max(1, num_tasks), "target_uri").sortWithinPartitions("target_uri", "record_no")
    return ordered.mapInArrow(_writer(begin, session_storage(rows.sparkSession)), WRITE_RESULT_SCHEMA)


def arrow_schema(schema: T.StructType) -> pa.Schema:
    return pa.schema([pa.field(f.name, _arrow_type(f.dataType)) for f in schema.fields])


def _arrow_type(dt: T.DataType) -> pa.DataType:
    if isinstance(dt, T.StringType):
        return pa.string()
    if isinstance(dt, T.LongType):
        return pa.int64()
    if isinstance(dt, T.IntegerType):
        return pa.int32()
    if isinstance(dt, T.DoubleType):
        return pa.float64()
    if isinstance(dt, T.BooleanType):
        return pa.bool_()
    if isinstance(dt, T.DateType):
        return pa.date32()
    if isinstance(dt, T.DecimalType):
        return pa.decimal128(dt.precision, dt.scale)
    if isinstance(dt, T.BinaryType):
        return pa.binary()
    raise TypeError(f"no Parquet mapping for {dt}")


def _spark_type(t: pa.DataType) -> str:
    """Spark SQL type name of an Arrow type read from a Parquet footer."""
    if pa.types.is_string(t) or pa.types.is_large_string(t):
        return "string"
    if pa.types.is_int64(t):
        return "bigint"
    if pa.types.is_int32(t):
        return "int"
    if pa.types.is_float64(t):
        return "double"
    if pa.types.is_boolean(t):
        return "boolean"
    if pa.types.is_date32(t):
        return "date"
    if pa.types.is_decimal(t):
        return f"decimal({t.precision},{t.scale})"
    return str(t)


def schema_signature(schema: T.StructType) -> str:
    """``name type`` pairs joined by commas, to compare file schemas."""
    return ",".join(f"{f.name} {f.dataType.simpleString()}" for f in schema.fields)


# ------------------------------------------------------------------ footers


FOOTER_SCHEMA = T.StructType([
    T.StructField("parquet_file_uri", T.StringType()),
    T.StructField("num_rows", T.LongType()),
    T.StructField("schema_signature", T.StringType()),
    T.StructField("footer_error", T.StringType()),
])


def _footers(storage: Storage):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for uri in batch.column("parquet_file_uri").to_pylist():
                rows, sig, error = None, None, None
                try:
                    fs, path = storage.locate(uri)
                    with fs.open_input_file(path) as f:
                        meta = pq.ParquetFile(f).metadata
                        arrow = meta.schema.to_arrow_schema()
                    rows = meta.num_rows
                    sig = ",".join(f"{fld.name} {_spark_type(fld.type)}" for fld in arrow)
                except (OSError, pa.ArrowException, ValueError) as exc:
                    error = _error(exc, "lakeledger.sources.files.parquet_footers")
                yield _one_row({"parquet_file_uri": pa.array([uri], pa.string()),
                                "num_rows": pa.array([rows], pa.int64()),
                                "schema_signature": pa.array([sig], pa.string()),
                                "footer_error": pa.array([error], pa.string())})
    return read


def parquet_footers(manifest: DataFrame, num_files: int) -> DataFrame:
    """Row count and schema of each Parquet file named in ``manifest``
    (column ``parquet_file_uri``), reading footers only. A task reads many of them, as starting
    one takes far longer than a footer."""
    spread = manifest.select("parquet_file_uri").repartition(task_count(manifest.sparkSession, num_files), "parquet_file_uri")
    return spread.mapInArrow(_footers(session_storage(manifest.sparkSession)), FOOTER_SCHEMA)


# ------------------------------------------------------------- reading outputs


def _reader_path(uri: str) -> str:
    """A URI as Spark's readers take it: decoded, with glob characters escaped."""
    return "".join(f"\\{c}" if c in "{}[]*?\\" else c for c in urllib.parse.unquote(uri))


@contextmanager
def few_listing_tasks(spark: SparkSession) -> Iterator[None]:
    """Spark lists the named files or partition folders of a read in one task each unless told otherwise."""
    before = spark.conf.get(LISTING_TASKS_CONF)
    spark.conf.set(LISTING_TASKS_CONF, str(task_count(spark, int(before))))
    try:
        yield
    finally:
        spark.conf.set(LISTING_TASKS_CONF, before)


def _is_hidden(uri: str) -> bool:
    return uri.rsplit("/", 1)[1].startswith(("_", "."))


def _visible_copies(spark: SparkSession, uris: list[str]) -> list[str]:
    """Copies of files whose names Spark's file index skips, under names it reads."""
    storage, folder = session_storage(spark), new_work_dir(spark, "visible")

    def copy(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for uri in batch.column(0).to_pylist():
                target = f"{folder}/copy{uri.rsplit('/', 1)[1]}"
                (source_fs, source), (target_fs, path) = storage.locate(uri), storage.locate(target)
                target_fs.create_dir(os.path.dirname(path), recursive=True)
                with source_fs.open_input_stream(source) as f, target_fs.open_output_stream(path) as out:
                    while piece := f.read(1 << 22):
                        out.write(piece)
                yield _one_row({"uri": pa.array([target], pa.string())})

    files = spark.createDataFrame([(u,) for u in uris], "uri string").repartition(task_count(spark, len(uris)), "uri")
    return [r["uri"] for r in files.mapInArrow(copy, "uri string").collect()]


def read_outputs(spark: SparkSession, uris: list[str], schema: T.StructType) -> DataFrame:
    """All rows of the named Parquet files with the columns of ``schema``, each tagged with
    its file's name in ``ingest_file``. A damaged page fails the read."""
    def read(files: list[str]) -> DataFrame:
        reader = spark.read.schema(schema).option("parquet.page.verify-checksum.enabled", "true")
        with few_listing_tasks(spark):
            rows = reader.parquet(*map(_reader_path, files))
        return rows.select("*", decoded_base_name("_metadata.file_path").alias("ingest_file"))

    hidden = [u for u in uris if _is_hidden(u)]
    visible = [u for u in uris if not _is_hidden(u)]
    parts = [read(visible)] if visible else []
    if hidden:
        parts.append(read(_visible_copies(spark, hidden)).withColumn("ingest_file", F.substring("ingest_file", len("copy") + 1, 1 << 30)))
    if not parts:
        return spark.createDataFrame([], schema).withColumn("ingest_file", F.lit(None).cast("string"))
    return parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
