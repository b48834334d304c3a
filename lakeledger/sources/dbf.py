"""DBF decoding as Spark column expressions.

A DBF file is a 32-byte header (record count u32 at offset 4, header length
u16 at 8, record length u16 at 10, little-endian), 32-byte field descriptors
(name in bytes 0-10, type letter at 11, width at 16, decimals at 17), a 0x0D
terminator at ``header_length - 1``, then fixed-width records whose first byte
is ``'*'`` for a deleted record. A final 0x1A may follow.

Record work is built from built-in functions (``substring`` on binary,
``decode``, ``try_cast``, ``try_to_date``), so it stays in the JVM and inside
whole-stage code generation:

1. :func:`with_header` parses the header of each file once, sending only the
   first ``header_length`` bytes to a small vectorized Arrow UDF.
2. :func:`record_chunks` cuts each complete file into chunks of whole records
   with ``explode(sequence(...))`` and redistributes them, so one large file
   is decoded by many tasks.
3. :func:`records` explodes a chunk into one binary value per record.
4. :func:`decode_layout` / :func:`field_values` slice and type the fields.

Input is any DataFrame with a ``file_uri`` string and a ``content`` binary
column holding DBF bytes: the ``raw_files`` table, a ``binaryFile`` scan, or
DBC files expanded by :mod:`lakeledger.sources.dbc`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeledger.schemas import SUPPORTED_FIELD_TYPES, Field, Layout, spark_type
from lakeledger.sources.dbf_header import parse_header_udf

# Records per chunk are chosen so a chunk holds about this many bytes.
DEFAULT_CHUNK_BYTES = 8 * 1024 * 1024

DELETED_FLAG = bytearray(b"*")

PLAIN_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"
NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]{1,9})?$"
# No DBF number is larger than ten to this power.
MAX_POWER = 400


def _byte_at(content: Column, offset: int) -> Column:
    """Unsigned byte at 0-based ``offset``; NULL past the end."""
    return F.conv(F.nullif(F.hex(content.substr(offset + 1, 1)), F.lit("")), 16, 10).cast("long")


def _u16(content: Column, offset: int) -> Column:
    return _byte_at(content, offset) + _byte_at(content, offset + 1) * 256


def with_header(files: DataFrame, content: str = "content") -> DataFrame:
    """Add a ``header`` struct column describing each file's DBF header.

    Only the header bytes (the first ``header_length`` bytes, at least 32)
    are sent to the parser; see :func:`lakeledger.sources.dbf_header.parse_header`.
    """
    c = F.col(content)
    prefix_len = F.least(F.length(c), F.greatest(F.lit(32), F.coalesce(_u16(c, 8), F.lit(0)).cast("int")))
    return files.withColumn("header", _parse_once(c.substr(F.lit(1), prefix_len)))


# Marked non-deterministic so the optimizer never copies the call into a
# pushed-down filter: each header is parsed exactly once per evaluation.
_parse_once = parse_header_udf.asNondeterministic()


def is_complete(content: str = "content") -> Column:
    """Valid header and every header-counted record present."""
    h = F.col("header")
    return F.coalesce(
        h["valid"] & (F.length(F.col(content)).cast("long")
                      >= h["header_length"] + h["record_count"] * h["record_length"]),
        F.lit(False))


def has_supported_types() -> Column:
    """Every field type is one this engine decodes (C, N, F, D, L)."""
    allowed = F.array(*[F.lit(t) for t in SUPPORTED_FIELD_TYPES])
    return F.coalesce(F.forall(F.col("header")["fields"], lambda f: F.array_contains(allowed, f["type"])),
                      F.lit(False))


def record_chunks(files: DataFrame, chunk_bytes: int = DEFAULT_CHUNK_BYTES,
                  content: str = "content", keep: tuple[str, ...] = (),
                  partitions: int | None = None) -> DataFrame:
    """Cut complete files into chunks of whole records and spread them out.

    ``files`` needs ``file_uri``, ``content`` and ``header`` (from
    :func:`with_header`). Each output row holds up to ``chunk_bytes`` of record
    bytes and the flat ``record_length``; rows are hash-partitioned on (file,
    chunk) so a large file is decoded by many tasks. Without ``partitions``
    adaptive execution sizes the partitions (small chunks are coalesced up
    to its advisory size). Files that are not complete give no chunks.
    ``keep`` names extra columns to carry along (``header`` among them when
    later steps need the field list).
    """
    h = F.col("header")
    per_chunk = F.greatest(F.lit(1).cast("long"),
                           F.floor(F.lit(chunk_bytes) / h["record_length"]).cast("long"))
    n_chunks = F.ceil(h["record_count"] / per_chunk).cast("long")
    exploded = (
        files.where(is_complete(content) & (h["record_count"] > 0))
        .select("file_uri", *keep, content,
                h["header_length"].alias("_header_length"),
                h["record_length"].alias("record_length"),
                h["record_count"].alias("_record_count"),
                per_chunk.alias("_per_chunk"),
                F.explode(F.sequence(F.lit(0).cast("long"), n_chunks - 1)).alias("chunk"))
    )
    first = F.col("chunk") * F.col("_per_chunk")
    count = F.least(F.col("_per_chunk"), F.col("_record_count") - first)
    start = F.col("_header_length") + first * F.col("record_length") + 1
    return (
        exploded.select(
            "file_uri", *keep, "record_length", "chunk",
            first.alias("first_record"),
            count.alias("records"),
            F.col(content).substr(start.cast("int"), (count * F.col("record_length")).cast("int")).alias("bytes"),
        )
        .repartition(*([partitions] if partitions else []), "file_uri", "chunk")
    )


def records(chunks: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per record: ``file_uri``, the ``keep`` columns, ``record_no``
    (1-based, deleted records counted), ``deleted`` and the record bytes
    ``record``."""
    rl = F.col("record_length")
    exploded = chunks.select(
        "file_uri", *keep, "record_length", "first_record", "bytes",
        F.explode(F.sequence(F.lit(0).cast("long"), F.col("records") - 1)).alias("_i"))
    record = F.col("bytes").substr((F.col("_i") * rl + 1).cast("int"), rl.cast("int"))
    return exploded.select(
        "file_uri", *keep,
        (F.col("first_record") + F.col("_i") + 1).alias("record_no"),
        record.alias("record"),
    ).withColumn("deleted", F.col("record").substr(1, 1) == F.lit(DELETED_FLAG))


def deleted_records(content: str = "content") -> Column:
    """Number of records flagged deleted in a complete file, counted where the
    file is: only the flag bytes are looked at."""
    h = F.col("header")
    first, step = h["header_length"] + 1, h["record_length"]
    flags = F.sequence(first.cast("int"), (first + (h["record_count"] - 1) * step).cast("int"), step.cast("int"))

    def count(data: Column) -> Column:
        return F.aggregate(flags, F.lit(0).cast("long"), lambda n, at: n + (
            F.substring(data, at, F.lit(1)) == F.lit(DELETED_FLAG)).cast("long"))

    # As an array element the bytes are handed to the count once, not once a record.
    return F.when(h["record_count"] > 0, F.transform(F.array(content), count)[0]).otherwise(F.lit(0).cast("long"))


# ---------------------------------------------------------------- field rules


def field_text(record: Column, offset: Column | int, width: Column | int) -> Column:
    """Raw field text: record bytes decoded as ISO-8859-1 (one char per byte)."""
    if isinstance(offset, int):
        piece = record.substr(offset + 1, width)
    else:
        piece = record.substr((offset + 1).cast("int"), width.cast("int"))
    return F.decode(piece, "ISO-8859-1")


def char_value(text: Column) -> Column:
    """C field: right-trimmed, leading spaces and zeros kept, empty is NULL."""
    return F.nullif(F.rtrim(text), F.lit(""))


def logical_value(text: Column) -> Column:
    """L field: T, t, Y, y are true; F, f, N, n false; anything else NULL."""
    t = F.trim(text)
    return (F.when(t.isin("T", "t", "Y", "y"), F.lit(True))
            .when(t.isin("F", "f", "N", "n"), F.lit(False)))


def date_value(text: Column) -> Column:
    """D field: yyyyMMdd; blank, zeros and impossible days are NULL."""
    t = F.trim(text)
    return F.when(t.rlike(r"^[0-9]{8}$"), F.try_to_date(t, "yyyyMMdd"))


def number_value(text: Column, data_type: T.DataType) -> Column:
    """N or F field: parsed after trimming; blank, '*' fill or unparsable is NULL.
    Numbers too large for any numeric type stay text."""
    number = F.trim(text)
    if isinstance(data_type, T.StringType):
        return F.when(number.rlike(PLAIN_NUMBER), number)
    return number.try_cast(data_type)


def typed_value(record: Column, field: Field, offset: int) -> Column:
    text = field_text(record, offset, field.width)
    if field.type == "C":
        return char_value(text)
    if field.type in ("N", "F"):
        return number_value(text, spark_type(field))
    if field.type == "D":
        return date_value(text)
    if field.type == "L":
        return logical_value(text)
    raise ValueError(f"unsupported DBF field type {field.type!r}")


def decode_layout(recs: DataFrame, layout: Layout, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed columns of one known layout, live records only."""
    record = F.col("record")
    cols = [typed_value(record, f, off).alias(f.name)
            for f, off in zip(layout.fields, layout.offsets())]
    return recs.where(~F.col("deleted")).select("file_uri", *keep, "record_no", *cols)


def _number_text(text: Column, decimals: Column) -> Column:
    """Number rendered with exactly ``decimals`` digits after the point, built
    from its own digits, so that no width or scale is too large. Text that is not a plain
    number is NULL; one with more digits than that needs :func:`_rounded`."""
    t = F.trim(text)
    whole = F.regexp_extract(t, r"^[+-]?0*([0-9]*)", 1)
    whole = F.when(whole == "", "0").otherwise(whole)
    size = decimals.cast("int")
    fraction = F.rpad(F.regexp_extract(t, r"\.([0-9]*)$", 1), size, F.lit("0"))
    digits = F.when(size > 0, F.concat(whole, F.lit("."), fraction)).otherwise(whole)
    signed = F.when(t.startswith("-") & digits.rlike("[1-9]"), F.concat(F.lit("-"), digits)).otherwise(digits)
    return F.when(t.rlike(PLAIN_NUMBER), signed)


def field_texts(recs: DataFrame) -> DataFrame:
    """One row per field of each live record: ``file_uri``, ``record_no``, ``position``,
    ``field``, ``type``, ``decimals``, the raw ``text``, and ``number``, which is the text of an N or
    F field that holds a number. Integer fields hold no fractions."""
    exploded = recs.where(~F.col("deleted")).select(
        "file_uri", "record_no", "record", F.explode(F.col("header")["fields"]).alias("f"))
    f = F.col("f")
    texts = exploded.select(
        "file_uri", "record_no", f["position"].alias("position"), f["name"].alias("field"), f["type"].alias("type"),
        f["decimals"].cast("int").alias("decimals"), f["width"].alias("width"),
        field_text(F.col("record"), f["offset"], f["width"]).alias("text"))
    number = F.trim("text")
    integer = (F.col("type") == "N") & (F.col("decimals") == 0) & (F.col("width") <= 18)
    holds = F.col("type").isin("N", "F") & number.rlike(NUMBER) & ~(integer & number.rlike(r"\.[0-9]*[1-9]"))
    return texts.withColumn("number", F.when(holds, number)).drop("width")


def _with_digits(rows: DataFrame, number: str) -> DataFrame:
    """Add the significant ``digits`` of a number's text, none for zero, and the ``power`` of ten by which
    ``0.<digits>`` is multiplied. Each step is a column of its own, so that none is computed twice."""
    exponent = F.coalesce(F.regexp_extract(number, r"[eE]([+-]?[0-9]+)$", 1).try_cast("int"), F.lit(0))
    rows = rows.withColumns({"_whole": F.regexp_extract(number, r"^[+-]?([0-9]*)", 1),
                             "_fraction": F.regexp_extract(number, r"\.([0-9]*)", 1), "_exponent": exponent})
    rows = rows.withColumn("_written", F.concat("_whole", "_fraction"))
    rows = rows.withColumn("digits", F.regexp_replace("_written", "^0+", ""))
    return rows.withColumn("power", F.length("_whole") - F.length("_written") + F.length("digits") + F.col("_exponent")).drop(
        "_whole", "_fraction", "_exponent", "_written")


def _rounded(rows: DataFrame, number: str) -> DataFrame:
    """Add ``rounded``: the number with exactly ``decimals`` places, rounded half up as in a typed column."""
    rows = _with_digits(rows, number).withColumn("_keep", F.greatest(F.col("power") + F.col("decimals"), F.lit(-1)))
    size = F.greatest("_keep", F.lit(0))
    rows = rows.withColumn("_kept", F.when(F.col("power") <= MAX_POWER, F.concat(
        F.lit("0"), F.rpad(F.substring("digits", F.lit(1), size), size, F.lit("0")))))
    up = (F.col("_keep") >= 0) & (F.substring("digits", F.col("_keep") + 1, F.lit(1)) >= "5")
    part = [F.regexp_extract("_kept", r"^([0-9]*)([0-8])(9*)$", i) for i in (1, 2, 3)]
    raised = F.concat(part[0], (part[1].try_cast("int") + 1).cast("string"), F.repeat(F.lit("0"), F.length(part[2])))
    rows = rows.withColumn("_scaled", F.regexp_replace(F.when(up, raised).otherwise(F.col("_kept")), "^0+", ""))
    rows = rows.withColumn("_padded", F.lpad("_scaled", F.greatest(F.length("_scaled"), F.col("decimals") + 1), F.lit("0")))
    whole = F.substring("_padded", F.lit(1), F.length("_padded") - F.col("decimals"))
    value = F.when(F.col("decimals") > 0, F.concat(whole, F.lit("."), F.right("_padded", "decimals"))).otherwise(whole)
    sign = F.when(F.col(number).startswith("-") & (F.col("_scaled") != ""), F.lit("-")).otherwise(F.lit(""))
    return rows.withColumn("rounded", F.concat(sign, value)).drop("digits", "power", "_keep", "_kept", "_scaled", "_padded")


def _plain_value(number: Column) -> Column:
    """Field value as text, by the field's own type (any layout)."""
    text, kind = F.col("text"), F.col("type")
    return (F.when(kind == "C", char_value(text)).when(kind.isin("N", "F"), number)
            .when(kind == "D", F.date_format(date_value(text), "yyyy-MM-dd"))
            .when(kind == "L", logical_value(text).cast("string")))


def field_values(recs: DataFrame) -> DataFrame:
    """One row per field of each live record: ``file_uri``, ``record_no``,
    ``position``, ``field`` and the text ``value``."""
    number, point = F.col("number"), F.instr("number", ".")
    places = F.when(point > 0, F.length("number") - point).otherwise(F.lit(0))
    needs_rounding = (places > F.col("decimals")) | F.upper("number").contains("E")
    rows = _rounded(field_texts(recs).withColumn("_long", F.when(needs_rounding, number)), "_long")
    value = F.when(F.col("_long").isNotNull(), F.col("rounded")).otherwise(_number_text(number, F.col("decimals")))
    return rows.select("file_uri", "record_no", "position", "field", _plain_value(value).alias("value"))


def exact_values(recs: DataFrame) -> DataFrame:
    """Like :func:`field_values`, but two numbers have one ``value`` exactly when they are
    equal with all their digits, however they are written."""
    rows = _with_digits(field_texts(recs), "number")
    sign = F.when(F.col("number").startswith("-"), F.lit("-")).otherwise(F.lit(""))
    number = F.when(F.col("digits") == "", F.lit("0")).otherwise(
        F.concat(sign, F.regexp_replace("digits", "0+$", ""), F.lit("e"), F.col("power")))
    return rows.select("file_uri", "record_no", "position", "field", _plain_value(number).alias("value"))


def field_list(files_with_header: DataFrame) -> DataFrame:
    """One row per field descriptor of each valid header."""
    return files_with_header.where(F.col("header")["valid"]).select(
        "file_uri", F.explode(F.col("header")["fields"]).alias("f")).select(
        "file_uri", "f.position", "f.name", "f.type", "f.width", "f.decimals", "f.offset")
