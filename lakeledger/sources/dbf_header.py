"""Parse the fixed part of a DBF header: counts, lengths and field descriptors.

A header is a few hundred bytes per file, so it is parsed by a small
vectorized Arrow UDF (:data:`parse_header_udf`) over the header bytes only;
record bytes never leave the JVM. The result is one struct per file, which
the record decoder in :mod:`lakeledger.sources.dbf` reads from.
"""

from __future__ import annotations

import struct

import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql import types as T

FIELD_TYPE = T.StructType([
    T.StructField("position", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("type", T.StringType()),
    T.StructField("width", T.LongType()),
    T.StructField("decimals", T.LongType()),
    T.StructField("offset", T.LongType()),
])

HEADER_TYPE = T.StructType([
    T.StructField("valid", T.BooleanType()),
    T.StructField("record_count", T.LongType()),
    T.StructField("header_length", T.LongType()),
    T.StructField("record_length", T.LongType()),
    T.StructField("field_count", T.LongType()),
    T.StructField("fields", T.ArrayType(FIELD_TYPE)),
    T.StructField("layout", T.StringType()),
])

_ARROW_FIELD = pa.struct([
    ("position", pa.int64()), ("name", pa.string()), ("type", pa.string()),
    ("width", pa.int64()), ("decimals", pa.int64()), ("offset", pa.int64()),
])
ARROW_HEADER_TYPE = pa.struct([
    ("valid", pa.bool_()), ("record_count", pa.int64()), ("header_length", pa.int64()),
    ("record_length", pa.int64()), ("field_count", pa.int64()),
    ("fields", pa.list_(_ARROW_FIELD)), ("layout", pa.string()),
])

_INVALID = {"valid": False, "record_count": None, "header_length": None, "record_length": None,
            "field_count": None, "fields": None, "layout": None}

TERMINATOR = 0x0D


def layout_signature(fields: list[dict]) -> str:
    """``NAME:T:W:D`` per field, joined by commas: two files share a layout
    exactly when these strings are equal."""
    return ",".join(f"{f['name']}:{f['type']}:{f['width']}:{f['decimals']}" for f in fields)


def parse_header(prefix: bytes | None) -> dict:
    """Header facts of one file from its leading bytes.

    Valid when there are at least 32 bytes, 32-byte field descriptors fill
    the bytes from offset 32 up to a 0x0D at ``header_length - 1``, and the
    record length is 1 plus the sum of the field widths. Invalid headers give
    ``valid=False`` and NULL facts.
    """
    if prefix is None or len(prefix) < 32:
        return _INVALID
    record_count, header_length, record_length = struct.unpack_from("<IHH", prefix, 4)
    if (header_length < 33 or (header_length - 33) % 32 or len(prefix) < header_length
            or prefix[header_length - 1] != TERMINATOR):
        return _INVALID
    fields = []
    offset = 1
    for i in range((header_length - 33) // 32):
        desc = prefix[32 + 32 * i: 64 + 32 * i]
        if desc[0] == TERMINATOR:
            return _INVALID
        name = desc[:11].split(b"\x00", 1)[0].decode("ascii", errors="replace")
        fields.append({"position": i + 1, "name": name, "type": chr(desc[11]),
                       "width": desc[16], "decimals": desc[17], "offset": offset})
        offset += desc[16]
    if record_length != offset:
        return _INVALID
    return {"valid": True, "record_count": record_count, "header_length": header_length,
            "record_length": record_length, "field_count": len(fields), "fields": fields,
            "layout": layout_signature(fields)}


@F.arrow_udf(HEADER_TYPE)
def parse_header_udf(prefix: pa.Array) -> pa.Array:
    """Vectorized :func:`parse_header` over a binary column of header bytes."""
    return pa.array([parse_header(p) for p in prefix.to_pylist()], type=ARROW_HEADER_TYPE)
