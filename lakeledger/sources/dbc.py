"""Expand DBC files into their DBF equivalent inside Spark tasks.

A DBC file is a DBF header, a 4-byte checksum (not checked), then the record
bytes as one PKWARE implode stream. Its DBF equivalent is the first
``header_length`` bytes followed by the decompressed stream, which the
JVM-side decoder in :mod:`lakeledger.sources.dbf` then reads like any DBF.

A stream cannot be split, so each file is decompressed whole by one task.
Callers spread files over tasks first (``repartition`` on the URI with one
partition per file), so different files decompress in parallel. Output
batches hold one file each, which keeps Arrow batches bounded.
"""

from __future__ import annotations

import hashlib
import struct
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from lakeledger.functions.errors import format_error
from lakeledger.sources.implode import ImplodeError, explode

CHECKSUM_BYTES = 4


def dbf_equivalent(content: bytes | None) -> bytes:
    """DBF bytes of one DBC file; raises :class:`ImplodeError` when the file
    is too short or its stream is malformed or ends early."""
    if content is None or len(content) < 12:
        raise ImplodeError("DBC content shorter than a DBF header")
    (header_length,) = struct.unpack_from("<H", content, 8)
    if len(content) < header_length + CHECKSUM_BYTES:
        raise ImplodeError("DBC content shorter than its header and checksum")
    return bytes(content[:header_length]) + explode(content, header_length + CHECKSUM_BYTES)


def _expander(content_col: str, with_digest: bool):
    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            idx = batch.schema.get_field_index(content_col)
            contents = batch.column(idx)
            uris = batch.column("file_uri")
            for i in range(batch.num_rows):
                row = batch.slice(i, 1)
                try:
                    uri = uris[i].as_py()
                    if uri is not None and uri.lower().endswith(".dbc"):
                        dbf = dbf_equivalent(contents[i].as_py())
                    else:
                        dbf = contents[i].as_py()
                    error = None
                except ImplodeError as exc:
                    dbf = None
                    error = format_error(str(exc), "lakeledger.sources.implode.ImplodeError",
                                         ("lakeledger.sources.dbc.dbf_equivalent",))
                cols = list(row.columns)
                cols[idx] = pa.array([dbf], type=pa.binary())
                cols.append(pa.array([error], type=pa.string()))
                names = list(row.schema.names) + ["codec_error"]
                if with_digest:
                    cols.append(pa.array([hashlib.sha256(dbf).hexdigest() if dbf is not None else None],
                                         type=pa.string()))
                    names.append("dbf_sha256")
                yield pa.RecordBatch.from_arrays(cols, names=names)
    return expand


def expand_dbc(files: DataFrame, num_partitions: int | None, content: str = "content",
               with_digest: bool = False) -> DataFrame:
    """Replace ``content`` of DBC rows (name ending in .dbc, any case) by
    their DBF equivalent; other rows pass unchanged.

    Adds ``codec_error`` (NULL on success; on failure ``content`` is NULL)
    and, with ``with_digest``, the SHA-256 of the DBF equivalent as
    ``dbf_sha256``. With ``num_partitions`` the files are first spread over
    that many tasks by URI (one file per task when it equals the number of
    files); without it adaptive execution sizes the tasks by bytes.
    """
    fields = list(files.schema.fields) + [T.StructField("codec_error", T.StringType(), True)]
    if with_digest:
        fields.append(T.StructField("dbf_sha256", T.StringType(), True))
    out_schema = T.StructType(fields)
    spread = files.repartition(*([num_partitions] if num_partitions else []), "file_uri")
    return spread.mapInArrow(_expander(content, with_digest), out_schema)
