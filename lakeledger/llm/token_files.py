"""Token counts of the documents in flat token files that have no index.

Such a file is a run of fixed-width ids; an end-of-document id closes each
document. Files are cut into blocks, numpy finds the end ids of each block at
once, and a prefix scan over the blocks of a file carries the last end forward,
so documents that span blocks are measured right.

Each task reads only its own blocks, so a file may have any size. In stores that
pyarrow cannot open, Spark reads files whole, and they must be smaller than
2 GiB. Bytes after the last whole id are ignored.
Tokens after the last end id form an incomplete document. Empty files have none.
"""

from __future__ import annotations

import re
import urllib.parse

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeledger.session import task_count

BLOCK_BYTES = 1 << 22
TASK_BYTES = 1 << 27


def _located(path: str) -> tuple[fs.FileSystem, str]:
    """Store and name of a file as Spark lists it, which is not percent-encoded."""
    if path.startswith("file:"):
        return fs.LocalFileSystem(), re.sub("^file:/*", "/", path)
    store, name = fs.FileSystem.from_uri(urllib.parse.quote(path, safe=":/@"))
    return store, urllib.parse.unquote(name)


def _can_open(path: str) -> bool:
    try:
        return _located(path)[0] is not None
    except (OSError, ValueError, NotImplementedError):
        return False


def _read(batches, size: int):
    """The bytes of each block (file, block) of this size, one at a time."""
    for batch in batches:
        for path, block in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            store, name = _located(path)
            with store.open_input_file(name) as file:
                data = file.read_at(size, block * size)
            yield pa.RecordBatch.from_arrays([pa.array([path]), pa.array([block], pa.int32()), pa.array([data], pa.binary())],
                                             ["file", "block", "data"])


def _ends(end_id: int, width: int):
    def find(batches):
        for batch in batches:
            first = batch.column(1).to_numpy(zero_copy_only=False).astype(np.int64) * (BLOCK_BYTES // width)
            ends, after = [], []
            for start, block in zip(first.tolist(), batch.column(2)):
                data = block.as_buffer()
                ids = np.frombuffer(data, dtype=f"<u{width}", count=data.size // width)
                ends.append(np.flatnonzero(ids == end_id) + start)
                after.append(start + len(ids))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(after, pa.int64()),
                                              pa.array(ends, pa.list_(pa.int64()))], ["file", "block", "after", "ends"])

    return find


def document_lengths(spark: SparkSession, path: str, end_id: int, width: int = 2) -> DataFrame:
    """Each document (file, start, n_tokens, complete) of the token files in a
    folder: its first token's position, and its tokens without the end id."""
    files = spark.read.format("binaryFile").load(path).filter("length > 0")
    numbers = F.sequence(F.lit(0), F.ceil(F.col("length") / BLOCK_BYTES).cast("int") - 1)
    find, found_type = _ends(end_id, width), "file string, block int, after long, ends array<long>"
    total, first = files.agg(F.coalesce(F.sum("length"), F.lit(0)), F.min("path")).first()
    if first is None or _can_open(first):
        tasks, size = max(task_count(spark, -(-total // BLOCK_BYTES)), total // TASK_BYTES), BLOCK_BYTES
        found = (files.select(F.col("path").alias("file"), F.explode(numbers).alias("block")).repartition(tasks, "file", "block")
                 .mapInArrow(lambda batches: find(_read(batches, size)), found_type))
    else:
        blocks = F.transform(numbers, lambda i: F.substr("content", i * BLOCK_BYTES + 1, F.lit(BLOCK_BYTES)))
        found = files.select(F.col("path").alias("file"), F.posexplode(blocks).alias("block", "data")).mapInArrow(find, found_type)
    earlier = Window.partitionBy("file").orderBy("block")
    carried = F.coalesce(F.max(F.array_max("ends")).over(earlier.rowsBetween(Window.unboundedPreceding, -1)), F.lit(-1))
    is_last = F.lead("block").over(earlier).isNull()
    scanned = found.withColumns({"carried": carried, "is_last": is_last})
    # The end of the file closes an incomplete document.
    closing = F.when(F.col("is_last") & (F.coalesce(F.array_max("ends"), "carried") < F.col("after") - 1), F.array("after")).otherwise(
        F.array().cast("array<long>"))
    edges = F.concat(F.array("carried"), "ends", closing)
    return scanned.select("file", "after", edges.alias("edges")).select("file", "after", F.explode(F.transform(
        F.slice("edges", F.lit(2), F.size("edges") - 1), lambda end, i: F.struct((F.col("edges")[i] + 1).alias("start"), end.alias("end")))).alias("d")
    ).select("file", "d.start", (F.col("d.end") - F.col("d.start")).alias("n_tokens"), (F.col("d.end") < F.col("after")).alias("complete"))
