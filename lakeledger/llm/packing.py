"""Pack documents into fixed-length token sequences with a controlled mixture.

Sources queue their documents and are served by deficit round-robin. Each
window of 4096 tokens credits every source its share; a source spends credit on
whole documents and carries what is left to the next window. So a document's
turn is the window in which its source's credit first covers all of the
source's tokens up to the document's end. That is arithmetic on running token
counts, which tasks carry on from one another, and no task replays the queues.

Documents in turn order form stretches of about a million tokens. A stretch is
cut into sequences, and only its last one has padding. The default target is
each source's share of all tokens, so that all queues end together.

Defined results: null and empty texts are one end token; a null source is a
source of its own; repeated rows are packed as often as they occur.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeledger.llm.tokens import tokenizer_file, word_encoder
from lakeledger.llm.words import slices
from lakeledger.session import materialize

SEQUENCE = 4096
END = 2
WINDOWS_PER_STRETCH = 256
TOKENIZE_BYTES = 1 << 23


def _tokenize(tokenizer):
    """Ids of each document (16 bits each), and the tokens of its source before
    it in the same task."""
    def run(batches):
        encoder, task, before = word_encoder(tokenizer.value), TaskContext.get().partitionId(), {}
        for batch in batches:
            sources = batch.column(2).to_pylist()
            for first, texts in slices(batch.column(1), TOKENIZE_BYTES):
                ids, edges = encoder.encode(texts)
                rows = []
                for source, a, b in zip(sources[first:], edges[:-1].tolist(), edges[1:].tolist()):
                    own = np.append(ids[a:b], END).astype(np.uint16)
                    rows.append((source, task, before.get(source, 0), len(own), own.tobytes()))
                    before[source] = rows[-1][2] + len(own)
                columns = list(zip(*rows))
                kinds = (pa.string(), pa.int32(), pa.int64(), pa.int64(), pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(texts)), *(pa.array(c, k) for c, k in zip(columns, kinds))],
                    ["doc_id", "source", "task", "before", "n", "ids"])

    return run


def _pack(batches):
    """Cut the documents of each stretch, in order, into sequences."""
    stretch, at = None, 0
    for batch in batches:
        rows = []
        for doc_id, own, packed in zip(*(batch.column(i).to_pylist() for i in range(3))):
            if own != stretch:
                stretch, at = own, 0
            ids = np.frombuffer(packed, dtype=np.uint16).astype("<u4")
            start = 0
            while start < len(ids):
                length = min(len(ids) - start, SEQUENCE - at % SEQUENCE)
                rows.append((doc_id, start, length, zlib.crc32(ids[start:start + length]), len(ids),
                             (stretch << 32) + at // SEQUENCE, at % SEQUENCE))
                start, at = start + length, at + length
        columns = list(zip(*rows)) or [[]] * 7
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns],
                                         ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"])


def pack(docs: DataFrame, shares: dict[str, float] | None = None, tokenizer_dir: str | None = None) -> DataFrame:
    """One row per piece of a document: where it starts there, its length and
    checksum, and its sequence and offset. ``shares`` gives sources their target
    proportions; sources it leaves out keep their natural ones."""
    spark = docs.sparkSession
    tokenizer = spark.sparkContext.broadcast(tokenizer_file(tokenizer_dir))
    tokens = materialize(docs.select("doc_id", "text", "source").mapInArrow(
        _tokenize(tokenizer), "doc_id long, source string, task int, before long, n long, ids binary"))
    totals = tokens.groupBy("source", "task").agg(F.sum("n").alias("tokens"))
    source, everything = Window.partitionBy("source"), totals.agg(F.sum("tokens")).first()[0] or 1
    share = F.sum("tokens").over(source) / F.lit(everything)
    if shares:
        given = F.create_map(*(F.lit(x) for pair in shares.items() for x in pair))
        share = F.coalesce(given[F.col("source")], share)
    carried = materialize(totals.select(
        F.col("source").alias("of"), F.col("task").alias("by"), share.alias("share"),
        (F.sum("tokens").over(source.orderBy("task")) - F.col("tokens")).alias("carried")))
    served = F.col("carried") + F.col("before") + F.col("n")
    turn = F.floor((served - 1) / (F.col("share") * SEQUENCE))
    return (tokens.join(carried, F.col("source").eqNullSafe(F.col("of")) & (F.col("task") == F.col("by")))
            .select("doc_id", F.floor(turn / WINDOWS_PER_STRETCH).alias("stretch"), "ids", turn.alias("turn"), "source",
                    served.alias("served"))
            .repartition("stretch").sortWithinPartitions("stretch", "turn", "source", "served", "doc_id")
            .select("doc_id", "stretch", "ids")
            .mapInArrow(_pack, "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
                               "sequence_id long, offset long"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed in their natural mixture of sources."""
    return pack(spark.read.parquet(f"{folder}/documents.parquet"))
