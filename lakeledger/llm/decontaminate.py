"""Find and remove benchmark passages in training documents.

The benchmark's windows of 13 consecutive words (a shorter item is one window)
are normalised, hashed and broadcast. Every document is scanned once: its own
windows are looked up in the broadcast set, and each hit is verified word by
word. A broadcast holds at most ``MAX_WINDOWS`` windows; a larger benchmark is
applied in several such blocks, one scan each.

Defined results: null, empty and word-free texts have no words and no hits;
benchmark items without words match nothing; repeated items count once by id;
repeated document rows each get their own result.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeledger.llm.words import ALPHANUMERIC, LOWER, Words, hash_words, slices, windows
from lakeledger.session import materialize

WINDOW = 13
MAX_WINDOWS = 2_000_000
# A document is contaminated from one hit word in this many.
WORDS_PER_HIT = 20

_FOUND = "n_words long, spans array<long>, cuts array<long>, item_ids array<string>"


def _window_text(words: Words, first: int, size: int) -> bytes:
    return b" ".join(LOWER[words.data[words.starts[i]:words.ends[i]]].tobytes()
                     for i in range(first, first + size))


def _benchmark_windows(batches):
    for batch in batches:
        ids = batch.column(0).to_pylist()
        words = hash_words(batch.column(1), ALPHANUMERIC)
        out = []
        for row, item in enumerate(ids):
            first, last = words.rows[row], words.rows[row + 1]
            size = min(WINDOW, last - first)
            if size:
                out += [(item, int(size), _window_text(words, i, size)) for i in range(first, last - size + 1)]
        names = ["item_id", "size", "words"]
        columns = list(zip(*out)) or [[], [], []]
        types = [pa.string(), pa.int32(), pa.binary()]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)


class _Lookup:
    """The windows of one block, ready for scans."""

    FILTER_BITS = np.uint64((1 << 22) - 1)

    def __init__(self, rows):
        self.items: dict[bytes, set[str]] = defaultdict(set)
        by_size: dict[int, list[bytes]] = defaultdict(list)
        for item, size, words in rows:
            if words not in self.items:
                by_size[size].append(words)
            self.items[words].update([] if item is None else [item])
        self.hashes, self.filters = {}, {}
        for size, texts in by_size.items():
            found = hash_words(pa.array([t.decode() for t in texts]), ALPHANUMERIC)
            self.hashes[size] = np.unique(windows(found.hashes, size)[found.rows[:-1]])
            self.filters[size] = np.zeros(int(self.FILTER_BITS) + 1, dtype=bool)
            self.filters[size][self.hashes[size] & self.FILTER_BITS] = True

    def hits(self, words: Words):
        """Verified hits as (row, first word, size, items)."""
        for size, hashes in self.hashes.items():
            found = windows(words.hashes, size)
            maybe = np.flatnonzero(self.filters[size][found & self.FILTER_BITS])
            maybe = maybe[np.isin(found[maybe], hashes)]
            rows = np.searchsorted(words.rows, maybe, side="right") - 1
            for row, first in zip(rows.tolist(), maybe.tolist()):
                if first + size <= words.rows[row + 1]:
                    items = self.items.get(_window_text(words, first, size))
                    if items is not None:
                        yield row, first - int(words.rows[row]), size, items


def _merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for a, b in sorted(spans):
        if out and a <= out[-1][1]:
            out[-1] = (out[-1][0], max(b, out[-1][1]))
        else:
            out.append((a, b))
    return out


def _scan(texts: pa.Array, before: pa.Array, lookup: _Lookup) -> pa.Array:
    out = []
    earlier = before.to_pylist() if before.null_count < len(before) else None
    for first_row, part in slices(texts):
        words = hash_words(part, ALPHANUMERIC)
        spans, items = defaultdict(list), defaultdict(set)
        for row, start, size, found in lookup.hits(words):
            spans[row].append((start, start + size))
            items[row] |= found
        counts = np.diff(words.rows).tolist()
        for row, n in enumerate(counts):
            old = earlier[first_row + row] if earlier else None
            if old:
                spans[row] += list(zip(old["spans"][::2], old["spans"][1::2]))
                items[row] |= set(old["item_ids"])
            if row not in spans or not spans[row]:
                out.append((n, [], [], []))
                continue
            merged, base = _merged(spans[row]), int(words.rows[row])
            origin = int(words.starts[base]) if base < len(words.starts) else 0
            cuts = [int(x) - origin for a, b in merged
                    for x in (words.starts[base + a], words.ends[base + b - 1])]
            out.append((n, [x for span in merged for x in span], cuts, sorted(items[row])))
    columns = list(zip(*out)) or [[]] * 4
    longs = pa.list_(pa.int64())
    return pa.StructArray.from_arrays(
        [pa.array(columns[0], pa.int64()), pa.array(columns[1], longs), pa.array(columns[2], longs),
         pa.array(columns[3], pa.list_(pa.string()))], ["n_words", "spans", "cuts", "item_ids"])


def _blocks(benchmark: DataFrame, item_col: str, text_col: str):
    """The benchmark's windows in lists of at most ``MAX_WINDOWS``."""
    rows = benchmark.select(F.col(item_col).cast("string"), F.col(text_col)).mapInArrow(
        _benchmark_windows, "item_id string, size int, words binary").distinct()
    block = []
    for row in rows.toLocalIterator():
        block.append((row[0], row[1], bytes(row[2])))
        if len(block) == MAX_WINDOWS:
            yield block
            block = []
    yield block


def _scanner(spark: SparkSession, block: list) -> Column:
    shared = spark.sparkContext.broadcast(block)
    ready = {}

    @F.arrow_udf(_FOUND)
    def scan(texts: pa.Array, before: pa.Array) -> pa.Array:
        if not ready:
            ready["lookup"] = _Lookup(shared.value)
        return _scan(texts, before, ready["lookup"])

    return scan


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, text_col: str = "text",
                   item_col: str = "item_id", item_text_col: str = "text",
                   into: str = "benchmark_hits") -> DataFrame:
    """``docs`` with a struct column ``into``, which replaces one of that name:
    ``n_words``; ``spans``, the merged word ranges that hits cover, as start,
    end, start, end...; ``cuts``, the same ranges in bytes from the first word;
    and ``item_ids``, the sorted ids of the items found."""
    spark = docs.sparkSession
    out = docs.withColumn(into, F.lit(None).cast(f"struct<{', '.join(f.replace(' ', ':', 1) for f in _FOUND.split(', '))}>"))
    for n, block in enumerate(_blocks(benchmark, item_col, item_text_col)):
        out = materialize(out) if n else out
        out = out.withColumn(into, _scanner(spark, block)(F.col(text_col), F.col(into)))
    return out


def hit_words(hits: str) -> Column:
    """How many words of a document the hits cover."""
    return F.aggregate(F.transform(F.col(f"{hits}.spans"), lambda x, i: F.when(i % 2 == 0, -x).otherwise(x)),
                       F.lit(0).cast("long"), lambda total, x: total + x)


def is_contaminated(hits: str) -> Column:
    return (hit_words(hits) > 0) & (WORDS_PER_HIT * hit_words(hits) >= F.col(f"{hits}.n_words"))


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` without the contaminated documents; all others stay as they are."""
    name = "_hits"
    while name in docs.columns:
        name = f"_{name}"
    return benchmark_hits(docs, benchmark, text_col, into=name).filter(~is_contaminated(name)).drop(name)


def remove_passages(docs: DataFrame, benchmark: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with every benchmark passage cut out of its text; all rows stay."""
    name = "_hits"
    while name in docs.columns:
        name = f"_{name}"

    @F.arrow_udf("string")
    def cut(texts: pa.Array, cuts: pa.Array) -> pa.Array:
        out = []
        for text, spans in zip(texts.to_pylist(), cuts.to_pylist()):
            if spans:
                data = text.encode()
                origin = int(hash_words(pa.array([text]), ALPHANUMERIC).starts[0])
                edges = [0, *(origin + x for x in spans), len(data)]
                text = b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2])).decode()
            out.append(text)
        return pa.array(out, pa.string())

    found = benchmark_hits(docs, benchmark, text_col, into=name)
    return found.withColumn(text_col, cut(F.col(text_col), F.col(f"{name}.cuts"))).drop(name)


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Contamination of every document by the benchmark table."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    hits = benchmark_hits(docs, spark.read.parquet(f"{folder}/benchmark.parquet"), into="hits")
    return hits.select(
        "doc_id", F.col("hits.n_words").alias("n_words"), hit_words("hits").alias("n_hit"),
        F.size("hits.item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("hits.item_ids", ","), 256).alias("items_sha256"),
        is_contaminated("hits").alias("contaminated"))
