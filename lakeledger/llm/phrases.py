"""Find phrases whose words stand together far more often than apart.

Texts repeat themselves, so n-grams are counted in each distinct passage once.
Every text is parsed into chunks that begin at trigger words (chosen by the word's
hash), which equal passages share wherever they stand. A chunk also holds the
first words of the next one, so that every n-gram lies whole in the chunk in which it
starts, and only there it counts. Distinct chunks and how often they were parsed
make up a dictionary; n-grams are counted in it, weighted by those frequencies.

Words and word pairs are counted first. A longer phrase is frequent only if all
pairs in it are, so a bitmap of frequent pairs, of fixed size, leaves few n-grams
to count by their text. The bitmap may let rare ones through, never drops a frequent
one, and final counts are exact; with very many frequent pairs it only saves less.

Defined results: null texts are empty, a null language counts as ``und``, repeated
rows count as often as they stand there.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeledger.llm.frequent import COUNTS, FrequentHashes, frequent_hashes, packed_counts, range_bits
from lakeledger.llm.words import LOWER, SPACED, hash_words, slices, text_bytes, windows
from lakeledger.session import materialize

MAX_WORDS = 4
MIN_COUNT = 30
TOP = 2000
# A longer phrase replaces one inside it from this share of its occurrences, in per cent.
ABSORBED = 80
# One word in this many starts a chunk.
TRIGGER = np.uint64(16)
SLICE_BYTES = 1 << 24
# First level of the ranking: parts that a language's phrases are dealt to.
PARTS = 64

SPACE, TAB, NEWLINE = 32, 9, 10
PIECE_END = np.zeros(256, dtype=bool)
PIECE_END[[10, 11, 12, 13, *b".,;:!?"]] = True
WORD = SPACED & ~PIECE_END


def _expand(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers of all ranges that begin at ``starts`` and have ``sizes`` members."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + sizes, sizes)


def _strings(data: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Consecutive pieces of ``data`` as an Arrow string column."""
    offsets = np.append(0, np.cumsum(sizes)).astype(np.int64)
    return pa.LargeStringArray.from_buffers(len(sizes), pa.py_buffer(offsets), pa.py_buffer(data)).cast(pa.string())


def parse(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """The chunks of every text, as (row, chunk). In a chunk, words are lower-cased; a
    space follows each, but a newline the last of a piece, and a tab the last
    that is the chunk's own."""
    words = hash_words(texts, WORD)
    n = len(words.starts)
    if not n:
        return np.zeros(0, np.int64), pa.array([], pa.string())
    row = np.repeat(np.arange(len(texts)), np.diff(words.rows))
    piece = row + np.searchsorted(np.flatnonzero(PIECE_END[words.data]), words.starts)
    joined = np.append(piece[1:] == piece[:-1], np.zeros(MAX_WORDS, dtype=bool))  # with the next word
    begins = words.hashes % TRIGGER == 0
    begins[words.rows[:-1][words.rows[:-1] < n]] = True
    first = np.flatnonzero(begins)
    last = np.append(first[1:], n) - 1
    more, near = np.zeros(len(first), dtype=np.int64), np.ones(len(first), dtype=bool)
    for k in range(MAX_WORDS - 1):
        near &= joined[last + k]
        more += near
    size = last - first + 1 + more
    word = _expand(first, size)
    after = np.where(joined[word], SPACE, NEWLINE).astype(np.uint8)
    at_end = np.cumsum(size) - 1
    after[at_end[more > 0]] = SPACE
    after[(at_end - more)[more > 0]] = TAB
    length = (words.ends - words.starts)[word] + 1
    data = LOWER[words.data[np.minimum(_expand(words.starts[word], length), len(words.data) - 1)]]
    data[np.cumsum(length) - 1] = after
    return row[first], _strings(data, np.add.reduceat(length, at_end - size + 1))


def _parse_all(batches):
    for batch in batches:
        for at, part in slices(batch.column(1), SLICE_BYTES // 4):
            row, chunks = parse(part)
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(at + row)), chunks], ["lang", "chunk"])


def dictionary(docs: DataFrame, text_col: str, lang_col: str) -> DataFrame:
    """Distinct chunks of every language and how often each was parsed."""
    texts = docs.select(F.coalesce(lang_col, F.lit("und")).alias("lang"), F.col(text_col).alias("text"))
    return (texts.mapInArrow(_parse_all, "lang string, chunk string").groupBy("lang", "chunk")
            .agg(F.count("*").alias("n")).withColumn("key", F.xxhash64("lang")))


class Ngrams:
    """The n-grams of a batch of chunks, as hashes that differ between languages."""

    def __init__(self, chunks: pa.Array, keys: np.ndarray, times: np.ndarray):
        words = self.words = hash_words(chunks, SPACED)
        data, offsets = text_bytes(chunks)
        self.row = np.repeat(np.arange(len(chunks)), np.diff(words.rows))
        self.times = times[self.row]
        self.key = keys.view(np.uint64)[self.row]
        self.piece = self.row + np.searchsorted(np.flatnonzero(data == NEWLINE), words.starts)
        tabs = np.flatnonzero(data == TAB)
        self.own = np.searchsorted(tabs, words.starts) == np.searchsorted(tabs, offsets[:-1])[self.row]

    def of_size(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes by first word, and which of them are n-grams of one piece."""
        hashes = windows(self.words.hashes, size)
        return hashes ^ self.key[:len(hashes)], self.piece[:len(hashes)] == self.piece[size - 1:]

    def texts(self, first: np.ndarray, size: int) -> pa.Array:
        starts, ends = self.words.starts[first], self.words.ends[first + size - 1]
        data = self.words.data[_expand(starts, ends - starts)]
        data[data == TAB] = SPACE
        return _strings(data, ends - starts)


def _ngrams(batches):
    """Batches of (lang, chunk, n, key) rows joined to large ones."""
    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += batch.nbytes
        if size >= SLICE_BYTES:
            yield _joined(held)
            held, size = [], 0
    if held:
        yield _joined(held)


def _joined(batches: list[pa.RecordBatch]) -> tuple[pa.Array, Ngrams]:
    table = pa.Table.from_batches(batches).combine_chunks()
    lang, chunk, n, key = (c.combine_chunks() if isinstance(c, pa.ChunkedArray) else c for c in table.columns)
    return lang, Ngrams(chunk, key.to_numpy(), n.to_numpy())


def _counted(hashes: np.ndarray, times: np.ndarray):
    """Sorted distinct hashes and their counts; most chunks occur once and need no weights."""
    once = times == 1
    yield np.unique(hashes[once], return_counts=True)
    order = np.argsort(hashes[~once])
    found, first = np.unique(hashes[~once][order], return_index=True)
    if len(found):
        yield found, np.add.reduceat(times[~once][order], first)


def frequent_pairs(chunks: DataFrame, min_count: int) -> FrequentHashes:
    """All words and pairs that occur ``min_count`` times, and perhaps some others."""
    n_bits = range_bits(chunks.count() * int(TRIGGER))

    def count(batches):
        for _, grams in _ngrams(batches):
            for size in (1, 2):
                hashes, whole = grams.of_size(size)
                use = whole & grams.own[:len(hashes)]
                for found, n in _counted(hashes[use], grams.times[:len(hashes)][use]):
                    yield packed_counts(found, n, n_bits)

    return frequent_hashes(chunks.mapInArrow(count, COUNTS), n_bits, min_count)


def phrase_counts(chunks: DataFrame, min_count: int) -> DataFrame:
    """Occurrences ``a`` of each phrase of up to four words that occurs ``min_count`` times:
    (lang, words, phrase, a). The empty phrase has the number of all words."""
    shared = chunks.sparkSession.sparkContext.broadcast(frequent_pairs(chunks, min_count))

    def count(batches):
        frequent = shared.value

        def rows(lang, words, phrases, n):
            return pa.RecordBatch.from_arrays([lang, pa.array(np.full(len(n), words, np.int32)), phrases, pa.array(n.astype(np.int64))],
                                              ["lang", "words", "phrase", "a"])

        for lang, grams in _ngrams(batches):
            total = np.bincount(grams.row[grams.own], weights=grams.times[grams.own], minlength=len(lang))
            by_lang = pa.table({"lang": lang, "n": total}).group_by("lang").aggregate([("n", "sum")])
            yield rows(by_lang["lang"].combine_chunks(), 0, pa.array([""] * len(by_lang), pa.string()), by_lang["n_sum"].to_numpy())
            pair = None
            for size in range(1, MAX_WORDS + 1):
                hashes, use = grams.of_size(size)
                if size <= 2:
                    use &= frequent.has(hashes)
                    pair = use.copy()
                else:
                    for k in range(size - 1):
                        use &= pair[k:k + len(use)]
                first = np.flatnonzero(use & grams.own[:len(use)])
                found = np.unique(hashes[first])
                place = np.searchsorted(found, hashes[first])
                sample = np.zeros(len(found), dtype=np.int64)
                sample[place] = first
                n = np.bincount(place, weights=grams.times[first], minlength=len(found))
                yield rows(lang.take(pa.array(grams.row[sample])), size, grams.texts(sample, size), n)

    counted = chunks.mapInArrow(count, "lang string, words int, phrase string, a long")
    return (counted.groupBy("lang", "words", "phrase").agg(F.sum("a").alias("a"))
            .filter((F.col("a") >= min_count) | (F.col("words") == 0)))


def collocations(docs: DataFrame, min_count: int = MIN_COUNT, top: int = TOP, text_col: str = "text",
                 lang_col: str = "lang") -> DataFrame:
    """The ``top`` phrases of two to four words of each language: ``rank``, ``phrase``, its
    occurrences ``a``, those of its two parts ``l`` and ``r`` at the weakest cut, all words
    ``n``, and ``score``, 1,000,000 for words that never stand apart.

    A phrase is left out if a longer frequent one holds most of its occurrences."""
    counts = materialize(phrase_counts(materialize(dictionary(docs, text_col, lang_col)), min_count))
    phrases = counts.filter("words > 1")
    part = counts.filter("words > 0").select("lang", "phrase", "a")
    cuts = phrases.select("*", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k")).select(
        "*", F.expr("substring_index(phrase, ' ', k)").alias("left_part"),
        F.expr("substring_index(phrase, ' ', k - words)").alias("right_part"))
    scored = (cuts.join(part.select("lang", F.col("phrase").alias("left_part"), F.col("a").alias("l")), ["lang", "left_part"])
              .join(part.select("lang", F.col("phrase").alias("right_part"), F.col("a").alias("r")), ["lang", "right_part"])
              .withColumn("score", F.expr("(CAST(a AS DECIMAL(20, 0)) * 2000000) DIV (l + r)"))
              .groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")))
    inner = phrases.filter("words > 2").select(
        "lang", "a", "phrase", "words", F.explode(F.expr("sequence(2, words - 1)")).alias("size")).select(
        "lang", "a", F.explode(F.expr(
            "transform(sequence(1, words - size + 1), i -> array_join(slice(split(phrase, ' '), i, size), ' '))")).alias("phrase"))
    holder = inner.groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    kept = (scored.join(holder, ["lang", "phrase"], "left")
            .filter(F.col("longer").isNull() | (100 * F.col("longer").cast("decimal(20, 0)") < ABSORBED * F.col("a").cast("decimal(20, 0)")))
            .select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score"))
    order = F.col("score").desc(), F.col("a").desc(), F.col("phrase")
    in_part = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(PARTS))).orderBy(*order)
    best = kept.withColumn("rank", F.row_number().over(in_part)).filter(F.col("rank") <= top)
    best = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).filter(F.col("rank") <= top)
    totals = counts.filter("words = 0").select("lang", F.col("a").alias("n"))
    return best.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The strongest phrases of every language in the documents."""
    return collocations(spark.read.parquet(f"{folder}/documents.parquet"))
