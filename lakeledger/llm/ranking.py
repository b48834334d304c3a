"""Rank all documents for many queries at once, adding up shared terms only once.

A document's score for a query is the sum, over the query's terms that it holds,
of the term's weight times its damped frequency, in whole numbers (BM25 with
k1 = 0.8 and b = 0.9). Queries share many terms, so sets of terms that several
queries have in common are mined first. They form a graph in which every node is
the sum of two earlier ones. For each slice of documents the terms' scores are
filled in, every node is added up once, and a query is the sum of the few nodes
that cover it.

Documents are scanned twice, for the counts of the queries' terms and for the
scores, and are never shuffled. Queries are handled in blocks of at most
``BLOCK_TERMS`` terms, each with its own two scans, so what is sent to the tasks is bounded.
Terms are told apart by 64-bit hashes.

Defined results: null and term-free texts match nothing; query rows that share an
id, null included, are one query with the terms of all; repeated document rows are
ranked each on its own, those without an id after equals.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeledger.llm.words import ALPHANUMERIC, Words, hash_words, slices
from lakeledger.session import materialize

TOP = 10
BLOCK_TERMS = 100_000
# Pairs of nodes are looked for among this many neighbours in order of use.
NEIGHBOURS = 8
SLICE_BYTES = 1 << 19
# First level of the ranking: parts that a query's candidates are dealt to.
PARTS = 64
NO_ID = (1 << 63) - 1


@dataclass
class SharedSums:
    """Nodes below ``n_terms`` are terms. Each step adds the nodes ``left`` and
    ``right`` into consecutive new ones. Query ``q`` is the sum of
    ``parts[starts[q]:starts[q + 1]]``."""

    n_terms: int
    steps: list[tuple[np.ndarray, np.ndarray]]
    parts: np.ndarray
    starts: np.ndarray

    @property
    def n_nodes(self) -> int:
        return self.n_terms + sum(len(left) for left, _ in self.steps)

    def totals(self, terms: np.ndarray, columns: np.ndarray, scores: np.ndarray, width: int) -> np.ndarray:
        """Query totals, one column for each document, from the scores of terms in documents."""
        sums = np.zeros((self.n_nodes, width), dtype=np.int64)
        sums[terms, columns] = scores
        at = self.n_terms
        for left, right in self.steps:
            np.add(sums[left], sums[right], out=sums[at:at + len(left)])
            at += len(left)
        out = np.zeros((len(self.starts) - 1, width), dtype=np.int64)
        filled = np.flatnonzero(np.diff(self.starts))
        if len(filled):
            out[filled] = np.add.reduceat(sums[self.parts], self.starts[filled], axis=0)
        return out


def _neighbours(query: np.ndarray, node: np.ndarray, n_nodes: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pairs of nodes that stand near each other in a query when its nodes are
    sorted by how many queries use them: (query, lower node, higher node)."""
    use = np.bincount(node, minlength=n_nodes)
    order = np.lexsort((node, -use[node], query))
    query, node = query[order], node[order]
    found = []
    for step in range(1, min(NEIGHBOURS, len(node) - 1) + 1):
        same = (query[step:] == query[:-step]) & (use[node[step:]] > 1)
        a, b = node[:-step][same], node[step:][same]
        found.append((query[step:][same], np.minimum(a, b), np.maximum(a, b)))
    return tuple(np.concatenate(c) for c in zip(*found)) if found else (np.zeros(0, np.int64),) * 3


def share_sums(queries: list[np.ndarray], n_terms: int) -> SharedSums:
    """Mine pairs of nodes that at least two queries share, most shared first, and
    put a new node in their place, until no pair is shared."""
    query = np.repeat(np.arange(len(queries)), [len(q) for q in queries])
    node = np.concatenate(queries).astype(np.int64) if queries else np.zeros(0, np.int64)
    steps, n_nodes = [], n_terms
    while True:
        of, low, high = _neighbours(query, node, n_nodes)
        pairs, place, shared = np.unique(low * n_nodes + high, return_inverse=True, return_counts=True)
        new_node = np.full(len(pairs), -1, dtype=np.int64)
        taken, chosen = np.zeros(n_nodes, dtype=bool), []
        for pair in np.argsort(-shared, kind="stable"):
            if shared[pair] < 2:
                break
            a, b = divmod(int(pairs[pair]), n_nodes)
            if not (taken[a] or taken[b]):
                taken[a] = taken[b] = True
                new_node[pair] = n_nodes + len(chosen)
                chosen.append((a, b))
        if not chosen:
            break
        used = new_node[place] >= 0
        gone = np.concatenate([of[used] * n_nodes + low[used], of[used] * n_nodes + high[used]])
        stay = ~np.isin(query * n_nodes + node, gone)
        query = np.concatenate([query[stay], of[used]])
        node = np.concatenate([node[stay], new_node[place][used]])
        left, right = np.array(chosen, dtype=np.int64).T
        steps.append((left, right))
        n_nodes += len(chosen)
    order = np.lexsort((node, query))
    return SharedSums(n_terms, steps, node[order], np.searchsorted(query[order], np.arange(len(queries) + 1)))


class Terms:
    """Where the terms of a block of queries occur in documents."""

    FILTER_BITS = np.uint64((1 << 20) - 1)

    def __init__(self, hashes: np.ndarray):
        self.hashes = hashes
        self.filter = np.zeros(int(self.FILTER_BITS) + 1, dtype=bool)
        self.filter[hashes & self.FILTER_BITS] = True

    def counts(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(row, term, occurrences) for each term that a row holds."""
        maybe = np.flatnonzero(self.filter[words.hashes & self.FILTER_BITS])
        place = np.searchsorted(self.hashes, words.hashes[maybe])
        place[place == len(self.hashes)] = 0
        hit = self.hashes[place] == words.hashes[maybe]
        rows = np.searchsorted(words.rows, maybe[hit], side="right") - 1
        found, times = np.unique(rows * len(self.hashes) + place[hit], return_counts=True)
        return found // len(self.hashes), found % len(self.hashes), times


def _term_counts(docs: DataFrame, text_col: str, terms: Terms) -> tuple[int, int, np.ndarray]:
    """Documents with terms, all their terms, and how many documents hold each query term."""
    shared = docs.sparkSession.sparkContext.broadcast(terms)

    def count(batches):
        terms = shared.value
        holding, totals = np.zeros(len(terms.hashes), dtype=np.int64), np.zeros(2, dtype=np.int64)
        for batch in batches:
            for _, part in slices(batch.column(0)):
                words = hash_words(part, ALPHANUMERIC)
                sizes = np.diff(words.rows)
                totals += np.count_nonzero(sizes), sizes.sum()
                holding += np.bincount(terms.counts(words)[1], minlength=len(holding))
        found = np.flatnonzero(holding)
        yield pa.RecordBatch.from_arrays([pa.array(np.append([-2, -1], found)), pa.array(np.append(totals, holding[found]))],
                                         ["term", "n"])

    counted = docs.select(text_col).mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n")).collect()
    by_term = np.zeros(len(terms.hashes) + 2, dtype=np.int64)
    for term, n in counted:
        by_term[term] = n
    return int(by_term[-2]), int(by_term[-1]), by_term[:-2]


def _kept(query: np.ndarray, doc: np.ndarray, score: np.ndarray, top: int) -> np.ndarray:
    """Positions of each query's ``top`` best documents, equal scores by document id."""
    order = np.lexsort((doc, -score, query))
    first = np.searchsorted(query[order], query[order])
    return order[np.arange(len(order)) - first < top]


def _rank_block(docs: DataFrame, id_col: str, text_col: str, texts: list[str], top: int) -> DataFrame:
    """The best documents of each task for a block of queries: (query, doc_id, score)."""
    words = hash_words(pa.array(texts, pa.string()), ALPHANUMERIC)
    terms = Terms(np.unique(words.hashes))
    n_docs, n_all, holding = _term_counts(docs, text_col, terms)
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) for df in holding.tolist()], dtype=np.int64)
    own = [np.unique(np.searchsorted(terms.hashes, words.hashes[a:b])) for a, b in zip(words.rows, words.rows[1:])]
    graph = share_sums([q[holding[q] > 0] for q in own], len(terms.hashes))
    shared = docs.sparkSession.sparkContext.broadcast((terms, weights, graph))

    def rank(batches):
        terms, weights, graph = shared.value
        best = [np.zeros(0, dtype=np.int64)] * 3
        least = np.ones(len(graph.starts) - 1, dtype=np.int64)
        for batch in batches:
            ids = batch.column(0).fill_null(NO_ID).to_numpy()
            for first, part in slices(batch.column(1), SLICE_BYTES):
                words = hash_words(part, ALPHANUMERIC)
                rows, found, times = terms.counts(words)
                damping = 100 - 90 + 90 * np.diff(words.rows) * n_docs // max(n_all, 1)
                scores = weights[found] * (1_000_000_000 * times // (1000 * times + 8 * damping[rows]))
                held, columns = np.unique(rows, return_inverse=True)
                totals = graph.totals(found, columns, scores, len(held))
                query, column = np.nonzero(totals >= least[:, None])
                if len(query):
                    new = query, ids[first + held[column]], totals[query, column]
                    best = [np.concatenate(c) for c in zip(best, new)]
                    keep = _kept(*best, top)
                    best = [c[keep] for c in best]
                    size = np.bincount(best[0], minlength=len(least))
                    worst = np.full(len(least), np.iinfo(np.int64).max)
                    np.minimum.at(worst, best[0], best[2])
                    least = np.where(size >= top, worst, 1)
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in best], ["query", "doc_id", "score"])

    numbered = docs.select(F.col(id_col).cast("long"), text_col)
    return numbered.mapInArrow(rank, "query long, doc_id long, score long")


def _blocks(queries: DataFrame, id_col: str, text_col: str):
    """Queries in lists of (id, text) with at most about ``BLOCK_TERMS`` terms."""
    merged = queries.groupBy(F.col(id_col).alias("id")).agg(F.concat_ws("\n", F.collect_list(text_col)).alias("text"))
    block, size = [], 0
    for row in merged.toLocalIterator():
        n_terms = len(row["text"]) // 2 + 1
        if block and size + n_terms > BLOCK_TERMS:
            yield block
            block, size = [], 0
        block.append((row["id"], row["text"]))
        size += n_terms
    yield block


def rank_documents(docs: DataFrame, queries: DataFrame, top: int = TOP, id_col: str = "doc_id", text_col: str = "text",
                   query_id_col: str = "item_id", query_text_col: str = "text") -> DataFrame:
    """The ``top`` documents with the highest score above 0 for each query: the
    query's id, ``rank`` from 1, ``doc_id`` and ``score``; equal scores by ascending id."""
    spark = docs.sparkSession
    order = F.col("score").desc(), F.col("doc_id")
    results = []
    for block in _blocks(queries, query_id_col, query_text_col):
        found = materialize(_rank_block(docs, id_col, text_col, [text for _, text in block], top))
        in_part = Window.partitionBy("query", F.pmod(F.xxhash64("doc_id"), F.lit(PARTS))).orderBy(*order)
        found = found.withColumn("rank", F.row_number().over(in_part)).filter(F.col("rank") <= top)
        found = found.withColumn("rank", F.row_number().over(Window.partitionBy("query").orderBy(*order)))
        names = spark.createDataFrame([(n, query_id) for n, (query_id, _) in enumerate(block)],
                                      f"query long, id {queries.schema[query_id_col].dataType.simpleString()}")
        results.append(found.filter(F.col("rank") <= top).join(names, "query").select(
            F.col("id").alias(query_id_col), "rank", F.nullif("doc_id", F.lit(NO_ID)).alias("doc_id"), "score"))
    out = results[0]
    for more in results[1:]:
        out = out.unionByName(more)
    return out


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best documents for every benchmark item."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return rank_documents(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
