"""Ranked search against scores worked out term by term, on texts made up for the test."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from lakeledger.llm import ranking

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected_ranks(docs, queries, top):
    """docs and queries are (id, text) rows; returns (query, rank, doc, score)."""
    counts = [(i, Counter(terms(t))) for i, t in docs]
    n = sum(1 for _, c in counts if c)
    total = sum(c.total() for _, c in counts)
    holding = Counter(t for _, c in counts for t in c)
    own = {}
    for i, text in queries:
        own.setdefault(i, set()).update(terms(text))
    out = []
    for query, wanted in own.items():
        scored = []
        for doc, c in counts:
            m = 10 + 90 * c.total() * n // max(total, 1)
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * holding[t] + 1)))
                        * (1_000_000_000 * c[t] // (1000 * c[t] + 8 * m)) for t in wanted if t in c)
            if score > 0:
                scored.append((-score, doc))
        out += [(query, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scored)[:top], 1)]
    return sorted(out)


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(5)
    vocabulary = [f"w{i}" for i in range(60)] + ["É", "Élan", "élan", "x1"]
    docs = [" ".join(draw.choices(vocabulary, weights=range(1, 65), k=draw.randint(1, 60))) for _ in range(150)]
    docs += [docs[3], docs[3].upper(), "", None, "...", "w1 " * 20_000, "Élan-élan_x1"]
    queries = [(i, " ".join(draw.choices(vocabulary, k=12))) for i in range(20)]
    queries += [(20, queries[0][1]), (21, ""), (22, None), (23, "unknown words"), (24, "w1"), (24, "w2, W2"), (None, "w5")]
    return docs, queries


def found(df):
    return sorted(((r["item_id"], r["rank"], r["doc_id"], r["score"]) for r in df.collect()), key=str)


def test_ranks_equal_scores_by_hand(spark, documents, texts, monkeypatch):
    docs, queries = texts
    items = spark.createDataFrame(queries, "item_id long, text string")
    expected = sorted(expected_ranks(list(enumerate(docs)), [q for q in queries if q[0] is not None], 10)
                      + expected_ranks(list(enumerate(docs)), [q for q in queries if q[0] is None], 10), key=str)
    table = documents(*docs).repartition(5).selectExpr("*", "1 AS query", "2 AS rank")
    assert found(ranking.rank_documents(table, items)) == expected
    monkeypatch.setattr(ranking, "BLOCK_TERMS", 40)
    assert found(ranking.rank_documents(table, items)) == expected


def test_nothing_to_rank(spark, documents):
    items = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert ranking.rank_documents(documents("a").filter("false"), items).count() == 0
    assert ranking.rank_documents(documents("a"), items.filter("false")).count() == 0
    assert ranking.rank_documents(documents(None, ""), items).count() == 0


def test_shared_sums_add_every_term_once():
    draw = np.random.default_rng(3)
    queries = [np.unique(draw.integers(0, 40, draw.integers(0, 25))) for _ in range(30)]
    graph = ranking.share_sums(queries, 40)
    assert graph.steps and len(graph.parts) < sum(map(len, queries))
    scores = draw.integers(0, 1000, (40, 7))
    place = np.indices(scores.shape).reshape(2, -1)
    totals = graph.totals(place[0], place[1], scores.ravel(), 7)
    assert totals.tolist() == [scores[q].sum(axis=0).tolist() for q in queries]
