"""Near duplicates of documents, lines and vectors against brute force."""

from __future__ import annotations

import random

import numpy as np
import pytest

from lakeledger.llm import embeddings, jaccard
from lakeledger.llm.components import connected_components


def words(n, seed):
    draw = random.Random(seed)
    return ["".join(draw.choices("abcdefgh", k=5)) for _ in range(n)]


def shingles(text):
    own = (text or "").lower().split()
    return {tuple(own[i:i + 5]) for i in range(max(1, len(own) - 4))} if own else set()


def smallest_reachable(links, nodes):
    found = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(found[a], found[b])
            changed |= found[a] != low or found[b] != low
            found[a] = found[b] = low
    return found


def test_documents_link_at_four_fifths(documents, by_id):
    base = words(120, 1)
    copies = []
    for seed in range(30):  # a group of near copies, some of them too far from the first
        own, draw = list(base), random.Random(seed)
        for at in draw.sample(range(120), seed % 6):
            own[at] = f"new{seed}"
        copies.append(" ".join(own))
    texts = [*copies, " ".join(base), " ".join(base).upper(), "one two", "One  Two", "one", "", None, " \n", *(" ".join(words(50, s)) for s in range(9, 15))]
    sets = [shingles(t) for t in texts]
    links = [(i, j) for i in range(len(sets)) for j in range(i) if sets[i] and sets[j]
             and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j])]
    expected = smallest_reachable(links, range(len(sets)))
    found = by_id(jaccard.near_duplicates(documents(*texts)))
    assert {k: (r["n_shingles"], r["component_id"]) for k, r in found.items()} == {k: (len(sets[k]), expected[k]) for k in found}
    assert len(found) == len(texts)


def test_no_documents(documents):
    assert jaccard.near_duplicates(documents("x").filter("false")).count() == 0


def test_components_of_a_long_path(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, 101), (101, 100), (7, 7)]
    found = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(1, 41)}, 101: 100}


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def test_vectors_link_within_their_label(spark, by_id):
    random_ = np.random.default_rng(5)
    base = random_.standard_normal((6, 32))
    rows = [(i, (base[i % 6] + 0.1 * random_.standard_normal(32)).tolist(), i % 2) for i in range(120)]
    rows += [(120, rows[0][1], 0), (121, rows[0][1], 1), (122, rows[0][1], None), (123, None, 0), (124, [0.0] * 32, 0),
             (125, [float("nan")] * 32, 0), (126, [None] * 32, 0), (127, [1.0, 2.0], 0), (128, [2.0, 4.0], 0), (129, [], 0)]
    usable = {i: np.array(v) / np.linalg.norm(v) for i, v, label in rows if i < 122 or i in (127, 128)}
    labels = {i: label for i, _, label in rows}
    links = [(i, j) for i in usable for j in usable if j != i and labels[i] == labels[j] and len(usable[i]) == len(usable[j])
             and usable[i] @ usable[j] >= embeddings.COSINE]
    component = smallest_reachable(links, labels)
    found = by_id(embeddings.near_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")), "vec_id")
    assert len(found) == len(rows)
    linked = sum(r["n_links"] for r in found.values())
    assert 0.9 * len(links) <= linked <= len(links)
    assert all(found[i]["component_id"] == component[i] and found[i]["kept"] == (component[i] == i) for i in labels)


@pytest.mark.parametrize("tile", [4])
def test_large_buckets_are_compared_in_parts(spark, monkeypatch, tile):
    monkeypatch.setattr(embeddings, "TILE", tile)
    rows = [(i, [1.0, i / 10_000], 0) for i in range(30)]
    found = embeddings.near_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()
    assert {(r["n_links"], r["component_id"]) for r in found} == {(29, 0)}


def test_sets_apart_meet_few_of_the_largest_component(spark):
    columns = [f"0L as {s}" for s in jaccard.SIGNATURE]
    shared = spark.range(60).selectExpr("explode(array(7L, 8L)) as key", "id as set_id", "1.0D as weight")
    components = spark.range(1, 57).selectExpr("id as node", "0L as component")
    signatures = spark.range(60).selectExpr("id as set_id", "100L as n", *columns)
    pairs = jaccard._partners_in_largest(jaccard._apart(shared, components), signatures).collect()
    assert {p["b"] for p in pairs} == {57, 58, 59} and all(p["a"] < 57 for p in pairs)
    assert len(pairs) <= 3 * jaccard.PARTNERS
