"""Repeated passages against a table of all windows, on texts made up for the test."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from lakeledger.llm import repeats


def expected(texts):
    """(kept bytes, removed runs) of each text."""
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i:i + 200] for d in data for i in range(len(d) - 199))
    out = []
    for d in data:
        gone = np.zeros(len(d) + 2, dtype=bool)
        for i in range(len(d) - 199):
            if seen[d[i:i + 200]] > 1:
                gone[i + 1:i + 201] = True
        runs = int((gone[1:] & ~gone[:-1]).sum())
        out.append((bytes(b for b, g in zip(d, gone[1:]) if not g), runs))
    return out


def noise(n, seed, letters="abcdefghijklmnop é"):
    return "".join(random.Random(seed).choices(letters, k=n))


@pytest.fixture(scope="module")
def texts():
    passage, draw = noise(700, 1), random.Random(0)
    out = [noise(300, s) + passage + noise(250, s + 50) for s in range(2, 30)]  # one passage in many texts
    for s in range(20):  # near copies
        own = list(out[0])
        for _ in range(s % 7):
            own[draw.randrange(len(own))] = "#"
        out.append("".join(own))
    for cut in (198, 199, 200, 201, 260):  # around the shortest length, at other places
        out += [noise(90, cut) + passage[40:40 + cut], passage[-cut:] + noise(10, cut)]
    out += [noise(500, 99)] * 3 + ["=" * 199, "-" * 200, "*" * 201, "+" * 10_000, "ab" * 150, "", None, "short", "short", "é" * 100 + "è" * 100]
    out += [noise(1_300_000, 77) + passage[100:500], "x" + noise(1_300_000, 77)[500_000:1_200_000]]  # longer than a segment
    return out


def check(docs, texts, by_id):
    found = by_id(repeats.remove_repeats(docs))
    for i, (kept, runs) in enumerate(expected(texts)):
        result = found[i]["repeats"]
        assert (i, hashlib.sha256(result["kept"]).hexdigest(), len(result["spans"]) // 2) == (i, hashlib.sha256(kept).hexdigest(), runs)
    assert len(found) == len(texts)


def test_repeats_equal_all_windows(documents, texts, by_id):
    check(documents(*texts).repartition(5).selectExpr("*", "1 AS row", "2 AS spans", "3 AS doc"), texts, by_id)


def test_an_anchor_in_many_shards(documents, texts, by_id, monkeypatch):
    monkeypatch.setattr(repeats, "SHARD_BYTES", 1500)
    check(documents(*texts[:-2]).repartition(5), texts[:-2], by_id)


def test_no_texts(documents):
    assert repeats.remove_repeats(documents("x").filter("false")).count() == 0
    assert repeats.remove_repeats(documents(None, "", "x")).count() == 3


def test_suffixes_and_common_prefixes():
    for letters, n in (("ab", 900), ("a", 700), ("abcdefgh", 1200), ("abc", 1), ("ab", 7)):
        text = noise(n, n, letters) + noise(n, n, letters)[: n // 2]
        data = np.frombuffer(text.encode(), dtype=np.uint8)
        order, _ = repeats.suffix_array(data, len(data))
        assert order.tolist() == sorted(range(len(text)), key=lambda i: text[i:])
        order, begins = repeats.suffix_array(data, 200)
        shared = [0] + [next((k for k, (x, y) in enumerate(zip(text[a:], text[b:])) if x != y), min(len(text) - a, len(text) - b))
                        for a, b in zip(order, order[1:])]
        assert repeats.common_prefixes(data, order, begins, 200).tolist() == [min(s, 200) for s in shared]


def test_equal_windows_have_equal_anchors():
    passage = noise(400, 5)
    found = []
    for text in (noise(130, 6) + passage, "x" + passage + noise(77, 7)):
        (_, _, segment), = repeats.segments(pa.array([text]))
        at = len(text.encode()[:text.encode().index(passage.encode())])
        found.append(segment.anchors[at:at + len(passage.encode()) - 199].tolist())
    assert found[0] == found[1]
