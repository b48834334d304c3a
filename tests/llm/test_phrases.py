"""Collocations against n-grams counted one by one, on texts made up for the test."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pyarrow as pa

from lakeledger.llm import phrases

LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def expected_phrases(rows, min_count, top):
    """rows are (lang, text); returns (lang, rank, phrase, a, l, r, n, score)."""
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split("[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall("[^\x20\x09]+", piece)
            totals[lang] += len(words)
            counts[lang].update(tuple(words[i:i + n]) for n in range(1, 5) for i in range(len(words) - n + 1))
    out = []
    for lang, count in counts.items():
        frequent = {p: a for p, a in count.items() if len(p) > 1 and a >= min_count}
        scored = []
        for phrase, a in frequent.items():
            if any(len(q) > len(phrase) and 100 * b >= 80 * a
                   and any(q[i:i + len(phrase)] == phrase for i in range(len(q))) for q, b in frequent.items()):
                continue
            score, _, l, r = min((2_000_000 * a // (count[phrase[:k]] + count[phrase[k:]]), k, count[phrase[:k]], count[phrase[k:]])
                                 for k in range(1, len(phrase)))
            scored.append((-score, -a, " ".join(phrase).encode(), l, r))
        out += [(lang, rank, p.decode(), -a, l, r, totals[lang], -s) for rank, (s, a, p, l, r) in enumerate(sorted(scored)[:top], 1)]
    return sorted(out)


def test_phrases_equal_counts_by_hand(spark):
    draw = random.Random(2)
    words = [f"w{i}" for i in range(25)] + ["É", "New", "York", "x\x01y", " "]
    rows = []
    for i in range(120):
        text = ""
        for _ in range(draw.randint(0, 60)):
            text += draw.choice([*words, "New York", "new york City hall", "a b c d e"]) + draw.choice([" "] * 12 + [". ", ",", "\n", "\t ", " ; "])
        rows.append((draw.choice(["en", "fr", None, "und"]), text))
    rows += [rows[0]] * 40 + [("en", "same " * 3000), ("en", None), ("fr", ""), ("de", "..."), ("de", "few words"), (None, "new york" * 500)]
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "lang string, text string, n int, chunk string").repartition(4)
    for min_count, top in ((8, 2000), (3, 25)):
        found = sorted(tuple(r) for r in phrases.collocations(docs, min_count, top).collect())
        assert found == expected_phrases(rows, min_count, top)
        assert len(found) > 25


def test_no_phrases(spark):
    docs = spark.createDataFrame([("en", "a b"), ("en", None)], "lang string, text string")
    assert phrases.collocations(docs).count() == 0
    assert phrases.collocations(docs.filter("false")).count() == 0


def test_equal_passages_share_chunks():
    draw = random.Random(4)
    passage = " ".join(f"word{draw.randint(0, 10**6)}" for _ in range(400))
    row, chunks = phrases.parse(pa.array([f"one start {passage} one end", f"Another, {passage.upper()}. End"]))
    first, second = ({c for r, c in zip(row, chunks.to_pylist()) if r == i} for i in (0, 1))
    assert len(first & second) >= len(first) - 3
