"""Find credentials in documents, linking parts that are weak alone.

Assignments to secret names, access key ids and long hexadecimal values are
reported wherever they stand. Three other kinds are weak: account names,
random-looking tokens and service addresses. An interval join within each
document links every secret with all identifiers and endpoints at most ``REACH``
characters away in the same scope (text between blank lines), and a weak part is
reported only if such a link includes it.

A text is scanned whole. Null and empty texts have no spans; repeated rows each
get their own result.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

REACH = 300

ASSIGN = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.ASCII | re.IGNORECASE)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}")
ACCOUNT = re.compile(r"""(?<![A-Za-z0-9])(?:user(?:name)?|login|account|client_?id|access_?key(?:_?id)?)"""
                     r"""["']?\x20*[:=]\x20*["']?[A-Za-z0-9@._-]+""", re.ASCII | re.IGNORECASE)
RANDOM = re.compile(r"(?<![A-Za-z0-9+/_=-])(?=[^\s]{0,39}[0-9])[A-Za-z0-9+/_-]{32,}={0,2}")
ENDPOINT = re.compile(r"""(?:https?|ftps?|sftp|ssh|postgres(?:ql)?|mysql|mongodb(?:\+srv)?|redis|amqps?|s3)://[^\s"'<>]+""")
BLANK_LINE = re.compile(r"\n[ \t\r]*\n")

# In the order that breaks ties between spans that start together.
BASE_KINDS = ("assign", "access", "hex")
KINDS = (*BASE_KINDS, "account", "random", "endpoint")
SECRETS, IDENTIFIERS, ENDPOINTS = {"assign", "hex", "random"}, {"access", "account"}, {"endpoint"}

Span = tuple[int, int, int]  # start, position in KINDS, end


def base_spans(text: str) -> list[Span]:
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if m.end(1) - m.start(1) >= 6]
    found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if m.end() - m.start() >= 20]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return sorted(found)


def _looks_random(token: str) -> bool:
    return any(c.islower() for c in token) and any(c.isupper() for c in token)


def weak_spans(text: str, base: list[Span]) -> list[Span]:
    """Weak parts that no base span already covers."""
    found = [(m.start(), 3, m.end()) for m in ACCOUNT.finditer(text)]
    found += [(m.start(), 4, m.end()) for m in RANDOM.finditer(text) if _looks_random(m[0])]
    found += [(m.start(), 5, m.end()) for m in ENDPOINT.finditer(text)]
    if not found or not base:
        return found
    starts = np.array([s for s, _, _ in base])
    reach = np.maximum.accumulate([e for _, _, e in base])
    before = np.searchsorted(starts, [e for _, _, e in found]) - 1  # the last base span starting before its end
    return [span for span, b in zip(found, before) if b < 0 or reach[b] <= span[0]]


def _in_reach(spans: np.ndarray, others: np.ndarray, scopes: np.ndarray) -> np.ndarray:
    """Which spans have one of the others in reach and scope. Both are (start,
    end) rows sorted by start."""
    if not len(others):
        return np.zeros(len(spans), dtype=bool)
    scope = np.searchsorted(scopes, others[:, 0])
    own = np.searchsorted(scopes, spans[:, 0])
    # Others of the scope that start early enough; the furthest end among them decides.
    first = np.searchsorted(scope, own)
    last = np.minimum(np.searchsorted(scope, own, side="right"), np.searchsorted(others[:, 0], spans[:, 1] + REACH, side="right"))
    # A scope's number lifts its ends above those of all earlier scopes.
    lift = int(others[:, 1].max()) + 1
    reach = np.maximum.accumulate(others[:, 1] + scope * lift)[last - 1] - own * lift
    return (last > first) & (reach >= spans[:, 0] - REACH)


def linked(text: str, base: list[Span], weak: list[Span]) -> tuple[list[Span], int]:
    """The weak spans that belong to a credential, and how many secrets have a
    complementary part."""
    spans = sorted([*base, *weak])
    group = lambda kinds: [s for s in spans if KINDS[s[1]] in kinds]
    edges = lambda group: np.array([(a, b) for a, _, b in group], dtype=np.int64).reshape(-1, 2)
    secrets, scopes = group(SECRETS), np.array([m.start() for m in BLANK_LINE.finditer(text)])
    keep, complete = set(), np.zeros(len(secrets), dtype=bool)
    for parts in (group(IDENTIFIERS), group(ENDPOINTS)):
        complete |= _in_reach(edges(secrets), edges(parts), scopes)
        keep |= {p for p, ok in zip(parts, _in_reach(edges(parts), edges(secrets), scopes).tolist()) if ok}
    keep |= {s for s, ok in zip(secrets, complete.tolist()) if ok}
    return [s for s in weak if s in keep], int(complete.sum())


def _listed(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


_FOUND = "n_assign long, n_access long, n_hex long, n_credentials long, base string, spans string"


def _scan(texts: pa.Array) -> pa.Array:
    out = []
    for text in texts:
        text = text.as_py() or ""
        base = base_spans(text)
        weak, complete = weak_spans(text, base), 0
        if weak or len(base) > 1:
            weak, complete = linked(text, base, weak)
        kinds = [kind for _, kind, _ in base]
        out.append((*map(kinds.count, range(3)), complete, _listed(base), _listed(sorted([*base, *weak]))))
    names = ["n_assign", "n_access", "n_hex", "n_credentials", "base", "spans"]
    columns = list(zip(*out)) or [[]] * 6
    return pa.StructArray.from_arrays(
        [pa.array(c, pa.int64() if i < 4 else pa.string()) for i, c in enumerate(columns)], names)


def secret_spans(text_col: str) -> Column:
    """A struct for each text: counts by base kind, complete credentials, and
    the base and all spans as ``kind:start:end`` (code points, end exclusive)."""
    return F.arrow_udf(_scan, _FOUND)(F.col(text_col))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    found = docs.select("doc_id", secret_spans("text").alias("found"))
    return found.select("doc_id", "found.n_assign", "found.n_access", "found.n_hex", "found.n_credentials",
                        F.sha2("found.base", 256).alias("base_sha256"), F.col("found.spans").alias("spans"))
