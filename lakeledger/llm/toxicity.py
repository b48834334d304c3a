"""Tag toxic words with a linear-chain conditional random field.

Each word is toxic or neutral. Its evidence is the sum of learned weights of
the word and of its prefixes, which cover inflected forms; transitions favour
runs. Labels exist for documents only, so training labels words from them: a
word of a toxic document is toxic if its features are typical of such
documents. Forward-backward marginals give the offending words and, through a
calibrated logistic curve over their noisy-or, the document's score.

Most words carry no evidence. A stretch of such words is one power of the
transition matrix, known in closed form, so the chain visits only words with
evidence and still gives the exact marginals of the whole text.

Training uses at most ``MAX_TRAINING_ROWS`` labelled rows, and keeps of their words
only those with a feature that is typical of toxic documents. Scoring reads whole
texts. Null, empty and word-free texts get the score of a text without evidence.
Repeated rows are scored alike, and an empty table gives no rows. Without any toxic
labels no document is toxic.
"""

from __future__ import annotations

import pickle
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeledger.llm.words import ALPHANUMERIC, BYTE_VALUES, ODD, hash_words, mix, slices

MAX_TRAINING_ROWS = 8_000
THRESHOLD = 0.3
PREFIXES = (4, 5, 6)
# Features that fewer toxic documents contain are ignored.
MIN_TOXIC_DOCS = 5
# The least log-odds at which a feature of a toxic document labels its word.
LABEL_LOG_ODDS = 2.5


def word_features(texts: pa.Array):
    """Hashed features as a (word, feature) table: the whole word, then its
    prefixes (0 where the word is shorter). Also the word bounds and rows."""
    words = hash_words(texts, ALPHANUMERIC)
    table = np.zeros((len(words.hashes), 1 + len(PREFIXES)), dtype=np.uint64)
    table[:, 0] = words.hashes
    length = words.ends - words.starts
    prefix = np.zeros(len(words.hashes), dtype=np.uint64)
    for k in range(max(PREFIXES)):
        long = length > k
        prefix[long] = prefix[long] * ODD + BYTE_VALUES[words.data[words.starts[long] + k]]
        if k + 1 in PREFIXES:
            table[long, 1 + PREFIXES.index(k + 1)] = mix(prefix[long] + np.uint64(k))
    return words, table


@dataclass
class Model:
    """``keys`` (sorted) and ``weights`` hold the evidence for the toxic state;
    ``transitions`` the log potentials between neutral (0) and toxic (1);
    ``curve`` the calibration from log-odds to a score."""

    keys: np.ndarray
    weights: np.ndarray
    transitions: np.ndarray
    bias: float
    curve: tuple[float, float]

    def __post_init__(self):
        self.filter = np.zeros(1 << 20, dtype=bool)
        self.filter[self.keys & np.uint64((1 << 20) - 1)] = True
        step = np.exp(self.transitions + np.array([0.0, self.bias]))
        values, vectors = np.linalg.eig(step / np.linalg.eigvals(step).real.max())
        self.values, self.left, self.right = values.real, vectors.real, np.linalg.inv(vectors).real

    def evidence(self, table: np.ndarray) -> np.ndarray:
        out = np.zeros(len(table))
        for column in table.T:
            at = np.flatnonzero(self.filter[column & np.uint64((1 << 20) - 1)])
            if len(at) and len(self.keys):
                slot = np.searchsorted(self.keys, column[at]).clip(0, len(self.keys) - 1)
                out[at] += np.where(self.keys[slot] == column[at], self.weights[slot], 0.0)
        return out

    def stretch(self, n: np.ndarray) -> np.ndarray:
        """The product of ``n`` steps over words without evidence."""
        return np.einsum("ij,nj,jk->nik", self.left, self.values[None] ** n[:, None], self.right)

    def marginals(self, rows: np.ndarray, evidence: np.ndarray):
        """The words with evidence, and the probability that each is toxic.
        ``rows`` has the first word of each row and the end of the last."""
        at = np.flatnonzero(evidence)
        return at, self.marginals_at(rows, at, evidence[at])

    def marginals_at(self, rows: np.ndarray, at: np.ndarray, evidence: np.ndarray) -> np.ndarray:
        """The same for the evidence of the words ``at`` alone; all others have none."""
        if not len(at):
            return np.zeros(0)
        row = np.searchsorted(rows, at, side="right") - 1
        first = np.append(True, row[1:] != row[:-1])
        last = np.append(first[1:], True)
        gap = self.stretch(np.where(first, at - rows[row], np.diff(at, prepend=0) - 1))
        gap_after = self.stretch(np.where(last, rows[row + 1] - at - 1, 0))
        step = np.exp(self.transitions + np.array([0.0, self.bias]))[None] * np.stack(
            [np.ones(len(at)), np.exp(evidence.clip(-30, 30))], axis=1)[:, None, :]
        place = np.arange(len(at)) - np.maximum.accumulate(np.where(first, np.arange(len(at)), 0))
        order = np.argsort(place, kind="stable")
        bounds = np.searchsorted(place[order], np.arange(place.max() + 2))
        ahead, back = np.empty((len(at), 2)), np.empty((len(at), 2))
        full = np.einsum("nij,njk->nik", gap, step)
        for k in range(len(bounds) - 1):  # the k-th word with evidence of every row at once
            i = order[bounds[k]:bounds[k + 1]]
            before = ahead[i - 1] if k else np.broadcast_to([1.0, 0.0], (len(i), 2))
            ahead[i] = np.einsum("ni,nij->nj", before, full[i])
            ahead[i] /= ahead[i].sum(axis=1, keepdims=True)
        for k in reversed(range(len(bounds) - 1)):
            i = order[bounds[k]:bounds[k + 1]]
            follow = i[~last[i]]
            back[i] = gap_after[i].sum(axis=2)
            back[follow] = np.einsum("nij,nj->ni", full[follow + 1], back[follow + 1])
            back[i] /= back[i].sum(axis=1, keepdims=True)
        both = ahead * back
        return both[:, 1] / both.sum(axis=1)

    def raw_scores(self, rows: np.ndarray, at: np.ndarray, toxic: np.ndarray) -> np.ndarray:
        """Log-odds of the noisy-or over each row's words."""
        clean = np.zeros(len(rows) - 1)
        np.add.at(clean, np.searchsorted(rows, at, side="right") - 1, np.log1p(-toxic.clip(0, 1 - 1e-9)))
        clean = np.minimum(clean, -1e-6)
        return np.log(-np.expm1(clean)) - clean

    def scores(self, raw: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-(self.curve[0] * raw + self.curve[1])))


def _expected_transitions(toxic_at: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Log transition probabilities counted in labelled words, given the toxic ones."""
    row = np.searchsorted(rows, toxic_at, side="right") - 1
    both = np.count_nonzero((np.diff(toxic_at) == 1) & (np.diff(row) == 0))
    leaving = np.count_nonzero(toxic_at + 1 < rows[row + 1]) - both
    entering = np.count_nonzero(toxic_at > rows[row]) - both
    neither = np.maximum(np.diff(rows) - 1, 0).sum() - both - leaving - entering
    pairs = np.array([[neither, entering], [leaving, both]]) + 0.5
    return np.log(pairs / pairs.sum(axis=1, keepdims=True))


def _documents_with(table: np.ndarray, rows: np.ndarray, keys: np.ndarray | None = None) -> np.ndarray:
    """Each feature once for every row that has it; only those in ``keys`` if given."""
    flat, row = table.ravel(), np.repeat(np.arange(len(rows) - 1), np.diff(rows) * table.shape[1])
    known = flat != 0 if keys is None else np.isin(flat, keys)
    flat, row = flat[known], row[known]
    order = np.lexsort((flat, row))
    flat, row = flat[order], row[order]
    return flat[np.append(True, (flat[1:] != flat[:-1]) | (row[1:] != row[:-1]))] if len(flat) else flat


def _typical_features(texts: pa.ChunkedArray, toxic: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The features (sorted) that toxic documents have more often than others, and their log-odds."""
    keys, in_toxic = np.zeros(0, np.uint64), np.zeros(0)
    for part in _parts(texts.filter(pa.array(toxic > 0))):
        words, table = word_features(part)
        found, n = np.unique(_documents_with(table, words.rows), return_counts=True)
        keys, slot = np.unique(np.concatenate([keys, found]), return_inverse=True)
        in_toxic = np.bincount(slot, weights=np.concatenate([in_toxic, n]), minlength=len(keys))
    keys, in_toxic = keys[in_toxic >= MIN_TOXIC_DOCS], in_toxic[in_toxic >= MIN_TOXIC_DOCS]
    in_clean = np.zeros(len(keys))
    for part in _parts(texts.filter(pa.array(toxic <= 0))):
        words, table = word_features(part)
        in_clean += np.bincount(np.searchsorted(keys, _documents_with(table, words.rows, keys)), minlength=len(keys))
    n_toxic = np.count_nonzero(toxic > 0)
    odds = np.log((in_toxic + 0.1) / (n_toxic + 1)) - np.log((in_clean + 0.1) / (len(toxic) - n_toxic + 1))
    return keys[odds > 1], odds[odds > 1]


def _parts(texts: pa.ChunkedArray):
    return (part for chunk in texts.chunks for _, part in slices(chunk))


def fit(texts: pa.ChunkedArray, toxic: np.ndarray, rounds: int = 60) -> Model:
    """Learn from labelled documents. The weights maximise the likelihood of
    the word labels given the transitions, by gradient steps on the marginals."""
    keys, odds = _typical_features(texts, toxic)
    start = np.log(np.array([[0.999, 0.001], [0.9, 0.1]]))
    rate = (toxic.sum() + 0.1) / (len(toxic) + 1)
    without = Model(keys[:0], odds[:0], start, 0.0, (0.0, float(np.log(rate / (1 - rate)))))
    if not len(keys):
        return without
    lengths, used, slots, has, n_words = [], [], [], [], 0
    for part in _parts(texts):
        words, table = word_features(part)
        slot = np.searchsorted(keys, table).clip(0, len(keys) - 1)
        known = keys[slot] == table
        some = np.flatnonzero(known.any(axis=1))
        used.append(some + n_words)
        slots.append(slot[some])
        has.append(known[some])
        lengths.append(np.diff(words.rows))
        n_words += len(table)
    rows = np.append(0, np.cumsum(np.concatenate(lengths)))
    used, slots, has = np.concatenate(used), np.concatenate(slots), np.concatenate(has)
    of_toxic = toxic[np.searchsorted(rows, used, side="right") - 1] > 0
    target = (of_toxic & ((odds[slots] * has).max(axis=1) >= LABEL_LOG_ODDS)).astype(float)
    if not target.any():
        return without
    transitions = _expected_transitions(used[target > 0], rows)
    weights = np.zeros(len(keys))
    total = np.bincount(slots[has], minlength=len(keys))
    for _ in range(rounds):
        evidence = (weights[slots] * has).sum(axis=1)
        error = target - Model(keys, weights, transitions, 0.0, (1.0, 0.0)).marginals_at(rows, used, evidence)
        step = np.bincount(slots[has], weights=np.broadcast_to(error[:, None], has.shape)[has], minlength=len(keys))
        weights += 8 * (step - 0.01 * weights) / (total + 1)
    model = Model(keys, weights, transitions, 0.0, (1.0, 0.0))
    evidence = (weights[slots] * has).sum(axis=1)
    some = evidence != 0
    raw = model.raw_scores(rows, used[some], model.marginals_at(rows, used[some], evidence[some]))
    return Model(keys, weights, transitions, 0.0, _calibrated(raw, toxic))


def _calibrated(raw: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """A logistic curve through the labels, by Newton steps with a weak prior."""
    x = np.stack([raw, np.ones(len(raw))], axis=1)
    theta = np.zeros(2)
    for _ in range(30):
        p = 1 / (1 + np.exp(-(x @ theta).clip(-30, 30)))
        hessian = (x * (p * (1 - p))[:, None]).T @ x + np.diag([1e-2, 1e-2])
        theta += np.linalg.solve(hessian, x.T @ (toxic - p) - 1e-2 * theta)
    return float(theta[0]), float(theta[1])


def train(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> Model:
    """Fit on the texts of at most ``max_rows`` labelled documents, the first by
    a hash of their id, so that the choice is repeatable. One task fits the
    model, so only the model reaches the driver."""
    chosen = (labels.filter(F.col("toxic").isNotNull()).select("doc_id", "toxic")
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows))
    rows = (docs.select("doc_id", "text").join(chosen, "doc_id").filter(F.col("text").isNotNull())
            .select("text", F.col("toxic").cast("int").alias("toxic")).repartition(1).sortWithinPartitions("text"))

    def fit_all(batches):
        table = pa.Table.from_batches(batches, pa.schema([("text", pa.string()), ("toxic", pa.int32())]))
        model = fit(table["text"], table["toxic"].to_numpy().astype(float))
        yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(model)], pa.binary())], ["model"])

    fitted = rows.mapInArrow(fit_all, "model binary").first()
    # Without rows Spark may start no task at all.
    return pickle.loads(fitted[0]) if fitted else fit(pa.chunked_array([], pa.string()), np.zeros(0))


def toxicity(spark: SparkSession, model: Model, text_col: str = "text") -> Column:
    """A struct for each text: ``score`` from 0 to 1, and ``spans``, the start
    and end bytes of each word that is more likely toxic than not."""
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("score double, spans array<struct<start:long,end:long>>")
    def score(texts: pa.Array) -> pa.Array:
        scores, spans = [], []
        for _, part in slices(texts):
            words, table = word_features(part)
            at, toxic = shared.value.marginals(words.rows, shared.value.evidence(table))
            scores.append(shared.value.scores(shared.value.raw_scores(words.rows, at, toxic)))
            offsets = np.append(0, np.cumsum(pa.compute.binary_length(part).fill_null(0).to_numpy(zero_copy_only=False)))
            found = [[] for _ in range(len(part))]
            for i in at[toxic > 0.5].tolist():
                row = int(np.searchsorted(words.rows, i, side="right")) - 1
                found[row].append({"start": int(words.starts[i] - offsets[row]), "end": int(words.ends[i] - offsets[row])})
            spans += found
        kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        return pa.StructArray.from_arrays([pa.array(np.concatenate(scores) if scores else np.zeros(0)), pa.array(spans, kind)],
                                          ["score", "spans"])

    return score(F.col(text_col))


def in_fold(key_col: str, folds: int, fold: int) -> Column:
    """Whether the CRC-32 of a key's text falls into one fold."""
    return F.crc32(F.col(key_col).cast("string")) % folds == fold


def training_labels(labels: DataFrame) -> DataFrame:
    """The labels outside the held-out fold."""
    return labels.filter(~in_fold("doc_id", 4, 2))


def remove_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the documents that score as toxic."""
    model = train(docs, training_labels(labels))
    return docs.filter(toxicity(docs.sparkSession, model)["score"] < THRESHOLD)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from the labels outside one fold."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    model = train(docs, training_labels(spark.read.parquet(f"{folder}/labels.parquet")))
    scored = docs.select("doc_id", toxicity(spark, model).alias("found"))
    return scored.select("doc_id", in_fold("doc_id", 4, 2).alias("held_out"), F.col("found.score").alias("score"),
                         (F.col("found.score") >= THRESHOLD).cast("int").alias("predicted"),
                         F.size("found.spans").alias("n_toxic_words"))
