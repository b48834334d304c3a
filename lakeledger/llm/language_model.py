"""Score documents with a gated recurrent language model.

Word counts come from all training documents. The ``TOP`` most frequent words
and the end token have classes of about equal size by frequency; one further
class holds all rarer words. A gated recurrent unit, trained in numpy by
truncated backpropagation, predicts the class and then the word within it. A
rarer word's chance within its class follows its count plus one, with one share
for all unseen words, so the probabilities of all texts sum to one. A document
starts from the zero state, which is carried through to its end.

Counts of rare words never travel whole: occurrences are shuffled by word, and
only sums per document come back.

The network learns from every token of all training documents. A bounded number of
documents (``START_ROWS``) gives it common first weights. From these each task trains
on the documents it reads, and the weights of all tasks are averaged by their tokens.

Null and empty texts hold only the end token; ids must not repeat.
"""

from __future__ import annotations

import pickle
from copy import copy
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeledger.llm.words import SPACED, hash_words, slices
from lakeledger.session import materialize

TOP = 2046
CLASS_SIZE = 44
HIDDEN = 32
STEPS = 24
START_ROWS = 2_000
START_PASSES = 2
START_LANES = 128
LANES = 256
RATE = 0.01
# Parts of the weights that are averaged on their own.
WEIGHT_PARTS = 16
FLUSH = 1 << 21
SCORE_BYTES = 1 << 22
END = np.uint64(0x51ED270B0F3E2D4D)

_PACKED = "kind int, bucket int, task int, a binary, b binary, c binary"
_SUMS, _IDS, _WORDS = range(3)


def _row(kind, bucket, task, *arrays):
    return kind, bucket, task, *(x.tobytes() for x in arrays)


def _batch(rows):
    kinds = (pa.int32(),) * 3 + (pa.binary(),) * 3
    columns = list(zip(*rows)) or [[]] * 6
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["kind", "bucket", "task", "a", "b", "c"])


def _occurrences(buckets: int):
    """Each document's distinct words with their counts, packed by word bucket.
    The last bit of a document's number says whether it is for training."""
    def flush(task, parts):
        words, docs, counts = (np.concatenate(x) for x in zip(*parts))
        bucket = ((words >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)
        order = np.argsort(bucket, kind="stable")
        edges = np.searchsorted(bucket[order], np.arange(buckets + 1))
        return _batch([_row(_SUMS, b, task, *(x[order[i:j]] for x in (words, docs, counts)))
                       for b, (i, j) in enumerate(zip(edges, edges[1:])) if j > i])

    def run(batches):
        task, done, parts, size, ids = TaskContext.get().partitionId(), 0, [], 0, []
        for batch in batches:
            training = batch.column(2).to_numpy(zero_copy_only=False).astype(np.uint32)
            ids.append(batch.column(0).to_numpy())
            for first, texts in slices(batch.column(1)):
                found = hash_words(texts, SPACED)
                rows = np.arange(len(texts))
                row = np.append(np.repeat(rows, np.diff(found.rows)), rows)
                words = np.append(found.hashes, np.full(len(texts), END))
                order = np.lexsort((row, words))
                words, row = words[order], row[order]
                edges = np.flatnonzero(np.append(True, (words[1:] != words[:-1]) | (row[1:] != row[:-1])))
                row = row[edges]
                parts.append((words[edges], ((done + first + row) << 1).astype(np.uint32) | training[first + row],
                              np.diff(np.append(edges, len(words))).astype(np.uint32)))
                size += len(edges)
                if size > FLUSH:
                    yield flush(task, parts)
                    parts, size = [], 0
            done += batch.num_rows
        if parts:
            yield flush(task, parts)
        if done:
            yield _batch([_row(_IDS, -1 - task, task, np.concatenate(ids), np.zeros(0), np.zeros(0))])

    return run


def _counted(batches):
    """For each bucket, its word counts, and for each task the sums over its
    documents: log10 of count plus one, and the number of known tokens."""
    def finish(bucket, rows):
        words, docs, counts = (np.concatenate([np.frombuffer(r[i], t) for r in rows])
                               for i, t in ((3, np.uint64), (4, np.uint32), (5, np.uint32)))
        order = np.argsort(words)
        first = np.append(True, words[order][1:] != words[order][:-1])
        slot = np.empty(len(words), dtype=np.int64)
        slot[order] = np.cumsum(first) - 1
        total = np.bincount(slot, weights=counts * (docs & 1))
        top = np.argsort(-total, kind="stable")[:TOP + 1]
        out = [_row(_WORDS, bucket, -1, words[order][first][top], total[top], np.array([total.sum(), (total > 0).sum()]))]
        gain, known = counts * np.log10(total + 1)[slot], counts * (total > 0)[slot]
        task = np.repeat([r[2] for r in rows], [len(r[4]) // 4 for r in rows])
        for own in np.unique(task):
            at = np.flatnonzero(task == own)
            doc = docs[at] >> 1
            sums, seen = np.bincount(doc, weights=gain[at]), np.bincount(doc, weights=known[at])
            present = np.flatnonzero(np.bincount(doc))
            out.append(_row(_SUMS, bucket, int(own), present.astype(np.uint32), sums[present], seen[present]))
        return _batch(out)

    bucket, rows = None, []
    for batch in batches:
        for row in zip(*(c.to_pylist() for c in batch.columns)):
            if row[0] == _IDS:
                yield _batch([row])
                continue
            if row[1] != bucket and rows:
                yield finish(bucket, rows)
                rows = []
            bucket = row[1]
            rows.append(row)
    if rows:
        yield finish(bucket, rows)


def _summed(batches):
    """The sums of each document, for one task's documents after another."""
    def finish(rows):
        ids = np.concatenate([np.frombuffer(r[3], np.int64) for r in rows if r[0] == _IDS])
        gain, known = np.zeros(len(ids)), np.zeros(len(ids))
        for r in rows:
            if r[0] == _SUMS:
                docs = np.frombuffer(r[3], np.uint32)
                gain[docs] += np.frombuffer(r[4])
                known[docs] += np.frombuffer(r[5])
        return pa.RecordBatch.from_arrays([pa.array(ids), pa.array(gain), pa.array(known.astype(np.int64))],
                                          ["doc_id", "gain", "n_known"])

    task, rows = None, []
    for batch in batches:
        for row in zip(*(c.to_pylist() for c in batch.columns)):
            if row[2] != task and rows:
                yield finish(rows)
                rows = []
            task = row[2]
            rows.append(row)
    if rows:
        yield finish(rows)


@dataclass
class Vocabulary:
    """The top words (sorted by hash) with their ranks and counts, and the size
    of the training corpus: all tokens, and distinct ones."""

    words: np.ndarray
    ranks: np.ndarray
    counts: np.ndarray
    tokens: int
    distinct: int

    @property
    def rare(self) -> int:
        return len(self.words)

    @property
    def end(self) -> int:
        return int(self.ranks[np.searchsorted(self.words, END)])

    def numbers(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The token numbers of all texts in a row, and each text's bounds."""
        found = hash_words(texts, SPACED)
        slot = np.searchsorted(self.words, found.hashes).clip(0, len(self.words) - 1)
        own = np.where(self.words[slot] == found.hashes, self.ranks[slot], self.rare)
        return np.insert(own, found.rows[1:], self.end).astype(np.int32), found.rows + np.arange(len(found.rows))


class Network:
    """A gated recurrent unit with class-factored output. Token 0 is the most
    frequent; the last number stands for all rarer words and is its own class."""

    def __init__(self, tokens: int):
        random = np.random.default_rng(1)
        draw = lambda *shape: (random.standard_normal(shape) * 0.1).astype(np.float32)
        self.lows = np.append(np.arange(0, tokens - 1, CLASS_SIZE), [tokens - 1, tokens])
        self.classes = np.repeat(np.arange(len(self.lows) - 1), np.diff(self.lows))
        self.weights = {"input": draw(tokens, 3 * HIDDEN), "state": draw(HIDDEN, 3 * HIDDEN),
                        "class": draw(HIDDEN + 1, len(self.lows) - 1), "word": draw(HIDDEN + 1, tokens)}

    def run(self, numbers: np.ndarray, state: np.ndarray, fresh: np.ndarray | None = None):
        """States after each step of a (step, lane) table, and what training needs.
        Cells marked in ``fresh`` begin a document, from the zero state."""
        w, n = self.weights, HIDDEN
        states, trace = np.empty((*numbers.shape, n), np.float32), []
        for t, own in enumerate(numbers):
            if fresh is not None:
                state = state * ~fresh[t][:, None]
            a, u = w["input"][own], state @ w["state"]
            gates = 1 / (1 + np.exp(-(a[:, :2 * n] + u[:, :2 * n])))
            new = np.tanh(a[:, 2 * n:] + gates[:, :n] * u[:, 2 * n:])
            trace.append((state, gates, new, u[:, 2 * n:]))
            state = states[t] = state + gates[:, n:] * (new - state)
        return states, trace

    def outputs(self, states: np.ndarray, targets: np.ndarray, grads: dict | None = None):
        """Log probability of each target after its state; with ``grads``, also
        the loss gradient for the states."""
        x = np.hstack([states, np.ones((len(states), 1), np.float32)])
        own, back = self.classes[targets], np.zeros_like(x)
        total = np.zeros(len(x))

        def add(name, rows, columns, target):
            w = self.weights[name][:, columns]
            scores = x[rows] @ w
            scores -= scores.max(axis=1, keepdims=True)
            chance = np.exp(scores)
            chance /= chance.sum(axis=1, keepdims=True)
            at = np.arange(len(target))
            total[rows] += np.log(chance[at, target] + 1e-30)
            if grads is not None:
                chance[at, target] -= 1
                grads[name][:, columns] += x[rows].T @ chance
                back[rows] += chance @ w.T

        add("class", slice(None), slice(None), own)
        order = np.argsort(own, kind="stable")
        edges = np.searchsorted(own[order], np.arange(len(self.lows)))
        for k, (i, j) in enumerate(zip(edges, edges[1:])):
            if j > i and self.lows[k + 1] - self.lows[k] > 1:
                add("word", order[i:j], slice(self.lows[k], self.lows[k + 1]), targets[order[i:j]] - self.lows[k])
        return total, back[:, :-1]

    def backward(self, numbers, trace, back, grads, fresh=None):
        """Truncated backpropagation through one table of steps."""
        n, carried, inputs = HIDDEN, 0.0, np.empty((*numbers.shape, 3 * HIDDEN), np.float32)
        for t in reversed(range(len(numbers))):
            before, gates, new, u = trace[t]
            r, z = gates[:, :n], gates[:, n:]
            d = back[t] + carried
            d_new = d * z * (1 - new * new)
            inputs[t] = np.hstack([d_new * u * r * (1 - r), d * (new - before) * z * (1 - z), d_new])
            d_state = inputs[t].copy()
            d_state[:, 2 * n:] *= r
            grads["state"] += before.T @ d_state
            carried = d * (1 - z) + d_state @ self.weights["state"].T
            if fresh is not None:
                carried *= ~fresh[t][:, None]
        order = np.argsort(numbers.ravel(), kind="stable")
        own = numbers.ravel()[order]
        first = np.flatnonzero(np.append(True, own[1:] != own[:-1]))
        grads["input"][own[first]] += np.add.reduceat(inputs.reshape(-1, 3 * n)[order], first)


def replace_weights(network: Network, flat: np.ndarray) -> Network:
    """A copy of ``network`` with the weights given as one array."""
    out, edges = copy(network), np.cumsum([w.size for w in network.weights.values()])[:-1]
    out.weights = {k: part.reshape(w.shape).copy() for (k, w), part in zip(network.weights.items(), np.split(flat, edges))}
    return out


def tables(numbers: np.ndarray, bounds: np.ndarray, start: int):
    """Tables of ``STEPS`` steps with a lane per document, longest first, as
    (document order, first step, inputs, targets, which cells hold tokens)."""
    sizes = np.diff(bounds)
    order = np.argsort(-sizes, kind="stable")
    for step in range(0, int(sizes.max(initial=0)), STEPS):
        lanes = order[:np.searchsorted(-sizes[order], -step)]
        at = step + np.arange(STEPS)[:, None]
        real = at < sizes[lanes]
        place = np.where(real, bounds[lanes] + at, 0)
        targets = numbers[place]
        yield lanes, np.where(at == 0, start, numbers[np.maximum(place - 1, 0)]), targets, real


def lane_tables(numbers: np.ndarray, end: int, lanes: int):
    """Tables of ``STEPS`` steps over texts in a row, which are cut into ``lanes`` parts of one
    length: (inputs, targets, which cells hold tokens). Each token is a target once."""
    size = -(-len(numbers) // lanes)
    before = np.append(np.int32(end), numbers[:-1])
    for step in range(0, size, STEPS):
        at = step + np.arange(STEPS)[:, None]
        place = at + size * np.arange(lanes)
        real = (at < size) & (place < len(numbers))
        place = np.where(real, place, 0)
        yield before[place], numbers[place], real


def learn(network: Network, vocabulary: Vocabulary, texts, lanes: int) -> int:
    """Train with Adam on every token of the given string columns; returns how many there were."""
    end, weights = vocabulary.end, network.weights
    moments = {k: (np.zeros_like(w), np.zeros_like(w)) for k, w in weights.items()}
    time = tokens = 0
    for part in texts:
        numbers, _ = vocabulary.numbers(part)
        tokens += len(numbers)
        width = min(lanes, 1 + len(numbers) // (4 * STEPS))
        state = np.zeros((width, HIDDEN), np.float32)
        for inputs, targets, real in lane_tables(numbers, end, width):
            grads = {k: np.zeros_like(w) for k, w in weights.items()}
            fresh = inputs == end
            states, trace = network.run(inputs, state, fresh)
            state = states[-1]
            back = np.zeros_like(states)
            back[real] = network.outputs(states[real], targets[real], grads)[1]
            network.backward(inputs, trace, back, grads, fresh)
            time += 1
            step = RATE * np.sqrt(1 - 0.99 ** time) / (1 - 0.9 ** time)
            for k, g in grads.items():
                g /= max(1, real.sum())
                mean, square = moments[k]
                mean *= 0.9
                mean += 0.1 * g
                g *= g
                g *= 0.01
                square *= 0.99
                square += g
                np.sqrt(square, out=g)
                g += 1e-6
                np.divide(mean, g, out=g)
                g *= step
                weights[k] -= g
    return tokens


def _scores(vocabulary: Vocabulary, network: Network, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Each text's number of tokens, and its log10 probability but for the
    counts of its rare words."""
    numbers, bounds = vocabulary.numbers(texts)
    total, state = np.zeros(len(texts)), np.zeros((len(texts), HIDDEN), np.float32)
    for lanes, inputs, targets, real in tables(numbers, bounds, vocabulary.end):
        states, _ = network.run(inputs, state[lanes])
        state[lanes] = states[-1]
        lane = np.broadcast_to(lanes, real.shape)[real]
        total += np.bincount(lane, weights=network.outputs(states[real], targets[real])[0], minlength=len(texts))
    rare_mass = vocabulary.tokens - vocabulary.counts.sum() + vocabulary.distinct - (vocabulary.counts > 0).sum() + 1
    # The sums of rare words are those of all words without the top ones.
    known = np.append(np.log10(vocabulary.counts + 1), 0.0)
    fixed = np.where(numbers == vocabulary.rare, -np.log10(rare_mass), -known[numbers])
    return np.diff(bounds), total / np.log(10) + np.add.reduceat(fixed, bounds[:-1])


def _average(batches):
    """The mean of each part of the weights, by the tokens behind them."""
    sums, tokens = {}, {}
    for batch in batches:
        for part, n, weights in zip(*(c.to_pylist() for c in batch.columns)):
            sums[part] = sums.get(part, 0) + n * np.frombuffer(weights, np.float32).astype(np.float64)
            tokens[part] = tokens.get(part, 0) + n
    means = [(total / tokens[part]).astype(np.float32).tobytes() for part, total in sums.items()]
    yield pa.RecordBatch.from_arrays([pa.array(sums, pa.int32()), pa.array(tokens.values(), pa.int64()), pa.array(means, pa.binary())],
                                     ["part", "tokens", "weights"])


def learn_from_all(texts: DataFrame, vocabulary: Broadcast, network: Network) -> tuple[Network, int]:
    """``network`` after each task has trained it on its own texts, averaged over the
    tasks, and the number of tokens that it has learned from."""
    start, schema = texts.sparkSession.sparkContext.broadcast(network), "part int, tokens long, weights binary"

    def train(batches):
        own = replace_weights(start.value, np.concatenate([w.ravel() for w in start.value.weights.values()]))
        tokens = learn(own, vocabulary.value, (part for b in batches for _, part in slices(b.column(0), SCORE_BYTES)), LANES)
        if tokens:
            parts = np.array_split(np.concatenate([w.ravel() for w in own.weights.values()]), WEIGHT_PARTS)
            yield pa.RecordBatch.from_arrays([pa.array(range(WEIGHT_PARTS), pa.int32()), pa.array([tokens] * WEIGHT_PARTS, pa.int64()),
                                              pa.array([p.tobytes() for p in parts])], ["part", "tokens", "weights"])

    found = sorted(texts.mapInArrow(train, schema).repartition("part").mapInArrow(_average, schema).collect())
    if not found:
        return network, 0
    return replace_weights(network, np.concatenate([np.frombuffer(r["weights"], np.float32) for r in found])), found[0]["tokens"]


def training_documents() -> Column:
    """Documents outside the held-out fold."""
    return F.crc32(F.col("doc_id").cast("string")) % 7 != 2


def score_documents(docs: DataFrame, training: Column) -> DataFrame:
    """For each document (doc_id, text): tokens, known tokens, training tokens,
    and log10 probabilities under smoothed word counts and under the model."""
    spark = docs.sparkSession
    docs = docs.select("doc_id", "text", F.coalesce(training, F.lit(False)).alias("training"))
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    counted = materialize(docs.mapInArrow(_occurrences(buckets), _PACKED).repartition(buckets, "bucket")
                          .sortWithinPartitions("bucket").mapInArrow(_counted, _PACKED))
    parts = counted.filter(F.col("kind") == _WORDS).select("a", "b", "c").collect()
    sizes = np.sum([np.frombuffer(p["c"]) for p in parts], axis=0) if parts else np.zeros(2)
    words = np.concatenate([np.frombuffer(p["a"], np.uint64) for p in parts] or [np.array([END])])
    counts = np.concatenate([np.frombuffer(p["b"]) for p in parts] or [np.zeros(1)])
    top = np.lexsort((words, -counts, words != END))[:TOP + 1]  # the end token always has its place
    top = top[np.lexsort((words[top], -counts[top]))]
    by_hash = np.argsort(words[top])
    vocabulary = Vocabulary(words[top][by_hash], by_hash, counts[top], int(sizes[0]), int(sizes[1]))
    shared = spark.sparkContext.broadcast(vocabulary)

    share = min(1.0, START_ROWS / max(1, docs.count()))
    first = (docs.filter(F.col("training") & (F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000)))
             .select("doc_id", "text").repartition(1).sortWithinPartitions(F.xxhash64("doc_id", F.lit(1))).select("text"))

    def begin(batches):
        texts, own = [b.column(0) for b in batches], Network(shared.value.rare + 1)
        for _ in range(START_PASSES):
            learn(own, shared.value, texts, START_LANES)
        yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(own)], pa.binary())], ["model"])

    begun = first.mapInArrow(begin, "model binary").first()
    network, _ = learn_from_all(docs.filter("training").select("text"), shared,
                                pickle.loads(begun[0]) if begun else Network(vocabulary.rare + 1))
    network = spark.sparkContext.broadcast(network)

    def score_all(batches):
        for batch in batches:
            for first, texts in slices(batch.column(1), SCORE_BYTES):
                sizes, scores = _scores(shared.value, network.value, texts)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, len(texts)), pa.array(sizes), pa.array(scores)],
                                                 ["doc_id", "n_tokens", "partial"])

    sums = (counted.filter(F.col("kind") != _WORDS).repartition("task").sortWithinPartitions("task")
            .mapInArrow(_summed, "doc_id long, gain double, n_known long"))
    scored = docs.select("doc_id", "text").mapInArrow(score_all, "doc_id long, n_tokens long, partial double")
    mass = float(np.log10(vocabulary.tokens + vocabulary.distinct + 1))
    return scored.join(sums, "doc_id").select(
        "doc_id", "n_tokens", "n_known", F.lit(vocabulary.tokens).cast("long").alias("train_tokens"),
        (F.col("gain") - F.col("n_tokens") * mass).alias("base_score"), (F.col("partial") + F.col("gain")).alias("score"))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document, learned outside the held-out fold."""
    scored = score_documents(spark.read.parquet(f"{folder}/documents.parquet"), training_documents())
    return scored.select("doc_id", (~training_documents()).alias("held_out"), "n_tokens", "n_known", "train_tokens",
                         "base_score", "score")
