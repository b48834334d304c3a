"""Exact Jaccard join of documents on their sets of five-word shingles.

Two documents link when their sets' intersection is at least 80 % of the union.
The join finds every link between different sets, yet never lists all pairs of
a group of copies:

1. Equal sets are one node. Shingle frequencies go into two bitmaps of fixed
   size: shingles that occur again, and frequent ones.
2. A set's key shingles are its first fifth in an order that puts frequent ones
   last. Linked sets must share a key, whatever the order.
3. Each set is compared with a few partners: sets drawn from each key group, the
   same for all its members. This already connects nearly all copies. Sets outside
   the largest component of a key group are then compared with sets drawn from that.
4. What remains are sets that share a key across components. They meet in tiles
   of one key and one band of set sizes. Parity bitmaps bound the intersection
   from above; the survivors are compared by their sorted arrays.

Defined results: a text of one to four words has one shingle, its whole word
sequence; null, empty and word-free texts have none and link with nothing.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeledger.llm.components import connected_components
from lakeledger.llm.words import SPACED, hash_words, mix, slices, windows
from lakeledger.session import materialize

WORDS = 5
# Shingles in more sets than this go last in the key order.
FREQUENT = 16
# Cells of each frequency bitmap (8 MB); fuller bitmaps only let more keys pass.
CELL_BITS = 26
FLUSH = 1 << 21
SIGNATURE_LONGS = 16
PARTNERS = 12
SIGNATURE = [f"s{i}" for i in range(SIGNATURE_LONGS)]


def distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[np.append(True, values[1:] != values[:-1])] if len(values) else values


def shingle_sets(texts: pa.Array):
    """The sorted distinct shingles of every row."""
    for _, part in slices(texts):
        words = hash_words(part, SPACED)
        full = windows(words.hashes, WORDS)
        for first, last in zip(words.rows[:-1].tolist(), words.rows[1:].tolist()):
            if last - first >= WORDS:
                yield distinct(full[first:last - WORDS + 1])
            else:
                yield windows(words.hashes[first:last], last - first) if last > first else full[:0]


def set_id(shingles: np.ndarray) -> int:
    """One 64-bit value for a set."""
    total = mix(shingles).sum(dtype=np.uint64) + np.uint64(len(shingles))
    return int(mix(np.array([total]))[0].view(np.int64))


def _summaries(batches):
    for batch in batches:
        sets = [(len(s), set_id(s) if len(s) else None) for s in shingle_sets(batch.column(1))]
        sizes, ids = zip(*sets) if sets else ([], [])
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), pa.array(ids, pa.int64())],
                                         ["doc_id", "n_shingles", "set_id"])


def _new_sets(batches):
    """Every set once per task, so that copies weigh little."""
    seen = set()
    for batch in batches:
        for doc_id, shingles in zip(batch.column(0).to_pylist(), shingle_sets(batch.column(1))):
            if len(shingles) and (key := set_id(shingles)) not in seen:
                seen.add(key)
                yield doc_id, key, shingles


def _packed(bucket_bits: int):
    """Shingles in binary rows of one bucket each: a bucket has the shingles
    with the same first bits, and rows keep the next 32 bits."""
    def flush(pending):
        values = np.sort(np.concatenate(pending))
        buckets = (values >> np.uint64(64 - bucket_bits)).astype(np.int32)
        edges = np.flatnonzero(np.append(True, buckets[1:] != buckets[:-1]))
        rest = ((values >> np.uint64(32 - bucket_bits)) & np.uint64(0xFFFFFFFF)).astype(np.uint32)
        offsets = (np.append(edges, len(values)) * 4).astype(np.int32)
        packed = pa.Array.from_buffers(pa.binary(), len(edges), [None, pa.py_buffer(offsets), pa.py_buffer(rest)])
        return pa.RecordBatch.from_arrays([pa.array(buckets[edges]), packed], ["bucket", "shingles"])

    def pack(batches):
        pending, size = [], 0
        for _, _, shingles in _new_sets(batches):
            pending.append(shingles)
            size += len(shingles)
            if size >= FLUSH:
                yield flush(pending)
                pending, size = [], 0
        if pending:
            yield flush(pending)

    return pack


def _bitmap_parts(bucket_bits: int):
    """For each bucket, its part of the two frequency bitmaps."""
    cells = 1 << (CELL_BITS - bucket_bits)

    def bits(values):
        part = np.zeros(cells, dtype=bool)
        part[values >> np.uint32(32 - CELL_BITS + bucket_bits)] = True
        return np.packbits(part).tobytes()

    def finish(bucket, parts):
        values = np.sort(np.concatenate(parts))
        edges = np.flatnonzero(np.append(True, values[1:] != values[:-1]))
        counts = np.diff(np.append(edges, len(values)))
        row = [[bucket], [bits(values[edges[counts > 1]])], [bits(values[edges[counts > FREQUENT]])]]
        return pa.RecordBatch.from_arrays([pa.array(row[0], pa.int32()), *(pa.array(r, pa.binary()) for r in row[1:])],
                                          ["bucket", "again", "frequent"])

    def count(batches):
        bucket, parts = None, []
        for batch in batches:
            for own, packed in zip(batch.column(0).to_pylist(), batch.column(1)):
                if own != bucket and parts:
                    yield finish(bucket, parts)
                    parts = []
                bucket = own
                parts.append(np.frombuffer(packed.as_buffer(), dtype=np.uint32))
        if parts:
            yield finish(bucket, parts)

    return count


@dataclass
class Frequencies:
    """Fixed-size bitmaps over the first bits of a shingle."""

    again: np.ndarray
    frequent: np.ndarray

    @staticmethod
    def test(bitmap: np.ndarray, shingles: np.ndarray) -> np.ndarray:
        cell = (shingles >> np.uint64(64 - CELL_BITS)).astype(np.int64)
        return (bitmap[cell >> 3] >> (7 - (cell & 7)).astype(np.uint8)) & 1 == 1


def shingle_frequencies(docs: DataFrame) -> Frequencies:
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bucket_bits = min(20, max(8, (partitions - 1).bit_length()))  # one or two buckets a partition
    parts = (docs.mapInArrow(_packed(bucket_bits), "bucket int, shingles binary")
             .repartition("bucket").sortWithinPartitions("bucket")
             .mapInArrow(_bitmap_parts(bucket_bits), "bucket int, again binary, frequent binary").toArrow())
    out = Frequencies(*(np.zeros(1 << (CELL_BITS - 3), dtype=np.uint8) for _ in range(2)))
    size = 1 << (CELL_BITS - 3 - bucket_bits)
    for row in zip(*(parts[c].to_pylist() for c in ("bucket", "again", "frequent"))):
        for bitmap, part in zip((out.again, out.frequent), row[1:]):
            bitmap[row[0] * size:(row[0] + 1) * size] = np.frombuffer(part, dtype=np.uint8)
    return out


def _keys(frequencies):
    def emit(batches):
        for _, own, shingles in _new_sets(batches):
            n = len(shingles)
            order = np.argsort(Frequencies.test(frequencies.value.frequent, shingles), kind="stable")
            keys = shingles[order[:n - (4 * n + 4) // 5 + 1]]
            keys = keys[Frequencies.test(frequencies.value.again, keys)]
            if len(keys):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys.view(np.int64)), pa.array(np.full(len(keys), own))], ["key", "set_id"])

    def joined(batches):
        pending, size = [], 0
        for batch in emit(batches):
            pending.append(batch)
            size += batch.num_rows
            if size > 50_000:
                yield from pa.Table.from_batches(pending).combine_chunks().to_batches()
                pending, size = [], 0
        if pending:
            yield from pa.Table.from_batches(pending).combine_chunks().to_batches()

    return joined


def _signature(shingles: np.ndarray) -> np.ndarray:
    """Bit k is the parity of the shingles that fall on it."""
    bits = np.bincount((shingles & np.uint64(64 * SIGNATURE_LONGS - 1)).astype(np.int64), minlength=64 * SIGNATURE_LONGS)
    return np.packbits((bits & 1).astype(np.uint8)).view(np.int64)


def _describe(wanted, emit_sets):
    """Pass on the sets of wanted documents."""
    def describe(batches):
        for batch in batches:
            cell = batch.column(2).to_numpy(zero_copy_only=False)
            keep = np.flatnonzero(wanted.value[cell >> 3] >> (cell & 7).astype(np.uint8) & 1)
            for at in range(0, len(keep), 500):
                sets = [s for s in shingle_sets(batch.column(1).take(pa.array(keep[at:at + 500]))) if len(s)]
                if sets:
                    yield emit_sets(sets)

    return describe


def _with_signatures(sets):
    signatures = np.stack([_signature(s) for s in sets])
    return pa.RecordBatch.from_arrays(
        [pa.array([set_id(s) for s in sets], pa.int64()), pa.array([len(s) for s in sets], pa.int64()),
         *(pa.array(c) for c in signatures.T.copy())], ["set_id", "n", *SIGNATURE])


def _with_shingles(sets):
    return pa.RecordBatch.from_arrays(
        [pa.array([set_id(s) for s in sets], pa.int64()), pa.array([s.tobytes() for s in sets], pa.binary())],
        ["set_id", "shingles"])


WANTED_BITS = 26


def _cell(doc_id: str):
    return F.pmod(F.xxhash64(doc_id), F.lit(1 << WANTED_BITS))


def _membership(ids: DataFrame) -> np.ndarray:
    """A bitmap of fixed size (8 MB) of hashed ids: it has every id given."""
    parts = (ids.select((_cell("doc_id") + 1).alias("cell")).groupBy(F.bitmap_bucket_number("cell").alias("part"))
             .agg(F.bitmap_construct_agg(F.bitmap_bit_position("cell")).alias("bits")).toArrow())
    out = np.zeros(1 << (WANTED_BITS - 3), dtype=np.uint8)
    for part, bits in zip(parts["part"].to_pylist(), parts["bits"].to_pylist()):
        out[(part - 1) * 4096:part * 4096] = np.frombuffer(bits, dtype=np.uint8)
    return out


def _links(batches):
    """Pairs whose sorted arrays have 80 % of their union in common."""
    for batch in batches:
        keep = []
        for i, (x, y) in enumerate(zip(batch.column(2), batch.column(3))):
            both = np.sort(np.concatenate([np.frombuffer(v.as_buffer(), dtype=np.uint64) for v in (x, y)]))
            common = int((both[1:] == both[:-1]).sum())
            if 100 * common >= 80 * (len(both) - common):
                keep.append(i)
        yield batch.select([0, 1]).take(pa.array(keep, pa.int64()))


@dataclass
class _Corpus:
    docs: DataFrame
    summaries: DataFrame

    def _sets(self, ids: DataFrame, emit, schema: str) -> DataFrame:
        """The sets with the given ids, computed again from one text each."""
        holders = self.summaries.join(ids.select("set_id").distinct(), "set_id").groupBy("set_id").agg(F.min("doc_id").alias("doc_id"))
        wanted = self.docs.sparkSession.sparkContext.broadcast(_membership(holders))
        return materialize(self.docs.withColumn("cell", _cell("doc_id")).mapInArrow(_describe(wanted, emit), schema))

    def signatures(self, ids: DataFrame) -> DataFrame:
        return self._sets(ids, _with_signatures, f"set_id long, n long, {', '.join(f'{s} long' for s in SIGNATURE)}")

    def links(self, pairs: DataFrame) -> DataFrame:
        """The pairs (a, b) that are similar enough, by their whole sets."""
        ids = pairs.select(F.explode(F.array("a", "b")).alias("set_id"))
        shingles = self._sets(ids, _with_shingles, "set_id long, shingles binary")
        side = lambda name: shingles.toDF(name, f"{name}_shingles")
        return (pairs.join(side("a"), "a").join(side("b"), "b").select("a", "b", "a_shingles", "b_shingles")
                .mapInArrow(_links, "a long, b long"))


def _may_link(x: str, y: str):
    """Whether sizes and signatures leave a link possible. Each differing bit
    needs a shingle that only one of the sets has."""
    n, m = F.col(f"{x}.n"), F.col(f"{y}.n")
    differing = sum((F.bit_count(F.col(f"{x}.{s}").bitwiseXOR(F.col(f"{y}.{s}"))) for s in SIGNATURE), F.lit(0))
    return (5 * F.least(n, m) >= 4 * F.greatest(n, m)) & (18 * F.floor((n + m - differing) / 2) >= 8 * (n + m))


def _draw(first: int, member="true"):
    """For each key, sets drawn from its members, by hashes numbered from ``first`` on."""
    drawn = (F.min(F.when(F.expr(member), F.struct(F.xxhash64("set_id", F.lit(i)), "set_id"))) for i in range(first, first + PARTNERS))
    return F.array(*(d.over(Window.partitionBy("key"))["set_id"] for d in drawn))


def _key_groups(docs: DataFrame, frequencies) -> DataFrame:
    """The sets (key, set_id, drawn, weight) that share a key with others, with
    the partners drawn from them. Of keys with the same sets, one stays and
    counts for all by its weight."""
    key, members = Window.partitionBy("key"), Window.partitionBy("members", "first_id", "last_id", "size")
    return (docs.mapInArrow(_keys(frequencies), "key long, set_id long").repartition("key").dropDuplicates(["key", "set_id"])
            .withColumns({"first_id": F.min("set_id").over(key), "last_id": F.max("set_id").over(key),
                          "members": F.bit_xor(F.xxhash64("set_id")).over(key), "size": F.count("*").over(key)})
            .filter("first_id != last_id")
            .withColumns({"first_key": F.min("key").over(members), "weight": F.count("*").over(members) / F.col("size")})
            .filter("key = first_key").select("key", "set_id", "weight").withColumn("drawn", _draw(0)))


def _partners(shared: DataFrame, signatures: DataFrame) -> DataFrame:
    """For each set and draw, the partner it shares most keys with."""
    pairs = (shared.select("set_id", "weight", F.posexplode("drawn").alias("draw", "b")).filter("set_id != b")
             .groupBy("set_id", "draw", "b").agg(F.sum("weight").alias("keys"))
             .groupBy("set_id", "draw").agg(F.max_by("b", F.struct("keys", "b")).alias("b"))
             .select(F.least("set_id", "b").alias("a"), F.greatest("set_id", "b").alias("b")).distinct())
    x, y = signatures.alias("x"), signatures.alias("y")
    return (pairs.join(x, F.col("a") == F.col("x.set_id")).join(y, F.col("b") == F.col("y.set_id"))
            .filter(_may_link("x", "y")).select("a", "b").distinct())


def _apart(shared: DataFrame, components: DataFrame) -> DataFrame:
    """The key groups that hold several components, with each set's component and
    the group's largest one."""
    placed = (shared.join(components.withColumnRenamed("node", "set_id"), "set_id", "left")
              .select("key", "set_id", "weight", F.coalesce("component", "set_id").alias("component")))
    groups = (placed.groupBy("key", "component").count().groupBy("key")
              .agg(F.max_by("component", F.struct("count", "component")).alias("largest"), F.count("*").alias("components"))
              .filter("components > 1").drop("components"))
    return placed.join(groups, "key")


def _partners_in_largest(apart: DataFrame, signatures: DataFrame) -> DataFrame:
    """Partners for the sets outside the largest component of a key group, drawn from that
    component: a few pairs for each set, where a comparison with all of it would give many."""
    drawn = apart.withColumn("drawn", _draw(PARTNERS, "component = largest"))
    return _partners(drawn.filter("component != largest"), signatures)


def _across_components(apart: DataFrame, signatures: DataFrame) -> DataFrame:
    """Candidate pairs that share a key but no component yet. In each key group
    the sets outside its largest component meet all others."""
    placed = materialize(apart.drop("weight").join(signatures, "set_id").withColumn("band", F.floor(F.log(1.25, "n"))))
    left = placed.filter("component != largest").withColumn("band", F.explode(F.array(*(F.col("band") + d for d in (-1, 0, 1)))))
    joined = left.alias("x").join(placed.alias("y"), (F.col("x.key") == F.col("y.key")) & (F.col("x.band") == F.col("y.band"))
                                  & (F.col("x.component") != F.col("y.component")) & _may_link("x", "y"))
    return joined.select(F.least("x.set_id", "y.set_id").alias("a"), F.greatest("x.set_id", "y.set_id").alias("b")).distinct()


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """For each row (doc_id, n_shingles, component_id): the size of its set and
    the smallest id it reaches by links, itself included."""
    spark = docs.sparkSession
    docs = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    summaries = materialize(docs.mapInArrow(_summaries, "doc_id long, n_shingles long, set_id long"))
    corpus = _Corpus(docs, summaries)
    shared = materialize(_key_groups(docs, spark.sparkContext.broadcast(shingle_frequencies(docs))))
    signatures = corpus.signatures(shared)
    components = connected_components(corpus.links(materialize(_partners(shared, signatures))))
    joined = lambda links: connected_components(links.unionByName(components.select(F.col("node").alias("a"), F.col("component").alias("b"))))
    components = joined(corpus.links(materialize(_partners_in_largest(_apart(shared, components), signatures))))
    components = joined(corpus.links(materialize(_across_components(_apart(shared, components), signatures))))
    placed = (summaries.join(components.withColumnRenamed("node", "set_id"), "set_id", "left")
              .withColumn("component", F.coalesce("component", "set_id")))
    least = placed.filter("component is not null").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return placed.join(least, "component", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def one_per_group(docs: DataFrame) -> DataFrame:
    """``docs`` with one document, that of the smallest id, of each group of near
    duplicates."""
    kept = near_duplicates(docs).filter("doc_id = component_id").select("doc_id").distinct()
    return docs.join(kept, "doc_id", "left_semi")


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near duplicates among all documents."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))
