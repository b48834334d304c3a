"""Find and remove passages of 200 bytes or more that stand anywhere else too.

Suffixes can be compared only where they meet, so equal passages must reach the same
shard. Each window of 200 bytes is assigned to its anchor: of all runs of 100 bytes in
it, the one with the smallest hash. Equal windows have equal anchors.

1. A bitmap of the anchors that occur twice leaves out text that cannot repeat.
2. Neighbouring windows with one anchor form a passage. A passage with an equal copy
   repeats whole; this settles all but the edges of repeated text.
3. The others are dealt to shards by anchor. In each shard a suffix array is
   built by Larsson-Sadakane refinement, and common prefixes by Kasai's rule tell which
   windows repeat.
4. An anchor with very many different passages fills several shards. The windows that
   remain distinct in each are merged in order of their hashes: they are cut into
   ranges by binary search, and equal ones become neighbours.

Texts are UTF-8 bytes, and a match never crosses texts. Passages are compared by hashes
of 128 bits outside of the shards. Defined results: a null text is empty; repeated rows
repeat each other; short texts stay whole.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeledger.llm.frequent import COUNTS, FrequentHashes, frequent_hashes, packed_counts, range_bits
from lakeledger.llm.words import ODD, mix, slices, text_bytes
from lakeledger.session import materialize

LENGTH = 200
ANCHOR = 100
SPREAD = LENGTH - ANCHOR + 1  # places for an anchor in a window
SEGMENT = 1 << 20
MAX_WINDOWS = 4096  # in a passage
SHARD_BYTES = 1 << 18

BASE = 0xA0761D6478BD642F
BYTE_VALUES = mix((np.arange(256, dtype=np.uint64) + np.uint64(1)) * ODD)


def _powers(base: int) -> np.ndarray:
    out = np.full(SEGMENT + LENGTH + 1, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


POWERS, INVERSE = _powers(BASE), _powers(pow(BASE, -1, 1 << 64))


def _sliding(values: np.ndarray, size: int, pick) -> np.ndarray:
    """``pick`` (minimum or maximum) over every run of ``size`` values."""
    done = 1
    while done < size:
        step = min(done, size - done)
        values = pick(values[:-step], values[step:])
        done += step
    return values


class Segment:
    """Up to a megabyte of text and the anchors of all windows that start in it.

    ``anchors[i]`` belongs to the window that starts at byte ``i``, where ``whole[i]``
    says that it lies within one text."""

    def __init__(self, data: np.ndarray, row: np.ndarray, n_windows: int):
        self.data, self.row = data, row
        self.sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(BYTE_VALUES[data] * POWERS[:len(data)], out=self.sums[1:])
        starts = np.arange(len(data) - ANCHOR + 1)
        self.grams = self.hashes(starts, starts + ANCHOR)
        self.lowest = _sliding(self.grams, SPREAD, np.minimum)[:n_windows]
        self.anchors = mix(self.lowest)  # the lowest hashes lie close together, and are spread out again
        self.whole = row[:len(self.anchors)] == row[LENGTH - 1:LENGTH - 1 + len(self.anchors)]

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * INVERSE[starts])

    def anchor_places(self) -> np.ndarray:
        """The hash of each place that is the anchor of some window."""
        own = np.where(self.whole, self.lowest, np.uint64(0))
        edge = np.zeros(SPREAD - 1, dtype=np.uint64)
        highest = _sliding(np.concatenate([edge, own, edge]), SPREAD, np.maximum)
        grams = self.grams[:len(highest)]
        return mix(grams[grams == highest[:len(grams)]])

    def passages(self) -> tuple[np.ndarray, np.ndarray]:
        """Start and number of windows of each run of whole windows with one anchor."""
        changed = (self.anchors[1:] != self.anchors[:-1]) | (self.row[1:len(self.anchors)] != self.row[:len(self.anchors) - 1])
        first = np.flatnonzero(np.append(True, changed | (self.whole[1:] != self.whole[:-1])))
        size = np.diff(np.append(first, len(self.anchors)))
        first, size = first[self.whole[first]], size[self.whole[first]]
        parts = -(-size // MAX_WINDOWS)  # long ones repeat themselves; they are cut from their start
        nth = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
        return np.repeat(first, parts) + nth * MAX_WINDOWS, np.minimum(np.repeat(size, parts) - nth * MAX_WINDOWS, MAX_WINDOWS)


def segments(texts: pa.Array):
    """The texts as (row of the first text, offset of the first byte in it, segment).
    Segments hold several short texts or a part of a long one, so that equal texts are always cut alike."""
    for at, part in slices(texts, SEGMENT):
        data, offsets = text_bytes(part)
        row = np.repeat(np.arange(len(part), dtype=np.int32), np.diff(offsets))
        for cut in range(0, len(data) - LENGTH + 1, SEGMENT):
            end = min(cut + SEGMENT + LENGTH - 1, len(data))
            yield at, offsets - cut, Segment(data[cut:end], row[cut:end], min(SEGMENT, end - cut - LENGTH + 1))


def _with_key(docs: DataFrame, text_col: str) -> DataFrame:
    """What repeats in a text depends on the text alone, so its digest serves as its key."""
    return docs.select(F.unhex(F.md5(text_col)).alias("doc"), F.col(text_col).alias("text"), F.xxhash64(text_col).alias("key"))


def _repeated_anchors(texts: DataFrame, n_bits: int) -> FrequentHashes:
    def count(batches):
        for batch in batches:
            found = [s.anchor_places() for _, _, s in segments(batch.column(1))]
            if found:
                yield packed_counts(*np.unique(np.concatenate(found), return_counts=True), n_bits)

    return frequent_hashes(texts.mapInArrow(count, COUNTS), n_bits, 2)


def _passages(texts: DataFrame, anchors: FrequentHashes) -> DataFrame:
    """The passages with one of the anchors: (anchor, hash, place, doc, first, size)."""
    return texts.mapInArrow(_finder(texts, anchors, None), "anchor long, hash long, place long, doc binary, first long, size long")


def _passage_bytes(texts: DataFrame, places: FrequentHashes) -> DataFrame:
    """The passages at the given places, with their bytes."""
    found = texts.mapInArrow(_finder(texts, None, places), "anchor long, hash long, place long, doc binary, first long, size long, bytes binary")
    return found.drop("place").dropDuplicates(["anchor", "hash"])


def _finder(texts: DataFrame, anchors: FrequentHashes | None, places: FrequentHashes | None):
    shared = texts.sparkSession.sparkContext.broadcast((anchors, places))
    names = ["anchor", "hash", "place", "doc", "first", "size"] + ["bytes"] * (places is not None)

    def find(batches):
        anchors, places = shared.value
        for batch in batches:
            keys = batch.column(2).to_numpy().view(np.uint64)
            for at, offsets, segment in segments(batch.column(1)):
                first, size = segment.passages()
                if anchors is not None:
                    use = anchors.has(segment.anchors[first])
                    first, size = first[use], size[use]
                row = segment.row[first].astype(np.int64)
                in_text = first - offsets[row]
                place = mix(keys[at + row] + in_text.astype(np.uint64) * ODD)
                if places is not None:
                    use = places.has(place)
                    first, size, row, in_text, place = first[use], size[use], row[use], in_text[use], place[use]
                end = first + size + LENGTH - 1
                columns = [pa.array(segment.anchors[first].view(np.int64)), pa.array(segment.hashes(first, end).view(np.int64)),
                           pa.array(place.view(np.int64)), batch.column(0).take(pa.array(at + row)), pa.array(in_text), pa.array(size)]
                if places is not None:
                    columns.append(pa.array([segment.data[a:b].tobytes() for a, b in zip(first, end)], pa.binary()))
                yield pa.RecordBatch.from_arrays(columns, names)

    return find


def suffix_array(data: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes of ``data`` in order of their first ``depth`` bytes or more, and which of
    them differ there from the one before.

    Larsson-Sadakane: suffixes are sorted by their first bytes; then, as the order of
    twice as many bytes follows from the ranks of a suffix and of the one behind its known
    bytes, groups of still equal suffixes are sorted again until none are left."""
    n = len(data)
    first_bytes = _words(data).byteswap()
    order = np.argsort(first_bytes)
    ordered = first_bytes[order]
    begins = np.append(True, ordered[1:] != ordered[:-1])[:n]
    known = 8
    rank = np.empty(n, dtype=np.int64)
    groups = np.flatnonzero(begins)
    rank[order] = np.repeat(groups, np.diff(np.append(groups, n)))
    while known < depth:
        size = np.diff(np.append(groups, n))
        open_places = np.flatnonzero(np.repeat(size > 1, size))
        if not len(open_places):
            break
        suffix = order[open_places]
        behind = suffix + known
        second = np.where(behind < n, rank[np.minimum(behind, n - 1)] + 1, 0)
        key = rank[suffix] * (n + 1) + second
        by_key = np.argsort(key)
        suffix, key = suffix[by_key], key[by_key]
        order[open_places] = suffix
        new = np.append(True, key[1:] != key[:-1])
        begins[open_places] = new
        starts = np.flatnonzero(new)
        rank[suffix] = np.repeat(open_places[starts], np.diff(np.append(starts, len(new))))
        groups = np.flatnonzero(begins)
        known *= 2
    return order, begins


def _words(data: np.ndarray) -> np.ndarray:
    """The eight bytes from every place on as one number, first byte lowest."""
    padded = np.append(data, np.zeros(8, dtype=np.uint8))
    out = np.zeros(len(data), dtype=np.uint64)
    for k in range(8):
        out |= padded[k:k + len(data)].astype(np.uint64) << np.uint64(8 * k)
    return out


def common_prefixes(data: np.ndarray, order: np.ndarray, begins: np.ndarray, limit: int) -> np.ndarray:
    """How many bytes, at most ``limit``, each suffix shares with the one before it in an
    order by at least ``limit`` bytes.

    Kasai: a suffix shares at most one byte less than the suffix one place to its left in
    the text. Places are handled in strides that halve, each starting from what its left
    neighbour leaves over. Suffixes that the order does not tell apart need no comparison,
    and leave nothing over, as their own order is open."""
    n, words = len(data), _words(data)
    before = np.full(n, -1, dtype=np.int64)
    before[order[1:]] = order[:-1]
    tied = np.zeros(n, dtype=bool)
    tied[order] = ~begins
    shared = np.where(tied, limit, 0)
    before[tied] = -1

    def extend(place: np.ndarray, known: np.ndarray) -> None:
        place, known = place[before[place] >= 0], known[before[place] >= 0]
        other = before[place]
        most = np.minimum(limit, n - np.maximum(place, other))
        known = np.minimum(known, most)
        while len(place):
            at = np.minimum(known, most - 1).clip(0)
            differ = words[place + at] ^ words[other + at]
            lowest = differ & (~differ + np.uint64(1))
            same = np.where(differ == 0, 8, np.log2(np.maximum(lowest, 1).astype(np.float64)).astype(np.int64) // 8)
            known = np.minimum(at + same, most)
            shared[place] = known
            go_on = (same == 8) & (known < most)
            place, other, known, most = place[go_on], other[go_on], known[go_on], most[go_on]

    stride = 64
    extend(np.arange(0, n, stride), np.zeros(-(-n // stride), dtype=np.int64))
    while stride > 1:
        stride //= 2
        place = np.arange(stride, n, 2 * stride)
        left = place - stride
        extend(place, np.where(tied[left], 0, np.maximum(shared[left] - stride, 0)))
    return shared[order]


def _ranges(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last place of each run of true flags."""
    edge = np.diff(np.concatenate([[0], flags.astype(np.int8), [0]]))
    return np.flatnonzero(edge == 1), np.flatnonzero(edge == -1) - 1


_FOUND = "doc binary, first long, end long, anchor long, hash long"


def _search(shard: pa.Table) -> pa.RecordBatch:
    """Repeated bytes in the passages of one shard, as (doc, first, end). Where an anchor has
    further shards, also each distinct window with its hash, without a doc if it repeats here."""
    passages = shard["bytes"].combine_chunks()
    data = np.frombuffer(b"".join(passages.to_pylist()), dtype=np.uint8)
    ends = np.cumsum(shard["size"].to_numpy() + LENGTH - 1)
    row = np.repeat(np.arange(len(passages)), np.diff(np.append(0, ends)))
    is_window = np.arange(len(data)) + LENGTH <= ends[row]
    order, begins = suffix_array(data, LENGTH)
    equal = common_prefixes(data, order, begins, LENGTH) >= LENGTH
    group = np.cumsum(~equal)
    windows = is_window[order]
    members = np.bincount(group, weights=windows)
    repeats = np.zeros(len(data), dtype=bool)
    repeats[order] = windows & (members[group] > 1)
    shift = shard["first"].to_numpy() - np.append(0, ends[:-1])
    first, last = _ranges(repeats)
    docs, none = shard["doc"].combine_chunks(), pa.nulls(len(first), pa.int64())
    out = [[docs.take(pa.array(row[first]))], [pa.array(first + shift[row[first]])], [pa.array(last + LENGTH + shift[row[first]])],
           [none], [none]]
    split = shard["shards"].to_numpy() > 1
    if split.any():
        place = order[windows]
        _, one = np.unique(group[windows], return_index=True)
        place = place[one]
        place = place[split[row[place]]]
        hashes = _window_hashes(data, place)
        anchors = shard["anchor"].to_numpy()
        known = pa.array(repeats[place])
        own = docs.take(pa.array(row[place]))
        start = place + shift[row[place]]
        for column, more in zip(out, (pc.if_else(known, pa.scalar(None, pa.binary()), own), pa.array(start), pa.array(start + LENGTH),
                                      pa.array(anchors[row[place]]), pa.array(hashes.view(np.int64)))):
            column.append(more)
    return pa.RecordBatch.from_arrays([pa.concat_arrays(c) for c in out], ["doc", "first", "end", "anchor", "hash"])


def _window_hashes(data: np.ndarray, places: np.ndarray) -> np.ndarray:
    out = np.zeros(len(places), dtype=np.uint64)
    for at in range(0, len(places), 4096):
        windows = data[places[at:at + 4096, None] + np.arange(LENGTH)]
        out[at:at + 4096] = (BYTE_VALUES[windows] * POWERS[:LENGTH]).sum(axis=1)
    return mix(out)


def _search_shards(batches):
    """Whole shards, several small ones at a time."""
    held, size, last = [], 0, None
    for batch in batches:
        keys = list(zip(batch.column("anchor").to_pylist(), batch.column("shard").to_pylist()))
        sizes = (batch.column("size").to_numpy() + LENGTH - 1).tolist()
        begin = 0
        for i, key in enumerate(keys):
            if key != last and size >= SHARD_BYTES:
                held.append(batch.slice(begin, i - begin))
                yield _search(pa.Table.from_batches(held))
                held, size, begin = [], 0, i
            last = key
            size += sizes[i]
        held.append(batch.slice(begin))
    if size:
        yield _search(pa.Table.from_batches(held))


def _shard_repeats(passages: DataFrame) -> DataFrame:
    """Bytes that repeat within or across shards: (doc, first, end)."""
    by_anchor = passages.groupBy("anchor").agg(F.sum(F.length("bytes")).alias("total"))
    large = by_anchor.filter(F.col("total") > SHARD_BYTES).select("anchor", F.ceil(F.col("total") / SHARD_BYTES).alias("shards"))
    dealt = passages.join(large, "anchor", "left").withColumn("shards", F.coalesce("shards", F.lit(1)).cast("long"))
    dealt = dealt.withColumn("shard", F.pmod("hash", "shards"))
    found = materialize(dealt.repartition("anchor", "shard").sortWithinPartitions("anchor", "shard").mapInArrow(_search_shards, _FOUND))
    across = (found.filter("hash IS NOT NULL").repartitionByRange("hash", "anchor").sortWithinPartitions("hash", "anchor")
              .mapInArrow(_merge, "doc binary, first long, end long"))
    return found.filter("hash IS NULL").select("doc", "first", "end").unionByName(across)


def _merge(batches):
    """Windows of all shards in order: those equal to a neighbour repeat."""
    held = None
    for batch in batches:
        table = pa.Table.from_batches([batch] if held is None else [*held.to_batches(), batch]).combine_chunks()
        keys = np.stack([table["hash"].to_numpy(), table["anchor"].to_numpy()])
        same = (keys[:, 1:] == keys[:, :-1]).all(axis=0)
        cut = int(np.flatnonzero(np.append(True, ~same))[-1])  # the last key may go on in the next batch
        held = table.slice(cut)
        yield from _equal(table.slice(0, cut), same[:max(cut - 1, 0)])
    if held is not None:
        yield from _equal(held, np.ones(len(held) - 1, dtype=bool))


def _equal(table: pa.Table, same: np.ndarray):
    if len(table):
        repeated = np.append(same, False) | np.append(False, same)
        keep = pc.and_(pa.array(repeated), pc.is_valid(table["doc"]))
        yield from table.select(["doc", "first", "end"]).filter(keep).to_batches()


def repeated_bytes(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """For each text in which something repeats: its MD5 digest ``doc`` and ``spans``, the
    ranges of repeated bytes, which may overlap, as structs (first, end)."""
    texts = _with_key(docs, text_col)
    total = docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    n_bits = range_bits(2 * total // SPREAD)
    passages = materialize(_passages(texts, _repeated_anchors(texts, n_bits)))
    distinct = materialize(passages.groupBy("anchor", "hash").agg(F.count("*").alias("copies"), F.min("place").alias("place")))

    def places(batches):
        for batch in batches:
            yield packed_counts(*np.unique(batch.column(0).to_numpy().view(np.uint64), return_counts=True), n_bits)

    unsettled = distinct.join(distinct.filter("copies = 1").select("anchor").distinct(), "anchor", "left_semi")
    to_search = frequent_hashes(unsettled.select("place").mapInArrow(places, COUNTS), n_bits, 1)
    whole = passages.join(distinct.filter("copies > 1"), ["anchor", "hash"], "left_semi").select(
        "doc", "first", (F.col("first") + F.col("size") + LENGTH - 1).alias("end"))
    spans = whole.unionByName(_shard_repeats(materialize(_passage_bytes(texts, to_search))))
    return spans.groupBy("doc").agg(F.collect_set(F.struct("first", "end")).alias("spans"))


_KEPT = "spans array<long>, kept binary"


def _cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
    merged, kept = [], []
    for text, found in zip(texts, spans):
        data = text.as_buffer().to_pybytes() if text.is_valid else b""
        edges = []
        if found.is_valid:
            first, end = (c.to_numpy() for c in found.values.flatten())
            order = np.argsort(first)
            first, end = first[order], np.maximum.accumulate(end[order])
            begins = np.append(True, first[1:] > end[:-1])
            edges = np.stack([first[begins], end[np.append(begins[1:], True)]], axis=1).ravel().tolist()
        merged.append(edges)
        outer = [0, *edges, len(data)]
        kept.append(b"".join(data[a:b] for a, b in zip(outer[::2], outer[1::2])))
    return pa.StructArray.from_arrays([pa.array(merged, pa.list_(pa.int64())), pa.array(kept, pa.binary())], ["spans", "kept"])


def remove_repeats(docs: DataFrame, text_col: str = "text", into: str = "repeats") -> DataFrame:
    """``docs`` with a struct column ``into``, which replaces one of that name: ``spans``,
    the byte ranges removed as first, end, first, end..., and ``kept``, the remaining bytes.
    A character may lose some of its bytes."""
    found = materialize(repeated_bytes(docs, text_col))
    rows = docs.select(F.struct("*").alias("row"), F.col(text_col).alias("text"))
    joined = rows.join(found, F.unhex(F.md5("text")) == F.col("doc"), "left")
    cut = joined.select("row", F.arrow_udf(_cut, _KEPT)("text", "spans").alias("cut"))
    return cut.select(*[F.col("row")[c].alias(c) for c in docs.columns if c != into], F.col("cut").alias(into))


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats elsewhere, and a digest of the rest."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    spans = F.col("repeats.spans")
    return remove_repeats(docs).select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        (F.coalesce(F.octet_length("text"), F.lit(0)) - F.octet_length("repeats.kept")).cast("long").alias("n_removed"),
        (F.size(spans) / 2).cast("long").alias("n_spans"), F.sha2("repeats.kept", 256).alias("kept_sha256"))
