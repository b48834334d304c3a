"""A bitmap of the hashes that occur often in a corpus, small enough for every task.

Each task counts its own hashes and sends the sorted counts in ranges; one range is
merged at a time. The bitmap has a fixed size whatever the corpus, so a rare hash may
look frequent when there are very many frequent ones. It never misses a frequent
hash: callers use it to leave work out, and count exactly what it lets through.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

BITS = 27
COUNTS = "part int, counts binary"
# Hashes merged at a time, about.
RANGE_SIZE = 1 << 22


def range_bits(n_hashes: int) -> int:
    """How many leading bits tell the ranges apart, for about so many hashes."""
    return min(max(6, (n_hashes // RANGE_SIZE).bit_length()), BITS - 3)


def packed_counts(hashes: np.ndarray, counts: np.ndarray, n_bits: int) -> pa.RecordBatch:
    """Sorted distinct hashes, cut into ranges. The lowest byte holds the count, at most 255."""
    values = (hashes & ~np.uint64(255)) | np.minimum(counts, 255).astype(np.uint64)
    edges = np.searchsorted(hashes, np.arange(1, 1 << n_bits, dtype=np.uint64) << np.uint64(64 - n_bits))
    parts = [p.tobytes() for p in np.split(values, edges)]
    filled = [i for i, p in enumerate(parts) if p]
    return pa.RecordBatch.from_arrays([pa.array(filled, pa.int32()), pa.array([parts[i] for i in filled], pa.binary())],
                                      ["part", "counts"])


def _range_bitmap(counts: list[bytes], n_bits: int, min_count: int) -> bytes:
    values = np.sort(np.frombuffer(b"".join(counts), dtype=np.uint64))
    first = np.flatnonzero(np.append(True, values[1:] >> np.uint64(8) != values[:-1] >> np.uint64(8)))
    total = np.add.reduceat(values & np.uint64(255), first)
    often = values[first[total >= min(min_count, 255)]] >> np.uint64(64 - BITS)
    out = np.zeros(1 << (BITS - n_bits), dtype=bool)
    out[often & np.uint64(len(out) - 1)] = True
    return np.packbits(out).tobytes()


class FrequentHashes:
    def __init__(self, bits: np.ndarray):
        self.bits = bits

    def has(self, hashes: np.ndarray) -> np.ndarray:
        place = hashes >> np.uint64(64 - BITS)
        return (self.bits[place >> np.uint64(3)] >> (np.uint64(7) - (place & np.uint64(7))).astype(np.uint8)) & 1 == 1


def frequent_hashes(counts: DataFrame, n_bits: int, min_count: int) -> FrequentHashes:
    """Merge rows of :func:`packed_counts` into the bitmap of hashes that occur ``min_count`` times."""
    def merge(batches):
        part, held = None, []
        for batch in batches:
            for own, values in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if own != part and held:
                    yield part, _range_bitmap(held, n_bits, min_count)
                    held = []
                part = own
                held.append(values)
        if held:
            yield part, _range_bitmap(held, n_bits, min_count)

    def rows(batches):
        for part, bits in merge(batches):
            yield pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([bits], pa.binary())], ["part", "bits"])

    merged = (counts.repartition(1 << min(n_bits, 12), "part").sortWithinPartitions("part")
              .mapInArrow(rows, "part int, bits binary"))
    bits = np.zeros((1 << n_bits, (1 << (BITS - n_bits)) // 8), dtype=np.uint8)
    for part, found in merged.toLocalIterator():
        bits[part] = np.frombuffer(found, dtype=np.uint8)
    return FrequentHashes(bits.ravel())
