"""Words of an Arrow string column as 64-bit hashes, computed with numpy.

Texts are scanned as one flat byte buffer in segments of 64 KB, cut
between words, so memory does not depend on how long a text is. A word's hash
depends only on its bytes (with A-Z lowered), never on where it stands.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SEGMENT_BYTES = 1 << 16
ODD = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value (invertible)."""
    x = x ^ (x >> np.uint64(31))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(29)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(32)
    return x


LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
BYTE_VALUES = mix((np.arange(256, dtype=np.uint64) + np.uint64(1)) * ODD)[LOWER]

# Words are runs of anything but ASCII white space.
SPACED = np.ones(256, dtype=bool)
SPACED[[9, 10, 11, 12, 13, 32]] = False

# Words are runs of letters, digits and non-ASCII characters.
ALPHANUMERIC = np.zeros(256, dtype=bool)
ALPHANUMERIC[48:58] = ALPHANUMERIC[65:91] = ALPHANUMERIC[97:123] = ALPHANUMERIC[128:] = True


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_BASE = 0xD6E8FEB86659FD93
_POWERS = _powers(_BASE, SEGMENT_BYTES + 1)
_INVERSE = _powers(pow(_BASE, -1, 1 << 64), SEGMENT_BYTES + 1)


@dataclass
class Words:
    """Word ``i`` covers bytes ``starts[i]:ends[i]`` of ``data``; the words of
    row ``r`` are ``rows[r]:rows[r + 1]``."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    rows: np.ndarray
    data: np.ndarray


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The flat bytes of a string column and each row's offsets; null is empty."""
    if texts.null_count:
        texts = texts.fill_null("")
    wide = pa.types.is_large_string(texts.type)
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, dtype=np.int64 if wide else np.int32)[texts.offset:texts.offset + len(texts) + 1]
    if data is None or not len(texts):
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, dtype=np.uint8)[at[0]:at[-1]], at.astype(np.int64) - int(at[0])


def _cut(inside: np.ndarray, first: int, last: int) -> int:
    """Where to end a segment that should end near ``last``: between words."""
    if last >= len(inside):
        return len(inside)
    back = np.flatnonzero(~inside[first:last])
    if len(back):
        return first + int(back[-1]) + 1
    while last < len(inside):  # one word longer than a segment
        ahead = np.flatnonzero(~inside[last:last + SEGMENT_BYTES])
        if len(ahead):
            return last + int(ahead[0])
        last += SEGMENT_BYTES
    return len(inside)


def hash_words(texts: pa.Array, word_bytes: np.ndarray) -> Words:
    """Find and hash the words of every row. ``word_bytes`` marks the bytes
    that belong to words."""
    data, offsets = text_bytes(texts)
    inside = word_bytes[data]
    first_of_row = np.zeros(len(data) + 1, dtype=bool)
    first_of_row[offsets] = True
    begins = inside.copy()
    begins[1:] &= ~inside[:-1] | first_of_row[1:-1]
    finishes = inside.copy()
    finishes[:-1] &= ~inside[1:] | first_of_row[1:-1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(finishes) + 1
    hashes = np.empty(len(starts), dtype=np.uint64)
    done = at = 0
    while at < len(data):
        end = _cut(inside, at, at + SEGMENT_BYTES)
        upto = int(np.searchsorted(starts, end))
        if upto > done:
            powers, inverse = _POWERS, _INVERSE
            if end - at > SEGMENT_BYTES:
                powers = _powers(_BASE, end - at + 1)
                inverse = _powers(pow(_BASE, -1, 1 << 64), end - at + 1)
            sums = np.zeros(end - at + 1, dtype=np.uint64)
            np.cumsum(BYTE_VALUES[data[at:end]] * powers[:end - at], out=sums[1:])
            a, b = starts[done:upto] - at, ends[done:upto] - at
            hashes[done:upto] = mix((sums[b] - sums[a]) * inverse[a])
        done, at = upto, end
    return Words(hashes, starts, ends, np.searchsorted(starts, offsets), data)


def windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash for every run of ``size`` consecutive words. Runs of different
    sizes get different hashes. Runs across rows are for the caller to skip."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64)
    total = np.full(n, size, dtype=np.uint64)
    for k in range(size):
        total *= ODD
        total += hashes[k:k + n]
    return mix(total)


def slices(texts: pa.Array, max_bytes: int = 1 << 20):
    """Consecutive slices of a string column of about ``max_bytes`` each (or a
    single longer text), as (first row, slice)."""
    if texts.null_count:
        texts = texts.fill_null("")
    _, offsets = text_bytes(texts)
    row = 0
    while row < len(texts):
        upto = max(row + 1, int(np.searchsorted(offsets, offsets[row] + max_bytes, side="right")) - 1)
        yield row, texts.slice(row, upto - row)
        row = upto
