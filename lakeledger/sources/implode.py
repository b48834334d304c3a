"""Decompressor for the PKWARE Data Compression Library "implode" format.

DBC files store the record bytes of a DBF file as one implode stream. The
format is published (it is the one zlib's ``contrib/blast`` decodes): a byte
telling whether literals are Huffman-coded, a byte with the dictionary size in
bits (4, 5 or 6), then an LSB-first bit stream of literals and
length/distance pairs, each length and distance prefix coded with a fixed
Huffman code whose bits are stored inverted. Length 519 ends the stream.

This module is the per-file kernel that Spark tasks call; it holds no Spark
code. Decoding is table driven: every code is looked up in one step from the
next ``maxbits`` stream bits, so the inner loop does a handful of integer
operations per symbol. A run of uncoded literals is copied in one step, however
long it is.
"""

from __future__ import annotations

import numpy as np


class ImplodeError(ValueError):
    """The stream is malformed or ends before its end code."""


# Fixed code-length tables of the format, in compact form: each byte holds
# (repeat count - 1) in its high nibble and a code length in its low nibble,
# listed in symbol order. Literal codes (256 symbols, used when the first
# stream byte is 1), length codes (16 symbols) and distance codes (64 symbols).
LITERAL_CODE_LENGTHS = bytes([
    11, 124, 8, 7, 28, 7, 188, 13, 76, 4, 10, 8, 12, 10, 12, 10, 8, 23, 8,
    9, 7, 6, 7, 8, 7, 6, 55, 8, 23, 24, 12, 11, 7, 9, 11, 12, 6, 7, 22, 5,
    7, 24, 6, 11, 9, 6, 7, 22, 7, 11, 38, 7, 9, 8, 25, 11, 8, 11, 9, 12,
    8, 12, 5, 38, 5, 38, 5, 11, 7, 5, 6, 21, 6, 10, 53, 8, 7, 24, 10, 27,
    44, 253, 253, 253, 252, 252, 252, 13, 12, 45, 12, 45, 12, 61, 12, 45,
    44, 173,
])
LENGTH_CODE_LENGTHS = bytes([2, 35, 36, 53, 38, 23])
DISTANCE_CODE_LENGTHS = bytes([2, 20, 53, 230, 247, 151, 248])

# Copy length of each length symbol: base value and number of extra bits.
LENGTH_BASE = (3, 2, 4, 5, 6, 7, 8, 9, 10, 12, 16, 24, 40, 72, 136, 264)
LENGTH_EXTRA = (0, 0, 0, 0, 0, 0, 0, 0, 1, 2, 3, 4, 5, 6, 7, 8)

END_OF_STREAM_LENGTH = 519


def _expand_lengths(compact: bytes) -> list[int]:
    lengths: list[int] = []
    for byte in compact:
        lengths.extend([byte & 15] * ((byte >> 4) + 1))
    return lengths


def _lookup_table(compact: bytes) -> tuple[list[int], int]:
    """Table from the next ``maxbits`` stream bits to ``symbol << 4 | length``.

    Codes are canonical (shorter codes first, then symbol order), read most
    significant bit first, with every bit inverted in the stream.
    """
    lengths = _expand_lengths(compact)
    maxbits = max(lengths)
    table = [-1] * (1 << maxbits)
    code = 0
    for length in range(1, maxbits + 1):
        for symbol, sym_len in enumerate(lengths):
            if sym_len != length:
                continue
            pattern = 0
            for i in range(length):
                bit = (code >> (length - 1 - i)) & 1
                pattern |= (bit ^ 1) << i
            entry = (symbol << 4) | length
            for high in range(1 << (maxbits - length)):
                table[pattern | (high << length)] = entry
            code += 1
        code <<= 1
    return table, maxbits


_LIT_TABLE, _LIT_BITS = _lookup_table(LITERAL_CODE_LENGTHS)
_LEN_TABLE, _LEN_BITS = _lookup_table(LENGTH_CODE_LENGTHS)
_DIST_TABLE, _DIST_BITS = _lookup_table(DISTANCE_CODE_LENGTHS)
_LEN_MASK = (1 << _LEN_BITS) - 1
_DIST_MASK = (1 << _DIST_BITS) - 1
_LIT_MASK = (1 << _LIT_BITS) - 1

# An uncoded literal takes 9 bits: a flag of 0 and the byte.
LITERAL_BITS = 9
# Input bytes whose literals are laid out together.
BLOCK = 1 << 16

# Padding lets the hot loop read without bounds checks; reads that reach
# into it are detected afterwards by comparing consumed bits with the input.
_PAD = bytes(8)


class _Literals:
    """The bytes of a block of the stream as uncoded literals, for a run from any bit on."""

    def __init__(self, data: bytes, start: int):
        block = np.frombuffer(data[start:start + BLOCK + 1], np.uint8).astype(np.uint16)
        pairs = block[:-1] | block[1:] << 8
        self.flags = np.unpackbits(block[:-1].astype(np.uint8), bitorder="little")
        self.values = np.stack([(pairs >> bit + 1).astype(np.uint8) for bit in range(8)], axis=1).ravel()
        self.lanes = [None] * LITERAL_BITS

    def run(self, bit: int) -> bytes:
        """The literals from ``bit`` of the block to the next other symbol or the end of the block."""
        first, lane = divmod(bit, LITERAL_BITS)
        if self.lanes[lane] is None:
            self.lanes[lane] = self.flags[lane::LITERAL_BITS].tobytes(), self.values[lane::LITERAL_BITS].tobytes()
        flags, values = self.lanes[lane]
        end = flags.find(1, first)
        return values[first:end] if end >= 0 else values[first:]


def explode(data: bytes, start: int = 0) -> bytes:
    """Decompress the implode stream that begins at ``data[start]``.

    Returns the decompressed bytes. Raises :class:`ImplodeError` when the
    header is invalid, a code is not in its table, a distance reaches before
    the start of the output, or the input ends before the end code.
    """
    avail_bits = (len(data) - start) * 8
    if avail_bits < 16:
        raise ImplodeError("implode stream shorter than its 2-byte header")
    coded_literals = data[start]
    dict_bits = data[start + 1]
    if coded_literals > 1:
        raise ImplodeError(f"invalid literal flag {coded_literals}")
    if dict_bits < 4 or dict_bits > 6:
        raise ImplodeError(f"invalid dictionary size {dict_bits}")
    buf_data = bytes(data[start:]) + _PAD
    limit = (len(buf_data) - len(_PAD)) * 8
    at = 16
    block, literals = -1, None
    out = bytearray()
    len_table, dist_table, lit_table = _LEN_TABLE, _DIST_TABLE, _LIT_TABLE
    from_bytes = int.from_bytes
    while at < limit:
        # A symbol takes at most 30 bits.
        pos = at >> 3
        bits = from_bytes(buf_data[pos:pos + 5], "little") >> (at & 7)
        if not bits & 1:
            if coded_literals:
                entry = lit_table[(bits >> 1) & _LIT_MASK]
                at += (entry & 15) + 1
                out.append(entry >> 4)
                continue
            if pos // BLOCK != block:
                block = pos // BLOCK
                literals = _Literals(buf_data, block * BLOCK)
            run = literals.run(at - block * BLOCK * 8)
            out += run
            at += len(run) * LITERAL_BITS
            continue
        bits >>= 1
        entry = len_table[bits & _LEN_MASK]
        nbits = entry & 15
        symbol = entry >> 4
        bits >>= nbits
        extra = LENGTH_EXTRA[symbol]
        length = LENGTH_BASE[symbol] + (bits & ((1 << extra) - 1))
        bits >>= extra
        at += 1 + nbits + extra
        if length == END_OF_STREAM_LENGTH:
            if at > limit:
                break
            return bytes(out)
        entry = dist_table[bits & _DIST_MASK]
        nbits = entry & 15
        low_bits = 2 if length == 2 else dict_bits
        bits >>= nbits
        dist = ((entry >> 4) << low_bits) + (bits & ((1 << low_bits) - 1)) + 1
        at += nbits + low_bits
        size = len(out)
        if dist > size:
            raise ImplodeError("implode distance reaches before the output start")
        begin = size - dist
        if dist >= length:
            out += out[begin:begin + length]
        else:
            out += (out[begin:] * (length // dist + 1))[:length]
    raise ImplodeError("implode stream ends before its end code")
