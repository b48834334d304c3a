"""Build DBF and DBC bytes in tests (an independent writer and an implode
encoder that emits literals and simple matches)."""

from __future__ import annotations

import struct

from bruteforce import BASE, DISTANCE_LENGTHS, EXTRA, LENGTH_LENGTHS, LITERAL_LENGTHS


def dbf(fields, rows, deleted=(), eof=True, record_count=None) -> bytes:
    """fields: [(name, type, width, decimals)]; rows: lists of raw field strings
    (latin-1) or bytes."""
    h = 32 + 32 * len(fields) + 1
    rl = 1 + sum(f[2] for f in fields)
    n = len(rows) if record_count is None else record_count
    out = bytearray(struct.pack("<BBBBIHH", 3, 124, 1, 1, n, h, rl) + bytes(20))
    for name, typ, width, dec in fields:
        d = bytearray(32)
        d[: len(name)] = name.encode("ascii")
        d[11] = ord(typ)
        d[16] = width
        d[17] = dec
        out += d
    out.append(0x0D)
    for i, row in enumerate(rows):
        out.append(0x2A if i in deleted else 0x20)
        for (name, typ, width, dec), value in zip(fields, row):
            raw = value if isinstance(value, bytes) else value.encode("latin-1")
            raw = raw.ljust(width, b" ") if typ in "CL" else raw.rjust(width, b" ")
            out += raw[:width]
    if eof:
        out.append(0x1A)
    return bytes(out)


def _codes(compact):
    lengths = []
    for b in compact:
        lengths += [b & 15] * ((b >> 4) + 1)
    table, code = {}, 0
    for n in range(1, 14):
        for sym, ln in enumerate(lengths):
            if ln == n:
                table[sym] = (code, n)
                code += 1
        code <<= 1
    return table


_LIT, _LEN, _DIST = _codes(LITERAL_LENGTHS), _codes(LENGTH_LENGTHS), _codes(DISTANCE_LENGTHS)


class _Bits:
    def __init__(self):
        self.out = bytearray()
        self.acc = 0
        self.n = 0

    def put(self, value, count):
        for i in range(count):
            self.acc |= ((value >> i) & 1) << self.n
            self.n += 1
            if self.n == 8:
                self.out.append(self.acc)
                self.acc, self.n = 0, 0

    def code(self, table, sym):
        code, n = table[sym]
        for i in range(n - 1, -1, -1):
            self.put(((code >> i) & 1) ^ 1, 1)

    def done(self):
        if self.n:
            self.out.append(self.acc)
        return bytes(self.out)


def _length_symbol(length):
    for sym in range(15, -1, -1):
        if BASE[sym] <= length < BASE[sym] + (1 << EXTRA[sym]):
            return sym
    raise ValueError(length)


def implode(data: bytes, coded_literals: bool = False, dict_bits: int = 6) -> bytes:
    """Encode with greedy matches (distance up to the dictionary size)."""
    w = _Bits()
    w.put(1 if coded_literals else 0, 8)
    w.put(dict_bits, 8)
    i = 0
    window = 1 << (6 + dict_bits)
    while i < len(data):
        best_len, best_dist = 0, 0
        for dist in range(1, min(i, window) + 1):
            length = 0
            while length < 518 and i + length < len(data) and data[i + length - dist] == data[i + length]:
                length += 1
            limit_dist = 256 if length == 2 else window
            if length > best_len and length >= 2 and dist <= limit_dist:
                best_len, best_dist = length, dist
        if best_len >= 3 or (best_len == 2 and best_dist <= 256):
            w.put(1, 1)
            sym = _length_symbol(best_len)
            w.code(_LEN, sym)
            w.put(best_len - BASE[sym], EXTRA[sym])
            low = 2 if best_len == 2 else dict_bits
            d = best_dist - 1
            w.code(_DIST, d >> low)
            w.put(d & ((1 << low) - 1), low)
            i += best_len
        else:
            w.put(0, 1)
            if coded_literals:
                w.code(_LIT, data[i])
            else:
                w.put(data[i], 8)
            i += 1
    w.put(1, 1)
    sym = _length_symbol(519)
    w.code(_LEN, sym)
    w.put(519 - BASE[sym], EXTRA[sym])
    return w.done()


def dbc(dbf_bytes: bytes, coded_literals: bool = False) -> bytes:
    h = struct.unpack("<H", dbf_bytes[8:10])[0]
    return dbf_bytes[:h] + b"\x00\x00\x00\x00" + implode(dbf_bytes[h:], coded_literals)
