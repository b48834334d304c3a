"""Plain-Python reading of DBF and DBC bytes, written independently of the
library, to check the Spark decoders file by file."""

from __future__ import annotations

import datetime as dt
import decimal
import struct

# Code-length tables and length codes of the implode format, as published
# with zlib's contrib/blast (compact form: high nibble = repeat - 1, low = length).
LITERAL_LENGTHS = [11, 124, 8, 7, 28, 7, 188, 13, 76, 4, 10, 8, 12, 10, 12, 10, 8, 23, 8,
                   9, 7, 6, 7, 8, 7, 6, 55, 8, 23, 24, 12, 11, 7, 9, 11, 12, 6, 7, 22, 5,
                   7, 24, 6, 11, 9, 6, 7, 22, 7, 11, 38, 7, 9, 8, 25, 11, 8, 11, 9, 12,
                   8, 12, 5, 38, 5, 38, 5, 11, 7, 5, 6, 21, 6, 10, 53, 8, 7, 24, 10, 27,
                   44, 253, 253, 253, 252, 252, 252, 13, 12, 45, 12, 45, 12, 61, 12, 45,
                   44, 173]
LENGTH_LENGTHS = [2, 35, 36, 53, 38, 23]
DISTANCE_LENGTHS = [2, 20, 53, 230, 247, 151, 248]
BASE = [3, 2, 4, 5, 6, 7, 8, 9, 10, 12, 16, 24, 40, 72, 136, 264]
EXTRA = [0, 0, 0, 0, 0, 0, 0, 0, 1, 2, 3, 4, 5, 6, 7, 8]


class Broken(Exception):
    pass


def _code(compact):
    lengths = []
    for b in compact:
        lengths += [b & 15] * ((b >> 4) + 1)
    codes = {}
    code = 0
    for n in range(1, 14):
        for sym, ln in enumerate(lengths):
            if ln == n:
                codes[(n, code)] = sym
                code += 1
        code <<= 1
    return codes


_LIT, _LEN, _DIST = _code(LITERAL_LENGTHS), _code(LENGTH_LENGTHS), _code(DISTANCE_LENGTHS)


def blast(data: bytes) -> bytes:
    """Bit-by-bit implode decoder."""
    pos = [0]

    def bit():
        i = pos[0]
        if i >= len(data) * 8:
            raise Broken("out of input")
        pos[0] += 1
        return (data[i >> 3] >> (i & 7)) & 1

    def bits(n):
        return sum(bit() << k for k in range(n))

    def huff(codes):
        code = 0
        for n in range(1, 14):
            code = (code << 1) | (bit() ^ 1)
            if (n, code) in codes:
                return codes[(n, code)]
        raise Broken("bad code")

    lit, dic = bits(8), bits(8)
    if lit > 1 or dic not in (4, 5, 6):
        raise Broken("bad header")
    out = bytearray()
    while True:
        if bit():
            sym = huff(_LEN)
            length = BASE[sym] + bits(EXTRA[sym])
            if length == 519:
                return bytes(out)
            low = 2 if length == 2 else dic
            dist = (huff(_DIST) << low) + bits(low) + 1
            if dist > len(out):
                raise Broken("too far")
            for _ in range(length):
                out.append(out[-dist])
        else:
            out.append(huff(_LIT) if lit else bits(8))


def header(content: bytes):
    """(record_count, header_length, record_length, fields) or None."""
    if content is None or len(content) < 32:
        return None
    n, h, rl = struct.unpack("<IHH", content[4:12])
    if h < 33 or (h - 33) % 32 or len(content) < h or content[h - 1] != 0x0D:
        return None
    fields, off = [], 1
    for i in range((h - 33) // 32):
        d = content[32 + 32 * i: 64 + 32 * i]
        if d[0] == 0x0D:
            return None
        name = d[:11].split(b"\0")[0].decode("ascii", "replace")
        fields.append((i + 1, name, chr(d[11]), d[16], d[17], off))
        off += d[16]
    if off != rl:
        return None
    return n, h, rl, fields


def dbf_bytes(uri: str, content: bytes):
    """DBF bytes of a raw object, or None when a DBC stream is broken."""
    if uri.lower().endswith(".dbc"):
        if content is None or len(content) < 12:
            return None
        h = struct.unpack("<H", content[8:10])[0]
        if len(content) < h + 4:
            return None
        try:
            return content[:h] + blast(content[h + 4:])
        except Broken:
            return None
    return content


def records(data: bytes):
    """[(record_no, deleted, record bytes)] of a complete file, else None."""
    hd = header(data)
    if hd is None:
        return None
    n, h, rl, _ = hd
    if len(data) < h + n * rl:
        return None
    return [(i + 1, data[h + i * rl] == 0x2A, data[h + i * rl: h + (i + 1) * rl]) for i in range(n)]


def typed(text: str, typ: str, width: int, decimals: int):
    s = text.strip(" ")
    if typ == "C":
        t = text.rstrip(" ")
        return t if t else None
    if typ == "L":
        return True if s in ("T", "t", "Y", "y") else False if s in ("F", "f", "N", "n") else None
    if typ == "D":
        if len(s) != 8 or not s.isdigit():
            return None
        try:
            return dt.date(int(s[:4]), int(s[4:6]), int(s[6:]))
        except ValueError:
            return None
    if typ in ("N", "F"):
        try:
            v = decimal.Decimal(s)
        except decimal.InvalidOperation:
            return None
        if not v.is_finite():
            return None
        if typ == "F":
            return float(v)
        if decimals == 0 and width <= 18:
            return int(v) if v == v.to_integral_value() else None
        q = v.quantize(decimal.Decimal(1).scaleb(-decimals), rounding=decimal.ROUND_HALF_UP)
        prec = max(width, decimals + 1)
        return q if len(q.as_tuple().digits) <= prec or q == 0 else None
    raise ValueError(typ)


def decode_file(uri: str, content: bytes, layout_fields=None):
    """Live records of a complete file as tuples (record_no, values...)."""
    data = dbf_bytes(uri, content)
    if data is None:
        return None
    recs = records(data)
    if recs is None:
        return None
    fields = header(data)[3]
    if layout_fields is not None and [(f[1], f[2], f[3], f[4]) for f in fields] != layout_fields:
        return None
    out = []
    for no, deleted, rec in recs:
        if deleted:
            continue
        vals = [typed(rec[f[5]: f[5] + f[3]].decode("latin-1"), f[2], f[3], f[4]) for f in fields]
        out.append((no, *vals))
    return out
