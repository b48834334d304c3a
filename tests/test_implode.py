import random

import pytest
from bruteforce import blast
from dbfwriter import implode

from lakeledger.sources.implode import BLOCK, ImplodeError, _Literals, explode


def test_published_example():
    assert explode(bytes.fromhex("00048224258F807F")) == b"AIAIAIAIAIAIA"


@pytest.mark.parametrize("coded", [False, True])
@pytest.mark.parametrize("dict_bits", [4, 5, 6])
def test_round_trip(coded, dict_bits):
    rng = random.Random(dict_bits * 2 + coded)
    words = [b"2000001", b"110010", b"202307", b"   ", b"*", b"\xc3o"]
    data = b"".join(rng.choice(words) + bytes([rng.randrange(256)]) for _ in range(400))
    packed = implode(data, coded, dict_bits)
    assert explode(packed) == data
    assert blast(packed) == data


def only_literals(data):
    """A stream without any matches."""
    end = "".join(f"{byte:08b}"[::-1] for byte in implode(b"")[2:])
    bits = "".join("0" + f"{byte:08b}"[::-1] for byte in data) + end
    return bytes([0, 6]) + int(bits[::-1], 2).to_bytes(-(-len(bits) // 8), "little")


def test_long_runs_of_literals_are_single_steps(monkeypatch):
    runs, run = [], _Literals.run
    monkeypatch.setattr(_Literals, "run", lambda self, bit: runs.append(run(self, bit)) or runs[-1])
    data = random.Random(3).randbytes(3 * BLOCK)
    assert explode(only_literals(data)) == data
    assert len(runs) <= 5


def test_empty_stream():
    assert explode(implode(b"")) == b""


@pytest.mark.parametrize("cut", [1, 2, 5, 50])
def test_truncated_stream_is_rejected(cut):
    data = bytes(range(256)) * 4
    packed = implode(data)
    with pytest.raises(ImplodeError):
        explode(packed[:-cut])


@pytest.mark.parametrize("head", [b"", b"\x00", b"\x02\x04", b"\x00\x07"])
def test_bad_header(head):
    with pytest.raises(ImplodeError):
        explode(head + b"\x00" * 8)


def test_distance_before_start():
    # Made up for the test: a length/distance pair as the first symbol.
    with pytest.raises(ImplodeError):
        explode(bytes([0, 4, 0xFF, 0xFF, 0xFF, 0xFF]))
