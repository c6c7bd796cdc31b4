"""Words of a text as 64-bit hashes, computed on whole byte arrays.

A word is a maximal run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return. Hashes are polynomial in the bytes (or, for word sequences, in
the word hashes), modulo 2**64, so every run is read off one running sum. Two different
sequences agree with probability near 2**-64.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

BASE = 0x9E3779B97F4A7C15 | 1
_MODULUS = 1 << 64
SEPARATORS = np.zeros(256, dtype=bool)
SEPARATORS[[0x20, *range(0x09, 0x0E)]] = True
# Splits at every ASCII character that is no letter or digit.
NOT_ALPHANUMERIC = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
_powers: dict[str, np.ndarray] = {}


def _power_table(size: int) -> tuple[np.ndarray, np.ndarray]:
    """``BASE**i`` and ``BASE**-i`` modulo 2**64 for i below ``size`` (grown on demand)."""
    if len(_powers.get("up", ())) < size:
        size = max(1 << 16, 1 << (size - 1).bit_length())
        for name, factor in (("up", BASE), ("down", pow(BASE, -1, _MODULUS))):
            steps = np.full(size, factor, dtype=np.uint64)
            steps[0] = 1
            _powers[name] = np.multiply.accumulate(steps)
    return _powers["up"], _powers["down"]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    x = values.copy()
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def word_edges(raw: bytes, separators: np.ndarray = SEPARATORS) -> tuple[np.ndarray, np.ndarray]:
    """Start and end byte of each word."""
    apart = np.ones(len(raw) + 2, dtype=bool)
    apart[1:-1] = separators[np.frombuffer(raw, dtype=np.uint8)]
    edges = np.flatnonzero(apart[1:] != apart[:-1])
    return edges[0::2], edges[1::2]


def run_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One hash for the values from each start up to its end."""
    up, down = _power_table(len(values) + 1)
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * up[:len(values)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


def word_hashes(raw: bytes | None, separators: np.ndarray = SEPARATORS,
                letters: np.ndarray | None = None) -> np.ndarray:
    """One hash per word, in text order. ``letters`` maps bytes before hashing (case)."""
    if not raw:
        return np.zeros(0, dtype=np.uint64)
    starts, ends = word_edges(raw, separators)
    data = np.frombuffer(raw, dtype=np.uint8)
    data = data if letters is None else letters[data]
    return run_hashes(data.astype(np.uint64) + np.uint64(1), starts, ends)


def window_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """One hash per run of ``length`` consecutive words; empty when there are fewer."""
    count = len(words) - length + 1
    if count <= 0:
        return np.zeros(0, dtype=np.uint64)
    starts = np.arange(count)
    return run_hashes(words, starts, starts + length)


def sequence_hash(words: np.ndarray) -> np.uint64:
    """Hash of the whole sequence."""
    return window_hashes(words, len(words))[0] if len(words) else np.uint64(0)


LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def utf8(column: pa.Array) -> list[bytes | None]:
    """The UTF-8 bytes of each text of an Arrow column."""
    return column.cast(pa.binary()).to_pylist()


def signed(values: np.ndarray) -> np.ndarray:
    """The same 64 bits as Spark's LONG."""
    return np.ascontiguousarray(values, dtype=np.uint64).view(np.int64)


def unsigned(values) -> np.ndarray:
    return np.asarray(values, dtype=np.int64).view(np.uint64)
