"""Words and word windows of whole Arrow string columns, as NumPy arrays.

A word is a run of bytes other than space, tab, line feed, vertical tab, form feed
and carriage return.  Words and windows are identified by 64-bit rolling hashes, so
a window of any length costs the same.  Texts are handled in slices of about a
megabyte, so memory does not grow with the size of an Arrow batch; only a single
longer text makes a longer slice.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers one to one, so that close values end far apart."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0xD6E8FEB86659FD93))
_FOLDED_VALUES = _BYTE_VALUES.copy()
_FOLDED_VALUES[65:91] = _BYTE_VALUES[97:123]
_SPACE = np.zeros(256, bool)
_SPACE[[32, 9, 10, 11, 12, 13]] = True
_SIGNS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of the hash base and of its inverse (modulo 2**64)."""
    if len(_powers[0]) < n:
        for k, base in enumerate((_BASE, _INVERSE)):
            steps = np.full(max(n, SLICE_BYTES + 1), base, np.uint64)
            steps[0] = 1
            _powers[k] = np.multiply.accumulate(steps)
    return _powers[0], _powers[1]


def _range_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of values[start:end] for each pair, equal for equal content wherever it stands."""
    power, inverse = _power_tables(len(values) + 1)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * power[: len(values)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverse[starts])


@dataclass
class TextWords:
    """Words of a few texts: text i of the slice has words ``bounds[i]:bounds[i + 1]``."""

    first: int
    texts: pa.Array
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray
    data: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Start and hash of every run of ``size`` words that lies in one text."""
        n = len(self.hashes)
        if n < size:
            return np.zeros(0, np.int64), np.zeros(0, np.uint64)
        last = np.repeat(self.bounds[1:], self.counts())
        starts = np.flatnonzero(np.arange(n) + size <= last)
        return starts, _range_hashes(self.hashes, starts, starts + size)


def text_slices(texts: pa.Array, fold_case: bool = False, drop_signs: bool = False) -> Iterator[TextWords]:
    """Words of all texts, slice by slice; a null text has none.

    ``fold_case`` treats A-Z as a-z, ``drop_signs`` treats ASCII signs as spaces.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    values = _FOLDED_VALUES if fold_case else _BYTE_VALUES
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + SLICE_BYTES, side="right")) - 1
        last = min(max(last, first + 1), len(texts))
        data = raw[offsets[first] : offsets[last]]
        own = offsets[first : last + 1] - offsets[first]
        space = np.ones(len(data) + 2, bool)
        space[1:-1] = (_SIGNS if drop_signs else _SPACE)[data]
        edge = np.zeros(len(data) + 1, bool)
        edge[own] = True
        word = ~space[1:-1]
        starts = np.flatnonzero(word & (space[:-2] | edge[:-1]))
        ends = np.flatnonzero(word & (space[2:] | edge[1:])) + 1
        hashes = _range_hashes(values[data], starts, ends)
        yield TextWords(first, texts.slice(first, last - first), starts, ends, hashes,
                        np.searchsorted(starts, own), data)
        first = last
