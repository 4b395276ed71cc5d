"""A sketch of the 64-bit keys that repeat in a table, counted exactly by a shuffle.

Tasks sort their keys and send 4 bytes of each to the slice that its leading bits name;
there equal keys meet and are counted, so work and disk grow in step with the texts.
Only keys that repeat enter the sketch: its cells hold the logarithmic level of their
counts in 4 bits.  A key that repeats is never missed.  One that does not may share a
cell with one that does, which costs work but never a result.  The number of cells follows
the size of the texts up to ``MAX_CELLS`` (128 MB packed), which bounds what the driver
and each Python worker hold.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessellate.llm.storage import save

MIN_CELLS, MAX_CELLS = 1 << 16, 1 << 28
#: Keys are counted in slices by their first 10 bits, and told apart in a slice by the next 32.
SLICE_BITS = 10
SLICES = 1 << SLICE_BITS
#: Keys that a task sorts at a time.
CHUNK_KEYS = 1 << 21
#: Smallest count of each 4-bit level.
LEVELS = np.array([0, 1, 2, 3, 4, 6, 8, 12, 16, 24, 32, 48, 64, 96, 128, 192], np.uint8)
_LEVEL_OF = (np.searchsorted(LEVELS, np.arange(256), side="right") - 1).astype(np.uint8)


def levels(packed: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Estimated count level of each key (0 to 15); 2 or more: it may repeat."""
    cell = (keys >> np.uint64(65 - (2 * len(packed)).bit_length())).astype(np.int64)
    return (packed[cell >> 1] >> ((cell & 1) << 2).astype(np.uint8)) & np.uint8(15)


def _chunks(arrays: Iterator[np.ndarray]) -> Iterator[np.ndarray]:
    """The same keys in arrays of about CHUNK_KEYS."""
    some, n = [], 0
    for array in arrays:
        some.append(array)
        n += len(array)
        if n >= CHUNK_KEYS:
            yield np.concatenate(some)
            some, n = [], 0
    if n:
        yield np.concatenate(some)


def _binary(values: np.ndarray, cuts: np.ndarray) -> pa.BinaryArray:
    return pa.BinaryArray.from_buffers(pa.binary(), len(cuts) - 1, [
        None, pa.py_buffer((cuts * values.itemsize).astype(np.int32)), pa.py_buffer(values)])


def _repeated(parts: list[tuple[bytes, bytes]], cells: int) -> np.ndarray:
    """Counts of the keys of a slice that repeat, summed by cell and capped."""
    keys = np.concatenate([np.frombuffer(k, np.uint32) for k, _ in parts]).astype(np.uint64) << np.uint64(8)
    keys |= np.concatenate([np.frombuffer(n, np.uint8) for _, n in parts])
    keys.sort()
    times, keys = (keys & np.uint64(255)).astype(np.int64), keys >> np.uint64(8)
    at = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
    times = np.add.reduceat(times, at)
    at, times = at[times > 1], times[times > 1]
    cell = (keys[at] >> np.uint64(33 - cells.bit_length())).astype(np.int64)
    return np.minimum(np.bincount(cell, times, cells), 255).astype(np.uint8)


def build_sketch(texts: DataFrame, keys: Callable[[pa.RecordBatch], Iterator[np.ndarray]], column: str = "text") -> np.ndarray:
    """Packed levels of the keys of all rows.  ``keys`` yields the keys of a batch in small arrays."""
    words = int(texts.select(F.sum(F.octet_length(column).cast("long"))).first()[0] or 0) // 7
    cells = 1 << min(max(words // 2, MIN_CELLS - 1).bit_length(), MAX_CELLS.bit_length() - 1)
    each = cells // SLICES

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for some in _chunks(part for batch in batches for part in keys(batch)):
            some.sort()
            at = np.flatnonzero(np.concatenate(([True], some[1:] != some[:-1])))
            times = np.minimum(np.diff(at, append=len(some)), 255).astype(np.uint8)
            some = some[at]
            cuts = np.append(np.searchsorted(some, np.arange(SLICES, dtype=np.uint64) << np.uint64(64 - SLICE_BITS)), len(some))
            rest = (some >> np.uint64(32 - SLICE_BITS)).astype(np.uint32)
            yield pa.RecordBatch.from_pydict({"slice": np.arange(SLICES, dtype=np.int32), "keys": _binary(rest, cuts), "times": _binary(times, cuts)})

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts: dict[int, list[tuple[bytes, bytes]]] = {}
        for batch in batches:
            for k, some, times in zip(*(batch[c].to_pylist() for c in ("slice", "keys", "times")), strict=True):
                if some:
                    parts.setdefault(k, []).append((some, times))
        while parts:
            k, own = parts.popitem()
            level = _LEVEL_OF[_repeated(own, each)]
            if level.any():
                blob = pa.compress((level[::2] | (level[1::2] << 4)).tobytes(), codec="zstd", asbytes=True)
                yield pa.RecordBatch.from_pydict({"slice": pa.array([k], pa.int32()), "cells": [blob]})

    merged = (texts.mapInArrow(split, "slice int, keys binary, times binary")
              .repartition(16 + (words >> 22), "slice").mapInArrow(merge, "slice int, cells binary"))
    packed = np.zeros(cells // 2, np.uint8)
    # The driver fetches a few slices at a time: a job for each partition, so they are brought together first.
    for row in save(merged, "sketch").coalesce(4).toLocalIterator():
        part = pa.decompress(bytes(row["cells"]), each // 2, codec="zstd", asbytes=True)
        packed[row["slice"] * each // 2 : (row["slice"] + 1) * each // 2] = np.frombuffer(part, np.uint8)
    return packed
