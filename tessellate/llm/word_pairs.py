"""How often each word follows another in a corpus, and sums over the pairs of each text.

The most frequent words have numbers, all others share the last one, and the end of a text
is word 0, which also stands before its first word.  A pair of numbers is one integer of 40
bits.  Tasks sort their pairs and send them, packed, to the part of the range they belong to;
there equal pairs meet, so work and disk grow in step with the texts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessellate.llm.storage import save
from tessellate.llm.words import TextWords, text_slices

NUMBER_BITS = 20
PAIR_BITS = 2 * NUMBER_BITS
#: Pairs are spread over their range by an odd factor, which its inverse undoes.
_SPREAD = np.uint64(0x9E3779B97F)
_GATHER = np.uint64(pow(0x9E3779B97F, -1, 1 << PAIR_BITS))
_MASK = np.uint64((1 << PAIR_BITS) - 1)
#: Pairs that a task sorts at a time, about; 24 bits number their texts.
CHUNK_PAIRS = 1 << 20
_TEXT_BITS = np.uint64(64 - PAIR_BITS)


def numbers(known: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Place of each word in the sorted hashes of known words, or their number."""
    at = np.searchsorted(known, hashes)
    at[known[np.minimum(at, len(known) - 1)] != hashes] = len(known)
    return at


def text_pairs(words: TextWords, word_numbers: np.ndarray) -> np.ndarray:
    """The pairs of each text, one more than it has words."""
    line = np.insert(word_numbers, words.bounds[1:], 0).astype(np.uint64)
    pairs = line.copy()
    pairs[1:] |= line[:-1] << np.uint64(NUMBER_BITS)
    return (pairs * _SPREAD) & _MASK


def members(pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of the first and the second word of each pair."""
    plain = ((pairs * _GATHER) & _MASK).astype(np.int64)
    return plain >> NUMBER_BITS, plain & ((1 << NUMBER_BITS) - 1)


def _pack(values: np.ndarray, width: int) -> bytes:
    """Integers of ``width`` bytes, compressed with all first bytes first."""
    planes = values.astype(np.uint64).view(np.uint8).reshape(-1, 8)[:, :width].T
    return pa.compress(np.ascontiguousarray(planes), codec="zstd", asbytes=True)


def _unpack(blob: bytes, n: int, width: int) -> np.ndarray:
    values = np.zeros((n, 8), np.uint8)
    values[:, :width] = np.frombuffer(pa.decompress(blob, n * width, codec="zstd"), np.uint8).reshape(width, n).T
    return values.view(np.uint64).ravel()


def _by_part(pairs: np.ndarray, values: np.ndarray, parts: int, width: int) -> dict[str, pa.Array]:
    """Sorted pairs and their values, packed for each part."""
    edges = np.array([(k << PAIR_BITS) // parts for k in range(parts)], np.uint64)
    cuts = np.append(np.searchsorted(pairs, edges), len(pairs))
    full = np.flatnonzero(np.diff(cuts))
    each = [slice(cuts[k], cuts[k + 1]) for k in full]
    return {"part": pa.array(full, pa.int32()), "size": pa.array(np.diff(cuts)[full], pa.int32()),
            "pairs": pa.array([_pack(np.diff(pairs[s], prepend=np.uint64(0)), 5) for s in each], pa.binary()),
            "times": pa.array([_pack(values[s], width) for s in each], pa.binary())}


def unpacked(size: int, pairs: bytes, times: bytes, width: int = 5) -> tuple[np.ndarray, np.ndarray]:
    return np.cumsum(_unpack(pairs, size, 5), dtype=np.uint64), _unpack(times, size, width).astype(np.int64)


def _chunks(batches: Iterator[pa.RecordBatch], known: np.ndarray) -> Iterator[list[np.ndarray]]:
    """Pairs of some whole texts, the place of each pair's text among these, and the texts' keys."""
    some, n, texts = [], 0, 0
    for batch in batches:
        text_keys = batch["text_key"].to_numpy()
        for words in text_slices(batch["text"], fold_case=True):
            k = len(words.texts)
            some.append((text_pairs(words, numbers(known, words.hashes)),
                         np.repeat(np.arange(texts, texts + k), words.counts() + 1), text_keys[words.first : words.first + k]))
            n, texts = n + len(some[-1][0]), texts + k
            if n >= CHUNK_PAIRS:
                yield [np.concatenate(x) for x in zip(*some, strict=True)]
                some, n, texts = [], 0, 0
    if n:
        yield [np.concatenate(x) for x in zip(*some, strict=True)]


def count_pairs(texts: DataFrame, known, parts: int) -> DataFrame:
    """Packed counts (part, size, pairs, times) of all pairs in columns text and text_key; ``known`` is broadcast."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for pairs, _, _ in _chunks(batches, known.value):
            pairs.sort()
            at = np.flatnonzero(np.concatenate(([True], pairs[1:] != pairs[:-1])))
            yield pa.RecordBatch.from_pydict(_by_part(pairs[at], np.diff(at, append=len(pairs)), parts, 5))

    def merge(rows: pa.Table) -> pa.Table:
        found = [unpacked(*r.values()) for r in rows.select(["size", "pairs", "times"]).to_pylist()]
        pairs, times = (np.concatenate(x) for x in zip(*found, strict=True))
        order = np.argsort(pairs, kind="stable")
        pairs = pairs[order]
        at = np.flatnonzero(np.concatenate(([True], pairs[1:] != pairs[:-1])))
        return pa.table(_by_part(pairs[at], np.add.reduceat(times[order], at), parts, 5))

    packed = "part int, size int, pairs binary, times binary"
    return save(texts.mapInArrow(split, packed).groupBy("part").applyInArrow(merge, packed), "word_pairs")


def sum_arrays(counted: DataFrame, arrays_of: Callable, size: int) -> np.ndarray:
    """Sum of the whole-number arrays that ``arrays_of`` makes of each part's number, pairs and counts."""
    blocks = range(0, size, 1 << 16)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size)
        for batch in batches:
            for r in batch.to_pylist():
                total += arrays_of(r["part"], *unpacked(r["size"], r["pairs"], r["times"]))
        yield pa.RecordBatch.from_pydict({"block": pa.array(blocks, pa.int64()), "sums": [_pack(total[k : k + (1 << 16)], 6) for k in blocks]})

    def merge(rows: pa.Table) -> pa.Table:
        k = rows["block"][0].as_py()
        n = min(1 << 16, size - k)
        return pa.table({"block": [k], "sums": [_pack(sum(_unpack(x, n, 6) for x in rows["sums"].to_pylist()), 6)]})

    kind, out = "block long, sums binary", np.zeros(size)
    for r in counted.mapInArrow(add, kind).groupBy("block").applyInArrow(merge, kind).toArrow().to_pylist():
        n = min(1 << 16, size - r["block"])
        out[r["block"] : r["block"] + n] = _unpack(r["sums"], n, 6)
    return out


def sum_by_text(texts: DataFrame, known, parts: int, counted: DataFrame, value_of: Callable, common) -> DataFrame:
    """For each text_key, the sum of a value over the pairs of its text (text_key, value).

    ``value_of`` gets a part's number, its sorted pairs and their counts.  Pairs in
    ``common`` (broadcast, sorted) are left out, so no pair is a large share of a part.
    """

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get().partitionId() << 32
        for k, (pairs, owners, keys) in enumerate(_chunks(batches, known.value)):
            if len(common.value):
                rest = common.value[np.minimum(np.searchsorted(common.value, pairs), len(common.value) - 1)] != pairs
                pairs, owners = pairs[rest], owners[rest]
            both = (pairs << _TEXT_BITS) | owners.astype(np.uint64)
            both.sort()
            rows = _by_part(both >> _TEXT_BITS, both & np.uint64((1 << 24) - 1), parts, 3)
            n = len(rows["part"])
            yield pa.RecordBatch.from_pydict(rows | {"chunk": pa.array([task + k] * n, pa.int64()), "keys": pa.nulls(n, pa.binary())})
            yield pa.RecordBatch.from_pydict({
                "part": pa.array([k % parts], pa.int32()), "size": pa.array([0], pa.int32()), "pairs": pa.nulls(1, pa.binary()),
                "times": pa.nulls(1, pa.binary()), "chunk": pa.array([task + k], pa.int64()), "keys": [keys.tobytes()]})

    def answer(counts: pa.Table, asked: pa.Table) -> pa.Table:
        rows = counts.select(["part", "size", "pairs", "times"]).to_pylist()
        pairs, value = np.zeros(1, np.uint64), np.zeros(1)
        if rows and len(asked):
            pairs, times = unpacked(*list(rows[0].values())[1:])
            value = value_of(rows[0]["part"], pairs, times)
        out: dict[str, list] = {"chunk": [], "keys": [], "sums": []}
        for r in asked.select(["size", "pairs", "times", "chunk", "keys"]).to_pylist():
            sums = None
            if r["size"]:
                own, owners = unpacked(r["size"], r["pairs"], r["times"], 3)
                at = np.minimum(np.searchsorted(pairs, own), len(pairs) - 1)
                sums = np.bincount(owners, np.where(pairs[at] == own, value[at], 0)).astype(np.float32).tobytes()
            for name, x in (("chunk", r["chunk"]), ("keys", r["keys"]), ("sums", sums)):
                out[name].append(x)
        return pa.table(out, pa.schema({"chunk": pa.int64(), "keys": pa.binary(), "sums": pa.binary()}))

    def add(rows: pa.Table) -> pa.Table:
        keys = np.frombuffer(next(k for k in rows["keys"].to_pylist() if k is not None), np.int64)
        total = np.zeros(len(keys))
        for sums in rows["sums"].to_pylist():
            if sums is not None:
                total[: len(sums) // 4] += np.frombuffer(sums, np.float32)
        return pa.table({"text_key": keys, "value": total})

    asked = texts.mapInArrow(split, "part int, size int, pairs binary, times binary, chunk long, keys binary")
    answers = counted.groupBy("part").cogroup(asked.groupBy("part")).applyInArrow(answer, "chunk long, keys binary, sums binary")
    return answers.groupBy("chunk").applyInArrow(add, "text_key long, value double").groupBy("text_key").agg(F.first("value").alias("value"))
