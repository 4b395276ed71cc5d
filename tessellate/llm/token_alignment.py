"""Aligning the tokens of two tokenizers over a corpus.

Both tokenizers cut the same bytes.  Offsets where tokens of both end divide a text into
groups, and tokens that overlap are linked.  Most groups hold one token each with the same
bytes: an array over the first vocabulary gives the token of the second with equal bytes,
and such groups are counted in a vector as long as that vocabulary.  Only the links of all
other groups are counted by pair of ids.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessellate.llm.storage import save

#: How the byte-level tokenizer splits texts before it merges bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Texts are handled together up to about this many bytes.
SLICE_BYTES = 1 << 20
#: Pair counts sent to every task at most (16 bytes each), the largest first; other links are joined.
FREQUENT_PAIRS = 2_000_000
#: Distinct pairs that a task holds before it passes their counts on.
HELD_PAIRS = 1_000_000


class Vocabulary:
    """The bytes of each token id."""

    def __init__(self, tokens: list[bytes]):
        self.tokens, self.lengths = tokens, np.array([len(t) for t in tokens], np.int64)
        #: How ids are packed.
        self.kind = np.dtype("<u2" if len(tokens) <= 1 << 16 else "<u4")
        digits = [str(i).encode() for i in range(len(tokens))]
        self.digits = np.array([len(d) for d in digits])
        self.written = np.frombuffer(b"".join(b"\0" + d.ljust(7, b"\0") for d in digits), np.uint8).reshape(-1, 8)


class TokenizerPair:
    """A byte-level tokenizer (ranks file) and one with pieces (model file), loaded once for each worker."""

    def __init__(self, ranks_path: str, pieces_path: str):
        with open(ranks_path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self._ranks = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self._pieces = sentencepiece.SentencePieceProcessor(model_file=pieces_path)
        self.first = Vocabulary([token for token, _ in sorted(ranks.items(), key=lambda r: r[1])])
        ids = range(self._pieces.get_piece_size())
        self.second = Vocabulary([
            bytes([int(self._pieces.id_to_piece(i)[3:5], 16)]) if self._pieces.is_byte(i)
            else self._pieces.id_to_piece(i).replace("▁", " ").encode() for i in ids])
        by_bytes = {token: i for i, token in reversed(list(enumerate(self.second.tokens)))}
        #: For each token of the first tokenizer, the one of the second with the same bytes, or -1.
        self.same = np.array([by_bytes.get(token, -1) for token in self.first.tokens])

    def encode(self, texts: list[str | None]) -> Iterator[tuple[list[int], list[int]]]:
        """Tokens of each text after a space; none if a tokenizer does not give the text's own bytes back."""
        texts = [text or "" for text in texts]
        for text, second in zip(texts, self._pieces.encode(texts, num_threads=1), strict=True):
            first, data = self._ranks.encode_ordinary(" " + text), b" " + text.encode()
            whole = text and all(b"".join(map(v.tokens.__getitem__, ids)) == data
                                 for v, ids in ((self.first, first), (self.second, second)))
            yield (first, second) if whole else ([], [])


@lru_cache(maxsize=2)
def load_tokenizers(ranks_path: str, pieces_path: str) -> TokenizerPair:
    return TokenizerPair(ranks_path, pieces_path)


class Links:
    """Links between the tokens of some texts, in text order.

    Each stretch of bytes between two token ends lies in one token of each side, and no
    two stretches lie in the same two tokens: links and stretches are the same.
    """

    def __init__(self, pair: TokenizerPair, first: np.ndarray, second: np.ndarray):
        ends = [np.cumsum(v.lengths[ids]) for v, ids in ((pair.first, first), (pair.second, second))]
        mark = np.zeros(int(ends[0][-1]) + 1 if len(first) else 1, np.uint8)
        mark[ends[0]] = 1
        mark[ends[1]] += 2
        self.ends = np.flatnonzero(mark)
        mark = mark[self.ends]
        self.last = mark == 3  # the last link of its group
        self.first, self.second = first[np.cumsum(mark & 1) - (mark & 1)], second[np.cumsum(mark >> 1) - (mark >> 1)]
        #: Groups of one token each with equal bytes, as the map from id to id says.
        self.regular = self.last & np.concatenate(([True], self.last[:-1]))[: len(mark)] & (pair.same[self.first] == self.second)
        self.keys = self.first * len(pair.second.tokens) + self.second


def _slices(pair: TokenizerPair, batch: pa.RecordBatch) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Rows ``from:to`` of a batch of encoded texts, the tokens of both sides and where each text's begin."""
    columns = []
    for name, kind in (("first", pair.first.kind), ("second", pair.second.kind)):
        ids = batch[name].cast(pa.large_binary())
        offsets = np.frombuffer(ids.buffers()[1], np.int64)[ids.offset : ids.offset + len(ids) + 1] // kind.itemsize
        columns.append((offsets, np.frombuffer(ids.buffers()[2] or b"", kind, offsets[-1])))
    (a, first), (b, second) = columns
    at = 0
    while at < len(batch):
        to = max(at + 1, int(np.searchsorted(a, a[at] + SLICE_BYTES // 8, side="right")) - 1)
        yield at, to, first[a[at] : a[to]].astype(np.int64), second[b[at] : b[to]].astype(np.int64), a[at : to + 1] - a[at], b[at : to + 1] - b[at]
        at = to


def _write_groups(pair: TokenizerPair, first: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of ``a1,a2|b1;a3|b2`` for all groups, and for each token of the first side where it begins."""
    ends = [np.cumsum(v.lengths[ids]) for v, ids in ((pair.first, first), (pair.second, second))]
    common = np.intersect1d(*ends, assume_unique=True)
    group = np.concatenate([np.searchsorted(common, e) for e in ends])
    order = np.argsort(group * 2 + np.repeat([0, 1], [len(first), len(second)]), kind="stable")
    side, group = order >= len(first), group[order]
    out = np.concatenate((pair.first.written[first], pair.second.written[second]))[order]
    digits = np.concatenate((pair.first.digits[first], pair.second.digits[second]))[order]
    new_group = np.diff(group, prepend=-1) > 0
    new_side = np.diff(side.astype(np.int8), prepend=0) > 0
    out[:, 0] = np.where(new_group, ord(";"), np.where(new_side, ord("|"), ord(",")))
    begins = np.concatenate(([0], np.cumsum(digits + 1)))
    place = np.empty(len(order), np.int64)
    place[order] = begins[:-1]
    return out[np.arange(8) <= digits[:, None]], np.append(place[: len(first)], begins[-1])


def encode_texts(texts: DataFrame, ranks_path: str, pieces_path: str, id_column: str = "doc_id", column: str = "text") -> DataFrame:
    """Token ids of each text under both tokenizers: the id, ``first`` and ``second``, one row per input row.

    Ids are packed as little-endian numbers of two bytes, or four where a vocabulary needs them.  Null and empty texts, and those whose bytes a tokenizer changes, have no tokens.  The paths
    must be readable on every machine.
    """
    kind = texts.schema[id_column].dataType.simpleString()
    own = texts.select(F.col(f"`{id_column}`").alias("id"), F.col(f"`{column}`").cast("string").alias("text"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = load_tokenizers(ranks_path, pieces_path)
        for batch in batches:
            at, sizes = 0, np.cumsum(pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(), dtype=np.int64)
            while at < len(batch):
                to = max(at + 1, int(np.searchsorted(sizes, (sizes[at - 1] if at else 0) + SLICE_BYTES, side="right")))
                some = [(np.array(a, pair.first.kind).tobytes(), np.array(b, pair.second.kind).tobytes())
                        for a, b in pair.encode(batch["text"][at:to].to_pylist())]
                yield pa.RecordBatch.from_pydict({
                    "id": batch["id"][at:to], "first": pa.array([a for a, _ in some], pa.binary()),
                    "second": pa.array([b for _, b in some], pa.binary())})
                at = to

    return own.mapInArrow(encode, f"id {kind}, first binary, second binary").withColumnRenamed("id", id_column)


def align_tokens(encoded: DataFrame, ranks_path: str, pieces_path: str, id_column: str = "doc_id") -> DataFrame:
    """How the tokens of each text of ``encode_texts`` lie against each other, and how usual that is.

    Returns one row per input row: the id, ``n_first`` and ``n_second`` (tokens), ``n_groups``,
    ``n_links``, ``n_best`` (links whose pair of ids is the most frequent one of its second id, ties
    included), ``count_sum`` (occurrences of each link's pair in the corpus, summed) and
    ``groups_sha256`` (a digest of the groups; empty without tokens).  Repeated rows and ids count as
    often as they occur.  ``encoded`` is read twice, so it should be a stored table.
    """
    spark = encoded.sparkSession
    kind = encoded.schema[id_column].dataType.simpleString()
    encoded = encoded.select(F.col(f"`{id_column}`").alias("id"), "first", "second")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = load_tokenizers(ranks_path, pieces_path)
        regular = np.zeros(len(pair.same), np.int64)
        held: list[tuple[np.ndarray, np.ndarray]] = []
        for batch in batches:
            for _, _, first, second, _, _ in _slices(pair, batch):
                links = Links(pair, first, second)
                regular += np.bincount(links.first[links.regular], minlength=len(regular))
                held.append(np.unique(links.keys[~links.regular], return_counts=True))
                if sum(len(keys) for keys, _ in held) > HELD_PAIRS:
                    held = [_sum_counts(held)]
                    if len(held[0][0]) > HELD_PAIRS // 2:
                        yield pa.RecordBatch.from_arrays([pa.array(c) for c in held.pop()], ["pair", "n"])
        at = np.flatnonzero(regular)
        held.append((at * len(pair.second.tokens) + pair.same[at], regular[at]))
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in _sum_counts(held)], ["pair", "n"])

    pairs = save(encoded.mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")), "token_alignment")
    n_second = len(load_tokenizers(ranks_path, pieces_path).second.tokens)
    best_of = pairs.groupBy((F.col("pair") % n_second).alias("second")).agg(F.max("n").alias("best")).toArrow()
    best = np.zeros(n_second, np.int64)
    best[best_of["second"].to_numpy()] = best_of["best"].to_numpy()
    top = pairs.orderBy(F.desc("n"), "pair").limit(FREQUENT_PAIRS).toArrow().sort_by("pair")
    known = spark.sparkContext.broadcast((top["pair"].to_numpy(), top["n"].to_numpy(), best))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair, (keys, counts, best) = load_tokenizers(ranks_path, pieces_path), known.value
        for batch in batches:
            for at, to, first, second, a, b in _slices(pair, batch):
                links, k = Links(pair, first, second), to - at
                text = np.searchsorted(np.concatenate(([0], np.cumsum(pair.first.lengths[first])))[a[1:]], links.ends)
                place = np.minimum(np.searchsorted(keys, links.keys), max(len(keys) - 1, 0))
                found = keys[place] == links.keys if len(keys) else np.zeros(0, bool)
                n = np.where(found, counts[place], 0) if len(keys) else np.zeros(0, np.int64)
                sums = np.concatenate(([0], np.cumsum(n)))
                cuts = np.searchsorted(text, np.arange(k + 1))
                rare = np.flatnonzero(~found)
                written, begins = _write_groups(pair, first, second)
                data = written.tobytes()
                yield pa.RecordBatch.from_pydict({
                    "id": batch["id"][at:to], "n_first": np.diff(a), "n_second": np.diff(b),
                    "n_groups": np.bincount(text[links.last], minlength=k), "n_links": np.diff(cuts),
                    "n_best": np.bincount(text[found & (n == best[links.second])], minlength=k), "count_sum": np.diff(sums[cuts]),
                    "groups_sha256": [hashlib.sha256(data[begins[i] + 1 : begins[j]]).hexdigest() if j > i else ""
                                      for i, j in zip(a[:-1].tolist(), a[1:].tolist(), strict=True)],
                    "rare": pa.ListArray.from_arrays(pa.array(np.searchsorted(rare, cuts).astype(np.int32)), pa.array(links.keys[rare]))})

    described = encoded.mapInArrow(describe, f"id {kind}, n_first long, n_second long, n_groups long, n_links long, "
                                             "n_best long, count_sum long, groups_sha256 string, rare array<long>")
    if pairs.count() <= FREQUENT_PAIRS:
        return described.drop("rare").withColumnRenamed("id", id_column)
    described = save(described.withColumn("row", F.monotonically_increasing_id()), "token_alignment")
    bests = spark.createDataFrame(best_of.rename_columns(["second_id", "best"]))
    rare = described.select("row", F.explode("rare").alias("pair")).groupBy("row", "pair").agg(F.count("*").alias("links"))
    rare = rare.join(pairs, "pair").join(F.broadcast(bests), F.col("pair") % n_second == F.col("second_id")).groupBy("row").agg(
        F.sum(F.col("n") * F.col("links")).alias("more"), F.sum(F.when(F.col("n") == F.col("best"), F.col("links")).otherwise(0)).alias("more_best"))
    return described.join(rare, "row", "left").select(
        F.col("id").alias(id_column), "n_first", "n_second", "n_groups", "n_links",
        (F.col("n_best") + F.coalesce("more_best", F.lit(0))).alias("n_best"),
        (F.col("count_sum") + F.coalesce("more", F.lit(0))).alias("count_sum"), "groups_sha256")


def _sum_counts(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    keys, at = np.unique(np.concatenate([k for k, _ in parts]), return_inverse=True)
    return keys, np.bincount(at, np.concatenate([n for _, n in parts]), len(keys)).astype(np.int64)


def tokenizer_files(folder: str | None = None) -> tuple[str, str]:
    """The files of both tokenizers in a folder, by default the one that TOKENIZER_DIR names."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.tiktoken"), os.path.join(folder, "piece_bpe_32k.model")
