"""Removal of passages that occur more than once in a corpus.

A count-min sketch over all texts counts pieces of half a window.  A window can only
repeat if each piece in it does, so the smallest estimate in a window bounds its count
from above.  Only windows estimated to repeat are then grouped, exactly; the few whose
exact count is one are spared, and the words of all others are removed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tessellate.llm.sketch import build_sketch, levels
from tessellate.llm.storage import save
from tessellate.llm.words import TextWords, mix, text_slices

#: Spared windows are sent to every task while their rows stay below this bound, else joined by shuffle.
MAX_BROADCAST_ROWS = 500_000


def _may_repeat(words: TextWords, packed: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Start and hash of the windows in which every piece is estimated to repeat."""
    piece = (window + 1) // 2
    at, keys = words.windows(piece)
    unique = np.zeros(len(words.hashes) + 1, np.int64)
    unique[at + 1] = levels(packed, keys) < 2
    unique = np.cumsum(unique)
    starts, hashes = words.windows(window)
    keep = unique[starts + window - piece + 1] == unique[starts]
    return starts[keep], hashes[keep]


def remove_repeated_passages(texts: DataFrame, column: str = "text", window: int = 35) -> DataFrame:
    """Replace each text by the words it keeps, one space apart, and add ``n_words`` and ``n_removed``.

    A word is removed if a run of ``window`` consecutive words that covers it starts
    anywhere else too, in the same text or another; windows are judged on the input.
    Null and empty texts have no words and become empty; texts shorter than a window lose
    nothing; repeated rows are copies of each other.  Other columns are passed through,
    except that columns named like the added ones are replaced.
    """
    spark = texts.sparkSession
    own = texts.select(F.col(column).alias("text"), F.xxhash64(column).alias("text_key"))

    def pieces(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        for words in text_slices(batch["text"]):
            yield words.windows((window + 1) // 2)[1]

    sketch = spark.sparkContext.broadcast(build_sketch(own.select("text"), pieces))

    def suspects(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text_keys = batch["text_key"].to_numpy()
            for words in text_slices(batch["text"]):
                starts, hashes = _may_repeat(words, sketch.value, window)
                text = np.searchsorted(words.bounds, starts, side="right") - 1
                yield pa.RecordBatch.from_pydict({
                    "k1": hashes.view(np.int64),
                    "k2": mix(words.hashes[starts] + words.hashes[starts + window // 2]).astype(np.uint32).view(np.int32),
                    "text_key": text_keys[words.first + text],
                    "at": (starts - words.bounds[text]).astype(np.int32)})

    once = (own.mapInArrow(suspects, "k1 long, k2 int, text_key long, at int")
            .groupBy("k1", "k2").agg(F.count("*").alias("n"), F.min("text_key").alias("text_key"), F.min("at").alias("at"))
            .where("n = 1").groupBy("text_key").agg(F.collect_list("at").alias("spared")))
    once = save(once, "repeated_passages")
    if once.count() <= MAX_BROADCAST_ROWS:
        once = F.broadcast(once)
    others = [F.col(f"`{c}`") for c in texts.columns if c not in (column, "n_words", "n_removed")]
    rows = texts.select(F.struct(F.lit(0).alias("_"), *others).alias("row"), F.col(column).alias("text"),
                        F.xxhash64(column).alias("text_key"))
    rows = rows.join(once, "text_key", "left").select("row", "text", "spared")

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spared = batch["spared"]
            for words in text_slices(batch["text"]):
                starts, _ = _may_repeat(words, sketch.value, window)
                change = np.zeros(len(words.hashes) + 1, np.int32)
                change[starts] += 1
                for i, at in enumerate(spared.slice(words.first, len(words.texts)).to_pylist()):
                    if at:
                        change[words.bounds[i] + np.array(at)] -= 1
                starts = np.flatnonzero(change > 0)
                change = np.bincount(starts, minlength=len(change)) - np.bincount(starts + window, minlength=len(change))
                gone = np.cumsum(change[:-1]) > 0
                total = np.concatenate(([0], np.cumsum(gone)))[words.bounds]
                yield pa.RecordBatch.from_pydict({
                    "row": batch["row"].slice(words.first, len(words.texts)), "n_words": words.counts().astype(np.int64),
                    "n_removed": np.diff(total).astype(np.int64), "kept": pa.array(_kept_texts(words, gone), pa.string())})

    schema = StructType([rows.schema["row"], *StructType.fromDDL("n_words long, n_removed long, kept string")])
    return rows.mapInArrow(remove, schema).select(
        "row.*", F.col("kept").alias(column), "n_words", "n_removed").drop("_")


def _kept_texts(words: TextWords, gone: np.ndarray) -> list[str]:
    """Each text without its removed words, the rest one space apart."""
    out, data = [], words.data.tobytes()
    for a, b in zip(words.bounds[:-1], words.bounds[1:], strict=True):
        if a == b:
            out.append("")
            continue
        own = data[words.starts[a] : words.ends[b - 1]].split()
        drop = gone[a:b]
        if drop.any():
            own = [own[i] for i in np.flatnonzero(~drop)]
        out.append(b" ".join(own).decode())
    return out
