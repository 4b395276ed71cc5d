"""A quality classifier trained from two views that teach each other.

One view reads the words of a text, the other its page metadata: language, source,
length and layout.  Both start from the labelled documents.  In each round, either labels
all documents that it is sure of, for the other to learn from; what they teach is summed up on
the cluster, so only sums of a fixed size reach the driver.  At the end both views are
calibrated on labelled documents that neither has seen, and combined.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessellate.llm.words import mix, text_slices

#: Labelled documents that the views start from, about; further ones teach like those without labels.
LABELLED = 12_000
ROUNDS, CONFIDENT, BUCKETS = 2, 0.97, 1 << 18
#: What a document labelled by a view weighs beside one of the labels, and the most they weigh for one word.
TAUGHT_WEIGHT, MOST_FOR_A_WORD = 0.3, 50.0
#: Probability of a fault above which a document is rejected; faults are rarer than clean documents.
REJECT = 0.3
#: Documents that must hold a word before the text view uses it.
LEAST_DOCUMENTS = 8
_SIGN = np.array([32 < b < 127 and not chr(b).isalnum() for b in range(256)])
_DIGIT, _LINE = (np.isin(np.arange(256), list(some)) for some in (b"0123456789", b"\n"))


def _views(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """For each slice: its first row, the (text, bucket) pairs of its distinct words, and its metadata."""
    for part in text_slices(batch["text"], fold_case=True, drop_signs=True):
        k, n = len(part.texts), part.counts()
        text = np.repeat(np.arange(k), n)
        pairs = np.unique(text * BUCKETS + (part.hashes % np.uint64(BUCKETS)).astype(np.int64))
        kinds = np.bincount(pairs // BUCKETS, minlength=k)
        own = np.frombuffer(part.texts.buffers()[1], np.int64)[part.texts.offset : part.texts.offset + k + 1]
        own, size = own - own[0], np.maximum(np.diff(own), 1)
        sign, digit, line = (np.diff(np.concatenate(([0], np.cumsum(kind[part.data])))[own]) for kind in (_SIGN, _DIGIT, _LINE))
        letters = np.bincount(text, part.ends - part.starts, k)
        numbers = np.stack([np.log1p(n), kinds / np.maximum(n, 1), letters / np.maximum(n, 1) / 10, sign / size * 10,
                            digit / size * 10, np.log1p(line), line / np.maximum(n, 1) * 10], 1)
        steps = np.stack([np.floor(numbers * 4) == v for v in range(16)], 2).reshape(k, -1)
        rows = slice(part.first, part.first + k)
        named = np.zeros((k, 64))
        for c, (column, width) in enumerate((("lang", 16), ("source", 48))):
            keys = mix(batch[column][rows].to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64))
            named[np.arange(k), 16 * c + (keys % np.uint64(width)).astype(int)] = 1
        yield part.first, pairs, np.hstack([np.ones((k, 1)), numbers, steps, named]).astype(np.float32), n


class Words:
    """Sparse rows of word buckets, reduced to the buckets that the view uses."""

    def __init__(self, rows: list[np.ndarray]):
        self.row = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
        self.column, self.n = np.concatenate([*rows, np.zeros(0, np.int64)]).astype(np.int64), len(rows)

    @classmethod
    def of_pairs(cls, pairs: np.ndarray, n: int) -> Words:
        """Words of n rows given as row * BUCKETS + bucket."""
        some = cls([])
        some.row, some.column, some.n = pairs // BUCKETS, pairs % BUCKETS, n
        return some

    def only(self, usable: np.ndarray) -> Words:
        """The same rows with the given buckets alone."""
        some = Words([])
        keep = usable[self.column]
        some.row, some.column, some.n = self.row[keep], self.column[keep], self.n
        return some

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.row, weights[self.column], self.n)

    def back(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(self.column, values[self.row], BUCKETS)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _fit_words(words: Words, y: np.ndarray, use: np.ndarray, taught: np.ndarray, steps: int = 150) -> np.ndarray:
    """Logistic regression on the words that stand in rejected documents clearly more often than others.

    ``taught`` counts, for each word, the documents that the other view calls bad and clean.  A word
    that most often stands in bad ones counts as so many documents of this word alone.
    A word can only speak for rejecting; plain words must not outweigh it.  Bucket 0 holds the intercept.
    """
    w = use.astype(float)
    held, bad, rate = words.back(w), words.back(w * y), (w @ y) / max(w.sum(), 1)
    odd = (bad - held * rate) / np.sqrt(np.maximum(held * rate * (1 - rate), 1e-9))
    told = taught.sum(0)
    share = taught[0] / np.maximum(told, 1e-9)
    speaks = (taught[0] >= LEAST_DOCUMENTS) & (share > 0.5) & ((share - rate) * np.sqrt(told) > 4 * np.sqrt(rate * (1 - rate)))
    usable = (held >= LEAST_DOCUMENTS) & (odd > 4) | speaks
    usable[0] = False
    more = np.where(speaks, np.minimum(TAUGHT_WEIGHT * told, MOST_FOR_A_WORD), 0)
    words = words.only(usable)
    weights, speed, bias = np.zeros(BUCKETS), np.full(BUCKETS, 1e-8), np.log((rate + 1e-6) / (1 - rate + 1e-6))
    bias_speed = 1e-8
    for _ in range(steps):
        wrong = w * (_sigmoid(words.times(weights) + bias) - y)
        slope = (words.back(wrong) + more * (_sigmoid(weights + bias) - share) + 0.1 * weights) * usable
        speed += slope**2
        bias_speed += wrong.sum() ** 2
        weights = np.maximum(weights - 0.5 * slope / np.sqrt(speed), 0)
        bias -= 0.5 * wrong.sum() / np.sqrt(bias_speed)
    weights[0] = bias
    return weights


def _fit_numbers(x: np.ndarray, y: np.ndarray, use: np.ndarray, taught: tuple | None = None, steps: int = 12) -> np.ndarray:
    """Ridge-penalised logistic regression by Newton steps.

    ``taught`` stands for documents that are not at hand: weights, and the slope and greatest
    curvature of their loss there, which bound it from above everywhere.
    """
    weights = np.zeros(x.shape[1])
    start, pull, bend = taught or (weights, weights, np.zeros((len(weights), len(weights))))
    for _ in range(steps):
        p = _sigmoid(x @ weights)
        slope = x.T @ (use * (p - y)) + weights + pull + bend @ (weights - start)
        weights = weights - np.linalg.solve((x * (use * p * (1 - p))[:, None]).T @ x + np.eye(x.shape[1]) + bend, slope)
    return weights


def _text_view(words: Words, weights: np.ndarray) -> np.ndarray:
    plain = weights.copy()
    plain[0] = 0
    return words.times(plain) + weights[0]


def lessons(words: Words, x: np.ndarray, text: np.ndarray, meta: np.ndarray, rate: float) -> np.ndarray:
    """What documents that a view is sure of teach the other one: sums over the bad and over the clean ones.

    Either row holds the documents with each word, the metadata view's curvature and slope, and
    the number of documents for the text view and for the metadata view.
    """
    read, seen = _sigmoid(_text_view(words, text)), _sigmoid(x @ meta)
    # One view may see a fault that the other cannot, so only both together call a document clean.
    clean = np.maximum(read, seen) < min(rate, 0.5)
    out = []
    for y, for_text, for_meta in ((1, seen > CONFIDENT, read > CONFIDENT), (0, clean, clean)):
        some = x[for_meta].astype(float)
        out.append(np.concatenate([
            np.bincount(words.column[for_text[words.row]], minlength=BUCKETS), (some.T @ some / 4).ravel(),
            some.T @ (seen[for_meta] - y), [for_text.sum(), for_meta.sum()]]))
    return np.stack(out)


def _both_views(read: np.ndarray, seen: np.ndarray) -> np.ndarray:
    """What the calibration weighs: either view, and how far each speaks for rejecting."""
    read, seen = np.clip(read, -10, 10), np.clip(seen, -10, 10)
    return np.stack([np.ones(len(read)), read, seen, np.maximum(read, 0), np.maximum(seen, 0)], 1)


def co_train(words: Words, x: np.ndarray, y: np.ndarray, teach: Callable[..., np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Weights of the text view, of the metadata view and of their combination.

    ``y`` is 1 for documents to reject and 0 for those to keep; ``teach`` returns the ``lessons``
    of all documents for the views it is given.
    """
    held = np.arange(len(y)) % 5 == 0
    use, size = (~held).astype(float), x.shape[1]
    rate = (use @ y) / max(use.sum(), 1)
    text, meta = _fit_words(words, y, use, np.zeros((2, BUCKETS))), _fit_numbers(x, y, use)
    for _ in range(ROUNDS):
        # The labelled documents at hand teach by their labels alone.
        taught = teach(text, meta, rate) - lessons(words, x, text, meta, rate)
        # Clean ones weigh as much beside the bad ones as among the labels.
        for_text, for_meta = (np.array([1, min(1, n[0] * (1 - rate) / max(rate * n[1], 1e-9))]) for n in (taught[:, -2], taught[:, -1]))
        for_meta *= TAUGHT_WEIGHT * min(1, use.sum() / max(1, for_meta @ taught[:, -1]))
        bend, pull = np.split(for_meta @ taught[:, BUCKETS:-2], [size * size])
        text = _fit_words(words, y, use, np.maximum(taught[:, :BUCKETS], 0) * for_text[:, None])
        meta = _fit_numbers(x, y, use, (meta, pull, bend.reshape(size, size)))
    views = _both_views(_text_view(words, text), x @ meta)
    return text, meta, _fit_numbers(views, y, held.astype(float))


def score_quality(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Add ``reject_probability`` and ``rejected`` to every document (columns text, lang, source).

    ``labels`` has the id, quality and toxic (0 or 1); low quality and toxicity are both grounds
    to reject.  About LABELLED documents with labels, chosen by a hash of their id, start the model,
    and all other documents go on teaching it.  Null texts, languages and sources are values like
    others; conflicting labels of an id reject it, and one row of a repeated id stands for its
    label; without labels of both kinds nothing is rejected.  Columns named like the added ones
    are replaced.
    """
    spark = docs.sparkSession
    docs = docs.drop("reject_probability", "rejected")
    keyed = docs.select(F.struct("*").alias("row"), F.col("text"), F.xxhash64("lang").alias("lang"), F.xxhash64("source").alias("source"))
    known = labels.where(f"{id_column} is not null").groupBy(id_column).agg(
        F.max(F.when((F.col("quality") == 0) | (F.col("toxic") == 1), 1).otherwise(0)).alias("y"))
    ids = F.pmod(F.xxhash64(id_column, F.lit(9)), F.lit(1_000_000))
    chosen = known.where(ids < int(1e6 * min(1, LABELLED / max(known.count(), 1))))
    page = F.struct("text", F.xxhash64("lang").alias("lang"), F.xxhash64("source").alias("source"))
    sample = docs.select(F.col(id_column).alias("id"), page.alias("page")).join(
        F.broadcast(chosen.withColumnRenamed(id_column, "id")), "id").groupBy("id").agg(
        F.min_by("page", F.xxhash64("page")).alias("page"), F.first("y").alias("y")).orderBy(F.xxhash64("id")).select("page.*", "y")

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, pairs, numbers, _ in _views(batch):
                cuts = np.searchsorted(pairs // BUCKETS, np.arange(len(numbers) + 1)).astype(np.int32)
                yield pa.RecordBatch.from_pydict({
                    "words": pa.ListArray.from_arrays(cuts, pa.array((pairs % BUCKETS).astype(np.int32))),
                    "numbers": pa.array(list(numbers.astype(np.float32)), pa.list_(pa.float32())), "y": batch["y"][first : first + len(numbers)]})

    rows = sample.mapInArrow(features, "words array<int>, numbers array<float>, y int").toArrow()
    y = rows["y"].to_numpy().astype(float)
    if not (y == 1).any() or not (y == 0).any():
        return docs.withColumns({"reject_probability": F.lit(0.0), "rejected": F.lit(False)})
    words = Words([r.values.to_numpy() for r in rows["words"]])
    numbers = np.stack([r.values.to_numpy() for r in rows["numbers"]]).astype(float)

    def teach(*views: np.ndarray | float) -> np.ndarray:
        sent = spark.sparkContext.broadcast(views)

        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros((2, 1))
            for batch in batches:
                for _, pairs, x, _ in _views(batch):
                    total = total + lessons(Words.of_pairs(pairs, len(x)), x, *sent.value)
            at = np.flatnonzero(total.any(0))
            yield pa.RecordBatch.from_pydict({"cell": at.astype(np.int32), "bad": total[0, at], "clean": total[1, at]})

        sums = keyed.select("text", "lang", "source").mapInArrow(add, "cell int, bad double, clean double").groupBy("cell").agg(
            F.sum("bad").alias("bad"), F.sum("clean").alias("clean")).toArrow()
        out = np.zeros((2, BUCKETS + numbers.shape[1] * (numbers.shape[1] + 1) + 2))
        out[:, sums["cell"].to_numpy()] = sums["bad"].to_numpy(), sums["clean"].to_numpy()
        return out

    model = spark.sparkContext.broadcast(co_train(words, numbers, y, teach))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        text, meta, both = model.value
        for batch in batches:
            for first, pairs, numbers, _ in _views(batch):
                read = _text_view(Words.of_pairs(pairs, len(numbers)), text)
                p = _sigmoid(_both_views(read, numbers @ meta) @ both)
                yield pa.RecordBatch.from_pydict({"row": batch["row"].slice(first, len(numbers)), "p": p})

    schema = keyed.select("row", F.lit(0.0).alias("p")).schema
    return keyed.mapInArrow(score, schema).select("row.*", F.col("p").alias("reject_probability"), (F.col("p") > REJECT).alias("rejected"))
