"""Scoring texts with a hierarchical Pitman-Yor language model.

Each word is a context with a restaurant of its own, where the words that follow it are
dishes.  Its tables are customers of one restaurant of all words, whose tables order from a
spelling model: a Pitman-Yor process over the next byte for each context of three bytes,
whose tables are customers of the context of two, and so on to a uniform choice.  Seating is
sampled by Gibbs sweeps that reseat the customers of a dish given the rest, and predictive
probabilities are averaged over the sweeps.

Counts of words and of word pairs are distributed tables that grow with the corpus.  Only the
spelling model and the most frequent words, both of bounded size, are sent to every task.
All other words are scored by a join; as contexts they share one restaurant, and in a context
they are one dish, each customer at a table of its own, so the parent tells them apart.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessellate.llm.storage import save
from tessellate.llm.word_pairs import count_pairs, members, numbers, sum_arrays, sum_by_text, text_pairs, unpacked
from tessellate.llm.words import text_slices

#: Byte classes: 0 ends a word, 1 to 46 are the most frequent bytes, 47 is any other.
CLASSES, ORDER = 48, 3
SWEEPS, SEED = 2, 11
BYTE_DISCOUNT, STRENGTH = 0.5, 1.0
#: Words scored without a join, at most.
FREQUENT = 1_000_000
#: Pairs are counted in parts of so many words, about; one that is a larger share than 1 / COMMON is sent to every task.
PART_WORDS, COMMON = 1 << 22, 4096
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def _gather(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of the given words one after another, and their offsets."""
    lengths = ends - starts
    offsets = np.concatenate(([0], np.cumsum(lengths)))
    return _LOWER[data[np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)]], offsets


def count_words(texts: DataFrame) -> DataFrame:
    """Occurrences (word, n) of every word of column text in lower case; '' stands for the end of a text."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts_seen = 0
        for batch in batches:
            texts_seen += len(batch)
            for words in text_slices(batch["text"], fold_case=True):
                if not len(words.hashes):
                    continue
                hashes, first = np.unique(words.hashes, return_index=True)
                letters, offsets = _gather(words.data, words.starts[first], words.ends[first])
                times = np.bincount(np.searchsorted(hashes, words.hashes), minlength=len(hashes))
                yield pa.RecordBatch.from_pydict({"word": pa.StringArray.from_buffers(
                    len(hashes), pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(letters)), "n": times.astype(np.int64)})
        if texts_seen:
            yield pa.RecordBatch.from_pydict({"word": [""], "n": [texts_seen]})

    return texts.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


class Spelling:
    """Pitman-Yor restaurants for the next byte class after each context of up to ORDER classes."""

    def __init__(self, class_of: np.ndarray, table: np.ndarray):
        self.class_of, self.table = class_of, table
        self.other = -np.log(max(1, int((class_of == CLASSES - 1).sum())))

    def cells(self, letters: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return spelling_cells(self.class_of, letters, offsets)

    def log_probability(self, letters: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Natural logarithm of each word's probability."""
        cells, ends = self.cells(letters, offsets)
        others = np.add.reduceat((cells % CLASSES == CLASSES - 1).astype(float), ends[:-1]) * self.other
        return np.add.reduceat(self.table[cells].astype(float), ends[:-1]) + others


def spelling_cells(class_of: np.ndarray, letters: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each byte of each word and for its end: the number of (context, class)."""
    n = len(offsets) - 1
    width = np.diff(offsets) + ORDER + 1
    at = np.concatenate(([0], np.cumsum(width)))
    line = np.zeros(at[-1], np.int32)
    line[np.arange(len(letters)) + np.repeat(at[:-1] + ORDER - offsets[:-1], np.diff(offsets))] = class_of[letters]
    cells = np.zeros(len(line) - ORDER, np.int32)
    for k in range(ORDER + 1):
        cells = cells * CLASSES + line[k : len(line) - ORDER + k]
    keep = np.ones(at[-1], bool)
    for k in range(ORDER):
        keep[at[:-1] + k] = False
    return cells[keep[ORDER:]], at - ORDER * np.arange(n + 1)


def seat(n: np.ndarray, new: np.ndarray, discount: float, rng: np.random.Generator) -> np.ndarray:
    """Tables of a dish with n customers, seated anew; ``new`` is the weight of opening a table for it."""
    tables = np.minimum(n, 1).astype(float)
    at = np.flatnonzero(n > 1)
    n, new, own, seated = n[at], new[at], tables[at], np.ones(len(at))
    while len(at):
        some = np.minimum(n - seated, np.maximum(1, seated // 4)).astype(np.int64)
        open_ = new / (new + np.maximum(seated - discount * own, 1e-9))
        own += rng.binomial(some, np.clip(open_, 0, 1))
        seated += some
        tables[at] = own
        left = seated < n
        at, n, new, own, seated = at[left], n[left], new[left], own[left], seated[left]
    return tables


def learn_spelling(counts: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Log probability of each class in each context, from one sampled seating of all restaurants."""
    levels = [counts.reshape(-1, CLASSES).astype(float)]
    tables: list[np.ndarray] = []
    for _ in range(ORDER + 1):  # first upwards: one table for each dish
        tables.append(np.minimum(levels[-1], 1))
        levels.append(tables[-1].reshape(CLASSES, -1, CLASSES).sum(0) if len(tables[-1]) > 1 else tables[-1])
    for _ in range(2):
        chance = np.full((1, CLASSES), 1 / CLASSES)
        for k in range(ORDER, -1, -1):  # then downwards, each given its parent
            n, t = levels[k], tables[k]
            parent = np.tile(chance, (len(n) // len(chance), 1))
            open_ = (STRENGTH + BYTE_DISCOUNT * t.sum(1, keepdims=True)) * parent
            some = n > 0
            t[some] = seat(n[some], open_[some], BYTE_DISCOUNT, rng)
            open_ = (STRENGTH + BYTE_DISCOUNT * t.sum(1, keepdims=True)) * parent
            chance = (n - BYTE_DISCOUNT * t + open_) / (STRENGTH + n.sum(1, keepdims=True))
            if k:
                continue
        for k in range(ORDER):
            levels[k + 1] = tables[k].reshape(CLASSES, -1, CLASSES).sum(0)
            tables[k + 1] = np.minimum(tables[k + 1], levels[k + 1])
    return np.log(chance).astype(np.float32).ravel()


def _word_bytes(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = words.cast(pa.large_string())
    offsets = np.frombuffer(words.buffers()[1], np.int64)[words.offset : words.offset + len(words) + 1]
    return np.frombuffer(words.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def _sum_cells(rows: DataFrame, cells_of, size: int) -> np.ndarray:
    """Weighted counts of small integers over a distributed table."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size)
        for batch in batches:
            if len(batch):
                cells, weights = cells_of(batch)
                total += np.bincount(cells, weights, size)
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"cell": at.astype(np.int64), "n": total[at]})

    out = np.zeros(size)
    found = rows.mapInArrow(add, "cell long, n double").groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    out[found["cell"].to_numpy()] = found["n"].to_numpy()
    return out


def _word_keys(words: pa.Array) -> np.ndarray:
    """Hash of each word; 0 for the end of a text."""
    keys = np.zeros(len(words), np.uint64)
    for part in text_slices(words):
        keys[part.first + np.flatnonzero(part.counts())] = part.hashes
    return keys


def _discount(once: float, twice: float) -> float:
    return min(0.95, max(0.1, once / max(1, once + 2 * twice)))


def score_texts(texts: DataFrame, learn: Column, id_column: str = "doc_id") -> DataFrame:
    """Log10 probability of each text (column text) under a model of the texts where ``learn`` holds.

    Each word is predicted from the one before it.  Returns per row: the id, ``learned``,
    ``n_tokens`` (words and one end), ``n_known``, ``train_tokens``, ``base_score`` (add-one
    unigrams), ``score`` and ``spelled_score``.  Both add-one unigrams and ``score`` take all
    words not learned from as one event; in ``spelled_score`` each is spelled out, which tells
    plausible new words from noise.  A-Z count as a-z.  Null and empty texts are one end;
    repeated rows count as often as they occur; with nothing to learn from, every word is unknown.
    """
    spark = texts.sparkSession
    send = spark.sparkContext.broadcast
    own = texts.select(F.col(f"`{id_column}`").alias("id"), F.col("text"), F.xxhash64("text").alias("text_key"),
                       F.coalesce(learn, F.lit(True)).alias("learned"))
    words = save(count_words(own.where("learned")), "language_model")
    total, distinct, once, twice = words.agg(
        F.coalesce(F.sum("n"), F.lit(0)), F.count("*"), F.count_if(F.col("n") == 1), F.count_if(F.col("n") == 2)).first()
    discount = _discount(once, twice)

    sizes = words.groupBy("n").agg(F.count("*").alias("k")).orderBy(F.desc("n")).limit(FREQUENT).toPandas()
    fit = sizes["n"][sizes["k"].cumsum() <= FREQUENT]
    least = int(fit.min()) if len(fit) else total + 1

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"key": _word_keys(batch["word"]).view(np.int64), "n": batch["n"]})

    top = words.where((F.col("n") >= least) & (F.col("word") != "")).mapInArrow(keyed, "key long, n long").toArrow()
    ends = words.where("word = ''").select("n").first()
    keys = np.append(top["key"].to_numpy().view(np.uint64), np.uint64(0))
    order = np.argsort(keys)
    times = np.append(top["n"].to_numpy(), ends[0] if ends else 0)[order]
    n_known, known = len(keys), send(keys[order])
    follows = np.append(times, total - times.sum())  # as contexts; the last is that of all other words

    parts = 16 + total // PART_WORDS
    pairs = count_pairs(own.where("learned").select("text", "text_key"), known, parts)

    def seat_pairs(part: int, pairs: np.ndarray, n: np.ndarray, sweep: int, given, discount: float) -> np.ndarray:
        """Tables of each pair, given tables by context and probabilities; the same whenever a task runs again."""
        first, second = members(pairs)
        if given is None:
            tables = np.minimum(n, 1).astype(float)
        else:
            opened, chance = given.value
            tables = seat(n, (STRENGTH + discount * opened[first]) * chance[second], discount, np.random.default_rng([SEED, sweep, part]))
        return np.where(second == n_known, n, tables)

    def pair_sums(sweep: int, given, discount: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Tables by context and by word, and how many pairs occur once and twice."""
        def sums(part: int, pairs: np.ndarray, n: np.ndarray) -> np.ndarray:
            tables, both = seat_pairs(part, pairs, n, sweep, given, discount), members(pairs)
            return np.concatenate([*(np.bincount(x, tables, n_known + 1) for x in both), [(n == 1).sum(), (n == 2).sum()]])

        return tuple(np.split(sum_arrays(pairs, sums, 2 * n_known + 4), [n_known + 1, 2 * n_known + 2]))

    opened, customers, few = pair_sums(0, None, 0.0)
    pair_discount = _discount(*few)

    histogram = _sum_cells(words, lambda b: (_word_bytes(b["word"])[0], None), 256)
    class_of = np.full(256, CLASSES - 1, np.int32)
    class_of[np.argsort(-histogram, kind="stable")[: CLASSES - 2]] = np.arange(1, CLASSES - 1)
    rng, spellings, weights, shares, models = np.random.default_rng(SEED), [], [], [], []
    seatings, chances, contexts = [], [], []

    def seat_words(batch: pa.RecordBatch, keys: np.ndarray, customers, before) -> tuple[np.ndarray, np.ndarray]:
        """Customers and tables of each word; the same whenever a task runs again."""
        at = numbers(known.value, keys)
        n = np.where(at < n_known, customers.value[at], batch["n"].to_numpy()).astype(np.int64)
        if before is None:
            return n, np.minimum(n, 1).astype(float)
        own_rng = np.random.default_rng([SEED, len(n), int(n.sum())])
        spelling, weight = before
        return n, seat(n, weight * np.exp(spelling.value.log_probability(*_word_bytes(batch["word"]))), discount, own_rng)

    for sweep in range(SWEEPS):
        state = (send(customers.astype(np.float32)), (spellings[-1], weights[-1]) if sweep else None)

        def spelled(batch: pa.RecordBatch, state=state) -> tuple[np.ndarray, np.ndarray]:
            cells, ends = spelling_cells(class_of, *_word_bytes(batch["word"]))
            return cells, np.repeat(seat_words(batch, _word_keys(batch["word"]), *state)[1], np.diff(ends))

        counts = _sum_cells(words, spelled, CLASSES ** (ORDER + 1))
        spellings.append(send(Spelling(class_of, learn_spelling(counts, rng))))
        weights.append(STRENGTH + discount * counts.reshape(-1, CLASSES)[:, 0].sum())
        everyone = STRENGTH + customers[:n_known].sum() + follows[n_known]
        shares.append(np.log(weights[-1] / everyone / SWEEPS))

        def predict(batches: Iterator[pa.RecordBatch], state=state, spelling=spellings[-1], weight=weights[-1], everyone=everyone) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if len(batch):
                    keys = _word_keys(batch["word"])
                    n, tables = seat_words(batch, keys, *state)
                    p = (n - discount * tables + weight * np.exp(spelling.value.log_probability(*_word_bytes(batch["word"])))) / everyone
                    yield pa.RecordBatch.from_pydict({"key": keys.view(np.int64), "n": batch["n"], "p": p})

        models.append(save(words.mapInArrow(predict, "key long, n long, p double"), "language_model"))
        found = models[-1].where((F.col("n") >= least) | (F.col("key") == 0)).select("key", "p").toArrow()
        chance = np.full(n_known + 1, 1.0 if not total else 0.0)
        chance[numbers(known.value, found["key"].to_numpy().view(np.uint64))] = found["p"].to_numpy()
        chance[n_known] = max(1e-12, 1 - chance[:n_known].sum()) if total else 1.0
        chances.append(chance)
        seatings.append(send((opened.astype(np.float32), chance.astype(np.float32))))
        opened, customers, _ = pair_sums(sweep, seatings[-1], pair_discount)
        contexts.append(opened)

    model = models[0]
    for more in models[1:]:
        model = model.union(more)
    # What is left for all words not yet seen.
    unseen = float(np.log10(max(1e-12, 1 - (model.agg(F.sum("p")).first()[0] or 0) / SWEEPS)))
    chance, back = np.mean(chances, axis=0), STRENGTH + pair_discount * np.mean(contexts, axis=0)
    follow = np.log10(back / (STRENGTH + follows))
    means = send((back.astype(np.float32), chance.astype(np.float32)))

    def gain(part: int, pairs: np.ndarray, n: np.ndarray) -> np.ndarray:
        """What a pair that was learned adds to the score of its second word."""
        back, chance = means.value
        tables = np.mean([seat_pairs(part, pairs, n, k, given, pair_discount) for k, given in enumerate(seatings)], axis=0)
        first, second = members(pairs)
        return np.log10(1 + np.maximum(0, n - pair_discount * tables) / (back[first] * chance[second]))

    def common_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for r in batch.to_pylist():
                own, n = unpacked(r["size"], r["pairs"], r["times"])
                often = n > total / COMMON
                if often.any():
                    yield pa.RecordBatch.from_pydict({"pair": own[often].view(np.int64), "gain": gain(r["part"], own, n)[often]})

    often = pairs.mapInArrow(common_pairs, "pair long, gain double").orderBy("pair").toArrow()
    common = send(often["pair"].to_numpy().view(np.uint64))
    frequent = send((  # of each word: base score, and score without context but with what it leaves for the next word
        np.log10(times.astype(np.float32) + 1.0), (np.log10(chance[:n_known]) + follow[:n_known]).astype(np.float32),
        often["gain"].to_numpy()))
    log_base, other = np.log10(total + distinct + 1), float(follow[n_known])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        base, logp, gains = frequent.value
        for batch in batches:
            for part in text_slices(batch["text"], fold_case=True):
                k, at = len(part.texts), numbers(known.value, part.hashes)
                text, found = np.repeat(np.arange(k), part.counts()), at < n_known
                rare = np.flatnonzero(~found)
                chance = np.zeros(0)
                if len(rare):
                    letters = _gather(part.data, part.starts[rare], part.ends[rare])
                    chance = np.logaddexp.reduce([x.value.log_probability(*letters) + share for x, share in zip(spellings, shares, strict=True)]) / np.log(10)
                cuts = pa.array(np.searchsorted(rare, part.bounds).astype(np.int32))
                sums = [np.bincount(text[found], w[at[found]], k).astype(float) for w in (base, logp)]
                if len(gains):
                    own = text_pairs(part, at)
                    place = np.minimum(np.searchsorted(common.value, own), len(gains) - 1)
                    sums[1] += np.bincount(np.repeat(np.arange(k), part.counts() + 1), np.where(common.value[place] == own, gains[place], 0), k)
                rows = slice(part.first, part.first + k)
                yield pa.RecordBatch.from_pydict({
                    "id": batch["id"][rows], "text_key": batch["text_key"][rows], "learned": batch["learned"][rows], "n_tokens": part.counts() + 1,
                    "known": np.bincount(text[found], minlength=k), "base": sums[0], "score": sums[1] + other * np.diff(np.searchsorted(rare, part.bounds)),
                    "rare": pa.ListArray.from_arrays(cuts, pa.array(part.hashes[rare].view(np.int64))),
                    "spelled": pa.ListArray.from_arrays(cuts, pa.array(chance.astype(np.float32)))})

    kind = own.schema["id"].dataType.simpleString()
    scored = own.mapInArrow(score, f"id {kind}, text_key long, learned boolean, n_tokens long, known long, base double, score double, "
                                   "rare array<long>, spelled array<float>")
    scored = save(scored.withColumn("row", F.monotonically_increasing_id()), "language_model")
    gains = save(sum_by_text(own.select("text", "text_key"), known, parts, pairs, gain, common), "language_model")
    rare = scored.select("row", F.explode(F.arrays_zip("rare", "spelled")).alias("w")).select(
        "row", F.col("w.rare").alias("key"), F.col("w.spelled").alias("spelled"))
    learned = model.where((F.col("n") < least) & (F.col("key") != 0)).groupBy("key", "n").agg(F.log10(F.avg("p")).alias("logp"))
    rare = rare.join(learned, "key", "left").groupBy("row").agg(
        F.count("n").alias("more"), F.sum(F.log10(F.coalesce("n", F.lit(0)) + 1)).alias("base2"),
        F.sum(F.coalesce("logp", F.lit(unseen))).alias("score2"), F.sum(F.coalesce("logp", "spelled")).alias("spelled2"))
    n_end, edge = int(ends[0]) if ends else 0, float(np.log10(chance[0]) + follow[0])
    zero = F.lit(0.0)
    in_context = F.col("score") + F.coalesce("value", zero) + edge
    return scored.join(rare, "row", "left").join(gains, "text_key", "left").select(
        F.col("id").alias(id_column), "learned", "n_tokens",
        (F.col("known") + F.coalesce("more", F.lit(0)) + int(n_end > 0)).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("base") + F.coalesce("base2", zero) + float(np.log10(n_end + 1)) - F.col("n_tokens") * float(log_base)).alias("base_score"),
        (in_context + F.coalesce("score2", zero)).alias("score"),
        (in_context + F.coalesce("spelled2", zero)).alias("spelled_score"))
