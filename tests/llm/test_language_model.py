import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tessellate.llm import language_model, word_pairs
from tessellate.llm.jobs import scored_documents
from tessellate.llm.language_model import score_texts
from tessellate.llm.words import text_slices


def tokens(text):
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate({c: c + 32 for c in range(65, 91)})) + [None]


def test_counts_and_held_out_score(spark, sf001):
    docs = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    learned = Counter(t for k, text in docs.items() if zlib.crc32(str(k).encode()) % 7 != 2 for t in tokens(text))
    total, kinds = sum(learned.values()), len(learned)
    gain, n = 0.0, 0
    for r in scored_documents(spark, sf001).collect():
        own = tokens(docs[r["doc_id"]])
        assert r["held_out"] == (zlib.crc32(str(r["doc_id"]).encode()) % 7 == 2)
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(own), sum(t in learned for t in own), total)
        assert r["base_score"] == pytest.approx(sum(math.log10((learned[t] + 1) / (total + kinds + 1)) for t in own), rel=1e-6)
        if r["held_out"]:
            gain, n = gain + r["score"] - r["base_score"], n + len(own)
    assert gain / n > 1


def test_probabilities_and_odd_rows(spark):
    # Invented words.  Texts of one word or none, known and unseen, must together have nearly all of the probability, and not more.
    rows = [(i, t, True) for i in range(20) for t in ("ab", "ba", "ab", "aa", "b")] + [(i, t, False) for i, t in enumerate(
        [None, *(a + b for a in ("", *"abcé") for b in "abcé")])] + [(None, "ab", True)]
    df = spark.createDataFrame(rows, "doc_id long, text string, score boolean")
    got = [r for r in score_texts(df, F.col("score")).collect() if not r["learned"]]
    assert len(got) == 21
    assert 0.9 < sum(10 ** r["spelled_score"] for r in got) < 1.001
    assert score_texts(df.limit(0), F.col("score")).count() == 0
    assert all(math.isfinite(r["score"]) for r in score_texts(df, F.lit(False)).collect())


def test_each_word_is_predicted_from_the_one_before(spark, monkeypatch):
    # Invented words.  The same words in another order are less likely; copies and null ids keep their rows.
    monkeypatch.setattr(language_model, "COMMON", 12)
    lines = ["red fox runs home", "old dog sleeps here", "red fox sleeps here"]
    rows = [(i, lines[i % 3], True) for i in range(60)] + [(100, lines[0], False), (100, lines[0], False), (None, "home runs fox red", False),
                                                           (101, "red fox runs zzz", False), (102, "fox red runs zzz", False)]
    df = spark.createDataFrame(rows, "doc_id long, text string, learn boolean").repartition(3)

    def scores():
        return sorted((r["doc_id"] or 0, round(r["score"], 4)) for r in score_texts(df, F.col("learn")).collect() if not r["learned"])

    got = scores()
    assert [i for i, _ in got] == [0, 100, 100, 101, 102]
    assert got[1] == got[2] and got[1][1] > got[0][1] + 3 and got[3][1] > got[4][1] + 1
    monkeypatch.setattr(language_model, "COMMON", 1)  # no pair is sent to every task
    assert [s for _, s in scores()] == pytest.approx([s for _, s in got], abs=1e-3)


def test_rare_words_share_a_restaurant(spark, monkeypatch):
    # Invented words.  Few words have numbers here; all others are still told apart, and probabilities stay whole.
    monkeypatch.setattr(language_model, "FREQUENT", 3)
    words = {"ab": 9, "ba": 7, "aa": 5, "b": 3, "bb": 2, "a": 1}
    rows = [(i, w, True) for w, n in words.items() for i in range(n)] + [(i, w, False) for i, w in enumerate([*words, "", "zz"])]
    got = score_texts(spark.createDataFrame(rows, "doc_id long, text string, learn boolean"), F.col("learn")).collect()
    score = {i: r["score"] for r in got if not r["learned"] for i in [r["doc_id"]]}
    assert 0.8 < sum(10**s for s in score.values()) < 1.001
    assert score[0] > score[2] > score[3] > score[5]


def test_pairs_are_counted_exactly(spark):
    # Invented words.
    rng = random.Random(5)
    texts = [None, ""] + [" ".join(rng.choice("ABCdefgh") for _ in range(rng.randint(1, 30))) for _ in range(80)]
    rows = spark.createDataFrame(list(enumerate(texts)), "text_key long, text string").repartition(3)
    names = {int(w.hashes[0]): name for name in "abcdef" for w in text_slices(pa.array([name]))}
    known = np.array([0, *sorted(names)], np.uint64)
    number = {None: 0} | {name: int(np.searchsorted(known, np.uint64(key))) for key, name in names.items()}
    want = Counter(p for t in texts for own in [[None, *tokens(t)]] for p in
                   zip(*([number.get(w, len(known)) for w in x] for x in (own[:-1], own[1:])), strict=True))
    sent = spark.sparkContext.broadcast(known)
    counted = word_pairs.count_pairs(rows, sent, 5)
    got = {}
    for r in counted.collect():
        pairs, times = word_pairs.unpacked(r["size"], r["pairs"], r["times"])
        got |= dict(zip(zip(*(x.tolist() for x in word_pairs.members(pairs)), strict=True), times.tolist(), strict=True))
    assert got == want
    sums = word_pairs.sum_by_text(rows, sent, 5, counted, lambda part, pairs, n: n, spark.sparkContext.broadcast(np.zeros(0, np.uint64)))
    for r in sums.collect():
        own = [number.get(w, len(known)) for w in [None, *tokens(texts[r["text_key"]])]]
        assert r["value"] == sum(want[p] for p in zip(own[:-1], own[1:], strict=True))
    assert sums.count() == len(texts)
