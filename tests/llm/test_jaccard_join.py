import random

import pytest

from tessellate.llm import jaccard_join
from tessellate.llm.jaccard_join import similar_text_groups


def shingles(text):
    words = (text or "").translate({c: c + 32 for c in range(65, 91)}).encode().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def plain_groups(rows):
    sets = [shingles(t) for _, t in rows]
    label = list(range(len(rows)))

    def root(i):
        while label[i] != i:
            i = label[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            common = len(a & sets[j])
            if a and sets[j] and 4 * common >= 3 * (len(a) + len(sets[j]) - common):
                label[root(i)] = root(j)
    least = {}
    for i, (k, _) in enumerate(rows):
        least[root(i)] = min(least.get(root(i), k), k)
    return sorted((k, len(sets[i]), least[root(i)]) for i, (k, _) in enumerate(rows))


@pytest.mark.parametrize("block", [3, 256])
def test_matches_all_pairs(spark, monkeypatch, block):
    # Invented words.  Chains of edited copies, copies that share one long line, short and blank texts.
    monkeypatch.setattr(jaccard_join, "BLOCK_SETS", block)
    rng = random.Random(7)
    line = [f"line{i}" for i in range(40)]
    texts = [None, "", " \n", "One two", "one TWO", "one two three", "a b c d e", "a b c d e"]
    for g in range(12):
        text = [f"g{g}w{i}" for i in range(rng.randint(8, 90))]
        for _ in range(8):
            texts.append(" ".join(text))
            if rng.random() < 0.8:
                text = list(text)
                text[rng.randrange(len(text))] = f"new{rng.random()}"
    for g in range(30):
        texts.append(" ".join([f"own{g}x{i}" for i in range(rng.randint(1, 9))] + line))
    rng.shuffle(texts)
    rows = list(enumerate(texts))
    df = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, n long").repartition(3)
    got = similar_text_groups(df)
    assert sorted((r[0], r[2], r[3]) for r in got.collect()) == plain_groups(rows)


def test_work_on_chained_texts_grows_with_their_number(spark, monkeypatch):
    # Invented words.  Each text shares half of its words with the next one, and none are linked.
    monkeypatch.setattr(jaccard_join, "BLOCK_SETS", 4)
    compared, link_groups = spark.sparkContext.accumulator(0), jaccard_join._link_groups

    def counted(percent):
        link = link_groups(percent)

        def count(tile):
            compared.add(len(tile))
            return link(tile)

        return count

    monkeypatch.setattr(jaccard_join, "_link_groups", counted)
    parts = [" ".join(f"p{i}w{k}" for k in range(20)) for i in range(151)]
    rows = [(i, f"{parts[i]} {parts[i + 1]}") for i in range(150)]
    got = similar_text_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert all(r["component_id"] == r["doc_id"] for r in got)
    assert 150 <= compared.value < 10 * 150


def test_empty_table(spark):
    assert similar_text_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_documents_match_all_pairs(spark, sf001):
    from tessellate.llm.jobs import similar_documents

    rows = [tuple(r) for r in spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect()]
    assert sorted(tuple(r) for r in similar_documents(spark, sf001).collect()) == plain_groups(rows)
