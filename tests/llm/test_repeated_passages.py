import hashlib
from collections import Counter

import pytest

from tessellate.llm.repeated_passages import remove_repeated_passages


def plain_removal(texts, window):
    words = [(t or "").encode().split() for t in texts]
    seen = Counter(tuple(w[i : i + window]) for w in words for i in range(len(w) - window + 1))
    out = []
    for w in words:
        gone = {j for i in range(len(w) - window + 1) if seen[tuple(w[i : i + window])] > 1 for j in range(i, i + window)}
        out.append((len(w), len(gone), b" ".join(x for j, x in enumerate(w) if j not in gone).decode()))
    return out


def text(*parts):
    return " ".join(f"w{i}" for a, b in parts for i in range(a, b))


@pytest.mark.parametrize("window", [5, 35])
def test_matches_plain_counting(spark, window):
    # Invented texts: shared passages of a window exactly, one word short, self-repeats, copies, odd spaces.
    texts = [text((0, 200)), text((900, 950), (60, 60 + window), (950, 990)), text((1100, 1150), (100, 99 + window)),
             text((300, 340), (300, 340), (300, 340)), text((500, 560)), text((500, 560)), None, "", " \t\n ",
             text((0, 30)) + " " + text((30, 90)).replace(" ", "\n\t"), "é " * 90, text((2000, 2003))]
    rows = [(i, t, "x", i) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "doc_id long, text string, n_words string, spared long").repartition(3)
    got = {r["doc_id"]: r for r in remove_repeated_passages(df, window=window).collect()}
    for i, want in enumerate(plain_removal(texts, window)):
        assert (got[i]["n_words"], got[i]["n_removed"], got[i]["text"]) == want
        assert got[i]["spared"] == i


def test_empty_table(spark):
    df = spark.createDataFrame([], "doc_id long, text string")
    assert remove_repeated_passages(df).count() == 0


def test_documents_match_plain_counting(spark, sf001):
    from tessellate.llm.jobs import repeated_passages

    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect()
    want = {d["doc_id"]: (n, gone, hashlib.sha256(kept.encode()).hexdigest())
            for d, (n, gone, kept) in zip(docs, plain_removal([d["text"] for d in docs], 35), strict=True)}
    got = {r["doc_id"]: tuple(r)[1:] for r in repeated_passages(spark, sf001).collect()}
    assert got == want
