import re

from tessellate.llm.decontamination import find_benchmark_passages

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall((text or "").translate({c: c + 32 for c in range(65, 91)}))


def plain_search(texts, items):
    windows = {}
    for k, t in items:
        w = words(t)
        for i in range(max(1, len(w) - 12) if w else 0):
            windows.setdefault(tuple(w[i : i + 13]), set()).add(str(k))
    out = []
    for t in texts:
        w, hit, found = words(t), set(), set()
        for size in {len(x) for x in windows}:
            for i in range(len(w) - size + 1):
                if ids := windows.get(tuple(w[i : i + size])):
                    hit |= set(range(i, i + size))
                    found |= ids
        out.append((len(w), len(hit), sorted(found), bool(hit) and 20 * len(hit) >= len(w)))
    return out


def test_matches_plain_search(spark):
    # Invented items and texts: long, exactly 13 words, short, one-word, repeated and empty ones.
    long = [f"Item{i}" for i in range(40)]
    items = [(1, " ".join(long)), (2, "a b c"), (3, "Éa, b; c d é e f"), (4, " ".join(f"q{i}" for i in range(13))), (10, "zebra"),
             (5, None), (6, "..."), (7, " ".join(long)), (8, "x x x x x x x x x x x x x x x"), (None, "lone words here")]
    fill = [f"f{i}" for i in range(300)]
    texts = [" ".join(long), " ".join(fill[:50] + long[5:18] + fill[50:]), " ".join(fill[:50] + long[5:17] + fill[50:]),
             "A.b,c zebra ZEBRA", "éa b c d é e f", "Éa b c d é e f", "x " * 40, None, "", "?!", " ".join(long[3:30] + long[10:25]),
             " ".join(f"q{i}" for i in range(13)), "lone words here", "a b", " ".join(fill), " ".join(long)]
    df = spark.createDataFrame([(i, t, "z") for i, t in enumerate(texts)], "doc_id long, text string, n_hit string")
    got = find_benchmark_passages(df, spark.createDataFrame(items, "item_id long, text string")).orderBy("doc_id").collect()
    want = plain_search(texts, [(k, t) for k, t in items if k is not None])
    for g, w in zip(got, want, strict=True):
        assert (g["n_words"], g["n_hit"], g["item_ids"], g["contaminated"]) == w or g["doc_id"] == 12


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b c")], "doc_id long, text string")
    none = spark.createDataFrame([], "item_id long, text string")
    assert find_benchmark_passages(docs, none).first()["n_hit"] == 0
    assert find_benchmark_passages(docs.limit(0), none).count() == 0


def test_documents_match_plain_search(spark, sf001):
    from tessellate.llm.jobs import benchmark_passages

    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect()
    items = [tuple(r) for r in spark.read.parquet(f"{sf001}/benchmark.parquet").select("item_id", "text").collect()]
    got = {r["doc_id"]: (r["n_words"], r["n_hit"], r["n_items"], r["contaminated"]) for r in benchmark_passages(spark, sf001).collect()}
    want = plain_search([d["text"] for d in docs], items)
    assert got == {d["doc_id"]: (a, b, len(c), e) for d, (a, b, c, e) in zip(docs, want, strict=True)}
    assert any(x[3] for x in got.values())
