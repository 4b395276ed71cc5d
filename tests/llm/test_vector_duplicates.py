import numpy as np

from tessellate.llm import vector_duplicates
from tessellate.llm.vector_duplicates import near_duplicate_vectors, needed_collisions


def plain_links(ids, x, cosine=0.95):
    x = x / np.linalg.norm(x, axis=1, keepdims=True)
    near = x @ x.T >= cosine
    reach = near.copy()
    while (new := (reach.astype(np.float32) @ reach.astype(np.float32)) > 0).sum() > reach.sum():
        reach = new
    return {i: (int(near[k].sum()) - 1, min(ids[j] for j in np.flatnonzero(reach[k]))) for k, i in enumerate(ids)}


def test_clusters_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(vector_duplicates, "BLOCK", 16)
    rng = np.random.default_rng(1)
    centres = rng.standard_normal((30, 32))
    x = np.repeat(centres, rng.integers(1, 60, 30), axis=0)
    x = x + 0.1 * rng.standard_normal(x.shape)
    x = np.vstack([x, x[:20], 1e-200 * x[:5]])
    rows = [(i, v.tolist(), 0) for i, v in enumerate(x)]
    odd = [(9001, None, 0), (9002, [], 0), (9003, [0.0] * 32, 0), (9004, [float("nan")] * 32, 0), (9005, [None] + [1.0] * 31, 0), (9006, [1.0, 2.0], 0)]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, n int").repartition(4)
    got = {r[0]: tuple(r)[1:] for r in near_duplicate_vectors(df).collect()}
    assert all(got.pop(i[0]) == (0, i[0], True) for i in odd)
    want = plain_links(list(range(len(x))), x[:, :] / np.abs(x).max(axis=1, keepdims=True))
    assert sum(got[i][0] for i in want) >= 0.97 * sum(n for n, _ in want.values())
    assert all(got[i][0] <= want[i][0] for i in want)
    assert sum(got[i][1] == want[i][1] for i in want) >= 0.98 * len(want)


def test_calibration_and_empty_table(spark):
    assert 1 <= needed_collisions(64, 0.95) <= needed_collisions(64, 0.999)
    assert near_duplicate_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0


def test_embeddings_recall(spark, sf001):
    rows = spark.read.parquet(f"{sf001}/embeddings.parquet")
    data = rows.collect()
    want = plain_links([r["vec_id"] for r in data], np.array([r["embedding"] for r in data], float))
    got = {r[0]: tuple(r)[1:3] for r in near_duplicate_vectors(rows).collect()}
    assert sum(got[i] == want[i] for i in want) >= 0.98 * len(want)
