import math
import random

import pytest
from pyspark.sql import functions as F

from tessellate.llm import nearest_vectors
from tessellate.llm.nearest_vectors import top_inner_products

SCHEMA = "vec_id long, embedding array<double>, score int"


def brute_force(rows, k, step):
    usable = []
    for at, (i, v) in enumerate(rows):
        if v is not None and all(x is not None and math.isfinite(x) for x in v):
            usable.append((at, i, [math.floor(1024 * x) for x in v]))
    out = []
    for at, i, v in usable:
        if i is not None and i % step == 0:
            scores = sorted((-sum(a * b for a, b in zip(v, w)), j is None, j or 0) for other, j, w in usable if other != at)
            out += [(i, rank + 1, None if none else j, -s) for rank, (s, none, j) in enumerate(scores[:k])]
    return sorted(out, key=repr)


def run(spark, rows, k=3, step=10):
    df = spark.createDataFrame([(i, v, 7) for i, v in rows], SCHEMA).repartition(3)
    return sorted((tuple(r) for r in top_inner_products(df, F.col("vec_id") % step == 0, k).collect()), key=repr)


@pytest.mark.parametrize("small", [False, True])
def test_equals_brute_force(spark, monkeypatch, small):
    if small:  # several groups, split cells and chunks
        for name, value in (("QUERIES", 7), ("ROWS", 60), ("BLOCK", 4), ("PIVOTS", 12)):
            monkeypatch.setattr(nearest_vectors, name, value)
    rng = random.Random(5)
    centres = [[rng.gauss(0, 4) for _ in range(6)] for _ in range(5)]
    rows = [(i, [c + rng.gauss(0, 0.3) for c in rng.choice(centres)]) for i in range(300)]
    rows += [(1000 + i, [1.0] * 6) for i in range(40)]  # copies tie
    rows += [(400, None), (410, [1.0, None, 2.0]), (420, [math.nan] * 6), (430, [math.inf] * 6), (440, [0.0] * 6), (450, [2.0, 1.0]),
             (460, []), (None, [9.0] * 6), (7, [9.0] * 6), (20, rows[20][1]), (20, rows[20][1])]
    assert run(spark, rows) == brute_force(rows, 3, 10)


def test_far_cells_are_not_sent(spark):
    between = nearest_vectors.Cells(nearest_vectors.np.array([[0.0, 10.0], [10.0, 0.0]]), 100.0).between()
    reach = nearest_vectors.query_reach({0: 1.0}, {0: [0.5, 1.0], 1: [0.1]}, between, 2)
    assert reach[0] == 3.0 < between[0, 1]


def test_few_rows_and_large_components(spark):
    assert run(spark, []) == [] and run(spark, [(0, [1.0])]) == [] and run(spark, [(1, [1.0]), (2, [1.0])]) == []
    rows = [(0, [200000.0, 1.0]), (1, [-200000.0, 0.5]), (2, [200000.0, 0.25]), (3, [1e300, 1.0])]
    assert run(spark, rows) == brute_force(rows[:3], 3, 10)
