import random
from collections import Counter

import pytest

from tessellate.llm.source_mixing import mix_sources, mixed_copies, source_targets, take_mix


def test_targets_stop_at_twice_the_size():
    assert source_targets([100, 100], [3, 1]) == [200, 100]
    assert source_targets([10, 100, 100], [3, 1, 2]) == pytest.approx([20, 295 / 3, 590 / 3])
    assert source_targets([0, 10], [1, 1]) == [0, 15]


def test_sources_come_near_their_targets(spark):
    rng = random.Random(5)
    rows = [(i, " ".join("w" * rng.randint(1, 300)), rng.choice(["b", "a", "é", "Z", None]), 1.5) for i in range(1500)]
    rows += [(3, None, "a", 0.0), (4, "", "a", 0.0), (None, "x y", "only", 0.0), (5, "x y", "b", 0.0), (5, "x y", "b", 0.0)]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string, target double")
    got = mix_sources(df.repartition(4)).collect()
    assert sorted(map(str, got)) == sorted(map(str, mix_sources(df.repartition(7)).collect()))
    assert Counter((r["doc_id"], r["size"]) for r in got) == Counter((i, len((t or "").split())) for i, t, _, _ in rows)
    taken = Counter()
    for r in got:
        assert r["taken"] in (0, r["size"], 2 * r["size"])
        taken[r["source_size"], r["target"]] += r["taken"]
    assert len(taken) == 6 and all(abs(n - target) <= 2 for (_, target), n in taken.items())
    assert sum(t for _, t in taken) == pytest.approx(1.5 * sum(s for s, _ in taken))


def test_empty_table(spark):
    assert mix_sources(spark.createDataFrame([], "doc_id long, text string, source string")).count() == 0
    assert take_mix(spark.createDataFrame([], "doc_id long, text string, source string")).count() == 0


def test_long_documents_carry_more_of_a_change(spark):
    # Source a shrinks to a half, b grows; equal documents differ in nothing but their id.
    rows = [(i, " ".join(["w"] * (10 if i % 2 else 40)), "a" if i < 4000 else "b") for i in range(5000)]
    got = mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string"), weights=(1, 3))
    rate = {(r["source_size"], r["size"]): r["rate"] for r in got.groupBy("source_size", "size").avg("copies").withColumnRenamed("avg(copies)", "rate").collect()}
    big, small = 100000, 25000
    # Rates of one source are powers of each other, as their logarithms grow with the size.
    assert rate[small, 10] == rate[small, 40] == 2
    assert rate[big, 40] == pytest.approx(rate[big, 10] ** 4, rel=0.02) and rate[big, 10] != pytest.approx(1, abs=0.01)


def test_repeated_rows_share_their_copies(spark):
    rows = [(1, "a b c", "x", 9)] * 7 + [(None, "d e f", "x", 8)]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string, copies int").repartition(3)
    units = mixed_copies(df)
    assert sum(r["copies"] for r in units.collect()) == 12
    mix = take_mix(df).collect()
    assert mix[0].asDict().keys() == {"doc_id", "text", "source", "copies"} and len(mix) == 12
    assert all(n <= 2 * rows.count(row) for row, n in Counter(map(tuple, mix)).items())
