import random
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from tessellate.llm.resharding import hashed_layout, least_cost_flow, reshard, rewrite_shards


def test_flow_moves_the_excess_only():
    flow = least_cost_flow([10, 2, 6], [6, 6, 6], [[int(i != j) for j in range(3)] for i in range(3)])
    assert [sum(r) for r in flow] == [10, 2, 6] and [sum(c) for c in zip(*flow)] == [6, 6, 6]
    assert sum(flow[i][j] for i in range(3) for j in range(3) if i != j) == 4
    # A dearer direct way is taken back when a later supply needs the room.
    assert least_cost_flow([1, 1], [1, 1], [[1, 2], [1, 9]]) == [[0, 1], [1, 0]]


def test_shards_are_even_whole_and_gapless(spark):
    rng = random.Random(3)
    rows = [(i, "".join(rng.choices("abc é", k=rng.randint(0, 60))), 5) for i in range(4000)]
    rows += [(9000 + i, "same text", 5) for i in range(150)] + [(None, None, 5), (7, None, 5), (7, None, 5)]
    df = spark.createDataFrame(rows, "doc_id long, text string, slot int").repartition(5)
    placed = rewrite_shards(reshard(df, hashed_layout(F.col("text"), 5), 5, 8))
    got = placed.collect()
    assert Counter((r["doc_id"], r["text"]) for r in got) == Counter((a, b) for a, b, _ in rows)
    sizes, slots, same = Counter(), defaultdict(list), set()
    for r in got:
        assert r["size"] == len((r["text"] or "").encode()) + 1
        sizes[r["shard"]] += r["size"]
        slots[r["shard"]].append(r["slot"])
        same |= {r["shard"]} if r["text"] == "same text" else set()
    assert set(slots) == set(range(8)) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert len(same) == 1 and max(sizes.values()) - min(sizes.values()) < 0.02 * sum(sizes.values()) / 8
    moved = sum(r["size"] for r in got if r["shard"] != r["old_shard"])
    old = Counter()
    for r in got:
        old[r["old_shard"]] += r["size"]
    least = sum(max(0, old[k] - sum(old.values()) // 8) for k in range(5))
    assert moved < 1.03 * least


def test_one_text_for_most_rows_is_cut(spark):
    df = spark.range(3000).selectExpr("id as doc_id", "if(id < 2000, 'copy', string(id)) as text")
    sizes = [r["count"] for r in reshard(df, hashed_layout(F.col("text"), 4), 4, 4).groupBy("shard").count().collect()]
    assert len(sizes) == 4 and max(sizes) < 1000


def test_shards_that_keep_their_content_are_returned(spark, tmp_path):
    texts = {}
    for r in spark.range(200).select(F.format_string("%03d", "id").alias("t")).withColumn("k", hashed_layout(F.col("t"), 4)).collect():
        texts.setdefault(r["k"], []).append(r["t"])
    even, uneven = [texts[k][0] for k in range(4)], [texts[k][i] for k, n in enumerate((2, 2, 3, 1)) for i in range(n)]
    for case, (want, kept) in enumerate([(even, 4), (uneven, 2), ([texts[0][0]], 1)]):
        df = spark.createDataFrame([(i, t) for i, t in enumerate(want)], "doc_id long, text string")
        placed = reshard(df, hashed_layout(F.col("text"), 4), 4, 4)
        assert placed.where("not rewritten").select("shard").distinct().count() == kept
        for stored in (False, True):
            path = str(tmp_path / f"{case}{stored}")
            assert sorted(r["text"] for r in rewrite_shards(placed, path, stored).collect()) == sorted(want)
            files = spark.read.schema(placed.schema).parquet(path)
            assert files.count() == (placed.where("rewritten").count() if stored else len(want))


def test_empty_table(spark):
    df = spark.createDataFrame([], "doc_id long, text string")
    assert reshard(df, hashed_layout(F.col("text"), 4), 4, 4).count() == 0
