"""Moving documents from old shards to new capacities with the fewest bytes moved.

The rows of each old shard are counted in blocks of equal text hash.  Old shard sizes
and new capacities form a transport problem whose cost is the bytes that change shard;
its minimum-cost flow says how much each shard gives to which.  Whole blocks then follow
the flow, so equal texts of one old shard stay together, and where old shards have files
of their own, only those that gain or lose a block are written again.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tessellate.llm.storage import save
from tessellate.session import job_dir

#: Blocks over all shards, and the parts that a block too large for its shard is cut into at least.
BLOCKS, PARTS = 4096, 16
#: Bytes of a part and of a written file at most, about.  The driver holds one small row for each part.
FILE_BYTES = 1 << 28


def hashed_layout(text: Column, shards: int) -> Column:
    """Shard of a text in a layout that spreads texts by their hash."""
    return F.pmod(F.xxhash64(text, F.lit(1)), F.lit(shards)).cast("int")


def least_cost_flow(supply: list[int], capacity: list[int], cost: list[list[int]]) -> list[list[int]]:
    """Amounts sent from each supply to each capacity at the least total cost.

    Successive cheapest augmenting paths over the residual graph.  Capacities must
    cover the supplies.
    """
    n, m = len(supply), len(capacity)
    flow = [[0] * m for _ in range(n)]
    left, room = list(supply), list(capacity)
    while any(left):
        far = [0 if left[i] else math.inf for i in range(n)] + [math.inf] * m
        came = [-1] * (n + m)
        changed = True
        while changed:
            changed = False
            for i in range(n):
                for j in range(m):
                    if far[i] + cost[i][j] < far[n + j]:
                        far[n + j], came[n + j], changed = far[i] + cost[i][j], i, True
                    if flow[i][j] and far[n + j] - cost[i][j] < far[i]:
                        far[i], came[i], changed = far[n + j] - cost[i][j], n + j, True
        end = min((j for j in range(m) if room[j]), key=lambda j: far[n + j])
        path = [n + end]
        while came[path[-1]] >= 0:
            path.append(came[path[-1]])
        steps = list(zip(path[1:], path[:-1], strict=True))
        amount = min(left[path[-1]], room[end], *[flow[b][a - n] for a, b in steps if a >= n])
        for a, b in steps:
            if a < n:
                flow[a][b - n] += amount
            else:
                flow[b][a - n] -= amount
        left[path[-1]] -= amount
        room[end] -= amount
    return flow


def _follow(flow: list[list[int]], units: list[tuple]) -> dict[tuple, int]:
    """A new shard for each unit (old shard, block, part, bytes, rows), the largest first."""
    room, place = [list(row) for row in flow], {}
    over = [sum(column) for column in zip(*flow, strict=True)]
    for old, block, part, size, _ in sorted(units, key=lambda u: (-u[3], u[:3])):
        open_ = [j for j in range(len(over)) if room[old][j] >= size] or [j for j in range(len(over)) if over[j] >= size]
        # Stay if the flow allows, else go where the most is still expected.
        new = old if old in open_ else max(open_ or range(len(over)), key=lambda j: (room[old][j], over[j]))
        room[old][new] -= size
        over[new] -= size
        place[old, block, part] = new
    return place


def reshard(docs: DataFrame, current: Column, old_shards: int, new_shards: int, id_column: str = "doc_id",
            column: str = "text") -> DataFrame:
    """Place all rows in ``new_shards`` shards of near equal bytes, moving as few bytes as possible.

    Adds ``old_shard``, ``shard``, ``slot`` (0, 1, ... in each shard), ``size`` (UTF-8 bytes
    plus one; a null text has none) and ``rewritten`` (whether the shard's content changes).
    Equal texts stay together unless their block exceeds half a shard.  Null ids, null texts
    and repeated rows are placed like others; columns named like the added ones are replaced.
    """
    added = ("old_shard", "shard", "slot", "size", "rewritten")
    spark = docs.sparkSession
    rows = docs.withColumn("old_shard", current).select(
        *[F.col(f"`{c}`") for c in docs.columns if c not in added], "old_shard",
        (F.coalesce(F.octet_length(F.col(f"`{column}`")), F.lit(0)) + 1).cast("long").alias("size"),
        F.pmod(F.xxhash64(F.col(f"`{column}`"), F.lit(2)), F.lit(BLOCKS // old_shards)).cast("int").alias("_block"),
        F.xxhash64(F.col(f"`{id_column}`"), F.col(f"`{column}`"), F.lit(3)).alias("_row"))
    sizes = {(r[0], r[1]): r[2] for r in rows.groupBy("old_shard", "_block").agg(F.sum("size")).collect()}
    total = sum(sizes.values())
    heavy = {k for k, size in sizes.items() if 2 * size * new_shards > total}
    cut = [(*k, max(-(-size // FILE_BYTES), PARTS if k in heavy else 1)) for k, size in sizes.items()]
    cut = spark.createDataFrame(cut, "old_shard int, _block int, _parts int")
    rows = rows.join(F.broadcast(cut), ["old_shard", "_block"]).withColumn("_part", F.pmod("_row", "_parts").cast("int")).drop("_parts")
    unit = ["old_shard", "_block", "_part"]
    parts = [tuple(r) for r in rows.groupBy(*unit).agg(F.sum("size"), F.count("*")).collect()]
    capacity = [total // new_shards + (k < total % new_shards) for k in range(new_shards)]
    supply = [sum(size for (old, _), size in sizes.items() if old == i) for i in range(old_shards)]
    flow = least_cost_flow(supply, capacity, [[int(i != j) for j in range(new_shards)] for i in range(old_shards)])
    place = _follow(flow, [p for p in parts if p[:2] in heavy] + [(*k, -1, size, 0) for k, size in sizes.items() if k not in heavy])
    changed = {k for (old, _, _), new in place.items() if old != new for k in (old, new)}
    used, written, plan = [0] * new_shards, [0] * new_shards, []
    for old, block, part, size, n in sorted(parts):
        new = place.get((old, block, part), place.get((old, block, -1)))
        plan.append((old, block, part, new, used[new], written[new] // FILE_BYTES, new in changed))
        used[new] += n
        written[new] += size
    plan = spark.createDataFrame(plan, "old_shard int, _block int, _part int, shard int, _before long, _file long, rewritten boolean")
    # Texts are shuffled once, by shard and file; slots are counted where the rows then lie.
    order = Window.partitionBy("shard", "_file", *unit).orderBy("_row", F.col(f"`{id_column}`"))
    return rows.join(F.broadcast(plan), unit).repartition("shard", "_file").withColumn(
        "slot", F.col("_before") + F.row_number().over(order) - 1).drop("_block", "_part", "_row", "_before", "_file")


def rewrite_shards(placed: DataFrame, path: str | None = None, stored: bool = False) -> DataFrame:
    """Write the shards, one folder each under ``path``, and return the rows of all shards.

    If the old shards are ``stored`` in files of their own, which ``placed`` reads, those that
    keep their content are left there and only the others are written.  By default the files go
    to a new folder under the cluster's shared one.
    """
    spark = placed.sparkSession
    path = path or job_dir(spark, "resharding")
    # Rows already lie by shard and file.
    (placed.where("rewritten") if stored else placed).write.partitionBy("shard").parquet(path)
    fields = [f for f in placed.schema.fields if f.name != "shard"]
    schema = type(placed.schema)([*fields, placed.schema["shard"]])
    written = spark.read.schema(schema).parquet(path)
    return written.unionByName(placed.where("not rewritten")) if stored else written
