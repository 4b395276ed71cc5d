"""Mixing sources to target weights by entropy balancing.

Of all document rates that give each source its target number of words, the mix takes
those closest to "every document once" in relative entropy, none above the limit.  They
have the form exp(dual of the source times the document's size), so long documents carry
more of a change than short ones.  Newton steps on the convex dual find them, each step
summing the tilted sizes over all documents.  Rates are then rounded to whole copies so
that the error is carried from larger to smaller documents.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessellate.llm.storage import save

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (3, 1, 2)
#: How often a document is taken at most.
MOST = 2.0
#: Documents rounded together at most, about; sources with more are dealt into bins.
BIN_ROWS = 20_000


def source_targets(sizes: list[int], weights: list[float], share: float = 1.5, most: float = MOST) -> list[float]:
    """Split ``share`` of all sizes by weight, none above ``most`` times its size; excess is split again."""
    left, targets, open_ = share * sum(sizes), [0.0] * len(sizes), {i for i, s in enumerate(sizes) if s}
    while open_:
        unit = left / sum(weights[i] for i in open_)
        full = {i for i in open_ if unit * weights[i] >= most * sizes[i]}
        for i in full or open_:
            targets[i] = most * sizes[i] if full else unit * weights[i]
        left -= sum(targets[i] for i in full)
        open_ = open_ - full if full else set()
    return targets


def balance(cells: DataFrame, targets: dict[int, float], tolerance: float = 1e-7, max_steps: int = 80) -> dict[int, float]:
    """The dual of each source (column rank) at which its tilted sizes sum to the target.

    ``cells`` holds the words and the relative size (over the source's mean) of documents of one
    size.  A source that must be taken as often as the limit allows has an infinite dual.
    """
    spark, dual, low, high = cells.sparkSession, dict.fromkeys(targets, 0.0), {}, {}
    tilt = F.exp(F.least(F.col("dual") * F.col("relative"), F.lit(700.0)))
    for _ in range(max_steps):
        if not dual:
            break
        now = spark.createDataFrame(list(dual.items()), "rank int, dual double")
        sums = cells.join(F.broadcast(now), "rank").groupBy("rank").agg(
            F.sum(F.col("words") * F.least(tilt, F.lit(MOST))).alias("total"), F.sum(F.col("words") * MOST).alias("most"),
            F.sum(F.when(tilt < MOST, F.col("words") * F.col("relative") * tilt).otherwise(0.0)).alias("slope")).collect()
        done = True
        for r in sums:
            k, missing = r["rank"], targets[r["rank"]] - r["total"]
            if targets[k] >= r["most"] * (1 - tolerance):
                dual[k] = math.inf
            elif dual[k] != math.inf and abs(missing) > tolerance * targets[k]:
                done = False
                (low if missing > 0 else high)[k] = dual[k]
                step = dual[k] + missing / r["slope"] if r["slope"] else math.nan
                a, b = low.get(k, -math.inf), high.get(k, math.inf)
                # Newton's step, unless it leaves the range that is left.
                if not a < step < b:
                    step = (a + b) / 2 if math.isfinite(a + b) else 2 * dual[k] + (1 if missing > 0 else -1)
                dual[k] = step
        if done:
            break
    return dual


def _copies(group: pd.DataFrame) -> pd.DataFrame:
    group = group.sort_values(["size", "row_key"], ascending=[False, True], kind="stable")
    carry, copies = 0.0, []
    for size, rate, rows in zip(group["size"].tolist(), group["rate"].tolist(), group["rows"].tolist(), strict=True):
        carry += size * rate * rows
        n = min(int(MOST) * rows, max(0, round(carry / size))) if size else rows
        carry -= n * size
        copies.append(n)
    return group.assign(copies=copies)[["row_key", "id", "rank", "size", "rows", "copies"]]


def _key(id_column: str, column: str, source: str) -> Column:
    return F.xxhash64(f"`{id_column}`", f"`{column}`", f"`{source}`")


def mixed_copies(docs: DataFrame, id_column: str = "doc_id", column: str = "text", source: str = "source",
                 weights: tuple[float, ...] = WEIGHTS) -> DataFrame:
    """How often a mix takes each document: ``copies`` in all for ``rows`` equal ones.

    Sources in code-point order, null last, get ``weights`` in turn.  Returns one row per id, text and
    source: the id, ``row_key`` (their hash), ``size`` in words, ``source_size``, ``target``, ``rows`` and
    ``copies``.  Null, empty and blank texts have size 0 and are taken once.  The result does not depend
    on how rows are partitioned.  The driver holds one row per source.
    """
    spark = docs.sparkSession
    own = docs.select(F.col(f"`{id_column}`").alias("id"), F.col(f"`{source}`").cast("string").alias("source"),
                      _key(id_column, column, source).alias("row_key"),
                      F.coalesce(F.regexp_count(f"`{column}`", F.lit(WORD)), F.lit(0)).cast("long").alias("size"))
    own = save(own.groupBy("id", "source", "row_key", "size").agg(F.count("*").alias("rows")), "source_mixing")
    found = own.groupBy("source").agg(F.sum(F.col("size") * F.col("rows")).alias("size"), F.sum("rows").alias("n")).collect()
    found.sort(key=lambda r: (r["source"] is None, (r["source"] or "").encode()))
    sizes = [r["size"] for r in found]
    targets = source_targets(sizes, [weights[i % len(weights)] for i in range(len(found))], most=MOST)
    ranks = spark.createDataFrame(
        [(r["source"], i, sizes[i], targets[i], -(-r["n"] // BIN_ROWS), max(1.0, sizes[i] / r["n"])) for i, r in enumerate(found)]
        or [(None, 0, 0, 0.0, 1, 1.0)], "source string, rank int, source_size long, target double, bins int, mean double")
    ranked = own.join(F.broadcast(ranks), own["source"].eqNullSafe(ranks["source"])).drop("source")
    relative = F.col("size") / F.col("mean")
    cells = ranked.where("size > 0").groupBy("rank", relative.alias("relative")).agg(F.sum(F.col("size") * F.col("rows")).cast("double").alias("words"))
    duals = balance(save(cells, "source_mixing"), {i: t for i, t in enumerate(targets) if t})
    duals = spark.createDataFrame([(i, duals.get(i, 0.0)) for i in range(max(1, len(found)))], "rank int, dual double")
    rate = F.when(F.col("size") > 0, F.least(F.exp(F.least(F.col("dual") * relative, F.lit(700.0))), F.lit(MOST))).otherwise(1.0)
    kind = own.schema["id"].dataType.simpleString()
    rounded = (ranked.join(F.broadcast(duals), "rank").withColumn("bin", F.pmod("row_key", "bins"))
               .select("rank", "bin", "row_key", "id", "size", "rows", rate.alias("rate")).groupBy("rank", "bin")
               .applyInPandas(_copies, f"row_key long, id {kind}, rank int, size long, rows long, copies long"))
    return rounded.join(F.broadcast(ranks), "rank").select(
        F.col("id").alias(id_column), "row_key", "size", "source_size", "target", "rows", "copies")


def _share(place: Column) -> Column:
    """Copies of one of several equal rows, numbered from 0: together they are taken ``copies`` times."""
    return F.floor(F.col("copies") / F.col("rows")) + F.when(place < F.col("copies") % F.col("rows"), 1).otherwise(0)


def mix_sources(docs: DataFrame, id_column: str = "doc_id", column: str = "text", source: str = "source",
                weights: tuple[float, ...] = WEIGHTS) -> DataFrame:
    """``mixed_copies`` with one row per input row, each with its own ``copies`` and ``taken`` (size times copies)."""
    units = mixed_copies(docs, id_column, column, source, weights)
    each = units.select("*", F.explode(F.sequence(F.lit(0), F.col("rows") - 1)).alias("place"))
    return each.select(id_column, "row_key", "size", "source_size", "target", _share(F.col("place")).alias("copies")).withColumn(
        "taken", F.col("size") * F.col("copies"))


def take_mix(docs: DataFrame, id_column: str = "doc_id", column: str = "text", source: str = "source",
             weights: tuple[float, ...] = WEIGHTS) -> DataFrame:
    """The mix itself: each row of ``docs`` as often as it is taken, with its own columns."""
    units = mixed_copies(docs, id_column, column, source, weights).where("copies > 0").select("row_key", "rows", "copies")
    row = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), _key(id_column, column, source).alias("row_key"))
    same = Window.partitionBy("row_key").orderBy("row_key")
    taken = row.join(units, "row_key").withColumn("times", _share(F.row_number().over(same) - 1))
    return taken.where("times > 0").select("row", F.explode(F.sequence(F.lit(1), F.col("times")))).select("row.*")
