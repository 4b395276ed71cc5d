"""Near-duplicate vectors by counting collisions on sorted projections.

Each table draws many random directions; a vector stands in the sorted list of the one
on which it projects farthest.  A pair collides in a table if both stand in one list
within a window around each other.  How many collisions to ask for is calibrated
on simulated pairs at the wanted cosine, and each pair that has enough is verified exactly.
A list is compared in blocks, so no task holds a whole hot one, and each pair counts
in the first table where it collides, so pairs are never shuffled.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessellate.llm.components import connected_components
from tessellate.llm.storage import save

TABLES, DIRECTIONS, SEED = 10, 256, 20
#: Half width of the window, in standard deviations of what a pair at the wanted cosine differs by.
WINDOW = 3.0
#: Vectors of a list compared in one task with those of another block.
BLOCK = 1024


def _project(vectors: np.ndarray, seed: int = SEED) -> tuple[np.ndarray, np.ndarray]:
    """For each unit vector and table: the farthest direction and the projection on it."""
    rng = np.random.default_rng(seed)
    codes, values = [], []
    for _ in range(TABLES):
        out = vectors @ rng.standard_normal((vectors.shape[1], DIRECTIONS))
        code = out.argmax(axis=1)
        codes.append(code)
        values.append(out[np.arange(len(out)), code])
    return np.stack(codes, 1), np.stack(values, 1)


def needed_collisions(dimension: int, cosine: float, recall: float = 0.99, pairs: int = 4000) -> int:
    """The most collisions that a pair at ``cosine`` still has with probability ``recall``, at least 1."""
    rng = np.random.default_rng(SEED + 1)
    a, noise = rng.standard_normal((2, pairs, dimension))
    a /= np.linalg.norm(a, axis=1, keepdims=True)
    noise -= (noise * a).sum(1, keepdims=True) * a
    noise /= np.maximum(np.linalg.norm(noise, axis=1, keepdims=True), 1e-300)
    (ca, va), (cb, vb) = _project(a), _project(cosine * a + np.sqrt(1 - cosine**2) * noise)
    hits = ((ca == cb) & (np.abs(va - vb) <= WINDOW * np.sqrt(2 - 2 * cosine))).sum(1)
    return max([1, *(c for c in range(1, TABLES + 1) if (hits >= c).mean() >= recall)])


def near_duplicate_vectors(vectors: DataFrame, id_column: str = "vec_id", column: str = "embedding",
                           cosine: float = 0.95) -> DataFrame:
    """Link vectors with cosine >= ``cosine``: one row (id, n_links, component_id, kept) per input row.

    ``n_links`` counts the other vectors linked directly, ``component_id`` is the smallest id
    reachable and ``kept`` marks it.  Null, empty and zero vectors, and those with null or
    non-finite components, link with nothing, nor do vectors of different length.  Equal
    vectors are compared once and counted as often as they occur; of repeated ids, each row
    counts.  Pairs near the threshold may be missed with the probability that calibration allows.
    """
    kind = vectors.schema[id_column].dataType.simpleString()
    rows = vectors.select(F.col(f"`{id_column}`").alias("id"), F.col(f"`{column}`").cast("array<double>").alias("v"))
    good = F.expr("v is not null and size(v) > 0 and forall(v, x -> x is not null and not isnan(x) and abs(x) < double('Infinity'))"
                  " and exists(v, x -> x != 0)")
    rows = rows.withColumn("v", F.when(good, F.col("v")))
    rows = save(rows.withColumn("key", F.when(F.col("v").isNotNull(), F.xxhash64("v"))), "vector_duplicates")
    points = rows.where("v is not null").groupBy("key").agg(F.first("v").alias("v"), F.count("*").alias("n"))
    sizes = [r[0] for r in rows.where("v is not null").select(F.size("v")).distinct().collect()]
    need = {d: needed_collisions(d, cosine) for d in sizes}

    def project(batches):
        for batch in batches:
            for d, part in batch.groupby(batch["v"].map(len)):
                x = np.stack(part["v"].to_list())
                x = x / np.abs(x).max(axis=1, keepdims=True)
                codes, values = _project(x / np.linalg.norm(x, axis=1, keepdims=True))
                yield pd.DataFrame({"key": part["key"].to_numpy(), "n": part["n"].to_numpy(), "d": d, "v": list(x),
                                    "codes": list(codes.astype(np.int32)), "places": list(values)})

    placed = save(points.mapInPandas(project, "key long, n long, d int, v array<double>, codes array<int>, places array<double>"),
                  "vector_duplicates")
    lists = placed.select("*", F.posexplode("codes").alias("t", "direction"))
    where = ["d", "t", "direction"]
    blocks = lists.groupBy(*where).agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    tiles = lists.join(blocks, where).withColumn("i", F.expr("cast(pmod(xxhash64(key, 5), blocks) as int)")).withColumn(
        "j", F.explode(F.expr("sequence(0, blocks - 1)"))).select(
        *where, F.least("i", "j").alias("x"), F.greatest("i", "j").alias("y"), "i", "key", "n", "v", "codes", "places")
    width = WINDOW * np.sqrt(2 - 2 * cosine)

    def compare(tile: pd.DataFrame) -> pd.DataFrame:
        table, d = int(tile["t"].iloc[0]), int(tile["d"].iloc[0])
        key, n, side = (tile[c].to_numpy() for c in ("key", "n", "i"))
        v = np.stack(tile["v"].to_list())
        v /= np.linalg.norm(v, axis=1, keepdims=True)
        codes, places = np.stack(tile["codes"].to_list()), np.stack(tile["places"].to_list())
        linked = np.triu(v @ v.T >= cosine, 1)
        if tile["x"].iloc[0] != tile["y"].iloc[0]:
            linked &= side[:, None] != side[None, :]  # pairs of one block have a tile of their own
        a, b = np.nonzero(linked)
        hits = (codes[a] == codes[b]) & (np.abs(places[a] - places[b]) <= width)
        ok = (hits.sum(1) >= need[d]) & hits[:, table] & (hits.argmax(1) == table)
        a, b = a[ok], b[ok]
        links = np.bincount(a, n[b], len(key)) + np.bincount(b, n[a], len(key))
        # One link to the smallest partner each, and on from there, connects what all links connect.
        tie = _forest(a, b, len(key))
        return pd.DataFrame({"key": key, "n_links": links.astype(np.int64), "to": key[tie]})[links > 0]

    found = save(tiles.groupBy(*where, "x", "y").applyInPandas(compare, "key long, n_links long, to long"), "vector_duplicates")
    counts = found.groupBy("key").agg(F.sum("n_links").alias("links"))
    labels = connected_components(found.select(F.col("key").alias("a"), F.col("to").alias("b"))).withColumnRenamed("node", "key")
    joined = rows.drop("v").join(placed.select("key", "n"), "key", "left").join(counts, "key", "left").join(labels, "key", "left")
    joined = joined.withColumn("component", F.coalesce("component", "key"))
    least = joined.where("component is not null").groupBy("component").agg(F.min("id").alias("least"))
    return joined.join(least, "component", "left").select(
        F.col("id").cast(kind).alias(id_column), (F.coalesce("links", F.lit(0)) + F.coalesce(F.col("n") - 1, F.lit(0))).alias("n_links"),
        F.coalesce("least", "id").alias("component_id"), F.col("id").eqNullSafe(F.coalesce("least", "id")).alias("kept"))


def _forest(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """The smallest index reachable from each of n nodes over links (a, b)."""
    label = np.arange(n)
    while True:
        new = label.copy()
        np.minimum.at(new, a, label[b])
        np.minimum.at(new, b, label[a])
        new = new[new]
        if (new == label).all():
            return label
        label = new
