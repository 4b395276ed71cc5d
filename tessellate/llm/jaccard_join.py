"""Exact similarity join of texts by the Jaccard distance of their word shingles.

The join works in the metric space of shingle sets.  Unrelated texts all lie at
distance 1, where document pivots cannot tell them apart, so the space is first cut
by one-shingle pivots: a set belongs to the regions of its rarest shingles, and is
replicated to as many of them as a set within the radius could miss.  Inside a
region the set with the smallest share of shingles of its own is the pivot; whatever
lies within the radius of it is linked.  Regions that still hold several unlinked groups are
searched in full, those of one pivot together as its cell.  Cells are not joined further:
in a large corpus, chance would chain most sets together.  By the triangle inequality, linked
sets lie in the same or in adjacent rings around the pivot; in large cells only those are
compared, in blocks.

Texts with equal sets are one point.  A sketch of repeated shingles supplies the rarity
order; sets whose whole boundary consists of shingles that occur nowhere else have no
neighbour and are not shuffled at all, and only sets that share a region are compared whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessellate.llm.components import connected_components
from tessellate.llm.sketch import build_sketch, levels
from tessellate.llm.storage import save
from tessellate.llm.words import TextWords, mix, text_slices

#: Sets of a ring that are compared in one task with those of another; larger rings take more tasks.
#: Cells of fewer sets share a task.
BLOCK_SETS = 256
#: Level of shingles that the sketch does not count; they come last in the rarity order.
NOT_COUNTED = 16
#: Texts to compare that are sent to all tasks, at most; more are joined by a shuffle.
MAX_BROADCAST_ROWS = 1_000_000


def _shingle_sets(words: TextWords, size: int) -> Iterator[np.ndarray]:
    """Sorted distinct shingle hashes of each text; a shorter text is one shingle."""
    starts, hashes = words.windows(size)
    cuts = np.searchsorted(starts, words.bounds)
    for i in range(len(words.texts)):
        a, b = words.bounds[i], words.bounds[i + 1]
        if b - a >= size:
            yield np.unique(hashes[cuts[i] : cuts[i + 1]])
        elif b > a:
            whole = np.array([b - a], np.uint64)
            for h in words.hashes[a:b]:
                whole = mix(whole + h)
            yield whole
        else:
            yield np.zeros(0, np.uint64)


def similar_text_groups(texts: DataFrame, id_column: str = "doc_id", column: str = "text", shingle: int = 5,
                        percent: int = 75) -> DataFrame:
    """Group texts linked, directly or through others, by shingle sets with Jaccard >= percent/100.

    Returns one row per input row: the id, ``text_key`` (a hash of the text), ``n_shingles``,
    ``group_key`` (the same for all texts of a group and no others, null without shingles) and
    ``component_id``, the smallest id of its group.  A-Z count as a-z.  Null, empty and
    blank texts have no shingles and form groups of their own; a null id is never the
    smallest unless the group has no other.
    """
    spark = texts.sparkSession
    own = texts.select(F.col(f"`{id_column}`").alias("id"), F.col(f"`{column}`").alias("text"),
                       F.xxhash64(F.col(f"`{column}`")).alias("text_key"))

    def keys(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        for words in text_slices(batch["text"], fold_case=True):
            for own_set in _shingle_sets(words, shingle):
                yield own_set[_counted(own_set)]

    sketch = spark.sparkContext.broadcast(build_sketch(own.select("text"), keys))

    def boundaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in text_slices(batch["text"], fold_case=True):
                sizes, set_keys, own, near, places = [], [], [], [], []
                for own_set in _shingle_sets(words, shingle):
                    n, counted = len(own_set), _counted(own_set)
                    level = np.where(counted, levels(sketch.value, own_set), NOT_COUNTED)
                    #: a linked set can miss at most n - ceil(n * percent / 100) shingles
                    reach = n + (-n * percent // 100) + 1 if n else 0
                    order = np.argsort(level, kind="stable")[:reach]
                    at = np.flatnonzero(level[order] > 1)
                    sizes.append(n)
                    own.append(int((level < 2).sum()) / max(int(counted.sum()), 1))
                    set_keys.append(_set_key(own_set))
                    near.append(own_set[order[at]].view(np.int64))
                    places.append(at.astype(np.int32))
                rows = slice(words.first, words.first + len(words.texts))
                yield pa.RecordBatch.from_pydict({
                    "id": batch["id"][rows], "text_key": batch["text_key"][rows], "n": pa.array(sizes, pa.int64()),
                    "set_key": pa.array(set_keys, pa.int64()), "own": pa.array(own, pa.float64()), "near": _lists(near, pa.int64()),
                    "places": _lists(places, pa.int32())})

    def members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in text_slices(batch["text"], fold_case=True):
                sets = list(_shingle_sets(words, shingle))
                yield pa.RecordBatch.from_pydict({
                    "set_key": pa.array(map(_set_key, sets), pa.int64()), "n": pa.array(map(len, sets), pa.int64()),
                    "members": _lists([s.view(np.int64) for s in sets], pa.int64())})

    kind = own.schema["id"].dataType.simpleString()
    found = save(own.mapInArrow(boundaries, f"id {kind}, text_key long, n long, set_key long, own double, near array<long>, "
                                            "places array<int>"), "jaccard_join")
    docs = found.select("id", "text_key", "n", "set_key")
    regions = _regions(found)
    # Only sets that share a region with another are needed whole; their texts are read once more.
    wanted = save(found.join(regions.select("set_key").distinct(), "set_key", "left_semi").groupBy("set_key").agg(
        F.min("text_key").alias("text_key")).select("text_key"), "jaccard_join")
    few = F.broadcast(wanted) if wanted.count() <= MAX_BROADCAST_ROWS else wanted
    sets = save(own.select("text_key", "text").join(few, "text_key", "left_semi").select("text").mapInArrow(
        members, "set_key long, n long, members array<long>").groupBy("set_key").agg(
        *[F.first(c).alias(c) for c in ("n", "members")]), "jaccard_join")
    labels = connected_components(_links(sets, regions, percent)).withColumnRenamed("node", "set_key")
    docs = docs.join(labels, "set_key", "left").withColumn(
        "component", F.coalesce("component", "set_key"))
    least = docs.where("component is not null").groupBy("component").agg(F.min("id").alias("least"))
    return docs.join(least, "component", "left").select(
        F.col("id").alias(id_column), "text_key", F.col("n").alias("n_shingles"),
        F.coalesce("least", "id").alias("component_id"), F.col("component").alias("group_key"))


def _counted(shingles: np.ndarray) -> np.ndarray:
    """Which shingles the sketch counts: half of them, enough to fill nearly every set's boundary."""
    return shingles & np.uint64(1) == 0


def _set_key(shingles: np.ndarray) -> int | None:
    if not len(shingles):
        return None
    return int(mix(np.array([shingles.sum() + np.uint64(len(shingles)), np.bitwise_xor.reduce(shingles)])).sum().view(np.int64))


def _lists(arrays: list[np.ndarray], kind: pa.DataType) -> pa.ListArray:
    offsets = np.concatenate(([0], np.cumsum([len(a) for a in arrays]))).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(arrays), kind))


def _regions(found: DataFrame) -> DataFrame:
    """Sets that have a boundary shingle in common with another set, by shingle, with the pivot of each."""
    near = found.where("size(near) > 0").groupBy("set_key").agg(
        *[F.first(c).alias(c) for c in ("n", "own", "near", "places")]).select(
        "set_key", "n", "own", F.explode(F.arrays_zip("near", "places")).alias("t")).select(
        F.col("t.near").alias("region"), "set_key", "n", "own", F.col("t.places").alias("place"))
    shared = near.groupBy("region").agg(
        F.count("*").alias("k"), F.min_by("set_key", F.struct("own", "set_key")).alias("pivot")).where("k > 1").drop("k")
    return save(near.join(shared, "region"), "jaccard_join")


def _links(sets: DataFrame, members: DataFrame, percent: int) -> DataFrame:
    """Links that connect exactly the sets which links within the radius connect."""
    pivots = members.where("set_key = pivot").select("region", F.col("n").alias("n2"), F.col("place").alias("place2"))
    pairs = members.where("set_key != pivot").join(pivots, "region").where(_possible(percent)).select(
        F.col("set_key").alias("a"), F.col("pivot").alias("b"))
    close = F.expr(f"100 * common >= {percent} * (na + nb - common)")
    groups = connected_components(_compare(sets, pairs).where(close).select("a", "b"))

    # Regions whose sets are not all linked by now are searched in full, all regions of one pivot together.
    open_ = _with_group(members, groups)
    mixed = open_.groupBy("region").agg(F.min("group").alias("g1"), F.max("group").alias("g2")).where("g1 != g2")
    cells = save(open_.join(mixed, "region", "left_semi").select(F.col("pivot").alias("cell"), "set_key", "group").distinct(), "jaccard_join")
    large = cells.groupBy("cell").count().where(F.col("count") > BLOCK_SETS).select("cell")
    small = cells.join(large, "cell", "left_anti")
    tiles = _shared_tiles(small).union(_ring_tiles(sets, cells.join(large, "cell", "left_semi"), percent))
    tiles = tiles.join(sets.select("set_key", "n", "members"), "set_key")
    return groups.toDF("a", "b").union(tiles.groupBy("cell", "x", "y").applyInPandas(_link_groups(percent), "a long, b long"))


def _shared_tiles(cells: DataFrame) -> DataFrame:
    """Small cells, several to a tile of about BLOCK_SETS sets."""
    tile = F.pmod(F.xxhash64("cell"), F.lit(cells.count() // BLOCK_SETS + 1))
    none = F.struct(F.lit(0).alias("ring"), F.lit(0).alias("block"))
    return cells.select(tile.alias("cell"), "set_key", "group").distinct().select("cell", none.alias("x"), none.alias("y"), "set_key", "group")


def _ring_tiles(sets: DataFrame, cells: DataFrame, percent: int) -> DataFrame:
    """Large cells in rings around their pivots, each block of a ring with those of the same and the adjacent rings."""
    measured = _compare(sets, cells.where("set_key != cell").select(F.col("set_key").alias("a"), F.col("cell").alias("b")))
    away = measured.select(F.col("a").alias("set_key"), F.col("b").alias("cell"),
                           (1 - F.col("common") / (F.col("na") + F.col("nb") - F.col("common"))).alias("away"))
    # Linked sets differ by the radius at most in their distance to the pivot: they lie in one ring or the next.
    ring = F.floor(F.coalesce("away", F.lit(0.0)) / (1 - percent / 100 + 1e-9)).cast("int")
    ringed = save(cells.join(away, ["cell", "set_key"], "left").select("cell", "set_key", "group", ring.alias("ring")), "jaccard_join")
    blocks = ringed.groupBy("cell", "ring").agg(F.ceil(F.count("*") / BLOCK_SETS).cast("int").alias("blocks"))
    here = ringed.join(blocks, ["cell", "ring"]).withColumn("block", F.expr("cast(pmod(xxhash64(set_key), blocks) as int)")).drop("blocks")
    other = blocks.select("cell", F.explode(F.expr("sequence(ring - 1, ring + 1)")).alias("ring"), F.col("ring").alias("ring2"), "blocks")
    tiles = here.join(other, ["cell", "ring"]).select(
        "cell", "set_key", "group", F.struct("ring", "block").alias("x"),
        F.explode(F.expr("transform(sequence(0, blocks - 1), j -> named_struct('ring', ring2, 'block', j))")).alias("y"))
    return tiles.select("cell", F.least("x", "y").alias("x"), F.greatest("x", "y").alias("y"), "set_key", "group")


def _with_group(members: DataFrame, groups: DataFrame) -> DataFrame:
    return members.join(groups.withColumnRenamed("node", "set_key"), "set_key", "left").withColumn("group", F.coalesce("component", "set_key")).drop("component")


def _link_groups(percent: int):
    """Compare all sets of two blocks; return one link for each two groups that have one."""

    def link(tile: pd.DataFrame) -> pd.DataFrame:
        none = pd.DataFrame({"a": np.zeros(0, np.int64), "b": np.zeros(0, np.int64)})
        group, n = tile["group"].to_numpy(), tile["n"].to_numpy()
        if (group == group[0]).all():
            return none
        shingles, column, times = np.unique(np.concatenate(tile["members"].to_list()), return_inverse=True, return_counts=True)
        row, keep = np.repeat(np.arange(len(n)), n), times[column] > 1
        row, column = row[keep], (np.cumsum(times > 1) - 1)[column[keep]]
        common = np.zeros((len(n), len(n)), np.float32)
        order = np.argsort(column, kind="stable")
        row, column = row[order], column[order]
        for first in range(0, int(column[-1]) + 1 if len(column) else 0, 8192):
            a, b = np.searchsorted(column, [first, first + 8192])
            part = np.zeros((len(n), 8192), np.float32)
            part[row[a:b], column[a:b] - first] = 1
            common += part @ part.T
        common = common.astype(np.int64)
        i, j = np.nonzero((100 * common >= percent * (n[:, None] + n[None, :] - common)) & (group[:, None] < group[None, :]))
        links = pd.DataFrame({"a": group[i], "b": group[j]}).drop_duplicates()
        return links if len(links) else none

    return link


def _possible(percent: int):
    """Whether two members of a region can be linked, by their sizes and by what each has before the region's shingle."""
    return F.expr(f"100 * least(n, n2) >= {percent} * greatest(n, n2) and "
                  f"{100 + percent} * (place + place2) <= {100 - percent} * (n + n2)")


def _compare(sets: DataFrame, pairs: DataFrame) -> DataFrame:
    """Sizes and number of common shingles of each pair (a, b)."""
    one = sets.select(F.col("set_key").alias("a"), F.col("n").alias("na"), F.col("members").alias("ma"))
    two = sets.select(F.col("set_key").alias("b"), F.col("n").alias("nb"), F.col("members").alias("mb"))
    return save(pairs.distinct().join(one, "a").join(two, "b").select(
        "a", "b", "na", "nb", F.size(F.array_intersect("ma", "mb")).alias("common")), "jaccard_join")
