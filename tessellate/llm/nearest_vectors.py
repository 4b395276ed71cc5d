"""Exact top-k search among vectors by a Voronoi join.

Pivots divide queries and data into cells.  A summary of each data cell (its vectors
closest to the pivot) bounds from above how far the k best partners of any query of a
cell can lie; by the triangle inequality a vector farther from the cell's pivot than that
bound and the cell's radius allow is no partner of any of its queries, and is not sent to them.
What remains is solved exactly where queries and data meet.

The largest inner product is the smallest distance once every data vector gets one more
component that brings it to the length of the longest, and every query a zero.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tessellate.llm.storage import save

#: Pivots, drawn by hash; the driver holds k + 1 distances for each.
PIVOTS = 128
#: Queries and vectors that meet in one task at most, about.  Larger cells are split.
QUERIES, ROWS = 16_384, 32_768
#: Queries compared with a task's vectors at a time.
BLOCK = 128
#: Largest scaled component: sums over some hundred components still fit 64 bits.
LARGEST = 1 << 28


def _matrix(vectors: pa.Array | pa.ChunkedArray, dimension: int, kind: type = np.float64) -> np.ndarray:
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy(zero_copy_only=False).astype(kind).reshape(len(vectors), dimension)


class Cells:
    """Distances of lifted vectors to the pivots."""

    def __init__(self, pivots: np.ndarray, longest: float):
        self.pivots, self.longest = pivots, longest  # the longest squared length
        self.lift = np.sqrt(np.maximum(longest - (pivots**2).sum(1), 0))

    def distances(self, x: np.ndarray, query: bool) -> np.ndarray:
        own = (x**2).sum(1)
        inner = x @ self.pivots.T
        if not query:
            inner += np.sqrt(np.maximum(self.longest - own, 0))[:, None] * self.lift
            own = np.full(len(x), self.longest)
        return np.sqrt(np.maximum(own[:, None] + self.longest - 2 * inner, 0))

    def between(self) -> np.ndarray:
        return self.distances(self.pivots, query=False)


def query_reach(radius: dict[int, float], nearest: dict[int, list[float]], between: np.ndarray, k: int) -> dict[int, float]:
    """How far from its pivot the k nearest vectors of any query of a cell can lie.

    ``radius`` is that of each cell of queries, ``nearest`` holds the k smallest distances to
    the pivot in each cell of data.
    """
    reach = {}
    for cell, r in radius.items():
        bounds = sorted(r + between[cell, other] + d for other, distances in nearest.items() for d in distances)
        reach[cell] = r + bounds[k - 1] if len(bounds) >= k else np.inf
    return reach


def _gather_cells(counts: dict[int, int], between: np.ndarray) -> list[tuple[int, int, int]]:
    """Close cells of queries brought together in groups: (cell, first group, number of groups)."""
    plan, group, room, last = [], -1, 0, None
    left = dict(counts)
    while left:
        cell = min(left, key=lambda c: (between[last, c] if last is not None else 0, c))
        n, last = left.pop(cell), cell
        parts = -(-n // QUERIES)
        if parts > 1 or n > room:
            group, room = group + 1, QUERIES
        plan.append((cell, group, parts))
        group, room = (group + parts - 1, 0) if parts > 1 else (group, room - n)
    return plan


def top_inner_products(vectors: DataFrame, is_query: Column, k: int = 10, scale: int = 1024, id_column: str = "vec_id",
                       column: str = "embedding") -> DataFrame:
    """The k vectors with the largest inner product for each query: (query_id, rank, id, score).

    Components count as ``floor(scale * x)``; ``is_query`` marks the rows that are queries, and
    each is held against every row but itself.  Ties go to the smaller id, null ids last; a query
    has fewer rows where there are fewer vectors.  Null vectors, those with null or non-finite
    components or with components too large for exact scores (2**28 once scaled) take no part.
    Shorter vectors count as filled up with zeros.  Repeated rows and ids are rows of their own.
    """
    spark = vectors.sparkSession
    kind = vectors.schema[id_column].dataType.simpleString()
    rows = vectors.select(F.col(f"`{id_column}`").alias("id"), F.coalesce(is_query, F.lit(False)).alias("query"),
                          F.transform(F.col(f"`{column}`").cast("array<double>"), lambda x: F.floor(x * scale)).alias("v"),
                          F.col(f"`{column}`").cast("array<double>").alias("x"))
    usable = F.forall("x", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) <= LARGEST / scale))
    rows = rows.where(usable).select("id", "query", F.col("v").cast("array<int>").alias("v"))
    rows = save(rows.withColumn("row", F.monotonically_increasing_id()), "nearest_vectors")
    squares = F.aggregate("v", F.lit(0.0), lambda s, x: s + x.cast("double") * x)
    longest, width, shortest, n = rows.agg(F.max(squares), F.max(F.size("v")), F.min(F.size("v")), F.count("*")).first()
    result = f"query_id {kind}, rank int, {id_column} {kind}, score long"
    if not n or not width:
        return spark.createDataFrame([], result)
    if shortest < width:
        rows = rows.withColumn("v", F.concat("v", F.array_repeat(F.lit(0), F.lit(width) - F.size("v"))))
    pivots = rows.orderBy(F.xxhash64("row"), "row").limit(PIVOTS).select("v").toArrow()
    cells = Cells(np.unique(_matrix(pivots["v"], width), axis=0), longest)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, out = _matrix(batch["v"], width), {}
            for name, query in (("cell", False), ("query_cell", True)):
                away = cells.distances(x, query)
                out[name] = away.argmin(1).astype(np.int32)
                out[name.replace("cell", "away")] = away.min(1)
            yield pa.RecordBatch.from_pydict({"query": batch["query"], **out})

    placed = save(rows.mapInArrow(place, "query boolean, cell int, away double, query_cell int, query_away double"), "nearest_vectors")
    order = Window.partitionBy("cell").orderBy("away")
    # One more than asked for, as a query's own row is among them.
    closest = placed.select("cell", "away", F.row_number().over(order).alias("place")).where(F.col("place") <= k + 1).collect()
    nearest: dict[int, list[float]] = {}
    for r in closest:
        nearest.setdefault(r["cell"], []).append(r["away"])
    asked = placed.where("query").groupBy("query_cell").agg(F.count("*").alias("n"), F.max("query_away").alias("radius")).collect()
    between = cells.between()
    reach = query_reach({r["query_cell"]: r["radius"] for r in asked}, nearest, between, k + 1)
    plan = _gather_cells({r["query_cell"]: r["n"] for r in asked}, between)
    if not plan:
        return spark.createDataFrame([], result)
    groups = max(group + parts for _, group, parts in plan)
    # Rounding errors of distances are far below this margin.
    slack = 1e-6 * np.sqrt(longest) + 1e-9
    chunks = -(-n // ROWS)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each query to its group, and each vector to the groups it may be a partner in."""
        first, parts = np.zeros(len(cells.pivots), np.int64), np.ones(len(cells.pivots), np.int64)
        for cell, group, n_parts in plan:
            first[cell], parts[cell] = group, n_parts
        for batch in batches:
            x, row = _matrix(batch["v"], width), batch["row"].to_numpy()
            needed = np.zeros((len(x), groups), bool)
            away = cells.distances(x, query=False)
            for cell, group, n_parts in plan:
                needed[:, group : group + n_parts] |= (away[:, cell] <= reach[cell] + slack)[:, None]
            asks = np.flatnonzero(batch["query"].to_numpy(zero_copy_only=False))
            home = cells.distances(x[asks], query=True).argmin(1)
            at, group = np.nonzero(needed)
            for rows_, groups_, role in ((at, group, False), (asks, first[home] + row[asks] % parts[home], True)):
                if len(rows_):
                    part = batch.take(pa.array(rows_))
                    yield pa.RecordBatch.from_pydict({"group": groups_.astype(np.int32), "asks": np.full(len(rows_), role),
                                                      "id": part["id"], "row": part["row"], "v": part["v"]})

    sent = rows.mapInArrow(send, f"`group` int, asks boolean, id {kind}, row long, v array<int>")
    # Queries meet every chunk of their group's vectors, so that no group is held by one task.
    chunk = F.when(F.col("asks"), F.sequence(F.lit(0), F.lit(chunks - 1))).otherwise(
        F.array(F.pmod(F.xxhash64("row"), F.lit(chunks)).cast("int")))
    sent = sent.withColumn("chunk", F.explode(chunk))
    exact = np.float64 if longest < 2**52 else np.int64

    def solve(table: pa.Table) -> pa.Table:
        asks = table["asks"].to_numpy()
        queries, data = table.filter(pa.array(asks)), table.filter(pa.array(~asks)).sort_by([("id", "ascending")])
        out = []
        if len(data):
            y, row = _matrix(data["v"], width, exact).T, data["row"].to_numpy()
            for at in range(0, len(queries), BLOCK):
                some = queries.slice(at, BLOCK)
                scores = _matrix(some["v"], width, exact) @ y
                enough = min(k + 1, len(data))
                least = np.partition(scores, len(data) - enough, axis=1)[:, len(data) - enough]
                # With ties there may be more; the first by score and id count.
                query, place = np.nonzero(scores >= least[:, None])
                other = some["row"].to_numpy()[query] != row[place]
                query, place = query[other], place[other]
                best = np.lexsort((place, -scores[query, place], query))
                query, place = query[best], place[best]
                rank = np.arange(len(query)) - np.searchsorted(query, query)
                query, place = query[rank < k], place[rank < k]
                out.append(pa.table({"query_row": some["row"].take(pa.array(query)), "query_id": some["id"].take(pa.array(query)),
                                     "id": data["id"].take(pa.array(place)), "score": scores[query, place].astype(np.int64)}))
        return pa.concat_tables(out) if out else pa.schema([
            ("query_row", pa.int64()), ("query_id", table["id"].type), ("id", table["id"].type), ("score", pa.int64())]).empty_table()

    found = sent.groupBy("group", "chunk").applyInArrow(solve, f"query_row long, query_id {kind}, id {kind}, score long")
    best = Window.partitionBy("query_row").orderBy(F.desc("score"), F.col("id").asc_nulls_last())
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "query_id", "rank", F.col("id").alias(id_column), "score")
