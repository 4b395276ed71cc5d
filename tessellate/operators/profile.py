"""Profiling wide tables of numbers before modelling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _type_name(kind: T.DataType) -> str | None:
    """Type of a column as read; a column without any value is read as text and has none."""
    if isinstance(kind, (T.StringType, T.NullType)):
        return None
    return "int" if isinstance(kind, T.IntegerType) else "bigint" if isinstance(kind, T.LongType) else "double"


def _number_text(name: str, kind: T.DataType) -> Column:
    """One text for each number, whatever the type of its column: 1 and 1.0 are equal, so are 0.0 and -0.0."""
    c = F.col(f"`{name}`")
    if isinstance(kind, (T.IntegerType, T.LongType, T.StringType, T.NullType)):
        return c.cast("string")
    c = c.cast("double")
    whole = (F.abs(c) < F.lit(2.0**63)) & (c == F.rint(c))
    return F.when(whole, c.cast("decimal(19,0)").cast("string")).otherwise(c.cast("string"))


def column_profile(table: DataFrame) -> DataFrame:
    """Type, gaps, distinct values and copies of each column of a table of numbers.

    All columns are turned into (column, value) pairs once and counted together, so the work
    grows with the number of cells and not with pairs of columns.  Each cell's value is hashed
    with its row; equal columns get the same combined hash, and columns that share one are
    compared row by row before ``copy_of`` names the first of them.
    """
    spark = table.sparkSession
    fields = [(i, f.name, f.dataType) for i, f in enumerate(table.schema.fields, 1)]
    names = spark.createDataFrame([(i, name, _type_name(kind)) for i, name, kind in fields], "position int, name string, type string")
    rows = table.select(F.monotonically_increasing_id().alias("row"), *[_number_text(name, kind).alias(str(i)) for i, name, kind in fields])
    cells = rows.unpivot("row", [str(i) for i, _, _ in fields], "position", "value")
    hashes = [F.bit_xor(F.xxhash64("row", F.coalesce("value", F.lit("")), F.lit(seed))) for seed in (1, 2)]
    values = cells.groupBy("position", "value").agg(F.count("*").alias("n"), hashes[0].alias("h1"), hashes[1].alias("h2"))
    columns = values.groupBy(F.col("position").cast("int").alias("position")).agg(
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).alias("n_missing"),
        F.count("value").alias("n_distinct"), F.bit_xor("h1").alias("h1"), F.bit_xor("h2").alias("h2"))
    first = F.min("position").over(Window.partitionBy("h1", "h2"))
    found = names.join(columns, "position", "left").select(
        "position", "name", "type", F.coalesce("n_missing", F.lit(0)).alias("n_missing"),
        F.coalesce("n_distinct", F.lit(0)).alias("n_distinct"),
        F.when(F.col("h1").isNull(), F.lit(1)).otherwise(first).alias("first")).collect()  # one row for each column
    copies = _equal_columns(rows, [(r["first"], r["position"]) for r in found if r["first"] != r["position"]])
    return spark.createDataFrame(
        [(r["position"], r["name"], r["type"], r["n_missing"], r["n_distinct"], fields[r["first"] - 1][1] if r["position"] in copies else None)
         for r in found], "position int, name string, type string, n_missing bigint, n_distinct bigint, copy_of string")


def _equal_columns(rows: DataFrame, pairs: list[tuple[int, int]]) -> set[int]:
    """The second columns of the pairs that are equal in every row."""
    if not pairs:
        return set()
    same = rows.agg(*[F.coalesce(F.every(F.col(str(a)).eqNullSafe(F.col(str(b)))), F.lit(True)).alias(str(b)) for a, b in pairs]).first()
    return {b for _, b in pairs if same[str(b)]}
