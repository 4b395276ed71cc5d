"""Which columns tell two groups of rows apart."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessellate.session import reliable_checkpoint

#: Ranges into which each column's values are cut before they are ordered.
RANGES = 64


def column_separation(table: DataFrame, columns: list[str], target: str = "target") -> DataFrame:
    """For each column, the share of pairs of a positive and a negative row in which the positive one's value is larger.

    Equal values count half; null and NaN are no values; a column without values in either group
    has none.  Returns ``name``, ``n_positive``, ``n_negative`` and ``separation``.  Rows are counted
    per column and value first.  Values are then ordered within ranges of about equal size, and only
    the ranges' totals are added up over a whole column, so no task orders a long column.
    """
    value = lambda c: F.when(~F.isnan(F.col(c).cast("double")), F.col(c).cast("double") + 0.0)
    cells = table.select(F.col(target).alias("target"), F.posexplode(F.array(*[value(f"`{c}`") for c in columns])).alias("at", "value"))
    counts = cells.where("value is not null and target in (0, 1)").groupBy("at", "value").agg(
        F.count_if(F.col("target") == 1).alias("high"), F.count_if(F.col("target") == 0).alias("low"))
    counts = reliable_checkpoint(counts)
    cuts = counts.groupBy("at").agg(F.percentile_approx("value", [i / RANGES for i in range(1, RANGES)], F.lit(1000)).alias("cuts"))
    placed = counts.join(F.broadcast(cuts), "at").select("at", "value", "high", "low", F.size(F.filter("cuts", lambda c: c < F.col("value"))).alias("range"))
    before = Window.partitionBy("at", "range").orderBy("value").rowsBetween(Window.unboundedPreceding, -1)
    larger = F.col("high") * (F.coalesce(F.sum("low").over(before), F.lit(0)) + F.col("low") / 2)
    ranges = placed.withColumn("larger", larger).groupBy("at", "range").agg(
        F.sum("larger").alias("larger"), F.sum("high").alias("high"), F.sum("low").alias("low"))
    before = Window.partitionBy("at").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.withColumn("larger", F.col("larger") + F.col("high") * F.coalesce(F.sum("low").over(before), F.lit(0)))
    found = ranges.groupBy("at").agg(F.sum("high").alias("high"), F.sum("low").alias("low"), F.sum("larger").alias("larger"))
    names = table.sparkSession.createDataFrame(list(enumerate(columns)), "at int, name string")
    pairs = F.col("high").cast("double") * F.col("low")
    return names.join(found, "at", "left").select(
        "name", F.coalesce("high", F.lit(0)).alias("n_positive"), F.coalesce("low", F.lit(0)).alias("n_negative"),
        F.try_divide("larger", pairs).alias("separation"))
