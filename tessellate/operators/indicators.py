"""Health indicators across places and years, bound from their triples.

Values are averaged per indicator and place (and year) first; only these means, few for
each indicator, are then correlated or fitted.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessellate.functions import correlation, numeric_literal, slope
from tessellate.operators.triples import CHRONIC, HEALTH_RANK, YOUTH, triple_match

#: Datasets in their order: subjects, and the predicates of value, place, year and indicator.
DATASETS = (
    ("youth", YOUTH, "data_value", "locationdesc", "yearstart", ("topicdesc",)),
    ("chronic", CHRONIC, "DataValue", "LocationDesc", "YearStart", ("Question", "DataValueType")),
    ("healthrank", HEALTH_RANK, "Rank", "State_Name", None, ()),
)
#: Means that differ by less than this share of their size count as equal.
EQUAL = 1e-9


def indicator_means(triples: DataFrame, by_year: bool = False) -> DataFrame:
    """Mean numeric value per dataset, indicator and location, and per year if asked.

    Other values are skipped, and so are years that are not four digits.
    """
    parts = []
    for order, (name, prefix, value, place, year, indicator) in enumerate(DATASETS):
        if by_year and year is None:
            continue
        wanted = {value: "value", place: "location", **({year: "year"} if by_year else {}), **{p: p for p in indicator}}
        rows = triple_match(triples, prefix, wanted)
        label = F.concat_ws(" | ", *indicator) if indicator else F.lit(value)
        parts.append(rows.select(F.lit(order).alias("order"), F.lit(name).alias("dataset"), label.alias("indicator"), "location",
                                 *(["year"] if by_year else []), numeric_literal("value").alias("value")))
    rows = reduce(DataFrame.unionByName, parts).where("value is not null")
    keys = ["order", "dataset", "indicator", "location"]
    if by_year:
        year = F.trim("year")
        rows = rows.withColumn("year", F.when(F.regexp_like(year, F.lit(r"\A[0-9]{4}\z")), year.cast("int"))).where("year is not null")
        keys.append("year")
    return rows.groupBy(*keys).agg(F.avg("value").alias("mean"))


def indicator_correlation(triples: DataFrame, least: int = 3) -> DataFrame:
    """Correlation of every two indicators of different datasets over the locations that have both."""
    means = indicator_means(triples)
    a, b = (means.select("location", *[F.col(c).alias(f"{c}_{side}") for c in ("order", "dataset", "indicator", "mean")]) for side in "ab")
    pairs = a.join(b, "location").where("order_a < order_b")
    found = pairs.groupBy("dataset_a", "indicator_a", "dataset_b", "indicator_b").agg(
        F.count("*").alias("n_locations"), correlation(F.col("mean_a"), F.col("mean_b"), EQUAL).alias("correlation"))
    return found.where(F.col("n_locations") >= least)


def indicator_trends(triples: DataFrame) -> DataFrame:
    """Change per year of each indicator and location: the slope through its yearly means."""
    return indicator_means(triples, by_year=True).groupBy("dataset", "indicator", "location").agg(
        F.min("year").alias("first_year"), F.max("year").alias("last_year"), F.count("*").alias("n_years"),
        slope(F.col("year"), F.col("mean"), EQUAL).alias("change_per_year")).where("n_years >= 2")
