"""Streams over landing exports: dock readings and trips, counted as partial aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessellate.functions import parse_status_time, parse_trip_time
from tessellate.operators.docks import floor_mean


def docks_partials(status: DataFrame) -> DataFrame:
    """Per station and day: reading count and docks sum of a batch of readings."""
    readings = (status.select("station_id", F.to_date(parse_status_time("time")).alias("date"),
                              "docks_available")
                .where(F.col("date").isNotNull() & F.col("docks_available").isNotNull()))
    return readings.groupBy("station_id", "date").agg(
        F.count(F.lit(1)).alias("n_readings"), F.sum("docks_available").alias("docks_sum"))


def docks_from_partials(partials: DataFrame) -> DataFrame:
    """Floored daily mean per station and day from all partial sums received so far."""
    agg = partials.groupBy("station_id", "date").agg(
        F.sum("n_readings").alias("n_readings"), F.sum("docks_sum").alias("_s"))
    return agg.select("station_id", "date", "n_readings",
                      floor_mean(F.col("_s"), F.col("n_readings")).alias("docks"))


def flow_partials(trips: DataFrame) -> DataFrame:
    """Departures and arrivals per station and hour of a batch of trip rows."""
    dep = trips.select(F.col("start_terminal").alias("station_id"),
                       F.date_trunc("hour", parse_trip_time("start_date")).alias("hour"),
                       F.lit(1).alias("dep"), F.lit(0).alias("arr"))
    arr = trips.select(F.col("end_terminal").alias("station_id"),
                       F.date_trunc("hour", parse_trip_time("end_date")).alias("hour"),
                       F.lit(0).alias("dep"), F.lit(1).alias("arr"))
    both = dep.unionByName(arr).where(F.col("hour").isNotNull())
    return both.groupBy("station_id", "hour").agg(F.sum("dep").alias("departures"),
                                                  F.sum("arr").alias("arrivals"))


def flow_from_partials(partials: DataFrame) -> DataFrame:
    """Departures, arrivals and net flow per station and hour from all partials so far."""
    agg = partials.groupBy("station_id", "hour").agg(
        F.sum("departures").alias("departures"), F.sum("arrivals").alias("arrivals"))
    return agg.withColumn("net", F.col("arrivals") - F.col("departures"))


def merge_sums(keys: list[str], measures: list[str]):
    """A merge for :class:`~tessellate.streaming.serving.ServingTable`: add the batch's sums to the stored ones."""
    def merge(current: DataFrame, batch: DataFrame) -> DataFrame:
        both = current.unionByName(batch.select(*current.columns))
        return both.groupBy(*keys).agg(*[F.sum(m).alias(m) for m in measures])
    return merge
