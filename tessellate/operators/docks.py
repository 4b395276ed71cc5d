"""Dock readings: typing, daily station means and the demand training table.

Means are floored with exact integer arithmetic, ``floor(sum / count)``, so a
mean is never off by one because of floating-point rounding.  Aggregation runs
before every join, which keeps the hub station's many readings out of the join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessellate.functions import city_to_zip, parse_status_time


def floor_mean(total: Column, count: Column) -> Column:
    """Exact ``floor(total / count)`` of two integers; null when count is 0 or null."""
    return F.when(count > 0, ((total - F.pmod(total, count)) / count).cast("bigint"))


def status_typed(status: DataFrame) -> DataFrame:
    """Readings with a readable time: station_id, ts and both counts copied."""
    return (status.select("station_id", parse_status_time("time").alias("ts"), "bikes_available",
                          "docks_available")
            .where(F.col("ts").isNotNull()))


def status_unreadable(status: DataFrame) -> DataFrame:
    """Readings whose time cannot be read (blank, ``NA`` or impossible), as stored."""
    return status.where(parse_status_time("time").isNull())


def _daily_sums(status: DataFrame) -> DataFrame:
    readings = (status.select("station_id", F.to_date(parse_status_time("time")).alias("date"),
                              "docks_available")
                .where(F.col("date").isNotNull() & F.col("docks_available").isNotNull()))
    return readings.groupBy("station_id", "date").agg(
        F.sum("docks_available").alias("_sum"), F.count(F.lit(1)).alias("n_readings"))


def station_day_docks(status: DataFrame) -> DataFrame:
    """Floored mean dock reading per station and day (unknown stations kept)."""
    sums = _daily_sums(status)
    return sums.select("station_id", "date", floor_mean(F.col("_sum"), F.col("n_readings")).alias("docks"))


def zip_day_docks(status: DataFrame, stations: DataFrame) -> DataFrame:
    """Sum of floored station-day means per date and city zip (floor first, then sum)."""
    per_station = station_day_docks(status)
    s = stations.select(F.col("station_id").alias("_sid"), city_to_zip("landmark").alias("zipcode"))
    joined = per_station.join(s, per_station["station_id"] == s["_sid"], "inner")
    return joined.groupBy("date", "zipcode").agg(F.sum("docks").alias("docks"))


def docks_weather_daily(status: DataFrame, stations: DataFrame, weather_rows: DataFrame) -> DataFrame:
    """Demand training table: daily dock totals per city zip with that day's weather.

    ``weather_rows`` is the typed weather table (:func:`weather_typed`).
    """
    docks = zip_day_docks(status, stations).where(F.col("zipcode").isNotNull())
    joined = docks.join(weather_rows, ["date", "zipcode"], "inner")
    return joined.select("date", "zipcode", "temp", "dewpoint", "humidity", "sealevel", "visibility",
                         "windspeed", "precipitation", "event", F.col("docks").alias("count"))


def dock_utilisation(status: DataFrame, stations: DataFrame) -> DataFrame:
    """Per station: capacity, floored mean reading over all time and its percent of capacity."""
    sums = (status.where(F.col("docks_available").isNotNull())
            .groupBy("station_id").agg(F.sum("docks_available").alias("_sum"),
                                       F.count(F.lit(1)).alias("_n")))
    s = stations.select(F.col("station_id").alias("_sid"), "name", "dockcount")
    joined = sums.join(s, sums["station_id"] == s["_sid"], "inner")
    mean = floor_mean(F.col("_sum"), F.col("_n"))
    pct = F.when((F.col("dockcount").isNotNull()) & (F.col("dockcount") != 0),
                 mean / F.col("dockcount") * F.lit(100.0))
    return joined.select("station_id", "name", "dockcount", mean.alias("mean_docks"), pct.alias("pct_used"))


def training_preview(training: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` training rows by date, then zipcode, with their position."""
    top = training.orderBy("date", "zipcode").limit(n)
    w = Window.orderBy("date", "zipcode")
    return top.select(F.row_number().over(w).cast("int").alias("position"), *training.columns)
