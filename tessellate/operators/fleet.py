"""Stations and bikes over time: outages, relocated bikes, and stock held against trips."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessellate.functions import correlation, numeric_literal, parse_trip_time, weather_event_code, zip_to_city


def station_moments(readings: DataFrame) -> DataFrame:
    """One row per station and time: readings of one time count as one, with the smallest numbers."""
    return readings.groupBy("station_id", "ts").agg(
        F.min("bikes_available").alias("bikes_available"), F.min("docks_available").alias("docks_available"))


def outage_spells(readings: DataFrame) -> DataFrame:
    """Longest runs of moments in which a station has no bike (``empty``) or no free dock (``full``).

    A spell lasts from its first moment to the station's next moment outside the state, or has
    no end yet.  Moments without a number are passed over.  Runs are found within each day first
    and joined across days afterwards, so a busy station's readings are not sorted in one task.
    """
    states = F.array(F.struct(F.lit("empty").alias("state"), (F.col("bikes_available") == 0).alias("inside")),
                     F.struct(F.lit("full").alias("state"), (F.col("docks_available") == 0).alias("inside")))
    judged = station_moments(readings).select("station_id", "ts", F.to_date("ts").alias("day"), F.inline(states)).where("inside is not null")
    of_day = ["station_id", "state", "day"]
    order = Window.partitionBy(*of_day).orderBy("ts")
    turned = F.coalesce(F.col("inside") != F.lag("inside").over(order), F.lit(False)).cast("int")
    runs = judged.withColumn("turned", turned).withColumn("run", F.sum("turned").over(order)).groupBy(*of_day, "run").agg(
        F.min("ts").alias("start_ts"), F.first("inside").alias("inside"), F.count("*").alias("n"))
    station = Window.partitionBy("station_id", "state")
    order = station.orderBy("start_ts")
    marked = runs.select("station_id", "state", "start_ts", "inside", F.lag("inside").over(order).alias("last"),
                         (F.sum("n").over(order) - F.col("n")).alias("before"), F.sum("n").over(station).alias("every"))
    marked = marked.where(F.col("last").isNull() | (F.col("last") != F.col("inside")))
    spells = marked.select("station_id", "state", "start_ts", "inside", F.lead("start_ts").over(order).alias("end_ts"),
                           (F.coalesce(F.lead("before").over(order), F.col("every")) - F.col("before")).alias("n_moments"))
    return spells.where("inside").drop("inside")


def bike_relocations(trips: DataFrame) -> DataFrame:
    """Trips whose bike is next rented at another terminal than the one it was returned to.

    ``trips`` holds one row per trip.  Trips with an unreadable time are left out, and so is a
    next trip that starts before this one ends.
    """
    rows = trips.select("bike_id", "trip_id", "start_terminal", "end_terminal", parse_trip_time("start_date").alias("start"),
                        parse_trip_time("end_date").alias("left_ts")).where("start is not null and left_ts is not null")
    order = Window.partitionBy("bike_id").orderBy("start", "trip_id")
    following = F.lead(F.struct("trip_id", "start_terminal", "start")).over(order)
    moved = (F.col("next.start_terminal") != F.col("end_terminal")) & (F.col("next.start") >= F.col("left_ts"))
    return rows.withColumn("next", following).where(moved).select(
        "bike_id", "trip_id", F.col("next.trip_id").alias("next_trip_id"), F.col("end_terminal").alias("from_terminal"),
        F.col("next.start_terminal").alias("to_terminal"), "left_ts", F.col("next.start").alias("found_ts"))


def stock_check(readings: DataFrame, trips: DataFrame) -> DataFrame:
    """Change of each station's stock between two moments, beside its rentals and returns.

    ``unexplained`` bikes were brought (above 0) or taken away (below 0) without a trip.  Events
    and moments of a station are put in one order, by day first: events of a day are numbered
    within it, and only daily totals are added up over all days.
    """
    moments = station_moments(readings).select("station_id", "ts", F.lit(1).alias("moment"), "bikes_available", F.lit(0).alias("out"), F.lit(0).alias("into"))
    zero = F.lit(0)

    def events(terminal: str, date: str, out: int, into: int) -> DataFrame:
        rows = trips.select(F.col(terminal).alias("station_id"), parse_trip_time(date).alias("ts")).where("ts is not null")
        counted = rows.groupBy("station_id", "ts").agg(F.count("*").alias("n"))
        return counted.select("station_id", "ts", zero.alias("moment"), F.lit(None).cast("bigint").alias("bikes_available"),
                              (F.col("n") * out).alias("out"), (F.col("n") * into).alias("into"))

    line = moments.union(events("start_terminal", "start_date", 1, 0)).union(events("end_terminal", "end_date", 0, 1))
    line = line.withColumn("day", F.to_date("ts"))
    # An event at the time of a moment belongs before it.
    order = Window.partitionBy("station_id", "day").orderBy("ts", "moment").rowsBetween(Window.unboundedPreceding, 0)
    summed = line.withColumn("rentals", F.sum("out").over(order)).withColumn("returns", F.sum("into").over(order))
    days = line.groupBy("station_id", "day").agg(F.sum("out").alias("out"), F.sum("into").alias("into"))
    past = Window.partitionBy("station_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select(F.col("station_id").alias("_station"), F.col("day").alias("_day"), F.coalesce(F.sum("out").over(past), zero).alias("out_before"),
                       F.coalesce(F.sum("into").over(past), zero).alias("into_before"))
    known = summed.where("moment = 1").join(days, F.col("station_id").eqNullSafe(F.col("_station")) & (F.col("day") == F.col("_day")))
    known = known.select("station_id", "ts", "bikes_available", (F.col("rentals") + F.col("out_before")).alias("rentals"),
                         (F.col("returns") + F.col("into_before")).alias("returns"))
    order = Window.partitionBy("station_id").orderBy("ts")
    change = {c: F.lead(c).over(order) - F.col(c) for c in ("bikes_available", "rentals", "returns")}
    rows = known.select("station_id", F.col("ts").alias("from_ts"), F.lead("ts").over(order).alias("to_ts"),
                        *[c.alias("change" if name == "bikes_available" else name) for name, c in change.items()])
    return rows.where("to_ts is not null").withColumn("unexplained", F.col("change") + F.col("rentals") - F.col("returns"))


def weather_demand_correlation(demand: DataFrame) -> DataFrame:
    """Correlation of daily dock demand with each weather measure per city.

    ``demand`` is the demand training table.  All measures are turned into rows and correlated in
    one grouped pass.  A trace of rain counts as none; a measure or demand that never changes has
    no correlation.
    """
    rain = F.when(F.trim("precipitation") == "T", F.lit(0.0)).otherwise(numeric_literal("precipitation"))
    measures = {c: F.col(c) for c in ("temp", "dewpoint", "humidity", "sealevel", "visibility", "windspeed")}
    measures |= {"precipitation": rain, "event": weather_event_code("event")}
    rows = demand.select(zip_to_city("zipcode").alias("city"), F.col("count").cast("double").alias("demand"), F.inline(F.array(*[
        F.struct(F.lit(name).alias("measure"), c.cast("double").alias("value")) for name, c in measures.items()])))
    return rows.groupBy("city", "measure").agg(F.count("value").alias("n_days"), correlation(F.col("value"), F.col("demand")).alias("correlation"))
