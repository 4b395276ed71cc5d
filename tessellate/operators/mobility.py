"""Trip and station analytics.

Trips are matched to stations by the *name* of the start station, exactly as the
dashboards do: case and blanks count, unknown names drop out and a name held by
two stations matches both.  The station table is small and of fixed size, so the
optimizer broadcasts it after checking its size; trips are pre-aggregated on
their own keys before every join wherever the result allows it, so the join and
the shuffle see one row per key instead of one per trip (this also takes the
weight off a hub station that starts a large share of all trips).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessellate.functions import trip_date, zip_to_city


def _station_keys(stations: DataFrame, *cols: str) -> DataFrame:
    return stations.select(F.col("name").alias("_station_name"), *cols)


def trips_with_stations(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """Trip rows enriched with the start station's id, city and position."""
    s = stations.select(F.col("name").alias("_name"), "station_id", "landmark", "lat", "lon")
    joined = trips.join(s, trips["start_station"] == s["_name"], "inner")
    return joined.select("trip_id", "duration", "start_date", "start_station", "end_station",
                         "subscriber_type", "zip_code", "export_file", "station_id", "landmark",
                         "lat", "lon")


def _counts_by_start_city(trips: DataFrame, stations: DataFrame, keys: list, out: list[str]) -> DataFrame:
    """Count matched trip rows per start city and ``keys`` (expressions over trips).

    Trips are first counted per (start_station, keys) - a partial aggregate that
    collapses repeated keys before the shuffle - and only those counts meet the
    station table, so a name held by two stations adds its count twice.
    """
    per_name = (trips.select(F.col("start_station"), *keys)
                .where(F.col(out[0]).isNotNull())
                .groupBy("start_station", *out).agg(F.count(F.lit(1)).alias("_n")))
    s = _station_keys(stations, "landmark")
    joined = per_name.join(s, per_name["start_station"] == s["_station_name"], "inner")
    return (joined.groupBy(*out, F.col("landmark").alias("city"))
            .agg(F.sum("_n").alias("n_trips")))


def trips_by_city_month(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """Matched trip rows per year, month and start city (rows with an unreadable date drop out)."""
    d = trip_date("start_date")
    keys = [F.year(d).alias("year"), F.month(d).alias("month")]
    return _counts_by_start_city(trips, stations, keys, ["year", "month"]) \
        .select("year", "month", "city", "n_trips")


def trips_by_city_day(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """Matched trip rows per year, month, day and start city."""
    d = trip_date("start_date")
    keys = [F.year(d).alias("year"), F.month(d).alias("month"), F.dayofmonth(d).alias("day")]
    return _counts_by_start_city(trips, stations, keys, ["year", "month", "day"]) \
        .select("year", "month", "day", "city", "n_trips")


def merge_partial_counts(counts: DataFrame, keys: tuple[str, ...] = ("year", "month", "day", "city"),
                         value: str = "n_trips") -> DataFrame:
    """Add up saved partial counts that share a key, as numbers (12 and 3 give 15)."""
    return counts.groupBy(*keys).agg(F.sum(F.col(value).cast("bigint")).alias(value))


def trips_by_zip_day(trips: DataFrame) -> DataFrame:
    """Trip rows per start date and the rider's zip code exactly as typed (no station join)."""
    return (trips.select(trip_date("start_date").alias("date"), "zip_code")
            .where(F.col("date").isNotNull())
            .groupBy("date", "zip_code").agg(F.count(F.lit(1)).alias("n_trips")))


def trips_by_rider_city(trips: DataFrame) -> DataFrame:
    """Trip rows per start date and the city of the rider's zip code (unknown zips: San Jose)."""
    return (trips.select(trip_date("start_date").alias("date"),
                         zip_to_city("zip_code").alias("rider_city"))
            .where(F.col("date").isNotNull())
            .groupBy("date", "rider_city").agg(F.count(F.lit(1)).alias("n_trips")))


def trips_by_location(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """Distinct trip ids per start-station position (lat, lon as stored)."""
    per_name = trips.select("start_station", "trip_id").distinct()
    s = _station_keys(stations, "lat", "lon")
    joined = per_name.join(s, per_name["start_station"] == s["_station_name"], "inner")
    return joined.groupBy("lat", "lon").agg(F.count_distinct("trip_id").alias("n_trips"))


def od_matrix(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """Matched trip rows per start station and end station, in long form."""
    per_pair = trips.groupBy("start_station", "end_station").agg(F.count(F.lit(1)).alias("_n"))
    s = _station_keys(stations)
    joined = per_pair.join(s, per_pair["start_station"] == s["_station_name"], "inner")
    return joined.groupBy("start_station", "end_station").agg(F.sum("_n").alias("n_trips"))


def _zip_value():
    z = F.trim(F.col("zip_code"))
    return F.when(z.rlike(r"^[0-9]+\z"), z.try_cast("bigint"))


def od_axis_order(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """Order both axes of the OD matrix by each station's largest numeric rider zip.

    A station's axis position is its rank by ascending ``max_zip`` (stations with
    no numeric zip last), ties broken by name.  The ranking window runs over one
    row per station name, not per trip.
    """
    zipped = trips.select("start_station", "end_station", _zip_value().alias("_zip"))
    per_pair = zipped.groupBy("start_station", "end_station").agg(F.max("_zip").alias("_zip"))
    s = _station_keys(stations)
    matched = per_pair.join(s, per_pair["start_station"] == s["_station_name"], "left_semi")
    # Each (start, end) pair feeds both axes: one pass, two rows per pair.
    both = F.array(F.struct(F.lit("start").alias("axis"), F.col("start_station").alias("station")),
                   F.struct(F.lit("end").alias("axis"), F.col("end_station").alias("station")))
    axes = matched.select(F.explode(both).alias("_a"), "_zip").select("_a.axis", "_a.station", "_zip")
    per_station = axes.groupBy("axis", "station").agg(F.max("_zip").alias("max_zip"))
    w = Window.partitionBy("axis").orderBy(F.col("max_zip").asc_nulls_last(), F.col("station").asc())
    return per_station.select("axis", "station", "max_zip",
                              F.row_number().over(w).cast("int").alias("position"))


def _matched_dated(trips: DataFrame, stations: DataFrame, *cols: str) -> DataFrame:
    """(start date, cols) of trip rows, repeated once per matching station, dates parsed."""
    per_name = (trips.select("start_station", trip_date("start_date").alias("date"), *cols)
                .where(F.col("date").isNotNull()))
    s = _station_keys(stations)
    return per_name.join(s, per_name["start_station"] == s["_station_name"], "inner")


def trips_by_weekday(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """Distinct trip ids per weekday (1 Sunday .. 7 Saturday) and rider type."""
    per_name = (trips.select("start_station", trip_date("start_date").alias("date"),
                             "subscriber_type", "trip_id")
                .where(F.col("date").isNotNull())
                .select("start_station", F.dayofweek("date").alias("weekday"), "subscriber_type",
                        "trip_id")
                .distinct())
    s = _station_keys(stations)
    joined = per_name.join(s, per_name["start_station"] == s["_station_name"], "left_semi")
    return joined.groupBy("weekday", "subscriber_type").agg(
        F.count_distinct("trip_id").alias("n_trips"))


def trips_by_day_of_month(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """Matched trip rows (not distinct ids) per day of month and rider type."""
    d = trip_date("start_date")
    per_name = (trips.select("start_station", F.dayofmonth(d).alias("day"), "subscriber_type")
                .where(F.col("day").isNotNull())
                .groupBy("start_station", "day", "subscriber_type").agg(F.count(F.lit(1)).alias("_n")))
    s = _station_keys(stations)
    joined = per_name.join(s, per_name["start_station"] == s["_station_name"], "inner")
    return joined.groupBy("day", "subscriber_type").agg(F.sum("_n").alias("n_trips"))


def _share(df: DataFrame, value: str) -> DataFrame:
    """Add ``pct`` = 100 * value / total over the (already aggregated, small) rows."""
    total = F.sum(value).over(Window.partitionBy())
    return df.withColumn("pct", F.try_divide(F.col(value) * F.lit(100.0), total))


def dock_share_by_city(stations: DataFrame) -> DataFrame:
    """Docks per city and their percent of all docks."""
    per_city = stations.groupBy(F.col("landmark").alias("city")).agg(F.sum("dockcount").alias("docks"))
    return _share(per_city, "docks")


def station_share_by_city(stations: DataFrame) -> DataFrame:
    """Station rows per city and their percent of all stations."""
    per_city = stations.groupBy(F.col("landmark").alias("city")).agg(
        F.count(F.lit(1)).alias("n_stations"))
    return _share(per_city, "n_stations")


def trip_share_by_city(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """Matched trip rows per start city and their percent of all matched rows."""
    per_name = trips.groupBy("start_station").agg(F.count(F.lit(1)).alias("_n"))
    s = _station_keys(stations, "landmark")
    joined = per_name.join(s, per_name["start_station"] == s["_station_name"], "inner")
    per_city = joined.groupBy(F.col("landmark").alias("city")).agg(F.sum("_n").alias("n_trips"))
    return _share(per_city, "n_trips")


def daily_trips_vs_average(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """Matched trip rows per start date and rider type, with the mean over all those rows."""
    per_name = (trips.select("start_station", trip_date("start_date").alias("date"), "subscriber_type")
                .where(F.col("date").isNotNull())
                .groupBy("start_station", "date", "subscriber_type").agg(F.count(F.lit(1)).alias("_n")))
    s = _station_keys(stations)
    joined = per_name.join(s, per_name["start_station"] == s["_station_name"], "inner")
    daily = joined.groupBy("date", "subscriber_type").agg(F.sum("_n").alias("n_trips"))
    return daily.withColumn("avg_trips", F.avg("n_trips").over(Window.partitionBy()))


def trip_duration_quantiles(trips: DataFrame, stations: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Exact row count and approximate p50, p90, p99 of duration per start city.

    ``percentile_approx`` keeps a mergeable sketch per group, so the quantiles are
    computed with map-side partial aggregation and no group is ever collected.
    """
    s = _station_keys(stations, "landmark")
    joined = trips.select("start_station", "duration").join(
        s, F.col("start_station") == s["_station_name"], "inner")
    q = F.percentile_approx("duration", [0.5, 0.9, 0.99], accuracy)
    agg = joined.groupBy(F.col("landmark").alias("city")).agg(
        F.count(F.lit(1)).alias("n_trips"), q.alias("_q"))
    return agg.select("city", "n_trips", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                      F.col("_q")[2].alias("p99"))


def distinct_bikes_per_day(trips: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact trips and a HyperLogLog estimate of distinct bikes per start date."""
    agg = (trips.select(trip_date("start_date").alias("date"), "bike_id")
           .where(F.col("date").isNotNull())
           .groupBy("date").agg(F.count(F.lit(1)).alias("n_trips"),
                                F.approx_count_distinct("bike_id", rsd).alias("_b")))
    return agg.select("date", "n_trips", F.least(F.col("_b"), F.col("n_trips")).alias("n_bikes"))


def rebalancing_need(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """Per station and day: the largest running net loss of bikes over the day's hours.

    Departures and arrivals are counted per station and hour (trip times that do
    not parse are skipped), the hourly net flow (arrivals - departures) is summed
    in hour order within each station-day, and ``max_drain`` is the largest
    running deficit (0 when the station never runs behind).  ``drain_pct`` relates
    it to the station's dock count - above 100 the station would run empty
    without rebalancing.  The running sum is a window over at most 24 rows.
    """
    from tessellate.streaming.landing import flow_partials

    hourly = flow_partials(trips).withColumn("net", F.col("arrivals") - F.col("departures"))
    w = Window.partitionBy("station_id", "date").orderBy("hour").rowsBetween(Window.unboundedPreceding, 0)
    running = (hourly.withColumn("date", F.to_date("hour"))
               .withColumn("_run", F.sum("net").over(w)))
    per_day = running.groupBy("station_id", "date").agg(
        F.greatest(F.lit(0), -F.min("_run")).alias("max_drain"))
    s = stations.select(F.col("station_id").alias("_sid"), "dockcount")
    joined = per_day.join(s, per_day["station_id"] == s["_sid"], "inner")
    pct = F.when(F.col("dockcount") > 0, F.col("max_drain") * F.lit(100.0) / F.col("dockcount"))
    return joined.select("station_id", "date", F.col("max_drain").cast("bigint").alias("max_drain"),
                         "dockcount", pct.alias("drain_pct"))
