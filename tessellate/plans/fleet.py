"""Jobs on stations, bikes and trip demand over time."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessellate.operators import docks, fleet, mobility
from tessellate.operators.upkeep import latest_trips
from tessellate.plans.common import load, output_dir, typed, write_parquet_and_reload
from tessellate.plans.mobility import (
    DOCKS_WEATHER_DAILY_SQL,
    STATUS_TYPED_SQL,
    TRIP_EXPORT_UPSERT_SQL,
    TRIP_TIME_SQL,
    docks_weather_table,
)
from tessellate.session import reliable_checkpoint


def station_outage_spells(spark: SparkSession, root: str) -> DataFrame:
    """When each station had no bike to rent or no free dock, and for how long."""
    return fleet.outage_spells(docks.status_typed(load(spark, root, "station_status"))).select(
        "station_id", "state", "start_ts", "end_ts", "n_moments")


_MOMENTS_SQL = f"""
SELECT station_id, ts, min(bikes_available) AS bikes, min(docks_available) AS docks FROM ({STATUS_TYPED_SQL}) GROUP BY 1, 2
"""

STATION_OUTAGE_SPELLS_SQL = f"""
WITH m AS ({_MOMENTS_SQL}),
s AS (SELECT station_id, ts, 'empty' AS state, bikes = 0 AS inside FROM m WHERE bikes IS NOT NULL
      UNION ALL SELECT station_id, ts, 'full', docks = 0 FROM m WHERE docks IS NOT NULL),
n AS (SELECT *, row_number() OVER (PARTITION BY station_id, state ORDER BY ts)
             - row_number() OVER (PARTITION BY station_id, state, inside ORDER BY ts) AS run,
             lead(ts) OVER (PARTITION BY station_id, state ORDER BY ts) AS next FROM s)
SELECT station_id, state, min(ts) AS start_ts, CASE WHEN count(next) = count(*) THEN max(next) END AS end_ts, count(*) AS n_moments
FROM n WHERE inside GROUP BY station_id, state, run
"""


def _trips(spark: SparkSession, root: str) -> DataFrame:
    return latest_trips(load(spark, root, "trips"))


def bike_relocations(spark: SparkSession, root: str) -> DataFrame:
    """Bikes that were carried to another station between two rentals."""
    return fleet.bike_relocations(_trips(spark, root))


BIKE_RELOCATIONS_SQL = f"""
WITH t AS (
  SELECT *, {TRIP_TIME_SQL.format(c='start_date')} AS s, {TRIP_TIME_SQL.format(c='end_date')} AS e FROM ({TRIP_EXPORT_UPSERT_SQL})),
n AS (SELECT bike_id, trip_id, end_terminal, e, lead(trip_id) OVER w AS next_trip_id, lead(start_terminal) OVER w AS to_terminal,
             lead(s) OVER w AS found_ts
      FROM t WHERE s IS NOT NULL AND e IS NOT NULL WINDOW w AS (PARTITION BY bike_id ORDER BY s, trip_id))
SELECT bike_id, trip_id, next_trip_id, end_terminal AS from_terminal, to_terminal, e AS left_ts, found_ts
FROM n WHERE to_terminal <> end_terminal AND found_ts >= e
"""


def station_stock_check(spark: SparkSession, root: str) -> DataFrame:
    """Changes of each station's stock that its rentals and returns do not explain."""
    return fleet.stock_check(docks.status_typed(load(spark, root, "station_status")), _trips(spark, root))


STATION_STOCK_CHECK_SQL = f"""
WITH m AS (SELECT station_id, ts AS from_ts, lead(ts) OVER w AS to_ts, lead(bikes) OVER w - bikes AS change
           FROM ({_MOMENTS_SQL}) WINDOW w AS (PARTITION BY station_id ORDER BY ts)),
t AS (SELECT * FROM ({TRIP_EXPORT_UPSERT_SQL})),
e AS (SELECT start_terminal AS station_id, {TRIP_TIME_SQL.format(c='start_date')} AS ts, 1 AS rental FROM t
      UNION ALL SELECT end_terminal, {TRIP_TIME_SQL.format(c='end_date')}, 0 FROM t),
c AS (SELECT m.station_id, from_ts, count(*) FILTER (rental = 1) AS rentals, count(*) FILTER (rental = 0) AS returns
      FROM m JOIN e ON m.station_id = e.station_id AND e.ts > from_ts AND e.ts <= to_ts GROUP BY 1, 2)
SELECT m.station_id, m.from_ts, to_ts, change, coalesce(rentals, 0) AS rentals, coalesce(returns, 0) AS returns,
       change + coalesce(rentals, 0) - coalesce(returns, 0) AS unexplained
FROM m LEFT JOIN c ON m.station_id = c.station_id AND m.from_ts = c.from_ts WHERE to_ts IS NOT NULL
"""


def weather_demand_correlation(spark: SparkSession, root: str) -> DataFrame:
    """How daily dock demand moves with each weather measure, per city."""
    return fleet.weather_demand_correlation(docks_weather_table(spark, root))


WEATHER_DEMAND_CORRELATION_SQL = f"""
WITH d AS (SELECT *, CASE zipcode WHEN '94041' THEN 'Mountain View' WHEN '94301' THEN 'Palo Alto' WHEN '94063' THEN 'Redwood City'
                          WHEN '95113' THEN 'San Jose' WHEN '94107' THEN 'San Francisco' END AS city FROM ({DOCKS_WEATHER_DAILY_SQL})),
m AS (SELECT city, "count" AS demand, unnest(['temp', 'dewpoint', 'humidity', 'sealevel', 'visibility', 'windspeed', 'precipitation', 'event']) AS measure,
             unnest([temp::DOUBLE, dewpoint, humidity, sealevel, visibility, windspeed,
                     CASE WHEN trim(precipitation) = 'T' THEN 0 ELSE try_cast(trim(precipitation) AS DOUBLE) END,
                     CASE event WHEN 'Fog' THEN 1 WHEN 'Fog-Rain' THEN 2 WHEN 'Rain' THEN 3 WHEN 'Rain-Thunderstorm' THEN 4 ELSE 0 END]) AS value FROM d)
SELECT city, measure, count(value) AS n_days,
       CASE WHEN min(value) < max(value) AND min(demand) FILTER (value IS NOT NULL) < max(demand) FILTER (value IS NOT NULL)
            THEN corr(value, demand) END AS correlation
FROM m GROUP BY 1, 2
"""


def daily_trips(counts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Trips of every city on every date (0 where there are none): training dates, and the last fifth of all."""
    days = counts.select(F.make_date("year", "month", "day").alias("date"), "city", "n_trips")
    dates = days.select("date").distinct()
    # One row per date at most, and only their order is needed.
    cut = dates.orderBy(F.desc("date")).limit(dates.count() // 5).agg(F.min("date")).first()[0]
    grid = days.groupBy("city").agg(F.lit(1).alias("_")).drop("_").join(F.broadcast(dates))
    every = grid.join(days, ["city", "date"], "left").select("city", "date", F.coalesce("n_trips", F.lit(0)).alias("actual"),
                                                             (F.dayofweek("date") - 1).alias("weekday"))
    every = reliable_checkpoint(every)
    late = F.lit(False) if cut is None else F.col("date") >= F.lit(cut)
    return every.where(~late), every.where(late)


def trip_forecast_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Forecast the daily trips of each city from past ones, and hold the forecast against what happened.

    A log-linear model of counts learns each city's level and the rhythm of the week from the
    training dates alone.  The fitted model and the forecasts are written.
    """
    base = output_dir(spark, "trip_forecast_job", out)
    counts = mobility.trips_by_city_day(load(spark, root, "trips"), load(spark, root, "stations"))
    past, future = daily_trips(reliable_checkpoint(counts))
    model = Pipeline(stages=[
        StringIndexer(inputCol="city", outputCol="place", stringOrderType="alphabetAsc"),
        OneHotEncoder(inputCols=["place", "weekday"], outputCols=["places", "weekdays"], dropLast=False, handleInvalid="keep"),
        VectorAssembler(inputCols=["places", "weekdays"], outputCol="features"),
        GeneralizedLinearRegression(family="poisson", link="log", labelCol="actual", regParam=1e-4, maxIter=50),
    ]).fit(past)
    model.write().overwrite().save(f"{base}/model")
    level = past.groupBy("city").agg(F.avg("actual").alias("baseline"))
    forecast = model.transform(future).join(level, "city")
    result = typed(forecast.withColumn("predicted", F.round("prediction", 6)),
                   "city string, date date, actual bigint, baseline double, predicted double")
    return write_parquet_and_reload(spark, result, f"{base}/forecasts")
