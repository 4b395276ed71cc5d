"""Bike-share jobs over the trip, station, dock-reading and weather exports.

Each ``*_SQL`` constant states the same result in plain SQL over the raw tables
(registered as views under their names); the tests compare job and statement.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessellate.operators import docks, mobility, weather
from tessellate.plans.common import load, output_dir, write_csv_and_reload, write_parquet_and_reload
from tessellate.plans.common import typed as _typed
from tessellate.sources.csv import drop_header_rows
from tessellate.sources.tables import WEATHER_COLUMNS


def _trips(spark: SparkSession, root: str) -> DataFrame:
    return drop_header_rows(load(spark, root, "trips"))


def _stations(spark: SparkSession, root: str) -> DataFrame:
    return drop_header_rows(load(spark, root, "stations"))


# ---------------------------------------------------------------- trip counts

TRIPS_BY_CITY_MONTH_COLUMNS = "year int, month int, city string, n_trips bigint"


def trips_by_city_month(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Flagship job: monthly trip counts per start city, written as CSV with a header."""
    result = _typed(mobility.trips_by_city_month(_trips(spark, root), _stations(spark, root)),
                    TRIPS_BY_CITY_MONTH_COLUMNS)
    return write_csv_and_reload(spark, result, output_dir(spark, "trips_by_city_month", out))


TRIP_DATE_SQL = "try_strptime(split_part({c}, ' ', 1), '%m/%d/%Y')::date"

TRIPS_BY_CITY_MONTH_SQL = f"""
SELECT CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month, s.landmark AS city,
       CAST(count(*) AS BIGINT) AS n_trips
FROM (SELECT start_station, {TRIP_DATE_SQL.format(c='start_date')} AS d FROM trips) t
JOIN stations s ON t.start_station = s.name
WHERE d IS NOT NULL
GROUP BY 1, 2, 3
"""

TRIPS_BY_CITY_DAY_COLUMNS = "year int, month int, day int, city string, n_trips bigint"


def trips_by_city_day(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Daily trip counts per start city, written as CSV for later merging."""
    result = _typed(mobility.trips_by_city_day(_trips(spark, root), _stations(spark, root)),
                    TRIPS_BY_CITY_DAY_COLUMNS)
    return write_csv_and_reload(spark, result, output_dir(spark, "trips_by_city_day", out))


TRIPS_BY_CITY_DAY_SQL = f"""
SELECT CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month,
       CAST(day(d) AS INTEGER) AS day, s.landmark AS city, CAST(count(*) AS BIGINT) AS n_trips
FROM (SELECT start_station, {TRIP_DATE_SQL.format(c='start_date')} AS d FROM trips) t
JOIN stations s ON t.start_station = s.name
WHERE d IS NOT NULL
GROUP BY 1, 2, 3, 4
"""


def merge_partial_counts(counts: DataFrame) -> DataFrame:
    """Sum daily city counts saved by separate runs (one row per key)."""
    return _typed(mobility.merge_partial_counts(counts), TRIPS_BY_CITY_DAY_COLUMNS)


def trips_with_stations(spark: SparkSession, root: str) -> DataFrame:
    """Trip rows enriched with the matched start station's id, city and position."""
    return mobility.trips_with_stations(_trips(spark, root), _stations(spark, root))


TRIPS_WITH_STATIONS_SQL = """
SELECT t.trip_id, t.duration, t.start_date, t.start_station, t.end_station, t.subscriber_type,
       t.zip_code, t.export_file, s.station_id, s.landmark, s.lat, s.lon
FROM trips t JOIN stations s ON t.start_station = s.name
"""


def trips_by_zip_day(spark: SparkSession, root: str) -> DataFrame:
    """Trips per start date and the rider's zip code as typed."""
    return _typed(mobility.trips_by_zip_day(_trips(spark, root)), "date date, zip_code string, n_trips bigint")


TRIPS_BY_ZIP_DAY_SQL = f"""
SELECT d AS date, zip_code, CAST(count(*) AS BIGINT) AS n_trips
FROM (SELECT zip_code, {TRIP_DATE_SQL.format(c='start_date')} AS d FROM trips)
WHERE d IS NOT NULL GROUP BY 1, 2
"""


def trips_by_rider_city(spark: SparkSession, root: str) -> DataFrame:
    """Trips per start date and the city of the rider's zip (unknown: San Jose)."""
    return _typed(mobility.trips_by_rider_city(_trips(spark, root)),
                  "date date, rider_city string, n_trips bigint")


TRIPS_BY_RIDER_CITY_SQL = f"""
SELECT d AS date,
       CASE zip_code WHEN '94107' THEN 'San Francisco' WHEN '95113' THEN 'San Jose'
                     WHEN '94041' THEN 'Mountain View' WHEN '94301' THEN 'Palo Alto'
                     WHEN '94063' THEN 'Redwood City' ELSE 'San Jose' END AS rider_city,
       CAST(count(*) AS BIGINT) AS n_trips
FROM (SELECT zip_code, {TRIP_DATE_SQL.format(c='start_date')} AS d FROM trips)
WHERE d IS NOT NULL GROUP BY 1, 2
"""


def trips_by_location(spark: SparkSession, root: str) -> DataFrame:
    """Distinct trips per start-station position."""
    return _typed(mobility.trips_by_location(_trips(spark, root), _stations(spark, root)),
                  "lat double, lon double, n_trips bigint")


TRIPS_BY_LOCATION_SQL = """
SELECT s.lat, s.lon, CAST(count(DISTINCT t.trip_id) AS BIGINT) AS n_trips
FROM trips t JOIN stations s ON t.start_station = s.name GROUP BY 1, 2
"""


def od_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Matched trip rows per (start station, end station)."""
    return _typed(mobility.od_matrix(_trips(spark, root), _stations(spark, root)),
                  "start_station string, end_station string, n_trips bigint")


OD_MATRIX_SQL = """
SELECT t.start_station, t.end_station, CAST(count(*) AS BIGINT) AS n_trips
FROM trips t JOIN stations s ON t.start_station = s.name GROUP BY 1, 2
"""


def od_axis_order(spark: SparkSession, root: str) -> DataFrame:
    """Axis positions of the OD matrix by largest numeric rider zip."""
    return _typed(mobility.od_axis_order(_trips(spark, root), _stations(spark, root)),
                  "axis string, station string, max_zip bigint, position int")


OD_AXIS_ORDER_SQL = """
WITH m AS (
  SELECT t.start_station, t.end_station,
         CASE WHEN regexp_full_match(trim(t.zip_code), '[0-9]+') THEN TRY_CAST(trim(t.zip_code) AS BIGINT) END AS z
  FROM trips t JOIN stations s ON t.start_station = s.name),
a AS (
  SELECT 'start' AS axis, start_station AS station, max(z) AS max_zip FROM m GROUP BY 2
  UNION ALL
  SELECT 'end' AS axis, end_station AS station, max(z) AS max_zip FROM m GROUP BY 2)
SELECT axis, station, max_zip,
       CAST(row_number() OVER (PARTITION BY axis ORDER BY max_zip ASC NULLS LAST, station COLLATE "C") AS INTEGER) AS position
FROM a
"""


def trips_by_weekday(spark: SparkSession, root: str) -> DataFrame:
    """Distinct trips per weekday (1 = Sunday) and rider type."""
    return _typed(mobility.trips_by_weekday(_trips(spark, root), _stations(spark, root)),
                  "weekday int, subscriber_type string, n_trips bigint")


TRIPS_BY_WEEKDAY_SQL = f"""
SELECT CAST(dayofweek(d) + 1 AS INTEGER) AS weekday, subscriber_type,
       CAST(count(DISTINCT trip_id) AS BIGINT) AS n_trips
FROM (SELECT t.trip_id, t.subscriber_type, {TRIP_DATE_SQL.format(c='t.start_date')} AS d
      FROM trips t JOIN stations s ON t.start_station = s.name)
WHERE d IS NOT NULL GROUP BY 1, 2
"""


def trips_by_day_of_month(spark: SparkSession, root: str) -> DataFrame:
    """Matched trip rows per day of month and rider type."""
    return _typed(mobility.trips_by_day_of_month(_trips(spark, root), _stations(spark, root)),
                  "day int, subscriber_type string, n_trips bigint")


TRIPS_BY_DAY_OF_MONTH_SQL = f"""
SELECT CAST(day(d) AS INTEGER) AS day, subscriber_type, CAST(count(*) AS BIGINT) AS n_trips
FROM (SELECT t.subscriber_type, {TRIP_DATE_SQL.format(c='t.start_date')} AS d
      FROM trips t JOIN stations s ON t.start_station = s.name)
WHERE d IS NOT NULL GROUP BY 1, 2
"""


def dock_share_by_city(spark: SparkSession, root: str) -> DataFrame:
    """Docks per city and percent of all docks."""
    return _typed(mobility.dock_share_by_city(_stations(spark, root)), "city string, docks bigint, pct double")


DOCK_SHARE_BY_CITY_SQL = """
SELECT landmark AS city, CAST(sum(dockcount) AS BIGINT) AS docks,
       100.0 * sum(dockcount) / (SELECT sum(dockcount) FROM stations) AS pct
FROM stations GROUP BY 1
"""


def station_share_by_city(spark: SparkSession, root: str) -> DataFrame:
    """Stations per city and percent of all stations."""
    return _typed(mobility.station_share_by_city(_stations(spark, root)),
                  "city string, n_stations bigint, pct double")


STATION_SHARE_BY_CITY_SQL = """
SELECT landmark AS city, CAST(count(*) AS BIGINT) AS n_stations,
       100.0 * count(*) / (SELECT count(*) FROM stations) AS pct
FROM stations GROUP BY 1
"""


def trip_share_by_city(spark: SparkSession, root: str) -> DataFrame:
    """Matched trips per start city and percent of all matched trips."""
    return _typed(mobility.trip_share_by_city(_trips(spark, root), _stations(spark, root)),
                  "city string, n_trips bigint, pct double")


TRIP_SHARE_BY_CITY_SQL = """
WITH m AS (SELECT s.landmark FROM trips t JOIN stations s ON t.start_station = s.name)
SELECT landmark AS city, CAST(count(*) AS BIGINT) AS n_trips,
       100.0 * count(*) / (SELECT count(*) FROM m) AS pct
FROM m GROUP BY 1
"""


def daily_trips_vs_average(spark: SparkSession, root: str) -> DataFrame:
    """Trips per day and rider type beside the mean over all those rows."""
    return _typed(mobility.daily_trips_vs_average(_trips(spark, root), _stations(spark, root)),
                  "date date, subscriber_type string, n_trips bigint, avg_trips double")


DAILY_TRIPS_VS_AVERAGE_SQL = f"""
WITH d AS (
  SELECT d AS date, subscriber_type, CAST(count(*) AS BIGINT) AS n_trips
  FROM (SELECT t.subscriber_type, {TRIP_DATE_SQL.format(c='t.start_date')} AS d
        FROM trips t JOIN stations s ON t.start_station = s.name)
  WHERE d IS NOT NULL GROUP BY 1, 2)
SELECT date, subscriber_type, n_trips, avg(n_trips) OVER () AS avg_trips FROM d
"""


def trip_duration_quantiles_approx(spark: SparkSession, root: str) -> DataFrame:
    """Exact trips and approximate p50/p90/p99 duration per start city."""
    return _typed(mobility.trip_duration_quantiles(_trips(spark, root), _stations(spark, root)),
                  "city string, n_trips bigint, p50 bigint, p90 bigint, p99 bigint")


def distinct_bikes_per_day_approx(spark: SparkSession, root: str) -> DataFrame:
    """Exact trips and approximate distinct bikes per start date."""
    return _typed(mobility.distinct_bikes_per_day(_trips(spark, root)),
                  "date date, n_trips bigint, n_bikes bigint")


# ------------------------------------------------------- weather and docks

WEATHER_TYPED_COLUMNS = ("date date, zipcode string, temp bigint, dewpoint bigint, humidity bigint, "
                         "sealevel double, visibility bigint, windspeed bigint, precipitation string, "
                         "event string")


def _weather_typed(spark: SparkSession, root: str) -> DataFrame:
    return _typed(weather.weather_typed(load(spark, root, "weather")), WEATHER_TYPED_COLUMNS)


def weather_typed(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Typed daily weather per (date, zip), written as a Parquet table."""
    return write_parquet_and_reload(spark, _weather_typed(spark, root),
                                    output_dir(spark, "weather_typed", out))


_HEADER_LINE = " AND ".join(f"{c} IS NOT DISTINCT FROM '{c}'" for c in WEATHER_COLUMNS)

_WHOLE = "CASE WHEN regexp_full_match(trim({c}), '[+-]?[0-9]+') THEN TRY_CAST(trim({c}) AS BIGINT) END"

WEATHER_TYPED_SQL = f"""
SELECT DISTINCT try_strptime(date, '%m/%d/%Y')::date AS date, zip_code AS zipcode,
       {_WHOLE.format(c='mean_temperature_f')} AS temp,
       {_WHOLE.format(c='mean_dew_point_f')} AS dewpoint,
       {_WHOLE.format(c='mean_humidity')} AS humidity,
       TRY_CAST(trim(mean_sea_level_pressure_in) AS DOUBLE) AS sealevel,
       {_WHOLE.format(c='mean_visibility_mi')} AS visibility,
       {_WHOLE.format(c='mean_wind_speed_mph')} AS windspeed,
       precipitation_in AS precipitation, events AS event
FROM weather
WHERE NOT ({_HEADER_LINE})
  AND try_strptime(date, '%m/%d/%Y') IS NOT NULL
"""


def trips_weather_daily(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Trips per day and rider zip joined with that zip's weather, written as CSV."""
    per_zip = mobility.trips_by_zip_day(_trips(spark, root))
    w = _weather_typed(spark, root)
    joined = per_zip.join(w, (per_zip["date"] == w["date"]) & (per_zip["zip_code"] == w["zipcode"]))
    result = joined.select(F.year(per_zip["date"]).alias("year"), F.month(per_zip["date"]).alias("month"),
                           F.dayofmonth(per_zip["date"]).alias("day"), "zipcode", "temp", "dewpoint",
                           "humidity", "sealevel", "visibility", "windspeed", "precipitation", "event",
                           F.col("n_trips").alias("count"))
    result = _typed(result, "year int, month int, day int, zipcode string, temp bigint, dewpoint bigint, "
                            "humidity bigint, sealevel double, visibility bigint, windspeed bigint, "
                            "precipitation string, event string, count bigint")
    return write_csv_and_reload(spark, result, output_dir(spark, "trips_weather_daily", out))


TRIPS_WEATHER_DAILY_SQL = f"""
WITH z AS ({TRIPS_BY_ZIP_DAY_SQL}), w AS ({WEATHER_TYPED_SQL})
SELECT CAST(year(z.date) AS INTEGER) AS year, CAST(month(z.date) AS INTEGER) AS month,
       CAST(day(z.date) AS INTEGER) AS day, w.zipcode, w.temp, w.dewpoint, w.humidity, w.sealevel,
       w.visibility, w.windspeed, w.precipitation, w.event, z.n_trips AS count
FROM z JOIN w ON z.date = w.date AND z.zip_code = w.zipcode
"""


STATUS_TYPED_COLUMNS = "station_id bigint, ts timestamp, bikes_available bigint, docks_available bigint"


def status_typed(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Typed dock readings; readings with an unreadable time go to a quarantine folder."""
    status = load(spark, root, "station_status")
    base = output_dir(spark, "status_typed", out)
    docks.status_unreadable(status).write.mode("overwrite").parquet(f"{base}/quarantine")
    typed = _typed(docks.status_typed(status), STATUS_TYPED_COLUMNS)
    return write_parquet_and_reload(spark, typed, f"{base}/readings")


STATUS_TIME_SQL = "coalesce(try_strptime(time, '%Y/%m/%d %H:%M:%S.%f'), try_strptime(time, '%Y/%m/%d %H:%M:%S'))"

STATUS_TYPED_SQL = f"""
SELECT station_id, {STATUS_TIME_SQL} AS ts, bikes_available, docks_available
FROM station_status WHERE {STATUS_TIME_SQL} IS NOT NULL
"""


def station_day_docks(spark: SparkSession, root: str) -> DataFrame:
    """Floored mean dock reading per station and day."""
    return _typed(docks.station_day_docks(load(spark, root, "station_status")),
                  "station_id bigint, date date, docks bigint")


STATION_DAY_DOCKS_SQL = f"""
SELECT station_id, CAST({STATUS_TIME_SQL} AS DATE) AS date,
       CAST(floor(sum(docks_available) / count(*)) AS BIGINT) AS docks
FROM station_status
WHERE {STATUS_TIME_SQL} IS NOT NULL AND docks_available IS NOT NULL
GROUP BY 1, 2
"""

_CITY_ZIP_SQL = ("CASE landmark WHEN 'Mountain View' THEN '94041' WHEN 'Palo Alto' THEN '94301' "
                 "WHEN 'Redwood City' THEN '94063' WHEN 'San Jose' THEN '95113' "
                 "WHEN 'San Francisco' THEN '94107' END")


def zip_day_docks(spark: SparkSession, root: str) -> DataFrame:
    """Daily dock totals per city zip (sum of floored station means)."""
    return _typed(docks.zip_day_docks(load(spark, root, "station_status"), _stations(spark, root)),
                  "date date, zipcode string, docks bigint")


ZIP_DAY_DOCKS_SQL = f"""
SELECT d.date, {_CITY_ZIP_SQL} AS zipcode, CAST(sum(d.docks) AS BIGINT) AS docks
FROM ({STATION_DAY_DOCKS_SQL}) d JOIN stations s ON d.station_id = s.station_id
GROUP BY 1, 2
"""

DOCKS_WEATHER_COLUMNS = ("date date, zipcode string, temp bigint, dewpoint bigint, humidity bigint, "
                         "sealevel double, visibility bigint, windspeed bigint, precipitation string, "
                         "event string, count bigint")


def docks_weather_table(spark: SparkSession, root: str) -> DataFrame:
    """The demand training table (not written)."""
    t = docks.docks_weather_daily(load(spark, root, "station_status"), _stations(spark, root),
                                  _weather_typed(spark, root))
    return _typed(t, DOCKS_WEATHER_COLUMNS)


def docks_weather_daily(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Build and write the demand training table as CSV with a header."""
    return write_csv_and_reload(spark, docks_weather_table(spark, root),
                                output_dir(spark, "docks_weather_daily", out))


DOCKS_WEATHER_DAILY_SQL = f"""
WITH z AS ({ZIP_DAY_DOCKS_SQL}), w AS ({WEATHER_TYPED_SQL})
SELECT z.date, z.zipcode, w.temp, w.dewpoint, w.humidity, w.sealevel, w.visibility, w.windspeed,
       w.precipitation, w.event, z.docks AS count
FROM z JOIN w ON z.date = w.date AND z.zipcode = w.zipcode
"""


def training_preview(spark: SparkSession, root: str) -> DataFrame:
    """First five training rows by date, then zipcode, numbered 1 to 5."""
    return docks.training_preview(docks_weather_table(spark, root))


TRAINING_PREVIEW_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY date, zipcode) AS INTEGER) AS position, *
FROM ({DOCKS_WEATHER_DAILY_SQL}) ORDER BY date, zipcode LIMIT 5
"""


def dock_utilisation(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Per station: capacity, floored mean reading and percent used, written as CSV."""
    result = _typed(docks.dock_utilisation(load(spark, root, "station_status"), _stations(spark, root)),
                    "station_id bigint, name string, dockcount bigint, mean_docks bigint, pct_used double")
    return write_csv_and_reload(spark, result, output_dir(spark, "dock_utilisation", out))


DOCK_UTILISATION_SQL = """
WITH m AS (SELECT station_id, CAST(floor(sum(docks_available) / count(*)) AS BIGINT) AS mean_docks
           FROM station_status WHERE docks_available IS NOT NULL GROUP BY 1)
SELECT s.station_id, s.name, s.dockcount, m.mean_docks,
       CASE WHEN s.dockcount IS NULL OR s.dockcount = 0 THEN NULL
            ELSE m.mean_docks / s.dockcount * 100 END AS pct_used
FROM m JOIN stations s ON m.station_id = s.station_id
"""


# ------------------------------------------------------ trip table upkeep

TRIP_COLUMNS = ("trip_id bigint, duration bigint, start_date string, start_station string, "
                "start_terminal bigint, end_date string, end_station string, end_terminal bigint, "
                "bike_id bigint, subscriber_type string, zip_code string, export_file string")


def trip_export_upsert(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Upsert the trip exports of ``root`` into the stored trip table under ``out`` and return it.

    The stored table is a sequence of versions: the newest one is read, the
    exports are merged into it by trip id (the greatest export file wins) and
    the result is written as the next version, so a reader of the current
    version is never disturbed.  Running again with the same exports gives the
    same table.
    """
    from tessellate.operators.upkeep import upsert_exports
    from tessellate.streaming.serving import ServingTable

    base = output_dir(spark, "trip_export_upsert", out)
    exports = _typed(load(spark, root, "trips"), TRIP_COLUMNS)
    table = ServingTable(spark, f"{base}/trips", exports.schema)
    latest = table.latest()
    table.apply(exports, (latest[1] + 1) if latest else 0, upsert_exports)
    return _typed(table.read(), TRIP_COLUMNS)


TRIP_EXPORT_UPSERT_SQL = """
SELECT DISTINCT t.* FROM trips t
JOIN (SELECT trip_id, max(export_file) AS export_file FROM trips GROUP BY 1) m
  ON t.trip_id = m.trip_id AND t.export_file = m.export_file
"""


TRIP_VALIDATION_COLUMNS = ("trip_id bigint, start_ts timestamp, end_ts timestamp, duration bigint, "
                           "start_terminal bigint, end_terminal bigint, bike_id bigint, "
                           "subscriber_type string, zip5 string, export_file string, problem string")


def trip_validation(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Type and check every trip row; write clean rows and a quarantine with reasons."""
    from tessellate.operators.upkeep import validate_trips

    base = output_dir(spark, "trip_validation", out)
    checked = _typed(validate_trips(load(spark, root, "trips"), _stations(spark, root)),
                     TRIP_VALIDATION_COLUMNS)
    table = F.when(F.col("problem").isNull(), F.lit("clean")).otherwise(F.lit("quarantine"))
    # One pass writes both tables: table=clean (usable rows) and table=quarantine.
    checked.withColumn("table", table).write.mode("overwrite").partitionBy("table").parquet(base)
    return _typed(spark.read.parquet(base), TRIP_VALIDATION_COLUMNS)


TRIP_TIME_SQL = "try_strptime({c}, '%m/%d/%Y %H:%M')"

TRIP_VALIDATION_SQL = f"""
WITH t AS (
  SELECT *, {TRIP_TIME_SQL.format(c='start_date')} AS start_ts, {TRIP_TIME_SQL.format(c='end_date')} AS end_ts
  FROM trips)
SELECT trip_id, start_ts, end_ts, duration, start_terminal, end_terminal, bike_id, subscriber_type,
       CASE WHEN regexp_full_match(trim(zip_code), '[0-9]{{5}}') THEN trim(zip_code) END AS zip5,
       export_file,
       CASE WHEN start_ts IS NULL THEN 'bad_start'
            WHEN end_ts IS NULL THEN 'bad_end'
            WHEN end_ts < start_ts THEN 'end_before_start'
            WHEN start_terminal NOT IN (SELECT station_id FROM stations)
              OR end_terminal NOT IN (SELECT station_id FROM stations) THEN 'unknown_terminal'
       END AS problem
FROM t
"""


def station_rebalancing_need(spark: SparkSession, root: str) -> DataFrame:
    """Per station and day: largest running net loss of bikes and its share of the docks."""
    return _typed(mobility.rebalancing_need(_trips(spark, root), _stations(spark, root)),
                  "station_id bigint, date date, max_drain bigint, dockcount bigint, drain_pct double")


STATION_REBALANCING_NEED_SQL = """
WITH e AS (
  SELECT start_terminal AS station_id, date_trunc('hour', try_strptime(start_date, '%m/%d/%Y %H:%M')) AS hour,
         -1 AS d FROM trips
  UNION ALL
  SELECT end_terminal, date_trunc('hour', try_strptime(end_date, '%m/%d/%Y %H:%M')), 1 FROM trips),
h AS (SELECT station_id, hour, sum(d) AS net FROM e WHERE hour IS NOT NULL GROUP BY 1, 2),
r AS (SELECT station_id, CAST(hour AS DATE) AS date,
             sum(net) OVER (PARTITION BY station_id, CAST(hour AS DATE) ORDER BY hour
                            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run FROM h),
m AS (SELECT station_id, date, greatest(0, -min(run)) AS max_drain FROM r GROUP BY 1, 2)
SELECT m.station_id, m.date, CAST(m.max_drain AS BIGINT) AS max_drain, s.dockcount,
       CASE WHEN s.dockcount > 0 THEN m.max_drain * 100.0 / s.dockcount END AS drain_pct
FROM m JOIN stations s ON m.station_id = s.station_id
"""
