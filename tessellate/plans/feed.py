"""Streaming jobs: the live station feed and the landing exports.

Each job reads its table as a stream, processes everything available, stops,
and returns the table it maintains.  Checkpoints and output live under
``out`` (a new folder under the shared checkpoint root by default); running a
job again on the same ``out`` resumes from its checkpoint.
"""

from __future__ import annotations

from pyspark.sql.types import StructType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessellate.operators.docks import status_typed
from tessellate.plans.common import load, output_dir
from tessellate.plans.common import typed as _typed
from tessellate.plans.mobility import STATUS_TYPED_SQL
from tessellate.sources.tables import FEED_MESSAGES, FEED_POLLS, STATION_STATUS, TRIPS
from tessellate.streaming import feed as FD
from tessellate.streaming import landing as LD
from tessellate.streaming.runner import read_batches, run_available, stream_table, write_batch
from tessellate.streaming.serving import ServingTable

FEED_EXPLODE_COLUMNS = ("poll_id bigint, polled_at timestamp, position int, station_id bigint, "
                        "station_name string, available_docks bigint, total_docks bigint, "
                        "available_bikes bigint, latitude double, longitude double, status_value string, "
                        "city string, last_comm_ts timestamp")


def _polls(spark: SparkSession, root: str) -> DataFrame:
    """Landed polls as a stream; a poll delivered twice passes once (state: one key per poll)."""
    return stream_table(spark, root, "feed_polls", FEED_POLLS).dropDuplicates(["poll_id"])


def feed_explode(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """One row per station per landed poll, written by an exactly-once file sink."""
    base = output_dir(spark, "feed_explode", out)
    rows = _typed(FD.explode_polls(_polls(spark, root)), FEED_EXPLODE_COLUMNS)
    run_available(rows, f"{base}/_checkpoint", sink_path=f"{base}/stations")
    return _typed(spark.read.parquet(f"{base}/stations"), FEED_EXPLODE_COLUMNS)


FEED_EXPLODE_SQL = """
SELECT poll_id, polled_at, CAST(pos AS INTEGER) AS position, b.id AS station_id, b.stationName AS station_name,
       b.availableDocks AS available_docks, b.totalDocks AS total_docks, b.availableBikes AS available_bikes,
       b.latitude, b.longitude, b.statusValue AS status_value, b.city,
       coalesce(try_strptime(b.lastCommunicationTime, '%Y-%m-%d %H:%M:%S.%f'),
                try_strptime(b.lastCommunicationTime, '%Y-%m-%d %H:%M:%S')) AS last_comm_ts
FROM (SELECT poll_id, polled_at, unnest(stationBeanList) AS b, generate_subscripts(stationBeanList, 1) AS pos
      FROM (SELECT DISTINCT ON (poll_id) * FROM feed_polls))
"""


def feed_publish(spark: SparkSession, root: str, out: str | None = None, kafka: dict | None = None) -> DataFrame:
    """Publish each landed station bean once as an unkeyed JSON message.

    Messages go to a folder sink (``poll_id, position, value``) or, given
    ``kafka`` options (``kafka.bootstrap.servers``, ``topic``), to a broker.
    """
    base = output_dir(spark, "feed_publish", out)
    rows = FD.explode_polls(_polls(spark, root))
    msgs = rows.select("poll_id", "position", FD.bean_message(F.col("_bean")).alias("value"))
    if kafka:
        query = (msgs.select("value").writeStream.format("kafka").options(**kafka)
                 .option("checkpointLocation", f"{base}/_checkpoint").trigger(availableNow=True).start())
        query.awaitTermination()
        return msgs.sparkSession.createDataFrame([], "poll_id bigint, position int, value string")
    run_available(msgs, f"{base}/_checkpoint", sink_path=f"{base}/messages")
    return _typed(spark.read.parquet(f"{base}/messages"), "poll_id bigint, position int, value string")


DECODED_DDL = ("partition int, offset bigint, station_id bigint, station_name string, available_docks bigint, "
               "total_docks bigint, available_bikes bigint, status_value string, city string, "
               "last_comm_ts timestamp, geo string")


def _messages(spark: SparkSession, root: str, kafka: dict | None = None) -> DataFrame:
    """Decoded station messages as a stream: from a broker when ``kafka`` options are
    given (``kafka.bootstrap.servers``, ``subscribe``), else from landed message files."""
    if kafka:
        raw = spark.readStream.format("kafka").options(**kafka).load().select(
            "topic", "partition", "offset", "timestamp", "value")
    else:
        raw = stream_table(spark, root, "feed_messages", FEED_MESSAGES)
    return FD.decode_messages(raw)


def feed_decode(spark: SparkSession, root: str, out: str | None = None, kafka: dict | None = None) -> DataFrame:
    """Decoded station messages; undecodable ones go to a quarantine with partition and offset."""
    base = output_dir(spark, "feed_decode", out)

    def batch(df: DataFrame, batch_id: int) -> None:
        df = df.persist()
        write_batch(df.where("decoded").select(*FD.DECODED_COLUMNS), f"{base}/decoded", batch_id)
        write_batch(df.where("NOT decoded").select("topic", "partition", "offset"), f"{base}/quarantine",
                    batch_id)
        df.unpersist()

    run_available(_messages(spark, root, kafka), f"{base}/_checkpoint", batch=batch)
    return read_batches(spark, f"{base}/decoded", StructType.fromDDL(DECODED_DDL))


FEED_TIME_SQL = ("coalesce(try_strptime(json_extract_string(j, '$.lastCommunicationTime'), '%Y-%m-%d %H:%M:%S.%f'), "
                 "try_strptime(json_extract_string(j, '$.lastCommunicationTime'), '%Y-%m-%d %H:%M:%S'))")


def count_window_snapshot(spark: SparkSession, root: str, out: str | None = None, size: int = 63) -> DataFrame:
    """Serving view of the newest count window (63 messages) per partition.

    Each micro-batch folds its messages into the view: a partition whose epoch
    advances is cleared and refilled; replayed batches change nothing.
    """
    base = output_dir(spark, "count_window_snapshot", out)
    schema = _view_schema()
    view = ServingTable(spark, f"{base}/view", schema)

    def batch(df: DataFrame, batch_id: int) -> None:
        rows = FD.count_window_slots(df, size).select(*[f.name for f in schema.fields])
        view.apply(rows, batch_id, lambda cur, new: FD.newest_epoch(cur.unionByName(new)))

    run_available(_messages(spark, root), f"{base}/_checkpoint", batch=batch)
    return view.read().select("partition", "slot", "offset", "station_id", "available_docks",
                              "available_bikes", "last_comm_ts")


def _view_schema() -> T.StructType:
    return StructType.fromDDL(
        "partition int, epoch bigint, slot int, offset bigint, station_id bigint, available_docks bigint, "
        "available_bikes bigint, last_comm_ts timestamp")


STATE_DDL = ("station_id bigint, last_comm_ts timestamp, available_docks bigint, available_bikes bigint, "
             "total_docks bigint, status_value string, partition int, offset bigint, timestamp timestamp")


def latest_station_state(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Current state per station from the message stream (a late or stale message never wins).

    A streaming ``max_by`` aggregation keeps one state row per station; each
    micro-batch publishes the complete (station-sized) result as a new version.
    """
    base = output_dir(spark, "latest_station_state", out)
    table = ServingTable(spark, f"{base}/state", StructType.fromDDL(STATE_DDL))
    state = FD.latest_per_station(_messages(spark, root))
    run_available(state, f"{base}/_checkpoint", output_mode="complete",
                  batch=lambda df, bid: table.apply(df, bid, lambda cur, new: new))
    return table.read().select(*FD.STATE_COLUMNS)


def live_station_vs_usual(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Each station's live stock beside its mean stock at that hour of the day in the past.

    The live side is the table that :func:`latest_station_state` keeps current; called again with
    the same ``out`` it goes on from its checkpoint.  The past is averaged per station and hour first.
    """
    live = latest_station_state(spark, root, out).select("station_id", "last_comm_ts", "available_bikes")
    past = status_typed(load(spark, root, "station_status"))
    usual = past.groupBy(F.col("station_id").alias("_station"), F.hour("ts").alias("_hour")).agg(
        F.count("*").alias("n_readings"), F.avg("bikes_available").alias("usual_bikes"))
    same_hour = (F.col("station_id") == F.col("_station")) & (F.hour("last_comm_ts") == F.col("_hour"))
    return live.join(usual, same_hour, "left").select(
        "station_id", "last_comm_ts", "available_bikes", F.coalesce("n_readings", F.lit(0)).alias("n_readings"), "usual_bikes",
        (F.col("available_bikes") - F.col("usual_bikes")).alias("difference"))


def snapshot_table(spark: SparkSession, out: str) -> ServingTable:
    """The serving table that :func:`snapshot_sink` maintains under ``out``; ``.reset()`` empties it."""
    return ServingTable(spark, f"{out}/table", StructType.fromDDL(STATE_DDL))


def snapshot_sink(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Resettable serving table of the latest station state, upserted per micro-batch.

    Each batch's newest row per station replaces the stored one only if newer;
    ``ServingTable.reset`` empties it and later batches refill it.
    """
    base = output_dir(spark, "snapshot_sink", out)
    table = snapshot_table(spark, base)

    def batch(df: DataFrame, batch_id: int) -> None:
        table.apply(FD.latest_per_station(df), batch_id, FD.merge_latest)

    run_available(_messages(spark, root), f"{base}/_checkpoint", batch=batch)
    return table.read().select(*FD.STATE_COLUMNS)


def feed_city_availability_windows(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Bikes available per city in ten-minute event-time windows; every message counts.

    Each micro-batch adds its per (window, city, station) sums to a versioned
    table, so a message counts however late it arrives and no streaming state
    grows without bound; distinct stations are counted when the table is read.
    """
    base = output_dir(spark, "feed_city_availability_windows", out)
    table = ServingTable(spark, f"{base}/sums", StructType.fromDDL(
        "window_start timestamp, city string, station_id bigint, n_messages bigint, bikes bigint"))
    merge = LD.merge_sums(["window_start", "city", "station_id"], ["n_messages", "bikes"])
    run_available(_messages(spark, root), f"{base}/_checkpoint",
                  batch=lambda df, bid: table.apply(FD.availability_partials(df), bid, merge))
    return FD.availability_windows(table.read())


def station_day_docks_stream(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Floored daily mean docks per station, kept current as readings stream in (late ones too).

    The result table holds per (station, day) reading counts and sums; each
    micro-batch adds its own into a new version (a replayed batch is ignored).
    """
    base = output_dir(spark, "station_day_docks_stream", out)
    table = ServingTable(spark, f"{base}/sums", StructType.fromDDL(
        "station_id bigint, date date, n_readings bigint, docks_sum bigint"))
    merge = LD.merge_sums(["station_id", "date"], ["n_readings", "docks_sum"])
    stream = stream_table(spark, root, "station_status", STATION_STATUS)
    run_available(stream, f"{base}/_checkpoint",
                  batch=lambda df, bid: table.apply(LD.docks_partials(df), bid, merge))
    return LD.docks_from_partials(table.read())


def station_hourly_flow_stream(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Departures, arrivals and net flow per station and hour as trip exports land.

    Each micro-batch adds its counts into a new version of the result table.
    """
    base = output_dir(spark, "station_hourly_flow_stream", out)
    table = ServingTable(spark, f"{base}/counts", StructType.fromDDL(
        "station_id bigint, hour timestamp, departures bigint, arrivals bigint"))
    merge = LD.merge_sums(["station_id", "hour"], ["departures", "arrivals"])
    stream = stream_table(spark, root, "trips", TRIPS)
    run_available(stream, f"{base}/_checkpoint",
                  batch=lambda df, bid: table.apply(LD.flow_partials(df), bid, merge))
    return LD.flow_from_partials(table.read())


MESSAGES_SQL = """
SELECT "partition", "offset", "timestamp", j,
       j IS NOT NULL AND json_valid(j) AND json_type(j) = 'OBJECT' AS decoded
FROM (SELECT *, try(decode(value)) AS j FROM feed_messages)
"""

FEED_DECODE_SQL = f"""
SELECT "partition", "offset", TRY_CAST(json_extract(j, '$.id') AS BIGINT) AS station_id,
       json_extract_string(j, '$.stationName') AS station_name,
       TRY_CAST(json_extract(j, '$.availableDocks') AS BIGINT) AS available_docks,
       TRY_CAST(json_extract(j, '$.totalDocks') AS BIGINT) AS total_docks,
       TRY_CAST(json_extract(j, '$.availableBikes') AS BIGINT) AS available_bikes,
       json_extract_string(j, '$.statusValue') AS status_value, json_extract_string(j, '$.city') AS city,
       {FEED_TIME_SQL} AS last_comm_ts,
       CAST(TRY_CAST(json_extract(j, '$.latitude') AS DOUBLE) AS VARCHAR) || ',' ||
       CAST(TRY_CAST(json_extract(j, '$.longitude') AS DOUBLE) AS VARCHAR) AS geo
FROM ({MESSAGES_SQL}) WHERE decoded
"""

LATEST_STATION_STATE_SQL = f"""
SELECT station_id, last_comm_ts, available_docks, available_bikes, total_docks, status_value, "partition", "offset"
FROM (SELECT d.*, m."timestamp",
             row_number() OVER (PARTITION BY station_id ORDER BY last_comm_ts DESC NULLS LAST,
                                m."timestamp" DESC, d."partition" DESC, d."offset" DESC) AS rn
      FROM ({FEED_DECODE_SQL}) d JOIN feed_messages m ON m."partition" = d."partition" AND m."offset" = d."offset"
      WHERE station_id IS NOT NULL)
WHERE rn = 1
"""

LIVE_STATION_VS_USUAL_SQL = f"""
SELECT l.station_id, l.last_comm_ts, l.available_bikes, count(s.ts) AS n_readings, avg(s.bikes_available) AS usual_bikes,
       l.available_bikes - avg(s.bikes_available) AS difference
FROM ({LATEST_STATION_STATE_SQL}) l
LEFT JOIN ({STATUS_TYPED_SQL}) s ON l.station_id = s.station_id AND hour(l.last_comm_ts) = hour(s.ts) GROUP BY 1, 2, 3
"""

SNAPSHOT_SINK_SQL = LATEST_STATION_STATE_SQL

COUNT_WINDOW_SNAPSHOT_SQL = f"""
WITH m AS (SELECT "partition", "offset", "offset" // 63 AS epoch, CAST("offset" % 63 + 1 AS INTEGER) AS slot
           FROM feed_messages),
top AS (SELECT "partition", max(epoch) AS epoch FROM m GROUP BY 1),
d AS ({FEED_DECODE_SQL})
SELECT m."partition", m.slot, m."offset", d.station_id, d.available_docks, d.available_bikes, d.last_comm_ts
FROM m JOIN top ON m."partition" = top."partition" AND m.epoch = top.epoch
LEFT JOIN d ON d."partition" = m."partition" AND d."offset" = m."offset"
"""

FEED_CITY_AVAILABILITY_WINDOWS_SQL = f"""
SELECT make_timestamp(CAST(floor(epoch_us(last_comm_ts) / 600000000) * 600000000 AS BIGINT)) AS window_start,
       city, count(*) AS n_messages, count(DISTINCT station_id) AS n_stations, sum(available_bikes) AS bikes
FROM ({FEED_DECODE_SQL}) WHERE last_comm_ts IS NOT NULL GROUP BY 1, 2
"""

STATION_DAY_DOCKS_STREAM_SQL = """
WITH r AS (SELECT station_id, docks_available,
                  coalesce(try_strptime(time, '%Y/%m/%d %H:%M:%S.%f'), try_strptime(time, '%Y/%m/%d %H:%M:%S')) AS ts
           FROM station_status)
SELECT station_id, CAST(ts AS DATE) AS date, count(*) AS n_readings,
       CAST(floor(sum(docks_available) / count(*)) AS BIGINT) AS docks
FROM r WHERE ts IS NOT NULL AND docks_available IS NOT NULL GROUP BY 1, 2
"""

STATION_HOURLY_FLOW_STREAM_SQL = """
WITH e AS (
  SELECT start_terminal AS station_id, date_trunc('hour', try_strptime(start_date, '%m/%d/%Y %H:%M')) AS hour,
         1 AS dep, 0 AS arr FROM trips
  UNION ALL
  SELECT end_terminal, date_trunc('hour', try_strptime(end_date, '%m/%d/%Y %H:%M')), 0, 1 FROM trips)
SELECT station_id, hour, CAST(sum(dep) AS BIGINT) AS departures, CAST(sum(arr) AS BIGINT) AS arrivals,
       CAST(sum(arr) - sum(dep) AS BIGINT) AS net
FROM e WHERE hour IS NOT NULL GROUP BY 1, 2
"""
