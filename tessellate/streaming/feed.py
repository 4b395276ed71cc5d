"""The live station feed: landed poll snapshots and published station messages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessellate.functions import geo_point, parse_feed_time

# Fields of one published station message.
MESSAGE_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("stationName", T.StringType()),
    T.StructField("availableDocks", T.LongType()),
    T.StructField("totalDocks", T.LongType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("statusValue", T.StringType()),
    T.StructField("availableBikes", T.LongType()),
    T.StructField("city", T.StringType()),
    T.StructField("lastCommunicationTime", T.StringType()),
    T.StructField("_corrupt", T.StringType()),
])

BEAN_FIELDS = ["id", "stationName", "availableDocks", "totalDocks", "latitude", "longitude",
               "statusValue", "statusKey", "availableBikes", "stAddress1", "city",
               "lastCommunicationTime", "testStation"]


def explode_polls(polls: DataFrame) -> DataFrame:
    """One row per station bean of each poll with its 1-based position in the list.

    Null or empty lists give no rows.  Works on batch and streaming frames.
    """
    rows = polls.select("poll_id", "polled_at", F.posexplode("stationBeanList").alias("_i", "b"))
    return rows.select(
        "poll_id", F.col("polled_at").cast("timestamp").alias("polled_at"),
        (F.col("_i") + 1).cast("int").alias("position"),
        F.col("b.id").alias("station_id"), F.col("b.stationName").alias("station_name"),
        F.col("b.availableDocks").alias("available_docks"), F.col("b.totalDocks").alias("total_docks"),
        F.col("b.availableBikes").alias("available_bikes"), F.col("b.latitude").alias("latitude"),
        F.col("b.longitude").alias("longitude"), F.col("b.statusValue").alias("status_value"),
        F.col("b.city").alias("city"), parse_feed_time("b.lastCommunicationTime").alias("last_comm_ts"),
        F.col("b").alias("_bean"))


def bean_message(bean: Column) -> Column:
    """The bean as one JSON object text with the feed's field names (null fields left out)."""
    return F.to_json(F.struct(*[bean[f].alias(f) for f in BEAN_FIELDS]))


def is_json_object(text: Column) -> Column:
    """Whether a text is one JSON object and nothing else; names may repeat.

    The parser stops at the end of the first value.  Whatever followed it inside a list
    could not also follow it inside an object, so a text that parses in both is one value.
    """
    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    in_list = F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<string>", strict)
    in_object = F.from_json(F.concat(F.lit('{"message":'), text, F.lit("}")), "message string", strict)["message"]
    return F.coalesce(F.regexp_like(text, F.lit(r"^[ \t\r\n]*\{")) & in_list.isNotNull() & in_object.isNotNull(), F.lit(False))


def decode_messages(messages: DataFrame) -> DataFrame:
    """Parse message values; ``decoded`` is true for a UTF-8 JSON object.

    Works on batch and streaming frames.  Missing fields and values that do not fit
    their field's type are null; a value that is null, not UTF-8, cut off, followed by
    other text or not an object is not decoded.
    """
    text = F.try_validate_utf8(F.col("value").cast("string"))
    parsed = F.from_json(text, MESSAGE_SCHEMA, {"columnNameOfCorruptRecord": "_corrupt", "mode": "PERMISSIVE"})
    rows = messages.select("topic", "partition", "offset", F.col("timestamp").cast("timestamp").alias("timestamp"),
                           text.alias("_text"), parsed.alias("m"))
    ok = is_json_object(F.col("_text"))
    fields = {
        "station_id": F.col("m.id"), "station_name": F.col("m.stationName"),
        "available_docks": F.col("m.availableDocks"), "total_docks": F.col("m.totalDocks"),
        "available_bikes": F.col("m.availableBikes"), "status_value": F.col("m.statusValue"),
        "city": F.col("m.city"), "last_comm_ts": parse_feed_time("m.lastCommunicationTime"),
        "geo": geo_point("m.latitude", "m.longitude"),
    }
    # An undecodable message keeps its place (partition, offset) with every field null.
    return rows.withColumn("decoded", ok).select(
        "topic", "partition", "offset", "timestamp", "decoded",
        *[F.when(F.col("decoded"), c).alias(name) for name, c in fields.items()])


DECODED_COLUMNS = ["partition", "offset", "station_id", "station_name", "available_docks", "total_docks",
                   "available_bikes", "status_value", "city", "last_comm_ts", "geo"]


def count_window_slots(decoded: DataFrame, size: int = 63) -> DataFrame:
    """Epoch (``offset div size``) and slot (``offset mod size + 1``) of every message."""
    return decoded.withColumn("epoch", F.floor(F.col("offset") / size)) \
        .withColumn("slot", (F.pmod(F.col("offset"), F.lit(size)) + 1).cast("int"))


def newest_epoch(view: DataFrame) -> DataFrame:
    """Per partition, only the rows of its highest epoch, one row per slot.

    The per-partition maximum is a small aggregate joined back to the rows.
    """
    top = view.groupBy("partition").agg(F.max("epoch").alias("_top"))
    kept = view.join(top, "partition").where(F.col("epoch") == F.col("_top")).drop("_top")
    return kept.dropDuplicates(["partition", "slot"])


STATE_ORDER = ["last_comm_ts", "timestamp", "partition", "offset"]
STATE_COLUMNS = ["station_id", "last_comm_ts", "available_docks", "available_bikes", "total_docks",
                 "status_value", "partition", "offset"]


def latest_per_station(decoded: DataFrame) -> DataFrame:
    """Newest decoded message per station: by last_comm_ts (null oldest), timestamp, partition, offset.

    A per-key ``max_by`` - partial aggregation before the shuffle, and valid as a
    streaming aggregation whose state is one row per station.
    """
    usable = decoded.where(F.col("decoded") & F.col("station_id").isNotNull())
    value = F.struct(*[F.col(c) for c in STATE_COLUMNS if c != "station_id"], F.col("timestamp"))
    order = F.struct(*[F.col(c) for c in STATE_ORDER])
    agg = usable.groupBy("station_id").agg(F.max_by(value, order).alias("_v"))
    return agg.select("station_id", *[F.col(f"_v.{c}").alias(c) for c in STATE_COLUMNS if c != "station_id"],
                      F.col("_v.timestamp").alias("timestamp"))


def merge_latest(current: DataFrame, batch: DataFrame) -> DataFrame:
    """Upsert rows by station: a row replaces the stored one only if it is newer."""
    both = current.unionByName(batch.select(*current.columns))
    value = F.struct(*[F.col(c) for c in current.columns if c != "station_id"])
    order = F.struct(*[F.col(c) for c in STATE_ORDER])
    agg = both.groupBy("station_id").agg(F.max_by(value, order).alias("_v"))
    return agg.select("station_id", *[F.col(f"_v.{c}").alias(c) for c in current.columns if c != "station_id"])


def availability_partials(decoded: DataFrame, minutes: int = 10) -> DataFrame:
    """Per window start, city and station: messages and summed bikes (a mergeable partial)."""
    rows = decoded.where(F.col("decoded") & F.col("last_comm_ts").isNotNull())
    start = F.window("last_comm_ts", f"{minutes} minutes").start
    return rows.groupBy(start.alias("window_start"), "city", "station_id").agg(
        F.count(F.lit(1)).alias("n_messages"), F.sum("available_bikes").alias("bikes"))


def availability_windows(partials: DataFrame) -> DataFrame:
    """Messages, distinct stations and bikes per ten-minute window and city."""
    return partials.groupBy("window_start", "city").agg(
        F.sum("n_messages").alias("n_messages"), F.count_distinct("station_id").alias("n_stations"),
        F.sum("bikes").alias("bikes"))
