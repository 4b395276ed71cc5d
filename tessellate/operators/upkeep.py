"""Keeping the trip table current and clean."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessellate.functions import parse_trip_time


def upsert_exports(stored: DataFrame, exports: DataFrame) -> DataFrame:
    """Upsert trip exports into a stored trip table by ``trip_id``.

    Applying an export twice, or the exports in any order, gives the same table.
    """
    return latest_trips(stored.unionByName(exports.select(*stored.columns)))


def latest_trips(rows: DataFrame) -> DataFrame:
    """One row per trip: that of the greatest ``export_file`` (export names sort in time order).

    A ``max_by`` per trip, aggregated before the shuffle too; exact repeats collapse.
    """
    cols = rows.columns
    latest = rows.groupBy("trip_id").agg(
        F.max_by(F.struct(*[c for c in cols if c != "trip_id"]),
                 F.struct("export_file", *[c for c in cols if c not in ("trip_id", "export_file")])
                 ).alias("_r"))
    return latest.select("trip_id", *[F.col(f"_r.{c}").alias(c) for c in cols if c != "trip_id"]) \
        .select(*cols)


def validate_trips(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """Typed trip rows with the first problem that makes a row unusable (null when usable).

    Terminal ids are checked against the station table with two left joins to the
    (small, size-checked, broadcast) set of known ids.
    """
    known = stations.select(F.col("station_id").alias("_sid")).distinct()
    k_start = known.select(F.col("_sid").alias("_ks"))
    k_end = known.select(F.col("_sid").alias("_ke"))
    zip_trim = F.trim(F.col("zip_code"))
    typed = trips.select(
        "trip_id", parse_trip_time("start_date").alias("start_ts"), parse_trip_time("end_date").alias("end_ts"),
        "duration", "start_terminal", "end_terminal", "bike_id", "subscriber_type",
        F.when(zip_trim.rlike(r"^[0-9]{5}\z"), zip_trim).alias("zip5"), "export_file")
    joined = typed.join(k_start, typed["start_terminal"] == k_start["_ks"], "left") \
        .join(k_end, typed["end_terminal"] == k_end["_ke"], "left")
    problem = (F.when(F.col("start_ts").isNull(), F.lit("bad_start"))
               .when(F.col("end_ts").isNull(), F.lit("bad_end"))
               .when(F.col("end_ts") < F.col("start_ts"), F.lit("end_before_start"))
               .when(F.col("_ks").isNull() | F.col("_ke").isNull(), F.lit("unknown_terminal")))
    return joined.select(*typed.columns, problem.alias("problem"))
