"""Fixed schemas of the raw exports and a reader that applies them.

Raw exports are stored one table per folder or file, as Parquet or as CSV with a
header.  Reading always uses these schemas, never inference, so a malformed file
cannot change column types between runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S, _L, _D, _I = T.StringType(), T.LongType(), T.DoubleType(), T.IntegerType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


STATIONS = _schema(("station_id", _L), ("name", _S), ("lat", _D), ("lon", _D), ("dockcount", _L),
                   ("landmark", _S), ("installation", T.DateType()))

TRIPS = _schema(("trip_id", _L), ("duration", _L), ("start_date", _S), ("start_station", _S),
                ("start_terminal", _L), ("end_date", _S), ("end_station", _S), ("end_terminal", _L),
                ("bike_id", _L), ("subscriber_type", _S), ("zip_code", _S), ("export_file", _S))

STATION_STATUS = _schema(("station_id", _L), ("bikes_available", _L), ("docks_available", _L),
                         ("time", _S))

# Daily weather export: every column is text, in the export's own order.
WEATHER_COLUMNS = [
    "date", "max_temperature_f", "mean_temperature_f", "min_temperature_f", "max_dew_point_f",
    "mean_dew_point_f", "min_dew_point_f", "max_humidity", "mean_humidity", "min_humidity",
    "max_sea_level_pressure_in", "mean_sea_level_pressure_in", "min_sea_level_pressure_in",
    "max_visibility_mi", "mean_visibility_mi", "min_visibility_mi", "max_wind_speed_mph",
    "mean_wind_speed_mph", "max_gust_speed_mph", "precipitation_in", "cloud_cover", "events",
    "wind_dir_degrees", "zip_code",
]
WEATHER = _schema(*[(c, _S) for c in WEATHER_COLUMNS])

BEAN = _schema(("id", _L), ("stationName", _S), ("availableDocks", _L), ("totalDocks", _L),
               ("latitude", _D), ("longitude", _D), ("statusValue", _S), ("statusKey", _L),
               ("availableBikes", _L), ("stAddress1", _S), ("city", _S),
               ("lastCommunicationTime", _S), ("testStation", T.BooleanType()))

FEED_POLLS = _schema(("poll_id", _L), ("polled_at", T.TimestampNTZType()), ("executionTime", _S),
                     ("stationBeanList", T.ArrayType(BEAN, True)))

FEED_MESSAGES = _schema(("topic", _S), ("partition", _I), ("offset", _L),
                        ("timestamp", T.TimestampNTZType()), ("value", T.BinaryType()))

TRIPLES = _schema(("subject", _S), ("predicate", _S), ("object", _S))

SATISFACTION_FEATURES = [f"var_{i:03d}" for i in range(1, 370)]

ESSAYS = _schema(("doc_id", _L), ("assignment_id", _L), ("role", _S),
                 ("submitted_at", T.TimestampNTZType()), ("text", _S))

LEXICON = _schema(("form", _S), ("lemma", _S), ("synsets", T.ArrayType(_S, True)))

IMAGES = _schema(("image_id", _L), ("origin", _S), ("height", _I), ("width", _I), ("nChannels", _I),
                 ("mode", _I), ("data", T.BinaryType()))

DETECTIONS = _schema(("detection_id", _L), ("image_id", _L), ("face_id", _L), ("detector", _S),
                     ("x", _I), ("y", _I), ("w", _I), ("h", _I))

SCHEMAS: dict[str, T.StructType] = {
    "stations": STATIONS,
    "trips": TRIPS,
    "station_status": STATION_STATUS,
    "weather": WEATHER,
    "feed_polls": FEED_POLLS,
    "feed_messages": FEED_MESSAGES,
    "triples": TRIPLES,
    "essays": ESSAYS,
    "lexicon": LEXICON,
    "images": IMAGES,
    "detections": DETECTIONS,
}


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under ``root`` (one Parquet file or folder per table)."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read a raw table with its fixed schema.

    Tables without a fixed schema here (the wide survey export) are read with the
    schema stored in the Parquet footer.
    """
    reader = spark.read
    schema = SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(root, name))


def satisfaction_schema(spark: SparkSession, root: str) -> T.StructType:
    """Schema of the wide survey export: id, var_001..var_369 and target.

    Feature types (integer or double) come from the file footer, but the column
    set and order are fixed and checked.
    """
    stored = spark.read.parquet(table_path(root, "satisfaction")).schema
    names = [f.name for f in stored.fields]
    expected = ["id", *SATISFACTION_FEATURES, "target"]
    if sorted(names) != sorted(expected):
        raise ValueError("satisfaction export does not have the expected columns")
    by_name = {f.name: f for f in stored.fields}
    return T.StructType([by_name[n] for n in expected])
