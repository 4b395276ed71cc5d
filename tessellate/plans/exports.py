"""Loading raw CSV exports into typed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessellate.operators.profile import column_profile
from tessellate.plans.common import output_dir, write_parquet_and_reload
from tessellate.sources.csv import csv_scan, csv_scan_inferred
from tessellate.sources.tables import STATION_STATUS, TRIPS


def trip_csv_load(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Load all trip exports under ``folder`` into one typed trip table, without their header lines."""
    return write_parquet_and_reload(spark, csv_scan(spark, folder, TRIPS), output_dir(spark, "trip_csv_load", out))


TRIP_CSV_LOAD_SQL = """
SELECT trip_id, duration, nullif(start_date, '') AS start_date, nullif(start_station, '') AS start_station, start_terminal,
       nullif(end_date, '') AS end_date, nullif(end_station, '') AS end_station, end_terminal, bike_id,
       nullif(subscriber_type, '') AS subscriber_type, nullif(zip_code, '') AS zip_code, nullif(export_file, '') AS export_file
FROM trips
"""


def status_csv_load(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Load all dock readings under ``folder``, in which every field is quoted, into a typed table."""
    return write_parquet_and_reload(spark, csv_scan(spark, folder, STATION_STATUS), output_dir(spark, "status_csv_load", out))


STATUS_CSV_LOAD_SQL = """
SELECT station_id, bikes_available, docks_available, nullif(time, '') AS time FROM station_status
"""


def survey_csv_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Type, gaps, distinct values and copies of each column of the wide survey export."""
    return column_profile(csv_scan_inferred(spark, folder))
