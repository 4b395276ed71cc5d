"""Helpers shared by the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tessellate.session import job_dir
from tessellate.sources.csv import csv_sink, read_back_csv
from tessellate.sources.tables import read_table


def load(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A raw table of ``root`` with its fixed schema."""
    return read_table(spark, root, name)


def output_dir(spark: SparkSession, job: str, out: str | None) -> str:
    return out or job_dir(spark, job)


def write_csv_and_reload(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write a result as CSV with a header and return the written table.

    Returning the written rows (not the plan that produced them) cuts the lineage:
    a lost executor later costs a re-read, not a recomputation of the job.
    """
    csv_sink(df, path)
    return read_back_csv(spark, path, df.schema)


def write_parquet_and_reload(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def typed(df: DataFrame, ddl: str) -> DataFrame:
    """Select and cast a result to its published column names and types."""
    schema = StructType.fromDDL(ddl)
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
