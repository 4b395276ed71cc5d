"""Intermediate tables on the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tessellate.session import job_dir


def save(rows: DataFrame, name: str) -> DataFrame:
    """Write rows to a new table in the shared folder and read them from there.

    Later steps read the saved rows, so a lost executor costs a re-read, not a rerun.
    """
    path = f"{job_dir(rows.sparkSession, name)}/rows"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
