"""Running streaming queries to completion and reading their output."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def stream_table(spark: SparkSession, folder: str, name: str, schema, max_files: int | None = None) -> DataFrame:
    """A streaming read of the Parquet files of one table in ``folder``.

    ``<name>.parquet`` may be one file or a folder of part files; it and landing files
    ``<name>-*.parquet`` are picked up in arrival order with a fixed schema.
    """
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(f"{folder.rstrip('/')}/{name}{{,-*}}.parquet")


def run_available(stream: DataFrame, checkpoint: str, batch: Callable[[DataFrame, int], None] | None = None,
                  sink_path: str | None = None, output_mode: str = "append") -> None:
    """Process everything available now, then stop; restartable from ``checkpoint``."""
    writer = stream.writeStream.option("checkpointLocation", checkpoint).outputMode(output_mode)
    if batch is not None:
        writer = writer.foreachBatch(batch)
    else:
        writer = writer.format("parquet").option("path", sink_path)
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch's rows under its batch id; a replay overwrites the same folder."""
    df.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")


def read_batches(spark: SparkSession, path: str, schema) -> DataFrame:
    """All batches written by :func:`write_batch` (empty with ``schema`` when none)."""
    from tessellate.sources.storage import exists, list_dirs

    if not exists(spark, path) or not list_dirs(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path).select(*[f.name for f in schema.fields])
