"""Folders of image files, read with Spark's image source."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def image_folder_scan(spark: SparkSession, folder: str) -> DataFrame:
    """One row per image file that decodes (others are skipped), in the photo-table layout.

    Columns: image_id (a stable hash of the file URI), origin, height, width,
    nChannels, mode and data (row-major BGR(A) or grey bytes).
    """
    raw = spark.read.format("image").option("dropInvalid", True).load(folder)
    return raw.select(F.xxhash64("image.origin").alias("image_id"), "image.origin", "image.height",
                      "image.width", "image.nChannels", "image.mode", "image.data")
