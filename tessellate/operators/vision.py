"""Photo tables and face-detection verdicts.

Detections come from the caller's face, eye and mouth detectors: face rows carry
image coordinates, part rows point to their face.  Verdicts are per-face
aggregates over the parts, computed with one shuffle on ``face_id``.
"""

from __future__ import annotations

from typing import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

PART_DETECTORS = ["eye", "eye_large", "eye_glasses", "mouth"]

# An eye region exactly this wide and high loses one eye from a first-pass count
# that is neither 0 nor 2 (a calibration quirk of the wink detector).
WINK_QUIRK_REGION = (100, 57)
OPEN_MOUTH_RATIO = 0.34


def readable_condition() -> Column:
    """A photo is readable when its sizes are positive and its data is complete."""
    expected = F.col("height").cast("bigint") * F.col("width") * F.col("nChannels")
    return (F.coalesce(
        (F.col("height") > 0) & (F.col("width") > 0) & F.col("nChannels").isin(1, 3, 4)
        & (F.length("data").cast("bigint") == expected), F.lit(False)))


def image_scan(images: DataFrame) -> DataFrame:
    """Readable photos with their sizes."""
    return images.where(readable_condition()).select(
        "image_id", "origin", "height", "width", F.col("nChannels").alias("n_channels"),
        F.length("data").cast("int").alias("n_bytes"))


def image_quarantine(images: DataFrame) -> DataFrame:
    """Unreadable photos with the reason they cannot be read."""
    reason = (F.when(~((F.col("height") > 0) & (F.col("width") > 0)), F.lit("bad_size"))
              .when(~F.col("nChannels").isin(1, 3, 4), F.lit("bad_channels"))
              .otherwise(F.lit("bad_length")))
    return images.where(~readable_condition()).select(
        "image_id", "origin", "height", "width", "nChannels", F.length("data").alias("n_bytes"),
        reason.alias("reason"))


GREY_SCHEMA = T.StructType([
    T.StructField("image_id", T.LongType()),
    T.StructField("height", T.IntegerType()),
    T.StructField("width", T.IntegerType()),
    T.StructField("grey", T.BinaryType()),
])


def _equalise(grey: np.ndarray) -> np.ndarray:
    """Histogram equalisation of 8-bit grey pixels (cumulative-histogram mapping)."""
    hist = np.bincount(grey, minlength=256)
    cdf = hist.cumsum()
    nonzero = cdf[cdf > 0]
    if nonzero.size == 0 or cdf[-1] == nonzero[0]:
        return grey
    lut = np.clip(np.round((cdf - nonzero[0]) * 255.0 / (cdf[-1] - nonzero[0])), 0, 255).astype(np.uint8)
    return lut[grey]


def _grey_batches(equalise: bool):
    def to_grey(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """BGR(A) pixels to 8-bit grey with the ITU-R BT.601 weights, in NumPy."""
        for pdf in batches:
            out = []
            for data, h, w, c in zip(pdf["data"], pdf["height"], pdf["width"], pdf["nChannels"]):
                if c == 1:
                    grey = np.frombuffer(data, dtype=np.uint8)
                else:
                    px = np.frombuffer(data, dtype=np.uint8).reshape(h * w, c).astype(np.float64)
                    grey = np.clip(np.floor(0.114 * px[:, 0] + 0.587 * px[:, 1] + 0.299 * px[:, 2] + 0.5),
                                   0, 255).astype(np.uint8)
                out.append((_equalise(grey) if equalise else grey).tobytes())
            yield pd.DataFrame({"image_id": pdf["image_id"], "height": pdf["height"],
                                "width": pdf["width"], "grey": out})
    return to_grey


def prepare_images(images: DataFrame, equalise: bool = False) -> DataFrame:
    """Every readable photo as 8-bit greyscale (grey photos are copied unchanged).

    With ``equalise`` the grey values are also histogram-equalised, as a
    detector expects.  Pixel arithmetic runs in NumPy over Arrow batches; Spark
    partitions the photos.
    """
    readable = images.where(readable_condition()).select("image_id", "height", "width", "nChannels", "data")
    return readable.mapInPandas(_grey_batches(equalise), GREY_SCHEMA)


def faces_and_parts(detections: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Distinct face rows, and distinct part rows that point to an existing face."""
    distinct = detections.dropDuplicates(["detection_id"])
    faces = distinct.where(F.col("detector") == "face").select("face_id", "image_id", "x", "y", "w", "h")
    parts = distinct.where(F.col("detector").isin(PART_DETECTORS)).select(
        "face_id", "detector", F.col("x").alias("px"), F.col("y").alias("py"), F.col("w").alias("pw"),
        F.col("h").alias("ph"))
    parts = parts.join(faces.select("face_id"), "face_id", "left_semi")
    return faces, parts


def _regions(faces: DataFrame) -> DataFrame:
    w, h, x, y = F.col("w"), F.col("h"), F.col("x"), F.col("y")
    return faces.select(
        "face_id", "image_id",
        x.alias("eye_x"), y.alias("eye_y"), w.alias("eye_w"), ((h * 4) / 7).cast("int").alias("eye_h"),
        (x + (w / 8).cast("int")).cast("int").alias("mouth_x"),
        (y + (h / 2).cast("int")).cast("int").alias("mouth_y"),
        ((w * 3) / 4).cast("int").alias("mouth_w"), (h / 2).cast("int").alias("mouth_h"))


def face_regions(detections: DataFrame) -> DataFrame:
    """Eye region ``(x, y, w, h/1.75)`` and mouth region ``(x+w/8, y+h/2, 3w/4, h/2)`` per face.

    Quotients are truncated; ``h / 1.75`` is computed as ``4h / 7`` so no
    floating-point rounding can move a value across an integer.
    """
    faces, _ = faces_and_parts(detections)
    return _regions(faces)


def _part_counts(detections: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    faces, parts = faces_and_parts(detections)
    counts = parts.groupBy("face_id").agg(*[
        F.count(F.when(F.col("detector") == d, F.lit(1))).cast("int").alias(f"n_{d}")
        for d in PART_DETECTORS])
    return faces, parts, counts


def wink_verdict(detections: DataFrame, quirk: bool = True) -> DataFrame:
    """Whether each face winks, from up to three eye-detector passes.

    final_count is the large-eye pass when the first pass found no eye, the
    glasses pass when it found two, otherwise the first pass (one less for an eye
    region of exactly 100 by 57 when ``quirk`` is on).  A wink is exactly one eye.
    """
    faces, _, counts = _part_counts(detections)
    regions = _regions(faces).select("face_id", "image_id", "eye_w", "eye_h")
    rows = regions.join(counts, "face_id", "left")
    n_eye = F.coalesce(F.col("n_eye"), F.lit(0))
    n_large = F.coalesce(F.col("n_eye_large"), F.lit(0))
    n_glasses = F.coalesce(F.col("n_eye_glasses"), F.lit(0))
    quirky = (F.col("eye_w") == WINK_QUIRK_REGION[0]) & (F.col("eye_h") == WINK_QUIRK_REGION[1])
    first = F.when(F.lit(quirk) & quirky, n_eye - 1).otherwise(n_eye)
    final = F.when(n_eye == 0, n_large).when(n_eye == 2, n_glasses).otherwise(first)
    return rows.select("face_id", "image_id", n_eye.cast("int").alias("n_eye"),
                       n_large.cast("int").alias("n_eye_large"),
                       n_glasses.cast("int").alias("n_eye_glasses"),
                       final.cast("int").alias("final_count"), (final == 1).alias("wink"))


def silence_verdict(detections: DataFrame, ratio: float = OPEN_MOUTH_RATIO) -> DataFrame:
    """Whether each face's mouth is closed: no mouth part taller than ``ratio`` of its region.

    The height ratio is rounded to single precision before the comparison, so a
    ratio of exactly 17/50 counts as above 0.34.  A face with no mouth is silent.
    """
    faces, parts = faces_and_parts(detections)
    region_h = faces.select("face_id", "image_id", (F.col("h") / 2).cast("int").alias("_r"))
    mouths = parts.where(F.col("detector") == "mouth").select("face_id", "ph")
    rows = region_h.join(mouths, "face_id", "left")
    r = F.try_divide(F.col("ph").cast("double"), F.col("_r").cast("double")).cast("float").cast("double")
    is_open = F.coalesce(r > F.lit(ratio), F.lit(False))
    agg = rows.groupBy("face_id", "image_id").agg(
        F.count("ph").cast("int").alias("n_mouths"),
        F.count(F.when(is_open, F.lit(1))).alias("_open"))
    return agg.select("face_id", "image_id", "n_mouths", (F.col("_open") == 0).alias("silent"))


def detection_totals(winks: DataFrame, silences: DataFrame) -> DataFrame:
    """Faces, winking faces and silent faces per photo, plus a total row (image_id null)."""
    v = winks.select("face_id", "image_id", "wink").join(
        silences.select("face_id", "silent"), "face_id", "inner")
    agg = v.rollup("image_id").agg(
        F.count(F.lit(1)).alias("n_faces"),
        F.count(F.when(F.col("wink"), F.lit(1))).alias("n_winks"),
        F.count(F.when(F.col("silent"), F.lit(1))).alias("n_silent"),
        F.grouping("image_id").alias("_g"))
    return agg.select("image_id", "n_faces", "n_winks", "n_silent")
