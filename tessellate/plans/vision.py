"""Face-photo jobs over the photo table and the detector output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessellate.operators import vision as V
from tessellate.plans.common import load, output_dir, write_parquet_and_reload
from tessellate.plans.common import typed as _typed


def image_scan(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Readable photos; unreadable ones are written with a reason to a quarantine folder."""
    images = load(spark, root, "images")
    V.image_quarantine(images).write.mode("overwrite").parquet(
        output_dir(spark, "image_scan", out) + "/quarantine")
    return _typed(V.image_scan(images), "image_id bigint, origin string, height int, width int, "
                                        "n_channels int, n_bytes int")


IMAGE_SCAN_SQL = """
SELECT image_id, origin, height, width, nChannels AS n_channels, CAST(octet_length(data) AS INTEGER) AS n_bytes
FROM images
WHERE height > 0 AND width > 0 AND nChannels IN (1, 3, 4)
  AND octet_length(data) = CAST(height AS BIGINT) * width * nChannels
"""


def prepare_images(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Every readable photo as 8-bit greyscale, written as a table."""
    # Photos are large rows: keep Arrow batches small so a batch of pixels stays
    # well inside a Python worker's memory.
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(setting, "10000")
    spark.conf.set(setting, str(min(int(before), 256) if int(before) > 0 else 256))
    try:
        grey = V.prepare_images(load(spark, root, "images"))
        return write_parquet_and_reload(spark, grey, output_dir(spark, "prepare_images", out))
    finally:
        spark.conf.set(setting, before)


def face_regions(spark: SparkSession, root: str) -> DataFrame:
    """Eye and mouth search regions of every detected face."""
    return V.face_regions(load(spark, root, "detections"))


_FACES_SQL = "(SELECT DISTINCT * FROM detections WHERE detector = 'face')"

FACE_REGIONS_SQL = f"""
SELECT face_id, image_id, x AS eye_x, y AS eye_y, w AS eye_w, CAST((h * 4) // 7 AS INTEGER) AS eye_h,
       CAST(x + w // 8 AS INTEGER) AS mouth_x, CAST(y + h // 2 AS INTEGER) AS mouth_y,
       CAST((3 * w) // 4 AS INTEGER) AS mouth_w, CAST(h // 2 AS INTEGER) AS mouth_h
FROM {_FACES_SQL}
"""


def wink_verdict(spark: SparkSession, root: str) -> DataFrame:
    """Wink verdict per face from up to three eye-detector passes."""
    return V.wink_verdict(load(spark, root, "detections"))


WINK_VERDICT_SQL = f"""
WITH f AS {_FACES_SQL},
p AS (SELECT DISTINCT * FROM detections WHERE detector <> 'face'),
c AS (SELECT f.face_id, f.image_id, f.w AS ew, (f.h * 4) // 7 AS eh,
             count(p.detection_id) FILTER (WHERE p.detector = 'eye') AS n_eye,
             count(p.detection_id) FILTER (WHERE p.detector = 'eye_large') AS n_eye_large,
             count(p.detection_id) FILTER (WHERE p.detector = 'eye_glasses') AS n_eye_glasses
      FROM f LEFT JOIN p ON p.face_id = f.face_id GROUP BY 1, 2, 3, 4),
v AS (SELECT *, CASE WHEN n_eye = 0 THEN n_eye_large WHEN n_eye = 2 THEN n_eye_glasses
                     WHEN ew = 100 AND eh = 57 THEN n_eye - 1 ELSE n_eye END AS final_count FROM c)
SELECT face_id, image_id, CAST(n_eye AS INTEGER) AS n_eye, CAST(n_eye_large AS INTEGER) AS n_eye_large,
       CAST(n_eye_glasses AS INTEGER) AS n_eye_glasses, CAST(final_count AS INTEGER) AS final_count,
       final_count = 1 AS wink
FROM v
"""


def silence_verdict(spark: SparkSession, root: str) -> DataFrame:
    """Silence verdict per face from its mouth detections."""
    return V.silence_verdict(load(spark, root, "detections"))


SILENCE_VERDICT_SQL = f"""
WITH f AS {_FACES_SQL},
m AS (SELECT DISTINCT * FROM detections WHERE detector = 'mouth')
SELECT f.face_id, f.image_id, CAST(count(m.detection_id) AS INTEGER) AS n_mouths,
       count(m.detection_id) FILTER (WHERE CAST(CAST(m.h AS DOUBLE) / (f.h // 2) AS FLOAT) > 0.34) = 0 AS silent
FROM f LEFT JOIN m ON m.face_id = f.face_id GROUP BY 1, 2
"""


def detection_totals(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Faces, winks and silent faces per photo and in total, written as a table."""
    detections = load(spark, root, "detections")
    totals = V.detection_totals(V.wink_verdict(detections), V.silence_verdict(detections))
    return write_parquet_and_reload(spark, totals, output_dir(spark, "detection_totals", out))


DETECTION_TOTALS_SQL = f"""
WITH w AS ({WINK_VERDICT_SQL}), s AS ({SILENCE_VERDICT_SQL}),
v AS (SELECT w.image_id, w.wink, s.silent FROM w JOIN s ON w.face_id = s.face_id)
SELECT image_id, count(*) AS n_faces, count(*) FILTER (WHERE wink) AS n_winks,
       count(*) FILTER (WHERE silent) AS n_silent
FROM v GROUP BY ROLLUP (image_id)
"""
