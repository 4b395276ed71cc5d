import numpy as np
import pytest

from tessellate.operators import vision as V
from tessellate.plans import vision as jobs

from helpers import assert_matches_sql

DDL = "detection_id long, image_id long, face_id long, detector string, x int, y int, w int, h int"


def face(i, w=100, h=100):
    return (i * 100, i, i * 100, "face", 0, 0, w, h)


def part(i, k, detector, h=10):
    return (i * 100 + k, i, i * 100, detector, 1, 1, 10, h)


def test_regions_example(spark):
    got = V.face_regions(spark.createDataFrame([face(1)], DDL)).first()
    assert (got.eye_x, got.eye_y, got.eye_w, got.eye_h) == (0, 0, 100, 57)
    assert (got.mouth_x, got.mouth_y, got.mouth_w, got.mouth_h) == (12, 50, 75, 50)


def test_wink_counts(spark):
    rows = [face(1, h=110), part(1, 1, "eye"),
            face(2, h=110), part(2, 1, "eye_large"),
            face(3, h=110), part(3, 1, "eye"), part(3, 2, "eye"), part(3, 3, "eye_glasses"),
            face(4, h=110), part(4, 1, "eye"), part(4, 2, "eye"), part(4, 3, "eye_glasses"),
            part(4, 4, "eye_glasses"),
            face(5), part(5, 1, "eye"),
            face(6), part(6, 1, "eye"), part(6, 2, "eye"), part(6, 3, "eye"),
            (999, 9, 12345, "eye", 0, 0, 1, 1)]
    got = {r.image_id: r.wink for r in V.wink_verdict(spark.createDataFrame(rows, DDL)).collect()}
    assert got == {1: True, 2: True, 3: True, 4: False, 5: False, 6: False}


def test_silence_threshold(spark):
    rows = [face(1), face(2), part(2, 1, "mouth", 16), face(3), part(3, 1, "mouth", 17)]
    got = {r.image_id: (r.n_mouths, r.silent) for r in V.silence_verdict(spark.createDataFrame(rows, DDL)).collect()}
    assert got == {1: (0, True), 2: (1, True), 3: (1, False)}


def test_totals_row(spark):
    rows = [face(1), part(1, 1, "eye"), face(2), part(2, 1, "mouth", 40)]
    d = spark.createDataFrame(rows, DDL)
    got = {r.image_id: (r.n_faces, r.n_winks, r.n_silent)
           for r in V.detection_totals(V.wink_verdict(d), V.silence_verdict(d)).collect()}
    assert got == {1: (1, 0, 1), 2: (1, 0, 0), None: (2, 0, 1)}


def test_greyscale(spark):
    h, w = 2, 3
    bgr = np.arange(h * w * 3, dtype=np.uint8).reshape(h * w, 3)
    grey_in = bytes(range(6))
    df = spark.createDataFrame([(1, "f1", h, w, 3, 16, bytes(bgr.tobytes())), (2, "f2", h, w, 1, 0, grey_in),
                                (3, "f3", h, w, 3, 16, b"\x00")],
                               "image_id long, origin string, height int, width int, nChannels int, mode int, data binary")
    got = {r.image_id: bytes(r.grey) for r in V.prepare_images(df).collect()}
    assert set(got) == {1, 2}
    assert got[2] == grey_in
    expected = np.round(0.299 * bgr[:, 2] + 0.587 * bgr[:, 1] + 0.114 * bgr[:, 0])
    assert np.max(np.abs(np.frombuffer(got[1], np.uint8).astype(int) - expected)) <= 1


@pytest.mark.parametrize("name", ["image_scan", "face_regions", "wink_verdict", "silence_verdict",
                                  "detection_totals"])
def test_job_matches_sql(spark, sf001, name):
    assert_matches_sql(getattr(jobs, name)(spark, sf001), sf001, getattr(jobs, name.upper() + "_SQL"))


def _bmp(width, height, pixels):
    """A 24-bit BMP file made up for the test (rows bottom-up, padded to 4 bytes)."""
    import struct

    row = (3 * width + 3) // 4 * 4
    body = b"".join(bytes(pixels[y * width * 3:(y + 1) * width * 3]).ljust(row, b"\0")
                    for y in reversed(range(height)))
    header = struct.pack("<2sIHHI", b"BM", 54 + len(body), 0, 0, 54)
    info = struct.pack("<IiiHHIIiiII", 40, width, height, 1, 24, 0, len(body), 2835, 2835, 0, 0)
    return header + info + body


def test_image_folder_scan(spark):
    import os
    import tempfile

    from tessellate.sources.images import image_folder_scan

    folder = tempfile.mkdtemp()
    with open(os.path.join(folder, "a.bmp"), "wb") as fh:
        fh.write(_bmp(2, 2, list(range(12))))
    with open(os.path.join(folder, "broken.bmp"), "wb") as fh:
        fh.write(b"not an image")
    rows = image_folder_scan(spark, folder).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r.height, r.width, r.nChannels) == (2, 2, 3)
    assert len(r.data) == 12
    grey = V.prepare_images(image_folder_scan(spark, folder)).collect()
    assert len(grey) == 1 and len(grey[0].grey) == 4


def test_equalised_greyscale_spans_the_range(spark):
    h, w = 4, 4
    grey_in = bytes([100 + (i % 3) for i in range(16)])
    df = spark.createDataFrame([(1, "f", h, w, 1, 0, grey_in)],
                               "image_id long, origin string, height int, width int, nChannels int, mode int, data binary")
    out = np.frombuffer(V.prepare_images(df, equalise=True).first().grey, np.uint8)
    assert out.min() == 0 and out.max() == 255
    assert list(np.argsort(out, kind="stable")) == list(np.argsort(np.frombuffer(grey_in, np.uint8), kind="stable"))


def test_prepare_images_job_on_real_photos(spark, sf001):
    import os

    import pyarrow.parquet as pq

    photos = pq.read_table(os.path.join(sf001, "images.parquet")).to_pylist()
    readable = {p["image_id"]: p for p in photos
                if p["height"] > 0 and p["width"] > 0 and p["nChannels"] in (1, 3, 4)
                and len(p["data"]) == p["height"] * p["width"] * p["nChannels"]}
    got = {r.image_id: bytes(r.grey) for r in V.prepare_images(jobs.load(spark, sf001, "images")).collect()}
    assert set(got) == set(readable)
    for image_id, p in readable.items():
        grey = np.frombuffer(got[image_id], np.uint8).astype(int)
        if p["nChannels"] == 1:
            assert got[image_id] == p["data"]
            continue
        px = np.frombuffer(p["data"], np.uint8).reshape(-1, p["nChannels"]).astype(float)
        expected = np.round(0.299 * px[:, 2] + 0.587 * px[:, 1] + 0.114 * px[:, 0])
        assert np.max(np.abs(grey - expected)) <= 1
