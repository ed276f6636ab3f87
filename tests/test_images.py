"""Reading pixel sizes from leading bytes, including real JPEGs from the JVM."""

from __future__ import annotations

import struct

from lensfold.functions.images import with_image_probe
from lensfold.sources.files import scan_store


def probe(spark, blobs):
    df = spark.createDataFrame([(i, b) for i, b in enumerate(blobs)], "i int, content binary")
    rows = with_image_probe(df).orderBy("i").collect()
    return [None if r.probe is None else (r.probe.format, r.probe.width, r.probe.height, r.probe.status)
            for r in rows]


def segment(marker: int, body: bytes) -> bytes:
    return bytes([0xFF, marker]) + struct.pack(">H", len(body) + 2) + body


def frame(marker: int, w: int, h: int) -> bytes:
    return segment(marker, bytes([8]) + struct.pack(">HH", h, w) + b"\x03\x01\x22\x00\x02\x11\x01\x03\x11\x01")


JFIF = segment(0xE0, b"JFIF\x00\x01\x01\x00\x00\x01\x00\x01\x00\x00")
SOI = b"\xff\xd8"


def test_jpeg_cases(spark):
    thumb = SOI + frame(0xC0, 16, 8) + b"\xff\xd9"
    cases = [
        SOI + JFIF + frame(0xC0, 640, 480),                                # baseline
        SOI + JFIF + frame(0xC2, 321, 123),                                # progressive
        SOI + segment(0xE1, b"Exif\x00\x00" + thumb) + frame(0xC0, 4000, 3000),  # preview inside APP1
        SOI + JFIF + b"\xff\xff\xff" + frame(0xC1, 10, 20),                # fill bytes before a marker
        SOI + JFIF + b"\xff\xd0" + frame(0xC0, 7, 9),                      # marker without length
        SOI + segment(0xC4, b"\x00" * 20) + frame(0xC3, 5, 6),             # C4 is a table, not a frame
        SOI + JFIF + frame(0xC0, 640, 480)[:6],                            # frame cut short
        SOI + JFIF[:5],                                                    # segment cut short
        SOI + segment(0xE0, b"\x00" * 2000)[:1024],                        # frame past the captured bytes
        SOI + JFIF + b"\x12\x34",                                          # garbage where a marker is due
        SOI + JFIF + b"\xff\xda\x00\x02",                                  # scan before any frame
        SOI + b"\xff\xd9",                                                 # end before any frame
        b"<html>not found</html>",                                        # an error page
        b"",
        SOI,
    ]
    assert probe(spark, cases) == [
        ("jpeg", 640, 480, "ok"), ("jpeg", 321, 123, "ok"), ("jpeg", 4000, 3000, "ok"),
        ("jpeg", 10, 20, "ok"), ("jpeg", 7, 9, "ok"), ("jpeg", 5, 6, "ok"),
        ("jpeg", None, None, "truncated"), ("jpeg", None, None, "truncated"),
        ("jpeg", None, None, "truncated"), ("jpeg", None, None, "invalid"),
        ("jpeg", None, None, "invalid"), ("jpeg", None, None, "invalid"),
        (None, None, None, "unknown"), (None, None, None, "empty"), ("jpeg", None, None, "truncated"),
    ]


def test_png_and_null(spark):
    png = b"\x89PNG\r\n\x1a\n" + struct.pack(">I", 13) + b"IHDR" + struct.pack(">II", 800, 600) + b"\x08\x02\x00\x00\x00"
    assert probe(spark, [png, png[:20], None]) == [("png", 800, 600, "ok"), ("png", None, None, "truncated"), None]


def test_many_segments_fall_back_to_the_long_walk(spark):
    many = SOI + b"".join(segment(0xE2, b"x" * 3) for _ in range(60)) + frame(0xC0, 99, 77)
    assert probe(spark, [many]) == [("jpeg", 99, 77, "ok")]


def test_frames_behind_long_segments_are_found_in_live_stores(spark, tmp_path):
    long = segment(0xE1, b"x" * 60_000)
    files = {"far": SOI + JFIF + long + segment(0xE2, b"y" * 50_000) + frame(0xC2, 4000, 3000) + b"z" * 9_000,
             "cut": SOI + long[:30_000], "bad": SOI + long + b"\x12\x34" * 50, "near": SOI + frame(0xC0, 8, 9), "none": b""}
    folder = tmp_path / "d" / "version_1"
    folder.mkdir(parents=True)
    for name, data in files.items():
        (folder / name).write_bytes(data)
    found = with_image_probe(scan_store(spark, str(tmp_path), scratch=str(tmp_path / "scratch")))
    got = {r.key.split("/")[-1]: (r.length, r.probe.width, r.probe.height, r.probe.status) for r in found.collect()}
    assert got == {"far": (len(files["far"]), 4000, 3000, "ok"), "cut": (30_002, None, None, "truncated"),
                   "bad": (len(files["bad"]), None, None, "invalid"), "near": (21, 8, 9, "ok"), "none": (0, None, None, "empty")}


def test_real_jpeg_from_the_jvm(spark):
    jvm = spark.sparkContext._jvm
    img = jvm.java.awt.image.BufferedImage(123, 45, 1)
    out = jvm.java.io.ByteArrayOutputStream()
    assert jvm.javax.imageio.ImageIO.write(img, "jpg", out)
    data = bytes(out.toByteArray())
    assert probe(spark, [data, data[:1024]]) == [("jpeg", 123, 45, "ok"), ("jpeg", 123, 45, "ok")]


def test_sql_walk_agrees_with_python_walk(spark, sf001):
    from pyspark.sql import functions as F

    from lensfold.functions.images import with_image_probe_sql
    from lensfold.sources.tables import read_table
    raw = read_table(spark, sf001, "raw_images").select("path", "content")
    serving = read_table(spark, sf001, "serving_objects").select(F.col("key").alias("path"), "content")
    both = raw.unionByName(serving)
    a = with_image_probe(both).select("path", "probe")
    b = with_image_probe_sql(both).select("path", "probe")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
