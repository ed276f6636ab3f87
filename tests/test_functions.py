"""Scalar rules: sizes, times, version numbers, renames and file names."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lensfold.functions import (
    human_size,
    image_number,
    landing_version,
    local_time_text,
    normalized_name,
    replace_first,
    serving_folder_for,
    serving_version,
    strip_trailing_slashes,
    utc_floor,
    utc_month,
)
from lensfold.functions.sizes import SIZE_UNITS


def one_col(spark, values, typ, expr):
    df = spark.createDataFrame([(v,) for v in values], f"x {typ}")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def python_size(n: int) -> str:
    """The display rule in plain Python: integer unit thresholds, round() on the double."""
    if n == 0:
        return "0B"
    i = max(k for k in range(len(SIZE_UNITS)) if n >= 1024 ** k)
    return f"{round(n / 1024 ** i, 2)} {SIZE_UNITS[i]}"


def test_human_size_examples(spark):
    got = one_col(spark, [0, 512, 1024, 1152, 1048575, 3221225472, None], "long", human_size)
    assert got == ["0B", "512.0 B", "1.0 KB", "1.12 KB", "1024.0 KB", "3.0 GB", None]


@settings(max_examples=1, deadline=None)
@given(st.lists(st.one_of(st.integers(0, 5000), st.integers(0, 2 ** 53 - 1),
                          st.integers(1000, 1 << 21)), min_size=300, max_size=300))
def test_human_size_matches_python(spark, values):
    assert one_col(spark, values, "long", human_size) == [python_size(v) for v in values]


def test_human_size_every_kilobyte_tie(spark):
    # Every size from 1 KB to 1 MB in steps that hit exact halves of a hundredth.
    values = list(range(1024, 1 << 20, 1279)) + [1152, 1024 * 1024 - 1, 5 * 1024 ** 3 + 5 * 1024 ** 2]
    assert one_col(spark, values, "long", human_size) == [python_size(v) for v in values]


def test_local_time_in_seoul(spark):
    t = dt.datetime(2024, 9, 19, 15, 30, 59)
    assert one_col(spark, [t], "timestamp", local_time_text) == ["2024-09-20-00:30"]


def test_utc_buckets(spark):
    t = dt.datetime(2024, 9, 30, 23, 59, 30)
    assert one_col(spark, [t], "timestamp", lambda c: utc_floor(c, 3600)) == [dt.datetime(2024, 9, 30, 23, 0)]
    assert one_col(spark, [t], "timestamp", utc_month) == [dt.date(2024, 9, 1)]


def test_version_numbers(spark):
    assert one_col(spark, ["split_ver_12/", "split_ver_007", "split_ver_2_old/", "x/split_ver_3", None],
                   "string", landing_version) == [12, 7, None, 3, None]
    assert one_col(spark, ["version_3/", "version_3", "version_012/", "/version3", "Version_2/",
                           "version_3//", None], "string", serving_version) == [3, 3, 12, None, None, None, None]


def test_serving_folder_names(spark):
    assert one_col(spark, ["split_ver_007/", "split_ver_2_old/", "misc/"], "string",
                   serving_folder_for) == ["version_007/", "version_2/", "misc/"]
    assert one_col(spark, ["version_1///", "version_1", "/"], "string", strip_trailing_slashes) == [
        "version_1", "version_1", ""]


def test_replace_first_only(spark):
    df = spark.createDataFrame([("split_ver_1/a/split_ver_1/x.jpg", "split_ver_1/", "version_1/"),
                                ("other/x.jpg", "split_ver_1/", "version_1/")], "k string, o string, n string")
    got = [r[0] for r in df.select(replace_first("k", "o", "n")).collect()]
    assert got == ["version_1/a/split_ver_1/x.jpg", "other/x.jpg"]


def test_image_numbers_and_names(spark):
    names = ["good (1).jpg", "a (2) (30).jpg", "123456789.jpg", "good.jpg", "good ( 12 ).jpg",
             "x (3).png", "defective 사본 (12).jpg", "good (7) (7).jpg", "IMG_4821.jpg",
             "good (0001234567890123456789).jpg", "good (12)).jpg", "good ()).jpg"]
    numbers = one_col(spark, names, "string", image_number)
    assert numbers == [1, 30, 123456789, None, 12, None, 12, 7, None, None, 12, None]
    df = spark.createDataFrame([(n,) for n in [1, 123456789, None]], "n long")
    got = [r[0] for r in df.select(normalized_name(F.lit("good"), F.col("n"))).collect()]
    assert got == ["good_00000001.jpg", "good_123456789.jpg", None]


def test_instants_ignore_the_session_zone(spark):
    from lensfold.functions import instant
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = spark.range(1).select(F.unix_micros(instant("2026-05-01 00:00:00")).alias("u"),
                                    F.unix_micros(instant(dt.datetime(2026, 5, 1, 9, tzinfo=dt.timezone(dt.timedelta(hours=9))))).alias("v")).first()
        assert got.u == got.v == 1777593600 * 1_000_000
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
