"""Copies of whole files, repeatable promotions, and inventories with odd rows."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from lensfold.functions.names import image_number
from lensfold.operators.ordering import with_neighbour
from lensfold.operators.splits import unpublished_raw_files
from lensfold.sinks.objects import copy_objects
from lensfold.sinks.tables import new_log_rows

OBJECT = "dataset string, key string, length long, modified_at timestamp, etag string, content binary"
NOON = dt.datetime(2026, 1, 1, 12)


def obj(key, length=5, etag="a", dataset="d"):
    return (dataset, key, length, NOON, etag, None)


def test_whole_files_are_copied_and_a_missing_one_fails_alone(spark):
    top = tempfile.mkdtemp(prefix="run-")
    data = os.urandom(9_000)
    with open(f"{top}/good (1) é.jpg", "wb") as f:
        f.write(data)
    plan = spark.createDataFrame([("d", "x/1.jpg", f"{top}/good (1) é.jpg"), ("d", "x/2.jpg", f"{top}/gone.jpg")],
                                 "dataset string, key string, source_path string")
    rows = {r.key: r for r in copy_objects(plan, f"{top}/store").collect()}
    assert (rows["x/1.jpg"].status, rows["x/1.jpg"].bytes) == ("copied", 9_000)
    assert rows["x/2.jpg"].status == "failed" and rows["x/2.jpg"].error
    with open(f"{top}/store/d/x/1.jpg", "rb") as f:
        assert f.read() == data
    assert os.listdir(f"{top}/store/d/x") == ["1.jpg"]


def test_neighbours_carry_their_columns_over_bucket_edges(spark):
    rows = [(k, t, t * 10 + k) for k in (1, 2) for t in range(0, 23, 1 + k)]
    df = spark.createDataFrame(rows, "k int, t int, value int")
    for following in (True, False):
        got = {(r.k, r.t): (r.n_t, r.n_value) for r in with_neighbour(
            df, ["k"], "t", F.floor(F.col("t") / 4), ["value"], prefix="n_", following=following).collect()}
        for k in (1, 2):
            own = sorted((t, v) for a, t, v in rows if a == k)
            beside = own[1:] + [(None, None)] if following else [(None, None)] + own[:-1]
            assert [got[k, t] for t, _ in own] == beside


def test_a_promoted_folder_becomes_the_newest_log_row_again(spark):
    log = spark.createDataFrame([(1, "d", "version_3/", NOON), (2, "d", "odd", NOON)],
                                "id long, dataset string, path string, created_at timestamp")
    again = log.where("id = 1").select("dataset", "path")
    assert new_log_rows(log, again, "2026-01-02 00:00:00").count() == 0
    assert new_log_rows(log, again, "2026-01-02 00:00:00", repeat=True).first().id == 3


def test_keys_without_a_folder_do_not_stop_the_search_for_unpublished_files(spark):
    raw = spark.createDataFrame([("/r/d/good/good (1).jpg", "d", "good", "good (1).jpg", 5, NOON, b"x")],
                                "path string, dataset string, class_name string, file_name string, length long, "
                                "modified_at timestamp, content binary")
    landing = spark.createDataFrame([obj("split_ver_notes.txt")], OBJECT)
    assert unpublished_raw_files(raw, landing).count() == 1


def test_a_line_break_is_no_part_of_a_number(spark):
    df = spark.createDataFrame([("good (12\n).jpg",), ("good (12).jpg",)], "n string")
    assert [r[0] for r in df.select(image_number("n")).collect()] == [None, 12]
