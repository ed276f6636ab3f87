"""Unreadable images leave both stores, and the documents follow."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile
from collections import Counter

import pytest

from lensfold.functions.images import probe_header
from lensfold.plans.jobs import image_recall_job
from lensfold.plans.recall import recall_images
from lensfold.sources.files import OBJECT_SCHEMA
from lensfold.sources.tables import read_table

NOON = dt.datetime(2026, 1, 1, 12)
AS_OF = "2026-02-01 00:00:00"
# Made up for the tests: a readable header, and contents that are damaged on purpose.
GOOD = bytes.fromhex("FFD8FFC00011080020004003012200021101031101")
CUT, LONG = GOOD[:6], bytes.fromhex("FFD8FFE1FFFF") + bytes(1018)


def obj(key, content=GOOD, dataset="a", length=21):
    return (dataset, key, length, NOON, "e", content)


def test_unreadable_images_leave_both_stores(spark):
    root = tempfile.mkdtemp(prefix="run-")
    name = "{}/good/good_0000000{}.jpg"
    landing = [obj(f"split_ver_1/{name.format('train', 1)}", b""), obj(f"split_ver_1/{name.format('train', 2)}"), obj("other/x.jpg", b""),
               obj("split_ver_1.jpg", b"")]
    serving = [obj(f"version_1/{name.format('train', i)}", c, length=n) for i, (c, n) in enumerate(
        [(GOOD, 21), (b"", 0), (CUT, 9), (LONG, 9_000), (None, 5), (b"text", 4), (b"\xff\xd8\x00", 3)])]
    serving += [serving[1], serving[2], obj(f"version_1/{name.format('test', 8)}"), obj("version_1/notes.txt", b""), obj("version_1/x.JPG", b""),
                obj(f"version_12/{name.format('test', 1)}", b""), obj(f"version_2/{name.format('test', 1)}"), obj("version_x/y.jpg", b"", "b", 7)]
    landing, serving = spark.createDataFrame(landing, OBJECT_SCHEMA), spark.createDataFrame(serving, OBJECT_SCHEMA)
    run = lambda n, a, b: recall_images(a, b, f"{root}/{n}/quarantine", f"{root}/{n}/serving", f"{root}/{n}/scratch", AS_OF, inventory_bytes=True)
    first = run(1, landing, serving)
    assert sorted(map(tuple, first.report.collect())) == [
        ("landing", "a", "split_ver_1/", 1, 21, None, None), ("serving", "a", "version_1/", 4, 16, 3, 1),
        ("serving", "a", "version_12/", 1, 21, 0, 0), ("serving", "b", "version_x/", 1, 7, 0, 0)]
    assert Counter(r.reason for r in first.quarantine.collect()) == {"empty": 4, "truncated": 1, "unknown": 1, "invalid": 1}
    with open(f"{root}/1/quarantine/serving/a/version_1/{name.format('train', 5)}", "rb") as f:
        assert f.read() == b"text"
    with open(f"{root}/1/serving/a/version_1/train/train.json", encoding="utf-8") as f:
        assert [r["FilePath"][-5] for r in json.load(f)["annotation"]["data"]] == ["0", "3", "4"]
    assert not os.path.exists(f"{root}/1/serving/a/version_2")
    assert first.landing.count() == 3
    assert run(2, first.landing, first.serving).report.count() == 0


def test_images_that_cannot_be_copied_stay(spark):
    root = tempfile.mkdtemp(prefix="run-")
    os.makedirs(f"{root}/serving/a/version_1")
    with open(f"{root}/serving/a/version_1/there.jpg", "wb") as f:
        f.write(b"text and more")
    serving = spark.createDataFrame([obj(f"version_1/{n}.jpg", b"text") for n in ("there", "lost")], OBJECT_SCHEMA)
    done = recall_images(serving.limit(0), serving, f"{root}/quarantine", f"{root}/serving", f"{root}/scratch", AS_OF, landing_root=f"{root}/landing")
    assert [r.removed for r in done.report.collect()] == [1]
    assert {r.key: r.error is None for r in done.quarantine.collect()} == {"version_1/there.jpg": True, "version_1/lost.jpg": False}
    assert "version_1/lost.jpg" in {r.key for r in done.serving.collect()}
    with open(f"{root}/quarantine/serving/a/version_1/there.jpg", "rb") as f:
        assert f.read() == b"text and more"


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_recall_equals_brute_force(spark, request, which):
    base, expected = request.getfixturevalue(which), {}
    for store, prefix in (("landing", "split_ver_"), ("serving", "version_")):
        seen = {(r.dataset, r.key): r for r in read_table(spark, base, f"{store}_objects").where("key LIKE '%.jpg' AND content IS NOT NULL").collect()}
        for (dataset, key), r in seen.items():
            status = probe_header(bytes(r.content))[3]
            if "/" in key and key.startswith(prefix) and status != "ok" and (status != "truncated" or len(r.content) < 1024):
                n, size = expected.get((store, dataset, key.split("/")[0] + "/"), (0, 0))
                expected[store, dataset, key.split("/")[0] + "/"] = (n + 1, size + r.length)
    got = image_recall_job(spark, base).collect()
    assert expected and {(r.store, r.dataset, r.folder): (r.removed, r.bytes) for r in got} == expected
