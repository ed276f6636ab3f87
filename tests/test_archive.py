"""The archive of served versions: stored once, restored exactly."""

from __future__ import annotations

import datetime as dt
import tempfile

from lensfold.plans.archive import VersionArchive
from lensfold.sources.files import OBJECT_SCHEMA
from lensfold.sources.tables import read_table

NOON = dt.datetime(2026, 1, 1, 12)


def rows_of(df):
    return sorted((tuple(r) for r in df.select("dataset", "key", "length", "modified_at", "etag", "content").collect()), key=repr)


def test_versions_are_restored_from_the_archive_alone(spark, sf001):
    serving = read_table(spark, sf001, "serving_objects")
    archive = VersionArchive(spark, tempfile.mkdtemp(prefix="run-"))
    manifest = archive.store(serving, "first")
    served = serving.where("startswith(key, 'version_') AND contains(key, '/')").distinct()
    assert rows_of(archive.restore("first")) == rows_of(served)
    assert rows_of(archive.restore("first", "version_2/")) == rows_of(served.where("startswith(key, 'version_2/')"))
    stored = archive.contents().count()
    assert stored == manifest.select("dataset", "stored_as").distinct().count() < manifest.count()
    assert sorted(map(tuple, archive.store(serving, "second").collect())) == sorted(map(tuple, manifest.collect()))
    assert archive.contents().count() == stored


def test_null_and_empty_contents_and_datasets_stay_apart(spark):
    # Made-up objects: (dataset, key, length, etag, content).
    objects = [("a", "version_1/x", 3, "e", None), ("a", "version_1/y", 3, "e", b""), ("a", "version_2/x", 3, "e", None),
               ("a", "version_1/z", 4, "e", None), ("b", "version_1/x", 3, "e", None), ("a", "version_1/", 0, "f", None),
               ("a", "other/x", 3, "e", None), ("a", "version_9", 3, "e", None), ("a", "version_2/x", 3, "e", None)]
    serving = spark.createDataFrame([(d, k, n, NOON, e, c) for d, k, n, e, c in objects], OBJECT_SCHEMA)
    archive = VersionArchive(spark, tempfile.mkdtemp(prefix="run-"))
    got = {(r.dataset, r.key): r.stored_as for r in archive.store(serving, "one").collect()}
    assert got == {("a", "version_1/x"): "version_1/x", ("a", "version_2/x"): "version_1/x", ("a", "version_1/y"): "version_1/y",
                   ("a", "version_1/z"): "version_1/z", ("b", "version_1/x"): "version_1/x", ("a", "version_1/"): "version_1/"}
    assert rows_of(archive.restore("one")) == rows_of(serving.where("key LIKE 'version%/%'").distinct())
    # A version that comes later adds only what is new, and earlier manifests stay whole.
    archive.store(spark.createDataFrame([("a", "version_0/x", 3, NOON, "e", None), ("a", "version_0/new", 1, NOON, "e", b"1")], OBJECT_SCHEMA), "two")
    assert archive.contents().count() == 6 and archive.restore("one").count() == 6 and archive.restore("two").count() == 2
    assert VersionArchive(spark, tempfile.mkdtemp(prefix="run-")).store(serving.limit(0), "none").count() == 0
