"""Promotion, publishing, documents and the daily release, end to end on small stores."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from lensfold.operators.annotate import annotate_versions, annotation_rows
from lensfold.plans.backfill import promotion_backfill
from lensfold.plans.build import publish_version, transfer_summary
from lensfold.plans.promote import CopyFailed, promote_latest, release_cycle
from lensfold.sinks.documents import read_documents, write_documents
from lensfold.sinks.tables import LOG_SCHEMA, OUTBOX_SCHEMA, ParquetTable

T0 = dt.datetime(2026, 3, 1)
AS_OF = "2026-05-01 03:04:05"
OBJ = "dataset string, key string, length long, modified_at timestamp, etag string, content binary"
JPEG = bytes.fromhex("FFD8FFC000110800200040030122000211010311 01".replace(" ", ""))


def scratch():
    return tempfile.mkdtemp(prefix="run-")


def landing(spark):
    """A made-up landing store: two versions of dataset a, one odd folder, one version of b."""
    rows = []
    for v, day in ((1, 1), (2, 5)):
        for split, cls, n in (("train", "good", 3), ("test", "defective", 1)):
            for i in range(n):
                rows.append(("a", f"split_ver_{v}/{split}/{cls}/{cls}_{i:08d}.jpg", 100 + i,
                             T0 + dt.timedelta(days=day), f"e{i}", JPEG))
    rows.append(("a", "split_ver_2/.DS_Store", 6, T0 + dt.timedelta(days=5), "x", b"junk!!"))
    rows.append(("a", "split_ver_2/", 0, T0 + dt.timedelta(days=5), "m", None))
    rows.append(("a", "split_ver_2/train/good/good_00000000.jpg", 100, T0 + dt.timedelta(days=5), "e0", JPEG))
    rows.append(("b", "split_ver_1/train/good/사진_00000001.jpg", 7, T0 + dt.timedelta(days=2), "e", JPEG))
    rows.append(("c", "tmp/run.log", 1, T0, "z", b"x"))
    return spark.createDataFrame(rows, OBJ)


def log_table(spark, root, rows=()):
    t = ParquetTable(spark, f"{root}/folder_log", LOG_SCHEMA)
    return t.create(spark.createDataFrame(list(rows), LOG_SCHEMA))


def test_promote_copies_logs_and_reruns_clean(spark):
    root = scratch()
    log = log_table(spark, root, [(5, "a", "version_1/", T0)])
    land = landing(spark)
    first = promote_latest(land, log, f"{root}/serving", f"{root}/s1", AS_OF, inventory_bytes=True)
    got = {r.dataset: r for r in first.promoted.collect()}
    assert set(got) == {"a", "b"}
    assert (got["a"].source_folder, got["a"].target_folder, got["a"].version) == ("split_ver_2/", "version_2/", 2)
    assert got["a"].objects == 6  # four images, the marker and .DS_Store; the repeated row once
    assert os.path.exists(f"{root}/serving/a/version_2/.DS_Store")
    with open(f"{root}/serving/b/version_1/train/good/사진_00000001.jpg", "rb") as f:
        assert f.read() == JPEG
    logged = {(r.dataset, r.path): r.id for r in log.read().collect()}
    assert logged[("a", "version_2/")] > 5 and logged[("b", "version_1/")] > 5
    second = promote_latest(land, log, f"{root}/serving", f"{root}/s2", AS_OF, inventory_bytes=True)
    assert second.promoted.count() == 0


def test_failed_copy_blocks_the_log_and_raises(spark):
    root = scratch()
    blocked = f"{root}/serving"
    os.makedirs(blocked)
    with open(f"{blocked}/a", "w") as f:  # a file where dataset a's folder must go
        f.write("in the way")
    log = log_table(spark, root)
    with pytest.raises(CopyFailed):
        promote_latest(landing(spark), log, blocked, f"{root}/s", AS_OF, inventory_bytes=True)
    assert {r.dataset for r in log.read().collect()} == {"b"}


def test_documents_round_trip(spark):
    root = scratch()
    serving = spark.createDataFrame([
        ("a", "version_2/train/good/b.jpg", 1152, T0, "e", JPEG),
        ("a", "version_2/train/defective/a.jpg", 0, T0, "e", b"<html>"),
        ("a", "version_2/train/good/test/nested.jpg", 512, T0, "e", None),
        ("a", "version_2/train/good/a.jpg", 1024, T0, "e", JPEG),
        ("a", "version_2/train/good/a.jpg", 1024, T0, "e", JPEG),
        ("a", "version_2/train/good/x.JPG", 1, T0, "e", JPEG),
        ("b", "version_1/test/good/ü.jpg", 2048, T0, "e", JPEG),
    ], OBJ)
    versions = spark.createDataFrame([("a", "version_2/"), ("b", "version_1/"), ("c", "version_9/")],
                                     "dataset string, path string")
    rows = annotation_rows(serving, versions)
    shells = versions.select("dataset", F.col("path").alias("ver_Info")).withColumn(
        "type", F.explode(F.array(F.lit("train"), F.lit("test"))))
    written = write_documents(rows, shells, f"{root}/store", f"{root}/scratch", partitions=3).collect()
    assert len(written) == 6
    texts = {(r.dataset, r.object_key): r.text for r in read_documents(
        spark.createDataFrame(written), f"{root}/store").collect()}
    train = json.loads(texts[("a", "version_2/train/train.json")])
    assert train["ver_Info"] == "version_2/" and train["type"] == "train"
    assert [d["FilePath"] for d in train["annotation"]["data"]] == [
        "version_2/train/good/a.jpg", "version_2/train/good/b.jpg", "version_2/train/good/test/nested.jpg",
        "version_2/train/defective/a.jpg"]
    assert train["annotation"]["data"][1]["Size"] == "1.12 KB"
    assert train["annotation"]["data"][3]["Dimensions"] is None and "Dimensions" in train["annotation"]["data"][3]
    assert json.loads(texts[("c", "version_9/test/test.json")])["annotation"]["data"] == []
    assert "ü" in texts[("b", "version_1/test/test.json")]
    docs = {(r.dataset, r.type): r for r in annotate_versions(serving, versions).collect()}
    assert [d.FilePath for d in docs[("a", "train")].annotation.data] == [
        d["FilePath"] for d in train["annotation"]["data"]]
    assert [d.FilePath for d in docs[("a", "test")].annotation.data] == ["version_2/train/good/test/nested.jpg"]


def test_release_cycle_announces_once(spark):
    root = scratch()
    log = log_table(spark, root, [(5, "a", "version_1/", T0)])
    outbox = ParquetTable(spark, f"{root}/outbox", OUTBOX_SCHEMA)
    serving = spark.createDataFrame([], OBJ)
    events = release_cycle(landing(spark), serving, log, outbox, f"{root}/serving", f"{root}/r1", AS_OF, inventory_bytes=True).collect()
    got = {r.dataset: r for r in events}
    assert set(got) == {"a", "b"} and got["a"].folder_path == "version_2"
    assert got["a"].message.endswith(" 2026-05-01 12:04:05")
    assert os.path.exists(f"{root}/serving/a/version_2/train/train.json")
    payload = json.loads(outbox.read().where("dataset = 'a'").first().payload)
    assert payload == {"event_type": "trigger_action",
                       "client_payload": {"message": got["a"].message, "folder_path": "version_2"}}
    again = release_cycle(landing(spark), serving, log, outbox, f"{root}/serving", f"{root}/r2", AS_OF, inventory_bytes=True)
    assert again.count() == 0


def test_publish_writes_every_object(spark):
    root = scratch()
    rows = [(f"/data/raw/a/good/good ({i}).jpg", "a", "good", f"good ({i}).jpg", 5000 + i, T0, JPEG + bytes([i]))
            for i in range(1, 41)]
    raw = spark.createDataFrame(rows, "path string, dataset string, class_name string, file_name string, "
                                      "length long, modified_at timestamp, content binary")
    pub = publish_version(raw, 2, f"{root}/landing", root, inventory_bytes=True)
    status = pub.status.collect()
    assert len(status) == pub.objects.count() == 20 and all(r.status == "copied" for r in status)
    one = status[0]
    with open(f"{root}/landing/a/{one.key}", "rb") as f:
        assert f.read()[:len(JPEG)] == JPEG
    total = transfer_summary(pub.status).where("dataset IS NULL").first()
    assert total.objects == 20 and total.failed == 0
    assert total.bytes == pub.objects.agg(F.sum("length")).first()[0]


def brute_force_backfill(objects, log_rows, start, end):
    """Day-by-day replay in plain Python."""
    import re
    logged = {}
    for i, d, p, c in sorted(log_rows):
        if c < dt.datetime.combine(start, dt.time()):
            m = re.search(r"version_([0-9]+)/?$", p or "")
            logged[d] = int(m.group(1)) if m else None
    out = []
    day = start
    while day <= end:
        cut = dt.datetime.combine(day, dt.time())
        for d in sorted({o[0] for o in objects}):
            firsts = {}
            for ds, key, mod in objects:
                if ds != d or mod >= cut or not key.startswith("split_ver_") or "/" not in key:
                    continue
                f = key.split("/")[0] + "/"
                if f not in firsts or key < firsts[f][0]:
                    firsts[f] = (key, mod)
            if not firsts:
                continue
            folder = sorted(firsts, key=lambda f: (-firsts[f][1].timestamp(), f))[0]
            m = re.search(r"split_ver_([0-9]+)/?$", folder)
            v = int(m.group(1)) if m else None
            if v is not None and (logged.get(d) is None or v > logged[d]):
                out.append((d, day, folder, v))
                logged[d] = v
        day += dt.timedelta(days=1)
    return sorted(out)


def test_backfill_matches_day_by_day_replay(spark):
    objs = []
    for d, plan in (("a", [(1, 1), (2, 3), (3, 9), (1, 12)]), ("b", [(2, 2), (1, 4), (4, 20)])):
        for v, day in plan:
            for k in range(3):
                objs.append((d, f"split_ver_{v}/train/good/g_{k:08d}.jpg", T0 + dt.timedelta(days=day, hours=k)))
    objs.append(("b", "split_ver_3_old/x.jpg", T0 + dt.timedelta(days=21)))
    logs = [(1, "a", "version_2/", T0 - dt.timedelta(days=1)), (2, "b", "/version3", T0)]
    land = spark.createDataFrame([(d, k, 1, m, "e", None) for d, k, m in objs], OBJ)
    log = spark.createDataFrame(logs, LOG_SCHEMA)
    start, end = dt.date(2026, 3, 1), dt.date(2026, 3, 25)
    got = sorted(tuple(r) for r in promotion_backfill(land, log, start, end).collect())
    assert got == brute_force_backfill(objs, logs, start, end)
    assert got  # the case promotes something


def test_annotate_and_announce(spark, sf001):
    from lensfold.operators.feed import latest_change
    from lensfold.plans.annotate import annotate_and_publish
    from lensfold.sources.tables import read_table
    root = scratch()
    outbox = ParquetTable(spark, f"{root}/outbox", OUTBOX_SCHEMA)
    announced = latest_change(read_table(spark, sf001, "changelog")).select("dataset", "path", "id")
    docs = annotate_and_publish(read_table(spark, sf001, "serving_objects"), announced,
                                f"{root}/serving", f"{root}/run", outbox, AS_OF).collect()
    ann = {r.dataset: r for r in announced.collect()}
    assert len(docs) == 2 * len(ann)
    for d in docs:
        with open(f"{root}/serving/{d.dataset}/{d.ver_Info}{d.type}/{d.type}.json", encoding="utf-8") as f:
            body = json.load(f)
        assert [x["FilePath"] for x in body["annotation"]["data"]] == [x.FilePath for x in d.annotation.data]
    events = {r.dataset: r for r in outbox.read().collect()}
    assert set(events) == set(ann)
    assert all(events[k].log_id == ann[k].id for k in ann)


def test_large_document_spans_many_fragments(spark):
    """One split spread over several tasks is written whole and in order."""
    root = scratch()
    n = 300
    rows = spark.createDataFrame(
        [("a", "version_1/", "train", f"version_1/train/{'good' if i % 3 else 'defective'}/f_{i:05d}.jpg",
          1 if i % 3 else 0, "a", "1.0 KB", "2026-01-01-09:00", None) for i in range(n)],
        "dataset string, ver_Info string, type string, FilePath string, label_value long, Bucket string, "
        "Size string, LastModified string, Dimensions string")
    shells = spark.createDataFrame([("a", "version_1/", "train"), ("a", "version_1/", "test")],
                                   "dataset string, ver_Info string, type string")
    written = {r.type: r for r in write_documents(rows, shells, f"{root}/store", f"{root}/scratch",
                                                  partitions=7).collect()}
    assert written["train"].rows == n and written["test"].rows == 0
    frags = os.listdir(f"{root}/scratch/fragments")
    assert len(frags) == 1 and len(os.listdir(f"{root}/scratch/fragments/{frags[0]}")) > 1
    with open(f"{root}/store/a/version_1/train/train.json", encoding="utf-8") as f:
        data = json.load(f)["annotation"]["data"]
    keys = [(-d["label_value"], d["FilePath"]) for d in data]
    assert keys == sorted(keys) and len(keys) == n and all("Dimensions" in d for d in data)


def test_explicit_versions_are_validated(spark):
    from lensfold.operators.annotate import version_pairs
    got = version_pairs(spark, [("a", "version_1/"), ("a", "version_1/"), ("b", "version_2/")]).collect()
    assert sorted(tuple(r) for r in got) == [("a", "version_1/"), ("b", "version_2/")]
    with pytest.raises(ValueError):
        version_pairs(spark, [("a", "version_1/"), ("a", "version_2/")])


def test_failed_copy_means_no_log_row_and_no_event(spark):
    root = scratch()
    blocked = f"{root}/serving"
    os.makedirs(blocked)
    with open(f"{blocked}/a", "w") as f:  # a file where dataset a's folder must go
        f.write("in the way")
    log = log_table(spark, root)
    outbox = ParquetTable(spark, f"{root}/outbox", OUTBOX_SCHEMA)
    events = release_cycle(landing(spark), spark.createDataFrame([], OBJ), log, outbox, blocked,
                           f"{root}/run", AS_OF, inventory_bytes=True).collect()
    assert {r.dataset for r in events} == {"b"}
    assert {r.dataset for r in log.read().collect()} == {"b"}
    assert {r.dataset for r in outbox.read().collect()} == {"b"}


def test_a_failed_document_is_reported_and_completed_by_the_next_release(spark):
    root = scratch()
    os.makedirs(f"{root}/serving/a/version_2/train/train.json/taken")  # a folder where the document must go
    log = log_table(spark, root)
    outbox = ParquetTable(spark, f"{root}/outbox", OUTBOX_SCHEMA)
    none, land = spark.createDataFrame([], OBJ), landing(spark)
    first = release_cycle(land, none, log, outbox, f"{root}/serving", f"{root}/r1", AS_OF, inventory_bytes=True)
    assert [r.dataset for r in first.collect()] == ["b"]
    failures = spark.read.parquet(f"{root}/r1/failures")
    assert [(r.dataset, r.path, r.step) for r in failures.collect()] == [("a", "version_2/", "annotate")]
    second = release_cycle(land, none, log, outbox, f"{root}/other", f"{root}/r2", AS_OF, inventory_bytes=True, unfinished=failures)
    assert [(r.dataset, r.folder_path) for r in second.collect()] == [("a", "version_2")]
    assert sorted(r.dataset for r in outbox.read().collect()) == sorted(r.dataset for r in log.read().collect()) == ["a", "b"]
    assert spark.read.parquet(f"{root}/r2/failures").count() == 0


def test_a_replayed_batch_completes_its_promotions_once(spark):
    from lensfold.streaming.feed import parquet_stream
    from lensfold.streaming.promote import incremental_promote, read_promoted
    root = scratch()
    os.makedirs(f"{root}/serving")
    with open(f"{root}/serving/a", "w") as f:  # a file where dataset a's folder must go
        f.write("in the way")
    landing(spark).write.parquet(f"{root}/landing")
    log = log_table(spark, root)
    run = lambda store: incremental_promote(parquet_stream(spark, f"{root}/landing"), lambda: spark.read.parquet(f"{root}/landing"), log,
                                            store, f"{root}/state", f"{root}/checkpoint", AS_OF, inventory_bytes=True)
    with pytest.raises(Exception, match="copy failed"):
        run(f"{root}/serving")
    assert [r.dataset for r in read_promoted(spark, f"{root}/state").collect()] == ["b"]
    run(f"{root}/other")
    for rows in (read_promoted(spark, f"{root}/state"), log.read()):
        assert sorted(r.dataset for r in rows.collect()) == ["a", "b"]


def test_documents_are_assembled_by_several_tasks(spark):
    root = scratch()
    rows = spark.createDataFrame([], "dataset string, ver_Info string, type string, FilePath string, label_value long, "
                                     "Bucket string, Size string, LastModified string, Dimensions string")
    shells = spark.createDataFrame([(f"d{i}", "version_1/", t) for i in range(30) for t in ("train", "test")],
                                   "dataset string, ver_Info string, type string")
    written = write_documents(rows, shells, f"{root}/store", f"{root}/scratch")
    assert written.groupBy(F.spark_partition_id()).count().count() > 1


def test_store_roots_may_be_file_uris(spark):
    from lensfold.sinks.objects import _filesystem
    root = scratch()
    for given in (f"file:{root}", f"file://{root}", root):
        fs, base = _filesystem(given)
        assert base == root
