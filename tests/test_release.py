"""Releases that are stopped and completed, repairs, and what was logged when a training run began."""

from __future__ import annotations

import datetime as dt
import json
import os
import random
import tempfile

import pytest

from lensfold.operators.feed import training_run_lineage
from lensfold.operators.metrics import host_utilisation, label_value
from lensfold.plans import promote
from lensfold.plans.release import JOURNAL_SCHEMA, daily_release, release_raw_files
from lensfold.plans.repair import repair_releases
from lensfold.sinks.tables import LOG_SCHEMA, OUTBOX_SCHEMA, ParquetTable
from lensfold.sources.files import OBJECT_SCHEMA, scan_raw_tree

NOON = dt.datetime(2026, 1, 1, 12)
AS_OF = "2026-02-01 00:00:00"
JPEG = bytes.fromhex("FFD8FFC00011080020004003012200021101031101")


class Stopped(Exception):
    pass


class StoppingTable(ParquetTable):
    """A table whose next append stops the run, before or after the rows are written."""
    stop = None

    def append(self, rows):
        stop, self.stop = self.stop, None
        if stop != "before":
            super().append(rows)
        if stop:
            raise Stopped


def tables(spark, root):
    return [StoppingTable(spark, f"{root}/{name}", schema).create(spark.createDataFrame([], schema))
            for name, schema in (("log", LOG_SCHEMA), ("outbox", OUTBOX_SCHEMA), ("journal", JOURNAL_SCHEMA))]


def obj(key, dataset="a", length=21, etag="e", at=NOON, content=JPEG):
    return (dataset, key, length, at, etag, content)


@pytest.mark.parametrize("table,when", [
    ("journal", "after"), ("log", "before"), ("log", "after"), ("documents", "before"), ("outbox", "before"), ("outbox", "after")])
def test_a_stopped_run_is_completed_once_by_the_next(spark, monkeypatch, table, when):
    root = tempfile.mkdtemp(prefix="run-")
    landing = spark.createDataFrame([obj(f"split_ver_2/{s}/good/good_0000000{i}.jpg", d) for i in (1, 2) for s in ("train", "test")
                                     for d in ("a", "b")], OBJECT_SCHEMA)
    none = spark.createDataFrame([], OBJECT_SCHEMA)
    log, outbox, journal = tables(spark, root)
    run = lambda n: daily_release(landing, none, log, outbox, journal, f"{root}/serving", f"{root}/{n}", AS_OF, inventory_bytes=True)
    with monkeypatch.context() as patch:
        if table == "documents":
            write = promote.write_documents

            def stopping(*args, **kwargs):
                if when == "after":
                    write(*args, **kwargs).collect()
                raise Stopped
            patch.setattr(promote, "write_documents", stopping)
        else:
            dict(log=log, outbox=outbox, journal=journal)[table].stop = when
        with pytest.raises(Stopped):
            run(1)
    second = run(2)
    for rows in (log.read(), outbox.read()):
        assert sorted(r.dataset for r in rows.collect()) == ["a", "b"]
    complete = table == "outbox" and when == "after"
    assert {(r.outcome, r.events) for r in second.report.collect()} == {("nothing_new" if complete else "released", 1)}


def test_raw_files_arrive_whole_and_a_vanished_one_stops_no_other(spark):
    import hashlib
    root = tempfile.mkdtemp(prefix="run-")
    long_header = JPEG[:2] + bytes.fromhex("FFFE4000") + bytes(0x4000 - 2) + JPEG[2:]  # a comment of 16 KB first
    for i in range(1, 11):
        path = f"{root}/raw/line/good/good ({i}).jpg"
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "wb") as f:
            f.write(long_header + bytes([i]) * 5000)
    raw = scan_raw_tree(spark, f"{root}/raw").cache()
    assert raw.count() == 10
    os.remove(f"{root}/raw/line/good/good (3).jpg")
    got = {r.key.rsplit("/", 1)[1]: r for r in release_raw_files(
        raw, 4, *tables(spark, root), f"{root}/landing", f"{root}/serving", f"{root}/run", AS_OF).collect()}
    assert {r.status for n, r in got.items() if n != "good_00000003.jpg"} == {"served"}
    assert "good_00000003.jpg" not in got or got["good_00000003.jpg"][2:] == ("failed", None, None, None, None, None)
    documents = {}
    for split in ("train", "test"):
        with open(f"{root}/serving/line/version_4/{split}/{split}.json", encoding="utf-8") as f:
            documents |= {r["FilePath"]: r for r in json.load(f)["annotation"]["data"]}
    served = [r for r in got.values() if r.status == "served"]
    assert len(documents) == len(served) >= 7
    for r in served:
        with open(f"{root}/serving/line/{r.key}", "rb") as f:
            data = f.read()
        assert (r.bytes, r.md5) == (len(data), hashlib.md5(data).hexdigest()) and len(data) == len(long_header) + 5000
        row = documents[r.key]
        assert (row["label_value"], row["Size"], row["Dimensions"]) == (r.label_value, r.Size, r.Dimensions) and r.Dimensions == "64 * 32"


def test_repairs_copy_what_is_missing_or_altered_and_leave_nothing_to_do(spark):
    root = tempfile.mkdtemp(prefix="run-")
    name = "train/good/good_0000000{}.jpg"
    landing = [obj(f"split_ver_02/{name.format(i)}", d) for d in ("a", "b", "whole", "blocked") for i in (1, 2, 3)]
    landing += [obj("split_ver_02/train/train.json", "a", 5), obj(f"split_ver_1/{name.format(9)}"), landing[0]]
    both = ("train/train.json", "test/test.json")
    later = NOON + dt.timedelta(days=1)
    serving = [obj(f"version_02/{name.format(1)}"), obj(f"version_02/{name.format(2)}", etag="other"), obj("version_02/extra.txt"),
               obj(f"version_02/{name.format(2)}", etag="other"), obj(f"version_02/{both[0]}", at=later, content=None)]
    serving += [obj(f"version_02/{name.format(i)}", d, at=NOON if d == "whole" else later + dt.timedelta(days=1)) for d in ("whole", "b") for i in (1, 2, 3)]
    serving += [obj(f"version_02/{x}", d, at=later, content=None) for d in ("whole", "b") for x in both]
    log = spark.createDataFrame([(i, d, "version_02", NOON) for i, d in enumerate(("a", "b", "whole", "blocked"))] + [(9, "odd", "/version3", NOON)], LOG_SCHEMA)
    os.makedirs(f"{root}/serving")
    with open(f"{root}/serving/blocked", "w") as f:  # a file where this dataset's folder must go
        f.write("in the way")
    landing, serving = spark.createDataFrame(landing, OBJECT_SCHEMA), spark.createDataFrame(serving, OBJECT_SCHEMA)
    run = lambda n, store, now: repair_releases(landing, now, log, f"{root}/{store}", f"{root}/{n}", AS_OF, inventory_bytes=True)
    first = run(1, "serving", serving)
    assert sorted(r[:7] + (r.error is None,) for r in first.report.collect()) == [
        ("a", "version_02/", 1, 1, 42, 1, False, True), ("b", "version_02/", 0, 0, 0, 0, True, True),
        ("blocked", "version_02/", 3, 0, 63, 2, False, False)]
    copied = {r.key for r in spark.read.parquet(f"{root}/1/copy_status").where("dataset = 'a'").collect()}
    assert copied == {f"version_02/{name.format(i)}" for i in (2, 3)}
    with open(f"{root}/serving/a/version_02/train/train.json", encoding="utf-8") as f:
        assert [r["FilePath"] for r in json.load(f)["annotation"]["data"]] == [f"version_02/{name.format(i)}" for i in (1, 2, 3)]
    second = run(2, "other", first.serving)
    assert [r.dataset for r in second.report.collect()] == ["blocked"]
    assert run(3, "other", second.serving).report.count() == 0


def test_training_runs_find_the_newest_version_logged_by_their_start(spark):
    rng = random.Random(4)
    at = lambda day: dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(days=day)
    micros = lambda t: int(t.timestamp()) * 1_000_000
    log = [(i, rng.choice(["a", "b", None]), rng.choice(["version_1/", "/version2", f"version_{i}"]), at(rng.randrange(40)) if i % 9 else None)
           for i in rng.sample(range(100), 60)]
    state, records = {}, []
    for lsn in range(120):
        row = {"id": rng.choice([None, *range(40)]), "run_name": f"r{lsn}", "dataset": rng.choice(["a", "b", "c", None]),
               "started_at": rng.choice([None, *[micros(at(d)) for d in range(40)]])}
        op = rng.choice("ccurd")
        value = {"op": op, "before": row if op == "d" else None, "after": None if op == "d" else row,
                 "source": {"schema": "public", "table": "train_runs", "lsn": lsn}}
        records += [(None, json.dumps(value).encode(), "t", 0, lsn + copy, NOON, 0) for copy in (0, 500)]
        if row["id"] is not None:
            state[row["id"]] = row if op != "d" else None
    rng.shuffle(records)
    got = training_run_lineage(spark.createDataFrame(
        records, "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int"),
        spark.createDataFrame(log, LOG_SCHEMA)).collect()
    expected = {}
    for i, run in state.items():
        if run:
            earlier = [x for x in log if x[1] == run["dataset"] is not None and x[3] and run["started_at"] is not None and micros(x[3]) <= run["started_at"]]
            found = max(earlier, default=(None, None, None))
            expected[i] = (run["run_name"], run["dataset"], found[0], found[2],
                           None if found[2] in (None, "/version2") else int(found[2].strip("version_/")))
    assert {r.run_id: (r.run_name, r.dataset, r.log_id, r.path, r.version) for r in got} == expected and len(got) == len(expected)


def test_labels_in_any_order_with_escaped_characters(spark):
    texts = {'{cpu="0",mode="idle"}': "idle", '{mode="idle",cpu="0"}': "idle", '{cpu="a,mode=\\"idle\\"",mode="user"}': "user",
             '{xmode="idle"}': None, "{}": None, r'{mode="a\\n\n\"b"}': 'a\\n\n"b', '{mode=""}': "", '{Mode="idle"}': None}
    df = spark.createDataFrame([(t,) for t in texts], "labels string")
    assert {r.labels: r.v for r in df.select("labels", label_value("labels", "mode").alias("v")).collect()} == texts


def test_host_utilisation_of_incomplete_minutes(spark):
    at = lambda s: dt.datetime(2026, 1, 1) + dt.timedelta(seconds=s)
    cpu, net, mem = "node_cpu_seconds_total", "node_network_receive_bytes_total", "node_memory_MemAvailable_bytes"
    rows = [("j", "x", cpu, '{mode="idle"}', at(s), s * 0.75) for s in (0, 20, 40)] + [("j", "x", cpu, '{mode="user"}', at(s), s * 0.25) for s in (0, 20, 40)]
    rows += [("j", "y", cpu, '{mode="user"}', at(s), s * 1.0) for s in (0, 20)]          # no idle series
    rows += [("j", "z", cpu, '{mode="idle"}', at(s), 5.0) for s in (0, 20)]              # no time passed
    rows += [("j", "x", net, f'{{device="{d}"}}', at(s), s * 10.0) for s in (0, 20) for d in "ab"]
    rows += [("j", "x", mem, "{}", at(5), 7.0), ("j", "x", mem, "{}", at(6), float("nan")), ("j", "w", mem, "{}", at(65), 3.0)]
    df = spark.createDataFrame(rows + rows, "job string, instance string, name string, labels string, ts timestamp, value double")
    got = {r.instance: (r.window_start.minute, r.cpu_busy, r.memory_available, r.receive_rate) for r in host_utilisation(df).collect()}
    assert got == {"x": (0, 0.25, 7.0, 20.0), "y": (0, None, None, None), "z": (0, None, None, None), "w": (1, None, 3.0, None)}
