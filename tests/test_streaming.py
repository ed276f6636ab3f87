"""Streaming jobs: after the input is drained, and across a restart, they equal the batch jobs."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from lensfold.operators import metrics
from lensfold.operators.annotate import annotate_versions
from lensfold.operators.feed import changelog_apply, latest_change
from lensfold.sources.tables import read_table
from lensfold.streaming.feed import (
    changelog_apply_stream,
    incremental_annotate,
    parquet_stream,
    read_documents_table,
    read_mirror,
)
from lensfold.streaming.metrics import metric_allowlist_stream, metric_rollup_stream, read_rollup


def split_into_files(df, folder, parts, column):
    """Write the table as several files, one per bucket of ``column``, to feed a stream in steps."""
    for i in range(parts):
        df.where(F.pmod(F.hash(column), F.lit(parts)) == i).coalesce(1).write.parquet(f"{folder}/part={i}")


def same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def drained_in_two_runs(spark, table, base, parts, column, start):
    """Feed the first files, stop, add the rest, restart from the same checkpoint."""
    src = tempfile.mkdtemp(prefix="run-")
    work = tempfile.mkdtemp(prefix="run-")
    rows = read_table(spark, base, table)
    staging = tempfile.mkdtemp(prefix="run-")
    split_into_files(rows, staging, parts, column)
    import shutil
    for i in range(parts):
        if i < parts // 2:
            shutil.copytree(f"{staging}/part={i}", f"{src}/part={i}")
    start(parquet_stream(spark, src, files_per_batch=1), work)
    for i in range(parts // 2, parts):
        shutil.copytree(f"{staging}/part={i}", f"{src}/part={i}")
    start(parquet_stream(spark, src, files_per_batch=1), work)
    return work


def test_mirror_stream_equals_batch_after_restart(spark, sf001):
    work = drained_in_two_runs(spark, "changelog", sf001, 4, "offset",
                               lambda s, w: changelog_apply_stream(s, f"{w}/state", f"{w}/ckpt"))
    assert same(read_mirror(spark, f"{work}/state"), changelog_apply(read_table(spark, sf001, "changelog")))


def test_allowlist_stream_is_exactly_once(spark, odd):
    jobs = read_table(spark, odd, "scrape_jobs")
    work = drained_in_two_runs(spark, "metric_samples", odd, 4, "ts",
                               lambda s, w: metric_allowlist_stream(s, jobs, f"{w}/kept", f"{w}/ckpt"))
    batch = metrics.metric_allowlist(read_table(spark, odd, "metric_samples"), jobs)
    assert same(spark.read.parquet(f"{work}/kept"), batch)


def test_rollup_stream_updates_late_windows(spark, odd):
    jobs = read_table(spark, odd, "scrape_jobs")
    # bucketing by name sends samples of one window to different files, so windows are updated late
    work = drained_in_two_runs(spark, "metric_samples", odd, 4, "instance",
                               lambda s, w: metric_rollup_stream(s, jobs, f"{w}/state", f"{w}/ckpt"))
    batch = metrics.metric_rollup(read_table(spark, odd, "metric_samples"), jobs)
    got = read_rollup(spark, f"{work}/state")
    cols = ["job", "instance", "name", "labels", "window_start", "samples", "min_value", "max_value"]
    assert same(got.select(cols), batch.select(cols))
    j = got.join(batch, cols[:5]).where(F.abs(got.avg_value - batch.avg_value) > 1e-6 * F.abs(batch.avg_value))
    assert j.count() == 0


def test_incremental_annotate_equals_batch(spark, sf001):
    serving = read_table(spark, sf001, "serving_objects")
    work = drained_in_two_runs(
        spark, "changelog", sf001, 3, "offset",
        lambda s, w: incremental_annotate(s, serving, f"{w}/state", f"{w}/ckpt", store_root=f"{w}/store"))
    batch = annotate_versions(serving, latest_change(read_table(spark, sf001, "changelog")).select("dataset", "path"))
    assert same(read_documents_table(spark, f"{work}/state"), batch)


def test_incremental_promote_equals_batch_promotion(spark, sf001):
    from lensfold.plans.promote import promote_latest
    from lensfold.sinks.tables import LOG_SCHEMA, ParquetTable
    from lensfold.streaming.promote import incremental_promote, read_promoted
    as_of = "2026-05-01 00:00:00"
    landing = read_table(spark, sf001, "landing_objects")
    log_rows = read_table(spark, sf001, "folder_log")

    def fresh_log(root):
        return ParquetTable(spark, f"{root}/log", LOG_SCHEMA).create(log_rows.select("id", "dataset", "path", "created_at"))

    batch_root = tempfile.mkdtemp(prefix="run-")
    want = promote_latest(landing, fresh_log(batch_root), f"{batch_root}/serving", batch_root, as_of, inventory_bytes=True).promoted
    log_holder = {}

    def start(stream, work):
        if "log" not in log_holder:
            log_holder["log"] = fresh_log(work + "-log")
        log = log_holder["log"]
        incremental_promote(stream, lambda: landing, log, f"{work}/serving", f"{work}/state",
                            f"{work}/ckpt", as_of, inventory_bytes=True)
        log_holder["work"] = work

    drained_in_two_runs(spark, "landing_objects", sf001, 4, "key", start)
    got = read_promoted(spark, f"{log_holder['work']}/state")
    assert same(got, want)


def test_rollup_stream_with_lateness_drops_only_late_windows(spark, tmp_path):
    """With a lateness bound, a sample far behind the newest one no longer changes its window."""
    import datetime as dt

    from lensfold.streaming.metrics import metric_rollup_stream, read_rollup
    schema = "job string, instance string, name string, labels string, ts timestamp, value double"
    jobs = spark.createDataFrame([("node", "/metrics", 15, None)],
                                 "job_name string, metrics_path string, scrape_interval_s int, keep_regex string")
    t0 = dt.datetime(2026, 6, 29, 18, 0)
    src = tmp_path / "src"
    first = [("node", "n1", "m", "{}", t0 + dt.timedelta(minutes=m), 1.0) for m in range(0, 10)]
    spark.createDataFrame(first, schema).coalesce(1).write.parquet(str(src / "batch=1"))
    work = str(tmp_path / "work")
    run = lambda: metric_rollup_stream(parquet_stream(spark, str(src), files_per_batch=1), jobs,
                                       f"{work}/state", f"{work}/ckpt", lateness="2 minutes")
    run()
    late = [("node", "n1", "m", "{}", t0 + dt.timedelta(seconds=20), 5.0),        # far behind: dropped
            ("node", "n1", "m", "{}", t0 + dt.timedelta(minutes=9, seconds=30), 3.0)]  # within the bound
    spark.createDataFrame(late, schema).coalesce(1).write.parquet(str(src / "batch=2"))
    run()
    got = {r.window_start: (r.samples, r.max_value) for r in read_rollup(spark, f"{work}/state").collect()}
    assert got[t0] == (1, 1.0) and got[t0 + dt.timedelta(minutes=9)] == (2, 3.0)


def test_batches_write_only_their_changes(spark, tmp_path, monkeypatch):
    from lensfold.streaming import versioned
    monkeypatch.setattr(versioned, "MERGE_AFTER", 3)
    table = versioned.VersionedTable(spark, str(tmp_path / "t"), "k int, v int", ["k"])
    want = {}
    for batch in range(9):
        new = {batch % 4: batch, 10 + batch: batch}
        want |= new
        rows = spark.createDataFrame(list(new.items()), "k int, v int")
        table.commit(rows, batch)
        table.commit(rows.withColumn("v", F.lit(-1)), batch)  # run again: the saved rows stay
        assert dict(map(tuple, table.latest().collect())) == want and table.next_version() == batch + 1
        changes = next((tmp_path / "t").glob(f"{batch:012d}-changes-*"))
        assert spark.read.parquet(str(changes)).count() == 2
    assert not list((tmp_path / "t").glob("000000000000-*"))  # superseded twice
    fresh = versioned.VersionedTable(spark, str(tmp_path / "t"), "k int, v int", ["k"])
    assert dict(map(tuple, fresh.latest().collect())) == want
