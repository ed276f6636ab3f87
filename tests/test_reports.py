"""Reports with approximate parts, against exact computations in DuckDB and Python."""

from __future__ import annotations

import datetime as dt
import math
from zoneinfo import ZoneInfo

import pyarrow.parquet as pq

from lensfold.functions.images import probe_header
from lensfold.operators import metrics
from lensfold.plans import jobs
from tests.compare import _norm, duck_rows
from tests.test_functions import python_size


def rank_ok(sorted_vals, q, got):
    n = len(sorted_vals)
    r = math.ceil(q * n)
    lo, hi = max(1, math.ceil(r - 0.01 * n)), min(n, math.floor(r + 0.01 * n))
    return any(_norm(sorted_vals[k - 1]) == _norm(got) for k in range(lo, hi + 1))


def test_feed_latency_quantiles(spark, sf001, odd):
    for base in (sf001, odd):
        sql = """SELECT date_trunc('month', "timestamp")::DATE AS month,
                        list((epoch_us("timestamp") - after.created_at) / 1e6 ORDER BY 1) AS lat
                 FROM (SELECT c."timestamp", f.after FROM ({f}) f JOIN changelog c USING (topic, "partition", "offset")
                       WHERE f.op = 'c' AND f.after.created_at IS NOT NULL) GROUP BY 1"""
        from lensfold.operators.feed import CAPTURED_TABLE_FILTER_SQL
        _, exp = duck_rows(base, sql.format(f=CAPTURED_TABLE_FILTER_SQL))
        want = {m: sorted(v) for (m, v) in exp}
        got = jobs.feed_latency_quantiles_job(spark, base).collect()
        assert {r.month for r in got} == set(want)
        for r in got:
            vals = want[r.month]
            assert r.records == len(vals) and _norm(r.max_s) == _norm(vals[-1])
            for q, v in ((0.5, r.p50_s), (0.95, r.p95_s), (0.99, r.p99_s)):
                assert rank_ok(vals, q, v)


def test_metric_quantiles(spark, sf001):
    sql = f"""SELECT job, name, to_timestamp(floor(epoch(ts) / 3600) * 3600) AS w, list(value ORDER BY value) AS v
              FROM ({metrics.METRIC_ALLOWLIST_SQL}) WHERE lower(value::VARCHAR) NOT IN ('nan', '-nan') GROUP BY ALL"""
    _, exp = duck_rows(sf001, sql)
    want = {(j, n, w): v for j, n, w, v in exp}
    got = jobs.metric_quantiles_job(spark, sf001).collect()
    assert len(got) == len(want)
    for r in got:
        vals = want[(r.job, r.name, _norm(r.window_start))]
        assert r.n == len(vals)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert rank_ok(vals, q, v)


def test_series_cardinality(spark, sf001):
    sql = f"""WITH a AS (SELECT job, to_timestamp(floor(epoch(ts) / 3600) * 3600) AS w,
                               count(DISTINCT (instance, name, labels)) AS n FROM metric_samples GROUP BY ALL),
                   k AS (SELECT job, to_timestamp(floor(epoch(ts) / 3600) * 3600) AS w,
                               count(DISTINCT (instance, name, labels)) AS n FROM ({metrics.METRIC_ALLOWLIST_SQL}) GROUP BY ALL)
              SELECT a.job, a.w, a.n, coalesce(k.n, 0) FROM a LEFT JOIN k USING (job, w)"""
    _, exp = duck_rows(sf001, sql)
    want = {(j, w): (a, k) for j, w, a, k in exp}
    got = jobs.series_cardinality_job(spark, sf001).collect()
    assert len(got) == len(want)
    for r in got:
        a, k = want[(r.job, _norm(r.window_start))]
        assert abs(r.series_all - a) <= 0.05 * a
        assert (r.series_kept == 0) if k == 0 else abs(r.series_kept - k) <= 0.05 * k


def test_dataset_profile(spark, sf001, odd):
    for base in (sf001, odd):
        t = pq.read_table(f"{base}/raw_images.parquet").to_pylist()
        groups = {}
        for r in t:
            if r["class_name"] in ("good", "defective"):
                groups.setdefault((r["dataset"], r["class_name"]), []).append(r)
        got = {(r.dataset, r.class_name): r for r in jobs.dataset_profile_job(spark, base).collect()}
        assert set(got) == set(groups)
        for k, rows in groups.items():
            g = got[k]
            lengths = sorted(r["length"] for r in rows)
            probes = [probe_header(r["content"]) for r in rows]
            res = {(p[1], p[2]) for p in probes if p[3] == "ok"}
            assert g.files == len(rows) and g.bytes == sum(lengths)
            assert rank_ok(lengths, 0.5, g.median_length) and rank_ok(lengths, 0.95, g.p95_length)
            assert g.unreadable == sum(1 for p in probes if p[3] != "ok")
            assert abs(g.resolutions - len(res)) <= 0.05 * len(res)


def test_image_metadata_and_storage_text(spark, sf001):
    seoul = ZoneInfo("Asia/Seoul")
    rows = pq.read_table(f"{sf001}/serving_objects.parquet").to_pylist()
    want = {}
    for r in rows:
        if r["key"].endswith(".jpg"):
            p = probe_header(r["content"]) if r["content"] is not None else None
            dims = f"{p[1]} * {p[2]}" if p is not None and p[3] == "ok" else None
            when = r["modified_at"].astimezone(seoul).strftime("%Y-%m-%d-%H:%M")
            want[(r["dataset"], r["key"])] = (python_size(r["length"]), when, dims)
    got = {(r.dataset, r.key): (r.Size, r.LastModified, r.Dimensions)
           for r in jobs.image_metadata_job(spark, sf001).collect()}
    assert got == want
    for r in jobs.storage_usage_report_job(spark, sf001).collect():
        assert r.size_text == python_size(r.bytes)


def test_image_dimensions_cover_every_object_with_bytes(spark, odd):
    rows = pq.read_table(f"{odd}/serving_objects.parquet").to_pylist()
    want = {(r["dataset"], r["key"]): probe_header(r["content"]) for r in rows if r["content"] is not None}
    got = {(r.dataset, r.key): (r.format, r.width, r.height, r.status)
           for r in jobs.image_dimensions_job(spark, odd).collect()}
    assert got == want


def test_utc_month_is_not_the_session_month(spark):
    from pyspark.sql import functions as F

    from lensfold.functions import utc_month
    spark.conf.set("spark.sql.session.timeZone", "Asia/Seoul")
    try:
        got = spark.sql("select timestamp_micros(1774999800000000) as t").select(utc_month(F.col("t"))).first()[0]
        assert got == dt.date(2026, 3, 1)  # 2026-03-31 23:30 UTC is already April in Seoul
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_results_do_not_depend_on_the_session_zone(spark, sf001):
    from collections import Counter
    results = {}
    for tz in ("UTC", "Asia/Seoul", "America/New_York"):
        spark.conf.set("spark.sql.session.timeZone", tz)
        try:
            for name in ("image_metadata", "promotion_backfill", "counter_rate", "ready_event_outbox"):
                df = getattr(jobs, f"{name}_job")(spark, sf001)
                results.setdefault(name, []).append(Counter(tuple(r) for r in df.collect()))
        finally:
            spark.conf.set("spark.sql.session.timeZone", "UTC")
    for name, runs in results.items():
        assert runs[0] == runs[1] == runs[2], name


def test_objects_listed_twice_are_fetched_once(spark, odd):
    from lensfold.plans.jobs import object_fetch_job
    from lensfold.sources.tables import read_table
    want = read_table(spark, odd, "serving_objects").select("dataset", "key", "length", "modified_at", "content").distinct()
    got = object_fetch_job(spark, odd)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
