"""Monitoring rules on small made-up sample series."""

from __future__ import annotations

import datetime as dt

from lensfold.operators import metrics

T0 = dt.datetime(2026, 6, 29, 18, 0)
SAMPLE = "job string, instance string, name string, labels string, ts timestamp, value double"
JOBS = "job_name string, metrics_path string, scrape_interval_s int, keep_regex string"


def at(s):
    return T0 + dt.timedelta(seconds=s)


def test_broker_outage_runs(spark):
    nan = float("nan")
    rows = [("kafka", "b1:9308", "kafka_brokers", "{}", at(15 * i), v)
            for i, v in enumerate([3.0, 2.0, 2.0, nan, 1.0, 3.0, 3.0, 2.0, 2.0])]
    rows += [("kafka", "b1:9308", "kafka_brokers", "{}", at(15), 3.0),   # same time, the least counts
             ("kafka", "b2:9308", "kafka_brokers", "{}", at(0), 3.0),
             ("kafka", "b2:9308", "other_metric", "{}", at(15), 0.0)]
    df = spark.createDataFrame(rows, SAMPLE)
    got = sorted(tuple(r) for r in metrics.broker_outages(df).collect())
    assert got == [("b1:9308", at(15), at(75), 1.0, 3), ("b1:9308", at(105), None, 2.0, 2)]


def test_counter_resets_and_rates(spark):
    rows = [("node", "n1", "x_total", "{}", at(s), v) for s, v in
            [(0, 10.0), (15, 20.0), (30, 5.0), (45, 5.0), (60, 35.0), (60, 30.0)]]
    df = spark.createDataFrame(rows, SAMPLE)
    got = {r.window_start: (r.increase, r.seconds) for r in metrics.counter_rate(df).collect()}
    assert got == {at(0): (15.0, 45.0), at(60): (30.0, 15.0)}


def test_scrape_gaps_use_the_job_interval(spark):
    rows = [("gpu_box", "g1", "m", "{}", at(s), 1.0) for s in (0, 30, 60, 150, 151)]
    rows += [("unknown", "u1", "m", "{}", at(s), 1.0) for s in (0, 31)]
    jobs = spark.createDataFrame([("gpu_box", "/metrics", 30, None)], JOBS)
    got = sorted((r.job, r.gap_start, r.gap_end, r.missed)
                 for r in metrics.scrape_gaps(spark.createDataFrame(rows, SAMPLE), jobs).collect())
    assert got == [("gpu_box", at(60), at(150), 2), ("unknown", at(0), at(31), 1)]


def test_allowlist_is_anchored_and_drops_unknown_jobs(spark):
    rows = [("node", "n", name, "{}", at(0), 1.0) for name in
            ("node_cpu_seconds_total", "go_node_cpu", "node_cpu", "node_cpu\n")]
    rows += [("nobody", "n", "node_cpu", "{}", at(0), 1.0), ("spark_master", "s", "anything", "{}", at(0), 1.0)]
    jobs = spark.createDataFrame([("node", "/metrics", 15, "node_(cpu|memory).*"),
                                  ("spark_master", "/m", 15, None)], JOBS)
    got = sorted((r.job, r.name) for r in metrics.metric_allowlist(spark.createDataFrame(rows, SAMPLE), jobs).collect())
    # a name with a trailing line break does not match: the rule covers the whole name
    assert got == [("node", "node_cpu"), ("node", "node_cpu_seconds_total"), ("spark_master", "anything")]
