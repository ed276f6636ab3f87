"""Monitoring samples: the scrape keep rule, rollups, rates, gaps and outages.

A sample is ``(job, instance, name, labels, ts, value)``; a series is
``(job, instance, name, labels)``.  The scrape configuration
``scrape_jobs(job_name, metrics_path, scrape_interval_s, keep_regex)`` says
which names each job keeps.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lensfold.functions.times import utc_floor
from lensfold.operators.joins import broadcast_if_small
from lensfold.operators.ordering import with_neighbour, with_running

SERIES = ("job", "instance", "name", "labels")
SAMPLE_COLUMNS = ("job", "instance", "name", "labels", "ts", "value")
DEFAULT_INTERVAL_S = 15
EXPECTED_BROKERS = 3
# A label in exposition form; a backslash keeps the character behind it within the value.
LABEL = r'([A-Za-z_][A-Za-z0-9_]*)\s*=\s*"((?:[^"\\]|\\.)*)"'
# Scrape configurations are small; beyond this many jobs the rule is joined
# instead of compiled into the plan.
INLINE_JOB_LIMIT = 1_000
# Seconds per bucket when walking a series in parallel.
SERIES_BUCKET_S = 86_400


def metric_allowlist(samples: DataFrame, jobs: DataFrame) -> DataFrame:
    """Samples whose name the job's keep rule allows; unknown jobs are dropped.

    With a bounded number of jobs, each job's pattern is compiled into the
    plan once (a literal regular expression per job); otherwise the rule
    is joined in and matched per row.
    """
    conf = jobs.select("job_name", "keep_regex")
    few = conf.limit(INLINE_JOB_LIMIT + 1).collect()
    if len(few) <= INLINE_JOB_LIMIT:
        keep = F.lit(False)
        for r in sorted(few, key=lambda r: r["job_name"]):
            rule = F.lit(True) if r["keep_regex"] is None else F.col("name").rlike(
                r"\A(?:" + r["keep_regex"] + r")\z")
            keep = F.when(F.col("job") == r["job_name"], rule).otherwise(keep)
        return samples.where(keep).select(*SAMPLE_COLUMNS)
    j = samples.join(conf, samples.job == conf.job_name)
    rule = F.col("keep_regex").isNull() | F.expr(r"name rlike concat('\\A(?:', keep_regex, ')\\z')")
    return j.where(rule).select(*SAMPLE_COLUMNS)


def minute_points(kept: DataFrame) -> DataFrame:
    """Per series and UTC minute, the set of distinct ``(ts, value)`` samples."""
    # Spark's window function keeps the event-time column visible to a
    # watermark, so a streaming rollup with a lateness bound can drop state.
    windows = kept.where(~F.isnan("value")).groupBy(*SERIES, F.window("ts", "1 minute").alias("w")).agg(
        F.collect_set(F.struct("ts", "value")).alias("points"))
    return windows.select(*SERIES, F.col("w.start").alias("window_start"), "points")


def points_summary(points: DataFrame) -> DataFrame:
    """Count, average, minimum and maximum of each window's sample set."""
    vals = F.transform("points", lambda p: p["value"])
    return points.select(
        *SERIES, "window_start", F.size("points").cast("long").alias("samples"),
        (F.aggregate(vals, F.lit(0.0), lambda a, v: a + v) / F.size("points")).alias("avg_value"),
        F.array_min(vals).alias("min_value"), F.array_max(vals).alias("max_value"))


def metric_rollup(samples: DataFrame, jobs: DataFrame) -> DataFrame:
    """Per series and UTC minute: count, average, minimum and maximum.

    Identical rows count once and NaN values are dropped; late rows count
    in the minute of their own timestamp.  Removing copies and grouping by
    minute happen in one aggregation (a set of samples per window, a handful
    per minute), so the rows are shuffled once.
    """
    return points_summary(minute_points(metric_allowlist(samples, jobs)))


def _one_per_ts(samples: DataFrame, keys, pick) -> DataFrame:
    return samples.where(~F.isnan("value")).groupBy(*keys, "ts").agg(pick("value").alias("value"))


def _series_days(rows: DataFrame) -> DataFrame:
    """Rows spread by series and UTC day: one shuffle serves the de-duplication
    and the ordered walk that follow, both keyed by series and day."""
    day = F.floor(F.unix_seconds("ts") / SERIES_BUCKET_S)
    return rows.withColumn("__day", day).repartition(*SERIES, "__day")


def counter_rate(samples: DataFrame) -> DataFrame:
    """Per-second increase of ``*_total`` counters per series and minute.

    A drop between consecutive samples is a counter reset: the increase is
    the new value.
    """
    counters = samples.where(F.col("name").endswith("_total") & ~F.isnan("value"))
    one = _series_days(counters).groupBy(*SERIES, "__day", "ts").agg(F.max("value").alias("value"))
    paired = with_neighbour(one, SERIES, "ts", "__day", ["value"], prefix="prev_", following=False)
    pairs = paired.where(F.col("prev_ts").isNotNull())
    inc = F.when(F.col("value") >= F.col("prev_value"), F.col("value") - F.col("prev_value")).otherwise(
        F.col("value"))
    secs = (F.unix_micros("ts") - F.unix_micros("prev_ts")).cast("double") / 1e6
    agg = pairs.groupBy(*SERIES, utc_floor("ts", 60).alias("window_start")).agg(
        F.sum(inc).alias("increase"), F.sum(secs).alias("seconds"))
    return agg.withColumn("rate", F.col("increase") / F.col("seconds"))


def label_value(labels: Column | str, name: str) -> Column:
    """The value of one label, null without it: ``{cpu="0",mode="idle"}`` and ``mode`` give ``idle``.

    Labels may come in any order.  Escaped quotes, backslashes and line ends are resolved.
    """
    names, values = (F.regexp_extract_all(labels, F.lit(LABEL), F.lit(i)) for i in (1, 2))
    raw = F.try_element_at(values, F.nullif(F.array_position(names, name).cast("int"), F.lit(0)))
    plain = F.replace(F.replace(F.replace(raw, F.lit(r"\\"), F.lit("\0")), F.lit(r"\n"), F.lit("\n")), F.lit(r"\""), F.lit('"'))
    return F.replace(plain, F.lit("\0"), F.lit("\\"))


def host_utilisation(samples: DataFrame) -> DataFrame:
    """Processor share, least available memory and network receive rate per machine and UTC minute.

    ``cpu_busy`` is the share of processor seconds not spent idle, null for a
    minute without an idle series; counter resets are handled as in
    ``counter_rate``.  All three parts meet in one aggregation.
    """
    cpu, network, memory = "node_cpu_seconds_total", "node_network_receive_bytes_total", "node_memory_MemAvailable_bytes"
    keys = ["job", "instance", "window_start"]
    rates = counter_rate(samples.where(F.col("name").isin(cpu, network)))
    idle = F.coalesce(label_value("labels", "mode") == "idle", F.lit(False))
    of_cpu = F.col("name") == cpu
    parts = rates.select(*keys, F.when(of_cpu, F.col("increase")).alias("spent"), F.when(of_cpu & idle, F.col("increase")).alias("idle"),
                         F.when(~of_cpu, F.col("rate")).alias("received")).unionByName(
        samples.where((F.col("name") == memory) & ~F.isnan("value")).select(
            "job", "instance", utc_floor("ts", 60).alias("window_start"), F.col("value").alias("available")), allowMissingColumns=True)
    busy = F.sum(F.when(F.col("idle").isNull(), F.col("spent")).otherwise(0.0))
    share = F.when(F.count("idle") > 0, F.try_divide(busy, F.sum("spent")))
    return parts.groupBy(*keys).agg(share.alias("cpu_busy"), F.min("available").alias("memory_available"),
                                    F.sum("received").alias("receive_rate"))


def scrape_gaps(samples: DataFrame, jobs: DataFrame) -> DataFrame:
    """Consecutive scrapes of a series further apart than twice the interval."""
    ts = _series_days(samples.select(*SERIES, "ts")).distinct()
    paired = with_neighbour(ts, SERIES, "ts", "__day", [])
    conf = jobs.select(F.col("job_name").alias("job"), F.col("scrape_interval_s"))
    j = paired.where(F.col("next_ts").isNotNull()).join(broadcast_if_small(conf), "job", "left")
    interval = F.coalesce(F.col("scrape_interval_s"), F.lit(DEFAULT_INTERVAL_S)).cast("double")
    gap = (F.unix_micros("next_ts") - F.unix_micros("ts")).cast("double") / 1e6
    return j.where(gap > 2 * interval).select(
        *SERIES, F.col("ts").alias("gap_start"), F.col("next_ts").alias("gap_end"),
        (F.round(gap / interval, 0) - 1).cast("long").alias("missed"))


def series_cardinality(samples: DataFrame, jobs: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct series per job and UTC hour, before and after the keep rule."""
    series = F.struct("instance", "name", "labels")
    hour = utc_floor("ts", 3600).alias("window_start")
    allw = samples.groupBy("job", hour).agg(F.approx_count_distinct(series, rsd).alias("series_all"))
    kept = metric_allowlist(samples, jobs).groupBy("job", hour).agg(
        F.approx_count_distinct(series, rsd).alias("series_kept"))
    j = allw.join(kept, ["job", "window_start"], "left")
    return j.select("job", "window_start", "series_all",
                    F.coalesce("series_kept", F.lit(0)).cast("long").alias("series_kept"))


def metric_quantiles(samples: DataFrame, jobs: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, p90 and p99 per job, metric and UTC hour."""
    kept = metric_allowlist(samples, jobs).where(~F.isnan("value"))
    q = F.percentile_approx("value", [0.5, 0.9, 0.99], accuracy)
    agg = kept.groupBy("job", "name", utc_floor("ts", 3600).alias("window_start")).agg(
        F.count(F.lit(1)).alias("n"), q.alias("q"))
    return agg.select("job", "name", "window_start", "n", F.col("q")[0].alias("p50"),
                      F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))


def broker_outages(samples: DataFrame, expected: float = EXPECTED_BROKERS,
                   metric: str = "kafka_brokers") -> DataFrame:
    """Runs of samples reporting fewer brokers than expected, per instance.

    A run ends at the first later sample back at the expected count.  Each
    low sample finds that sample as its run's end; the samples sharing an
    end form one run, so runs come out of one grouping.  An instance's history
    is searched day by day.
    """
    s = _one_per_ts(samples.where(F.col("name") == metric), ["instance"], F.min)
    low = F.col("value") < F.lit(float(expected))
    # Going back in time, the greatest negated time of a healthy sample is that
    # of the first healthy sample at or after each row.
    back = -F.unix_micros("ts")
    marked = with_running(s, ["instance"], back, F.floor(back / (SERIES_BUCKET_S * 1_000_000)), F.when(~low, back), "end").withColumn(
        "end", F.timestamp_micros(-F.col("end")))
    runs = marked.where(low).groupBy("instance", "end").agg(
        F.min("ts").alias("start"), F.min("value").alias("min_brokers"),
        F.count(F.lit(1)).alias("samples"))
    return runs.select("instance", "start", "end", "min_brokers", "samples")


# Reference SQL (DuckDB, over the tables as views) for the jobs above; tests
# compare each job with it.  DuckDB's isnan misses the NaN values stored in
# these files, so NaN is recognised by its text form.

METRIC_ALLOWLIST_SQL = """
SELECT s.job, s.instance, s.name, s.labels, s.ts, s.value
FROM metric_samples s JOIN scrape_jobs j ON s.job = j.job_name
WHERE j.keep_regex IS NULL OR regexp_full_match(s.name, j.keep_regex)
"""

METRIC_ROLLUP_SQL = f"""
SELECT job, instance, name, labels, to_timestamp(floor(epoch(ts) / 60) * 60) AS window_start,
       count(*) AS samples, avg(value) AS avg_value, min(value) AS min_value, max(value) AS max_value
FROM (SELECT DISTINCT * FROM ({METRIC_ALLOWLIST_SQL})) WHERE lower(value::VARCHAR) NOT IN ('nan', '-nan')
GROUP BY ALL
"""

COUNTER_RATE_SQL = """
WITH c AS (SELECT job, instance, name, labels, ts, max(value) AS value FROM metric_samples
           WHERE suffix(name, '_total') AND lower(value::VARCHAR) NOT IN ('nan', '-nan') GROUP BY ALL),
p AS (SELECT *, lag(ts) OVER w AS pts, lag(value) OVER w AS pv FROM c
      WINDOW w AS (PARTITION BY job, instance, name, labels ORDER BY ts))
SELECT job, instance, name, labels, to_timestamp(floor(epoch(ts) / 60) * 60) AS window_start,
       sum(CASE WHEN value >= pv THEN value - pv ELSE value END) AS increase,
       sum(epoch_us(ts) - epoch_us(pts)) / 1e6 AS seconds,
       sum(CASE WHEN value >= pv THEN value - pv ELSE value END) / (sum(epoch_us(ts) - epoch_us(pts)) / 1e6) AS rate
FROM p WHERE pts IS NOT NULL GROUP BY ALL
"""

SCRAPE_GAPS_SQL = """
WITH t AS (SELECT DISTINCT job, instance, name, labels, ts FROM metric_samples),
p AS (SELECT *, lead(ts) OVER (PARTITION BY job, instance, name, labels ORDER BY ts) AS nts FROM t),
g AS (SELECT p.*, coalesce(j.scrape_interval_s, 15)::DOUBLE AS iv, (epoch_us(nts) - epoch_us(ts)) / 1e6 AS gap
      FROM p LEFT JOIN scrape_jobs j ON p.job = j.job_name WHERE nts IS NOT NULL)
SELECT job, instance, name, labels, ts AS gap_start, nts AS gap_end,
       CAST(round(gap / iv) - 1 AS BIGINT) AS missed
FROM g WHERE gap > 2 * iv
"""

BROKER_OUTAGES_SQL = """
WITH s AS (SELECT instance, ts, min(value) AS value FROM metric_samples
           WHERE name = 'kafka_brokers' AND lower(value::VARCHAR) NOT IN ('nan', '-nan') GROUP BY ALL),
m AS (SELECT *, value < 3 AS low,
             sum(CASE WHEN value >= 3 THEN 1 ELSE 0 END) OVER (PARTITION BY instance ORDER BY ts) AS grp FROM s),
r AS (SELECT instance, grp, min(ts) AS start, min(value) AS min_brokers, count(*) AS samples
      FROM m WHERE low GROUP BY instance, grp)
SELECT r.instance, r.start,
       (SELECT min(ts) FROM s WHERE s.instance = r.instance AND s.ts > r.start AND s.value >= 3) AS "end",
       r.min_brokers, r.samples
FROM r
"""

METRIC_QUANTILES_COUNTS_SQL = f"""
SELECT job, name, to_timestamp(floor(epoch(ts) / 3600) * 3600) AS window_start, count(*) AS n
FROM ({METRIC_ALLOWLIST_SQL}) WHERE lower(value::VARCHAR) NOT IN ('nan', '-nan') GROUP BY ALL
"""

HOST_UTILISATION_SQL = f"""
WITH r AS (SELECT *, name = 'node_cpu_seconds_total' AS cpu, regexp_matches(labels, '[{{,]\\s*mode="idle"') AS idle FROM ({COUNTER_RATE_SQL})
           WHERE name IN ('node_cpu_seconds_total', 'node_network_receive_bytes_total')),
a AS (SELECT job, instance, window_start,
             CASE WHEN count(*) FILTER (cpu AND idle) > 0 AND sum(increase) FILTER (cpu) <> 0
                  THEN coalesce(sum(increase) FILTER (cpu AND NOT idle), 0) / sum(increase) FILTER (cpu) END AS cpu_busy,
             sum(rate) FILTER (NOT cpu) AS receive_rate FROM r GROUP BY ALL),
m AS (SELECT job, instance, to_timestamp(floor(epoch(ts) / 60) * 60) AS window_start, min(value) AS memory_available FROM metric_samples
      WHERE name = 'node_memory_MemAvailable_bytes' AND lower(value::VARCHAR) NOT IN ('nan', '-nan') GROUP BY ALL)
SELECT job, instance, window_start, cpu_busy, memory_available, receive_rate FROM a FULL JOIN m USING (job, instance, window_start)
"""
