"""The scrape keep rule and the per-minute rollup as streaming queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lensfold.operators.metrics import SERIES, metric_allowlist, minute_points, points_summary
from lensfold.streaming.versioned import VersionedTable

ROLLUP_SCHEMA = ("job string, instance string, name string, labels string, window_start timestamp, "
                 "samples long, avg_value double, min_value double, max_value double")


def metric_allowlist_stream(samples: DataFrame, jobs: DataFrame, sink_path: str, checkpoint: str,
                            available_now: bool = True):
    """Append kept samples to a Parquet table, exactly once per input row.

    The file sink records committed files in its own log, so a restarted
    query neither loses nor repeats rows.
    """
    kept = metric_allowlist(samples, jobs)
    w = (kept.writeStream.format("parquet").option("path", sink_path)
         .option("checkpointLocation", checkpoint).outputMode("append"))
    q = (w.trigger(availableNow=True) if available_now else w.trigger(processingTime="15 seconds")).start()
    if available_now:
        q.awaitTermination()
    return q


def metric_rollup_stream(samples: DataFrame, jobs: DataFrame, state_path: str, checkpoint: str,
                         available_now: bool = True, lateness: str | None = None):
    """Maintain the per-series, per-minute rollup with no lateness limit.

    The streaming state per window is the set of distinct ``(ts, value)``
    samples seen in it (a handful per minute and series), so identical rows
    count once however late they arrive.  Each micro-batch turns the updated
    windows into statistics and replaces their rows in the result table.

    Without ``lateness`` no sample is too late and the state keeps every
    window.  With ``lateness`` (for example ``"2 hours"``) a watermark lets
    the state drop windows older than that behind the newest sample; later
    samples for them are then ignored.
    """
    spark = samples.sparkSession
    table = _rollup_table(spark, state_path)
    if lateness:
        samples = samples.withWatermark("ts", lateness)
    windows = minute_points(metric_allowlist(samples, jobs))

    def merge(batch: DataFrame, batch_id: int) -> None:
        table.commit(points_summary(batch), batch_id)

    w = (windows.writeStream.outputMode("update").foreachBatch(merge)
         .option("checkpointLocation", checkpoint))
    q = (w.trigger(availableNow=True) if available_now else w.trigger(processingTime="15 seconds")).start()
    if available_now:
        q.awaitTermination()
    return q


def _rollup_table(spark: SparkSession, state_path: str) -> VersionedTable:
    return VersionedTable(spark, state_path, ROLLUP_SCHEMA, [*SERIES, "window_start"])


def read_rollup(spark: SparkSession, state_path: str) -> DataFrame:
    return _rollup_table(spark, state_path).latest()
