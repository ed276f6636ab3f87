"""Replaying the daily promotion run over the landing store's history.

The run at day d (00:00 UTC) sees the landing objects modified before that
instant, picks the folder whose first key is newest, and promotes it when its
version is above the last logged one; a promotion becomes the newest log row.
The picked folder can only change on a day when some folder gets a new first
key.  Only those changes are kept, a few for each folder, and each dataset's
are swept in order of time.
"""

from __future__ import annotations

import datetime as dt
import heapq

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lensfold.functions.names import LANDING_PREFIX, landing_version, top_folder
from lensfold.functions.times import utc_date
from lensfold.operators.folders import latest_logged_version


PROMOTIONS = "dataset string, run_day date, folder string, version long"


def _replay(changes: pd.DataFrame) -> pd.DataFrame:
    """The promotions of one dataset, from the days on which its folders were dated anew."""
    logged, out = changes.logged.iloc[0], []
    dated: dict[str, int] = {}
    newest: list[tuple] = []  # a heap, newest folder first; outdated entries are passed over
    for day, found in changes.groupby("day", sort=True):
        for r in found.itertuples():
            dated[r.folder] = r.dated
            heapq.heappush(newest, (-r.dated, r.folder, r.version))
        while dated[newest[0][1]] != -newest[0][0]:
            heapq.heappop(newest)
        _, folder, version = newest[0]
        if not pd.isna(version) and (pd.isna(logged) or version > logged):
            out.append((r.dataset, day, folder, int(version)))
            logged = version
    return pd.DataFrame(out, columns=["dataset", "run_day", "folder", "version"])


def promotion_backfill(landing: DataFrame, folder_log: DataFrame,
                       start: dt.date | None = None, end: dt.date | None = None) -> DataFrame:
    objs = landing.select("dataset", "key", "modified_at").where(
        F.col("key").startswith(LANDING_PREFIX) & F.col("key").contains("/"))
    objs = objs.withColumn("folder", top_folder("key")).withColumn(
        "day", F.date_add(utc_date("modified_at"), 1))
    if start is None or end is None:
        lo, hi = landing.agg(F.min(utc_date("modified_at")), F.max(utc_date("modified_at"))).first()
        if lo is None:
            return landing.sparkSession.createDataFrame([], PROMOTIONS)
        start = start or lo + dt.timedelta(days=1)
        end = end or hi + dt.timedelta(days=1)
    s, e = F.lit(start).cast("date"), F.lit(end).cast("date")
    objs = objs.withColumn("day", F.greatest(F.col("day"), s)).where(F.col("day") <= e)

    # A folder's first key changes only when a smaller key appears.
    per_day = objs.groupBy("dataset", "folder", "day").agg(
        F.min_by(F.struct("key", "modified_at"), F.col("key")).alias("m"))
    earlier = Window.partitionBy("dataset", "folder").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    changes = per_day.withColumn("earlier", F.min("m.key").over(earlier)).where(
        "earlier IS NULL OR m.key < earlier").select(
        "dataset", "day", "folder", landing_version("folder").alias("version"), F.unix_micros("m.modified_at").alias("dated"))

    initial = latest_logged_version(folder_log.where(
        F.col("created_at") < F.timestamp_micros(F.unix_date(s).cast("long") * 86_400_000_000))).select("dataset", F.col("version").alias("logged"))
    return changes.join(initial, "dataset", "left").groupBy("dataset").applyInPandas(_replay, PROMOTIONS)
