"""Releases that finish what an earlier run began, and the release of raw files.

A run notes each promotion in a journal before its first effect.  What has
become of it since is told by the log and the outbox themselves: a promotion
that was not copied whole is not in the log and is decided again; one that is
its dataset's newest log row without an event lacks documents or the event.  So
a run can be stopped anywhere, and the next completes its work without a second
log row or event.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lensfold.functions.names import serving_folder_for, top_folder
from lensfold.functions.times import instant
from lensfold.operators.folders import latest_folder, latest_logged_version, promotions
from lensfold.plans.build import publish_version
from lensfold.plans.promote import copied_objects, release_cycle, with_copies
from lensfold.sinks.objects import save_once
from lensfold.sinks.tables import ParquetTable
from lensfold.sources.files import OBJECT_SCHEMA, scan_store

JOURNAL_SCHEMA = "dataset string, path string, begun_at timestamp"


@dataclass
class Release:
    """Result of a run: a row per dataset, and the serving inventory after it."""
    report: DataFrame
    serving: DataFrame


def unannounced(journal: DataFrame, log: DataFrame, outbox: DataFrame) -> DataFrame:
    """``(dataset, path)`` of begun releases that are logged but have no event."""
    return latest_logged_version(log).join(journal.select("dataset", "path").distinct(), ["dataset", "path"]).join(
        outbox.select("dataset", F.col("log_id").alias("id")), ["dataset", "id"], "left_anti").select("dataset", "path")


def daily_release(landing: DataFrame, serving: DataFrame, log: ParquetTable, outbox: ParquetTable, journal: ParquetTable,
                  serving_root: str, scratch: str, as_of, landing_root: str | None = None,
                  inventory_bytes: bool = False) -> Release:
    """Release new landing versions and complete what earlier runs left undone.

    The report has a row for each dataset with a landing version: ``dataset,
    folder`` (in the landing store), ``outcome`` (``released``, ``failed`` or
    ``nothing_new``), ``failed_step`` (``copy`` or ``annotate``), ``error``,
    ``log_rows`` added by the run, and ``events``, the dataset's ready events in the outbox.
    An older version left undone is given up once a newer one is promoted.
    """
    before = log.read().agg(F.max("id")).first()[0] or 0
    decided = save_once(promotions(landing, log.read()), f"{scratch}/decided")
    resumed = save_once(unannounced(journal.read(), log.read(), outbox.read()).join(decided, "dataset", "left_anti"),
                        f"{scratch}/resumed")
    journal.append(decided.select("dataset", F.col("target_folder").alias("path"), instant(as_of).alias("begun_at")))
    events = release_cycle(landing, serving, log, outbox, serving_root, scratch, as_of, landing_root, inventory_bytes,
                           resumed.withColumn("step", F.lit("annotate")), decided)
    read = landing.sparkSession.read.parquet
    begun = decided.select("dataset").union(resumed.select("dataset")).withColumn("begun", F.lit(True))
    found = latest_folder(landing).select("dataset", "folder")
    for more in (begun, events.select("dataset", F.lit(True).alias("done")),
                 read(f"{scratch}/failures").select("dataset", F.col("step").alias("failed_step"), "error"),
                 log.read().where(F.col("id") > before).groupBy("dataset").agg(F.count("id").alias("log_rows")),
                 outbox.read().groupBy("dataset").agg(F.count("event_type").alias("events"))):
        found = found.join(more, "dataset", "left")
    outcome = F.when(F.col("done"), "released").when(F.col("begun"), "failed").otherwise("nothing_new")
    report = save_once(found.select("dataset", "folder", outcome.alias("outcome"), "failed_step", "error",
                                    F.coalesce("log_rows", F.lit(0)).alias("log_rows"),
                                    F.coalesce("events", F.lit(0)).alias("events")), f"{scratch}/report")
    copies = copied_objects(read(f"{scratch}/copy_plan"), read(f"{scratch}/copy_status"), as_of)
    return Release(report, with_copies(serving, copies))


def release_raw_files(raw: DataFrame, version: int, log: ParquetTable, outbox: ParquetTable, journal: ParquetTable,
                      landing_root: str, serving_root: str, scratch: str, as_of) -> DataFrame:
    """Build a version from raw files, promote and annotate it, and tell what became of each image.

    ``raw`` lists the files (see ``sources.files.scan_raw_tree``); whole files are
    copied, first to the landing store, then to the serving store.  One row per
    built object: ``dataset``, its serving ``key``, ``status`` (``served`` or
    ``failed``), ``bytes`` and ``md5`` of the served file, and ``label_value``,
    ``Size`` and ``Dimensions`` as its annotation document has them.  A file that
    cannot be read is missing from the version and stops no other.
    """
    spark = raw.sparkSession
    built = publish_version(raw, version, landing_root, f"{scratch}/build")
    landing = save_once(scan_store(spark, landing_root, f"{scratch}/listing"), f"{scratch}/inventory")
    daily_release(landing, spark.createDataFrame([], OBJECT_SCHEMA), log, outbox, journal, serving_root,
                  f"{scratch}/release", as_of, landing_root)
    folder = top_folder("key")
    key = F.concat(serving_folder_for(folder), F.substr("key", F.length(folder) + 1))
    copied = spark.read.parquet(f"{scratch}/release/copy_status").where("status = 'copied'").select("dataset", "key", "bytes", "md5")
    rows = spark.read.parquet(f"{scratch}/release/rows").select(
        "dataset", F.col("FilePath").alias("key"), "label_value", "Size", "Dimensions")
    return built.objects.select("dataset", key.alias("key")).join(copied, ["dataset", "key"], "left").join(
        rows, ["dataset", "key"], "left").select(
        "dataset", "key", F.when(F.col("md5").isNull(), "failed").otherwise("served").alias("status"),
        "bytes", "md5", "label_value", "Size", "Dimensions")
