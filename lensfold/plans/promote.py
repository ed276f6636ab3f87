"""Promotion of landing versions to the serving store, and the daily release.

Order of effects per dataset: copy every object, then append the log row,
then write the annotation documents, then the ready event.  Decisions are
computed once and saved before any effect, so re-reading the log after the
append cannot change them.  A failed copy keeps its dataset out of the log.
``promote_latest`` raises it once the other datasets are done; the daily
release saves the failures of all steps and goes on.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lensfold.functions.names import replace_first, strip_trailing_slashes
from lensfold.functions.times import instant
from lensfold.operators.annotate import annotate_versions, annotation_rows
from lensfold.operators.folders import promotions
from lensfold.operators.joins import broadcast_if_small
from lensfold.sinks.documents import write_documents
from lensfold.sinks.objects import OBJECTS_PER_TASK, copy_objects, save_once
from lensfold.sinks.tables import READY_EVENT_TYPE, ParquetTable, event_message, event_payload, new_log_rows
from lensfold.sources.tables import distinct_objects


def version_copy(landing: DataFrame, promoted: DataFrame) -> DataFrame:
    """Every object of each promoted folder, with its key in the serving store."""
    p = broadcast_if_small(promoted.select("dataset", "source_folder", "target_folder"))
    cols = ["length", "etag", "modified_at", "content"]
    # Only the promoted folders' objects are shuffled to remove copies.
    j = landing.select("dataset", "key", *cols).join(p, "dataset").where(
        F.col("key").startswith(F.col("source_folder"))).distinct()
    return j.select("dataset", F.col("key").alias("source_key"),
                    replace_first("key", "source_folder", "target_folder").alias("target_key"),
                    "length", "etag", "content", "modified_at", "source_folder", "target_folder")


class CopyFailed(RuntimeError):
    pass


@dataclass
class Promotion:
    """Result of a promotion run: one row per promoted dataset, the new
    serving inventory rows, and the per-object copy status."""
    promoted: DataFrame
    copies: DataFrame
    status: DataFrame


def copied_objects(plan: DataFrame, status: DataFrame, as_of) -> DataFrame:
    """The new inventory rows of the datasets that were copied whole."""
    return plan.join(status.where("status <> 'copied'").select("dataset").distinct(), "dataset", "left_anti").select(
        "dataset", F.col("target_key").alias("key"), "length", instant(as_of).alias("modified_at"), "etag", "content")


def with_copies(serving: DataFrame, copies: DataFrame) -> DataFrame:
    """The serving inventory after objects were copied there, replacing those of the same key."""
    kept = serving.join(copies.select("dataset", "key"), ["dataset", "key"], "left_anti")
    return kept.select("dataset", "key", "length", "modified_at", "etag", "content").unionByName(copies)


def promote_latest(landing: DataFrame, log: ParquetTable, serving_root: str, scratch: str,
                   as_of, raise_on_failure: bool = True, landing_root: str | None = None,
                   inventory_bytes: bool = False, decided: DataFrame | None = None) -> Promotion:
    """Copy, then log, each dataset's newest landing folder if it is newer than the log.

    Whole objects are copied from the store at ``landing_root``.  Where only its
    inventory is at hand, ``inventory_bytes`` copies the leading bytes it holds.
    ``decided`` takes up the decisions (see ``promotions``) of an interrupted run:
    what it copied is copied again, and what it logged is not logged twice.
    """
    if landing_root is None and not inventory_bytes:
        raise ValueError("landing_root must name the store to copy from")
    spark = landing.sparkSession
    decided = save_once(promotions(landing, log.read()) if decided is None else decided, f"{scratch}/promotions")
    plan = save_once(version_copy(landing, decided), f"{scratch}/copy_plan")
    status = save_once(
        copy_objects(plan.select("dataset", F.col("target_key").alias("key"),
                                 F.concat_ws("/", F.lit(landing_root), "dataset", "source_key").alias("source_path"),
                                 "content", "length"),
                     serving_root, OBJECTS_PER_TASK, inventory_bytes=inventory_bytes),
        f"{scratch}/copy_status")
    failed = status.where(F.col("status") != "copied").select("dataset").distinct()
    done = decided.join(failed, "dataset", "left_anti")
    log.append(new_log_rows(log.read(), done.select("dataset", F.col("target_folder").alias("path")), as_of, repeat=True))
    totals = plan.groupBy("dataset").agg(F.count(F.lit(1)).alias("objects"),
                                         F.sum("length").cast("long").alias("bytes"))
    promoted = done.join(totals, "dataset", "left").select(
        "dataset", "source_folder", "target_folder", F.col("version").cast("long"),
        F.coalesce("objects", F.lit(0)).cast("long").alias("objects"),
        F.coalesce("bytes", F.lit(0)).cast("long").alias("bytes"))
    copies = copied_objects(plan, status, as_of)
    if raise_on_failure:
        bad = failed.limit(20).collect()
        if bad:
            raise CopyFailed("copy failed for datasets: " + ", ".join(r["dataset"] for r in bad))
    return Promotion(promoted, copies, status)


def release_cycle(landing: DataFrame, serving: DataFrame, log: ParquetTable, outbox: ParquetTable,
                  serving_root: str, scratch: str, as_of, landing_root: str | None = None,
                  inventory_bytes: bool = False, unfinished: DataFrame | None = None,
                  decided: DataFrame | None = None) -> DataFrame:
    """The daily run: promote, log, annotate each promoted version, then announce.

    A failed copy or document stops its dataset, not the others, and is saved in
    the table ``<scratch>/failures`` (``dataset, path, step, error``).  The next
    run promotes again what was not copied.  Versions without documents are
    logged already: give it that table as ``unfinished``, and it annotates and
    announces them too, unless the dataset has a newer version by then.
    ``decided`` holds the promotions to make, if they are decided already.
    """
    promo = promote_latest(landing, log, serving_root, scratch, as_of, raise_on_failure=False,
                           landing_root=landing_root, inventory_bytes=inventory_bytes, decided=decided)
    targets = promo.promoted.select("dataset", F.col("target_folder").alias("path"))
    if unfinished is not None:
        targets = targets.unionByName(unfinished.where("step = 'annotate'").select("dataset", "path").join(
            targets.select("dataset"), "dataset", "left_anti"))
    rows = save_once(annotation_rows(with_copies(serving, promo.copies), targets), f"{scratch}/rows")
    shells = targets.select("dataset", F.col("path").alias("ver_Info")).withColumn(
        "type", F.explode(F.array(F.lit("train"), F.lit("test"))))
    written = save_once(write_documents(rows, shells, serving_root, f"{scratch}/documents", report_failures=True),
                        f"{scratch}/documents_written")
    not_copied = promo.status.where("status <> 'copied'").groupBy("dataset").agg(F.min("error").alias("error")).join(
        landing.sparkSession.read.parquet(f"{scratch}/promotions"), "dataset").select(
        "dataset", F.col("target_folder").alias("path"), F.lit("copy").alias("step"), "error")
    not_written = written.where("error IS NOT NULL").groupBy("dataset", F.col("ver_Info").alias("path")).agg(
        F.min("error").alias("error")).select("dataset", "path", F.lit("annotate").alias("step"), "error")
    save_once(not_copied.unionByName(not_written), f"{scratch}/failures")
    complete = written.where("error IS NULL").groupBy("dataset").count().where(F.col("count") == 2).select("dataset")
    at = instant(as_of)
    folder = strip_trailing_slashes(F.col("path"))
    msg = event_message(as_of)
    events = targets.join(complete, "dataset", "left_semi").join(
        log.read().groupBy("dataset", "path").agg(F.max("id").alias("log_id")), ["dataset", "path"], "left").select(
        "dataset", "log_id", F.lit(READY_EVENT_TYPE).alias("event_type"), folder.alias("folder_path"),
        msg.alias("message"), event_payload(folder, msg).alias("payload"), at.alias("created_at"))
    saved = save_once(events, f"{scratch}/events")
    outbox.append(saved)
    return saved.select("dataset", "event_type", "folder_path", "message", "created_at")


__all__ = ["promote_latest", "release_cycle", "version_copy", "annotate_versions", "CopyFailed"]


# Reference SQL (DuckDB, over the tables as views) for the promotion's
# decisions; tests compare the jobs with it.

def _promotions_sql() -> str:
    from lensfold.operators.folders import NEW_VERSION_GATE_SQL
    return f"""
SELECT dataset, landing_folder AS source_folder,
       'version_' || regexp_extract(landing_folder, 'split_ver_([0-9]+)', 1) || '/' AS target_folder,
       landing_version AS version
FROM ({NEW_VERSION_GATE_SQL}) WHERE promote
"""


VERSION_COPY_SQL = f"""
WITH p AS ({_promotions_sql()}),
o AS (SELECT DISTINCT dataset, key, length, etag FROM landing_objects)
SELECT o.dataset, o.key AS source_key, p.target_folder || substr(o.key, length(p.source_folder) + 1) AS target_key,
       o.length, o.etag
FROM o JOIN p ON o.dataset = p.dataset AND starts_with(o.key, p.source_folder)
"""

PROMOTE_LATEST_SQL = f"""
SELECT p.dataset, p.source_folder, p.target_folder, p.version, count(c.source_key) AS objects,
       coalesce(sum(c.length), 0) AS bytes
FROM ({_promotions_sql()}) p LEFT JOIN ({VERSION_COPY_SQL}) c ON c.dataset = p.dataset
GROUP BY ALL
"""
