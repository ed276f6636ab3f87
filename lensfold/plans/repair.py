"""Repair of each dataset's newest logged version in the serving store."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lensfold.functions.names import LANDING_PREFIX, SERVING_PREFIX, SERVING_VERSION_PATTERN
from lensfold.functions.times import instant
from lensfold.operators.annotate import SPLITS, annotation_rows
from lensfold.operators.audits import annotation_coverage
from lensfold.operators.folders import latest_logged_version
from lensfold.operators.joins import broadcast_if_small
from lensfold.plans.promote import with_copies
from lensfold.plans.release import Release
from lensfold.sinks.documents import document_key, write_documents
from lensfold.sinks.objects import OBJECTS_PER_TASK, copy_objects, save_once

DOCUMENTS = [document_key("", s) for s in SPLITS]


def _below(objects: DataFrame, folders: DataFrame, folder: str) -> DataFrame:
    """Objects of the datasets' ``folder``, with ``name`` for the rest of the key."""
    return objects.join(folders, "dataset").where(F.col("key").startswith(F.col(folder))).withColumn(
        "name", F.substr("key", F.length(folder) + 1))


def differing_objects(landing: DataFrame, serving: DataFrame, folders: DataFrame) -> DataFrame:
    """``(dataset, name, length, missing)`` of landing objects that the serving folder lacks or has otherwise.

    Both inventories meet in one aggregation by object, where repeated rows fall together.
    """
    thing = F.struct("length", "etag")
    none = F.lit(None).cast("struct<length:bigint,etag:string>")
    both = _below(landing, folders, "source").select("dataset", "name", thing.alias("there"), none.alias("here")).unionByName(
        _below(serving, folders, "folder").select("dataset", "name", none.alias("there"), thing.alias("here")))
    return both.where(~F.col("name").isin(DOCUMENTS)).groupBy("dataset", "name").agg(
        F.max("there").alias("there"), F.max("here").alias("here")).where(
        F.col("there").isNotNull() & ~F.col("there").eqNullSafe(F.col("here"))).select(
        "dataset", "name", "there.length", F.col("here").isNull().alias("missing"))


def with_documents(serving: DataFrame, written: DataFrame, as_of) -> DataFrame:
    """The serving inventory after documents were written there; their lengths are not known."""
    return with_copies(serving, written.select(
        "dataset", F.col("object_key").alias("key"), F.lit(None).cast("long").alias("length"),
        instant(as_of).alias("modified_at"), F.lit(None).cast("string").alias("etag"), F.lit(None).cast("binary").alias("content")))


def repair_releases(landing: DataFrame, serving: DataFrame, folder_log: DataFrame, serving_root: str, scratch: str, as_of,
                    landing_root: str | None = None, inventory_bytes: bool = False) -> Release:
    """Restore what the newest logged versions lack, then rewrite their documents.

    The report has a row for each dataset that needed a repair: ``dataset, folder,
    missing, altered`` (objects), ``bytes`` to copy, ``documents_missing``,
    ``stale``, and ``error``, the reason if the dataset is not whole yet.  Only
    missing and altered objects are copied; serving objects without a landing
    object stay.  A failed copy keeps its dataset's documents as they are and
    stops no other.  ``serving`` of the result is the inventory afterwards, in
    which a second run finds nothing to do; it has no length for new documents.
    """
    logged = latest_logged_version(folder_log).where("version IS NOT NULL")
    digits = F.regexp_extract("path", SERVING_VERSION_PATTERN, 1)
    folders = save_once(logged.select("dataset", F.concat(F.lit(SERVING_PREFIX), digits, F.lit("/")).alias("folder"),
                                      F.concat(F.lit(LANDING_PREFIX), digits, F.lit("/")).alias("source")), f"{scratch}/folders")
    small = broadcast_if_small(folders)
    changed = save_once(differing_objects(landing, serving, small), f"{scratch}/changed")
    counts = changed.groupBy("dataset").agg(
        F.count_if("missing").alias("missing"), F.count_if(~F.col("missing")).alias("altered"), F.sum("length").alias("bytes"))
    documents = annotation_coverage(_below(serving, small, "folder")).select("dataset", "has_train_doc", "has_test_doc", "stale")
    lacking = F.lit(2) - sum(F.coalesce(F.col(c), F.lit(False)).cast("int") for c in ("has_train_doc", "has_test_doc"))
    needed = save_once(folders.join(counts, "dataset", "left").join(documents, "dataset", "left").select(
        "dataset", "folder", *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("missing", "altered", "bytes")),
        lacking.alias("documents_missing"), F.coalesce("stale", F.lit(False)).alias("stale")).where(
        "missing + altered + documents_missing > 0 OR stale"), f"{scratch}/needed")

    plan = _below(landing, small, "source").join(changed.select("dataset", "name"), ["dataset", "name"], "left_semi").select(
        "dataset", F.concat("folder", "name").alias("key"), F.concat_ws("/", F.lit(landing_root), "dataset", "key").alias("source_path"),
        "content", "length", "etag").distinct()
    status = save_once(copy_objects(plan, serving_root, OBJECTS_PER_TASK, inventory_bytes=inventory_bytes), f"{scratch}/copy_status")
    copied = status.where("status = 'copied'").select("dataset", "key")
    restored = with_copies(serving, plan.join(copied, ["dataset", "key"], "left_semi").select(
        "dataset", "key", "length", instant(as_of).alias("modified_at"), "etag", "content"))

    errors = status.where("status <> 'copied'").groupBy("dataset").agg(F.min("error").alias("error"))
    whole = needed.join(errors, "dataset", "left_anti").select("dataset", F.col("folder").alias("path"))
    rows = save_once(annotation_rows(restored, whole), f"{scratch}/rows")
    shells = whole.select("dataset", F.col("path").alias("ver_Info"), F.explode(F.array(*map(F.lit, SPLITS))).alias("type"))
    written = save_once(write_documents(rows, shells, serving_root, f"{scratch}/documents", report_failures=True), f"{scratch}/written")
    errors = errors.union(written.where("error IS NOT NULL").groupBy("dataset").agg(F.min("error")))
    after = with_documents(restored, written.where("error IS NULL"), as_of)
    return Release(save_once(needed.join(errors, "dataset", "left"), f"{scratch}/report"), after)
