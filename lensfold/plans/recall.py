"""Recall of images that cannot be read, from the landing store and every served version.

An unreadable image breaks the training runs of each version that holds it.  A
recall puts it into quarantine with the reason, takes it out of both
inventories and rewrites the documents of the served versions that lost it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lensfold.functions.images import with_image_probe
from lensfold.functions.names import IMAGE_SUFFIX, LANDING_PREFIX, SERVING_PREFIX, top_folder
from lensfold.operators.annotate import SPLITS, annotation_rows
from lensfold.operators.joins import broadcast_if_small
from lensfold.plans.repair import with_documents
from lensfold.sinks.documents import write_documents
from lensfold.sinks.objects import OBJECTS_PER_TASK, copy_objects, save_once
from lensfold.sources.files import HEADER_BYTES

UNREADABLE = ("empty", "invalid", "unknown")


@dataclass
class Recall:
    """Result of a recall: a row per folder, what went into quarantine, and both inventories after it."""
    report: DataFrame
    quarantine: DataFrame
    landing: DataFrame
    serving: DataFrame


def unreadable_images(objects: DataFrame, prefix: str) -> DataFrame:
    """``dataset, folder, key, length, content, reason`` of unreadable images in top-level folders beginning with ``prefix``.

    The header alone decides.  One that is cut off where the inventory's bytes
    end may go on in the file, so it counts as readable; null content was never read.
    """
    images = objects.withColumn("folder", top_folder("key")).where(
        F.col("folder").startswith(prefix) & F.col("key").endswith(IMAGE_SUFFIX) & F.col("content").isNotNull())
    status = F.col("probe.status")
    short = (status == "truncated") & (F.length("content") < HEADER_BYTES)
    return with_image_probe(images).where(status.isin(*UNREADABLE) | short).select(
        "dataset", "folder", "key", "length", "content", status.alias("reason")).dropDuplicates(["dataset", "key"])


def recall_images(landing: DataFrame, serving: DataFrame, quarantine_root: str, serving_root: str, scratch: str, as_of,
                  landing_root: str | None = None, inventory_bytes: bool = False) -> Recall:
    """Withdraw unreadable images and rewrite the documents of the served versions touched.

    The report has a row for each folder that lost an image: ``store, dataset,
    folder, removed, bytes``, and the rows of its new documents, null for landing
    folders.  Objects are copied whole to ``<quarantine_root>/<store>/<dataset>/<key>``
    from the stores at ``landing_root`` and ``serving_root``, or with
    ``inventory_bytes`` as far as the inventories hold them.  One that cannot be
    copied stays where it is, with its ``error`` in ``quarantine``, and the next
    recall tries it again.  The inventories returned lack all others, so a second
    recall finds nothing.  No file is deleted: ``quarantine`` lists what the
    stores' owner can delete.  Empty inventories give an empty report.
    """
    if landing_root is None and not inventory_bytes:
        raise ValueError("landing_root must name the store to copy from")
    stores = {"landing": (landing, LANDING_PREFIX, landing_root), "serving": (serving, SERVING_PREFIX, serving_root)}
    landed, served = (unreadable_images(objects, prefix).select(
        F.lit(store).alias("store"), "*", F.concat_ws("/", F.lit(root), "dataset", "key").alias("source_path"))
        for store, (objects, prefix, root) in stores.items())
    found = save_once(landed.unionByName(served), f"{scratch}/unreadable")
    place = F.concat_ws("/", "store", "dataset")
    status = copy_objects(found.select(place.alias("dataset"), "key", "source_path", "content", "length"), quarantine_root,
                          OBJECTS_PER_TASK, inventory_bytes=inventory_bytes).select(F.col("dataset").alias("place"), "key", "error")
    quarantine = save_once(found.drop("content", "source_path").withColumn("place", place).join(status, ["place", "key"]).drop("place"),
                           f"{scratch}/quarantine")
    withdrawn = quarantine.where("error IS NULL")

    def left(store: str) -> DataFrame:
        gone = broadcast_if_small(withdrawn.where(F.col("store") == store).select("dataset", "key"))
        return stores[store][0].join(gone, ["dataset", "key"], "left_anti")

    folders = withdrawn.groupBy("store", "dataset", "folder").agg(F.count("key").alias("removed"), F.sum("length").alias("bytes"))
    touched = save_once(folders.where("store = 'serving'").select("dataset", F.col("folder").alias("path")), f"{scratch}/touched")
    remaining = left("serving")
    rows = save_once(annotation_rows(remaining, touched), f"{scratch}/rows")
    shells = touched.select("dataset", F.col("path").alias("ver_Info"), F.explode(F.array(*map(F.lit, SPLITS))).alias("type"))
    written = save_once(write_documents(rows, shells, serving_root, f"{scratch}/documents"), f"{scratch}/written")
    documents = written.groupBy(F.lit("serving").alias("store"), "dataset", F.col("ver_Info").alias("folder")).agg(
        *(F.sum(F.when(F.col("type") == s, F.col("rows"))).alias(f"{s}_rows") for s in SPLITS))
    report = save_once(folders.join(documents, ["store", "dataset", "folder"], "left"), f"{scratch}/report")
    return Recall(report, quarantine, left("landing"), with_documents(remaining, written, as_of))
