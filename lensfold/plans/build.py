"""Building landing versions from raw images and publishing them.

``build_version`` and ``build_all_versions`` (in ``operators.splits``) say
which object goes where.  Publishing writes those objects into the landing
store from executors, records a status per object once, and totals the run.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lensfold.operators.splits import build_all_versions, build_version, check_version, raw_name_validation
from lensfold.sinks.objects import OBJECTS_PER_TASK, copy_objects, save_once


@dataclass
class Publication:
    """What a build-and-publish run produced."""
    objects: DataFrame      # the version's objects, as built
    status: DataFrame       # one row per object written, saved once
    quarantine: DataFrame   # rejected raw files with their reason
    totals: DataFrame       # transfer totals per dataset, split and class


def _with_content(objects: DataFrame, raw: DataFrame) -> DataFrame:
    return objects.join(raw.select(F.col("path").alias("source_path"), "content"), "source_path")


def publish(objects: DataFrame, raw: DataFrame, landing_root: str, scratch: str,
            inventory_bytes: bool = False) -> DataFrame:
    """Write built objects to the landing store; returns the saved status table.

    Executors read the raw files; with ``inventory_bytes`` the leading bytes in
    ``raw`` stand in for them.
    """
    plan = _with_content(objects, raw) if inventory_bytes else objects
    status = copy_objects(plan, landing_root, OBJECTS_PER_TASK, inventory_bytes=inventory_bytes).select(
        "dataset", "key", "source_path", "status", "bytes", "error", "seconds")
    return save_once(status, f"{scratch}/publish_status")


def _checked_names(raw: DataFrame, scratch: str) -> tuple[DataFrame, DataFrame]:
    """Name checks run once: all rows saved, and the rejected ones as the quarantine."""
    validated = save_once(raw_name_validation(raw), f"{scratch}/names")
    quarantine = validated.where(F.col("status") != "ok").select(
        "path", "dataset", "class_name", "file_name", "status")
    return validated, quarantine


def publish_version(raw: DataFrame, k: int, landing_root: str, scratch: str,
                    inventory_bytes: bool = False) -> Publication:
    """Build landing version k and write it; k outside 1..4 is rejected first."""
    k = check_version(k)
    validated, quarantine = _checked_names(raw, scratch)
    objects = save_once(build_version(raw, k, validated), f"{scratch}/objects")
    status = publish(objects, raw, landing_root, scratch, inventory_bytes)
    return Publication(objects, status, quarantine, save_once(transfer_summary(status), f"{scratch}/totals"))


def publish_all_versions(raw: DataFrame, landing_root: str, scratch: str,
                         inventory_bytes: bool = False) -> Publication:
    """Build and write all four versions in one pass over the raw images."""
    validated, quarantine = _checked_names(raw, scratch)
    objects = save_once(build_all_versions(raw, validated), f"{scratch}/objects")
    status = publish(objects, raw, landing_root, scratch, inventory_bytes)
    return Publication(objects, status, quarantine, save_once(transfer_summary(status), f"{scratch}/totals"))


def transfer_summary(status: DataFrame) -> DataFrame:
    """Objects, bytes, failures and copy seconds rolled up by dataset, split and class."""
    parts = F.split(F.col("key"), "/")
    rows = status.select("dataset", F.element_at(parts, 2).alias("split"),
                         F.element_at(parts, 3).alias("class_name"), "bytes", "status", "seconds")
    return rows.rollup("dataset", "split", "class_name").agg(
        F.count(F.lit(1)).alias("objects"), F.sum("bytes").cast("long").alias("bytes"),
        F.sum(F.when(F.col("status") == "failed", 1).otherwise(0)).cast("long").alias("failed"),
        F.sum("seconds").alias("seconds"))
