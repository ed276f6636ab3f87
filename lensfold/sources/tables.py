"""Readers for the workflow's tables.

Every table lives as Parquet under one base folder, ``<base>/<name>.parquet``
(a file or a folder of part files).  The readers only declare the scan;
filters and column selections applied later reach the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TABLES = (
    "raw_images", "landing_objects", "serving_objects", "folder_log", "changelog",
    "metric_samples", "scrape_jobs",
)

ROW_SCHEMA = "struct<id:bigint,dataset:string,path:string,created_at:bigint>"


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Scan one table; a missing table raises instead of reading as empty."""
    return spark.read.parquet(table_path(base, name))


def distinct_objects(objects: DataFrame, *cols: str) -> DataFrame:
    """One row per (dataset, key) of an object inventory.

    Repeated inventory rows are identical copies, so removing identical rows
    leaves one per object.  A plain ``distinct`` keeps the hash aggregation
    (``dropDuplicates`` on a subset falls back to a sort-based one for text
    columns); only the named columns travel through the shuffle, and the
    partial aggregation removes copies before it.
    """
    wanted = ["dataset", "key", *[c for c in cols if c not in ("dataset", "key")]]
    return objects.select(*wanted).distinct()


def objects_under(objects: DataFrame, prefix) -> DataFrame:
    """Objects whose key starts with ``prefix`` literally (no wildcards)."""
    p = F.lit(prefix) if isinstance(prefix, str) else prefix
    return objects.where(F.col("key").startswith(p))
