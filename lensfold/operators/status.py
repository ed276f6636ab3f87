"""How far each dataset's data has come, from raw files to annotation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lensfold.functions.names import LANDING_PREFIX, top_folder
from lensfold.operators.audits import ANNOTATION_COVERAGE_SQL, annotation_coverage
from lensfold.operators.feed import LATEST_CHANGE_SQL, latest_change
from lensfold.operators.folders import (LATEST_LOGGED_VERSION_SQL, NEW_VERSION_GATE_SQL, latest_logged_version,
                                        new_version_gate)
from lensfold.operators.splits import RAW_NAME_VALIDATION_SQL, UNPUBLISHED_RAW_FILES_SQL, accepted_files


def _raw_files(raw: DataFrame, landing: DataFrame) -> DataFrame:
    """Accepted files of each dataset, and those that no landing version holds.

    Files and landing names meet in one aggregation, which also removes the
    names that later versions repeat.
    """
    parts = F.split("key", "/")
    published = landing.where(F.col("key").startswith(LANDING_PREFIX) & F.col("dataset").isNotNull()).select(
        "dataset", F.try_element_at(parts, F.lit(-2)).alias("class_name"), F.element_at(parts, -1).alias("new_name"),
        F.lit(0).alias("raw"), F.lit(1).alias("landed"))
    names = accepted_files(raw).select("dataset", "class_name", "new_name", F.lit(1).alias("raw"), F.lit(0).alias("landed")).union(
        published).groupBy("dataset", "class_name", "new_name").agg(F.sum("raw").alias("raw"), F.max("landed").alias("landed"))
    return names.groupBy("dataset").agg(
        F.sum("raw").alias("accepted_files"), F.sum(F.when(F.col("landed") == 0, F.col("raw")).otherwise(0)).alias("unpublished_files"))


def dataset_status(raw: DataFrame, landing: DataFrame, serving: DataFrame, folder_log: DataFrame, records: DataFrame) -> DataFrame:
    """One row per dataset known to a store, the log or the feed.

    Accepted and unpublished raw files, the newest landing version and whether
    it would be promoted, the newest logged and the highest served version, the
    announced path, and whether that path has current documents.  Each source is
    reduced to a row per dataset first; the rows then meet in one aggregation.
    """
    gate = new_version_gate(landing, folder_log).select("dataset", "landing_version", "promote")
    folder = top_folder("key")
    served = serving.groupBy("dataset").agg(F.max(F.when(
        folder.rlike(r"^version_[0-9]{1,18}/\z"), F.regexp_extract(folder, "([0-9]+)", 1).try_cast("long"))).alias("served_version"))
    current = annotation_coverage(serving).where("has_train_doc AND has_test_doc AND NOT stale").select(
        "dataset", F.col("folder").alias("path"), F.lit(True).alias("current"))
    announced = latest_change(records).select("dataset", "path").join(current, ["dataset", "path"], "left").select(
        "dataset", F.col("path").alias("announced_path"), F.coalesce("current", F.lit(False)).alias("annotated"))
    rows = raw.select("dataset").distinct()
    for more in (_raw_files(raw, landing), landing.select("dataset").distinct(), gate, served,
                 folder_log.select("dataset").distinct(),
                 latest_logged_version(folder_log).select("dataset", F.col("version").alias("logged_version")), announced):
        rows = rows.unionByName(more, allowMissingColumns=True)
    return rows.where("dataset IS NOT NULL").groupBy("dataset").agg(
        F.coalesce(F.max("accepted_files"), F.lit(0)).alias("accepted_files"),
        F.coalesce(F.max("unpublished_files"), F.lit(0)).alias("unpublished_files"),
        F.max("landing_version").alias("landing_version"), F.coalesce(F.max("promote"), F.lit(False)).alias("promote"),
        F.max("logged_version").alias("logged_version"), F.max("served_version").alias("served_version"),
        F.max("announced_path").alias("announced_path"), F.max("annotated").alias("annotated"))


# Reference SQL (DuckDB, over the tables as views); tests compare the job with it.

DATASET_STATUS_SQL = f"""
WITH a AS (SELECT c.dataset, c.path, max(v.folder IS NOT NULL) AS annotated FROM ({LATEST_CHANGE_SQL}) c
           LEFT JOIN (SELECT * FROM ({ANNOTATION_COVERAGE_SQL}) WHERE has_train_doc AND has_test_doc AND NOT stale) v
           ON v.dataset = c.dataset AND v.folder = c.path GROUP BY ALL),
d AS (SELECT dataset FROM raw_images UNION SELECT dataset FROM landing_objects UNION SELECT dataset FROM serving_objects
      UNION SELECT dataset FROM folder_log UNION SELECT dataset FROM a)
SELECT d.dataset,
       (SELECT count(*) FROM ({RAW_NAME_VALIDATION_SQL}) r WHERE r.dataset = d.dataset AND r.status = 'ok') AS accepted_files,
       (SELECT count(*) FROM ({UNPUBLISHED_RAW_FILES_SQL}) u WHERE u.dataset = d.dataset) AS unpublished_files,
       g.landing_version, coalesce(g.promote, false) AS promote, l.version AS logged_version,
       (SELECT max(TRY_CAST(regexp_extract(key, '^version_([0-9]{{1,18}})/', 1) AS BIGINT)) FROM serving_objects s
        WHERE s.dataset = d.dataset AND regexp_matches(key, '^version_[0-9]{{1,18}}/')) AS served_version,
       a.path AS announced_path, a.annotated
FROM d LEFT JOIN ({NEW_VERSION_GATE_SQL}) g ON g.dataset = d.dataset
LEFT JOIN ({LATEST_LOGGED_VERSION_SQL}) l ON l.dataset = d.dataset LEFT JOIN a ON a.dataset = d.dataset
WHERE d.dataset IS NOT NULL
"""
