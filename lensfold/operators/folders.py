"""Version folders of the landing store and the version log.

Stores are object inventories ``(dataset, key, length, modified_at, etag,
content)``; a folder is the text before a key's first '/' plus '/'.  The log
is ``folder_log(id, dataset, path, created_at)``, appended to on each
promotion.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lensfold.functions.names import (
    LANDING_PREFIX,
    SERVING_PREFIX,
    landing_version,
    serving_folder_for,
    serving_version,
    top_folder,
)
from lensfold.sources.tables import distinct_objects


def folder_listing(landing: DataFrame) -> DataFrame:
    """Top-level folders per store with object counts and version numbers."""
    objs = distinct_objects(landing).select("dataset", top_folder("key").alias("folder"))
    counted = objs.where(F.col("folder").isNotNull()).groupBy("dataset", "folder").agg(
        F.count(F.lit(1)).alias("objects"))
    is_version = F.col("folder").startswith(LANDING_PREFIX)
    return counted.select(
        "dataset", "folder", "objects", is_version.alias("is_version"),
        F.when(is_version, landing_version("folder")).alias("version"))


def folder_first_object(landing: DataFrame) -> DataFrame:
    """Each version folder dated by its first key in byte order."""
    objs = landing.select("dataset", "key", "modified_at").where(
        F.col("key").startswith(LANDING_PREFIX) & F.col("key").contains("/"))
    objs = objs.withColumn("folder", top_folder("key"))
    first = objs.groupBy("dataset", "folder").agg(
        F.min_by(F.struct("key", "modified_at"), F.col("key")).alias("f"))
    return first.select("dataset", "folder", F.col("f.key").alias("first_key"),
                        F.col("f.modified_at").alias("first_modified"))


def latest_folder(landing: DataFrame) -> DataFrame:
    """Per dataset, the version folder whose first object is newest.

    Ties go to the smaller folder name.  The ranking runs on the per-folder
    summary, which has one row per folder, not per object.
    """
    dated = folder_first_object(landing)
    w = Window.partitionBy("dataset").orderBy(F.col("first_modified").desc(), F.col("folder").asc())
    best = dated.withColumn("rn", F.row_number().over(w)).where(F.col("rn") == 1)
    return best.select("dataset", "folder", "first_modified", landing_version("folder").alias("version"))


def version_log_scan(folder_log: DataFrame) -> DataFrame:
    """The version log with each path's serving version number."""
    return folder_log.select("id", "dataset", "path", "created_at",
                             serving_version("path").alias("version"))


def latest_logged_version(folder_log: DataFrame) -> DataFrame:
    """Per dataset, the log row with the greatest id and its version."""
    rows = folder_log.where(F.col("dataset").isNotNull())
    best = rows.groupBy("dataset").agg(
        F.max_by(F.struct("id", "path", "created_at"), F.col("id")).alias("b"))
    return best.select("dataset", "b.id", "b.path", "b.created_at",
                       serving_version("b.path").alias("version"))


def new_version_gate(landing: DataFrame, folder_log: DataFrame) -> DataFrame:
    """Whether each dataset's latest landing folder is newer than its log."""
    lf = latest_folder(landing).select("dataset", F.col("folder").alias("landing_folder"),
                                       F.col("version").alias("landing_version"))
    ll = latest_logged_version(folder_log).select(
        "dataset", F.col("path").alias("logged_path"), F.col("version").alias("logged_version"))
    j = lf.join(ll, "dataset", "left")
    promote = F.col("landing_version").isNotNull() & (
        F.col("logged_version").isNull() | (F.col("landing_version") > F.col("logged_version")))
    return j.select("dataset", "landing_folder", "landing_version", "logged_path",
                    "logged_version", F.coalesce(promote, F.lit(False)).alias("promote"))


def promotions(landing: DataFrame, folder_log: DataFrame) -> DataFrame:
    """Datasets to promote, with source and target folders."""
    gate = new_version_gate(landing, folder_log).where("promote")
    return gate.select(
        "dataset", F.col("landing_folder").alias("source_folder"),
        serving_folder_for("landing_folder").alias("target_folder"),
        F.col("landing_version").alias("version"))


def logged_versions(folder_log: DataFrame) -> DataFrame:
    """Distinct parsed versions per dataset."""
    return (version_log_scan(folder_log).where(F.col("version").isNotNull())
            .select("dataset", "version").distinct())


def skipped_versions(landing: DataFrame, folder_log: DataFrame) -> DataFrame:
    """Landing versions never logged: passed over by the latest-only rule, or pending."""
    landing_versions = folder_listing(landing).where(F.col("version").isNotNull()).select(
        "dataset", "folder", "version")
    logged = logged_versions(folder_log)
    unlogged = landing_versions.join(logged, ["dataset", "version"], "left_anti")
    max_logged = logged.groupBy("dataset").agg(F.max("version").alias("max_logged"))
    j = unlogged.join(max_logged, "dataset", "left")
    reason = F.when(F.col("max_logged").isNotNull() & (F.col("version") < F.col("max_logged")),
                    "passed_over").otherwise("pending")
    return j.select("dataset", "folder", "version", "max_logged", reason.alias("reason"))


def served_versions(serving: DataFrame) -> DataFrame:
    """Versions whose folder is exactly ``version_<digits>/`` in the serving store."""
    folders = serving.select("dataset", top_folder("key").alias("folder")).distinct()
    exact = folders.where(F.col("folder").rlike(r"^version_[0-9]+/\z"))
    return exact.select("dataset", F.regexp_extract("folder", r"^version_([0-9]+)/", 1)
                        .try_cast("long").alias("version")).distinct()


def log_store_reconcile(folder_log: DataFrame, serving: DataFrame) -> DataFrame:
    """Versions logged but not served, served but not logged, and unparseable log rows."""
    logged = logged_versions(folder_log).withColumn("l", F.lit(True))
    served = served_versions(serving).withColumn("s", F.lit(True))
    j = logged.join(served, ["dataset", "version"], "full_outer")
    mismatch = j.where(F.col("l").isNull() | F.col("s").isNull()).select(
        "dataset", "version", F.lit(None).cast("long").alias("log_id"),
        F.when(F.col("s").isNull(), "logged_not_served").otherwise("served_not_logged").alias("issue"))
    unparseable = version_log_scan(folder_log).where(F.col("version").isNull()).select(
        "dataset", F.lit(None).cast("long").alias("version"), F.col("id").alias("log_id"),
        F.lit("unparseable_path").alias("issue"))
    return mismatch.unionByName(unparseable)


__all__ = [
    "folder_listing", "folder_first_object", "latest_folder", "version_log_scan",
    "latest_logged_version", "new_version_gate", "promotions", "skipped_versions",
    "served_versions", "log_store_reconcile", "logged_versions", "SERVING_PREFIX",
]


# Reference SQL (DuckDB, over the tables as views) for the jobs above; tests
# compare each job with it.

_SERVING_VERSION_SQL = ("CASE WHEN regexp_matches({c}, 'version_([0-9]+)/?$') "
                        "THEN TRY_CAST(regexp_extract({c}, 'version_([0-9]+)/?$', 1) AS BIGINT) END")
_LANDING_VERSION_SQL = ("CASE WHEN regexp_matches({c}, 'split_ver_([0-9]+)/?$') "
                        "THEN TRY_CAST(regexp_extract({c}, 'split_ver_([0-9]+)/?$', 1) AS BIGINT) END")

VERSION_LOG_SCAN_SQL = f"""
SELECT id, dataset, path, created_at, {_SERVING_VERSION_SQL.format(c='path')} AS version
FROM folder_log
"""

LATEST_LOGGED_VERSION_SQL = f"""
SELECT dataset, id, path, created_at, {_SERVING_VERSION_SQL.format(c='path')} AS version
FROM (SELECT *, row_number() OVER (PARTITION BY dataset ORDER BY id DESC) AS rn
      FROM folder_log WHERE dataset IS NOT NULL)
WHERE rn = 1
"""

FOLDER_LISTING_SQL = f"""
SELECT dataset, folder, count(*) AS objects, starts_with(folder, 'split_ver_') AS is_version,
       CASE WHEN starts_with(folder, 'split_ver_') THEN {_LANDING_VERSION_SQL.format(c='folder')} END AS version
FROM (SELECT DISTINCT dataset, key, split_part(key, '/', 1) || '/' AS folder
      FROM landing_objects WHERE contains(key, '/'))
GROUP BY dataset, folder
"""

FOLDER_FIRST_OBJECT_SQL = """
SELECT dataset, folder, min(key) AS first_key, arg_min(modified_at, key) AS first_modified
FROM (SELECT DISTINCT dataset, key, modified_at, split_part(key, '/', 1) || '/' AS folder
      FROM landing_objects WHERE contains(key, '/') AND starts_with(key, 'split_ver_'))
GROUP BY dataset, folder
"""

LATEST_FOLDER_SQL = f"""
SELECT dataset, folder, first_modified, {_LANDING_VERSION_SQL.format(c='folder')} AS version
FROM (SELECT *, row_number() OVER (PARTITION BY dataset ORDER BY first_modified DESC, folder) AS rn
      FROM ({FOLDER_FIRST_OBJECT_SQL}))
WHERE rn = 1
"""

NEW_VERSION_GATE_SQL = f"""
SELECT f.dataset, f.folder AS landing_folder, f.version AS landing_version,
       l.path AS logged_path, l.version AS logged_version,
       coalesce(f.version IS NOT NULL AND (l.version IS NULL OR f.version > l.version), false) AS promote
FROM ({LATEST_FOLDER_SQL}) f LEFT JOIN ({LATEST_LOGGED_VERSION_SQL}) l USING (dataset)
"""

SKIPPED_VERSIONS_SQL = f"""
WITH lv AS (SELECT dataset, folder, version FROM ({FOLDER_LISTING_SQL}) WHERE version IS NOT NULL),
     logged AS (SELECT DISTINCT dataset, version FROM ({VERSION_LOG_SCAN_SQL}) WHERE version IS NOT NULL),
     mx AS (SELECT dataset, max(version) AS max_logged FROM logged GROUP BY dataset)
SELECT lv.dataset, lv.folder, lv.version, mx.max_logged,
       CASE WHEN mx.max_logged IS NOT NULL AND lv.version < mx.max_logged THEN 'passed_over' ELSE 'pending' END AS reason
FROM lv LEFT JOIN mx USING (dataset)
WHERE NOT EXISTS (SELECT 1 FROM logged g WHERE g.dataset = lv.dataset AND g.version = lv.version)
"""

LOG_STORE_RECONCILE_SQL = f"""
WITH logged AS (SELECT DISTINCT dataset, version FROM ({VERSION_LOG_SCAN_SQL}) WHERE version IS NOT NULL),
     served AS (SELECT DISTINCT dataset, CAST(regexp_extract(folder, '^version_([0-9]+)/$', 1) AS BIGINT) AS version
                FROM (SELECT dataset, split_part(key, '/', 1) || '/' AS folder FROM serving_objects
                      WHERE contains(key, '/'))
                WHERE regexp_full_match(folder, 'version_[0-9]+/'))
SELECT coalesce(l.dataset, s.dataset) AS dataset, coalesce(l.version, s.version) AS version,
       CAST(NULL AS BIGINT) AS log_id,
       CASE WHEN s.version IS NULL THEN 'logged_not_served' ELSE 'served_not_logged' END AS issue
FROM logged l FULL OUTER JOIN served s ON l.dataset = s.dataset AND l.version = s.version
WHERE l.version IS NULL OR s.version IS NULL
UNION ALL
SELECT dataset, NULL, id, 'unparseable_path' FROM ({VERSION_LOG_SCAN_SQL}) WHERE version IS NULL
"""
