"""Cutting raw images into cumulative, reproducible train/test versions.

Files of each dataset and class are checked and renamed, ranked by a hash of
their name, cut into four consecutive tranches (15, 35, 20 and 30 percent,
each truncated separately), and each tranche is split 80/20 by a seeded
hash.  Version k holds tranches 1 to k, so each version contains the one
before it, and a file keeps its split in every version.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lensfold.functions.images import with_image_probe
from lensfold.functions.names import (
    IMAGE_SUFFIX,
    LANDING_PREFIX,
    image_number,
    normalized_name,
)
from lensfold.operators.ranking import rank_by_hash
from lensfold.sources.tables import distinct_objects

CLASSES = ("good", "defective")
TRANCHE_RATIOS = (0.15, 0.35, 0.20, 0.30)
TEST_SHARE_DIVISOR = 5  # ceil(m / 5) test files per tranche: a 20% holdout
SPLIT_SEED = 42
VERSIONS = (1, 2, 3, 4)

ACCEPTED = "ok"


def raw_class_scan(raw: DataFrame, classes: Iterable[str] = CLASSES) -> DataFrame:
    """Raw files of the class directories, with whether each is a ``.jpg``."""
    classes = list(classes)
    rows = raw.where(F.col("class_name").isin(classes) if classes else F.lit(False))
    return rows.select("path", "dataset", "class_name", "file_name", "length", "modified_at",
                       F.col("file_name").endswith(IMAGE_SUFFIX).alias("is_jpg"))


def raw_name_validation(raw: DataFrame, classes: Iterable[str] = CLASSES) -> DataFrame:
    """Every raw name checked and normalised, with a publish status.

    ``not_jpg``, ``no_number``, ``collision`` (two files of one dataset and
    class with the same number; all of them) or ``ok``.  Rejected rows stay
    in the result as the quarantine.
    """
    rows = raw_class_scan(raw, classes).select(
        "path", "dataset", "class_name", "file_name", "length", "modified_at", "is_jpg",
        image_number("file_name").alias("number"))
    could_collide = F.col("is_jpg") & F.col("number").isNotNull()
    candidates = rows.where(could_collide)
    dupes = (candidates.groupBy("dataset", "class_name", "number").count()
             .where(F.col("count") > 1).select("dataset", "class_name", "number",
                                                 F.lit(True).alias("collides")))
    # Only rows with a number take part in the join: rows without one would
    # all share the null key and meet in one task.
    j = candidates.join(dupes, ["dataset", "class_name", "number"], "left").unionByName(
        rows.where(~could_collide).withColumn("collides", F.lit(None).cast("boolean")))
    status = (F.when(~F.col("is_jpg"), "not_jpg").when(F.col("number").isNull(), "no_number")
              .when(F.col("collides"), "collision").otherwise(ACCEPTED))
    return j.select("path", "dataset", "class_name", "file_name", "number",
                    normalized_name("class_name", "number").alias("new_name"),
                    status.alias("status"), "length", "modified_at")


def accepted_files(raw: DataFrame, validated: DataFrame | None = None) -> DataFrame:
    """Files whose names passed the checks; ``validated`` reuses a saved check."""
    checked = validated if validated is not None else raw_name_validation(raw)
    return checked.where(F.col("status") == ACCEPTED)


def _tranche_sizes(n):
    return [F.floor(n.cast("double") * F.lit(float(r))).cast("long") for r in TRANCHE_RATIOS]


def class_totals(raw: DataFrame) -> DataFrame:
    """Accepted files per dataset and class and the tranche sizes they imply."""
    n = F.col("files")
    counts = accepted_files(raw).groupBy("dataset", "class_name").agg(
        F.count(F.lit(1)).alias("files"))
    sizes = _tranche_sizes(n)
    return counts.select(
        "dataset", "class_name", "files",
        *[s.alias(f"size_{i + 1}") for i, s in enumerate(sizes)],
        (n - sum(sizes[1:], sizes[0])).alias("unassigned"))


def tranche_assign(raw: DataFrame, validated: DataFrame | None = None) -> DataFrame:
    """Rank accepted files by the MD5 of their name and cut four tranches."""
    acc = accepted_files(raw, validated)
    ranked = rank_by_hash(acc, ["dataset", "class_name"], F.md5(F.col("file_name")), "file_name",
                          size="files")
    sizes = _tranche_sizes(F.col("files"))
    bound, tranche = F.lit(0).cast("long"), F.lit(None).cast("int")
    bounds = []
    for s in sizes:
        bound = bound + s
        bounds.append(bound)
    for i in reversed(range(len(bounds))):
        tranche = F.when(F.col("rank") <= bounds[i], F.lit(i + 1)).otherwise(tranche)
    return ranked.select("path", "dataset", "class_name", "new_name", "rank",
                         tranche.cast("int").alias("tranche"), "file_name", "length",
                         "modified_at")


def holdout_split(raw: DataFrame, seed: int = SPLIT_SEED, validated: DataFrame | None = None) -> DataFrame:
    """Seeded train/test split of every tranche: the first ceil(m/5) are test."""
    tranches = tranche_assign(raw, validated).where(F.col("tranche").isNotNull())
    seeded = F.md5(F.concat(F.lit(f"{seed}:"), F.col("file_name")))
    ranked = rank_by_hash(tranches, ["dataset", "class_name", "tranche"], seeded, "file_name",
                          rank="split_rank", size="tranche_files")
    n_test = F.ceil(F.col("tranche_files") / F.lit(TEST_SHARE_DIVISOR))
    split = F.when(F.col("split_rank") <= n_test, "test").otherwise("train")
    return ranked.select("path", "dataset", "class_name", "tranche", split.alias("split"),
                         "new_name", "length", "file_name", "modified_at")


def check_version(k) -> int:
    if isinstance(k, bool) or not isinstance(k, int) or k not in VERSIONS:
        raise ValueError(f"version must be one of {VERSIONS}, got {k!r}")
    return k


def _landing_key(version: F.Column) -> F.Column:
    return F.concat(F.lit(LANDING_PREFIX), version.cast("string"), F.lit("/"), F.col("split"),
                    F.lit("/"), F.col("class_name"), F.lit("/"), F.col("new_name"))


def build_all_versions(raw: DataFrame, validated: DataFrame | None = None) -> DataFrame:
    """Objects of all four cumulative versions: a file is in versions tranche..4."""
    split = holdout_split(raw, validated=validated)
    exploded = split.withColumn("version", F.explode(F.sequence(F.col("tranche"), F.lit(len(VERSIONS)))))
    return exploded.select(
        "dataset", F.col("version").cast("int").alias("version"),
        _landing_key(F.col("version")).alias("key"), "split", "class_name", "tranche",
        F.col("path").alias("source_path"), "length")


def build_version(raw: DataFrame, k: int, validated: DataFrame | None = None) -> DataFrame:
    """Objects of landing version k: tranches 1..k with their fixed split."""
    k = check_version(k)
    split = holdout_split(raw, validated=validated).where(F.col("tranche") <= k)
    return split.select("dataset", _landing_key(F.lit(k)).alias("key"), "split", "class_name",
                        "tranche", F.col("path").alias("source_path"), "length")


def unpublished_raw_files(raw: DataFrame, landing: DataFrame) -> DataFrame:
    """Accepted raw files that no landing version of their dataset holds yet."""
    parts = F.split(F.col("key"), "/")
    published = distinct_objects(landing).where(F.col("key").startswith(LANDING_PREFIX)).select(
        "dataset", F.try_element_at(parts, F.lit(-2)).alias("class_name"),
        F.element_at(parts, -1).alias("new_name")).distinct()
    acc = accepted_files(raw)
    return acc.join(published, ["dataset", "class_name", "new_name"], "left_anti").select(
        "path", "dataset", "class_name", "new_name", "modified_at")


def dataset_profile(raw: DataFrame, classes: Sequence[str] = CLASSES,
                    accuracy: int = 10_000) -> DataFrame:
    """Counts, bytes, size quantiles, unreadable files and resolutions per class."""
    rows = raw.select("dataset", "class_name", "length", "content").where(
        F.col("class_name").isin(list(classes)))
    probed = with_image_probe(rows)
    ok = F.col("probe.status") == "ok"
    q = F.percentile_approx("length", [0.5, 0.95], accuracy)
    res = F.when(ok, F.struct(F.col("probe.width"), F.col("probe.height")))
    agg = probed.groupBy("dataset", "class_name").agg(
        F.count(F.lit(1)).alias("files"), F.sum("length").alias("bytes"), q.alias("q"),
        F.sum(F.when(ok, 0).otherwise(1)).alias("unreadable"),
        F.approx_count_distinct(res, 0.01).alias("resolutions"))
    return agg.select("dataset", "class_name", "files", F.col("bytes").cast("long").alias("bytes"),
                      F.col("q")[0].cast("long").alias("median_length"),
                      F.col("q")[1].cast("long").alias("p95_length"),
                      F.col("unreadable").cast("long").alias("unreadable"),
                      F.col("resolutions").cast("long").alias("resolutions"))


def image_quarantine(raw: DataFrame, classes: Sequence[str] = CLASSES) -> DataFrame:
    """Well-named raw ``.jpg`` files whose bytes are not a readable JPEG."""
    rows = raw.select("path", "dataset", "content").where(
        F.col("class_name").isin(list(classes)) & F.col("file_name").endswith(IMAGE_SUFFIX))
    probed = with_image_probe(rows)
    status, fmt = F.col("probe.status"), F.col("probe.format")
    reason = F.when((status == "ok") & (fmt == "png"), "png_as_jpg").when(status != "ok", status)
    return probed.select("path", "dataset", reason.alias("reason")).where(F.col("reason").isNotNull())


# Reference SQL (DuckDB, over the tables as views) for the jobs above; tests
# compare each job with it.  Ranks use plain windows over whole groups.

RAW_NAME_VALIDATION_SQL = """
WITH r AS (
  SELECT path, dataset, class_name, file_name, suffix(file_name, '.jpg') AS is_jpg,
         trim(trim(regexp_extract(CASE WHEN suffix(file_name, '.jpg') THEN left(file_name, length(file_name) - 4)
                                       ELSE file_name END, '[^(]*$'), ')'), ' \t') AS t
  FROM raw_images WHERE class_name IN ('good', 'defective')),
n AS (SELECT *, CASE WHEN regexp_full_match(t, '[0-9]{1,18}') THEN CAST(t AS BIGINT) END AS number FROM r),
c AS (SELECT *, count(*) FILTER (WHERE is_jpg AND number IS NOT NULL)
                  OVER (PARTITION BY dataset, class_name, number) AS same FROM n)
SELECT path, dataset, class_name, file_name, number,
       CASE WHEN number IS NOT NULL THEN class_name || '_' || printf('%08d', number) || '.jpg' END AS new_name,
       CASE WHEN NOT is_jpg THEN 'not_jpg' WHEN number IS NULL THEN 'no_number'
            WHEN same > 1 THEN 'collision' ELSE 'ok' END AS status
FROM c
"""

CLASS_TOTALS_SQL = f"""
SELECT dataset, class_name, files,
       CAST(floor(files * 0.15::DOUBLE) AS BIGINT) AS size_1, CAST(floor(files * 0.35::DOUBLE) AS BIGINT) AS size_2,
       CAST(floor(files * 0.20::DOUBLE) AS BIGINT) AS size_3, CAST(floor(files * 0.30::DOUBLE) AS BIGINT) AS size_4,
       files - CAST(floor(files * 0.15::DOUBLE) AS BIGINT) - CAST(floor(files * 0.35::DOUBLE) AS BIGINT)
             - CAST(floor(files * 0.20::DOUBLE) AS BIGINT) - CAST(floor(files * 0.30::DOUBLE) AS BIGINT) AS unassigned
FROM (SELECT dataset, class_name, count(*) AS files FROM ({RAW_NAME_VALIDATION_SQL}) WHERE status = 'ok'
      GROUP BY dataset, class_name)
"""

TRANCHE_ASSIGN_SQL = f"""
WITH a AS (SELECT v.path, v.dataset, v.class_name, v.new_name, v.file_name,
                  row_number() OVER (PARTITION BY v.dataset, v.class_name ORDER BY md5(v.file_name), v.file_name) AS rank,
                  t.size_1 AS s1, t.size_1 + t.size_2 AS s2, t.size_1 + t.size_2 + t.size_3 AS s3,
                  t.size_1 + t.size_2 + t.size_3 + t.size_4 AS s4
           FROM ({RAW_NAME_VALIDATION_SQL}) v JOIN ({CLASS_TOTALS_SQL}) t USING (dataset, class_name)
           WHERE v.status = 'ok')
SELECT path, dataset, class_name, new_name, CAST(rank AS BIGINT) AS rank,
       CAST(CASE WHEN rank <= s1 THEN 1 WHEN rank <= s2 THEN 2 WHEN rank <= s3 THEN 3 WHEN rank <= s4 THEN 4 END AS INTEGER) AS tranche
FROM a
"""

HOLDOUT_SPLIT_SQL = f"""
WITH t AS (SELECT a.*, r.file_name, r.length FROM ({TRANCHE_ASSIGN_SQL}) a JOIN raw_images r USING (path)
           WHERE a.tranche IS NOT NULL),
s AS (SELECT *, row_number() OVER (PARTITION BY dataset, class_name, tranche ORDER BY md5('42:' || file_name), file_name) AS r,
             count(*) OVER (PARTITION BY dataset, class_name, tranche) AS m FROM t)
SELECT path, dataset, class_name, tranche, CASE WHEN r <= ceil(m / 5.0) THEN 'test' ELSE 'train' END AS split
FROM s
"""

BUILD_ALL_VERSIONS_SQL = f"""
SELECT dataset, CAST(v AS INTEGER) AS version,
       'split_ver_' || v || '/' || split || '/' || class_name || '/' || new_name AS key,
       split, class_name, tranche, source_path, length
FROM (SELECT h.dataset, h.split, h.class_name, h.tranche, h.path AS source_path, r.length, a.new_name,
             unnest(range(h.tranche, 5)) AS v
      FROM ({HOLDOUT_SPLIT_SQL}) h JOIN ({TRANCHE_ASSIGN_SQL}) a USING (path) JOIN raw_images r USING (path))
"""

BUILD_VERSION_4_SQL = f"""
SELECT dataset, key, split, class_name, tranche, source_path, length
FROM ({BUILD_ALL_VERSIONS_SQL}) WHERE version = 4
"""

UNPUBLISHED_RAW_FILES_SQL = f"""
WITH pub AS (SELECT DISTINCT dataset, string_split(key, '/')[-2] AS class_name, string_split(key, '/')[-1] AS new_name
             FROM landing_objects WHERE starts_with(key, 'split_ver_'))
SELECT v.path, v.dataset, v.class_name, v.new_name, r.modified_at
FROM ({RAW_NAME_VALIDATION_SQL}) v JOIN raw_images r USING (path)
WHERE v.status = 'ok' AND NOT EXISTS (SELECT 1 FROM pub p WHERE p.dataset = v.dataset
      AND p.class_name = v.class_name AND p.new_name = v.new_name)
"""

RAW_CLASS_SCAN_SQL = """
SELECT path, dataset, class_name, file_name, length, modified_at, suffix(file_name, '.jpg') AS is_jpg
FROM raw_images WHERE class_name IN ('good', 'defective')
"""
