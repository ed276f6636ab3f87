"""Image manifests, metadata and annotation documents of served versions.

An annotation row describes one image of a version: its key, label (1 for
``good``, 0 for ``defective``), store, display size, local modification time
and pixel size.  A document nests the rows of one split (``train`` or
``test``) under the version folder.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lensfold.functions.images import with_image_probe
from lensfold.functions.names import IMAGE_SUFFIX, SERVING_PREFIX, top_folder
from lensfold.functions.sizes import human_size
from lensfold.functions.times import local_time_text
from lensfold.operators.joins import broadcast_if_small

SPLITS = ("train", "test")
# Class folders and their labels.
CLASS_LABELS = (("good", 1), ("defective", 0))

DATA_ROW = ("struct<FilePath:string,label_value:bigint,Bucket:string,Size:string,"
            "LastModified:string,Dimensions:string>")
DOCUMENT_COLUMNS = ("dataset", "ver_Info", "type", "annotation")


def dimensions_label(probe: Column) -> Column:
    """``<width> * <height>`` for a readable image, else null."""
    return F.when(probe["status"] == "ok",
                  F.concat(probe["width"].cast("string"), F.lit(" * "), probe["height"].cast("string")))


def object_listing(serving: DataFrame, dataset: str | None, prefix: str = "") -> DataFrame:
    """Distinct ``.jpg`` keys starting with ``prefix`` literally, at any depth.

    ``dataset`` None lists every store.  A prefix matching nothing gives no
    rows.  Empty objects and hidden names are included.
    """
    rows = serving.where(F.col("key").startswith(F.lit(prefix)) & F.col("key").endswith(IMAGE_SUFFIX))
    if dataset is not None:
        rows = rows.where(F.col("dataset") == F.lit(dataset))
    return rows.select("dataset", "key", "length", "modified_at").distinct()


def image_dimensions(serving: DataFrame) -> DataFrame:
    """Format, width, height and status of every stored object with bytes."""
    objs = serving.select("dataset", "key", "content").where(F.col("content").isNotNull())
    probed = with_image_probe(objs).select("dataset", "key", "probe")
    return probed.select(
        "dataset", "key", "probe.format", "probe.width", "probe.height", "probe.status").distinct()


def _metadata_columns() -> list[Column]:
    return [
        human_size("length").alias("Size"),
        local_time_text("modified_at").alias("LastModified"),
        dimensions_label(F.col("probe")).alias("Dimensions"),
    ]


def image_metadata(serving: DataFrame) -> DataFrame:
    """Display size, local time and dimensions label of every ``.jpg`` object."""
    objs = serving.select("dataset", "key", "length", "modified_at", "content").where(
        F.col("key").endswith(IMAGE_SUFFIX))
    probed = with_image_probe(objs)
    meta = probed.select("dataset", "key", *_metadata_columns())
    return meta.distinct()


def _label_of(rest: Column) -> Column:
    """Label from the part of a key below the version folder, or null."""
    label = F.lit(None).cast("long")
    for cls, value in reversed(CLASS_LABELS):
        under = F.lit(False)
        for split in SPLITS:
            under = under | rest.startswith(f"{split}/{cls}/")
        label = F.when(under, F.lit(value).cast("long")).otherwise(label)
    return label


def _labelled_images(serving: DataFrame, versions: DataFrame) -> DataFrame:
    """Labelled images of given versions, with their headers.

    ``versions`` holds ``(dataset, path)``; an image is a ``.jpg`` key under
    ``path || <split>/<class>/`` at any depth.  The version table has one row
    per dataset, so after a size check it is broadcast and the inventory is
    never shuffled to find its images; metadata is computed only for them.
    """
    v = broadcast_if_small(versions.select("dataset", "path"))
    objs = serving.select("dataset", "key", "length", "modified_at", "content").where(
        F.col("key").endswith(IMAGE_SUFFIX))
    j = objs.join(v, "dataset").where(F.col("key").startswith(F.col("path")))
    rest = F.substr(F.col("key"), F.length("path") + 1)
    labelled = j.withColumn("label_value", _label_of(rest)).where(F.col("label_value").isNotNull())
    return with_image_probe(labelled)


def version_images(serving: DataFrame, versions: DataFrame, distinct: bool = True) -> DataFrame:
    """Labelled images of given versions, with their metadata."""
    rows = _labelled_images(serving, versions).select(
        "dataset", F.col("path").alias("ver_Info"), F.col("key").alias("FilePath"),
        "label_value", F.col("dataset").alias("Bucket"), *_metadata_columns())
    return rows.distinct() if distinct else rows


def image_manifest(serving: DataFrame, versions: DataFrame) -> DataFrame:
    """``FilePath, label_value, Bucket`` for each image of the given versions."""
    # Narrowed first, so that no header is read to tell copies apart.
    return version_images(serving, versions, distinct=False).select(
        "dataset", "FilePath", "label_value", "Bucket").distinct()


def split_rows(images: DataFrame) -> DataFrame:
    """One row per image and split named in its key; a key may name both."""
    types = F.array(*[F.when(F.col("FilePath").contains(f"/{s}/"), F.lit(s)) for s in SPLITS])
    return images.withColumn("type", F.explode(F.array_compact(types)))


def annotation_rows(serving: DataFrame, versions: DataFrame, distinct: bool = True) -> DataFrame:
    """Flat annotation rows per dataset and split.

    With ``distinct`` false, repeated inventory rows stay repeated; callers
    that group the rows anyway remove them there.
    """
    rows = split_rows(version_images(serving, versions, distinct))
    return rows.select("dataset", "ver_Info", "type", "FilePath", "label_value", "Bucket",
                       "Size", "LastModified", "Dimensions")


def annotation_rows_quarantine(serving: DataFrame, versions: DataFrame) -> DataFrame:
    """The annotation rows whose image has no readable width and height, and why.

    ``reason`` is the header's status, or ``no_content`` where the inventory
    holds no bytes.  An image that names both splits gives two rows.
    """
    images = _labelled_images(serving, versions)
    reason = F.when(F.col("content").isNull(), "no_content").otherwise(F.col("probe.status"))
    bad = images.where(dimensions_label(F.col("probe")).isNull()).select(
        "dataset", F.col("path").alias("ver_Info"), F.col("key").alias("FilePath"), reason.alias("reason")).distinct()
    return split_rows(bad).select("dataset", "ver_Info", "type", "FilePath", "reason")


def nest_documents(rows: DataFrame, folders: DataFrame) -> DataFrame:
    """One document per folder and split, rows ordered by label desc, key asc.

    ``folders`` holds ``(dataset, ver_Info)``; every folder gets a train and
    a test document, with an empty array when the split has no image.
    Identical rows appear once: the rows are gathered as a set, so copies
    in the inventory are removed in the same aggregation.
    """
    item = F.struct(
        (-F.col("label_value")).alias("k1"), F.col("FilePath").alias("k2"),
        F.struct("FilePath", "label_value", "Bucket", "Size", "LastModified",
                 "Dimensions").alias("row"))
    docs = rows.groupBy("dataset", "ver_Info", "type").agg(
        F.sort_array(F.collect_set(item)).alias("items"))
    docs = docs.select("dataset", "ver_Info", "type",
                       F.transform("items", lambda x: x["row"]).alias("data"))
    shells = folders.select("dataset", "ver_Info").distinct().withColumn(
        "type", F.explode(F.array(*[F.lit(s) for s in SPLITS])))
    j = shells.join(docs, ["dataset", "ver_Info", "type"], "left")
    empty = F.array().cast(f"array<{DATA_ROW}>")
    data = F.coalesce(F.col("data"), empty).cast(f"array<{DATA_ROW}>")
    return j.select("dataset", "ver_Info", "type", F.struct(data.alias("data")).alias("annotation"))


def annotate_versions(serving: DataFrame, versions: DataFrame) -> DataFrame:
    """Train and test documents of the given ``(dataset, path)`` versions."""
    rows = annotation_rows(serving, versions, distinct=False)
    return nest_documents(rows, versions.select("dataset", F.col("path").alias("ver_Info")))


def version_pairs(spark: SparkSession, pairs: Iterable[tuple[str, str]]) -> DataFrame:
    """Validate explicit ``(dataset, path)`` pairs and make them a table.

    A repeated pair counts once; a dataset named with two paths is rejected.
    """
    unique = sorted(set((str(d), str(p)) for d, p in pairs))
    seen: dict[str, str] = {}
    for d, p in unique:
        if d in seen and seen[d] != p:
            raise ValueError(f"dataset {d!r} is given two paths: {seen[d]!r} and {p!r}")
        seen[d] = p
    return spark.createDataFrame(unique, "dataset string, path string")


def served_folders(serving: DataFrame) -> DataFrame:
    """Distinct top-level ``version_...`` folders of the serving store."""
    folders = serving.select("dataset", top_folder("key").alias("folder")).where(
        F.col("folder").startswith(SERVING_PREFIX))
    return folders.distinct()


def annotation_document(serving: DataFrame) -> DataFrame:
    """Documents for every served version folder (a catalogue backfill).

    Each key belongs to exactly one top-level folder, so no join is needed:
    images are labelled from the part of the key below their own folder.
    """
    objs = serving.select("dataset", "key", "length", "modified_at", "content").where(
        F.col("key").endswith(IMAGE_SUFFIX) & F.col("key").startswith(SERVING_PREFIX))
    objs = objs.withColumn("ver_Info", top_folder("key")).where(F.col("ver_Info").isNotNull())
    rest = F.substr(F.col("key"), F.length("ver_Info") + 1)
    labelled = objs.withColumn("label_value", _label_of(rest)).where(F.col("label_value").isNotNull())
    probed = with_image_probe(labelled)
    images = probed.select("dataset", "ver_Info", F.col("key").alias("FilePath"), "label_value",
                           F.col("dataset").alias("Bucket"), *_metadata_columns())
    rows = split_rows(images)
    folders = served_folders(serving).select("dataset", F.col("folder").alias("ver_Info"))
    return nest_documents(rows, folders)


# Reference SQL (DuckDB, over the tables as views) for the listing parts of
# the jobs above; tests compare each job with it.  Sizes, times and pixel
# sizes are checked separately.

OBJECT_LISTING_SQL = """
SELECT DISTINCT dataset, key, length, modified_at FROM serving_objects WHERE suffix(key, '.jpg')
"""

ANNOUNCED_SQL = """
SELECT dataset, path FROM (
  SELECT json_extract_string(t, '$.after.dataset') AS dataset, json_extract_string(t, '$.after.path') AS path,
         row_number() OVER (PARTITION BY json_extract_string(t, '$.after.dataset')
                            ORDER BY TRY_CAST(json_extract(t, '$.source.lsn') AS BIGINT) DESC NULLS LAST,
                                     "partition" DESC, "offset" DESC) AS rn
  FROM (SELECT *, TRY(decode(value)) AS t FROM changelog)
  WHERE t IS NOT NULL AND json_valid(t) AND json_type(t) = 'OBJECT' AND json_type(t, '$.op') = 'VARCHAR'
    AND json_type(t, '$.source') = 'OBJECT'
    AND json_extract_string(t, '$.source.schema') || '.' || json_extract_string(t, '$.source.table') = 'public.folder_log'
    AND json_extract_string(t, '$.op') IN ('c', 'r', 'u') AND json_type(t, '$.after') = 'OBJECT'
    AND json_extract_string(t, '$.after.path') IS NOT NULL AND json_extract_string(t, '$.after.dataset') IS NOT NULL)
WHERE rn = 1
"""

IMAGE_MANIFEST_SQL = f"""
SELECT DISTINCT s.dataset, s.key AS FilePath,
       CAST(CASE WHEN starts_with(substr(s.key, length(a.path) + 1), 'train/good/')
                   OR starts_with(substr(s.key, length(a.path) + 1), 'test/good/') THEN 1 ELSE 0 END AS BIGINT) AS label_value,
       s.dataset AS Bucket
FROM serving_objects s JOIN ({ANNOUNCED_SQL}) a ON s.dataset = a.dataset
WHERE starts_with(s.key, a.path) AND suffix(s.key, '.jpg')
  AND (starts_with(s.key, a.path || 'train/good/') OR starts_with(s.key, a.path || 'train/defective/')
       OR starts_with(s.key, a.path || 'test/good/') OR starts_with(s.key, a.path || 'test/defective/'))
"""

VERSION_OBJECT_LOOKUP_SQL = f"""
SELECT DISTINCT s.dataset, a.path, s.key, s.length, s.modified_at, s.etag
FROM serving_objects s JOIN ({ANNOUNCED_SQL}) a ON s.dataset = a.dataset
WHERE starts_with(s.key, a.path)
"""

ANNOTATION_ROW_KEYS_SQL = f"""
SELECT dataset, type, FilePath, label_value
FROM (SELECT m.*, unnest(['train', 'test']) AS type FROM ({IMAGE_MANIFEST_SQL}) m)
WHERE contains(FilePath, '/' || type || '/')
"""
