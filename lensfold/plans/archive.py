"""An archive of all served versions that holds every distinct content once.

Versions are cumulative, so most images of a version are also in the next one.
The archive keeps contents apart from manifests: a run adds only contents that
no earlier run has stored, then writes its manifest.  A manifest is complete
once it exists, and every version in it can be restored from the archive alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lensfold.functions.names import top_folder
from lensfold.sinks.objects import _filesystem, save_once
from lensfold.sinks.tables import ParquetTable

CONTENT_SCHEMA = "dataset string, thing string, content binary"
# What an object holds, as text: its length, the digest of its content and its entity tag.
THING = "concat_ws('/', coalesce(string(length), 'null'), coalesce(sha2(content, 256), 'null'), etag)"

VERSION_ARCHIVE_SQL = """
SELECT dataset, key, length, etag, modified_at,
       min(key) OVER (PARTITION BY dataset, length, etag, content) AS stored_as
FROM (SELECT DISTINCT dataset, key, length, etag, modified_at, content FROM serving_objects
      WHERE starts_with(key, 'version_') AND contains(key, '/'))
"""


class VersionArchive:
    """The archive in a folder; ``contents`` and ``manifests`` are Parquet tables."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")
        self.table = ParquetTable(spark, f"{self.path}/contents", CONTENT_SCHEMA)

    def contents(self) -> DataFrame:
        """``(dataset, thing, content)``: each distinct content of a dataset once."""
        import pyarrow.fs as pafs
        fs, base = _filesystem(self.table.path)
        if fs.get_file_info(base).type == pafs.FileType.NotFound:
            return self.spark.createDataFrame([], CONTENT_SCHEMA)
        return self.table.read()

    def manifest(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.path}/manifests/{name}")

    def store(self, serving: DataFrame, name: str) -> DataFrame:
        """Archive every object below the ``version_`` folders, with a manifest called ``name``.

        The manifest has a row per object: ``dataset, key, length, etag,
        modified_at``, ``stored_as`` (the least key of the dataset that holds
        the same) and ``thing``, by which the content is found.  Contents travel
        through a shuffle only if they are new.  A run that was stopped is
        repeated under the same name and adds what is still missing.
        """
        versions = serving.where(top_folder("key").startswith("version_")).withColumn("thing", F.expr(THING))
        objects = versions.select("dataset", "key", "length", "etag", "modified_at", "thing").distinct()
        least = objects.groupBy("dataset", "thing").agg(F.min("key").alias("stored_as"))
        new = least.join(self.contents().select("dataset", "thing"), ["dataset", "thing"], "left_anti")
        self.table.append(versions.select("dataset", "thing", F.col("key").alias("stored_as"), "content").join(
            new, ["dataset", "thing", "stored_as"], "left_semi").dropDuplicates(["dataset", "thing"]).select("dataset", "thing", "content"))
        return save_once(objects.join(least, ["dataset", "thing"]).select(
            "dataset", "key", "length", "etag", "modified_at", "stored_as", "thing"), f"{self.path}/manifests/{name}")

    def restore(self, name: str, folder: str | None = None) -> DataFrame:
        """The objects of a manifest as they were served, of one version ``folder`` or of all."""
        rows = self.manifest(name)
        if folder is not None:
            rows = rows.where(F.col("key").startswith(folder))
        return rows.join(self.contents(), ["dataset", "thing"]).select("dataset", "key", "length", "modified_at", "etag", "content")
