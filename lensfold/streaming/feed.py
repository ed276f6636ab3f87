"""Following the change feed as a stream: the log mirror and annotations.

The topic is read with Spark's Kafka source in production; here any stream
with the Kafka source's columns works, such as a folder of Parquet captures.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lensfold.operators.feed import FEED_ORDER, change_winners, mirror_rows
from lensfold.sources.tables import ROW_SCHEMA
from lensfold.streaming.versioned import VersionedTable

WINNER_SCHEMA = (f"id long, op string, after {ROW_SCHEMA}, lsn long, partition int, "
                 "offset long")
ANNOUNCED_SCHEMA = "dataset string, path string, lsn long, partition int, offset long"
DOC_SCHEMA = ("dataset string, ver_Info string, type string, annotation struct<data:array<"
              "struct<FilePath:string,label_value:bigint,Bucket:string,Size:string,"
              "LastModified:string,Dimensions:string>>>")


def parquet_stream(spark: SparkSession, folder: str, glob: str | None = None,
                   files_per_batch: int | None = None) -> DataFrame:
    """A file stream over Parquet captures in ``folder`` (optionally a name glob)."""
    probe = spark.read.option("pathGlobFilter", glob).parquet(folder) if glob else spark.read.parquet(folder)
    reader = spark.readStream.schema(probe.schema)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def _position():
    return F.struct(*[F.col(c) for c in FEED_ORDER])


def _run(stream: DataFrame, handler, checkpoint: str, available_now: bool = True):
    w = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
    q = w.start()
    if available_now:
        q.awaitTermination()
    return q


def mirror_table(spark: SparkSession, path: str) -> VersionedTable:
    """The state of a log mirror: each id's winning change."""
    return VersionedTable(spark, path, WINNER_SCHEMA, ["id"])


def _with_earlier(fresh: DataFrame, earlier: DataFrame, key: str) -> DataFrame:
    """The row latest in feed order of every key in ``fresh``, which may be an earlier one."""
    both = fresh.withColumn("fresh", F.lit(True)).unionByName(earlier.withColumn("fresh", F.lit(False)))
    return both.groupBy(key).agg(
        F.max_by(F.struct(*[c for c in fresh.columns if c != key]), _position()).alias("w"),
        F.max("fresh").alias("fresh")).where("fresh").select(key, "w.*")


def apply_changes(records: DataFrame, table: VersionedTable, version: int) -> None:
    """Merge change records into the mirror: insert, update and delete by id.

    The mirror keeps each id's winning change, deletes included, so merging
    records that were already applied leaves it unchanged, and a change
    older in feed order than the one kept never overwrites it.
    """
    table.commit(_with_earlier(change_winners(records), table.before(version), "id"), version)


def changelog_apply_stream(records: DataFrame, state_path: str, checkpoint: str,
                           available_now: bool = True):
    """Keep a mirror of the version log current from a change-record stream.

    The mirror keeps each id's winning change, deletes included, so a change
    that arrives after one with a greater position does not overwrite it.
    Returns the started query (finished when ``available_now``).
    """
    spark = records.sparkSession
    table = mirror_table(spark, state_path)

    def merge(batch: DataFrame, batch_id: int) -> None:
        apply_changes(batch, table, batch_id)

    return _run(records, merge, checkpoint, available_now)


def read_mirror(spark: SparkSession, state_path: str) -> DataFrame:
    """The mirrored version log: one row per surviving id."""
    return mirror_rows(mirror_table(spark, state_path).latest())


def incremental_annotate(records: DataFrame, serving: DataFrame, state_path: str, checkpoint: str,
                         store_root: str | None = None, available_now: bool = True):
    """Keep each dataset's documents current for its latest announced version.

    Per micro-batch: merge the batch's announcements into the per-dataset
    latest announcement, annotate only datasets whose announced path changed,
    write their documents (and named files when ``store_root`` is given),
    and replace their rows in the documents table.
    """
    from lensfold.operators.annotate import annotation_rows, nest_documents
    from lensfold.sinks.documents import write_documents
    from lensfold.sinks.objects import save_once
    spark = records.sparkSession
    announced = VersionedTable(spark, f"{state_path}/announced", ANNOUNCED_SCHEMA, ["dataset"])
    docs = _documents_table(spark, state_path)

    def merge(batch: DataFrame, batch_id: int) -> None:
        # A fresh folder per attempt: a replayed batch never meets the files
        # of an earlier attempt.
        scratch = f"{state_path}/scratch/{batch_id:012d}-{uuid.uuid4().hex[:8]}"
        prev = announced.before(batch_id)
        best = save_once(_with_earlier(_batch_announcements(batch), prev, "dataset"), f"{scratch}/announced")
        changed = save_once(
            best.join(prev.select("dataset", F.col("path").alias("old")), "dataset", "left").where(
                ~F.col("path").eqNullSafe(F.col("old"))).select("dataset", "path"),
            f"{scratch}/changed")
        # Image rows are computed once and feed both the table and the files.
        rows = save_once(annotation_rows(serving, changed), f"{scratch}/rows")
        folders = changed.select("dataset", F.col("path").alias("ver_Info"))
        if store_root is not None:
            shells = folders.withColumn("type", F.explode(F.array(F.lit("train"), F.lit("test"))))
            save_once(write_documents(rows, shells, store_root, f"{scratch}/documents"), f"{scratch}/written")
        docs.commit(nest_documents(rows, folders), batch_id)
        announced.commit(best, batch_id)

    return _run(records, merge, checkpoint, available_now)


def _batch_announcements(batch: DataFrame) -> DataFrame:
    from lensfold.operators.feed import usable_announcements
    u = usable_announcements(batch)
    return u.select(F.col("after.dataset").alias("dataset"), F.col("after.path").alias("path"),
                    *FEED_ORDER)


def _documents_table(spark: SparkSession, state_path: str) -> VersionedTable:
    return VersionedTable(spark, f"{state_path}/documents", DOC_SCHEMA, ["dataset", "type"])


def read_documents_table(spark: SparkSession, state_path: str) -> DataFrame:
    return _documents_table(spark, state_path).latest()
