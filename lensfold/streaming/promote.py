"""Promotion driven by the landing inventory as a stream.

Each micro-batch only says which datasets received new landing objects; the
decision and the copy run on the whole landing inventory of those datasets,
exactly as the daily batch run would.  The decisions of a batch are saved
before any effect and used again if it is replayed, so a replay completes what
was interrupted and repeats no log row and no result.
"""

from __future__ import annotations

import uuid

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lensfold.operators.folders import promotions
from lensfold.plans.promote import CopyFailed, promote_latest
from lensfold.sinks.objects import _filesystem, save_first
from lensfold.sinks.tables import ParquetTable

PROMOTED_SCHEMA = ("dataset string, source_folder string, target_folder string, version long, "
                   "objects long, bytes long")


def incremental_promote(landing_stream: DataFrame, landing: Callable[[], DataFrame], log: ParquetTable,
                        serving_root: str, state_path: str, checkpoint: str, as_of,
                        available_now: bool = True, landing_root: str | None = None,
                        inventory_bytes: bool = False):
    """Promote datasets whose landing inventory changed, batch by batch.

    ``landing`` returns the whole landing inventory when called.  Promoted
    rows of batch ``i`` are saved under ``<state_path>/promoted/batch=<i>``, in
    a folder of their own for each attempt; a replay adds the rows that are
    missing.  A failed copy is raised after the others' rows are saved.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        changed = batch.select("dataset").distinct()
        if changed.limit(1).count() == 0:
            return
        scope = landing().join(changed, "dataset", "left_semi")
        run = f"{state_path}/runs/{batch_id:012d}-{uuid.uuid4().hex[:8]}"
        decided = save_first(promotions(scope, log.read()), f"{state_path}/decided/batch={batch_id:012d}")
        promo = promote_latest(scope, log, serving_root, run, as_of, raise_on_failure=False,
                               landing_root=landing_root, inventory_bytes=inventory_bytes, decided=decided)
        saved = read_promoted(batch.sparkSession, state_path, batch_id).select("dataset")
        promo.promoted.join(saved, "dataset", "left_anti").write.parquet(f"{state_path}/promoted/batch={batch_id:012d}/attempt={uuid.uuid4().hex[:8]}")
        failed = promo.status.where("status <> 'copied'").select("dataset").distinct().limit(20).collect()
        if failed:
            raise CopyFailed("copy failed for datasets: " + ", ".join(r["dataset"] for r in failed))

    w = landing_stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    q = (w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 hour")).start()
    if available_now:
        q.awaitTermination()
    return q


def read_promoted(spark, state_path: str, batch_id: int | None = None) -> DataFrame:
    """Every promotion made by the stream so far, or by one of its batches."""
    from pyarrow.fs import FileType
    fs, path = _filesystem(f"{state_path}/promoted")
    if fs.get_file_info(path).type == FileType.NotFound:
        return spark.createDataFrame([], PROMOTED_SCHEMA)
    rows = spark.read.schema(f"{PROMOTED_SCHEMA}, batch long").parquet(f"{state_path}/promoted")
    return (rows if batch_id is None else rows.where(F.col("batch") == batch_id)).select(
        *[F.col(c) for c in ("dataset", "source_folder", "target_folder", "version", "objects", "bytes")])
