"""Tables kept current by micro-batches, each of which writes only its own changes.

``foreachBatch`` may run a batch again after a failure.  A batch's rows go to a
new folder that carries the batch id; once that is complete (Spark's
``_SUCCESS`` marker), running the batch again writes nothing.  Readers take the
newest row of each key.  After every hundred batches the changes are merged
into one folder, so reads stay short and a batch writes, on average, a
hundredth of the table besides its changes.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lensfold.sinks.objects import _filesystem

MERGE_AFTER = 100


class VersionedTable:
    """Rows told apart by ``keys``; a later batch's row replaces an earlier one."""

    def __init__(self, spark: SparkSession, path: str, schema: str, keys: list[str]):
        self.spark, self.path, self.schema, self.keys = spark, path.rstrip("/"), schema, keys
        self.written: list[str] = []

    def _folders(self, before: int | None = None) -> dict[int, str]:
        """By batch id, the last merged folder and those with later changes."""
        import pyarrow.fs as pafs
        fs, base = _filesystem(self.path)
        if fs.get_file_info(base).type != pafs.FileType.Directory:
            return {}
        names = [f.base_name for f in fs.get_file_info(pafs.FileSelector(base)) if f.type == pafs.FileType.Directory]
        found: dict[int, str] = {}
        for name in sorted((n for n in names if n[:12].isdigit()), reverse=True):
            batch = int(name[:12])
            if batch in found or (before is not None and batch >= before):
                continue
            if fs.get_file_info(f"{base}/{name}/_SUCCESS").type == pafs.FileType.File:
                found[batch] = name
                if "-merged-" in name:
                    break
        return found

    def _read(self, folders: dict[int, str]) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        rows = self.spark.read.schema(f"{self.schema}, batch long").parquet(*[f"{self.path}/{n}" for n in folders.values()])
        columns = [c for c in rows.columns if c != "batch"]
        return rows.groupBy(*self.keys).agg(F.max_by(F.struct(*columns), "batch").alias("newest")).select("newest.*")

    def latest(self) -> DataFrame:
        return self._read(self._folders())

    def before(self, batch_id: int) -> DataFrame:
        return self._read(self._folders(batch_id))

    def next_version(self) -> int:
        return max(self._folders(), default=-1) + 1

    def _write(self, rows: DataFrame, batch_id: int, kind: str) -> None:
        name = f"{batch_id:012d}-{kind}-{uuid.uuid4().hex[:8]}"
        rows.withColumn("batch", F.lit(batch_id).cast("long")).write.parquet(f"{self.path}/{name}")
        self.written.append(name)

    def commit(self, rows: DataFrame, batch_id: int) -> None:
        """Save a batch's new and changed rows, one for each key."""
        folders = self._folders()
        if batch_id not in folders:
            self._write(rows, batch_id, "changes")
        if len(folders) >= MERGE_AFTER:
            self._write(self.latest(), batch_id, "merged")
            self._remove_superseded()

    def _remove_superseded(self) -> None:
        """Remove what this object wrote before the last merge but one; readers may still hold the rest."""
        merged = [n for n in self.written if "-merged-" in n]
        if len(merged) > 1:
            fs, base = _filesystem(self.path)
            for name in [n for n in self.written if n < merged[-2]]:
                fs.delete_dir(f"{base}/{name}")
                self.written.remove(name)
