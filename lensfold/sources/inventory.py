"""An inventory of real object stores that is kept current by listing them again.

The inventory is a table of changes: each listing writes only the objects that
were added, changed or removed since the one before.  A listing counts once all
its rows are written.  One that fails, because a store or folder cannot be
read or the run is stopped, leaves the inventory as it was, so an unreachable
store never looks like an empty one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lensfold.runtime import fresh_dir
from lensfold.sinks.objects import _filesystem, save_once
from lensfold.sources.files import _subdirs, list_tree
from lensfold.streaming.versioned import VersionedTable

CHANGE_SCHEMA = "dataset string, key string, change string, length long, modified_at timestamp"


def inventory_changes(before: DataFrame, now: DataFrame) -> DataFrame:
    """What differs between two inventories with ``dataset, key, length, modified_at``.

    ``change`` is ``added``, ``changed`` (another size or modification time) or
    ``removed``; removed objects have no length and time.  Both inventories meet
    in one aggregation by object, in which repeated rows fall together.
    """
    seen = F.struct("length", "modified_at")
    none = F.lit(None).cast("struct<length:bigint,modified_at:timestamp>")
    both = before.select("dataset", "key", seen.alias("old"), none.alias("new")).unionByName(
        now.select("dataset", "key", none.alias("old"), seen.alias("new")))
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")
    return both.groupBy("dataset", "key").agg(F.max("old").alias("old"), F.max("new").alias("new")).where(
        ~F.col("old").eqNullSafe(F.col("new"))).select("dataset", "key", change.alias("change"), "new.length", "new.modified_at")


class StoreInventory:
    """The objects below ``root``, a folder with a store for each dataset, as last listed.

    The inventory lives at ``path``; any session can open it again.  Objects are
    files ``<root>/<dataset>/<key>``.  Only one listing may run at a time.
    """

    def __init__(self, spark: SparkSession, root: str, path: str):
        self.spark, self.root = spark, root
        self.table = VersionedTable(spark, path, CHANGE_SCHEMA, ["dataset", "key"])

    def objects(self) -> DataFrame:
        """``(dataset, key, length, modified_at)`` of every object at the last listing."""
        return self.table.latest().where("change <> 'removed'").select("dataset", "key", "length", "modified_at")

    def refresh(self) -> DataFrame:
        """List the stores, bring the inventory up to date, and return what changed.

        The rows have the columns of ``CHANGE_SCHEMA`` and ``listing``, which counts from 1.
        """
        import pyarrow.fs as pafs
        fs, base = _filesystem(self.root)
        if fs.get_file_info(base).type != pafs.FileType.Directory:
            raise FileNotFoundError(f"no stores at {self.root}")
        scratch = fresh_dir(self.spark, "listing")
        store = F.substring_index("rel", "/", 1)
        now = list_tree(self.spark, self.root, _subdirs(self.root), scratch, missing_ok=False).select(
            store.alias("dataset"), F.substr("rel", F.length(store) + 2).alias("key"), "length", "modified_at")
        listing = max(1, self.table.next_version())
        changes = save_once(inventory_changes(self.objects(), now), f"{scratch}/changes")
        self.table.commit(changes, listing)
        return changes.withColumn("listing", F.lit(listing))
