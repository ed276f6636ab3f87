"""Annotating versions with effects: named documents, then the ready event.

The image rows of the versions are computed once and saved; the documents
table, the named files and the events all come from that one result.  An
event is written only for a dataset whose two documents were both written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lensfold.functions.names import strip_trailing_slashes
from lensfold.functions.times import instant
from lensfold.operators.annotate import SPLITS, annotation_rows, nest_documents
from lensfold.sinks.documents import write_documents
from lensfold.sinks.objects import save_once
from lensfold.sinks.tables import READY_EVENT_TYPE, ParquetTable, event_message, event_payload


def annotate_and_publish(serving: DataFrame, versions: DataFrame, store_root: str, scratch: str,
                         outbox: ParquetTable | None = None, as_of=None) -> DataFrame:
    """Write the train and test documents of ``versions`` and return them.

    ``versions`` holds ``dataset, path`` and optionally ``id`` (the log row
    that announced the version, carried into the event).
    """
    cols = ["dataset", "path"] + (["id"] if "id" in versions.columns else [])
    versions = save_once(versions.select(*cols), f"{scratch}/versions")
    rows = save_once(annotation_rows(serving, versions), f"{scratch}/rows")
    folders = versions.select("dataset", F.col("path").alias("ver_Info"))
    shells = folders.withColumn("type", F.explode(F.array(*[F.lit(s) for s in SPLITS])))
    written = save_once(write_documents(rows, shells, store_root, f"{scratch}/documents"),
                        f"{scratch}/written")
    if outbox is not None:
        complete = written.groupBy("dataset").count().where(F.col("count") == len(SPLITS)).select("dataset")
        folder = strip_trailing_slashes(F.col("path"))
        msg = event_message(as_of)
        log_id = F.col("id") if "id" in versions.columns else F.lit(None).cast("long")
        events = versions.join(complete, "dataset", "left_semi").select(
            "dataset", log_id.cast("long").alias("log_id"), F.lit(READY_EVENT_TYPE).alias("event_type"),
            folder.alias("folder_path"), msg.alias("message"), event_payload(folder, msg).alias("payload"),
            instant(as_of).alias("created_at"))
        outbox.append(save_once(events, f"{scratch}/events"))
    return nest_documents(rows, folders)
