"""Append-only tables kept as Parquet folders: the version log and the outbox."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lensfold.functions.names import strip_trailing_slashes
from lensfold.functions.times import EVENT_TIME_PATTERN, instant, local_time_text

LOG_SCHEMA = "id long, dataset string, path string, created_at timestamp"
OUTBOX_SCHEMA = ("dataset string, log_id long, event_type string, folder_path string, "
                 "message string, payload string, created_at timestamp")

# The notification the serving side expects when a new version is ready:
# event type, and the message text that precedes the local time.
READY_EVENT_TYPE = "trigger_action"
READY_MESSAGE = "S3에 새로운 데이터 셋이 업데이트 되었습니다. "


class ParquetTable:
    """An append-only table in a folder of Parquet files.

    Reads fail loudly when the folder is missing; appends add new files and
    never rewrite existing ones.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark, self.path, self.schema = spark, path, schema

    def read(self) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(self.path)

    def append(self, rows: DataFrame) -> None:
        rows.write.mode("append").parquet(self.path)

    def create(self, rows: DataFrame) -> "ParquetTable":
        rows.write.mode("errorifexists").parquet(self.path)
        return self


class JdbcTable:
    """The version log in a database, through Spark's JDBC source and sink.

    Reads push the projection down; appends never update existing rows.  A
    read error raises.  Needs the database's JDBC driver on the classpath.
    """

    def __init__(self, spark: SparkSession, url: str, table: str, properties: dict | None = None):
        self.spark, self.url, self.table = spark, url, table
        self.properties = dict(properties or {})

    def read(self) -> DataFrame:
        return self.spark.read.jdbc(self.url, self.table, properties=self.properties)

    def append(self, rows: DataFrame) -> None:
        rows.write.jdbc(self.url, self.table, mode="append", properties=self.properties)


def new_log_rows(log: DataFrame, candidates: DataFrame, as_of, repeat: bool = False) -> DataFrame:
    """Log rows for ``(dataset, path)`` candidates not yet logged.

    With ``repeat`` only the newest row of each dataset counts as logged: a
    promotion must leave its folder as the dataset's newest log row.

    Ids continue after the log's greatest id, in (dataset, path) order; the
    table has a single writer, as a database sequence would guarantee.
    """
    logged = log.groupBy("dataset").agg(F.max_by("path", "id").alias("path")) if repeat else log.select("dataset", "path")
    fresh = candidates.select("dataset", "path").distinct().join(logged, ["dataset", "path"], "left_anti")
    top = log.agg(F.max("id")).first()[0] or 0
    w = Window.orderBy("dataset", "path")
    at = instant(as_of)
    return fresh.select((F.lit(top) + F.row_number().over(w)).cast("long").alias("id"),
                        "dataset", "path", at.alias("created_at"))


def event_message(as_of) -> F.Column:
    at = instant(as_of)
    return F.concat(F.lit(READY_MESSAGE), local_time_text(at, pattern=EVENT_TIME_PATTERN))


def event_payload(folder_path: F.Column, message: F.Column) -> F.Column:
    return F.to_json(F.struct(
        F.lit(READY_EVENT_TYPE).alias("event_type"),
        F.struct(message.alias("message"), folder_path.alias("folder_path")).alias("client_payload")))


def ready_event_outbox(folder_log: DataFrame, since, as_of) -> DataFrame:
    """'Dataset ready' events for log rows created at or after ``since``."""
    at = instant(since)
    rows = folder_log.where(F.col("path").isNotNull() & (F.col("created_at") >= at))
    folder = strip_trailing_slashes("path")
    msg = event_message(as_of)
    return rows.select("dataset", F.col("id").alias("log_id"), F.lit(READY_EVENT_TYPE).alias("event_type"),
                       folder.alias("folder_path"), msg.alias("message"),
                       event_payload(folder, msg).alias("payload"))
