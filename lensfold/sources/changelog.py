"""The change-feed topic of the version log: raw records and typed envelopes.

The topic is read as a table with the columns of Spark's Kafka source
(``key``, ``value``, ``topic``, ``partition``, ``offset``, ``timestamp``,
``timestampType``), either from a Parquet capture or straight from a broker
with ``spark.read.format("kafka")``.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lensfold.sources.tables import ROW_SCHEMA

DEFAULT_TOPICS = ("labdb.public.folder_log",)
DEFAULT_TABLES = ("public.folder_log",)

ENVELOPE_COLUMNS = ("topic", "partition", "offset", "status", "op", "lsn", "source_table",
                    "snapshot", "ts_ms", "before", "after")


def read_topic(spark: SparkSession, bootstrap_servers: str, topics: Iterable[str]) -> DataFrame:
    """Bounded read of whole topics from a broker, earliest to latest offsets."""
    return (
        spark.read.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", ",".join(topics))
        .option("startingOffsets", "earliest")
        .option("endingOffsets", "latest")
        .load()
    )


def stream_topic(spark: SparkSession, bootstrap_servers: str, topics: Iterable[str],
                 max_offsets_per_trigger: int | None = None) -> DataFrame:
    """Unbounded read of topics from the earliest offsets, for the streaming jobs.

    Needs Spark's Kafka connector on the classpath.  Progress is kept in the
    streaming query's checkpoint, not in consumer groups.
    """
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", ",".join(topics))
              .option("startingOffsets", "earliest")
              .option("failOnDataLoss", "false"))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
    return reader.load()


def _utf8_text(b: Column) -> Column:
    # Invalid byte sequences become U+FFFD; null stays null.
    return F.make_valid_utf8(b.cast("string"))


def changelog_scan(records: DataFrame, topics: Iterable[str] = DEFAULT_TOPICS) -> DataFrame:
    """Every record of the listed topics, with key and value decoded as text.

    Tombstones, redelivered copies and broken values are all kept.
    """
    topics = list(topics)
    return records.where(F.col("topic").isin(topics) if topics else F.lit(False)).select(
        "topic", "partition", "offset", "timestamp",
        _utf8_text(F.col("key")).alias("key_text"),
        _utf8_text(F.col("value")).alias("value_text"),
    )


def _kind(v: Column) -> Column:
    """JSON kind of a variant value: OBJECT, STRING, ... or null when absent."""
    return F.when(v.isNotNull(), F.upper(F.substring_index(F.schema_of_variant(v), "<", 1)))


def decode_envelopes(records: DataFrame, row_schema: str = ROW_SCHEMA) -> DataFrame:
    """Parse each record's value into a typed change envelope, with row images of ``row_schema``.

    ``status`` is ``tombstone`` for a null value, ``corrupt`` when the value
    is not UTF-8 text of a JSON object holding a string ``op`` and an object
    ``source``, else ``ok``.  Envelope columns are null unless ``ok``.  The
    raw value text is kept as ``value_text`` for the quarantine.
    """
    value = F.col("value")
    text = value.cast("string")
    parsed = records.select(
        "topic", "partition", "offset", "timestamp",
        F.when(value.isNotNull() & F.is_valid_utf8(value), F.try_parse_json(text)).alias("_v"),
        _utf8_text(value).alias("value_text"),
        value.isNull().alias("_tomb"),
    )
    v = F.col("_v")
    op_v = F.try_variant_get(v, "$.op", "variant")
    src_v = F.try_variant_get(v, "$.source", "variant")
    ok = (_kind(v) == "OBJECT") & (_kind(op_v) == "STRING") & (_kind(src_v) == "OBJECT")
    status = F.when(F.col("_tomb"), "tombstone").when(ok, "ok").otherwise("corrupt")

    def field(path: str, typ: str) -> Column:
        return F.when(ok, F.try_variant_get(v, path, typ))

    def row_image(path: str) -> Column:
        img = F.try_variant_get(v, path, "variant")
        return F.when(ok & (_kind(img) == "OBJECT"), F.try_variant_get(v, path, row_schema))

    schema_name = field("$.source.schema", "string")
    table_name = field("$.source.table", "string")
    return parsed.select(
        "topic", "partition", "offset", "timestamp",
        status.alias("status"),
        field("$.op", "string").alias("op"),
        field("$.source.lsn", "bigint").alias("lsn"),
        F.concat(schema_name, F.lit("."), table_name).alias("source_table"),
        field("$.source.snapshot", "string").alias("snapshot"),
        field("$.ts_ms", "bigint").alias("ts_ms"),
        field("$.source.ts_ms", "bigint").alias("source_ts_ms"),
        row_image("$.before").alias("before"),
        row_image("$.after").alias("after"),
        "value_text",
    )


def changelog_decode(records: DataFrame) -> DataFrame:
    """Typed envelopes, one row per record, in the published column order."""
    return decode_envelopes(records).select(*ENVELOPE_COLUMNS)


def changelog_quarantine(records: DataFrame) -> DataFrame:
    """Records that are not well-formed envelopes, with their raw text."""
    return (decode_envelopes(records).where(F.col("status") != "ok")
            .select("topic", "partition", "offset", "timestamp", "status", "value_text"))


def captured_changes(records: DataFrame, tables: Iterable[str] = DEFAULT_TABLES, row_schema: str = ROW_SCHEMA) -> DataFrame:
    """Well-formed changes of the listed ``schema.table`` names only."""
    tables = list(tables)
    decoded = decode_envelopes(records, row_schema)
    keep = (F.col("status") == "ok") & (F.col("source_table").isin(tables) if tables else F.lit(False))
    return decoded.where(keep).drop("status", "value_text")


def captured_table_filter(records: DataFrame, tables: Iterable[str] = DEFAULT_TABLES) -> DataFrame:
    return captured_changes(records, tables).select(
        *[c for c in ENVELOPE_COLUMNS if c != "status"])
