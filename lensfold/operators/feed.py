"""Change-feed analytics: latest announcement, log rebuild, gaps and latency."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lensfold.functions.names import serving_version
from lensfold.operators.ordering import with_neighbour, with_running
from lensfold.sources.changelog import DEFAULT_TABLES, captured_changes
from lensfold.sources.tables import ROW_SCHEMA

# Feed position: commit order first, then partition and offset for ties.
FEED_ORDER = ("lsn", "partition", "offset")
UPSERT_OPS = ("c", "r", "u")

# Offsets per bucket when walking a partition in parallel.
OFFSET_BUCKET = 1 << 20

# Bits of a log sequence number within a bucket, when walking a row's changes in parallel.
LSN_BITS = 30

# Training runs, a table captured on the same feed.
RUN_TABLES = ("public.train_runs",)
RUN_SCHEMA = "struct<id:bigint,run_name:string,dataset:string,started_at:bigint>"


def _position():
    return F.struct(*[F.col(c) for c in FEED_ORDER])


def usable_announcements(records: DataFrame, tables=DEFAULT_TABLES) -> DataFrame:
    """Inserts, snapshot reads and updates that name a dataset and a path."""
    return captured_changes(records, tables).where(
        F.col("op").isin(*UPSERT_OPS)
        & F.col("after.path").isNotNull() & F.col("after.dataset").isNotNull())


def latest_change(records: DataFrame, tables=DEFAULT_TABLES) -> DataFrame:
    """Per dataset, the path of the last usable record in feed order.

    A later delete or tombstone does not remove it; datasets without usable
    records give no row.  One partial aggregation, so a busy dataset does
    not land in one task before the shuffle.
    """
    usable = usable_announcements(records, tables)
    best = usable.groupBy(F.col("after.dataset").alias("dataset")).agg(
        F.max_by(F.struct(F.col("after.path").alias("path"), F.col("after.id").alias("id"),
                          "op", "lsn"), _position()).alias("b"))
    return best.select("dataset", "b.path", "b.id", "b.op", "b.lsn")


def change_winners(records: DataFrame, tables=DEFAULT_TABLES, row_schema: str = ROW_SCHEMA) -> DataFrame:
    """Per row id, the change that decides its current state.

    A change's id is ``after.id``, or ``before.id`` for a delete.  The winner
    is the change latest in feed order, so redelivered copies and records
    arriving out of order change nothing.
    """
    changes = captured_changes(records, tables, row_schema).where(F.col("op").isin(*UPSERT_OPS, "d"))
    rid = F.when(F.col("op") == "d", F.col("before.id")).otherwise(F.col("after.id"))
    keyed = changes.select(rid.alias("id"), "op", "after", *FEED_ORDER).where(F.col("id").isNotNull())
    return keyed.groupBy("id").agg(
        F.max_by(F.struct("op", "after", *FEED_ORDER), _position()).alias("w")
    ).select("id", "w.op", "w.after", "w.lsn", "w.partition", "w.offset")


def mirror_rows(winners: DataFrame) -> DataFrame:
    """Surviving log rows from per-id winning changes."""
    return winners.where(F.col("op") != "d").select(
        "id", F.col("after.dataset").alias("dataset"), F.col("after.path").alias("path"),
        F.timestamp_micros(F.col("after.created_at")).alias("created_at"))


def changelog_apply(records: DataFrame, tables=DEFAULT_TABLES) -> DataFrame:
    """The version log as rebuilt from its change feed."""
    return mirror_rows(change_winners(records, tables))


def version_log_history(records: DataFrame, tables=DEFAULT_TABLES) -> DataFrame:
    """Every state that each row of the version log has had, and from when to when it held.

    Changes of a row are ordered by ``lsn``; of several with the same one the
    last delivered counts.  A change to the state that holds already begins no
    new one, and a delete ends a state.  Times are the database's own, kept even
    if they run backwards.  Current states equal ``changelog_apply``.
    """
    changes = captured_changes(records, tables).where(F.col("op").isin(*UPSERT_OPS, "d"))
    gone = F.col("op") == "d"
    rid = F.when(gone, F.col("before.id")).otherwise(F.col("after.id"))
    image = F.struct("after.dataset", "after.path", "after.created_at")
    one = changes.select(rid.alias("id"), F.coalesce("lsn", F.lit(-(1 << 63))).alias("at"), "partition", "offset", F.struct(
        "lsn", "source_ts_ms", F.when(~gone, image).alias("image")).alias("change")).where("id IS NOT NULL").groupBy("id", "at").agg(
        F.max_by("change", F.struct("partition", "offset")).alias("change"))
    part = F.shiftright("at", LSN_BITS)
    before = with_neighbour(one, ["id"], "at", part, ["change"], prefix="last_", following=False)
    begun = before.where(~F.col("change.image").eqNullSafe(F.col("last_change.image"))).select("id", "at", "change")
    states = with_neighbour(begun, ["id"], "at", part, ["change"]).where("change.image IS NOT NULL")
    return states.select(
        "id", "change.lsn", "change.image.dataset", "change.image.path", F.timestamp_micros("change.image.created_at").alias("created_at"),
        F.timestamp_millis("change.source_ts_ms").alias("valid_from"), F.timestamp_millis("next_change.source_ts_ms").alias("valid_to"),
        F.col("next_at").isNull().alias("is_current"))


def training_run_lineage(records: DataFrame, folder_log: DataFrame) -> DataFrame:
    """Every training run with the version of its dataset that was the newest logged when it started.

    ``log_id, path, version`` belong to the log row with the greatest id among
    the dataset's rows written by then; they are null if there is none or the
    run names no dataset or time.  Runs and log rows form one sequence per
    dataset, along which the greatest id is carried.
    """
    runs = change_winners(records, RUN_TABLES, RUN_SCHEMA).where("op <> 'd'").select(
        F.col("id").alias("run_id"), "after.run_name", "after.dataset",
        F.timestamp_micros("after.started_at").alias("started_at"))
    placed = F.col("dataset").isNotNull() & F.col("started_at").isNotNull()
    entry = F.struct("id", "path")
    sequence = runs.where(placed).withColumn("entry", F.lit(None).cast("struct<id:bigint,path:string>")).unionByName(
        folder_log.where("dataset IS NOT NULL AND created_at IS NOT NULL").select(
            F.lit(None).cast("long").alias("run_id"), F.lit(None).cast("string").alias("run_name"), "dataset",
            F.col("created_at").alias("started_at"), entry.alias("entry")))
    day = F.floor(F.unix_seconds("started_at") / 86_400)
    found = with_running(sequence, ["dataset"], F.col("started_at"), day, F.col("entry"), "newest").where("run_id IS NOT NULL")
    rows = found.drop("entry").unionByName(runs.where(~placed), allowMissingColumns=True)
    return rows.select("run_id", "run_name", "dataset", "started_at", F.col("newest.id").alias("log_id"), "newest.path",
                       serving_version("newest.path").alias("version"))


def feed_offset_gaps(records: DataFrame) -> DataFrame:
    """Maximal runs of absent offsets between the least and greatest present."""
    offsets = records.select("topic", "partition", "offset").distinct()
    paired = with_neighbour(offsets, ["topic", "partition"], "offset",
                            F.floor(F.col("offset") / F.lit(OFFSET_BUCKET)), [])
    gaps = paired.where(F.col("next_offset") > F.col("offset") + 1)
    return gaps.select(
        "topic", "partition",
        (F.col("offset") + 1).alias("gap_start"),
        (F.col("next_offset") - 1).alias("gap_end"),
        (F.col("next_offset") - F.col("offset") - 1).alias("missing"),
    )


def feed_latency_quantiles(records: DataFrame, tables=DEFAULT_TABLES,
                           accuracy: int = 10_000) -> DataFrame:
    """Monthly quantiles of seconds from a log insert to its feed record."""
    from lensfold.functions.times import utc_month

    inserts = captured_changes(records, tables).where(
        (F.col("op") == "c") & F.col("after.created_at").isNotNull())
    lat = inserts.select(
        utc_month("timestamp").alias("month"),
        ((F.unix_micros("timestamp") - F.col("after.created_at")).cast("double") / 1e6).alias("s"))
    q = F.percentile_approx("s", [0.5, 0.95, 0.99], accuracy)
    return lat.groupBy("month").agg(
        F.count(F.lit(1)).alias("records"), q.alias("q"), F.max("s").alias("max_s")
    ).select("month", "records", F.col("q")[0].alias("p50_s"), F.col("q")[1].alias("p95_s"),
             F.col("q")[2].alias("p99_s"), "max_s")


def log_feed_reconcile(folder_log: DataFrame, records: DataFrame, tables=DEFAULT_TABLES) -> DataFrame:
    """Ids whose log row and feed-rebuilt row disagree, or exist on one side."""
    log = folder_log.select("id", "dataset", "path", "created_at").alias("l")
    mirror = changelog_apply(records, tables).alias("m")
    j = log.join(mirror, F.col("l.id") == F.col("m.id"), "full_outer")
    same = (F.col("l.dataset").eqNullSafe(F.col("m.dataset"))
            & F.col("l.path").eqNullSafe(F.col("m.path"))
            & F.col("l.created_at").eqNullSafe(F.col("m.created_at")))
    issue = (F.when(F.col("m.id").isNull(), "missing_in_feed")
             .when(F.col("l.id").isNull(), "missing_in_log")
             .when(~same, "differs"))
    return j.select(F.coalesce("l.id", "m.id").alias("id"), issue.alias("issue"),
                    F.col("l.path").alias("log_path"), F.col("m.path").alias("feed_path")
                    ).where(F.col("issue").isNotNull())


def change_events(old: DataFrame, new: DataFrame) -> DataFrame:
    """Change records turning snapshot ``old`` of the log into ``new``.

    Rows match on id: only in ``new`` is a create (``c``), only in ``old`` a
    delete (``d``), in both with any column different (nulls equal) an
    update (``u``).  Row images carry ``created_at`` as epoch microseconds,
    as a change-capture connector sends them.
    """
    def image(df: DataFrame, alias: str) -> DataFrame:
        return df.select("id", F.struct(
            F.col("id"), F.col("dataset"), F.col("path"),
            F.unix_micros("created_at").alias("created_at")).cast(ROW_SCHEMA).alias(alias))

    o, n = image(old, "before"), image(new, "after")
    j = o.join(n, "id", "full_outer")
    op = (F.when(F.col("before").isNull(), "c").when(F.col("after").isNull(), "d")
          .when(~F.col("before").eqNullSafe(F.col("after")), "u"))
    return j.select("id", op.alias("op"), "before", "after").where(F.col("op").isNotNull())


# Reference SQL (DuckDB, over the tables as views) for the jobs above; tests
# compare each job with it.

def _row_image_sql(side: str) -> str:
    return (f"CASE WHEN ok AND json_type(txt, '$.{side}') = 'OBJECT' THEN struct_pack("
            f"id := TRY_CAST(json_extract(txt, '$.{side}.id') AS BIGINT), "
            f"dataset := json_extract_string(txt, '$.{side}.dataset'), "
            f"path := json_extract_string(txt, '$.{side}.path'), "
            f"created_at := TRY_CAST(json_extract(txt, '$.{side}.created_at') AS BIGINT)) END")


CHANGELOG_DECODE_SQL = f"""
WITH t AS (SELECT topic, "partition", "offset", "timestamp", value, CASE WHEN json_valid(TRY(decode(value))) THEN TRY(decode(value)) END AS txt
           FROM changelog),
k AS (SELECT *, coalesce(txt IS NOT NULL AND json_valid(txt) AND json_type(txt) = 'OBJECT'
                         AND json_type(txt, '$.op') = 'VARCHAR' AND json_type(txt, '$.source') = 'OBJECT', false) AS ok
      FROM t)
SELECT topic, "partition", "offset",
       CASE WHEN value IS NULL THEN 'tombstone' WHEN ok THEN 'ok' ELSE 'corrupt' END AS status,
       CASE WHEN ok THEN json_extract_string(txt, '$.op') END AS op,
       CASE WHEN ok THEN TRY_CAST(json_extract(txt, '$.source.lsn') AS BIGINT) END AS lsn,
       CASE WHEN ok THEN json_extract_string(txt, '$.source.schema') || '.' || json_extract_string(txt, '$.source.table') END AS source_table,
       CASE WHEN ok THEN json_extract_string(txt, '$.source.snapshot') END AS snapshot,
       CASE WHEN ok THEN TRY_CAST(json_extract(txt, '$.ts_ms') AS BIGINT) END AS ts_ms,
       {_row_image_sql('before')} AS before,
       {_row_image_sql('after')} AS after
FROM k
"""

CAPTURED_TABLE_FILTER_SQL = f"""
SELECT topic, "partition", "offset", op, lsn, source_table, snapshot, ts_ms, before, after
FROM ({CHANGELOG_DECODE_SQL}) WHERE status = 'ok' AND source_table = 'public.folder_log'
"""

LATEST_CHANGE_SQL = f"""
SELECT dataset, path, id, op, lsn FROM (
  SELECT after.dataset AS dataset, after.path AS path, after.id AS id, op, lsn,
         row_number() OVER (PARTITION BY after.dataset ORDER BY lsn DESC NULLS LAST, "partition" DESC, "offset" DESC) AS rn
  FROM ({CAPTURED_TABLE_FILTER_SQL})
  WHERE op IN ('c', 'r', 'u') AND after.path IS NOT NULL AND after.dataset IS NOT NULL)
WHERE rn = 1
"""

CHANGELOG_APPLY_SQL = f"""
SELECT id, after.dataset AS dataset, after.path AS path, make_timestamp(after.created_at)::TIMESTAMPTZ AS created_at FROM (
  SELECT CASE WHEN op = 'd' THEN before.id ELSE after.id END AS id, op, after,
         row_number() OVER (PARTITION BY CASE WHEN op = 'd' THEN before.id ELSE after.id END
                            ORDER BY lsn DESC NULLS LAST, "partition" DESC, "offset" DESC) AS rn
  FROM ({CAPTURED_TABLE_FILTER_SQL}) WHERE op IN ('c', 'r', 'u', 'd'))
WHERE rn = 1 AND op <> 'd' AND id IS NOT NULL
"""

FEED_OFFSET_GAPS_SQL = """
SELECT topic, "partition", "offset" + 1 AS gap_start, nxt - 1 AS gap_end, nxt - "offset" - 1 AS missing
FROM (SELECT *, lead("offset") OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS nxt
      FROM (SELECT DISTINCT topic, "partition", "offset" FROM changelog))
WHERE nxt > "offset" + 1
"""

CHANGELOG_SCAN_SQL = """
SELECT topic, "partition", "offset", "timestamp", TRY(decode(key)) AS key_text, TRY(decode(value)) AS value_text
FROM changelog WHERE topic = 'labdb.public.folder_log'
"""

LOG_FEED_RECONCILE_SQL = f"""
SELECT coalesce(l.id, m.id) AS id,
       CASE WHEN m.id IS NULL THEN 'missing_in_feed' WHEN l.id IS NULL THEN 'missing_in_log' ELSE 'differs' END AS issue,
       l.path AS log_path, m.path AS feed_path
FROM folder_log l FULL OUTER JOIN ({CHANGELOG_APPLY_SQL}) m ON l.id = m.id
WHERE l.id IS NULL OR m.id IS NULL OR l.dataset IS DISTINCT FROM m.dataset OR l.path IS DISTINCT FROM m.path
      OR l.created_at IS DISTINCT FROM m.created_at
"""

TRAINING_RUN_LINEAGE_SQL = r"""
WITH t AS (SELECT "partition", "offset", CASE WHEN json_valid(TRY(decode(value))) THEN TRY(decode(value)) END AS txt FROM changelog),
k AS (SELECT *, json_extract_string(txt, '$.op') AS op, TRY_CAST(json_extract(txt, '$.source.lsn') AS BIGINT) AS lsn FROM t
      WHERE json_type(txt, '$.op') = 'VARCHAR' AND json_type(txt, '$.source') = 'OBJECT'
            AND json_extract_string(txt, '$.source.schema') || '.' || json_extract_string(txt, '$.source.table') = 'public.train_runs'),
c AS (SELECT *, CASE WHEN op = 'd' THEN json_extract(txt, '$.before') ELSE json_extract(txt, '$.after') END AS img
      FROM k WHERE op IN ('c', 'r', 'u', 'd')),
w AS (SELECT TRY_CAST(json_extract(img, '$.id') AS BIGINT) AS run_id, op, img, row_number() OVER (
        PARTITION BY TRY_CAST(json_extract(img, '$.id') AS BIGINT) ORDER BY lsn DESC NULLS LAST, "partition" DESC, "offset" DESC) AS rn FROM c),
r AS (SELECT run_id, json_extract_string(img, '$.run_name') AS run_name, json_extract_string(img, '$.dataset') AS dataset,
             make_timestamp(TRY_CAST(json_extract(img, '$.started_at') AS BIGINT))::TIMESTAMPTZ AS started_at
      FROM w WHERE rn = 1 AND op <> 'd' AND run_id IS NOT NULL),
n AS (SELECT r.*, (SELECT max(id) FROM folder_log l WHERE l.dataset = r.dataset AND l.created_at <= r.started_at) AS log_id FROM r)
SELECT run_id, run_name, n.dataset, started_at, log_id, l.path,
       CASE WHEN regexp_matches(l.path, 'version_([0-9]+)/?$')
            THEN TRY_CAST(regexp_extract(l.path, 'version_([0-9]+)/?$', 1) AS BIGINT) END AS version
FROM n LEFT JOIN folder_log l ON l.id = n.log_id
"""

VERSION_LOG_HISTORY_SQL = f"""
WITH s AS (SELECT "partition", "offset", TRY_CAST(json_extract(CASE WHEN json_valid(TRY(decode(value))) THEN TRY(decode(value)) END, '$.source.ts_ms') AS BIGINT) AS at_ms, topic
           FROM changelog),
c AS (SELECT CASE WHEN op = 'd' THEN before.id ELSE after.id END AS id, lsn, op = 'd' AS gone, at_ms, "partition" AS p, "offset" AS o,
             CASE WHEN op <> 'd' THEN struct_pack(d := after.dataset, p := after.path, c := after.created_at) END AS image
      FROM (SELECT DISTINCT * FROM ({CAPTURED_TABLE_FILTER_SQL})) JOIN (SELECT DISTINCT * FROM s) USING (topic, "partition", "offset")
      WHERE op IN ('c', 'r', 'u', 'd')),
u AS (SELECT * FROM c WHERE id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY id, lsn ORDER BY p DESC, o DESC) = 1),
b AS (SELECT *, lag(image) OVER w AS was FROM u WINDOW w AS (PARTITION BY id ORDER BY lsn NULLS FIRST)),
n AS (SELECT *, lead(at_ms) OVER w AS ended, lead(true) OVER w AS over FROM b WHERE image IS DISTINCT FROM was
      WINDOW w AS (PARTITION BY id ORDER BY lsn NULLS FIRST))
SELECT id, lsn, image.d AS dataset, image.p AS path, make_timestamp(image.c)::TIMESTAMPTZ AS created_at,
       make_timestamp(at_ms * 1000)::TIMESTAMPTZ AS valid_from, make_timestamp(ended * 1000)::TIMESTAMPTZ AS valid_to, over IS NULL AS is_current
FROM n WHERE NOT gone
"""
