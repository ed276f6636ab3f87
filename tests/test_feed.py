"""Change-feed rules on small made-up topics: order, deletes, tombstones, copies."""

from __future__ import annotations

import datetime as dt
import json

from lensfold.operators import feed
from lensfold.sources import changelog as cl

T0 = dt.datetime(2026, 3, 1)
SCHEMA = ("key binary, value binary, topic string, partition int, offset long, timestamp timestamp, "
          "timestampType int")
TOPIC = "labdb.public.folder_log"


def env(op, lsn, before=None, after=None, table="folder_log"):
    """A made-up change envelope of the version log."""
    return json.dumps({"before": before, "after": after, "op": op, "ts_ms": 1,
                       "source": {"schema": "public", "table": table, "lsn": lsn, "snapshot": "false"}}).encode()


def row(i, ds, path):
    return {"id": i, "dataset": ds, "path": path, "created_at": 1_700_000_000_000_000 + i}


def topic(spark, records):
    rows = [(None, v, TOPIC, p, o, T0 + dt.timedelta(seconds=o), 0) for p, o, v in records]
    return spark.createDataFrame(rows, SCHEMA)


def test_latest_change_ignores_later_deletes_and_tombstones(spark):
    t = topic(spark, [
        (0, 0, env("c", 10, after=row(1, "a", "version_1/"))),
        (1, 0, env("c", 30, after=row(2, "a", "version_2/"))),
        (0, 1, env("d", 40, before=row(2, "a", "version_2/"))),
        (0, 2, None),
        (2, 0, env("c", 20, after=row(3, "b", "/version3"))),
        (2, 1, env("c", 20, after=row(3, "b", "/version3"))),   # redelivered copy
        (1, 1, b'{"before":null,"after":'),
        (1, 2, env("c", 99, after={"id": 9, "run_name": "r", "dataset": "a"}, table="train_runs")),
    ])
    got = {r.dataset: (r.path, r.lsn) for r in feed.latest_change(t).collect()}
    assert got == {"a": ("version_2/", 30), "b": ("/version3", 20)}


def test_empty_topic_gives_no_rows(spark):
    assert feed.latest_change(topic(spark, [])).count() == 0
    assert cl.changelog_scan(topic(spark, [])).count() == 0


def test_apply_uses_feed_order_not_arrival(spark):
    t = topic(spark, [
        (0, 5, env("u", 50, before=row(1, "a", "version_1/"), after=row(1, "a", "version_9/"))),
        (0, 6, env("c", 10, after=row(1, "a", "version_1/"))),      # older change arriving late
        (1, 0, env("c", 11, after=row(2, "a", "version_2/"))),
        (1, 1, env("d", 12, before=row(2, "a", "version_2/"))),
        (1, 2, env("r", 5, after=row(3, "b", "version_1/"))),
    ])
    got = {r.id: r.path for r in feed.changelog_apply(t).collect()}
    assert got == {1: "version_9/", 3: "version_1/"}
    doubled = t.unionByName(t)
    assert sorted(feed.changelog_apply(doubled).collect()) == sorted(feed.changelog_apply(t).collect())


def test_decode_flags_instead_of_failing(spark):
    t = topic(spark, [(0, 0, None), (0, 1, b"\x00\x00\x00\x00\x07" + env("c", 1, after=row(1, "a", "x/"))),
                      (0, 2, b'{"op": 1, "source": {}}'), (0, 3, env("c", 1, after=row(1, "a", "x/")))])
    got = [r.status for r in cl.changelog_decode(t).orderBy("offset").collect()]
    assert got == ["tombstone", "corrupt", "corrupt", "ok"]
    q = cl.changelog_quarantine(t).orderBy("offset").collect()
    assert [r.status for r in q] == ["tombstone", "corrupt", "corrupt"] and q[2].value_text.startswith('{"op"')


def test_captured_filter_with_no_tables_is_empty(spark):
    t = topic(spark, [(0, 0, env("c", 1, after=row(1, "a", "x/")))])
    assert cl.captured_table_filter(t, []).count() == 0
    assert cl.captured_table_filter(t).count() == 1


def test_offset_gaps_across_buckets(spark, monkeypatch):
    monkeypatch.setattr(feed, "OFFSET_BUCKET", 4)
    t = topic(spark, [(0, o, None) for o in [0, 1, 2, 7, 8, 13, 14, 15, 16]] + [(1, o, None) for o in [3, 4]])
    got = sorted((r.partition, r.gap_start, r.gap_end, r.missing) for r in feed.feed_offset_gaps(t).collect())
    assert got == [(0, 3, 6, 4), (0, 9, 12, 4)]


def test_change_events_between_snapshots(spark):
    s = "id long, dataset string, path string, created_at timestamp"
    old = spark.createDataFrame([(1, "a", "version_1/", T0), (2, "a", None, T0), (3, "b", "x/", T0)], s)
    new = spark.createDataFrame([(1, "a", "version_1/", T0), (2, "a", None, T0), (3, "b", "moved/x/", T0),
                                 (4, "c", "y/", T0)], s)
    got = {r.id: (r.op, r.before is None, r.after is None) for r in feed.change_events(old, new).collect()}
    assert got == {3: ("u", False, False), 4: ("c", True, False)}
    got = {r.id: r.op for r in feed.change_events(new, old).collect()}
    assert got == {3: "u", 4: "d"}


def test_mirror_merge_is_idempotent(spark, tmp_path):
    from lensfold.streaming.feed import apply_changes, mirror_table, read_mirror
    t = topic(spark, [
        (0, 0, env("c", 10, after=row(1, "a", "version_1/"))),
        (0, 1, env("c", 11, after=row(2, "a", "version_2/"))),
        (0, 2, env("d", 12, before=row(2, "a", "version_2/"))),
    ])
    table = mirror_table(spark, str(tmp_path / "mirror"))
    apply_changes(t, table, 0)
    first = sorted(read_mirror(spark, str(tmp_path / "mirror")).collect())
    apply_changes(t, table, 1)
    late = topic(spark, [(1, 0, env("c", 9, after=row(2, "a", "resurrected/")))])
    apply_changes(late, table, 2)
    assert sorted(read_mirror(spark, str(tmp_path / "mirror")).collect()) == first
    assert [r.id for r in first] == [1]
