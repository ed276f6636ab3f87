"""Each job against its reference SQL, on the regular and the odd tables."""

from __future__ import annotations

import datetime as dt

import pytest

from lensfold.operators import folders, metrics, splits, status
from lensfold.plans import jobs
from tests.compare import assert_same


def test_build_version_is_version_four_of_all(spark, sf001):
    df = jobs.build_version_job(spark, sf001, k=4)
    assert_same(df, sf001, splits.BUILD_VERSION_4_SQL)


def test_manifest_and_lookup(spark, sf001, odd):
    from lensfold.operators import annotate
    for base in (sf001, odd):
        assert_same(jobs.image_manifest_job(spark, base), base, annotate.IMAGE_MANIFEST_SQL)
        assert_same(jobs.version_object_lookup_job(spark, base), base, annotate.VERSION_OBJECT_LOOKUP_SQL)
        rows = jobs.annotation_rows_job(spark, base).select("dataset", "type", "FilePath", "label_value")
        assert_same(rows, base, annotate.ANNOTATION_ROW_KEYS_SQL)


def test_object_listing(spark, sf001):
    sql = """SELECT DISTINCT dataset, key, length, modified_at FROM serving_objects
             WHERE dataset = 'weldseam-core' AND starts_with(key, 'version_1/') AND suffix(key, '.jpg')"""
    assert_same(jobs.object_listing_job(spark, sf001, "weldseam-core", "version_1/"), sf001, sql)
    everything = """SELECT DISTINCT dataset, key, length, modified_at FROM serving_objects WHERE suffix(key, '.jpg')"""
    assert_same(jobs.object_listing_job(spark, sf001), sf001, everything)
    assert jobs.object_listing_job(spark, sf001, "weldseam-core", "version_1_%").count() == 0


def test_documents_follow_rows(spark, sf001):
    """Each document holds exactly its split's rows, in label-then-key order."""
    rows = jobs.annotation_rows_job(spark, sf001).collect()
    docs = jobs.annotate_latest_job(spark, sf001).collect()
    want = {}
    for r in rows:
        want.setdefault((r.dataset, r.type), []).append(r)
    assert len(docs) == 2 * len({r.dataset for r in jobs.latest_change_job(spark, sf001).collect()})
    for d in docs:
        exp = sorted(want.get((d.dataset, d.type), []), key=lambda r: (-r.label_value, r.FilePath.encode()))
        assert [x.FilePath for x in d.annotation.data] == [r.FilePath for r in exp]
        assert [x.Size for x in d.annotation.data] == [r.Size for r in exp]


def test_backfill_documents_equal_explicit_versions(spark, sf001):
    """Each served folder's documents are exactly those of annotating that folder."""
    from pyspark.sql import functions as F

    from lensfold.operators import annotate
    from lensfold.sources.tables import read_table
    serving = read_table(spark, sf001, "serving_objects")
    folders = annotate.served_folders(serving).select("dataset", F.col("folder").alias("path"))
    a = annotate.annotation_document(serving)
    b = annotate.annotate_versions(serving, folders)
    assert a.count() == 2 * folders.count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_allowlist_without_inlining(spark, odd, monkeypatch):
    """Past the inlining limit the keep rule is joined and matched per row, with the same result."""
    monkeypatch.setattr(metrics, "INLINE_JOB_LIMIT", 0)
    assert_same(jobs.metric_allowlist_job(spark, odd), odd, metrics.METRIC_ALLOWLIST_SQL)


def test_promotion_jobs(spark, sf001, odd):
    from lensfold.plans import promote
    for base in (sf001, odd):
        assert_same(jobs.version_copy_job(spark, base), base, promote.VERSION_COPY_SQL)
        assert_same(jobs.promote_latest_job(spark, base), base, promote.PROMOTE_LATEST_SQL)
        appended = jobs.version_log_append_job(spark, base, as_of="2026-05-01 00:00:00")
        sql = f"""SELECT p.dataset, p.target_folder AS path, TIMESTAMP '2026-05-01 00:00:00' AS created_at
                  FROM ({promote._promotions_sql()}) p
                  WHERE NOT EXISTS (SELECT 1 FROM folder_log l WHERE l.dataset = p.dataset AND l.path = p.target_folder)"""
        assert_same(appended.select("dataset", "path", "created_at"), base, sql)
        top = spark.read.parquet(f"{base}/folder_log.parquet").agg({"id": "max"}).first()[0]
        ids = [r.id for r in appended.collect()]
        assert len(set(ids)) == len(ids) and all(i > top for i in ids)


def test_ready_events(spark, sf001):
    from zoneinfo import ZoneInfo
    import json
    import pyarrow.parquet as pq
    since = dt.datetime(2026, 3, 20, tzinfo=dt.timezone.utc)
    as_of = dt.datetime(2026, 5, 1, 0, 0, tzinfo=dt.timezone.utc)
    stamp = as_of.astimezone(ZoneInfo("Asia/Seoul")).strftime("%Y-%m-%d %H:%M:%S")
    want = {}
    for r in pq.read_table(f"{sf001}/folder_log.parquet").to_pylist():
        if r["path"] is not None and r["created_at"] is not None and r["created_at"] >= since:
            folder = r["path"].rstrip("/")
            msg = "S3에 새로운 데이터 셋이 업데이트 되었습니다. " + stamp
            want[r["id"]] = (r["dataset"], folder, msg,
                             {"event_type": "trigger_action", "client_payload": {"message": msg, "folder_path": folder}})
    got = jobs.ready_event_outbox_job(spark, sf001, since="2026-03-20 00:00:00", as_of="2026-05-01 00:00:00").collect()
    assert {r.log_id: (r.dataset, r.folder_path, r.message, json.loads(r.payload)) for r in got} == want
    assert all(r.event_type == "trigger_action" and "에" in r.payload for r in got)
