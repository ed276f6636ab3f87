"""Batch jobs over a folder of tables.

Each function takes a session and the folder holding the workflow's tables
(``<base>/<name>.parquet``) and returns the job's result as a DataFrame.
Parameters default to the values the workflow uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lensfold.operators import annotate, audits, feed, folders, lineage, metrics, splits
from lensfold.sources import changelog as cl
from lensfold.sources.tables import read_table


def _t(spark: SparkSession, base: str, name: str) -> DataFrame:
    return read_table(spark, base, name)


# Change feed ---------------------------------------------------------------

def changelog_scan_job(spark, base, topics=cl.DEFAULT_TOPICS):
    return cl.changelog_scan(_t(spark, base, "changelog"), topics)


def changelog_decode_job(spark, base):
    return cl.changelog_decode(_t(spark, base, "changelog"))


def changelog_quarantine_job(spark, base):
    return cl.changelog_quarantine(_t(spark, base, "changelog"))


def captured_table_filter_job(spark, base, tables=cl.DEFAULT_TABLES):
    return cl.captured_table_filter(_t(spark, base, "changelog"), tables)


def latest_change_job(spark, base):
    return feed.latest_change(_t(spark, base, "changelog"))


def changelog_apply_job(spark, base, mirror=None):
    """Merge the whole feed into a mirror table of the log and return the mirror."""
    from lensfold.streaming.feed import apply_changes, mirror_table, read_mirror
    mirror = mirror or f"{_run_dir(spark, 'mirror')}/state"
    table = mirror_table(spark, mirror)
    apply_changes(_t(spark, base, "changelog"), table, table.next_version())
    return read_mirror(spark, mirror)


def version_log_history_job(spark, base):
    return feed.version_log_history(_t(spark, base, "changelog"))


def training_run_inputs_job(spark, base):
    return lineage.training_run_inputs(*(_t(spark, base, t) for t in ("changelog", "folder_log", "serving_objects")))


def image_lineage_job(spark, base):
    return lineage.image_lineage(*(_t(spark, base, t) for t in ("raw_images", "landing_objects", "serving_objects")))


def training_run_lineage_job(spark, base):
    return feed.training_run_lineage(_t(spark, base, "changelog"), _t(spark, base, "folder_log"))


def feed_offset_gaps_job(spark, base):
    return feed.feed_offset_gaps(_t(spark, base, "changelog"))


def feed_latency_quantiles_job(spark, base):
    return feed.feed_latency_quantiles(_t(spark, base, "changelog"))


def log_feed_reconcile_job(spark, base):
    return feed.log_feed_reconcile(_t(spark, base, "folder_log"), _t(spark, base, "changelog"))


# Stores and log ------------------------------------------------------------

def object_listing_job(spark, base, dataset=None, prefix=""):
    """Every ``.jpg`` key under ``prefix`` of one dataset's serving store, or of all stores."""
    from lensfold.operators.annotate import object_listing
    return object_listing(_t(spark, base, "serving_objects"), dataset, prefix)


def object_fetch_job(spark, base):
    """Size, modification time and leading bytes of every serving object, once per key.

    Keys listed more than once are found without the bytes; only their rows are shuffled.
    """
    from lensfold.operators.joins import broadcast_if_small
    objects = _t(spark, base, "serving_objects").select("dataset", "key", "length", "modified_at", "content")
    repeated = broadcast_if_small(objects.groupBy(F.col("dataset").alias("d"), F.col("key").alias("k")).count()
                                  .where("count > 1").drop("count"))
    again = F.col("dataset").eqNullSafe(F.col("d")) & F.col("key").eqNullSafe(F.col("k"))
    return objects.join(repeated, again, "left_anti").unionByName(
        objects.join(repeated, again, "left_semi").distinct())


def folder_listing_job(spark, base):
    return folders.folder_listing(_t(spark, base, "landing_objects"))


def folder_first_object_job(spark, base):
    return folders.folder_first_object(_t(spark, base, "landing_objects"))


def latest_folder_job(spark, base):
    return folders.latest_folder(_t(spark, base, "landing_objects"))


def version_log_scan_job(spark, base):
    return folders.version_log_scan(_t(spark, base, "folder_log"))


def latest_logged_version_job(spark, base):
    return folders.latest_logged_version(_t(spark, base, "folder_log"))


def new_version_gate_job(spark, base):
    return folders.new_version_gate(_t(spark, base, "landing_objects"), _t(spark, base, "folder_log"))


def skipped_versions_job(spark, base):
    return folders.skipped_versions(_t(spark, base, "landing_objects"), _t(spark, base, "folder_log"))


def log_store_reconcile_job(spark, base):
    return folders.log_store_reconcile(_t(spark, base, "folder_log"), _t(spark, base, "serving_objects"))


def version_object_lookup_job(spark, base):
    from pyspark.sql import functions as F
    from lensfold.operators.joins import broadcast_if_small
    ann = broadcast_if_small(feed.latest_change(_t(spark, base, "changelog")).select("dataset", "path"))
    objs = _t(spark, base, "serving_objects").select("dataset", "key", "length", "modified_at", "etag")
    j = objs.join(ann, "dataset").where(F.col("key").startswith(F.col("path")))
    return j.select("dataset", "path", "key", "length", "modified_at", "etag").distinct()


# Annotation ----------------------------------------------------------------

def _announced(spark, base):
    return feed.latest_change(_t(spark, base, "changelog")).select("dataset", "path")


def annotation_rows_quarantine_job(spark, base):
    """Unreadable images of the announced versions, saved as a quarantine table."""
    from lensfold.sinks.objects import save_once
    return save_once(annotate.annotation_rows_quarantine(_t(spark, base, "serving_objects"), _announced(spark, base)),
                     f"{_run_dir(spark, 'quarantine')}/annotation_rows")


def served_version_retention_job(spark, base, days=30, as_of=None):
    return audits.served_version_retention(_t(spark, base, "serving_objects"), _t(spark, base, "folder_log"), days, as_of or AS_OF)


def image_manifest_job(spark, base):
    return annotate.image_manifest(_t(spark, base, "serving_objects"), _announced(spark, base))


def image_dimensions_job(spark, base):
    return annotate.image_dimensions(_t(spark, base, "serving_objects"))


def image_metadata_job(spark, base):
    return annotate.image_metadata(_t(spark, base, "serving_objects"))


def annotation_rows_job(spark, base):
    return annotate.annotation_rows(_t(spark, base, "serving_objects"), _announced(spark, base))


def annotation_document_job(spark, base):
    return annotate.annotation_document(_t(spark, base, "serving_objects"))


def annotate_version_job(spark, base, pairs=None):
    """Documents of explicit ``(dataset, path)`` versions.

    Without pairs, each dataset's highest served ``version_<N>/`` folder is
    annotated, which re-creates the documents of the newest served versions.
    """
    from lensfold.operators.folders import served_versions
    serving = _t(spark, base, "serving_objects")
    if pairs is not None:
        versions = annotate.version_pairs(spark, pairs)
    else:
        top = served_versions(serving).groupBy("dataset").agg(F.max("version").alias("v"))
        folders = annotate.served_folders(serving).select(
            "dataset", F.col("folder").alias("path"),
            F.regexp_extract("folder", r"^version_([0-9]+)/$", 1).try_cast("long").alias("v"))
        versions = folders.join(top, ["dataset", "v"]).groupBy("dataset").agg(
            F.min("path").alias("path"))
    from lensfold.plans.annotate import annotate_and_publish
    run = _run_dir(spark, "annotate-version")
    return annotate_and_publish(serving, versions, f"{run}/serving", run)


def annotate_latest_job(spark, base, as_of=None):
    """Documents of each dataset's announced version, written as files, then announced."""
    from lensfold.plans.annotate import annotate_and_publish
    from lensfold.sinks.tables import OUTBOX_SCHEMA, ParquetTable
    run = _run_dir(spark, "annotate")
    outbox = ParquetTable(spark, f"{run}/outbox", OUTBOX_SCHEMA)
    announced = feed.latest_change(_t(spark, base, "changelog")).select("dataset", "path", "id")
    return annotate_and_publish(_t(spark, base, "serving_objects"), announced, f"{run}/serving", run,
                                outbox, as_of or AS_OF)


# Audits and reports --------------------------------------------------------

def landing_serving_reconcile_job(spark, base):
    return audits.landing_serving_reconcile(_t(spark, base, "landing_objects"),
                                            _t(spark, base, "serving_objects"))


def version_consistency_audit_job(spark, base):
    return audits.version_consistency_audit(_t(spark, base, "landing_objects"))


def split_balance_report_job(spark, base):
    return audits.split_balance_report(_t(spark, base, "landing_objects"))


def storage_usage_report_job(spark, base):
    return audits.storage_usage_report(_t(spark, base, "landing_objects"),
                                       _t(spark, base, "serving_objects"))


def version_diff_job(spark, base):
    return audits.version_diff(_t(spark, base, "serving_objects"))


def annotation_coverage_job(spark, base):
    return audits.annotation_coverage(_t(spark, base, "serving_objects"))


def duplicate_images_job(spark, base):
    return audits.duplicate_images(_t(spark, base, "serving_objects"))


def dataset_status_job(spark, base):
    from lensfold.operators.status import dataset_status
    return dataset_status(*(_t(spark, base, t) for t in (
        "raw_images", "landing_objects", "serving_objects", "folder_log", "changelog")))


def late_uploads_job(spark, base):
    return audits.late_uploads(_t(spark, base, "landing_objects"), _t(spark, base, "folder_log"))


def release_lead_time_job(spark, base):
    return audits.release_lead_time(_t(spark, base, "landing_objects"), _t(spark, base, "folder_log"),
                                    _t(spark, base, "changelog"))


# Raw images and builds -----------------------------------------------------

def raw_class_scan_job(spark, base):
    return splits.raw_class_scan(_t(spark, base, "raw_images"))


def raw_name_validation_job(spark, base):
    return splits.raw_name_validation(_t(spark, base, "raw_images")).select(
        "path", "dataset", "class_name", "file_name", "number", "new_name", "status")


def class_totals_job(spark, base):
    return splits.class_totals(_t(spark, base, "raw_images"))


def tranche_assign_job(spark, base):
    return splits.tranche_assign(_t(spark, base, "raw_images")).select(
        "path", "dataset", "class_name", "new_name", "rank", "tranche")


def holdout_split_job(spark, base):
    return splits.holdout_split(_t(spark, base, "raw_images")).select(
        "path", "dataset", "class_name", "tranche", "split")


def build_all_versions_job(spark, base):
    from lensfold.plans.build import publish_all_versions
    run = _run_dir(spark, "build-all")
    return publish_all_versions(_t(spark, base, "raw_images"), f"{run}/landing", run, inventory_bytes=True).objects


def unpublished_raw_files_job(spark, base):
    return splits.unpublished_raw_files(_t(spark, base, "raw_images"), _t(spark, base, "landing_objects"))


def dataset_profile_job(spark, base):
    return splits.dataset_profile(_t(spark, base, "raw_images"))


def image_quarantine_job(spark, base):
    return splits.image_quarantine(_t(spark, base, "raw_images"))


# Monitoring ----------------------------------------------------------------

def metric_allowlist_job(spark, base):
    return metrics.metric_allowlist(_t(spark, base, "metric_samples"), _t(spark, base, "scrape_jobs"))


def metric_rollup_job(spark, base):
    return metrics.metric_rollup(_t(spark, base, "metric_samples"), _t(spark, base, "scrape_jobs"))


def counter_rate_job(spark, base):
    return metrics.counter_rate(_t(spark, base, "metric_samples"))


def host_utilisation_job(spark, base):
    return metrics.host_utilisation(_t(spark, base, "metric_samples"))


def scrape_gaps_job(spark, base):
    return metrics.scrape_gaps(_t(spark, base, "metric_samples"), _t(spark, base, "scrape_jobs"))


def series_cardinality_job(spark, base):
    return metrics.series_cardinality(_t(spark, base, "metric_samples"), _t(spark, base, "scrape_jobs"))


def metric_quantiles_job(spark, base):
    return metrics.metric_quantiles(_t(spark, base, "metric_samples"), _t(spark, base, "scrape_jobs"))


def broker_outages_job(spark, base):
    return metrics.broker_outages(_t(spark, base, "metric_samples"))


# Pipelines with effects ----------------------------------------------------
#
# These write into a fresh folder under the session's checkpoint root: the
# stores, the log copy and the outbox of one run.

AS_OF = "2026-05-01 00:00:00"


def _run_dir(spark, label):
    from lensfold.runtime import fresh_dir
    return fresh_dir(spark, label)


def _log_copy(spark, base, run):
    from lensfold.sinks.tables import LOG_SCHEMA, ParquetTable
    log = ParquetTable(spark, f"{run}/folder_log", LOG_SCHEMA)
    return log.create(_t(spark, base, "folder_log").select("id", "dataset", "path", "created_at"))


def build_version_job(spark, base, k=4):
    from lensfold.plans.build import publish_version
    run = _run_dir(spark, "build")
    return publish_version(_t(spark, base, "raw_images"), k, f"{run}/landing", run, inventory_bytes=True).objects


def dataset_publish_job(spark, base, k=4):
    from lensfold.plans.build import publish_version
    run = _run_dir(spark, "publish")
    return publish_version(_t(spark, base, "raw_images"), k, f"{run}/landing", run, inventory_bytes=True).status.select(
        "dataset", "key", "source_path", "status", "bytes", "error")


def transfer_summary_job(spark, base, k=4):
    from lensfold.plans.build import publish_version
    run = _run_dir(spark, "publish")
    return publish_version(_t(spark, base, "raw_images"), k, f"{run}/landing", run, inventory_bytes=True).totals


def version_copy_job(spark, base):
    from lensfold.plans.promote import promote_latest
    run = _run_dir(spark, "copy")
    promo = promote_latest(_t(spark, base, "landing_objects"), _log_copy(spark, base, run),
                           f"{run}/serving", run, AS_OF, inventory_bytes=True)
    plan = spark.read.parquet(f"{run}/copy_plan")
    return plan.join(promo.promoted.select("dataset"), "dataset", "left_semi").select(
        "dataset", "source_key", "target_key", "length", "etag")


def promote_latest_job(spark, base, as_of=AS_OF):
    from lensfold.plans.promote import promote_latest
    run = _run_dir(spark, "promote")
    return promote_latest(_t(spark, base, "landing_objects"), _log_copy(spark, base, run),
                          f"{run}/serving", run, as_of, inventory_bytes=True).promoted


def version_log_append_job(spark, base, as_of=AS_OF):
    from lensfold.operators.folders import promotions
    from lensfold.sinks.objects import save_once
    from lensfold.sinks.tables import new_log_rows
    run = _run_dir(spark, "log")
    log = _log_copy(spark, base, run)
    cands = promotions(_t(spark, base, "landing_objects"), log.read()).select(
        "dataset", F.col("target_folder").alias("path"))
    rows = save_once(new_log_rows(log.read(), cands, as_of), f"{run}/appended")
    log.append(rows)
    return rows


def ready_event_outbox_job(spark, base, since="1970-01-01 00:00:00", as_of=AS_OF):
    """Ready events of the versions logged since a time, appended to a new outbox."""
    from lensfold.functions.times import instant
    from lensfold.sinks.objects import save_once
    from lensfold.sinks.tables import OUTBOX_SCHEMA, ParquetTable, ready_event_outbox
    run = _run_dir(spark, "outbox")
    events = save_once(ready_event_outbox(_t(spark, base, "folder_log"), since, as_of), f"{run}/events")
    ParquetTable(spark, f"{run}/outbox", OUTBOX_SCHEMA).append(events.withColumn("created_at", instant(as_of)))
    return events


def release_cycle_job(spark, base, as_of=AS_OF):
    from lensfold.plans.promote import release_cycle
    from lensfold.sinks.tables import OUTBOX_SCHEMA, ParquetTable
    run = _run_dir(spark, "release")
    outbox = ParquetTable(spark, f"{run}/outbox", OUTBOX_SCHEMA)
    return release_cycle(_t(spark, base, "landing_objects"), _t(spark, base, "serving_objects"),
                         _log_copy(spark, base, run), outbox, f"{run}/serving", run, as_of, inventory_bytes=True)


def release_repair_job(spark, base):
    """Repair each dataset's newest logged version; the time of the repair is now."""
    import datetime as dt

    from lensfold.plans.repair import repair_releases
    run = _run_dir(spark, "repair")
    return repair_releases(_t(spark, base, "landing_objects"), _t(spark, base, "serving_objects"), _t(spark, base, "folder_log"),
                           f"{run}/serving", run, dt.datetime.now(dt.timezone.utc), inventory_bytes=True).report.drop("error")


def image_recall_job(spark, base):
    """Withdraw unreadable images from both stores; the time of the recall is now."""
    import datetime as dt

    from lensfold.plans.recall import recall_images
    run = _run_dir(spark, "recall")
    return recall_images(_t(spark, base, "landing_objects"), _t(spark, base, "serving_objects"), f"{run}/quarantine", f"{run}/serving",
                         run + "/scratch", dt.datetime.now(dt.timezone.utc), inventory_bytes=True).report


def version_archive_job(spark, base):
    """Archive all served versions in a new archive and return its manifest."""
    from lensfold.plans.archive import VersionArchive
    return VersionArchive(spark, _run_dir(spark, "archive")).store(_t(spark, base, "serving_objects"), "served").drop("thing")


def annotation_write_job(spark, base):
    from lensfold.operators.annotate import annotation_rows
    from lensfold.sinks.documents import read_documents, write_documents
    from lensfold.sinks.objects import save_once
    run = _run_dir(spark, "annotate")
    versions = _announced(spark, base)
    rows = annotation_rows(_t(spark, base, "serving_objects"), versions)
    shells = versions.select("dataset", F.col("path").alias("ver_Info")).withColumn(
        "type", F.explode(F.array(F.lit("train"), F.lit("test"))))
    written = save_once(write_documents(rows, shells, f"{run}/serving", f"{run}/scratch"),
                        f"{run}/written")
    return read_documents(written, f"{run}/serving")


def promotion_backfill_job(spark, base):
    from lensfold.plans.backfill import promotion_backfill
    return promotion_backfill(_t(spark, base, "landing_objects"), _t(spark, base, "folder_log"))


# Streaming jobs --------------------------------------------------------------
#
# Each reads its table folder as a file stream, runs until the input is
# drained, and returns the resulting table.  Running again with the same
# checkpoint resumes where it stopped.

def _stream(spark, base, name, files_per_batch=None):
    """A file stream over one table: its folder of part files, or the single file."""
    import pyarrow.fs as pafs

    from lensfold.sinks.objects import _filesystem
    from lensfold.sources.tables import table_path
    from lensfold.streaming.feed import parquet_stream
    fs, path = _filesystem(table_path(base, name))
    if fs.get_file_info(path).type == pafs.FileType.Directory:
        return parquet_stream(spark, table_path(base, name), files_per_batch=files_per_batch)
    return parquet_stream(spark, base, f"{name}.parquet", files_per_batch)


def changelog_apply_stream_job(spark, base, run=None):
    from lensfold.streaming.feed import changelog_apply_stream, read_mirror
    run = run or _run_dir(spark, "mirror")
    changelog_apply_stream(_stream(spark, base, "changelog"), f"{run}/state", f"{run}/checkpoint")
    return read_mirror(spark, f"{run}/state")


def incremental_annotate_job(spark, base, run=None):
    from lensfold.streaming.feed import incremental_annotate, read_documents_table
    run = run or _run_dir(spark, "annotate-stream")
    incremental_annotate(_stream(spark, base, "changelog"), _t(spark, base, "serving_objects"),
                         f"{run}/state", f"{run}/checkpoint", store_root=f"{run}/serving")
    return read_documents_table(spark, f"{run}/state")


def metric_allowlist_stream_job(spark, base, run=None):
    from lensfold.streaming.metrics import metric_allowlist_stream
    run = run or _run_dir(spark, "allowlist-stream")
    metric_allowlist_stream(_stream(spark, base, "metric_samples"), _t(spark, base, "scrape_jobs"),
                            f"{run}/kept", f"{run}/checkpoint")
    return spark.read.parquet(f"{run}/kept")


def metric_rollup_stream_job(spark, base, run=None):
    from lensfold.streaming.metrics import metric_rollup_stream, read_rollup
    run = run or _run_dir(spark, "rollup-stream")
    metric_rollup_stream(_stream(spark, base, "metric_samples"), _t(spark, base, "scrape_jobs"),
                         f"{run}/state", f"{run}/checkpoint")
    return read_rollup(spark, f"{run}/state")


def incremental_promote_job(spark, base, run=None, as_of=AS_OF):
    from lensfold.streaming.promote import incremental_promote, read_promoted
    run = run or _run_dir(spark, "promote-stream")
    incremental_promote(_stream(spark, base, "landing_objects"), lambda: _t(spark, base, "landing_objects"),
                        _log_copy(spark, base, run), f"{run}/serving", f"{run}/state", f"{run}/checkpoint",
                        as_of, inventory_bytes=True)
    return read_promoted(spark, f"{run}/state")
