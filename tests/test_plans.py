"""Plan shapes: column pruning, pushed filters, no row-at-a-time Python."""

from __future__ import annotations

import pytest

from lensfold.plans import jobs


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


METADATA_ONLY = ["folder_listing", "folder_first_object", "latest_folder", "storage_usage_report",
                 "object_listing", "version_object_lookup", "landing_serving_reconcile", "split_balance_report",
                 "version_diff", "annotation_coverage", "raw_class_scan", "raw_name_validation", "tranche_assign",
                 "unpublished_raw_files", "skipped_versions", "late_uploads"]


@pytest.mark.parametrize("name", METADATA_ONLY)
def test_metadata_jobs_never_read_object_bytes(spark, sf001, name):
    plan = plan_of(getattr(jobs, f"{name}_job")(spark, sf001))
    schemas = [seg.split("ReadSchema: ", 1)[1].split(">", 1)[0] for seg in plan.split("FileScan")[1:]
               if "ReadSchema: " in seg]
    assert schemas and all("content" not in s for s in schemas), schemas


@pytest.mark.parametrize("name", ["image_metadata", "image_dimensions", "annotation_rows", "dataset_profile",
                                  "image_quarantine", "metric_allowlist", "counter_rate", "changelog_decode"])
def test_no_row_at_a_time_python(spark, sf001, name):
    plan = plan_of(getattr(jobs, f"{name}_job")(spark, sf001))
    assert "BatchEvalPython" not in plan


def test_filters_reach_the_scan(spark, sf001):
    plan = plan_of(jobs.raw_class_scan_job(spark, sf001))
    assert "PushedFilters: [In(class_name" in plan or "PushedFilters: [IsNotNull(class_name), In(class_name" in plan
    plan = plan_of(jobs.image_metadata_job(spark, sf001))
    assert "StringEndsWith(key,.jpg)" in plan


def test_keep_rule_is_compiled_into_the_plan(spark, sf001):
    plan = plan_of(jobs.metric_allowlist_job(spark, sf001))
    assert "Join" not in plan and "RLIKE" in plan.upper()
