"""Every job runs on the odd-rows tables (NULLs, repeated rows, repeated keys) and keeps its
declared key unique where the report has one."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from fleetlens.plans import jobs, runs

JOBS = [
    "tenant_scan", "tasks_by_state", "tasks_by_user", "invalid_docs", "invalid_doc_errors", "purge_logs",
    "feedback_docs", "worker_last_sync", "worker_engagement", "form_completions", "form_completion_times",
    "form_completion_times_approx", "replication_by_status", "replication_failure_reasons",
    "initial_replications", "outdated_browsers", "low_disk_users", "core_version", "replicator_backlog",
    "sentinel_backlog", "messaging_daily", "users_replication_limit", "datasource_refresh", "refresh_log",
    "scrape_targets", "scrape_status", "resolve_settings", "redact_settings", "snapshot_rows", "user_roles",
    "user_counts", "permission_users", "feature_flags", "config_sizes", "form_counts", "revision_counts",
    "transition_flags", "config_profile", "fleet_summary", "fleet_changes", "key_violations",
    "metric_samples", "monitoring_monthly", "instance_scrape_health", *jobs.FEED_JOBS,
]
KEYS = {
    "tasks_by_state": ["partner_name", "task", "day"],
    "tasks_by_user": ["partner_name", "chw", "task"],
    "invalid_docs": ["partner_name", "day"],
    "worker_last_sync": ["partner_name", "chw_id", "chw_username"],
    "form_completions": ["partner_name", "form_name"],
    "initial_replications": ["partner_name", "date"],
    "low_disk_users": ["partner_name", "user_name"],
    "outdated_browsers": ["partner_name", "user_name"],
    "core_version": ["url_id"],
    "sentinel_backlog": ["url_id", "reported"],
    "messaging_daily": ["partner_name", "reported"],
    "scrape_status": ["url_id", "created"],
    "config_profile": ["url_id", "created"],
    "snapshot_rows": ["url_id", "created", "doctype"],
    "fleet_changes": ["url_id", "month"],
    "fleet_summary": ["dimension", "key"],
    "monitoring_monthly": ["url_id", "month"],
    "instance_scrape_health": ["url_id"],
}


@pytest.mark.parametrize("name", JOBS)
def test_job_runs_on_odd_rows(spark, data_root, name):
    df = getattr(jobs, name)(spark, f"{data_root}/odd")
    n = df.count()
    assert n >= 0
    if name in KEYS:
        dup = df.groupBy(*KEYS[name]).count().where(F.col("count") > 1).count()
        assert dup == 0


@pytest.mark.parametrize("name", ["snapshot_validation", "scrape_ingest", "report_refresh"])
def test_writing_job_runs_on_odd_rows(spark, data_root, name):
    assert getattr(runs, name)(spark, f"{data_root}/odd").count() >= 0
