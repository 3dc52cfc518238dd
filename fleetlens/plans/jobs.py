"""One job per report: ``job(spark, tables_dir, ...)`` reads the input tables and returns the
report DataFrame (lazy; nothing is collected to the driver).
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from fleetlens.operators import (
    activity, checks, feature_sets as sets, feeds, fleet, history, profile, records, scorecard, scrapes, settings, snapshots, tasks, telemetry, workers,
)
from fleetlens.params import DEFAULT_AS_OF, DEFAULT_PREFIX
from fleetlens.sources.tables import Tables
from fleetlens.sources.tenancy import tenant_scan as _tenant_scan


def tenant_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every active tenant's documents, tagged by tenant, exact repeats once."""
    t = Tables(spark, tables_dir)
    return _tenant_scan(t.docs, t.tenants)


def tasks_by_state(spark: SparkSession, tables_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    t = Tables(spark, tables_dir)
    return tasks.tasks_by_state(t.docs, t.tenants, as_of)


def tasks_by_user(spark: SparkSession, tables_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    t = Tables(spark, tables_dir)
    return tasks.tasks_by_user(t.docs, t.tenants, as_of)


def invalid_docs(spark: SparkSession, tables_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    t = Tables(spark, tables_dir)
    return records.invalid_docs(t.docs, t.tenants, as_of)


def invalid_doc_errors(spark: SparkSession, tables_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    t = Tables(spark, tables_dir)
    return records.invalid_doc_errors(t.docs, t.tenants, as_of)


def purge_logs(spark: SparkSession, tables_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    t = Tables(spark, tables_dir)
    return records.purge_logs(t.docs, t.tenants, as_of)


def feedback_docs(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return records.feedback_docs(t.meta, t.tenants)


def worker_last_sync(spark: SparkSession, tables_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    t = Tables(spark, tables_dir)
    return workers.worker_last_sync(t.forms, t.docs, t.tenants, as_of)


def worker_engagement(spark: SparkSession, tables_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    return workers.worker_engagement(worker_last_sync(spark, tables_dir, as_of), as_of)


def form_completions(spark: SparkSession, tables_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    t = Tables(spark, tables_dir)
    return telemetry.form_completions(t.metrics, t.tenants, as_of)


def form_completion_times(spark: SparkSession, tables_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    t = Tables(spark, tables_dir)
    return telemetry.form_completion_times(t.metrics, t.tenants, as_of)


def form_completion_times_approx(spark: SparkSession, tables_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    t = Tables(spark, tables_dir)
    return telemetry.form_completion_times_approx(t.metrics, t.tenants, as_of)


def replication_by_status(spark: SparkSession, tables_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    t = Tables(spark, tables_dir)
    return telemetry.replication_by_status(t.metrics, t.tenants, as_of)


def replication_failure_reasons(spark: SparkSession, tables_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    t = Tables(spark, tables_dir)
    return telemetry.replication_failure_reasons(t.metrics, t.tenants, as_of)


def initial_replications(spark: SparkSession, tables_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    t = Tables(spark, tables_dir)
    return telemetry.initial_replications(t.devices, t.tenants, as_of)


def outdated_browsers(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return telemetry.outdated_browsers(t.devices, t.meta, t.tenants)


def low_disk_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return telemetry.low_disk_users(t.devices, t.tenants)


def core_version(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return snapshots.core_version(t.snapshots, t.urls)


def replicator_backlog(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return snapshots.replicator_backlog(t.checkpoints, t.urls, t.snapshots)


def sentinel_backlog(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return snapshots.sentinel_backlog(t.snapshots, t.urls)


def messaging_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return snapshots.messaging_daily(t.snapshots, t.urls)


def users_replication_limit(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return snapshots.users_replication_limit(t.snapshots, t.urls)


def datasource_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return snapshots.datasource_refresh(t.snapshots, t.urls)


def refresh_log(spark: SparkSession, tables_dir: str, as_of: datetime = DEFAULT_AS_OF, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    t = Tables(spark, tables_dir)
    return snapshots.refresh_log(t.refresh_audit, as_of, prefix)


def scrape_targets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scrapes.scrape_targets(Tables(spark, tables_dir).urls)


def scrape_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return scrapes.scrape_status(t.responses, t.urls)


def resolve_settings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scrapes.resolve_settings(Tables(spark, tables_dir).responses)


def redact_settings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scrapes.redact_settings(scrapes.resolve_settings(Tables(spark, tables_dir).responses))


def snapshot_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return scrapes.snapshot_rows(t.responses, t.urls)


def _profile_job(op):
    def job(spark: SparkSession, tables_dir: str) -> DataFrame:
        t = Tables(spark, tables_dir)
        return op(t.responses, t.urls)

    job.__name__ = op.__name__
    job.__doc__ = op.__doc__
    return job


user_roles = _profile_job(profile.user_roles)
user_counts = _profile_job(profile.user_counts)
permission_users = _profile_job(profile.permission_users)
feature_flags = _profile_job(profile.feature_flags)
config_sizes = _profile_job(profile.config_sizes)
form_counts = _profile_job(profile.form_counts)
revision_counts = _profile_job(profile.revision_counts)
transition_flags = _profile_job(profile.transition_flags)
config_profile = _profile_job(profile.config_profile)


def feed_failure_reasons(spark: SparkSession, tables_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    return feeds.feed_failure_reasons(replication_failure_reasons(spark, tables_dir, as_of), Tables(spark, tables_dir).urls)


def feed_replication_limit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feeds.feed_replication_limit(users_replication_limit(spark, tables_dir), Tables(spark, tables_dir).urls)


def feed_low_disk(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feeds.feed_low_disk(low_disk_users(spark, tables_dir), Tables(spark, tables_dir).urls)


def feed_outdated_browsers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feeds.feed_outdated_browsers(outdated_browsers(spark, tables_dir), Tables(spark, tables_dir).urls)


def feed_feedback(spark: SparkSession, tables_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    return feeds.feed_feedback(feedback_docs(spark, tables_dir), Tables(spark, tables_dir).urls, as_of)


def feed_replication_status(spark: SparkSession, tables_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    return feeds.feed_replication_status(replication_by_status(spark, tables_dir, as_of), Tables(spark, tables_dir).urls, as_of)


def feed_replication_activity(spark: SparkSession, tables_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    return feeds.feed_replication_activity(messaging_daily(spark, tables_dir), Tables(spark, tables_dir).urls, as_of)


def feed_initial_replications(spark: SparkSession, tables_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    return feeds.feed_initial_replications(initial_replications(spark, tables_dir, as_of), Tables(spark, tables_dir).urls)


def feed_worker_engagement(spark: SparkSession, tables_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    return feeds.feed_worker_engagement(worker_engagement(spark, tables_dir, as_of), Tables(spark, tables_dir).urls)


def feed_gateway_health(spark: SparkSession, tables_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    return feeds.feed_gateway_health(messaging_daily(spark, tables_dir), Tables(spark, tables_dir).urls, as_of)


def feed_invalid_docs(spark: SparkSession, tables_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    return feeds.feed_invalid_docs(invalid_docs(spark, tables_dir, as_of), Tables(spark, tables_dir).urls)


def feed_invalid_doc_errors(spark: SparkSession, tables_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    return feeds.feed_invalid_doc_errors(invalid_doc_errors(spark, tables_dir, as_of), Tables(spark, tables_dir).urls, as_of)


def feed_tasks_by_state(spark: SparkSession, tables_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    return feeds.feed_tasks_by_state(tasks_by_state(spark, tables_dir, as_of), Tables(spark, tables_dir).urls, as_of)


def feed_tasks_by_user(spark: SparkSession, tables_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    return feeds.feed_tasks_by_user(tasks_by_user(spark, tables_dir, as_of), Tables(spark, tables_dir).urls)


def feed_form_completions(spark: SparkSession, tables_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    return feeds.feed_form_completions(form_completions(spark, tables_dir, as_of), Tables(spark, tables_dir).urls)


def feed_recent_purges(spark: SparkSession, tables_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    return feeds.feed_recent_purges(purge_logs(spark, tables_dir, as_of), Tables(spark, tables_dir).urls, as_of)


# Feed jobs by feed name, for jobs that run every feed of one as_of.
FEED_JOBS = {
    "feed_failure_reasons": feed_failure_reasons,
    "feed_replication_limit": feed_replication_limit,
    "feed_low_disk": feed_low_disk,
    "feed_outdated_browsers": feed_outdated_browsers,
    "feed_feedback": feed_feedback,
    "feed_replication_status": feed_replication_status,
    "feed_replication_activity": feed_replication_activity,
    "feed_initial_replications": feed_initial_replications,
    "feed_worker_engagement": feed_worker_engagement,
    "feed_gateway_health": feed_gateway_health,
    "feed_invalid_docs": feed_invalid_docs,
    "feed_invalid_doc_errors": feed_invalid_doc_errors,
    "feed_tasks_by_state": feed_tasks_by_state,
    "feed_tasks_by_user": feed_tasks_by_user,
    "feed_form_completions": feed_form_completions,
    "feed_recent_purges": feed_recent_purges,
}
TIMELESS_FEEDS = {"feed_replication_limit", "feed_low_disk", "feed_outdated_browsers"}


def run_feed(spark: SparkSession, tables_dir: str, name: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    job = FEED_JOBS[name]
    return job(spark, tables_dir) if name in TIMELESS_FEEDS else job(spark, tables_dir, as_of)


def metric_samples(spark: SparkSession, tables_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """The replication-status feed as labelled samples 'replication_status_<gauge>'."""
    return feeds.metric_samples(
        feed_replication_status(spark, tables_dir, as_of), "replication_status", feeds.REPLICATION_GAUGES)


def fleet_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return fleet.fleet_summary(t.snapshots, t.urls)


def fleet_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fleet.fleet_changes(Tables(spark, tables_dir).snapshots)


# Declared unique keys of stored reports, checked as unique indexes would be.
REPORT_KEYS = {
    "worker_last_sync": ["partner_name", "chw_id", "chw_username"],
    "feedback_docs": ["partner_name", "uuid"],
    "messaging_daily": ["partner_name", "reported"],
}


def key_violations(spark: SparkSession, tables_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    reports = {
        "worker_last_sync": worker_last_sync(spark, tables_dir, as_of),
        "feedback_docs": feedback_docs(spark, tables_dir),
        "messaging_daily": messaging_daily(spark, tables_dir),
    }
    out = None
    for name, df in reports.items():
        v = checks.key_violations(df, name, REPORT_KEYS[name])
        out = v if out is None else out.unionByName(v)
    return out


def snapshot_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return snapshots.snapshot_validation(t.snapshots, t.urls)


def monitoring_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return fleet.monitoring_monthly(t.snapshots, t.urls)


def instance_scrape_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return scrapes.instance_scrape_health(t.responses, t.urls)


def instance_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return fleet.instance_features(t.snapshots, t.urls)


def fleet_version_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return fleet.fleet_version_history(t.snapshots, t.urls)


def tenant_scorecard(spark: SparkSession, tables_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    return scorecard.tenant_scorecard(Tables(spark, tables_dir).tenants, {
        "worker_engagement": worker_engagement(spark, tables_dir, as_of),
        "invalid_docs": invalid_docs(spark, tables_dir, as_of),
        "tasks_by_state": tasks_by_state(spark, tables_dir, as_of),
        "replication_by_status": replication_by_status(spark, tables_dir, as_of),
        "low_disk_users": low_disk_users(spark, tables_dir),
        "outdated_browsers": outdated_browsers(spark, tables_dir),
        "messaging_daily": messaging_daily(spark, tables_dir),
    })


def feature_sets(spark: SparkSession, tables_dir: str, least: int = 3) -> DataFrame:
    t = Tables(spark, tables_dir)
    return sets.feature_sets(t.snapshots, t.urls, least)


def settings_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return settings.settings_changes(Tables(spark, tables_dir).snapshots)


def worker_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return workers.worker_retention(t.forms, t.docs, t.tenants)


def version_in_force(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return history.version_in_force(t.docs, t.meta, t.snapshots, t.urls, t.tenants)


def instance_outages(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return history.instance_outages(t.snapshots, t.urls)


def backlog_shifts(spark: SparkSession, tables_dir: str, least: int = 3) -> DataFrame:
    t = Tables(spark, tables_dir)
    return history.backlog_shifts(t.snapshots, t.urls, least)


def worker_survival(spark: SparkSession, tables_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    t = Tables(spark, tables_dir)
    return activity.worker_survival(t.devices, t.tenants, as_of)


def rolling_active_users(spark: SparkSession, tables_dir: str, days: int = activity.ROLLING_DAYS, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    t = Tables(spark, tables_dir)
    return activity.rolling_active_users(t.devices, t.tenants, days, as_of)


def metric_outliers(spark: SparkSession, tables_dir: str, limit: float = 5) -> DataFrame:
    t = Tables(spark, tables_dir)
    return telemetry.metric_outliers(t.metrics, t.tenants, limit)


def broken_references(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return checks.broken_references(t.forms, t.docs, t.devices, t.meta, t.tenants, t.urls)
