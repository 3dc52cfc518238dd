"""All reports of one ``as_of`` over one set of tables, sharing the document-store parse.

Jobs that compute many reports at once (refresh, export) build them here: the document
fields are passed in (usually written once to the shared folder), and each report is a
lazily built DataFrame.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame

from fleetlens.operators import feeds, records, snapshots, tasks, telemetry, workers
from fleetlens.sources.tables import Tables


def report_builders(t: Tables, fields: DataFrame, as_of: datetime,
                    last_sync: Callable[[], DataFrame] | None = None) -> dict[str, Callable[[], DataFrame]]:
    """Report name -> builder. ``last_sync`` overrides where worker_engagement reads
    worker_last_sync from (a refresh reads the version it just stored)."""
    b: dict[str, Callable[[], DataFrame]] = {
        "sentinel_backlog": lambda: snapshots.sentinel_backlog(t.snapshots, t.urls),
        "messaging_daily": lambda: snapshots.messaging_daily(t.snapshots, t.urls),
        "users_replication_limit": lambda: snapshots.users_replication_limit(t.snapshots, t.urls),
        "datasource_refresh": lambda: snapshots.datasource_refresh(t.snapshots, t.urls),
        "worker_last_sync": lambda: workers.worker_last_sync(t.forms, fields, t.tenants, as_of),
        "invalid_docs": lambda: records.invalid_docs(fields, t.tenants, as_of),
        "invalid_doc_errors": lambda: records.invalid_doc_errors(fields, t.tenants, as_of),
        "feedback_docs": lambda: records.feedback_docs(t.meta, t.tenants),
        "form_completions": lambda: telemetry.form_completions(t.metrics, t.tenants, as_of),
        "initial_replications": lambda: telemetry.initial_replications(t.devices, t.tenants, as_of),
        "purge_logs": lambda: records.purge_logs(fields, t.tenants, as_of),
        "replication_by_status": lambda: telemetry.replication_by_status(t.metrics, t.tenants, as_of),
        "replication_failure_reasons": lambda: telemetry.replication_failure_reasons(t.metrics, t.tenants, as_of),
        "tasks_by_state": lambda: tasks.tasks_by_state(fields, t.tenants, as_of),
        "tasks_by_user": lambda: tasks.tasks_by_user(fields, t.tenants, as_of),
        "outdated_browsers": lambda: telemetry.outdated_browsers(t.devices, t.meta, t.tenants),
        "low_disk_users": lambda: telemetry.low_disk_users(t.devices, t.tenants),
    }
    source = last_sync or b["worker_last_sync"]
    b["worker_engagement"] = lambda: workers.worker_engagement(source(), as_of)
    return b


def feed_builders(t: Tables, reports: dict[str, Callable[[], DataFrame]], as_of: datetime,
                  ordered: bool = False) -> dict[str, Callable[[], DataFrame]]:
    """Feed name -> builder, each from its report. Feeds with a display order sort only when
    ``ordered`` (samples keep no order, so the export skips those sorts)."""
    r, u = reports, t.urls
    return {
        "feed_failure_reasons": lambda: feeds.feed_failure_reasons(r["replication_failure_reasons"](), u, ordered),
        "feed_replication_limit": lambda: feeds.feed_replication_limit(r["users_replication_limit"](), u),
        "feed_low_disk": lambda: feeds.feed_low_disk(r["low_disk_users"](), u, ordered),
        "feed_outdated_browsers": lambda: feeds.feed_outdated_browsers(r["outdated_browsers"](), u),
        "feed_feedback": lambda: feeds.feed_feedback(r["feedback_docs"](), u, as_of),
        "feed_replication_status": lambda: feeds.feed_replication_status(r["replication_by_status"](), u, as_of),
        "feed_replication_activity": lambda: feeds.feed_replication_activity(r["messaging_daily"](), u, as_of),
        "feed_initial_replications": lambda: feeds.feed_initial_replications(r["initial_replications"](), u),
        "feed_worker_engagement": lambda: feeds.feed_worker_engagement(r["worker_engagement"](), u),
        "feed_gateway_health": lambda: feeds.feed_gateway_health(r["messaging_daily"](), u, as_of),
        "feed_invalid_docs": lambda: feeds.feed_invalid_docs(r["invalid_docs"](), u),
        "feed_invalid_doc_errors": lambda: feeds.feed_invalid_doc_errors(r["invalid_doc_errors"](), u, as_of),
        "feed_tasks_by_state": lambda: feeds.feed_tasks_by_state(r["tasks_by_state"](), u, as_of),
        "feed_tasks_by_user": lambda: feeds.feed_tasks_by_user(r["tasks_by_user"](), u),
        "feed_form_completions": lambda: feeds.feed_form_completions(r["form_completions"](), u),
        "feed_recent_purges": lambda: feeds.feed_recent_purges(r["purge_logs"](), u, as_of),
    }
