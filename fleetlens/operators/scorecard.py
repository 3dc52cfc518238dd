"""One overview row per tenant, from the rows of the tenant reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.sources.tenancy import active_tenants


def measures() -> dict:
    """By report: columns of the scorecard and how each is counted."""
    return {
        "worker_engagement": {"lapsed_workers": F.count_distinct("chw_id")},
        "invalid_docs": {"invalid_docs": F.sum("invalid_doc_count")},
        "tasks_by_state": {"completed_tasks": F.sum("completed"), "cancelled_tasks": F.sum("cancelled")},
        "replication_by_status": {
            "replication_successes": F.sum("replication_success_count"),
            "replication_failures": F.sum("replication_failure_count"),
        },
        "low_disk_users": {"low_disk_users": F.count(F.lit(1))},
        "outdated_browsers": {"outdated_browser_users": F.count(F.lit(1))},
    }


def tenant_scorecard(tenants: DataFrame, reports: dict[str, DataFrame]) -> DataFrame:
    """Workers, data quality, tasks, replication and devices of each active tenant in one row.

    `reports` holds the reports that `measures` names, and messaging_daily. A tenant without
    rows in a report counts 0 there. `users_past_replication_limit` is that of the tenant's
    latest reported day, and NULL without one. Every report is reduced to one row per tenant
    before it is joined.
    """
    card = active_tenants(tenants)
    for name, columns in measures().items():
        counts = reports[name].groupBy("partner_name").agg(*[c.alias(n) for n, c in columns.items()])
        card = card.join(counts, "partner_name", "left").fillna(0, list(columns))
    latest = reports["messaging_daily"].groupBy("partner_name").agg(
        F.max(F.struct("reported", "users_past_replication_limit")).getField("users_past_replication_limit")
        .alias("users_past_replication_limit"))
    numbers = [n for columns in measures().values() for n in columns] + ["users_past_replication_limit"]
    return card.join(latest, "partner_name", "left").select(
        "partner_name", "partner_short_name", *[F.col(n).cast("bigint").alias(n) for n in numbers])
