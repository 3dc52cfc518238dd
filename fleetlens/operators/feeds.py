"""Metric feeds: reports labelled per monitored instance, and their reshape into samples.

Every feed joins its report to the instance registry on ``partner_name`` (partners without a
URL drop out; a partner with several URLs gets a row per URL) and labels rows with
``instance``, the URL without a leading 'https://'. Reports are reduced before that join,
so the registry fan-out multiplies only aggregated rows.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions.timecols import date_label, ntz, seconds_between
from fleetlens.operators.windows import first_feed_day
from fleetlens.params import DEFAULT_AS_OF, FEED_DAYS


def with_instance(report: DataFrame, urls: DataFrame) -> DataFrame:
    """Join a report to every URL of its partner and add the ``instance`` label."""
    registry = urls.where(F.col("partner_name").isNotNull()).select(
        "partner_name", F.regexp_replace("url", r"^https://", "").alias("instance")
    )
    return report.join(registry, "partner_name")


def _recent(col: str, as_of: datetime) -> Column:
    return F.col(col) >= F.lit(first_feed_day(as_of))


def feed_failure_reasons(replication_failure_reasons: DataFrame, urls: DataFrame, ordered: bool = True) -> DataFrame:
    """Failure counts per partner, instance and full reason metric; ordered by partner, then
    count descending (``ordered=False`` skips the sort where order is not kept anyway)."""
    summed = replication_failure_reasons.groupBy("partner_name", F.col("metric").alias("failure_type")).agg(
        F.sum("count").cast("bigint").alias("count"))
    out = with_instance(summed, urls).select("partner_name", "instance", "failure_type", "count")
    return out.orderBy(F.col("partner_name").asc_nulls_last(), F.col("count").desc_nulls_first()) if ordered else out


def feed_replication_limit(users_replication_limit: DataFrame, urls: DataFrame) -> DataFrame:
    peak = users_replication_limit.where(F.col("partner_name").isNotNull()).groupBy("partner_name").agg(
        F.max("users_past_replication_limit").alias("user_count"))
    return with_instance(peak, urls).select("partner_name", "instance", "user_count")


def feed_low_disk(low_disk_users: DataFrame, urls: DataFrame, ordered: bool = True) -> DataFrame:
    """Distinct low-storage users per instance, least space first (unless ``ordered=False``)."""
    out = with_instance(low_disk_users, urls).select(
        "partner_name", "instance", "user_name", "free_storage_mb").distinct()
    return out.orderBy(F.col("free_storage_mb").asc_nulls_last()) if ordered else out


def feed_outdated_browsers(outdated_browsers: DataFrame, urls: DataFrame) -> DataFrame:
    return with_instance(outdated_browsers, urls).select(
        "partner_name", "instance", "user_name", "required_chrome_version", "chrome_version")


def timestamp_label(ts: Column) -> Column:
    """'YYYY-MM-DD HH:MM:SS', plus '.' and the fractional seconds without trailing zeros."""
    frac = F.regexp_replace(F.date_format(ts, "SSSSSS"), "0+$", "")
    return F.concat(F.date_format(ts, "yyyy-MM-dd HH:mm:ss"),
                    F.when(F.length(frac) > 0, F.concat(F.lit("."), frac)).otherwise(F.lit("")))


def feed_feedback(feedback_docs: DataFrame, urls: DataFrame, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    recent = feedback_docs.where(F.col("reported") >= ntz(as_of - timedelta(days=FEED_DAYS)))
    counted = recent.groupBy(
        "partner_name", timestamp_label(F.col("reported")).alias("reported"), "source", "detail"
    ).agg(F.count(F.lit(1)).alias("source_count"))
    return with_instance(counted, urls).select(
        "partner_name", "instance", "reported", "source", "detail", "source_count")


REPLICATION_GAUGES = ["replication_success_count", "replication_failure_count",
                      "replication_denied_count", "replication_error_count"]


def feed_replication_status(replication_by_status: DataFrame, urls: DataFrame, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    recent = replication_by_status.where(_recent("period_start", as_of))
    return with_instance(recent, urls).select(
        "partner_name", "instance", date_label(F.col("period_start")).alias("period_start"), *REPLICATION_GAUGES)


def feed_replication_activity(messaging_daily: DataFrame, urls: DataFrame, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    growth = messaging_daily.where(_recent("reported", as_of) & (F.col("delta_of_doc") > 0))
    return with_instance(growth, urls).select(
        "partner_name", "instance", date_label(F.col("reported")).alias("reported"),
        F.col("delta_of_doc").alias("delta_docs"))


def feed_initial_replications(initial_replications: DataFrame, urls: DataFrame) -> DataFrame:
    active = initial_replications.where(F.col("count_initial_replications") > 0)
    return with_instance(active, urls).select(
        "partner_name", "instance", date_label(F.col("date")).alias("date"), "count_initial_replications")


def feed_worker_engagement(worker_engagement: DataFrame, urls: DataFrame) -> DataFrame:
    return with_instance(worker_engagement, urls).select(
        "partner_name", "instance", "chw_id", "chw_username",
        date_label(F.col("last_sync")).alias("last_sync"), "days_since_last_sync")


def feed_gateway_health(messaging_daily: DataFrame, urls: DataFrame, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Daily gateway state per partner: 'ok' when delivered rose that day, else 'stalled'
    when messages are due, else 'idle'; ``last_delivered`` is the last day delivered rose.

    The states are computed over each partner's full daily series before the 90-day cut.
    """
    days = Window.partitionBy("partner_name").orderBy(F.col("reported").asc_nulls_last())
    rose = F.coalesce(F.col("delivered") > F.lag("delivered").over(days), F.lit(False))
    s = messaging_daily.withColumn("rose", rose)
    s = s.withColumn("last_delivered", F.max(F.when(F.col("rose"), F.col("reported"))).over(
        days.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    state = F.when(F.col("rose"), "ok").when(F.col("due") > 0, "stalled").otherwise("idle")
    recent = s.where(_recent("reported", as_of)).withColumn("gateway_state", state)
    return with_instance(recent, urls).select(
        "partner_name", "instance", date_label(F.col("reported")).alias("reported"), "due", "delivered",
        "scheduled", "gateway_state", date_label(F.col("last_delivered")).alias("last_delivered"))


def feed_invalid_docs(invalid_docs: DataFrame, urls: DataFrame) -> DataFrame:
    return with_instance(invalid_docs, urls).select(
        "partner_name", "instance", date_label(F.col("day")).alias("day"), "invalid_doc_count")


def feed_invalid_doc_errors(invalid_doc_errors: DataFrame, urls: DataFrame, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    recent = invalid_doc_errors.where(_recent("day", as_of))
    return with_instance(recent, urls).select(
        "partner_name", "instance", date_label(F.col("day")).alias("day"), "code", "count")


TASK_GAUGES = ["ready", "draft", "cancelled", "completed", "failed"]


def feed_tasks_by_state(tasks_by_state: DataFrame, urls: DataFrame, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    recent = tasks_by_state.where(_recent("day", as_of))
    return with_instance(recent, urls).select(
        "partner_name", "instance", date_label(F.col("day")).alias("day"), "task", *TASK_GAUGES)


def feed_tasks_by_user(tasks_by_user: DataFrame, urls: DataFrame) -> DataFrame:
    return with_instance(tasks_by_user, urls).select(
        "partner_name", "instance", "chw", "task", "docs", "cancelled", "completed")


def feed_form_completions(form_completions: DataFrame, urls: DataFrame) -> DataFrame:
    return with_instance(form_completions, urls).select(
        "partner_name", "instance", "form_name", "load_count", "complete_count")


RECENT_PURGES = 5


def feed_recent_purges(purge_logs: DataFrame, urls: DataFrame, as_of: datetime = DEFAULT_AS_OF, top: int = RECENT_PURGES) -> DataFrame:
    """The newest purge runs per partner, ranked after the URL join, with their age in days.

    ``row_number() <= top`` plans as a window group limit that trims each map task's rows
    before the shuffle, so even a partner with a very long purge history ships ``top`` rows.
    """
    joined = with_instance(purge_logs, urls)
    rank = Window.partitionBy("partner_name").orderBy(
        F.col("completion_date").desc_nulls_last(), F.col("doc_id").asc_nulls_last(), F.col("instance"))
    top_rows = joined.withColumn("rn", F.row_number().over(rank)).where(F.col("rn") <= top)
    midnight_as_of = ntz(datetime.combine(as_of.date(), datetime.min.time()))
    days = F.round(seconds_between(F.col("completion_date"), midnight_as_of) / F.lit(86400.0), 0).cast("int")
    return top_rows.select(
        "partner_name", "instance", "doc_id", "completion_date", days.alias("days"), "duration_minutes",
        "skipped_contacts", "error")


# Gauges of each feed; every other column of a feed is a label.
FEED_GAUGES: dict[str, list[str]] = {
    "feed_failure_reasons": ["count"],
    "feed_replication_limit": ["user_count"],
    "feed_low_disk": ["free_storage_mb"],
    "feed_outdated_browsers": ["chrome_version"],
    "feed_feedback": ["source_count"],
    "feed_replication_status": REPLICATION_GAUGES,
    "feed_replication_activity": ["delta_docs"],
    "feed_initial_replications": ["count_initial_replications"],
    "feed_worker_engagement": ["days_since_last_sync"],
    "feed_gateway_health": ["due"],
    "feed_invalid_docs": ["invalid_doc_count"],
    "feed_invalid_doc_errors": ["count"],
    "feed_tasks_by_state": TASK_GAUGES,
    "feed_tasks_by_user": ["docs", "cancelled", "completed"],
    "feed_form_completions": ["load_count", "complete_count"],
    "feed_recent_purges": ["duration_minutes"],
}


def metric_samples(feed: DataFrame, name: str, gauges: list[str]) -> DataFrame:
    """One sample per feed row and non-NULL gauge: metric '<name>_<gauge>', a map of the label
    columns as text (NULL labels omitted), and the gauge as a double."""
    labels = [c for c in feed.columns if c not in gauges]
    label_map = F.map_filter(
        F.create_map(*[x for c in labels for x in (F.lit(c), F.col(c).cast("string"))]),
        lambda k, v: v.isNotNull(),
    ) if labels else F.create_map().cast("map<string,string>")
    samples = F.explode(F.array(*[
        F.struct(F.lit(f"{name}_{g}").alias("metric"), F.col(g).cast("double").alias("value")) for g in gauges
    ]))
    return feed.select(label_map.alias("labels"), samples.alias("s")).where(F.col("s.value").isNotNull()).select(
        F.col("s.metric").alias("metric"), "labels", F.col("s.value").alias("value"))
