"""Reports over the hub's snapshot log and refresh audit log."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlens.functions.jsonpaths import as_double, as_long, is_json, parse_text
from fleetlens.functions.timecols import epoch_ms_to_date, local_instant, seconds_between
from fleetlens.functions.versions import below, dotted_parts
from fleetlens.params import DEFAULT_AS_OF, DEFAULT_PREFIX

MONITORING = "monitoring"
DOCTYPES = ("monitoring", "analysis", "settings", "datasource", "error")
# Versions below this (plain x.y.z only) report no reliable sentinel backlog.
SENTINEL_MIN_VERSION = [3, 12, 0]

STATE_KEYS = ["due", "muted", "failed", "delivered", "scheduled"]
MONITORING_FIELDS = {
    "version": {"app": None},
    "date": {"current": None},
    "sentinel": {"backlog": None},
    "replication_limit": {"count": None},
    "couchdb": {"core": {"doc_count": None}},
    "messaging": {"outgoing": {"state": {k: None for k in STATE_KEYS}}},
}


def long_or_zero(text: Column) -> Column:
    """Missing (or JSON null) gives 0; a present value that does not cast gives NULL."""
    return F.when(text.isNull(), F.lit(0).cast("bigint")).otherwise(as_long(text))


def instances(urls: DataFrame) -> DataFrame:
    """The instance registry keyed by url_id, with the partner or, failing that, the url."""
    return urls.select(
        F.col("id").alias("url_id"),
        "partner_name",
        "url",
        F.coalesce("partner_name", "url").alias("partner_or_url"),
    )


def monitoring(snapshots: DataFrame) -> DataFrame:
    """Monitoring snapshots with their body parsed once (column ``j``)."""
    return snapshots.where(F.col("doctype") == MONITORING).select(
        "id", "url_id", "created", parse_text("doc", MONITORING_FIELDS).alias("j")
    )


def core_version(snapshots: DataFrame, urls: DataFrame) -> DataFrame:
    """Latest reported application version of every monitored instance.

    Latest is the greatest ``created`` with a NULL ``created`` ranking first, ties to the
    greatest id: a ``max`` over an ordered struct, aggregated map-side.
    """
    mon = monitoring(snapshots).select(
        "url_id",
        F.struct(
            F.col("created").isNull().alias("undated"), "created", "id", F.col("j.version.app").alias("app")
        ).alias("r"),
    )
    latest = mon.groupBy("url_id").agg(F.max("r").alias("r"))
    return latest.join(instances(urls), "url_id").select(
        "url_id",
        "partner_name",
        F.col("r.created").alias("last_monitored"),
        dotted_parts(F.col("r.app")).alias("core_version"),
    )


COUCH_SCHEMA = T.StructType([
    T.StructField(
        "couchdb",
        T.MapType(T.StringType(), T.StringType()),
    )
])


def database_key(source: Column) -> Column:
    """Replicator source to database key: drop 'core-', then every '-' ('core-users-meta' -> 'usersmeta')."""
    return F.replace(F.replace(source, F.lit("core-"), F.lit("")), F.lit("-"), F.lit(""))


def replicator_backlog(checkpoints: DataFrame, urls: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Replicator lag: each checkpoint paired with every same-day snapshot of its partner.

    Snapshots are reduced to (partner, day, update-sequence map) before the equi-join on
    (partner_name, day); the output is a multiset of pairs.
    """
    snaps = snapshots.select(
        "url_id",
        F.to_date("created").alias("day"),
        F.from_json("doc", COUCH_SCHEMA).getField("couchdb").alias("couch"),
    ).join(
        urls.where(F.col("partner_name").isNotNull()).select(F.col("id").alias("url_id"), "partner_name"),
        "url_id",
    )
    pairs = checkpoints.join(
        snaps, (checkpoints.partner_name == snaps.partner_name) & (checkpoints.created == snaps.day)
    )
    seq_now = as_long(F.get_json_object(F.try_element_at(F.col("couch"), database_key(checkpoints.source)), "$.update_sequence"))
    return pairs.select(
        checkpoints.partner_name,
        checkpoints.created,
        checkpoints.source,
        (seq_now - checkpoints.seq).alias("backlog"),
    ).where(F.col("backlog").isNotNull())


def sentinel_backlog(snapshots: DataFrame, urls: DataFrame) -> DataFrame:
    """Daily sentinel backlog per instance from the first snapshot of each reported day.

    Days and order come from the body's ``date.current`` (epoch ms, compared as numbers),
    ties to the smallest id; snapshots without a usable date form one NULL-day group.
    """
    mon = monitoring(snapshots).select(
        "url_id", "id",
        as_long(F.col("j.date.current")).alias("ms"),
        F.col("j.sentinel.backlog").alias("backlog"),
        F.col("j.version.app").alias("app"),
    )
    first = mon.groupBy("url_id", epoch_ms_to_date(F.col("ms")).alias("reported")).agg(
        F.min(F.struct("ms", "id", "backlog", "app")).alias("r")
    )
    return first.join(instances(urls), "url_id").select(
        "url_id",
        F.col("partner_or_url").alias("partner_name"),
        "reported",
        F.when(below(F.col("r.app"), SENTINEL_MIN_VERSION), F.lit(None).cast("bigint"))
        .otherwise(as_long(F.col("r.backlog"))).alias("sentinel_backlog"),
    )


def messaging_daily(snapshots: DataFrame, urls: DataFrame) -> DataFrame:
    """Daily messaging states, replication-limit users and document growth per partner.

    The delta of a day's earliest snapshot is taken against the instance's previous monitoring
    snapshot, which is the last snapshot of the instance's previous scraped day. So the
    snapshots are first reduced per instance and day (first and last, map-side aggregates), and
    ``lag`` runs over those daily rows only: a very busy instance never puts its raw snapshot
    series into one window partition. Snapshots without ``created`` sort last, as one day.
    """
    mon = monitoring(snapshots).join(instances(urls), "url_id").select(
        "url_id", "id", "created", F.col("partner_or_url").alias("partner_name"),
        F.to_date("created").alias("reported"),
        long_or_zero(F.col("j.couchdb.core.doc_count")).alias("doc_count"),
        *[long_or_zero(F.col(f"j.messaging.outgoing.state.{k}")).alias(k) for k in STATE_KEYS],
        long_or_zero(F.col("j.replication_limit.count")).alias("users_past_replication_limit"),
    )
    per_instance_day = mon.groupBy("url_id", "partner_name", "reported").agg(
        F.min(F.struct("created", "id", "doc_count", *STATE_KEYS, "users_past_replication_limit")).alias("first"),
        F.max(F.struct("created", "id", "doc_count")).alias("last"),
    )
    days = Window.partitionBy("url_id").orderBy(F.col("reported").asc_nulls_last())
    with_delta = per_instance_day.withColumn(
        "delta_of_doc", F.col("first.doc_count") - F.lag("last.doc_count", 1, 0).over(days))
    daily = with_delta.groupBy("partner_name", "reported").agg(
        F.min(F.struct(
            F.col("first.created").alias("created"), F.col("first.id").alias("id"),
            *[F.col(f"first.{k}").alias(k) for k in STATE_KEYS],
            F.col("first.users_past_replication_limit").alias("users_past_replication_limit"),
            "delta_of_doc",
        )).alias("r")
    )
    return daily.select(
        "partner_name", "reported",
        *[F.col(f"r.{k}").alias(k) for k in STATE_KEYS],
        F.col("r.users_past_replication_limit").alias("users_past_replication_limit"),
        F.col("r.delta_of_doc").alias("delta_of_doc"),
    )


def users_replication_limit(snapshots: DataFrame, urls: DataFrame) -> DataFrame:
    """Users past the replication limit for every snapshot row (other doctypes give 0)."""
    rows = snapshots.select(
        "url_id", "created",
        long_or_zero(parse_text("doc", {"replication_limit": {"count": None}}).getField("replication_limit").getField("count"))
        .alias("users_past_replication_limit"),
    )
    return rows.join(instances(urls).select("url_id", "partner_name"), "url_id", "left").select(
        "created", "partner_name", "users_past_replication_limit"
    )


DATASOURCE_SCHEMA = T.ArrayType(T.StructType([
    T.StructField("refresh_interval", T.StringType()),
    T.StructField("date_last_refresh", T.StringType()),
]))


def datasource_refresh(snapshots: DataFrame, urls: DataFrame) -> DataFrame:
    """Dashboard data-source freshness per snapshot: on time, late, or failed.

    Each snapshot's array is evaluated in place with higher-order functions, so no explode
    and no shuffle are needed; only the registry lookup joins.
    """
    ds = snapshots.where(F.col("doctype") == "datasource").select(
        "id", "url_id", "created",
        F.json_array_length("doc").cast("bigint").alias("total_datasources"),
        F.transform(F.from_json("doc", "array<string>"), lambda e: F.from_json(e, DATASOURCE_SCHEMA.elementType)).alias("items"),
    )

    def interval(e):
        return as_double(e["refresh_interval"])

    def age(e):
        return seconds_between(local_instant(e["date_last_refresh"]), F.col("created"))

    kept = F.filter("items", lambda e: F.coalesce(interval(e) != 0, F.lit(False)))

    def n(pred) -> Column:
        return F.size(F.filter(kept, lambda e: F.coalesce(pred(e), F.lit(False)))).cast("bigint")

    scored = ds.select(
        "id", "url_id", "created", "total_datasources",
        F.size(kept).alias("kept"),
        n(lambda e: age(e) <= interval(e)).alias("successful_refresh"),
        n(lambda e: (age(e) > interval(e)) & (age(e) <= interval(e) * 5)).alias("potential_failed_refresh"),
        n(lambda e: age(e) > interval(e) * 5).alias("failed_refresh"),
    ).where(F.col("kept") > 0)
    overdue = F.col("potential_failed_refresh") + F.col("failed_refresh")
    return scored.join(instances(urls).select("url_id", "partner_name"), "url_id", "left").select(
        "id", "created", "partner_name", "total_datasources", "successful_refresh",
        "potential_failed_refresh", "failed_refresh",
        F.expr("try_divide(potential_failed_refresh + failed_refresh, total_datasources)")
        .cast("bigint").alias("percent_failed_refresh"),
        F.try_divide(overdue.cast("double"), F.col("total_datasources").cast("double")).alias("overdue_ratio"),
    )


def refresh_log(refresh_audit: DataFrame, as_of: datetime = DEFAULT_AS_OF, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """Last refresh of each prefixed report and its age in calendar days.

    The prefix is a LIKE pattern: '_' in it matches any one character.
    """
    rows = refresh_audit.where(F.col("view_name").like(prefix + "%"))
    last = rows.groupBy("view_name").agg(
        F.when(F.count_if(F.col("start_date").isNull()) > 0, F.lit(None))
        .otherwise(F.max("start_date")).alias("last_refresh")
    )
    return last.select(
        "view_name", "last_refresh",
        F.datediff(F.lit(as_of.date()), F.to_date("last_refresh")).alias("days_since_refresh"),
    )


def first_json_char(doc: Column) -> Column:
    return F.regexp_extract(doc, r"^\s*(.)", 1)


def snapshot_validation(snapshots: DataFrame, urls: DataFrame) -> DataFrame:
    """Snapshot rows that reports cannot use, with the first failing check as ``reason``.

    Checks in order: unknown_url, unknown_doctype, bad_json, bad_shape, no_created.
    """
    known = urls.select(F.col("id").alias("url_id"), F.lit(True).alias("known")).distinct()
    rows = snapshots.join(known, "url_id", "left")
    first = first_json_char(F.col("doc"))
    parses = is_json(F.col("doc"))
    reason = (
        F.when(F.col("known").isNull(), "unknown_url")
        .when(~F.coalesce(F.col("doctype").isin(*DOCTYPES), F.lit(False)), "unknown_doctype")
        .when(~parses, "bad_json")
        .when(
            ((F.col("doctype") == "datasource") & (first != "["))
            | ((F.col("doctype") != "datasource") & (first != "{")),
            "bad_shape",
        )
        .when(F.col("created").isNull(), "no_created")
    )
    return rows.select("id", "url_id", "doctype", reason.alias("reason")).where(F.col("reason").isNotNull())
