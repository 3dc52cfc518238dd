"""Health-worker sync reports: last replication per worker, and lapsed workers."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.operators.windows import lapsed_range
from fleetlens.params import DEFAULT_AS_OF
from fleetlens.sources.docfields import ensure_fields
from fleetlens.sources.tenancy import tenant_scan

RETENTION = ["active_workers", "new_workers", "returned_workers", "lapsed_workers"]


def worker_last_sync(forms: DataFrame, docs: DataFrame, tenants: DataFrame, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Each worker's latest replication date (text maximum, read as a date) and days since.

    Forms join replication ``info`` docs on the record id, are reduced to one maximum per
    worker, and only then join the (small) user-settings docs on the worker's contact id.
    Maxima and group keys ignore exact repeats, so no de-duplication pass is needed.
    """
    parsed = ensure_fields(docs, tenants)
    info = parsed.where(
        (F.col("type") == "info")
        & F.col("latest_replication_date").isNotNull()
        & (F.col("latest_replication_date") != "unknown")
    ).select("partner_name", F.col("doc_id").alias("uuid"), F.col("latest_replication_date").alias("lrd"))
    users = parsed.where(F.col("type") == "user-settings").select(
        "partner_name", F.col("contact_id").alias("chw"), F.col("name").alias("chw_username")
    ).distinct()
    worker_forms = tenant_scan(forms, tenants, distinct=False).where(F.col("chw").isNotNull())
    latest = (
        worker_forms.join(info, ["partner_name", "uuid"])
        .groupBy("partner_name", "chw")
        .agg(F.max("lrd").alias("lrd"))
    )
    joined = latest.join(users, ["partner_name", "chw"])
    last_sync = F.try_to_date(F.substring("lrd", 1, 10))
    return joined.select(
        "partner_name",
        F.col("chw").alias("chw_id"),
        "chw_username",
        last_sync.alias("last_sync"),
        F.datediff(F.lit(as_of.date()), last_sync).alias("days_since_last_sync"),
    )


def worker_engagement(last_sync: DataFrame, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Workers whose last sync lies between 60 and 30 days before as_of (both inclusive)."""
    low, high = lapsed_range(as_of)
    return last_sync.where(F.col("last_sync").between(F.lit(low), F.lit(high))).distinct()


def worker_retention(forms: DataFrame, docs: DataFrame, tenants: DataFrame) -> DataFrame:
    """Per tenant and month, how many health workers synced, and how many are new, back or gone.

    A worker is a form submitter with user settings, and active in the months of the replication
    dates of their forms. ``returned_workers`` were active before, but not in the previous month;
    ``lapsed_workers`` were active in the previous month only. Months without activity between a
    tenant's first and last active month have a row too. Dates that are missing or not valid are
    ignored, and repeated rows change nothing.
    """
    parsed = ensure_fields(docs, tenants)
    day = F.try_to_date(F.regexp_extract("latest_replication_date", r"^\d{4}-\d{2}-\d{2}", 0))
    info = parsed.where(F.col("type") == "info").select(
        "partner_name", F.col("doc_id").alias("uuid"), F.trunc(day, "month").alias("month")).where("month is not null")
    users = parsed.where(F.col("type") == "user-settings").select("partner_name", F.col("contact_id").alias("chw"))
    active = (
        tenant_scan(forms, tenants, distinct=False).join(info, ["partner_name", "uuid"])
        .select("partner_name", "chw", "month").distinct()
        .join(users, ["partner_name", "chw"], "left_semi"))
    # One row per month of a worker, so these windows stay small.
    months = Window.partitionBy("partner_name", "chw").orderBy("month")
    steps = active.select(
        "partner_name", "month", F.add_months("month", 1).alias("following"),
        F.lag("month").over(months).alias("before"), F.lead("month").over(months).alias("after"))
    new, back = F.col("before").isNull(), F.col("before") < F.add_months("month", -1)
    gone = F.col("after").isNull() | (F.col("after") > F.col("following"))

    def change(month: str, **counts: Column) -> Column:
        return F.struct(F.col(month).alias("month"), *[
            F.coalesce(counts.get(k, F.lit(False)), F.lit(False)).cast("bigint").alias(k) for k in RETENTION])

    changes = steps.select("partner_name", F.explode(F.array(
        change("month", active_workers=F.lit(True), new_workers=new, returned_workers=back),
        change("following", lapsed_workers=gone))).alias("c"))
    counts = changes.groupBy("partner_name", "c.month").agg(*[F.sum(f"c.{k}").alias(k) for k in RETENTION])
    calendar = counts.where("active_workers > 0").groupBy("partner_name").agg(
        F.min("month").alias("first"), F.max("month").alias("last")).select(
        "partner_name", F.explode(F.sequence("first", "last", F.expr("interval 1 month"))).alias("month"))
    return calendar.join(counts, ["partner_name", "month"], "left").fillna(0, RETENTION).select(
        "partner_name", "month", *RETENTION)
