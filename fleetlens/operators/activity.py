"""How long and how regularly device users stay active, per tenant."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.params import DEFAULT_AS_OF, LAPSED_MIN_DAYS
from fleetlens.sources.tenancy import tenant_scan

ROLLING_DAYS = 30


def rolling_active_users(devices: DataFrame, tenants: DataFrame, days: int = ROLLING_DAYS, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Distinct device users per tenant in the ``days`` days up to each date, and on the date itself.

    One row per date with such users, up to that of ``as_of``. The counts are exact: a user's active
    day counts until ``days`` later or until their next active day, whichever comes first, so each
    user is in at most one such span at a time. The dates on which spans start and end are summed
    up, and nothing is multiplied by the window's length.
    """
    last = as_of.date()
    active = tenant_scan(devices, tenants, distinct=False).where(F.col("period_start") <= F.lit(last)).select(
        "partner_name", "user_name", F.col("period_start").alias("date")).distinct()
    # One row per day of a user, so these windows stay small.
    following = F.lead("date").over(Window.partitionBy("partner_name", "user_name").orderBy("date"))
    spans = active.select("partner_name", "date", F.least(F.date_add("date", days), following).alias("ends"))
    steps = spans.select("partner_name", F.explode(F.array(
        F.struct("date", F.lit(1).alias("step"), F.lit(1).alias("users")),
        F.struct(F.col("ends").alias("date"), F.lit(-1).alias("step"), F.lit(0).alias("users")))).alias("s"))
    daily = steps.groupBy("partner_name", "s.date").agg(F.sum("s.step").alias("step"), F.sum("s.users").alias("daily_users"))
    by_date = Window.partitionBy("partner_name").orderBy("date")
    levels = daily.select(
        "partner_name", "date", "daily_users", F.sum("step").over(by_date).alias("active_users"),
        F.coalesce(F.date_sub(F.lead("date").over(by_date), 1), "date").alias("until"))
    # Dates without a change have the users of the date before, and none of their own.
    dates = F.sequence("date", F.least("until", F.lit(last)))
    return levels.where((F.col("active_users") > 0) & (F.col("date") <= F.lit(last))).select(
        "partner_name", F.posexplode(dates).alias("later", "date"), "active_users", "daily_users").select(
        "partner_name", "date", "active_users", F.when(F.col("later") == 0, F.col("daily_users")).otherwise(0).alias("daily_users"))


def worker_survival(devices: DataFrame, tenants: DataFrame, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """How long device users stay active per tenant (a Kaplan-Meier estimate).

    A user's duration is the days from their first to their last active day. Those seen in the 30
    days before ``as_of`` are still active: they count as at risk up to their duration, but not as
    stopped. One row per duration at which someone stopped.
    """
    last = as_of.date()
    workers = tenant_scan(devices, tenants, distinct=False).where(F.col("period_start") <= F.lit(last)).groupBy(
        "partner_name", "user_name").agg(F.min("period_start").alias("first"), F.max("period_start").alias("last"))
    gone = F.col("last") <= F.lit(last - timedelta(days=LAPSED_MIN_DAYS))
    counts = workers.groupBy("partner_name", F.datediff("last", "first").alias("days")).agg(
        F.count(F.lit(1)).alias("workers"), F.count_if(gone).alias("stopped"))
    # One row per tenant and duration by now.
    longer = Window.partitionBy("partner_name").orderBy(F.desc("days"))
    shorter = Window.partitionBy("partner_name").orderBy("days")
    counts = counts.withColumn("at_risk", F.sum("workers").over(longer)).where("stopped > 0")
    return counts.select("partner_name", "days", "at_risk", "stopped",
                         F.product(1 - F.col("stopped") / F.col("at_risk")).over(shorter).alias("survival"))
