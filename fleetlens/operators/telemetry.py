"""Reports over telemetry aggregates (metrics) and device rows (devices)."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions.jsonpaths import with_top_fields
from fleetlens.operators.windows import first_period_day
from fleetlens.params import DEFAULT_AS_OF, REPORT_DAYS
from fleetlens.sources.tenancy import active_tenants, tenant_scan, with_short_name

METRIC_COLS = ["partner_name", "period_start", "metric", "count", "sum"]


def recent_metrics(metrics: DataFrame, tenants: DataFrame, as_of: datetime, *patterns: str) -> DataFrame:
    """Distinct metric rows of active tenants in the 60-day window matching all ``patterns``.

    The window is a literal on ``period_start``, so it reaches the Parquet scan; the name
    patterns (case-sensitive LIKE) run before the de-duplicating aggregate.
    """
    m = metrics.select(*METRIC_COLS).where(F.col("period_start") >= F.lit(first_period_day(as_of)))
    for p in patterns:
        m = m.where(F.col("metric").like(p))
    return tenant_scan(m, tenants, distinct=True)


FORM_PATTERNS = ("enketo:%", "%:add:%")


def form_completions(metrics: DataFrame, tenants: DataFrame, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Form loads and saves over the last 60 days, per tenant and form."""
    m = recent_metrics(metrics, tenants, as_of, *FORM_PATTERNS)
    counts = m.groupBy("partner_name", F.split_part("metric", F.lit(":"), F.lit(3)).alias("form_name")).agg(
        F.coalesce(F.sum(F.when(F.col("metric").like("%:render"), F.col("count"))), F.lit(0)).cast("bigint").alias("load_count"),
        F.coalesce(F.sum(F.when(F.col("metric").like("%:save"), F.col("count"))), F.lit(0)).cast("bigint").alias("complete_count"),
    )
    return with_short_name(counts, tenants).select(
        "partner_name", "partner_short_name", "form_name", "load_count", "complete_count"
    )


def _edit_time(m: DataFrame) -> DataFrame:
    value = F.when(
        F.col("metric").like("%:user_edit_time") & (F.col("count") != 0),
        F.coalesce(F.col("sum"), F.lit(0.0)) / F.col("count").cast("double"),
    )
    return m.select("partner_name", F.split_part("metric", F.lit(":"), F.lit(3)).alias("form_name"), value.alias("x"))


FORM_KEY = ["partner_name", "form_name"]
PERCENTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9}
#: The sketch errs by at most 1 / SKETCH_ACCURACY of the ranks, well within BRACKET.
SKETCH_ACCURACY, BRACKET = 10000, 0.001


def form_completion_times(metrics: DataFrame, tenants: DataFrame, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Exact discrete 10th/50th/90th percentiles of mean editing time per form and tenant.

    A quantile sketch gives two values around each percentile. Values below them are only
    counted, and those between them are ranked, so no task holds all values of a busy form.
    """
    x = _edit_time(recent_metrics(metrics, tenants, as_of, *FORM_PATTERNS))
    around = F.percentile_approx("x", [q for p in PERCENTILES.values() for q in (p - BRACKET, p + BRACKET)], SKETCH_ACCURACY)
    forms = x.groupBy(*FORM_KEY).agg(F.count("x").alias("n"), around.alias("around"))
    # The bracket is a few ranks wide or more only among many values; fewer are all ranked.
    many = F.col("n") > SKETCH_ACCURACY
    targets = forms.select(*FORM_KEY, F.explode(F.array(*[
        F.struct(F.lit(name).alias("name"), F.ceil(F.lit(p).cast("decimal(2,1)") * F.col("n")).alias("rank"),
                 F.when(many, F.col("around")[2 * i]).alias("low"), F.when(many, F.col("around")[2 * i + 1]).alias("high"))
        for i, (name, p) in enumerate(PERCENTILES.items())])).alias("t")).select(*FORM_KEY, "t.*")
    counts = (
        x.where(F.col("x").isNotNull()).join(targets, FORM_KEY)
        .where(F.col("high").isNull() | (F.col("x") <= F.col("high")))
        # NULL stands for all values below the bracket.
        .groupBy(*FORM_KEY, "name", "rank", F.when(F.col("low").isNull() | (F.col("x") >= F.col("low")), F.col("x")).alias("x"))
        .agg(F.count(F.lit(1)).alias("n")))
    up_to = Window.partitionBy(*FORM_KEY, "name").orderBy(F.col("x").asc_nulls_first())
    ranked = counts.withColumn("up_to", F.sum("n").over(up_to)).where(F.col("up_to") >= F.col("rank"))
    found = ranked.groupBy(*FORM_KEY).agg(*[F.min(F.when(F.col("name") == p, F.col("x"))).alias(p) for p in PERCENTILES])
    return forms.select(*FORM_KEY).join(found, FORM_KEY, "left")


def form_completion_times_approx(
    metrics: DataFrame, tenants: DataFrame, as_of: datetime = DEFAULT_AS_OF, accuracy: int = 10000
) -> DataFrame:
    """Approximate editing-time percentiles from a mergeable quantile sketch.

    Each answer is one of the group's values with rank error at most n / ``accuracy``.
    """
    x = _edit_time(recent_metrics(metrics, tenants, as_of, *FORM_PATTERNS))
    pct = F.percentile_approx("x", [0.1, 0.5, 0.9], accuracy)
    return x.groupBy("partner_name", "form_name").agg(pct.alias("q")).select(
        "partner_name", "form_name",
        F.col("q")[0].alias("p10"), F.col("q")[1].alias("p50"), F.col("q")[2].alias("p90"),
    )


# Replication metric patterns (case-sensitive LIKE): outcomes of the main database, and
# failures whose reason is a generic error on any database.
REPLICATION_OUTCOMES = {
    "replication_success_count": "%:core:%:success",
    "replication_failure_count": "%:core:%:failure",
    "replication_denied_count": "%:core:%:denied",
    "replication_error_count": "%:failure:reason:error",
}


def replication_by_status(metrics: DataFrame, tenants: DataFrame, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Replication outcome sums per tenant and telemetry period over the last 60 days."""
    m = recent_metrics(metrics, tenants, as_of, "replication:%")
    counts = m.groupBy("partner_name", "period_start").agg(
        *[
            F.coalesce(F.sum(F.when(F.col("metric").like(p), F.col("count"))), F.lit(0)).cast("bigint").alias(k)
            for k, p in REPLICATION_OUTCOMES.items()
        ]
    )
    return with_short_name(counts, tenants).select(
        "partner_name", "partner_short_name", "period_start", *REPLICATION_OUTCOMES.keys()
    )


def replication_failure_reasons(metrics: DataFrame, tenants: DataFrame, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Replication failures of the main database summed by full reason metric."""
    m = recent_metrics(metrics, tenants, as_of, "replication:core:%:failure:reason:%")
    counts = m.groupBy("partner_name", "metric").agg(F.sum("count").cast("bigint").alias("count"))
    return with_short_name(counts, tenants).select("partner_name", "partner_short_name", "metric", "count")


def initial_replications(devices: DataFrame, tenants: DataFrame, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Zero-filled daily count of device rows (with a device id) over 61 days, per active tenant.

    The calendar spine is active tenants x 61 days; device rows are de-duplicated and counted
    per tenant and day before the spine's left join.
    """
    end = as_of.date()
    start = end - timedelta(days=REPORT_DAYS)
    spine = active_tenants(tenants).select(
        "partner_name", F.explode(F.sequence(F.lit(start), F.lit(end))).alias("date")
    )
    rows = devices.where(
        F.col("device_id").isNotNull() & F.col("period_start").between(F.lit(start), F.lit(end))
    )
    daily = (
        tenant_scan(rows, tenants, distinct=True)
        .groupBy("partner_name", F.col("period_start").alias("date"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return spine.join(daily, ["partner_name", "date"], "left").select(
        "partner_name", "date", F.coalesce("n", F.lit(0)).cast("bigint").alias("count_initial_replications")
    )


# Browser versions: the 2-3 digits after 'Chrome/'; the minimum required version is the
# higher one when the device's telemetry reports an unknown app version.
CHROME_VERSION = r"Chrome/([0-9]{2,3})"
REQUIRED_CHROME = 52
REQUIRED_CHROME_UNKNOWN_APP = 71


def outdated_browsers(devices: DataFrame, meta: DataFrame, tenants: DataFrame) -> DataFrame:
    """Users whose latest device row reports a browser older than required.

    The pick is a ``max`` over a struct ordered (period_start, telemetry_doc_id, device_id,
    user_agent, storage_free), NULLs lowest: a hash aggregate with map-side combining, so a hot
    user or tenant never lands in a single window partition.
    """
    latest = (
        tenant_scan(devices, tenants, distinct=False)
        .groupBy("partner_name", "user_name")
        .agg(F.max(F.struct("period_start", "telemetry_doc_id", "device_id", "user_agent", "storage_free")).alias("r"))
        .select(
            "partner_name", "user_name",
            F.col("r.telemetry_doc_id").alias("telemetry_doc_id"),
            F.regexp_extract("r.user_agent", CHROME_VERSION, 1).try_cast("int").alias("chrome_version"),
        )
        .where(F.col("chrome_version").isNotNull())
    )
    unknown_app = (
        with_top_fields(tenant_scan(meta, tenants, distinct=False), "doc", ["_id", "metadata"], ["partner_name"])
        .where(F.get_json_object("metadata", "$.versions.app") == "unknown")
        .select("partner_name", F.col("_id").alias("telemetry_doc_id"), F.lit(True).alias("unknown_app"))
        .distinct()
    )
    out = latest.join(unknown_app, ["partner_name", "telemetry_doc_id"], "left").select(
        "partner_name", "user_name", "chrome_version",
        F.when(F.col("unknown_app"), F.lit(REQUIRED_CHROME_UNKNOWN_APP))
        .otherwise(F.lit(REQUIRED_CHROME)).alias("required_chrome_version"),
    )
    return out.where(F.col("chrome_version") < F.col("required_chrome_version"))


LOW_DISK_MB = 250


def low_disk_users(devices: DataFrame, tenants: DataFrame, threshold_mb: int = LOW_DISK_MB) -> DataFrame:
    """Users with a low-storage reading: filter first, then keep the latest kept reading.

    Latest is the greatest period_start, ties to the smallest free space.
    """
    low = tenant_scan(devices, tenants, distinct=False).select(
        "partner_name", "user_name", "period_start", F.expr("try_cast(storage_free as bigint) div 1000000").alias("mb")
    ).where(F.col("mb") <= threshold_mb)
    picked = low.groupBy("partner_name", "user_name").agg(
        F.max(F.struct("period_start", (-F.col("mb")).alias("neg_mb"))).alias("r")
    )
    return picked.select("partner_name", "user_name", (-F.col("r.neg_mb")).alias("free_storage_mb"))


def metric_outliers(metrics: DataFrame, tenants: DataFrame, limit: float = 5) -> DataFrame:
    """Tenants whose mean value for a metric lies far from the fleet's median on a day.

    Far is more than ``limit`` times the median distance of all tenants from that median. Rows
    without a count or with a sum that is not finite are left out. A metric's day holds one value
    per tenant, so its medians are taken inside one small row.
    """
    usable = (F.col("count") > 0) & F.col("sum").isNotNull() & ~F.isnan("sum") & (F.abs("sum") != float("inf"))
    values = tenant_scan(metrics.where(usable), tenants).groupBy("partner_name", F.col("period_start").alias("day"), "metric").agg(
        (F.sum("sum") / F.sum("count")).alias("value"))

    def middle(ordered: Column) -> Column:
        n = F.size(ordered)
        return (F.get(ordered, F.floor((n - 1) / 2).cast("int")) + F.get(ordered, F.floor(n / 2).cast("int"))) / 2

    fleet = values.groupBy("day", "metric").agg(F.sort_array(F.collect_list(F.struct("value", "partner_name"))).alias("all"))
    fleet = fleet.withColumn("median", middle(F.col("all.value")))
    far = lambda x: F.when(F.abs(x - F.col("median")) >= F.abs("median") * 1e-9, F.abs(x - F.col("median"))).otherwise(0.0)
    fleet = fleet.withColumn("deviation", middle(F.array_sort(F.transform("all.value", far))))
    outliers = F.filter("all", lambda t: far(t["value"]) > F.col("deviation") * limit)
    return fleet.select("day", "metric", "median", "deviation", F.size("all").cast("long").alias("tenants"), F.explode(outliers).alias("t")).select(
        "t.partner_name", "day", "metric", "t.value", "median", "deviation", "tenants")
