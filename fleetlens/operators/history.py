"""How instances fared over time: versions in force, outages and lasting shifts of a backlog."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions.jsonpaths import as_long, fingerprint, with_top_fields
from fleetlens.functions.timecols import ntz_from_epoch_micros
from fleetlens.operators.records import feedback_docs
from fleetlens.operators.snapshots import sentinel_backlog
from fleetlens.sources.tenancy import active_tenants, tenant_scan

ITEMS = ["records", "invalid_records", "feedback"]


def version_in_force(docs: DataFrame, meta: DataFrame, snapshots: DataFrame, urls: DataFrame, tenants: DataFrame) -> DataFrame:
    """Data records, invalid records and feedback by the application version in force at their time.

    That is the version of the partner's latest monitoring snapshot until then, or NULL before the
    first one and for items without a valid time. Snapshots without a version don't count.

    Items and snapshots go onto one time line per partner and day, where the latest version is
    carried forward; a day without an earlier snapshot takes the last version of the days before it.
    Items are first counted per instant, so a busy partner's day holds no documents.
    """
    active = active_tenants(tenants).select("partner_name")
    fields = with_top_fields(
        tenant_scan(docs, tenants, distinct=False), "doc", ["_id", "type", "reported_date", "errors"], ["partner_name", "doc"])
    records = fields.where((F.col("type") == "data_record") & F.col("_id").isNotNull()).select(
        "partner_name", _instant(as_long(F.col("reported_date"))).alias("at"),
        F.coalesce(F.json_array_length("errors") > 0, F.lit(False)).alias("invalid"),
        fingerprint("partner_name", "doc").alias("fp")).distinct()
    counted = records.groupBy("partner_name", "at").agg(
        F.count(F.lit(1)).alias("records"), F.count_if("invalid").alias("invalid_records"), F.lit(0).cast("long").alias("feedback"))
    said = feedback_docs(meta, tenants).groupBy("partner_name", F.col("reported").alias("at")).agg(
        F.lit(0).cast("long").alias("records"), F.lit(0).cast("long").alias("invalid_records"), F.count(F.lit(1)).alias("feedback"))
    items = counted.unionByName(said).withColumns({"id": F.lit(None).cast("long"), "version": F.lit(None).cast("string")})

    owners = urls.select(F.col("id").alias("url_id"), "partner_name").join(active, "partner_name", "left_semi")
    versions = snapshots.where((F.col("doctype") == "monitoring") & F.col("created").isNotNull()).select(
        "url_id", "id", F.col("created").alias("at"), F.get_json_object("doc", "$.version.app").alias("version"))
    versions = versions.where(F.col("version").isNotNull()).join(owners, "url_id").select(
        "partner_name", "at", *[F.lit(0).cast("long").alias(c) for c in ITEMS], "id", "version")

    line = versions.unionByName(items).withColumn("day", F.to_date("at"))
    # At one instant the snapshots come first, the greatest id last.
    in_day = Window.partitionBy("partner_name", "day").orderBy("at", F.col("id").asc_nulls_last())
    line = line.withColumn("latest", F.last("version", ignorenulls=True).over(in_day))
    known = F.when(F.col("version").isNotNull(), F.struct("at", "id", "version"))
    days = line.where(F.col("day").isNotNull()).groupBy("partner_name", "day").agg(F.max(known)["version"].alias("last"))
    before = Window.partitionBy("partner_name").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select("partner_name", "day", F.last("last", ignorenulls=True).over(before).alias("carried"))
    counts = line.where(F.col("version").isNull()).groupBy("partner_name", "day", "latest").agg(*[F.sum(c).alias(c) for c in ITEMS])
    return counts.join(days, ["partner_name", "day"], "left").groupBy(
        "partner_name", F.coalesce("latest", "carried").alias("version")).agg(*[F.sum(c).alias(c) for c in ITEMS])


def _instant(ms: Column) -> Column:
    """Epoch milliseconds as a time; NULL outside the years that a timestamp can hold."""
    return F.when(ms.between(-62_135_596_800_000, 253_402_300_799_999), ntz_from_epoch_micros(ms * 1000))


def instance_name(url: Column) -> Column:
    return F.regexp_replace(url, "^https://", "")


def instance_outages(snapshots: DataFrame, urls: DataFrame) -> DataFrame:
    """Periods in which an instance could not be scraped: runs of failed scrapes, with their cause.

    A scrape is the snapshots of an instance with the same time, and failed if one is an error. An
    outage ends with the instance's next scrape and is open (NULL) while there is none. The cause
    is the status that the first failed scrape reported.

    Runs are found within months, and those that touch across a month's end are joined, so no
    window holds an instance's whole history.
    """
    failed = F.when(F.col("doctype") == "error", F.struct("id", F.get_json_object("doc", "$.status").alias("cause")))
    scrapes = snapshots.where(F.col("created").isNotNull()).groupBy("url_id", "created").agg(F.min(failed).alias("error"))
    scrapes = scrapes.select(
        "url_id", "created", F.trunc(F.to_date("created"), "month").alias("month"), F.col("error").isNotNull().alias("failed"),
        F.col("error.cause").alias("cause"))

    in_month = Window.partitionBy("url_id", "month").orderBy("created")
    runs = scrapes.select(
        "*", F.coalesce(F.col("failed") != F.lag("failed").over(in_month), F.lit(True)).cast("int").alias("turn"))
    runs = runs.withColumn("run", F.sum("turn").over(in_month)).groupBy("url_id", "month", "run").agg(
        F.first("failed").alias("failed"), F.min(F.struct("created", "cause")).alias("first"), F.count(F.lit(1)).alias("scrapes"))

    # One row per run and month by now.
    in_order = Window.partitionBy("url_id").orderBy("first.created")
    joined = runs.select(
        "*", F.coalesce(F.col("failed") != F.lag("failed").over(in_order), F.lit(True)).cast("int").alias("turn"))
    outages = joined.withColumn("outage", F.sum("turn").over(in_order)).groupBy("url_id", "outage").agg(
        F.first("failed").alias("failed"), F.min("first").alias("first"), F.sum("scrapes").alias("failed_scrapes"))
    ended = F.lead("first.created").over(Window.partitionBy("url_id").orderBy("outage"))
    registry = urls.select(F.col("id").alias("url_id"), instance_name(F.col("url")).alias("instance"), "partner_name")
    return outages.withColumn("ended", ended).where("failed").join(registry, "url_id").select(
        "url_id", "instance", "partner_name", F.col("first.created").alias("started"), "ended", "failed_scrapes",
        F.col("first.cause").alias("cause"))


def level_shifts(values: np.ndarray, least: int) -> list[int]:
    """Where a series is best cut into stretches of at least `least` values with a level each.

    Minimizes the squared distances from the stretches' means plus 2 ln(n) v for each cut, where v is
    half the mean squared difference of neighbours. Of equal costs the fewest cuts win, then the
    earliest first differing one. So the cheapest way through every rest of the series is found
    from the end: a rest starts with one stretch and goes on as the rest behind it.
    """
    n = len(values)
    if n < 2 * least:
        return []
    values = values - values[0]  # small sums are exact, so that ties are seen as ties
    sums, squares = (np.concatenate([[0.0], np.cumsum(x)]) for x in (values, values**2))
    price = np.log(n) * np.mean(np.diff(values) ** 2)
    close = 1e-9 * max(squares[-1], 1.0)
    cost, cuts, stretch_end = np.full(n + 1, np.inf), np.zeros(n + 1, np.int64), np.zeros(n + 1, np.int64)
    cost[n], cuts[n] = -price, -1
    for start in range(n - least, -1, -1):
        ends = np.append(np.arange(start + least, n - least + 1), n)
        total = squares[ends] - squares[start] - (sums[ends] - sums[start]) ** 2 / (ends - start) + price + cost[ends]
        equal = ends[total <= total.min() + close]
        end = equal[np.lexsort((equal, cuts[equal]))[0]]
        cost[start], cuts[start], stretch_end[start] = total.min(), cuts[end] + 1, end
    found, at = [], int(stretch_end[0])
    while at < n:
        found.append(at)
        at = int(stretch_end[at])
    return found


def backlog_shifts(snapshots: DataFrame, urls: DataFrame, least: int = 3) -> DataFrame:
    """The days on which an instance's sentinel backlog moved to a lasting new level.

    One row per shift, with the mean backlog of the stretches before and after it (see
    `level_shifts`). Days without a backlog are passed over. An instance has one value a day, so its
    whole series is small.
    """
    series = sentinel_backlog(snapshots, urls).where("reported is not null and sentinel_backlog is not null").groupBy("url_id").agg(
        F.sort_array(F.collect_list(F.struct("reported", "sentinel_backlog"))).alias("days"))

    def shifts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for url_id, days in zip(batch.column("url_id").to_pylist(), batch.column("days")):
                day, backlog = days.values.field(0), days.values.field(1).to_numpy()
                cuts = level_shifts(backlog.astype(float), least)
                levels = [float(part.mean()) for part in np.split(backlog, cuts)]
                rows += [(url_id, day[cut].as_py(), a, b) for cut, a, b in zip(cuts, levels, levels[1:])]
            if rows:
                types = [pa.int64(), pa.date32(), pa.float64(), pa.float64()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), types)], ["url_id", "day", "level_before", "level_after"])

    return series.mapInArrow(shifts, "url_id long, day date, level_before double, level_after double")
