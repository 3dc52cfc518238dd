"""Daily reports that are stored by day, so that a refresh replaces only the days that changed.

A stored report is a set of folders, one per day, and a manifest names the current folder of each.
A refresh writes new folders beside the old ones and switches all changed days of all reports with
one manifest entry, so readers never see a mix, and a run that fails leaves the stored reports as
they were.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.operators import snapshots
from fleetlens.params import DEFAULT_PREFIX
from fleetlens.plans import ingest
from fleetlens.plans.refresh import AUDIT_SCHEMA
from fleetlens.plans.storage import MANIFEST, MANIFEST_SCHEMA, new_run_id, publish_versions, read_or_empty, utc_now
from fleetlens.sources.tables import Tables

#: The day of each stored daily report's rows.
REPORT_DAY = {"sentinel_backlog": "reported", "messaging_daily": "reported", "replicator_backlog": "created"}
PART = "part"
#: The folder of rows without a day.
NO_DAY = "none"


def daily_reports(t: Tables) -> dict[str, DataFrame]:
    return {
        "sentinel_backlog": snapshots.sentinel_backlog(t.snapshots, t.urls),
        "messaging_daily": snapshots.messaging_daily(t.snapshots, t.urls),
        "replicator_backlog": snapshots.replicator_backlog(t.checkpoints, t.urls, t.snapshots),
    }


def day_paths(spark: SparkSession, warehouse: str, report: str) -> dict[str, str]:
    """The current folder of each day of a report; at most one per calendar day."""
    entries = read_or_empty(spark, f"{warehouse}/{MANIFEST}", MANIFEST_SCHEMA).where(F.col("table").startswith(f"{report}/"))
    latest = entries.groupBy("table").agg(F.max_by("path", "published").alias("path"))
    return {row["table"].split("/", 1)[1]: row["path"] for row in latest.collect()}


def read_daily(spark: SparkSession, warehouse: str, report: str, like: DataFrame) -> DataFrame:
    """A stored report with the columns of ``like``; empty before its first refresh."""
    paths = [path for path in day_paths(spark, warehouse, report).values() if path]
    return spark.read.schema(like.schema).parquet(*paths) if paths else like.limit(0)


def changed_days(old: DataFrame, new: DataFrame, day: str) -> DataFrame:
    """Days on which two versions of a report differ, with the rows that only one of them has.

    Rows are compared whole and counted as often as they occur; NULLs are equal."""
    both = new.withColumn("more", F.lit(1)).unionByName(old.withColumn("more", F.lit(-1)))
    rows = both.groupBy(*new.columns).agg(F.sum("more").alias("more")).where("more != 0")
    return rows.groupBy(F.col(day).alias("day")).agg(
        F.sum(F.greatest(-F.col("more"), F.lit(0))).alias("rows_removed"), F.sum(F.greatest("more", F.lit(0))).alias("rows_added"))


def refresh_days(spark: SparkSession, t: Tables, warehouse: str, audit_path: str, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """Bring the stored daily reports up to date with the tables, replacing only days that differ.

    Returns one row per report and replaced day: report, day, rows_removed and rows_added. Appends
    one audit row per report. A repeated run finds nothing left to replace.
    """
    run_id, audit, published, found = new_run_id(), [], {}, []
    for report, computed in daily_reports(t).items():
        start, t0, day = utc_now(), time.monotonic(), REPORT_DAY[report]
        work = f"{warehouse}/{report}/run={run_id}"
        # The report is computed once; it is as small as its days and instances are few.
        computed.write.parquet(f"{work}/computed")
        new = spark.read.schema(computed.schema).parquet(f"{work}/computed")
        changed_days(read_daily(spark, warehouse, report, new), new, day).write.parquet(f"{work}/changes")
        changes = spark.read.parquet(f"{work}/changes")
        name = F.coalesce(F.col(day).cast("string"), F.lit(NO_DAY))
        days = [r[0] for r in changes.select(F.coalesce(F.col("day").cast("string"), F.lit(NO_DAY))).collect()]
        if days:
            new.withColumn(PART, name).where(F.col(PART).isin(days)).repartition(PART).write.partitionBy(PART).parquet(f"{work}/days")
            kept = {r[0] for r in new.select(name).distinct().collect()}
            published |= {f"{report}/{d}": f"{work}/days/{PART}={d}" if d in kept else "" for d in days}
        found.append(changes.select(F.lit(report).alias("report"), "day", "rows_removed", "rows_added"))
        audit.append((prefix + report, "R", start, time.monotonic() - t0))
    if published:
        publish_versions(spark, warehouse, published)
    spark.createDataFrame(audit, AUDIT_SCHEMA).coalesce(1).write.mode("append").parquet(audit_path)
    return found[0].unionByName(found[1]).unionByName(found[2])


def incremental_refresh(spark: SparkSession, tables_dir: str, hub: str) -> DataFrame:
    """Ingest new replies into the hub's snapshot log, then refresh the days that they change.

    ``hub`` is the folder of the tables that the run appends to, as for ``hub.hub_run``. Returns what
    `refresh_days` replaced; the same replies again replace nothing.
    """
    stored = {name: f"{hub}/{name}" for name in ("snapshots", "refresh_audit")}
    t = Tables(spark, tables_dir, stored)
    ingest.scrape_ingest(spark, t.responses, t.urls, stored["snapshots"], f"{hub}/staging")
    return refresh_days(spark, t, f"{hub}/daily", stored["refresh_audit"])
