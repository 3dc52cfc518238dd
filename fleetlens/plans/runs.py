"""Jobs that write, as ``job(spark, tables_dir)``: each run writes under a fresh directory of
the shared folder (``spark.checkpoint.dir``) and returns what it wrote, read back."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from fleetlens.operators import tasks
from fleetlens.params import DEFAULT_AS_OF, DEFAULT_PREFIX
from fleetlens.plans import export, ingest, refresh, validate
from fleetlens.plans.storage import run_dir
from fleetlens.sources import landing
from fleetlens.sources.tables import Tables, table_glob
from fleetlens.streaming import scrape_stream, silence_stream, tasks_stream


def docs_landing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land the document store partitioned by tenant, type and day; quarantine non-objects."""
    run = run_dir(spark, "docs_landing")
    return landing.land_docs(spark, Tables(spark, tables_dir).docs, f"{run}/landed", f"{run}/quarantine")


def landed_tasks_by_state(spark: SparkSession, tables_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Land the document store, then count tasks from the landed table."""
    return tasks.landed_tasks_by_state(docs_landing(spark, tables_dir), Tables(spark, tables_dir).tenants, as_of)


def snapshot_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine unusable snapshot rows and keep the rest as a clean table."""
    run = run_dir(spark, "snapshot_validation")
    t = Tables(spark, tables_dir)
    return validate.quarantine_snapshots(spark, t.snapshots, t.urls, f"{run}/quarantine", f"{run}/clean")


def scrape_ingest(spark: SparkSession, tables_dir: str, log_path: str | None = None) -> DataFrame:
    """Ingest the collected replies into a snapshot log (a new one unless ``log_path`` is given)."""
    run = run_dir(spark, "scrape_ingest")
    t = Tables(spark, tables_dir)
    return ingest.scrape_ingest(spark, t.responses, t.urls, log_path or f"{run}/snapshots", f"{run}/staging")


def scrape_ingest_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the response files into a new snapshot log and return the log once drained."""
    run = run_dir(spark, "scrape_ingest_stream")
    return scrape_stream.scrape_ingest_stream(
        spark, table_glob(tables_dir, "responses"), Tables(spark, tables_dir).urls,
        f"{run}/snapshots", f"{run}/checkpoint")


def tasks_by_state_stream(spark: SparkSession, tables_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Stream the document store into daily task counts and return them once drained."""
    run = run_dir(spark, "tasks_by_state_stream")
    return tasks_stream.tasks_by_state_stream(
        spark, table_glob(tables_dir, "docs"), Tables(spark, tables_dir).tenants,
        f"{run}/counts", f"{run}/checkpoint", as_of)


def silent_instances_stream(
    spark: SparkSession, tables_dir: str, hours: int = silence_stream.SILENT_HOURS, as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Stream the snapshot log and return the silences of its instances once drained."""
    run = run_dir(spark, "silent_instances_stream")
    return silence_stream.silent_instances_stream(
        spark, table_glob(tables_dir, "snapshots"), Tables(spark, tables_dir).urls,
        f"{run}/silences", f"{run}/checkpoint", hours, as_of)


def report_refresh(spark: SparkSession, tables_dir: str, as_of: datetime = DEFAULT_AS_OF, prefix: str = DEFAULT_PREFIX,
                   audit_path: str | None = None) -> DataFrame:
    """Refresh every stored report into a new warehouse folder; returns the audit rows.

    They are appended to the table at ``audit_path`` (a new one unless given)."""
    run = run_dir(spark, "report_refresh")
    return refresh.report_refresh(spark, tables_dir, f"{run}/warehouse", audit_path or f"{run}/refresh_audit", as_of, prefix)


def metrics_export(spark: SparkSession, tables_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Compute every feed and write the labelled sample table; returns it."""
    run = run_dir(spark, "metrics_export")
    return export.metrics_export(spark, tables_dir, f"{run}/export", as_of)
