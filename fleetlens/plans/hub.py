"""The scheduled hub run: ingest, refresh and export in one job."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from fleetlens.params import DEFAULT_AS_OF
from fleetlens.plans import export, ingest, refresh
from fleetlens.sources.tables import Tables

#: Tables that the run appends to, as folders of the hub.
HUB_TABLES = ["snapshots", "checkpoints", "refresh_audit"]


def hub_run(spark: SparkSession, tables_dir: str, hub: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Append new snapshots and checkpoints, refresh every stored report, then export the metrics.

    ``hub`` is the folder of the tables that the run appends to (`HUB_TABLES`; the snapshot log as
    ``ingest.write_log`` lays it out); the others are read from ``tables_dir``. Each step reads
    what the earlier ones wrote. A run repeated with the same replies adds no snapshot and no
    checkpoint again. Returns the exported samples (metric, labels, value).
    """
    stored = {name: f"{hub}/{name}" for name in HUB_TABLES}
    t = Tables(spark, tables_dir, stored)
    ingest.scrape_ingest(spark, t.responses, t.urls, stored["snapshots"], f"{hub}/staging")
    ingest.checkpoint_ingest(spark, t.progress, t.tenants, stored["checkpoints"], f"{hub}/staging", as_of)
    refresh.report_refresh(spark, tables_dir, f"{hub}/warehouse", stored["refresh_audit"], as_of, stored=stored)
    return export.metrics_export(spark, tables_dir, f"{hub}/export", as_of, stored=stored)
