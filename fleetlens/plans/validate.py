"""Split the snapshot log into rows reports can use and a quarantine of rows they cannot."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlens.operators.snapshots import snapshot_validation


def quarantine_snapshots(
    spark: SparkSession, snapshots: DataFrame, urls: DataFrame, quarantine_path: str, clean_path: str
) -> DataFrame:
    """Write failing rows (id, url_id, doctype, reason) to ``quarantine_path`` and passing rows
    to ``clean_path``; returns the quarantined rows."""
    failing = snapshot_validation(snapshots, urls)
    failing.write.mode("errorifexists").parquet(quarantine_path)
    bad = spark.read.parquet(quarantine_path)
    snapshots.join(bad.select("id"), "id", "left_anti").write.mode("errorifexists").parquet(clean_path)
    return bad
