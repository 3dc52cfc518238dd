"""Results do not depend on the session time zone or on input partitioning, and a tenant's
rows do not change when another tenant's data is added."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from fleetlens.operators import records, snapshots, tasks, telemetry
from fleetlens.plans import jobs
from fleetlens.sources.tables import Tables
from tests.helpers import normalize, spark_rows

ZONE_SENSITIVE = ["tasks_by_state", "purge_logs", "feedback_docs", "datasource_refresh", "messaging_daily",
                  "feed_feedback", "feed_recent_purges", "worker_last_sync"]


@pytest.mark.parametrize("name", ZONE_SENSITIVE)
def test_session_time_zone_does_not_matter(spark, data_root, name):
    tables = f"{data_root}/sf0.01"
    utc = normalize(spark_rows(getattr(jobs, name)(spark, tables)))
    spark.conf.set("spark.sql.session.timeZone", "Pacific/Kiritimati")
    try:
        far = normalize(spark_rows(getattr(jobs, name)(spark, tables)))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert far == utc


def test_partitioning_does_not_matter(spark, data_root):
    t = Tables(spark, f"{data_root}/sf0.01")
    docs, tenants = t.docs, t.tenants
    for op in (tasks.tasks_by_state, tasks.tasks_by_user, records.invalid_doc_errors, records.purge_logs):
        a = normalize(spark_rows(op(docs, tenants)))
        b = normalize(spark_rows(op(docs.repartition(13, "doc"), tenants)))
        assert a == b
    s = t.snapshots
    for op in (snapshots.sentinel_backlog, snapshots.messaging_daily, snapshots.core_version):
        assert normalize(spark_rows(op(s, t.urls))) == normalize(spark_rows(op(s.repartition(5), t.urls)))
    d = t.devices
    assert normalize(spark_rows(telemetry.low_disk_users(d, tenants))) == normalize(
        spark_rows(telemetry.low_disk_users(d.repartition(9), tenants)))


def test_adding_a_tenant_does_not_change_another(spark, data_root):
    t = Tables(spark, f"{data_root}/sf0.01")
    docs, tenants = t.docs, t.tenants
    first = docs.select("partner_name").where("partner_name IS NOT NULL").first()["partner_name"]
    only = docs.where(F.col("partner_name") == first)
    alone = normalize(spark_rows(tasks.tasks_by_state(only, tenants)))
    together = normalize(spark_rows(tasks.tasks_by_state(docs, tenants).where(F.col("partner_name") == first)))
    assert alone == together


@pytest.mark.parametrize("name", ["config_profile", "datasource_refresh", "low_disk_users", "purge_logs", "fleet_summary"])
def test_ansi_mode_does_not_matter(spark, data_root, name):
    tables = f"{data_root}/odd"
    strict = normalize(spark_rows(getattr(jobs, name)(spark, tables)))
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        lenient = normalize(spark_rows(getattr(jobs, name)(spark, tables)))
    finally:
        spark.conf.set("spark.sql.ansi.enabled", "true")
    assert lenient == strict
