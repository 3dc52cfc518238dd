"""Jobs that write: landing, quarantine, refresh with audit and publication, export.

Documents below are made up for the tests.
"""

from __future__ import annotations

import contextlib
import io
import json
import os
from datetime import date, datetime

from fleetlens.plans import jobs, refresh
from fleetlens.plans.export import metrics_export
from fleetlens.plans.storage import current_path, read_published
from fleetlens.plans.validate import quarantine_snapshots
from fleetlens.sources import landing
from fleetlens.sources.tables import SCHEMAS
from tests.helpers import normalize, spark_rows


def test_land_docs_layout_quarantine_and_repeats(spark, tmp_dir):
    ms = int((datetime(2024, 4, 1, 5) - datetime(1970, 1, 1)).total_seconds() * 1000)
    rows = [
        ("t1", json.dumps({"_id": "a", "type": "task", "authoredOn": str(ms)})),
        ("t1", json.dumps({"_id": "a", "type": "task", "authoredOn": str(ms)})),
        ("t1", json.dumps({"_id": "purgelog:1", "date": "2024-04-01T01:00:00+03:00"})),
        ("t1", json.dumps({"_id": "c", "type": "person"})),
        ("t2", "[1, 2]"),
        ("t2", "{broken"),
    ]
    docs = spark.createDataFrame(rows, SCHEMAS["docs"])
    out = landing.land_docs(spark, docs, f"{tmp_dir}/landed", f"{tmp_dir}/quarantine")
    got = sorted((r.doc_id, r.doc_type, r.day) for r in out.collect())
    assert got == [("a", "task", date(2024, 4, 1)), ("c", "person", None), ("purgelog:1", "purgelog", date(2024, 3, 31))]
    assert os.path.isdir(f"{tmp_dir}/landed/partner_name=t1/doc_type=task/day=2024-04-01")
    quarantined = sorted(r.doc for r in spark.read.parquet(f"{tmp_dir}/quarantine").collect())
    assert quarantined == ["[1, 2]", "{broken"]
    pruned = landing.read_landed(spark, f"{tmp_dir}/landed").where("doc_type = 'task'")
    plan = io.StringIO()
    with contextlib.redirect_stdout(plan):
        pruned.explain()
    assert "PartitionFilters: [isnotnull(doc_type" in plan.getvalue()


def test_quarantine_snapshots_splits_rows(spark, tmp_dir):
    urls = spark.createDataFrame([(1, "https://a", "p", None, True, 1)], SCHEMAS["urls"])
    snaps = spark.createDataFrame([
        (1, 1, "monitoring", datetime(2024, 1, 1), "{}"),
        (2, 7, "monitoring", datetime(2024, 1, 1), "{}"),
        (3, 1, "datasource", datetime(2024, 1, 1), "{}"),
    ], SCHEMAS["snapshots"])
    bad = quarantine_snapshots(spark, snaps, urls, f"{tmp_dir}/q", f"{tmp_dir}/clean")
    assert sorted((r.id, r.reason) for r in bad.collect()) == [(2, "unknown_url"), (3, "bad_shape")]
    assert [r.id for r in spark.read.parquet(f"{tmp_dir}/clean").collect()] == [1]


def test_report_refresh_publishes_whole_versions_and_audits(spark, data_root, tmp_dir):
    tables = f"{data_root}/sf0.001"
    wh, audit = f"{tmp_dir}/wh", f"{tmp_dir}/audit"
    first = refresh.report_refresh(spark, tables, wh, audit).collect()
    assert len(first) == len(refresh.STORED_REPORTS) == 18
    assert all(r.view_name.startswith("fleetmon_") and r.create_or_refresh == "R" and r.elapsed_time >= 0 for r in first)
    stored = read_published(spark, wh, "fleetmon_tasks_by_state")
    assert normalize(spark_rows(stored)) == normalize(spark_rows(jobs.tasks_by_state(spark, tables)))
    engaged = read_published(spark, wh, "fleetmon_worker_engagement")
    assert normalize(spark_rows(engaged)) == normalize(spark_rows(jobs.worker_engagement(spark, tables)))
    v1 = current_path(spark, wh, "fleetmon_tasks_by_state")
    refresh.report_refresh(spark, tables, wh, audit)
    assert current_path(spark, wh, "fleetmon_tasks_by_state") != v1
    assert spark.read.parquet(audit).count() == 36
    assert read_published(spark, wh, "fleetmon_key_violations").count() == 0


def test_metrics_export_writes_full_table(spark, data_root, tmp_dir):
    out = metrics_export(spark, f"{data_root}/sf0.001", f"{tmp_dir}/export")
    metrics = {r.metric.rsplit("_", 1)[0] for r in out.select("metric").distinct().collect()}
    assert any(m.startswith("tasks_by_state") for m in metrics)
    assert out.where("value IS NULL").count() == 0


def test_refresh_from_landed_docs_equals_raw(spark, data_root, tmp_dir):
    tables = f"{data_root}/sf0.001"
    landing.land_docs(spark, spark.read.schema(SCHEMAS["docs"]).parquet(f"{tables}/docs.parquet"),
                      f"{tmp_dir}/landed", f"{tmp_dir}/q")
    refresh.report_refresh(spark, tables, f"{tmp_dir}/wh", f"{tmp_dir}/audit", landed_path=f"{tmp_dir}/landed")
    for name in ["tasks_by_user", "invalid_doc_errors", "purge_logs", "worker_last_sync"]:
        stored = read_published(spark, f"{tmp_dir}/wh", "fleetmon_" + name)
        assert normalize(spark_rows(stored)) == normalize(spark_rows(getattr(jobs, name)(spark, tables))), name
