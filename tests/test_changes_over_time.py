"""Settings changes, worker retention, exact percentiles and the hub run.

Settings, workers and editing times below are made up for the tests.
"""

from __future__ import annotations

import json
import math
import random
from datetime import date, datetime

from fleetlens.operators import settings, telemetry, workers
from fleetlens.plans import hub, ingest
from fleetlens.plans.export import metrics_export
from fleetlens.sources.tables import SCHEMAS, Tables
from tests.helpers import normalize, spark_rows
from tests.test_tenant_reports import docs_df, tenants_df


def test_settings_changes(spark):
    def row(i, when, doc, url=1, doctype="settings"):
        return i, url, doctype, when, doc if isinstance(doc, str) else json.dumps(doc)

    snapshots = spark.createDataFrame([
        row(1, datetime(2024, 1, 1), {"settings": {"a": 1, "b": {"c": [1, 2], "d": {}}, "n": None}}),
        row(2, datetime(2024, 1, 2), '{"settings": {"n": null, "b": {"d": {}, "c": [1, 2.0]}, "a": 5, "a": 1.0}}'),  # the same
        row(3, datetime(2024, 1, 2), {"app_settings": False, "settings": {"a": "1", "b": {"c": [2, 1], "d": {"e": True}}}}),
        row(4, datetime(2024, 1, 3), {"settings": "text"}), row(5, datetime(2024, 1, 4), "{broken"), row(6, None, {"settings": {}}),
        row(7, datetime(2024, 1, 5), {"settings": {}}, doctype="analysis"), row(8, datetime(2024, 1, 6), "[" * 5000),
        row(9, datetime(2024, 3, 1), {"app_settings": {"a": "1", "b": 10**30, "é\n": "\ud800"}, "settings": {}}),
        row(10, datetime(2024, 1, 1), {"settings": {"z": 1}}, url=2),
    ], SCHEMAS["snapshots"])
    got = {(r.id, tuple(r.path)): (r.url_id, r.created.month, r.change, r.old_value, r.new_value)
           for r in settings.settings_changes(snapshots).collect()}
    assert got == {
        (3, ("a",)): (1, 1, "changed", "1", '"1"'),
        (3, ("b", "c")): (1, 1, "changed", "[1,2]", "[2,1]"),
        (3, ("b", "d")): (1, 1, "removed", "{}", None),
        (3, ("b", "d", "e")): (1, 1, "added", None, "true"),
        (3, ("n",)): (1, 1, "removed", "null", None),
        (9, ("b",)): (1, 3, "added", None, "1E+30"),
        (9, ("b", "c")): (1, 3, "removed", "[2,1]", None),
        (9, ("b", "d", "e")): (1, 3, "removed", "true", None),
        (9, ("é\n",)): (1, 3, "added", None, '"?"'),
    }


def test_worker_retention(spark):
    synced = {"w1": ["2024-01-31T23:00:00-05:00", "2024-02-01", "2024-05-02"], "w2": ["2024-02-10", "2024-02-11", "unknown", "2024-13-01"],
              "w3": ["2024-01-05"]}
    docs, forms = [("t1", {"type": "user-settings", "contact_id": w}) for w in ("w1", "w2")], []
    for worker, days in synced.items():
        for i, day in enumerate(days):
            docs += [("t1", {"type": "info", "doc_id": f"{worker}-{i}", "latest_replication_date": day})] * 2
            forms.append(("t1", f"{worker}-{i}", worker))
    got = workers.worker_retention(spark.createDataFrame(forms, SCHEMAS["forms"]), docs_df(spark, docs), tenants_df(spark))
    assert sorted(tuple(r) for r in got.collect()) == [
        ("t1", date(2024, 1, 1), 1, 1, 0, 0), ("t1", date(2024, 2, 1), 2, 1, 0, 0), ("t1", date(2024, 3, 1), 0, 0, 0, 2),
        ("t1", date(2024, 4, 1), 0, 0, 0, 0), ("t1", date(2024, 5, 1), 1, 0, 1, 0)]


def test_percentiles_of_busy_forms_are_exact(spark):
    rng = random.Random(5)
    values = {"wide": [rng.lognormvariate(3, 2) for _ in range(30000)], "tied": [float(rng.choice([1, 1, 1, 2, 9])) for _ in range(15000)],
              "few": [1.0, 2.0, 3.0, 4.0], "none": [None]}
    rows = [("t1", date(2024, 4, 1), f"enketo:reports:{form}:add:user_edit_time:{i}:user_edit_time", 1 if x is not None else 0, x)
            for form, xs in values.items() for i, x in enumerate(xs)]
    got = {r.form_name: (r.p10, r.p50, r.p90) for r in telemetry.form_completion_times(
        spark.createDataFrame(rows, SCHEMAS["metrics"]), tenants_df(spark)).collect()}
    want = {form: tuple(sorted(xs)[math.ceil(p * len(xs) / 10) - 1] for p in (1, 5, 9)) for form, xs in values.items()}
    assert got == want


def test_hub_run_repeats_without_new_rows(spark, data_root, tmp_dir):
    tables = f"{data_root}/sf0.001"
    t = Tables(spark, tables)
    ingest.write_log(t.snapshots, f"{tmp_dir}/snapshots")
    t.checkpoints.write.parquet(f"{tmp_dir}/checkpoints")
    t.refresh_audit.write.parquet(f"{tmp_dir}/refresh_audit")
    first = normalize(spark_rows(hub.hub_run(spark, tables, tmp_dir)))
    log = Tables(spark, tables, {"snapshots": f"{tmp_dir}/snapshots"}).snapshots
    before = t.snapshots.agg({"id": "max"}).first()[0]
    added = log.where(log.id > before).orderBy("id").select("created", "url_id").collect()
    assert added and added == sorted(added)
    sizes = [spark.read.parquet(f"{tmp_dir}/{name}").count() for name in hub.HUB_TABLES]
    assert normalize(spark_rows(hub.hub_run(spark, tables, tmp_dir))) == first
    again = [spark.read.parquet(f"{tmp_dir}/{name}").count() for name in hub.HUB_TABLES]
    assert again[:2] == sizes[:2] and again[2] == sizes[2] + 18
    combined = metrics_export(spark, tables, f"{tmp_dir}/again", stored={"snapshots": f"{tmp_dir}/snapshots"})
    assert normalize(spark_rows(combined)) == first
