"""JSON validity, large replies, landing, the snapshot log and fleet-wide questions.

Replies, documents and snapshots below are made up for the tests.
"""

from __future__ import annotations

import contextlib
import io
import json
from datetime import date, datetime

from pyspark.sql import functions as F

from fleetlens.functions.jsonpaths import is_json
from fleetlens.operators.scrapes import scrape_status
from fleetlens.operators.profile import user_counts
from fleetlens.operators.tasks import landed_tasks_by_state
from fleetlens.plans import jobs
from fleetlens.plans.ingest import append_snapshots
from fleetlens.sources import landing
from fleetlens.sources.tables import SCHEMAS
from tests.helpers import normalize, spark_rows

AT = datetime(2024, 4, 1)


def test_is_json_is_exact(spark):
    good = ['{"a":1}', '{"a":1,"a":2}', " [1,2] ", '"x"', "null", "0", '{"a":"é\\n"}']
    bad = ['{"a":1} <html>', '{"a":1}]', "1] x", "1,2", "", "  ", "{'a':1}", '{"a":', "[1,]", '{"a":01}', '{"a":NaN}', None]
    rows = spark.createDataFrame([(x,) for x in good + bad], "body string")
    assert [r[0] for r in rows.select(is_json(F.col("body"))).collect()] == [True] * len(good) + [False] * len(bad)


def test_large_and_odd_replies(spark, tmp_dir):
    urls = spark.createDataFrame([(i, f"https://i{i}", "p", None, True, 3) for i in (1, 2, 3)], "id long, url string, partner_name string, dashboard_client_id string, enabled boolean, access_level int")
    replies = [(i, AT, e, 200, "application/json", None, body) for i in (1, 2, 3) for e, body in [
        ("ping", "{}"), ("settings", '{"settings": {}}'), ("forms", '{"rows": []}'),
        ("monitoring", {1: '{"a":1,"a":2}', 2: '{"a":1} <html>', 3: "{}"}[i]),
    ]]
    replies += [(i, AT, "users", 200, "application/json", None, "{}") for i in (2, 3)]
    columns = "url_id long, created timestamp_ntz, endpoint string, http_status int, content_type string, error string, body string"
    # Beside its users, this reply holds one text of 40 million characters.
    note = F.repeat(F.char(F.col("id") + 120), F.lit(40_000_000))
    body = F.concat(F.lit('{"rows":[{"doc":{"_id":"u","roles":["r"]}},{"doc":{"_id":"w","roles":["s"]}}],"note":"'), note, F.lit('"}'))
    large = spark.range(1).select(
        F.lit(1).cast("long").alias("url_id"), F.lit(AT).cast("timestamp_ntz").alias("created"), F.lit("users").alias("endpoint"),
        F.lit(200).alias("http_status"), F.lit("application/json").alias("content_type"), F.lit(None).cast("string").alias("error"), body.alias("body"))
    large.write.parquet(f"{tmp_dir}/large")
    responses = spark.createDataFrame(replies, columns).unionByName(spark.read.parquet(f"{tmp_dir}/large"))
    status = {r.url_id: r.status for r in scrape_status(responses, urls).collect()}
    assert status == {1: "ok", 2: "crash: monitoring reply is not valid JSON", 3: "ok"}
    users = {r.url_id: (r.numberOfUsers, r.numberOfRoles) for r in user_counts(responses.where("url_id = 1"), urls).collect()}
    assert users == {1: (2, 2)}


def test_landing_keeps_or_sets_aside_every_row(spark, tmp_dir):
    good = ['{"_id":"a","type":""}', '{"_id":"b"}', '{"_id":"c","type":"person"}']
    bad = [None, '{"_id":"x"} junk', "[]", ""]
    docs = spark.createDataFrame([("t", d) for d in good + bad + good], SCHEMAS["docs"])
    out = landing.land_docs(spark, docs, f"{tmp_dir}/landed", f"{tmp_dir}/aside")
    assert sorted((r.doc_id, r.doc_type) for r in out.collect()) == [("a", ""), ("b", None), ("c", "person")]
    assert sorted((r.doc for r in spark.read.parquet(f"{tmp_dir}/aside").collect()), key=str) == sorted(bad, key=str)


def test_landed_tasks_equal_tasks(spark, data_root, tmp_dir):
    tables = f"{data_root}/sf0.001"
    t = {n: spark.read.schema(SCHEMAS[n]).parquet(f"{tables}/{n}.parquet") for n in ("docs", "tenants")}
    landed = landing.land_docs(spark, t["docs"], f"{tmp_dir}/landed", f"{tmp_dir}/aside")
    got = landed_tasks_by_state(landed, t["tenants"])
    assert normalize(spark_rows(got)) == normalize(spark_rows(jobs.tasks_by_state(spark, tables)))


def test_appends_read_only_their_days_and_ids_rise(spark, tmp_dir):
    def batch(*days):
        return spark.createDataFrame([(1, "monitoring", datetime(2024, 4, d), "{}") for d in days],
                                     "url_id long, doctype string, created timestamp_ntz, doc string")

    log = f"{tmp_dir}/log"
    first = append_snapshots(spark, batch(1, 2), log, f"{tmp_dir}/s1").collect()
    again = append_snapshots(spark, batch(2), log, f"{tmp_dir}/s2")
    more = append_snapshots(spark, batch(2, 3), log, f"{tmp_dir}/s3").collect()
    assert spark.read.parquet(log).count() == 3
    new = [r.id for r in more if r.created.day == 3]
    assert len(new) == 1 and new[0] > max(r.id for r in first)
    plan = io.StringIO()
    with contextlib.redirect_stdout(plan):
        again.explain()
    assert "PartitionFilters: [isnotnull(day" in plan.getvalue() or "PartitionFilters: [(day" in plan.getvalue()


def _fleet(spark):
    urls = spark.createDataFrame([(1, "https://a.org", "p", None, True, 1), (2, "http://b.org", None, None, False, 1)],
                                 "id long, url string, partner_name string, dashboard_client_id string, enabled boolean, access_level int")
    version = lambda v: json.dumps({"version": {"app": v}})
    rows = [
        (1, 1, "analysis", datetime(2024, 1, 1), '{"uhcEnabled": true}'),
        (2, 1, "analysis", datetime(2024, 2, 1), '{"isDeclarativeConfig": true, "countOfOutboundPushes": 3, "transitions.x": "true", '
                                                 '"transitions.y": "", "dhisDataSourceCount": 0, "enabledPurging": true, "enabledPurging": false, "other": 5}'),
        (3, 2, "analysis", None, '{"uhcEnabled": true}'),
        (4, 9, "analysis", datetime(2024, 2, 1), '{"uhcEnabled": true}'),
        (5, 1, "monitoring", datetime(2024, 1, 5), version("3.9.0-beta")),
        (6, 1, "monitoring", datetime(2024, 2, 5), version("3.9.0")),
        (7, 2, "monitoring", datetime(2024, 1, 5), version("3.9.0")),
        (8, 2, "monitoring", datetime(2024, 2, 5), "{}"),
        (9, 2, "monitoring", datetime(2024, 3, 5), version("3.10")),
    ]
    return spark.createDataFrame(rows, "id long, url_id long, doctype string, created timestamp_ntz, doc string"), urls


def test_tenant_scorecard_adds_up(spark, data_root):
    tables = f"{data_root}/sf0.01"
    card = {r.partner_name: r for r in jobs.tenant_scorecard(spark, tables).collect()}
    active = {r.partner_name for r in spark.read.parquet(f"{tables}/tenants.parquet").where("status = 'Active'").collect()}
    assert set(card) == active
    tasks = jobs.tasks_by_state(spark, tables).collect()
    for name, row in card.items():
        assert row.completed_tasks == sum(r.completed for r in tasks if r.partner_name == name)
    assert sum(r.low_disk_users for r in card.values()) == jobs.low_disk_users(spark, tables).count()
