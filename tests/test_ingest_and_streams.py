"""Appending jobs are idempotent, and the streams equal their batch forms, across restarts.

Replies and documents below are made up for the tests.
"""

from __future__ import annotations

import json
from datetime import date, datetime

from fleetlens.operators import tasks
from fleetlens.plans import ingest
from fleetlens.sources.tables import SCHEMAS
from fleetlens.streaming import scrape_stream, tasks_stream
from tests.helpers import normalize, spark_rows
from tests.test_profile_and_scrapes import good_scrape, reply, responses_df, urls_df


def test_checkpoint_ingest_first_write_wins_and_rerun_is_noop(spark, tmp_dir):
    tenants = spark.createDataFrame([("p1", "P", "Active"), ("p2", "Q", "Inactive")], SCHEMAS["tenants"])
    progress = spark.createDataFrame([
        ("p1", "120-abc", "host/core"), ("p1", "130-zz", "host/core"), ("p1", "0", "host/x"),
        ("p1", "x-1", "host/y"), ("p1", "7", "bare"), ("p2", "5-a", "host/core"),
    ], SCHEMAS["progress"])
    table = f"{tmp_dir}/checkpoints"
    spark.createDataFrame([("p1", date(2024, 4, 30), 1, "old")], SCHEMAS["checkpoints"]).write.parquet(table)
    first = sorted(tuple(r) for r in ingest.checkpoint_ingest(spark, progress, tenants, table, f"{tmp_dir}/s").collect())
    assert first == [("p1", date(2024, 4, 30), 7, ""), ("p1", date(2024, 4, 30), 120, "core")]
    changed = spark.createDataFrame([("p1", "999-q", "host/core")], SCHEMAS["progress"])
    assert ingest.checkpoint_ingest(spark, changed, tenants, table, f"{tmp_dir}/s").count() == 0
    stored = spark.read.parquet(table)
    assert stored.count() == 3 and stored.groupBy("partner_name", "created", "source").count().where("count > 1").count() == 0


def test_scrape_ingest_rerun_appends_nothing(spark, tmp_dir):
    rows = good_scrape()
    resp, urls = responses_df(spark, rows), urls_df(spark)
    log = f"{tmp_dir}/log"
    first = ingest.scrape_ingest(spark, resp, urls, log, f"{tmp_dir}/staging")
    first_rows = normalize(spark_rows(first))
    assert {r[2] for r in first_rows} == {"monitoring", "datasource", "settings", "analysis"}
    again = ingest.scrape_ingest(spark, resp, urls, log, f"{tmp_dir}/staging")
    assert normalize(spark_rows(again)) == first_rows
    stored = spark.read.parquet(log)
    assert stored.count() == 4 and stored.select("id").distinct().count() == 4


def without_id(df):
    return normalize(spark_rows(df.select("url_id", "doctype", "created", "doc")))


def test_scrape_stream_equals_batch_and_survives_restart(spark, tmp_dir):
    src = f"{tmp_dir}/responses"
    urls = urls_df(spark)
    a = [r[:1] + (datetime(2024, 1, 1),) + r[2:] for r in good_scrape()]
    b = [r[:1] + (datetime(2024, 1, 2),) + r[2:] for r in good_scrape(forms=reply("forms", "{bad"))]
    responses_df(spark, a).coalesce(1).write.parquet(f"{src}/part=1")
    log, ck = f"{tmp_dir}/log", f"{tmp_dir}/ck"
    scrape_stream.scrape_ingest_stream(spark, src, urls, log, ck)
    responses_df(spark, b).coalesce(1).write.parquet(f"{src}/part=2")
    responses_df(spark, a).coalesce(1).write.parquet(f"{src}/part=3")  # a scrape seen again
    streamed = scrape_stream.scrape_ingest_stream(spark, src, urls, log, ck)
    batch = ingest.scrape_ingest(spark, responses_df(spark, a + b), urls, f"{tmp_dir}/batchlog", f"{tmp_dir}/st")
    assert without_id(streamed) == without_id(batch)


def test_tasks_stream_equals_batch_with_late_repeats(spark, tmp_dir):
    tenants = spark.createDataFrame([("t1", "T", "Active")], SCHEMAS["tenants"])

    def doc(i, state, day):
        ms = int((datetime(2024, 4, day, 8) - datetime(1970, 1, 1)).total_seconds() * 1000)
        return ("t1", json.dumps({"_id": f"x{i}", "type": "task", "state": state, "authoredOn": ms, "emission": {"title": "v"}}))

    part1 = [doc(1, "Ready", 1), doc(2, "Draft", 1)]
    part2 = [doc(1, "Ready", 1), doc(3, "Ready", 2)]  # an exact repeat arrives later
    src, sink, ck = f"{tmp_dir}/docs", f"{tmp_dir}/counts", f"{tmp_dir}/ck"
    spark.createDataFrame(part1, SCHEMAS["docs"]).write.parquet(f"{src}/p=1")
    tasks_stream.tasks_by_state_stream(spark, src, tenants, sink, ck)
    spark.createDataFrame(part2, SCHEMAS["docs"]).write.parquet(f"{src}/p=2")
    streamed = tasks_stream.tasks_by_state_stream(spark, src, tenants, sink, ck)
    batch = tasks.tasks_by_state(spark.createDataFrame(part1 + part2, SCHEMAS["docs"]), tenants)
    assert normalize(spark_rows(streamed)) == normalize(spark_rows(batch.select(*streamed.columns)))
