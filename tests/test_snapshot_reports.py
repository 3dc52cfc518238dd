"""Hub snapshot-log reports on hand-built snapshots (made up for the tests)."""

from __future__ import annotations

import json
from datetime import date, datetime

from fleetlens.operators import feeds, snapshots
from fleetlens.sources.tables import SCHEMAS


def urls_df(spark):
    return spark.createDataFrame([
        (1, "https://a.example", "p1", None, True, 3),
        (2, "http://b.example", "p1", None, False, 2),
        (3, "https://staging.example", None, None, True, 1),
    ], SCHEMAS["urls"])


def snap(spark, rows):
    return spark.createDataFrame(
        [(i, u, t, c, json.dumps(d) if not isinstance(d, str) else d) for i, u, t, c, d in rows], SCHEMAS["snapshots"])


def mon(app=None, ms=None, backlog=None, dc=None, delivered=None, due=None):
    d = {}
    if app is not None:
        d["version"] = {"app": app}
    if ms is not None:
        d["date"] = {"current": ms}
    if backlog is not None:
        d["sentinel"] = {"backlog": backlog}
    if dc is not None:
        d["couchdb"] = {"core": {"doc_count": dc, "update_sequence": dc * 2}, "usersmeta": {"update_sequence": 70}}
    if delivered is not None:
        d["messaging"] = {"outgoing": {"state": {"delivered": delivered, "due": due or 0}}}
    return d


def test_core_version_latest_and_parts(spark):
    s = snap(spark, [
        (1, 1, "monitoring", datetime(2024, 1, 1), mon("3.9.0")),
        (2, 1, "monitoring", datetime(2024, 2, 1), mon("3.15.0-beta.1")),
        (3, 3, "monitoring", datetime(2024, 2, 1), mon("feature-x")),
        (4, 9, "monitoring", datetime(2024, 2, 1), mon("4.0.0")),  # unknown instance
    ])
    got = {r.url_id: r.core_version for r in snapshots.core_version(s, urls_df(spark)).collect()}
    assert got == {1: ["3", "15", "0-beta", "1"], 3: None}


def test_sentinel_backlog_version_floor(spark):
    day = int(datetime(2024, 4, 1).timestamp()) * 1000
    s = snap(spark, [
        (1, 1, "monitoring", datetime(2024, 4, 1, 5), mon("3.9.0", day + 5000, 7)),
        (2, 1, "monitoring", datetime(2024, 4, 1, 1), mon("3.12.0", day + 9000, 8)),
        (3, 2, "monitoring", datetime(2024, 4, 1, 1), mon("3.9.0-beta", f"{day}", 9)),
        (4, 3, "monitoring", datetime(2024, 4, 1, 1), mon("3.12.0", None, 10)),
    ])
    got = {(r.url_id, r.reported): (r.partner_name, r.sentinel_backlog) for r in snapshots.sentinel_backlog(s, urls_df(spark)).collect()}
    assert got[(1, date(2024, 4, 1))] == ("p1", None)
    assert got[(2, date(2024, 4, 1))] == ("p1", 9)
    assert got[(3, None)] == ("https://staging.example", 10)


def test_messaging_daily_delta_before_pick(spark):
    s = snap(spark, [
        (1, 1, "monitoring", datetime(2024, 4, 1, 1), mon(dc=100, delivered=5)),
        (2, 1, "monitoring", datetime(2024, 4, 1, 9), mon(dc=110, delivered=6)),
        (3, 1, "monitoring", datetime(2024, 4, 2, 1), mon(dc=150, delivered=6, due=2)),
    ])
    got = {r.reported: r for r in snapshots.messaging_daily(s, urls_df(spark)).collect()}
    assert got[date(2024, 4, 1)].delta_of_doc == 100 and got[date(2024, 4, 2)].delta_of_doc == 40
    health = {r.reported: (r.gateway_state, r.last_delivered, r.instance)
              for r in feeds.feed_gateway_health(snapshots.messaging_daily(s, urls_df(spark)), urls_df(spark)).collect()
              if r.instance == "a.example"}
    assert health["2024-04-01"] == ("idle", None, "a.example")
    # Day 1 keeps its earliest snapshot (delivered 5), so delivered rose to 6 on day 2.
    assert health["2024-04-02"] == ("ok", "2024-04-02", "a.example")


def test_replicator_backlog_key_and_users_replication_limit(spark):
    s = snap(spark, [(1, 1, "monitoring", datetime(2024, 4, 1, 5), mon(dc=750)), (2, 1, "error", datetime(2024, 4, 1, 6), {"status": "x"})])
    cp = spark.createDataFrame([("p1", date(2024, 4, 1), 50, "core-users-meta"), ("p1", date(2024, 4, 1), 1000, "core")], SCHEMAS["checkpoints"])
    got = sorted((r.source, r.backlog) for r in snapshots.replicator_backlog(cp, urls_df(spark), s).collect())
    assert got == [("core", 500), ("core-users-meta", 20)]
    lim = snapshots.users_replication_limit(s, urls_df(spark)).collect()
    assert sorted(r.users_past_replication_limit for r in lim) == [0, 0]


def test_datasource_refresh_buckets(spark):
    created = datetime(2024, 4, 30, 12, 0)
    items = [{"refresh_interval": 60, "date_last_refresh": "2024-04-30T11:59:00Z"},
             {"refresh_interval": "60", "date_last_refresh": "2024-04-30T11:55:00+03:00"},
             {"refresh_interval": 60, "date_last_refresh": "2024-04-30T11:54:59Z"},
             {"refresh_interval": 0, "date_last_refresh": None}]
    s = snap(spark, [(7, 1, "datasource", created, items), (8, 1, "datasource", created, [{"refresh_interval": 0}])])
    r = snapshots.datasource_refresh(s, urls_df(spark)).collect()
    assert len(r) == 1
    r = r[0]
    assert (r.total_datasources, r.successful_refresh, r.potential_failed_refresh, r.failed_refresh) == (4, 1, 1, 1)
    assert (r.percent_failed_refresh, r.overdue_ratio) == (0, 0.5)


def test_feeds_fan_out_to_every_url_and_recent_purges_rank_after_join(spark):
    urls = urls_df(spark)
    purges = spark.createDataFrame(
        [("p1", f"purgelog:{i}", datetime(2024, 4, 1 + i), 1, "[]", None) for i in range(6)],
        "partner_name string, doc_id string, completion_date timestamp_ntz, duration_minutes int, skipped_contacts string, error string")
    top = feeds.feed_recent_purges(purges, urls).collect()
    assert len(top) == 5
    assert {r.instance for r in top} <= {"a.example", "http://b.example"}
    newest = [r for r in top if r.doc_id == "purgelog:5"]
    assert newest and newest[0].days == round((datetime(2024, 4, 30) - datetime(2024, 4, 6)).days)
    samples = feeds.metric_samples(
        spark.createDataFrame([("p1", None, 3)], "partner_name string, code string, count bigint"), "x", ["count"]).collect()
    assert samples[0].labels == {"partner_name": "p1"} and samples[0].metric == "x_count"


def test_refresh_log_prefix_wildcard(spark):
    audit = spark.createDataFrame([
        ("fleetmon_a", "R", datetime(2024, 4, 28, 5), 1.0), ("fleetmon_a", "R", datetime(2024, 4, 29, 5), 1.0),
        ("fleetmonXb", "R", datetime(2024, 4, 1), None), ("other", "R", datetime(2024, 4, 1), 1.0),
    ], SCHEMAS["refresh_audit"])
    got = {r.view_name: (r.last_refresh, r.days_since_refresh) for r in snapshots.refresh_log(audit).collect()}
    assert got == {"fleetmon_a": (datetime(2024, 4, 29, 5), 1), "fleetmonXb": (datetime(2024, 4, 1), 29)}


def test_snapshot_validation_reasons(spark):
    s = snap(spark, [
        (1, 9, "monitoring", datetime(2024, 1, 1), {}),
        (2, 1, "bogus", datetime(2024, 1, 1), {}),
        (3, 1, "monitoring", datetime(2024, 1, 1), "{not json"),
        (4, 1, "datasource", datetime(2024, 1, 1), {"a": 1}),
        (5, 1, "monitoring", datetime(2024, 1, 1), [1]),
        (6, 1, "monitoring", None, {}),
        (7, 1, "datasource", datetime(2024, 1, 1), []),
    ])
    got = {r.id: r.reason for r in snapshots.snapshot_validation(s, urls_df(spark)).collect()}
    assert got == {1: "unknown_url", 2: "unknown_doctype", 3: "bad_json", 4: "bad_shape", 5: "bad_shape", 6: "no_created"}
