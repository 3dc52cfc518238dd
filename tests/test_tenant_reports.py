"""Tenant reports on small hand-built documents with worked-out answers.

Tenants, ids and documents below are made up for the tests.
"""

from __future__ import annotations

import json
from datetime import date, datetime

from fleetlens.operators import records, tasks, telemetry, workers
from fleetlens.sources.tables import SCHEMAS
from fleetlens.sources.tenancy import tenant_scan


def ms(ts: datetime) -> int:
    return int((ts - datetime(1970, 1, 1)).total_seconds() * 1000)


def tenants_df(spark):
    return spark.createDataFrame(
        [("t1", "T1", "Active"), ("t2", "T2b", "Active"), ("t2", "T2a", "Active"),
         ("t3", "T3", "Inactive"), ("t4", "T4", "active")],
        SCHEMAS["tenants"],
    )


def docs_df(spark, rows):
    return spark.createDataFrame([(p, json.dumps(d) if not isinstance(d, str) else d) for p, d in rows], SCHEMAS["docs"])


def task(i, state, when, title="visit", user="u1"):
    return {"_id": f"t{i}", "type": "task", "user": user, "state": state, "authoredOn": ms(when),
            "emission": {"title": title}}


def test_tenant_scan_filters_inactive_and_dedupes(spark):
    d = docs_df(spark, [("t1", {"a": 1}), ("t1", {"a": 1}), ("t2", {"a": 1}), ("t3", {"a": 1}), ("t4", {"a": 1})])
    got = sorted(tuple(r) for r in tenant_scan(d, tenants_df(spark)).collect())
    assert got == [("t1", '{"a": 1}'), ("t2", '{"a": 1}')]


def test_tasks_by_state_window_states_and_tenancy(spark):
    day = datetime(2024, 4, 1, 10)
    rows = [
        ("t1", task(1, "Ready", day)),
        ("t1", task(1, "Ready", day)),  # exact repeat counts once
        ("t1", task(2, "Completed", day)),
        ("t1", task(3, "completed", day)),  # other case: its own zero group member
        ("t1", task(4, "Ready", datetime(2024, 3, 1, 0, 0))),  # window edge: kept
        ("t1", task(5, "Ready", datetime(2024, 2, 29, 23, 59))),  # before the window
        ("t2", task(1, "Ready", day)),  # same id in another tenant
        ("t3", task(1, "Ready", day)),  # inactive tenant
        ("t1", '{"type": "task", "authoredOn": "' + str(ms(day)) + '", "state": "Failed"}'),  # quoted ms, no title
    ]
    got = {(r.partner_name, r.task, r.day): r for r in tasks.tasks_by_state(docs_df(spark, rows), tenants_df(spark)).collect()}
    r = got[("t1", "visit", date(2024, 4, 1))]
    assert (r.ready, r.completed, r.draft, r.failed, r.partner_short_name) == (1, 1, 0, 0, "T1")
    assert got[("t1", "visit", date(2024, 3, 1))].ready == 1
    assert got[("t2", "visit", date(2024, 4, 1))].partner_short_name == "T2a"
    assert got[("t1", None, date(2024, 4, 1))].failed == 1
    assert not any(k[0] == "t3" for k in got)
    assert len(got) == 4


def test_tasks_by_user_percentages_round_half_even(spark):
    day = datetime(2024, 4, 1, 10)
    rows = [("t1", task(i, "Cancelled" if i == 0 else ("Completed" if i < 4 else "Ready"), day)) for i in range(8)]
    rows.append(("t1", task(9, "Cancelled", day, user="u2") | {"state": None}))
    got = {r.chw: r for r in tasks.tasks_by_user(docs_df(spark, rows), tenants_df(spark)).collect()}
    assert (got["u1"].docs, got["u1"].cancelled, got["u1"].completed) == (8, 1, 3)
    assert (got["u1"].cancelled_perc, got["u1"].completed_perc) == (12.0, 38.0)
    assert got["u2"].docs == 0 and got["u2"].cancelled_perc is None


def record(i, when, errors):
    d = {"_id": f"r{i}", "type": "data_record", "reported_date": ms(when)}
    if errors is not None:
        d["errors"] = errors
    return d


def test_invalid_docs_and_errors(spark):
    rows = [
        ("t1", record(1, datetime(2024, 4, 1), [{"code": "a"}, {"code": "a"}, {}])),
        ("t1", record(2, datetime(2024, 4, 1), [])),
        ("t1", record(3, datetime(2024, 4, 1), None)),
        ("t1", record(4, datetime(2024, 3, 1, 0, 0), [{"code": "a"}])),  # day not after 03-01
        ("t1", record(5, datetime(2024, 3, 2), [{"code": "b"}])),
        ("t1", {"type": "data_record", "reported_date": ms(datetime(2024, 4, 1)), "errors": [{"code": "z"}]}),  # no _id
    ]
    d, t = docs_df(spark, rows), tenants_df(spark)
    counts = {r.day: r.invalid_doc_count for r in records.invalid_docs(d, t).collect()}
    assert counts == {date(2024, 4, 1): 1, date(2024, 3, 2): 1}
    errs = {(r.code, r.day): r["count"] for r in records.invalid_doc_errors(d, t).collect()}
    assert errs == {("a", date(2024, 4, 1)): 2, (None, date(2024, 4, 1)): 0, ("b", date(2024, 3, 2)): 1}


def test_feedback_detail(spark):
    base = {"type": "feedback", "meta": {"time": "2024-04-01T10:00:00.250+02:00", "source": "manual", "user": {"name": "n"}}}
    rows = [
        ("t1", base | {"_id": "f1", "info": {"message": "boom\n  at x"}}),
        ("t1", base | {"_id": "f2", "info": "x"}),
        ("t1", base | {"_id": "f3"}),
        ("t1", base | {"_id": "f4", "info": None}),
        ("t1", base | {"_id": "f5", "info": {"code": 1}}),
    ]
    meta = spark.createDataFrame([(p, json.dumps(d)) for p, d in rows], SCHEMAS["meta"])
    got = {r.uuid: r for r in records.feedback_docs(meta, tenants_df(spark)).collect()}
    assert got["f1"].detail == "<pre>boom\n  at x</pre>"
    assert got["f2"].detail == "<pre>x</pre>"
    assert got["f3"].detail == "<pre></pre>" and got["f4"].detail == "<pre></pre>"
    assert got["f5"].detail == '<pre>{"code":1}</pre>'
    assert got["f1"].reported == datetime(2024, 4, 1, 10, 0, 0, 250000)


def test_purge_logs_rounding_and_offsets(spark):
    rows = [
        ("t1", {"_id": "purgelog:1", "date": "2024-04-20T02:00:00+02:00", "duration": 150000, "skipped_contacts": ["c9"], "error": None}),
        ("t1", {"_id": "purgelog:2", "date": "2024-04-20T02:00:00Z", "duration": "210000", "skipped_contacts": [], "error": "e"}),
        ("t1", {"_id": "purgelog:3", "date": "2024-01-01T00:00:00Z", "duration": 1}),
    ]
    got = {r.doc_id: r for r in records.purge_logs(docs_df(spark, rows), tenants_df(spark)).collect()}
    assert set(got) == {"purgelog:1", "purgelog:2"}
    assert got["purgelog:1"].completion_date == datetime(2024, 4, 20, 0, 0)
    assert (got["purgelog:1"].duration_minutes, got["purgelog:2"].duration_minutes) == (2, 4)
    assert got["purgelog:1"].skipped_contacts == '["c9"]' and got["purgelog:1"].error is None
    assert got["purgelog:2"].error == "e"


def test_worker_last_sync_and_engagement(spark):
    rows = []
    forms = []
    for i, d in enumerate(["2024-03-01", "2024-03-02", "2024-03-31", "2024-04-01"]):
        rows.append(("t1", {"type": "info", "doc_id": f"r{i}", "latest_replication_date": f"{d}T08:00:00+05:00"}))
        rows.append(("t1", {"type": "user-settings", "name": f"user{i}", "contact_id": f"c{i}"}))
        forms.append(("t1", f"r{i}", f"c{i}"))
    rows.append(("t1", {"type": "info", "doc_id": "rx", "latest_replication_date": "unknown"}))
    forms.append(("t1", "rx", "c0"))
    rows.append(("t2", {"type": "user-settings", "name": "other", "contact_id": "c0"}))  # other tenant
    f = spark.createDataFrame(forms, SCHEMAS["forms"])
    last = workers.worker_last_sync(f, docs_df(spark, rows), tenants_df(spark))
    got = {r.chw_id: (r.last_sync, r.days_since_last_sync) for r in last.collect()}
    assert got["c0"] == (date(2024, 3, 1), 60) and len(got) == 4
    lapsed = sorted(r.chw_id for r in workers.worker_engagement(last).collect())
    assert lapsed == ["c1", "c2"]


def test_low_disk_filters_before_pick_and_outdated_picks_before_filter(spark):
    dev = spark.createDataFrame([
        ("t1", "tel1", "d1", "u1", date(2024, 4, 1), "Chrome/60.0", "100000000"),
        ("t1", "tel2", "d1", "u1", date(2024, 4, 2), "Chrome/99.0", "900000000"),
        ("t1", "tel3", "d2", "u2", date(2024, 4, 1), "Chrome/65.1", "250999999"),
        ("t1", "tel4", "d3", "u3", date(2024, 4, 1), "Chrome/9.0", "unknown"),
    ], SCHEMAS["devices"])
    t = tenants_df(spark)
    low = {r.user_name: r.free_storage_mb for r in telemetry.low_disk_users(dev, t).collect()}
    assert low == {"u1": 100, "u2": 250}
    meta = spark.createDataFrame([("t1", json.dumps({"_id": "tel3", "metadata": {"versions": {"app": "unknown"}}}))], SCHEMAS["meta"])
    out = {r.user_name: (r.chrome_version, r.required_chrome_version) for r in telemetry.outdated_browsers(dev, meta, t).collect()}
    assert out == {"u2": (65, 71)}


def test_initial_replications_zero_filled(spark):
    dev = spark.createDataFrame([
        ("t1", "x", "d1", "u1", date(2024, 4, 1), None, None),
        ("t1", "x", "d1", "u1", date(2024, 4, 1), None, None),  # exact repeat counts once
        ("t1", "y", "d2", "u1", date(2024, 4, 1), None, None),
        ("t1", "z", None, "u1", date(2024, 4, 1), None, None),
    ], SCHEMAS["devices"])
    rows = telemetry.initial_replications(dev, tenants_df(spark)).collect()
    assert len(rows) == 2 * 61
    got = {(r.partner_name, r.date): r.count_initial_replications for r in rows}
    assert got[("t1", date(2024, 4, 1))] == 2 and got[("t2", date(2024, 4, 1))] == 0
