"""Scrape outcomes, settings and the configuration profile on hand-built replies.

Instances, users and settings below are made up for the tests.
"""

from __future__ import annotations

import json
from datetime import datetime

from fleetlens.operators import profile, scrapes
from fleetlens.sources.tables import SCHEMAS

CREATED = datetime(2024, 4, 30, 10, 0)

SETTINGS = {"_rev": "14-ab", "settings": {
    "roles": {"chw": {"offline": True}, "admin": {}},
    "permissions": {"can_edit": ["chw", "admin"], "can_export": []},
    "transitions": {"a": True, "b": {"disable": True}, "c": {}, "d": False},
    "tasks": {"rules": "x.__esModule", "targets": {"items": [1, 2]}, "schedules": []},
    "purge": {"fn": "f", "run_every_days": 7}, "uhc": {"visit_count": {}},
    "contact_summary": "s", "contact_types": [], "dhis_data_sets": [1],
    "replications": [], "registrations": [1], "patient_reports": [1], "schedules": [1],
    "forms": {"A": {}}, "outbound": {}}}
USERS = {"rows": [{"doc": {"_id": "u1", "roles": ["chw", "admin"]}}, {"doc": {"_id": "u2"}},
                  {"doc": {"_id": "u3", "tombstone": {}}}, {"id": "no-doc"}]}
FORMS = {"rows": [{"id": "form:visit", "value": {"rev": "3-a"}}, {"id": "form:contact:person", "value": {"rev": "2-b"}},
                  {"id": "form:old____tombstone", "value": {"rev": "9-c"}}]}
MONITORING = {"version": {"app": "3.15.0"}}


def urls_df(spark, level=3, client="k"):
    return spark.createDataFrame([(1, "https://a.example", "p1", client, True, level)], SCHEMAS["urls"])


def reply(endpoint, body, status=200, ctype="application/json", error=None, url_id=1, created=CREATED):
    text = body if isinstance(body, str) or body is None else json.dumps(body)
    return (url_id, created, endpoint, status, ctype, error, text)


def good_scrape(**over):
    parts = {
        "ping": reply("ping", "", ctype="text/plain"),
        "monitoring": reply("monitoring", MONITORING),
        "datasources": reply("datasources", {"meta": {"success": True}, "data": {"datasources": []}}),
        "users": reply("users", USERS),
        "settings": reply("settings", SETTINGS),
        "forms": reply("forms", FORMS),
    }
    parts.update(over)
    return [v for v in parts.values() if v is not None]


def responses_df(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["responses"])


def test_profile_of_the_documented_example(spark):
    p = profile.config_profile(responses_df(spark, good_scrape()), urls_df(spark)).collect()
    assert len(p) == 1
    r = p[0].asDict()
    assert (r["numberOfUsers"], r["numberOfRoles"], r["numberOfOfflineUser"]) == (2, 2, 1)
    assert r["permissions"] == {"can_edit": 1, "can_export": 0}
    assert r["transitions"] == {"a": True, "b": False, "c": True, "d": False}
    assert (r["isDeclarativeConfig"], r["enabledPurging"], r["uhcEnabled"]) == (True, True, True)
    assert (r["numberOfContactForms"], r["numberOfAppForms"]) == (1, 1)
    assert (r["appSettingRevs"], r["formRevs"]) == (14, 5)
    assert r["numberOfConfigurableHierarchyContactTypes"] == 0 and r["numberOfTargets"] == 2
    assert r["numberOfTaskSchedulesNonDeclarative"] is None and r["countOfJsonReplications"] is None
    assert r["countOfOutboundPushes"] is None
    for k in ["dhisDataSourceCount", "countOfJsonRegistrations", "countOfJsonPatient_reports",
              "countOfJsonSchedules", "countOfJsonForms"]:
        assert r[k] == 1, k


def test_permission_array_shape_last_entry_wins_and_user_roles(spark):
    old = {"_rev": "2-x", "app_settings": {"roles": {"chw": {"offline": "0"}},
           "permissions": [{"name": "p", "roles": ["admin"]}, {"name": "p", "roles": ["chw"]}, {"name": "q", "roles": []}]}}
    rows = good_scrape(settings=reply("settings", old))
    got = {r.permission: r.users for r in profile.permission_users(responses_df(spark, rows), urls_df(spark)).collect()}
    assert got == {"p": 1, "q": 0}
    counts = profile.user_counts(responses_df(spark, rows), urls_df(spark)).first()
    assert counts.numberOfOfflineUser == 1  # the string "0" is truthy
    roles = sorted((r.role, r.user_id) for r in profile.user_roles(responses_df(spark, rows), urls_df(spark)).collect())
    assert roles == [("admin", "u1"), ("chw", "u1")]


def test_status_outcomes(spark):
    urls = urls_df(spark)
    cases = {
        datetime(2024, 1, 1): [reply("ping", None, status=None, ctype=None, error="ENOTFOUND", created=datetime(2024, 1, 1))],
        datetime(2024, 1, 2): [r[:1] + (datetime(2024, 1, 2),) + r[2:] for r in good_scrape(forms=reply("forms", "{\"rows\": [tr"))],
        datetime(2024, 1, 3): [r[:1] + (datetime(2024, 1, 3),) + r[2:] for r in good_scrape(
            monitoring=reply("monitoring", "<html></html>", ctype="text/html"))],
        datetime(2024, 1, 4): [r[:1] + (datetime(2024, 1, 4),) + r[2:] for r in good_scrape(
            settings=reply("settings", {"error": "not_found"}, status=404), design_doc=None)],
        datetime(2024, 1, 5): [r[:1] + (datetime(2024, 1, 5),) + r[2:] for r in good_scrape(
            settings=reply("settings", {"error": "not_found"}, status=404),
            design_doc=reply("design_doc", {"_rev": "3-d", "app_settings": {"x": 1}}))],
        datetime(2024, 1, 6): [r[:1] + (datetime(2024, 1, 6),) + r[2:] for r in good_scrape(
            datasources=reply("datasources", {"meta": {"success": False}}))],
    }
    rows = [r for v in cases.values() for r in v]
    rows.append(rows[0])  # an exact repeat
    got = {r.created: (r.outcome, r.status) for r in scrapes.scrape_status(responses_df(spark, rows), urls).collect()}
    assert got[datetime(2024, 1, 1)] == ("error", "error: ENOTFOUND")
    assert got[datetime(2024, 1, 2)][0] == "crash" and got[datetime(2024, 1, 2)][1].startswith("crash: ")
    assert got[datetime(2024, 1, 3)] == ("ok", "ok")
    assert got[datetime(2024, 1, 4)][0] == "crash"
    assert got[datetime(2024, 1, 5)] == ("ok", "ok")
    assert got[datetime(2024, 1, 6)][0] == "crash"
    snap = scrapes.snapshot_rows(responses_df(spark, rows), urls).collect()
    by = {}
    for r in snap:
        by.setdefault(r.created, set()).add(r.doctype)
    assert by[datetime(2024, 1, 2)] == {"error"}
    assert by[datetime(2024, 1, 3)] == {"datasource", "settings", "analysis"}
    assert by[datetime(2024, 1, 5)] == {"monitoring", "datasource", "settings", "analysis"}
    err = [r for r in snap if r.created == datetime(2024, 1, 1)][0]
    assert json.loads(err.doc) == {"status": "error: ENOTFOUND"}


def test_resolve_and_redact_both_shapes_idempotent(spark):
    doc = {"_id": "settings", "_rev": "1-a", "app_settings": {
        "purge": {"fn": "f", "keep": 1}, "tasks": {"rules": "r", "targets": {}}, "contact_summary": "s", "other": [1]}}
    rows = good_scrape(settings=reply("settings", doc))
    resolved = scrapes.resolve_settings(responses_df(spark, rows))
    r = resolved.first()
    assert json.loads(r.settings) == doc["app_settings"]
    red = scrapes.redact_settings(resolved)
    once = json.loads(red.first().settings_doc)
    assert once["app_settings"] == {"purge": {"keep": 1}, "tasks": {"targets": {}}, "other": [1]}
    twice = json.loads(scrapes.redact_settings(red).first().settings_doc)
    assert twice == once


def test_scrape_targets(spark):
    urls = spark.createDataFrame([
        (1, "https://a", "p", "k", True, 3), (2, "https://b", "p", "", True, 2),
        (3, "https://c", None, None, True, 1), (4, "https://d", "p", "k", False, 3),
    ], SCHEMAS["urls"])
    got = sorted((r.url_id, r.endpoint) for r in scrapes.scrape_targets(urls).collect())
    assert [e for i, e in got if i == 1] == sorted(["ping", "monitoring", "datasources", "settings", "design_doc", "forms", "users"])
    assert [e for i, e in got if i == 2] == sorted(["ping", "monitoring", "settings", "design_doc", "forms"])
    assert [e for i, e in got if i == 3] == sorted(["ping", "monitoring"])
    assert not [e for i, e in got if i == 4]


def test_scrape_targets_empty_registry_fails(spark):
    import pytest

    with pytest.raises(ValueError):
        scrapes.scrape_targets(spark.createDataFrame([], SCHEMAS["urls"]))
