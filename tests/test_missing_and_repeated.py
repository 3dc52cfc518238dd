"""Missing replies, repeated keys, dates without a time and numbers that are no JSON.

All replies and documents are made up for the tests.
"""

from __future__ import annotations

import json
from datetime import datetime

import pytest

from fleetlens.functions.jsonpaths import REPEATED_KEYS
from fleetlens.operators import records, scrapes, settings
from fleetlens.sources.tables import SCHEMAS
from tests.test_tenant_reports import tenants_df

AT = datetime(2024, 4, 1)
GOOD = {"ping": "{}", "monitoring": "{}", "users": "{}", "settings": '{"settings":{}}', "forms": "{}",
        "datasources": '{"meta":{"success":true}}'}


def outcome(spark, level, client, replies):
    urls = spark.createDataFrame([(1, "https://i", "p", client, True, level)], "id long, url string, partner_name string, dashboard_client_id string, enabled boolean, access_level int")
    rows = [(1, AT, e, 200, "application/json", None, body) for e, body in replies.items()]
    return scrapes.scrape_status(spark.createDataFrame(rows, SCHEMAS["responses"]), urls).first()


@pytest.mark.parametrize("level,client,needed", [(1, None, {"monitoring"}), (2, None, {"monitoring", "settings", "forms"}),
                                                 (3, "c", {"monitoring", "datasources", "users", "settings", "forms"})])
def test_a_missing_reply_is_a_crash_where_it_is_needed(spark, level, client, needed):
    failing = set()
    for missing in [None, *GOOD]:
        found = outcome(spark, level, client, {e: b for e, b in GOOD.items() if e != missing})
        if found.outcome == "crash":
            failing.add(missing)
    assert failing == needed


def test_a_repeated_key_keeps_its_last_value(spark):
    replies = [(1, AT, "settings", 200, "application/json", None, '{"settings":{"a":1,"a":2,"purge":{"fn":"x","fn":"y","k":[{"z":1,"z":3}]}}}')]
    before = spark.conf.get(REPEATED_KEYS)
    resolved = scrapes.resolve_settings(spark.createDataFrame(replies, SCHEMAS["responses"]))
    assert json.loads(resolved.first().settings) == {"a": 2, "purge": {"fn": "y", "k": [{"z": 3}]}}
    assert json.loads(scrapes.redact_settings(resolved).first().settings_doc) == {"settings": {"a": 2, "purge": {"k": [{"z": 3}]}}}
    assert spark.conf.get(REPEATED_KEYS) == before


def test_purge_logs_keep_the_order_of_keys(spark):
    docs = [("t1", '{"_id":"purgelog:1","date":"2024-04-01","duration":60000,"skipped_contacts":[{"b":1,"a":"x"}],"error":null,"error":{"d":1,"c":2}}'),
            ("t1", '{"_id":"purgelog:2","date":"2024-04-01T01:00","duration":"60000","skipped_contacts":"a \\"b\\""}'),
            ("t1", '{"_id":"purgelog:3","date":"2024-04-01T01:00:00-02:00","skipped_contacts":7}')]
    zone = spark.conf.get("spark.sql.session.timeZone")
    for session_zone in ("UTC", "America/New_York", "Asia/Tokyo"):
        spark.conf.set("spark.sql.session.timeZone", session_zone)
        got = sorted(tuple(r)[1:] for r in records.purge_logs(spark.createDataFrame(docs, SCHEMAS["docs"]), tenants_df(spark)).collect())
        assert got == [
            ("purgelog:1", datetime(2024, 4, 1), 1, '[{"b":1,"a":"x"}]', '{"d":1,"c":2}'),
            ("purgelog:2", datetime(2024, 4, 1, 1), 1, '"a \\"b\\""', None),
            ("purgelog:3", datetime(2024, 4, 1, 3), None, "7", None)]
    spark.conf.set("spark.sql.session.timeZone", zone)


@pytest.mark.parametrize("constant", ["NaN", "Infinity", "-Infinity"])
def test_settings_with_a_number_that_is_no_json(constant):
    assert settings.settings_body(f'{{"settings":{{"a":{constant}}}}}') is None
    assert settings.settings_body('{"settings":{"a":1}}') == '{"a":1}'
