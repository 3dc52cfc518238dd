"""Level shifts, silences across restarts and daily reports that are refreshed by day.

Snapshots below are made up for the tests.
"""

from __future__ import annotations

import itertools
import json
import math
import random
from datetime import date, datetime, timedelta

import numpy as np

from fleetlens.operators import history
from fleetlens.plans import daily, ingest
from fleetlens.sources.tables import SCHEMAS, Tables
from fleetlens.streaming import silence_stream
from tests.helpers import normalize, spark_rows


def best_cuts(values, least):
    """All ways to cut a short series, by cost, number of cuts and places."""
    n = len(values)
    v = sum((a - b) ** 2 for a, b in zip(values, values[1:])) / (n - 1) / 2 if n > 1 else 0
    ways = []
    for k in range(n // least):
        for cuts in itertools.combinations(range(least, n - least + 1), k):
            parts = [values[a:b] for a, b in zip((0, *cuts), (*cuts, n))]
            if min(map(len, parts)) >= least:
                cost = sum((x - sum(p) / len(p)) ** 2 for p in parts for x in p) + k * 2 * math.log(n) * v
                ways.append((round(cost, 6), k, list(cuts)))
    return min(ways)[2] if ways else []


def test_level_shifts_equal_an_exhaustive_search():
    rng = random.Random(9)
    for _ in range(150):
        values = [rng.choice([0, 0, 5, 9]) + rng.choice([0, 1]) for _ in range(rng.randint(1, 11))]
        for least in (1, 2, 3):
            assert history.level_shifts(np.array(values, float), least) == best_cuts(values, least)
    assert history.level_shifts(np.full(50, 7.0), 3) == []


def monitoring(i, when, backlog, url=1):
    day = datetime(2024, 3, 1) + timedelta(days=when)
    body = {"date": {"current": int(day.timestamp() * 1000)}, "sentinel": {"backlog": backlog}, "version": {"app": "4.0.0"},
            "couchdb": {"core": {"doc_count": 10 * i, "update_sequence": 5}}}
    return i, url, "monitoring", day, json.dumps(body)


URLS = [(1, "https://one", "t1", None, True, 1), (2, "http://two", None, None, True, 1), (3, "https://off", "t1", None, False, 1)]


def test_backlog_shifts(spark):
    levels = [10, 12, 11, 10, 90, 93, 91, None, 92]
    rows = [monitoring(i, i, level) for i, level in enumerate(levels)] + [monitoring(20 + i, i, 5, url=2) for i in range(9)]
    found = history.backlog_shifts(spark.createDataFrame(rows, SCHEMAS["snapshots"]), spark.createDataFrame(URLS, SCHEMAS["urls"]))
    assert [tuple(r) for r in found.collect()] == [(1, date(2024, 3, 5), 10.75, 91.5)]


def test_silences_do_not_depend_on_the_order_of_arrival(spark, tmp_dir):
    rng = random.Random(10)
    start = datetime(2024, 4, 1)
    rows = [(i, rng.choice([1, 2, 3]), rng.choice(["monitoring", "error"]), start + timedelta(hours=rng.randint(0, 400)), "{}") for i in range(120)]
    urls = spark.createDataFrame(URLS, SCHEMAS["urls"])
    as_of = start + timedelta(hours=380)
    run = lambda: silence_stream.silent_instances_stream(
        spark, f"{tmp_dir}/in", urls, f"{tmp_dir}/silences", f"{tmp_dir}/checkpoint", 12, as_of)
    for part in (rows[:40], rows[40:80], rows[80:]):  # the stream stops and starts again
        spark.createDataFrame(part, SCHEMAS["snapshots"]).coalesce(1).write.mode("append").parquet(f"{tmp_dir}/in")
        found = sorted(map(tuple, run().collect()))
    want = []
    for url in (1, 2):
        seen = sorted({r[3] for r in rows if r[1] == url and r[2] != "error" and r[3] <= as_of})
        for a, b in zip(seen, [*seen[1:], None]):
            if (b or as_of) - a > timedelta(hours=12):
                want.append((url, a, a + timedelta(hours=12), b))
    assert found == want


def test_only_changed_days_are_replaced(spark, tmp_dir):
    for name, rows in (("urls", URLS), ("responses", []), ("checkpoints", [("t1", date(2024, 3, 2), 1, "core")])):
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(f"{tmp_dir}/{name}.parquet")
    t = Tables(spark, tmp_dir, {"snapshots": f"{tmp_dir}/log"})
    ingest.write_log(spark.createDataFrame([monitoring(i, i, 7) for i in (0, 1, 5)], SCHEMAS["snapshots"]), f"{tmp_dir}/log")
    refresh = lambda: {(r.report, r.day.day): (r.rows_removed, r.rows_added)
                       for r in daily.refresh_days(spark, t, f"{tmp_dir}/daily", f"{tmp_dir}/audit").collect()}
    assert refresh() == {(r, d): (0, 1) for r, ds in (("sentinel_backlog", (1, 2, 6)), ("messaging_daily", (1, 2, 6)), ("replicator_backlog", (2,))) for d in ds}
    assert refresh() == {}
    before = daily.day_paths(spark, f"{tmp_dir}/daily", "messaging_daily")
    ingest.write_log(spark.createDataFrame([monitoring(3, 3, 7)], SCHEMAS["snapshots"]), f"{tmp_dir}/log")
    # The late snapshot also changes how far the documents had grown by the next scraped day.
    assert refresh() == {("sentinel_backlog", 4): (0, 1), ("messaging_daily", 4): (0, 1), ("messaging_daily", 6): (1, 1)}
    after = daily.day_paths(spark, f"{tmp_dir}/daily", "messaging_daily")
    assert {d for d in after if after[d] != before.get(d)} == {"2024-03-04", "2024-03-06"}
    for report, computed in daily.daily_reports(t).items():
        assert normalize(spark_rows(daily.read_daily(spark, f"{tmp_dir}/daily", report, computed))) == normalize(spark_rows(computed))
    assert spark.read.parquet(f"{tmp_dir}/audit").count() == 9
