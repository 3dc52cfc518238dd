"""messaging_daily against a direct row-by-row computation of its definition on random
snapshots (made up for the test), including undated snapshots, ties and missing counts."""

from __future__ import annotations

import json
import random
from datetime import datetime, timedelta

from fleetlens.operators.snapshots import messaging_daily
from fleetlens.sources.tables import SCHEMAS
from tests.helpers import normalize, spark_rows


def brute_force(snaps, urls):
    inst = {u[0]: (u[2] or u[1]) for u in urls}
    mon = [s for s in snaps if s[2] == "monitoring" and s[1] in inst]

    def val(doc, *path):
        d = json.loads(doc)
        for p in path:
            if not isinstance(d, dict) or p not in d:
                return 0
            d = d[p]
        return 0 if d is None else int(d)

    def order(s):
        return (s[3] is None, s[3] or datetime.min, s[0])

    delta = {}
    for url_id in {s[1] for s in mon}:
        prev = 0
        for s in sorted((s for s in mon if s[1] == url_id), key=order):
            dc = val(s[4], "couchdb", "core", "doc_count")
            delta[s[0]] = dc - prev
            prev = dc
    groups = {}
    for s in mon:
        groups.setdefault((inst[s[1]], s[3].date() if s[3] else None), []).append(s)
    out = []
    for (partner, day), rows in groups.items():
        s = min(rows, key=order)
        states = [val(s[4], "messaging", "outgoing", "state", k) for k in ["due", "muted", "failed", "delivered", "scheduled"]]
        out.append((partner, day, *states, val(s[4], "replication_limit", "count"), delta[s[0]]))
    return out


def test_messaging_daily_matches_brute_force(spark):
    rnd = random.Random(7)
    urls = [(1, "https://a", "p"), (2, "https://b", "p"), (3, "https://c", None)]
    snaps = []
    base = datetime(2024, 4, 1)
    for i in range(1, 301):
        created = None if rnd.random() < 0.05 else base + timedelta(hours=rnd.randrange(0, 24 * 6))
        doc = {}
        if rnd.random() < 0.9:
            doc["couchdb"] = {"core": {"doc_count": rnd.randrange(0, 1000)}}
        if rnd.random() < 0.8:
            doc["messaging"] = {"outgoing": {"state": {k: rnd.randrange(0, 50) for k in ["due", "delivered"]}}}
        if rnd.random() < 0.5:
            doc["replication_limit"] = {"count": rnd.randrange(0, 5)}
        snaps.append((i, rnd.choice([1, 2, 3, 4]), rnd.choice(["monitoring"] * 5 + ["error"]), created, json.dumps(doc)))
    snaps.append((301, 1, "monitoring", snaps[0][3], snaps[0][4]))  # same instant as another snapshot
    u = spark.createDataFrame([(i, url, p, None, True, 2) for i, url, p in urls], SCHEMAS["urls"])
    s = spark.createDataFrame(snaps, SCHEMAS["snapshots"])
    got = normalize(spark_rows(messaging_daily(s.repartition(7), u)))
    assert got == normalize(brute_force(snaps, urls))
