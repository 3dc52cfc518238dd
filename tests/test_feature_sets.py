"""Features used together, compared with all intersections of the instances' features.

Profiles below are made up for the tests.
"""

from __future__ import annotations

import json
import random
from datetime import datetime

from fleetlens.operators import feature_sets
from fleetlens.sources.tables import SCHEMAS
from tests.helpers import spark_rows


def direct(instances: list[set], least: int) -> dict[tuple, int]:
    """A set is closed exactly if it is what some instances have in common."""
    common = set()
    for own in map(frozenset, instances):
        common |= {own} | {own & other for other in common}
    counts = {tuple(sorted(s)): sum(s <= own for own in instances) for s in common if len(s) > 1}
    return {s: n for s, n in counts.items() if n >= least}


def found(spark, instances: list[set], least: int) -> dict[tuple, int]:
    rows = [(i, f) for i, own in enumerate(instances) for f in own]
    got = spark_rows(feature_sets.closed_sets(spark.createDataFrame(rows, "url_id long, feature string"), least))
    assert len({tuple(f) for f, _ in got}) == len(got)
    return {tuple(f): n for f, n in got}


def test_sets_with_the_same_instances_are_one(spark):
    assert found(spark, [{"a", "b", "c"}] * 3 + [{"a", "b"}], 3) == {("a", "b"): 4, ("a", "b", "c"): 3}
    assert found(spark, [{"a"}, {"a"}, {"b"}], 1) == {}
    assert found(spark, [], 3) == {}


def test_closed_sets_equal_all_intersections(spark):
    rng = random.Random(5)
    for features, least in ((7, 1), (7, 3), (80, 2)):
        names = [f"f{i}" for i in range(features)]
        instances = [set(rng.sample(names, rng.randint(0, 6 if features < 10 else 40))) for _ in range(14)]
        assert found(spark, instances, least) == direct(instances, least)


def test_profiles(spark):
    """Permissions held by someone count; an older profile and a switched-off transition don't."""
    now = {"permission.can_edit": 4, "permission.can_view": 0, "transitions.muting": "true", "transitions.resend": "", "formRevs": 3}
    old = {"uhcEnabled": "true", **now}
    rows = [(u * 10 + k, u, "analysis", datetime(2024, 1, 1 + k), json.dumps(doc)) for u in (1, 2, 3, 9) for k, doc in enumerate((old, now))]
    urls = [(u, f"https://{u}", None, None, u != 2, 1) for u in (1, 2, 3)]
    got = feature_sets.feature_sets(spark.createDataFrame(rows, SCHEMAS["snapshots"]), spark.createDataFrame(urls, SCHEMAS["urls"]))
    assert [tuple(r) for r in got.collect()] == [(["permission.can_edit", "transitions.muting"], 3)]
