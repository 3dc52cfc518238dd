"""The export run (shared document parse) equals each feed job reshaped on its own."""

from __future__ import annotations

from fleetlens.operators.feeds import FEED_GAUGES, metric_samples
from fleetlens.plans import jobs
from fleetlens.plans.export import all_samples
from fleetlens.sources.docfields import doc_fields
from fleetlens.sources.tables import Tables
from tests.helpers import normalize, spark_rows


def test_export_equals_feed_jobs(spark, data_root):
    tables_dir = f"{data_root}/sf0.001"
    t = Tables(spark, tables_dir)
    got = all_samples(t, doc_fields(t.docs, t.tenants))
    want = None
    for feed, gauges in FEED_GAUGES.items():
        s = metric_samples(jobs.run_feed(spark, tables_dir, feed), feed.removeprefix("feed_"), gauges)
        want = s if want is None else want.unionByName(s)
    assert normalize(spark_rows(got)) == normalize(spark_rows(want))
