"""The export run: every metric feed for one as_of, reshaped into labelled samples."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from fleetlens.operators.feeds import FEED_GAUGES, metric_samples
from fleetlens.params import DEFAULT_AS_OF
from fleetlens.plans.reports import feed_builders, report_builders
from fleetlens.plans.storage import new_run_id, publish_versions
from fleetlens.sources.docfields import doc_fields
from fleetlens.sources.tables import Tables

SAMPLES_TABLE = "metric_samples"


def all_samples(t: Tables, fields: DataFrame, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Union of every feed's samples; metric names are '<feed without feed_>_<gauge>'."""
    build = feed_builders(t, report_builders(t, fields, as_of), as_of)
    out = None
    for feed, gauges in FEED_GAUGES.items():
        s = metric_samples(build[feed](), feed.removeprefix("feed_"), gauges)
        out = s if out is None else out.unionByName(s)
    return out


def metrics_export(
    spark: SparkSession, tables_dir: str, root: str, as_of: datetime = DEFAULT_AS_OF, concurrency: int = 4,
    stored: dict[str, str] | None = None,
) -> DataFrame:
    """Compute every feed for ``as_of`` and write the whole sample table as a new published
    version under ``root``; returns it (metric, labels, value).

    The document store is parsed once for the run. Each feed's samples are written as their
    own partition (``feed=<name>``) of the new version, up to ``concurrency`` feeds at a time,
    and the version is published once all are written. ``stored`` are paths of tables that lie
    outside ``tables_dir``.
    """
    t = Tables(spark, tables_dir, stored)
    run_id = new_run_id()
    fields_path = f"{root.rstrip('/')}/_work/doc_fields/run={run_id}"
    doc_fields(t.docs, t.tenants).write.mode("errorifexists").parquet(fields_path)
    build = feed_builders(t, report_builders(t, spark.read.parquet(fields_path), as_of), as_of)
    version = f"{root.rstrip('/')}/{SAMPLES_TABLE}/run={run_id}"

    def write_feed(feed: str) -> None:
        samples = metric_samples(build[feed](), feed.removeprefix("feed_"), FEED_GAUGES[feed])
        samples.write.mode("errorifexists").parquet(f"{version}/feed={feed.removeprefix('feed_')}")

    with ThreadPoolExecutor(max_workers=max(1, concurrency)) as pool:
        for f in [pool.submit(write_feed, feed) for feed in FEED_GAUGES]:
            f.result()
    publish_versions(spark, root, {SAMPLES_TABLE: version})
    return spark.read.parquet(version).select("metric", "labels", "value")
