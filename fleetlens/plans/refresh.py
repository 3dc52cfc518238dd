"""Materialize the stored reports in full and log each refresh.

Each report is written as a new version and published through the manifest, so a reader sees
either the previous or the new version, never a partial one. The audit log gets one
(view_name, 'R', start_date, elapsed_time) row per report.
"""

from __future__ import annotations

import time
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from fleetlens.operators import checks
from fleetlens.params import DEFAULT_AS_OF, DEFAULT_PREFIX
from fleetlens.plans import jobs
from fleetlens.plans.reports import report_builders
from fleetlens.plans.storage import new_run_id, publish_versions, utc_now, write_version
from fleetlens.sources.docfields import LANDED_REPORT_TYPES, doc_fields
from fleetlens.sources.landing import landed_docs
from fleetlens.sources.tables import Tables

# Reports kept as stored tables, in refresh order (worker_engagement reads the
# worker_last_sync stored by the same run).
STORED_REPORTS = [
    "sentinel_backlog", "messaging_daily", "users_replication_limit", "datasource_refresh",
    "worker_last_sync", "worker_engagement", "invalid_docs", "invalid_doc_errors", "feedback_docs",
    "form_completions", "initial_replications", "purge_logs", "replication_by_status",
    "replication_failure_reasons", "tasks_by_state", "tasks_by_user", "outdated_browsers", "low_disk_users",
]
AUDIT_SCHEMA = T.StructType([
    T.StructField("view_name", T.StringType()),
    T.StructField("create_or_refresh", T.StringType()),
    T.StructField("start_date", T.TimestampNTZType()),
    T.StructField("elapsed_time", T.DoubleType()),
])


def report_refresh(
    spark: SparkSession, tables_dir: str, warehouse: str, audit_path: str,
    as_of: datetime = DEFAULT_AS_OF, prefix: str = DEFAULT_PREFIX, landed_path: str | None = None,
    concurrency: int = 4, stored: dict[str, str] | None = None,
) -> DataFrame:
    """Recompute every stored report for ``as_of``, replace it, and append audit rows.

    Every report is written as a new version first; the set is then published with one
    manifest append, so readers move from the previous set of reports to the new one at once
    (and a failed run publishes nothing).

    With ``landed_path`` (a ``docs_landing`` output) the document reports read only the
    landed partitions of the types they use instead of the raw store.

    Up to ``concurrency`` reports are computed at once (separate Spark jobs submitted from
    driver threads), so small reports do not leave the cluster idle; worker_engagement waits
    for the worker_last_sync it reads.

    After the refresh the declared report keys are checked; duplicates are published as the
    ``<prefix>key_violations`` table. ``stored`` are paths of tables that lie outside
    ``tables_dir``. Returns this run's audit rows.
    """
    run_id = new_run_id()
    t = Tables(spark, tables_dir, stored)
    # The document store is read and parsed once per run; the reduced fields are written to
    # the shared folder (cutting lineage) and read by every document report.
    fields_path = f"{warehouse.rstrip('/')}/_work/doc_fields/run={run_id}"
    docs = t.docs if landed_path is None else landed_docs(spark, landed_path, LANDED_REPORT_TYPES)
    doc_fields(docs, t.tenants).write.mode("errorifexists").parquet(fields_path)
    written: dict[str, str] = {}
    build = report_builders(
        t, spark.read.parquet(fields_path), as_of,
        last_sync=lambda: spark.read.parquet(written[prefix + "worker_last_sync"]))
    audit: dict[str, tuple] = {}

    def refresh_one(name: str) -> None:
        start, t0 = utc_now(), time.monotonic()
        written[prefix + name] = write_version(warehouse, prefix + name, build[name](), run_id)
        audit[name] = (prefix + name, "R", start, max(time.monotonic() - t0, 0.0))

    first = [n for n in STORED_REPORTS if n != "worker_engagement"]
    with ThreadPoolExecutor(max_workers=max(1, concurrency)) as pool:
        for f in [pool.submit(refresh_one, n) for n in first]:
            f.result()
    refresh_one("worker_engagement")
    violations = None
    for name, keys in jobs.REPORT_KEYS.items():
        v = checks.key_violations(spark.read.parquet(written[prefix + name]), name, keys)
        violations = v if violations is None else violations.unionByName(v)
    written[prefix + "key_violations"] = write_version(warehouse, prefix + "key_violations", violations, run_id)
    publish_versions(spark, warehouse, written)
    rows = spark.createDataFrame([audit[n] for n in STORED_REPORTS], AUDIT_SCHEMA)
    rows.coalesce(1).write.mode("append").parquet(audit_path)
    return rows
