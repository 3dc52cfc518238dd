"""Command-line runner for the scheduled jobs, for use with spark-submit or python -m.

    python -m fleetlens refresh --tables s3://bucket/hub --warehouse s3://bucket/reports \\
        --audit s3://bucket/hub/refresh_audit.parquet

    (or spark-submit fleetlens/__main__.py with the same arguments; the session's
    spark.checkpoint.dir names the shared folder)

Commands: refresh (stored reports), export (metric samples), ingest (a batch of scrape
replies into the snapshot log), checkpoints (today's replicator positions), land (the
document store), show (print one report).
"""

from __future__ import annotations

import argparse
import inspect
from datetime import datetime

from pyspark.sql import SparkSession

from fleetlens.params import DEFAULT_AS_OF, DEFAULT_PREFIX


def _as_of(text: str) -> datetime:
    return datetime.fromisoformat(text)


def main(argv: list[str] | None = None) -> None:
    ap = argparse.ArgumentParser(prog="fleetlens")
    sub = ap.add_subparsers(dest="command", required=True)
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument("--tables", required=True, help="folder holding <table>.parquet inputs")
    common.add_argument("--as-of", type=_as_of, default=DEFAULT_AS_OF, help="reference instant (UTC)")

    r = sub.add_parser("refresh", parents=[common], help="recompute and publish the stored reports")
    r.add_argument("--warehouse", required=True)
    r.add_argument("--audit", required=True, help="refresh audit table to append to")
    r.add_argument("--prefix", default=DEFAULT_PREFIX)
    r.add_argument("--landed", default=None, help="landed document store to read instead of docs")

    e = sub.add_parser("export", parents=[common], help="write every feed as labelled samples")
    e.add_argument("--out", required=True)

    i = sub.add_parser("ingest", parents=[common], help="append a batch of scrape replies to the log")
    i.add_argument("--log", required=True)
    i.add_argument("--staging", required=True)

    c = sub.add_parser("checkpoints", parents=[common], help="append today's replicator positions")
    c.add_argument("--table", required=True)
    c.add_argument("--staging", required=True)

    lnd = sub.add_parser("land", parents=[common], help="land the document store")
    lnd.add_argument("--out", required=True)
    lnd.add_argument("--quarantine", required=True)

    s = sub.add_parser("show", parents=[common], help="print one report")
    s.add_argument("report")
    s.add_argument("--rows", type=int, default=20)

    args = ap.parse_args(argv)
    spark = SparkSession.builder.appName(f"fleetlens-{args.command}").getOrCreate()

    from fleetlens.sources.tables import Tables

    t = Tables(spark, args.tables)
    if args.command == "refresh":
        from fleetlens.plans.refresh import report_refresh

        report_refresh(spark, args.tables, args.warehouse, args.audit, args.as_of, args.prefix, args.landed).show(truncate=False)
    elif args.command == "export":
        from fleetlens.plans.export import metrics_export

        print(metrics_export(spark, args.tables, args.out, args.as_of).count(), "samples")
    elif args.command == "ingest":
        from fleetlens.plans.ingest import scrape_ingest

        print(scrape_ingest(spark, t.responses, t.urls, args.log, args.staging).count(), "rows in the log for this batch")
    elif args.command == "checkpoints":
        from fleetlens.plans.ingest import checkpoint_ingest

        checkpoint_ingest(spark, t.progress, t.tenants, args.table, args.staging, args.as_of).show(truncate=False)
    elif args.command == "land":
        from fleetlens.sources.landing import land_docs

        print(land_docs(spark, t.docs, args.out, args.quarantine).count(), "documents landed")
    elif args.command == "show":
        from fleetlens.plans import jobs

        job = getattr(jobs, args.report)
        takes_as_of = "as_of" in inspect.signature(job).parameters
        df = job(spark, args.tables, args.as_of) if takes_as_of else job(spark, args.tables)
        df.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
