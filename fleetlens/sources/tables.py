"""Explicit schemas of the input tables and a reader that never infers.

A table lives at ``<tables_dir>/<name>.parquet`` (a file or a directory of files).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S, L, I, D = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType()
NTZ, DATE, B = T.TimestampNTZType(), T.DateType(), T.BooleanType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    # Registry of tenants (one database each) and their status.
    "tenants": _schema(("partner_name", S), ("partner_short_name", S), ("status", S)),
    # Registry of monitored instances.
    "urls": _schema(
        ("id", L), ("url", S), ("partner_name", S), ("dashboard_client_id", S),
        ("enabled", B), ("access_level", T.ShortType()),
    ),
    # Append-only snapshot log of the hub.
    "snapshots": _schema(("id", L), ("url_id", L), ("doctype", S), ("created", NTZ), ("doc", S)),
    # Raw replies collected by the scraper, several per scrape (url_id, created).
    "responses": _schema(
        ("url_id", L), ("created", NTZ), ("endpoint", S), ("http_status", I),
        ("content_type", S), ("error", S), ("body", S),
    ),
    # One replicator checkpoint per tenant, day and source.
    "checkpoints": _schema(("partner_name", S), ("created", DATE), ("seq", L), ("source", S)),
    # Replicator progress rows per tenant.
    "progress": _schema(("partner_name", S), ("seq", S), ("source", S)),
    # Audit log of report refreshes.
    "refresh_audit": _schema(
        ("view_name", S), ("create_or_refresh", S), ("start_date", NTZ), ("elapsed_time", D),
    ),
    # Tenant document store and user-meta store.
    "docs": _schema(("partner_name", S), ("doc", S)),
    "meta": _schema(("partner_name", S), ("doc", S)),
    # Form submissions: data record id and the submitting worker's contact id.
    "forms": _schema(("partner_name", S), ("uuid", S), ("chw", S)),
    # Daily telemetry aggregates.
    "metrics": _schema(("partner_name", S), ("period_start", DATE), ("metric", S), ("count", L), ("sum", D)),
    # Telemetry device rows.
    "devices": _schema(
        ("partner_name", S), ("telemetry_doc_id", S), ("device_id", S), ("user_name", S),
        ("period_start", DATE), ("user_agent", S), ("storage_free", S),
    ),
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def table_glob(tables_dir: str, name: str) -> str:
    """A glob matching the table whether it is one file or a directory of files; file-stream
    sources need a directory or a glob rather than a single file path."""
    return table_path(tables_dir, name) + "*"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


class Tables:
    """Lazy accessor: ``Tables(spark, dir).docs`` reads ``docs`` with its schema.

    ``stored`` gives the paths of tables kept elsewhere, such as a growing snapshot log.
    """

    def __init__(self, spark: SparkSession, tables_dir: str, stored: dict[str, str] | None = None):
        self.spark = spark
        self.dir = tables_dir
        self.stored = stored or {}

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS and name in self.stored:
            return self.spark.read.schema(SCHEMAS[name]).parquet(self.stored[name]).select(*SCHEMAS[name].names)
        if name in SCHEMAS:
            return read_table(self.spark, self.dir, name)
        raise AttributeError(name)
