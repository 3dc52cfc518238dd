"""Where jobs write, and how readers find the last complete version of a stored table.

Jobs write under the cluster's shared folder named by ``spark.checkpoint.dir``. Every run
writes a new directory, and a table's current version is recorded in a small manifest that is
appended only after the data is committed, so readers never see a half-written table.
"""

from __future__ import annotations

import tempfile
import uuid
from datetime import datetime, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MANIFEST = "_manifest"
MANIFEST_SCHEMA = T.StructType([
    T.StructField("table", T.StringType()),
    T.StructField("path", T.StringType()),
    T.StructField("published", T.TimestampNTZType()),
])


def shared_dir(spark: SparkSession) -> str:
    """The shared folder of the cluster (``spark.checkpoint.dir``).

    A cluster must name it. A local-mode session without one (a developer machine, a test)
    gets a fresh temporary folder, set as its checkpoint directory.
    """
    d = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not d:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("spark.checkpoint.dir is not set; jobs that write need a shared folder")
        d = tempfile.mkdtemp(prefix="fleetlens-")
        spark.sparkContext.setCheckpointDir(d)
        d = spark.sparkContext.getCheckpointDir() or d
    return d.rstrip("/")


def utc_now() -> datetime:
    return datetime.now(timezone.utc).replace(tzinfo=None)


def new_run_id() -> str:
    return utc_now().strftime("%Y%m%dT%H%M%S") + "-" + uuid.uuid4().hex[:12]


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh directory for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/fleetlens/{job}/{new_run_id()}"


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The Parquet table at ``path``, or an empty one with ``schema`` when it does not exist yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)


def write_version(root: str, table: str, df: DataFrame, run_id: str) -> str:
    """Write ``df`` as a new, not yet published, version of ``table``; returns its path."""
    path = f"{root.rstrip('/')}/{table}/run={run_id}"
    df.write.mode("errorifexists").parquet(path)
    return path


def publish_versions(spark: SparkSession, root: str, paths: dict[str, str]) -> None:
    """Make written versions current, all in one manifest append (one file commit), so readers
    switch to the whole set together."""
    now = utc_now()
    entries = spark.createDataFrame([(table, path, now) for table, path in paths.items()], MANIFEST_SCHEMA)
    entries.coalesce(1).write.mode("append").parquet(f"{root.rstrip('/')}/{MANIFEST}")


def publish(spark: SparkSession, root: str, table: str, df: DataFrame, run_id: str | None = None) -> str:
    """Write ``df`` as a new version of ``table`` under ``root`` and record it in the manifest."""
    path = write_version(root, table, df, run_id or new_run_id())
    publish_versions(spark, root, {table: path})
    return path


def current_path(spark: SparkSession, root: str, table: str) -> str | None:
    """Path of the latest published version of ``table`` (one small aggregate over the manifest)."""
    m = read_or_empty(spark, f"{root.rstrip('/')}/{MANIFEST}", MANIFEST_SCHEMA)
    row = m.where(F.col("table") == table).agg(F.max(F.struct("published", "path")).alias("r")).first()
    return row["r"]["path"] if row and row["r"] else None


def read_published(spark: SparkSession, root: str, table: str) -> DataFrame:
    path = current_path(spark, root, table)
    if path is None:
        raise ValueError(f"table {table!r} has not been published under {root}")
    return spark.read.parquet(path)
