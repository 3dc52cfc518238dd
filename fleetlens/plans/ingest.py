"""Ingest jobs that append to the hub's tables: scrape results and replicator checkpoints.

Both are idempotent: new rows are those whose key is not yet in the target, so rerunning a
batch (or replaying it after a failure) appends nothing twice.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlens.operators.scrapes import snapshot_rows
from fleetlens.params import DEFAULT_AS_OF
from fleetlens.plans.storage import new_run_id, read_or_empty
from fleetlens.sources.tables import SCHEMAS
from fleetlens.sources.tenancy import active_tenants

SNAPSHOT_KEY = ["url_id", "created", "doctype"]
LOG_SCHEMA = T.StructType(SCHEMAS["snapshots"].fields + [T.StructField("day", T.DateType())])
#: Beside a snapshot log: the highest id that each run gave out.
IDS_SUFFIX = "_ids"
IDS_SCHEMA = "top long"


def write_log(rows: DataFrame, log_path: str) -> None:
    """Append snapshot rows to a log partitioned by doctype and day."""
    (
        rows.withColumn("day", F.to_date("created"))
        # Few files per (doctype, day), with a busy day split by adaptive execution.
        .hint("rebalance", "doctype", "day")
        .write.mode("append").partitionBy("doctype", "day").parquet(log_path)
    )


def append_snapshots(spark: SparkSession, rows: DataFrame, log_path: str, staging: str) -> DataFrame:
    """Append the rows (url_id, doctype, created, doc) whose key is new to the snapshot log.

    The batch is staged once and compared with the log's rows of the batch's own days. New rows
    get ids above all earlier ones, rising with created and url_id; the highest id given out is kept beside the log, so that only
    the first run reads it from the rows. The log is written partitioned by doctype and day.
    Returns the log's rows for the batch's keys.
    """
    batch_path = f"{staging}/batch"
    rows.select("url_id", "doctype", "created", "doc").write.mode("errorifexists").parquet(batch_path)
    batch = spark.read.parquet(batch_path)
    log = read_or_empty(spark, log_path, LOG_SCHEMA)
    # Days, so at most a few thousand values however long the batch is.
    days = [r.day for r in batch.select(F.to_date("created").alias("day")).distinct().collect() if r.day]
    new = batch.join(log.where(F.col("day").isin(days)).select(*SNAPSHOT_KEY), SNAPSHOT_KEY, "left_anti")
    ids_path = f"{log_path.rstrip('/')}{IDS_SUFFIX}"
    top = read_or_empty(spark, ids_path, IDS_SCHEMA).agg(F.max("top")).first()[0]
    if top is None:
        top = log.agg(F.max("id")).first()[0] or 0
    new_path = f"{staging}/new"
    new.orderBy("created", "url_id", "doctype").select(
        (F.lit(top + 1) + F.monotonically_increasing_id()).alias("id"),
        "url_id", "doctype", "created", "doc",
    ).write.mode("errorifexists").parquet(new_path)
    # Written before the rows: a run that fails in between leaves a gap, never an id twice.
    highest = spark.read.parquet(new_path).agg(F.max("id").alias("top"))
    highest.where("top is not null").write.mode("append").parquet(ids_path)
    write_log(spark.read.parquet(new_path), log_path)
    stored = spark.read.schema(LOG_SCHEMA).parquet(log_path).where(F.col("day").isin(days))
    return stored.join(batch.select(*SNAPSHOT_KEY).distinct(), SNAPSHOT_KEY, "left_semi").select(
        "id", "url_id", "doctype", "created", "doc")


def scrape_ingest(spark: SparkSession, responses: DataFrame, urls: DataFrame, log_path: str, staging: str) -> DataFrame:
    """The periodic ingest run: one batch of replies to typed snapshot rows, appended once."""
    return append_snapshots(spark, snapshot_rows(responses, urls), log_path, f"{staging}/{new_run_id()}")


CHECKPOINT_KEY = ["partner_name", "created", "source"]


def new_checkpoints(progress: DataFrame, tenants: DataFrame, existing: DataFrame, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Today's replicator positions of active tenants whose key is not yet recorded.

    seq is the number before the first '-', source the second '/'-separated field; several
    rows for one key keep the least seq.
    """
    rows = progress.join(active_tenants(tenants).select("partner_name"), "partner_name", "left_semi").where(
        F.col("seq") != "0")
    typed = rows.select(
        "partner_name",
        F.lit(as_of.date()).alias("created"),
        F.split_part("seq", F.lit("-"), F.lit(1)).try_cast("bigint").alias("seq"),
        F.split_part("source", F.lit("/"), F.lit(2)).alias("source"),
    ).where(F.col("seq").isNotNull())
    firsts = typed.groupBy(*CHECKPOINT_KEY).agg(F.min("seq").alias("seq"))
    return firsts.join(existing.select(*CHECKPOINT_KEY), CHECKPOINT_KEY, "left_anti").select(
        "partner_name", "created", "seq", "source")


def checkpoint_ingest(
    spark: SparkSession, progress: DataFrame, tenants: DataFrame, table_path: str, staging: str,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Append today's new checkpoints to the table at ``table_path``; returns the new rows.

    Existing keys are never overwritten, and a second run on the same day adds nothing.
    """
    existing = read_or_empty(spark, table_path, SCHEMAS["checkpoints"])
    staged = f"{staging}/{new_run_id()}"
    new_checkpoints(progress, tenants, existing, as_of).write.mode("errorifexists").parquet(staged)
    spark.read.parquet(staged).write.mode("append").parquet(table_path)
    return spark.read.schema(SCHEMAS["checkpoints"]).parquet(staged)
