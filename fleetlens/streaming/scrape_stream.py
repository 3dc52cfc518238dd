"""Incremental scrape ingest: new response files to snapshot-log rows, exactly once.

Files are read by Structured Streaming with progress in a checkpoint location. Each
micro-batch goes through the batch ingest, whose key-based anti-join makes a replayed batch
(or a scrape whose file is seen again) append nothing, so a restart neither loses nor repeats
rows. Each file must hold whole scrapes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlens.operators.scrapes import snapshot_rows
from fleetlens.plans.ingest import LOG_SCHEMA, append_snapshots
from fleetlens.plans.storage import new_run_id
from fleetlens.sources.tables import SCHEMAS


def start_scrape_ingest_stream(
    spark: SparkSession, source: str, urls: DataFrame, log_path: str, checkpoint: str,
    files_per_batch: int = 100, available_now: bool = True,
):
    """Start the stream; returns the StreamingQuery. With ``available_now`` it drains the
    files present and stops."""
    responses = (
        spark.readStream.schema(SCHEMAS["responses"]).option("maxFilesPerTrigger", files_per_batch).parquet(source)
    )

    def ingest_batch(batch: DataFrame, batch_id: int) -> None:
        staging = f"{checkpoint}/staging/batch={batch_id}/{new_run_id()}"
        append_snapshots(spark, snapshot_rows(batch, urls), log_path, staging)

    writer = responses.writeStream.foreachBatch(ingest_batch).option("checkpointLocation", f"{checkpoint}/progress")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def scrape_ingest_stream(spark: SparkSession, source: str, urls: DataFrame, log_path: str, checkpoint: str) -> DataFrame:
    """Drain every response file under ``source`` into the log; returns the log."""
    q = start_scrape_ingest_stream(spark, source, urls, log_path, checkpoint)
    q.awaitTermination()
    return spark.read.schema(LOG_SCHEMA).parquet(log_path).select("id", "url_id", "doctype", "created", "doc")
