"""Daily task-state counts kept current as tenant documents arrive.

The stream removes exact repeats with streaming ``dropDuplicates`` on the document digest
(state keyed by tenant and digest, so a repeat arriving in a later batch still counts once)
and keeps running counts with a streaming aggregation. Documents may be arbitrarily late, so
no watermark applies; the de-duplication state is bounded instead by the report window, since
tasks authored before the window's start are dropped before it. Each micro-batch appends the updated counts, tagged with its batch id,
to the stored table; the current count of a key is its row from the latest batch. Progress
and state live in the checkpoint location, so a restart resumes where it stopped.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlens.functions.timecols import epoch_ms_to_date
from fleetlens.operators.tasks import STATES, task_candidates
from fleetlens.sources.docfields import doc_fields
from fleetlens.params import DEFAULT_AS_OF
from fleetlens.sources.tables import SCHEMAS
from fleetlens.sources.tenancy import with_short_name

KEY = ["partner_name", "task", "day"]


def start_tasks_by_state_stream(
    spark: SparkSession, source: str, tenants: DataFrame, counts_path: str, checkpoint: str,
    as_of: datetime = DEFAULT_AS_OF, files_per_batch: int = 100, available_now: bool = True,
):
    docs = spark.readStream.schema(SCHEMAS["docs"]).option("maxFilesPerTrigger", files_per_batch).parquet(source)
    tasks = task_candidates(doc_fields(docs, tenants), as_of)
    distinct = tasks.dropDuplicates(["partner_name", "fp"])
    counts = distinct.groupBy("partner_name", "task", epoch_ms_to_date(F.col("authored_ms")).alias("day")).agg(
        *[F.count_if(F.col("state") == F.lit(v)).alias(k) for k, v in STATES.items()])

    def store(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("append").parquet(counts_path)

    writer = counts.writeStream.outputMode("update").foreachBatch(store).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


COUNTS_SCHEMA = T.StructType(
    [T.StructField("partner_name", T.StringType()), T.StructField("task", T.StringType()),
     T.StructField("day", T.DateType())]
    + [T.StructField(k, T.LongType()) for k in STATES]
    + [T.StructField("batch_id", T.LongType())]
)


def current_counts(spark: SparkSession, counts_path: str, tenants: DataFrame) -> DataFrame:
    """The stored counts as of the latest batch, with tenant short names."""
    stored = spark.read.schema(COUNTS_SCHEMA).parquet(counts_path)
    latest = stored.groupBy(*KEY).agg(F.max(F.struct("batch_id", *STATES.keys())).alias("r"))
    out = latest.select(*KEY, *[F.col(f"r.{k}").alias(k) for k in STATES])
    return with_short_name(out, tenants).select("partner_name", "partner_short_name", *KEY[1:], *STATES.keys())


def tasks_by_state_stream(
    spark: SparkSession, source: str, tenants: DataFrame, counts_path: str, checkpoint: str,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Drain the document files under ``source`` and return the current daily counts."""
    q = start_tasks_by_state_stream(spark, source, tenants, counts_path, checkpoint, as_of)
    q.awaitTermination()
    return current_counts(spark, counts_path, tenants)
