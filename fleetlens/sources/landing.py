"""Landing raw tenant documents as typed, partitioned rows.

Reports that read the landed table can prune by tenant, document type and day at the scan,
instead of parsing every document of every tenant.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlens.functions.jsonpaths import as_long, is_json, parse_text
from fleetlens.functions.timecols import epoch_ms_to_date, utc_instant

LANDING_FIELDS = {"_id": None, "type": None, "reported_date": None, "authoredOn": None, "date": None}
PURGE_PREFIX = "purgelog:"
LANDED_SCHEMA = T.StructType([
    T.StructField("doc_id", T.StringType()),
    T.StructField("doc", T.StringType()),
    T.StructField("empty_type", T.BooleanType()),
    T.StructField("partner_name", T.StringType()),
    T.StructField("doc_type", T.StringType()),
    T.StructField("day", T.DateType()),
])


def typed_docs(docs: DataFrame) -> DataFrame:
    """Distinct (partner_name, doc) rows with doc_id, doc_type, day and an ``is_object`` flag."""
    j = parse_text("doc", LANDING_FIELDS)
    rows = docs.select("partner_name", "doc", j.alias("j"))
    doc_id = F.col("j._id")
    doc_type = F.when(doc_id.startswith(PURGE_PREFIX), F.lit("purgelog")).otherwise(F.col("j.type"))
    day = (
        F.when(doc_type == "data_record", epoch_ms_to_date(as_long(F.col("j.reported_date"))))
        .when(doc_type == "task", epoch_ms_to_date(as_long(F.col("j.authoredOn"))))
        .when(doc_type == "purgelog", F.to_date(utc_instant(F.col("j.date"))))
    )
    is_object = F.coalesce(F.regexp_extract("doc", r"^\s*(.)", 1) == "{", F.lit(False)) & is_json(F.col("doc"))
    # Every column is a function of (partner_name, doc), so this removes exact repeats.
    return rows.select(
        "partner_name", doc_id.alias("doc_id"), doc_type.alias("doc_type"), day.alias("day"), "doc",
        is_object.alias("is_object"),
    ).distinct()


def land_docs(spark: SparkSession, docs: DataFrame, landed_path: str, quarantine_path: str) -> DataFrame:
    """Write landed documents partitioned by partner_name, doc_type and day; set aside rows
    whose doc is not a JSON object. Returns the landed rows."""
    typed = typed_docs(docs)
    typed.where(~F.col("is_object")).select("partner_name", "doc").write.mode("errorifexists").parquet(quarantine_path)
    good = typed.where(F.col("is_object"))
    # Rebalance on the layout keys: adaptive execution coalesces small layout partitions and
    # splits skewed ones (a hot tenant's day), so files stay few and evenly sized.
    (
        good.hint("rebalance", "partner_name", "doc_type", "day")
        .select("partner_name", "doc_id", "doc_type", "day", "doc", (F.col("doc_type") == "").alias("empty_type"))
        .write.mode("errorifexists").partitionBy("partner_name", "doc_type", "day").parquet(landed_path)
    )
    return read_landed(spark, landed_path)


def read_landed(spark: SparkSession, landed_path: str) -> DataFrame:
    """The landed table with its declared types (partition values are not type-inferred).

    An empty document type and a missing one share a folder; ``empty_type`` tells them apart.
    """
    rows = spark.read.schema(LANDED_SCHEMA).parquet(landed_path)
    untyped = rows.where(F.col("doc_type").isNull()).withColumn("doc_type", F.when(F.col("empty_type"), ""))
    return rows.where(F.col("doc_type").isNotNull()).unionByName(untyped).select(
        "partner_name", "doc_id", "doc_type", "day", "doc")


def landed_docs(spark: SparkSession, landed_path: str, doc_types: list[str] | None = None) -> DataFrame:
    """The landed store as (partner_name, doc) rows, optionally only some document types.

    The type filter is a partition filter, so the scan skips every other type's files; the
    result can be passed to any report that takes the raw store.
    """
    df = read_landed(spark, landed_path)
    if doc_types is not None:
        df = df.where(F.col("doc_type").isin(*doc_types))
    return df.select("partner_name", "doc")
