"""Task reports over tenant documents: counts per day and state, and per worker."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.jsonpaths import as_long, with_top_fields
from fleetlens.functions.timecols import epoch_ms_to_date
from fleetlens.operators.windows import task_cutoff_ms
from fleetlens.params import DEFAULT_AS_OF
from fleetlens.sources.docfields import ensure_fields
from fleetlens.sources.tenancy import with_short_name

# Task states counted by the reports, as written in task documents (case-sensitive).
STATES = {"ready": "Ready", "draft": "Draft", "cancelled": "Cancelled", "completed": "Completed", "failed": "Failed"}


def task_rows(docs: DataFrame, tenants: DataFrame, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Distinct task documents of active tenants inside the report window.

    Columns: partner_name, user, task, state, day. ``docs`` is the raw store or its
    ``doc_fields``. Exact repeats are removed by content digest after the type and time
    filters, so only the surviving tasks are shuffled, as digests rather than documents.
    """
    return dedupe_tasks(task_candidates(ensure_fields(docs, tenants), as_of))


def task_candidates(fields: DataFrame, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Task documents in the window from document fields (``doc_fields``): partner_name,
    user, task, state, authored_ms, fp. Row-local; works on a batch or a stream."""
    cutoff = task_cutoff_ms(as_of)
    return fields.where(F.col("type") == "task").select(
        "partner_name",
        "user",
        F.get_json_object("emission", "$.title").alias("task"),
        "state",
        as_long(F.col("authoredOn")).alias("authored_ms"),
        "fp",
    ).where(F.col("authored_ms") >= F.lit(cutoff))


def dedupe_tasks(candidates: DataFrame) -> DataFrame:
    """Drop exact repeats (equal digests) and derive the UTC day.

    All columns are functions of the document, so grouping by every column is the same as
    de-duplicating on the digest, and it plans as a hash aggregate with map-side combining.
    """
    return candidates.distinct().select(
        "partner_name", "user", "task", "state", epoch_ms_to_date(F.col("authored_ms")).alias("day")
    )


def count_states(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Per-state task counts; other or missing states still form a group, with zeros."""
    return rows.groupBy(*keys).agg(
        *[F.count_if(F.col("state") == F.lit(v)).alias(k) for k, v in STATES.items()]
    )


def tasks_by_state(docs: DataFrame, tenants: DataFrame, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Daily task counts by title and state, per tenant."""
    counts = count_states(task_rows(docs, tenants, as_of), ["partner_name", "task", "day"])
    return with_short_name(counts, tenants).select(
        "partner_name", "partner_short_name", "task", "day", *STATES.keys()
    )


def landed_tasks_by_state(landed: DataFrame, tenants: DataFrame, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """``tasks_by_state`` from the landed document table, whose rows are distinct already.

    Type, day and tenant are its folders, so the scan reads only those that the report covers.
    """
    first_day = as_of.date() - timedelta(days=60)
    rows = landed.where((F.col("doc_type") == "task") & (F.col("day") >= F.lit(first_day)))
    rows = with_top_fields(with_short_name(rows, tenants), "doc", ["emission", "state"],
                           ["partner_name", "partner_short_name", "day"])
    rows = rows.withColumn("task", F.get_json_object("emission", "$.title"))
    return count_states(rows, ["partner_name", "partner_short_name", "task", "day"])


def percent(n, total):
    return F.bround(F.try_divide(n.cast("double"), total.cast("double")) * F.lit(100.0), 0)


def tasks_by_user(docs: DataFrame, tenants: DataFrame, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Per worker and task title: tasks with a state, cancelled and completed, with percentages."""
    rows = task_rows(docs, tenants, as_of).withColumnRenamed("user", "chw")
    counts = rows.groupBy("partner_name", "chw", "task").agg(
        F.count("state").alias("docs"),
        F.count_if(F.col("state") == "Cancelled").alias("cancelled"),
        F.count_if(F.col("state") == "Completed").alias("completed"),
    )
    out = counts.select(
        "*",
        percent(F.col("cancelled"), F.col("docs")).alias("cancelled_perc"),
        percent(F.col("completed"), F.col("docs")).alias("completed_perc"),
    )
    return with_short_name(out, tenants).select(
        "partner_name", "partner_short_name", "chw", "task", "docs", "cancelled", "completed",
        "cancelled_perc", "completed_perc",
    )
