"""Reports over tenant data records, purge logs and user feedback."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.jsonpaths import as_double, as_long, fingerprint, parse_text, repeated_keys, with_top_fields
from fleetlens.functions.timecols import epoch_ms_to_date, local_instant, ntz, utc_instant
from fleetlens.functions.truthy import is_string
from fleetlens.operators.windows import first_record_day, purge_cutoff
from fleetlens.params import DEFAULT_AS_OF
from fleetlens.sources.docfields import ensure_fields
from fleetlens.sources.tenancy import tenant_scan, with_short_name



def invalid_records(docs: DataFrame, tenants: DataFrame, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Distinct data records with an id and at least one validation error, in the window.

    Columns: partner_name, day, errors (JSON text of the errors array).
    """
    start = first_record_day(as_of)
    fields = ensure_fields(docs, tenants)
    rows = fields.where(
        (F.col("type") == "data_record")
        & F.col("_id").isNotNull()
        & (F.json_array_length(F.col("errors")) >= 1)
    ).select(
        "partner_name",
        epoch_ms_to_date(as_long(F.col("reported_date"))).alias("day"),
        "errors",
        "fp",
    ).where(F.col("day") >= F.lit(start))
    # Every column is a function of the document: grouping by all of them removes exact repeats.
    return rows.distinct().drop("fp")


def invalid_docs(docs: DataFrame, tenants: DataFrame, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Daily count of data records carrying validation errors, per tenant."""
    counts = invalid_records(docs, tenants, as_of).groupBy("partner_name", "day").agg(
        F.count(F.lit(1)).alias("invalid_doc_count")
    )
    return with_short_name(counts, tenants).select(
        "partner_name", "partner_short_name", "day", "invalid_doc_count"
    )


def invalid_doc_errors(docs: DataFrame, tenants: DataFrame, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Daily count of validation errors by code; errors without a code count 0 under NULL."""
    errors = invalid_records(docs, tenants, as_of).select(
        "partner_name", "day", F.explode(F.from_json("errors", "array<string>")).alias("e")
    )
    counts = errors.groupBy("partner_name", F.get_json_object("e", "$.code").alias("code"), "day").agg(
        F.count(F.get_json_object("e", "$.code")).alias("count")
    )
    return with_short_name(counts, tenants).select(
        "partner_name", "partner_short_name", "code", "day", "count"
    )


PURGE_PREFIX = "purgelog:"


def purge_logs(docs: DataFrame, tenants: DataFrame, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Purge runs completed after as_of - 60 days: duration, skipped contacts and error."""
    fields = ensure_fields(docs, tenants)
    logs = fields.where(F.col("_id").startswith(PURGE_PREFIX)).select(
        "partner_name", "doc", F.col("_id").alias("doc_id")
    ).distinct()
    members = F.from_json("doc", "map<string,string>")
    with repeated_keys(docs.sparkSession):
        # The text of a value has the document's own order of keys; only a text value lacks its quotes.
        skipped = F.try_variant_get(F.try_parse_json("doc"), "$.skipped_contacts", "variant")
        logs = logs.select("partner_name", "doc_id", members.alias("j"), F.when(is_string(skipped), F.to_json(skipped)).alias("quoted"))
    field = lambda name: F.try_element_at(F.filter(F.map_entries("j"), lambda e: e["key"] == name), F.lit(-1))["value"]
    out = logs.select(
        "partner_name",
        "doc_id",
        utc_instant(field("date")).alias("completion_date"),
        F.bround(as_double(field("duration")) / F.lit(60000.0), 0).try_cast("int").alias("duration_minutes"),
        F.coalesce("quoted", field("skipped_contacts")).alias("skipped_contacts"),
        field("error").alias("error"),
    )
    return out.where(F.col("completion_date") > ntz(purge_cutoff(as_of)))


FEEDBACK_FIELDS = ["_id", "type", "info", "meta"]
FEEDBACK_META = {"time": None, "source": None, "user": {"name": None}}


def feedback_docs(meta: DataFrame, tenants: DataFrame) -> DataFrame:
    """One row per feedback document with a displayable ``<pre>`` detail."""
    fields = with_top_fields(tenant_scan(meta, tenants, distinct=False), "doc", FEEDBACK_FIELDS, ["partner_name", "doc"])
    fb = fields.where(F.col("type") == "feedback")
    message = F.get_json_object("doc", "$.info.message")
    detail = F.concat(F.lit("<pre>"), F.coalesce(message, F.col("info"), F.lit("")), F.lit("</pre>"))
    m = parse_text("meta", FEEDBACK_META)
    rows = fb.select(
        "partner_name",
        F.col("_id").alias("uuid"),
        m["user"]["name"].alias("username"),
        local_instant(m["time"]).alias("reported"),
        m["source"].alias("source"),
        detail.alias("detail"),
        fingerprint("partner_name", "doc").alias("fp"),
    )
    # Exact repeats share a digest; the documents themselves are not shuffled.
    return rows.distinct().drop("fp")
