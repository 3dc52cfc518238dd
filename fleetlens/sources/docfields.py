"""The tenant document store reduced to what the document reports read.

``doc_fields`` keeps active tenants' documents of the reported kinds (tasks, data records,
replication info, user settings, purge logs), reads their top-level fields in one pass, and
replaces the document by its content digest (the full text is kept only for purge logs, whose
report needs nested values). Reports accept either raw documents or these fields, so a job
running several document reports (``report_refresh``) parses the store once and writes the
much smaller field table to the shared folder for all of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.jsonpaths import fingerprint, with_top_fields
from fleetlens.sources.tenancy import tenant_scan

DOC_FIELDS = [
    "_id", "type", "user", "state", "authoredOn", "emission", "reported_date", "errors",
    "doc_id", "latest_replication_date", "name", "contact_id",
]
REPORTED_TYPES = ["task", "data_record", "info", "user-settings"]
PURGE_PREFIX = "purgelog:"
# Landed document types the reports read (purge logs land under their own type).
LANDED_REPORT_TYPES = REPORTED_TYPES + ["purgelog"]


def doc_fields(docs: DataFrame, tenants: DataFrame) -> DataFrame:
    """Columns: partner_name, fp (digest of the row), the DOC_FIELDS as text, and doc (purge
    logs only)."""
    fields = with_top_fields(tenant_scan(docs, tenants, distinct=False), "doc", DOC_FIELDS, ["partner_name", "doc"])
    purge = F.coalesce(F.col("_id").startswith(PURGE_PREFIX), F.lit(False))
    kept = fields.where(F.col("type").isin(*REPORTED_TYPES) | purge)
    return kept.select(
        "partner_name",
        fingerprint("partner_name", "doc").alias("fp"),
        *DOC_FIELDS,
        F.when(purge, F.col("doc")).alias("doc"),
    )


def ensure_fields(docs: DataFrame, tenants: DataFrame) -> DataFrame:
    """``docs`` itself when it already holds document fields, else ``doc_fields(docs, tenants)``."""
    return docs if "fp" in docs.columns else doc_fields(docs, tenants)
