"""Data checks on stored reports and on the references between tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.jsonpaths import with_top_fields
from fleetlens.sources.tenancy import active_tenants, tenant_scan


def key_violations(report: DataFrame, name: str, keys: list[str]) -> DataFrame:
    """Key values that occur more than once among rows whose key columns are all non-NULL.

    Columns: report, key_value (array of text, in key order), n. Empty when the key holds.
    """
    return (
        report.dropna(subset=keys)
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1)
        .select(
            F.lit(name).alias("report"),
            F.array(*[F.col(k).cast("string") for k in keys]).alias("key_value"),
            "n",
        )
    )


def broken_references(
    forms: DataFrame, docs: DataFrame, devices: DataFrame, meta: DataFrame, tenants: DataFrame, urls: DataFrame,
) -> DataFrame:
    """Values that tenant reports join on but that have no target, so that rows drop out of the reports.

    One row per active tenant, reference and value, with the number of rows that hold it. Rows are
    counted per value before the targets are looked up, and all references are looked up in one join.
    """
    def values(rows: DataFrame, reference: str, column: str) -> DataFrame:
        return rows.where(F.col(column).isNotNull()).groupBy("partner_name", F.col(column).alias("value")).agg(
            F.count(F.lit(1)).alias("referring_rows")).withColumn("reference", F.lit(reference))

    active = active_tenants(tenants).select("partner_name")
    own_forms = tenant_scan(forms, tenants)
    referring = values(own_forms, "forms.uuid", "uuid").unionByName(values(own_forms, "forms.chw", "chw")).unionByName(
        values(tenant_scan(devices, tenants), "devices.telemetry_doc_id", "telemetry_doc_id")).unionByName(
        values(active.withColumn("name", F.col("partner_name")), "tenants.partner_name", "name"))

    stored = with_top_fields(docs.join(active, "partner_name", "left_semi"), "doc", ["type", "doc_id", "contact_id"], ["partner_name"])
    target = lambda reference, value: F.struct(F.lit(reference).alias("reference"), value.alias("value"))
    targets = stored.select("partner_name", F.when(F.col("type") == "info", target("forms.uuid", F.col("doc_id"))).when(
        F.col("type") == "user-settings", target("forms.chw", F.col("contact_id"))).alias("t"))
    ids = with_top_fields(meta.join(active, "partner_name", "left_semi"), "doc", ["_id"], ["partner_name"])
    targets = targets.unionByName(ids.select("partner_name", target("devices.telemetry_doc_id", F.col("_id")).alias("t"))).unionByName(
        urls.select("partner_name", target("tenants.partner_name", F.col("partner_name")).alias("t")))
    return referring.join(targets.select("partner_name", "t.reference", "t.value"), ["partner_name", "reference", "value"], "left_anti").select(
        "partner_name", "reference", "value", "referring_rows")
