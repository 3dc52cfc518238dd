"""Tenant scans: one DataFrame for all tenants, tagged by ``partner_name``.

Each tenant owns a database, so ids are only meaningful within a tenant: every grouping, window
and join key below includes ``partner_name``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ACTIVE = "Active"


def active_tenants(tenants: DataFrame) -> DataFrame:
    """One row per active tenant (status exactly 'Active') with its least short name.

    The registry is a small dimension; repeated names collapse to one row.
    """
    return (
        tenants.where(F.col("status") == F.lit(ACTIVE))
        .groupBy("partner_name")
        .agg(F.min("partner_short_name").alias("partner_short_name"))
    )


def tenant_scan(table: DataFrame, tenants: DataFrame, distinct: bool = True) -> DataFrame:
    """Rows of ``table`` that belong to an active tenant; exact repeated rows once.

    The tenant filter is a semi-join against the small active-tenant set (planned as a
    broadcast when Spark's size estimate allows). De-duplication is a hash aggregate on the
    full row.
    """
    scanned = table.join(active_tenants(tenants).select("partner_name"), "partner_name", "left_semi")
    return scanned.distinct() if distinct else scanned


def with_short_name(report: DataFrame, tenants: DataFrame) -> DataFrame:
    """Add ``partner_short_name`` from the active-tenant registry."""
    return report.join(active_tenants(tenants), "partner_name", "inner")
