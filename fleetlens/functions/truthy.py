"""Script-style truthiness of JSON values held as VARIANT.

Missing, null, false, 0 and "" are false; every other value, including [], {}, "0" and
"false", is true. The decision branches on the value's JSON type, never on its text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def json_type(v: Column) -> Column:
    """Upper-case JSON type name of a variant: OBJECT, ARRAY, STRING, BOOLEAN, VOID, a number type."""
    return F.regexp_extract(F.schema_of_variant(v), r"^([A-Z_]+)", 1)


def truthy(v: Column) -> Column:
    """Boolean, never NULL."""
    kind = json_type(v)
    number = F.try_variant_get(v, "$", "double")
    return (
        F.when(v.isNull(), F.lit(False))
        .when(kind == "VOID", F.lit(False))
        .when(kind == "BOOLEAN", F.coalesce(F.try_variant_get(v, "$", "boolean"), F.lit(False)))
        .when(kind == "STRING", F.coalesce(F.length(F.try_variant_get(v, "$", "string")) > 0, F.lit(False)))
        .when(kind.isin("OBJECT", "ARRAY"), F.lit(True))
        .otherwise(F.coalesce((number != 0) & ~F.isnan(number), F.lit(False)))
    )


def is_string(v: Column) -> Column:
    return F.coalesce(json_type(v) == "STRING", F.lit(False))
