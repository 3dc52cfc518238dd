"""Application version parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A version text that starts with three dot-separated (possibly empty) digit runs.
DOTTED_PREFIX = r"^[0-9]*\.[0-9]*\.[0-9]*.*"
# Exactly three dot-separated digit runs, nothing after.
PLAIN_TRIPLE = r"^[0-9]*\.[0-9]*\.[0-9]*$"


def dotted_parts(version: Column) -> Column:
    """Split on every '.' when the text looks dotted ('3.15.0-beta.1' -> [3, 15, 0-beta, 1]), else NULL."""
    return F.when(version.rlike(DOTTED_PREFIX), F.split(version, r"\.", -1))


def int_parts(parts: Column) -> Column:
    """Array of text parts to array of ints (non-numeric parts become NULL)."""
    return F.transform(parts, lambda p: p.try_cast("int"))


def below(version: Column, floor: list[int]) -> Column:
    """True when ``version`` is exactly three integers comparing below ``floor`` element-wise.

    Suffixed versions ('3.9.0-beta') and anything else give false.
    """
    parts = int_parts(F.split(version, r"\.", -1))
    floor_arr = F.array(*[F.lit(x) for x in floor])
    return F.coalesce(version.rlike(PLAIN_TRIPLE) & (parts < floor_arr), F.lit(False))


def leading_triple(version: Column) -> Column:
    """The leading integers of the first three '.'-separated fields, as array<bigint>.

    A field without a leading integer (or a missing field) counts 0. A version that does not
    start with a digit has no parts (NULL).
    """
    fields = F.split(version, r"\.", -1)

    def lead(i: int) -> Column:
        digits = F.regexp_extract(F.coalesce(F.get(fields, i), F.lit("")), r"^([0-9]+)", 1)
        return F.coalesce(digits.try_cast("bigint"), F.lit(0).cast("bigint"))

    return F.when(version.rlike(r"^[0-9]"), F.array(lead(0), lead(1), lead(2)))
