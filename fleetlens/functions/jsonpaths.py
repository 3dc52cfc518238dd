"""Reading JSON text columns once, with every leaf kept as text.

Documents are JSON strings whose shapes drift. A leaf declared as a string receives the raw
text of whatever value sits there (a number, a quoted number, an object as compact JSON), so
quoted and unquoted numbers read the same and a bad value casts to NULL for that value only.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CORRUPT = "_corrupt"


def text_schema(spec: dict) -> T.StructType:
    """Build a struct whose leaves are strings from a nested dict spec.

    ``{"_id": None, "emission": {"title": None}}`` gives ``struct<_id string, emission
    struct<title string>>``. A value that is a DataType is used as is.
    """
    fields = []
    for name, sub in spec.items():
        if sub is None:
            dtype = T.StringType()
        elif isinstance(sub, dict):
            dtype = text_schema(sub)
        else:
            dtype = sub
        fields.append(T.StructField(name, dtype, True))
    return T.StructType(fields)


def parse_text(col: Column | str, spec: dict, keep_corrupt: bool = False) -> Column:
    """Parse a JSON column once into a struct of text leaves (see ``text_schema``).

    With ``keep_corrupt`` the struct has a ``_corrupt`` field holding the input when it does
    not parse, which tells broken JSON apart from missing keys.
    """
    schema = text_schema(spec)
    options = {}
    if keep_corrupt:
        schema = schema.add(T.StructField(CORRUPT, T.StringType(), True))
        options["columnNameOfCorruptRecord"] = CORRUPT
    return F.from_json(col if isinstance(col, Column) else F.col(col), schema, options)


#: Reading JSON as the standard has it, with values of any length.
STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false", "maxStringLen": str(2**31 - 1)}


def is_json(text: Column) -> Column:
    """Whether a text is exactly one JSON value, however large; false for NULL.

    The text is read as the first item of an array whose second item is the text's own hash.
    Text after the value, several values and stray brackets all keep the hash from that place.
    """
    mark = F.xxhash64(text).cast("string")
    items = F.from_json(F.concat(F.lit("["), text, F.lit(","), mark, F.lit("]")), "array<string>", STRICT)
    return F.coalesce(F.get(items, F.lit(1)) == mark, F.lit(False))


#: Spark's setting for VARIANT values of objects that repeat a key, which is valid JSON.
REPEATED_KEYS = "spark.sql.variant.allowDuplicateKeys"


@contextmanager
def repeated_keys(spark: SparkSession) -> Iterator[None]:
    """DataFrames built in this context read a repeated key with its last value, not as an error.

    Spark notes the setting when it analyses an expression, so the session is left as it was.
    """
    before = spark.conf.get(REPEATED_KEYS)
    spark.conf.set(REPEATED_KEYS, "true")
    try:
        yield
    finally:
        spark.conf.set(REPEATED_KEYS, before)


def marked_variant(text: Column) -> Column:
    """A JSON text as the first item of a VARIANT array whose second item is the text's own hash.

    One parse so gives both the value and, as in ``is_json``, whether the text is just one value.
    """
    return F.try_parse_json(F.concat(F.lit("["), text, F.lit(","), F.xxhash64(text).cast("string"), F.lit("]")))


def as_long(text: Column) -> Column:
    """Text to long; NULL when it does not cast."""
    return text.try_cast(T.LongType())


def as_double(text: Column) -> Column:
    return text.try_cast(T.DoubleType())


def fingerprint(*cols: Column | str) -> Column:
    """A 256-bit digest identifying a row's exact content.

    Used to find exact repeated rows without shuffling whole documents: equal rows have equal
    digests, and distinct rows colliding is not a practical concern for SHA-256.
    """
    parts = [F.coalesce(F.col(c) if isinstance(c, str) else c, F.lit("\u0000null")) for c in cols]
    lengths = [F.length(p).cast("string") for p in parts]
    # Length-prefix every part so that ("ab", "c") and ("a", "bc") differ.
    framed = []
    for n, p in zip(lengths, parts):
        framed += [n, F.lit(":"), p]
    return F.sha2(F.concat(*framed), 256)


def with_top_fields(df: DataFrame, doc: str, names: list[str], keep: list[str]) -> DataFrame:
    """Select ``keep`` plus the top-level JSON fields ``names`` of ``doc`` as text columns.

    ``json_tuple`` reads each document in one pass. Because it is a generator, filters on its
    outputs stay above it, so a selective filter (say, on a document type) does not make
    the optimizer re-parse the document inside the filter. Nested values come out as compact
    JSON text, small enough to read again with ``get_json_object`` or ``from_json``.
    """
    return df.select(*keep, F.json_tuple(F.col(doc), *names).alias(*names))
