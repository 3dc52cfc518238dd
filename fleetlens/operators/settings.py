"""Changes in the stored configuration of instances, setting by setting."""

from __future__ import annotations

import json
from collections.abc import Iterator
from decimal import MAX_EMAX, MIN_EMIN, Context, Decimal

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CHANGES = "id long, url_id long, created timestamp_ntz, path array<string>, change string, old_value string, new_value string"


def number(text: str) -> Decimal:
    """A JSON number without trailing zeros, so that 1, 1.0 and 10e-1 are the same."""
    value = Decimal(text).normalize(Context(prec=len(text), Emax=MAX_EMAX, Emin=MIN_EMIN))
    return value or Decimal(0)


def canonical(value: object) -> str:
    """JSON text of a parsed value; equal values give equal texts."""
    if isinstance(value, dict):
        return "{" + ",".join(f"{canonical(k)}:{canonical(v)}" for k, v in sorted(value.items())) + "}"
    if isinstance(value, list):
        return "[" + ",".join(map(canonical, value)) + "]"
    if isinstance(value, Decimal):
        return format(value, "f") if -20 < value.adjusted() < 20 else str(value)
    # A lone half of a surrogate pair cannot be stored; it becomes a question mark.
    return json.dumps(value, ensure_ascii=False).encode("utf-8", "replace").decode()


def refuse(constant: str) -> None:
    """NaN and Infinity are no JSON."""
    raise ValueError(constant)


def settings_body(doc: str | None) -> str | None:
    """The settings of a stored document as canonical text; None unless they are an object."""
    try:
        parsed = json.loads(doc or "", parse_int=number, parse_float=number, parse_constant=refuse)
        app = parsed.get("app_settings") if isinstance(parsed, dict) else None
        body = parsed.get("settings") if isinstance(parsed, dict) and (app is None or app is False) else app
        return canonical(body) if isinstance(body, dict) else None
    except (ValueError, RecursionError):  # not JSON, or nested beyond any settings document
        return None


def members(body: str) -> dict[tuple[str, ...], str]:
    """Each setting's path and value: members at any depth that are not themselves objects with members."""
    found, open_ = {}, [((), json.loads(body, parse_int=number, parse_float=number))]
    while open_:
        path, value = open_.pop()
        for key, member in value.items():
            if isinstance(member, dict) and member:
                open_.append((path + (key,), member))
            else:
                found[path + (key,)] = canonical(member)
    return found


def _bodies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        bodies = pa.array([settings_body(d.as_py()) for d in batch.column("doc")], pa.string())
        yield batch.set_column(batch.schema.get_field_index("doc"), "body", bodies)


def _differences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        at, rows = [], []
        for i, (old, new) in enumerate(zip(batch.column("old"), batch.column("body"))):
            before, after = members(old.as_py()), members(new.as_py())
            for path in before.keys() | after.keys():
                a, b = before.get(path), after.get(path)
                if a != b:
                    at.append(i)
                    rows.append((list(path), "added" if a is None else "removed" if b is None else "changed", a, b))
        if rows:
            kept = batch.select(["id", "url_id", "created"]).take(pa.array(at))
            types = [pa.list_(pa.string()), pa.string(), pa.string(), pa.string()]
            yield pa.RecordBatch.from_arrays(
                kept.columns + [pa.array(c, t) for c, t in zip(zip(*rows), types)],
                ["id", "url_id", "created", "path", "change", "old_value", "new_value"])


def settings_changes(snapshots: DataFrame) -> DataFrame:
    """What changed in each instance's settings from one settings snapshot to the next.

    One row per snapshot and differing setting: its path of keys, 'added', 'removed' or
    'changed', and both values as JSON text (NULL where the setting is absent). Values are
    compared as parsed, and arrays as a whole. Snapshots without a date or without an object as
    settings are passed over, and an instance's first snapshot gives no rows.

    Settings nest to any depth, so they are compared in Python, and only where they differ at all.
    Neighbours are found per instance and month, then between the ends of successive months.
    """
    rows = snapshots.where((F.col("doctype") == "settings") & F.col("created").isNotNull()).select(
        "id", "url_id", "created", "doc").mapInArrow(_bodies, "id long, url_id long, created timestamp_ntz, body string")
    rows = rows.where(F.col("body").isNotNull()).withColumn("month", F.trunc(F.to_date("created"), "month"))
    in_month = Window.partitionBy("url_id", "month").orderBy("created", "id")
    within = rows.withColumn("old", F.lag("body").over(in_month))
    entry = F.struct("created", "id", "body")
    monthly = rows.groupBy("url_id", "month").agg(F.min(entry).alias("first"), F.max(entry).alias("last"))
    between = monthly.select(
        "url_id", "first.*", F.lag("last.body").over(Window.partitionBy("url_id").orderBy("month")).alias("old"))
    columns = ["id", "url_id", "created", "body", "old"]
    pairs = within.select(*columns).union(between.select(*columns)).where(F.col("old") != F.col("body"))
    return pairs.mapInArrow(_differences, CHANGES)
