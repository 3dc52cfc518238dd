"""Time helpers. Days are UTC calendar days, derived without the session time zone."""

from __future__ import annotations

from datetime import date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_DAY = 86_400_000
EPOCH = datetime(1970, 1, 1)


def epoch_ms_to_date(ms: Column) -> Column:
    """Epoch milliseconds (long) to their UTC date; NULL beyond the range of dates."""
    return F.date_from_unix_date(F.floor(ms / F.lit(MS_PER_DAY)).try_cast("int"))


def epoch_ms(ts: datetime) -> int:
    """A naive UTC datetime as epoch milliseconds."""
    return int((ts - EPOCH) / timedelta(milliseconds=1))


def midnight(d: date | datetime) -> datetime:
    return datetime.combine(d if isinstance(d, date) and not isinstance(d, datetime) else d.date(), time())


def first_day_at_or_after(instant: datetime) -> date:
    """The first date whose midnight is at or after ``instant``."""
    d = instant.date()
    return d if instant == midnight(d) else d + timedelta(days=1)


def ntz(ts: datetime) -> Column:
    """A naive datetime as a TIMESTAMP_NTZ literal (no session-zone conversion)."""
    return F.expr(f"TIMESTAMP_NTZ'{ts.isoformat(sep=' ')}'")


def ntz_from_epoch_micros(micros: Column) -> Column:
    """Epoch microseconds to a TIMESTAMP_NTZ in UTC, independent of the session zone."""
    return ntz(EPOCH) + F.make_dt_interval(secs=micros / F.lit(1_000_000.0))


def utc_instant(text: Column) -> Column:
    """ISO-8601 text with its UTC offset applied, as a UTC TIMESTAMP_NTZ.

    Text without an offset is read as UTC, and a date without a time as its midnight.
    """
    text = F.regexp_replace(text, r"^([^:]*:[0-9]{2})($|[zZ+-])", "$1:00$2")  # times without seconds
    has_zone = text.rlike(r":.*([zZ]|[+-][0-9]{2}(:?[0-9]{2})?)$")
    zoned = F.when(has_zone, text).when(text.contains(":"), F.concat(text, F.lit("Z"))).otherwise(
        F.concat(text, F.lit("T00:00:00Z")))
    ts = F.try_to_timestamp(zoned)
    return ntz_from_epoch_micros(F.unix_micros(ts))


def local_instant(text: Column) -> Column:
    """ISO-8601 text read as TIMESTAMP_NTZ with any UTC offset dropped; NULL if unparsable."""
    return text.try_cast("timestamp_ntz")


def date_label(d: Column) -> Column:
    """A date as the text label 'YYYY-MM-DD'."""
    return F.date_format(d, "yyyy-MM-dd")


def seconds_between(start: Column, end: Column) -> Column:
    """Exact seconds from ``start`` to ``end`` (both TIMESTAMP_NTZ), as a double."""
    return F.timestamp_diff("MICROSECOND", start, end) / F.lit(1_000_000.0)
