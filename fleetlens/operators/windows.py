"""Report look-back windows, computed once on the driver as literals.

Turning every window edge into a constant lets Catalyst fold it and push the comparison to the
scan where the column is a real one (``period_start``).
"""

from __future__ import annotations

from datetime import date, datetime, timedelta

from fleetlens.functions.timecols import epoch_ms, first_day_at_or_after, midnight
from fleetlens.params import FEED_DAYS, LAPSED_MIN_DAYS, REPORT_DAYS


def task_cutoff_ms(as_of: datetime, days: int = REPORT_DAYS) -> int:
    """Tasks count from midnight of the date of (as_of - days), in epoch ms."""
    return epoch_ms(midnight((as_of - timedelta(days=days)).date()))


def first_record_day(as_of: datetime, days: int = REPORT_DAYS) -> date:
    """Record days must be later than the date of (as_of - days)."""
    return (as_of - timedelta(days=days)).date() + timedelta(days=1)


def first_period_day(as_of: datetime, days: int = REPORT_DAYS) -> date:
    """Telemetry periods whose midnight is at or after (as_of - days)."""
    return first_day_at_or_after(as_of - timedelta(days=days))


def first_feed_day(as_of: datetime, days: int = FEED_DAYS) -> date:
    """Feed rows whose date, as midnight, is at or after (as_of - days)."""
    return first_day_at_or_after(as_of - timedelta(days=days))


def lapsed_range(as_of: datetime, low: int = LAPSED_MIN_DAYS, high: int = REPORT_DAYS) -> tuple[date, date]:
    """Dates whose midnight lies in [as_of - high days, as_of - low days]."""
    return first_day_at_or_after(as_of - timedelta(days=high)), (as_of - timedelta(days=low)).date()


def purge_cutoff(as_of: datetime, days: int = REPORT_DAYS) -> datetime:
    return as_of - timedelta(days=days)
