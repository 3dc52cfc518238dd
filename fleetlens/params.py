"""Default parameters shared by the reports."""

from datetime import datetime

# Reference instant of the reports; every "now" in a report is this explicit value.
DEFAULT_AS_OF = datetime(2024, 4, 30, 12, 0, 0)

# Name prefix of the stored (materialized) reports.
DEFAULT_PREFIX = "fleetmon_"

# Look-back windows, in days.
REPORT_DAYS = 60
FEED_DAYS = 90
LAPSED_MIN_DAYS = 30
