"""Default financial year and report date for the entry points."""

from datetime import date

FIRST_DAY = date(2025, 7, 1)
MID_YEAR = date(2026, 1, 1)
REPORT_DATE = date(2026, 6, 15)
LAST_DAY = date(2026, 6, 30)
