"""Date expressions: lenient day parsing and month arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Year-month-day with or without zero padding: 2021-1-5 and 2021-01-05 parse alike.
FLEXIBLE_DAY_FORMAT = "yyyy-M-d"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def parse_day(col: Column | str, what: str = "date") -> Column:
    """Parse a year-month-day string; an unparsable, impossible or null value fails.

    The error names the offending value, so a bad export row can be found.
    """
    raw = _c(col)
    parsed = F.try_to_date(raw, FLEXIBLE_DAY_FORMAT)
    return F.when(parsed.isNotNull(), parsed).otherwise(
        F.raise_error(F.concat(F.lit(f"unparsable {what}: '"),
                               F.coalesce(raw, F.lit("<null>")), F.lit("'"))))


def month_start(col: Column | str) -> Column:
    """First day of the month of a date (a date, not a timestamp)."""
    return F.trunc(_c(col), "month")


def quarter_start(col: Column | str) -> Column:
    """First day of the calendar quarter of a date."""
    return F.trunc(_c(col), "quarter")


def months_between_months(later: Column | str, earlier: Column | str) -> Column:
    """Whole months from one month start to another (negative if reversed)."""
    a, b = _c(later), _c(earlier)
    return ((F.year(a) - F.year(b)) * 12 + (F.month(a) - F.month(b))).cast("int")
