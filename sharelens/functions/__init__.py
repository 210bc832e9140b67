"""Column expressions shared by the jobs; all evaluate inside the JVM."""

from sharelens.functions.text import normalise_kind, strip_unicode_space
from sharelens.functions.dates import (
    month_start, months_between_months, parse_day, quarter_start)
from sharelens.functions.arith import compat_ratio, safe_ratio

__all__ = [
    "normalise_kind", "strip_unicode_space", "month_start", "months_between_months",
    "parse_day", "quarter_start", "compat_ratio", "safe_ratio",
]
