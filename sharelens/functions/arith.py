"""Ratios with explicit zero handling (ANSI division would fail on zero)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def safe_ratio(num: Column, den: Column) -> Column:
    """num / den as a double, null when den is 0 or either side is null."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def compat_ratio(num: Column, den: Column) -> Column:
    """num / den as the legacy float arithmetic gave it.

    A zero denominator gives signed infinity for a non-zero numerator and null
    (not NaN) for 0 / 0; a null side gives null.
    """
    n, d = num.cast("double"), den.cast("double")
    return (F.when(n.isNull() | d.isNull(), F.lit(None).cast("double"))
            .when(d != 0, n / d)
            .when(n > 0, F.lit(float("inf")))
            .when(n < 0, F.lit(float("-inf")))
            .otherwise(F.lit(None).cast("double")))
