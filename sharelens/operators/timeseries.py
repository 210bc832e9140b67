"""Monthly series operators: gap filling and trailing windows.

Series are long tables keyed by one or more key columns and a month-start
``date``. Gap filling runs inside the key's window partition (no join and no
cross product): each sparse row emits the empty months between its
predecessor and itself, and the last row also the months up to the span's end.
The windows afterwards reuse the same partitioning by key.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def one_month() -> Column:
    """A one-month interval literal."""
    return F.expr("INTERVAL 1 MONTH")


# Longest trailing window computed from offset (lag) terms.
MAX_LAG_TERMS = 12


def month_window(keys: Sequence[str], order: str = "date") -> Window:
    return Window.partitionBy(*keys).orderBy(order)


def fill_months(sparse: DataFrame, keys: Sequence[str], measures: Mapping[str, object],
                date_col: str = "date", span_start: Column | None = None,
                span_end: Column | None = None) -> DataFrame:
    """Make each key's monthly series gap-free.

    ``sparse`` holds at most one row per key and month (month starts). The
    series of a key runs from ``span_start`` to ``span_end`` when given (a shared
    calendar), else from the key's own first to its own last month. Filled
    months take the ``measures`` fill values (e.g. 0); other columns of the
    sparse rows are not carried. Rows outside a given span are kept as they are.
    """
    # The series expand many times over their sparse input, so the partition
    # count is fixed here rather than left to adaptive coalescing, which would
    # size partitions by the small input.
    partitions = int(sparse.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sparse = sparse.repartition(partitions, *keys)
    w = month_window(keys, date_col)
    prev = F.lag(date_col).over(w)
    nxt = F.lead(date_col).over(w)
    own = F.col(date_col)
    first = own if span_start is None else F.least(own, span_start)
    last = own if span_end is None else F.greatest(own, span_end)
    start = F.coalesce(F.add_months(prev, 1), first)
    end = F.when(nxt.isNull(), last).otherwise(own)
    bounded = sparse.select(*keys, date_col, *measures.keys(),
                            start.alias("_from"), end.alias("_to"))
    filled = bounded.select(
        *keys, F.col(date_col).alias("_row_month"), *measures.keys(),
        F.explode(F.sequence("_from", "_to", one_month())).alias(date_col))
    here = F.col(date_col) == F.col("_row_month")
    return filled.select(
        *keys, date_col,
        *[F.when(here, F.col(m)).otherwise(F.lit(v)).alias(m) for m, v in measures.items()])


def trailing_mean(col: str, n: int, keys: Sequence[str], order: str = "date") -> Column:
    """Mean of ``col`` over this row and the ``n-1`` before; null until the frame is full.

    On a gap-free monthly series, rows are months.
    """
    if n < 1:
        raise ValueError(f"trailing window must be at least 1, got {n}")
    if n <= MAX_LAG_TERMS:
        # Offset windows are cheaper than a sliding aggregate frame; a null
        # term (warm-up, or a null value) makes the mean null like a short frame.
        w = month_window(keys, order)
        total = F.col(col).cast("double")
        for back in range(1, n):
            total = total + F.lag(F.col(col), back).over(w).cast("double")
        return total / F.lit(float(n))
    frame = month_window(keys, order).rowsBetween(1 - n, 0)
    return F.when(F.count(F.col(col)).over(frame) == n, F.avg(F.col(col)).over(frame))


def trailing_weighted_sum(col: str, weights: Sequence[float], keys: Sequence[str],
                          order: str = "date") -> Column:
    """Sum of ``weights[i] * col`` over the last ``len(weights)`` rows, oldest first.

    The last weight applies to the current row; weights are not normalised.
    Null until ``len(weights)`` rows exist.
    """
    k = len(weights)
    if k < 1:
        raise ValueError("weights must not be empty")
    w = month_window(keys, order)
    terms = [F.lit(float(weights[i])) * (F.lag(col, k - 1 - i).over(w) if k - 1 - i else F.col(col))
             for i in range(k)]
    total = terms[0]
    for term in terms[1:]:
        total = total + term
    return total.cast("double")


def month_index(date_col: Column, origin: Column) -> Column:
    """Whole months from ``origin`` to ``date_col`` (both month starts)."""
    return ((F.year(date_col) - F.year(origin)) * 12 + F.month(date_col) - F.month(origin)).cast("int")
