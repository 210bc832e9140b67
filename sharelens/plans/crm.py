"""CRM side: monthly event counts, gap-free series and trailing features."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sharelens.operators.contracts import require_columns
from sharelens.sources.crm import TYPED_EVENTS_SQL_CTE
from sharelens.operators.timeseries import (
    fill_months, month_index, trailing_mean, trailing_weighted_sum)

CRM_OUTPUT = ["acct_id", "date", "sum_events", "lagged_sum_events", "lagged_weighted_sum_events"]
DEFAULT_EVENT_WINDOW = 3
DEFAULT_EVENT_WEIGHTS = (0.2, 0.2, 0.6)


def crm_monthly_counts(events: DataFrame) -> DataFrame:
    """Events per account and month, only months with events; every row counts."""
    return (events.groupBy("acct_id", F.col("month").alias("date"))
            .agg(F.count(F.lit(1)).alias("sum_events")))


def crm_gap_filled_counts(events: DataFrame) -> DataFrame:
    """Each account's monthly counts over its own span, zero-filled, with a month index."""
    filled = fill_months(crm_monthly_counts(events), ["acct_id"], {"sum_events": 0})
    first = F.min("date").over(Window.partitionBy("acct_id"))
    return filled.select("acct_id", "date", F.col("sum_events").cast("bigint").alias("sum_events"),
                         month_index(F.col("date"), first).alias("month_index"))


def crm_features(events: DataFrame, window: int = DEFAULT_EVENT_WINDOW,
                 weights: Sequence[float] = DEFAULT_EVENT_WEIGHTS) -> DataFrame:
    """Per account, gap-free monthly event counts with a trailing mean and weighted sum.

    ``lagged_sum_events`` is the mean over this and the ``window-1`` previous
    months; ``lagged_weighted_sum_events`` is the dot product of the last
    ``len(weights)`` months with ``weights``, oldest first. Both are null while
    their frame is not yet full.
    """
    return features_from_counts(crm_monthly_counts(events), window, weights)


def features_from_counts(counts: DataFrame, window: int = DEFAULT_EVENT_WINDOW,
                         weights: Sequence[float] = DEFAULT_EVENT_WEIGHTS) -> DataFrame:
    """CRM features from sparse (acct_id, date, sum_events) monthly counts."""
    if window < 1:
        raise ValueError(f"event window must be at least 1, got {window}")
    if not weights:
        raise ValueError("event weights must not be empty")
    filled = fill_months(counts, ["acct_id"], {"sum_events": 0})
    out = filled.select(
        "acct_id", "date", F.col("sum_events").cast("bigint").alias("sum_events"),
        trailing_mean("sum_events", window, ["acct_id"]).alias("lagged_sum_events"),
        trailing_weighted_sum("sum_events", list(weights), ["acct_id"]).alias("lagged_weighted_sum_events"))
    return require_columns(out, CRM_OUTPUT, "crm_features", "output")


# Reference SQL (DuckDB dialect); the steps continue a WITH clause defining ``events``.
CRM_COUNT_STEPS = """,
counts AS (SELECT acct_id, month AS date, COUNT(*) AS sum_events FROM events GROUP BY 1, 2),
spans AS (SELECT acct_id, min(date) AS lo, max(date) AS hi FROM counts GROUP BY 1),
series AS (
    SELECT acct_id, CAST(unnest(generate_series(lo, hi, INTERVAL 1 MONTH)) AS DATE) AS date FROM spans
),
filled AS (
    SELECT s.acct_id, s.date, CAST(COALESCE(c.sum_events, 0) AS BIGINT) AS sum_events,
           CAST(datediff('month', min(s.date) OVER (PARTITION BY s.acct_id), s.date) AS INTEGER) AS month_index
    FROM series s LEFT JOIN counts c ON c.acct_id = s.acct_id AND c.date = s.date
)"""

CRM_FEATURE_STEPS = CRM_COUNT_STEPS + """,
crm AS (
    SELECT acct_id, date, sum_events,
           CASE WHEN count(*) OVER w3 = 3 THEN avg(sum_events) OVER w3 END AS lagged_sum_events,
           0.2e0 * lag(sum_events, 2) OVER w + 0.2e0 * lag(sum_events, 1) OVER w + 0.6e0 * sum_events
               AS lagged_weighted_sum_events
    FROM filled
    WINDOW w AS (PARTITION BY acct_id ORDER BY date),
           w3 AS (PARTITION BY acct_id ORDER BY date ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)
)"""

# Reference queries over crm_events.
CRM_MONTHLY_COUNTS_SQL = TYPED_EVENTS_SQL_CTE + CRM_COUNT_STEPS + """
SELECT acct_id, date, CAST(sum_events AS BIGINT) AS sum_events FROM counts"""

CRM_GAP_FILLED_COUNTS_SQL = TYPED_EVENTS_SQL_CTE + CRM_COUNT_STEPS + """
SELECT acct_id, date, sum_events, month_index FROM filled"""

CRM_FEATURES_SQL = TYPED_EVENTS_SQL_CTE + CRM_FEATURE_STEPS + """
SELECT * FROM crm"""
