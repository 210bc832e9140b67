"""The CRM activity log, typed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sharelens.functions.dates import month_start, parse_day

CRM_COLUMNS = ["event_id", "acct_id", "date", "month", "event_type", "rep_id", "logged_at"]


def typed_events(crm_events: DataFrame, keep_null_accounts: bool = False) -> DataFrame:
    """One row per logged event with an account: day parsed, month bucketed.

    Columns are bound by name (their order in the source does not matter);
    free text and other columns are dropped. Repeated rows are kept, since every
    row counts as an event. An unparsable or impossible day fails the job,
    naming it. Events without an account are dropped unless asked for.
    """
    events = crm_events
    if not keep_null_accounts:
        events = events.where(F.col("acct_id").isNotNull())
    day = parse_day("date", "CRM event date")
    return events.select(
        F.col("event_id").cast("bigint").alias("event_id"),
        F.col("acct_id").cast("string").alias("acct_id"),
        day.alias("date"),
        month_start(day).alias("month"),
        F.col("event_type").cast("string").alias("event_type"),
        F.col("rep_id").cast("string").alias("rep_id"),
        F.col("logged_at").cast("timestamp_ntz").alias("logged_at"),
    )


# Reference SQL (DuckDB dialect) for the typed CRM events: a common table
# expression ``events``; the date string may be unpadded (2021-1-5).
TYPED_EVENTS_CTE = """
events AS (
    SELECT event_id, acct_id, CAST(strptime(date, '%Y-%m-%d') AS DATE) AS date,
           CAST(date_trunc('month', strptime(date, '%Y-%m-%d')) AS DATE) AS month,
           event_type, rep_id, logged_at
    FROM crm_events WHERE acct_id IS NOT NULL
)"""

# Reference SQL for the typed CRM events table.
TYPED_EVENTS_SQL_CTE = "WITH " + TYPED_EVENTS_CTE
CRM_INGEST_SQL = TYPED_EVENTS_SQL_CTE + """
SELECT event_id, acct_id, date, month, event_type, rep_id, logged_at FROM events"""
