"""Live monthly CRM counts that close each month after a lateness allowance.

Event time is the event day. The watermark trails the latest event day by the
allowance; a month's count is emitted once, when the watermark passes the end
of the month, and events for a month that has already closed are dropped.

Calendar months have no fixed length, so they are expressed as session windows
with a per-event gap reaching to the end of the event's month: all
events of an account's month merge into one session ending at the month's end,
and sessions never cross into the next month. Spark keeps the open months in
its state store, so counts are exactly once across restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sharelens.sources.crm import typed_events
from sharelens.streaming.crm import CRM_EVENTS_SCHEMA
from sharelens.streaming.landing import append_to, landed

DEFAULT_ALLOWANCE_DAYS = 10


def monthly_closing_counts(raw_events: DataFrame, allowance_days: int = DEFAULT_ALLOWANCE_DAYS) -> DataFrame:
    """Streaming counts per account and month, emitted when the month closes (append mode)."""
    events = typed_events(raw_events).withColumn("event_ts", F.col("date").cast("timestamp"))
    month_end = F.add_months(F.col("month"), 1).cast("timestamp")
    # The session of an event reaches to one second before the month's end, so
    # a session never touches the first instant of the next month.
    seconds = F.unix_timestamp(month_end) - F.unix_timestamp("event_ts") - 1
    gap = F.concat(seconds.cast("string"), F.lit(" seconds"))
    counts = (events.withWatermark("event_ts", f"{allowance_days} days")
              .groupBy("acct_id", F.session_window("event_ts", gap).alias("_w"))
              .agg(F.count(F.lit(1)).alias("sum_events")))
    return counts.select("acct_id", F.trunc(F.col("_w.start").cast("date"), "month").alias("date"),
                         "sum_events", F.col("_w.end").alias("closes_at"))


def start_windowed_counts(spark: SparkSession, source_dir: str, output_dir: str, checkpoint_location: str,
                          allowance_days: int = DEFAULT_ALLOWANCE_DAYS, files_per_trigger: int | None = None,
                          available_now: bool = True) -> StreamingQuery:
    """Append closed monthly counts from CRM files landing in ``source_dir`` to a Parquet table."""
    events = landed(spark, source_dir, CRM_EVENTS_SCHEMA, files_per_trigger)
    return append_to(monthly_closing_counts(events, allowance_days), output_dir, checkpoint_location, available_now)
