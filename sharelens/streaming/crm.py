"""Keep CRM monthly counts and CRM features current from the activity log as a stream.

The stream appends the account and month of each event. Counts and features are
taken from that narrow table, so an event logged late, even months late or before
the account's first month, updates its month and every trailing value behind it.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sharelens.plans.crm import crm_monthly_counts
from sharelens.sources.crm import typed_events
from sharelens.streaming.landing import append_to, landed

CRM_EVENTS_SCHEMA = ("event_id bigint, acct_id string, date string, event_type string, rep_id string, "
                     "logged_at timestamp_ntz, notes string")


def start_crm_stream(spark: SparkSession, source_dir: str, events_dir: str, checkpoint_location: str,
                     files_per_trigger: int | None = None, available_now: bool = True, taken: int = 0) -> StreamingQuery:
    """Append account and month of the CRM events landing as Parquet in ``source_dir`` to ``events_dir``.

    ``taken`` is noted beside each, for readers to tell new events by.
    An event day that can't be read stops the stream, naming it.
    """
    events = typed_events(landed(spark, source_dir, CRM_EVENTS_SCHEMA, files_per_trigger))
    return append_to(events.select("acct_id", "month", F.lit(taken).alias("taken")), events_dir, checkpoint_location, available_now)


def write_monthly_counts(spark: SparkSession, events_dir: str, counts_dir: str) -> None:
    """Write the events per account and month so far to the new folder ``counts_dir``."""
    crm_monthly_counts(spark.read.parquet(events_dir)).write.parquet(counts_dir)
