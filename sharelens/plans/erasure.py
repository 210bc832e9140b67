"""Erasure of accounts that have been inactive for a year, from delivered exports and from the CRM log.

Only what identifies an account goes: its id, and the free text of its events.
Records and units stay, so that market totals do not change.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sharelens.functions.dates import month_start, parse_day
from sharelens.session import stage
from sharelens.sources.exports import (
    RECORD_DATE_FORMAT, counted_exports, decode_bodies, record_texts, spread_for_decoding, valid_records)

INACTIVE_MONTHS = 12


def delivered_accounts(exports: DataFrame) -> DataFrame:
    """``(digest, position, acct_id, date)`` of every record in ``exports``, told apart by ``digest``; malformed files fail."""
    return (decode_bodies(exports.select("digest", "file_name", "body"))
            .select("digest", F.posexplode(valid_records()).alias("position", "record"))
            .select("digest", "position", "record.acct_id", F.to_date("record.date", RECORD_DATE_FORMAT).alias("date")))


def expired_accounts(records: DataFrame, crm_events: DataFrame, months: int = INACTIVE_MONTHS) -> DataFrame:
    """``acct_id`` of accounts without a record or event in the last ``months`` months of the sales calendar, or later."""
    first_kept = records.select(F.add_months(month_start(F.max("date")), 1 - months)).scalar()
    events = crm_events.select("acct_id", parse_day("date", "CRM event date").alias("date"))
    return (records.select("acct_id", "date").union(events).where("acct_id IS NOT NULL")
            .groupBy("acct_id").agg(F.max("date").alias("last"))
            .where(F.col("last") < first_kept).select("acct_id"))


def erase_from_exports(exports: DataFrame, records: DataFrame, expired: DataFrame) -> DataFrame:
    """``exports`` with ``acct_id`` null in the records of expired accounts; bodies without any stay as they are.

    Which records those are is found from ids and positions alone. Fields keep
    their JSON types, and unknown fields are kept.
    """
    marks = (records.join(expired.withColumn("expired", F.lit(True)), "acct_id", "left")
             .groupBy("digest").agg(F.array_sort(F.collect_set(F.struct("position", F.coalesce("expired", F.lit(False)).alias("expired")))).alias("marks"))
             .where(F.exists("marks", lambda m: m["expired"])))
    found = exports.join(marks, "digest", "left")
    columns = ["file_name", "distributor", "received_at", "body"]
    erased = (record_texts(found.where("marks IS NOT NULL"))
              .withColumn("fields", F.from_json("text", "array<map<string,variant>>"))
              .withColumn("fields", F.zip_with("fields", "marks", lambda fields, mark: F.when(
                  mark["expired"], F.transform_values(fields, lambda name, value: F.when(name != "acct_id", value))).otherwise(fields)))
              .withColumn("body", F.to_json(F.array(F.to_json("fields")))))
    return found.where("marks IS NULL").select(*columns).unionByName(erased.select(*columns))


def erase_from_events(crm_events: DataFrame, expired: DataFrame) -> DataFrame:
    """The CRM log with ``acct_id`` and ``notes`` null in events of expired accounts."""
    marked = crm_events.join(expired.withColumn("_expired", F.lit(True)), "acct_id", "left")
    return marked.select(*[F.when(F.col("_expired").isNull(), F.col(c)).alias(c) if c in ("acct_id", "notes") else F.col(c)
                           for c in crm_events.columns])


def erase_expired_accounts(sales_files: DataFrame, crm_events: DataFrame,
                           months: int = INACTIVE_MONTHS) -> tuple[DataFrame, DataFrame]:
    """Every counted export and the whole CRM log without the ids of accounts inactive for ``months`` months.

    Replaced deliveries are cleaned, too, and identical rows are kept.
    """
    exports = spread_for_decoding(counted_exports(sales_files), sales_files).withColumn("digest", F.sha2("body", 256))
    records = stage(delivered_accounts(exports), "delivered-accounts")
    expired = stage(expired_accounts(records, crm_events, months), "expired-accounts")
    return erase_from_exports(exports, records, expired), erase_from_events(crm_events, expired)
