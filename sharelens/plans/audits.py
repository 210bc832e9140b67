"""Data-quality reports on the export files, the sales records and the CRM log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sharelens.functions.dates import month_start, months_between_months
from sharelens.functions.text import normalise_kind
from sharelens.plans.market import calendar_bounds
from sharelens.sources.exports import (
    counted_exports, decode_bodies, file_listing, latest_deliveries, spread_for_decoding, whole_units)
from sharelens.sources.crm import TYPED_EVENTS_CTE, TYPED_EVENTS_SQL_CTE
from sharelens.sources.products import canonicalise
from sharelens.sources.sales import CLEAN_SALES_SQL_CTE
from sharelens.session import stage

# The sales month a file is named for: ``.../sales-YYYY-MM-01.json``.
FILE_MONTH_PATTERN = r"sales-(\d{4}-\d{2})-\d{2}\.json$"


def named_month(file_name: Column) -> Column:
    """First day of the month named in an export file name."""
    return F.try_to_date(F.concat(F.regexp_extract(file_name, FILE_MONTH_PATTERN, 1), F.lit("-01")), "yyyy-MM-dd")


def sales_file_listing(sales_files: DataFrame) -> DataFrame:
    """Counted export names with their valid delivery time, delivery count and distinct bodies."""
    return file_listing(sales_files).select(
        "file_name", "distributor", "received_at", "deliveries", "distinct_bodies")


def _count_where(records: Column, predicate) -> Column:
    return F.size(F.filter(records, predicate)).cast("bigint")


def sales_file_audit(sales_files: DataFrame) -> DataFrame:
    """Per counted file at its valid delivery: status and counts of suspicious records.

    Works on each body's record array in place (no explode, no shuffle beyond
    picking the latest delivery); a malformed body is reported, not fatal.
    """
    files = decode_bodies(spread_for_decoding(latest_deliveries(sales_files).select("file_name", "body"), sales_files))
    records = F.col("records")
    file_month = named_month(F.col("file_name"))

    def rec_month(r):
        return month_start(F.try_to_date(r["date"], "yyyy-MM-dd"))

    counts = {
        "records": F.size(records).cast("bigint"),
        "zero_unit_records": _count_where(records, lambda r: whole_units(r["unit_sales"]) == 0),
        "null_account_records": _count_where(records, lambda r: r["acct_id"].isNull()),
        "late_records": _count_where(records, lambda r: F.try_to_timestamp(
            r["created_at"], F.lit("yyyy-MM-dd HH:mm:ss")).cast("timestamp_ntz") >= F.add_months(rec_month(r), 1)),
        "off_month_records": _count_where(records, lambda r: ~rec_month(r).eqNullSafe(file_month)),
    }
    ok = records.isNotNull()
    return files.select(
        "file_name",
        F.when(ok, F.lit("ok")).otherwise(F.lit("malformed")).alias("status"),
        *[F.when(ok, expr).alias(name) for name, expr in counts.items()])


def redelivered_file_changes(sales_files: DataFrame) -> DataFrame:
    """Files delivered with at least two different bodies: first versus latest delivery.

    Such files are found from body digests alone (a small, size-checked set),
    and only their deliveries are decoded.
    """
    counted = counted_exports(sales_files)
    changed = (counted.groupBy("file_name", F.sha2("body", 256).alias("_digest")).agg(F.lit(1).alias("_one"))
               .groupBy("file_name").agg(F.count(F.lit(1)).alias("_bodies"))
               .where(F.col("_bodies") >= 2).select("file_name"))
    deliveries = decode_bodies(spread_for_decoding(counted.join(stage(changed, "changed"), "file_name", "left_semi"),
                                                   sales_files))
    records = F.col("records")
    per_delivery = deliveries.select(
        "file_name", "received_at",
        F.when(records.isNotNull(), F.size(records)).cast("bigint").alias("_records"),
        F.when(records.isNotNull(), F.aggregate(
            records, F.lit(0).cast("bigint"),
            lambda acc, r: acc + F.coalesce(whole_units(r["unit_sales"]), F.lit(0)))).alias("_units"))
    first = F.struct("received_at", "_records", "_units")
    summary = per_delivery.groupBy("file_name").agg(
        F.min_by(first, "received_at").alias("_first"),
        F.max_by(first, "received_at").alias("_latest"))
    return summary.select(
        "file_name",
        F.col("_first.received_at").alias("first_received_at"),
        F.col("_latest.received_at").alias("latest_received_at"),
        F.col("_first._records").alias("records_first"),
        F.col("_first._units").alias("units_first"),
        F.col("_latest._records").alias("records_latest"),
        F.col("_latest._units").alias("units_latest"))


def late_file_deliveries(sales_files: DataFrame, late_after_days: int = 15) -> DataFrame:
    """Per distributor: files, late files, worst and lower-median delay of first deliveries.

    The delay is whole days from the first day of the month after the file's
    named month to its earliest delivery.
    """
    first = (counted_exports(sales_files).groupBy("file_name")
             .agg(F.min("received_at").alias("first_received_at"),
                  F.min_by("distributor", "received_at").alias("distributor")))
    delays = first.select(
        "distributor",
        F.datediff(F.to_date("first_received_at"), F.add_months(named_month(F.col("file_name")), 1))
        .alias("days_after"))
    return delays.groupBy("distributor").agg(
        F.count(F.lit(1)).alias("files"),
        F.count(F.when(F.col("days_after") > late_after_days, True)).alias("late_files"),
        F.max("days_after").cast("int").alias("max_days_after"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY days_after)").cast("int").alias("median_days_after"))


def product_name_mapping(raw_records: DataFrame, product_aliases: DataFrame) -> DataFrame:
    """Every raw spelling with its canonical product (or null), record count and units."""
    spellings = raw_records.groupBy("raw_product_name").agg(
        F.count(F.lit(1)).alias("records"), F.sum("unit_sales").cast("bigint").alias("unit_sales"))
    mapped = canonicalise(spellings, product_aliases, strict=False)
    return mapped.select("raw_product_name", "product_name", "records", "unit_sales")


def unmapped_product_names(raw_records: DataFrame, product_aliases: DataFrame) -> DataFrame:
    """Spellings (and null) the alias map cannot resolve, with counts and the first file."""
    spellings = raw_records.groupBy("raw_product_name").agg(
        F.count(F.lit(1)).alias("records"), F.min("file_name").alias("first_file"))
    mapped = canonicalise(spellings, product_aliases, strict=False)
    return mapped.where(F.col("product_name").isNull()).select("raw_product_name", "records", "first_file")


def duplicate_sales_keys(sales: DataFrame) -> DataFrame:
    """(account, product, month) keys sold in several records, with units and files."""
    per_file = (sales.where(F.col("acct_id").isNotNull())
                .groupBy("acct_id", "product_name", month_start("date").alias("date"), "file_name")
                .agg(F.count(F.lit(1)).alias("_records"), F.sum("unit_sales").alias("_units")))
    return (per_file.groupBy("acct_id", "product_name", "date")
            .agg(F.sum("_records").cast("bigint").alias("records"),
                 F.sum("_units").cast("bigint").alias("unit_sales"),
                 F.count("file_name").cast("bigint").alias("distinct_files"))
            .where(F.col("records") > 1))


def repeated_sales_records(sales: DataFrame) -> DataFrame:
    """Records identical in every cleaned field (file ignored) that occur at least twice."""
    keys = ["acct_id", "product_name", "date", "unit_sales", "created_at"]
    return (sales.groupBy(*keys).agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") >= 2))


def late_sales_records(sales: DataFrame) -> DataFrame:
    """Per sales month: all records and units, and those created after the month ended."""
    month = month_start("date")
    next_month = F.add_months(month, 1)
    late = F.col("created_at") >= next_month.cast("timestamp_ntz")
    return (sales.select(month.alias("date"), "unit_sales", late.alias("_late"),
                         F.datediff(F.to_date("created_at"), next_month).alias("_days"))
            .groupBy("date")
            .agg(F.count(F.lit(1)).alias("records"),
                 F.sum("unit_sales").cast("bigint").alias("unit_sales"),
                 F.count(F.when(F.col("_late"), True)).alias("late_records"),
                 F.coalesce(F.sum(F.when(F.col("_late"), F.col("unit_sales"))), F.lit(0)).cast("bigint")
                 .alias("late_units"),
                 F.max(F.when(F.col("_late"), F.col("_days"))).cast("int").alias("max_days_late")))


def late_crm_events(events: DataFrame, late_after_days: int = 7) -> DataFrame:
    """Per event month: events, events logged more than ``late_after_days`` late, their accounts."""
    late = F.datediff(F.to_date("logged_at"), F.col("date")) > late_after_days
    per_account = (events.select(F.col("month").alias("date"), "acct_id", late.alias("_late"))
                   .groupBy("date", "acct_id")
                   .agg(F.count(F.lit(1)).alias("_events"),
                        F.count(F.when(F.col("_late"), True)).alias("_late_events")))
    return per_account.groupBy("date").agg(
        F.sum("_events").cast("bigint").alias("events"),
        F.sum("_late_events").cast("bigint").alias("late_events"),
        F.count(F.when(F.col("_late_events") > 0, True)).alias("late_accounts"))


def stray_crm_dates(events: DataFrame, totals: DataFrame) -> DataFrame:
    """CRM events dated outside the sales calendar, with how many months outside."""
    lo, hi = calendar_bounds(totals)
    outside = (F.col("month") < lo) | (F.col("month") > hi)
    distance = F.when(F.col("month") < lo, months_between_months(lo, F.col("month"))).otherwise(
        months_between_months(F.col("month"), hi))
    return events.where(outside).select("event_id", "acct_id", "date", "logged_at",
                                        distance.cast("int").alias("months_outside"))


def null_account_activity(cube: DataFrame, null_account_events: DataFrame, calendar: DataFrame) -> DataFrame:
    """Per calendar month: sales records and units and CRM events that carry no account."""
    ownerless_sales = (cube.where(F.col("acct_id").isNull()).groupBy("date")
                       .agg(F.sum("records").alias("sales_records"),
                            F.sum("unit_sales").cast("bigint").alias("sales_units")))
    ownerless_events = (null_account_events.where(F.col("acct_id").isNull())
                        .groupBy(F.col("month").alias("date"))
                        .agg(F.count(F.lit(1)).alias("crm_events")))
    joined = (calendar.select("date").join(ownerless_sales, "date", "left")
              .join(ownerless_events, "date", "left"))
    return joined.select("date", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                                   for c in ["sales_records", "sales_units", "crm_events"]])


def crm_event_type_mix(events: DataFrame) -> DataFrame:
    """Events per account, month and normalised kind (trimmed, lower-cased; null is a kind)."""
    return (events.groupBy("acct_id", F.col("month").alias("date"),
                           normalise_kind("event_type").alias("event_type"))
            .agg(F.count(F.lit(1)).alias("events")))



# Reference SQL (DuckDB dialect) for the reports above.
_COUNTED = "(SELECT * FROM sales_files WHERE ends_with(file_name, '.json'))"
_RECORD_TYPE = ('[{"acct_id":"VARCHAR","product_name":"VARCHAR","date":"VARCHAR",'
                '"unit_sales":"BIGINT","created_at":"VARCHAR"}]')

SALES_FILE_LISTING_SQL = f"""
SELECT file_name, arg_max(distributor, received_at) AS distributor, max(received_at) AS received_at,
       COUNT(*) AS deliveries, COUNT(DISTINCT body) AS distinct_bodies
FROM {_COUNTED} GROUP BY file_name"""

SALES_RECORDS_RAW_SQL = CLEAN_SALES_SQL_CTE + """
SELECT file_name, acct_id, raw_product_name, date, unit_sales, created_at FROM sales"""

PRODUCT_NAME_MAPPING_SQL = CLEAN_SALES_SQL_CTE + """
SELECT raw_product_name, any_value(product_name) AS product_name, COUNT(*) AS records,
       CAST(SUM(unit_sales) AS BIGINT) AS unit_sales
FROM sales GROUP BY raw_product_name"""

UNMAPPED_PRODUCT_NAMES_SQL = CLEAN_SALES_SQL_CTE + """
SELECT raw_product_name, COUNT(*) AS records, min(file_name) AS first_file
FROM sales WHERE product_name IS NULL GROUP BY raw_product_name"""

SALES_FILE_AUDIT_SQL = f"""
WITH latest AS (
    SELECT file_name, body FROM (
        SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY received_at DESC) AS rn FROM {_COUNTED})
    WHERE rn = 1
),
recs AS (
    SELECT file_name, unnest(from_json(json_extract_string(body, '$[0]'), '{_RECORD_TYPE}'), recursive := true)
    FROM latest
),
counts AS (
    SELECT file_name, COUNT(*) AS records,
           COUNT(*) FILTER (WHERE unit_sales = 0) AS zero_unit_records,
           COUNT(*) FILTER (WHERE acct_id IS NULL) AS null_account_records,
           COUNT(*) FILTER (WHERE CAST(created_at AS TIMESTAMP)
                            >= date_trunc('month', CAST(date AS DATE)) + INTERVAL 1 MONTH) AS late_records,
           COUNT(*) FILTER (WHERE strftime(CAST(date AS DATE), '%Y-%m')
                            <> regexp_extract(file_name, 'sales-(\\d{{4}}-\\d{{2}})-\\d{{2}}\\.json$', 1))
               AS off_month_records
    FROM recs GROUP BY file_name
)
SELECT l.file_name, 'ok' AS status, COALESCE(c.records, 0) AS records,
       COALESCE(c.zero_unit_records, 0) AS zero_unit_records,
       COALESCE(c.null_account_records, 0) AS null_account_records,
       COALESCE(c.late_records, 0) AS late_records, COALESCE(c.off_month_records, 0) AS off_month_records
FROM latest l LEFT JOIN counts c ON c.file_name = l.file_name"""

REDELIVERED_FILE_CHANGES_SQL = f"""
WITH d AS (
    SELECT file_name, received_at, body,
           json_array_length(json_extract_string(body, '$[0]')) AS n,
           CAST(COALESCE(list_sum(list_transform(from_json(json_extract_string(body, '$[0]'), '{_RECORD_TYPE}'),
                                                 lambda r: r.unit_sales)), 0) AS BIGINT) AS u
    FROM {_COUNTED}
)
SELECT file_name, min(received_at) AS first_received_at, max(received_at) AS latest_received_at,
       CAST(arg_min(n, received_at) AS BIGINT) AS records_first, arg_min(u, received_at) AS units_first,
       CAST(arg_max(n, received_at) AS BIGINT) AS records_latest, arg_max(u, received_at) AS units_latest
FROM d GROUP BY file_name HAVING COUNT(DISTINCT body) >= 2"""

LATE_FILE_DELIVERIES_SQL = f"""
WITH f AS (
    SELECT file_name, arg_min(distributor, received_at) AS distributor, min(received_at) AS first_at
    FROM {_COUNTED} GROUP BY file_name
),
d AS (
    SELECT distributor, CAST(datediff('day',
        CAST(regexp_extract(file_name, 'sales-(\\d{{4}}-\\d{{2}})-\\d{{2}}\\.json$', 1) || '-01' AS DATE)
            + INTERVAL 1 MONTH, CAST(first_at AS DATE)) AS INTEGER) AS days_after
    FROM f
)
SELECT distributor, COUNT(*) AS files, COUNT(*) FILTER (WHERE days_after > 15) AS late_files,
       max(days_after) AS max_days_after,
       CAST(quantile_disc(days_after, 0.5) AS INTEGER) AS median_days_after
FROM d GROUP BY distributor"""

DUPLICATE_SALES_KEYS_SQL = CLEAN_SALES_SQL_CTE + """
SELECT acct_id, product_name, CAST(date_trunc('month', date) AS DATE) AS date, COUNT(*) AS records,
       CAST(SUM(unit_sales) AS BIGINT) AS unit_sales, COUNT(DISTINCT file_name) AS distinct_files
FROM sales WHERE acct_id IS NOT NULL GROUP BY 1, 2, 3 HAVING COUNT(*) > 1"""

REPEATED_SALES_RECORDS_SQL = CLEAN_SALES_SQL_CTE + """
SELECT acct_id, product_name, date, unit_sales, created_at, COUNT(*) AS copies
FROM sales GROUP BY ALL HAVING COUNT(*) >= 2"""

LATE_SALES_RECORDS_SQL = CLEAN_SALES_SQL_CTE + """,
m AS (SELECT *, CAST(date_trunc('month', date) + INTERVAL 1 MONTH AS DATE) AS nxt FROM sales)
SELECT CAST(date_trunc('month', date) AS DATE) AS date, COUNT(*) AS records,
       CAST(SUM(unit_sales) AS BIGINT) AS unit_sales,
       COUNT(*) FILTER (WHERE created_at >= nxt) AS late_records,
       CAST(COALESCE(SUM(unit_sales) FILTER (WHERE created_at >= nxt), 0) AS BIGINT) AS late_units,
       CAST(max(datediff('day', nxt, CAST(created_at AS DATE))) FILTER (WHERE created_at >= nxt) AS INTEGER)
           AS max_days_late
FROM m GROUP BY 1"""

LATE_CRM_EVENTS_SQL = TYPED_EVENTS_SQL_CTE + """
SELECT month AS date, COUNT(*) AS events,
       COUNT(*) FILTER (WHERE datediff('day', date, CAST(logged_at AS DATE)) > 7) AS late_events,
       COUNT(DISTINCT acct_id) FILTER (WHERE datediff('day', date, CAST(logged_at AS DATE)) > 7) AS late_accounts
FROM events GROUP BY month"""

STRAY_CRM_DATES_SQL = CLEAN_SALES_SQL_CTE + ",\n" + TYPED_EVENTS_CTE + """,
b AS (SELECT CAST(date_trunc('month', min(date)) AS DATE) AS lo, CAST(date_trunc('month', max(date)) AS DATE) AS hi
      FROM sales)
SELECT event_id, acct_id, date, logged_at,
       CAST(CASE WHEN month < lo THEN datediff('month', month, lo) ELSE datediff('month', hi, month) END AS INTEGER)
           AS months_outside
FROM events, b WHERE month < lo OR month > hi"""

NULL_ACCOUNT_ACTIVITY_SQL = CLEAN_SALES_SQL_CTE + """,
b AS (SELECT CAST(date_trunc('month', min(date)) AS DATE) AS lo, CAST(date_trunc('month', max(date)) AS DATE) AS hi
      FROM sales),
cal AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 MONTH)) AS DATE) AS date FROM b),
s AS (SELECT CAST(date_trunc('month', date) AS DATE) AS date, COUNT(*) AS n, SUM(unit_sales) AS u
      FROM sales WHERE acct_id IS NULL GROUP BY 1),
c AS (SELECT CAST(date_trunc('month', strptime(date, '%Y-%m-%d')) AS DATE) AS date, COUNT(*) AS n
      FROM crm_events WHERE acct_id IS NULL GROUP BY 1)
SELECT cal.date, CAST(COALESCE(s.n, 0) AS BIGINT) AS sales_records, CAST(COALESCE(s.u, 0) AS BIGINT) AS sales_units,
       CAST(COALESCE(c.n, 0) AS BIGINT) AS crm_events
FROM cal LEFT JOIN s ON s.date = cal.date LEFT JOIN c ON c.date = cal.date"""

CRM_EVENT_TYPE_MIX_SQL = TYPED_EVENTS_SQL_CTE + """
SELECT acct_id, month AS date,
       lower(regexp_replace(event_type, '^[\\s\\p{Z}\\x{0B}\\x{85}]+|[\\s\\p{Z}\\x{0B}\\x{85}]+$', '', 'g'))
           AS event_type,
       COUNT(*) AS events
FROM events GROUP BY 1, 2, 3"""
