"""Merge newly arrived export files and CRM events into a stored feature table.

The stored table is a log of rows: a refresh appends the rows whose values changed, new
ones, and a mark for each that is no longer produced. The newest entry of an account and
month counts, so readers see the merged table and nothing is ever rewritten or deleted.

What depends on an arrival follows from how the features are made. A file changes the
totals of its months, and with them only two ratios in the stored rows of all accounts;
it changes more for the accounts that it names. An event changes its own account. Only
those accounts' series are computed again. A longer calendar also concerns accounts with
events in its new months; any other change of the calendar concerns everyone.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sharelens.functions.arith import safe_ratio
from sharelens.functions.dates import month_start
from sharelens.plans import market
from sharelens.plans.crm import DEFAULT_EVENT_WEIGHTS, DEFAULT_EVENT_WINDOW, crm_features
from sharelens.plans.feature_table import FEATURE_COLUMNS, join_features
from sharelens.session import stage
from sharelens.sources.exports import typed_records
from sharelens.sources.products import canonicalise
from sharelens.streaming.crm import start_crm_stream
from sharelens.streaming.sales import maintained_sales, start_delivery_stream

KEYS = ["acct_id", "date"]
MEASURES = [name for name in FEATURE_COLUMNS if name not in KEYS]
LOG_SCHEMA = ("acct_id string, date date, unit_sales bigint, all_product_unit_sales bigint, market_share double, lagged_unit_sales double, "
              "lagged_market_share double, sum_events bigint, lagged_sum_events double, lagged_weighted_sum_events double, "
              "removed boolean, refresh int")
REFRESHES_SCHEMA = "taken int, first_month date, last_month date"


def _table(spark: SparkSession, store_dir: str, name: str, schema: str) -> DataFrame:
    """A table of the store, begun empty."""
    path = os.path.join(store_dir, name)
    spark.createDataFrame([], schema).write.mode("ignore").parquet(path)
    return spark.read.schema(schema).parquet(path)


def stored_features(spark: SparkSession, store_dir: str) -> DataFrame:
    """The feature table as of the last refresh."""
    log = _table(spark, store_dir, "features", LOG_SCHEMA)
    newest = log.groupBy(*KEYS).agg(F.max_by(F.struct("removed", *MEASURES), "refresh").alias("row"))
    return newest.where("NOT row.removed").select(*KEYS, *[f"row.{name}" for name in MEASURES])


def _changed(before: DataFrame, after: DataFrame) -> DataFrame:
    """The rows of ``after`` that ``before`` lacks or holds with other values, and those it no longer has, as removed."""
    row = F.struct(*MEASURES)
    both = (before.select(*KEYS, row.alias("before")).join(after.select(*KEYS, row.alias("after")), KEYS, "full")
            .where(~F.col("before").eqNullSafe(F.col("after"))))
    return both.select(*KEYS, *[F.col("after")[name].alias(name) for name in MEASURES], F.col("after").isNull().alias("removed"))


def refresh_feature_table(spark: SparkSession, sales_source: str, crm_source: str, product_aliases: DataFrame,
                          store_dir: str, share_window: int = 3, event_window: int = DEFAULT_EVENT_WINDOW,
                          event_weights: Sequence[float] = DEFAULT_EVENT_WEIGHTS) -> None:
    """Take in what is new in the two landing folders and merge what it changes into the table in ``store_dir``.

    ``store_dir`` also keeps the decoded inputs and the progress between refreshes. A refresh without new input
    changes nothing, and one that was stopped is made up for by the next. Windows, weights and aliases must stay
    the same for a store: begin a new one to change them.
    """
    deliveries, events, progress = (os.path.join(store_dir, name) for name in ("deliveries", "events", "progress"))
    earlier = _table(spark, store_dir, "refreshes", REFRESHES_SCHEMA).orderBy(F.desc("taken")).limit(1).collect()  # one row
    taken = earlier[0]["taken"] + 1 if earlier else 0
    streams = [start_delivery_stream(spark, sales_source, deliveries, os.path.join(progress, "sales"), taken=taken),
               start_crm_stream(spark, crm_source, events, os.path.join(progress, "crm"), taken=taken)]
    for stream in streams:
        stream.awaitTermination()

    delivered, contacts = spark.read.parquet(deliveries), spark.read.parquet(events)
    files = delivered.where(F.col("taken") == taken).select("file_name").distinct()
    # All deliveries of these files: what an earlier one said may be gone now.
    touched = stage(canonicalise(typed_records(delivered.join(files, "file_name", "left_semi").select("file_name", "records"), strict=False),
                                 product_aliases, strict=False)
                    .select("acct_id", month_start("date").alias("date"), "focal").distinct(), "touched")
    cube = market.sales_cube(maintained_sales(spark, deliveries, product_aliases))
    totals = market.month_table(market.monthly_totals(cube))
    first, last = totals.agg(F.min("date"), F.max("date")).first()

    accounts = touched.where("focal").select("acct_id").union(contacts.where(F.col("taken") == taken).select("acct_id"))
    known = earlier[0] if earlier else None
    if known and known["last_month"] and last and last > known["last_month"]:
        accounts = accounts.union(contacts.where(F.col("month") > known["last_month"]).select("acct_id"))
    elif not known or known["last_month"] != last:
        accounts = None
    if not known or known["first_month"] != first:
        accounts = None
    stored = stored_features(spark, store_dir)
    if accounts is None:
        changed = _changed(stored, join_features(market.market_share(cube, share_window), crm_features(contacts, event_window, event_weights)))
    else:
        accounts = stage(accounts.distinct(), "accounts")
        of = lambda rows: rows.join(accounts, "acct_id", "left_semi")
        changed = _changed(of(stored), join_features(market.market_share(of(cube), share_window, totals),
                                                     crm_features(of(contacts), event_window, event_weights)))
        months = touched.select("date").distinct().join(totals.withColumnRenamed("all_product_unit_sales", "total"), "date", "left")
        others = stored.join(accounts, "acct_id", "left_anti").join(F.broadcast(months), "date").withColumn("total", F.coalesce("total", F.lit(0)))
        others = others.where("total <> all_product_unit_sales").withColumns({
            "all_product_unit_sales": F.col("total"), "market_share": safe_ratio(F.col("unit_sales"), F.col("total")),
            "lagged_market_share": safe_ratio(F.col("lagged_unit_sales"), F.col("total")), "removed": F.lit(False)})
        changed = changed.unionByName(others.select(*changed.columns))
    log = _table(spark, store_dir, "features", LOG_SCHEMA)
    number = log.select(F.coalesce(F.max("refresh") + 1, F.lit(0))).first()[0]
    stage(changed.withColumn("refresh", F.lit(number)), "changed").write.mode("append").parquet(os.path.join(store_dir, "features"))
    # Written last: until then these arrivals count as new.
    spark.createDataFrame([(taken, first, last)], REFRESHES_SCHEMA).write.mode("append").parquet(os.path.join(store_dir, "refreshes"))
