"""Approximate summaries that stay cheap at large scale.

Distinct counts use HyperLogLog++ sketches and quantiles use the Greenwald-Khanna
summary; both merge partial states from every task, so only small sketches
cross the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sharelens.plans.market import monthly_totals, sales_calendar

# Relative standard deviation of the HyperLogLog++ estimates (1%).
DISTINCT_RSD = 0.01
# Accuracy of percentile_approx: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_distinct_accounts_per_month(cube: DataFrame, events: DataFrame) -> DataFrame:
    """Per calendar month, estimated distinct buying and contacted accounts."""
    calendar = sales_calendar(monthly_totals(cube)).select("date")
    buyers = (cube.where(F.col("acct_id").isNotNull()).groupBy("date")
              .agg(F.approx_count_distinct("acct_id", DISTINCT_RSD).alias("buying_accounts")))
    contacted = (events.groupBy(F.col("month").alias("date"))
                 .agg(F.approx_count_distinct("acct_id", DISTINCT_RSD).alias("contacted_accounts")))
    joined = calendar.join(buyers, "date", "left").join(contacted, "date", "left")
    return joined.select("date", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                                   for c in ["buying_accounts", "contacted_accounts"]])


def approx_share_quantiles(share: DataFrame) -> DataFrame:
    """Per month, approximate quartiles of focal share across accounts (n exact)."""
    q = F.percentile_approx("market_share", [0.25, 0.5, 0.75], QUANTILE_ACCURACY)
    per = (share.where(F.col("market_share").isNotNull()).groupBy("date")
           .agg(F.count(F.lit(1)).alias("n"), q.alias("_q")))
    return per.select("date", "n", *[F.col("_q")[i].alias(name) for i, name in enumerate(["q25", "q50", "q75"])])


def approx_heavy_crm_accounts(events: DataFrame, min_fraction: float = 0.01) -> DataFrame:
    """Accounts holding at least ``min_fraction`` of all CRM events, with their counts.

    Counting per account is a partially aggregated group-by, so a hot account
    costs one row per task before the shuffle; the counts are exact, which is
    within any error bound.
    """
    per_account = events.groupBy("acct_id").agg(F.count(F.lit(1)).alias("events"))
    total = events.select(F.count(F.lit(1))).scalar()
    return (per_account.where(F.col("events") >= F.lit(min_fraction) * total)
            .select("acct_id", "events", (F.col("events") / total).cast("double").alias("share")))
