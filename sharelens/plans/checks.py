"""Checks of the job's own outputs: stage column contracts and feature invariants."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sharelens.operators.contracts import ContractError, contract_rows
from sharelens.operators.timeseries import trailing_weighted_sum
from sharelens.plans import crm as crm_plans
from sharelens.plans import market

STAGE_CONTRACTS = [
    ("monthly_totals", "input", market.SALES_STAGE_INPUT),
    ("monthly_totals", "output", market.TOTALS_OUTPUT),
    ("market_share", "input", market.SALES_STAGE_INPUT),
    ("market_share", "output", market.SHARE_OUTPUT),
    ("crm_features", "output", crm_plans.CRM_OUTPUT),
]


def stage_column_contracts(spark: SparkSession, stages: dict[tuple[str, str], DataFrame],
                           fail: bool = True) -> DataFrame:
    """One row per required (stage, side, column) with whether the stage table has it.

    ``stages`` maps (stage, side) to the stage's actual table; only schemas are
    read. With ``fail`` the first missing column raises, naming stage and column.
    """
    rows = []
    for stage, side, names in STAGE_CONTRACTS:
        rows += contract_rows(stages[(stage, side)], names, stage, side)
    if fail:
        for stage, side, name, present in rows:
            if not present:
                raise ContractError(f"stage {stage}: column {name} not found in {side}")
    return spark.createDataFrame(rows, "stage string, side string, column_name string, present boolean")


def feature_invariants(cube: DataFrame, events: DataFrame, share: DataFrame, crm: DataFrame) -> DataFrame:
    """Violation counts of laws the feature outputs must keep (all 0 when correct).

    ``cube`` is the sales cube: the calendar and the focal units to keep come from it.
    """
    share_keys = (share.groupBy("acct_id", "date").count().where(F.col("count") > 1)
                  .agg(F.count(F.lit(1)).alias("v")).select(F.lit("share_keys_unique").alias("check_name"), "v"))
    months = market.sales_calendar(market.monthly_totals(cube)).select(F.count("*")).scalar()
    share_complete = (share.groupBy("acct_id").agg(F.count_distinct("date").alias("m"))
                      .where(F.col("m") < months).agg(F.count(F.lit(1)).alias("v"))
                      .select(F.lit("share_series_complete").alias("check_name"), "v"))
    span = F.months_between(F.max("date"), F.min("date")) + 1
    crm_gaps = (crm.groupBy("acct_id").agg(F.count(F.lit(1)).alias("n"), span.alias("span"))
                .where(F.col("n") != F.col("span")).agg(F.count(F.lit(1)).alias("v"))
                .select(F.lit("crm_series_gap_free").alias("check_name"), "v"))
    kept = (crm.groupBy("acct_id").agg(F.sum("sum_events").alias("a"))
            .join(events.groupBy("acct_id").agg(F.count(F.lit(1)).alias("b")), "acct_id", "full_outer")
            .where(~F.coalesce(F.col("a"), F.lit(0)).eqNullSafe(F.coalesce(F.col("b"), F.lit(0))))
            .agg(F.count(F.lit(1)).alias("v")).select(F.lit("crm_sums_kept").alias("check_name"), "v"))
    focal = (cube.where(F.col("focal") & F.col("acct_id").isNotNull()).groupBy("date")
             .agg(F.coalesce(F.sum("unit_sales"), F.lit(0)).alias("b")))
    units = (share.groupBy("date").agg(F.sum("unit_sales").alias("a"))
             .join(focal, "date", "full_outer")
             .where(F.coalesce(F.col("a"), F.lit(0)) != F.coalesce(F.col("b"), F.lit(0)))
             .agg(F.count(F.lit(1)).alias("v")).select(F.lit("share_units_kept").alias("check_name"), "v"))
    third = 1.0 / 3.0
    alt = trailing_weighted_sum("sum_events", [third, third, third], ["acct_id"])
    mean = F.col("lagged_sum_events")
    differs = (F.col("_alt").isNull() != mean.isNull()) | (
        F.abs(F.col("_alt") - mean) > F.lit(1e-9) * F.greatest(F.abs(mean), F.lit(1e-300)))
    weights = (crm.withColumn("_alt", alt).where(differs).agg(F.count(F.lit(1)).alias("v"))
               .select(F.lit("weights_match_mean").alias("check_name"), "v"))
    checks = share_keys.unionByName(share_complete).unionByName(crm_gaps).unionByName(kept) \
        .unionByName(units).unionByName(weights)
    return checks.select("check_name", F.col("v").cast("bigint").alias("violations"))


