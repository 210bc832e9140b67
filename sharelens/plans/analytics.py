"""Analyses built on the market-share and CRM feature tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sharelens.functions.arith import safe_ratio
from sharelens.functions.dates import month_start, months_between_months, quarter_start
from sharelens.operators.timeseries import fill_months, month_window, trailing_mean
from sharelens.plans.crm import CRM_FEATURE_STEPS
from sharelens.plans.market import (
    MARKET_SHARE_STEPS, calendar_bounds, month_table, monthly_totals, sales_calendar)
from sharelens.sources.crm import TYPED_EVENTS_CTE, TYPED_EVENTS_SQL_CTE
from sharelens.sources.sales import CLEAN_SALES_SQL_CTE
from sharelens.session import stage


def _finite(col: Column) -> Column:
    return col.isNotNull() & ~F.isnan(col) & (F.abs(col) != F.lit(float("inf")))


def pearson(x: Column, y: Column) -> Column:
    """Pearson correlation as an aggregate; null when either variance is 0 or n < 2."""
    return F.try_divide(F.covar_samp(x, y), F.stddev_samp(x) * F.stddev_samp(y))


def ols_slope(y: Column, x: Column) -> Column:
    """Least-squares slope of y on x as an aggregate; null when x does not vary."""
    return F.try_divide(F.covar_pop(x, y), F.var_pop(x))


def ols_intercept(y: Column, x: Column) -> Column:
    """Least-squares intercept of y on x as an aggregate; null when x does not vary."""
    return F.avg(y) - ols_slope(y, x) * F.avg(x)


# ---------------------------------------------------------------- sales cube views

def account_product_month_units(cube: DataFrame) -> DataFrame:
    """Sparse cube: records and units per account (null is a group), product and month."""
    return cube.select("acct_id", "product_name", "date", F.col("records").cast("bigint"), "unit_sales")


def product_market_share(cube: DataFrame) -> DataFrame:
    """Every product's market share for each account that ever bought it, over the calendar."""
    totals = monthly_totals(cube)
    lo, hi = calendar_bounds(totals)
    cells = (cube.where(F.col("acct_id").isNotNull())
             .groupBy("product_name", "acct_id", "date")
             .agg(F.coalesce(F.sum("unit_sales"), F.lit(0)).cast("bigint").alias("unit_sales")))
    grid = fill_months(cells, ["product_name", "acct_id"], {"unit_sales": 0}, span_start=lo, span_end=hi)
    joined = grid.join(month_table(totals), "date", "left").withColumn(
        "all_product_unit_sales", F.coalesce("all_product_unit_sales", F.lit(0)).cast("bigint"))
    return joined.select("product_name", "acct_id", "date", "unit_sales", "all_product_unit_sales",
                         safe_ratio(F.col("unit_sales"), F.col("all_product_unit_sales")).alias("market_share"))


def distributor_monthly_units(sales: DataFrame) -> DataFrame:
    """Per distributor and record month: records, units, focal units and buying accounts."""
    per_account = (sales.groupBy("distributor", month_start("date").alias("date"), "acct_id")
                   .agg(F.count(F.lit(1)).alias("_records"),
                        F.sum("unit_sales").alias("_units"),
                        F.sum(F.when(F.col("focal"), F.col("unit_sales")).otherwise(0)).alias("_focal")))
    return per_account.groupBy("distributor", "date").agg(
        F.sum("_records").cast("bigint").alias("records"),
        F.sum("_units").cast("bigint").alias("unit_sales"),
        F.sum("_focal").cast("bigint").alias("focal_units"),
        F.count("acct_id").cast("bigint").alias("accounts"))


def product_units_rollup(cube: DataFrame) -> DataFrame:
    """Units, records and distinct accounts by product and year, per product and in total."""
    per_account = (cube.groupBy("product_name", F.year("date").alias("year"), "acct_id")
                   .agg(F.sum("unit_sales").alias("_units"), F.sum("records").alias("_records")))
    rolled = per_account.rollup("product_name", "year").agg(
        F.sum("_units").cast("bigint").alias("unit_sales"),
        F.sum("_records").cast("bigint").alias("records"),
        F.count_distinct("acct_id").cast("bigint").alias("accounts"),
        F.grouping_id().alias("_level"))
    level = (F.when(F.col("_level") == 0, "product_year").when(F.col("_level") == 1, "product")
             .otherwise("total"))
    return rolled.select(level.alias("level"), "product_name", F.col("year").cast("int"),
                         "unit_sales", "records", "accounts")


def market_concentration(cube: DataFrame) -> DataFrame:
    """Per calendar month: focal units, buying accounts, Herfindahl index and top account share."""
    totals = monthly_totals(cube)
    per_account = (cube.where(F.col("focal") & F.col("acct_id").isNotNull())
                   .groupBy("date", "acct_id").agg(F.sum("unit_sales").alias("_u")))
    per_month = per_account.groupBy("date").agg(
        F.sum("_u").cast("bigint").alias("focal_units"),
        F.count(F.when(F.col("_u") > 0, True)).alias("buying_accounts"),
        F.sum(F.col("_u").cast("double") * F.col("_u")).alias("_sq"),
        F.max("_u").alias("_top"))
    calendar = sales_calendar(totals).select("date")
    joined = calendar.join(per_month, "date", "left")
    total = F.coalesce("focal_units", F.lit(0)).cast("bigint")
    return joined.select(
        "date", total.alias("focal_units"),
        F.coalesce("buying_accounts", F.lit(0)).cast("bigint").alias("buying_accounts"),
        F.when(total > 0, F.col("_sq") / (total.cast("double") * total)).alias("hhi"),
        F.when(total > 0, F.col("_top") / total.cast("double")).alias("top_account_share"))


def monthly_overview(cube: DataFrame, events: DataFrame) -> DataFrame:
    """One row per calendar month: market size, focal share, buyers, CRM volume, contacted accounts."""
    totals = monthly_totals(cube)
    calendar = sales_calendar(totals).select("date")
    per_account = (cube.groupBy("date", "acct_id")
                   .agg(F.sum(F.when(F.col("focal"), F.col("unit_sales")).otherwise(0)).alias("_focal")))
    sales_side = per_account.groupBy("date").agg(
        F.sum("_focal").cast("bigint").alias("focal_units"),
        F.count("acct_id").cast("bigint").alias("buying_accounts"))
    crm_side = (events.groupBy(F.col("month").alias("date"), "acct_id").agg(F.count(F.lit(1)).alias("_n"))
                .groupBy("date").agg(F.sum("_n").cast("bigint").alias("events"),
                                     F.count(F.lit(1)).cast("bigint").alias("contacted_accounts")))
    joined = (calendar.join(totals, "date", "left").join(sales_side, "date", "left")
              .join(crm_side, "date", "left"))
    zero = {c: F.coalesce(c, F.lit(0)).cast("bigint") for c in
            ["all_product_unit_sales", "focal_units", "buying_accounts", "events", "contacted_accounts"]}
    return joined.select(
        "date", zero["all_product_unit_sales"].alias("total_units"), zero["focal_units"].alias("focal_units"),
        safe_ratio(zero["focal_units"], zero["all_product_unit_sales"]).alias("focal_market_share"),
        zero["buying_accounts"].alias("buying_accounts"), zero["events"].alias("events"),
        zero["contacted_accounts"].alias("contacted_accounts"))


def seasonal_index(cube: DataFrame) -> DataFrame:
    """Each calendar month-of-year's mean market total against the mean over all calendar months."""
    totals = monthly_totals(cube)
    calendar = sales_calendar(totals).select("date")
    series = calendar.join(totals, "date", "left").select(
        "date", F.coalesce("all_product_unit_sales", F.lit(0)).alias("total"))
    overall = series.select(F.avg("total")).scalar()
    return (series.groupBy(F.month("date").cast("int").alias("month_of_year"))
            .agg(F.count(F.lit(1)).alias("months"), F.avg("total").alias("mean_total"))
            .select("month_of_year", "months", "mean_total",
                    F.try_divide(F.col("mean_total"), overall).alias("seasonal_index")))


# ---------------------------------------------------------------- market-share views

def top_accounts_by_share(share: DataFrame, k: int = 10) -> DataFrame:
    """Per month, the ``k`` accounts with the highest focal share (ties by account id)."""
    order = Window.partitionBy("date").orderBy(F.col("market_share").desc(), F.col("acct_id").asc())
    ranked = (share.where(F.col("market_share").isNotNull())
              .withColumn("position", F.row_number().over(order))
              .where(F.col("position") <= k))
    return ranked.select("date", F.col("position").cast("int"), "acct_id", "unit_sales", "market_share")


def account_month_rank(share: DataFrame) -> DataFrame:
    """Rank of each focal account within its month by focal units (ties share a rank).

    The rank is computed on the month's histogram of unit values (small: one
    row per distinct value) and joined back, so no task holds a whole month.
    """
    histogram = share.groupBy("date", "unit_sales").agg(F.count(F.lit(1)).alias("_n"))
    higher_first = Window.partitionBy("date").orderBy(F.col("unit_sales").desc())
    everything = Window.partitionBy("date")
    ranks = histogram.select(
        "date", "unit_sales",
        (F.sum("_n").over(higher_first.rowsBetween(Window.unboundedPreceding, -1))).alias("_above"),
        F.sum("_n").over(everything).alias("accounts"))
    ranks = ranks.select("date", "unit_sales",
                         (F.coalesce("_above", F.lit(0)) + 1).cast("int").alias("unit_rank"),
                         F.col("accounts").cast("bigint").alias("accounts"))
    # Most accounts sell 0 in most months, so (month, 0) is a hot key: the
    # histogram side is broadcast (after a size check) instead of shuffled.
    joined = (share.select("acct_id", "date", "unit_sales")
              .join(stage(ranks), ["date", "unit_sales"]))
    pct = F.when(F.col("accounts") > 1, (F.col("unit_rank") - 1) / (F.col("accounts") - 1)).otherwise(0.0)
    return joined.select("acct_id", "date", "unit_sales", "unit_rank", pct.cast("double").alias("percent_rank"),
                         "accounts")


def share_month_over_month(share: DataFrame) -> DataFrame:
    """Share change against the previous calendar month and the next month's units."""
    w = month_window(["acct_id"])
    prev = F.lag("market_share").over(w)
    return share.select("acct_id", "date", "market_share", prev.alias("previous_share"),
                        (F.col("market_share") - prev).alias("share_change"),
                        F.lead("unit_sales").over(w).alias("next_unit_sales"))


def focal_account_lifecycle(share: DataFrame) -> DataFrame:
    """Per focal account: first and last positive month, active months, total units."""
    positive = F.col("unit_sales") > 0
    return share.groupBy("acct_id").agg(
        F.min(F.when(positive, F.col("date"))).alias("first_month"),
        F.max(F.when(positive, F.col("date"))).alias("last_month"),
        F.count(F.when(positive, True)).alias("active_months"),
        F.sum("unit_sales").cast("bigint").alias("total_units")).withColumn(
        "zero_only", F.col("total_units") == 0)


def quarterly_market_share(share: DataFrame) -> DataFrame:
    """Focal share per account and calendar quarter from the monthly rows."""
    return (share.groupBy("acct_id", quarter_start("date").alias("quarter_start"))
            .agg(F.sum("unit_sales").cast("bigint").alias("unit_sales"),
                 F.sum("all_product_unit_sales").cast("bigint").alias("all_product_unit_sales"),
                 F.count(F.lit(1)).cast("int").alias("months"))
            .select("acct_id", "quarter_start", "unit_sales", "all_product_unit_sales",
                    safe_ratio(F.col("unit_sales"), F.col("all_product_unit_sales")).alias("market_share"),
                    "months"))


def cumulative_focal_units(share: DataFrame) -> DataFrame:
    """Running focal units, running market totals and the cumulative share per account."""
    running = month_window(["acct_id"]).rowsBetween(Window.unboundedPreceding, 0)
    units = F.sum("unit_sales").over(running).cast("bigint")
    total = F.sum("all_product_unit_sales").over(running).cast("bigint")
    return (share.select("acct_id", "date", units.alias("cumulative_units"), total.alias("cumulative_total"))
            .withColumn("cumulative_share", safe_ratio(F.col("cumulative_units"), F.col("cumulative_total"))))


def share_trend_slope(share: DataFrame, calendar: DataFrame) -> DataFrame:
    """Per focal account, the least-squares line of market share against the month index."""
    rows = share.where(F.col("market_share").isNotNull()).join(month_table(calendar), "date")
    y, x = F.col("market_share"), F.col("month_index").cast("double")
    fit = rows.groupBy("acct_id").agg(
        F.count(F.lit(1)).alias("points"),
        ols_slope(y, x).alias("slope"),
        ols_intercept(y, x).alias("intercept"))
    valid = F.col("points") >= 2
    return fit.select("acct_id", "points", *[F.when(valid, F.col(c)).alias(c) for c in ["slope", "intercept"]])


def trailing_share_windows(grid: DataFrame, windows: Sequence[int] = (1, 3, 6, 12)) -> DataFrame:
    """Trailing units and share for several window lengths from one pass over the series."""
    total = F.col("all_product_unit_sales")
    means = grid.select("acct_id", "date", "all_product_unit_sales",
                        *[trailing_mean("unit_sales", n, ["acct_id"]).alias(f"_m{n}") for n in windows])
    variants = [F.struct(F.lit(n).cast("int").alias("window_months"),
                         F.col(f"_m{n}").alias("lagged_unit_sales"),
                         safe_ratio(F.col(f"_m{n}"), total).alias("lagged_market_share"))
                for n in windows]
    return (means.select("acct_id", "date", F.explode(F.array(*variants)).alias("_v"))
            .select("acct_id", "date", "_v.window_months", "_v.lagged_unit_sales", "_v.lagged_market_share"))


def focal_churn_events(share: DataFrame, gap_months: int = 3) -> DataFrame:
    """Months with focal units followed by ``gap_months`` calendar months without any."""
    w = month_window(["acct_id"])
    following = w.rowsBetween(1, gap_months)
    later = w.rowsBetween(1, Window.unboundedFollowing)
    flagged = share.select(
        "acct_id", "date", "unit_sales",
        F.count(F.lit(1)).over(following).alias("_ahead"),
        F.max("unit_sales").over(following).alias("_ahead_max"),
        F.min(F.when(F.col("unit_sales") > 0, F.col("date"))).over(later).alias("returned_month"))
    return flagged.where((F.col("unit_sales") > 0) & (F.col("_ahead") == gap_months)
                         & (F.col("_ahead_max") == 0)).select(
        "acct_id", "date", F.col("unit_sales").alias("last_units"), "returned_month")


def share_anomalies(share: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Account-months whose share lies ``threshold`` standard deviations from the account's mean."""
    rows = share.where(F.col("market_share").isNotNull())
    whole = Window.partitionBy("acct_id")
    stats = rows.select("acct_id", "date", "market_share",
                        F.avg("market_share").over(whole).alias("_mean"),
                        F.stddev_samp("market_share").over(whole).alias("_sd"),
                        F.count(F.lit(1)).over(whole).alias("_n"))
    z = (F.col("market_share") - F.col("_mean")) / F.col("_sd")
    return (stats.where((F.col("_n") >= 3) & (F.col("_sd") > 0))
            .select("acct_id", "date", "market_share", z.alias("z_score"))
            .where(F.abs(F.col("z_score")) >= threshold))


# ---------------------------------------------------------------- CRM and joins

def crm_account_span(events: DataFrame) -> DataFrame:
    """Per CRM account: first and last event month, span, active months and events."""
    monthly = events.groupBy("acct_id", "month").agg(F.count(F.lit(1)).alias("_n"))
    per = monthly.groupBy("acct_id").agg(
        F.min("month").alias("first_month"), F.max("month").alias("last_month"),
        F.count(F.lit(1)).alias("active_months"), F.sum("_n").cast("bigint").alias("events"))
    return per.select("acct_id", "first_month", "last_month",
                      (months_between_months(F.col("last_month"), F.col("first_month")) + 1)
                      .cast("int").alias("span_months"), "active_months", "events")


def accounts_without_crm(share: DataFrame, events: DataFrame) -> DataFrame:
    """Focal accounts never contacted through CRM, with their focal volume."""
    volume = share.groupBy("acct_id").agg(
        F.sum("unit_sales").cast("bigint").alias("total_units"),
        F.count(F.when(F.col("unit_sales") > 0, True)).alias("active_months"))
    contacted = events.select("acct_id").distinct()
    return volume.join(contacted, "acct_id", "left_anti")


def crm_accounts_without_sales(events: DataFrame, sales: DataFrame) -> DataFrame:
    """CRM accounts that occur in no sales record: prospects."""
    per = events.groupBy("acct_id").agg(
        F.count(F.lit(1)).alias("events"), F.min("month").alias("first_month"),
        F.max("month").alias("last_month"))
    buyers = sales.where(F.col("acct_id").isNotNull()).select("acct_id").distinct()
    return per.join(buyers, "acct_id", "left_anti")


def feature_coverage(share: DataFrame, crm: DataFrame) -> DataFrame:
    """Per month: keys only on the share side, only on the CRM side, and on both."""
    left = share.select("acct_id", "date", F.lit(True).alias("_s"))
    right = crm.select("acct_id", "date", F.lit(True).alias("_c"))
    both = left.join(right, ["acct_id", "date"], "full_outer")
    s, c = F.coalesce("_s", F.lit(False)), F.coalesce("_c", F.lit(False))
    return both.groupBy("date").agg(
        F.count(F.when(s & ~c, True)).alias("share_only"),
        F.count(F.when(c & ~s, True)).alias("crm_only"),
        F.count(F.when(s & c, True)).alias("both"))


def crm_to_first_sale_lag(events: DataFrame, share: DataFrame) -> DataFrame:
    """Months from an account's first CRM contact to its first positive focal purchase."""
    first_crm = events.groupBy("acct_id").agg(F.min("month").alias("first_crm_month"))
    first_sale = (share.where(F.col("unit_sales") > 0).groupBy("acct_id")
                  .agg(F.min("date").alias("first_sale_month")))
    return first_crm.join(first_sale, "acct_id").select(
        "acct_id", "first_crm_month", "first_sale_month",
        months_between_months(F.col("first_sale_month"), F.col("first_crm_month")).alias("lag_months"))


def months_since_last_crm_event(features: DataFrame, crm: DataFrame) -> DataFrame:
    """Recency of CRM contact and events to date, beside each feature-table row."""
    running = month_window(["acct_id"]).rowsBetween(Window.unboundedPreceding, 0)
    last_active = F.max(F.when(F.col("sum_events") > 0, F.col("date"))).over(running)
    recency = crm.select(
        "acct_id", "date",
        months_between_months(F.col("date"), last_active).alias("months_since_event"),
        F.sum("sum_events").over(running).cast("bigint").alias("events_to_date"))
    return features.select("acct_id", "date").join(recency, ["acct_id", "date"])


def crm_sales_correlation(features: DataFrame) -> DataFrame:
    """Pearson correlation of share and CRM columns over the feature table (finite pairs)."""
    pairs = [("market_share", "lagged_weighted_sum_events"), ("market_share", "sum_events"),
             ("lagged_market_share", "lagged_sum_events")]
    aggs = []
    for i, (a, b) in enumerate(pairs):
        ok = _finite(F.col(a).cast("double")) & _finite(F.col(b).cast("double"))
        aggs += [F.count(F.when(ok, True)).alias(f"_n{i}"),
                 pearson(F.when(ok, F.col(a).cast("double")), F.when(ok, F.col(b).cast("double"))).alias(f"_r{i}")]
    one = features.agg(*aggs)
    rows = [F.struct(F.lit(a).alias("share_column"), F.lit(b).alias("crm_column"),
                     F.col(f"_n{i}").alias("n"),
                     F.when(F.col(f"_n{i}") >= 2, F.col(f"_r{i}")).alias("correlation"))
            for i, (a, b) in enumerate(pairs)]
    return one.select(F.explode(F.array(*rows)).alias("_p")).select("_p.*")


def account_crm_correlation(features: DataFrame) -> DataFrame:
    """Per account, Pearson correlation of monthly focal units with monthly CRM events."""
    r = pearson(F.col("unit_sales").cast("double"), F.col("sum_events").cast("double"))
    per = features.groupBy("acct_id").agg(F.count(F.lit(1)).alias("months"), r.alias("_r"))
    return per.select("acct_id", "months",
                      F.when(F.col("months") >= 3, F.col("_r")).alias("correlation"))


def crm_share_regression(features: DataFrame) -> DataFrame:
    """Least-squares fit of market share on weighted recent CRM activity."""
    y, x = F.col("market_share").cast("double"), F.col("lagged_weighted_sum_events").cast("double")
    rows = features.where(_finite(y) & _finite(x))
    fit = rows.agg(F.count(F.lit(1)).alias("n"), ols_intercept(y, x).alias("intercept"),
                   ols_slope(y, x).alias("slope"),
                   F.try_divide(F.covar_pop(x, y) * F.covar_pop(x, y), F.var_pop(x) * F.var_pop(y))
                   .alias("r_squared"))
    valid = F.col("n") >= 2
    return fit.select(*[F.when(valid, F.col(c)).alias(c) for c in ["intercept", "slope", "r_squared"]], "n")


def exponential_activity_score(filled: DataFrame, alpha: float = 0.5) -> DataFrame:
    """score = alpha * events + (1 - alpha) * previous score, from the first month's count.

    The recurrence is folded once over each account's history, which is bounded
    by its span of months.
    """
    if not 0 < alpha <= 1:
        raise ValueError(f"alpha must be in (0, 1], got {alpha}")
    months = filled.groupBy("acct_id").agg(F.array_sort(F.collect_list(F.struct("date", "sum_events"))).alias("months"))

    def scored(done: Column, month: Column) -> Column:
        events, before = month["sum_events"].cast("double"), F.get(done, F.size(done) - 1)["score"]
        score = F.coalesce(F.lit(alpha) * events + F.lit(1 - alpha) * before, events)
        return F.concat(done, F.array(F.struct(month["date"].alias("date"), month["sum_events"].alias("sum_events"),
                                               score.alias("score"))))

    none = F.array().cast("array<struct<date:date,sum_events:bigint,score:double>>")
    return months.select("acct_id", F.inline(F.aggregate("months", none, scored)))


# Reference SQL (DuckDB dialect) for the analyses above. ``_S`` defines the
# clean sales and the market-share steps (totals, calendar, grid, share),
# ``_E`` the typed CRM events and the CRM feature steps (counts, filled, crm).
_S = CLEAN_SALES_SQL_CTE + MARKET_SHARE_STEPS
_SE = CLEAN_SALES_SQL_CTE + ",\n" + TYPED_EVENTS_CTE + MARKET_SHARE_STEPS + CRM_FEATURE_STEPS
_FEATURES = """,
features AS (
    SELECT share.*, crm.sum_events, crm.lagged_sum_events, crm.lagged_weighted_sum_events
    FROM share JOIN crm ON crm.acct_id = share.acct_id AND crm.date = share.date
)"""

ACCOUNT_PRODUCT_MONTH_UNITS_SQL = CLEAN_SALES_SQL_CTE + """
SELECT acct_id, product_name, CAST(date_trunc('month', date) AS DATE) AS date, COUNT(*) AS records,
       CAST(SUM(unit_sales) AS BIGINT) AS unit_sales
FROM sales GROUP BY 1, 2, 3"""

PRODUCT_MARKET_SHARE_SQL = _S + """,
pu AS (SELECT product_name, acct_id, CAST(date_trunc('month', date) AS DATE) AS date, SUM(unit_sales) AS u
       FROM sales WHERE acct_id IS NOT NULL GROUP BY 1, 2, 3),
pa AS (SELECT DISTINCT product_name, acct_id FROM pu)
SELECT pa.product_name, pa.acct_id, c.date, CAST(COALESCE(pu.u, 0) AS BIGINT) AS unit_sales,
       CAST(COALESCE(t.total, 0) AS BIGINT) AS all_product_unit_sales,
       CASE WHEN COALESCE(t.total, 0) <> 0 THEN COALESCE(pu.u, 0) / t.total END AS market_share
FROM pa CROSS JOIN calendar c
LEFT JOIN pu ON pu.product_name = pa.product_name AND pu.acct_id = pa.acct_id AND pu.date = c.date
LEFT JOIN totals t ON t.date = c.date"""

DISTRIBUTOR_MONTHLY_UNITS_SQL = CLEAN_SALES_SQL_CTE + """
SELECT distributor, CAST(date_trunc('month', date) AS DATE) AS date, COUNT(*) AS records,
       CAST(SUM(unit_sales) AS BIGINT) AS unit_sales,
       CAST(COALESCE(SUM(unit_sales) FILTER (WHERE focal), 0) AS BIGINT) AS focal_units,
       COUNT(DISTINCT acct_id) AS accounts
FROM sales GROUP BY 1, 2"""

PRODUCT_UNITS_ROLLUP_SQL = CLEAN_SALES_SQL_CTE + """
SELECT CASE grouping(product_name, year(date)) WHEN 0 THEN 'product_year' WHEN 1 THEN 'product' ELSE 'total' END
           AS level,
       product_name, CAST(year(date) AS INTEGER) AS year, CAST(SUM(unit_sales) AS BIGINT) AS unit_sales,
       COUNT(*) AS records, COUNT(DISTINCT acct_id) AS accounts
FROM sales GROUP BY ROLLUP (product_name, year(date))"""

MARKET_CONCENTRATION_SQL = _S + """,
pa AS (SELECT date, acct_id, SUM(unit_sales) AS u FROM
       (SELECT CAST(date_trunc('month', date) AS DATE) AS date, acct_id, unit_sales FROM sales
        WHERE focal AND acct_id IS NOT NULL) GROUP BY 1, 2),
pm AS (SELECT date, SUM(u) AS f, COUNT(*) FILTER (WHERE u > 0) AS b, SUM(CAST(u AS DOUBLE) * u) AS sq, max(u) AS top
       FROM pa GROUP BY date)
SELECT c.date, CAST(COALESCE(pm.f, 0) AS BIGINT) AS focal_units, CAST(COALESCE(pm.b, 0) AS BIGINT) AS buying_accounts,
       CASE WHEN pm.f > 0 THEN pm.sq / (CAST(pm.f AS DOUBLE) * pm.f) END AS hhi,
       CASE WHEN pm.f > 0 THEN pm.top / CAST(pm.f AS DOUBLE) END AS top_account_share
FROM calendar c LEFT JOIN pm ON pm.date = c.date"""

MONTHLY_OVERVIEW_SQL = CLEAN_SALES_SQL_CTE + ",\n" + TYPED_EVENTS_CTE + MARKET_SHARE_STEPS + """,
sm AS (SELECT CAST(date_trunc('month', date) AS DATE) AS date,
              SUM(unit_sales) FILTER (WHERE focal) AS f, COUNT(DISTINCT acct_id) AS b
       FROM sales GROUP BY 1),
em AS (SELECT month AS date, COUNT(*) AS e, COUNT(DISTINCT acct_id) AS a FROM events GROUP BY 1)
SELECT c.date, CAST(COALESCE(t.total, 0) AS BIGINT) AS total_units, CAST(COALESCE(sm.f, 0) AS BIGINT) AS focal_units,
       CASE WHEN COALESCE(t.total, 0) <> 0 THEN COALESCE(sm.f, 0) / t.total END AS focal_market_share,
       CAST(COALESCE(sm.b, 0) AS BIGINT) AS buying_accounts, CAST(COALESCE(em.e, 0) AS BIGINT) AS events,
       CAST(COALESCE(em.a, 0) AS BIGINT) AS contacted_accounts
FROM calendar c LEFT JOIN totals t ON t.date = c.date LEFT JOIN sm ON sm.date = c.date
LEFT JOIN em ON em.date = c.date"""

SEASONAL_INDEX_SQL = _S + """,
ser AS (SELECT c.date, COALESCE(t.total, 0) AS total FROM calendar c LEFT JOIN totals t ON t.date = c.date)
SELECT CAST(month(date) AS INTEGER) AS month_of_year, COUNT(*) AS months, avg(total) AS mean_total,
       avg(total) / (SELECT avg(total) FROM ser) AS seasonal_index
FROM ser GROUP BY 1"""

TOP_ACCOUNTS_BY_SHARE_SQL = _S + """
SELECT date, CAST(position AS INTEGER) AS position, acct_id, unit_sales, market_share FROM (
    SELECT *, row_number() OVER (PARTITION BY date ORDER BY market_share DESC, acct_id ASC) AS position
    FROM share WHERE market_share IS NOT NULL)
WHERE position <= 10"""

ACCOUNT_MONTH_RANK_SQL = _S + """
SELECT acct_id, date, unit_sales,
       CAST(rank() OVER (PARTITION BY date ORDER BY unit_sales DESC) AS INTEGER) AS unit_rank,
       CASE WHEN COUNT(*) OVER (PARTITION BY date) > 1
            THEN (rank() OVER (PARTITION BY date ORDER BY unit_sales DESC) - 1)
                 / CAST(COUNT(*) OVER (PARTITION BY date) - 1 AS DOUBLE) ELSE 0.0 END AS percent_rank,
       COUNT(*) OVER (PARTITION BY date) AS accounts
FROM share"""

SHARE_MONTH_OVER_MONTH_SQL = _S + """
SELECT acct_id, date, market_share, lag(market_share) OVER w AS previous_share,
       market_share - lag(market_share) OVER w AS share_change, lead(unit_sales) OVER w AS next_unit_sales
FROM share WINDOW w AS (PARTITION BY acct_id ORDER BY date)"""

FOCAL_ACCOUNT_LIFECYCLE_SQL = _S + """
SELECT acct_id, min(date) FILTER (WHERE unit_sales > 0) AS first_month,
       max(date) FILTER (WHERE unit_sales > 0) AS last_month,
       COUNT(*) FILTER (WHERE unit_sales > 0) AS active_months, CAST(SUM(unit_sales) AS BIGINT) AS total_units,
       SUM(unit_sales) = 0 AS zero_only
FROM share GROUP BY acct_id"""

QUARTERLY_MARKET_SHARE_SQL = _S + """
SELECT acct_id, CAST(date_trunc('quarter', date) AS DATE) AS quarter_start, CAST(SUM(unit_sales) AS BIGINT) AS unit_sales,
       CAST(SUM(all_product_unit_sales) AS BIGINT) AS all_product_unit_sales,
       CASE WHEN SUM(all_product_unit_sales) <> 0 THEN SUM(unit_sales) / SUM(all_product_unit_sales) END
           AS market_share,
       CAST(COUNT(*) AS INTEGER) AS months
FROM share GROUP BY 1, 2"""

CUMULATIVE_FOCAL_UNITS_SQL = _S + """,
cu AS (SELECT acct_id, date, CAST(SUM(unit_sales) OVER w AS BIGINT) AS cumulative_units,
              CAST(SUM(all_product_unit_sales) OVER w AS BIGINT) AS cumulative_total
       FROM share WINDOW w AS (PARTITION BY acct_id ORDER BY date ROWS UNBOUNDED PRECEDING))
SELECT *, CASE WHEN cumulative_total <> 0 THEN cumulative_units / cumulative_total END AS cumulative_share FROM cu"""

SHARE_TREND_SLOPE_SQL = _S + """
SELECT s.acct_id, COUNT(*) AS points,
       CASE WHEN COUNT(*) >= 2 THEN regr_slope(market_share, datediff('month', (SELECT min(date) FROM calendar), s.date)) END
           AS slope,
       CASE WHEN COUNT(*) >= 2 THEN regr_intercept(market_share, datediff('month', (SELECT min(date) FROM calendar), s.date))
       END AS intercept
FROM share s WHERE market_share IS NOT NULL GROUP BY s.acct_id"""

TRAILING_SHARE_WINDOWS_SQL = _S + """,
t AS (""" + "\n    UNION ALL\n".join(
    f"""    SELECT acct_id, date, all_product_unit_sales, {n} AS window_months,
           CASE WHEN count(*) OVER w = {n} THEN avg(unit_sales) OVER w END AS lagged
    FROM grid WINDOW w AS (PARTITION BY acct_id ORDER BY date ROWS BETWEEN {n - 1} PRECEDING AND CURRENT ROW)"""
    for n in (1, 3, 6, 12)) + """)
SELECT acct_id, date, CAST(window_months AS INTEGER) AS window_months, lagged AS lagged_unit_sales,
       CASE WHEN all_product_unit_sales <> 0 THEN lagged / all_product_unit_sales END AS lagged_market_share
FROM t"""

FOCAL_CHURN_EVENTS_SQL = _S + """,
f AS (SELECT acct_id, date, unit_sales,
             COUNT(*) OVER (PARTITION BY acct_id ORDER BY date ROWS BETWEEN 1 FOLLOWING AND 3 FOLLOWING) AS ahead,
             max(unit_sales) OVER (PARTITION BY acct_id ORDER BY date ROWS BETWEEN 1 FOLLOWING AND 3 FOLLOWING)
                 AS ahead_max,
             min(CASE WHEN unit_sales > 0 THEN date END)
                 OVER (PARTITION BY acct_id ORDER BY date ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)
                 AS returned_month
      FROM share)
SELECT acct_id, date, unit_sales AS last_units, returned_month FROM f
WHERE unit_sales > 0 AND ahead = 3 AND ahead_max = 0"""

SHARE_ANOMALIES_SQL = _S + """,
st AS (SELECT acct_id, date, market_share, avg(market_share) OVER a AS m, stddev_samp(market_share) OVER a AS sd,
              COUNT(*) OVER a AS n
       FROM share WHERE market_share IS NOT NULL WINDOW a AS (PARTITION BY acct_id))
SELECT acct_id, date, market_share, (market_share - m) / sd AS z_score FROM st
WHERE n >= 3 AND sd > 0 AND abs((market_share - m) / sd) >= 3"""

CRM_ACCOUNT_SPAN_SQL = TYPED_EVENTS_SQL_CTE + """
SELECT acct_id, min(month) AS first_month, max(month) AS last_month,
       CAST(datediff('month', min(month), max(month)) + 1 AS INTEGER) AS span_months,
       COUNT(DISTINCT month) AS active_months, COUNT(*) AS events
FROM events GROUP BY acct_id"""

ACCOUNTS_WITHOUT_CRM_SQL = CLEAN_SALES_SQL_CTE + ",\n" + TYPED_EVENTS_CTE + MARKET_SHARE_STEPS + """
SELECT acct_id, CAST(SUM(unit_sales) AS BIGINT) AS total_units, COUNT(*) FILTER (WHERE unit_sales > 0) AS active_months
FROM share WHERE acct_id NOT IN (SELECT acct_id FROM events) GROUP BY acct_id"""

CRM_ACCOUNTS_WITHOUT_SALES_SQL = CLEAN_SALES_SQL_CTE + ",\n" + TYPED_EVENTS_CTE + """
SELECT acct_id, COUNT(*) AS events, min(month) AS first_month, max(month) AS last_month
FROM events WHERE acct_id NOT IN (SELECT acct_id FROM sales WHERE acct_id IS NOT NULL) GROUP BY acct_id"""

FEATURE_COVERAGE_SQL = _SE + """
SELECT COALESCE(s.date, c.date) AS date,
       COUNT(*) FILTER (WHERE c.acct_id IS NULL) AS share_only,
       COUNT(*) FILTER (WHERE s.acct_id IS NULL) AS crm_only,
       COUNT(*) FILTER (WHERE s.acct_id IS NOT NULL AND c.acct_id IS NOT NULL) AS both
FROM share s FULL OUTER JOIN crm c ON s.acct_id = c.acct_id AND s.date = c.date GROUP BY 1"""

CRM_TO_FIRST_SALE_LAG_SQL = _SE + """,
fc AS (SELECT acct_id, min(month) AS first_crm_month FROM events GROUP BY 1),
fs AS (SELECT acct_id, min(date) AS first_sale_month FROM share WHERE unit_sales > 0 GROUP BY 1)
SELECT fc.acct_id, first_crm_month, first_sale_month,
       CAST(datediff('month', first_crm_month, first_sale_month) AS INTEGER) AS lag_months
FROM fc JOIN fs ON fs.acct_id = fc.acct_id"""

MONTHS_SINCE_LAST_CRM_EVENT_SQL = _SE + _FEATURES + """,
r AS (SELECT acct_id, date,
             CAST(datediff('month', max(CASE WHEN sum_events > 0 THEN date END) OVER w, date) AS INTEGER)
                 AS months_since_event,
             CAST(SUM(sum_events) OVER w AS BIGINT) AS events_to_date
      FROM crm WINDOW w AS (PARTITION BY acct_id ORDER BY date ROWS UNBOUNDED PRECEDING))
SELECT r.* FROM features f JOIN r ON r.acct_id = f.acct_id AND r.date = f.date"""

CRM_SALES_CORRELATION_SQL = _SE + _FEATURES + """
SELECT * FROM (""" + "\nUNION ALL\n".join(
    f"""SELECT '{a}' AS share_column, '{b}' AS crm_column, COUNT(*) AS n,
       CASE WHEN COUNT(*) >= 2 AND var_samp({a}) > 0 AND var_samp({b}) > 0 THEN corr({a}, {b}) END AS correlation
FROM features WHERE {a} IS NOT NULL AND {b} IS NOT NULL AND isfinite({a}) AND isfinite(CAST({b} AS DOUBLE))"""
    for a, b in [("market_share", "lagged_weighted_sum_events"), ("market_share", "sum_events"),
                 ("lagged_market_share", "lagged_sum_events")]) + ")"

ACCOUNT_CRM_CORRELATION_SQL = _SE + _FEATURES + """
SELECT acct_id, COUNT(*) AS months,
       CASE WHEN COUNT(*) >= 3 AND var_samp(unit_sales) > 0 AND var_samp(sum_events) > 0
            THEN corr(unit_sales, sum_events) END AS correlation
FROM features GROUP BY acct_id"""

CRM_SHARE_REGRESSION_SQL = _SE + _FEATURES + """
SELECT CASE WHEN COUNT(*) >= 2 THEN regr_intercept(market_share, lagged_weighted_sum_events) END AS intercept,
       CASE WHEN COUNT(*) >= 2 THEN regr_slope(market_share, lagged_weighted_sum_events) END AS slope,
       CASE WHEN COUNT(*) >= 2 THEN regr_r2(market_share, lagged_weighted_sum_events) END AS r_squared,
       COUNT(*) AS n
FROM features WHERE market_share IS NOT NULL AND lagged_weighted_sum_events IS NOT NULL
  AND isfinite(market_share) AND isfinite(lagged_weighted_sum_events)"""
