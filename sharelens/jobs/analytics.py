"""Entry points of the analyses over market share, CRM features and the feature table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sharelens.jobs import common
from sharelens.plans import analytics, approx, buying, checks, market, models, responses
from sharelens.plans import crm as crm_plans
from sharelens.plans.feature_table import feature_table
from sharelens.sources.crm import typed_events
from sharelens.sources.sales import clean_sales


def _share(spark: SparkSession, base_dir: str) -> DataFrame:
    return market.market_share(common.cube(spark, base_dir), 3)


def _features(spark: SparkSession, base_dir: str) -> DataFrame:
    return feature_table(common.clean_sales(spark, base_dir), common.events(spark, base_dir))


def account_product_month_units(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sparse cube of units and records per account, product and month."""
    return analytics.account_product_month_units(common.cube(spark, base_dir))


def product_market_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """Market share of every product for each account that bought it."""
    return analytics.product_market_share(common.cube(spark, base_dir))


def distributor_monthly_units(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per distributor and month: records, units, focal units and buying accounts."""
    return analytics.distributor_monthly_units(common.clean_sales(spark, base_dir))


def product_units_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Units, records and accounts by product and year with subtotals and a grand total."""
    return analytics.product_units_rollup(common.cube(spark, base_dir))


def market_concentration(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per month, Herfindahl index and top account share of focal sales."""
    return analytics.market_concentration(common.cube(spark, base_dir))


def monthly_overview(spark: SparkSession, base_dir: str) -> DataFrame:
    """One dashboard row per calendar month."""
    return analytics.monthly_overview(common.cube(spark, base_dir), common.events(spark, base_dir))


def seasonal_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """Seasonality of the whole market per month of year."""
    return analytics.seasonal_index(common.cube(spark, base_dir))


def top_accounts_by_share(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """Per month, the ten accounts with the highest focal share."""
    return analytics.top_accounts_by_share(_share(spark, base_dir), k)


def account_month_rank(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rank of every focal account within its month by focal units."""
    return analytics.account_month_rank(_share(spark, base_dir))


def share_month_over_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Month-over-month share change and next month's units."""
    return analytics.share_month_over_month(_share(spark, base_dir))


def focal_account_lifecycle(spark: SparkSession, base_dir: str) -> DataFrame:
    """First and last focal purchase, active months and volume per focal account."""
    return analytics.focal_account_lifecycle(_share(spark, base_dir))


def quarterly_market_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """Focal share per account and calendar quarter."""
    return analytics.quarterly_market_share(_share(spark, base_dir))


def cumulative_focal_units(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running focal units, totals and cumulative share per focal account."""
    return analytics.cumulative_focal_units(_share(spark, base_dir))


def share_trend_slope(spark: SparkSession, base_dir: str) -> DataFrame:
    """Linear trend of each focal account's share over the calendar."""
    cube = common.cube(spark, base_dir)
    calendar = market.sales_calendar(market.monthly_totals(cube))
    return analytics.share_trend_slope(market.market_share(cube, 3), calendar)


def trailing_share_windows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trailing focal share for windows of 1, 3, 6 and 12 months."""
    return analytics.trailing_share_windows(market.focal_monthly_units(common.cube(spark, base_dir)))


def focal_churn_events(spark: SparkSession, base_dir: str, gap_months: int = 3) -> DataFrame:
    """Months after which a focal account stops buying for several months."""
    return analytics.focal_churn_events(_share(spark, base_dir), gap_months)


def share_anomalies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Account-months whose share departs strongly from the account's usual share."""
    return analytics.share_anomalies(_share(spark, base_dir))


def crm_account_span(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per CRM account: first and last event month, span, active months, events."""
    return analytics.crm_account_span(common.events(spark, base_dir))


def exponential_activity_score(spark: SparkSession, base_dir: str, alpha: float = 0.5) -> DataFrame:
    """Exponentially decaying CRM activity score per account and month."""
    filled = crm_plans.crm_gap_filled_counts(common.events(spark, base_dir))
    return analytics.exponential_activity_score(filled, alpha)


def accounts_without_crm(spark: SparkSession, base_dir: str) -> DataFrame:
    """Focal accounts never contacted through CRM."""
    return analytics.accounts_without_crm(_share(spark, base_dir), common.events(spark, base_dir))


def crm_accounts_without_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """CRM accounts with no sales record of any product."""
    return analytics.crm_accounts_without_sales(common.events(spark, base_dir),
                                                common.clean_sales(spark, base_dir))


def feature_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per month, share-only, CRM-only and joined account-months."""
    return analytics.feature_coverage(_share(spark, base_dir),
                                      crm_plans.crm_features(common.events(spark, base_dir)))


def crm_to_first_sale_lag(spark: SparkSession, base_dir: str) -> DataFrame:
    """Months from first CRM contact to first positive focal purchase."""
    return analytics.crm_to_first_sale_lag(common.events(spark, base_dir), _share(spark, base_dir))


def months_since_last_crm_event(spark: SparkSession, base_dir: str) -> DataFrame:
    """CRM recency and events to date beside each feature-table row."""
    events = common.events(spark, base_dir)
    return analytics.months_since_last_crm_event(_features(spark, base_dir), crm_plans.crm_features(events))


def crm_sales_correlation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Correlation of CRM activity with focal share over the feature table."""
    return analytics.crm_sales_correlation(_features(spark, base_dir))


def account_crm_correlation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per account, correlation of monthly focal units with monthly CRM events."""
    return analytics.account_crm_correlation(_features(spark, base_dir))


def crm_share_regression(spark: SparkSession, base_dir: str) -> DataFrame:
    """Least-squares fit of share on weighted recent CRM activity."""
    return analytics.crm_share_regression(_features(spark, base_dir))


def approx_distinct_accounts_per_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct buying and contacted accounts per calendar month."""
    return approx.approx_distinct_accounts_per_month(common.cube(spark, base_dir), common.events(spark, base_dir))


def approx_share_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate quartiles of focal share per month."""
    return approx.approx_share_quantiles(_share(spark, base_dir))


def approx_heavy_crm_accounts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accounts taking at least 1% of all CRM events."""
    return approx.approx_heavy_crm_accounts(common.events(spark, base_dir))


def stage_column_contracts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Required columns of each stage's input and output, failing on the first missing one."""
    t = common.inputs(spark, base_dir)
    # Only columns matter, so the stages are built over empty tables of the inputs' schemas.
    files, aliases, log = (spark.createDataFrame([], x.schema) for x in (t.sales_files, t.product_aliases, t.crm_events))
    sales = clean_sales(files, aliases)
    cube = market.sales_cube(sales)
    stages = {
        ("monthly_totals", "input"): sales, ("market_share", "input"): sales,
        ("monthly_totals", "output"): market.monthly_totals(cube),
        ("market_share", "output"): market.market_share(cube, 3),
        ("crm_features", "output"): crm_plans.crm_features(typed_events(log)),
    }
    return checks.stage_column_contracts(spark, stages)


def feature_invariants(spark: SparkSession, base_dir: str) -> DataFrame:
    """Violation counts of the feature outputs' laws."""
    events = common.events(spark, base_dir)
    cube = common.cube(spark, base_dir)
    return checks.feature_invariants(cube, events, market.market_share(cube, 3), crm_plans.crm_features(events))


def focal_units_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Forecast of each focal account's focal units for the next three months."""
    return models.focal_units_forecast(_share(spark, base_dir), crm_plans.crm_features(common.events(spark, base_dir)))


def account_segments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accounts grouped into segments by share and CRM profiles."""
    return models.account_segments(_share(spark, base_dir), crm_plans.crm_features(common.events(spark, base_dir)))


def note_signal_feature_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """The feature table with competitor and allergy mentions from the CRM notes."""
    return responses.note_signal_feature_table(_features(spark, base_dir), common.inputs(spark, base_dir).crm_events)


def focal_cohort_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many accounts of each first-purchase month still buy in later months."""
    return responses.focal_cohort_retention(_share(spark, base_dir))


def crm_rep_attribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Focal units per month, credited to the representatives whose contacts preceded them."""
    return responses.crm_rep_attribution(_share(spark, base_dir), common.events(spark, base_dir))


def crm_response_weights(spark: SparkSession, base_dir: str) -> DataFrame:
    """Event weights of this and the two previous months, estimated from the data."""
    return responses.crm_response_weights(_share(spark, base_dir), crm_plans.crm_features(common.events(spark, base_dir)))


def focal_account_survival(spark: SparkSession, base_dir: str) -> DataFrame:
    """The share of accounts still buying so many months after their first focal purchase."""
    return buying.focal_account_survival(_share(spark, base_dir))


def crm_contact_effect(spark: SparkSession, base_dir: str) -> DataFrame:
    """Focal units that a renewed contact brings, against uncontacted accounts of like history."""
    return buying.crm_contact_effect(_share(spark, base_dir), common.events(spark, base_dir))


def product_switching(spark: SparkSession, base_dir: str) -> DataFrame:
    """Units that accounts moved between products from quarter to quarter."""
    return buying.product_switching(common.cube(spark, base_dir))


def share_level_shifts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The months in which accounts' focal share kept one level."""
    return buying.share_level_shifts(_share(spark, base_dir))


def contact_paths_to_first_purchase(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sequences of contact kinds that often precede an account's first focal purchase."""
    return buying.contact_paths(_share(spark, base_dir), common.events(spark, base_dir))
