"""Entry points of the feature job and its stages."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from sharelens.jobs import common
from sharelens.plans import crm as crm_plans
from sharelens.plans import market, pivot
from sharelens.plans.erasure import erase_expired_accounts
from sharelens.plans.feature_table import feature_table
from sharelens.plans.point_in_time import ALLOWANCE_DAYS, point_in_time_features
from sharelens.session import scratch_path
from sharelens.sources import csv_io
from sharelens.sources.crm import CRM_COLUMNS, typed_events
from sharelens.sources.files import read_crm_csv, read_export_files
from sharelens.sources.sales import clean_sales, sales_table


def sales_ingest(spark: SparkSession, base_dir: str, output_path: str | None = None) -> DataFrame:
    """Delivered export files to one typed sales table with canonical product names.

    With ``output_path``, a new folder, the table is also written there as Parquet.
    """
    table = sales_table(common.clean_sales(spark, base_dir))
    if output_path:
        table.write.parquet(output_path)
    return table


def crm_ingest(spark: SparkSession, base_dir: str, output_path: str | None = None) -> DataFrame:
    """The CRM log typed: days parsed, months bucketed, events without account dropped.

    With ``output_path``, a new folder, the typed table is also written there as Parquet.
    """
    table = common.events(spark, base_dir).select(*CRM_COLUMNS)
    if output_path:
        table.write.parquet(output_path)
    return table


def expired_account_erasure(spark: SparkSession, base_dir: str, events_path: str | None = None) -> DataFrame:
    """The delivered exports without the ids of accounts that have been inactive for a year.

    The CRM log, cleaned alike, is written as Parquet to ``events_path``, a new
    folder; by default one below the checkpoint folder.
    """
    t = common.inputs(spark, base_dir)
    exports, events = erase_expired_accounts(t.sales_files, t.crm_events)
    events.write.parquet(events_path or scratch_path(spark, "erased-crm-events"))
    return exports


def monthly_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Units of all products over all accounts per sales month."""
    return market.monthly_totals(common.cube(spark, base_dir))


def monthly_totals_compat(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly totals as the legacy job computed them (lost when a product misses a month)."""
    return market.monthly_totals_compat(common.cube(spark, base_dir), common.catalog(spark, base_dir))


def product_month_pivot(spark: SparkSession, base_dir: str) -> DataFrame:
    """Units per month in one column per product, with the legacy null-propagating total."""
    products = pivot.catalogue_products(common.inputs(spark, base_dir).product_aliases)
    return pivot.product_month_pivot(common.cube(spark, base_dir), products)


def sales_calendar(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every month from the first to the last sales month, indexed from 0."""
    return market.sales_calendar(market.monthly_totals(common.cube(spark, base_dir)))


def focal_monthly_units(spark: SparkSession, base_dir: str) -> DataFrame:
    """Focal accounts by calendar month with focal units, record count and the month's total."""
    return market.focal_monthly_units(common.cube(spark, base_dir)).select(
        "acct_id", "date", "unit_sales", "all_product_unit_sales", "focal_records")


def market_share(spark: SparkSession, base_dir: str, window: int = 3) -> DataFrame:
    """Focal units, market share and trailing values per focal account and month."""
    return market.market_share(common.cube(spark, base_dir), window)


def market_share_compat(spark: SparkSession, base_dir: str, window: int = 3) -> DataFrame:
    """Market share with the legacy job's denominators and infinities."""
    return market.market_share_compat(common.cube(spark, base_dir),
                                      common.catalog(spark, base_dir), window)


def crm_monthly_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """CRM events per account and month, months with events only."""
    return crm_plans.crm_monthly_counts(common.events(spark, base_dir))


def crm_gap_filled_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly CRM counts zero-filled over each account's own span."""
    return crm_plans.crm_gap_filled_counts(common.events(spark, base_dir))


def crm_features(spark: SparkSession, base_dir: str, window: int = 3,
                 weights: Sequence[float] = crm_plans.DEFAULT_EVENT_WEIGHTS) -> DataFrame:
    """Gap-free monthly CRM counts with trailing mean and weighted sum per account."""
    return crm_plans.crm_features(common.events(spark, base_dir), window, weights)


def account_feature_table(spark: SparkSession, base_dir: str, share_window: int = 3,
                          event_window: int = 3,
                          event_weights: Sequence[float] = crm_plans.DEFAULT_EVENT_WEIGHTS,
                          output_dir: str | None = None, write_stages: bool = False,
                          compat: bool = False) -> DataFrame:
    """The whole job: export files and CRM log to the account-by-month feature table.

    With ``output_dir`` the table is written there as CSV, in place of what an
    earlier run wrote; ``write_stages`` also writes the sales, monthly totals,
    market share and CRM feature tables. ``csv_io.output_path`` finds them.
    """
    t = common.inputs(spark, base_dir)
    return features_from(t.sales_files, t.product_aliases, t.crm_events, share_window, event_window, event_weights,
                         output_dir, write_stages, compat)


def features_from(sales_files: DataFrame, product_aliases: DataFrame, crm_events: DataFrame, share_window: int = 3,
                  event_window: int = 3, event_weights: Sequence[float] = crm_plans.DEFAULT_EVENT_WEIGHTS,
                  output_dir: str | None = None, write_stages: bool = False, compat: bool = False) -> DataFrame:
    """The whole job over the input tables, wherever they were read from."""
    sales = clean_sales(sales_files, product_aliases)
    events = typed_events(crm_events)
    catalog = product_aliases.select("product").distinct() if compat else None
    cube = market.sales_cube(sales)
    table = feature_table(sales, events, share_window, event_window, event_weights,
                          compat=compat, catalog=catalog, cube=cube)
    if output_dir:
        outputs = {"feature_table": table}
        if write_stages:
            share = (market.market_share_compat(cube, catalog, share_window) if compat
                     else market.market_share(cube, share_window))
            outputs.update({
                "sales": sales_table(sales),
                "monthly_totals": market.monthly_totals(cube),
                "market_share": share,
                "crm_features": crm_plans.crm_features(events, event_window, event_weights),
            })
        csv_io.write_outputs(outputs, output_dir)
    return table


def landing_folder_feature_table(spark: SparkSession, export_folder: str, crm_csv: str, product_aliases: DataFrame,
                                 output_dir: str, **options) -> DataFrame:
    """The whole job on files as delivered: a folder of exports and a CRM log in CSV.

    The table is written as CSV below ``output_dir`` and returned as read back from
    there. ``options`` are those of ``features_from``.
    """
    table = features_from(read_export_files(spark, export_folder), product_aliases, read_crm_csv(spark, crm_csv),
                          output_dir=output_dir, **options)
    return csv_io.read_csv(spark, csv_io.output_path(spark, output_dir, "feature_table"), table.schema)


def account_feature_table_compat(spark: SparkSession, base_dir: str,
                                 output_dir: str | None = None) -> DataFrame:
    """The feature table with the legacy share arithmetic kept."""
    return account_feature_table(spark, base_dir, output_dir=output_dir, compat=True)


def point_in_time_feature_table(spark: SparkSession, base_dir: str, allowance_days: int = ALLOWANCE_DAYS) -> DataFrame:
    """The feature table for training models: each month's rows as they were known soon after the month."""
    t = common.inputs(spark, base_dir)
    return point_in_time_features(t.sales_files, t.product_aliases, t.crm_events, allowance_days)


def shared_view_market_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """Market share over the order tables viewed as sales records."""
    return market.market_share(market.sales_cube(common.order_view_sales(spark, base_dir)), 3)


def shared_view_crm_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """CRM features over the orders table, each order one event."""
    return crm_plans.crm_features(common.order_view_events(spark, base_dir))


def shared_view_feature_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """The feature table over the order-table views."""
    return feature_table(common.order_view_sales(spark, base_dir),
                         common.order_view_events(spark, base_dir))
