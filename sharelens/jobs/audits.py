"""Entry points of the data-quality reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sharelens.jobs import common
from sharelens.plans import audits, market, spellings
from sharelens.sources.crm import typed_events
from sharelens.sources.exports import raw_sales_records


def sales_file_listing(spark: SparkSession, base_dir: str) -> DataFrame:
    """Export files an ingest counts, with their valid delivery and delivery counts."""
    return audits.sales_file_listing(common.inputs(spark, base_dir).sales_files)


def sales_records_raw(spark: SparkSession, base_dir: str) -> DataFrame:
    """Decoded export records with product names exactly as delivered."""
    return raw_sales_records(common.inputs(spark, base_dir).sales_files).select(
        "file_name", "acct_id", "raw_product_name", "date", "unit_sales", "created_at")


def product_name_mapping(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every raw product spelling with its canonical product and volume."""
    t = common.inputs(spark, base_dir)
    return audits.product_name_mapping(raw_sales_records(t.sales_files), t.product_aliases)


def unmapped_product_names(spark: SparkSession, base_dir: str) -> DataFrame:
    """Product spellings the alias map cannot resolve."""
    t = common.inputs(spark, base_dir)
    return audits.unmapped_product_names(raw_sales_records(t.sales_files), t.product_aliases)


def product_name_suggestions(spark: SparkSession, base_dir: str) -> DataFrame:
    """The nearest other known name for every product spelling in the exports."""
    t = common.inputs(spark, base_dir)
    return spellings.product_name_suggestions(raw_sales_records(t.sales_files), t.product_aliases)


def sales_file_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per counted file: decodes or not, and its empty, late, ownerless, off-month records."""
    return audits.sales_file_audit(common.inputs(spark, base_dir).sales_files)


def redelivered_file_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """What corrected re-deliveries changed between the first and latest delivery."""
    return audits.redelivered_file_changes(common.inputs(spark, base_dir).sales_files)


def late_file_deliveries(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per distributor, how punctually export files arrive."""
    return audits.late_file_deliveries(common.inputs(spark, base_dir).sales_files)


def duplicate_sales_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Account, product and month keys sold in several records."""
    return audits.duplicate_sales_keys(common.clean_sales(spark, base_dir))


def repeated_sales_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sales records occurring more than once, identical after cleaning."""
    return audits.repeated_sales_records(common.clean_sales(spark, base_dir))


def late_sales_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per sales month, records and units created after the month ended."""
    return audits.late_sales_records(common.clean_sales(spark, base_dir))


def late_crm_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per event month, CRM events entered more than a week late."""
    return audits.late_crm_events(common.events(spark, base_dir))


def stray_crm_dates(spark: SparkSession, base_dir: str) -> DataFrame:
    """CRM events dated outside the sales calendar."""
    return audits.stray_crm_dates(common.events(spark, base_dir),
                                  market.monthly_totals(common.cube(spark, base_dir)))


def null_account_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per calendar month, sales and CRM activity without an account."""
    cube = common.cube(spark, base_dir)
    all_events = typed_events(common.inputs(spark, base_dir).crm_events, keep_null_accounts=True)
    return audits.null_account_activity(cube, all_events, market.sales_calendar(market.monthly_totals(cube)))


def crm_event_type_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """CRM events per account, month and normalised kind."""
    return audits.crm_event_type_mix(common.events(spark, base_dir))
