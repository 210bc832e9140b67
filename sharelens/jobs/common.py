"""Shared loading steps of the entry points."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sharelens.plans import market
from sharelens.sources import crm, order_views, sales
from sharelens.sources.products import canonicalise_with_map
from sharelens.sources.tables import InputTables


def inputs(spark: SparkSession, base_dir: str) -> InputTables:
    return InputTables(spark, base_dir)


def clean_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    t = inputs(spark, base_dir)
    return sales.clean_sales(t.sales_files, t.product_aliases)


def catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    return inputs(spark, base_dir).product_aliases.select("product").distinct()


def cube(spark: SparkSession, base_dir: str) -> DataFrame:
    return market.sales_cube(clean_sales(spark, base_dir))


def events(spark: SparkSession, base_dir: str) -> DataFrame:
    return crm.typed_events(inputs(spark, base_dir).crm_events)


def order_view_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    t = inputs(spark, base_dir)
    records = order_views.order_sales_records(t.lineitem, t.orders)
    return canonicalise_with_map(records, order_views.LEGACY_PRODUCT_ALIASES,
                                 order_views.LEGACY_FOCAL_PRODUCT)


def order_view_events(spark: SparkSession, base_dir: str) -> DataFrame:
    return order_views.order_events(inputs(spark, base_dir).orders)
