"""Date-by-product pivot of units, as the legacy job's totals were taken."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sharelens.plans.market import product_month_units
from sharelens.sources.products import product_column_name


def catalogue_products(product_aliases: DataFrame) -> list[str]:
    """Canonical product names in order of first listing: the columns of the pivot."""
    first_listed = (product_aliases.select("product", F.monotonically_increasing_id().alias("_pos"))
                    .groupBy("product").agg(F.min("_pos").alias("_pos")))
    return [r["product"] for r in first_listed.orderBy("_pos").collect()]


def product_month_pivot(cube: DataFrame, products: Sequence[str]) -> DataFrame:
    """One row per month, one units column per product, and the null-propagating total.

    A product without a record in the month is null there (0-unit records give
    0); ``total_compat`` is null when any product column is null.
    """
    per_product = product_month_units(cube)
    cells = [F.sum(F.when(F.col("product_name") == p, F.col("unit_sales"))).cast("bigint")
             .alias(product_column_name(p)) for p in products]
    wide = per_product.groupBy("date").agg(*cells)
    total = None
    for p in products:
        c = F.col(product_column_name(p))
        total = c if total is None else total + c
    return wide.select("date", *[product_column_name(p) for p in products],
                       (total if total is not None else F.lit(None)).cast("bigint").alias("total_compat"))
