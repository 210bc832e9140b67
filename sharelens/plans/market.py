"""Market side: monthly totals, the sales calendar and focal market share.

Everything derives from one compact aggregate of the clean sales table, the
sparse cube of units and records per account, product and month. It is
partially aggregated before its shuffle (a hot account collapses to a few rows
per month), and every branch below reuses the same exchange, so the export
bodies are decoded once per job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sharelens.functions.arith import compat_ratio, safe_ratio
from sharelens.functions.dates import month_start
from sharelens.operators.contracts import require_columns
from sharelens.sources.sales import CLEAN_SALES_SQL_CTE
from sharelens.session import stage
from sharelens.operators.timeseries import (
    fill_months, month_index, trailing_mean)

SALES_STAGE_INPUT = ["acct_id", "product_name", "date", "unit_sales", "created_at"]
TOTALS_OUTPUT = ["date", "all_product_unit_sales"]
SHARE_OUTPUT = ["acct_id", "date", "market_share", "lagged_unit_sales", "lagged_market_share"]
SHARE_COLUMNS = ["acct_id", "date", "unit_sales", "all_product_unit_sales", "market_share",
                 "lagged_unit_sales", "lagged_market_share"]


def sales_cube(sales: DataFrame, materialized: bool = True) -> DataFrame:
    """Units and records per (acct_id, product_name, focal, month); null accounts form a group.

    The cube is partially aggregated before its shuffle and, by default,
    written as Parquet below the checkpoint folder: every later branch (totals,
    calendar, focal grid) reads the compact copy, so the export bodies are
    decoded once per job and lineage is cut at this point.
    """
    cube = (sales.groupBy("acct_id", "product_name", "focal", month_start("date").alias("date"))
            .agg(F.count(F.lit(1)).alias("records"),
                 F.sum("unit_sales").cast("bigint").alias("unit_sales")))
    return stage(cube) if materialized else cube


def month_table(df: DataFrame) -> DataFrame:
    """Write a per-month table first: Spark then knows its size and broadcasts it if it is small."""
    return stage(df, "months")


def product_month_units(cube: DataFrame) -> DataFrame:
    """Units and records per month and product (all accounts)."""
    return (cube.groupBy("date", "product_name")
            .agg(F.sum("unit_sales").cast("bigint").alias("unit_sales"),
                 F.sum("records").cast("bigint").alias("records")))


def monthly_totals(cube: DataFrame) -> DataFrame:
    """Units of all products and accounts per month with at least one record."""
    return (product_month_units(cube).groupBy("date")
            .agg(F.sum("unit_sales").cast("bigint").alias("all_product_unit_sales")))


def catalog_size(catalog: DataFrame) -> Column:
    """Number of canonical products, as a scalar subquery."""
    return catalog.select(F.count_distinct("product")).scalar()


def monthly_totals_compat(cube: DataFrame, catalog: DataFrame) -> DataFrame:
    """Monthly totals as the legacy job took them from its pivot.

    The total is null for a month in which any catalogue product has no record.
    """
    per_product = product_month_units(cube)
    return (per_product.groupBy("date")
            .agg(F.sum("unit_sales").cast("bigint").alias("_sum"),
                 F.count_if(F.col("records") > 0).alias("_cells"))
            .select("date", F.when(F.col("_cells") == catalog_size(catalog), F.col("_sum"))
                    .cast("bigint").alias("all_product_unit_sales")))


def calendar_bounds(totals: DataFrame) -> tuple[Column, Column]:
    """First and last sales month, as scalar subqueries over the monthly totals."""
    return totals.select(F.min("date")).scalar(), totals.select(F.max("date")).scalar()


def sales_calendar(totals: DataFrame) -> DataFrame:
    """Every month from the first to the last sales month, with its index from 0."""
    months = totals.agg(F.min("date").alias("_lo"), F.max("date").alias("_hi"))
    return (months.select(F.explode(F.sequence("_lo", "_hi", F.expr("INTERVAL 1 MONTH"))).alias("date"),
                          F.col("_lo"))
            .select("date", month_index(F.col("date"), F.col("_lo")).alias("month_index")))


def focal_cells(cube: DataFrame) -> DataFrame:
    """Focal units and records per account and month (accounts with a focal record)."""
    return (cube.where(F.col("focal") & F.col("acct_id").isNotNull())
            .groupBy("acct_id", "date")
            .agg(F.coalesce(F.sum("unit_sales"), F.lit(0)).cast("bigint").alias("unit_sales"),
                 F.sum("records").cast("bigint").alias("focal_records")))


def focal_monthly_units(cube: DataFrame, totals: DataFrame | None = None) -> DataFrame:
    """Grid of focal accounts by calendar month with focal units, records and the total.

    For a cube of some accounts only, ``totals`` gives the totals of all.
    """
    totals = monthly_totals(cube) if totals is None else totals
    lo, hi = calendar_bounds(totals)
    grid = fill_months(focal_cells(cube), ["acct_id"], {"unit_sales": 0, "focal_records": 0},
                       span_start=lo, span_end=hi)
    return (grid.join(month_table(totals), "date", "left")
            .select("acct_id", "date", "unit_sales",
                    F.coalesce("all_product_unit_sales", F.lit(0)).cast("bigint").alias("all_product_unit_sales"),
                    F.col("focal_records").cast("bigint").alias("focal_records")))


def _with_trailing(grid: DataFrame, window: int, denominator: str, compat: bool) -> DataFrame:
    ratio = compat_ratio if compat else safe_ratio
    lagged = trailing_mean("unit_sales", window, ["acct_id"])
    return (grid.withColumn("lagged_unit_sales", lagged)
            .select("acct_id", "date", "unit_sales",
                    F.col(denominator).alias("all_product_unit_sales"),
                    ratio(F.col("unit_sales"), F.col(denominator)).alias("market_share"),
                    "lagged_unit_sales",
                    ratio(F.col("lagged_unit_sales"), F.col(denominator)).alias("lagged_market_share")))


def market_share(cube: DataFrame, window: int = 3, totals: DataFrame | None = None) -> DataFrame:
    """Per focal account and calendar month: units, share of the month's market, trailing values.

    The denominator is the whole market (all accounts, all products) of the
    month; shares are null on a zero total. ``lagged_unit_sales`` is the mean
    of this and the ``window-1`` previous months, null during warm-up, and
    ``lagged_market_share`` divides it by the current month's total. For a cube of
    some accounts only, ``totals`` gives the totals of all.
    """
    grid = focal_monthly_units(cube, totals)
    out = _with_trailing(grid, window, "all_product_unit_sales", compat=False)
    return require_columns(out, SHARE_OUTPUT, "market_share", "output")


def market_share_compat(cube: DataFrame, catalog: DataFrame, window: int = 3) -> DataFrame:
    """Market share with the legacy job's arithmetic.

    The month total is lost (0) when a catalogue product misses the month, and
    it is multiplied by the number of the account's focal records in the month
    (at least 1); a zero denominator gives +Infinity for positive units.
    """
    grid = focal_monthly_units(cube)
    compat_totals = monthly_totals_compat(cube, catalog).select(
        "date", F.col("all_product_unit_sales").alias("_compat_total"))
    inflated = (grid.drop("all_product_unit_sales").join(month_table(compat_totals), "date", "left")
                .withColumn("_denominator",
                            (F.coalesce("_compat_total", F.lit(0))
                             * F.greatest(F.col("focal_records"), F.lit(1))).cast("bigint")))
    out = _with_trailing(inflated, window, "_denominator", compat=True)
    return require_columns(out, SHARE_OUTPUT, "market_share", "output")


# Reference SQL (DuckDB dialect). The steps continue the WITH clause that
# defines ``sales`` (clean records with product_name and focal).
MONTHLY_TOTALS_STEPS = """,
totals AS (
    SELECT CAST(date_trunc('month', date) AS DATE) AS date, CAST(SUM(unit_sales) AS BIGINT) AS total
    FROM sales GROUP BY 1
)"""

SHARE_GRID_STEPS = MONTHLY_TOTALS_STEPS + """,
calendar AS (
    SELECT CAST(unnest(generate_series((SELECT min(date) FROM totals), (SELECT max(date) FROM totals),
                                       INTERVAL 1 MONTH)) AS DATE) AS date
),
focal_units AS (
    SELECT acct_id, CAST(date_trunc('month', date) AS DATE) AS date, SUM(unit_sales) AS u, COUNT(*) AS k
    FROM sales WHERE focal AND acct_id IS NOT NULL GROUP BY 1, 2
),
grid AS (
    SELECT a.acct_id, c.date, CAST(COALESCE(f.u, 0) AS BIGINT) AS unit_sales,
           CAST(COALESCE(t.total, 0) AS BIGINT) AS all_product_unit_sales,
           CAST(COALESCE(f.k, 0) AS BIGINT) AS focal_records
    FROM (SELECT DISTINCT acct_id FROM focal_units) a CROSS JOIN calendar c
    LEFT JOIN focal_units f ON f.acct_id = a.acct_id AND f.date = c.date
    LEFT JOIN totals t ON t.date = c.date
)"""

MARKET_SHARE_STEPS = SHARE_GRID_STEPS + """,
share_trailing AS (
    SELECT *, CASE WHEN count(*) OVER w = 3 THEN avg(unit_sales) OVER w END AS lagged_unit_sales
    FROM grid WINDOW w AS (PARTITION BY acct_id ORDER BY date ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)
),
share AS (
    SELECT acct_id, date, unit_sales, all_product_unit_sales,
           CASE WHEN all_product_unit_sales <> 0 THEN CAST(unit_sales AS DOUBLE) / all_product_unit_sales END
               AS market_share,
           lagged_unit_sales,
           CASE WHEN all_product_unit_sales <> 0 THEN lagged_unit_sales / all_product_unit_sales END
               AS lagged_market_share
    FROM share_trailing
)"""

COMPAT_TOTALS_STEPS = """,
product_cells AS (
    SELECT CAST(date_trunc('month', date) AS DATE) AS date, product_name, SUM(unit_sales) AS u
    FROM sales GROUP BY 1, 2
),
compat_totals AS (
    SELECT date, CASE WHEN COUNT(u) = (SELECT COUNT(DISTINCT product) FROM product_aliases)
                      THEN CAST(SUM(u) AS BIGINT) END AS total
    FROM product_cells GROUP BY date
)"""

MARKET_SHARE_COMPAT_STEPS = SHARE_GRID_STEPS + COMPAT_TOTALS_STEPS + """,
compat_grid AS (
    SELECT g.acct_id, g.date, g.unit_sales,
           CAST(COALESCE(ct.total, 0) * GREATEST(g.focal_records, 1) AS BIGINT) AS all_product_unit_sales,
           CASE WHEN count(*) OVER w = 3 THEN avg(g.unit_sales) OVER w END AS lagged_unit_sales
    FROM grid g LEFT JOIN compat_totals ct ON ct.date = g.date
    WINDOW w AS (PARTITION BY g.acct_id ORDER BY g.date ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)
),
share AS (
    SELECT acct_id, date, unit_sales, all_product_unit_sales,
           CASE WHEN all_product_unit_sales <> 0 THEN CAST(unit_sales AS DOUBLE) / all_product_unit_sales
                WHEN unit_sales > 0 THEN CAST('Infinity' AS DOUBLE) END AS market_share,
           lagged_unit_sales,
           CASE WHEN all_product_unit_sales <> 0 THEN lagged_unit_sales / all_product_unit_sales
                WHEN lagged_unit_sales > 0 THEN CAST('Infinity' AS DOUBLE) END AS lagged_market_share
    FROM compat_grid
)"""

# Reference queries over sales_files and product_aliases.
MONTHLY_TOTALS_SQL = CLEAN_SALES_SQL_CTE + MONTHLY_TOTALS_STEPS + """
SELECT date, total AS all_product_unit_sales FROM totals"""

MONTHLY_TOTALS_COMPAT_SQL = CLEAN_SALES_SQL_CTE + COMPAT_TOTALS_STEPS + """
SELECT date, total AS all_product_unit_sales FROM compat_totals"""

SALES_CALENDAR_SQL = CLEAN_SALES_SQL_CTE + SHARE_GRID_STEPS + """
SELECT date, CAST(datediff('month', (SELECT min(date) FROM calendar), date) AS INTEGER) AS month_index
FROM calendar"""

FOCAL_MONTHLY_UNITS_SQL = CLEAN_SALES_SQL_CTE + SHARE_GRID_STEPS + """
SELECT acct_id, date, unit_sales, all_product_unit_sales, focal_records FROM grid"""

MARKET_SHARE_SQL = CLEAN_SALES_SQL_CTE + MARKET_SHARE_STEPS + """
SELECT * FROM share"""

MARKET_SHARE_COMPAT_SQL = CLEAN_SALES_SQL_CTE + MARKET_SHARE_COMPAT_STEPS + """
SELECT * FROM share"""
