"""Sales and CRM views over generic order tables (``lineitem``, ``orders``).

They let the feature jobs run on any order data: a line item becomes a sales
record whose product spelling is chosen from the legacy job's raw spellings,
and an order becomes one CRM event of its customer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sharelens.functions.dates import month_start

# The legacy job's alias map: canonical product -> raw spellings (the
# duplicated "Globberin" is part of it). Snafflelax is the focal product.
LEGACY_PRODUCT_ALIASES = {
    "Globberin": ["Globbrin", "Globberin", "Globberin"],
    "Snafflelax": ["Snaffleflax", "Snafulopromazide-b (Snaffleflax)"],
    "Vorbulon": ["Vorbulon", "vorbulon."],
    "Beeblizox": ["Beebliz%C3%B6x", "Beeblizox"],
}
LEGACY_FOCAL_PRODUCT = "Snafflelax"

# Raw spellings a line item can carry, chosen by part key modulo 9, in this order.
ORDER_VIEW_SPELLINGS = [
    "Globbrin", "Globberin", " Globberin", "Snaffleflax", "Snafulopromazide-b (Snaffleflax)",
    "Vorbulon", "vorbulon.", "Beebliz%C3%B6x", "Beeblizox",
]


def legacy_alias_table(spark: SparkSession) -> DataFrame:
    """The legacy alias map as an alias table (alias, product, focal)."""
    rows = [(alias, product, product == LEGACY_FOCAL_PRODUCT)
            for product, aliases in LEGACY_PRODUCT_ALIASES.items() for alias in aliases]
    return spark.createDataFrame(rows, "alias string, product string, focal boolean")


def order_sales_records(lineitem: DataFrame, orders: DataFrame) -> DataFrame:
    """Line items as raw sales records (file_name null, raw names from the spelling list)."""
    spellings = F.array(*[F.lit(s) for s in ORDER_VIEW_SPELLINGS])
    items = lineitem.select("l_orderkey", "l_partkey", "l_quantity", "l_shipdate")
    heads = orders.select("o_orderkey", "o_custkey")
    joined = items.join(heads, items["l_orderkey"] == heads["o_orderkey"])
    return joined.select(
        F.lit(None).cast("string").alias("file_name"),
        F.lit(None).cast("string").alias("distributor"),
        F.col("o_custkey").cast("string").alias("acct_id"),
        F.element_at(spellings, (F.pmod(F.col("l_partkey"), F.lit(9)) + 1).cast("int")).alias("raw_product_name"),
        month_start(F.col("l_shipdate").cast("date")).alias("date"),
        F.col("l_quantity").cast("bigint").alias("unit_sales"),
        F.col("l_shipdate").cast("timestamp_ntz").alias("created_at"),
    )


def order_events(orders: DataFrame) -> DataFrame:
    """Orders as typed CRM events: one event per order on its order day."""
    day = F.col("o_orderdate").cast("date")
    return orders.where(F.col("o_custkey").isNotNull()).select(
        F.col("o_orderkey").cast("bigint").alias("event_id"),
        F.col("o_custkey").cast("string").alias("acct_id"),
        day.alias("date"),
        month_start(day).alias("month"),
        F.col("o_orderpriority").cast("string").alias("event_type"),
        F.lit(None).cast("string").alias("rep_id"),
        F.col("o_orderdate").cast("timestamp_ntz").alias("logged_at"),
    )


# Reference SQL (DuckDB dialect) for the order-table views and the feature
# jobs over them. Spelling entries 0-2 are Globberin, 3-4 Snafflelax (focal),
# 5-6 Vorbulon and 7-8 Beeblizox.
ORDER_VIEW_SALES_CTE = """
sales AS (
    SELECT CAST(o.o_custkey AS VARCHAR) AS acct_id,
           CASE WHEN li.l_partkey % 9 < 3 THEN 'Globberin' WHEN li.l_partkey % 9 < 5 THEN 'Snafflelax'
                WHEN li.l_partkey % 9 < 7 THEN 'Vorbulon' ELSE 'Beeblizox' END AS product_name,
           li.l_partkey % 9 IN (3, 4) AS focal,
           CAST(date_trunc('month', li.l_shipdate) AS DATE) AS date,
           CAST(li.l_quantity AS BIGINT) AS unit_sales, li.l_shipdate AS created_at
    FROM lineitem li JOIN orders o ON li.l_orderkey = o.o_orderkey
)"""

ORDER_VIEW_EVENTS_CTE = """
events AS (
    SELECT o_orderkey AS event_id, CAST(o_custkey AS VARCHAR) AS acct_id,
           CAST(o_orderdate AS DATE) AS date, CAST(date_trunc('month', o_orderdate) AS DATE) AS month
    FROM orders WHERE o_custkey IS NOT NULL
)"""


def _order_view_sql() -> tuple[str, str, str]:
    from sharelens.plans.crm import CRM_FEATURE_STEPS
    from sharelens.plans.market import MARKET_SHARE_STEPS
    share = "WITH " + ORDER_VIEW_SALES_CTE + MARKET_SHARE_STEPS + "\nSELECT * FROM share"
    crm = "WITH " + ORDER_VIEW_EVENTS_CTE + CRM_FEATURE_STEPS + "\nSELECT * FROM crm"
    both = ("WITH " + ORDER_VIEW_SALES_CTE + ",\n" + ORDER_VIEW_EVENTS_CTE + MARKET_SHARE_STEPS
            + CRM_FEATURE_STEPS + """
SELECT share.*, crm.sum_events, crm.lagged_sum_events, crm.lagged_weighted_sum_events
FROM share JOIN crm ON crm.acct_id = share.acct_id AND crm.date = share.date""")
    return share, crm, both


ORDER_VIEW_MARKET_SHARE_SQL, ORDER_VIEW_CRM_FEATURES_SQL, ORDER_VIEW_FEATURE_TABLE_SQL = _order_view_sql()
