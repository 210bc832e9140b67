"""The clean sales table: counted exports, decoded, with canonical product names."""

from __future__ import annotations

from pyspark.sql import DataFrame

from sharelens.sources.exports import raw_sales_records
from sharelens.sources.products import canonicalise

SALES_COLUMNS = ["file_name", "acct_id", "product_name", "date", "unit_sales", "created_at"]


def clean_sales(sales_files: DataFrame, product_aliases: DataFrame, strict: bool = True) -> DataFrame:
    """Every record of every counted export (latest delivery), product names canonical.

    Columns: file_name, distributor, acct_id, raw_product_name, product_name,
    focal, date, unit_sales, created_at. Records are never deduplicated; a null
    ``acct_id`` is kept (it counts in market totals). With ``strict`` a
    malformed export or an unknown product name fails the job, naming it.
    """
    records = raw_sales_records(sales_files, strict=strict)
    return canonicalise(records, product_aliases, strict=strict)


def sales_table(clean: DataFrame) -> DataFrame:
    """The published sales table columns."""
    return clean.select(*SALES_COLUMNS)


# Reference SQL (DuckDB dialect) for the clean sales records, over the tables
# sales_files and product_aliases. It ends inside a WITH clause so that other
# reference queries can append their own steps after ``sales``.
CLEAN_SALES_SQL_CTE = r"""
WITH latest AS (
    SELECT file_name, distributor, body
    FROM (SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY received_at DESC) AS rn
          FROM sales_files WHERE ends_with(file_name, '.json'))
    WHERE rn = 1
),
records AS (
    SELECT file_name, distributor,
           unnest(from_json(json_extract_string(body, '$[0]'),
                  '[{"acct_id":"VARCHAR","product_name":"VARCHAR","date":"VARCHAR","unit_sales":"BIGINT","created_at":"VARCHAR"}]'),
                  recursive := true)
    FROM latest
),
lookup AS (
    SELECT alias AS name, product FROM product_aliases
    UNION SELECT product AS name, product FROM product_aliases
),
focal_products AS (SELECT product, bool_or(focal) AS focal FROM product_aliases GROUP BY product),
sales AS (
    SELECT r.file_name, r.distributor, r.acct_id, r.product_name AS raw_product_name,
           l.product AS product_name, f.focal,
           CAST(r.date AS DATE) AS date, r.unit_sales, CAST(r.created_at AS TIMESTAMP) AS created_at
    FROM records r
    LEFT JOIN lookup l
      ON regexp_replace(r.product_name, '^[\s\p{Z}\x{0B}\x{85}]+|[\s\p{Z}\x{0B}\x{85}]+$', '', 'g') = l.name
    LEFT JOIN focal_products f ON f.product = l.product
)"""

# Reference SQL for the published sales table.
SALES_INGEST_SQL = CLEAN_SALES_SQL_CTE + """
SELECT file_name, acct_id, product_name, date, unit_sales, created_at FROM sales"""
