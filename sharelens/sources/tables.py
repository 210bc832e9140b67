"""Named Parquet input tables below one base folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read ``<base_dir>/<name>.parquet``; Catalyst prunes columns and pushes filters."""
    return spark.read.parquet(os.path.join(base_dir, f"{name}.parquet"))


class InputTables:
    """Lazy accessors for the project's input tables under one folder."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.base_dir, name)

    @property
    def sales_files(self) -> DataFrame:
        return self.table("sales_files")

    @property
    def product_aliases(self) -> DataFrame:
        return self.table("product_aliases")

    @property
    def crm_events(self) -> DataFrame:
        return self.table("crm_events")

    @property
    def lineitem(self) -> DataFrame:
        return self.table("lineitem")

    @property
    def orders(self) -> DataFrame:
        return self.table("orders")
