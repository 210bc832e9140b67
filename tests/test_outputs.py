"""Written outputs read back equal to the tables that were written."""

import os
import tempfile

from sharelens.jobs import core
from sharelens.plans.feature_table import FEATURE_COLUMNS
from sharelens.sources.csv_io import output_path, read_csv


def test_a_later_run_replaces_the_feature_table_for_its_readers(spark, sf001):
    out = tempfile.mkdtemp(prefix="sharelens-test-")
    core.account_feature_table(spark, sf001, share_window=1, output_dir=out)
    first = output_path(spark, out, "feature_table")
    table = core.account_feature_table(spark, sf001, output_dir=out, write_stages=True)
    path = output_path(spark, out, "feature_table")
    assert sorted(os.listdir(os.path.dirname(path))) == ["crm_features", "feature_table", "market_share", "monthly_totals", "sales"]
    back = read_csv(spark, path, table.schema)
    cols = FEATURE_COLUMNS
    assert back.select(*cols).exceptAll(table.select(*cols)).isEmpty()
    assert table.select(*cols).exceptAll(back.select(*cols)).isEmpty()
    plain = spark.read.option("header", True).csv(path)
    assert plain.columns == table.columns and plain.count() == table.count()
    assert path != first and os.path.exists(first)  # nothing is deleted


def test_sales_table_parquet_round_trip(spark, sf001):
    out = os.path.join(tempfile.mkdtemp(prefix="sharelens-test-"), "sales")
    table = core.sales_ingest(spark, sf001, output_path=out)
    back = spark.read.parquet(out)
    assert back.exceptAll(table).isEmpty() and table.exceptAll(back).isEmpty()
