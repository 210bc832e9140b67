"""Landing-directory connectors: export files read whole, CRM CSV bound by header."""

import csv
import os
import tempfile

import pytest
from pyspark.errors import PySparkException

from sharelens.plans import crm as crm_plans
from sharelens.plans import market
from sharelens.sources.crm import typed_events
from sharelens.sources.files import read_crm_csv, read_export_files
from sharelens.sources.sales import clean_sales
from tests import builders


def _landing(files):
    root = tempfile.mkdtemp(prefix="sharelens-landing-")
    for rel, text in files.items():
        path = os.path.join(root, rel)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8") as handle:
            handle.write(text)
    return root


def test_export_directory_matches_table_input(spark):
    table = builders.golden_sales_files(spark)
    files = {r["file_name"]: r["body"] for r in table.collect()}
    files["d1/notes.csv"] = "not an export"
    root = _landing(files)
    from_dir = clean_sales(read_export_files(spark, root), builders.alias_table(spark))
    from_table = clean_sales(table, builders.alias_table(spark))
    cols = ["file_name", "acct_id", "product_name", "date", "unit_sales"]
    assert from_dir.select(*cols).exceptAll(from_table.select(*cols)).isEmpty()
    assert from_table.select(*cols).exceptAll(from_dir.select(*cols)).isEmpty()
    totals = market.monthly_totals(market.sales_cube(from_dir, materialized=False)).collect()
    assert sorted(r["all_product_unit_sales"] for r in totals) == [8, 10, 20, 25]


@pytest.mark.parametrize("bad", ["", '{"a":1}'])
def test_zero_byte_or_malformed_file_fails_naming_it(spark, bad):
    root = _landing({"d1/sales-2021-01-01.json": bad})
    with pytest.raises(PySparkException, match="d1/sales-2021-01-01.json"):
        clean_sales(read_export_files(spark, root), builders.alias_table(spark)).collect()


def test_crm_csv_binds_columns_by_header(spark):
    root = tempfile.mkdtemp(prefix="sharelens-crm-")
    path = os.path.join(root, "crm.csv")
    # Invented CRM rows, columns in a different order and a multi-line note.
    rows = [("2021-1-5", "a1", "call", "line one\nline, two"), ("2021-03-02", "a1", None, None),
            ("2021-03-15", "a2", "visit", 'said "yes"')]
    with open(path, "w", newline="", encoding="utf-8") as handle:
        writer = csv.writer(handle)
        writer.writerow(["date", "acct_id", "event_type", "notes"])
        writer.writerows(rows)
    events = typed_events(read_crm_csv(spark, path))
    got = {(r["acct_id"], r["date"]): r["sum_events"] for r in crm_plans.crm_monthly_counts(events).collect()}
    assert sorted(got.values()) == [1, 1, 1] and len(got) == 3
