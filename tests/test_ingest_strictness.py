"""Bodies that hold more or other than they should, and inputs that change between runs. All rows are made up."""

import json
import os
import subprocess
import sys
import tempfile

import pytest
from pyspark.errors import PySparkException

from sharelens.jobs import core
from sharelens.plans import audits
from sharelens.sources.exports import raw_sales_records
from sharelens.sources.products import canonicalise
from tests.builders import alias_table, body, files_table, record

GOOD = record("a1", "Globbrin", "2021-01-01", 4)


def _units(spark, text):
    return [r["unit_sales"] for r in raw_sales_records(files_table(spark, [("d/sales-2021-01-01.json", "2021-02-01", text)])).collect()]


@pytest.mark.parametrize("text", [body([GOOD]) + body([GOOD]), body([GOOD]) + " x", json.dumps([json.dumps([GOOD]) + "[]"]),
                                  json.dumps(["[]", "[]"]), json.dumps(["{}"]), "", "[]", json.dumps(["[1]"])])
def test_text_of_another_shape_fails_naming_the_file(spark, text):
    with pytest.raises(PySparkException, match="d/sales-2021-01-01.json"):
        _units(spark, text)


@pytest.mark.parametrize("units,expected", [(4.0, 4), ("4", 4), (0, 0), (None, None)])
def test_whole_units_count_in_any_notation(spark, units, expected):
    assert _units(spark, body([{**GOOD, "unit_sales": units}])) == [expected]


def test_other_units_fail(spark):
    with pytest.raises(PySparkException, match="4.5"):
        _units(spark, body([{**GOOD, "unit_sales": 4.5}]))


def test_audit_goes_on_past_bad_dates_and_names(spark):
    files = files_table(spark, [("d/notes.json", "2021-02-01", body([{**GOOD, "date": "2021-02-30", "created_at": "x"}]))])
    row = audits.sales_file_audit(files).collect()[0]
    assert (row["status"], row["records"], row["late_records"]) == ("ok", 1, 0)


def test_name_that_is_alias_and_product_counts_once(spark):
    aliases = alias_table(spark, [("Old", "New"), ("Older", "Old")])
    records = spark.createDataFrame([("Old",), ("Older",)], "raw_product_name string")
    assert sorted(r["product_name"] for r in canonicalise(records, aliases).collect()) == ["New", "Old"]


def test_second_run_sees_files_written_by_another_process(spark):
    folder = tempfile.mkdtemp(prefix="sharelens-test-")
    name = "d/sales-2021-01-01.json"
    files_table(spark, [(name, "2021-02-01", body([{**GOOD, "unit_sales": 3}]))]).write.parquet(f"{folder}/sales_files.parquet")
    alias_table(spark).write.parquet(f"{folder}/product_aliases.parquet")
    assert [r["all_product_unit_sales"] for r in core.monthly_totals(spark, folder).collect()] == [3]
    later = os.path.join(folder, "sales_files.parquet", "part-later.parquet")
    script = ("import sys, datetime, pyarrow as pa, pyarrow.parquet as pq; "
              "pq.write_table(pa.table({'file_name': [sys.argv[2]], 'distributor': ['d'], "
              "'received_at': [datetime.datetime(2021, 3, 1)], 'body': [sys.argv[3]]}), sys.argv[1])")
    subprocess.run([sys.executable, "-c", script, later, name, body([{**GOOD, "unit_sales": 7}])], check=True)
    assert [r["all_product_unit_sales"] for r in core.monthly_totals(spark, folder).collect()] == [7]
