"""Fail-fast behaviour on bad inputs, and the things that must be accepted."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from sharelens.functions.text import strip_unicode_space
from sharelens.operators.contracts import ContractError, require_columns
from sharelens.sources.crm import typed_events
from sharelens.sources.exports import raw_sales_records
from sharelens.sources.sales import clean_sales
from tests import builders


def _ingest(spark, files):
    return clean_sales(builders.files_table(spark, files), builders.alias_table(spark))


def _good(month="2021-01-01", name="Vorbulon"):
    return builders.body([builders.record("a1", name, month, 3)])


# Deliberately malformed export bodies, made up for the test.
@pytest.mark.parametrize("bad_body", ['{"a":1}', "", '["x","y"]', '["[1,2]"]', '["not json"]', '[{"a":1}]'])
def test_malformed_export_fails_naming_the_file(spark, bad_body):
    df = _ingest(spark, [("d1/sales-2021-01-01.json", "2021-02-01 00:00:00", bad_body)])
    with pytest.raises(PySparkException, match="d1/sales-2021-01-01.json"):
        df.collect()


def test_empty_export_yields_no_rows(spark):
    df = _ingest(spark, [("d1/sales-2021-01-01.json", "2021-02-01 00:00:00", '["[]"]')])
    assert df.count() == 0


def test_non_export_names_are_ignored(spark):
    files = [("d1/sales-2021-01-01.json", "2021-02-01 00:00:00", _good()),
             ("d1/sales-2021-01-01.csv", "2021-02-01 00:00:00", "junk"),
             ("d1/sales-2021-01-01.JSON", "2021-02-01 00:00:00", "junk"),
             ("d1/sales-2021-01-01.json.tmp", "2021-02-01 00:00:00", "junk")]
    assert _ingest(spark, files).count() == 1


def test_latest_delivery_replaces_earlier(spark):
    later = builders.body([builders.record("a1", "Vorbulon", "2021-01-01", 7),
                           builders.record("a2", "Vorbulon", "2021-01-01", 1)])
    files = [("d1/sales-2021-01-01.json", "2021-02-01 00:00:00", _good()),
             ("d1/sales-2021-01-01.json", "2021-02-05 00:00:00", later),
             ("d1/sales-2021-01-01.json", "2021-02-05 00:00:00", later)]
    rows = _ingest(spark, files).collect()
    assert sorted(r["unit_sales"] for r in rows) == [1, 7]


@pytest.mark.parametrize("name", ["VORBULON", None, "Vorbulon!"])
def test_unknown_or_null_product_fails_naming_it(spark, name):
    df = _ingest(spark, [("d1/sales-2021-01-01.json", "2021-02-01 00:00:00", _good(name=name))])
    with pytest.raises(PySparkException, match="unknown product name"):
        df.collect()


@pytest.mark.parametrize("name", ["\tVorbulon\n", " Vorbulon ", "Snafflelax", "  vorbulon. "])
def test_padded_or_canonical_names_are_accepted(spark, name):
    rows = _ingest(spark, [("d1/sales-2021-01-01.json", "2021-02-01 00:00:00", _good(name=name))]).collect()
    assert rows[0]["product_name"] in {"Vorbulon", "Snafflelax"}


def test_raw_names_keep_white_space_and_unicode_form(spark):
    name = "Zentiräl "
    files = builders.files_table(spark, [("d1/sales-2021-01-01.json", "2021-02-01 00:00:00", _good(name=name))])
    assert raw_sales_records(files).collect()[0]["raw_product_name"] == name


def test_strip_keeps_inner_space(spark):
    got = spark.range(1).select(strip_unicode_space(F.lit("\u00a0 a  b\t\n\u2003")).alias("x")).collect()
    assert got[0]["x"] == "a  b"


def test_crm_dates_with_and_without_padding(spark):
    events = typed_events(builders.crm_table(spark, [("a1", "2021-1-5"), ("a1", "2021-01-05"), (None, "2021-01-01")]))
    rows = events.collect()
    assert len(rows) == 2 and rows[0]["date"] == rows[1]["date"]


@pytest.mark.parametrize("bad", ["2021-02-30", "2021-13-01", "yesterday"])
def test_impossible_crm_date_fails_naming_it(spark, bad):
    events = typed_events(builders.crm_table(spark, [("a1", bad)]))
    with pytest.raises(PySparkException, match=bad):
        events.collect()


def test_crm_columns_bind_by_name(spark):
    events = builders.crm_table(spark, [("a1", "2021-01-05")])
    reordered = events.select("notes", "logged_at", "date", "acct_id", "rep_id", "event_type", "event_id")
    assert typed_events(reordered).collect() == typed_events(events).collect()


def test_contract_names_first_missing_column(spark):
    df = spark.createDataFrame([(1, 2)], "a int, extra int")
    assert require_columns(df, ["a"], "s", "input") is df
    with pytest.raises(ContractError, match="column b not found in input"):
        require_columns(df, ["a", "b", "c"], "s", "input")
