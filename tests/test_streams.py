"""Streams over small landing folders; all rows are invented for the tests."""

import datetime as dt
import os

import pytest

from sharelens.plans.market import monthly_totals, sales_cube
from sharelens.sources.sales import clean_sales
from sharelens.streaming.crm import start_crm_stream, write_monthly_counts
from sharelens.streaming.sales import maintained_sales, start_delivery_stream
from sharelens.streaming.totals import live_monthly_totals, start_totals_stream
from sharelens.streaming.windowed import start_windowed_counts
from tests.builders import alias_table, body, crm_table, files_table, record

JANUARY, MARCH = dt.date(2021, 1, 1), dt.date(2021, 3, 1)


@pytest.fixture
def folder(tmp_path):
    return lambda name: str(tmp_path / name)


def _land(df, path):
    df.coalesce(1).write.mode("append").parquet(path)


def _rows(df):
    return sorted(tuple(row) for row in df.collect())


def test_latest_delivery_counts_whatever_the_batches(spark, folder):
    def deliver(*files):
        _land(files_table(spark, list(files)), folder("landing"))
        start_delivery_stream(spark, folder("landing"), folder("deliveries"), folder("progress")).awaitTermination()

    first = body([record("a1", "Vorbulon", "2021-01-01", 3), record(None, "Globbrin", "2021-01-01", 2)])
    corrected = body([record("a1", "Vorbulon", "2021-01-01", 7)])
    march = body([record("a2", "Vorbulon", "2021-03-01", 5)])
    deliver(("d1/a.json", "2021-02-01 00:00:00", first), ("d1/b.json", "2021-02-01 00:00:00", "not an export"),
            ("d1/notes.txt", "2021-02-01 00:00:00", "no export either"))
    aliases = alias_table(spark)
    with pytest.raises(Exception, match="d1/b.json"):
        maintained_sales(spark, folder("deliveries"), aliases).collect()
    # The malformed file is corrected, one file comes twice at the same time, an older delivery comes last.
    deliver(("d1/a.json", "2021-03-01 00:00:00", corrected), ("d1/b.json", "2021-03-01 00:00:00", march))
    deliver(("d1/b.json", "2021-03-01 00:00:00", march), ("d1/a.json", "2021-02-01 00:00:00", first))
    assert _rows(maintained_sales(spark, folder("deliveries"), aliases).select("acct_id", "date", "unit_sales")) == [
        ("a1", JANUARY, 7), ("a2", MARCH, 5)]
    # A later delivery without records takes the file's earlier ones back.
    deliver(("d1/a.json", "2021-04-01 00:00:00", body([])))
    assert [r["acct_id"] for r in maintained_sales(spark, folder("deliveries"), aliases).collect()] == ["a2"]


def test_live_totals_take_back_earlier_deliveries_after_every_batch(spark, folder):
    aliases, landed = alias_table(spark), []

    def deliver(*files):
        landed.extend(files)
        _land(files_table(spark, list(files)), folder("landing"))
        # Each delivery is seen by one batch alone: what the files before it said comes from the state.
        start_totals_stream(spark, folder("landing"), folder("changes"), folder("progress")).awaitTermination()
        return _rows(live_monthly_totals(spark, folder("changes")))

    def whole():
        return _rows(monthly_totals(sales_cube(clean_sales(files_table(spark, landed), aliases))))

    first = body([record("a1", "Vorbulon", "2021-01-01", 3), record(None, "Globbrin", "2021-01-01", 2), record("a1", "Vorbulon", "2021-03-01", None)])
    assert deliver(("d1/a.json", "2021-02-01 00:00:00", first), ("d1/c.txt", "2021-02-01 00:00:00", "no export")) == whole()
    corrected = body([record("a1", "Vorbulon", "2021-02-09", "7")])
    assert deliver(("d1/a.json", "2021-03-01 00:00:00", corrected), ("d2/b.json", "2021-03-01 00:00:00", first)) == whole()
    # Late, repeated and replaced within one batch.
    assert deliver(("d1/a.json", "2021-02-10 00:00:00", first), ("d2/b.json", "2021-03-01 00:00:00", first),
                   ("d2/e.json", "2021-03-01 00:00:00", first), ("d2/e.json", "2021-03-02 00:00:00", corrected)) == whole()
    with pytest.raises(Exception, match="d2/b.json"):
        deliver(("d2/b.json", "2021-04-01 00:00:00", "not an export"))
    assert deliver(("d2/b.json", "2021-04-02 00:00:00", body([]))) == whole() == [(dt.date(2021, 2, 1), 14)]


def test_a_stop_before_progress_is_noted_doubles_nothing(spark, folder):
    def run():
        start_crm_stream(spark, folder("landing"), folder("events"), folder("progress")).awaitTermination()

    _land(crm_table(spark, [("a1", "2021-1-5"), ("a1", "2021-01-05"), (None, "2021-01-06")]), folder("landing"))
    run()
    # As if the run had stopped after its rows were written and before the batch counted as done.
    for name in os.listdir(folder("progress/commits")):
        os.remove(os.path.join(folder("progress/commits"), name))
    run()
    _land(crm_table(spark, [("a2", "2021-03-31"), ("a1", "2021-01-31")]), folder("landing"))
    run()
    write_monthly_counts(spark, folder("events"), folder("counts"))
    assert _rows(spark.read.parquet(folder("counts"))) == [("a1", JANUARY, 3), ("a2", MARCH, 1)]


def test_months_close_with_exact_counts_after_the_allowance(spark, folder):
    def run(*events):
        _land(crm_table(spark, list(events)), folder("landing"))
        start_windowed_counts(spark, folder("landing"), folder("closed"), folder("progress")).awaitTermination()

    run(("a1", "2021-01-05"), ("a1", "2021-01-31"), ("a2", "2021-01-10"))
    run(("a1", "2021-02-05"), ("a1", "2021-01-30"))  # within the allowance of ten days
    run(("a1", "2021-03-20"))  # closes January and February
    run(("a1", "2021-01-07"), ("a3", "2021-02-01"))  # too late
    run(("a1", "2021-05-20"))
    closed = spark.read.parquet(folder("closed")).select("acct_id", "date", "sum_events")
    assert _rows(closed) == [("a1", JANUARY, 3), ("a1", dt.date(2021, 2, 1), 1), ("a1", MARCH, 1), ("a2", JANUARY, 1)]
