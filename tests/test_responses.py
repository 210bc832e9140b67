"""Responses of sales to CRM work, on small inputs made up for the tests."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from sharelens.plans import crm as crm_plans
from sharelens.plans import market, responses
from sharelens.plans.feature_table import feature_table
from sharelens.sources.crm import typed_events
from sharelens.sources.sales import clean_sales
from tests import builders

JAN, FEB, MAR, APR = (dt.date(2021, m, 1) for m in (1, 2, 3, 4))


@pytest.fixture(scope="module")
def sales(spark):
    return clean_sales(builders.golden_sales_files(spark), builders.alias_table(spark))


@pytest.fixture(scope="module")
def share(sales):
    return market.market_share(market.sales_cube(sales))


def test_cohorts_keep_months_without_buyers(share):
    got = {tuple(r) for r in responses.focal_cohort_retention(share).collect()}
    assert got == {(JAN, 0, 1, 1, 1.0, 4), (JAN, 1, 1, 0, 0.0, 0), (JAN, 2, 1, 1, 1.0, 5), (JAN, 3, 1, 0, 0.0, 0),
                   (FEB, 0, 1, 1, 1.0, 5), (FEB, 1, 1, 0, 0.0, 0), (FEB, 2, 1, 1, 1.0, 4)}


def test_units_are_credited_by_weight_of_contacts(spark, share):
    log = builders.crm_table(spark, [("a1", "2020-12-9", "r1"), ("a1", "2021-01-05", "r1"), ("a1", "2021-1-20", "r2")])
    events = typed_events(log.withColumn("rep_id", F.col("event_type")))
    got = {(r["rep_id"], r["date"]): (pytest.approx(r["units"]), r["accounts"])
           for r in responses.crm_rep_attribution(share, events).collect()}
    assert got == {("r1", JAN): (4 * 0.8 / 1.4, 1), ("r2", JAN): (4 * 0.6 / 1.4, 1), ("r1", MAR): (2.5, 1),
                   ("r2", MAR): (2.5, 1), (None, FEB): (5.0, 1), (None, APR): (4.0, 1)}


def test_notes_are_searched_whole(spark, sales):
    log = builders.golden_crm(spark)
    note = (F.when(F.col("event_id") == 0, F.concat(F.repeat(F.lit("x"), 5000), F.lit("\nCOMPETITORs, no Allergies")))
            .when(F.col("event_id") == 1, "nothing new").when(F.col("event_id") == 6, "allergic"))
    ownerless = builders.crm_table(spark, [(None, "2021-3-30")]).withColumn("notes", F.lit("compet\nitor"))
    log = log.withColumn("notes", note).union(ownerless)
    features = feature_table(sales, typed_events(log))
    table = responses.note_signal_feature_table(features, log)
    assert table.columns[:len(features.columns)] == features.columns
    got = {(r["acct_id"], r["date"]): tuple(r)[-3:] for r in table.collect()}
    assert got == {("a1", JAN): (1, 1, 0.5), ("a1", FEB): (0, 0, None), ("a1", MAR): (0, 0, 0.5), ("a1", APR): (0, 0, None),
                   ("a2", MAR): (0, 1, 0.5), ("a2", APR): (0, 0, None)}


def _series(spark, events, units):
    """Share and CRM tables of accounts with one row a month."""
    rows = [(f"a{a}", dt.date(2020 + m // 12, m % 12 + 1, 1), int(n), int(u))
            for a, (ns, us) in enumerate(zip(events, units)) for m, (n, u) in enumerate(zip(ns, us))]
    table = spark.createDataFrame(rows, "acct_id string, date date, sum_events long, unit_sales long")
    return (table.select("acct_id", "date", "unit_sales"),
            crm_plans.features_from_counts(table.select("acct_id", "date", "sum_events")))


def test_response_weights_match_a_fit_with_dummies(spark):
    rng = np.random.default_rng(1)
    events, units = rng.integers(1, 9, (4, 20)), rng.integers(0, 30, (4, 20))
    units[3] = 0  # never buys: left out
    x, y = [], []
    for a in range(3):
        now = events[a, 2:].mean()
        for m in range(2, 20):
            x.append([*(events[a, m - k] / now for k in range(3)), *(float(a == b) for b in range(3))])
            y.append(units[a, m] / units[a, 2:].mean())
    expected = np.linalg.lstsq(np.array(x), np.array(y), rcond=None)[0][:3]
    got = responses.crm_response_weights(*_series(spark, events, units)).orderBy("months_before").collect()
    assert [(r["months_before"], r["n"]) for r in got] == [(0, 54), (1, 54), (2, 54)]
    assert [r["weight"] for r in got] == pytest.approx(expected)


def test_response_weights_are_null_if_not_determined(spark):
    got = responses.crm_response_weights(*_series(spark, np.full((2, 9), 3), np.arange(18).reshape(2, 9))).collect()
    assert [(r["months_before"], r["weight"], r["n"]) for r in got] == [(0, None, 14), (1, None, 14), (2, None, 14)]
