"""The worked example: market share, CRM features and the feature table by hand."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from sharelens.plans import crm as crm_plans
from sharelens.plans import market
from sharelens.plans.feature_table import feature_table
from sharelens.sources.crm import typed_events
from sharelens.sources.sales import clean_sales
from tests import builders

D = dt.date


def _rows(df, cols):
    return {(r["acct_id"], r["date"]): tuple(r[c] for c in cols) for r in df.collect()}


def _close(a, b):
    if a is None or b is None:
        return a is None and b is None
    return abs(a - b) <= 1e-9 * max(1.0, abs(b))


@pytest.fixture(scope="module")
def sales(spark):
    return clean_sales(builders.golden_sales_files(spark), builders.alias_table(spark))


@pytest.fixture(scope="module")
def events(spark):
    return typed_events(builders.golden_crm(spark))


def test_market_share_by_hand(sales):
    got = _rows(market.market_share(market.sales_cube(sales), 3),
                ["unit_sales", "all_product_unit_sales", "market_share", "lagged_unit_sales",
                 "lagged_market_share"])
    expected = {
        ("a1", D(2021, 1, 1)): (4, 10, 0.4, None, None),
        ("a1", D(2021, 2, 1)): (0, 20, 0.0, None, None),
        ("a1", D(2021, 3, 1)): (5, 25, 0.2, 3.0, 0.12),
        ("a1", D(2021, 4, 1)): (0, 8, 0.0, 5 / 3, 5 / 24),
        ("a2", D(2021, 1, 1)): (0, 10, 0.0, None, None),
        ("a2", D(2021, 2, 1)): (5, 20, 0.25, None, None),
        ("a2", D(2021, 3, 1)): (0, 25, 0.0, 5 / 3, 1 / 15),
        ("a2", D(2021, 4, 1)): (4, 8, 0.5, 3.0, 0.375),
    }
    assert set(got) == set(expected)
    for key, exp in expected.items():
        assert got[key][:2] == exp[:2], key
        assert all(_close(a, b) for a, b in zip(got[key][2:], exp[2:])), (key, got[key])


def test_market_share_compat_inflates_by_record_count(spark, sales):
    catalog = builders.alias_table(spark).select("product").distinct()
    got = _rows(market.market_share_compat(market.sales_cube(sales), catalog, 3),
                ["all_product_unit_sales", "market_share", "lagged_market_share"])
    assert got[("a1", D(2021, 3, 1))][0] == 50
    assert _close(got[("a1", D(2021, 3, 1))][1], 0.1)
    assert _close(got[("a1", D(2021, 3, 1))][2], 0.06)
    assert got[("a2", D(2021, 4, 1))][0] == 8


def test_crm_features_by_hand(events):
    got = _rows(crm_plans.crm_features(events, 3, [0.2, 0.2, 0.6]),
                ["sum_events", "lagged_sum_events", "lagged_weighted_sum_events"])
    expected = {
        ("a1", D(2021, 1, 1)): (2, None, None), ("a1", D(2021, 2, 1)): (0, None, None),
        ("a1", D(2021, 3, 1)): (1, 1.0, 1.0), ("a1", D(2021, 4, 1)): (3, 4 / 3, 2.0),
        ("a2", D(2021, 3, 1)): (1, None, None), ("a2", D(2021, 4, 1)): (0, None, None),
        ("a2", D(2021, 5, 1)): (1, 2 / 3, 0.8), ("a3", D(2021, 2, 1)): (1, None, None),
    }
    assert set(got) == set(expected)
    for key, exp in expected.items():
        assert got[key][0] == exp[0]
        assert _close(got[key][1], exp[1]) and _close(got[key][2], exp[2]), (key, got[key])


def test_feature_table_joins_after_windows(sales, events):
    table = feature_table(sales, events)
    keys = sorted((r["acct_id"], r["date"]) for r in table.collect())
    assert keys == [("a1", D(2021, m, 1)) for m in (1, 2, 3, 4)] + [("a2", D(2021, 3, 1)), ("a2", D(2021, 4, 1))]


def test_weights_one_zero_give_previous_month(events):
    got = _rows(crm_plans.crm_features(events, 3, [1.0, 0.0]), ["lagged_weighted_sum_events"])
    assert got[("a1", D(2021, 4, 1))] == (1.0,)
    assert got[("a1", D(2021, 1, 1))] == (None,)


def test_window_longer_than_series_gives_nulls(sales):
    rows = market.market_share(market.sales_cube(sales), 6).collect()
    assert all(r["lagged_unit_sales"] is None and r["lagged_market_share"] is None for r in rows)


def test_uniform_weights_match_the_mean(events):
    third = 1 / 3
    rows = crm_plans.crm_features(events, 3, [third, third, third]).collect()
    for r in rows:
        assert _close(r["lagged_weighted_sum_events"], r["lagged_sum_events"])


def test_results_ignore_input_order_and_partitioning(spark, sales, events):
    files = builders.golden_sales_files(spark)
    shuffled = files.orderBy(F.rand(7)).repartition(5)
    alt_sales = clean_sales(shuffled, builders.alias_table(spark))
    alt_events = typed_events(builders.golden_crm(spark).orderBy(F.rand(3)).repartition(4))
    a = feature_table(sales, events)
    b = feature_table(alt_sales, alt_events)
    assert a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()
