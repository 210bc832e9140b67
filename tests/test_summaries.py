"""Pivot, approximate summaries and output checks on the worked example, by hand."""

import datetime as dt

import pytest

from sharelens.jobs import analytics as analytics_jobs
from sharelens.operators.contracts import ContractError
from sharelens.plans import approx, checks, market, pivot
from sharelens.plans import crm as crm_plans
from sharelens.sources.crm import typed_events
from sharelens.sources.sales import clean_sales
from tests import builders

JAN, FEB, MAR, APR = (dt.date(2021, m, 1) for m in (1, 2, 3, 4))


@pytest.fixture(scope="module")
def cube(spark):
    return market.sales_cube(clean_sales(builders.golden_sales_files(spark), builders.alias_table(spark)))


@pytest.fixture(scope="module")
def events(spark):
    return typed_events(builders.golden_crm(spark))


def test_pivot_loses_the_total_of_a_month_without_a_product(spark, cube):
    products = pivot.catalogue_products(builders.alias_table(spark))
    assert set(products) == {"Globberin", "Snafflelax", "Vorbulon", "Beeblizox"}
    got = {r["date"]: (r["globberin"], r["snafflelax"], r["vorbulon"], r["beeblizox"], r["total_compat"])
           for r in pivot.product_month_pivot(cube.where(~((cube.date == JAN) & (cube.product_name == "Vorbulon"))),
                                              products).collect()}
    assert got == {JAN: (2, 4, None, 2, None), FEB: (5, 5, 5, 5, 20), MAR: (10, 5, 5, 5, 25), APR: (2, 4, 2, 0, 8)}


def test_distinct_accounts_of_few_are_exact(cube, events):
    got = {tuple(r) for r in approx.approx_distinct_accounts_per_month(cube, events).collect()}
    assert got == {(JAN, 2, 1), (FEB, 2, 1), (MAR, 2, 2), (APR, 2, 1)}


def test_quartiles_have_the_right_rank(spark):
    share = spark.range(1, 1001).selectExpr("DATE'2021-01-01' AS date", "id / 1000D AS market_share").union(
        spark.sql("SELECT DATE'2021-01-01', CAST(NULL AS double)"))
    [row] = approx.approx_share_quantiles(share).collect()
    assert row["n"] == 1000
    assert [row["q25"], row["q50"], row["q75"]] == pytest.approx([0.25, 0.5, 0.75], abs=0.01)


def test_heavy_accounts_reach_the_fraction(events):
    got = {tuple(r) for r in approx.approx_heavy_crm_accounts(events, 0.2).collect()}
    assert got == {("a1", 6, 6 / 9), ("a2", 2, 2 / 9)}


def test_invariants_hold_and_find_broken_outputs(cube, events):
    share, crm = market.market_share(cube), crm_plans.crm_features(events)
    names = ["share_keys_unique", "share_series_complete", "crm_series_gap_free", "crm_sums_kept", "share_units_kept",
             "weights_match_mean"]
    violations = lambda s, c: dict(map(tuple, checks.feature_invariants(cube, events, s, c).collect()))
    assert violations(share, crm) == dict.fromkeys(names, 0)
    # A month that all accounts lack, and a gap in one account's CRM series.
    broken = violations(share.where(share.date != FEB), crm.where((crm.acct_id != "a1") | (crm.date != FEB)))
    assert broken == dict(zip(names, [0, 2, 1, 0, 1, 2]))
    assert violations(share.union(share.limit(1)), crm.where("sum_events <> 3"))["share_keys_unique"] == 1


def test_column_contracts_name_every_required_column(spark, sf001, events):
    rows = analytics_jobs.stage_column_contracts(spark, sf001).collect()
    assert len(rows) == sum(len(names) for _, _, names in checks.STAGE_CONTRACTS) and all(r["present"] for r in rows)
    stages = {(stage, side): events for stage, side, _ in checks.STAGE_CONTRACTS}
    with pytest.raises(ContractError, match="monthly_totals: column product_name"):
        checks.stage_column_contracts(spark, stages)
