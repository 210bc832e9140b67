"""The account-by-month feature table: market share joined with CRM features."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from sharelens.operators.contracts import require_columns
from sharelens.plans import crm as crm_plans
from sharelens.plans import market
from sharelens.sources.crm import TYPED_EVENTS_CTE
from sharelens.sources.sales import CLEAN_SALES_SQL_CTE

FEATURE_COLUMNS = market.SHARE_COLUMNS + ["sum_events", "lagged_sum_events",
                                          "lagged_weighted_sum_events"]


def join_features(share: DataFrame, crm: DataFrame) -> DataFrame:
    """Inner join on (acct_id, date) of two fully computed sides.

    Windows run before the join, so a kept row may draw on months the join drops.
    """
    return share.join(crm, ["acct_id", "date"], "inner").select(*FEATURE_COLUMNS)


def feature_table(sales: DataFrame, events: DataFrame, share_window: int = 3,
                  event_window: int = crm_plans.DEFAULT_EVENT_WINDOW,
                  event_weights: Sequence[float] = crm_plans.DEFAULT_EVENT_WEIGHTS,
                  compat: bool = False, catalog: DataFrame | None = None,
                  cube: DataFrame | None = None) -> DataFrame:
    """The whole job over a clean sales table and typed CRM events.

    Column contracts are checked at each stage boundary. With ``compat`` the
    share side keeps the legacy arithmetic (needs ``catalog``). A sales cube
    already built from ``sales`` may be passed to avoid building it again.
    """
    require_columns(sales, market.SALES_STAGE_INPUT, "monthly_totals", "input")
    require_columns(sales, market.SALES_STAGE_INPUT, "market_share", "input")
    cube = market.sales_cube(sales) if cube is None else cube
    require_columns(market.monthly_totals(cube), market.TOTALS_OUTPUT, "monthly_totals", "output")
    if compat:
        if catalog is None:
            raise ValueError("compat mode needs the product catalogue")
        share = market.market_share_compat(cube, catalog, share_window)
    else:
        share = market.market_share(cube, share_window)
    crm = crm_plans.crm_features(events, event_window, event_weights)
    return join_features(share, crm)


# Reference SQL (DuckDB dialect) of the feature table over sales_files,
# product_aliases and crm_events, default and compat arithmetic.
_FEATURE_SELECT = """
SELECT share.*, crm.sum_events, crm.lagged_sum_events, crm.lagged_weighted_sum_events
FROM share JOIN crm ON crm.acct_id = share.acct_id AND crm.date = share.date"""

ACCOUNT_FEATURE_TABLE_SQL = (CLEAN_SALES_SQL_CTE + ",\n" + TYPED_EVENTS_CTE + market.MARKET_SHARE_STEPS
                             + crm_plans.CRM_FEATURE_STEPS + _FEATURE_SELECT)

ACCOUNT_FEATURE_TABLE_COMPAT_SQL = (CLEAN_SALES_SQL_CTE + ",\n" + TYPED_EVENTS_CTE
                                    + market.MARKET_SHARE_COMPAT_STEPS + crm_plans.CRM_FEATURE_STEPS
                                    + _FEATURE_SELECT)
