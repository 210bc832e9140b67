"""Each job against its reference SQL, evaluated by DuckDB over the same tables."""

import pytest

from sharelens.jobs import analytics as analytics_jobs
from sharelens.jobs import audits as audit_jobs
from sharelens.jobs import core
from sharelens.plans import analytics, audits, buying, crm, feature_table, market
from sharelens.sources import crm as crm_source
from sharelens.sources import order_views
from sharelens.sources import sales as sales_source
from tests.compare import assert_same_rows, duckdb_rows, spark_rows

CORE = [
    (core.sales_ingest, sales_source.SALES_INGEST_SQL),
    (core.crm_ingest, crm_source.CRM_INGEST_SQL),
    (core.monthly_totals, market.MONTHLY_TOTALS_SQL),
    (core.monthly_totals_compat, market.MONTHLY_TOTALS_COMPAT_SQL),
    (core.sales_calendar, market.SALES_CALENDAR_SQL),
    (core.focal_monthly_units, market.FOCAL_MONTHLY_UNITS_SQL),
    (core.market_share, market.MARKET_SHARE_SQL),
    (core.market_share_compat, market.MARKET_SHARE_COMPAT_SQL),
    (core.crm_monthly_counts, crm.CRM_MONTHLY_COUNTS_SQL),
    (core.crm_gap_filled_counts, crm.CRM_GAP_FILLED_COUNTS_SQL),
    (core.crm_features, crm.CRM_FEATURES_SQL),
    (core.account_feature_table, feature_table.ACCOUNT_FEATURE_TABLE_SQL),
    (core.account_feature_table_compat, feature_table.ACCOUNT_FEATURE_TABLE_COMPAT_SQL),
    (core.shared_view_market_share, order_views.ORDER_VIEW_MARKET_SHARE_SQL),
    (core.shared_view_crm_features, order_views.ORDER_VIEW_CRM_FEATURES_SQL),
    (core.shared_view_feature_table, order_views.ORDER_VIEW_FEATURE_TABLE_SQL),
]


def _by_name(jobs_module, sql_module):
    cases = []
    for name in dir(sql_module):
        if name.endswith("_SQL") and not name.startswith("_"):
            job = getattr(jobs_module, name[:-4].lower(), None)
            if job is not None:
                cases.append((job, getattr(sql_module, name)))
    return cases


CASES = CORE + _by_name(audit_jobs, audits) + _by_name(analytics_jobs, analytics) + _by_name(analytics_jobs, buying)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf01, job, sql):
    assert_same_rows(spark_rows(job(spark, sf01)), duckdb_rows(sf01, sql))


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, job, sql):
    assert_same_rows(spark_rows(job(spark, odd_dir)), duckdb_rows(odd_dir, sql))
