"""The exponential activity score against a direct evaluation of its recurrence."""

import pytest

from sharelens.jobs import analytics as analytics_jobs
from sharelens.plans import analytics
from sharelens.plans import crm as crm_plans
from sharelens.sources.crm import typed_events
from tests import builders


@pytest.mark.parametrize("alpha", [0.5, 0.2, 1.0])
def test_score_follows_the_recurrence(spark, alpha):
    events = typed_events(builders.golden_crm(spark))
    filled = crm_plans.crm_gap_filled_counts(events)
    got = {(r["acct_id"], r["date"]): r["score"]
           for r in analytics.exponential_activity_score(filled, alpha).collect()}
    series = {}
    for r in filled.orderBy("acct_id", "date").collect():
        series.setdefault(r["acct_id"], []).append((r["date"], r["sum_events"]))
    for acct, months in series.items():
        score = None
        for date, n in months:
            score = float(n) if score is None else alpha * n + (1 - alpha) * score
            assert got[(acct, date)] == pytest.approx(score, rel=1e-12)


def test_score_on_the_tables(spark, sf01):
    rows = analytics_jobs.exponential_activity_score(spark, sf01).collect()
    assert len(rows) == crm_plans.crm_gap_filled_counts(
        typed_events(spark.read.parquet(f"{sf01}/crm_events.parquet"))).count()
    assert all(r["score"] >= 0 for r in rows)
