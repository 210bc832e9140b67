"""Physical plan checks: no Python evaluation, partitioned windows, pruned scans."""

from sharelens.jobs import core


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_feature_table_runs_without_python_and_with_partitioned_windows(spark, sf001):
    plan = _plan(core.account_feature_table(spark, sf001))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    windows = [line for line in plan.splitlines() if line.strip().startswith(("Window [", "+- Window ["))]
    assert windows
    for line in windows:
        assert "], [], [" not in line, line


def test_crm_scan_reads_only_needed_columns(spark, sf001):
    plan = _plan(core.crm_features(spark, sf001))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line or "Scan parquet" in line]
    assert scan and all("notes" not in line for line in scan)
    assert any("IsNotNull(acct_id)" in line for line in scan)
