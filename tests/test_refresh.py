"""Refreshes of a stored feature table: equal to the whole job, and no wider than the arrival. All rows are made up."""

import pytest

from sharelens.jobs import core
from sharelens.streaming.refresh import refresh_feature_table, stored_features
from tests.builders import FOCAL, alias_table, body, crm_table, files_table, record
from tests.compare import assert_same_rows, spark_rows

MONTHS = [f"2021-{m:02d}-01" for m in range(1, 7)]


def _file(month, at, units=3, distributor="d1", accounts=("a1", "a2", "a3")):
    records = [record(a, FOCAL, month, units + k) for k, a in enumerate(accounts)] + [record(None, "Vorbulon", month, 10)]
    return f"{distributor}/sales-{month}.json", f"{at} 00:00:00", body(records)


@pytest.fixture
def store(spark, tmp_path):
    """Lands files and events, refreshes, compares with the job over everything so far and gives the number of rows written."""
    files, events, aliases = [], [], alias_table(spark)
    paths = [str(tmp_path / name) for name in ("sales", "crm", "store")]

    def refresh(new_files=(), new_events=()):
        files.extend(new_files)
        events.extend(new_events)
        for rows, make, path in ((new_files, files_table, paths[0]), (new_events, crm_table, paths[1])):
            if rows:
                make(spark, list(rows)).coalesce(1).write.mode("append").parquet(path)
        log = paths[2] + "/features"
        before = stored_features(spark, paths[2]) and spark.read.parquet(log).count()
        refresh_feature_table(spark, *paths[:2], aliases, paths[2])
        wanted = core.features_from(files_table(spark, files), aliases, crm_table(spark, events))
        assert_same_rows(spark_rows(stored_features(spark, paths[2])), spark_rows(wanted))
        return spark.read.parquet(log).count() - before

    return refresh


def test_only_what_depends_on_an_arrival_is_written(store):
    contacts = [(a, f"{month[:8]}10") for a in ("a1", "a2", "a3") for month in MONTHS]
    assert store([_file(month, "2021-07-01") for month in MONTHS[:5]], contacts) == 15
    assert store() == 0
    # A late file without focal sales: the month's total changes, for three accounts.
    assert store([("d2/sales-2021-02-01.json", "2021-08-01 00:00:00", body([record("a9", "Vorbulon", "2021-02-01", 5)]))]) == 3
    # A correction of one account's units in March: its windows see them for three months, the others' totals for one.
    corrected = [record("a1", FOCAL, "2021-03-01", 9), record("a2", FOCAL, "2021-03-01", 4), record("a3", FOCAL, "2021-03-01", 5),
                 record(None, "Vorbulon", "2021-03-01", 10)]
    assert store([("d1/sales-2021-03-01.json", "2021-08-02 00:00:00", body(corrected))]) == 5
    assert store([], [("a2", "2021-01-20")]) == 2  # one event: its month, and the first full window
    assert store([_file(MONTHS[5], "2021-08-03")]) == 3  # a new month
    # The last month is emptied: its rows go, and nothing else changes.
    assert store([(f"d1/sales-{MONTHS[5]}.json", "2021-08-04 00:00:00", body([]))]) == 3
    assert store([_file("2020-12-01", "2021-08-05")]) > 0  # an earlier first month fills windows that weren't full
