"""Erasure of inactive accounts. All rows are made up."""

import json
import os
import tempfile

import pytest
from pyspark.errors import PySparkException

from sharelens.jobs import core
from sharelens.plans.erasure import erase_expired_accounts
from tests.builders import body, crm_table, files_table, record


def _records(text):
    return json.loads(json.loads(text)[0])


def test_only_ids_and_notes_of_inactive_accounts_go(spark):
    old = [{**record("gone", "Globbrin", "2021-01-01", 4.5), "lot": {"no": [1, None], "acct_id": "gone"}},
           record("called", "Globbrin", "2021-01-01", 1), record(None, "Vorbulon", "2021-01-01", 2), {"date": "2021-01-31", "acct_id": "edge"}]
    new = [record("kept", 'a "quoted" ä', "2022-06-15", 3), {"date": "2021-07-01", "acct_id": "edge"}]
    files = [("d/a.json", "2021-02-01", body(old)), ("d/a.json", "2021-02-01", body(old)), ("d/a.json", "2021-03-01", body(old[:1])),
             ("d/b.json", "2022-07-01", body(new)), ("d/c.json", "2022-07-01", body([])), ("d/c.txt", "2022-07-01", "x")]
    crm = crm_table(spark, [("called", "2021-7-1"), ("gone", "2021-06-30"), ("lead", "2020-01-01"), (None, "2020-01-01")])
    crm = crm.fillna("a note", "notes")
    exports, events = erase_expired_accounts(files_table(spark, files), crm)
    found = sorted((r["file_name"], str(r["received_at"])[:10], json.dumps(_records(r["body"]), sort_keys=True)) for r in exports.collect())
    erased = [{**old[0], "acct_id": None}, *old[1:]]
    expected = [("d/a.json", "2021-02-01", erased)] * 2 + [("d/a.json", "2021-03-01", erased[:1]), ("d/b.json", "2022-07-01", new),
                                                             ("d/c.json", "2022-07-01", [])]
    assert found == [(name, at, json.dumps(records, sort_keys=True)) for name, at, records in expected]
    assert events.columns == crm.columns
    assert sorted((r["event_id"], r["acct_id"], r["date"], r["notes"]) for r in events.collect()) == [
        (0, "called", "2021-7-1", "a note"), (1, None, "2021-06-30", None), (2, None, "2020-01-01", None), (3, None, "2020-01-01", "a note")]


def test_malformed_export_fails_by_name(spark):
    with pytest.raises(PySparkException, match="d/a.json"):
        erase_expired_accounts(files_table(spark, [("d/a.json", "2021-02-01", "[]")]), crm_table(spark, [("a", "2021-01-01")]))


def test_market_totals_stay_and_shares_lack_only_expired_accounts(spark):
    source = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    folder = tempfile.mkdtemp(prefix="sharelens-test-")
    core.expired_account_erasure(spark, source, f"{folder}/crm_events.parquet").write.parquet(f"{folder}/sales_files.parquet")
    spark.read.parquet(f"{source}/product_aliases.parquet").write.parquet(f"{folder}/product_aliases.parquet")
    assert sorted(core.monthly_totals(spark, folder).collect()) == sorted(core.monthly_totals(spark, source).collect())
    before, after = ({tuple(r) for r in core.market_share(spark, d).collect()} for d in (source, folder))
    ids = {r["acct_id"] for r in core.market_share(spark, folder).collect()}
    assert after == {r for r in before if r[0] in ids}
    assert core.account_feature_table(spark, folder).count() > 0
