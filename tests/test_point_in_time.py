"""Each month's rows equal the feature table over what was known at the month's cut-off. All rows are made up."""

import datetime as dt
import random

from pyspark.sql import functions as F

from sharelens.jobs import core
from sharelens.plans.point_in_time import point_in_time_features
from tests.builders import FOCAL, alias_table, body, files_table, record
from tests.compare import assert_same_rows, spark_rows

MONTHS = [f"2021-{m:02d}-01" for m in range(1, 7)]


def _inputs(spark):
    """Six months with late, corrected, emptied and doubled files, and events logged late or dated far off."""
    rng = random.Random(8)
    accounts, files, events = [f"a{k}" for k in range(7)] + [None], [], []
    for month in MONTHS:
        for distributor in ("d1", "d2"):
            name = f"{distributor}/sales-{month}.json"
            for delay in [rng.choice([2, 5, 33, 41]), *sorted(rng.sample([42, 45, 70, 100, 130], rng.choice([0, 0, 1, 2])))]:
                records = [record(rng.choice(accounts[:7] if month > "2021-02" else accounts[4:]), rng.choice([FOCAL, "Vorbulon"]), month,
                                  rng.randint(0, 5)) for _ in range(rng.choice([0, 3, 8]))]
                at = dt.datetime.fromisoformat(month) + dt.timedelta(days=delay)
                files += [(name, at.isoformat(" "), body(records))] * rng.choice([1, 1, 2])
    for k in range(160):
        day = dt.date(2021, 1, 1) + dt.timedelta(days=rng.randrange(200))
        logged = dt.datetime.combine(day, dt.time()) + dt.timedelta(days=rng.choice([0, 1, 9, 12, 45, 90]))
        events.append((k, rng.choice(accounts), str(day if k % 30 else day.replace(year=2011)), "call", "r1", logged, None))
    crm = spark.createDataFrame(events, "event_id bigint, acct_id string, date string, event_type string, rep_id string, "
                                        "logged_at timestamp_ntz, notes string")
    return files_table(spark, files), alias_table(spark), crm


def test_every_month_equals_the_job_over_what_was_known_then(spark):
    files, aliases, events = (df.cache() for df in _inputs(spark))
    found = point_in_time_features(files, aliases, events).cache()
    columns, total = [c for c in found.columns if c != "as_of"], 0
    for month in map(dt.date.fromisoformat, [*MONTHS, "2021-07-01"]):
        cut = dt.datetime(month.year, month.month + 1, 11)
        wanted = core.features_from(files.where(F.col("received_at") < F.lit(cut).cast("timestamp_ntz")), aliases,
                                    events.where(F.col("logged_at") < F.lit(cut).cast("timestamp_ntz"))).where(F.col("date") == month)
        rows = found.where(F.col("date") == month)
        assert_same_rows(spark_rows(rows.select(*columns)), spark_rows(wanted))
        assert {r.as_of for r in rows.select("as_of").collect()} <= {cut}
        total += rows.count()
    assert found.count() == total > 20


def test_no_files_give_no_rows(spark):
    files, aliases, events = _inputs(spark)
    assert point_in_time_features(files.limit(0), aliases, events).count() == 0
