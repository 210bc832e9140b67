"""Gap filling and trailing windows against brute-force versions on random series."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sharelens.operators.timeseries import fill_months, trailing_mean, trailing_weighted_sum


def _month(i):
    return dt.date(2020 + i // 12, i % 12 + 1, 1)


series = st.dictionaries(
    keys=st.tuples(st.sampled_from(["a", "b", "c"]), st.integers(0, 30)),
    values=st.integers(0, 9), min_size=1, max_size=25)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(cells=series, span=st.booleans())
def test_fill_months_matches_brute_force(spark, cells, span):
    rows = [(k, _month(m), v) for (k, m), v in cells.items()]
    sparse = spark.createDataFrame(rows, "acct_id string, date date, n bigint").repartition(3)
    lo, hi = (2, 33) if span else (None, None)
    kwargs = {"span_start": F.lit(_month(lo)), "span_end": F.lit(_month(hi))} if span else {}
    got = {(r["acct_id"], r["date"]): r["n"] for r in fill_months(sparse, ["acct_id"], {"n": 0}, **kwargs).collect()}
    expected = {}
    for key in {k for k, _ in cells}:
        months = [m for k, m in cells if k == key]
        first, last = (min(lo, min(months)), max(hi, max(months))) if span else (min(months), max(months))
        for m in range(first, last + 1):
            expected[(key, _month(m))] = cells.get((key, m), 0)
    assert got == expected
    assert sum(got.values()) == sum(cells.values())


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=st.lists(st.integers(0, 20), min_size=1, max_size=15), n=st.integers(1, 5),
       weights=st.lists(st.floats(0, 1), min_size=1, max_size=4))
def test_trailing_windows_match_brute_force(spark, values, n, weights):
    rows = [("a", _month(i), v) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "acct_id string, date date, x bigint")
    out = (df.select("date", trailing_mean("x", n, ["acct_id"]).alias("m"),
                     trailing_weighted_sum("x", weights, ["acct_id"]).alias("w"))
           .orderBy("date").collect())
    k = len(weights)
    for i, r in enumerate(out):
        if i < n - 1:
            assert r["m"] is None
        else:
            assert abs(r["m"] - sum(values[i - n + 1:i + 1]) / n) < 1e-9
        if i < k - 1:
            assert r["w"] is None
        else:
            exp = sum(weights[j] * values[i - (k - 1) + j] for j in range(k))
            assert abs(r["w"] - exp) < 1e-9 * max(1.0, abs(exp))
