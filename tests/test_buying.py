"""Level shifts, contact effects and spellings against exhaustive versions and hand-made cases. All rows are made up."""

import datetime as dt
import random
from itertools import combinations

import numpy as np
import pytest

from sharelens.plans import buying
from sharelens.plans.spellings import product_name_suggestions
from tests.builders import crm_table


def _month(k):
    return dt.date(2021 + k // 12, k % 12 + 1, 1)


def _share(spark, series):
    """``series``: account to its monthly units; the share is a hundredth of them."""
    rows = [(acct, _month(k), u, u / 100) for acct, units in series.items() for k, u in enumerate(units)]
    return spark.createDataFrame(rows, "acct_id string, date date, unit_sales long, market_share double")


def test_runs_equal_the_best_of_all_splits():
    rng = np.random.default_rng(3)
    for n in [*range(1, 13)] * 6:
        values = rng.integers(0, 4, n) / 10 + (np.arange(n) >= n // 2) * rng.choice([0, 0.5])
        noise = np.mean(np.diff(values) ** 2) / 2 if n > 1 else 0
        splits = [[n]]
        if n >= 6 and noise:
            splits = [list(np.diff([0, *cuts, n])) for k in range(n) for cuts in combinations(range(1, n), k)]
        cost = lambda runs: sum(np.sum((part - part.mean()) ** 2) for part in np.split(values, np.cumsum(runs)[:-1])) + 2 * np.log(n) * noise * (len(runs) - 1)
        allowed = [runs for runs in splits if runs == [n] or min(runs) >= 3]
        least = min(map(cost, allowed))
        assert buying.run_lengths(values) == min(runs for runs in allowed if cost(runs) <= least + 1e-9 * np.sum(values ** 2))


def test_planted_level_shift_is_found(spark):
    found = buying.share_level_shifts(_share(spark, {"a": [10, 12, 10, 11, 40, 41, 39, 40, 42], "b": [5] * 7, "c": [1, 9]})).collect()
    assert [(r.acct_id, r.first_month, r.last_month, r.months, round(r.mean_share, 4), r.previous_share and round(r.previous_share, 4))
            for r in sorted(found)] == [("a", _month(0), _month(3), 4, 0.1075, None), ("a", _month(4), _month(8), 5, 0.404, 0.1075),
                                        ("b", _month(0), _month(6), 7, 0.05, None), ("c", _month(0), _month(1), 2, 0.05, None)]


def test_survival_counts_accounts_only_while_they_can_be_judged(spark):
    share = _share(spark, {"stops": [0, 1, 1, 0, 0, 0, 5, 0], "stays": [1] * 8, "late": [0] * 6 + [1, 1], "at once": [2] + [0] * 7, "never": [0] * 8})
    rows = buying.focal_account_survival(share).orderBy("months_since").collect()
    assert [(r.months_since, r.at_risk, r.stopped) for r in rows] == [(0, 3, 1), (1, 2, 1), (2, 1, 0), (3, 1, 0), (4, 1, 0)]
    assert [r.survival for r in rows] == pytest.approx([2 / 3, 1 / 3, 1 / 3, 1 / 3, 1 / 3])


def test_contact_effect_recovers_what_was_planted(spark):
    rng = random.Random(2)
    units = {f"a{k}": [level := rng.randint(1, 5)] * 3 + [level + 4 * (k % 2)] * 3 for k in range(60)}
    events = crm_table(spark, [(f"a{k}", "2021-04-05") for k in range(1, 60, 2)]).selectExpr(
        "acct_id", "trunc(to_date(date, 'yyyy-M-d'), 'month') AS month")
    month, total = buying.crm_contact_effect(_share(spark, units), events).orderBy("date", ascending=False).collect()
    assert (month.date, month.contacted, month.gap, month.effect) == (_month(3), 30, 0, 12) and total[1:] == month[1:] and total.date is None


def _distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (x != y)))
    return row[-1]


def test_suggestions_equal_a_comparison_with_every_name(spark):
    rng = random.Random(9)
    names = {"".join(rng.choices("abcäö", k=rng.randint(1, 7))): f"P{k % 5}" for k in range(40)} | {"A long name " * 5: "P1", "": "P2"}
    asked = ["".join(rng.choices("abcäöAB", k=rng.randint(0, 9))) for _ in range(150)] + [*list(names)[:9], "a long name " * 5, "zzzzzzzzzzzz"]
    aliases = spark.createDataFrame([(a, p, p == "P1") for a, p in names.items()], "alias string, product string, focal boolean")
    found = product_name_suggestions(spark.createDataFrame([(f" {x}\t",) for x in asked] + [(None,)], "raw_product_name string"), aliases).collect()
    known = names | {p: p for p in names.values()}
    wanted = {}
    for x in {x.strip() for x in asked}:
        distance, name = min((_distance(x.lower(), n.lower()), n) for n in known if n != x)
        wanted[x] = (sum(y.strip() == x for y in asked), known.get(x), name, distance, known[name])
    assert {r.spelling: tuple(r)[1:] for r in found} == wanted and len(found) == len(wanted)
