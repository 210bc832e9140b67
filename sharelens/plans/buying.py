"""How accounts buy over time: how long they stay, what they switch to, when their share moves, what contacts bring."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

from sharelens.functions.dates import months_between_months, quarter_start
from sharelens.functions.text import normalise_kind
from sharelens.operators.timeseries import month_window
from sharelens.plans.crm import crm_monthly_counts
from sharelens.plans.market import MARKET_SHARE_STEPS, MONTHLY_TOTALS_STEPS, calendar_bounds, month_table, monthly_totals
from sharelens.session import stage
from sharelens.sources.crm import TYPED_EVENTS_CTE
from sharelens.sources.sales import CLEAN_SALES_SQL_CTE

MONTHS_TO_STOP = 3
HISTORY_MONTHS = 3
OUTCOME_MONTHS = 3
PATH_KINDS = 3
MIN_SUPPORT = 0.05
MIN_RUN = 3
# Splits whose costs differ by less than this share of the summed squares are equally good.
COST_TOLERANCE = 1e-9


def focal_account_survival(share: DataFrame, months: int = MONTHS_TO_STOP) -> DataFrame:
    """The share of accounts still buying so many months after their first purchase.

    An account stops in its first month of purchase that ``months`` calendar months without any follow.
    Accounts count for as long as that can be told (a product-limit estimate), so those that joined lately or
    still buy neither raise nor lower the curve. A return after a stop doesn't undo it.
    """
    w = month_window(["acct_id"])
    buys, after = F.col("unit_sales") > 0, w.rowsBetween(1, months)
    stops = buys & (F.count("*").over(after) == months) & (F.max("unit_sales").over(after) == 0)
    last = F.add_months(share.select(F.max("date")).scalar(), -months)
    accounts = (share.select("acct_id", "date", buys.alias("buys"), stops.alias("stops")).groupBy("acct_id")
                .agg(F.min(F.when(F.col("buys"), F.col("date"))).alias("start"), F.min(F.when(F.col("stops"), F.col("date"))).alias("stop"))
                .where(F.col("start") <= last))
    ends = accounts.select(months_between_months(F.coalesce("stop", last), F.col("start")).alias("months_since"), F.col("stop").isNotNull().alias("stopped"))
    by_end = stage(ends.groupBy("months_since").agg(F.count("*").alias("n"), F.count_if("stopped").alias("stopped")), "ends")
    # One row per month since the start from here on.
    every = by_end.agg(F.max("months_since").alias("most")).where("most IS NOT NULL").select(
        F.explode(F.sequence(F.lit(0), "most")).alias("months_since"))
    later = Window.orderBy("months_since").rowsBetween(0, Window.unboundedFollowing)
    so_far = Window.orderBy("months_since").rowsBetween(Window.unboundedPreceding, 0)
    curve = every.join(by_end, "months_since", "left").select(
        "months_since", F.sum("n").over(later).alias("at_risk"), F.coalesce("stopped", F.lit(0)).cast("bigint").alias("stopped"))
    stay = 1 - F.col("stopped") / F.col("at_risk")
    return curve.select("*", F.aggregate(F.collect_list(stay).over(so_far), F.lit(1.0), lambda a, b: a * b).alias("survival"))


def crm_contact_effect(share: DataFrame, events: DataFrame) -> DataFrame:
    """How many more focal units accounts buy after a renewed contact than uncontacted ones with the nearest history.

    Accounts are matched through the number of accounts at each history of a month, so no pair of accounts is
    ever formed. One row per month that has both sorts, and one without a date over all of them.
    """
    w = month_window(["acct_id"])
    before, after = w.rowsBetween(-HISTORY_MONTHS, -1), w.rowsBetween(0, OUTCOME_MONTHS - 1)
    rows = share.select("acct_id", "date", "unit_sales").join(crm_monthly_counts(events), ["acct_id", "date"], "left")
    rows = rows.withColumn("contacts", F.coalesce("sum_events", F.lit(0))).select(
        "date", (F.col("contacts") > 0).alias("contacted"), F.sum("contacts").over(before).alias("recent"),
        F.sum("unit_sales").over(before).alias("history"), F.sum("unit_sales").over(after).alias("outcome"),
        (F.count("*").over(before) + F.count("*").over(after)).alias("months"))
    rows = rows.where((F.col("months") == HISTORY_MONTHS + OUTCOME_MONTHS) & (F.col("recent") == 0))
    either = lambda held, value: F.sum(F.when(held, value).otherwise(0))
    levels = stage(rows.groupBy("date", "history").agg(
        F.count_if("contacted").alias("contacted"), either(F.col("contacted"), F.col("outcome")).alias("outcome"),
        F.count_if(~F.col("contacted")).alias("others"), either(~F.col("contacted"), F.col("outcome")).alias("others_outcome")), "histories")
    other = F.when(F.col("others") > 0, F.struct("history", "others", "others_outcome"))
    by_history = Window.partitionBy("date").orderBy("history")
    found = levels.select(
        "*", F.last(other, ignorenulls=True).over(by_history.rowsBetween(Window.unboundedPreceding, 0)).alias("below"),
        F.first(other, ignorenulls=True).over(by_history.rowsBetween(0, Window.unboundedFollowing)).alias("above"))
    down, up = F.col("history") - F.col("below.history"), F.col("above.history") - F.col("history")
    gap = F.least(down, up)  # a side without accounts is null and left out
    part = lambda name: F.when(down == gap, F.col(f"below.{name}")).otherwise(0) + F.when((up == gap) & (up > 0), F.col(f"above.{name}")).otherwise(0)
    found = found.where(F.col("contacted") > 0).select(
        "date", "contacted", "outcome", (F.col("contacted") * part("others_outcome") / part("others")).alias("expected"),
        (F.col("contacted") * gap).alias("gap")).where("gap IS NOT NULL")
    mean = lambda name: F.sum(name) / F.sum("contacted")
    return (found.rollup("date").agg(F.sum("contacted").alias("contacted"), *[mean(c).alias(f"mean_{c}") for c in ("outcome", "expected", "gap")])
            .select("date", "contacted", F.col("mean_outcome").alias("outcome"), F.col("mean_expected").alias("expected"),
                    F.col("mean_gap").alias("gap"), (F.col("mean_outcome") - F.col("mean_expected")).alias("effect")))


def product_switching(cube: DataFrame) -> DataFrame:
    """Units that accounts moved from one product to another between whole calendar quarters.

    Within an account and quarter, what falling products lost goes to the rising ones in proportion. What is left
    over was bought less (no target) or more (no source).
    """
    lo, hi = calendar_bounds(month_table(monthly_totals(cube)))
    first = F.when(quarter_start(lo) == lo, lo).otherwise(F.add_months(quarter_start(lo), 3))
    last = F.add_months(quarter_start(F.add_months(hi, 1)), -3)
    units = cube.where("acct_id IS NOT NULL").select("acct_id", "product_name", quarter_start("date").alias("date"), "unit_sales")
    # Units count for their quarter and against the next one: their sum is the change, without filling gaps.
    changes = (units.where(F.col("date").between(first, last))
               .select("acct_id", "product_name", F.inline(F.array(F.struct(F.col("date").alias("date"), F.col("unit_sales").alias("change")),
                                                                   F.struct(F.add_months("date", 3).alias("date"), (-F.col("unit_sales")).alias("change")))))
               .where((F.col("date") > first) & (F.col("date") <= last))
               .groupBy("acct_id", "date", "product_name").agg(F.sum("change").alias("change")).where("change <> 0"))
    side = lambda sign: F.collect_list(F.when(sign * F.col("change") > 0, F.struct("product_name", F.abs("change").alias("units"))))
    total = lambda side: F.aggregate(side, F.lit(0).cast("bigint"), lambda sum_, p: sum_ + p["units"])
    accounts = (changes.groupBy("acct_id", "date").agg(side(F.lit(-1)).alias("down"), side(F.lit(1)).alias("up"))  # at most one entry a product
                .select("date", "down", "up", total("down").alias("lost"), total("up").alias("won")))
    rest = lambda more, less: F.when(F.col(more) > F.col(less), F.array(F.struct(
        F.lit(None).cast("string").alias("product_name"), (F.col(more) - F.col(less)).alias("units")))).otherwise(F.array())
    moves = accounts.select("date", F.greatest("lost", "won").alias("all"), F.explode(F.concat("down", rest("won", "lost"))).alias("source"),
                            F.concat("up", rest("lost", "won")).alias("up"))
    moves = moves.select("date", "all", "source", F.explode("up").alias("target")).where(
        "source.product_name IS NOT NULL OR target.product_name IS NOT NULL")
    return (moves.groupBy("date", F.col("source.product_name").alias("from_product"), F.col("target.product_name").alias("to_product"))
            .agg(F.sum(F.col("source.units") * F.col("target.units") / F.col("all")).alias("units"), F.count("*").alias("accounts")))


def run_lengths(values: np.ndarray) -> list[int]:
    """The lengths of the runs that split ``values`` at least cost: squared distance from each run's mean, and a price per run."""
    n = len(values)
    price = np.log(n) * np.mean(np.diff(values) ** 2) if n > 1 else 0.0  # twice log n times half the mean
    if n < 2 * MIN_RUN or price == 0:
        return [n]
    tolerance = COST_TOLERANCE * np.sum(values ** 2)
    sums, squares = (np.concatenate([[0.0], np.cumsum(x)]) for x in (values - values.mean(), (values - values.mean()) ** 2))
    best, end = np.full(n + 1, np.inf), np.zeros(n, int)
    best[n] = -price  # the last run needs no further one
    for start in range(n - MIN_RUN, -1, -1):
        ends = np.arange(start + MIN_RUN, n + 1)
        costs = squares[ends] - squares[start] - (sums[ends] - sums[start]) ** 2 / (ends - start) + price + best[ends]
        end[start] = ends[np.argmax(costs < costs.min() + tolerance)]  # of equal ones the first
        best[start] = costs.min()
    runs, start = [], 0
    while start < n:
        runs.append(int(end[start] - start))
        start = end[start]
    return runs


@F.arrow_udf(ArrayType(IntegerType()))
def _runs(series: pa.Array) -> pa.Array:
    return pa.array([run_lengths(np.array(values)) for values in series.to_pylist()], pa.list_(pa.int32()))


def share_level_shifts(share: DataFrame) -> DataFrame:
    """The runs of months in which an account's share kept one level, and the level before.

    The split of a series into runs of at least three months is the best one of all, where each further run must
    lower the squared distance from the runs' means by more than the series' own noise would.
    """
    series = (share.where("market_share IS NOT NULL").groupBy("acct_id")  # a row per calendar month
              .agg(F.sort_array(F.collect_list(F.struct("date", "market_share"))).alias("rows")))
    runs = series.select("acct_id", "rows", _runs(F.col("rows.market_share")).alias("runs"))
    runs = runs.select("acct_id", "rows", "runs", F.posexplode("runs").alias("at", "months"))
    start = F.aggregate(F.slice("runs", 1, F.col("at")), F.lit(0), lambda a, b: a + b)
    runs = runs.select("acct_id", "at", "months", F.slice("rows", start + 1, F.col("months")).alias("run"))
    mean = F.aggregate("run.market_share", F.lit(0.0), lambda a, b: a + b) / F.col("months")
    return runs.select("acct_id", F.col("run")[0]["date"].alias("first_month"), F.element_at("run", -1)["date"].alias("last_month"),
                       "months", mean.alias("mean_share")).withColumn(
        "previous_share", F.lag("mean_share").over(Window.partitionBy("acct_id").orderBy("first_month")))


def contact_paths(share: DataFrame, events: DataFrame, kinds: int = PATH_KINDS, min_support: float = MIN_SUPPORT) -> DataFrame:
    """Sequences of up to ``kinds`` contact kinds, on different days, that precede many accounts' first focal purchase.

    A path can only be usual if its beginning is, so paths grow kind by kind from the usual ones. An account keeps the
    earliest day on which each path was complete: what comes later may continue it.
    """
    first = share.where("unit_sales > 0").groupBy("acct_id").agg(F.min("date").alias("bought"))
    contacts = (events.where("event_type IS NOT NULL").join(first, "acct_id").where("date < bought")
                .groupBy("acct_id", normalise_kind("event_type").alias("kind")).agg(F.sort_array(F.collect_set("date")).alias("days")))
    contacts = stage(contacts, "contacts")  # days are few, however many events an account has
    counted = contacts.select(F.count_distinct("acct_id")).scalar()

    def usual(paths: DataFrame) -> DataFrame:
        counts = paths.groupBy("path").agg(F.count("*").alias("accounts"))
        return counts.withColumn("support", F.col("accounts") / counted).where(F.col("support") >= min_support)

    paths = contacts.select("acct_id", F.array("kind").alias("path"), F.col("days")[0].alias("done"))
    found = [stage(usual(paths), "paths")]
    contacts = contacts.join(found[0].select(F.col("path")[0].alias("kind")), "kind", "left_semi")
    for _ in range(kinds - 1):
        held = paths.join(found[-1].select("path"), "path", "left_semi").join(contacts, "acct_id")
        held = held.withColumn("next", F.array_min(F.filter("days", lambda day: day > F.col("done")))).where("next IS NOT NULL")
        paths = stage(held.select("acct_id", F.concat("path", F.array("kind")).alias("path"), F.col("next").alias("done")), "account-paths")
        found.append(stage(usual(paths), "paths"))
    every = found[0]
    for more in found[1:]:
        every = every.unionByName(more)
    return every


# Reference SQL (DuckDB dialect) over sales_files, product_aliases and crm_events.
_SHARE_SQL = CLEAN_SALES_SQL_CTE + ",\n" + TYPED_EVENTS_CTE + MARKET_SHARE_STEPS

FOCAL_ACCOUNT_SURVIVAL_SQL = _SHARE_SQL + """,
bounds AS (SELECT CAST(max(date) - INTERVAL 3 MONTH AS DATE) AS l FROM share),
stops AS (
    SELECT s.acct_id, min(s.date) AS stop FROM share s, bounds WHERE s.unit_sales > 0 AND s.date <= l AND NOT EXISTS (
        SELECT 1 FROM share n WHERE n.acct_id = s.acct_id AND n.unit_sales > 0
        AND n.date > s.date AND n.date <= s.date + INTERVAL 3 MONTH) GROUP BY 1
),
lives AS (
    SELECT f.acct_id, datediff('month', start, stop) AS stopped_at, datediff('month', start, l) AS judged_to
    FROM (SELECT acct_id, min(date) AS start FROM share WHERE unit_sales > 0 GROUP BY 1) f LEFT JOIN stops USING (acct_id), bounds
),
curve AS (
    SELECT k AS months_since, count(*) AS at_risk, count(*) FILTER (WHERE stopped_at = k) AS stopped
    FROM lives, range(0, 1000) r(k) WHERE k <= judged_to AND (stopped_at IS NULL OR stopped_at >= k) GROUP BY k
)
SELECT CAST(months_since AS INTEGER) AS months_since, at_risk, stopped,
       product(1 - stopped / at_risk) OVER (ORDER BY months_since) AS survival
FROM curve"""

CRM_CONTACT_EFFECT_SQL = _SHARE_SQL + """,
counts AS (SELECT acct_id, month AS date, count(*) AS n FROM events GROUP BY 1, 2),
months AS (SELECT s.acct_id, s.date, s.unit_sales AS u, COALESCE(n, 0) AS n FROM share s LEFT JOIN counts USING (acct_id, date)),
cases AS (
    SELECT date, n > 0 AS contacted, sum(n) OVER b AS recent, sum(u) OVER b AS history, sum(u) OVER a AS outcome,
           count(*) OVER b + count(*) OVER a AS rows_seen
    FROM months WINDOW b AS (PARTITION BY acct_id ORDER BY date ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING),
                       a AS (PARTITION BY acct_id ORDER BY date ROWS BETWEEN CURRENT ROW AND 2 FOLLOWING)
),
usable AS (SELECT * FROM cases WHERE rows_seen = 6 AND recent = 0),
levels AS (SELECT date, history, avg(outcome) AS mean, count(*) AS n FROM usable WHERE NOT contacted GROUP BY 1, 2),
wanted AS (SELECT date, history, outcome, row_number() OVER () AS id FROM usable WHERE contacted),
near AS (SELECT w.id, min(abs(w.history - l.history)) AS gap FROM wanted w JOIN levels l USING (date) GROUP BY 1),
matched AS (
    SELECT w.id, any_value(w.date) AS date, any_value(w.outcome) AS outcome, sum(l.mean * l.n) / sum(l.n) AS expected, any_value(gap) AS gap
    FROM wanted w JOIN near USING (id) JOIN levels l ON l.date = w.date AND abs(w.history - l.history) = gap GROUP BY 1
)
SELECT date, count(*) AS contacted, avg(outcome) AS outcome, avg(expected) AS expected, CAST(avg(gap) AS DOUBLE) AS gap,
       avg(outcome) - avg(expected) AS effect
FROM matched GROUP BY ROLLUP (date) HAVING count(*) > 0"""

PRODUCT_SWITCHING_SQL = CLEAN_SALES_SQL_CTE + MONTHLY_TOTALS_STEPS + """,
quarters AS (
    SELECT CAST(q AS DATE) AS q FROM (SELECT unnest(generate_series(date_trunc('quarter', (SELECT min(date) FROM totals)),
                                                                    (SELECT max(date) FROM totals), INTERVAL 3 MONTH)) AS q)
    WHERE q >= (SELECT min(date) FROM totals) AND q + INTERVAL 2 MONTH <= (SELECT max(date) FROM totals)
),
units AS (
    SELECT acct_id, product_name AS p, CAST(date_trunc('quarter', date) AS DATE) AS q, sum(unit_sales) AS u
    FROM sales WHERE acct_id IS NOT NULL GROUP BY 1, 2, 3
),
changes AS (
    SELECT k.acct_id, k.p, quarters.q, COALESCE(now.u, 0) - COALESCE(before.u, 0) AS d
    FROM (SELECT DISTINCT acct_id, p FROM units) k CROSS JOIN quarters
    LEFT JOIN units now ON now.acct_id = k.acct_id AND now.p = k.p AND now.q = quarters.q
    LEFT JOIN units before ON before.acct_id = k.acct_id AND before.p = k.p AND before.q = quarters.q - INTERVAL 3 MONTH
    WHERE quarters.q > (SELECT min(q) FROM quarters)
),
sides AS (SELECT acct_id, q, sum(greatest(-d, 0)) AS l, sum(greatest(d, 0)) AS g FROM changes GROUP BY 1, 2),
moves AS (
    SELECT q, f.p AS a, r.p AS b, CAST(-f.d AS DOUBLE) * r.d / greatest(l, g) AS u
    FROM changes f JOIN changes r USING (acct_id, q) JOIN sides USING (acct_id, q) WHERE f.d < 0 AND r.d > 0
    UNION ALL SELECT q, p, NULL, CAST(-d AS DOUBLE) * (l - g) / l FROM changes JOIN sides USING (acct_id, q) WHERE d < 0 AND l > g
    UNION ALL SELECT q, NULL, p, CAST(d AS DOUBLE) * (g - l) / g FROM changes JOIN sides USING (acct_id, q) WHERE d > 0 AND g > l
)
SELECT q AS date, a AS from_product, b AS to_product, sum(u) AS units, count(*) AS accounts FROM moves GROUP BY 1, 2, 3"""

CONTACT_PATHS_TO_FIRST_PURCHASE_SQL = _SHARE_SQL + r""",
buyers AS (SELECT acct_id, min(date) AS bought FROM share WHERE unit_sales > 0 GROUP BY 1),
contacts AS (
    SELECT DISTINCT acct_id, e.date AS day, lower(regexp_replace(event_type, '^[\s\p{Z}\x{0B}\x{85}]+|[\s\p{Z}\x{0B}\x{85}]+$', '', 'g')) AS kind
    FROM events e JOIN buyers USING (acct_id) WHERE e.date < bought AND event_type IS NOT NULL
),
paths AS (
    SELECT acct_id, [kind] AS path FROM contacts
    UNION SELECT a.acct_id, [a.kind, b.kind] FROM contacts a JOIN contacts b ON b.acct_id = a.acct_id AND b.day > a.day
    UNION SELECT a.acct_id, [a.kind, b.kind, c.kind] FROM contacts a JOIN contacts b ON b.acct_id = a.acct_id AND b.day > a.day
          JOIN contacts c ON c.acct_id = a.acct_id AND c.day > b.day
),
counted AS (SELECT count(DISTINCT acct_id) AS n FROM contacts)
SELECT path, count(*) AS accounts, count(*) / any_value(n) AS support FROM paths, counted GROUP BY path HAVING count(*) / any_value(n) >= 0.05"""
