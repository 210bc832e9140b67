"""The feature table without hindsight: every month's rows as they were known soon after the month.

A model trained on today's table would learn from what arrived later: corrected
files, late files, events logged weeks afterwards. Here every delivery and every
event carries the months whose cut-off it was known at, and counts for those alone.

All months are computed in one plan. An account has one timeline of sparse changes:
what becomes known or is replaced in a month, and the units and events that the
month's trailing windows see. Running values over the timeline give what was known
at each month's cut-off, so the inputs are read once, however many months there are.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sharelens.functions.arith import safe_ratio
from sharelens.functions.dates import month_start
from sharelens.operators.timeseries import fill_months
from sharelens.plans.crm import DEFAULT_EVENT_WEIGHTS, DEFAULT_EVENT_WINDOW
from sharelens.plans.feature_table import FEATURE_COLUMNS
from sharelens.plans.market import month_table
from sharelens.session import stage
from sharelens.sources.crm import typed_events
from sharelens.sources.exports import delivery_versions, explode_records, spread_for_decoding
from sharelens.sources.products import canonicalise

ALLOWANCE_DAYS = 10


def cut_off(month: Column, allowance_days: int) -> Column:
    """When a month's rows are fixed: so many days after its end, at midnight."""
    return F.date_add(F.add_months(month, 1), allowance_days).cast("timestamp_ntz")


def first_month_knowing(at: str, allowance_days: int) -> Column:
    """The first month whose cut-off lies behind ``at``."""
    return month_start((F.col(at) - F.make_dt_interval(F.lit(allowance_days))).cast("date"))


def versioned_cube(sales_files: DataFrame, product_aliases: DataFrame, allowance_days: int) -> DataFrame:
    """Units and records per account, focal or not, and month, for each range of months that knew them.

    They count from month ``known`` until before month ``replaced`` (null: for good).
    Deliveries replaced before any cut-off are left out undecoded.
    """
    versions = delivery_versions(sales_files).select(
        "file_name", "body", first_month_knowing("received_at", allowance_days).alias("known"),
        first_month_knowing("replaced_at", allowance_days).alias("replaced"))
    versions = versions.where("replaced IS NULL OR known < replaced")
    sales = canonicalise(explode_records(spread_for_decoding(versions, sales_files)), product_aliases)
    return stage(sales.groupBy("acct_id", "focal", month_start("date").alias("month"), "known", "replaced")
                 .agg(F.coalesce(F.sum("unit_sales"), F.lit(0)).alias("units"), F.count("*").alias("records")), "versions")


def known_market(cube: DataFrame) -> DataFrame:
    """Per month, as known at its cut-off: the units of all accounts and the first and last sales month.

    Months without any known record are left out, and so are months outside the range then known.
    """
    market = month_table(cube.groupBy("month", "known", "replaced").agg(F.sum("units").alias("units")))
    last = F.coalesce(F.add_months("replaced", -1), market.select(F.max("month")).scalar())
    # A few rows per sales month: one for every month of delivery.
    seen = market.where(F.col("known") <= last).select(
        "month", "units", F.explode(F.sequence("known", last, F.expr("INTERVAL 1 MONTH"))).alias("date"))
    return month_table(seen.groupBy("date").agg(
        F.coalesce(F.sum(F.when(F.col("month") == F.col("date"), F.col("units"))), F.lit(0)).cast("bigint").alias("all_product_unit_sales"),
        F.min("month").alias("first_month"), F.max("month").alias("last_month")).where("date BETWEEN first_month AND last_month"))


def _trailing(rows: DataFrame, value: str, months: int, name: str) -> DataFrame:
    """``rows(acct_id, month, known, replaced, ...)`` once for each month whose window of ``months`` sees them.

    The value stands in the column ``<name>_<k>``, k months before the window's last.
    """
    back = F.explode(F.sequence(F.lit(0), F.lit(months - 1))).alias("back")
    seen = (rows.select("*", back).withColumn("date", F.add_months("month", F.col("back")))
            .where("date >= known AND (replaced IS NULL OR date < replaced)"))
    return seen.select("acct_id", "date", *[F.when(F.col("back") == k, F.col(value)).alias(f"{name}_{k}") for k in range(months)])


def point_in_time_features(sales_files: DataFrame, product_aliases: DataFrame, crm_events: DataFrame,
                           allowance_days: int = ALLOWANCE_DAYS, share_window: int = 3, event_window: int = DEFAULT_EVENT_WINDOW,
                           event_weights: Sequence[float] = DEFAULT_EVENT_WEIGHTS) -> DataFrame:
    """The feature table with every month's rows as known ``allowance_days`` after the month, and that time as ``as_of``.

    Rows of a month equal those of the feature table over the files received and the
    events logged before the month's cut-off. Later input never changes them.
    """
    if share_window < 1 or event_window < 1 or not event_weights:
        raise ValueError(f"windows must be at least 1 and weights not empty: {share_window}, {event_window}, {event_weights}")
    cube = versioned_cube(sales_files, product_aliases, allowance_days)
    market = known_market(cube)
    first, last = market.select(F.min("date")).scalar(), market.select(F.max("date")).scalar()

    focal = cube.where("focal AND acct_id IS NOT NULL").select("acct_id", "month", "known", "replaced", "units", "records")
    events = (typed_events(crm_events).groupBy("acct_id", "month", first_month_knowing("logged_at", allowance_days).alias("known"))
              .agg(F.count("*").alias("events")).withColumn("replaced", F.lit(None).cast("date")))
    events = stage(events, "known-events")
    months = max(event_window, len(event_weights))
    changes = [
        _trailing(focal, "units", share_window, "units"), _trailing(events, "events", months, "events"),
        focal.select("acct_id", F.col("known").alias("date"), F.col("records").alias("records")),
        focal.where("replaced IS NOT NULL").select("acct_id", F.col("replaced").alias("date"), (-F.col("records")).alias("records")),
        events.select("acct_id", F.col("known").alias("date"), F.col("month").alias("first_event"), F.col("month").alias("last_event"))]
    merged = changes[0]
    for change in changes[1:]:
        merged = merged.unionByName(change, allowMissingColumns=True)
    # What became known before the first month is known in it; nothing behind the last month matters. So stray dates
    # don't stretch a timeline.
    seen = [f"units_{k}" for k in range(share_window)] + [f"events_{k}" for k in range(months)]
    sparse = (merged.withColumn("date", F.greatest("date", first)).where(F.col("date") <= last).groupBy("acct_id", "date")
              .agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in [*seen, "records"]],
                   F.min("first_event").alias("first_event"), F.max("last_event").alias("last_event")))
    none = F.lit(None).cast("date")
    filled = fill_months(sparse, ["acct_id"], {**dict.fromkeys([*seen, "records"], 0), "first_event": none, "last_event": none},
                         span_end=last)
    so_far = Window.partitionBy("acct_id").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    known = filled.select("acct_id", "date", *seen, F.sum("records").over(so_far).alias("records"),
                          F.min("first_event").over(so_far).alias("first_event"), F.max("last_event").over(so_far).alias("last_event"))
    rows = known.where("records > 0 AND date BETWEEN first_event AND last_event").join(market, "date")

    def trailing(name: str, weights: Sequence[float], start: str) -> Column:
        terms = [F.lit(float(w)) * F.col(f"{name}_{len(weights) - 1 - k}") for k, w in enumerate(weights)]
        return F.when(F.add_months("date", 1 - len(weights)) >= F.col(start), sum(terms[1:], terms[0]))

    mean = lambda name, n, start: trailing(name, [1.0] * n, start) / F.lit(float(n))
    total = F.col("all_product_unit_sales")
    return rows.withColumn("lagged_unit_sales", mean("units", share_window, "first_month")).select(
        "acct_id", "date", F.col("units_0").cast("bigint").alias("unit_sales"), total, safe_ratio(F.col("units_0"), total).alias("market_share"),
        "lagged_unit_sales", safe_ratio(F.col("lagged_unit_sales"), total).alias("lagged_market_share"),
        F.col("events_0").cast("bigint").alias("sum_events"), mean("events", event_window, "first_event").alias("lagged_sum_events"),
        trailing("events", event_weights, "first_event").alias("lagged_weighted_sum_events"),
        cut_off(F.col("date"), allowance_days).alias("as_of")).select(*FEATURE_COLUMNS, "as_of")
