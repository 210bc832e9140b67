"""What moves focal sales: notes in the CRM log, representatives' contacts and their timing, and how buyers stay."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sharelens.functions.dates import month_start, parse_day
from sharelens.operators.timeseries import month_index, month_window
from sharelens.plans.crm import DEFAULT_EVENT_WEIGHTS
from sharelens.plans.market import month_table
from sharelens.session import stage


def note_signals(crm_events: DataFrame) -> DataFrame:
    """Events per account and month whose notes mention competitors or allergy, and those with notes at all.

    The whole note is searched, with ASCII letters of either case alike. Events
    without an account form a group of their own.
    """
    mentions = lambda word: F.count_if(F.col("notes").rlike(f"(?i){word}"))
    return (crm_events.groupBy("acct_id", month_start(parse_day("date", "CRM event date")).alias("date"))
            .agg(mentions("competitor").alias("competitor_events"), mentions("allerg").alias("allergy_events"),
                 F.count("notes").alias("noted_events")))


def note_signal_feature_table(features: DataFrame, crm_events: DataFrame) -> DataFrame:
    """The feature table with each account's mentions and the month's share of notes on allergy.

    ``market_allergy_rate`` is taken over all notes of the month, those without an
    account included, and is null for a month without notes.
    """
    signals = stage(note_signals(crm_events), "note-signals")
    rates = (signals.groupBy("date").agg(F.sum("allergy_events").alias("allergy"), F.sum("noted_events").alias("noted"))
             .where("noted > 0").select("date", (F.col("allergy") / F.col("noted")).alias("market_allergy_rate")))
    counts = ["competitor_events", "allergy_events"]
    return (features.join(signals.select("acct_id", "date", *counts), ["acct_id", "date"], "left")
            .join(month_table(rates), "date", "left")
            .select(*features.columns, *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in counts],
                    "market_allergy_rate"))


def focal_cohort_retention(share: DataFrame) -> DataFrame:
    """Accounts grouped by the month of their first focal purchase, and how many buy in each month since."""
    buys = F.col("unit_sales") > 0
    first = F.min(F.when(buys, F.col("date"))).over(Window.partitionBy("acct_id"))
    # Every account has a row in every calendar month, so a month's rows are the cohort's accounts.
    return (share.select("acct_id", "date", "unit_sales", first.alias("cohort")).where("date >= cohort")
            .groupBy("cohort", "date")
            .agg(F.count("*").alias("cohort_accounts"), F.count_if(buys).alias("buying_accounts"),
                 F.sum("unit_sales").alias("units"))
            .select("cohort", month_index(F.col("date"), F.col("cohort")).alias("months_since"), "cohort_accounts",
                    "buying_accounts", (F.col("buying_accounts") / F.col("cohort_accounts")).alias("retention"), "units"))


def crm_rep_attribution(share: DataFrame, events: DataFrame,
                        weights: Sequence[float] = DEFAULT_EVENT_WEIGHTS) -> DataFrame:
    """Each month's focal units, credited to the representatives whose recent contacts preceded them.

    An account's units are divided in proportion to the weights of its events in
    the last ``len(weights)`` months (oldest first). Without such an event they are
    credited to no representative.
    """
    counts = events.groupBy("acct_id", "month", "rep_id").agg(F.count("*").alias("n"))
    reach = F.explode(F.array(*[F.struct(F.lit(back).alias("back"), F.lit(float(w)).alias("weight"))
                                for back, w in enumerate(reversed(weights))]))
    credits = (counts.withColumn("reach", reach)
               .groupBy("acct_id", F.add_months("month", F.col("reach.back")).alias("date"), "rep_id")
               .agg(F.sum(F.col("n") * F.col("reach.weight")).alias("credit")).where("credit > 0"))
    part = F.col("credit") / F.sum("credit").over(Window.partitionBy("acct_id", "date"))
    return (share.where("unit_sales > 0").select("acct_id", "date", "unit_sales")
            .join(credits, ["acct_id", "date"], "left")
            .select("rep_id", "date", (F.col("unit_sales") * F.coalesce(part, F.lit(1.0))).alias("units"))
            .groupBy("rep_id", "date").agg(F.sum("units").alias("units"), F.count("*").alias("accounts")))


def _determinant(rows: list[list[Column]]) -> Column:
    (a, b, c), (d, e, f), (g, h, i) = rows
    return a * (e * i - f * h) - b * (d * i - f * g) + c * (d * h - e * g)


def crm_response_weights(share: DataFrame, crm: DataFrame) -> DataFrame:
    """How strongly the CRM events of this and the two previous months move focal units.

    A least-squares fit with a constant for every account, over months with a full
    CRM history. Units and events are first divided by the account's mean, so
    accounts of any size compare; those without units or events are left out.
    The weights are null if the data don't determine all three.
    """
    w = month_window(["acct_id"])
    lags = [F.col("sum_events").cast("double"), *[F.lag("sum_events", k).over(w).cast("double") for k in (1, 2)]]
    history = crm.select("acct_id", "date", "lagged_weighted_sum_events", *[x.alias(f"x{k}") for k, x in enumerate(lags)])
    rows = (share.select("acct_id", "date", F.col("unit_sales").cast("double").alias("y"))
            .join(history.where("lagged_weighted_sum_events IS NOT NULL"), ["acct_id", "date"]))
    mean = lambda c: F.avg(c).over(Window.partitionBy("acct_id"))
    names = ["x0", "x1", "x2", "y"]
    means = rows.select(*names, *[mean(c).alias(f"mean_{c}") for c in names]).where("mean_y > 0 AND mean_x0 > 0")
    # Taking each account's mean away is the same as fitting a constant for it.
    centred = means.select(*[((F.col(c) - F.col(f"mean_{c}")) / F.col("mean_y" if c == "y" else "mean_x0")).alias(c)
                             for c in names])
    sums = centred.agg(F.count("*").alias("n"), *[F.sum(F.col(a) * F.col(b)).alias(f"{a}_{b}")
                                                  for k, a in enumerate(names[:3]) for b in names[k:]])
    products = [[F.col("_".join(sorted((a, b)))) for b in names[:3]] for a in names[:3]]
    whole = _determinant(products)
    unique = whole > 1e-10 * products[0][0] * products[1][1] * products[2][2]
    solved = [_determinant([[F.col(f"{a}_y") if at == k else x for at, x in enumerate(row)]
                            for a, row in zip(names, products)]) for k in range(3)]
    return sums.select(F.posexplode(F.array(*[F.when(unique, s / whole) for s in solved])).alias("months_before", "weight"), "n")
