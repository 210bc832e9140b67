"""Live monthly totals that take back what a re-delivered file said before.

The stream keeps, for each export file, when its valid delivery came and what it adds
to each month: a few numbers a file. A later delivery gives the difference to the
earlier one, an older or repeated one nothing. The differences are appended to a
table, and their sums are the totals, so no earlier delivery is read or decoded again.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from sharelens.sources.exports import counted_exports, decode_bodies, whole_units
from sharelens.streaming.landing import append_to, landed
from sharelens.streaming.sales import SALES_FILES_SCHEMA

CHANGES_SCHEMA = "file_name string, month string, records long, filled long, units long"
STATE_SCHEMA = "received_at long, months string"
MEASURES = ("records", "filled", "units")
# Stands for the month of a file that can't be decoded.
MALFORMED = "malformed"


def _months(records: list | None) -> dict[str, list[int]]:
    """Per month: records, those with units, and their units."""
    if records is None:
        return {MALFORMED: [1, 0, 0]}
    sums = {measure: Counter() for measure in MEASURES}
    for month, units in records:
        sums["records"][month] += 1
        sums["filled"][month] += units is not None
        sums["units"][month] += units or 0
    return {month: [sums[measure][month] for measure in MEASURES] for month in sums["records"]}


def _changes(key: tuple[str], deliveries: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """What the newest of a file's ``deliveries`` changes in each month, if it is newer than the one known."""
    received_at, known = state.getOption or (None, "{}")
    newest, body = received_at, None
    for part in deliveries:
        for at, records in zip(part["at"], part["months"], strict=True):
            if newest is None or at > newest:
                newest, body = at, (records,)
    if body is None:
        return
    before = json.loads(known)
    now = _months(None if body[0] is None else [(r["month"], None if pd.isna(r["units"]) else int(r["units"])) for r in body[0]])
    state.update((int(newest), json.dumps(now)))
    rows = [(key[0], month, *(a - b for a, b in zip(now.get(month, [0] * 3), before.get(month, [0] * 3), strict=True)))
            for month in sorted(now.keys() | before.keys())]
    yield pd.DataFrame([row for row in rows if any(row[2:])], columns=["file_name", "month", *MEASURES])


def start_totals_stream(spark: SparkSession, source_dir: str, changes_dir: str, checkpoint_location: str,
                        files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Append what the ``sales_files`` rows landing in ``source_dir`` change in the monthly totals to ``changes_dir``.

    Product names are not looked up, as totals cover all of them.
    """
    decoded = decode_bodies(counted_exports(landed(spark, source_dir, SALES_FILES_SCHEMA, files_per_trigger)))
    bad_units = F.exists("records", lambda r: r["unit_sales"].isNotNull() & whole_units(r["unit_sales"]).isNull())
    months = F.transform("records", lambda r: F.struct(F.date_format(F.to_date(r["date"]), "yyyy-MM").alias("month"),
                                                       whole_units(r["unit_sales"]).alias("units")))
    deliveries = decoded.select("file_name", F.unix_micros(F.col("received_at").cast("timestamp")).alias("at"),
                                F.when(~bad_units, months).alias("months"))
    changes = deliveries.groupBy("file_name").applyInPandasWithState(
        _changes, CHANGES_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout)
    return append_to(changes, changes_dir, checkpoint_location, available_now)


def live_monthly_totals(spark: SparkSession, changes_dir: str) -> DataFrame:
    """The monthly totals of all deliveries so far. A file whose valid delivery is malformed fails it, by name."""
    files = (spark.read.schema(CHANGES_SCHEMA).parquet(changes_dir).groupBy("file_name", "month")
             .agg(*[F.sum(measure).alias(measure) for measure in MEASURES]).where("records > 0"))
    months = files.groupBy("month").agg(F.sum("filled").alias("filled"), F.sum("units").alias("units"), F.max("file_name").alias("file_name"))
    failure = F.raise_error(F.concat(F.lit("malformed sales export file: "), F.col("file_name")))
    return months.select(F.when(F.col("month") == MALFORMED, failure).otherwise(F.to_date("month", "yyyy-MM")).alias("date"),
                         F.when(F.col("filled") > 0, F.col("units")).alias("all_product_unit_sales"))


def write_monthly_totals(spark: SparkSession, changes_dir: str, totals_dir: str) -> None:
    """Write the totals of all deliveries so far to the new folder ``totals_dir``."""
    live_monthly_totals(spark, changes_dir).write.parquet(totals_dir)
