"""Keep the clean sales table current as export files arrive.

The stream appends one row per delivery, with its records decoded. Readers take
the latest delivery of each file name, so a re-delivery replaces all records of
the earlier one and an identical one changes nothing, whatever the batches were.
Malformed files and unknown product names fail the reader, not the stream, and
only while no later delivery has corrected them; new aliases apply at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sharelens.session import stage
from sharelens.sources.exports import counted_exports, decode_bodies, typed_records
from sharelens.sources.products import canonicalise
from sharelens.streaming.landing import append_to, landed

SALES_FILES_SCHEMA = "file_name string, distributor string, received_at timestamp_ntz, body string"


def start_delivery_stream(spark: SparkSession, source_dir: str, deliveries_dir: str, checkpoint_location: str,
                          files_per_trigger: int | None = None, available_now: bool = True, taken: int = 0) -> StreamingQuery:
    """Decode the ``sales_files`` rows landing as Parquet in ``source_dir`` and append them to ``deliveries_dir``.

    ``taken`` is noted beside each, for readers to tell new deliveries by.
    """
    files = counted_exports(landed(spark, source_dir, SALES_FILES_SCHEMA, files_per_trigger))
    decoded = decode_bodies(files).withColumns({"delivery": F.expr("uuid()"), "taken": F.lit(taken)})
    return append_to(decoded, deliveries_dir, checkpoint_location, available_now)


def maintained_sales(spark: SparkSession, deliveries_dir: str, product_aliases: DataFrame) -> DataFrame:
    """The clean sales records of the latest delivery of every file.

    The latest deliveries are found from narrow columns and written first, so
    that Spark knows their size; the records themselves aren't shuffled if it is small.
    """
    deliveries = spark.read.parquet(deliveries_dir)
    latest = stage(deliveries.groupBy("file_name")
                   .agg(F.max_by("delivery", F.struct("received_at", "delivery")).alias("delivery"))
                   .select("delivery"), "latest-deliveries")
    records = typed_records(deliveries.join(latest, "delivery", "left_semi").select("file_name", "distributor", "records"))
    return canonicalise(records, product_aliases)
