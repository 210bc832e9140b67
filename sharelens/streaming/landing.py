"""Reading a landing folder as a stream and appending to a table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery


def landed(spark: SparkSession, source_dir: str, schema: str, files_per_trigger: int | None = None) -> DataFrame:
    """The Parquet files of ``source_dir`` as a stream, oldest first; a batch takes all new files unless limited."""
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(source_dir)


def append_to(rows: DataFrame, table_dir: str, checkpoint_location: str, available_now: bool = True) -> StreamingQuery:
    """Append a stream to the Parquet table ``table_dir``: what has landed by now, or for good.

    Progress is kept in ``checkpoint_location``; a restarted stream continues
    after the last completed batch.
    """
    writer = (rows.writeStream.outputMode("append").format("parquet").option("path", table_dir)
              .option("checkpointLocation", checkpoint_location))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
