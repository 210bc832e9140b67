"""Read export files and CRM logs straight from a landing directory.

``read_export_files`` turns a folder of delivered export files into rows shaped
like the ``sales_files`` table (file_name, distributor, received_at, body), so
every job accepts either. Files are read whole with Spark's ``binaryFile``
source (one multi-file scan, only names ending in ``.json``). A zero-byte or
otherwise malformed file still yields a row, so the ingest fails naming it
instead of silently dropping it.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sharelens.operators.contracts import require_columns

CRM_CSV_SCHEMA = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("acct_id", T.StringType()),
    T.StructField("date", T.StringType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("rep_id", T.StringType()),
    T.StructField("logged_at", T.TimestampNTZType()),
    T.StructField("notes", T.StringType()),
])


def read_export_files(spark: SparkSession, root: str, pattern: str = "*.json",
                      recursive: bool = True) -> DataFrame:
    """Export files below ``root`` as (file_name, distributor, received_at, body) rows.

    ``file_name`` is the path below ``root``, ``distributor`` the folder that
    holds the file and ``received_at`` its modification time.
    """
    files = (spark.read.format("binaryFile").option("pathGlobFilter", pattern)
             .option("recursiveFileLookup", str(recursive).lower()).load(root))
    # File scans skip zero-byte files; the listing Spark made for this scan
    # still has them, and they come back as empty bodies (which fail the ingest).
    listed = spark.createDataFrame([(p,) for p in files.inputFiles()], "path string")
    key = F.regexp_replace(F.col("path"), r"^[A-Za-z][A-Za-z0-9+.-]*:/+", "/")
    scanned = files.select(key.alias("_key"))
    skipped = (listed.withColumn("_key", key).join(scanned, "_key", "left_anti")).select(
        "path", F.current_timestamp().alias("modificationTime"), F.lit(0).cast("long").alias("length"),
        F.lit(b"").cast("binary").alias("content"))
    files = files.select("path", "modificationTime", "length", "content").unionByName(skipped)
    above = re.sub(r"^[A-Za-z][A-Za-z0-9+.-]*:/+", "/", root).rstrip("/")
    return files.select(
        F.regexp_replace("path", f"^.*?\\Q{above}\\E/+", "").alias("file_name"),
        F.element_at(F.split("path", "/"), -2).alias("distributor"),
        F.col("modificationTime").cast("timestamp_ntz").alias("received_at"),
        F.decode(F.col("content"), "UTF-8").alias("body"))


def read_crm_csv(spark: SparkSession, path: str) -> DataFrame:
    """A CRM log exported as CSV with a header; columns bind by name.

    ``acct_id`` and ``date`` must be there; other missing columns are null.
    """
    text = spark.read.option("header", True).option("multiLine", True).option("escape", '"').csv(path)
    present = set(text.columns)
    require_columns(text, ["acct_id", "date"], "crm_events", "CSV header")
    return text.select(*[(text[f.name] if f.name in present else F.lit(None)).cast(f.dataType).alias(f.name)
                         for f in CRM_CSV_SCHEMA.fields])


