"""CSV outputs that a later run replaces for their readers.

Each run writes to a folder of its own and is then noted in the small text table
``current``; readers follow its last entry. So a reader never sees half of a run or
two runs mixed, and nothing has to be deleted: earlier runs stay until someone
clears them.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Mapping
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

POINTER = "current"


def write_outputs(tables: Mapping[str, DataFrame], out_dir: str) -> None:
    """Write each table as CSV with a header, and make this run the one that ``output_path`` gives."""
    run = f"run-{datetime.now(UTC):%Y%m%dT%H%M%S.%f}-{uuid.uuid4().hex[:8]}"
    for name, df in tables.items():
        df.write.option("header", True).option("escape", '"').csv(os.path.join(out_dir, run, name))
    spark = next(iter(tables.values())).sparkSession
    spark.range(1).select(F.lit(run).alias("value")).coalesce(1).write.mode("append").text(os.path.join(out_dir, POINTER))


def output_path(spark: SparkSession, out_dir: str, name: str) -> str:
    """The folder of the table ``name`` as the last run below ``out_dir`` wrote it."""
    run = spark.read.text(os.path.join(out_dir, POINTER)).agg(F.max("value")).first()[0]
    return os.path.join(out_dir, run, name)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read CSV with a header, binding columns by header name, then casting to ``schema``.

    An explicit reader schema would bind by position, so every column is read
    as text, selected by name and cast.
    """
    text = spark.read.option("header", True).option("multiLine", True).option("escape", '"').csv(path)
    return text.select(*[text[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])
