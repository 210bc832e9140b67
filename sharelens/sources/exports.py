"""Delivered sales export files: which count, which delivery is valid, decoding.

An export file arrives as a row of ``sales_files`` (file_name, distributor,
received_at, body). Only names ending exactly in ``.json`` are exports; a file
may be delivered again, and the latest delivery of a name is the valid one.
A body is a JSON array holding one string, which is itself a JSON array of
sales records (double-encoded JSON).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from sharelens.session import stage


EXPORT_SUFFIX = ".json"

# Fields of one sales record as delivered; read as text first and typed
# explicitly so bad values surface instead of turning silently into nulls.
RECORD_FIELDS_DDL = (
    "array<struct<acct_id:string,product_name:string,date:string,"
    "unit_sales:string,created_at:string>>")
RECORD_DATE_FORMAT = "yyyy-MM-dd"
RECORD_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"

# Bodies of this many bytes or more are cut into pieces of about so many characters,
# which are then decoded in different tasks.
LARGE_BODY = 32 << 20
PIECE_LENGTH = 4 << 20

# What follows a record that another one follows. A quote within a string is escaped,
# so this never matches inside one.
NEXT_RECORD = r'\s*,\s*\{\s*"(?:acct_id|product_name|date|unit_sales|created_at)"\s*:'

# Any number of characters in one JSON string: a body is a single one.
ANY_LENGTH = {"maxStringLen": str(2**31 - 1)}


def counted_exports(sales_files: DataFrame) -> DataFrame:
    """Rows whose file name ends exactly (case-sensitively) in ``.json``."""
    return sales_files.where(F.col("file_name").endswith(EXPORT_SUFFIX))


def repeated_deliveries(counted: DataFrame) -> DataFrame:
    """``(file_name, received_at, _keep)`` of deliveries that were replaced or came in several copies.

    ``_keep`` marks latest deliveries. These rows are few and found from narrow
    columns alone; they are written, so that Spark knows their size and broadcasts them.
    """
    deliveries = counted.groupBy("file_name", "received_at").agg(F.count(F.lit(1)).alias("_copies"))
    newest = F.max("received_at").over(Window.partitionBy("file_name"))
    special = (deliveries.withColumn("_newest", newest)
               .where((F.col("received_at") < F.col("_newest")) | (F.col("_copies") > 1))
               .select("file_name", "received_at",
                       (F.col("received_at") == F.col("_newest")).alias("_keep")))
    return stage(special, "deliveries")


def latest_deliveries(sales_files: DataFrame) -> DataFrame:
    """The valid delivery of every counted export file: its latest ``received_at``.

    Copies delivered at the same time are identical rows and count once. All
    deliveries but the repeated ones pass through where they were read, so export
    bodies are not shuffled. Only copies of a latest delivery go through a
    shuffle, to keep one of each.
    """
    counted = counted_exports(sales_files)
    special = repeated_deliveries(counted)
    keys = ["file_name", "received_at"]
    single = counted.join(special, keys, "left_anti")
    copies = (counted.join(special.where(F.col("_keep")).drop("_keep"), keys, "left_semi")
              .dropDuplicates(keys))
    return single.unionByName(copies)


def delivery_versions(sales_files: DataFrame) -> DataFrame:
    """Every delivery of a counted export file once, with ``replaced_at``: when the next one of its name came.

    ``replaced_at`` is null for the latest delivery. As for ``latest_deliveries``,
    re-deliveries and copies are found from narrow columns, so that the bodies of
    all other files stay where they were read.
    """
    keys = ["file_name", "received_at"]
    counted = counted_exports(sales_files)
    deliveries = (counted.groupBy(*keys).agg(F.count(F.lit(1)).alias("_copies"))
                  .withColumn("replaced_at", F.lead("received_at").over(Window.partitionBy("file_name").orderBy("received_at"))))
    special = stage(deliveries.where(F.col("replaced_at").isNotNull() | (F.col("_copies") > 1)), "deliveries")
    versions = counted.join(special, keys, "left")
    copied = F.coalesce("_copies", F.lit(1)) > 1
    return versions.where(~copied).unionByName(versions.where(copied).dropDuplicates(keys)).drop("_copies")


def _only(array: Column) -> Column:
    return F.when(F.size(array) == 1, array[0])


def record_texts(files: DataFrame) -> DataFrame:
    """``files`` with ``text``, the records' JSON text that a body wraps, in place of ``body``; null if it wraps anything else.

    The parser stops behind the first value of a text, so the body is parsed as the
    only element of an array: anything behind it is then a second element or an error.
    """
    return (files
            .withColumn("_outer", F.from_json(F.concat(F.lit("["), "body", F.lit("]")), "array<array<string>>", ANY_LENGTH))
            .withColumn("text", F.when(F.col("body").rlike(r'^\s*\[\s*"'), _only(_only(F.col("_outer")))))
            .drop("_outer", "body"))


def parse_records(texts: DataFrame) -> DataFrame:
    """``texts`` with ``records``, the parsed array, in place of ``text``; null unless that is one JSON array of objects."""
    carried = [c for c in texts.columns if c != "text"]
    return (texts
            .withColumn("_records", F.from_json(F.concat(F.lit("["), "text", F.lit("]")), f"array<{RECORD_FIELDS_DDL}>"))
            .withColumn("records", F.when(F.col("text").rlike(r"^\s*\["), _only(F.col("_records"))))
            .select(*carried, F.when(F.forall("records", lambda r: r.isNotNull()), F.col("records")).alias("records")))


def decode_bodies(files: DataFrame) -> DataFrame:
    """``files`` with ``records``, the parsed record array, in place of ``body``; null if the body has another shape.

    The shape is a JSON array of exactly one string, whose text is a JSON array
    of objects (possibly empty), with nothing behind either. The steps are columns
    of their own, so that each text is parsed once.
    """
    return parse_records(record_texts(files))


def text_pieces(texts: DataFrame, length: int = PIECE_LENGTH) -> DataFrame:
    """``texts`` with each ``text`` cut between records into arrays of about ``length`` characters, numbered by ``piece``.

    Nothing is left out: malformed text is in one of the pieces, for the parser to find.
    """
    pieces = rf"(?s).{{{length}}}.*?\}}(?={NEXT_RECORD})|.+"
    carried = [c for c in texts.columns if c != "text"]
    return (texts
            .withColumn("_cut", F.regexp_extract_all("text", F.lit(pieces), F.lit(0)))
            .select(*carried, F.size("_cut").alias("_pieces"), F.posexplode_outer("_cut").alias("piece", "text"))
            .withColumn("text", F.concat(F.when(F.col("piece") > 0, F.regexp_replace("text", r"^\s*,", "[")).otherwise(F.col("text")),
                                         F.when(F.col("piece") < F.col("_pieces") - 1, "]").otherwise("")))
            .drop("_pieces"))


def whole_units(text: Column) -> Column:
    """Units given as a whole number in any notation (4, 4.0, "4"); null for anything else."""
    number = text.try_cast("decimal(38,9)")
    return F.when(number == F.floor(number), number.cast("bigint"))


def explode_records(files: DataFrame, strict: bool = True) -> DataFrame:
    """One row per record of each file's body, fields typed, raw names kept.

    ``files`` needs ``file_name`` and ``body``; other columns are carried along.
    With ``strict`` a body of another shape, or units that are no whole number,
    fail the job naming the file; otherwise such files yield no rows and such
    units are null. Record fields bind by name, extra fields are ignored, and
    repeated records are all kept.
    """
    return typed_records(decode_bodies(files), strict)


def valid_records() -> Column:
    """``records``; fails naming the file where a body could not be decoded."""
    return F.when(F.col("records").isNotNull(), F.col("records")).otherwise(
        F.raise_error(F.concat(F.lit("malformed sales export file: "), F.col("file_name"))))


def typed_records(decoded: DataFrame, strict: bool = True) -> DataFrame:
    """``explode_records`` for bodies already decoded to ``records``."""
    records, units = F.col("records"), whole_units(F.col("unit_sales"))
    if strict:
        records = valid_records()
        units = F.when(units.isNotNull() | F.col("unit_sales").isNull(), units).otherwise(
            F.raise_error(F.concat(F.lit("units are no whole number: '"), F.col("unit_sales"), F.lit("' in "), F.col("file_name"))))
    carried = [c for c in decoded.columns if c != "records"]
    exploded = decoded.select(*carried, F.inline(records))
    return exploded.select(
        *carried,
        F.col("acct_id"),
        F.col("product_name").alias("raw_product_name"),
        F.to_date("date", RECORD_DATE_FORMAT).alias("date"),
        units.alias("unit_sales"),
        F.to_timestamp_ntz(F.col("created_at"), F.lit(RECORD_TIMESTAMP_FORMAT)).alias("created_at"),
    )


def spread_for_decoding(files: DataFrame, source: DataFrame | None = None) -> DataFrame:
    """Give the CPU-heavy decode at least one task per core.

    Large inputs already have many more splits than cores and are left as
    read; a handful of big bodies packed in one file is spread round-robin.
    The split count is taken from ``source`` (the scan ``files`` comes from)
    when given, which is known without running anything.
    """
    cores = files.sparkSession.sparkContext.defaultParallelism
    splits = (source if source is not None else files).rdd.getNumPartitions()
    return files.repartition(cores) if splits < cores else files


def raw_sales_records(sales_files: DataFrame, strict: bool = True, large_body: int = LARGE_BODY,
                      piece_length: int = PIECE_LENGTH) -> DataFrame:
    """Typed records of every counted export at its valid delivery, names as delivered.

    With ``strict``, a body of ``large_body`` bytes or more is cut between records,
    and its pieces are decoded in different tasks; one task only unwraps and cuts it.
    Without, a body is decoded as a whole, as one bad record must drop the whole file.
    """
    if not strict:
        files = latest_deliveries(sales_files).select("file_name", "distributor", "body")
        return explode_records(spread_for_decoding(files, sales_files), strict=False)
    keys = ["file_name", "received_at"]
    counted = counted_exports(sales_files).select(*keys, "distributor", "body")
    special = repeated_deliveries(counted)
    large = F.coalesce(F.octet_length("body") >= large_body, F.lit(False))
    in_place = decode_bodies(spread_for_decoding(counted.where(~large).join(special, keys, "left_anti"), sales_files))
    # Copies and large bodies share one shuffle: it keeps one copy of each piece and spreads the pieces.
    moved = (counted.withColumn("_large", large).join(special, keys, "left")
             .where(F.coalesce("_keep", "_large")).drop("_keep", "_large"))
    pieces = text_pieces(record_texts(moved), piece_length).dropDuplicates([*keys, "piece"]).drop("piece")
    return typed_records(in_place.unionByName(parse_records(pieces)).drop("received_at"))


def file_listing(sales_files: DataFrame) -> DataFrame:
    """One row per counted export name: valid delivery, delivery count, distinct bodies.

    Bodies are compared by their SHA-256 digest, so only digests are shuffled.
    """
    per_body = (counted_exports(sales_files)
                .groupBy("file_name", F.sha2("body", 256).alias("_digest"))
                .agg(F.count(F.lit(1)).alias("_copies"),
                     F.max("received_at").alias("_latest"),
                     F.max_by("distributor", "received_at").alias("_distributor")))
    return (per_body.groupBy("file_name")
            .agg(F.max_by("_distributor", "_latest").alias("distributor"),
                 F.max("_latest").alias("received_at"),
                 F.sum("_copies").alias("deliveries"),
                 F.count(F.lit(1)).alias("distinct_bodies")))
