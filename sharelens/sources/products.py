"""Product names: the alias map and canonicalisation of raw spellings."""

from __future__ import annotations

import unicodedata

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sharelens.functions.text import strip_unicode_space
from sharelens.session import stage


def alias_lookup(product_aliases: DataFrame) -> DataFrame:
    """Lookup ``name -> (product, focal)`` from an alias table.

    Every alias maps to its product, and every canonical product name maps to
    itself. Matching is exact: no case folding, no Unicode normalisation.
    Listed-twice aliases collapse to one
    entry; a name that is both an alias and a product counts as the alias. ``focal`` is a property of the
    product.
    """
    focal = product_aliases.groupBy("product").agg(F.max(F.col("focal").cast("boolean")).alias("focal"))
    own = product_aliases.select(F.col("product").alias("name"), "product").join(
        product_aliases.select(F.col("alias").alias("name")), "name", "left_anti")
    names = product_aliases.select(F.col("alias").alias("name"), "product").union(own).distinct()
    return names.join(focal, "product").select("name", "product", "focal")


def canonicalise(records: DataFrame, product_aliases: DataFrame,
                 raw_col: str = "raw_product_name", strict: bool = True) -> DataFrame:
    """Add ``product_name`` (canonical) and ``focal`` to records with raw names.

    The raw name is stripped of surrounding Unicode white space and matched
    exactly against the lookup. With ``strict`` an unknown or null name fails
    the job naming the value; otherwise both columns are null for it. The
    lookup is written first, so that Spark knows its size.
    """
    lookup = stage(alias_lookup(product_aliases), "products")
    keyed = records.withColumn("_trimmed", strip_unicode_space(F.col(raw_col)))
    joined = keyed.join(lookup, keyed["_trimmed"] == lookup["name"], "left")
    product, focal = F.col("product"), F.col("focal")
    if strict:
        failure = F.raise_error(F.concat(
            F.lit("unknown product name: '"), F.coalesce(F.col(raw_col), F.lit("<null>")), F.lit("'")))
        product = F.when(product.isNotNull(), product).otherwise(failure)
        focal = F.when(F.col("product").isNotNull(), focal).otherwise(failure)
    return joined.select(*records.columns, product.alias("product_name"), focal.alias("focal"))


def canonicalise_with_map(records: DataFrame, aliases: dict[str, list[str]], focal_product: str,
                          raw_col: str = "raw_product_name", strict: bool = True) -> DataFrame:
    """``canonicalise`` for a fixed alias map given in code.

    The map becomes one literal map expression (alias -> product, and each
    product -> itself; the first listing of an alias wins), so no join is needed.
    """
    pairs: dict[str, str] = {}
    for product, spellings in aliases.items():
        for name in [*spellings, product]:
            pairs.setdefault(name, product)
    lookup = F.create_map(*[F.lit(x) for kv in pairs.items() for x in kv])
    keyed = records.withColumn("_product", F.try_element_at(lookup, strip_unicode_space(F.col(raw_col))))
    known = F.col("_product").isNotNull()
    product, focal = F.col("_product"), F.col("_product") == F.lit(focal_product)
    if strict:
        failure = F.raise_error(F.concat(
            F.lit("unknown product name: '"), F.coalesce(F.col(raw_col), F.lit("<null>")), F.lit("'")))
        product = F.when(known, product).otherwise(failure)
        focal = F.when(known, focal).otherwise(failure)
    return keyed.select(*records.columns, product.alias("product_name"), focal.alias("focal"))


def product_column_name(product: str) -> str:
    """Column name for a product: lower-cased, accents dropped (``Zentiräl`` -> ``zentiral``)."""
    folded = unicodedata.normalize("NFKD", product)
    plain = "".join(ch for ch in folded if not unicodedata.combining(ch))
    return "".join(ch if ch.isalnum() else "_" for ch in plain.lower())
