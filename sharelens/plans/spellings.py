"""The nearest known product name for every spelling in the exports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sharelens.functions.text import strip_unicode_space
from sharelens.session import stage
from sharelens.sources.products import alias_lookup

# Names within so many edits are found through their deletions; a longer name would have too many.
REACH = 2
INDEXED_CHARS = 40
# Parts of the known names that the remaining spellings are compared with, each in tasks of its own.
BLOCKS = 16


def deletions(text: Column, most: int = REACH) -> Column:
    """``text`` and every text that is left of it after deleting up to ``most`` characters."""
    found = F.array(text)
    for _ in range(most):
        shorter = F.transform(found, lambda t: F.transform(F.sequence(F.lit(1), F.greatest(F.length(t), F.lit(1))), lambda at: F.concat(
            F.substring(t, F.lit(1), at - 1), F.substring(t, at + 1, F.length(t)))))
        found = F.array_distinct(F.concat(found, F.flatten(shorter)))
    return found


def product_name_suggestions(records: DataFrame, product_aliases: DataFrame) -> DataFrame:
    """Per distinct spelling of ``records(raw_product_name)``: its records, its product and the nearest other known name.

    Two names within two edits share a text that is left of both after as many deletions, so a join on those finds
    them. Only spellings without such a neighbour are compared with all known names. Upper and lower case are alike;
    of equally near names the first in code point order counts.
    """
    names = stage(alias_lookup(product_aliases), "products")
    spellings = stage(records.where("raw_product_name IS NOT NULL").groupBy(strip_unicode_space("raw_product_name").alias("spelling"))
                      .agg(F.count("*").alias("records")), "spellings")
    known = names.select("name", F.col("product").alias("suggested_product"), F.lower("name").alias("low"))
    asked = spellings.select("spelling", F.lower("spelling").alias("asked"))
    short = lambda name: F.length(name) <= INDEXED_CHARS
    distance = F.levenshtein("asked", "low")

    def nearest(pairs: DataFrame) -> DataFrame:
        pairs = pairs.where(F.col("name") != F.col("spelling")).select("spelling", F.struct(distance.alias("distance"), "name", "suggested_product").alias("near"))
        return pairs.groupBy("spelling").agg(F.min("near").alias("near"))

    close = nearest(asked.where(short("asked")).select("*", F.explode(deletions(F.col("asked"))).alias("left"))
                    .join(known.where(short("low")).select("*", F.explode(deletions(F.col("low"))).alias("left")), "left"))
    close = stage(close.where(F.col("near.distance") <= REACH), "close-names")
    rest = asked.join(close, "spelling", "left_anti").withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(BLOCKS - 1))))
    far = nearest(rest.join(known.withColumn("block", F.pmod(F.xxhash64("name"), F.lit(BLOCKS)).cast("int")), "block"))
    return (spellings.join(names.select(F.col("name").alias("spelling"), F.col("product").alias("product_name")), "spelling", "left")
            .join(close.unionByName(far), "spelling", "left")
            .select("spelling", "records", "product_name", F.col("near.name").alias("suggested_name"),
                    F.col("near.distance").alias("distance"), F.col("near.suggested_product").alias("suggested_product")))
