"""Mixing of sources to target weights.

A source's weight is its share of all words raised to an exponent between 0
(all sources alike) and 1 (as they come), normalised. The exponent is bisected:
it is the smallest at which the mixture's entropy is at most the target and no
source is repeated more often than allowed.

The weights are realised by blocks. Each source's documents are dealt to blocks
by hash; a pass over the source is a fresh permutation of its blocks, and passes
follow each other until the source's budget of words is spent.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sharelens.session import stage

BLOCKS = 1024
MAX_REPEATS = 2.0
# One pass over the sources' totals tries all exponents that five bisection steps could reach.
STEPS_AT_ONCE = 5
PASSES = 6


def mixing_exponent(sources: DataFrame, entropy: float | None, max_repeats: float | None,
                    budget: float | None) -> tuple[float, float]:
    """The bisected exponent and the budget in words, for ``sources(source, words)``."""
    low, width = 0.0, 1.0
    total = sources.agg(F.sum("words")).first()[0] or 0
    if not total:
        return 1.0, 0.0
    share = F.col("words") / F.lit(float(total))
    found = None
    for _ in range(PASSES):
        parts = 2 ** STEPS_AT_ONCE
        tried = F.explode(F.array(*[F.lit(low + width * k / parts) for k in range(parts + 1)]))
        power = F.pow(share, F.col("exponent"))
        rows = (sources.select("words", tried.alias("exponent")).groupBy("exponent")
                .agg(F.sum(power).alias("z"), F.sum(power * F.log(share)).alias("e"),
                     F.max(power / F.col("words")).alias("most"), F.max(F.col("words") / power).alias("largest"))
                .orderBy("exponent").collect())  # one row per exponent tried
        for row in rows:
            spent = budget or row["z"] * row["largest"]
            mixed = math.log(row["z"]) - row["exponent"] * row["e"] / row["z"]
            repeats = row["most"] / row["z"] * spent
            found = row["exponent"], spent
            if (entropy is None or mixed <= entropy + 1e-12) and (max_repeats is None or repeats <= max_repeats + 1e-12):
                break
        if found[0] == low:
            break
        width /= parts
        low = found[0] - width
    return found


def mix_sources(docs: DataFrame, entropy: float | None = None, max_repeats: float | None = MAX_REPEATS,
                budget: float | None = None, blocks: int = BLOCKS, seed: int = 0,
                doc_id: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """``docs`` in the mixture, with ``mix_weight``, ``mix_pass`` and ``mix_block`` behind.

    ``entropy`` is the most that the weights may have, in nats; ``budget`` the
    words of the whole mixture. Without a budget it is the smallest that uses every
    document at least once, so nothing is lost and small sources are repeated.
    A document occurs once per pass that reaches its block. Reading a source's rows
    by ``mix_block`` gives its order of training; a source meets its budget to
    within half a block.

    Rows without a source are a source of their own; texts without words (missing
    and empty ones too) count as one word. Repeated rows are kept. Columns named
    like the added ones are replaced. No rows give no rows.
    """
    docs = docs.drop("mix_weight", "mix_pass", "mix_block")
    words = F.greatest(F.coalesce(F.regexp_count(text, F.lit("[^\\x20\\x09-\\x0D]+")), F.lit(0)), F.lit(1))
    dealt = docs.withColumn("_block", F.pmod(F.xxhash64(F.lit(seed), doc_id, text), F.lit(blocks)))
    sizes = stage(dealt.select(F.col(source).alias("source"), "_block", words.alias("words"))
                  .groupBy("source", "_block").agg(F.sum("words").alias("words")), "blocks")
    sources = stage(sizes.groupBy("source").agg(F.sum("words").alias("words")), "sources")
    exponent, spent = mixing_exponent(sources, entropy, max_repeats, budget)
    power = F.pow(F.col("words").cast("double"), F.lit(exponent))
    norm = sources.agg(F.sum(power)).first()[0] or 1.0
    quotas = sources.select(F.col("source").alias("_source"), (power / norm).alias("mix_weight"),
                            (power / norm * spent).alias("quota"), F.ceil(power / norm * spent / F.col("words") - 1e-9)
                            .cast("int").alias("passes"))
    # At most ``blocks`` rows per source and pass.
    order = Window.partitionBy("source").orderBy("mix_pass", F.xxhash64(F.lit(seed), "mix_pass", "source", "_block"), "_block")
    plan = (sizes.join(quotas, F.col("source").eqNullSafe(F.col("_source")))
            .withColumn("mix_pass", F.explode(F.sequence(F.lit(0), F.greatest("passes", F.lit(1)) - 1)))
            .withColumns({"mix_block": F.row_number().over(order) - 1, "until": F.sum("words").over(order)})
            .where(F.col("until") - F.col("words") / 2 <= F.col("quota") * (1 + 1e-9))
            .select("_source", F.col("_block").alias("_of"), "mix_weight", "mix_pass", "mix_block"))
    plan = stage(plan, "mixture")
    return (dealt.join(plan, F.col(source).eqNullSafe(F.col("_source")) & (F.col("_block") == F.col("_of")))
            .drop("_block", "_source", "_of"))
