"""From raw documents to packed training sequences.

Each stage takes (spark, docs, base_dir) and works on all documents that the one
before it kept; ``run`` writes its result as Parquet and hands on what it reads
back, so a lost executor or a later failure never repeats an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sharelens.llm.lines import drop_recurring_lines
from sharelens.llm.mixing import mix_sources
from sharelens.llm.packing import pack_documents
from sharelens.llm.quality import fit, score_documents
from sharelens.llm.simhash import keep_one_of_each
from sharelens.session import stage

# Small sources are repeated up to this often, so that large ones weigh less.
MAX_REPEATS = 1.5


def good_documents(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop the documents that the classifier holds for low quality rather than high."""
    network = fit(docs, spark.read.parquet(f"{base_dir}/labels.parquet"))
    return score_documents(docs, network).where("score >= 0.5").select(*docs.columns)


def without_recurring_lines(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Take notices and other recurring lines out of the texts; every document stays."""
    kept = drop_recurring_lines(docs)
    return kept.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return keep_one_of_each(docs).select(*docs.columns)


def in_target_mixture(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Bring the sources nearer to equal weights: every document stays, those of small sources may repeat."""
    return mix_sources(docs, max_repeats=MAX_REPEATS).select(*docs.columns)


def packed(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """The documents' token ids, packed into sequences."""
    return pack_documents(docs)


STAGES = [
    ("quality", good_documents),
    ("recurring lines", without_recurring_lines),
    ("near duplicates", without_near_duplicates),
    ("mixing", in_target_mixture),
    ("packing", packed),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    for name, apply in STAGES:
        docs = stage(apply(spark, docs, base_dir), name.replace(" ", "-"))
    return docs
