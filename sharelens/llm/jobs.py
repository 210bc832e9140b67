"""Jobs that apply each operator to the tables below a base folder.

Every job takes (spark, base_dir), reads ``<base_dir>/<table>.parquet`` whole
and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sharelens.llm.alignment import align_tokens, score_links
from sharelens.llm.infilling import fill_in_middle, restore_texts
from sharelens.llm.licences import scan_licences
from sharelens.llm.lines import drop_recurring_lines
from sharelens.llm.mixing import mix_sources
from sharelens.llm.neighbours import nearest_neighbours, usable_vectors
from sharelens.llm.packing import pack_documents
from sharelens.llm.passages import drop_repeated_passages
from sharelens.llm.quality import fit, score_documents
from sharelens.llm.simhash import near_duplicates
from sharelens.llm.suffixes import drop_repeated_bytes
from sharelens.llm.token_files import read_token_files, write_token_files
from sharelens.session import scratch_path


def documents(spark: SparkSession, base_dir: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/documents.parquet")


def text_sha256(text: str = "text") -> F.Column:
    return F.sha2(F.col(text).cast("binary"), 256)


def infilling_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rearrange all documents for learning to fill gaps, and restore them from the result."""
    filled = fill_in_middle(documents(spark, base_dir).select("doc_id", "text")).withColumn("output_sha256", text_sha256())
    return restore_texts(filled).select("doc_id", F.col("n_units").alias("n"), "form", "prefix_chars", "middle_chars",
                                        "output_sha256", text_sha256().alias("restored_sha256"))


def token_alignments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Align the tokens of two vocabularies in all documents, and tell how usual each document's links are."""
    aligned = align_tokens(documents(spark, base_dir).select("doc_id", "text"))
    digest = F.when(F.col("n_a") > 0, text_sha256("groups")).otherwise("")
    return score_links(aligned.withColumn("groups_sha256", digest).drop("groups")).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def licence_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """The licences that all documents name or whose notices they hold."""
    return scan_licences(documents(spark, base_dir)).select(
        "doc_id", "n_words", F.col("n_phrases").alias("n_base"), "first_word", "last_word",
        F.col("phrase_labels").alias("base_labels"), "labels", "score")


def token_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write all documents to token files, read them back and report place, length and checksum of each."""
    path = scratch_path(spark, "token-files")
    write_token_files(documents(spark, base_dir), path)
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pack all documents into sequences of 1,024 tokens; one row per piece."""
    return piece_report(pack_documents(documents(spark, base_dir)))


def piece_report(pieces: DataFrame) -> DataFrame:
    return pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")


def near_duplicate_components(spark: SparkSession, base_dir: str) -> DataFrame:
    """The SimHash of every document, in hexadecimal, and the component of near duplicates it belongs to."""
    found = near_duplicates(documents(spark, base_dir))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def recurring_lines_dropped(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents without the lines whose template recurs across documents."""
    kept = drop_recurring_lines(documents(spark, base_dir))
    return kept.select("doc_id", "n_lines", "n_dropped", "text")


def mixed_sources(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which documents the mixture of sources takes, how often, and in which order of each source."""
    return mix_sources(documents(spark, base_dir)).select("doc_id", "source", "mix_weight", "mix_pass", "mix_block")


def quality_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score the quality of all documents; a third of them is held out from what the labels teach."""
    docs, held_out = documents(spark, base_dir), F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    network = fit(docs, spark.read.parquet(f"{base_dir}/labels.parquet").where(~held_out))
    scored = score_documents(docs, network)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def repeated_passages_dropped(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is left of all documents without word passages that occur more than once."""
    kept = drop_repeated_passages(documents(spark, base_dir))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def repeated_bytes_dropped(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is left of all documents without byte strings that occur more than once."""
    kept = drop_repeated_bytes(documents(spark, base_dir))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def vector_neighbours(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 nearest of all embeddings to every twentieth one."""
    vectors = usable_vectors(spark.read.parquet(f"{base_dir}/embeddings.parquet"))
    return nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"))
