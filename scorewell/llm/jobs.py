"""Corpus jobs with their production settings: each takes a session and a folder of Parquet tables.

The folder holds ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality) and
``embeddings`` (vec_id, embedding). Every job covers its whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorewell.llm.mixing import mix_sources
from scorewell.llm.packing import pack_sequences
from scorewell.llm.personal_data import find_personal_data
from scorewell.llm.quality_classifier import score_quality
from scorewell.llm.quality_rules import judge_quality
from scorewell.llm.secrets import find_secrets
from scorewell.llm.simhash import simhash_groups
from scorewell.llm.substring_dedup import remove_repeated_passages
from scorewell.llm.tables import read_documents
from scorewell.llm.token_counts import count_tokens
from scorewell.llm.top_k import nearest_vectors

#: Rows whose id has this remainder modulo 4 (by CRC-32) are kept to test the quality classifier.
HELD_OUT_REMAINDER = 2


def trusted_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids of the documents labelled as good."""
    return spark.read.parquet(f"{tables_dir}/labels.parquet").where("quality = 1").select("doc_id")


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, how many words belong to repeated passages, and a digest of what is left."""
    return remove_repeated_passages(read_documents(spark, tables_dir)).drop("kept_text")


def secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, its credentials by kind and where they stand."""
    found = find_secrets(read_documents(spark, tables_dir))
    digest = F.sha2(F.col("base_spans"), 256).alias("base_sha256")
    return found.select("doc_id", "n_assign", "n_access", "n_hex", digest, "spans", "n_random")


def token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, its bytes and tokens and whether it is over the model's limit."""
    return count_tokens(read_documents(spark, tables_dir))


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, its personal data by kind and where it stands."""
    found = find_personal_data(read_documents(spark, tables_dir))
    digest = F.sha2(F.col("base_spans"), 256).alias("base_sha256")
    return found.select("doc_id", "n_email", "n_ip", "n_card", "n_phone", digest, "spans")


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, its fingerprint and its group of near-duplicates."""
    return simhash_groups(read_documents(spark, tables_dir))


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, its place in a mix of all sources by the square root of their sizes."""
    mixed = mix_sources(read_documents(spark, tables_dir))
    return mixed.select("doc_id", "source", "mix_slot", "mix_block", "mix_start")


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    vectors = spark.read.parquet(f"{tables_dir}/embeddings.parquet")
    return nearest_vectors(vectors, F.col("vec_id") % 20 == 0)


def quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, its quality measures and whether it is kept."""
    judged = judge_quality(read_documents(spark, tables_dir), trusted_documents(spark, tables_dir))
    measures = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return judged.select("doc_id", *measures, "base_failed", "kept", "likelihood_ratio")


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per piece of a document, its place in the training sequences."""
    return pack_sequences(read_documents(spark, tables_dir))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, how likely it is to be labelled as good; a quarter of the labels is not learnt from."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == HELD_OUT_REMAINDER, F.lit(False))
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").where(~held_out)
    scored = score_quality(read_documents(spark, tables_dir), labels.withColumnRenamed("quality", "label"))
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")
