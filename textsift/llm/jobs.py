"""The operators of this package, applied to the tables of a folder with production parameters."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textsift.llm import (decontaminate, katz, lines, mixing, neardup, pages, pii, quality, sharding, tokens,
                          toxicity)
from textsift.llm.tables import read

#: Bytes of text that a shard holds at most.
SHARD_BYTES = 64 << 20


def quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judge every document by thresholds that its own language and source set."""
    return quality.judge(read(spark, tables_dir, "documents"))


def token_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as grammar-compressed token ids and digest what the files hold."""
    return tokens.encode_and_read_back(
        read(spark, tables_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), 2)


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extract the main text of every web page."""
    return pages.extract(read(spark, tables_dir, "pages"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List the benchmark passages that documents hold."""
    return decontaminate.find_passages(
        read(spark, tables_dir, "documents"), read(spark, tables_dir, "benchmark"))


def shard_assignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Assign every document to a shard of bounded size."""
    docs = read(spark, tables_dir, "documents")
    return sharding.assign(docs, SHARD_BYTES).select("doc_id", "shard", "shard_bytes", "shard_fits")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mix the sources to their target weights and report what is taken of every document."""
    return mixing.mixing_report(read(spark, tables_dir, "documents"))


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find personal data in every document."""
    return pii.personal_data_digest(read(spark, tables_dir, "documents"))


def held_out(doc_id: F.Column, parts: int, part: int) -> F.Column:
    """Whether a document is kept from a model's training: the checksum of its id leaves ``part``."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % parts == part, F.lit(False))


def toxicity_model(spark: SparkSession, tables_dir: str) -> toxicity.ToxicityModel:
    """Fit the toxicity scorer on the labelled documents that are not held out."""
    labels = read(spark, tables_dir, "labels").filter(~held_out(F.col("doc_id"), 3, 1))
    return toxicity.fit(read(spark, tables_dir, "documents"), labels)


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document for toxicity; a third of them is held out of training."""
    scored = toxicity.score(read(spark, tables_dir, "documents"), toxicity_model(spark, tables_dir))
    return scored.select("doc_id", held_out(F.col("doc_id"), 3, 1).alias("held_out"), "score",
                         (F.col("score") >= 0.7).cast("int").alias("predicted"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint every document and name the near-duplicate group it belongs to."""
    found = neardup.near_duplicates(read(spark, tables_dir, "documents"), shingle=4, distance=4)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document with a backoff model; a seventh of them is held out of training."""
    held = held_out(F.col("doc_id"), 7, 2)
    return (katz.score(read(spark, tables_dir, "documents"), ~held)
            .select("doc_id", held.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"))


def common_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drop lines that ten documents or more share, and digest what stays of every document."""
    return (lines.drop_common_lines(read(spark, tables_dir, "documents"), least_docs=10)
            .select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")))
