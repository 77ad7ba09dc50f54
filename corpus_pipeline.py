"""Turn raw documents into training shards: filter, deduplicate, decontaminate, mix and shard.

Each stage takes (spark, docs, tables_dir) and works on all that the stage before it kept.  ``run``
stores every stage's result below ``spark.checkpoint.dir`` before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from textsift.llm import decontaminate, jobs, mixing, neardup, sharding, toxicity
from textsift.llm.tables import read, store


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the toxicity scorer rejects."""
    return toxicity.without_toxic(docs, jobs.toxicity_model(spark, tables_dir))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group: four-word shingles, four bits apart."""
    return neardup.one_of_each(docs, shingle=4, distance=4)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark passage."""
    return decontaminate.without_passages(docs, read(spark, tables_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat and leave out documents so that each source comes near its target share of words."""
    return mixing.mix(docs)


def shard(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Add the shard that each document is written to."""
    return sharding.assign(docs, jobs.SHARD_BYTES)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages in order, over the table ``documents`` of a folder."""
    docs = read(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, tables_dir), f"pipeline-{name}")
    return docs
