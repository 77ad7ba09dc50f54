"""Reading corpus tables and storing intermediate results for the operators of this package."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from textsift.session import run_folder
from textsift.sources.corpus import table_path

#: What separates words: the ASCII white space characters.
GAP = r"[\x20\x09-\x0D]+"


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One Parquet table of a folder, in the splits its files give."""
    return spark.read.parquet(table_path(tables_dir, name))


def store(df: DataFrame, job: str) -> DataFrame:
    """Write a table to a fresh folder below ``spark.checkpoint.dir`` and return a reader of it.

    What follows reads the stored rows, so a lost executor costs no recomputation, and Spark knows
    the table's size when it chooses between a broadcast and a shuffled join.
    """
    path = run_folder(df.sparkSession, job, job)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
