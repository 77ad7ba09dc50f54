"""Corpus tables: Parquet tables by name, and headed CSV files under a declared schema.

CSV corpora hold quoted, multi-line text, so they are read with ``multiLine``
(each file is then read by one task) and should be written once as Parquet;
later jobs read the Parquet table, which splits by row group.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from textsift.functions.patterns import NA_TOKENS

NEWS_FILE_SCHEMA = T.StructType([
    T.StructField("title", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("topic", T.StringType()),
    T.StructField("published", T.StringType()),
])

LABELLED_NEWS_SCHEMA = T.StructType([
    T.StructField("row_no", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("label", T.IntegerType()),
])

MAIL_SCHEMA = T.StructType([
    T.StructField("msg_id", T.LongType()),
    T.StructField("sender", T.StringType()),
    T.StructField("receiver", T.StringType()),
    T.StructField("sent_at", T.TimestampType()),
    T.StructField("subject", T.StringType()),
    T.StructField("body", T.StringType()),
    T.StructField("label", T.IntegerType()),
])

REQUEST_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("subject", T.StringType()),
    T.StructField("body", T.StringType()),
])


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One Parquet table of a folder, by name, in the splits that its files give."""
    return spark.read.parquet(table_path(tables_dir, name))


def null_missing_tokens(df: DataFrame, columns: list[str] | None = None,
                        tokens: tuple[str, ...] = NA_TOKENS) -> DataFrame:
    """Map '' and the missing-value tokens to null in string columns; other text stays."""
    string_cols = {f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)}
    targets = [c for c in (columns or df.columns) if c in string_cols]
    missing = list(tokens) + [""]
    return df.select(*[
        F.when(F.col(c).isin(missing), F.lit(None).cast("string")).otherwise(F.col(c)).alias(c)
        if c in targets else F.col(c)
        for c in df.columns
    ])


def read_corpus_csv(spark: SparkSession, paths: str | list[str], schema: T.StructType,
                    na_tokens: tuple[str, ...] = NA_TOKENS) -> DataFrame:
    """Read headed CSV files with quoted, multi-line fields under a declared schema.

    No schema inference.  Doubled quotes inside a quoted field are an escaped
    quote; line breaks inside quotes belong to the field.  An empty field or a
    missing-value token becomes null; white space and all other text is kept.
    """
    df = (spark.read
          .option("header", True)
          .option("multiLine", True)
          .option("quote", '"')
          .option("escape", '"')
          .option("mode", "FAILFAST")
          .option("ignoreLeadingWhiteSpace", False)
          .option("ignoreTrailingWhiteSpace", False)
          .option("enforceSchema", True)
          .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS][XXX]")
          .schema(schema)
          .csv(paths))
    return null_missing_tokens(df, tokens=na_tokens)


def write_table(df: DataFrame, path: str, spread: bool = False) -> DataFrame:
    """Write a table as Parquet (the path must not exist) and return a reader of it.

    Returning the written table cuts the lineage: later steps read the stored
    rows instead of recomputing them, and survive executor loss.  ``spread``
    writes at least as many files as the cluster has cores, for tables that
    feed CPU-heavy iterative fits (a no-op for tables that are already large).
    """
    if spread:
        target = df.sparkSession.sparkContext.defaultParallelism
        if df.rdd.getNumPartitions() < target:
            df = df.repartition(target)
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)
