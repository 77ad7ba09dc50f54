"""Profiling aggregates: shape, class shares, null counts and numeric summaries.

Every statistic is one distributed aggregate over the table (partial
aggregation per partition, one small merge).  Exact quartiles avoid Spark's
``percentile``, which keeps every distinct value of a column in one buffer:
they find the value at each rank digit by digit.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from textsift.operators.select import from_ordered_bits, ordered_bits, values_at_ranks
from textsift.session import ship_package


def table_shape(df: DataFrame, name: str) -> DataFrame:
    """One row: table name, row count and number of top-level columns."""
    return df.agg(F.count(F.lit(1)).alias("n_rows")).select(
        F.lit(name).alias("table_name"), "n_rows",
        F.lit(len(df.columns)).cast("int").alias("n_columns"))


def class_distribution(df: DataFrame, corpus: str, label: F.Column | str = "label") -> DataFrame:
    """Rows per non-null label with share and rank (largest class first, ties to the lower label).

    The grouped result has one row per class, so the window over it is tiny.
    """
    lab = F.col(label) if isinstance(label, str) else label
    counts = (df.select(lab.cast("int").alias("label")).where(F.col("label").isNotNull())
              .groupBy("label").agg(F.count(F.lit(1)).alias("n_rows")))
    whole = Window.partitionBy(F.lit(corpus))
    return counts.select(
        F.lit(corpus).alias("corpus"), "label", "n_rows",
        (F.col("n_rows") / F.sum("n_rows").over(whole)).cast("double").alias("share"),
        F.row_number().over(whole.orderBy(F.desc("n_rows"), F.asc("label"))).cast("int").alias("rank"),
    )


def null_counts(df: DataFrame, name: str) -> DataFrame:
    """Missing values per column (null, or NaN in a floating-point column), one aggregate."""
    aggs = []
    for f in df.schema.fields:
        miss = F.col(f.name).isNull()
        if isinstance(f.dataType, (T.FloatType, T.DoubleType)):
            miss = miss | F.isnan(F.col(f.name))
        aggs.append(F.count_if(miss).alias(f"c{len(aggs)}"))
    wide = df.agg(*aggs)
    entries = F.array(*[
        F.struct(F.lit(f.name).alias("column_name"), F.lit(i).alias("position"),
                 F.col(f"c{i}").cast("long").alias("n_null"))
        for i, f in enumerate(df.schema.fields)])
    return wide.select(F.inline(entries)).select(
        F.lit(name).alias("table_name"), "column_name",
        F.col("position").cast("int").alias("position"), "n_null")


def exact_quantiles(df: DataFrame, column: str, probs: list[float]) -> tuple[int, list[float | None]]:
    """Count and linearly interpolated quantiles (value at position p (n - 1))."""
    ship_package(df.sparkSession)
    n = df.where(F.col(column).isNotNull()).count()
    if n == 0:
        return 0, [None] * len(probs)
    positions = [p * (n - 1) for p in probs]
    ranks = sorted({math.floor(x) for x in positions} | {math.ceil(x) for x in positions})
    found = values_at_ranks(df, ordered_bits(F.col(column).cast("double")), ranks)
    values = {rank: from_ordered_bits(bits) for rank, bits in found.items()}
    out = []
    for x in positions:
        lo, hi = values[math.floor(x)], values[math.ceil(x)]
        out.append(lo + (hi - lo) * (x - math.floor(x)))
    return n, out


SUMMARY_SCHEMA = T.StructType([
    T.StructField("column_name", T.StringType()),
    T.StructField("count", T.LongType()),
    T.StructField("mean", T.DoubleType()),
    T.StructField("std", T.DoubleType()),
    T.StructField("min", T.DoubleType()),
    T.StructField("q25", T.DoubleType()),
    T.StructField("q50", T.DoubleType()),
    T.StructField("q75", T.DoubleType()),
    T.StructField("max", T.DoubleType()),
])


def numeric_summary(spark: SparkSession, df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Count, mean, sample std, min, exact quartiles and max of each numeric column."""
    numeric = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType,
               T.DoubleType, T.DecimalType)
    cols = columns or [f.name for f in df.schema.fields if isinstance(f.dataType, numeric)]
    rows = []
    for c in cols:
        x = F.col(c).cast("double")
        s = df.agg(F.count(x).alias("n"), F.avg(x).alias("mean"), F.stddev_samp(x).alias("std"),
                   F.min(x).alias("min"), F.max(x).alias("max")).first()
        _, (q25, q50, q75) = exact_quantiles(df, c, [0.25, 0.5, 0.75])
        std = s["std"] if s["n"] >= 2 else None
        rows.append((c, s["n"], s["mean"], std, s["min"], q25, q50, q75, s["max"]))
    return spark.createDataFrame(rows, SUMMARY_SCHEMA)


def approx_summary(df: DataFrame, columns: list[str], accuracy: int = 10000) -> DataFrame:
    """Exact count, mean, min and max; approximate quartiles (rank error below n / accuracy).

    One aggregate over the table; ``percentile_approx`` keeps a bounded sketch
    per partition and returns actual values of the column.
    """
    aggs = []
    for i, c in enumerate(columns):
        x = F.col(c).cast("double")
        aggs += [F.count(x).alias(f"n{i}"), F.avg(x).alias(f"m{i}"), F.min(x).alias(f"lo{i}"),
                 F.max(x).alias(f"hi{i}"),
                 F.percentile_approx(x, [0.25, 0.5, 0.75], accuracy).alias(f"q{i}")]
    wide = df.agg(*aggs)
    entries = F.array(*[
        F.struct(F.lit(c).alias("signal"), F.col(f"n{i}").cast("long").alias("count"),
                 F.col(f"m{i}").alias("mean"), F.col(f"lo{i}").alias("min"),
                 F.col(f"q{i}")[0].alias("q25"), F.col(f"q{i}")[1].alias("q50"),
                 F.col(f"q{i}")[2].alias("q75"), F.col(f"hi{i}").alias("max"))
        for i, c in enumerate(columns)])
    return wide.select(F.inline(entries))
