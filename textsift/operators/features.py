"""Feature assembly, the feature catalog and the standard scaler.

The phishing feature vector is, in order: the six message signals, the TF-IDF
block over the email vocabulary (width V) and the mean-token embedding
(width 96).  ``feature_catalog`` names every position and fails on a width
mismatch.  The scaler uses training-row statistics only: ``(x - mean) / scale``
with the population standard deviation as scale, or 1 for a constant feature.
"""

from __future__ import annotations

import math

from pyspark.ml import PipelineModel
from pyspark.ml.feature import ElementwiseProduct, StandardScaler, VectorAssembler, VectorSizeHint
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textsift.functions.signals import SIGNAL_NAMES

METADATA, TFIDF, EMBEDDING = "Metadata", "TF-IDF", "Word Embedding"


def assemble(df: DataFrame, scalar_cols: list[str], vector_cols: list[tuple[str, int]],
             out_col: str = "features") -> DataFrame:
    """One vector column from scalar columns and fixed-width vector columns, in order.

    ``VectorSizeHint`` declares each block's width, so the assembler also works
    on streams and fails fast when a block has the wrong width.
    """
    out = df
    for name, width in vector_cols:
        out = VectorSizeHint(inputCol=name, size=width, handleInvalid="error").transform(out)
    inputs = list(scalar_cols) + [name for name, _ in vector_cols]
    return VectorAssembler(inputCols=inputs, outputCol=out_col, handleInvalid="error").transform(out)


def feature_catalog(spark: SparkSession, vocabulary: DataFrame, embedding_dim: int,
                    feature_width: int) -> DataFrame:
    """``(idx, feature, feature_type)`` for every position; raises on a width mismatch.

    The names come from the (size-bounded) vocabulary, joined in idx order.
    """
    n_terms = vocabulary.count()
    expected = len(SIGNAL_NAMES) + n_terms + embedding_dim
    if feature_width != expected:
        raise ValueError(
            f"feature width {feature_width} differs from the catalog's {expected} "
            f"({len(SIGNAL_NAMES)} signals + {n_terms} terms + {embedding_dim} embedding dims)")
    signals = spark.createDataFrame(
        [(i, n, METADATA) for i, n in enumerate(SIGNAL_NAMES)], "idx int, feature string, feature_type string")
    terms = vocabulary.select(
        (F.col("idx") + len(SIGNAL_NAMES)).cast("int").alias("idx"),
        F.concat(F.lit("tfidf_"), F.col("term")).alias("feature"), F.lit(TFIDF).alias("feature_type"))
    base = len(SIGNAL_NAMES) + n_terms
    dims = spark.range(embedding_dim).select(
        (F.col("id") + base).cast("int").alias("idx"),
        F.concat(F.lit("embed_dim_"), F.col("id").cast("string")).alias("feature"),
        F.lit(EMBEDDING).alias("feature_type"))
    return signals.unionByName(terms).unionByName(dims)


def long_form(df: DataFrame, id_col: str, scalar_cols: list[str], sparse_long: DataFrame | None,
              sparse_offset: int, array_col: str | None, array_offset: int,
              width: int) -> DataFrame:
    """Non-zero feature values as ``(id, idx, value, width)`` rows.

    Scalars take positions 0.., the sparse block (``id, idx, weight`` rows)
    ``sparse_offset + idx`` and the dense array ``array_offset + j``.
    """
    parts = []
    if scalar_cols:
        entries = F.array(*[F.struct(F.lit(i).alias("idx"), F.col(c).cast("double").alias("value"))
                            for i, c in enumerate(scalar_cols)])
        parts.append(df.select(id_col, F.inline_outer(entries)))
    if sparse_long is not None:
        parts.append(sparse_long.select(id_col, (F.col("idx") + sparse_offset).alias("idx"),
                                        F.col("weight").cast("double").alias("value")))
    if array_col is not None:
        parts.append(df.select(id_col, F.posexplode(array_col).alias("pos", "value"))
                     .select(id_col, (F.col("pos") + array_offset).alias("idx"),
                             F.col("value").cast("double").alias("value")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return (out.where(F.col("value") != 0)
               .select(id_col, F.col("idx").cast("int").alias("idx"), "value",
                       F.lit(width).cast("int").alias("width")))


class FittedScaler:
    """Training-row mean and population scale as two MLlib stages.

    ``StandardScaler(withMean=True, withStd=False)`` centres; an
    ``ElementwiseProduct`` by ``1 / scale`` divides.  Both are saved inside the
    model bundle's ``PipelineModel``.
    """

    def __init__(self, mean: list[float], std: list[float], input_col: str = "features",
                 output_col: str = "scaled"):
        self.mean, self.std = mean, std
        self.scale = [s if s > 0 else 1.0 for s in std]
        self.input_col, self.output_col = input_col, output_col
        self.stages = None

    @classmethod
    def fit(cls, train: DataFrame, input_col: str = "features", output_col: str = "scaled") -> "FittedScaler":
        centre = StandardScaler(withMean=True, withStd=False, inputCol=input_col,
                                outputCol=output_col + "_centred").fit(train)
        n = train.count()
        mean = list(centre.mean.toArray())
        sample_std = list(centre.std.toArray())
        pop = [s * math.sqrt((n - 1) / n) if n > 1 else 0.0 for s in sample_std]
        obj = cls(mean, pop, input_col, output_col)
        obj.stages = [centre, ElementwiseProduct(
            scalingVec=Vectors.dense([1.0 / s for s in obj.scale]),
            inputCol=output_col + "_centred", outputCol=output_col)]
        return obj

    def table(self, spark: SparkSession) -> DataFrame:
        rows = [(i, float(m), float(s), float(c))
                for i, (m, s, c) in enumerate(zip(self.mean, self.std, self.scale))]
        return spark.createDataFrame(rows, "idx int, mean double, std double, scale double")

    def scale_only_stages(self) -> list:
        """Division by the scale without centering; sparse vectors stay sparse.

        Enough for models that centering cannot change: a linear model whose
        intercept is not penalised absorbs the shift, and tree splits move
        with it.  Dense centred vectors of thousands of features would cost
        about 8 bytes per feature per row in every iteration of a fit.
        """
        return [ElementwiseProduct(scalingVec=Vectors.dense([1.0 / s for s in self.scale]),
                                   inputCol=self.input_col, outputCol=self.output_col)]
