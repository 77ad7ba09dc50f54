"""Document embeddings: mean token vectors from a lookup table, and sentence encoders.

``mean_token_embedding`` adds the mean vector of a row's own tokens.  A token table of bounded size goes
to every task as one matrix, so rows are embedded where they are, without a shuffle.  A larger table is
joined on the token, once for each distinct text.

``sentence_embeddings`` runs a caller-supplied encoder over Arrow batches with
``predict_batch_udf``; the encoder is built once per Python worker.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.ml.functions import array_to_vector, predict_batch_udf, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from textsift.session import ship_package

#: Most token vectors that every task gets a copy of.
MATRIX_TOKENS = 100_000


def mean_token_embedding(docs: DataFrame, text_col: str, token_vectors: DataFrame, dim: int,
                         max_chars: int = 1000, out_col: str = "embedding",
                         matrix_tokens: int = MATRIX_TOKENS) -> DataFrame:
    """Add ``out_col``, an array<double> with the mean vector of each row's known tokens.

    Tokens are the single-space-separated pieces of the first ``max_chars``
    code points (empty pieces dropped; a word cut at the limit stays cut).
    Each occurrence counts; the result is ``dim`` zeros when no token is known.
    """
    prefix = F.substring(F.coalesce(F.col(text_col), F.lit("")), 1, max_chars)
    known = token_vectors.select("token", "vector").limit(matrix_tokens + 1).collect()
    if len(known) > matrix_tokens:
        return _joined_embedding(docs.withColumn("_prefix", prefix), token_vectors, dim, out_col)
    ship_package(docs.sparkSession)
    position = {r["token"]: i for i, r in enumerate(known)}
    matrix = np.array([r["vector"] for r in known], dtype=np.float64).reshape(len(known), dim)

    @F.pandas_udf("array<double>")
    def mean_vector(texts: pd.Series) -> pd.Series:
        found = ([position[t] for t in text.split(" ") if t in position] for text in texts)
        return pd.Series([matrix[at].mean(axis=0) if at else np.zeros(dim) for at in found], dtype=object)

    return docs.withColumn(out_col, mean_vector(prefix))


def _joined_embedding(docs: DataFrame, token_vectors: DataFrame, dim: int, out_col: str) -> DataFrame:
    """The same means for a token table of any size; ``_prefix`` holds the text to embed."""
    tokens = docs.select("_prefix").distinct().select("_prefix", F.explode(F.split("_prefix", " ")).alias("token"))
    means = (tokens.join(token_vectors.select("token", array_to_vector("vector").alias("_vec")), "token")
             .groupBy("_prefix").agg(vector_to_array(Summarizer.mean(F.col("_vec"))).alias(out_col)))
    return docs.join(means, "_prefix", "left").drop("_prefix").withColumn(
        out_col, F.coalesce(out_col, F.array_repeat(F.lit(0.0), dim)))


class HashingSentenceEncoder:
    """Deterministic sentence encoder by signed feature hashing (a stand-in encoder).

    Each whitespace token adds +1/-1 at ``hashes`` positions chosen by CRC32
    of the token with a position salt; the sum is scaled to unit length.  It
    needs no model weights, so jobs and tests can run where no pretrained
    sentence encoder is installed.  Callers with a real encoder pass their own
    ``make_encoder`` factory instead.
    """

    def __init__(self, dim: int = 384, hashes: int = 4):
        self.dim, self.hashes = dim, hashes

    def __call__(self) -> Callable[[np.ndarray], np.ndarray]:
        dim, hashes = self.dim, self.hashes

        def encode(texts: np.ndarray) -> np.ndarray:
            tokens = [str(text).split() for text in texts]
            number: dict[str, int] = {}
            ids = np.array([number.setdefault(t, len(number)) for row in tokens for t in row], dtype=np.int64)
            codes = np.array([[zlib.crc32(raw, h * 0x9E3779B1 & 0xFFFFFFFF) for h in range(hashes)]
                              for raw in (t.encode("utf-8") for t in number)], dtype=np.int64).reshape(-1, hashes)
            rows = np.repeat(np.arange(len(texts)), [len(row) for row in tokens])
            codes = codes[ids]
            out = np.bincount((rows[:, None] * dim + codes % dim).ravel(), np.where(codes >> 16 & 1, 1.0, -1.0).ravel(),
                              len(texts) * dim).reshape(len(texts), dim)
            norms = np.sqrt((out ** 2).sum(1, keepdims=True))
            return (out / np.where(norms > 0, norms, 1)).astype(np.float32)
        return encode


def sentence_embeddings(docs: DataFrame, text_col: str, make_encoder: Callable[[], Callable],
                        dim: int, batch_size: int = 64, out_col: str = "embedding") -> DataFrame:
    """Add ``out_col`` (array<float> of ``dim``) from an encoder run in Arrow batches.

    ``make_encoder()`` is called once per Python worker and returns a function
    from a 1-D array of texts to an ``(n, dim)`` array.
    """
    ship_package(docs.sparkSession)
    encode = predict_batch_udf(make_encoder, return_type=T.ArrayType(T.FloatType()),
                               batch_size=batch_size, input_tensor_shapes=None)
    return docs.withColumn(out_col, encode(F.coalesce(F.col(text_col), F.lit(""))))


def encoder_width(spark: SparkSession, make_encoder: Callable[[], Callable]) -> int:
    """How many values an encoder gives for a text, found by encoding one in a task."""
    one = sentence_embeddings(spark.createDataFrame([("text",)], "text string"), "text", make_encoder, 0)
    return len(one.first()["embedding"])
