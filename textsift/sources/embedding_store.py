"""A lasting table of text embeddings, so that a text is encoded once and not in every run.

Layout: ``<root>/encoder=<name>/`` holds Parquet files with ``digest``, the SHA-256 of a text, and its
``vector``.  A run adds files and changes none.  One that stopped halfway leaves vectors that the next run
finds, so repeating it completes the store.  Only one run may add to an encoder's vectors at a time.
"""

from __future__ import annotations

from collections.abc import Callable
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textsift.operators.embed import sentence_embeddings
from textsift.sources.bundle import _exists

SCHEMA = "digest string, vector array<float>"


class EmbeddingStore:
    """The vectors of one encoder below ``root``; another name shares nothing with them."""

    def __init__(self, spark: SparkSession, root: str, encoder_name: str, make_encoder: Callable[[], Callable], width: int):
        self.spark, self.make_encoder, self.width = spark, make_encoder, width
        self.path = f"{root.rstrip('/')}/encoder={quote(encoder_name, safe='')}"

    def vectors(self) -> DataFrame:
        """digest and vector of every stored text."""
        if not _exists(self.spark, self.path):
            return self.spark.createDataFrame([], SCHEMA)
        return self.spark.read.schema(SCHEMA).parquet(self.path)

    def refresh(self, texts: DataFrame, text_col: str) -> int:
        """Encode and store the texts that aren't stored yet; the number of them.  A null text is an empty one."""
        text = F.coalesce(F.col(text_col), F.lit(""))
        stored = self.vectors()
        before = stored.count()
        new = (texts.select(F.sha2(text, 256).alias("digest"), text.alias("text")).dropDuplicates(["digest"])
               .join(stored.select("digest"), "digest", "left_anti"))
        encoded = sentence_embeddings(new, "text", self.make_encoder, self.width, out_col="vector")
        encoded.select("digest", "vector").write.mode("append").parquet(self.path)
        return self.vectors().count() - before

    def embed(self, docs: DataFrame, text_col: str, out_col: str = "embedding") -> DataFrame:
        """Add the stored vector of each row's text, null where it isn't stored."""
        vectors = self.vectors().select(F.col("digest").alias("_digest"), F.col("vector").alias(out_col))
        digest = F.sha2(F.coalesce(F.col(text_col), F.lit("")), 256)
        return docs.join(vectors, digest == F.col("_digest"), "left").drop("_digest")
