"""Row preparation: labels by source, stacking, null handling, request trimming, previews.

All narrow (row-local) transformations except :func:`preview`, which plans as a
distributed top-n (each partition keeps n rows, then one merge of n x partitions).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textsift.functions import text as T


def label_by_source(df: DataFrame, label: int, column: str = "label") -> DataFrame:
    """Give every row of one source file the same integer label."""
    return df.withColumn(column, F.lit(label).cast("int"))


def union_corpora(*frames: DataFrame) -> DataFrame:
    """Stack corpora by column name, keeping duplicates."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def fill_missing_text(df: DataFrame, columns: list[str]) -> DataFrame:
    """Null to '' in the given string columns."""
    return df.na.fill("", subset=columns)


def drop_missing_text(df: DataFrame, columns: list[str]) -> DataFrame:
    """Drop rows where any of the given columns is null; blank text stays."""
    return df.na.drop(how="any", subset=columns)


def label_from_feed(feed: str = "feed", fake_value: str = "fake"):
    """Label column of the two-file news corpus: 1 for the fake file, else 0."""
    return F.when(F.col(feed) == fake_value, 1).otherwise(0).cast("int")


def news_full_text(df: DataFrame, title: str = "title", text: str = "text",
                   strip_first: bool = False) -> F.Column:
    """``title + ' ' + text`` with a leading dateline removed.

    By default the dateline is stripped after the title is prepended, so an
    all-letter title disappears with the dateline and a title holding a digit or
    punctuation blocks the strip.  ``strip_first=True`` strips the body first.
    """
    if strip_first:
        return T.join_title_text(title, T.strip_dateline(F.coalesce(F.col(text), F.lit(""))))
    return T.strip_dateline(T.join_title_text(title, text))


def normalize_requests(df: DataFrame, subject: str = "subject", body: str = "body") -> DataFrame:
    """Trim subject and body (null as ''), then drop rows where both are empty."""
    trimmed = (df
               .withColumn(subject, T.trim_whitespace(F.coalesce(F.col(subject), F.lit(""))))
               .withColumn(body, T.trim_whitespace(F.coalesce(F.col(body), F.lit("")))))
    return trimmed.where((F.length(subject) > 0) | (F.length(body) > 0))


def preview(df: DataFrame, columns: list[str], n: int = 5, order_by: str | None = None) -> DataFrame:
    """Chosen columns of the first n rows by a key."""
    ordered = df.orderBy(order_by) if order_by else df
    return ordered.select(*columns).limit(n)
