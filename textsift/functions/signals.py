"""Phishing message signals as ``Column`` expressions on the raw subject and body.

Six values per message, in this order: URL count, urgency flag, body length,
subject length, upper-case ratio and exclamation count.  All are built-in
expressions (regexp_count, rlike, length), evaluated row-locally in the scan stage.
Null subject or body counts as ''.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from textsift.functions import patterns as P

SIGNAL_NAMES = (
    "url_count", "urgency_flag", "body_length", "subject_length",
    "uppercase_ratio", "exclamation_count",
)


def _text(c: Column | str) -> Column:
    return F.coalesce(F.col(c) if isinstance(c, str) else c, F.lit(""))


def url_count(body: Column | str) -> Column:
    """Number of ``http(s)://`` links (lower-case scheme only) in the body."""
    return F.regexp_count(_text(body), F.lit(P.URL_SCHEME)).cast("int")


def urgency_flag(subject: Column | str, body: Column | str) -> Column:
    """1 when subject or body contains an urgency keyword as a substring, any case."""
    hit = _text(subject).rlike(P.URGENCY) | _text(body).rlike(P.URGENCY)
    return hit.cast("int")


def text_length(c: Column | str) -> Column:
    """Length in Unicode code points."""
    return F.length(_text(c)).cast("int")


def uppercase_ratio(body: Column | str) -> Column:
    """Upper-case code points divided by (body length + 1)."""
    b = _text(body)
    return (F.regexp_count(b, F.lit(P.UPPERCASE_CHAR)).cast("double")
            / (F.length(b) + F.lit(1)).cast("double"))


def exclamation_count(body: Column | str) -> Column:
    """Number of '!' in the body."""
    return F.regexp_count(_text(body), F.lit("!")).cast("int")


def email_signal_columns(subject: Column | str = "subject",
                         body: Column | str = "body") -> list[Column]:
    """The six signals as named columns, in feature order."""
    return [
        url_count(body).alias("url_count"),
        urgency_flag(subject, body).alias("urgency_flag"),
        text_length(body).alias("body_length"),
        text_length(subject).alias("subject_length"),
        uppercase_ratio(body).alias("uppercase_ratio"),
        exclamation_count(body).alias("exclamation_count"),
    ]
