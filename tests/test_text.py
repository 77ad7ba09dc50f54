"""Cleaning and signal expressions on hand-derived edge cases."""

import pytest
from pyspark.sql import functions as F

from textsift.functions import signals as S
from textsift.functions import text as T


def _apply(spark, fn, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, s string")
    return [r[0] for r in df.orderBy("i").select(fn(F.col("s"))).collect()]


@pytest.mark.parametrize("value, expected", [
    ("OSLO (Reuters) - Rates fell", "Rates fell"),
    ("Rates fall OSLO (afp) - Banks agreed", "Banks agreed"),
    ("Rates fall 2% OSLO (AP) - Banks agreed", "Rates fall 2% OSLO (AP) - Banks agreed"),
    ("PARIS (AFP)-x", "x"),
    ("ROMA CITY (REUTERS)\t- 　x", "x"),
    ("Ankara İZMİR (ap) - y", "y"),
    ("NO DATELINE here", "NO DATELINE here"),
])
def test_strip_dateline(spark, value, expected):
    assert _apply(spark, T.strip_dateline, [value]) == [expected]


def test_strip_dateline_keeps_null(spark):
    assert _apply(spark, T.strip_dateline, [None]) == [None]


@pytest.mark.parametrize("value, expected", [
    ("The break-in cost $5, don't ask", "breakin cost dont ask"),
    ('See <a href="http://x.example">this</a> page', "see href page"),
    ("Awww! nice café", "nice café"),
    ("one<b\nclass>two", "oneb classtwo"),
    ("red fox would", "red fox would"),
    ("", ""),
    ("ΟΔΟΣ Crème", "οδος crème"),
])
def test_clean_news(spark, value, expected):
    assert _apply(spark, T.clean_news, [value]) == [expected]


@pytest.mark.parametrize("value, expected", [
    ("one<b\nclass>two", "onetwo"),
    ("We cannot go, gonna pay at the café", "gon pay caf"),
    ("Visit HTTP://PAY.EXAMPLE today", "visit today"),
    ("", ""),
    ("wanna gimme lemme gotta", "wan gim lem got"),
    ("cannotx lemmee", "cannotx lemmee"),
])
def test_clean_email(spark, value, expected):
    assert _apply(spark, T.clean_email, [value]) == [expected]


def test_clean_email_serving_lowercases_last(spark):
    assert _apply(spark, T.clean_email_serving, ["Visit HTTP://PAY.EXAMPLE today"]) == [
        "visit httppayexample today"]


def test_url_and_tag_rules(spark):
    assert _apply(spark, T.strip_urls_loose, ["awwwb c"]) == ["a c"]
    assert _apply(spark, T.strip_urls_scheme, ["a http://x.y b HTTP://Z"]) == ["a  b HTTP://Z"]
    assert _apply(spark, T.strip_tags_line, ["a<>b", "one<b\nclass>two"]) == ["ab", "one<b\nclass>two"]
    assert _apply(spark, T.strip_tags_span, ["a<>b", "one<b\nclass>two"]) == ["a<>b", "onetwo"]
    assert _apply(spark, T.strip_punct_digits, ["break-in 5 “q” é"]) == ["breakin  “q” é"]
    assert _apply(spark, T.keep_letters, ["café 5 A\tb"]) == ["caf  A\tb"]


def test_trim_whitespace(spark):
    assert _apply(spark, T.trim_whitespace, ["　 a b \r\n", "\t", None]) == ["a b", "", None]


@pytest.mark.parametrize("subject, body, expected", [
    ("Hi!", "PAY now! http://a.example HTTP://B", (1, 0, 34, 3, 0.228571, 1)),
    ("Embankment walk", "", (0, 1, 0, 15, 0.0, 0)),
    ("", "É😀", (0, 0, 2, 0, 0.333333, 0)),
    (None, None, (0, 0, 0, 0, 0.0, 0)),
])
def test_email_signals(spark, subject, body, expected):
    df = spark.createDataFrame([(subject, body)], "subject string, body string")
    row = df.select(*S.email_signal_columns()).first()
    assert tuple(row[:4]) == expected[:4]
    assert round(row[4], 6) == expected[4]
    assert row[5] == expected[5]
