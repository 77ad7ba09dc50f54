"""What must hold for every row of the cleaning and signal jobs, on whole tables and on odd rows."""

import os
import string

import pytest
from pyspark.sql import functions as F

from textsift.functions.patterns import ENGLISH_STOP_WORDS
from textsift.plans import corpora

AGENCIES = ("(reuters)", "(ap)", "(afp)")


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root):
    return os.path.join(data_root, request.param)


def columns(df, *names):
    return list(map(tuple, df.select(*names).collect()))


def test_dateline_only_loses_a_prefix_that_names_an_agency(spark, tables):
    source = spark.read.parquet(os.path.join(tables, "news_wire.parquet")).select("article_id", "text")
    rows = columns(source.join(corpora.strip_dateline(spark, tables), "article_id"), "text", "text_out")
    assert any(a != b for a, b in rows)
    for before, after in rows:
        if before is None:
            assert after is None
            continue
        assert before.endswith(after)
        removed = before[:len(before) - len(after)]
        if removed:
            place, bracket, _ = removed.partition("(")
            assert any(name in removed.lower() for name in AGENCIES) and "-" in removed
            assert bracket and not set(place) & set(string.digits + string.punctuation)


@pytest.mark.parametrize("job", [corpora.clean_news, corpora.news_wire_clean])
def test_clean_news_leaves_bare_words(spark, tables, job):
    banned = set(string.punctuation + string.digits + string.ascii_uppercase)
    for (cleaned,) in columns(job(spark, tables), "cleaned"):
        assert not banned & set(cleaned)
        assert cleaned == " ".join(cleaned.split())
        assert not set(cleaned.split()) & set(ENGLISH_STOP_WORDS)


@pytest.mark.parametrize("job", [corpora.clean_email, corpora.clean_email_serving])
def test_clean_email_leaves_long_letter_words(spark, tables, job):
    bodies = spark.read.parquet(os.path.join(tables, "mail_messages.parquet")).select("msg_id", "body")
    by_body = {}
    for body, cleaned in columns(bodies.join(job(spark, tables), "msg_id"), "body", "cleaned"):
        words = cleaned.split(" ") if cleaned else []
        assert all(len(w) > 2 and set(w) <= set(string.ascii_lowercase) for w in words)
        assert not set(words) & set(ENGLISH_STOP_WORDS)
        assert by_body.setdefault(body or "", cleaned) == cleaned


def test_email_tokens_join_to_the_cleaned_body(spark, tables):
    tokens = corpora.email_tokens(spark, tables).select("msg_id", F.array_join("tokens", " ").alias("joined"))
    both = corpora.clean_email(spark, tables).join(tokens, "msg_id")
    assert both.filter("joined <> cleaned").count() == 0


def test_signals_agree_with_their_definitions(spark, tables):
    mail = spark.read.parquet(os.path.join(tables, "mail_messages.parquet")).select("msg_id", "subject", "body")
    for row in mail.join(corpora.email_signals(spark, tables), "msg_id").collect():
        subject, body = row.subject or "", row.body or ""
        assert (row.body_length, row.subject_length) == (len(body), len(subject))
        assert row.exclamation_count == len(body.split("!")) - 1
        # an address takes its whole piece, so each piece holds one at most
        addresses = [p for p in body.split() if any(p.partition(s)[2] for s in ("http://", "https://"))]
        assert row.url_count == len(addresses)
        assert 0 <= row.uppercase_ratio <= 1 and row.urgency_flag in (0, 1)


def test_requests_are_trimmed_and_never_blank(spark, tables):
    source = spark.read.parquet(os.path.join(tables, "mail_requests.parquet"))
    filled = [r for r in source.collect() if (r.subject or "").strip() or (r.body or "").strip()]
    got = corpora.request_normalize(spark, tables).collect()
    assert len(got) == len(filled)
    assert all(r.subject == r.subject.strip() and r.body == r.body.strip() and (r.subject or r.body) for r in got)
