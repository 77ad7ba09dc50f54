"""Corpus jobs: ingest, profiling, cleaning and message signals.

Each job takes ``(spark, tables_dir)``, where ``tables_dir`` holds one Parquet
file per table (``news_wire``, ``news_labelled``, ``mail_messages``,
``mail_requests``, ...), and returns a DataFrame.  Jobs whose purpose is to
persist a table write it below ``spark.checkpoint.dir`` and return the stored
rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textsift.functions import text as T
from textsift.functions.signals import SIGNAL_NAMES, email_signal_columns, urgency_flag
from textsift.operators import prepare, profile
from textsift.operators.evaluate import binary_metrics, classification_report, confusion_matrix
from textsift.session import run_folder
from textsift.sources.corpus import (
    LABELLED_NEWS_SCHEMA,
    MAIL_SCHEMA,
    NEWS_FILE_SCHEMA,
    read_corpus_csv,
    read_table,
    write_table,
)

CORPORA = ("news_wire", "news_labelled", "mail_messages")
MAIL_CLASS_NAMES = {0: "Legitimate", 1: "Phishing"}

# Reference SQL (DuckDB, tables registered as views under their names) for the
# jobs whose result plain SQL can state; the tests compare the jobs with it.

CORPUS_SHAPE_SQL = """
SELECT 'news_wire' AS table_name, count(*)::BIGINT AS n_rows, 6 AS n_columns FROM news_wire
UNION ALL SELECT 'news_labelled', count(*)::BIGINT, 4 FROM news_labelled
UNION ALL SELECT 'mail_messages', count(*)::BIGINT, 7 FROM mail_messages
"""

CLASS_DISTRIBUTION_SQL = """
WITH labelled AS (
  SELECT 'news_wire' AS corpus, CASE WHEN feed = 'fake' THEN 1 ELSE 0 END AS label FROM news_wire
  UNION ALL SELECT 'news_labelled', label FROM news_labelled
  UNION ALL SELECT 'mail_messages', label FROM mail_messages
), counts AS (
  SELECT corpus, label::INTEGER AS label, count(*)::BIGINT AS n_rows
  FROM labelled WHERE label IS NOT NULL GROUP BY corpus, label
)
SELECT corpus, label, n_rows,
       n_rows / sum(n_rows) OVER (PARTITION BY corpus) AS share,
       row_number() OVER (PARTITION BY corpus ORDER BY n_rows DESC, label)::INTEGER AS rank
FROM counts
"""

CORPUS_PREVIEW_SQL = """
SELECT msg_id, sender, subject, label FROM mail_messages ORDER BY msg_id LIMIT 5
"""

NUMERIC_SUMMARY_SQL = """
SELECT 'row_no' AS column_name, count(row_no)::BIGINT AS count, avg(row_no) AS mean,
       stddev_samp(row_no) AS std, min(row_no)::DOUBLE AS min,
       quantile_cont(row_no, 0.25) AS q25, quantile_cont(row_no, 0.5) AS q50,
       quantile_cont(row_no, 0.75) AS q75, max(row_no)::DOUBLE AS max
FROM news_labelled
UNION ALL
SELECT 'label', count(label)::BIGINT, avg(label), stddev_samp(label), min(label)::DOUBLE,
       quantile_cont(label, 0.25), quantile_cont(label, 0.5), quantile_cont(label, 0.75),
       max(label)::DOUBLE
FROM news_labelled
"""

URGENCY_CONFUSION_SQL = """
WITH flagged AS (
  SELECT label::INTEGER AS true_label,
         CASE WHEN regexp_matches(coalesce(subject, ''),
                    '(?i)urgent|verify|account|bank|suspend|immediate|security|login')
                OR regexp_matches(coalesce(body, ''),
                    '(?i)urgent|verify|account|bank|suspend|immediate|security|login')
              THEN 1 ELSE 0 END AS predicted_label
  FROM mail_messages
), grid AS (
  SELECT t AS true_label, p AS predicted_label FROM (VALUES (0), (1)) a(t), (VALUES (0), (1)) b(p)
)
SELECT g.true_label, g.predicted_label, count(f.true_label)::BIGINT AS n_rows
FROM grid g LEFT JOIN flagged f
  ON f.true_label = g.true_label AND f.predicted_label = g.predicted_label
GROUP BY g.true_label, g.predicted_label
"""

NULL_COUNTS_SQL = """
SELECT 'news_wire' AS table_name, 'article_id' AS column_name, 0 AS position, count(*) FILTER (WHERE article_id IS NULL)::BIGINT AS n_null FROM news_wire
UNION ALL SELECT 'news_wire' AS table_name, 'feed' AS column_name, 1 AS position, count(*) FILTER (WHERE feed IS NULL)::BIGINT AS n_null FROM news_wire
UNION ALL SELECT 'news_wire' AS table_name, 'title' AS column_name, 2 AS position, count(*) FILTER (WHERE title IS NULL)::BIGINT AS n_null FROM news_wire
UNION ALL SELECT 'news_wire' AS table_name, 'text' AS column_name, 3 AS position, count(*) FILTER (WHERE text IS NULL)::BIGINT AS n_null FROM news_wire
UNION ALL SELECT 'news_wire' AS table_name, 'topic' AS column_name, 4 AS position, count(*) FILTER (WHERE topic IS NULL)::BIGINT AS n_null FROM news_wire
UNION ALL SELECT 'news_wire' AS table_name, 'published' AS column_name, 5 AS position, count(*) FILTER (WHERE published IS NULL)::BIGINT AS n_null FROM news_wire
UNION ALL SELECT 'news_labelled' AS table_name, 'row_no' AS column_name, 0 AS position, count(*) FILTER (WHERE row_no IS NULL)::BIGINT AS n_null FROM news_labelled
UNION ALL SELECT 'news_labelled' AS table_name, 'title' AS column_name, 1 AS position, count(*) FILTER (WHERE title IS NULL)::BIGINT AS n_null FROM news_labelled
UNION ALL SELECT 'news_labelled' AS table_name, 'text' AS column_name, 2 AS position, count(*) FILTER (WHERE text IS NULL)::BIGINT AS n_null FROM news_labelled
UNION ALL SELECT 'news_labelled' AS table_name, 'label' AS column_name, 3 AS position, count(*) FILTER (WHERE label IS NULL)::BIGINT AS n_null FROM news_labelled
UNION ALL SELECT 'mail_messages' AS table_name, 'msg_id' AS column_name, 0 AS position, count(*) FILTER (WHERE msg_id IS NULL)::BIGINT AS n_null FROM mail_messages
UNION ALL SELECT 'mail_messages' AS table_name, 'sender' AS column_name, 1 AS position, count(*) FILTER (WHERE sender IS NULL)::BIGINT AS n_null FROM mail_messages
UNION ALL SELECT 'mail_messages' AS table_name, 'receiver' AS column_name, 2 AS position, count(*) FILTER (WHERE receiver IS NULL)::BIGINT AS n_null FROM mail_messages
UNION ALL SELECT 'mail_messages' AS table_name, 'sent_at' AS column_name, 3 AS position, count(*) FILTER (WHERE sent_at IS NULL)::BIGINT AS n_null FROM mail_messages
UNION ALL SELECT 'mail_messages' AS table_name, 'subject' AS column_name, 4 AS position, count(*) FILTER (WHERE subject IS NULL)::BIGINT AS n_null FROM mail_messages
UNION ALL SELECT 'mail_messages' AS table_name, 'body' AS column_name, 5 AS position, count(*) FILTER (WHERE body IS NULL)::BIGINT AS n_null FROM mail_messages
UNION ALL SELECT 'mail_messages' AS table_name, 'label' AS column_name, 6 AS position, count(*) FILTER (WHERE label IS NULL)::BIGINT AS n_null FROM mail_messages
"""

STRIP_PUNCT_DIGITS_SQL = r"""
SELECT article_id, regexp_replace(text, '[\x21-\x40\x5B-\x60\x7B-\x7E]', '', 'g') AS text_out
FROM news_wire
"""

KEEP_LETTERS_SQL = r"""
SELECT msg_id, regexp_replace(body, '[^A-Za-z\t-\r\x1c-\x20\x85\p{Z}]', '', 'g') AS text_out FROM mail_messages
"""

STRIP_TAGS_SQL = r"""
SELECT msg_id, regexp_replace(body, '<[^\n]*?>', '', 'g') AS line_out,
       regexp_replace(body, '<[^>]+>', '', 'g') AS span_out
FROM mail_messages
"""

STRIP_URLS_SQL = r"""
SELECT msg_id, regexp_replace(body, '(?:http|www)[^\t-\r\x1c-\x20\x85\p{Z}]+', '', 'g') AS loose_out,
       regexp_replace(body, 'https?://[^\t-\r\x1c-\x20\x85\p{Z}]+', '', 'g') AS scheme_out
FROM mail_messages
"""



# ---------------------------------------------------------------------------
# Ingest from CSV files

def ingest_news_files(spark: SparkSession, fake_csv: str, true_csv: str, out_path: str) -> DataFrame:
    """Read the fake and true news CSV files, label each by its file, stack and store them."""
    fake = prepare.label_by_source(read_corpus_csv(spark, fake_csv, NEWS_FILE_SCHEMA), 1)
    true = prepare.label_by_source(read_corpus_csv(spark, true_csv, NEWS_FILE_SCHEMA), 0)
    return write_table(prepare.union_corpora(fake, true), out_path)


def ingest_labelled_news(spark: SparkSession, csv_path: str, out_path: str) -> DataFrame:
    """Read the one-file labelled news CSV (unnamed index first), drop rows without
    text, fill missing titles, and store the kept rows."""
    df = read_corpus_csv(spark, csv_path, LABELLED_NEWS_SCHEMA)
    df = prepare.fill_missing_text(prepare.drop_missing_text(df, ["text"]), ["title"])
    return write_table(df, out_path)


def ingest_mail(spark: SparkSession, csv_path: str, out_path: str) -> DataFrame:
    """Read the labelled mail CSV under its schema, fill receiver, subject and body, store it."""
    df = read_corpus_csv(spark, csv_path, MAIL_SCHEMA)
    df = prepare.fill_missing_text(df, ["receiver", "subject", "body"])
    return write_table(df, out_path)


# ---------------------------------------------------------------------------
# Profiling

def corpus_shape(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row and column counts of each raw labelled corpus table."""
    parts = [profile.table_shape(read_table(spark, tables_dir, t), t) for t in CORPORA]
    return prepare.union_corpora(*parts)


def _corpus_labels(spark: SparkSession, tables_dir: str) -> list[tuple[str, DataFrame, F.Column]]:
    return [
        ("news_wire", read_table(spark, tables_dir, "news_wire"), prepare.label_from_feed()),
        ("news_labelled", read_table(spark, tables_dir, "news_labelled"), F.col("label")),
        ("mail_messages", read_table(spark, tables_dir, "mail_messages"), F.col("label")),
    ]


def class_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per label in each corpus, with share and rank."""
    parts = [profile.class_distribution(df, name, lab) for name, df, lab in _corpus_labels(spark, tables_dir)]
    return prepare.union_corpora(*parts)


def null_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing values per column of each raw corpus table."""
    return prepare.union_corpora(*[profile.null_counts(read_table(spark, tables_dir, t), t)
                                   for t in CORPORA])


def numeric_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """describe()-style summary of the labelled news corpus's numeric columns."""
    return profile.numeric_summary(spark, read_table(spark, tables_dir, "news_labelled"))


def corpus_preview(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """The first n messages by key with a few columns."""
    return prepare.preview(read_table(spark, tables_dir, "mail_messages"),
                           ["msg_id", "sender", "subject", "label"], n, order_by="msg_id")


# ---------------------------------------------------------------------------
# Preparation and cleaning

def request_normalize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trim submitted subjects and bodies and drop requests where both are empty."""
    req = read_table(spark, tables_dir, "mail_requests")
    return prepare.normalize_requests(req).select("request_id", "received_at", "subject", "body")


def request_resend_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Request ids that arrived more than once: copies, distinct bodies and arrival spread.

    Clients resend a request when a verdict is slow, so one id can arrive many
    times.  Every statistic is algebraic (count, min, max), so a hot id is
    pre-aggregated on the map side and never lands whole in one task; the
    mean gap between consecutive arrivals of n copies is (last - first)/(n - 1),
    which needs no per-id sort.  Distinct bodies are counted in two grouping
    steps (id and body hash, then id) so a hot id is split by its bodies.
    """
    req = read_table(spark, tables_dir, "mail_requests")
    body_key = F.xxhash64(F.coalesce(F.col("body"), F.lit("\u0000null")))
    per_body = (req.groupBy("request_id", body_key.alias("body_key"))
                .agg(F.count(F.lit(1)).alias("n"),
                     F.min("received_at").alias("first_at"),
                     F.max("received_at").alias("last_at")))
    per_id = (per_body.groupBy("request_id")
              .agg(F.sum("n").alias("copies"),
                   F.count(F.lit(1)).alias("distinct_bodies"),
                   F.min("first_at").alias("first_received"),
                   F.max("last_at").alias("last_received"))
              .where(F.col("copies") > 1))
    span = F.col("last_received").cast("double") - F.col("first_received").cast("double")
    return per_id.select(
        "request_id", "copies", "distinct_bodies", "first_received", "last_received",
        span.alias("span_seconds"),
        (span / (F.col("copies") - 1)).alias("mean_gap_seconds"))


REQUEST_RESEND_SQL = """
SELECT request_id,
       count(*) AS copies,
       count(DISTINCT coalesce(body, chr(0) || 'null')) AS distinct_bodies,
       min(received_at) AS first_received,
       max(received_at) AS last_received,
       epoch(max(received_at)) - epoch(min(received_at)) AS span_seconds,
       (epoch(max(received_at)) - epoch(min(received_at))) / (count(*) - 1) AS mean_gap_seconds
FROM mail_requests
GROUP BY request_id
HAVING count(*) > 1
"""


REQUEST_NORMALIZE_SQL = r"""
SELECT request_id, received_at, subject, body
FROM (SELECT request_id, received_at,
             regexp_replace(coalesce(subject, ''), '^[\t-\r\x1c-\x20\x85\p{Z}]+|[\t-\r\x1c-\x20\x85\p{Z}]+\z', '', 'g') AS subject,
             regexp_replace(coalesce(body, ''), '^[\t-\r\x1c-\x20\x85\p{Z}]+|[\t-\r\x1c-\x20\x85\p{Z}]+\z', '', 'g') AS body
      FROM mail_requests)
WHERE subject <> '' OR body <> ''
"""


def news_full_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label each two-file article and build title + ' ' + body minus a leading dateline."""
    wire = read_table(spark, tables_dir, "news_wire")
    return wire.select("article_id", prepare.label_from_feed().alias("label"),
                       prepare.news_full_text(wire).alias("full_text"))


def cleaned_news_wire(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(article_id, label, cleaned)``: full text with dateline removed, news-cleaned."""
    wire = read_table(spark, tables_dir, "news_wire")
    return wire.select("article_id", prepare.label_from_feed().alias("label"),
                       T.clean_news(prepare.news_full_text(wire)).alias("cleaned"))


def news_wire_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean the stacked news corpus for training and store it as a table."""
    out = run_folder(spark, tables_dir, "news_wire_clean")
    return write_table(cleaned_news_wire(spark, tables_dir), out)


def strip_dateline(spark: SparkSession, tables_dir: str) -> DataFrame:
    wire = read_table(spark, tables_dir, "news_wire")
    return wire.select("article_id", T.strip_dateline("text").alias("text_out"))


def strip_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    mail = read_table(spark, tables_dir, "mail_messages")
    return mail.select("msg_id", T.strip_urls_loose("body").alias("loose_out"),
                       T.strip_urls_scheme("body").alias("scheme_out"))


def strip_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    mail = read_table(spark, tables_dir, "mail_messages")
    return mail.select("msg_id", T.strip_tags_line("body").alias("line_out"),
                       T.strip_tags_span("body").alias("span_out"))


def strip_punct_digits(spark: SparkSession, tables_dir: str) -> DataFrame:
    wire = read_table(spark, tables_dir, "news_wire")
    return wire.select("article_id", T.strip_punct_digits("text").alias("text_out"))


def keep_letters(spark: SparkSession, tables_dir: str) -> DataFrame:
    mail = read_table(spark, tables_dir, "mail_messages")
    return mail.select("msg_id", T.keep_letters("body").alias("text_out"))


def _body(col: str = "body") -> F.Column:
    return F.coalesce(F.col(col), F.lit(""))


def email_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    mail = read_table(spark, tables_dir, "mail_messages")
    return mail.select("msg_id", T.email_tokens(_body()).alias("tokens"))


def clean_news(spark: SparkSession, tables_dir: str) -> DataFrame:
    """News-clean title + ' ' + text of each labelled news row with text."""
    news = prepare.drop_missing_text(read_table(spark, tables_dir, "news_labelled"), ["text"])
    return news.select("row_no", "label", T.clean_news(T.join_title_text("title", "text")).alias("cleaned"))


def clean_email(spark: SparkSession, tables_dir: str) -> DataFrame:
    mail = read_table(spark, tables_dir, "mail_messages")
    return mail.select("msg_id", T.clean_email(_body()).alias("cleaned"))


def clean_email_serving(spark: SparkSession, tables_dir: str) -> DataFrame:
    mail = read_table(spark, tables_dir, "mail_messages")
    return mail.select("msg_id", T.clean_email_serving(_body()).alias("cleaned"))


def cleaner_skew(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages whose training-time and serving-time cleaned bodies differ."""
    mail = read_table(spark, tables_dir, "mail_messages")
    both = mail.select("msg_id", T.clean_email(_body()).alias("train_text"),
                       T.clean_email_serving(_body()).alias("serve_text"))
    return both.where(F.col("train_text") != F.col("serve_text"))


# ---------------------------------------------------------------------------
# Message signals

def email_signals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The six phishing signals of each message."""
    mail = read_table(spark, tables_dir, "mail_messages")
    return mail.select("msg_id", *email_signal_columns())


def signal_profile_by_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean of each signal per label."""
    mail = read_table(spark, tables_dir, "mail_messages")
    sig = mail.select("label", *email_signal_columns())
    names = {"url_count": "mean_url_count", "urgency_flag": "urgency_share",
             "body_length": "mean_body_length", "subject_length": "mean_subject_length",
             "uppercase_ratio": "mean_uppercase_ratio", "exclamation_count": "mean_exclamation_count"}
    return sig.groupBy("label").agg(
        F.count(F.lit(1)).alias("n_rows"),
        *[F.avg(F.col(c).cast("double")).alias(names[c]) for c in SIGNAL_NAMES])


def signal_quantiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact count, mean and extremes, approximate quartiles, per signal."""
    mail = read_table(spark, tables_dir, "mail_messages")
    return profile.approx_summary(mail.select(*email_signal_columns()), list(SIGNAL_NAMES))


def _urgency_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    mail = read_table(spark, tables_dir, "mail_messages")
    return mail.select(F.col("label").cast("int").alias("label"),
                       urgency_flag("subject", "body").alias("prediction"))


def urgency_rule_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The urgency flag scored as a phishing predictor."""
    return binary_metrics(_urgency_predictions(spark, tables_dir))


def urgency_rule_confusion(spark: SparkSession, tables_dir: str) -> DataFrame:
    return confusion_matrix(spark, _urgency_predictions(spark, tables_dir))


def urgency_rule_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return classification_report(spark, _urgency_predictions(spark, tables_dir), MAIL_CLASS_NAMES)
