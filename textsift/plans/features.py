"""Feature jobs: vocabularies, bag of words, TF-IDF, embeddings, splits and samples.

Corpora and their documents:

* mail: every ``mail_messages`` row; the training cleaner's output of the body
  (null as '') is the document.  Vocabulary of 3,000 single words.
* labelled news: ``news_labelled`` rows with non-null text; the news cleaner's
  output of ``title + ' ' + text`` is the document.  Vocabulary of 5,000 word
  1- to 3-grams.
* requests: ``mail_requests`` after trimming, one document per request id,
  cleaned with the serving cleaner.
"""

from __future__ import annotations

from pyspark.ml.feature import NGram
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textsift.functions import text as T
from textsift.functions.signals import email_signal_columns
from textsift.operators import embed, prepare, split, vectorize
from textsift.session import run_folder
from textsift.sources.corpus import read_table, write_table

SEED = 42
EMAIL_VOCAB_SIZE = 3000
NEWS_VOCAB_SIZE = 5000
NEWS_MAX_N = 3
EMBED_DIM = 96
EMBED_CHARS = 1000
SENTENCE_DIM = 384


# ---------------------------------------------------------------------------
# Documents

def mail_documents(spark: SparkSession, tables_dir: str, cleaner: str = "training") -> DataFrame:
    """``msg_id, label, subject, body, signals..., cleaned, terms, term_counts``."""
    mail = read_table(spark, tables_dir, "mail_messages")
    mail = prepare.fill_missing_text(mail, ["receiver", "subject", "body"])
    clean = T.EMAIL_CLEANERS[cleaner]
    docs = mail.select("msg_id", F.col("label").cast("int").alias("label"), "subject", "body",
                       *email_signal_columns(), clean("body").alias("cleaned"))
    return with_terms(docs, max_n=1)


def with_terms(docs: DataFrame, max_n: int, text_col: str = "cleaned") -> DataFrame:
    """Add vectorizer ``terms`` (1- to max_n-grams) and their in-row ``term_counts``.

    N-grams come from MLlib's ``NGram`` transformer (JVM, row-local), one
    column per n, concatenated in order of n.
    """
    staged = docs.withColumn("_tokens", T.vectorizer_tokens(text_col))
    parts = [F.col("_tokens")]
    for n in range(2, max_n + 1):
        staged = NGram(n=n, inputCol="_tokens", outputCol=f"_ngrams{n}").transform(staged)
        parts.append(F.col(f"_ngrams{n}"))
    terms = F.concat(*parts) if len(parts) > 1 else parts[0]
    staged = staged.withColumn("terms", terms).drop("_tokens", *[f"_ngrams{n}" for n in range(2, max_n + 1)])
    return vectorize.add_term_counts(staged, "terms", "term_counts")


def news_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled news rows with text: ``row_no, label, cleaned, terms, term_counts``."""
    news = prepare.drop_missing_text(read_table(spark, tables_dir, "news_labelled"), ["text"])
    docs = news.select("row_no", F.col("label").cast("int").alias("label"),
                       T.clean_news(T.join_title_text("title", "text")).alias("cleaned"))
    return with_terms(docs, max_n=NEWS_MAX_N)


def request_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trimmed requests, one per request id, body cleaned with the serving cleaner."""
    req = prepare.normalize_requests(read_table(spark, tables_dir, "mail_requests"))
    req = req.dropDuplicates(["request_id"])
    docs = req.select("request_id", T.clean_email_serving("body").alias("cleaned"))
    return with_terms(docs, max_n=1)


# ---------------------------------------------------------------------------
# Vocabularies and TF-IDF

def email_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 3,000 most frequent words of the cleaned message bodies."""
    return vectorize.fit_vocabulary(mail_documents(spark, tables_dir), EMAIL_VOCAB_SIZE)


def email_vocabulary_idf(spark: SparkSession, tables_dir: str, docs: DataFrame | None = None) -> DataFrame:
    docs = docs if docs is not None else mail_documents(spark, tables_dir)
    vocab = vectorize.fit_vocabulary(docs, EMAIL_VOCAB_SIZE)
    return vectorize.with_idf(vocab, docs.count())


def news_ngram_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 5,000 most frequent word 1- to 3-grams of the cleaned labelled news."""
    return vectorize.fit_vocabulary(news_documents(spark, tables_dir), NEWS_VOCAB_SIZE)


def news_vocabulary_idf(spark: SparkSession, tables_dir: str, docs: DataFrame | None = None) -> DataFrame:
    docs = docs if docs is not None else news_documents(spark, tables_dir)
    vocab = vectorize.fit_vocabulary(docs, NEWS_VOCAB_SIZE)
    return vectorize.with_idf(vocab, docs.count())


def news_bag_of_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    docs = news_documents(spark, tables_dir)
    vocab = vectorize.fit_vocabulary(docs, NEWS_VOCAB_SIZE)
    return vectorize.bag_of_words_long(docs, "row_no", vocab)


def news_tfidf(spark: SparkSession, tables_dir: str) -> DataFrame:
    docs = news_documents(spark, tables_dir)
    return vectorize.tfidf_long(docs, "row_no", news_vocabulary_idf(spark, tables_dir, docs))


def email_tfidf(spark: SparkSession, tables_dir: str) -> DataFrame:
    docs = mail_documents(spark, tables_dir)
    return vectorize.tfidf_long(docs, "msg_id", email_vocabulary_idf(spark, tables_dir, docs))


def email_tfidf_train_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vocabulary and IDF fitted on training rows only, applied to every message."""
    docs = mail_documents(spark, tables_dir)
    docs = docs.withColumn("split", split.split_column(docs, "msg_id", 0.2, SEED, strata="label"))
    train = docs.where(F.col("split") == "train")
    vocab = vectorize.with_idf(vectorize.fit_vocabulary(train, EMAIL_VOCAB_SIZE), train.count())
    return vectorize.tfidf_long(docs, "msg_id", vocab, keep=["split"])


def request_tfidf(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frozen mail vocabulary and IDF applied to the submitted request bodies."""
    vocab = email_vocabulary_idf(spark, tables_dir)
    return vectorize.tfidf_long(request_documents(spark, tables_dir), "request_id", vocab)


def vocabulary_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-pass estimate of the 3,000 most frequent words, count error below 0.0005 N."""
    docs = mail_documents(spark, tables_dir)
    return vectorize.approximate_top_terms(docs, "terms", EMAIL_VOCAB_SIZE, relative_error=0.0005)


# ---------------------------------------------------------------------------
# Embeddings

def mean_token_embedding(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean vector of known tokens in each cleaned body's first 1,000 characters."""
    docs = mail_documents(spark, tables_dir)
    tokens = read_table(spark, tables_dir, "token_vectors")
    return embed.mean_token_embedding(docs.select("msg_id", "cleaned"), "cleaned", tokens, EMBED_DIM,
                                      EMBED_CHARS).select("msg_id", "embedding")


def sentence_embeddings(spark: SparkSession, tables_dir: str, make_encoder=None) -> DataFrame:
    """384-wide sentence vectors of both cleaned news corpora, stored as a table.

    ``make_encoder`` builds the encoder once per worker; without one, the
    deterministic hashing stand-in is used.
    """
    make_encoder = make_encoder or embed.HashingSentenceEncoder(SENTENCE_DIM)
    wire = read_table(spark, tables_dir, "news_wire")
    wire_docs = wire.select(F.lit("news_wire").alias("corpus"), F.col("article_id").alias("doc_id"),
                            T.clean_news(prepare.news_full_text(wire)).alias("cleaned"))
    news = news_documents(spark, tables_dir).select(
        F.lit("news_labelled").alias("corpus"), F.col("row_no").alias("doc_id"), "cleaned")
    docs = wire_docs.unionByName(news)
    out = embed.sentence_embeddings(docs, "cleaned", make_encoder, SENTENCE_DIM)
    return write_table(out.select("corpus", "doc_id", "embedding"),
                       run_folder(spark, tables_dir, "sentence_embeddings"))


# ---------------------------------------------------------------------------
# Splits and samples

def stratified_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mail rows split 80/20 with class shares kept, seed 42."""
    mail = read_table(spark, tables_dir, "mail_messages").select(
        "msg_id", F.col("label").cast("int").alias("label"))
    return split.exact_split(mail, "msg_id", 0.2, SEED, strata="label")


def random_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled news rows with text split 75/25 regardless of label, seed 42."""
    news = prepare.drop_missing_text(read_table(spark, tables_dir, "news_labelled"), ["text"])
    return split.exact_split(news.select("row_no"), "row_no", 0.25, SEED)


def news_stratified_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two-file news rows split 80/20 with fake/true shares kept, seed 42."""
    wire = read_table(spark, tables_dir, "news_wire").select(
        "article_id", prepare.label_from_feed().alias("label"))
    return split.exact_split(wire, "article_id", 0.2, SEED, strata="label")


def importance_sample(spark: SparkSession, tables_dir: str, size: int = 2000) -> DataFrame:
    """min(2000, test size) test rows of the mail split, without replacement, seed 42."""
    test = stratified_split(spark, tables_dir).where(F.col("split") == "test").select("msg_id", "label")
    return split.exact_sample(test, "msg_id", size, SEED)


def seeded_shuffle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Positions 0..n-1 of the stacked news corpus in a seed-42 pseudo-random order."""
    wire = read_table(spark, tables_dir, "news_wire").select("article_id")
    return split.seeded_positions(wire, "article_id", SEED)
