"""Reports for the people who run the classifiers: mail campaigns, linked hosts and telltale terms."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from textsift.functions import text as T
from textsift.plans import features as FE
from textsift.plans.corpora import cleaned_news_wire
from textsift.sources.corpus import read_table

#: The authority of a link: what follows its scheme.  The scheme alone is consumed, so links inside links count.
AUTHORITY = r"""(?i)https?://(?=([^/\\?#<>"'\p{IsWhite_Space}]*))"""


def phishing_campaigns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of messages with the same cleaned body: size, senders, time span and phishing labels.

    Mass mailings show as large groups, contradictory labels as a phishing count between none and all.
    Bodies that are empty once cleaned belong to no group.  Messages are counted by body and sender first,
    then by body, so a mailing to a third of all recipients is never gathered in one task.
    """
    mail = read_table(spark, tables_dir, "mail_messages")
    cleaned = T.clean_email(F.coalesce("body", F.lit("")))
    rows = mail.select("msg_id", "sender", "sent_at", "label", cleaned.alias("cleaned")).where(F.col("cleaned") != "")
    by_sender = rows.groupBy(F.sha2("cleaned", 256).alias("body"), "sender").agg(
        F.min("msg_id").alias("first_msg_id"), F.count("*").alias("n"), F.min("sent_at").alias("first_sent"),
        F.max("sent_at").alias("last_sent"), F.count_if(F.col("label") == 1).alias("n_phishing"))
    return by_sender.groupBy("body").agg(
        F.min("first_msg_id").alias("first_msg_id"), F.sum("n").alias("n_messages"), F.count("sender").alias("n_senders"),
        F.min("first_sent").alias("first_sent"), F.max("last_sent").alias("last_sent"),
        F.sum("n_phishing").alias("n_phishing")).where(F.col("n_messages") > 1).drop("body")


def link_hosts(body: F.Column) -> F.Column:
    """The distinct hosts that a text links to, in lower case, without user names, ports and outer dots."""
    host = lambda authority: F.lower(F.btrim(F.regexp_extract(authority, r"^(?:.*@)?([A-Za-z0-9._-]*)", 1), F.lit(".")))
    found = F.regexp_extract_all(F.coalesce(body, F.lit("")), F.lit(AUTHORITY), F.lit(1))
    return F.array_remove(F.array_distinct(F.transform(found, host)), "")


def phishing_link_hosts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every host that mail or requests link to, with its messages, senders and phishing counts.

    A repeated link counts once for its message, and a resent request once.
    """
    mail = read_table(spark, tables_dir, "mail_messages").select("sender", "label", F.explode(link_hosts(F.col("body"))).alias("host"))
    by_sender = mail.groupBy("host", "sender").agg(F.count("*").alias("n"), F.count_if(F.col("label") == 1).alias("n_phishing"))
    mail = by_sender.groupBy("host").agg(F.sum("n").alias("n_messages"), F.count("sender").alias("n_senders"),
                                         F.sum("n_phishing").alias("n_phishing"))
    requests = (read_table(spark, tables_dir, "mail_requests")
                .select("request_id", F.explode(link_hosts(F.col("body"))).alias("host")).distinct())
    phishing = read_table(spark, tables_dir, "request_labels").where("label = 1").select("request_id", F.lit(1).alias("is_phishing"))
    requests = requests.join(phishing, "request_id", "left").groupBy("host").agg(
        F.count("*").alias("n_requests"), F.count("is_phishing").alias("n_requests_phishing"))
    counts = ["n_messages", "n_senders", "n_phishing", "n_requests", "n_requests_phishing"]
    return mail.join(requests, "host", "full").select("host", *[F.coalesce(c, F.lit(0)).alias(c) for c in counts])


def telltale_terms(docs: DataFrame, most: int = 20) -> DataFrame:
    """The terms of each corpus that point most clearly to a label, by the chi-square of their documents.

    ``docs`` has corpus, label (0 or 1) and ``terms``.  A document counts once for each of its terms.  Equal
    values are ordered by term.  Terms that are equally common under both labels point to neither.
    """
    is_fake = F.col("label") == 1
    totals = docs.groupBy("corpus").agg(F.count_if(is_fake).alias("all_1"), F.count_if(~is_fake).alias("all_0"))
    counts = (docs.select("corpus", "label", F.explode(F.array_distinct("terms")).alias("term")).groupBy("corpus", "term")
              .agg(F.count_if(is_fake).alias("n_1"), F.count_if(~is_fake).alias("n_0")).join(totals, "corpus"))
    lean = F.col("n_1").cast("double") * F.col("all_0") - F.col("n_0").cast("double") * F.col("all_1")
    n, total = F.col("n_1") + F.col("n_0"), F.col("all_1") + F.col("all_0")
    spread = F.col("all_1").cast("double") * F.col("all_0") * n * (total - n)
    scored = counts.where(lean != 0).select(
        "corpus", (lean > 0).cast("int").alias("label"), "term", "n_1", "n_0",
        F.round(F.coalesce(F.try_divide(total * lean * lean, spread), F.lit(0.0)), 6).alias("chi_square"))
    rank = F.row_number().over(Window.partitionBy("corpus", "label").orderBy(F.desc("chi_square"), "term"))
    return scored.withColumn("rank", rank).where(F.col("rank") <= most).select(
        "corpus", "label", "rank", "term", "n_1", "n_0", "chi_square")


def news_telltale_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Terms that give away an article's label in each news corpus, such as agency names left in the text."""
    wire = FE.with_terms(cleaned_news_wire(spark, tables_dir).select("label", "cleaned"), max_n=FE.NEWS_MAX_N)
    labelled = FE.news_documents(spark, tables_dir)
    return telltale_terms(wire.select(F.lit("news_wire").alias("corpus"), "label", "terms").unionByName(
        labelled.select(F.lit("news_labelled").alias("corpus"), "label", "terms")))
