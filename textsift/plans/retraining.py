"""Retrain the phishing model with labelled requests and keep the better one for later scoring."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textsift.operators import split
from textsift.operators.evaluate import binary_metrics
from textsift.operators.prepare import normalize_requests
from textsift.operators.select import values_at_ranks
from textsift.plans import features as FE
from textsift.plans import phishing
from textsift.session import run_folder
from textsift.sources import bundle as B
from textsift.sources.bundle_store import BundleStore
from textsift.sources.corpus import read_table, write_table


def labelled_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """request_id, received_at, trimmed subject and body, and label of each request that has one, once each."""
    requests = normalize_requests(read_table(spark, tables_dir, "mail_requests")).dropDuplicates(["request_id"])
    labels = read_table(spark, tables_dir, "request_labels").select("request_id", F.col("label").cast("int").alias("label"))
    return requests.join(labels, "request_id").select("request_id", "received_at", "subject", "body", "label")


def latest(rows: DataFrame, n: int, time_col: str, id_col: str) -> F.Column:
    """Whether a row is among the ``n`` latest; of equal times, higher ids are later.

    The time and id of the earliest such row are looked up exactly, without sorting the table.
    """
    total = rows.count()
    if not 0 < n <= total:
        return F.lit(n > 0)
    time = F.unix_micros(time_col)
    since = values_at_ranks(rows, time, [total - n])[total - n]
    before, ties = rows.where(time < since), rows.where(time == since)
    rank = total - n - before.count()
    first = values_at_ranks(ties, F.col(id_col), [rank])[rank]
    return (time > since) | (time == since) & (F.col(id_col) >= first)


def _retrain(spark: SparkSession, tables_dir: str, spec, new: DataFrame):
    """The data and pipeline of a model of ``spec``, fitted on the mail corpus and new training messages."""
    mail = FE.mail_documents(spark, tables_dir)
    mail = mail.withColumn("split", split.split_column(mail.select("msg_id", "label"), "msg_id", 0.2, FE.SEED, "label"))
    # Below zero, the requests' ids can't meet those of the mail.
    new = new.select((-1 - F.col("request_id")).alias("msg_id"), "subject", "body", "label")
    added = phishing.message_documents(new, "msg_id", "training").withColumn("split", F.lit("train"))
    data = phishing.fit_features(spark, tables_dir, mail.unionByName(added.select(*mail.columns)), F.col("split"))
    return data, phishing.fit_pipeline(data, spec)


def phishing_retrain_promote(spark: SparkSession, tables_dir: str, store_path: str | None = None) -> DataFrame:
    """Compare the current phishing bundle with one retrained on newly labelled requests; promote the better.

    The latest fifth of the labelled requests judges both; the others are new training rows.  ``store_path``
    names a :class:`BundleStore`.  If it has no current bundle yet, the one trained on the folder's own
    messages becomes its first.  The retrained model replaces the current one only if its F1 is higher.
    """
    store = BundleStore(spark, store_path or run_folder(spark, tables_dir, "phishing_bundles"))
    if store.current() is None:
        store.promote(store.add(lambda path: phishing.save_selected_bundle(spark, tables_dir, path)))
    current = B.load_bundle(spark, store.path(store.current()))
    spec = next(s for s in phishing.EMAIL_MODELS if s.name == current.manifest["best_model"])

    requests = write_table(labelled_requests(spark, tables_dir), run_folder(spark, tables_dir, "labelled_requests"))
    is_test = latest(requests, math.ceil(0.2 * requests.count()), "received_at", "request_id")
    data, pipeline = _retrain(spark, tables_dir, spec, requests.where(~is_test))
    version = store.add(lambda path: phishing.save_pipeline(spark, tables_dir, path, data, spec, pipeline))
    retrained = B.load_bundle(spark, store.path(version))

    judged = None
    for name, bundle in (("current", current), ("retrained", retrained)):
        scored = (phishing.BundleScorer(spark, bundle, "training").predict(requests.where(is_test), "request_id", ["label"])
                  .select(F.lit(name).alias("model"), "label", "prediction"))
        judged = scored if judged is None else judged.unionByName(scored)
    metrics = {r["model"]: r for r in binary_metrics(judged, ["model"]).collect()}
    figures = lambda name: [metrics[name][c] if name in metrics else 0.0 for c in ("accuracy", "precision", "recall", "f1")]
    better = figures("retrained")[-1] > figures("current")[-1]
    if better:
        store.promote(version)
    rows = [(name, bundle.manifest["train_rows"], metrics[name]["n_rows"] if name in metrics else 0, *figures(name), promoted)
            for name, bundle, promoted in (("current", current, not better), ("retrained", retrained, better))]
    return spark.createDataFrame(rows, "model string, n_train long, n_test long, accuracy double, precision double, "
                                       "recall double, f1 double, promoted boolean")
