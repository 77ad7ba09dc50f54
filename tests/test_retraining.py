"""Bundle versions, retraining on labelled requests, and streams that resume in a new process."""

import math
import os
import subprocess
import sys
from datetime import datetime

import pytest

from textsift.operators.evaluate import binary_metrics
from textsift.plans import phishing, retraining
from textsift.sources.bundle_store import BundleStore


def test_latest_rows_by_time_then_id(spark):
    rows = [(i, datetime(2026, 12, 1, 0, 0, i * 7 % 5)) for i in range(40)]
    df = spark.createDataFrame(rows, "id long, at timestamp")
    ordered = [i for i, _ in sorted(rows, key=lambda r: (r[1], r[0]))]
    for n in (0, 1, 9, 39, 40):
        got = {r.id for r in df.where(retraining.latest(df, n, "at", "id")).collect()}
        assert got == set(ordered[len(ordered) - n:])


def test_retrained_model_is_judged_on_the_latest_requests(spark, sf_small, work_dir):
    rows = {r.model: r for r in retraining.phishing_retrain_promote(spark, sf_small, work_dir).collect()}
    requests = retraining.labelled_requests(spark, sf_small).toPandas().sort_values(["received_at", "request_id"])
    n_test = math.ceil(0.2 * len(requests))
    assert [rows[m].n_test for m in ("current", "retrained")] == [n_test] * 2
    assert rows["retrained"].n_train == rows["current"].n_train + len(requests) - n_test
    assert rows["retrained"].promoted == (rows["retrained"].f1 > rows["current"].f1) != rows["current"].promoted

    store = BundleStore(spark, work_dir)
    assert store.current() == (2 if rows["retrained"].promoted else 1)
    test = spark.createDataFrame(requests[-n_test:])
    for version, name in ((1, "current"), (2, "retrained")):
        scored = phishing.BundleScorer.load(spark, store.path(version)).predict(test, "request_id", ["label"])
        metrics = binary_metrics(scored).first()
        assert (metrics.accuracy, metrics.f1) == (rows[name].accuracy, rows[name].f1)
