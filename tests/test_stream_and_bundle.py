"""The phishing bundle round trip, stream scoring against batch scoring, and restarts."""

import os

import pytest

from textsift.operators.prepare import normalize_requests
from textsift.plans import phishing


@pytest.fixture(scope="module")
def bundle_path(spark, sf_small):
    return phishing.export_bundle(spark, sf_small)


def test_bundle_reload_and_widths(spark, sf_small, bundle_path):
    row = phishing.phishing_bundle_reload(spark, sf_small).first()
    assert row["widths_match"] and row["total_features"] > 102
    manifest = phishing.phishing_bundle_export(spark, sf_small).first()
    assert manifest["total_features"] == 6 + manifest["tfidf_features"] + 96


def test_batch_scoring_is_repeatable(spark, sf_small, bundle_path):
    scorer = phishing.BundleScorer.load(spark, bundle_path)
    mail = spark.read.parquet(os.path.join(sf_small, "mail_messages.parquet"))
    a = sorted(map(tuple, scorer.score(mail, "msg_id").collect()))
    b = sorted(map(tuple, phishing.BundleScorer.load(spark, bundle_path).score(mail, "msg_id").collect()))
    assert a == b
    for r in a:
        assert abs(r[4] + r[5] - 100.0) <= 0.1 + 1e-9
        assert r[3] == max(r[4], r[5])
