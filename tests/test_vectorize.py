"""Vocabulary, TF-IDF and the one-pass vocabulary estimate against brute-force Python."""

import math
import os
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from textsift.operators import vectorize
from textsift.plans import features as FE


def _docs(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id long, cleaned string")
    return FE.with_terms(df, max_n=1)


def test_tfidf_worked_example(spark):
    docs = _docs(spark, ["aa aa bb", "bb cc", ""])
    vocab = vectorize.with_idf(vectorize.fit_vocabulary(docs, 10), docs.count())
    idf = {r["term"]: r["idf"] for r in vocab.collect()}
    assert idf["aa"] == pytest.approx(1.693147, abs=1e-6) and idf["bb"] == pytest.approx(1.287682, abs=1e-6)
    w = {(r["id"], r["term"]): r["weight"] for r in vectorize.tfidf_long(docs, "id", vocab).collect()}
    assert w[(0, "aa")] == pytest.approx(0.934702, abs=1e-6)
    assert w[(0, "bb")] == pytest.approx(0.355432, abs=1e-6)
    assert w[(1, "cc")] == pytest.approx(0.795961, abs=1e-6)
    assert not any(k[0] == 2 for k in w)
    # The vector path gives the same numbers, and an empty row stays zero.
    vec = vectorize.TfidfVectorizer.from_table(vocab).transform(docs)
    arrays = {r["id"]: r["a"] for r in vec.select("id", vector_to_array("tfidf").alias("a")).collect()}
    assert arrays[0] == pytest.approx([0.934702, 0.355432, 0.0], abs=1e-6)
    assert arrays[2] == [0.0, 0.0, 0.0]


def _python_vocab(texts, k, max_n=1):
    occ, df = Counter(), Counter()
    for t in texts:
        toks = re.findall(r"\w{2,}", t)
        terms = []
        for n in range(1, max_n + 1):
            terms += [" ".join(toks[i:i + n]) for i in range(len(toks) - n + 1)]
        occ.update(terms)
        df.update(set(terms))
    top = sorted(occ, key=lambda w: (-occ[w], w))[:k]
    return {w: (occ[w], df[w], i) for i, w in enumerate(sorted(top))}


def test_email_vocabulary_matches_python(spark, sf_small):
    got = {r["term"]: (r["n_occurrences"], r["doc_freq"], r["idx"])
           for r in FE.email_vocabulary(spark, sf_small).collect()}
    texts = [r["cleaned"] for r in FE.mail_documents(spark, sf_small).select("cleaned").collect()]
    assert got == _python_vocab(texts, 3000)


def test_news_ngram_vocabulary_matches_python(spark, sf_small):
    got = {r["term"]: (r["n_occurrences"], r["doc_freq"], r["idx"])
           for r in FE.news_ngram_vocabulary(spark, sf_small).collect()}
    texts = [r["cleaned"] for r in FE.news_documents(spark, sf_small).select("cleaned").collect()]
    assert got == _python_vocab(texts, 5000, max_n=3)


def test_news_tfidf_rows_are_unit_length(spark, sf_small):
    w = FE.news_tfidf(spark, sf_small)
    norms = w.groupBy("row_no").agg(F.sum(F.col("weight") ** 2).alias("s")).collect()
    assert all(abs(r["s"] - 1) < 1e-9 for r in norms)


def test_vocabulary_estimate_within_bounds(spark, sf_small):
    est = {r["term"]: r["est_occurrences"] for r in FE.vocabulary_approx(spark, sf_small).collect()}
    texts = [r["cleaned"] for r in FE.mail_documents(spark, sf_small).select("cleaned").collect()]
    occ = Counter(w for t in texts for w in t.split())
    n_total = sum(occ.values())
    e = 0.0005 * n_total
    counts = sorted(occ.values(), reverse=True)
    cut = counts[min(3000, len(counts)) - 1]
    assert len(est) <= 3000
    for term, c in est.items():
        assert abs(c - occ[term]) <= e
    for term, c in occ.items():
        if c > cut + 2 * e:
            assert term in est
        if c < cut - 2 * e:
            assert term not in est


def test_request_tfidf_uses_frozen_vocabulary(spark, sf_small):
    vocab = {r["term"] for r in FE.email_vocabulary(spark, sf_small).collect()}
    req = FE.request_tfidf(spark, sf_small)
    assert {r["term"] for r in req.select("term").distinct().collect()} <= vocab
    norms = req.groupBy("request_id").agg(F.sum(F.col("weight") ** 2).alias("s")).collect()
    assert all(abs(r["s"] - 1) < 1e-9 for r in norms)


def test_mean_token_embedding_matches_numpy(spark, sf_small):
    got = {r["msg_id"]: r["embedding"] for r in FE.mean_token_embedding(spark, sf_small).collect()}
    table = spark.read.parquet(os.path.join(sf_small, "token_vectors.parquet")).collect()
    vectors = {r["token"]: np.asarray(r["vector"], dtype=np.float64) for r in table}
    for r in FE.mail_documents(spark, sf_small).select("msg_id", "cleaned").collect():
        toks = [t for t in r["cleaned"][:1000].split(" ") if t]
        found = [vectors[t] for t in toks if t in vectors]
        exp = np.mean(found, axis=0) if found else np.zeros(96)
        assert np.allclose(got[r["msg_id"]], exp, atol=1e-9), r["msg_id"]
    assert math.isfinite(sum(sum(v) for v in got.values()))
