"""Exact split sizes, determinism under repartitioning, samples and seeded positions."""

import math
import os

from pyspark.sql import functions as F

from textsift.operators import split
from textsift.plans import features as FE


def test_quota_example():
    # 8 rows of label 0 and 3 of label 1 at 0.2: 3 test rows, 2 of label 0 and 1 of label 1.
    assert split.stratified_quotas({0: 8, 1: 3}, 0.2) == {0: 2, 1: 1}


def test_quota_ties_go_to_lower_label():
    q = split.stratified_quotas({0: 5, 1: 5}, 0.1)
    assert sum(q.values()) == 1 and q[1] == 1  # training top-up goes to label 0


def test_small_split_counts(spark):
    df = spark.createDataFrame([(i, 0 if i < 8 else 1) for i in range(11)], "id long, label int")
    out = split.exact_split(df, "id", 0.2, 42, strata="label")
    counts = {(r["label"], r["split"]): r["count"] for r in out.groupBy("label", "split").count().collect()}
    assert counts[(0, "test")] == 2 and counts[(1, "test")] == 1
    assert counts[(0, "train")] == 6 and counts[(1, "train")] == 2


def test_mail_split_exact_and_stable(spark, sf_small):
    out = FE.stratified_split(spark, sf_small)
    rows = out.collect()
    n = len(rows)
    t = math.ceil(0.2 * n)
    assert sum(r["split"] == "test" for r in rows) == t
    by_label = {}
    for r in rows:
        by_label.setdefault(r["label"], [0, 0])[r["split"] == "test"] += 1
    quotas = split.stratified_quotas({k: sum(v) for k, v in by_label.items()}, 0.2)
    assert {k: v[1] for k, v in by_label.items()} == quotas
    # Same rows split across more partitions and shuffled: same assignment.
    mail = spark.read.parquet(os.path.join(sf_small, "mail_messages.parquet")).select("msg_id", "label")
    again = split.exact_split(mail.repartition(7).orderBy(F.rand(3)), "msg_id", 0.2, 42, strata="label")
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, rows))


def test_random_split_and_sample(spark, sf_small):
    rs = FE.random_split(spark, sf_small).collect()
    assert sum(r["split"] == "test" for r in rs) == math.ceil(0.25 * len(rs))
    test_ids = {r["msg_id"] for r in FE.stratified_split(spark, sf_small).where("split = 'test'").collect()}
    sample = FE.importance_sample(spark, sf_small).collect()
    assert {r["msg_id"] for r in sample} == test_ids  # fewer than 2,000 test rows: all of them
    small = split.exact_sample(spark.range(100).withColumnRenamed("id", "k"), "k", 17, 42).collect()
    assert len({r["k"] for r in small}) == 17


def test_seeded_positions(spark, sf_small):
    pos = FE.seeded_shuffle(spark, sf_small).collect()
    assert sorted(r["position"] for r in pos) == list(range(len(pos)))
    ids_in_order = [r["article_id"] for r in sorted(pos, key=lambda r: r["position"])]
    assert ids_in_order != sorted(ids_in_order)
    other = split.seeded_positions(
        spark.read.parquet(os.path.join(sf_small, "news_wire.parquet")).select("article_id"),
        "article_id", seed=7).collect()
    assert {r["article_id"]: r["position"] for r in other} != {r["article_id"]: r["position"] for r in pos}
