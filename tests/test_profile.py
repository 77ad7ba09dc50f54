"""Profiling aggregates against pandas/NumPy on small tables with nulls and repeats."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from textsift.operators import profile, select


def test_exact_quantiles_interpolate_like_numpy(spark):
    rng = np.random.default_rng(5)
    values = [float(v) for v in rng.integers(0, 40, 500)] + [None] * 7
    df = spark.createDataFrame([(v,) for v in values], "x double")
    n, qs = profile.exact_quantiles(df, "x", [0.25, 0.5, 0.75])
    clean = np.array([v for v in values if v is not None])
    assert n == len(clean)
    assert qs == pytest.approx(list(np.quantile(clean, [0.25, 0.5, 0.75])), abs=1e-12)


def test_values_at_ranks_of_any_magnitude(spark):
    rng = np.random.default_rng(7)
    doubles = [*(rng.normal(size=400) * 10.0 ** rng.integers(-300, 300, 400)), 0.0, -0.0, np.inf, -np.inf, 5e-324, *[2.5] * 50]
    longs = [*rng.integers(-2 ** 63, 2 ** 63 - 1, 300).tolist(), -2 ** 63, 2 ** 63 - 1, *[7] * 50]
    df = spark.createDataFrame([(float(v),) for v in doubles] + [(None,)], "x double")
    ranks = [0, 1, 113, 227, 228, len(doubles) - 1]
    found = select.values_at_ranks(df, select.ordered_bits(F.col("x")), ranks)
    assert [select.from_ordered_bits(found[r]) for r in ranks] == [sorted(doubles)[r] for r in ranks]
    df = spark.createDataFrame([(v,) for v in longs], "x long")
    ranks = [0, 3, 150, 175, len(longs) - 1]
    assert select.values_at_ranks(df, F.col("x"), ranks) == {r: sorted(longs)[r] for r in ranks}
    assert select.values_at_ranks(df.where("x is null"), F.col("x"), [0]) == {}


def test_numeric_summary_edge_cases(spark):
    df = spark.createDataFrame([(1, None), (1, None), (3, None)], "a int, b int")
    rows = {r["column_name"]: r for r in profile.numeric_summary(spark, df).collect()}
    assert rows["a"]["count"] == 3 and rows["a"]["q50"] == 1.0 and rows["a"]["q75"] == 2.0
    assert rows["a"]["std"] == pytest.approx(np.std([1, 1, 3], ddof=1))
    assert rows["b"]["count"] == 0 and rows["b"]["mean"] is None and rows["b"]["q25"] is None
    one = profile.numeric_summary(spark, spark.createDataFrame([(5,)], "c int")).first()
    assert one["std"] is None and one["q25"] == 5.0


def test_null_counts_and_class_distribution(spark):
    df = spark.createDataFrame([(1, None, float("nan")), (0, "x", 1.0), (1, "", None)],
                               "label int, s string, f double")
    nulls = {r["column_name"]: (r["position"], r["n_null"]) for r in profile.null_counts(df, "t").collect()}
    assert nulls == {"label": (0, 0), "s": (1, 1), "f": (2, 2)}
    dist = {r["label"]: r for r in profile.class_distribution(df, "t").collect()}
    assert dist[1]["n_rows"] == 2 and dist[1]["rank"] == 1 and dist[0]["share"] == pytest.approx(1 / 3)


def test_approx_summary_rank_error(spark):
    rng = np.random.default_rng(2)
    vals = rng.exponential(10, 5000)
    df = spark.createDataFrame([(float(v),) for v in vals], "v double")
    row = profile.approx_summary(df, ["v"]).first()
    srt = np.sort(vals)
    for p, q in ((0.25, row["q25"]), (0.5, row["q50"]), (0.75, row["q75"])):
        ranks = np.nonzero(srt == q)[0] + 1
        assert len(ranks) and np.min(np.abs(ranks - p * len(vals))) <= 0.01 * len(vals)
    assert row["count"] == 5000 and row["max"] == pytest.approx(vals.max())


def test_request_resend_report_counts_copies_bodies_and_gaps(spark, tmp_path):
    import datetime

    from textsift.plans import corpora

    t = lambda s: datetime.datetime(2024, 1, 1, 0, 0, s, tzinfo=datetime.timezone.utc)
    # Made-up requests: id 1 arrives four times (two equal bodies, one other, one null),
    # id 2 once, id 3 twice at the same instant with the same body.
    rows = [(1, t(0), "s", "a"), (1, t(10), "s", "a"), (1, t(20), "s", "b"), (1, t(30), None, None),
            (2, t(5), "s", "c"), (3, t(7), "s", "d"), (3, t(7), "s", "d")]
    df = spark.createDataFrame(rows, "request_id long, received_at timestamp, subject string, body string")
    df.write.parquet(str(tmp_path / "mail_requests.parquet"))
    out = {r["request_id"]: r for r in corpora.request_resend_report(spark, str(tmp_path)).collect()}
    assert sorted(out) == [1, 3]
    assert (out[1]["copies"], out[1]["distinct_bodies"]) == (4, 3)
    assert (out[1]["span_seconds"], out[1]["mean_gap_seconds"]) == (30.0, 10.0)
    assert (out[3]["copies"], out[3]["distinct_bodies"], out[3]["span_seconds"]) == (2, 1, 0.0)
