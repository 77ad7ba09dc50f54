"""Binary classification metrics, confusion matrices, reports and run selection.

Metrics are one aggregate of four conditional counts per group (model, feature
set, ...), so they run as a single partial-aggregation stage however large the
prediction table is.  A zero denominator gives 0.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def _ratio(a: Column, b: Column) -> Column:
    return F.coalesce(F.try_divide(a.cast("double"), b.cast("double")), F.lit(0.0))


def binary_metrics(preds: DataFrame, group_cols: list[str] | None = None, label: str = "label",
                   prediction: str = "prediction") -> DataFrame:
    """Rows: group columns, n_rows, accuracy, and precision, recall, F1 of class 1."""
    y, p = F.col(label), F.col(prediction)
    counts = [F.count(F.lit(1)).alias("n_rows"),
              F.count_if((y == 1) & (p == 1)).alias("tp"),
              F.count_if((y == 0) & (p == 1)).alias("fp"),
              F.count_if((y == 1) & (p == 0)).alias("fn"),
              F.count_if(y == p).alias("correct")]
    agg = preds.groupBy(*(group_cols or [])).agg(*counts)
    precision = _ratio(F.col("tp"), F.col("tp") + F.col("fp"))
    recall = _ratio(F.col("tp"), F.col("tp") + F.col("fn"))
    f1 = _ratio(2 * precision * recall, precision + recall)
    return agg.select(*(group_cols or []), F.col("n_rows").cast("long").alias("n_rows"),
                      _ratio(F.col("correct"), F.col("n_rows")).alias("accuracy"),
                      precision.alias("precision"), recall.alias("recall"), f1.alias("f1"))


def confusion_matrix(spark: SparkSession, preds: DataFrame, label: str = "label",
                     prediction: str = "prediction", classes: tuple[int, ...] = (0, 1)) -> DataFrame:
    """``(true_label, predicted_label, n_rows)`` for every class pair, empty cells as 0."""
    grid = spark.createDataFrame([(t, q) for t in classes for q in classes],
                                 "true_label int, predicted_label int")
    counts = (preds.groupBy(F.col(label).cast("int").alias("true_label"),
                            F.col(prediction).cast("int").alias("predicted_label"))
              .agg(F.count(F.lit(1)).alias("n_rows")))
    return (grid.join(counts, ["true_label", "predicted_label"], "left")
                .select("true_label", "predicted_label",
                        F.coalesce(F.col("n_rows"), F.lit(0)).cast("long").alias("n_rows")))


def classification_report(spark: SparkSession, preds: DataFrame, class_names: dict[int, str],
                          label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Per-class precision, recall, F1 and support, then accuracy, macro and weighted rows.

    Built from the confusion counts (one tiny table), so the big table is read once.
    """
    cm = confusion_matrix(spark, preds, label, prediction, tuple(sorted(class_names)))
    rows = {(r["true_label"], r["predicted_label"]): r["n_rows"] for r in cm.collect()}
    classes = sorted(class_names)
    total = sum(rows.values())
    out, per = [], []
    for c in classes:
        tp = rows.get((c, c), 0)
        predicted = sum(rows.get((t, c), 0) for t in classes)
        support = sum(rows.get((c, q), 0) for q in classes)
        prec = tp / predicted if predicted else 0.0
        rec = tp / support if support else 0.0
        f1 = 2 * prec * rec / (prec + rec) if prec + rec else 0.0
        per.append((prec, rec, f1, support))
        out.append((class_names[c], prec, rec, f1, support))
    acc = sum(rows.get((c, c), 0) for c in classes) / total if total else 0.0
    out.append(("accuracy", None, None, acc, total))
    k = len(per)
    out.append(("macro avg", sum(p[0] for p in per) / k, sum(p[1] for p in per) / k,
                sum(p[2] for p in per) / k, total))

    def w(i):
        return sum(p[i] * p[3] for p in per) / total if total else 0.0

    out.append(("weighted avg", w(0), w(1), w(2), total))
    return spark.createDataFrame(
        out, "row_label string, precision double, recall double, f1 double, support long")


def leaderboard(runs: DataFrame, metric: str, order_col: str = "run_order") -> DataFrame:
    """Add ``rank``, 1 for the highest metric; equal runs keep their run order.

    A run table has one row per model, so the window is tiny.
    """
    return runs.withColumn("rank", F.row_number().over(Window.orderBy(F.desc(metric), F.asc(order_col))))


def threshold_curve(preds: DataFrame, decimals: int = 6) -> DataFrame:
    """What flagging every row with at least this row's probability would give, for each row.

    ``preds`` holds ``label`` and ``prob_1``, which is rounded.  Adds n_flagged, precision, recall and
    false_alarm_rate.  The running sums go over the distinct rounded probabilities, at most a million
    and one for six decimals, however many rows there are.
    """
    preds = preds.withColumn("prob_1", F.round("prob_1", decimals))
    steps = preds.groupBy("prob_1").agg(F.count("*").alias("n"), F.count_if(F.col("label") == 1).alias("n1"))
    above, every = Window.orderBy(F.desc("prob_1")), Window.partitionBy()
    sums = steps.select("prob_1", F.sum("n").over(above).alias("n_flagged"), F.sum("n1").over(above).alias("hits"),
                        F.sum("n").over(every).alias("rows"), F.sum("n1").over(every).alias("positives"))
    curve = sums.select("prob_1", "n_flagged", _ratio(F.col("hits"), F.col("n_flagged")).alias("precision"),
                        _ratio(F.col("hits"), F.col("positives")).alias("recall"),
                        _ratio(F.col("n_flagged") - F.col("hits"), F.col("rows") - F.col("positives"))
                        .alias("false_alarm_rate"))
    return preds.join(curve, "prob_1")


def flag_best(runs: DataFrame, metric: str, order_cols: list[str], flag: str = "selected") -> DataFrame:
    """Mark exactly one run: the highest metric, first in run order on ties.

    A run table has one row per model (and feature set), so the window is tiny.
    """
    w = Window.orderBy(F.desc(metric), *[F.asc(c) for c in order_cols])
    return runs.withColumn(flag, F.row_number().over(w) == 1)
