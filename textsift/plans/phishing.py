"""The phishing job: features, exact split, four classifiers, selection, explanation, bundle, scoring.

Flow (each step is a distributed Spark job; the driver only holds bounded
state: the <= 3,000-term vocabulary, scaler vectors of the feature width,
model weights and metric rows):

1. mail rows -> signals + training-cleaned body -> TF-IDF (vocabulary and IDF
   fitted on all rows) + mean-token embedding -> one feature vector per message;
2. exact stratified 80/20 split (seed 42), added as a row-local column;
3. the feature table is written once and reused by every fit (lineage cut);
4. scaler statistics from training rows only; four MLlib fits in run order;
5. metrics on the test rows, best F1 selected (first in run order on ties);
6. permutation importance of the selected model on min(2000, test) rows;
7. bundle saved: model pipeline, scaler, vocabulary with IDF, token vectors,
   manifest with the cleaner and widths.

The best model is chosen on the same test rows that report its score, and the
vocabulary and IDF see the test rows (``fit_on='all'``), as the original
workflow does; :func:`textsift.plans.features.email_tfidf_train_fit` shows the
leak-free variant.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textsift.functions import text as T
from textsift.functions.signals import SIGNAL_NAMES, email_signal_columns
from textsift.operators import embed, explain, features, split, vectorize
from textsift.operators.evaluate import binary_metrics, classification_report, confusion_matrix, flag_best, threshold_curve
from textsift.operators.models import ModelSpec, in_fixed_layout, make_estimator, score, with_double_label
from textsift.operators.neighbours import dense_to_sparse_columns, knn_vote
from textsift.operators.prepare import normalize_requests
from textsift.plans import features as FE
from textsift.plans.memo import memo
from textsift.session import run_folder
from textsift.sources import bundle as B
from textsift.sources.corpus import read_table, write_table

EMAIL_MODELS = (
    ModelSpec("Logistic Regression", "logistic", {"C": 1.0, "max_iter": 1000}),
    ModelSpec("Naive Bayes", "naive_bayes"),
    ModelSpec("Random Forest", "forest", {"trees": 100, "max_depth": 20}),
    ModelSpec("Neural Network (MLP)", "mlp", {"hidden": (64, 32), "max_iter": 200}),
)
MAIL_CLASS_NAMES = {0: "Legitimate", 1: "Phishing"}
# Models whose predictions centering cannot change; they train on sparse x / scale.
CENTERING_FREE = ("logistic", "forest")
IMPORTANCE_ROWS = 2000
IMPORTANCE_REPEATS = 5


@dataclass
class PhishingData:
    """The persisted feature table and the fitted featurization state."""
    table: DataFrame          # msg_id, label, label_d, split, features
    vocabulary: DataFrame     # term, n_occurrences, doc_freq, idx, idf
    vectorizer: vectorize.TfidfVectorizer
    width: int
    scaler: features.FittedScaler


def featurize(docs: DataFrame, vectorizer: vectorize.TfidfVectorizer, token_vectors: DataFrame) -> DataFrame:
    """Signals + TF-IDF + mean-token embedding, assembled into ``features``, row by row.

    ``docs`` needs the six signal columns, ``cleaned`` and ``terms``.
    """
    embedded = embed.mean_token_embedding(vectorizer.transform(docs), "cleaned", token_vectors,
                                          FE.EMBED_DIM, FE.EMBED_CHARS)
    return features.assemble(embedded.withColumn("embedding_vec", array_to_vector("embedding")), list(SIGNAL_NAMES),
                             [("tfidf", vectorizer.width), ("embedding_vec", FE.EMBED_DIM)])


def message_documents(df: DataFrame, id_col: str, cleaner: str) -> DataFrame:
    """Signals, cleaned body and terms of ``(id, subject, body)`` rows (nulls as '')."""
    clean = T.EMAIL_CLEANERS[cleaner]
    docs = df.select(id_col, *[c for c in df.columns if c not in (id_col, "subject", "body")],
                     F.coalesce("subject", F.lit("")).alias("subject"),
                     F.coalesce("body", F.lit("")).alias("body"))
    docs = docs.select("*", *email_signal_columns(), clean("body").alias("cleaned"))
    return FE.with_terms(docs, max_n=1)


def fit_features(spark: SparkSession, tables_dir: str, docs: DataFrame, assignment: F.Column,
                 fit_on: str = "all") -> PhishingData:
    """The stored feature table of labelled message documents, with vocabulary, IDF and scaler fitted on them.

    ``assignment`` gives each row's split; the scaler sees the training rows only.  With ``fit_on='train'``,
    so do vocabulary and IDF.
    """
    # Cleaned documents feed the vocabulary fit and both feature branches:
    # persist them for the duration of the build (spilling to disk if needed).
    docs = docs.persist(StorageLevel.MEMORY_AND_DISK)
    seen = docs if fit_on == "all" else docs.where(assignment == "train")
    vocab = write_table(FE.email_vocabulary_idf(spark, tables_dir, seen),
                        run_folder(spark, tables_dir, "email_vocabulary"))
    vectorizer = vectorize.TfidfVectorizer.from_table(vocab, input_col="terms", output_col="tfidf")
    feats = featurize(docs, vectorizer, read_table(spark, tables_dir, "token_vectors"))
    table = with_double_label(feats.select("msg_id", "label", assignment.alias("split"), "features"))
    table = write_table(table, run_folder(spark, tables_dir, "phishing_features"), spread=True)
    docs.unpersist()
    width = len(SIGNAL_NAMES) + vectorizer.width + FE.EMBED_DIM
    scaler = features.FittedScaler.fit(table.where(F.col("split") == "train"))
    return PhishingData(table, vocab, vectorizer, width, scaler)


def phishing_data(spark: SparkSession, tables_dir: str) -> PhishingData:
    """Build (once per run and input folder) the persisted phishing feature table."""
    def build():
        docs = FE.mail_documents(spark, tables_dir)
        assignment = split.split_column(docs.select("msg_id", "label"), "msg_id", 0.2, FE.SEED, "label")
        return fit_features(spark, tables_dir, docs, assignment)
    return memo(spark, tables_dir, "data", build)


def fit_pipeline(data: PhishingData, spec: ModelSpec) -> PipelineModel:
    """Fit one preset on the standardized training rows; returns scaler + classifier stages."""
    train = data.table.where(F.col("split") == "train")
    if spec.kind == "forest":
        train = in_fixed_layout(train, "msg_id")
    stages = (data.scaler.scale_only_stages() if spec.kind in CENTERING_FREE
              else list(data.scaler.stages))
    # These centre their batches themselves, so that stored vectors stay sparse.
    shift = [m / s for m, s in zip(data.scaler.mean, data.scaler.scale)] if spec.kind in ("mlp", "logistic") else None
    sparse = data.scaler.scale_only_stages() if spec.kind == "mlp" else stages
    est = make_estimator(spec, train.count(), data.width, features_col="scaled", id_col="msg_id", shift=shift)
    return PipelineModel(stages=[*stages, est.fit(PipelineModel(stages=sparse).transform(train))])


def fit_email_model(spark: SparkSession, tables_dir: str, spec: ModelSpec) -> PipelineModel:
    """Fit one preset on the folder's messages and save it (once per run and input folder)."""
    def build():
        pipeline = fit_pipeline(phishing_data(spark, tables_dir), spec)
        pipeline.save(run_folder(spark, tables_dir, f"model_{spec.kind}"))
        return pipeline
    return memo(spark, tables_dir, f"model:{spec.kind}", build)


def _test_predictions(spark, tables_dir, spec: ModelSpec) -> DataFrame:
    data = phishing_data(spark, tables_dir)
    pipeline = fit_email_model(spark, tables_dir, spec)
    test = data.table.where(F.col("split") == "test")
    return score(pipeline, test, ["msg_id", "label"], spec.kind)


def _spec(kind: str) -> ModelSpec:
    return next(s for s in EMAIL_MODELS if s.kind == kind)


def logistic_regression(spark: SparkSession, tables_dir: str) -> DataFrame:
    """L2 logistic regression (C = 1) on standardized features; test-row scores."""
    return _test_predictions(spark, tables_dir, _spec("logistic")).drop("label")


def gaussian_nb(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gaussian naive Bayes on standardized features; test-row scores."""
    return _test_predictions(spark, tables_dir, _spec("naive_bayes")).drop("label")


def random_forest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """100-tree forest of depth at most 20; test-row scores."""
    return _test_predictions(spark, tables_dir, _spec("forest")).drop("label")


def mlp_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Network with hidden layers of 64 and 32 units; test-row scores."""
    return _test_predictions(spark, tables_dir, _spec("mlp")).drop("label")


def knn_classify(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """Majority vote of the 5 nearest training messages in mean-token embedding space."""
    docs = FE.mail_documents(spark, tables_dir)
    tokens = read_table(spark, tables_dir, "token_vectors")
    assignment = split.split_column(docs.select("msg_id", "label"), "msg_id", 0.2, FE.SEED, "label")
    rows = embed.mean_token_embedding(
        docs.select(F.col("msg_id").alias("id"), "label", assignment.alias("split"), "cleaned"),
        "cleaned", tokens, FE.EMBED_DIM, FE.EMBED_CHARS).drop("cleaned")
    rows = dense_to_sparse_columns(rows, "embedding")
    votes = knn_vote(rows.where(F.col("split") == "train"), rows.where(F.col("split") == "test"),
                     k, FE.EMBED_DIM)
    return votes.withColumnRenamed("id", "msg_id")


def email_model_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test metrics of the four presets, fitted once each on one persisted split."""
    def build():
        # The four fits are independent: run them concurrently from driver threads,
        # so their many small iteration jobs overlap on the cluster.
        phishing_data(spark, tables_dir)
        with ThreadPoolExecutor(max_workers=len(EMAIL_MODELS)) as pool:
            list(pool.map(lambda spec: fit_email_model(spark, tables_dir, spec), EMAIL_MODELS))
        parts = []
        for order, spec in enumerate(EMAIL_MODELS, start=1):
            preds = _test_predictions(spark, tables_dir, spec)
            parts.append(preds.select(F.lit(spec.name).alias("model"), F.lit(order).alias("run_order"),
                                      "label", "prediction"))
        union = parts[0]
        for p in parts[1:]:
            union = union.unionByName(p)
        metrics = binary_metrics(union, ["model", "run_order"])
        return write_table(metrics.select("model", F.col("run_order").cast("int"), "accuracy", "precision",
                                          "recall", "f1"),
                           run_folder(spark, tables_dir, "email_model_comparison"))
    return memo(spark, tables_dir, "comparison", build).orderBy("run_order")


def _selected_spec(spark, tables_dir) -> ModelSpec:
    runs = flag_best(email_model_comparison(spark, tables_dir), "f1", ["run_order"])
    name = runs.where("selected").first()["model"]
    return next(s for s in EMAIL_MODELS if s.name == name)


def feature_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Name and type of every feature position; fails when the assembled width differs."""
    data = phishing_data(spark, tables_dir)
    assembled = data.table.select("features").first()
    width = assembled["features"].size if assembled else data.width
    return features.feature_catalog(spark, data.vocabulary.select("term", "idx"), FE.EMBED_DIM, width)


def email_feature_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Non-zero feature values per message in long form: signals, TF-IDF, embedding."""
    docs = FE.mail_documents(spark, tables_dir)
    vocab = FE.email_vocabulary_idf(spark, tables_dir, docs)
    tokens = read_table(spark, tables_dir, "token_vectors")
    n_terms = vocab.count()
    width = len(SIGNAL_NAMES) + n_terms + FE.EMBED_DIM
    weights = vectorize.tfidf_long(docs, "msg_id", vocab)
    emb = embed.mean_token_embedding(docs.select("msg_id", "cleaned"), "cleaned", tokens, FE.EMBED_DIM, FE.EMBED_CHARS)
    signals = docs.select("msg_id", *SIGNAL_NAMES)
    parts = features.long_form(signals, "msg_id", list(SIGNAL_NAMES), None, 0, None, 0, width)
    parts = parts.unionByName(features.long_form(emb, "msg_id", [], weights, len(SIGNAL_NAMES),
                                                 "embedding", len(SIGNAL_NAMES) + n_terms, width))
    return parts


def feature_standardize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-feature training mean, population std and scale; split and scaler are stored."""
    data = phishing_data(spark, tables_dir)
    write_table(data.table.select("msg_id", "label", "split"), run_folder(spark, tables_dir, "phishing_split"))
    table = data.scaler.table(spark)
    return write_table(table, run_folder(spark, tables_dir, "phishing_scaler"))


def permutation_importance(spark: SparkSession, tables_dir: str, max_rows: int | None = None) -> DataFrame:
    """Mean test accuracy lost when each feature is shuffled (5 repeats), selected model.

    All test rows take part unless ``max_rows`` asks for a seeded sample of that size.
    """
    def build():
        data = phishing_data(spark, tables_dir)
        spec = _selected_spec(spark, tables_dir)
        pipeline = fit_email_model(spark, tables_dir, spec)
        rows = data.table.where(F.col("split") == "test").select("msg_id", "label", "features")
        if max_rows is not None:
            rows = split.exact_sample(rows, "msg_id", max_rows, FE.SEED)
        imp = explain.permutation_importance(rows, "msg_id", pipeline, spec.kind, data.width,
                                             IMPORTANCE_REPEATS, FE.SEED)
        catalog = feature_catalog(spark, tables_dir)
        out = (imp.join(F.broadcast(catalog), "idx")
               .select(F.lit(spec.name).alias("model"), "idx", "feature", "feature_type",
                       "importance_mean", "importance_std"))
        return write_table(out, run_folder(spark, tables_dir, "permutation_importance"))
    return memo(spark, tables_dir, ("importance", max_rows), build).orderBy(F.desc("importance_mean"), "idx")


def phishing_top_features(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """The features the selected model leans on most: the largest signed importances, then by magnitude."""
    importance = permutation_importance(spark, tables_dir).select("idx", "importance_mean")
    catalog = feature_catalog(spark, tables_dir)
    listing = lambda name, by_abs: explain.top_features(importance, catalog, n, by_abs).select(
        F.lit(name).alias("listing"), "rank", "idx", "feature", "feature_type", "importance")
    return listing("signed", False).unionByName(listing("absolute", True))


def phishing_threshold_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Precision, recall and false alarms of the selected model at every probability cut-off."""
    preds = write_table(_test_predictions(spark, tables_dir, _selected_spec(spark, tables_dir)),
                        run_folder(spark, tables_dir, "selected_predictions"))
    return threshold_curve(preds).select("msg_id", "label", "prob_1", "n_flagged", "precision", "recall",
                                         "false_alarm_rate")


def save_pipeline(spark: SparkSession, tables_dir: str, path: str, data: PhishingData, spec: ModelSpec,
                  pipeline: PipelineModel) -> None:
    """Save a fitted model with scaler, vocabulary, token vectors and manifest as one bundle."""
    manifest = {"best_model": spec.name, "model_kind": spec.kind, "cleaner": "training",
                "total_features": data.width, "metadata_features": len(SIGNAL_NAMES),
                "tfidf_features": data.vectorizer.width, "embedding_dims": FE.EMBED_DIM,
                "train_rows": data.table.where(F.col("split") == "train").count()}
    B.save_bundle(spark, path, pipeline, data.scaler.table(spark), data.vocabulary,
                  read_table(spark, tables_dir, "token_vectors"), manifest)


def save_selected_bundle(spark: SparkSession, tables_dir: str, path: str) -> None:
    """Save the best model trained on the folder's messages."""
    spec = _selected_spec(spark, tables_dir)
    save_pipeline(spark, tables_dir, path, phishing_data(spark, tables_dir), spec, fit_email_model(spark, tables_dir, spec))


def export_bundle(spark: SparkSession, tables_dir: str) -> str:
    """The path of the selected model's bundle, saved once per run and input folder."""
    def build():
        path = run_folder(spark, tables_dir, "phishing_bundle")
        save_selected_bundle(spark, tables_dir, path)
        return path
    return memo(spark, tables_dir, "bundle", build)


def phishing_train_explain(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train, compare, select, explain and save; returns the comparison with the selected flag.

    Side tables (confusion matrix, classification report, importance and the
    top-20 features) are written next to the bundle.
    """
    feature_catalog(spark, tables_dir)  # fails on a width mismatch
    runs = flag_best(email_model_comparison(spark, tables_dir), "f1", ["run_order"])
    spec = _selected_spec(spark, tables_dir)
    preds = _test_predictions(spark, tables_dir, spec)

    def side_tables():
        write_table(confusion_matrix(spark, preds), run_folder(spark, tables_dir, "selected_confusion"))
        write_table(classification_report(spark, preds, MAIL_CLASS_NAMES),
                    run_folder(spark, tables_dir, "selected_report"))
        imp = permutation_importance(spark, tables_dir, IMPORTANCE_ROWS)
        top = explain.top_features(imp.select("idx", "importance_mean"),
                                   feature_catalog(spark, tables_dir), 20, by_abs=True)
        write_table(top, run_folder(spark, tables_dir, "top_features"))
        export_bundle(spark, tables_dir)
        return True
    memo(spark, tables_dir, "train_explain_side", side_tables)
    return runs.orderBy("run_order").select("model", "accuracy", "precision", "recall", "f1", "selected")


def phishing_bundle_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The manifest of the saved bundle (best model and feature widths)."""
    path = export_bundle(spark, tables_dir)
    return spark.read.schema(B.MANIFEST_SCHEMA).json(f"{path}/manifest").select(
        "best_model", "total_features", "metadata_features", "tfidf_features", "embedding_dims")


def phishing_bundle_reload(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the bundle once, check its parts, report model type and width."""
    bundle = B.load_bundle(spark, export_bundle(spark, tables_dir))
    w = B.bundle_widths(bundle)
    match = w["scaler"] == w["vocabulary"] == w["model"] == w["total"]
    return spark.createDataFrame([(bundle.model_type, int(w["total"]), bool(match))],
                                 "model_type string, total_features int, widths_match boolean")


# ---------------------------------------------------------------------------
# Scoring with a bundle

def verdict_columns(prob_1: F.Column, prediction: F.Column, decimals: int = 1) -> list[F.Column]:
    """The web form's verdict fields from a class-1 probability and a prediction."""
    phishing = F.round(prob_1 * 100.0, decimals)
    legit = F.round((F.lit(1.0) - prob_1) * 100.0, decimals)
    return [
        prediction.alias("prediction"),
        F.when(prediction == 1, "PHISHING").otherwise("LEGITIMATE").alias("label"),
        F.when(prediction == 1, phishing).otherwise(legit).alias("confidence"),
        phishing.alias("phishing_prob"),
        legit.alias("legit_prob"),
        F.col("url_count"),
        (F.col("urgency_flag") == 1).alias("urgency_flag"),
        F.col("exclamation_count"),
        F.round(F.col("uppercase_ratio") * 100.0, decimals).alias("uppercase_ratio"),
    ]


class BundleScorer:
    """A loaded bundle with its featurization; load once, score many tables or batches."""

    def __init__(self, spark: SparkSession, bundle: B.Bundle, cleaner: str | None = None):
        self.spark, self.bundle = spark, bundle
        self.cleaner = cleaner or bundle.manifest["cleaner"]
        self.vectorizer = vectorize.TfidfVectorizer.from_table(bundle.vocabulary, input_col="terms",
                                                               output_col="tfidf")
        self.token_vectors = bundle.token_vectors

    @classmethod
    def load(cls, spark: SparkSession, path: str, cleaner: str | None = None) -> "BundleScorer":
        return cls(spark, B.load_bundle(spark, path), cleaner)

    def predict(self, df: DataFrame, id_col: str, keep: list[str] | None = None) -> DataFrame:
        """Signals, ``cleaned``, ``prob_1`` and ``prediction`` of ``(id, subject, body, keep...)`` rows.

        Every row is scored by itself, without a shuffle, so rows may share an id.
        """
        keep = keep or []
        docs = message_documents(df.select(id_col, *keep, "subject", "body"), id_col, self.cleaner)
        return score(self.bundle.model, featurize(docs, self.vectorizer, self.token_vectors),
                     [id_col, *keep, "cleaned", *SIGNAL_NAMES], self.bundle.manifest["model_kind"])

    def score(self, df: DataFrame, id_col: str, keep: list[str] | None = None) -> DataFrame:
        """Verdict rows for ``(id, subject, body, keep...)`` input rows."""
        return self.predict(df, id_col, keep).select(
            id_col, *(keep or []), *verdict_columns(F.col("prob_1"), F.col("prediction")))


def phishing_batch_scoring(spark: SparkSession, tables_dir: str, bundle_path: str | None = None) -> DataFrame:
    """Score every stored message with a saved bundle and store the verdicts.

    Without ``bundle_path``, the bundle trained on the folder's own messages is used.
    """
    scorer = BundleScorer.load(spark, bundle_path or export_bundle(spark, tables_dir))
    mail = read_table(spark, tables_dir, "mail_messages")
    verdicts = scorer.score(mail, "msg_id")
    return write_table(verdicts, run_folder(spark, tables_dir, "phishing_verdicts"))


def phishing_cleaner_ablation(spark: SparkSession, tables_dir: str, bundle_path: str | None = None) -> DataFrame:
    """The same requests scored with the training and the serving cleaner, to size the skew in verdicts.

    One row per request id; the totals (requests, differing texts, differing verdicts) are stored.
    """
    path = bundle_path or export_bundle(spark, tables_dir)
    requests = write_table(normalize_requests(read_table(spark, tables_dir, "mail_requests"))
                           .dropDuplicates(["request_id"]), run_folder(spark, tables_dir, "distinct_requests"))

    def scored(cleaner: str, name: str) -> DataFrame:
        return BundleScorer.load(spark, path, cleaner).predict(requests, "request_id").select(
            "request_id", F.col("cleaned").alias(f"{name}_text"), F.col("prob_1").alias(f"{name}_prob"),
            F.col("prediction").alias(f"{name}_prediction"))

    both = scored("training", "train").join(scored("serving", "serve"), "request_id").select(
        "request_id", (F.col("train_text") != F.col("serve_text")).alias("text_differs"), "train_prob", "serve_prob",
        "train_prediction", "serve_prediction",
        (F.col("train_prediction") != F.col("serve_prediction")).alias("verdict_differs"))
    both = write_table(both, run_folder(spark, tables_dir, "cleaner_ablation"))
    write_table(both.agg(F.count("*").alias("requests"), F.count_if("text_differs").alias("differing_texts"),
                         F.count_if("verdict_differs").alias("differing_verdicts")),
                run_folder(spark, tables_dir, "cleaner_ablation_totals"))
    return both
