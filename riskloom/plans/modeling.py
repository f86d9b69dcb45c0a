"""Model training, comparison and scoring jobs over the stored loan book (``root``)."""

from __future__ import annotations

import datetime as dt

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions import columns as C
from riskloom.operators import (backtest, explanations, fairness, features, kpis, models, profile,
                                validation)
from riskloom.session import run_folder
from riskloom.sources import tables as T
from riskloom.sources.store import TableStore


def label_encode_features(spark: SparkSession, root: str) -> DataFrame:
    """0-based code-point rank of every value of the five categorical features."""
    return features.label_encode_features(T.loans(spark, root))


def build_feature_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Per loan: the eight numeric model features and the 0/1 default label."""
    return features.build_feature_matrix(T.loans(spark, root))


def stratified_split(spark: SparkSession, root: str) -> DataFrame:
    """Seeded, exact 80/20 split that keeps the default ratio (in_test per loan)."""
    return features.stratified_split(features.labelled_loans(T.loans(spark, root)))


# Fitted models of recent inputs, so the reports of one loan book share one fit.
_FITS: dict = {}
_FITS_KEPT = 2


def fitted_models(spark: SparkSession, root: str) -> models.FittedModels:
    """Both models fitted on the loan book in ``root``; reused while its files are
    unchanged."""
    loans = T.loans(spark, root)
    key = (spark.sparkContext.applicationId, T.snapshot(loans))
    if key not in _FITS:
        while len(_FITS) >= _FITS_KEPT:
            _release(_FITS.pop(next(iter(_FITS))))
        _FITS[key] = models.fit_both(loans)
    return _FITS[key]


def _release(fitted: models.FittedModels) -> None:
    fitted.data.release()


def fit_logistic_regression(spark: SparkSession, root: str) -> DataFrame:
    """Coefficients of the L2-penalised logistic regression fitted on training rows."""
    data = models.prepare(T.loans(spark, root))
    try:
        model = models.fit_logistic(data.train, data.n_train)
    finally:
        data.release()
    return spark.createDataFrame(models.coefficients(model), "term string, coefficient double")


def fit_gradient_boosted_trees(spark: SparkSession, root: str) -> DataFrame:
    """Test-row probabilities and predictions of the boosted trees."""
    preds = fitted_models(spark, root).test_predictions[models.BOOSTING]
    return preds.select("loan_id", "probability",
                        F.col("prediction").cast("int").alias("prediction"))


def holdout_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Test-row probabilities and predictions of both models."""
    return models.holdout_predictions(fitted_models(spark, root))


def select_best_model(spark: SparkSession, root: str) -> DataFrame:
    """Exact test AUC of both models and which one is kept (a tie keeps boosting)."""
    return models.model_comparison(fitted_models(spark, root))


def holdout_classification_reports(spark: SparkSession, root: str) -> DataFrame:
    """Per model, the classification report on the test rows."""
    return models.holdout_reports(fitted_models(spark, root))


def holdout_tier_default_rates(spark: SparkSession, root: str) -> DataFrame:
    """Default rate per stored risk tier over held-out test loans only."""
    loans, scores = T.loans(spark, root), T.risk_scores(spark, root)
    split = features.stratified_split(features.labelled_loans(loans))
    test_ids = split.where(F.col("in_test")).select("loan_id")
    test_loans = loans.join(test_ids, "loan_id", "left_semi")
    pairs = kpis.weighted_pairs(test_loans, scores, [], ["risk_tier"])
    n = F.col("n_pairs")
    return (pairs.groupBy("risk_tier")
            .agg(F.sum(n).cast("bigint").alias("total_loans"),
                 F.sum(n * F.col("_default")).cast("bigint").alias("total_defaults"))
            .withColumn("default_rate_pct", C.rate_pct("total_defaults", "total_loans")))


# Where the scoring job keeps the kept model and its category encoding in the store.
SELECTED_MODEL = "models/selected"
ENCODING_TABLE = "feature_encoding"
ENCODING_SCHEMA = "feature string, value string, index int"


def load_selected_model(store: TableStore):
    """The model the last scoring run kept; a pipeline, so its kind is stored with it."""
    return PipelineModel.load(store.path(SELECTED_MODEL))


def run_scoring(loans: DataFrame, store: TableStore, as_of: dt.datetime | None = None,
                trees: int = models.GBT_TREES,
                fitted: models.FittedModels | None = None) -> dict:
    """The scoring job: encode, split, fit both models, report test AUC and
    classification reports, keep the better model (a tie keeps boosting), score all
    loans without refitting, overwrite ``risk_scores`` and verify per tier.

    Returns the fitted models, the comparison, the reports and the verification."""
    fitted = fitted or models.fit_both(loans, trees=trees)
    comparison = models.model_comparison(fitted).collect()
    reports = models.holdout_reports(fitted).collect()
    chosen = fitted.models[fitted.selected]
    encoding = features.label_encode_features(loans)
    store.overwrite(ENCODING_TABLE, encoding)
    PipelineModel([chosen]).write().overwrite().save(store.path(SELECTED_MODEL))
    scores = models.score_all(chosen, loans, store.read(ENCODING_TABLE, ENCODING_SCHEMA), as_of=as_of)
    store.overwrite("risk_scores", scores)
    usable, kept = features.usable_loans(loans).count(), store.count("risk_scores")
    if kept != usable:
        raise RuntimeError(f"{kept} scores are stored for {usable} loans")
    check = kpis.score_calibration_check(loans, store.read("risk_scores")).collect()
    return {"fitted": fitted, "comparison": comparison, "reports": reports,
            "verification": check, "selected": fitted.selected}


def score_loans(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """Score the stored loan book and write the scores to a store; returns the stored
    scores read back. Without ``store_root`` the store is a fresh run folder under
    the cluster's checkpoint location."""
    store = TableStore(spark, store_root or run_folder(spark, "score-loans"))
    run_scoring(T.loans(spark, root), store, fitted=fitted_models(spark, root))
    return store.read("risk_scores")


def cross_validate_models(spark: SparkSession, root: str, store_root: str | None = None,
                          trees: int = models.GBT_TREES) -> DataFrame:
    """Predictions of both models for every loan, each by a fit without the loan's fold.

    Also writes ``fold_auc`` to the store: AUC per model and fold, mean, spread and the
    model to keep."""
    store = TableStore(spark, store_root or run_folder(spark, "cross-validation"))
    store.overwrite("fold_predictions", validation.cross_validate(T.loans(spark, root), trees=trees))
    predictions = store.read("fold_predictions", validation.PREDICTIONS_SCHEMA)
    store.overwrite("fold_auc", validation.fold_auc(predictions))
    return predictions


def score_full_profile(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """Probability and cost-aware prediction of default for every landed applicant.

    Learned from all attributes in the landed lines. Also writes ``profile_report`` and
    ``profile_cost`` to the store: how the model does on the test rows."""
    store = TableStore(spark, store_root or run_folder(spark, "full-profile"))
    store.overwrite("profile_scores", profile.score_profiles(T.applicant_lines(spark, root)))
    scored = store.read("profile_scores", profile.SCORES_SCHEMA)
    report, cost = profile.held_out_quality(scored)
    store.overwrite("profile_report", report)
    store.overwrite("profile_cost", cost)
    return scored


def fair_lending_audit(spark: SparkSession, root: str) -> DataFrame:
    """Refusals and wrong decisions of the full-profile model by sex, age and foreign-worker status."""
    return fairness.fair_lending_audit(T.applicant_lines(spark, root), T.code_book(spark, root))


def explain_scores(spark: SparkSession, root: str) -> DataFrame:
    """Per loan and feature, how far it moves the log-odds of default, the strongest first."""
    return explanations.explain_scores(T.loans(spark, root))


def backtest_over_time(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """Default probability of every month's applicants by a model of earlier months only.

    Also writes ``backtest_quality`` to the store: AUC, mean probability and default rate
    per tested month."""
    store = TableStore(spark, store_root or run_folder(spark, "backtest"))
    store.overwrite("backtest", backtest.predict_forward(T.applicant_lines(spark, root)))
    predictions = store.read("backtest", backtest.PREDICTIONS_SCHEMA)
    store.overwrite("backtest_quality", backtest.quality_by_month(predictions))
    return predictions
