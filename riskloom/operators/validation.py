"""Cross-validation of both default models.

Every loan is predicted by models that were fitted without its fold, so choosing a model
and reporting its AUC do not rest on one test set.
"""

from __future__ import annotations

from functools import reduce
from multiprocessing.pool import ThreadPool
from statistics import mean, stdev

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.operators import evaluation, models
from riskloom.operators.features import LABEL, build_feature_matrix, labelled_loans, stratified_folds
from riskloom.session import stored

FOLDS = 5
PREDICTIONS_SCHEMA = f"model string, loan_id bigint, fold int, {LABEL} int, probability double"


def cross_validate(loans: DataFrame, folds: int = FOLDS, trees: int = models.GBT_TREES) -> DataFrame:
    """``(model, loan_id, fold, is_default, probability)`` for both models and every usable loan.

    The folds' fits do not depend on each other, so they share the cluster at the same time.
    """
    fold = stratified_folds(labelled_loans(loans), folds)
    data = stored(models.assemble(build_feature_matrix(loans).withColumn("fold", fold)), "folds")
    rows = {r["fold"]: r["count"] for r in data.groupBy("fold").count().collect()}

    def predicted(k: int) -> DataFrame:
        n_train = sum(rows.values()) - rows[k]
        train, held_out = models.for_training(data.where(F.col("fold") != k), n_train), data.where(F.col("fold") == k)
        fits = {models.LOGISTIC: models.fit_logistic(train, n_train), models.BOOSTING: models.fit_gbt(train, trees)}
        parts = [models.predict(fit, held_out).select(
            F.lit(name).alias("model"), "loan_id", F.lit(k).alias("fold"), LABEL, "probability")
            for name, fit in fits.items()]
        return parts[0].unionByName(parts[1])

    with ThreadPool(folds) as pool:
        return reduce(DataFrame.unionByName,
                      pool.map(inheritable_thread_target(loans.sparkSession)(predicted), sorted(rows)))


def fold_auc(predictions: DataFrame) -> DataFrame:
    """Exact AUC per model and fold, each model's mean and spread, and which model is kept.

    The higher mean wins; a tie keeps boosting."""
    folds = sorted(r["fold"] for r in predictions.select("fold").distinct().collect())
    aucs = {name: [evaluation.model_auc(predictions.where((F.col("model") == name) & (F.col("fold") == k)), label=LABEL)
                   for k in folds] for name in (models.LOGISTIC, models.BOOSTING)}
    best = max((models.BOOSTING, models.LOGISTIC), key=lambda name: mean(aucs[name]))
    rows = [(name, k, auc, mean(values), stdev(values), name == best)
            for name, values in aucs.items() for k, auc in zip(folds, values)]
    return predictions.sparkSession.createDataFrame(
        rows, "model string, fold int, auc double, mean_auc double, auc_spread double, selected boolean")
