"""Turns stored scores into probabilities that match observed defaults."""

from __future__ import annotations

from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions import columns as C
from riskloom.operators import evaluation


def fit_calibration(loans: DataFrame, scores: DataFrame) -> IsotonicRegressionModel:
    """The non-decreasing function of the stored probability that comes closest to the outcomes.

    Outcomes are counted per probability first. Stored probabilities have four places, so
    the fit sees a small table whatever the size of the book.
    """
    n = F.col("pos") + F.col("neg")
    points = evaluation.score_observations(loans, scores).select(
        F.col("default_probability").cast("double").alias("stored"), (F.col("pos") / n).alias("observed"),
        n.cast("double").alias("weight"))
    if points.isEmpty():
        raise ValueError("there are no observations to fit")
    return IsotonicRegression(featuresCol="stored", labelCol="observed", weightCol="weight",
                              predictionCol="calibrated_probability").fit(points)


def calibrate(scores: DataFrame, model: IsotonicRegressionModel) -> DataFrame:
    """Every score row with its calibrated probability (NULL for NULL) and the tier that follows."""
    known = model.transform(scores.withColumn("stored", F.coalesce(F.col("default_probability").cast("double"), F.lit(0.0))))
    calibrated = F.when(F.col("default_probability").isNotNull(), F.col("calibrated_probability"))
    return known.select("loan_id", "default_probability", "scored_at", calibrated.alias("calibrated_probability"),
                        C.risk_tier(calibrated).alias("calibrated_tier"))


def squared_errors(loans: DataFrame, scores: DataFrame, model: IsotonicRegressionModel) -> DataFrame:
    """One row: mean squared error of the stored and of the calibrated probabilities."""
    counts = model.transform(evaluation.score_observations(loans, scores).withColumn(
        "stored", F.col("default_probability").cast("double")))
    mean = lambda p: F.sum(F.col("pos") * F.pow(1 - F.col(p), 2) + F.col("neg") * F.pow(F.col(p), 2)) / F.sum(
        F.col("pos") + F.col("neg"))
    return counts.agg(mean("stored").alias("stored_error"), mean("calibrated_probability").alias("calibrated_error"))
