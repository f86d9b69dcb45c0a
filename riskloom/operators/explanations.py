"""Why a loan got its default probability: what each feature adds to its log-odds."""

from __future__ import annotations

from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.operators import models
from riskloom.operators.features import FEATURES


def explain_scores(loans: DataFrame) -> DataFrame:
    """``(loan_id, feature, feature_value, contribution, position)`` for the logistic model.

    A contribution is how far the feature moves the loan's log-odds of default from those
    of the average training loan, so a loan's contributions add up to the whole difference.
    Position 1 raises the probability most.
    """
    data = models.prepare(loans)
    try:
        weights = models.fit_logistic(data.train, data.n_train).coefficients
        means = data.train.select(Summarizer.mean(F.col("features"))).first()[0]
    finally:
        data.release()
    parts = []
    for place, (feature, weight, mean) in enumerate(zip(FEATURES, weights, means)):
        contribution = F.lit(float(weight)) * (F.col(feature) - F.lit(float(mean)))
        parts.append(F.struct((-contribution).alias("falling"), F.lit(place).alias("place"), F.lit(feature).alias("feature"),
                              F.col(feature).alias("feature_value"), contribution.alias("contribution")))
    return (data.rows.select("loan_id", F.posexplode(F.array_sort(F.array(*parts))).alias("at", "part"))
            .select("loan_id", "part.feature", "part.feature_value", "part.contribution",
                    (F.col("at") + 1).alias("position")))
