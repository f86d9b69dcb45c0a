"""Cross-validation of both models, with few trees."""

import pytest
from pyspark.sql import functions as F

from riskloom.operators import features
from riskloom.plans import modeling
from riskloom.sources import tables
from riskloom.sources.store import TableStore


def test_every_loan_is_predicted_once_by_both_models(spark, sf001, scratch):
    predictions = modeling.cross_validate_models(spark, sf001, scratch, trees=5)
    loans = features.labelled_loans(tables.loans(spark, sf001)).persist()
    for model in ("logistic", "boosting"):
        rows = predictions.where(F.col("model") == model)
        assert rows.join(loans, ["loan_id", "is_default"]).count() == rows.count() == loans.count()
        assert rows.where("probability between 0 and 1").count() == rows.count()
        for label in (0, 1):
            sizes = [r["count"] for r in rows.where(f"is_default = {label}").groupBy("fold").count().collect()]
            assert len(sizes) == 5 and max(sizes) - min(sizes) <= 1
    assert predictions.groupBy("loan_id").agg(F.countDistinct("fold").alias("n")).where("n > 1").count() == 0

    report = TableStore(spark, scratch).read(
        "fold_auc", "model string, fold int, auc double, mean_auc double, auc_spread double, selected boolean").collect()
    means = {r.model: r.mean_auc for r in report}
    for model, least in {"logistic": 0.60, "boosting": 0.62}.items():
        assert means[model] >= least
        assert means[model] == pytest.approx(sum(r.auc for r in report if r.model == model) / 5)
    assert {r.model for r in report if r.selected} == {max(means, key=means.get)}
