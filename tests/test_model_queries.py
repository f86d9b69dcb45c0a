"""Columns, row counts and quality of the model jobs, on one shared fit of the stored book."""

import pytest
from pyspark.sql import functions as F

from riskloom.operators import audits, evaluation, features
from riskloom.plans import modeling
from riskloom.sources import tables
from riskloom.sources.store import TableStore
from riskloom.streaming.scores import start_scoring

LEAST_AUC = {"logistic": 0.60, "boosting": 0.62}


@pytest.fixture(scope="module")
def labels(spark, sf01):
    return features.stratified_split(features.labelled_loans(tables.loans(spark, sf01))).persist()


def test_holdout_predictions_cover_the_test_rows(spark, sf01, labels):
    predictions = modeling.holdout_predictions(spark, sf01)
    assert predictions.dtypes == [("model", "string"), ("loan_id", "bigint"), ("probability", "double"),
                                  ("prediction", "int")]
    tested = labels.where("in_test")
    for model, least in LEAST_AUC.items():
        rows = predictions.where(F.col("model") == model).join(tested, "loan_id")
        assert rows.count() == tested.count() == predictions.where(F.col("model") == model).count()
        assert rows.where("probability between 0 and 1 and prediction = int(probability > 0.5)").count() == rows.count()
        assert evaluation.model_auc(rows, label="is_default") >= least


def test_one_model_is_selected_by_auc(spark, sf01):
    rows = {r.model: r for r in modeling.select_best_model(spark, sf01).collect()}
    assert set(rows) == set(LEAST_AUC)
    assert rows["boosting"].selected == (rows["boosting"].test_auc >= rows["logistic"].test_auc)
    assert rows["boosting"].selected != rows["logistic"].selected


def test_reports_count_the_test_rows(spark, sf01, labels):
    members = {r.is_default: r["count"] for r in labels.where("in_test").groupBy("is_default").count().collect()}
    support = {(r.model, r.label): r.support for r in modeling.holdout_classification_reports(spark, sf01).collect()}
    for model in LEAST_AUC:
        assert support[model, "No Default"] == members[0] and support[model, "Default"] == members[1]
        assert support[model, "accuracy"] == sum(members.values())


def test_scoring_covers_the_book_and_new_loans_once(spark, sf01, labels, scratch):
    loans, store = tables.loans(spark, sf01), TableStore(spark, f"{scratch}/store")
    middle = loans.agg(F.median("loan_id")).first()[0]
    modeling.run_scoring(loans.where(F.col("loan_id") <= middle), store, fitted=modeling.fitted_models(spark, sf01))
    encoding = store.read(modeling.ENCODING_TABLE, modeling.ENCODING_SCHEMA)
    for part in (0, 1):  # a restart between the two landed files
        loans.where((F.col("loan_id") > middle) & (F.col("loan_id") % 2 == part)).coalesce(1).write.mode(
            "append").parquet(f"{scratch}/landing")
        start_scoring(spark, f"{scratch}/landing", modeling.load_selected_model(store), encoding, store,
                      f"{scratch}/checkpoint").awaitTermination()
    scores = store.read("risk_scores")
    assert scores.count() == scores.select("loan_id").distinct().count() == labels.count()
    rows = scores.join(labels, "loan_id").withColumn("probability", F.col("default_probability").cast("double"))
    assert evaluation.model_auc(rows, label="is_default") >= 0.64
    assert audits.tier_consistency_audit(scores).count() == 0
