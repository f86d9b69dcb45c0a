"""Applicants scored on their full profile, on the landed lines."""

from pyspark.sql import functions as F

from riskloom.operators import profile
from riskloom.plans import intake, modeling
from riskloom.sources.store import TableStore


def test_full_profile_scores_every_applicant_and_beats_constant_predictions(spark, sf01, scratch):
    scored = modeling.score_full_profile(spark, sf01, scratch)
    store = TableStore(spark, scratch)
    quality = store.read("profile_cost", "auc double, cost long, constant_cost long").first()
    assert quality.auc >= 0.75 and quality.cost <= 0.85 * quality.constant_cost
    valid = intake.parse_applicant_lines(spark, sf01)
    assert scored.count() == valid.count() == scored.select("file_name", "line_no").distinct().count()
    assert scored.where("probability between 0 and 1 and predicted_default = int(5 * probability > 1 - probability)"
                        ).count() == valid.count()
    assert scored.where("(in_test is null) != (is_default is null)").count() == 0
    for label in (0, 1):
        rows = scored.where(f"is_default = {label}")
        assert abs(rows.where("in_test").count() - rows.count() / 5) < 1


def test_a_task_holds_a_bounded_number_of_applicants_while_fitting(spark, monkeypatch):
    monkeypatch.setattr(profile, "ROWS_PER_TASK", 100)
    rows = spark.range(1000).select(F.lit("f").alias("file_name"), F.col("id").alias("line_no")).coalesce(1)
    assert profile._spread(rows, 1000).rdd.getNumPartitions() == 10
    assert profile._spread(rows, 90).rdd.getNumPartitions() == 1
