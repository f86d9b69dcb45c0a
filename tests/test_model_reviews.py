"""The walk-forward test, the fair-lending audit and the explanation of scores."""

import datetime as dt
from math import exp, log

import pytest
from pyspark.sql import functions as F

from riskloom import schemas
from riskloom.operators import backtest, evaluation, fairness, features, models
from riskloom.plans import intake, modeling
from riskloom.sources import tables
from riskloom.sources.store import TableStore

# Made-up landed line; housing and outcome vary.
LINE = "A11 6 A34 A43 1500 A65 A75 4 A93 A101 4 A121 {age} A143 {housing} 2 A173 1 A192 A201 {target}"


def _landed(spark, rows):
    """``rows`` of file date, housing, age and outcome as landed lines."""
    return spark.createDataFrame(
        [(f"x/apps_{day}_p_1.txt" if day else "undated.txt", n, LINE.format(housing=housing, age=age, target=target),
          dt.datetime(2024, 9, 1)) for n, (day, housing, age, target) in enumerate(rows)], schemas.APPLICANT_LINES)


def test_a_month_is_predicted_from_earlier_months_by_hand(spark):
    january = [("20240105", "A151", 30, 2)] * 3 + [("20240120", "A152", 30, 1)] * 5 + [("20240120", "A152", 30, 7)]
    march = [("20240301", "A151", 30, 1), ("20240301", "A152", 30, 2), ("20240302", "A999", 30, 1), ("20240302", "A151", 80, 0)]
    april = [("20240401", "A151", 30, 2)]
    predict = lambda rows: {r.line_no: r for r in backtest.predict_forward(_landed(spark, rows)).collect()}
    got = predict(january + march + april + [(None, "A151", 30, 2)])
    assert sorted(got) == list(range(9, 14))  # neither the first month nor undated files
    assert [got[n].trained_on for n in sorted(got)] == [8, 8, 8, 8, 11]
    assert [got[n].is_default for n in sorted(got)] == [0, 1, 0, None, 1]
    odds = lambda p: log(p / (1 - p))
    rate = 3 / 8
    expected = lambda defaults, held: 1 / (1 + exp(-odds((defaults + 5 * rate) / (held + 5))))
    assert got[9].probability == pytest.approx(expected(3, 3))
    assert got[10].probability == pytest.approx(expected(0, 5))
    assert got[11].probability == pytest.approx(rate)  # a code never seen before says nothing
    # Other outcomes in the month itself, or no later months, change nothing.
    turned = [(day, housing, age, 3 - target if target else 0) for day, housing, age, target in march]
    again = predict(january + turned)
    assert {n: r.probability for n, r in again.items()} == {n: got[n].probability for n in range(9, 13)}
    assert predict([]) == {} and predict(january) == {}


def test_walk_forward_quality(spark, sf01, scratch):
    rows = modeling.backtest_over_time(spark, sf01, scratch)
    known = rows.where("is_default is not null")
    assert known.count() >= 20_000 and evaluation.model_auc(known, label="is_default") >= 0.74
    assert rows.where("probability between 0 and 1").count() == rows.count()
    quality = TableStore(spark, scratch).read(
        "backtest_quality", "month date, auc double, mean_probability double, default_rate double").collect()
    assert len(quality) == rows.select("month").distinct().count()
    for r in quality[:3]:
        assert r.auc == pytest.approx(evaluation.model_auc(known.where(F.col("month") == r.month), label="is_default"), abs=1e-3)


def test_refusals_by_hand(spark):
    book = spark.createDataFrame([("personal_status", "A91", "male: single"), ("personal_status", "A92", "female: single"),
                                  ("personal_status", "A93", "male: widowed"), ("foreign_worker", "A201", "yes")],
                                 schemas.CODE_BOOK)
    scored = spark.createDataFrame(
        [("A91", "A201", 29, 0, True, 1), ("A93", "A201", 30, 0, True, 0), ("A92", "A201", 39, 1, True, 0),
         ("A92", "A209", 35, 1, False, 1), ("A99", "A201", 35, None, None, 1)],
        "personal_status string, foreign_worker string, age int, is_default int, in_test boolean, predicted_default int")
    got = {tuple(r)[:2]: tuple(r)[2:] for r in fairness.audit_refusals(scored, book).collect()}
    assert got == {
        ("sex", "male"): (2, 0, 1, 0.5, 0.5, None), ("sex", "female"): (2, 2, 1, 0.5, None, 1.0),
        ("sex", None): (1, 0, 1, 1.0, None, None),
        ("foreign_worker", "yes"): (4, 1, 2, 0.5, 0.5, 1.0), ("foreign_worker", None): (1, 1, 1, 1.0, None, None),
        ("age", "20"): (1, 0, 1, 1.0, 1.0, None), ("age", "30"): (4, 2, 2, 0.5, 0.0, 1.0)}


def test_audit_covers_every_applicant_once_per_attribute(spark, sf01):
    rows = modeling.fair_lending_audit(spark, sf01).toPandas()
    totals = rows.groupby("attribute")[["applicants", "defaults", "refused"]].sum()
    assert len(totals) == 3 and len(totals.drop_duplicates()) == 1
    assert totals.applicants.iloc[0] == intake.parse_applicant_lines(spark, sf01).count()


def test_contributions_add_up_to_the_log_odds(spark, sf001):
    loans = tables.loans(spark, sf001)
    data = models.prepare(loans)
    model = models.fit_logistic(data.train, data.n_train)
    mean = dict(zip(features.FEATURES, data.train.toPandas().features.map(lambda v: v.toArray()).mean()))
    average = model.intercept + sum(w * mean[f] for f, w in zip(features.FEATURES, model.coefficients))
    probability = {r.loan_id: r.probability for r in models.predict(model, data.rows).collect()}
    data.release()
    explained = modeling.explain_scores(spark, sf001).toPandas()
    assert set(explained.loan_id) == set(probability) and len(explained) == 8 * len(probability)
    for loan_id, parts in explained.groupby("loan_id"):
        parts = parts.sort_values("position")
        assert list(parts.position) == list(range(1, 9)) and set(parts.feature) == set(features.FEATURES)
        assert parts.contribution.is_monotonic_decreasing
        assert 1 / (1 + exp(-average - parts.contribution.sum())) == pytest.approx(probability[loan_id], abs=1e-6)


def test_applicants_are_not_gathered_by_month(spark):
    rows = [("20240105", "A151", 30, 2), ("20240105", "A151", 30, 1), ("20240301", "A151", 30, 1)]
    plan = backtest.predict_forward(_landed(spark, rows))._jdf.queryExecution().optimizedPlan().toString()
    assert "strategy=broadcast" in plan
