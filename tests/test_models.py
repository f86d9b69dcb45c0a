"""Model inputs and fits: exact split sizes, a Newton check of the logistic fit,
quality of boosting on learnable rows, selection and scoring rules."""

import random
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskloom.operators import evaluation, features, models


def test_class_quotas_by_largest_remainder():
    assert features.class_quotas({0: 700, 1: 300}) == {0: 140, 1: 60}
    assert features.class_quotas({0: 7, 1: 8}) == {0: 1, 1: 2}
    assert features.class_quotas({0: 1, 1: 1}) == {0: 0, 1: 1} or \
        features.class_quotas({0: 1, 1: 1}) == {0: 1, 1: 0}
    for n0 in range(0, 30):
        for n1 in range(0, 30):
            q = features.class_quotas({0: n0, 1: n1})
            assert sum(q.values()) == -(-(n0 + n1) // 5)


def _loans(spark, n, seed=5):
    # Made-up loan book whose default depends on the checking status and amount.
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        grade = rng.choice(["< 0 DM", "0-200 DM", ">= 200 DM", "no account", None])
        amount = rng.randint(250, 15000)
        risk = {"< 0 DM": 0.5, "0-200 DM": 0.35, ">= 200 DM": 0.2, "no account": 0.1, None: 0.3}[grade]
        risk += amount / 60000
        status = "Charged Off" if rng.random() < risk else rng.choice(["Fully Paid", "fully paid"])
        rows.append((1000 + i, i + 1, Decimal(amount), rng.randint(1, 4), grade,
                     rng.choice(["a", "b"]), rng.choice(["1-4 years", "< 1 year", "unemployed"]),
                     rng.choice(["own", "rent"]), rng.choice(["car (new)", None, "education"]),
                     rng.randint(1, 4), status))
    schema = ("loan_id long, member_id long, loan_amount decimal(12,2), installment int, grade string, "
              "sub_grade string, employment_length string, home_ownership string, purpose string, "
              "open_accounts int, loan_status string")
    return spark.createDataFrame(rows, schema)


def test_encoding_sorts_by_code_point_with_none(spark):
    loans = _loans(spark, 200)
    enc = {(r.feature, r.value): r["index"] for r in features.label_encode_features(loans).collect()}
    assert enc[("employment_length", "1-4 years")] < enc[("employment_length", "< 1 year")]
    grades = sorted(v for f, v in enc if f == "grade")
    assert "None" in grades and [enc[("grade", g)] for g in grades] == list(range(len(grades)))


def test_split_is_exact_disjoint_and_partition_independent(spark):
    loans = _loans(spark, 1234)
    matrix = features.build_feature_matrix(loans)
    a = {r.loan_id: r.in_test for r in features.stratified_split(matrix).collect()}
    b = {r.loan_id: r.in_test for r in features.stratified_split(matrix.repartition(7)).collect()}
    assert a == b and len(a) == 1234
    labels = {r.loan_id: r.is_default for r in matrix.collect()}
    counts = {c: sum(1 for v in labels.values() if v == c) for c in (0, 1)}
    quotas = features.class_quotas(counts)
    for c in (0, 1):
        assert sum(1 for k, t in a.items() if t and labels[k] == c) == quotas[c]
    import hashlib
    for c in (0, 1):
        ids = sorted((k for k in labels if labels[k] == c),
                     key=lambda k: (hashlib.md5(f"42:{k}".encode()).hexdigest(), k))
        assert {k for k in ids[:quotas[c]]} == {k for k in ids if a[k]}


def test_logistic_matches_newton_minimiser(spark):
    loans = _loans(spark, 1500)
    data = models.prepare(loans)
    fit = models.coefficients(models.fit_logistic(data.train, data.n_train))
    pdf = data.train.select("features", "label").toPandas()
    x = np.array([v.toArray() for v in pdf["features"]])
    x = np.column_stack([x, np.ones(len(x))])
    y = pdf["label"].to_numpy()
    w = np.zeros(x.shape[1])
    pen = np.ones(x.shape[1])
    pen[-1] = 0
    for _ in range(100):
        p = 1 / (1 + np.exp(-(x @ w)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.diag(pen), x.T @ (p - y) + pen * w)
        w -= step
        if np.max(np.abs(step)) < 1e-13:
            break
    for (term, got), want in zip(fit, w):
        assert abs(got - want) <= max(1e-4 * abs(want), 1e-7), term


def test_boosting_learns_and_scores_every_loan(spark):
    loans = _loans(spark, 2500)
    data = models.prepare(loans)
    gbt = models.fit_gbt(data.train, trees=20)
    preds = models.predict(gbt, data.test)
    assert evaluation.model_auc(preds, label="is_default") > 0.6
    assert preds.where((F.col("probability") < 0) | (F.col("probability") > 1)).count() == 0
    scored = models.score_all(gbt, loans)
    assert scored.count() == loans.count()
    assert scored.select("scored_at").distinct().count() == 1


def test_loans_that_trees_cannot_tell_apart_are_trained_as_one_row(spark, monkeypatch):
    loans = _loans(spark, 300)
    copies = loans.crossJoin(spark.range(4)).withColumn("loan_id", F.col("loan_id") + 10_000 * F.col("id")).drop("id")
    train = models.assemble(features.build_feature_matrix(copies))
    seen = {}
    fit = models.GBTClassifier._fit

    def watched(self, rows):
        seen.update(rows.agg(F.count(F.lit(1)).alias("rows"), F.sum(self.getWeightCol()).alias("loans")).first().asDict())
        return fit(self, rows)

    monkeypatch.setattr(models.GBTClassifier, "_fit", watched)
    model = models.fit_gbt(train, trees=3)
    assert seen["rows"] <= 300 and seen["loans"] == 1200
    assert models.predict(model, train).count() == 1200


def test_tie_keeps_boosting():
    fitted = models.FittedModels(None, {}, {}, {models.LOGISTIC: 0.7, models.BOOSTING: 0.7})
    assert fitted.selected == models.BOOSTING
    fitted = models.FittedModels(None, {}, {}, {models.LOGISTIC: 0.71, models.BOOSTING: 0.7})
    assert fitted.selected == models.LOGISTIC


@pytest.mark.parametrize("p,tier", [(0.2499, "Low"), (0.25, "Medium"), (0.5, "High")])
def test_score_tiers_follow_cuts(spark, p, tier):
    from riskloom.functions import columns as C
    row = spark.createDataFrame([(p,)], "p double").select(C.risk_tier("p")).first()
    assert row[0] == tier


def test_trees_are_grown_in_few_tasks(spark, monkeypatch):
    kept = [F.pmod(F.shiftright("id", 2 * k), F.lit(4)).cast("double").alias(f) for k, f in enumerate(features.FEATURES)]
    train = spark.range(60_000).select(*kept, F.lit(1.0).alias("label"))
    parts = []
    monkeypatch.setattr(models.GBTClassifier, "_fit", lambda self, rows: parts.append(rows.rdd.getNumPartitions()))
    models.fit_gbt(train)
    assert parts == [2]


def test_loans_are_encoded_once_for_all_passes(spark):
    data = models.prepare(_loans(spark, 200))
    for rows in (data.train, data.test, data.rows):
        assert "Join" not in rows._jdf.queryExecution().optimizedPlan().toString()
    assert data.train.count() + data.test.count() == data.rows.count() == 200


def test_many_distinct_rows_are_shared_out_to_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(models.GBTClassifier, "_fit", lambda self, rows: parts.append(rows.rdd.getNumPartitions()))
    parts = []
    kept = [F.pmod(F.shiftright("id", 3 * k), F.lit(8)).cast("double").alias(f) for k, f in enumerate(features.FEATURES)]
    models.fit_gbt(spark.range(0, 240_000, 1, 8).select(*kept, F.lit(1.0).alias("label")))
    assert parts == [3]
