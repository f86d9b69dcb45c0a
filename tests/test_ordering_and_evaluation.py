"""Distributed numbering, exact and binned AUC, reports: checked by brute force."""

import itertools
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from riskloom.operators import evaluation, kpis
from riskloom.operators.ordering import dense_positions


def test_dense_positions_match_brute_force_with_a_hot_file(spark):
    rng = random.Random(7)
    rows = [("hot.txt", rng.randrange(10 ** 12)) for _ in range(3000)]
    rows += [(f"f{rng.randrange(40):02d}.txt", rng.randrange(5000)) for _ in range(3000)]
    rows = list({r: None for r in rows})
    df = spark.createDataFrame(rows, "file_name string, line_no long")
    got = dense_positions(df, ["file_name", "line_no"], num_partitions=13).collect()
    expected = {r: i + 1 for i, r in enumerate(sorted(rows))}
    assert len(got) == len(rows)
    assert all(expected[(r.file_name, r.line_no)] == r.position for r in got)


def test_dense_positions_within_groups(spark):
    rows = [(f, n) for f in ("a", "b", "c") for n in (5, 1, 9, 3)]
    df = spark.createDataFrame(rows, "f string, n long")
    got = dense_positions(df, ["n"], partition_by=["f"], num_partitions=5).collect()
    assert sorted((r.f, r.n, r.position) for r in got) == sorted(
        (f, n, i + 1) for f in ("a", "b", "c") for i, n in enumerate(sorted((5, 1, 9, 3))))


def _brute_auc(obs):
    pos = [s for s, y in obs if y == 1]
    neg = [s for s, y in obs if y == 0]
    wins = sum(1.0 if p > q else 0.5 if p == q else 0.0 for p, q in itertools.product(pos, neg))
    return wins / (len(pos) * len(neg))


def _book(spark, obs):
    # Made-up loans and scores: one loan per observation, some loans scored twice.
    loans = [(i, "Charged Off" if y else "Fully Paid", "p%d" % (i % 3)) for i, (_, y) in enumerate(obs)]
    scores = [(i, Decimal(str(s))) for i, (s, _) in enumerate(obs)]
    ldf = spark.createDataFrame(loans, "loan_id long, loan_status string, purpose string")
    sdf = spark.createDataFrame(scores, "loan_id long, default_probability decimal(5,4)")
    return ldf, sdf


def test_exact_auc_counts_ties_half(spark):
    rng = random.Random(3)
    obs = [(round(rng.choice([0.1, 0.2, 0.2, 0.35, 0.5, 0.9]), 4), rng.random() < 0.3) for _ in range(300)]
    obs = [(s, int(y)) for s, y in obs]
    loans, scores = _book(spark, obs)
    row = evaluation.stored_score_auc(loans, scores).first()
    assert row.auc == pytest.approx(_brute_auc(obs), abs=1e-12)
    assert row.positives == sum(y for _, y in obs)
    binned = evaluation.binned_roc_auc(loans, scores).first()
    assert abs(binned.auc - row.auc) <= 0.005


def test_auc_by_purpose_and_one_class(spark):
    obs = [(0.1, 0), (0.2, 1), (0.3, 0), (0.4, 1), (0.5, 0), (0.6, 1)]
    loans, scores = _book(spark, obs)
    got = {r.purpose: r.auc for r in evaluation.auc_by_purpose(loans, scores).collect()}
    for p in ("p0", "p1", "p2"):
        sub = [o for i, o in enumerate(obs) if i % 3 == int(p[1])]
        has_both = len({y for _, y in sub}) == 2
        assert (got[p] is None) != has_both
    only_neg = spark.createDataFrame([(0, "Fully Paid", "x")], "loan_id long, loan_status string, purpose string")
    s = spark.createDataFrame([(0, Decimal("0.5"))], "loan_id long, default_probability decimal(5,4)")
    with pytest.raises(Exception):
        evaluation.stored_score_auc(only_neg, s).collect()


def test_model_auc_matches_brute_force(spark):
    rng = random.Random(11)
    obs = [(rng.random(), int(rng.random() < 0.4)) for _ in range(200)] + [(0.5, 1), (0.5, 0)]
    df = spark.createDataFrame(obs, "probability double, label int")
    assert evaluation.model_auc(df) == pytest.approx(_brute_auc(obs), abs=1e-9)


def test_classification_report_zero_division(spark):
    obs = spark.createDataFrame([(1, 0), (0, 0), (1, 0)], "actual int, predicted int")
    rows = {r.label: r for r in evaluation.classification_report(obs).collect()}
    assert rows["Default"].precision == 0.0 and rows["Default"].recall == 0.0 and rows["Default"].f1 == 0.0
    assert rows["No Default"].precision == pytest.approx(1 / 3)
    assert rows["accuracy"].f1 == pytest.approx(1 / 3) and rows["accuracy"].precision is None
    assert rows["weighted avg"].support == 3


def test_kpis_count_pairs_and_ignore_unmatched(spark):
    # Made-up loan book: loan 1 scored twice, loan 3 unscored, score 9 orphaned.
    loans = spark.createDataFrame(
        [(1, Decimal("100.00"), "Charged Off", "car (new)", "< 1 year"),
         (2, None, "Fully Paid", None, "1-4 years"),
         (3, Decimal("50.00"), "Charged Off", "car (new)", "1-4 years")],
        "loan_id long, loan_amount decimal(12,2), loan_status string, purpose string, employment_length string")
    scores = spark.createDataFrame(
        [(1, Decimal("0.3000"), "Medium"), (1, Decimal("0.6000"), "High"), (2, None, "High"),
         (9, Decimal("0.1000"), "Low")], "loan_id long, default_probability decimal(5,4), risk_tier string")
    o = kpis.portfolio_overview(loans, scores).first()
    assert (o.total_loans, o.total_exposure, o.total_defaults) == (3, Decimal("200.00"), 2)
    assert o.avg_loan_amount == Decimal("100.000000") and o.default_rate_pct == Decimal("66.67")
    assert o.total_defaulted_amount == Decimal("200.00")
    assert o.avg_default_probability_pct == Decimal("45.00000000")
    by_purpose = {r.purpose: r for r in kpis.default_by_purpose(loans, scores).collect()}
    assert by_purpose[None].total_loans == 1 and by_purpose[None].total_exposure is None
    assert by_purpose[None].avg_default_prob_pct is None
    empty = kpis.portfolio_overview(loans, scores.where(F.lit(False))).first()
    assert empty.total_loans == 0 and empty.total_exposure is None and empty.total_defaults is None
    assert kpis.risk_tier_summary(loans, scores.where(F.lit(False))).count() == 0


def test_binned_auc_with_concentrated_scores(spark):
    # Made-up scores: most observations share a handful of nearby values.
    rng = random.Random(29)
    obs = [(round(0.3 + rng.choice([0, 1, 2, 3, 4, 5]) * 0.0001, 4), int(rng.random() < 0.3))
           for _ in range(3000)]
    obs += [(round(rng.random(), 4), int(rng.random() < 0.5)) for _ in range(300)]
    loans, scores = _book(spark, obs)
    exact = evaluation.stored_score_auc(loans, scores).first()
    binned = evaluation.binned_roc_auc(loans, scores).first()
    assert abs(binned.auc - exact.auc) <= 0.005
    assert (binned.positives, binned.negatives) == (exact.positives, exact.negatives)
