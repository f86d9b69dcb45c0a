"""Analyses against plain counting and the usual formulas."""

import math
import random
from collections import defaultdict
from itertools import combinations as subsets

import pytest
from pyspark.sql import functions as F

from riskloom import schemas
from riskloom.operators import audits, combinations, intake
from riskloom.plans import analysis
from riskloom.sources import tables


def test_amount_quantiles_are_close_in_rank(spark, sf01):
    decoded = intake.decode_applicants(tables.applicant_lines(spark, sf01), tables.code_book(spark, sf01))
    month = F.expr("trunc(try_to_date(regexp_extract(file_name, '_([0-9]{8})[_.]', 1), 'yyyyMMdd'), 'month')")
    groups = defaultdict(list)
    for r in decoded.select(month.alias("month"), "purpose", "credit_amount").collect():
        groups["month", r.month, r.purpose].append(r.credit_amount)
        groups["year", r.month and r.month.replace(month=1), r.purpose].append(r.credit_amount)
    got = defaultdict(dict)
    for r in analysis.credit_amount_quantiles(spark, sf01).collect():
        held = groups[r.period_type, r.period, r.purpose]
        assert r.applicants == len(held) and r.credit_amount in held
        assert sum(a <= r.credit_amount for a in held) >= (r.quantile - 0.01) * len(held)
        assert sum(a < r.credit_amount for a in held) <= (r.quantile + 0.01) * len(held)
        got[r.period_type, r.period, r.purpose][r.quantile] = r.credit_amount
    assert set(got) == set(groups)
    assert all(list(dict(sorted(g.items())).values()) == sorted(g.values()) and len(g) == 5 for g in got.values())


def test_intervals_are_those_of_the_usual_formulas(spark, sf01):
    loans, scores = tables.loans(spark, sf01), tables.risk_scores(spark, sf01)
    rows = (loans.join(audits.latest_score_per_loan(scores), "loan_id").where("default_probability is not null")
            .select("risk_tier", (F.col("default_probability") * 10000).cast("int").alias("p"),
                    F.coalesce(F.col("loan_status") == "Charged Off", F.lit(False)).alias("bad")).toPandas())
    df = analysis.score_metric_intervals(spark, sf01)
    got = {(r.metric, r.segment): r for r in df.collect()}
    assert sorted(map(str, df.collect())) == sorted(map(str, analysis.score_metric_intervals(spark, sf01).collect()))
    expected = {("default_rate", tier): (g.bad.mean(), math.sqrt(g.bad.mean() * (1 - g.bad.mean()) / len(g)), len(g))
                for tier, g in rows.groupby("risk_tier")}
    bad, good = rows.p[rows.bad], rows.p[~rows.bad]
    share = lambda a, b: a.map({v: ((b < v).mean() + (b == v).mean() / 2) for v in a.unique()})
    above, below = share(bad, good), 1 - share(good, bad)
    expected["auc", None] = (above.mean(), math.sqrt(above.var() / len(bad) + below.var() / len(good)), len(rows))
    assert set(got) == set(expected)
    for key, (value, s, n) in expected.items():
        r = got[key]
        assert r.observations == n and r.value == pytest.approx(value)
        assert abs(r.lower - (value - 1.96 * s)) < 0.4 * s and abs(r.upper - (value + 1.96 * s)) < 0.4 * s


def test_combinations_equal_counting_all_subsets(spark):
    rng = random.Random(8)
    # Made-up applicants with three attributes; the others are unknown.
    rows = []
    for _ in range(400):
        r = dict.fromkeys(schemas.CODED_FIELDS)
        r |= {"housing": rng.choice(["own", "rent", None]), "purpose": rng.choice("abc"), "job": rng.choice(["x", "y"])}
        risk = 0.15 + 0.4 * (r["housing"] == "rent") * (r["job"] == "x")
        rows.append((*r.values(), rng.choice([None, *[int(rng.random() < risk)] * 9])))
    schema = ", ".join(f"{c} string" for c in schemas.CODED_FIELDS) + ", is_default int"
    known = [r for r in rows if r[-1] is not None]
    counts = defaultdict(lambda: [0, 0])
    for r in known:
        items = sorted(f"{c}={v}" for c, v in zip(schemas.CODED_FIELDS, r) if v is not None)
        for k in range(1, len(items) + 1):
            for s in subsets(items, k):
                counts[s][0] += 1
                counts[s][1] += r[-1]
    total, failed = len(known), sum(r[-1] for r in known)
    expected = {s: tuple(c) for s, c in counts.items() if 20 * c[0] >= total and 2 * c[1] * total >= 3 * c[0] * failed}
    applicants = spark.createDataFrame(rows, schema)
    got = combinations.risky_combinations(applicants).collect()
    assert {tuple(r.conditions): (r.applicants, r.defaults) for r in got} == expected and len(got) == len(expected) > 3
    assert all(r.lift == pytest.approx(r.defaults / r.applicants / (failed / total)) for r in got)
    assert combinations.risky_combinations(applicants.where("is_default = 0")).collect() == []


def test_combinations_are_counted_on_bits_not_on_rows(spark):
    # Made-up applicants: 130 fill more than two words of 64 bits, so the last word is padded.
    applicants = spark.range(130).select((F.col("id") % 2 == 0).cast("int").alias("is_default"),
                                         F.when(F.col("id") % 3 == 0, "rent").alias("housing"))
    bits = combinations._as_bits(applicants.coalesce(1), [("housing", "rent")])
    assert bits.count() == 1
    assert combinations._counted(bits, [(0,)], 1) == {(0,): (44, 22)}
