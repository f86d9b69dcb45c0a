"""Published scores, permanent views, running KPIs, score history and calibration."""

import datetime as dt
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from oracle import compare, duckdb_rows
from riskloom import schemas
from riskloom.operators import history, kpi_changes, kpis, recalibration
from riskloom.plans import publishing, report_sql
from riskloom.sources import tables
from riskloom.sources.store import TableStore

T0 = dt.datetime(2024, 1, 2, 3, 0)


@pytest.fixture
def store(spark, sf001, scratch):
    made = TableStore(spark, scratch)
    made.overwrite("loans", tables.loans(spark, sf001))
    made.overwrite("risk_scores", tables.risk_scores(spark, sf001))
    return made


def rows(df):
    return sorted(map(str, df.collect()))


def test_published_scores_and_views_follow_the_tables(spark, sf001, store):
    first = rows(publishing.publish_scores(store))
    _, expected = duckdb_rows(sf001, report_sql.SCORE_VERDICTS)
    assert compare(publishing.publish_scores(store).collect(), expected) == [] and len(first) == len(expected)
    published = store.read(publishing.PUBLISHED, schemas.RISK_SCORES)
    assert published.count() == published.select("loan_id").distinct().count()

    def views_are_current():
        loans, scores = store.read("loans"), store.read(publishing.PUBLISHED, schemas.RISK_SCORES)
        for name, build in kpis.VIEWS.items():
            view, frame = spark.table(store.view(name)), build(loans, scores)
            assert [(f.name, f.dataType) for f in view.schema] == [(f.name, f.dataType) for f in frame.schema]
            assert rows(view) == rows(frame)

    views_are_current()
    store.overwrite("loans", store.read("loans").where("loan_id % 3 = 0").withColumn("loan_amount", F.lit(None).cast("decimal(12,2)")))
    views_are_current()
    store.overwrite(publishing.PUBLISHED, published.limit(0))
    views_are_current()


def test_loans_and_scores_join_without_a_shuffle(spark, store):
    loans, scores = store.read("loans"), store.read("risk_scores")
    setting = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "-1")
    try:
        detail = kpis.applicant_detail(loans, scores)
        assert "Exchange" not in detail._jdf.queryExecution().executedPlan().toString()
        shuffled = kpis.applicant_detail(loans.repartition(3), scores.repartition(3))
        assert rows(detail) == rows(shuffled)
    finally:
        spark.conf.set(setting, before)


def test_running_kpis_equal_a_full_computation(spark, sf001, scratch):
    loans, scores, store = tables.loans(spark, sf001), tables.risk_scores(spark, sf001), TableStore(spark, scratch)
    part = lambda column, k: F.pmod(F.xxhash64(column), F.lit(3)) == k
    batches = [(loans.where(part("loan_id", k)), scores.where(part("scored_at", k))) for k in range(3)]
    for k, batch in enumerate(batches):
        publishing.refresh_kpis(store, k, *batch)
    _, expected = duckdb_rows(sf001, report_sql.RUNNING_KPIS)
    assert compare(publishing.running_kpis(store).collect(), expected) == []
    earlier = rows(publishing.running_kpis(store, 1))
    publishing.refresh_kpis(store, 2, *batches[2])  # the same batch again, as after a stop
    assert compare(publishing.running_kpis(store).collect(), expected) == []
    assert rows(publishing.running_kpis(store, 1)) == earlier != rows(publishing.running_kpis(store))


def test_a_batch_of_changes_reads_held_loans_few_times(spark):
    made = lambda low, high: spark.range(low, high).select(
        F.col("id").alias("member_id"), F.col("id").alias("loan_id"), F.lit(Decimal("5.00")).cast("decimal(12,2)").alias("loan_amount"),
        *[F.lit("x").alias(c) for c in ("loan_status", "purpose", "employment_length")])
    scores = spark.createDataFrame([(7, Decimal("0.1"), "Low", T0)], schemas.RISK_SCORES)
    change = kpi_changes.kpi_change(made(7, 10), scores.limit(0), made(20, 22), scores)
    assert change._jdf.queryExecution().optimizedPlan().toString().count("Range (7, 10") <= 3
    assert {(r.segment_type, r.total_loans, r.cents) for r in change.collect()} == {
        (kind, 1, 500) for kind in ("portfolio", "risk_tier", "purpose", "employment_length")}


def test_any_past_date_can_be_asked_for(spark):
    loans = spark.createDataFrame([(1, Decimal(100), "Charged Off"), (2, None, "Fully Paid")],
                                  "loan_id long, loan_amount decimal(12,2), loan_status string")
    at = lambda day, hour=0: dt.datetime(2024, 1, day, hour)
    scores = spark.createDataFrame(
        [(1, Decimal("0.1"), "Low", at(2)), (1, Decimal("0.6"), "High", at(5, 3)), (1, Decimal("0.3"), "Medium", at(5, 9)),
         (2, Decimal("0.2"), "Low", at(3)), (2, None, "High", at(3)), (9, Decimal("0.9"), "High", at(4))], schemas.RISK_SCORES)
    periods = history.score_periods(loans, scores)
    on = lambda day: {(r.risk_tier, r.total_loans, r.total_exposure) for r in history.tiers_on(loans, periods, day).collect()}
    assert on("2024-01-01") == set()
    assert on("2024-01-02") == {("Low", 1, Decimal(100))}
    assert on("2024-01-04") == {("Low", 2, Decimal(100))}
    assert on("2030-01-01") == {("Low", 1, None), ("Medium", 1, Decimal(100))}
    got = {}
    for r in history.tiers_over_time(loans, periods).collect():
        got.setdefault(str(r.as_of), set()).add((r.risk_tier, r.total_loans, r.total_exposure))
    assert got == {day: on(day) for day in ("2024-01-02", "2024-01-03", "2024-01-05")}


def plain_isotonic(points):
    """Pools neighbours whose means fall: ``points`` are (x, mean, weight) in order of x."""
    pools = []
    for x, y, w in points:
        pools.append([[x], y, w])
        while len(pools) > 1 and pools[-2][1] >= pools[-1][1]:
            xs, y2, w2 = pools.pop()
            pools[-1] = [pools[-1][0] + xs, (pools[-1][1] * pools[-1][2] + y2 * w2) / (pools[-1][2] + w2), pools[-1][2] + w2]
    return {x: y for xs, y, _ in pools for x in xs}


def test_calibration_is_the_closest_rising_function(spark):
    rng = random.Random(3)
    book = [(i, rng.randrange(40) * 250) for i in range(600)]
    book = [(i, p, "Charged Off" if rng.random() < p / 12000 else "Fully Paid") for i, p in book]
    loans = spark.createDataFrame([(i, s) for i, _, s in book], "loan_id long, loan_status string")
    scores = spark.createDataFrame([(i, Decimal(p).scaleb(-4), "Low", T0) for i, p, _ in book] + [(7, None, "High", T0)],
                                   schemas.RISK_SCORES)
    model = recalibration.fit_calibration(loans, scores)
    by_score = {}
    for _, p, status in book:
        by_score.setdefault(p / 10000, []).append(status == "Charged Off")
    expected = plain_isotonic([(x, sum(v) / len(v), len(v)) for x, v in sorted(by_score.items())])
    for r in recalibration.calibrate(scores, model).collect():
        if r.default_probability is None:
            assert r.calibrated_probability is None and r.calibrated_tier == "High"
        else:
            assert r.calibrated_probability == pytest.approx(expected[float(r.default_probability)], abs=1e-9)
    with pytest.raises(ValueError, match="no observations"):
        recalibration.fit_calibration(loans.limit(0), scores)


def test_recalibrated_scores_come_closer_on_other_loans(spark, sf01, scratch):
    scored = publishing.recalibrate_scores(spark, sf01, scratch)
    assert scored.count() == tables.risk_scores(spark, sf01).count()
    error = TableStore(spark, scratch).read("calibration_error", "stored_error double, calibrated_error double").first()
    assert 0 < error.calibrated_error < error.stored_error


def test_scores_of_a_large_book_are_judged_in_more_tasks_than_buckets(store, monkeypatch):
    monkeypatch.setattr(publishing, "ROWS_PER_TASK", 50)
    scores, loans = store.read("risk_scores"), store.read("loans")
    judged = publishing.judged_scores(scores, loans)
    assert judged.rdd.getNumPartitions() >= (scores.count() + loans.count()) // 50 > store.buckets
