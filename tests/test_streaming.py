"""Streaming jobs: results equal the batch definitions, and a restart neither loses
nor repeats rows."""

import datetime as dt
import os
from decimal import Decimal

from riskloom import schemas
from riskloom.operators import kpis
from riskloom.sources.store import TableStore
from riskloom.streaming import intake as SI
from riskloom.streaming import scores as SS

LINE = "A11 6 A34 A43 1169 A65 A75 4 A93 A101 4 A121 67 A143 A152 2 A173 1 A192 A201 {t}"
T0 = dt.datetime(2024, 1, 2, 3, 0)


def _land(spark, rows, folder, schema=schemas.APPLICANT_LINES):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)


def _run(queries):
    for q in queries if isinstance(queries, list) else [queries]:
        q.awaitTermination()
        assert q.exception() is None


def test_ingest_stream_survives_restart(spark, scratch):
    landing = os.path.join(scratch, "landing")
    store = TableStore(spark, os.path.join(scratch, "store"))
    ckpt = os.path.join(scratch, "ckpt")
    book = spark.createDataFrame([("purpose", "A43", "radio/television")], schemas.CODE_BOOK)
    # Made-up landed files; the second repeats a line of the first and adds a bad one.
    _land(spark, [("x/apps_20240101_1.txt", 1, LINE.format(t=1), T0),
                  ("x/apps_20240101_1.txt", 2, LINE.format(t=2), T0)], landing)
    _run(SI.start_ingest(spark, landing, book, store, ckpt))
    _land(spark, [("x/apps_20240101_1.txt", 2, LINE.format(t=2), T0),
                  ("x/apps_20240102_1.txt", 1, "junk", T0),
                  ("x/apps_20240102_1.txt", 2, LINE.format(t=3), T0)], landing)
    _run(SI.start_ingest(spark, landing, book, store, ckpt))
    _run(SI.start_ingest(spark, landing, book, store, ckpt))
    rows = SI.landed_loans(store).collect()
    assert sorted((r.file_name, r.line_no) for r in rows) == [
        ("x/apps_20240101_1.txt", 1), ("x/apps_20240101_1.txt", 2), ("x/apps_20240102_1.txt", 2)]
    assert sorted(r.member_id for r in rows) == [1, 2, 3]
    assert {r.purpose for r in rows} == {"radio/television"}
    assert store.count("quarantine") == 1


def test_intake_counts_stream(spark, scratch):
    landing = os.path.join(scratch, "landing")
    store = TableStore(spark, os.path.join(scratch, "store"))
    ckpt = os.path.join(scratch, "ckpt")
    _land(spark, [("x/apps_20240101_1.txt", 1, LINE.format(t=2), T0),
                  ("x/apps_20240101_1.txt", 1, LINE.format(t=2), T0)], landing)
    _run(SI.start_intake_counts(spark, landing, store, ckpt))
    _land(spark, [("x/apps_20240101_1.txt", 1, LINE.format(t=2), T0),
                  ("x/apps_20240101_2.txt", 1, LINE.format(t=1), T0),
                  ("x/late.txt", 1, "junk", T0)], landing)
    _run(SI.start_intake_counts(spark, landing, store, ckpt))
    got = {r.business_date: tuple(r)[1:] for r in SI.intake_counts(store).collect()}
    assert got == {dt.date(2024, 1, 1): (4, 2, 2, 1), None: (1, 1, 0, 0)}


def test_tier_summary_stream_equals_batch_view(spark, scratch):
    landing = os.path.join(scratch, "landing")
    store = TableStore(spark, os.path.join(scratch, "store"))
    ckpt = os.path.join(scratch, "ckpt")
    loans = spark.createDataFrame(
        [(1, Decimal("100.00"), "Charged Off"), (2, Decimal("40.00"), "Fully Paid"), (3, None, None)],
        "loan_id long, loan_amount decimal(12,2), loan_status string")
    batches = [[(1, Decimal("0.3"), "Medium", T0), (2, Decimal("0.1"), "Low", T0)],
               [(1, Decimal("0.6"), "High", T0), (1, Decimal("0.6"), "High", T0), (9, None, "High", T0)],
               [(3, None, "High", T0)]]
    every = []
    for i, b in enumerate(batches):
        every += b
        _land(spark, b, landing, schemas.RISK_SCORES)
        _run(SS.start_tier_summary(spark, landing, loans, store, ckpt))
    streamed = sorted(map(tuple, SS.tier_summary(store).collect()))
    batch = sorted(map(tuple, kpis.risk_tier_summary(
        loans, spark.createDataFrame(every, schemas.RISK_SCORES)).collect()))
    assert streamed == batch


def test_lines_that_land_late_or_again_count_once(spark, scratch):
    landing, ckpt = os.path.join(scratch, "landing"), os.path.join(scratch, "ckpt")
    store = TableStore(spark, os.path.join(scratch, "store"))
    book = spark.createDataFrame([("purpose", "A43", "radio/television")], schemas.CODE_BOOK)
    # Made-up files that land on days 0, 10, 11 and 1, then a line of the first again.
    for day in (0, 10, 11, 1, 0):
        name, at = f"x/apps_202401{day + 1:02}_1.txt", T0 + dt.timedelta(days=day)
        _land(spark, [(name, 1, LINE.format(t=2), at), (name, 2, "junk", at)], landing)
        _run(SI.start_ingest(spark, landing, book, store, ckpt))
        _run(SI.start_intake_counts(spark, landing, store, ckpt + "-counts"))
    days = [1, 2, 11, 12]
    assert sorted(r.file_name for r in SI.landed_loans(store).collect()) == [f"x/apps_202401{d:02}_1.txt" for d in days]
    assert sorted(r.loan_id for r in store.read("loans").collect()) == [1, 2, 3, 4]
    assert store.count("quarantine") == 4
    got = {r.business_date.day: tuple(r)[1:] for r in SI.intake_counts(store).collect()}
    assert got == {1: (4, 2, 1, 1), 2: (2, 2, 1, 1), 11: (2, 2, 1, 1), 12: (2, 2, 1, 1)}


def test_small_files_share_a_batch(spark, scratch):
    landing = os.path.join(scratch, "landing")
    store = TableStore(spark, os.path.join(scratch, "store"))
    for n in range(1, 5):  # made-up landed files
        _land(spark, [(f"x/apps_2024010{n}_1.txt", 1, LINE.format(t=2), T0)], landing)
    query = SI.start_intake_counts(spark, landing, store, os.path.join(scratch, "ckpt"))
    _run(query)
    assert [p["numInputRows"] > 0 for p in query.recentProgress].count(True) == 1
    assert sorted(r.business_date.day for r in SI.intake_counts(store).collect()) == [1, 2, 3, 4]


def test_a_batch_looks_for_its_new_lines_once(spark, scratch, monkeypatch):
    # Made-up lines; the second one landed twice.
    at = dt.datetime(2024, 1, 2)
    batch = spark.createDataFrame([("intake/a/apps_20240101_p_1.txt", n, "x", at) for n in (1, 2, 2)], schemas.APPLICANT_LINES)
    store, plans = TableStore(spark, scratch), {}
    append = store.append

    def watched(name, df):
        plans[name] = df._jdf.queryExecution().optimizedPlan().toString()
        append(name, df)

    monkeypatch.setattr(store, "append", watched)
    SI.count_batch(batch, 0, store)
    assert all("InMemoryRelation" in plan for plan in plans.values()) and len(plans) == 2
    assert [tuple(r)[1:] for r in SI.intake_counts(store).collect()] == [(3, 2, 0, 0)]
