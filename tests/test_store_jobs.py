"""Refresh rules of the store jobs on small made-up inputs."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from riskloom import schemas
from riskloom.plans import refresh
from riskloom.sources.store import TableStore

LINE = "A11 6 A34 A43 1169 A65 A75 4 A93 A101 4 A121 67 A143 A152 2 A173 1 A192 A201 {t}"
T0 = dt.datetime(2024, 1, 2, 3, 0)


def _lines(spark, rows):
    return spark.createDataFrame(rows, schemas.APPLICANT_LINES)


def _book(spark):
    return spark.createDataFrame([("purpose", "A43", "radio/television"), ("housing", "A152", "own")],
                                 schemas.CODE_BOOK)


def _landed(spark):
    # Made-up landed lines: a repeated row, a bad line and an unknown target.
    return _lines(spark, [("b.txt", 2, LINE.format(t=2), T0), ("a.txt", 9, LINE.format(t=1), T0),
                          ("a.txt", 9, LINE.format(t=1), T0), ("a.txt", 3, "header line", T0),
                          ("b.txt", 1, LINE.format(t=3), T0)])


def _seed_scores(spark, store):
    scores = spark.createDataFrame([(1, Decimal("0.3"), "Medium", T0), (1, Decimal("0.3"), "Medium", T0),
                                    (7, Decimal("0.9"), "High", T0)], schemas.RISK_SCORES)
    store.overwrite("risk_scores", scores)


def test_reload_clears_scores_and_is_idempotent(spark, scratch):
    store = TableStore(spark, scratch)
    _seed_scores(spark, store)
    lines, book = _landed(spark), _book(spark)
    first = {r.table_name: r.rows for r in refresh.reload_loans(lines, book, store).collect()}
    loans1 = sorted(map(tuple, store.read("loans").collect()))
    second = {r.table_name: r.rows for r in refresh.reload_loans(lines, book, store).collect()}
    assert first == second == {"loans": 3, "risk_scores": 0}
    assert sorted(map(tuple, store.read("loans").collect())) == loans1
    ids = {(r.loan_id, r.member_id, r.loan_status) for r in store.read("loans").collect()}
    assert ids == {(1, 1, "Fully Paid"), (2, 2, None), (3, 3, "Charged Off")}
    assert store.count("quarantine") == 1


def test_replace_and_purge_scores(spark, scratch):
    store = TableStore(spark, scratch)
    refresh.load_applicants(_landed(spark), _book(spark), store)
    _seed_scores(spark, store)
    kept = refresh.purge_orphan_scores(store).collect()
    assert sorted(r.loan_id for r in kept) == [1, 1]
    counts = {r.table_name: r.rows for r in refresh.replace_risk_scores(store).collect()}
    assert counts == {"risk_scores": 1, "loans": 3}
    assert {r.table_name: r.rows for r in refresh.replace_risk_scores(store).collect()} == counts


def test_append_numbers_after_the_book_and_skips_loaded_lines(spark, scratch):
    store = TableStore(spark, scratch)
    refresh.load_applicants(_landed(spark), _book(spark), store)
    more = _lines(spark, [("c.txt", 1, LINE.format(t=1), T0), ("a.txt", 9, LINE.format(t=1), T0)])
    appended = refresh.append_applicants(more, _book(spark), store).collect()
    assert [(r.member_id, r.loan_id) for r in appended] == [(4, 4)]
    again = refresh.append_applicants(more, _book(spark), store).collect()
    assert again == [] and store.count("loans") == 4


def test_merge_is_order_and_replay_independent(spark, scratch):
    t1, t2 = T0, T0 + dt.timedelta(days=1)
    rows = [(1, Decimal("0.2"), "Low", t1), (1, Decimal("0.7"), "High", t2), (2, None, "High", t1),
            (2, Decimal("0.1"), "Low", t1), (3, Decimal("0.5"), "Medium", t2), (3, Decimal("0.5"), "High", t2)]
    updates = spark.createDataFrame(rows, schemas.RISK_SCORES)
    store = TableStore(spark, scratch)
    day2 = updates.where(F.col("scored_at") == F.lit(t2))
    refresh.merge_scores(store, day2)
    refresh.merge_scores(store, updates.where(F.col("scored_at") == F.lit(t1)))
    refresh.merge_scores(store, day2)
    got = {r.loan_id: (r.default_probability, r.risk_tier) for r in refresh.current_scores(store).collect()}
    assert got == {1: (Decimal("0.7000"), "High"), 2: (Decimal("0.1000"), "Low"),
                   3: (Decimal("0.5000"), "Medium")}


def test_a_table_survives_replacing_itself_and_failed_writes(spark, scratch):
    store = TableStore(spark, scratch)
    _seed_scores(spark, store)
    cached = store.read("risk_scores").persist()
    store.overwrite("risk_scores", cached.where("loan_id = 1"))
    assert store.count("risk_scores") == 2 and cached.count() == 3
    broken = store.read("risk_scores").withColumn("risk_tier", F.raise_error(F.lit("stopped")).cast("string"))
    with pytest.raises(Exception, match="stopped"):
        store.overwrite("risk_scores", broken)
    assert store.count("risk_scores") == 2
    store.overwrite("risk_scores", store.read("risk_scores").limit(1))
    assert store.count("risk_scores") == 1


def test_mended_lines_are_loaded_once_and_the_others_stay(spark, scratch):
    # Made-up faults: odd white space and number notation can be mended, the others not.
    good = LINE.format(t=1)
    faults = {1: good.replace(" ", "\u00a0", 1), 2: f" {good}\t ", 3: good.replace(" 1169 ", " １１69.00 "),
              4: good.replace(" 1169 ", " 1,169 "), 5: good.replace(" 1169 ", " 1169.50 "), 6: good + " 7",
              7: good.replace("A43 1169", "A43"), 8: "", 9: good.replace(" 1169 ", " 1169. "),
              10: good.replace(" 6 A34", "  6\u2003A34"), 11: good.replace(" 1169 ", " 1169.0.0 ")}
    store, book = TableStore(spark, scratch), _book(spark)
    refresh.load_applicants(_landed(spark), book, store)
    before = store.read("loans").collect()
    bad = _lines(spark, [("m.txt", n, line, T0) for n, line in faults.items()])
    refresh.append_quarantine(bad, store)
    held = store.read("quarantine").persist()
    got = {r.line_no: r for r in refresh.mend_quarantine(book, store).where("file_name = 'm.txt'").collect()}
    assert set(got) == set(faults)
    assert {n: r.mended_line for n, r in got.items() if r.mended_line} == dict.fromkeys((1, 2, 3, 10), good)
    assert sorted(r.loan_id for r in got.values() if r.loan_id) == [4, 5, 6, 7]
    assert all((r.loan_id is None) == (r.mended_line is None) for r in got.values())
    assert store.count("quarantine") == held.count() - 4
    store.overwrite("quarantine", held)  # as if stopped before the quarantine was rewritten
    again = {r.line_no: r for r in refresh.mend_quarantine(book, store).where("file_name = 'm.txt'").collect()}
    assert again == got and store.count("loans") == len(before) + 4
    assert set(before) <= set(store.read("loans").collect())
