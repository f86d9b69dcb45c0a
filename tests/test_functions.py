"""Column builders and line rules on small hand-built rows."""

import datetime as dt
from decimal import Decimal

import numpy as np

from pyspark.sql import functions as F

from riskloom.functions import columns as C
from riskloom.operators import intake


def _one(spark, expr, rows, schema):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr).collect()]


def test_rate_rounds_half_away_from_zero_exactly(spark):
    rows = [(1, 32), (201, 20000), (1, 8), (0, 5), (3, 0), (None, 4), (2, 3)]
    got = _one(spark, C.rate_pct("d", "n"), rows, "d long, n long")
    assert got == [Decimal("3.13"), Decimal("1.01"), Decimal("12.50"), Decimal("0.00"), None, None,
                   Decimal("66.67")]


def test_rounded_ratio_keeps_eight_places(spark):
    got = _one(spark, C.mean_points_pct("s", "n", 8, 13), [(2881197, 10000), (1, 3)],
               "s long, n long")
    assert got == [Decimal("2.88119700"), Decimal("0.00333333")]


def test_mean_amount_half_up_six_places(spark):
    got = _one(spark, C.mean_amount("c", "n"), [(100, 3), (200, 3), (-100, 3)], "c long, n long")
    assert got == [Decimal("0.333333"), Decimal("0.666667"), Decimal("-0.333333")]


def test_tiers_come_from_unrounded_probability(spark):
    rows = [(0.2499,), (0.25,), (0.4999,), (0.5,), (float("nan"),), (None,), (0.24996,)]
    df = spark.createDataFrame(rows, "p double")
    got = df.select(C.risk_tier("p").alias("t"), C.round_probability("p").alias("r")).collect()
    assert [r.t for r in got] == ["Low", "Medium", "Medium", "High", "High", "High", "Low"]
    assert got[6].r == Decimal("0.2500")
    assert got[4].r is None and got[5].r is None


def test_round_probability_is_half_to_even(spark):
    values = [k / 20000 for k in range(0, 20001, 7)]
    df = spark.createDataFrame([(v,) for v in values], "p double")
    got = [r[0] for r in df.select(C.round_probability("p")).collect()]
    for v, g in zip(values, got):
        assert g == Decimal(int(np.rint(v * 10000))) / 10000


def test_default_flag_is_exact(spark):
    rows = [("Charged Off",), ("charged off",), ("Charged Off ",), (None,), ("Charged Off",)]
    assert _one(spark, C.default_flag("s"), rows, "s string") == [1, 0, 0, 0, 0]


def test_business_date_and_delay(spark):
    rows = [("intake/online/apps_20240323_0000_0039.txt", dt.datetime(2024, 3, 24, 23, 59)),
            ("intake/backfill/applicants_backfill_20231231.txt", dt.datetime(2024, 1, 2, 3, 0)),
            ("x/apps_123456789_20240101.txt", dt.datetime(2024, 1, 1, 0, 0)),
            ("x/apps_20240230.txt", dt.datetime(2024, 3, 1)),
            ("20240101/noday.txt", dt.datetime(2024, 3, 1))]
    df = spark.createDataFrame(rows, "f string, t timestamp")
    got = df.select(C.business_date("f").alias("d"),
                    F.datediff(C.utc_date("t"), C.business_date("f")).alias("late")).collect()
    assert [r.d for r in got] == [dt.date(2024, 3, 23), dt.date(2023, 12, 31), dt.date(2024, 1, 1),
                                  None, None]
    assert [r.late for r in got] == [1, 2, 0, None, None]


GOOD = "A11 6 A34 A43 1169 A65 A75 4 A93 A101 4 A121 67 A143 A152 2 A173 1 A192 A201 1"


def test_line_rules(spark):
    # Deliberately malformed lines, made up for this test.
    rows = [(GOOD,), (GOOD.replace(" 1169 ", " 1,169 "),), (GOOD.replace(" 1169 ", " 1169.00 "),),
            (GOOD.replace(" 4 A93", "  A93"),), (GOOD.replace(" 4 A93", " A93"),), (GOOD + " ",),
            ("",), (GOOD.replace(" ", "\u00a0", 1),), (GOOD.replace(" 67 ", " \uff16\uff17 "),),
            (GOOD + " " + "x" * 5000,), (GOOD.replace(" 1169 ", " 1234567890 "),),
            (GOOD[:-1] + "9",)]
    df = spark.createDataFrame(rows, "line string")
    got = [r[0] for r in df.select(intake.invalid_reason("line")).collect()]
    assert got == [None, "not_integer", "not_integer", "not_integer", "field_count", "field_count",
                   "field_count", "field_count", "not_integer", "field_count", "not_integer", None]


def test_decoding_is_exact_and_nulls_unknown_codes(spark):
    book = spark.createDataFrame(
        [("purpose", "A41", "car (used)"), ("purpose", "A410", "others"),
         ("personal_status", "A95", "female: single")], "attribute string, code string, label string")
    parsed = spark.createDataFrame([("A41", "A95"), ("A410", "A91"), ("A47", None), ("a41", "A95")],
                                   "purpose string, personal_status string")
    got = intake.decode_codes(parsed, book, ["purpose", "personal_status"]).collect()
    assert sorted(((r.purpose, r.personal_status) for r in got), key=str) == sorted([
        ("car (used)", "female: single"), ("others", None), (None, None), (None, "female: single")], key=str)


def test_decoding_keeps_every_row(spark):
    book = spark.createDataFrame([("purpose", "A41", "car (used)"), ("purpose", "A410", "others")],
                                 "attribute string, code string, label string")
    parsed = spark.createDataFrame([("A41",), ("A47",), ("A410",)], "purpose string")
    got = sorted((r.purpose or "") for r in intake.decode_codes(parsed, book, ["purpose"]).collect())
    assert got == ["", "car (used)", "others"]
