"""Applicant drift against shares computed by hand."""

import datetime as dt
from decimal import Decimal
from math import log

import pytest

from riskloom import schemas
from riskloom.operators.drift import applicant_drift_by_month

# Made-up landed line; purpose and amount vary.
LINE = "A11 6 A34 {purpose} {amount} A65 A75 4 A93 A101 4 A121 67 A143 A152 2 A173 1 A192 A201 1"
T0 = dt.datetime(2024, 1, 2)


def _inputs(spark):
    landed = [("x/apps_20240105_p_1.txt", 1, "A43", 1500), ("x/apps_20240105_p_1.txt", 1, "A43", 1500),
              ("x/apps_20240120_p_1.txt", 1, "A99", 12000), ("undated.txt", 1, "A43", 99000)]
    lines = spark.createDataFrame([(f, n, LINE.format(purpose=p, amount=a), T0) for f, n, p, a in landed],
                                  schemas.APPLICANT_LINES)
    book = spark.createDataFrame([("purpose", "A43", "radio/television")], schemas.CODE_BOOK)
    loan = dict.fromkeys(schemas.LOAN_COLUMNS)
    held = [("radio/television", 1999), ("radio/television", 10000), ("education", None), ("education", 10)]
    loans = [tuple({**loan, "loan_id": i, "member_id": i, "purpose": p, "loan_amount": a and Decimal(a)}.values())
             for i, (p, a) in enumerate(held)]
    return lines, book, spark.createDataFrame(loans, schemas.LOANS)


def test_shares_by_hand(spark):
    got = {(r.month, r.feature): r for r in applicant_drift_by_month(*_inputs(spark)).collect()}
    assert {m for m, _ in got} == {dt.date(2024, 1, 1), None} and len(got) == 16
    january = lambda feature: got[dt.date(2024, 1, 1), feature]
    psi = lambda pairs: sum((a - b) * log(a / b) for a, b in pairs)
    least = 0.0001
    assert january("purpose").applicants == 2 and got[None, "purpose"].applicants == 1
    # Values: radio/television, NULL (an unknown code), education.
    assert january("purpose").psi == pytest.approx(psi([(.5, .5), (.5, least), (least, .5)]))
    # Bands 1, 10 and above, NULL, 0.
    assert january("loan_amount").psi == pytest.approx(psi([(.5, .25), (.5, .25), (least, .25), (least, .25)]))


def test_no_loans_give_no_index(spark):
    lines, book, loans = _inputs(spark)
    rows = applicant_drift_by_month(lines, book, loans.limit(0)).collect()
    assert len(rows) == 16 and {r.psi for r in rows} == {None}
