"""The nightly chain on made-up landed lines: ingest, score, views."""

import datetime as dt
import os
import random

from riskloom import schemas
from riskloom.plans import refresh
from riskloom.sources.store import TableStore

CODES = {
    "checking_status": ["A11", "A12", "A13", "A14"], "credit_history": ["A30", "A32", "A34"],
    "purpose": ["A40", "A43", "A46", "A47"], "savings_account": ["A61", "A65"],
    "employment_since": ["A72", "A73", "A75"], "personal_status": ["A93"], "other_debtors": ["A101"],
    "property": ["A121"], "other_installments": ["A143"], "housing": ["A151", "A152", "A153"],
    "job": ["A173"], "telephone": ["A191"], "foreign_worker": ["A201"],
}


def test_nightly_chain(spark, scratch):
    # Made-up intake: risk rises with the checking status code and the amount.
    rng = random.Random(23)
    landed = dt.datetime(2024, 5, 2, 6, 0)
    rows = []
    for i in range(1, 1601):
        f = {k: rng.choice(v) for k, v in CODES.items()}
        amount = rng.randint(250, 12000)
        risk = {"A11": 0.55, "A12": 0.35, "A13": 0.2, "A14": 0.1}[f["checking_status"]] + amount / 40000
        target = 2 if rng.random() < risk else 1
        line = " ".join([f["checking_status"], "24", f["credit_history"], f["purpose"], str(amount),
                         f["savings_account"], f["employment_since"], "3", f["personal_status"],
                         f["other_debtors"], "2", f["property"], "35", f["other_installments"],
                         f["housing"], "1", f["job"], "1", f["telephone"], f["foreign_worker"], str(target)])
        rows.append((f"intake/branch/apps_20240501_{i % 4}.txt", i, line, landed))
    rows.append(("intake/branch/apps_20240501_0.txt", 99999, "header", landed))
    root = os.path.join(scratch, "in")
    spark.createDataFrame(rows, schemas.APPLICANT_LINES).write.parquet(
        os.path.join(root, "applicant_lines.parquet"))
    book = [(k, c, f"{k}:{c}") for k, v in CODES.items() for c in v if c != "A47"]
    spark.createDataFrame(book, schemas.CODE_BOOK).write.parquet(os.path.join(root, "code_book.parquet"))

    store_root = os.path.join(scratch, "store")
    counts = {r.view_name: r.row_count
              for r in refresh.end_to_end_refresh(spark, root, store_root, trees=10).collect()}
    assert counts["vw_portfolio_overview"] == 1
    assert counts["vw_applicant_detail"] == 1600
    assert counts["vw_risk_tier_summary"] >= 2
    store = TableStore(spark, store_root)
    assert store.count("loans") == 1600 and store.count("risk_scores") == 1600
    assert store.count("quarantine") == 1
