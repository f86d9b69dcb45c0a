"""Reports stay exact when one loan holds a third of all score rows."""

import datetime as dt
import os
import random
from decimal import Decimal

import pytest

from oracle import compare, duckdb_rows
from riskloom import schemas
from riskloom.plans import report_sql, reports

HOT = ["portfolio_overview", "risk_tier_summary", "default_by_purpose", "ranked_segments",
       "tier_share", "stored_score_auc", "latest_score_per_loan", "tier_migration",
       "current_risk_tier_summary", "top_risky_per_purpose", "score_coverage_audit"]


@pytest.fixture(scope="module")
def skewed_root(spark, tmp_path_factory):
    # Made-up loan book: loan 7 carries a third of all score rows across many runs.
    rng = random.Random(17)
    root = str(tmp_path_factory.mktemp("skewed"))
    loans = []
    for i in range(1, 3001):
        loans.append((i, i, Decimal(rng.randint(250, 15000)), None, "24 months", None, 2, "< 0 DM",
                      "existing paid duly", "1-4 years", rng.choice(["own", "rent"]), None, "yes", None,
                      rng.choice(["Charged Off", "Fully Paid", "Fully Paid", None]),
                      rng.choice(["car (new)", "education", None]), None, None, 1, 1, None, None))
    t0 = dt.datetime(2026, 1, 5, 2, 0)
    scores = []
    for i in range(1, 3001):
        p = Decimal(rng.randint(0, 10000)) / 10000
        scores.append((i, p, "Low" if p < Decimal("0.25") else "Medium" if p < Decimal("0.5") else "High", t0))
    for k in range(1500):
        p = Decimal(rng.randint(0, 10000)) / 10000
        scores.append((7, p, rng.choice(["Low", "Medium", "High"]), t0 + dt.timedelta(minutes=k % 40)))
    spark.createDataFrame(loans, schemas.LOANS).repartition(4).write.parquet(
        os.path.join(root, "loans.parquet"))
    spark.createDataFrame(scores, schemas.RISK_SCORES).repartition(6).write.parquet(
        os.path.join(root, "risk_scores.parquet"))
    return root


@pytest.mark.parametrize("name", HOT)
def test_hot_loan(spark, skewed_root, name):
    df = getattr(reports, name)(spark, skewed_root)
    cols, expected = duckdb_rows(skewed_root, report_sql.REPORT_SQL[name])
    assert df.columns == cols
    assert compare(df.collect(), expected) == []
