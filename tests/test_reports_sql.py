"""Every read-only report equals its DuckDB statement on the shared tables."""

import os

import pytest

from oracle import compare, duckdb_rows
from riskloom.plans import (intake, intake_sql, modeling, modeling_sql, publishing, refresh, refresh_sql,
                            report_sql, reports)

ORDERED = {"tier_distribution", "score_calibration_check"}
CASES = sorted({**report_sql.REPORT_SQL, **intake_sql.INTAKE_SQL, **modeling_sql.MODELING_SQL,
                **refresh_sql.REFRESH_SQL}.items())


def _plan(name):
    for module in (reports, intake, modeling, refresh, publishing):
        if hasattr(module, name):
            return getattr(module, name)
    raise KeyError(name)


@pytest.mark.parametrize("name,sql", CASES, ids=[n for n, _ in CASES])
def test_matches_sql_on_sf0001(spark, sf001, name, sql):
    df = _plan(name)(spark, sf001)
    cols, expected = duckdb_rows(sf001, sql)
    assert df.columns == cols
    assert compare(df.collect(), expected, ordered=name in ORDERED) == []


ODD_CASES = CASES


@pytest.mark.parametrize("name,sql", ODD_CASES, ids=[n for n, _ in ODD_CASES])
def test_matches_sql_on_odd_rows(spark, data_dir, name, sql):
    root = os.path.join(data_dir, "odd")
    df = _plan(name)(spark, root)
    cols, expected = duckdb_rows(root, sql)
    assert df.columns == cols
    assert compare(df.collect(), expected, ordered=name in ORDERED) == []
