"""Compare a Spark result with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb

TABLES = ["applicant_lines", "code_book", "loans", "risk_scores"]


def duckdb_rows(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v)
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("f", round(v, 9))
    if isinstance(v, Decimal):
        return ("d", v.normalize() if v == v else v)
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("i", v)
    return ("v", v)


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def compare(spark_rows: list, duck_rows: list, ordered: bool = False,
            float_tol: float = 1e-9) -> list[str]:
    """Differences between two row lists (empty when they match)."""
    a = [tuple(_norm(x) for x in r) for r in spark_rows]
    b = [tuple(_norm(x) for x in r) for r in duck_rows]
    if not ordered:
        a, b = sorted(a, key=_key), sorted(b, key=_key)
    problems = []
    if len(a) != len(b):
        problems.append(f"row counts differ: spark {len(a)} vs duckdb {len(b)}")
    for i, (x, y) in enumerate(zip(a, b)):
        if len(x) != len(y):
            problems.append(f"row {i}: widths differ")
            continue
        for j, (u, v) in enumerate(zip(x, y)):
            if u == v:
                continue
            if u[0] == "f" and v[0] == "f" and abs(u[1] - v[1]) <= float_tol * max(1.0, abs(v[1])):
                continue
            if u[0] in ("i", "d", "f") and v[0] in ("i", "d", "f"):
                if abs(Decimal(str(u[1])) - Decimal(str(v[1]))) <= Decimal(str(float_tol)):
                    continue
            problems.append(f"row {i} col {j}: spark {u} vs duckdb {v}")
        if len(problems) > 10:
            break
    return problems
