"""DuckDB SQL stating the deterministic model inputs, used to test them.

Queries run over ``loans`` and ``risk_scores`` registered as views under their names.
"""

from __future__ import annotations

_CATEGORICAL = ["grade", "sub_grade", "employment_length", "home_ownership", "purpose"]

LABEL_ENCODING = """
WITH v AS (""" + "\nUNION\n".join(
    f"SELECT '{f}' AS feature, coalesce({f}, 'None') AS value FROM loans" for f in _CATEGORICAL) + """)
SELECT feature, value, CAST(row_number() OVER (PARTITION BY feature ORDER BY value) - 1 AS INTEGER) AS index
FROM v
"""

FEATURE_MATRIX = f"""
WITH enc AS ({LABEL_ENCODING})
SELECT l.loan_id, """ + ", ".join(
    f"CAST(e{i}.index AS DOUBLE) AS {f}" for i, f in enumerate(_CATEGORICAL)) + """,
       CAST(l.installment AS DOUBLE) AS installment, CAST(l.open_accounts AS DOUBLE) AS open_accounts,
       CAST(l.loan_amount AS DOUBLE) AS loan_amount,
       CASE WHEN l.loan_status = 'Charged Off' THEN 1 ELSE 0 END AS is_default
FROM loans l """ + " ".join(
    f"JOIN enc e{i} ON e{i}.feature = '{f}' AND e{i}.value = coalesce(l.{f}, 'None')"
    for i, f in enumerate(_CATEGORICAL)) + """
WHERE l.installment IS NOT NULL AND l.open_accounts IS NOT NULL AND l.loan_amount IS NOT NULL
"""

STRATIFIED_SPLIT = f"""
WITH m AS ({FEATURE_MATRIX}),
 c AS (SELECT is_default, count(*) AS k FROM m GROUP BY is_default),
 t AS (SELECT sum(k) AS n, (sum(k) + 4) // 5 AS t FROM c),
 q AS (SELECT c.is_default, c.k, (t.t * c.k) // t.n AS base, (t.t * c.k) % t.n AS rem, t.t, t.n FROM c, t),
 r AS (SELECT *, row_number() OVER (ORDER BY rem DESC, k DESC, is_default) AS pick,
              t - sum(base) OVER () AS leftover FROM q),
 quota AS (SELECT is_default, base + CASE WHEN pick <= leftover THEN 1 ELSE 0 END AS quota FROM r),
 ranked AS (SELECT m.loan_id, m.is_default,
                   row_number() OVER (PARTITION BY m.is_default ORDER BY md5('42:' || m.loan_id), m.loan_id) AS rn
            FROM m)
SELECT ranked.loan_id, ranked.is_default, ranked.rn <= quota.quota AS in_test
FROM ranked JOIN quota ON ranked.is_default = quota.is_default
"""

HOLDOUT_TIER_DEFAULT_RATES = f"""
WITH s AS ({STRATIFIED_SPLIT})
SELECT r.risk_tier, CAST(count(*) AS BIGINT) AS total_loans,
       CAST(sum(CASE WHEN l.loan_status = 'Charged Off' THEN 1 ELSE 0 END) AS BIGINT) AS total_defaults,
       CAST(CAST((20000 * sum(CASE WHEN l.loan_status = 'Charged Off' THEN 1 ELSE 0 END) + count(*))
            // (2 * count(*)) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(5,2)) AS default_rate_pct
FROM s JOIN loans l ON l.loan_id = s.loan_id JOIN risk_scores r ON r.loan_id = s.loan_id
WHERE s.in_test
GROUP BY r.risk_tier
"""

MODELING_SQL = {
    "label_encode_features": LABEL_ENCODING,
    "build_feature_matrix": FEATURE_MATRIX,
    "stratified_split": STRATIFIED_SPLIT,
    "holdout_tier_default_rates": HOLDOUT_TIER_DEFAULT_RATES,
}
