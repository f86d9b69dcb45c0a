"""DuckDB SQL stating what the read-only reports return, used to test them.

Each constant is a complete query over the tables registered as views under their
own names (``loans``, ``risk_scores``). Rounded percentages and means use exact
integer formulas (half away from zero for the non-negative values involved), so the
SQL does not depend on floating-point ties.
"""

from __future__ import annotations

_PAIRS = "loans l JOIN risk_scores r ON l.loan_id = r.loan_id"
_DEFAULT = "CASE WHEN l.loan_status = 'Charged Off' THEN 1 ELSE 0 END"
_BP = "CAST(r.default_probability * 10000 AS BIGINT)"


def _rate(d: str, n: str) -> str:
    return (f"CAST(CAST((20000 * CAST({d} AS HUGEINT) + {n}) // NULLIF(2 * {n}, 0) AS DECIMAL(18,0))"
            f" * 0.01 AS DECIMAL(5,2))")


def _mean_pct(bp_sum: str, n: str, places: int = 2, precision: int = 5) -> str:
    shift = 10 ** (places - 2)
    unit = "0." + "0" * (places - 1) + "1"
    return (f"CAST(CAST((2 * CAST({bp_sum} AS HUGEINT) * {shift} + {n}) // NULLIF(2 * {n}, 0)"
            f" AS DECIMAL(38,0)) * {unit} AS DECIMAL({precision},{places}))")


def _mean_amount(amount: str) -> str:
    cents = f"CAST({amount} * 100 AS HUGEINT)"
    n = f"count({amount})"
    return (f"CAST(CAST((2 * sum({cents}) * 10000 + {n}) // NULLIF(2 * {n}, 0) AS DECIMAL(38,0))"
            f" * 0.000001 AS DECIMAL(16,6))")


_EXPOSURE = "CAST(sum(l.loan_amount) AS DECIMAL(22,2))"
_DEFAULTS = f"sum({_DEFAULT})"
_PROB_PCT = _mean_pct(f"sum({_BP})", "count(r.default_probability)")

PORTFOLIO_OVERVIEW = f"""
SELECT CAST(count(*) AS BIGINT) AS total_loans,
       {_EXPOSURE} AS total_exposure,
       {_mean_amount('l.loan_amount')} AS avg_loan_amount,
       CAST({_DEFAULTS} AS BIGINT) AS total_defaults,
       {_rate(_DEFAULTS, 'count(*)')} AS default_rate_pct,
       CAST(CASE WHEN count(*) > 0 THEN coalesce(sum(CASE WHEN l.loan_status = 'Charged Off'
            THEN l.loan_amount END), 0) END AS DECIMAL(22,2)) AS total_defaulted_amount,
       {_mean_pct(f'sum({_BP})', 'count(r.default_probability)', 8, 13)} AS avg_default_probability_pct
FROM {_PAIRS}
"""

RISK_TIER_SUMMARY = f"""
SELECT r.risk_tier, CAST(count(*) AS BIGINT) AS total_loans, {_EXPOSURE} AS total_exposure,
       {_mean_amount('l.loan_amount')} AS avg_loan_amount,
       CAST({_DEFAULTS} AS BIGINT) AS total_defaults,
       {_rate(_DEFAULTS, 'count(*)')} AS default_rate_pct, {_PROB_PCT} AS avg_default_prob_pct
FROM {_PAIRS} GROUP BY r.risk_tier
"""

DEFAULT_BY_PURPOSE = f"""
SELECT l.purpose, CAST(count(*) AS BIGINT) AS total_loans, {_EXPOSURE} AS total_exposure,
       CAST({_DEFAULTS} AS BIGINT) AS total_defaults,
       {_rate(_DEFAULTS, 'count(*)')} AS default_rate_pct, {_PROB_PCT} AS avg_default_prob_pct
FROM {_PAIRS} GROUP BY l.purpose
"""

DEFAULT_BY_EMPLOYMENT = f"""
SELECT l.employment_length, CAST(count(*) AS BIGINT) AS total_loans,
       CAST({_DEFAULTS} AS BIGINT) AS total_defaults,
       {_rate(_DEFAULTS, 'count(*)')} AS default_rate_pct, {_PROB_PCT} AS avg_default_prob_pct
FROM {_PAIRS} GROUP BY l.employment_length
"""

EXPOSURE_BY_TERM = f"""
SELECT l.term, CAST(count(*) AS BIGINT) AS total_loans, {_EXPOSURE} AS total_exposure,
       CAST({_DEFAULTS} AS BIGINT) AS total_defaults,
       {_rate(_DEFAULTS, 'count(*)')} AS default_rate_pct, {_PROB_PCT} AS avg_default_prob_pct
FROM {_PAIRS} GROUP BY l.term
"""

EXPOSURE_BY_CHECKING_STATUS = f"""
SELECT l.grade AS checking_status, CAST(count(*) AS BIGINT) AS total_loans, {_EXPOSURE} AS total_exposure,
       CAST({_DEFAULTS} AS BIGINT) AS total_defaults,
       {_rate(_DEFAULTS, 'count(*)')} AS default_rate_pct, {_PROB_PCT} AS avg_default_prob_pct
FROM {_PAIRS} GROUP BY l.grade
"""

MISCLASSIFICATION_COST_BY_CUT = f"""
WITH o AS (SELECT r.default_probability AS p, {_DEFAULT} AS bad FROM {_PAIRS} WHERE r.default_probability IS NOT NULL),
     k AS (SELECT p AS cut FROM o UNION SELECT CAST(0 AS DECIMAL(5,4)) FROM o),
     c AS (SELECT cut, count(*) FILTER (WHERE bad = 1 AND p <= cut) AS missed,
                  count(*) FILTER (WHERE bad = 0 AND p > cut) AS alarms, count(*) AS n
           FROM k, (SELECT p, bad FROM o) GROUP BY cut)
SELECT cut, missed AS missed_defaults, alarms AS false_alarms, 5 * missed + alarms AS total_cost,
       (5 * missed + alarms) / n::DOUBLE AS cost_per_loan,
       5 * missed + alarms = min(5 * missed + alarms) OVER () AS is_cheapest
FROM c
"""

_DETAIL_COLUMNS = f"""
       l.loan_id, l.loan_amount, l.term, l.installment, l.grade AS checking_status,
       l.sub_grade AS credit_history, l.employment_length, l.home_ownership, l.purpose,
       l.open_accounts AS existing_credits, l.loan_status, {_DEFAULT} AS is_default,
       r.default_probability, CAST(r.default_probability * 100 AS DECIMAL(5,2)) AS default_prob_pct,
       r.risk_tier, r.scored_at"""

APPLICANT_DETAIL = f"SELECT {_DETAIL_COLUMNS} FROM {_PAIRS}"

RANKED_SEGMENTS = f"""
WITH seg AS (
  SELECT 'risk_tier' AS segment_type, r.risk_tier AS segment, count(*) AS n, {_DEFAULTS} AS d
  FROM {_PAIRS} GROUP BY r.risk_tier
  UNION ALL
  SELECT 'purpose', l.purpose, count(*), {_DEFAULTS} FROM {_PAIRS} GROUP BY l.purpose
  UNION ALL
  SELECT 'employment_length', l.employment_length, count(*), {_DEFAULTS}
  FROM {_PAIRS} GROUP BY l.employment_length)
SELECT segment_type, segment, CAST(n AS BIGINT) AS total_loans, CAST(d AS BIGINT) AS total_defaults,
       {_rate('d', 'n')} AS default_rate_pct,
       CAST(row_number() OVER (PARTITION BY segment_type ORDER BY {_rate('d', 'n')} DESC,
            CAST(d AS DOUBLE) / n DESC, segment ASC NULLS LAST) AS INTEGER) AS rank_in_type
FROM seg
"""

TOP_RISKY_APPLICANTS = f"""
SELECT CAST(row_number() OVER (ORDER BY r.default_probability DESC, l.loan_id, r.scored_at) AS INTEGER)
       AS position, {_DETAIL_COLUMNS}
FROM {_PAIRS} WHERE r.default_probability IS NOT NULL
ORDER BY r.default_probability DESC, l.loan_id, r.scored_at LIMIT 10
"""

TOP_RISKY_PER_PURPOSE = f"""
SELECT purpose, position, loan_id, loan_amount, loan_status, default_probability, risk_tier, scored_at
FROM (SELECT l.purpose, CAST(row_number() OVER (PARTITION BY l.purpose ORDER BY r.default_probability DESC,
             l.loan_id, r.scored_at) AS INTEGER) AS position,
             l.loan_id, l.loan_amount, l.loan_status, r.default_probability, r.risk_tier, r.scored_at
      FROM {_PAIRS} WHERE r.default_probability IS NOT NULL) t
WHERE position <= 10
"""

TIER_SHARE = f"""
WITH t AS (SELECT r.risk_tier, count(*) AS n, sum(CAST(l.loan_amount * 100 AS HUGEINT)) AS cents
           FROM {_PAIRS} GROUP BY r.risk_tier),
     a AS (SELECT sum(n) AS all_n, sum(cents) AS all_cents FROM t)
SELECT risk_tier, CAST(n AS BIGINT) AS total_loans,
       CAST(CAST((20000 * n + all_n) // (2 * all_n) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(5,2)) AS loan_share_pct,
       CAST(CAST(cents AS DECIMAL(38,0)) * 0.01 AS DECIMAL(22,2)) AS total_exposure,
       CAST(CAST((20000 * cents + all_cents) // NULLIF(2 * all_cents, 0) AS DECIMAL(18,0)) * 0.01
            AS DECIMAL(5,2)) AS exposure_share_pct
FROM t, a
"""

_SLICE_FILTER = ("r.risk_tier IN ('High', 'Medium') AND l.purpose IN ('education', 'others', 'car (new)')")
SLICE_APPLICANTS = f"SELECT {_DETAIL_COLUMNS} FROM {_PAIRS} WHERE {_SLICE_FILTER}"

PROBABILITY_BY_CREDIT_HISTORY = f"""
SELECT l.sub_grade AS credit_history, CAST(count(*) AS BIGINT) AS total_loans,
       {_PROB_PCT} AS avg_default_prob_pct
FROM {_PAIRS} WHERE l.home_ownership IN ('rent', 'free') GROUP BY l.sub_grade
"""

SLICED_TIER_SUMMARY = f"""
SELECT r.risk_tier, CAST(count(*) AS BIGINT) AS total_loans, {_EXPOSURE} AS total_exposure,
       CAST({_DEFAULTS} AS BIGINT) AS total_defaults, {_rate(_DEFAULTS, 'count(*)')} AS default_rate_pct,
       {_PROB_PCT} AS avg_default_prob_pct
FROM {_PAIRS}
WHERE l.purpose IN ('car (new)', 'car (used)', 'business') AND l.home_ownership IN ('rent')
GROUP BY r.risk_tier
"""

TIER_DEFAULT_LIFT = f"""
WITH t AS (SELECT sum(CASE WHEN r.risk_tier = 'High' THEN 1 END) AS hn,
                  sum(CASE WHEN r.risk_tier = 'High' THEN {_DEFAULT} END) AS hd,
                  sum(CASE WHEN r.risk_tier = 'Low' THEN 1 END) AS ln,
                  sum(CASE WHEN r.risk_tier = 'Low' THEN {_DEFAULT} END) AS ld
           FROM {_PAIRS})
SELECT {_rate('hd', 'hn')} AS high_default_rate_pct, {_rate('ld', 'ln')} AS low_default_rate_pct,
       CASE WHEN hn > 0 AND ln > 0 AND ld > 0
            THEN (CAST(hd AS DOUBLE) * CAST(ln AS DOUBLE)) / (CAST(hn AS DOUBLE) * CAST(ld AS DOUBLE))
       END AS high_to_low_ratio
FROM t
"""

SCORE_CALIBRATION_CHECK = f"""
SELECT r.risk_tier, CAST(count(*) AS BIGINT) AS total_loans, {_PROB_PCT} AS avg_default_prob_pct,
       CAST({_DEFAULTS} AS BIGINT) AS actual_defaults
FROM {_PAIRS} GROUP BY r.risk_tier
ORDER BY avg_default_prob_pct DESC NULLS LAST, r.risk_tier
"""

TIER_DISTRIBUTION = """
SELECT risk_tier, CAST(count(*) AS BIGINT) AS loans FROM risk_scores
GROUP BY risk_tier ORDER BY loans DESC, risk_tier
"""

REGISTER_KPI_VIEWS = f"""
SELECT 'vw_portfolio_overview' AS view_name, CAST(1 AS BIGINT) AS row_count
UNION ALL SELECT 'vw_risk_tier_summary', CAST(count(DISTINCT coalesce(r.risk_tier, chr(0))) AS BIGINT) FROM {_PAIRS}
UNION ALL SELECT 'vw_default_by_purpose', CAST(count(DISTINCT coalesce(l.purpose, chr(0))) AS BIGINT) FROM {_PAIRS}
UNION ALL SELECT 'vw_default_by_employment',
                 CAST(count(DISTINCT coalesce(l.employment_length, chr(0))) AS BIGINT) FROM {_PAIRS}
UNION ALL SELECT 'vw_applicant_detail', CAST(count(*) AS BIGINT) FROM {_PAIRS}
"""

_LATEST = """
SELECT loan_id, default_probability, risk_tier, scored_at FROM (
  SELECT *, row_number() OVER (PARTITION BY loan_id
         ORDER BY scored_at DESC, default_probability DESC NULLS LAST, risk_tier DESC) AS rn
  FROM risk_scores) t WHERE rn = 1
"""

LATEST_SCORE_PER_LOAN = _LATEST

CURRENT_RISK_TIER_SUMMARY = f"""
WITH cur AS ({_LATEST})
SELECT r.risk_tier, CAST(count(*) AS BIGINT) AS total_loans, {_EXPOSURE} AS total_exposure,
       {_mean_amount('l.loan_amount')} AS avg_loan_amount,
       CAST({_DEFAULTS} AS BIGINT) AS total_defaults,
       {_rate(_DEFAULTS, 'count(*)')} AS default_rate_pct, {_PROB_PCT} AS avg_default_prob_pct
FROM loans l JOIN cur r ON l.loan_id = r.loan_id GROUP BY r.risk_tier
"""

TIER_MIGRATION = """
WITH ranked AS (
  SELECT loan_id, risk_tier,
         row_number() OVER (PARTITION BY loan_id ORDER BY scored_at ASC,
                            default_probability DESC NULLS LAST, risk_tier DESC) AS first_rn,
         row_number() OVER (PARTITION BY loan_id ORDER BY scored_at DESC,
                            default_probability DESC NULLS LAST, risk_tier DESC) AS last_rn,
         count(DISTINCT scored_at) OVER (PARTITION BY loan_id) AS runs
  FROM risk_scores),
  moves AS (
  SELECT loan_id, max(CASE WHEN first_rn = 1 THEN risk_tier END) AS from_tier,
         max(CASE WHEN last_rn = 1 THEN risk_tier END) AS to_tier
  FROM ranked WHERE runs >= 2 GROUP BY loan_id)
SELECT from_tier, to_tier, CAST(count(*) AS BIGINT) AS loans FROM moves GROUP BY from_tier, to_tier
"""

_LOAN_COLUMNS = ["loan_id", "member_id", "loan_amount", "funded_amount", "term", "interest_rate",
                 "installment", "grade", "sub_grade", "employment_length", "home_ownership",
                 "annual_income", "verification_status", "issue_date", "loan_status", "purpose",
                 "dti", "delinq_2yrs", "open_accounts", "total_accounts", "revolving_balance",
                 "revolving_util"]

LOANS_NULL_COUNTS = "SELECT column_name, null_count FROM (\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, CAST(count(*) - count({c}) AS BIGINT) AS null_count FROM loans"
    for c in _LOAN_COLUMNS) + "\n) t WHERE null_count > 0"

LOAN_STATUS_AUDIT = """
SELECT loan_status, CAST(count(*) AS BIGINT) AS rows,
       coalesce(loan_status = 'Charged Off', false) AS counts_as_default
FROM loans GROUP BY loan_status
"""

_OTHER_LOAN_COLUMNS = [c for c in _LOAN_COLUMNS if c not in ("loan_id", "member_id")]

DUPLICATE_LOAD_REPORT = """
SELECT member_id, CAST(count(*) AS BIGINT) AS loan_rows, min(loan_id) AS first_loan_id,
       max(loan_id) AS last_loan_id,
       count(DISTINCT (""" + ", ".join(_OTHER_LOAN_COLUMNS) + """)) = 1 AS identical
FROM loans GROUP BY member_id HAVING count(*) >= 2
"""

SCORE_COVERAGE_AUDIT = """
SELECT DISTINCT 'unscored_loan' AS issue, l.loan_id FROM loans l
WHERE NOT EXISTS (SELECT 1 FROM risk_scores r WHERE r.loan_id = l.loan_id)
UNION ALL
SELECT DISTINCT 'orphan_score', r.loan_id FROM risk_scores r
WHERE NOT EXISTS (SELECT 1 FROM loans l WHERE l.loan_id = r.loan_id)
"""

TIER_CONSISTENCY_AUDIT = """
SELECT loan_id, default_probability, risk_tier, scored_at,
       CASE WHEN default_probability < 0.25 THEN 'Low' WHEN default_probability < 0.5 THEN 'Medium'
            ELSE 'High' END AS expected_tier
FROM risk_scores
WHERE NOT coalesce(CASE
    WHEN default_probability IS NULL THEN risk_tier = 'High'
    WHEN default_probability < 0.25 THEN risk_tier = 'Low'
    WHEN default_probability = 0.25 THEN risk_tier IN ('Low', 'Medium')
    WHEN default_probability < 0.5 THEN risk_tier = 'Medium'
    WHEN default_probability = 0.5 THEN risk_tier IN ('Medium', 'High')
    ELSE risk_tier = 'High' END, false)
"""

VERIFY_LOANS_LOAD = f"""
SELECT CAST(count(*) AS BIGINT) AS total_loans,
       CAST(sum(CASE WHEN loan_status = 'Charged Off' THEN 1 ELSE 0 END) AS BIGINT) AS total_defaults,
       {_rate("sum(CASE WHEN loan_status = 'Charged Off' THEN 1 ELSE 0 END)", 'count(*)')} AS default_rate_pct
FROM loans
"""

_SCORE_COUNTS = f"""
SELECT r.default_probability AS s, sum({_DEFAULT}) AS pos, sum(1 - {_DEFAULT}) AS neg
FROM {_PAIRS} WHERE r.default_probability IS NOT NULL GROUP BY r.default_probability
"""

STORED_SCORE_AUC = f"""
WITH c AS ({_SCORE_COUNTS}),
     w AS (SELECT pos, neg, coalesce(sum(neg) OVER (ORDER BY s ROWS BETWEEN UNBOUNDED PRECEDING
                  AND 1 PRECEDING), 0) AS lo FROM c)
SELECT CAST(sum(pos * (2 * lo + neg)) AS DOUBLE)
         / (2.0::DOUBLE * CAST(sum(pos) AS DOUBLE) * CAST(sum(neg) AS DOUBLE)) AS auc,
       CAST(sum(pos) AS BIGINT) AS positives, CAST(sum(neg) AS BIGINT) AS negatives
FROM w
"""

AUC_BY_PURPOSE = f"""
WITH c AS (SELECT l.purpose, r.default_probability AS s, sum({_DEFAULT}) AS pos,
                  sum(1 - {_DEFAULT}) AS neg
           FROM {_PAIRS} WHERE r.default_probability IS NOT NULL GROUP BY l.purpose, r.default_probability),
     w AS (SELECT purpose, pos, neg, coalesce(sum(neg) OVER (PARTITION BY purpose ORDER BY s
                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS lo FROM c)
SELECT purpose, CAST(sum(pos) AS BIGINT) AS positives, CAST(sum(neg) AS BIGINT) AS negatives,
       CASE WHEN sum(pos) > 0 AND sum(neg) > 0 THEN CAST(sum(pos * (2 * lo + neg)) AS DOUBLE)
         / (2.0::DOUBLE * CAST(sum(pos) AS DOUBLE) * CAST(sum(neg) AS DOUBLE)) END AS auc
FROM w GROUP BY purpose
"""

STORED_SCORE_CLASSIFICATION_REPORT = f"""
WITH o AS (SELECT {_DEFAULT} AS a, CASE WHEN r.default_probability > 0.5 THEN 1 ELSE 0 END AS p
           FROM {_PAIRS} WHERE r.default_probability IS NOT NULL),
     c AS (SELECT CAST(sum(CASE WHEN a = 1 AND p = 1 THEN 1 ELSE 0 END) AS DOUBLE) AS tp,
                  CAST(sum(CASE WHEN a = 0 AND p = 1 THEN 1 ELSE 0 END) AS DOUBLE) AS fp,
                  CAST(sum(CASE WHEN a = 1 AND p = 0 THEN 1 ELSE 0 END) AS DOUBLE) AS fn,
                  CAST(sum(CASE WHEN a = 0 AND p = 0 THEN 1 ELSE 0 END) AS DOUBLE) AS tn FROM o),
     m AS (SELECT CASE WHEN tn + fn > 0 THEN tn / (tn + fn) ELSE 0 END AS p0,
                  CASE WHEN tn + fp > 0 THEN tn / (tn + fp) ELSE 0 END AS r0,
                  CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0 END AS p1,
                  CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0 END AS r1,
                  tn + fp AS s0, tp + fn AS s1, tp + fp + fn + tn AS n,
                  CASE WHEN tp + fp + fn + tn > 0 THEN (tp + tn) / (tp + fp + fn + tn) ELSE 0 END AS acc
           FROM c),
     f AS (SELECT *, CASE WHEN p0 + r0 > 0 THEN 2 * p0 * r0 / (p0 + r0) ELSE 0 END AS f0,
                     CASE WHEN p1 + r1 > 0 THEN 2 * p1 * r1 / (p1 + r1) ELSE 0 END AS f1 FROM m)
SELECT 'No Default' AS label, p0 AS precision, r0 AS recall, f0 AS f1, CAST(s0 AS BIGINT) AS support FROM f
UNION ALL SELECT 'Default', p1, r1, f1, CAST(s1 AS BIGINT) FROM f
UNION ALL SELECT 'accuracy', NULL, NULL, acc, CAST(n AS BIGINT) FROM f
UNION ALL SELECT 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, CAST(n AS BIGINT) FROM f
UNION ALL SELECT 'weighted avg', CASE WHEN n > 0 THEN (p0 * s0 + p1 * s1) / n ELSE 0 END,
                 CASE WHEN n > 0 THEN (r0 * s0 + r1 * s1) / n ELSE 0 END,
                 CASE WHEN n > 0 THEN (f0 * s0 + f1 * s1) / n ELSE 0 END, CAST(n AS BIGINT) FROM f
"""

CALIBRATION_BY_SCORE_BAND = f"""
SELECT CAST(CASE WHEN r.default_probability = 1 THEN 9 ELSE floor(r.default_probability * 10) END AS INTEGER)
         AS band,
       CAST(count(*) AS BIGINT) AS observations,
       CAST(sum(r.default_probability) AS DOUBLE) / count(*) AS avg_probability,
       CAST(sum({_DEFAULT}) AS DOUBLE) / count(*) AS default_rate
FROM {_PAIRS} WHERE r.default_probability IS NOT NULL GROUP BY 1
"""

SCORE_DRIFT_BY_RUN = """
WITH d AS (SELECT CAST(timezone('UTC', scored_at) AS DATE) AS run_date, count(*) AS n,
                  sum(CAST(default_probability * 10000 AS BIGINT)) AS bp, count(default_probability) AS bn,
                  count(*) FILTER (WHERE risk_tier = 'Low') AS lo,
                  count(*) FILTER (WHERE risk_tier = 'Medium') AS me,
                  count(*) FILTER (WHERE risk_tier = 'High') AS hi
           FROM risk_scores GROUP BY 1)
SELECT run_date, CAST(n AS BIGINT) AS score_rows,
       CAST(CAST((2 * CAST(bp AS HUGEINT) + bn) // NULLIF(2 * bn, 0) AS DECIMAL(38,0)) * 0.01
            AS DECIMAL(5,2)) AS avg_probability_pct,
       CAST(CAST((20000 * lo + n) // (2 * n) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(5,2)) AS low_share_pct,
       CAST(CAST((20000 * me + n) // (2 * n) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(5,2)) AS medium_share_pct,
       CAST(CAST((20000 * hi + n) // (2 * n) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(5,2)) AS high_share_pct
FROM d
"""

PORTFOLIO_ON_PAST_DATES = f"""
WITH at_once AS (
  SELECT loan_id, default_probability, risk_tier, scored_at FROM (
    SELECT *, row_number() OVER (PARTITION BY loan_id, scored_at
           ORDER BY default_probability DESC NULLS LAST, risk_tier DESC) AS rn
    FROM risk_scores WHERE loan_id IN (SELECT loan_id FROM loans)) t WHERE rn = 1),
periods AS (
  SELECT *, CAST(scored_at AS DATE) AS starts,
         CAST(lead(scored_at) OVER (PARTITION BY loan_id ORDER BY scored_at) AS DATE) AS ends FROM at_once),
dates AS (SELECT DISTINCT starts AS as_of FROM periods)
SELECT d.as_of, r.risk_tier, CAST(count(*) AS BIGINT) AS total_loans, {_EXPOSURE} AS total_exposure,
       CAST({_DEFAULTS} AS BIGINT) AS total_defaults,
       {_rate(_DEFAULTS, 'count(*)')} AS default_rate_pct, {_PROB_PCT} AS avg_default_prob_pct
FROM dates d JOIN periods r ON r.starts <= d.as_of AND (r.ends IS NULL OR r.ends > d.as_of)
JOIN loans l ON l.loan_id = r.loan_id GROUP BY d.as_of, r.risk_tier
"""

REPORT_SQL = {
    "portfolio_on_past_dates": PORTFOLIO_ON_PAST_DATES,
    "portfolio_overview": PORTFOLIO_OVERVIEW,
    "risk_tier_summary": RISK_TIER_SUMMARY,
    "default_by_purpose": DEFAULT_BY_PURPOSE,
    "default_by_employment": DEFAULT_BY_EMPLOYMENT,
    "applicant_detail": APPLICANT_DETAIL,
    "exposure_by_term": EXPOSURE_BY_TERM,
    "exposure_by_checking_status": EXPOSURE_BY_CHECKING_STATUS,
    "misclassification_cost_by_cut": MISCLASSIFICATION_COST_BY_CUT,
    "ranked_segments": RANKED_SEGMENTS,
    "top_risky_applicants": TOP_RISKY_APPLICANTS,
    "top_risky_per_purpose": TOP_RISKY_PER_PURPOSE,
    "tier_share": TIER_SHARE,
    "slice_applicants": SLICE_APPLICANTS,
    "probability_by_credit_history": PROBABILITY_BY_CREDIT_HISTORY,
    "sliced_tier_summary": SLICED_TIER_SUMMARY,
    "tier_default_lift": TIER_DEFAULT_LIFT,
    "score_calibration_check": SCORE_CALIBRATION_CHECK,
    "tier_distribution": TIER_DISTRIBUTION,
    "register_kpi_views": REGISTER_KPI_VIEWS,
    "latest_score_per_loan": LATEST_SCORE_PER_LOAN,
    "current_risk_tier_summary": CURRENT_RISK_TIER_SUMMARY,
    "tier_migration": TIER_MIGRATION,
    "loans_null_counts": LOANS_NULL_COUNTS,
    "loan_status_audit": LOAN_STATUS_AUDIT,
    "duplicate_load_report": DUPLICATE_LOAD_REPORT,
    "score_coverage_audit": SCORE_COVERAGE_AUDIT,
    "tier_consistency_audit": TIER_CONSISTENCY_AUDIT,
    "verify_loans_load": VERIFY_LOANS_LOAD,
    "stored_score_auc": STORED_SCORE_AUC,
    "auc_by_purpose": AUC_BY_PURPOSE,
    "stored_score_classification_report": STORED_SCORE_CLASSIFICATION_REPORT,
    "calibration_by_score_band": CALIBRATION_BY_SCORE_BAND,
    "score_drift_by_run": SCORE_DRIFT_BY_RUN,
}

SCORE_VERDICTS = """
WITH judged AS (
  SELECT r.*, r.loan_id IN (SELECT loan_id FROM loans) AS known,
         coalesce(CASE WHEN default_probability IS NULL THEN risk_tier = 'High'
                       WHEN default_probability < 0.25 THEN risk_tier = 'Low'
                       WHEN default_probability = 0.25 THEN risk_tier IN ('Low', 'Medium')
                       WHEN default_probability < 0.5 THEN risk_tier = 'Medium'
                       WHEN default_probability = 0.5 THEN risk_tier IN ('Medium', 'High')
                       ELSE risk_tier = 'High' END, false) AS possible
  FROM risk_scores r)
SELECT loan_id, default_probability, risk_tier, scored_at,
       CASE WHEN NOT known THEN 'orphan' WHEN NOT possible THEN 'wrong_tier'
            WHEN row_number() OVER (PARTITION BY loan_id, known AND possible
                 ORDER BY scored_at DESC, default_probability DESC NULLS LAST, risk_tier DESC) = 1 THEN 'published'
            ELSE 'superseded' END AS verdict
FROM judged
"""

_CURRENT_PAIRS = f"""
(SELECT * FROM loans QUALIFY row_number() OVER (PARTITION BY member_id ORDER BY loan_id DESC) = 1) l
JOIN ({_LATEST}) r ON l.loan_id = r.loan_id"""


def _segment_kpis(kind: str, column: str) -> str:
    return f"""
SELECT '{kind}' AS segment_type, CAST({column} AS VARCHAR) AS segment, CAST(count(*) AS BIGINT) AS total_loans,
       {_EXPOSURE} AS total_exposure, CAST({_DEFAULTS} AS BIGINT) AS total_defaults,
       {_rate(_DEFAULTS, 'count(*)')} AS default_rate_pct, {_PROB_PCT} AS avg_default_prob_pct
FROM {_CURRENT_PAIRS} GROUP BY {column}"""


RUNNING_KPIS = "\nUNION ALL".join([
    _segment_kpis("portfolio", "NULL"), _segment_kpis("risk_tier", "r.risk_tier"), _segment_kpis("purpose", "l.purpose"),
    _segment_kpis("employment_length", "l.employment_length")])
