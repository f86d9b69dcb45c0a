"""DuckDB SQL stating what the loading and merge jobs store, used to test them.

Queries run over ``applicant_lines``, ``code_book`` and ``risk_scores`` registered as
views under their own names.
"""

from __future__ import annotations

from riskloom.plans.intake_sql import DECODED_APPLICANTS
from riskloom.plans.report_sql import LATEST_SCORE_PER_LOAN

_DECODED_WITH_TARGET = DECODED_APPLICANTS.replace(
    "SELECT v.file_name, v.line_no, ",
    "SELECT v.file_name, v.line_no, CAST(v.f[21] AS INTEGER) AS default_label, ", 1)

LOAN_ROWS_FROM_LINES = """
SELECT CAST(row_number() OVER (ORDER BY file_name, line_no) AS BIGINT) + {offset} AS loan_id,
       CAST(row_number() OVER (ORDER BY file_name, line_no) AS BIGINT) + {member_offset} AS member_id,
       CAST(credit_amount AS DECIMAL(12,2)) AS loan_amount,
       CAST(credit_amount AS DECIMAL(12,2)) AS funded_amount,
       CAST(duration_months AS VARCHAR) || ' months' AS term,
       CAST(NULL AS DECIMAL(5,2)) AS interest_rate, installment_rate AS installment,
       checking_status AS grade, credit_history AS sub_grade, employment_since AS employment_length,
       housing AS home_ownership, CAST(NULL AS DECIMAL(12,2)) AS annual_income,
       foreign_worker AS verification_status, CAST(NULL AS DATE) AS issue_date,
       CASE WHEN default_label = 1 THEN 'Fully Paid' WHEN default_label = 2 THEN 'Charged Off' END
         AS loan_status,
       purpose, CAST(NULL AS DECIMAL(5,2)) AS dti, CAST(NULL AS INTEGER) AS delinq_2yrs,
       existing_credits AS open_accounts, existing_credits AS total_accounts,
       CAST(NULL AS DECIMAL(12,2)) AS revolving_balance, CAST(NULL AS DECIMAL(5,2)) AS revolving_util
FROM ({decoded}) dec
"""

INGESTED_LOANS = LOAN_ROWS_FROM_LINES.format(offset="0", member_offset="0",
                                             decoded=_DECODED_WITH_TARGET)

CURRENT_SCORES_AFTER_MERGE = LATEST_SCORE_PER_LOAN

REFRESH_SQL = {
    "ingest_applicants": INGESTED_LOANS,
    "merge_scores_upsert": CURRENT_SCORES_AFTER_MERGE,
}
