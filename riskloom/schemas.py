"""Declared schemas of the stored tables and of the parsed applicant layout."""

from __future__ import annotations

from pyspark.sql import types as T

APPLICANT_LINES = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
    T.StructField("landed_at", T.TimestampType()),
])

CODE_BOOK = T.StructType([
    T.StructField("attribute", T.StringType()),
    T.StructField("code", T.StringType()),
    T.StructField("label", T.StringType()),
])

LOANS = T.StructType([
    T.StructField("loan_id", T.LongType()),
    T.StructField("member_id", T.LongType()),
    T.StructField("loan_amount", T.DecimalType(12, 2)),
    T.StructField("funded_amount", T.DecimalType(12, 2)),
    T.StructField("term", T.StringType()),
    T.StructField("interest_rate", T.DecimalType(5, 2)),
    T.StructField("installment", T.IntegerType()),
    T.StructField("grade", T.StringType()),
    T.StructField("sub_grade", T.StringType()),
    T.StructField("employment_length", T.StringType()),
    T.StructField("home_ownership", T.StringType()),
    T.StructField("annual_income", T.DecimalType(12, 2)),
    T.StructField("verification_status", T.StringType()),
    T.StructField("issue_date", T.DateType()),
    T.StructField("loan_status", T.StringType()),
    T.StructField("purpose", T.StringType()),
    T.StructField("dti", T.DecimalType(5, 2)),
    T.StructField("delinq_2yrs", T.IntegerType()),
    T.StructField("open_accounts", T.IntegerType()),
    T.StructField("total_accounts", T.IntegerType()),
    T.StructField("revolving_balance", T.DecimalType(12, 2)),
    T.StructField("revolving_util", T.DecimalType(5, 2)),
])

RISK_SCORES = T.StructType([
    T.StructField("loan_id", T.LongType()),
    T.StructField("default_probability", T.DecimalType(5, 4)),
    T.StructField("risk_tier", T.StringType()),
    T.StructField("scored_at", T.TimestampType()),
])

QUARANTINE = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
    T.StructField("reason", T.StringType()),
])

TABLE_SCHEMAS = {
    "applicant_lines": APPLICANT_LINES,
    "code_book": CODE_BOOK,
    "loans": LOANS,
    "risk_scores": RISK_SCORES,
    "current_scores": RISK_SCORES,
    "quarantine": QUARANTINE,
}

# The 21 positional fields of an applicant line, in file order, with their kind:
# "code" fields are looked up in the code book, "int" fields hold 1-9 ASCII digits.
APPLICANT_FIELDS = [
    ("checking_status", "code"),
    ("duration_months", "int"),
    ("credit_history", "code"),
    ("purpose", "code"),
    ("credit_amount", "int"),
    ("savings_account", "code"),
    ("employment_since", "code"),
    ("installment_rate", "int"),
    ("personal_status", "code"),
    ("other_debtors", "code"),
    ("residence_since", "int"),
    ("property", "code"),
    ("age", "int"),
    ("other_installments", "code"),
    ("housing", "code"),
    ("existing_credits", "int"),
    ("job", "code"),
    ("liable_people", "int"),
    ("telephone", "code"),
    ("foreign_worker", "code"),
    ("default_label", "int"),
]

FIELD_NAMES = [name for name, _ in APPLICANT_FIELDS]
CODED_FIELDS = [name for name, kind in APPLICANT_FIELDS if kind == "code"]

LOAN_COLUMNS = [f.name for f in LOANS.fields]
SCORE_COLUMNS = [f.name for f in RISK_SCORES.fields]
