"""DuckDB SQL stating what the intake reports return, used to test them.

Queries run over ``applicant_lines``, ``code_book``, ``loans`` and ``risk_scores``
registered as views under their own names.
"""

from __future__ import annotations

from riskloom.schemas import APPLICANT_FIELDS

_INT_POSITIONS = [i + 1 for i, (_, kind) in enumerate(APPLICANT_FIELDS) if kind == "int"]

_LINES = """
d AS (SELECT file_name, line_no, any_value(line) AS line FROM applicant_lines GROUP BY file_name, line_no),
s AS (SELECT file_name, line_no, line, string_split(line, ' ') AS f FROM d),
c AS (SELECT *, CASE WHEN len(f) <> 21 THEN 'field_count'
                     WHEN NOT (""" + " AND ".join(
    f"regexp_full_match(f[{i}], '[0-9]{{1,9}}')" for i in _INT_POSITIONS) + """) THEN 'not_integer'
                END AS reason FROM s),
v AS (SELECT * FROM c WHERE reason IS NULL)"""

_TYPED = ",\n       ".join(
    (f"CAST(f[{i + 1}] AS INTEGER) AS {name}" if kind == "int" else f"f[{i + 1}] AS {name}")
    for i, (name, kind) in enumerate(APPLICANT_FIELDS))

PARSED_APPLICANT_LINES = f"""
WITH {_LINES}
SELECT file_name, line_no,
       {_TYPED}
FROM v
"""

QUARANTINED_LINES = f"""
WITH {_LINES}
SELECT file_name, line_no, line, reason FROM c WHERE reason IS NOT NULL
"""

_DECODED_COLUMNS = []
_JOINS = []
for _i, (_name, _kind) in enumerate(APPLICANT_FIELDS):
    if _name == "default_label":
        _DECODED_COLUMNS.append(
            f"CASE WHEN CAST(f[{_i + 1}] AS INTEGER) = 1 THEN 0 "
            f"WHEN CAST(f[{_i + 1}] AS INTEGER) = 2 THEN 1 END AS is_default")
    elif _kind == "int":
        _DECODED_COLUMNS.append(f"CAST(f[{_i + 1}] AS INTEGER) AS {_name}")
    else:
        _DECODED_COLUMNS.append(f"cb{_i}.label AS {_name}")
        _JOINS.append(f"LEFT JOIN code_book cb{_i} ON cb{_i}.attribute = '{_name}' "
                      f"AND cb{_i}.code = v.f[{_i + 1}]")

_DECODED = (f"SELECT v.file_name, v.line_no, " + ", ".join(_DECODED_COLUMNS)
            + " FROM v " + " ".join(_JOINS))

DECODED_APPLICANTS = f"""
WITH {_LINES}
{_DECODED}
"""

NUMBERED_APPLICANTS = f"""
WITH {_LINES}
SELECT file_name, line_no, CAST(row_number() OVER (ORDER BY file_name, line_no) AS BIGINT) AS member_id
FROM v
"""

INGEST_PROFILE = f"""
WITH {_LINES}, dec AS ({_DECODED})
SELECT CAST(count(*) AS BIGINT) AS total_rows, CAST(21 AS INTEGER) AS total_columns,
       avg(CAST(is_default AS DOUBLE)) AS default_rate, min(age) AS min_age, max(age) AS max_age,
       min(credit_amount) AS min_credit_amount, max(credit_amount) AS max_credit_amount
FROM dec
"""

_DECODED_NAMES = [n for n, _ in APPLICANT_FIELDS if n != "default_label"] + ["is_default"]

DECODED_NULL_COUNTS = f"""
WITH {_LINES}, dec AS ({_DECODED})
SELECT column_name, null_count FROM (
""" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, CAST(count(*) - count({c}) AS BIGINT) AS null_count FROM dec"
    for c in _DECODED_NAMES) + "\n) t WHERE null_count > 0"

UNKNOWN_CODE_COUNTS = f"""
WITH {_LINES}, long AS (
""" + "\nUNION ALL\n".join(
    f"SELECT '{n}' AS attribute, f[{i + 1}] AS code FROM v"
    for i, (n, k) in enumerate(APPLICANT_FIELDS) if k == "code") + """)
SELECT attribute, code, CAST(count(*) AS BIGINT) AS lines FROM long
WHERE NOT EXISTS (SELECT 1 FROM code_book b WHERE b.attribute = long.attribute AND b.code = long.code)
GROUP BY attribute, code
"""

FILE_INTAKE_SUMMARY = f"""
WITH per_line AS (
  SELECT file_name, line_no, count(*) AS copies, min(landed_at) AS landed_at, any_value(line) AS line
  FROM applicant_lines GROUP BY file_name, line_no),
 s AS (SELECT *, string_split(line, ' ') AS f FROM per_line),
 c AS (SELECT *, (len(f) = 21 AND """ + " AND ".join(
    f"coalesce(regexp_full_match(f[{i}], '[0-9]{{1,9}}'), false)" for i in _INT_POSITIONS) + """)
        AS valid FROM s),
 per_file AS (
  SELECT file_name, CAST(sum(copies) AS BIGINT) AS rows, CAST(count(*) AS BIGINT) AS distinct_lines,
         CAST(sum(CASE WHEN valid THEN 1 ELSE 0 END) AS BIGINT) AS valid_lines, min(landed_at) AS landed_at
  FROM c GROUP BY file_name),
 dated AS (
  SELECT *, CAST(try_strptime(nullif(regexp_extract(string_split(file_name, '/')[-1],
              '(^|[^0-9])([0-9]{8})([^0-9]|$)', 2), ''), '%Y%m%d') AS DATE) AS business_date
  FROM per_file)
SELECT file_name, rows, distinct_lines, CAST(rows - distinct_lines AS BIGINT) AS repeated_rows,
       valid_lines, CAST(distinct_lines - valid_lines AS BIGINT) AS invalid_lines, landed_at,
       business_date,
       CAST(date_diff('day', business_date, CAST(timezone('UTC', landed_at) AS DATE)) AS INTEGER) AS days_late
FROM dated
"""

STAGE_SHAPES = f"""
WITH {_LINES}
SELECT 'landed_rows' AS stage, CAST(count(*) AS BIGINT) AS rows, CAST(4 AS INTEGER) AS columns
FROM applicant_lines
UNION ALL SELECT 'valid_lines', CAST(count(*) AS BIGINT), CAST(21 AS INTEGER) FROM v
UNION ALL SELECT 'loans', CAST(count(*) AS BIGINT), CAST(22 AS INTEGER) FROM loans
UNION ALL SELECT 'risk_scores', CAST(count(*) AS BIGINT), CAST(4 AS INTEGER) FROM risk_scores
"""

REJECT_REASONS_BY_CHANNEL = f"""
WITH {_LINES}
SELECT coalesce(regexp_extract(file_name, '([^/]*)/[^/]*$', 1), '') AS channel, reason,
       CAST(count(*) AS BIGINT) AS lines
FROM c WHERE reason IS NOT NULL GROUP BY 1, 2
"""

INTAKE_SQL = {
    "parse_applicant_lines": PARSED_APPLICANT_LINES,
    "quarantine_bad_lines": QUARANTINED_LINES,
    "decode_applicants": DECODED_APPLICANTS,
    "number_applicants": NUMBERED_APPLICANTS,
    "ingest_profile": INGEST_PROFILE,
    "decoded_null_counts": DECODED_NULL_COUNTS,
    "unknown_code_counts": UNKNOWN_CODE_COUNTS,
    "file_intake_summary": FILE_INTAKE_SUMMARY,
    "stage_shapes": STAGE_SHAPES,
    "intake_reject_reasons_by_channel": REJECT_REASONS_BY_CHANNEL,
}
