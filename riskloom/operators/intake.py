"""Applicant intake: validate raw lines, decode codes, number applicants, profile.

Raw intake rows carry one text line each. A line is one applicant when it splits on
the ASCII space (U+0020, nothing else, nothing trimmed) into exactly 21 fields and
its eight integer fields are 1-9 ASCII digits. Rows repeating a
``(file_name, line_no)`` are copies of one line and count once.

Everything here is a projection or an aggregation with map-side combining; the only
exchanges are the de-duplication on ``(file_name, line_no)`` (hashed on the full key,
so a large file spreads over all tasks) and the range partitioning used to number
applicants.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom import schemas
from riskloom.functions import columns as C
from riskloom.operators.ordering import dense_positions

LINE_KEY = ["file_name", "line_no"]
N_FIELDS = len(schemas.APPLICANT_FIELDS)

REASON_FIELD_COUNT = "field_count"
REASON_NOT_INTEGER = "not_integer"


def distinct_lines(lines: DataFrame) -> DataFrame:
    """One row per line. Rows repeating a ``(file_name, line_no)`` are identical
    copies, so a plain ``distinct`` over the selected columns removes them with a
    hash aggregate (combined map-side) and no sort."""
    return lines.distinct()


def split_fields(line: str | Column = "line") -> Column:
    """Fields of a raw line: split on U+0020 only, keeping empty fields."""
    return F.split(C.col(line), " ", -1)


def _field(fields: Column, index: int) -> Column:
    return F.try_element_at(fields, F.lit(index + 1))


# A valid line as one anchored pattern: 21 fields separated by single U+0020 spaces,
# integer fields of 1-9 ASCII digits, any other field free of U+0020 (possibly empty).
VALID_LINE_PATTERN = (r"\A" + " ".join(r"[0-9]{1,9}" if kind == "int" else r"[^ ]*"
                                         for _, kind in schemas.APPLICANT_FIELDS) + r"\z")


def has_field_count(line: str | Column = "line") -> Column:
    """True when the line splits into exactly 21 fields (20 spaces)."""
    x = C.col(line)
    return (F.length(x) - F.length(F.replace(x, F.lit(" "), F.lit("")))) == F.lit(N_FIELDS - 1)


def is_valid_line(line: str | Column = "line") -> Column:
    """True when a raw line is a structurally valid applicant record."""
    return F.coalesce(C.col(line).rlike(VALID_LINE_PATTERN), F.lit(False))


def invalid_reason(line: str | Column = "line") -> Column:
    """'field_count', 'not_integer' or NULL for a valid line."""
    return (F.when(~has_field_count(line), F.lit(REASON_FIELD_COUNT))
            .when(~is_valid_line(line), F.lit(REASON_NOT_INTEGER)))


def typed_fields(fields: Column) -> list[Column]:
    """The 21 named fields of a valid split line; integer fields cast to int."""
    out = []
    for i, (name, kind) in enumerate(schemas.APPLICANT_FIELDS):
        value = _field(fields, i)
        out.append((value.cast("int") if kind == "int" else value).alias(name))
    return out


def parse_applicant_lines(lines: DataFrame) -> DataFrame:
    """Valid distinct lines as ``file_name``, ``line_no`` and the 21 typed fields."""
    return parse_valid(distinct_lines(lines.select(*LINE_KEY, "line")).where(is_valid_line("line")))


def parse_valid(valid: DataFrame) -> DataFrame:
    """Typed fields of lines already known to be valid (the line is split once)."""
    split = valid.select(*LINE_KEY, split_fields("line").alias("_f"))
    return split.select(*LINE_KEY, *typed_fields(F.col("_f")))


def checked_lines(lines: DataFrame) -> DataFrame:
    """Distinct lines with ``reason``: NULL for a valid line, else why it is invalid."""
    return (distinct_lines(lines.select(*LINE_KEY, "line"))
            .withColumn("reason", invalid_reason("line")))


def quarantine_bad_lines(lines: DataFrame) -> DataFrame:
    """Every structurally invalid distinct line once, exactly as stored, with a reason."""
    return checked_lines(lines).where(F.col("reason").isNotNull())


FULL_WIDTH_DIGITS, DIGITS = "０１２３４５６７８９", "0123456789"


def mended_line(line: str | Column = "line") -> Column:
    """An invalid line with its white space and number notation put right, or NULL.

    Every run of Unicode white space becomes one U+0020, with none at the ends. Integer
    fields get ASCII digits and lose a final ``.0``, ``.00`` and so on. Nothing is guessed:
    a line that is still invalid gives NULL."""
    spaced = F.trim(F.regexp_replace(C.col(line), r"\p{IsWhite_Space}+", " "))
    integers = [i for i, (_, kind) in enumerate(schemas.APPLICANT_FIELDS) if kind == "int"]

    def mend(field: Column, position: Column) -> Column:
        number = F.regexp_replace(F.translate(field, FULL_WIDTH_DIGITS, DIGITS), r"\.0+\z", "")
        return F.when(position.isin(integers), number).otherwise(field)

    mended = F.array_join(F.transform(split_fields(spaced), mend), " ")
    return F.when(is_valid_line(mended), mended)


# ---------------------------------------------------------------------------
# Decoding with the code book
# ---------------------------------------------------------------------------

def decode_codes(parsed: DataFrame, code_book: DataFrame,
                 fields: list[str] | None = None) -> DataFrame:
    """Replace coded fields by their labels; an unmapped code (case matters) is NULL.

    ``code_book`` has one row per attribute and code."""
    out = parsed
    for f in fields or schemas.CODED_FIELDS:
        labels = code_book.where(F.col("attribute") == f).select(
            F.col("code").alias(f), F.col("label").alias(f"_{f}"))
        out = out.join(labels, f, "left").withColumn(f, F.col(f"_{f}")).drop(f"_{f}")
    return out.select(*parsed.columns)


def decode_applicants(lines: DataFrame, code_book: DataFrame) -> DataFrame:
    """Valid lines with labels for the 13 coded fields and a 0/1/NULL ``is_default``."""
    parsed = parse_applicant_lines(lines)
    decoded = decode_codes(parsed, code_book)
    return (decoded
            .withColumn("is_default", C.default_from_target("default_label"))
            .drop("default_label"))


def number_applicants(parsed: DataFrame, num_partitions: int | None = None,
                      cached: list | None = None) -> DataFrame:
    """Add ``member_id``: 1..n over valid lines by file_name (code point), then line_no."""
    return dense_positions(parsed, LINE_KEY, position="member_id",
                           num_partitions=num_partitions, cached=cached)


def to_loans(decoded: DataFrame, id_offset: Column | int = 0,
             loan_id_offset: Column | int | None = None) -> DataFrame:
    """Map decoded, numbered applicants onto the 22-column loan book.

    Expects ``member_id`` (1-based) and the raw integer target in ``default_label``.
    ``member_id`` and ``loan_id`` are shifted by the given offsets (both 0 on a fresh
    load, where ``loan_id = member_id``).
    """
    mem = F.col("member_id") + (id_offset if isinstance(id_offset, Column) else F.lit(id_offset))
    if loan_id_offset is None:
        loan = mem
    else:
        off = loan_id_offset if isinstance(loan_id_offset, Column) else F.lit(loan_id_offset)
        loan = F.col("member_id") + off
    amount = F.col("credit_amount").cast("decimal(12,2)")
    return decoded.select(
        loan.cast("bigint").alias("loan_id"),
        mem.cast("bigint").alias("member_id"),
        amount.alias("loan_amount"),
        amount.alias("funded_amount"),
        C.term_label("duration_months").alias("term"),
        F.lit(None).cast("decimal(5,2)").alias("interest_rate"),
        F.col("installment_rate").cast("int").alias("installment"),
        F.col("checking_status").alias("grade"),
        F.col("credit_history").alias("sub_grade"),
        F.col("employment_since").alias("employment_length"),
        F.col("housing").alias("home_ownership"),
        F.lit(None).cast("decimal(12,2)").alias("annual_income"),
        F.col("foreign_worker").alias("verification_status"),
        F.lit(None).cast("date").alias("issue_date"),
        C.status_from_target("default_label").alias("loan_status"),
        F.col("purpose").alias("purpose"),
        F.lit(None).cast("decimal(5,2)").alias("dti"),
        F.lit(None).cast("int").alias("delinq_2yrs"),
        F.col("existing_credits").cast("int").alias("open_accounts"),
        F.col("existing_credits").cast("int").alias("total_accounts"),
        F.lit(None).cast("decimal(12,2)").alias("revolving_balance"),
        F.lit(None).cast("decimal(5,2)").alias("revolving_util"),
        F.col("file_name").alias("source_file"),
        F.col("line_no").alias("source_line"),
    )


def applicants_to_loans(lines: DataFrame, code_book: DataFrame,
                        num_partitions: int | None = None, checked: bool = False,
                        cached: list | None = None) -> DataFrame:
    """Valid distinct lines, decoded, numbered 1..n and mapped to loan-book rows
    (plus ``source_file``/``source_line`` lineage). With ``checked`` the input is
    already the output of :func:`checked_lines`."""
    if checked:
        parsed = parse_valid(lines.where(F.col("reason").isNull()))
    else:
        parsed = parse_applicant_lines(lines)
    numbered = number_applicants(parsed, num_partitions, cached)
    return to_loans(decode_codes(numbered, code_book))


# ---------------------------------------------------------------------------
# Profiles and monitoring
# ---------------------------------------------------------------------------

def ingest_profile(decoded: DataFrame) -> DataFrame:
    """One row: size, width, default rate and the ranges of age and credit amount."""
    return decoded.agg(
        F.count(F.lit(1)).cast("bigint").alias("total_rows"),
        F.lit(N_FIELDS).cast("int").alias("total_columns"),
        F.avg(F.col("is_default").cast("double")).alias("default_rate"),
        F.min("age").alias("min_age"),
        F.max("age").alias("max_age"),
        F.min("credit_amount").alias("min_credit_amount"),
        F.max("credit_amount").alias("max_credit_amount"),
    )


def null_counts(df: DataFrame, columns: list[str]) -> DataFrame:
    """One row per column that has NULLs: ``column_name`` and ``null_count``.

    All counts come from a single aggregation pass; the one-row result is then
    unpivoted and filtered.
    """
    counts = df.agg(*[F.count_if(F.col(c).isNull()).cast("bigint").alias(c) for c in columns])
    stacked = counts.unpivot([], columns, "column_name", "null_count")
    return stacked.where(F.col("null_count") > 0)


def decoded_null_counts(decoded: DataFrame) -> DataFrame:
    cols = [c for c in schemas.FIELD_NAMES if c != "default_label"] + ["is_default"]
    return null_counts(decoded, cols)


def unknown_code_counts(lines: DataFrame, code_book: DataFrame) -> DataFrame:
    """Per (attribute, code) that the code book does not map: valid lines carrying it."""
    parsed = parse_applicant_lines(lines)
    coded = parsed.select(*[F.col(f) for f in schemas.CODED_FIELDS])
    counts = (coded.unpivot([], schemas.CODED_FIELDS, "attribute", "code").groupBy("attribute", "code")
              .agg(F.count(F.lit(1)).cast("bigint").alias("lines")))
    return counts.join(code_book, ["attribute", "code"], "left_anti")


def file_intake_summary(lines: DataFrame) -> DataFrame:
    """Per landed file: rows, repeats, valid and invalid lines, business date, delay.

    Validity is computed before the exchange so only a flag travels with each row;
    lines are first collapsed per ``(file_name, line_no)`` (balanced even for a very
    large file) and then combined per file with map-side partial aggregation.
    """
    per_line = (lines
                .select(*LINE_KEY, "landed_at", is_valid_line("line").alias("valid"))
                .groupBy(*LINE_KEY)
                .agg(F.count(F.lit(1)).alias("copies"),
                     F.max(F.col("valid").cast("int")).alias("valid"),
                     F.min("landed_at").alias("landed_at")))
    per_file = (per_line.groupBy("file_name")
                .agg(F.sum("copies").cast("bigint").alias("rows"),
                     F.count(F.lit(1)).cast("bigint").alias("distinct_lines"),
                     F.sum("valid").cast("bigint").alias("valid_lines"),
                     F.min("landed_at").alias("landed_at")))
    bdate = C.business_date("file_name")
    return per_file.select(
        "file_name", "rows", "distinct_lines",
        (F.col("rows") - F.col("distinct_lines")).cast("bigint").alias("repeated_rows"),
        "valid_lines",
        (F.col("distinct_lines") - F.col("valid_lines")).cast("bigint").alias("invalid_lines"),
        "landed_at",
        bdate.alias("business_date"),
        F.datediff(C.utc_date("landed_at"), bdate).cast("int").alias("days_late"),
    )


def stage_shapes(lines: DataFrame, loans: DataFrame, scores: DataFrame) -> DataFrame:
    """Row and column counts at each stage of the flow, one row per stage."""
    valid = (distinct_lines(lines.select(*LINE_KEY, "line"))
             .where(is_valid_line("line")))

    def shape(stage: str, df: DataFrame, width: int) -> DataFrame:
        return df.agg(F.count(F.lit(1)).cast("bigint").alias("rows")).select(
            F.lit(stage).alias("stage"), "rows", F.lit(width).cast("int").alias("columns"))

    return (shape("landed_rows", lines, len(schemas.APPLICANT_LINES.fields))
            .unionByName(shape("valid_lines", valid, N_FIELDS))
            .unionByName(shape("loans", loans, len(schemas.LOAN_COLUMNS)))
            .unionByName(shape("risk_scores", scores, len(schemas.SCORE_COLUMNS))))


def intake_channel(file_name: str | Column = "file_name") -> Column:
    """The folder a file landed in (the path segment before its name); '' at top level."""
    path = C.col(file_name)
    folder = F.regexp_extract(path, r"([^/]*)/[^/]*$", 1)
    return folder


def reject_reasons_by_channel(lines: DataFrame) -> DataFrame:
    """Invalid distinct lines per intake channel and reason, to trace bad producers."""
    return (quarantine_bad_lines(lines)
            .groupBy(intake_channel("file_name").alias("channel"), "reason")
            .agg(F.count(F.lit(1)).cast("bigint").alias("lines")))
