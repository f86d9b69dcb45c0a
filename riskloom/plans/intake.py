"""Read-only intake reports over a folder holding ``applicant_lines`` and ``code_book``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators import drift, intake
from riskloom.sources import tables as T


def parse_applicant_lines(spark: SparkSession, root: str) -> DataFrame:
    """Valid distinct lines split into file_name, line_no and the 21 typed fields."""
    return intake.parse_applicant_lines(T.applicant_lines(spark, root))


def quarantine_bad_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every structurally invalid distinct line once, as stored, with why it cannot load."""
    return intake.quarantine_bad_lines(T.applicant_lines(spark, root))


def decode_applicants(spark: SparkSession, root: str) -> DataFrame:
    """Valid lines with code-book labels for the 13 coded fields and a 0/1 default flag."""
    return intake.decode_applicants(T.applicant_lines(spark, root), T.code_book(spark, root))


def number_applicants(spark: SparkSession, root: str) -> DataFrame:
    """Dense member numbers 1..n for valid lines in file_name, then line_no order."""
    lines = T.applicant_lines(spark, root)
    valid = (intake.distinct_lines(lines.select(*intake.LINE_KEY, "line"))
             .where(intake.is_valid_line("line")).select(*intake.LINE_KEY))
    return intake.number_applicants(valid).select("file_name", "line_no", "member_id")


def ingest_profile(spark: SparkSession, root: str) -> DataFrame:
    """One-row quality profile of decoded applicants: size, default rate, age and amount ranges."""
    decoded = intake.decode_applicants(T.applicant_lines(spark, root), T.code_book(spark, root))
    return intake.ingest_profile(decoded)


def decoded_null_counts(spark: SparkSession, root: str) -> DataFrame:
    """NULL count per decoded column that has any (shows unmapped codes and targets)."""
    decoded = intake.decode_applicants(T.applicant_lines(spark, root), T.code_book(spark, root))
    return intake.decoded_null_counts(decoded)


def unknown_code_counts(spark: SparkSession, root: str) -> DataFrame:
    """Coded values of valid lines that the code book does not map, per attribute and code."""
    return intake.unknown_code_counts(T.applicant_lines(spark, root), T.code_book(spark, root))


def file_intake_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per landed file: rows, repeats, valid and invalid lines, business date and delay."""
    return intake.file_intake_summary(T.applicant_lines(spark, root))


def stage_shapes(spark: SparkSession, root: str) -> DataFrame:
    """Row and column counts of the landed lines, valid lines, loans and scores."""
    return intake.stage_shapes(T.applicant_lines(spark, root), T.loans(spark, root),
                               T.risk_scores(spark, root))


def intake_reject_reasons_by_channel(spark: SparkSession, root: str) -> DataFrame:
    """Invalid distinct lines per intake channel (landing folder) and reason."""
    return intake.reject_reasons_by_channel(T.applicant_lines(spark, root))


def applicant_drift_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Per business month and model feature, how far applicants differ from the loan book."""
    return drift.applicant_drift_by_month(T.applicant_lines(spark, root), T.code_book(spark, root),
                                          T.loans(spark, root))
