"""Analyses of applicants and scores over a folder of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators import amounts, combinations, intake, intervals
from riskloom.session import run_folder
from riskloom.sources import tables as T
from riskloom.sources.store import TableStore


def credit_amount_quantiles(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """Quantiles of requested amounts per purpose, month and year.

    The store keeps ``amount_summaries``, one per month and purpose, from which years follow."""
    store = TableStore(spark, store_root or run_folder(spark, "amounts"))
    store.overwrite("amount_summaries", amounts.monthly_summaries(T.applicant_lines(spark, root), T.code_book(spark, root)))
    return amounts.amount_quantiles(store.read("amount_summaries", amounts.SUMMARY_SCHEMA))


def score_metric_intervals(spark: SparkSession, root: str) -> DataFrame:
    """AUC of current scores and default rate per tier with 95% confidence intervals."""
    return intervals.score_metric_intervals(T.loans(spark, root), T.risk_scores(spark, root))


def risky_attribute_combinations(spark: SparkSession, root: str) -> DataFrame:
    """Common combinations of applicant attributes with far more defaults than average."""
    return combinations.risky_combinations(
        intake.decode_applicants(T.applicant_lines(spark, root), T.code_book(spark, root)))
