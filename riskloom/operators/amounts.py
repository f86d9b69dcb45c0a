"""Spread of requested credit amounts, from quantile sketches that merge.

A sketch keeps a bounded choice of a group's amounts from which any quantile follows with
a small error in rank. Sketches of months merge into that of their year.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions import columns as C
from riskloom.operators import intake

#: Size of a sketch. At 2,000 the error in rank is about 0.2 %; smaller groups are exact.
SKETCH_SIZE = 2000
QUANTILES = (0.05, 0.25, 0.5, 0.75, 0.95)
SUMMARY_SCHEMA = "period date, purpose string, applicants long, sketch binary"


def monthly_summaries(lines: DataFrame, code_book: DataFrame) -> DataFrame:
    """One sketch of credit amounts per business month (NULL without one) and purpose."""
    applicants = intake.decode_codes(intake.parse_applicant_lines(lines), code_book, ["purpose"])
    month = F.trunc(C.business_date("file_name"), "month").alias("period")
    return applicants.groupBy(month, "purpose").agg(
        F.count(F.lit(1)).alias("applicants"),
        F.kll_sketch_agg_bigint(F.col("credit_amount").cast("bigint"), F.lit(SKETCH_SIZE)).alias("sketch"))


def amount_quantiles(months: DataFrame, quantiles: tuple[float, ...] = QUANTILES) -> DataFrame:
    """Quantiles per month and per year, both from the monthly summaries."""
    years = months.groupBy(F.trunc("period", "year").alias("period"), "purpose").agg(
        F.sum("applicants").alias("applicants"), F.kll_merge_agg_bigint("sketch", F.lit(SKETCH_SIZE)).alias("sketch"))
    both = months.withColumn("period_type", F.lit("month")).unionByName(years.withColumn("period_type", F.lit("year")))
    spread = [F.struct(F.lit(q).alias("quantile"), F.kll_sketch_get_quantile_bigint("sketch", F.lit(q)).cast("int").alias("credit_amount"))
              for q in quantiles]
    return both.select("period_type", "period", "purpose", "applicants", F.inline(F.array(*spread))).select(
        "period_type", "period", "purpose", "quantile", "applicants", "credit_amount")
