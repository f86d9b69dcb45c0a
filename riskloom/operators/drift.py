"""How far newly landed applicants have moved from the loan book behind the models."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions import columns as C
from riskloom.operators import intake
from riskloom.operators.features import FEATURES

# Loan-book features and the applicant fields that fill them.
SOURCE_FIELDS = {"grade": "checking_status", "sub_grade": "credit_history",
                 "employment_length": "employment_since", "home_ownership": "housing",
                 "purpose": "purpose", "installment": "installment_rate",
                 "open_accounts": "existing_credits", "loan_amount": "credit_amount"}
AMOUNT_BAND, TOP_BAND = 1000, 10
LEAST_SHARE = 0.0001


def applicant_drift_by_month(lines: DataFrame, code_book: DataFrame, loans: DataFrame) -> DataFrame:
    """Population stability index of every model feature per business month.

    Compares the shares of a feature's values (amounts in bands of 1000, NULL a value of
    its own) among a month's applicants with those in ``loans``. Near 0 nothing changed;
    above 0.25 is usually read as a reason to retrain. NULL when ``loans`` is empty."""
    coded = [SOURCE_FIELDS[f] for f in ("grade", "sub_grade", "employment_length", "home_ownership", "purpose")]
    decoded = intake.decode_codes(intake.parse_applicant_lines(lines), code_book, coded)
    applicants = decoded.select(F.trunc(C.business_date("file_name"), "month").alias("month"),
                                *[F.col(source).alias(f) for f, source in SOURCE_FIELDS.items()])
    landed = _value_counts(applicants, ["month"]).withColumn("held", F.lit(0))
    months = landed.select("month", "feature").distinct()
    held = months.join(_value_counts(loans, []), "feature").select(
        "month", "feature", "value", F.lit(0).alias("n"), F.col("n").alias("held"))
    group = Window.partitionBy("month", "feature")
    total = lambda n: F.sum(n).over(group)
    share = lambda n: F.when(total(n) > 0, F.greatest(F.try_divide(F.col(n), total(n)), F.lit(LEAST_SHARE)))
    shares = (landed.unionByName(held).groupBy("month", "feature", "value")
              .agg(F.sum("n").alias("n"), F.sum("held").alias("held"))
              .select("month", "feature", "n", share("n").alias("a"), share("held").alias("b")))
    return shares.groupBy("month", "feature").agg(
        F.sum("n").alias("applicants"), F.sum((F.col("a") - F.col("b")) * F.ln(F.col("a") / F.col("b"))).alias("psi"))


def _value_counts(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Rows per ``keys``, feature and value."""
    band = F.least(F.floor(F.col("loan_amount") / AMOUNT_BAND).cast("long"), F.lit(TOP_BAND))
    values = {f: F.col(f) for f in FEATURES} | {"loan_amount": F.when(F.col("loan_amount").isNotNull(), band)}
    pairs = F.array(*[F.struct(F.lit(f).alias("feature"), v.cast("string").alias("value")) for f, v in values.items()])
    return (rows.select(*keys, F.explode(pairs).alias("pair"))
            .groupBy(*keys, "pair.feature", "pair.value").agg(F.count(F.lit(1)).alias("n")))
