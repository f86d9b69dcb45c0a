"""Whether the full-profile default model treats groups of applicants alike."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.operators import intake, profile
from riskloom.operators.features import LABEL

#: What an audit needs to know about an applicant besides the model's scores.
TRAITS = ["personal_status", "foreign_worker", "age"]
AGE_BAND = 10


def audit_refusals(scored: DataFrame, code_book: DataFrame) -> DataFrame:
    """Refusals and wrong decisions by sex, foreign-worker status and age in tens of years.

    ``scored`` is what :func:`profile.score_profiles` returns with ``TRAITS`` kept. A
    predicted default is a refusal. The rates of wrong decisions cover test rows only, since
    the model has seen the outcomes of the others. A code without a label belongs to the
    group NULL.
    """
    refused, defaulted, tested = F.col("predicted_default") == 1, F.col(LABEL) == 1, F.col("in_test")
    paid = F.col(LABEL) == 0
    counts = {"applicants": F.lit(True), "defaults": defaulted, "refused": refused,
              "tested_paid": tested & paid, "wrongly_refused": tested & paid & refused,
              "tested_defaults": tested & defaulted, "missed": tested & defaulted & ~refused}
    # Applicants share few combinations of traits, so labels are looked up once for each.
    age = F.col("age") - F.col("age") % AGE_BAND
    combined = (scored.groupBy("personal_status", "foreign_worker", age.alias("age"))
                .agg(*[F.count_if(found).alias(name) for name, found in counts.items()]))
    labelled = intake.decode_codes(combined, code_book, ["personal_status", "foreign_worker"])
    groups = {"sex": F.substring_index("personal_status", ":", 1), "foreign_worker": F.col("foreign_worker"),
              "age": F.col("age").cast("string")}
    pairs = F.array(*[F.struct(F.lit(name).alias("attribute"), group.alias("group_name")) for name, group in groups.items()])
    rate = lambda part, whole: F.try_divide(F.col(part), F.col(whole))
    return (labelled.select(F.inline(pairs), *counts).groupBy("attribute", "group_name")
            .agg(*[F.sum(name).alias(name) for name in counts])
            .select("attribute", "group_name", "applicants", "defaults", "refused",
                    rate("refused", "applicants").alias("refusal_rate"),
                    rate("wrongly_refused", "tested_paid").alias("wrongly_refused_rate"),
                    rate("missed", "tested_defaults").alias("missed_default_rate")))


def fair_lending_audit(lines: DataFrame, code_book: DataFrame) -> DataFrame:
    """:func:`audit_refusals` of a model learned from these applicants."""
    return audit_refusals(profile.score_profiles(lines, keep=TRAITS), code_book)
