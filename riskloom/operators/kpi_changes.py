"""KPIs kept current from changes to loans and scores.

A change can touch both sides of the join between loans and scores: a new score changes
its loan, and a new loan replaces its member's earlier one. For a batch of changes, the
members it touches are worked out, their part of the KPIs is computed as it was and as it
is now, and the difference is added to the KPIs held.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions import columns as C
from riskloom.operators import audits

LOAN_FIELDS = ["loan_id", "loan_amount", "loan_status", "purpose", "employment_length"]
SUMS = ["total_loans", "cents", "amount_n", "total_defaults", "bp_sum", "bp_n"]
SEGMENT = ["segment_type", "segment"]


def kpi_change(held_loans: DataFrame, held_scores: DataFrame, new_loans: DataFrame, new_scores: DataFrame) -> DataFrame:
    """What new loans and scores add to the sums of every segment, negative where they take away.

    A member counts with the current loan and that loan's latest score. Both are found as they
    were and as they are now in one pass, so held rows move once for either."""
    loans, scores = _marked(held_loans, new_loans), _marked(held_scores, new_scores)
    touched = (new_loans.select("member_id")
               .unionByName(loans.join(new_scores, "loan_id", "left_semi").select("member_id")).distinct())
    loan, held = F.struct(*LOAN_FIELDS), ~F.col("new")
    members = (loans.join(touched, "member_id", "left_semi").groupBy("member_id")
               .agg(F.max(F.when(held, loan)).alias("before"), F.max(loan).alias("now")))
    current = (members.select("*", F.explode(F.array_compact(F.array_distinct(F.array("before", "now")))).alias("loan"))
               .select("member_id", "loan.*", F.col("loan").eqNullSafe(F.col("before")).alias("was"),
                       F.col("loan").eqNullSafe(F.col("now")).alias("is")))
    latest = audits.latest_key()
    scored = (current.join(scores, "loan_id").groupBy(*current.columns)
              .agg(F.max(F.when(F.col("was") & held, latest)).alias("before"), F.max(F.when(F.col("is"), latest)).alias("now"))
              .where(~F.col("before").eqNullSafe(F.col("now"))))
    sides = F.array(*[F.struct(F.lit(sign).alias("sign"), F.col(side).alias("score"))
                      for side, sign in (("before", -1), ("now", 1))])
    pairs = (scored.select(*LOAN_FIELDS, F.inline(sides)).where("score is not null")
             .select(*LOAN_FIELDS, "sign", F.col("score.k2").alias("default_probability"), F.col("score.k3").alias("risk_tier")))
    return _segment_sums(pairs)


def _marked(held: DataFrame, new: DataFrame) -> DataFrame:
    return held.withColumn("new", F.lit(False)).unionByName(new.withColumn("new", F.lit(True)))


def _segment_sums(pairs: DataFrame) -> DataFrame:
    """Sums per segment over loans with their scores, each taken with its ``sign``."""
    segments = [F.struct(F.lit(kind).alias("segment_type"), value.cast("string").alias("segment")) for kind, value in
                [("portfolio", F.lit(None)), *[(c, F.col(c)) for c in ("risk_tier", "purpose", "employment_length")]]]
    measures = [F.lit(1), C.amount_cents("loan_amount"), F.col("loan_amount").isNotNull(), C.default_flag("loan_status"),
                C.probability_points("default_probability"), F.col("default_probability").isNotNull()]
    signed = [F.when(F.col("sign") < 0, -m.cast("decimal(38,0)")).otherwise(m.cast("decimal(38,0)")) for m in measures]
    return (pairs.select(F.inline(F.array(*segments)), *[m.alias(s) for m, s in zip(signed, SUMS)])
            .groupBy(*SEGMENT).agg(*_totals()))


def added(*sums: DataFrame) -> DataFrame:
    """Sums per segment over several tables of them."""
    rows = sums[0]
    for more in sums[1:]:
        rows = rows.unionByName(more)
    return rows.groupBy(*SEGMENT).agg(*_totals())


def segment_kpis(sums: DataFrame) -> DataFrame:
    """The published KPIs of every segment that has loans."""
    return sums.where("total_loans > 0").select(
        *SEGMENT, F.col("total_loans").cast("bigint"),
        F.when(F.col("amount_n") > 0, C.cents_to_amount("cents")).alias("total_exposure"),
        F.col("total_defaults").cast("bigint"), C.rate_pct("total_defaults", "total_loans").alias("default_rate_pct"),
        C.mean_points_pct("bp_sum", "bp_n").alias("avg_default_prob_pct"))


def _totals() -> list:
    return [F.coalesce(F.sum(s), F.lit(0)).cast("decimal(38,0)").alias(s) for s in SUMS]
