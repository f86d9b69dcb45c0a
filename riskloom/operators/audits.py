"""Data-quality audits of the stored loan book and scores.

"Latest" and "first" score rows are picked with ``max`` over a struct ordering key
inside a ``groupBy``: Spark combines those maxima map-side, so a loan rescored any
number of times never has to gather its rows in one place (no window sort of a
large group).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom import schemas
from riskloom.functions import columns as C
from riskloom.operators.intake import null_counts


def latest_key() -> "F.Column":
    # Greatest scored_at, then highest probability (NULL lowest), then greatest tier.
    return F.struct(F.col("scored_at").alias("k1"), F.col("default_probability").alias("k2"),
                    F.col("risk_tier").alias("k3"))


def latest_score_per_loan(scores: DataFrame) -> DataFrame:
    """One current score row per ``loan_id`` (orphans included)."""
    best = scores.groupBy("loan_id").agg(F.max(latest_key()).alias("_k"))
    return best.select("loan_id",
                       F.col("_k.k2").alias("default_probability"),
                       F.col("_k.k3").alias("risk_tier"),
                       F.col("_k.k1").alias("scored_at"))


def score_verdicts(scores: DataFrame, loans: DataFrame) -> DataFrame:
    """Every score row with its ``verdict`` for publication.

    A row is an ``orphan`` without its loan, has the ``wrong_tier`` for its probability,
    is ``published`` as its loan's latest remaining score, or ``superseded``. Of exact
    repeats, which are counted before anything is joined, one at most is published.
    """
    distinct = scores.groupBy(*schemas.SCORE_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    known = loans.select("loan_id", F.lit(True).alias("known")).distinct()
    judged = distinct.join(known, "loan_id", "left")
    usable = F.col("known").isNotNull() & tier_possible()
    latest = judged.where(usable).groupBy("loan_id").agg(F.max(latest_key()).alias("latest"))
    first = (F.col("copy") == 1) & latest_key().eqNullSafe(F.col("latest"))
    verdict = (F.when(F.col("known").isNull(), "orphan").when(~tier_possible(), "wrong_tier")
               .when(first, "published").otherwise("superseded"))
    return (judged.join(latest, "loan_id", "left")
            .withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), F.col("copies"))))
            .select(*schemas.SCORE_COLUMNS, verdict.alias("verdict")))


def tier_migration(scores: DataFrame) -> DataFrame:
    """Tier moves between the first and the latest scoring run of rescored loans."""
    micros = F.unix_micros("scored_at")
    first_key = F.struct((-micros).alias("k1"), F.col("default_probability").alias("k2"),
                         F.col("risk_tier").alias("k3"))
    last_key = F.struct(micros.alias("k1"), F.col("default_probability").alias("k2"),
                        F.col("risk_tier").alias("k3"))
    per_loan = (scores.groupBy("loan_id")
                .agg(F.max(first_key).alias("_first"), F.max(last_key).alias("_last"),
                     F.min("scored_at").alias("_t0"), F.max("scored_at").alias("_t1")))
    return (per_loan.where(F.col("_t0") < F.col("_t1"))
            .groupBy(F.col("_first.k3").alias("from_tier"), F.col("_last.k3").alias("to_tier"))
            .agg(F.count(F.lit(1)).cast("bigint").alias("loans")))


def loans_null_counts(loans: DataFrame) -> DataFrame:
    """NULL count per loan-book column, listing only columns that have some."""
    return null_counts(loans, schemas.LOAN_COLUMNS)


def loan_status_audit(loans: DataFrame) -> DataFrame:
    """Every stored status spelling with its row count and whether it counts as default."""
    return (loans.groupBy("loan_status").agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
            .withColumn("counts_as_default", C.default_flag("loan_status") == 1))


def duplicate_load_report(loans: DataFrame) -> DataFrame:
    """Members loaded more than once: row count, first/last loan id and whether the
    rows agree in every column other than ``loan_id`` (NULLs equal)."""
    others = [c for c in schemas.LOAN_COLUMNS if c not in ("loan_id", "member_id")]
    aggs = [F.count(F.lit(1)).alias("loan_rows"), F.min("loan_id").alias("first_loan_id"),
            F.max("loan_id").alias("last_loan_id")]
    same = F.lit(True)
    for i, c in enumerate(others):
        aggs += [F.min(c).alias(f"_lo{i}"), F.max(c).alias(f"_hi{i}"), F.count(c).alias(f"_nn{i}")]
        all_null = F.col(f"_nn{i}") == 0
        none_null_equal = ((F.col(f"_nn{i}") == F.col("loan_rows"))
                           & (F.col(f"_lo{i}") == F.col(f"_hi{i}")))
        same = same & (all_null | none_null_equal)
    # A narrow count finds the repeated members first; the wide comparison then runs
    # only on their rows. Both aggregates hash on member_id, so the semi join and the
    # final aggregate reuse one partitioning.
    repeated = (loans.groupBy("member_id").agg(F.count(F.lit(1)).alias("_k"))
                .where(F.col("_k") >= 2).select("member_id"))
    grouped = loans.join(repeated, "member_id", "left_semi").groupBy("member_id").agg(*aggs)
    return (grouped.where(F.col("loan_rows") >= 2)
            .select("member_id", F.col("loan_rows").cast("bigint"), "first_loan_id",
                    "last_loan_id", same.alias("identical")))


def score_coverage_audit(loans: DataFrame, scores: DataFrame) -> DataFrame:
    """Loans with no score ('unscored_loan') and scores with no loan ('orphan_score').

    Both sides are reduced to distinct ids first (hash-partitioned on ``loan_id``), so
    the full outer join reuses that partitioning without another exchange."""
    l = loans.select("loan_id").distinct().withColumn("_l", F.lit(True))
    s = scores.select("loan_id").distinct().withColumn("_s", F.lit(True))
    both = l.join(s, "loan_id", "full_outer")
    return both.select(
        F.when(F.col("_s").isNull(), F.lit("unscored_loan"))
        .when(F.col("_l").isNull(), F.lit("orphan_score")).alias("issue"),
        "loan_id").where(F.col("issue").isNotNull())


def tier_possible(low: float = C.LOW_CUT, high: float = C.HIGH_CUT) -> "F.Column":
    """Whether a score row's tier can come from its stored (rounded) probability."""
    p = F.col("default_probability")
    t = F.col("risk_tier")
    lo, hi = F.lit(low).cast("decimal(5,4)"), F.lit(high).cast("decimal(5,4)")
    allowed = (F.when(p.isNull(), t == C.TIER_HIGH)
               .when(p < lo, t == C.TIER_LOW)
               .when(p == lo, t.isin(C.TIER_LOW, C.TIER_MEDIUM))
               .when(p < hi, t == C.TIER_MEDIUM)
               .when(p == hi, t.isin(C.TIER_MEDIUM, C.TIER_HIGH))
               .otherwise(t == C.TIER_HIGH))
    return F.coalesce(allowed, F.lit(False))


def tier_consistency_audit(scores: DataFrame, low: float = C.LOW_CUT,
                           high: float = C.HIGH_CUT) -> DataFrame:
    """Score rows whose tier cannot come from their stored (rounded) probability."""
    return (scores.where(~tier_possible(low, high))
            .withColumn("expected_tier", C.risk_tier("default_probability", low, high)))


def verify_loans_load(loans: DataFrame) -> DataFrame:
    """Loan count, defaults and default rate read straight from the loan book."""
    agg = loans.agg(F.count(F.lit(1)).alias("total_loans"),
                    F.sum(C.default_flag("loan_status")).alias("total_defaults"))
    return agg.select(F.col("total_loans").cast("bigint"),
                      F.col("total_defaults").cast("bigint"),
                      C.rate_pct("total_defaults", "total_loans").alias("default_rate_pct"))


def purge_orphan_scores(scores: DataFrame, loans: DataFrame) -> DataFrame:
    """Score rows whose loan exists, as a multiset (a semi join keeps repeats)."""
    return scores.join(loans.select("loan_id"), "loan_id", "left_semi")


def score_drift_by_run(scores: DataFrame) -> DataFrame:
    """Per scoring day (UTC date of ``scored_at``): score rows, mean stored probability
    in percent and the share of each tier, to compare a new scoring run with the last."""
    n = F.count(F.lit(1))
    agg = (scores.withColumn("run_date", C.utc_date("scored_at"))
           .groupBy("run_date")
           .agg(n.alias("score_rows"),
                F.sum(C.probability_points("default_probability")).alias("_bp_sum"),
                F.count("default_probability").alias("_bp_n"),
                *[F.count_if(F.col("risk_tier") == t).alias(f"_{t}")
                  for t in (C.TIER_LOW, C.TIER_MEDIUM, C.TIER_HIGH)]))
    return agg.select(
        "run_date", F.col("score_rows").cast("bigint"),
        C.mean_points_pct("_bp_sum", "_bp_n").alias("avg_probability_pct"),
        *[C.rate_pct(f"_{t}", "score_rows").alias(f"{t.lower()}_share_pct")
          for t in (C.TIER_LOW, C.TIER_MEDIUM, C.TIER_HIGH)])
