"""The scored portfolio as it stood on past dates."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions import columns as C

PERIODS_SCHEMA = ("loan_id long, default_probability decimal(5,4), risk_tier string, "
                  "valid_from timestamp, valid_to timestamp")
_SUMS = ["total_loans", "cents", "amount_n", "total_defaults", "bp_sum", "bp_n"]


def score_periods(loans: DataFrame, scores: DataFrame) -> DataFrame:
    """Every loan's scores with the time from which and until which each is valid.

    The last one has no end. Of scores written at the same time, the one with the highest
    probability, then the greatest tier counts. Scores without a loan are left out.
    """
    at_once = (scores.join(loans, "loan_id", "left_semi").groupBy("loan_id", "scored_at")
               .agg(F.max(F.struct("default_probability", "risk_tier")).alias("score")))
    following = F.lead("scored_at").over(Window.partitionBy("loan_id").orderBy("scored_at"))
    return at_once.select("loan_id", "score.*", F.col("scored_at").alias("valid_from"), following.alias("valid_to"))


def tiers_on(loans: DataFrame, periods: DataFrame, date: str) -> DataFrame:
    """The portfolio per risk tier at the end of one UTC ``date``, whether or not scores were written on it."""
    day = F.lit(date).cast("date")
    valid = periods.where((C.utc_date("valid_from") <= day) & F.coalesce(C.utc_date("valid_to") > day, F.lit(True)))
    return _published(_measured(loans, valid).groupBy("risk_tier").agg(*[F.sum(s).alias(s) for s in _SUMS]), "risk_tier")


def tiers_over_time(loans: DataFrame, periods: DataFrame) -> DataFrame:
    """The portfolio per risk tier at the end of every UTC date on which a score was written.

    A score counts from the date it is written and no longer on the date of the next one.
    These changes are summed per date and tier first, so only that small table is summed
    up over time.
    """
    scored = _measured(loans, periods)
    steps = F.array(*[F.struct(C.utc_date(at).alias("as_of"), F.lit(sign).alias("sign"))
                      for at, sign in (("valid_from", 1), ("valid_to", -1))])
    changes = (scored.select("risk_tier", *_SUMS, F.inline(steps)).where("as_of is not null").groupBy("as_of", "risk_tier")
               .agg(*[F.sum(F.col(s) * F.col("sign")).alias(s) for s in _SUMS]))
    # Every date with every tier, so that a tier without changes keeps its state.
    dates = changes.groupBy().agg(F.collect_set("as_of").alias("dates"))
    tiers = changes.select("risk_tier").distinct()
    grid = tiers.join(F.broadcast(dates)).select("risk_tier", F.explode("dates").alias("as_of"))
    so_far = Window.partitionBy("risk_tier").orderBy("as_of")
    state = grid.join(changes, ["as_of", "risk_tier"], "left").select(
        "as_of", "risk_tier", *[F.sum(F.coalesce(s, F.lit(0))).over(so_far).alias(s) for s in _SUMS])
    return _published(state.where("total_loans > 0"), "as_of", "risk_tier")


def _measured(loans: DataFrame, periods: DataFrame) -> DataFrame:
    values = [F.lit(1), F.coalesce(C.amount_cents("loan_amount"), F.lit(0)), F.col("loan_amount").isNotNull(),
              C.default_flag("loan_status"), F.coalesce(C.probability_points("default_probability"), F.lit(0)),
              F.col("default_probability").isNotNull()]
    return (loans.select("loan_id", "loan_amount", "loan_status").join(periods, "loan_id")
            .select("risk_tier", "valid_from", "valid_to", *[v.cast("decimal(28,0)").alias(s) for v, s in zip(values, _SUMS)]))


def _published(sums: DataFrame, *keys: str) -> DataFrame:
    return sums.select(
        *keys, F.col("total_loans").cast("bigint"), F.when(F.col("amount_n") > 0, C.cents_to_amount("cents")).alias("total_exposure"),
        F.col("total_defaults").cast("bigint"), C.rate_pct("total_defaults", "total_loans").alias("default_rate_pct"),
        C.mean_points_pct("bp_sum", "bp_n").alias("avg_default_prob_pct"))
