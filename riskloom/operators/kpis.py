"""Portfolio KPIs over the loan book joined to its risk scores.

Every KPI is defined over *pairs*: each loans row joined to each risk_scores row with
the same ``loan_id`` (a loan scored twice counts twice, unmatched rows on either side
drop out). The grouped views never materialise those pairs: scores are first
combined per ``loan_id`` (and tier, where the tier is the grouping key) with
map-side partial aggregation, so a loan rescored many times -- or one id holding a
large share of all score rows -- collapses before the shuffle. The combined scores
then join the loan book one-to-one on ``loan_id`` and the weighted sums reproduce the
pair counts exactly. Only ``applicant_detail`` and its slices, which return the pairs
themselves, join row by row (adaptive execution splits skewed join partitions).

Shuffle count: views grouped by a loan column (purpose, employment, term, overview)
shuffle the combined scores once, by ``loan_id``, which is also the join's
partitioning. Views grouped by the score's tier combine per ``(loan_id, risk_tier)``
and re-partition the combined rows by ``loan_id`` for the join -- one extra shuffle of
already-combined rows, traded for never moving a hot loan's raw rows to one task.

Percentages are rounded half away from zero from exact integer ratios
(see :mod:`riskloom.functions.columns`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.functions import columns as C

DETAIL_COLUMNS = [
    "loan_id", "loan_amount", "term", "installment", "checking_status", "credit_history",
    "employment_length", "home_ownership", "purpose", "existing_credits", "loan_status",
    "is_default", "default_probability", "default_prob_pct", "risk_tier", "scored_at",
]


# ---------------------------------------------------------------------------
# Building blocks
# ---------------------------------------------------------------------------

def scores_per_loan(scores: DataFrame, extra_keys: list[str] | None = None) -> DataFrame:
    """Score rows combined per ``loan_id`` (+ ``extra_keys``): pair multiplicity and
    the sum and count of non-NULL probabilities in basis points."""
    keys = ["loan_id"] + list(extra_keys or [])
    return (scores.select(*keys, C.probability_points("default_probability").alias("_bp"))
            .groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("n_pairs"),
                 F.sum("_bp").alias("bp_sum"),
                 F.count("_bp").alias("bp_n")))


def weighted_pairs(loans: DataFrame, scores: DataFrame, loan_keys: list[str],
                   score_keys: list[str] | None = None) -> DataFrame:
    """Loans joined to their combined scores, one row per (loans row, score group),
    carrying ``n_pairs`` and the loan columns needed for weighted sums."""
    combined = scores_per_loan(scores, score_keys)
    loan_side = loans.select("loan_id", *loan_keys, "loan_amount",
                             C.default_flag("loan_status").alias("_default"))
    return loan_side.join(combined, "loan_id", "inner")


def pair_measures() -> list:
    """Aggregates over ``weighted_pairs`` rows that reproduce the per-pair measures."""
    n = F.col("n_pairs")
    cents = C.amount_cents("loan_amount")
    return [
        F.sum(n).alias("total_loans"),
        F.sum(cents * n).alias("_cents"),
        F.sum(F.when(F.col("loan_amount").isNotNull(), n)).alias("_amount_n"),
        F.sum(F.col("_default") * n).alias("total_defaults"),
        F.sum(F.when(F.col("_default") == 1, cents * n).otherwise(F.lit(0))).alias("_default_cents"),
        F.sum("bp_sum").alias("_bp_sum"),
        F.sum("bp_n").alias("_bp_n"),
    ]


def _summary(loans: DataFrame, scores: DataFrame, key: str, from_scores: bool) -> DataFrame:
    if from_scores:
        pairs = weighted_pairs(loans, scores, [], [key])
    else:
        pairs = weighted_pairs(loans, scores, [key])
    return pairs.groupBy(key).agg(*pair_measures())


def _exposure() -> "F.Column":
    return C.cents_to_amount("_cents").alias("total_exposure")


def _rate() -> "F.Column":
    return C.rate_pct("total_defaults", "total_loans").alias("default_rate_pct")


def _prob_pct(name: str = "avg_default_prob_pct") -> "F.Column":
    return C.mean_points_pct("_bp_sum", "_bp_n").alias(name)


# ---------------------------------------------------------------------------
# The five published views
# ---------------------------------------------------------------------------

def portfolio_overview(loans: DataFrame, scores: DataFrame) -> DataFrame:
    """One row: count, exposure, mean amount, defaults, default rate, defaulted amount
    and mean default probability in percent (8 places). Empty join: 0 and NULLs."""
    pairs = weighted_pairs(loans, scores, [])
    agg = pairs.agg(*pair_measures())
    total = F.coalesce(F.col("total_loans"), F.lit(0)).cast("bigint")
    some = total > 0
    return agg.select(
        total.alias("total_loans"),
        _exposure(),
        C.mean_amount("_cents", "_amount_n").alias("avg_loan_amount"),
        F.when(some, F.col("total_defaults")).cast("bigint").alias("total_defaults"),
        _rate(),
        F.when(some, C.cents_to_amount(F.coalesce(F.col("_default_cents"), F.lit(0))))
        .alias("total_defaulted_amount"),
        C.mean_points_pct("_bp_sum", "_bp_n", 8, 13).alias("avg_default_probability_pct"),
    )


def risk_tier_summary(loans: DataFrame, scores: DataFrame) -> DataFrame:
    """Per risk tier: loans, exposure, mean amount, defaults, default rate, mean
    predicted probability in percent."""
    s = _summary(loans, scores, "risk_tier", from_scores=True)
    return s.select(
        "risk_tier", F.col("total_loans").cast("bigint"), _exposure(),
        C.mean_amount("_cents", "_amount_n").alias("avg_loan_amount"),
        F.col("total_defaults").cast("bigint"), _rate(), _prob_pct())


def default_by_purpose(loans: DataFrame, scores: DataFrame) -> DataFrame:
    """Per purpose (NULL = unmapped code): loans, exposure, defaults, rate, mean prob."""
    s = _summary(loans, scores, "purpose", from_scores=False)
    return s.select("purpose", F.col("total_loans").cast("bigint"), _exposure(),
                    F.col("total_defaults").cast("bigint"), _rate(), _prob_pct())


def default_by_employment(loans: DataFrame, scores: DataFrame) -> DataFrame:
    """Per employment length: loans, defaults, rate and mean probability (no exposure)."""
    s = _summary(loans, scores, "employment_length", from_scores=False)
    return s.select("employment_length", F.col("total_loans").cast("bigint"),
                    F.col("total_defaults").cast("bigint"), _rate(), _prob_pct())


def exposure_by_term(loans: DataFrame, scores: DataFrame) -> DataFrame:
    """Per loan term: loans, exposure, defaults, default rate and mean probability,
    the duration counterpart of the purpose and employment views."""
    s = _summary(loans, scores, "term", from_scores=False)
    return s.select("term", F.col("total_loans").cast("bigint"), _exposure(),
                    F.col("total_defaults").cast("bigint"), _rate(), _prob_pct())


def exposure_by_checking_status(loans: DataFrame, scores: DataFrame) -> DataFrame:
    """Per checking-account status (NULL its own group): loans, exposure, defaults, default
    rate and mean probability."""
    s = _summary(loans, scores, "grade", from_scores=False)
    return s.select(F.col("grade").alias("checking_status"), F.col("total_loans").cast("bigint"), _exposure(),
                    F.col("total_defaults").cast("bigint"), _rate(), _prob_pct())


def applicant_detail(loans: DataFrame, scores: DataFrame) -> DataFrame:
    """One row per loan-score pair with applicant attributes, flag, probability, tier."""
    l = loans.select(
        "loan_id", "loan_amount", "term", "installment",
        F.col("grade").alias("checking_status"),
        F.col("sub_grade").alias("credit_history"),
        "employment_length", "home_ownership", "purpose",
        F.col("open_accounts").alias("existing_credits"),
        "loan_status",
        C.default_flag("loan_status").alias("is_default"))
    s = scores.select("loan_id", "default_probability", "risk_tier", "scored_at")
    return (l.join(s, "loan_id", "inner")
            .withColumn("default_prob_pct",
                        (F.col("default_probability") * F.lit(100)).cast("decimal(5,2)"))
            .select(*DETAIL_COLUMNS))


VIEWS = {
    "vw_portfolio_overview": portfolio_overview,
    "vw_risk_tier_summary": risk_tier_summary,
    "vw_default_by_purpose": default_by_purpose,
    "vw_default_by_employment": default_by_employment,
    "vw_applicant_detail": applicant_detail,
}


def register_views(spark: SparkSession, loans: DataFrame, scores: DataFrame) -> list[str]:
    """Create or replace the five KPI views as temporary views queryable with SQL."""
    for name, build in VIEWS.items():
        build(loans, scores).createOrReplaceTempView(name)
    return list(VIEWS)


def view_row_counts(spark: SparkSession, loans: DataFrame, scores: DataFrame) -> DataFrame:
    """Register the views, then count each one through SQL: ``view_name``, ``row_count``."""
    names = register_views(spark, loans, scores)
    parts = [spark.sql(f"SELECT '{n}' AS view_name, COUNT(*) AS row_count FROM {n}") for n in names]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("view_name", F.col("row_count").cast("bigint"))


# ---------------------------------------------------------------------------
# Report data: rankings, top-k, shares and slices
# ---------------------------------------------------------------------------

def _unrounded_rate(d: str, n: str) -> "F.Column":
    return F.col(d).cast("decimal(19,0)") / F.col(n).cast("decimal(19,0)")


SEGMENT_KEYS = ["risk_tier", "purpose", "employment_length"]


def ranked_segments(loans: DataFrame, scores: DataFrame) -> DataFrame:
    """Tier, purpose and employment segments ranked by default rate within each type.

    All three summaries come from one join and one aggregation over grouping sets,
    so the loan book and the scores are each scanned and shuffled once."""
    pairs = weighted_pairs(loans, scores, ["purpose", "employment_length"], ["risk_tier"])
    n = F.col("n_pairs")
    grouped = (pairs.groupingSets([[k] for k in SEGMENT_KEYS], *SEGMENT_KEYS)
               .agg(F.sum(n).alias("total_loans"), F.sum(F.col("_default") * n).alias("total_defaults"),
                    F.grouping_id().alias("_gid")))
    # grouping_id sets one bit per key left out, the first key being the highest bit.
    width = len(SEGMENT_KEYS)
    seg_type = None
    segment = None
    for i, k in enumerate(SEGMENT_KEYS):
        gid = (2 ** width - 1) - 2 ** (width - 1 - i)
        is_k = F.col("_gid") == gid
        seg_type = F.when(is_k, F.lit(k)) if seg_type is None else seg_type.when(is_k, F.lit(k))
        segment = F.when(is_k, F.col(k)) if segment is None else segment.when(is_k, F.col(k))
    stacked = grouped.select(
        seg_type.alias("segment_type"), segment.alias("segment"),
        F.col("total_loans").cast("bigint"), F.col("total_defaults").cast("bigint"),
        _rate(), _unrounded_rate("total_defaults", "total_loans").alias("_rate"))
    # A handful of segments per type: the window runs on the tiny summary.
    w = (Window.partitionBy("segment_type")
         .orderBy(F.desc("default_rate_pct"), F.desc("_rate"), F.asc_nulls_last("segment")))
    return (stacked.withColumn("rank_in_type", F.row_number().over(w).cast("int"))
            .drop("_rate"))


def top_risky_applicants(loans: DataFrame, scores: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` pairs with the highest stored probability (ties: lower loan_id, then
    earlier scored_at). Planned as a distributed take-ordered (per-task top-k)."""
    detail = applicant_detail(loans, scores.where(F.col("default_probability").isNotNull()))
    order = [F.desc("default_probability"), F.asc("loan_id"), F.asc("scored_at")]
    top = detail.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return top.select(F.row_number().over(w).cast("int").alias("position"), *DETAIL_COLUMNS)


def top_risky_per_purpose(loans: DataFrame, scores: DataFrame, k: int = 10) -> DataFrame:
    """Per purpose, the ``k`` riskiest pairs. The row_number filter is planned as a
    window group limit, so each task keeps only its local top ``k`` per purpose
    before the shuffle."""
    detail = applicant_detail(loans, scores.where(F.col("default_probability").isNotNull()))
    w = (Window.partitionBy("purpose")
         .orderBy(F.desc("default_probability"), F.asc("loan_id"), F.asc("scored_at")))
    ranked = detail.withColumn("position", F.row_number().over(w).cast("int"))
    return (ranked.where(F.col("position") <= k)
            .select("purpose", "position", "loan_id", "loan_amount", "loan_status",
                    "default_probability", "risk_tier", "scored_at"))


def tier_share(loans: DataFrame, scores: DataFrame) -> DataFrame:
    """Each tier's share of scored pairs and of scored exposure (the donut chart)."""
    s = _summary(loans, scores, "risk_tier", from_scores=True)
    # One row per tier: the totals window runs over that handful of rows.
    everything = Window.partitionBy()
    with_totals = (s.withColumn("_all_loans", F.sum("total_loans").over(everything))
                   .withColumn("_all_cents", F.sum("_cents").over(everything)))
    return with_totals.select(
        "risk_tier", F.col("total_loans").cast("bigint"),
        C.rate_pct("total_loans", "_all_loans").alias("loan_share_pct"),
        _exposure(),
        C.rounded_ratio(F.col("_cents") * F.lit(100), "_all_cents", 2, 5).alias("exposure_share_pct"))


def slice_applicants(loans: DataFrame, scores: DataFrame, tiers: list[str] | None = None,
                     purposes: list[str] | None = None,
                     ownership: list[str] | None = None) -> DataFrame:
    """Applicant detail filtered like the report's slicers: OR within a list, AND across
    lists, an empty list keeps everything, NULL never matches a non-empty list.

    The filters land on the scans (tiers on risk_scores, the others on loans), below
    the join."""
    if purposes:
        loans = loans.where(F.col("purpose").isin(list(purposes)))
    if ownership:
        loans = loans.where(F.col("home_ownership").isin(list(ownership)))
    if tiers:
        scores = scores.where(F.col("risk_tier").isin(list(tiers)))
    return applicant_detail(loans, scores)


def probability_by_credit_history(detail: DataFrame) -> DataFrame:
    """Mean default probability (percent) per credit history of a report slice."""
    return (detail.groupBy("credit_history")
            .agg(F.count(F.lit(1)).cast("bigint").alias("total_loans"),
                 F.sum(C.probability_points("default_probability")).alias("_bp_sum"),
                 F.count("default_probability").alias("_bp_n"))
            .select("credit_history", "total_loans", _prob_pct()))


def sliced_tier_summary(detail: DataFrame) -> DataFrame:
    """Risk tier summary of a report slice (rows of the applicant detail)."""
    return (detail.groupBy("risk_tier")
            .agg(F.count(F.lit(1)).alias("total_loans"),
                 F.sum(C.amount_cents("loan_amount")).alias("_cents"),
                 F.sum(F.when(F.col("is_default") == 1, 1).otherwise(0)).alias("total_defaults"),
                 F.sum(C.probability_points("default_probability")).alias("_bp_sum"),
                 F.count("default_probability").alias("_bp_n"))
            .select("risk_tier", F.col("total_loans").cast("bigint"), _exposure(),
                    F.col("total_defaults").cast("bigint"), _rate(), _prob_pct()))


def tier_default_lift(loans: DataFrame, scores: DataFrame, high: str = C.TIER_HIGH,
                      low: str = C.TIER_LOW) -> DataFrame:
    """High and Low tier default rates and how many times riskier High is than Low."""
    pairs = weighted_pairs(loans, scores.where(F.col("risk_tier").isin(high, low)), [],
                           ["risk_tier"])
    n = F.col("n_pairs")
    is_high = F.col("risk_tier") == high
    is_low = F.col("risk_tier") == low
    agg = pairs.agg(
        F.sum(F.when(is_high, n)).alias("_hn"), F.sum(F.when(is_high, n * F.col("_default"))).alias("_hd"),
        F.sum(F.when(is_low, n)).alias("_ln"), F.sum(F.when(is_low, n * F.col("_default"))).alias("_ld"))
    high_rate = F.col("_hd").cast("double") / F.col("_hn").cast("double")
    low_rate = F.col("_ld").cast("double") / F.col("_ln").cast("double")
    ratio = F.when((F.col("_hn") > 0) & (F.col("_ln") > 0) & (F.col("_ld") > 0),
                   (F.col("_hd").cast("double") * F.col("_ln").cast("double"))
                   / (F.col("_hn").cast("double") * F.col("_ld").cast("double")))
    return agg.select(C.rate_pct("_hd", "_hn").alias("high_default_rate_pct"),
                      C.rate_pct("_ld", "_ln").alias("low_default_rate_pct"),
                      ratio.alias("high_to_low_ratio"))


def score_calibration_check(loans: DataFrame, scores: DataFrame) -> DataFrame:
    """Per tier: pairs, mean predicted percent and actual defaults, ordered by the
    predicted percent descending (NULL last), then tier."""
    s = _summary(loans, scores, "risk_tier", from_scores=True)
    return (s.select("risk_tier", F.col("total_loans").cast("bigint"), _prob_pct(),
                     F.col("total_defaults").cast("bigint").alias("actual_defaults"))
            .orderBy(F.desc_nulls_last("avg_default_prob_pct"), F.asc("risk_tier")))


def tier_distribution(scores: DataFrame) -> DataFrame:
    """Stored score rows per tier, most frequent first, then tier."""
    return (scores.groupBy("risk_tier").agg(F.count(F.lit(1)).cast("bigint").alias("loans"))
            .orderBy(F.desc("loans"), F.asc("risk_tier")))
