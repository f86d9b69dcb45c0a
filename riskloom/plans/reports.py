"""Read-only reports over a folder of tables (``root``): KPIs, audits, score quality.

Each function takes ``(spark, root)``, scans only the tables and columns it needs and
returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators import audits, evaluation, kpis
from riskloom.sources import tables as T

# Report slicer selections used by the deep-dive page of the portfolio report.
SLICE_TIERS = ["High", "Medium"]
SLICE_PURPOSES = ["education", "others", "car (new)"]
HISTORY_OWNERSHIP = ["rent", "free"]
TIER_SLICE_PURPOSES = ["car (new)", "car (used)", "business"]
TIER_SLICE_OWNERSHIP = ["rent"]


def _book(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    return T.loans(spark, root), T.risk_scores(spark, root)


def portfolio_overview(spark: SparkSession, root: str) -> DataFrame:
    """One-row summary of scored loans: count, exposure, defaults, rates, mean probability."""
    return kpis.portfolio_overview(*_book(spark, root))


def risk_tier_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per risk tier: loans, exposure, mean amount, defaults, default rate, mean probability."""
    return kpis.risk_tier_summary(*_book(spark, root))


def default_by_purpose(spark: SparkSession, root: str) -> DataFrame:
    """Per loan purpose: loans, exposure, defaults, default rate and mean probability."""
    return kpis.default_by_purpose(*_book(spark, root))


def default_by_employment(spark: SparkSession, root: str) -> DataFrame:
    """Per employment length: loans, defaults, default rate and mean probability."""
    return kpis.default_by_employment(*_book(spark, root))


def exposure_by_term(spark: SparkSession, root: str) -> DataFrame:
    """Per loan term: loans, exposure, defaults, default rate and mean probability."""
    return kpis.exposure_by_term(*_book(spark, root))


def exposure_by_checking_status(spark: SparkSession, root: str) -> DataFrame:
    """Per checking-account status: loans, exposure, defaults, default rate and mean
    probability; also registered as the view ``vw_exposure_by_checking_status``."""
    view = kpis.exposure_by_checking_status(*_book(spark, root))
    view.createOrReplaceTempView("vw_exposure_by_checking_status")
    return view


def misclassification_cost_by_cut(spark: SparkSession, root: str) -> DataFrame:
    """What each probability cut would cost if a missed default costs five false alarms."""
    return evaluation.misclassification_cost_by_cut(*_book(spark, root))


def applicant_detail(spark: SparkSession, root: str) -> DataFrame:
    """One row per loan-score pair with applicant attributes, flag, probability and tier."""
    return kpis.applicant_detail(*_book(spark, root))


def ranked_segments(spark: SparkSession, root: str) -> DataFrame:
    """Tiers, purposes and employment lengths ranked by default rate within each type."""
    return kpis.ranked_segments(*_book(spark, root))


def top_risky_applicants(spark: SparkSession, root: str) -> DataFrame:
    """The ten loan-score pairs with the highest stored default probability."""
    return kpis.top_risky_applicants(*_book(spark, root))


def top_risky_per_purpose(spark: SparkSession, root: str) -> DataFrame:
    """For each purpose, the ten loan-score pairs with the highest stored probability."""
    return kpis.top_risky_per_purpose(*_book(spark, root))


def tier_share(spark: SparkSession, root: str) -> DataFrame:
    """Each tier's share of scored pairs and of scored exposure."""
    return kpis.tier_share(*_book(spark, root))


def slice_applicants(spark: SparkSession, root: str) -> DataFrame:
    """Applicant detail for the High and Medium tiers and three purposes (report slicers)."""
    return kpis.slice_applicants(*_book(spark, root), tiers=SLICE_TIERS,
                                 purposes=SLICE_PURPOSES, ownership=[])


def probability_by_credit_history(spark: SparkSession, root: str) -> DataFrame:
    """Mean default probability per credit history for renters and free housing."""
    detail = kpis.slice_applicants(*_book(spark, root), tiers=[], purposes=[],
                                   ownership=HISTORY_OWNERSHIP)
    return kpis.probability_by_credit_history(detail)


def sliced_tier_summary(spark: SparkSession, root: str) -> DataFrame:
    """Tier summary of renters' car and business loans."""
    detail = kpis.slice_applicants(*_book(spark, root), tiers=[],
                                   purposes=TIER_SLICE_PURPOSES, ownership=TIER_SLICE_OWNERSHIP)
    return kpis.sliced_tier_summary(detail)


def tier_default_lift(spark: SparkSession, root: str) -> DataFrame:
    """High and Low tier default rates and how many times riskier High is."""
    return kpis.tier_default_lift(*_book(spark, root))


def score_calibration_check(spark: SparkSession, root: str) -> DataFrame:
    """Per tier: pairs, mean predicted percent and actual defaults, by predicted percent."""
    return kpis.score_calibration_check(*_book(spark, root))


def tier_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Stored score rows per tier, most frequent first."""
    return kpis.tier_distribution(T.risk_scores(spark, root))


def register_kpi_views(spark: SparkSession, root: str) -> DataFrame:
    """Register the five KPI views for SQL and return each view's row count."""
    return kpis.view_row_counts(spark, *_book(spark, root))


def latest_score_per_loan(spark: SparkSession, root: str) -> DataFrame:
    """One current score per loan: latest run, then highest probability, then tier."""
    return audits.latest_score_per_loan(T.risk_scores(spark, root))


def current_risk_tier_summary(spark: SparkSession, root: str) -> DataFrame:
    """Risk tier summary over each loan's current score only."""
    loans, scores = _book(spark, root)
    return kpis.risk_tier_summary(loans, audits.latest_score_per_loan(scores))


def tier_migration(spark: SparkSession, root: str) -> DataFrame:
    """Moves from the first to the latest scoring run's tier for rescored loans."""
    return audits.tier_migration(T.risk_scores(spark, root))


def loans_null_counts(spark: SparkSession, root: str) -> DataFrame:
    """NULL count per loan-book column that has any."""
    return audits.loans_null_counts(T.loans(spark, root))


def loan_status_audit(spark: SparkSession, root: str) -> DataFrame:
    """Every stored loan status spelling, its row count and whether it counts as default."""
    return audits.loan_status_audit(T.loans(spark, root))


def duplicate_load_report(spark: SparkSession, root: str) -> DataFrame:
    """Members loaded more than once, with their loan ids and whether the rows agree."""
    return audits.duplicate_load_report(T.loans(spark, root))


def score_coverage_audit(spark: SparkSession, root: str) -> DataFrame:
    """Loans without a score and scores without a loan."""
    return audits.score_coverage_audit(*_book(spark, root))


def tier_consistency_audit(spark: SparkSession, root: str) -> DataFrame:
    """Score rows whose tier cannot come from their stored probability."""
    return audits.tier_consistency_audit(T.risk_scores(spark, root))


def verify_loans_load(spark: SparkSession, root: str) -> DataFrame:
    """Loan count, defaults and default rate of the stored loan book."""
    return audits.verify_loans_load(T.loans(spark, root))


def stored_score_auc(spark: SparkSession, root: str) -> DataFrame:
    """Exact ROC AUC of stored probabilities against loan outcomes."""
    return evaluation.stored_score_auc(*_book(spark, root))


def auc_by_purpose(spark: SparkSession, root: str) -> DataFrame:
    """Exact ROC AUC of stored probabilities within each purpose."""
    return evaluation.auc_by_purpose(*_book(spark, root))


def binned_roc_auc(spark: SparkSession, root: str) -> DataFrame:
    """ROC AUC from at most 1,000 score thresholds, for very large books."""
    return evaluation.binned_roc_auc(*_book(spark, root))


def stored_score_classification_report(spark: SparkSession, root: str) -> DataFrame:
    """Precision, recall, F1 and support of stored scores cut at 0.5."""
    return evaluation.stored_score_classification_report(*_book(spark, root))


def calibration_by_score_band(spark: SparkSession, root: str) -> DataFrame:
    """Observed default rate against mean probability in ten probability bands."""
    return evaluation.calibration_by_score_band(*_book(spark, root))


def score_drift_by_run(spark: SparkSession, root: str) -> DataFrame:
    """Per scoring day: score rows, mean probability and tier shares."""
    return audits.score_drift_by_run(T.risk_scores(spark, root))
