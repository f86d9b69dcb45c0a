"""Publishes scores, and what follows from them, in a store's catalog schema.

The KPI views are permanent: they are stored as SQL over the views of the loan book and of
the published scores, and show new rows as soon as either table is replaced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom import schemas
from riskloom.functions import columns as C
from riskloom.operators import audits, features, history, kpi_changes, recalibration
from riskloom.session import run_folder, stored
from riskloom.sources import tables
from riskloom.sources.store import TableStore

PUBLISHED = "published_scores"
SET_ASIDE = "set_aside_scores"
#: Score and loan rows that one task judges. The stored tables have a fixed number of
#: buckets, which would grow with them.
ROWS_PER_TASK = 500_000

_DEFAULT = f"l.loan_status = '{C.DEFAULT_STATUS}'"
_DEFAULTS = f"count_if({_DEFAULT})"


def _ratio(part: str, total: str, kind: str) -> str:
    """An exact quotient, rounded half away from zero; NULL where there is nothing to divide by."""
    scale = kind.split(",")[1].rstrip(")")
    return f"CAST(round(CAST({part} AS DECIMAL(30,4)) / nullif({total}, 0), {scale}) AS {kind})"


_EXPOSURE = "CAST(sum(l.loan_amount) AS DECIMAL(22,2)) AS total_exposure"
_MEAN = _ratio("sum(l.loan_amount)", "count(l.loan_amount)", "DECIMAL(16,6)") + " AS avg_loan_amount"
_RATE = _ratio(f"100 * {_DEFAULTS}", "count(*)", "DECIMAL(5,2)") + " AS default_rate_pct"
_CHANCE = _ratio("100 * sum(s.default_probability)", "count(s.default_probability)", "DECIMAL(5,2)") + " AS avg_default_prob_pct"


def _grouped(key: str, *measures: str) -> str:
    return (f"SELECT {key}, count(*) AS total_loans, {', '.join(measures)} "
            f"FROM {{loans}} l JOIN {{scores}} s ON l.loan_id = s.loan_id GROUP BY {key}")


#: The permanent views; ``{loans}`` and ``{scores}`` stand for what they read.
VIEW_SQL = {
    "vw_portfolio_overview": f"""
        SELECT count(*) AS total_loans, {_EXPOSURE}, {_MEAN}, if(count(*) > 0, {_DEFAULTS}, NULL) AS total_defaults, {_RATE},
               CAST(if(count(*) > 0, coalesce(sum(l.loan_amount) FILTER (WHERE {_DEFAULT}), 0), NULL) AS DECIMAL(22,2))
                   AS total_defaulted_amount,
               {_ratio("100 * sum(s.default_probability)", "count(s.default_probability)", "DECIMAL(13,8)")}
                   AS avg_default_probability_pct
        FROM {{loans}} l JOIN {{scores}} s ON l.loan_id = s.loan_id""",
    "vw_risk_tier_summary": _grouped("s.risk_tier", _EXPOSURE, _MEAN, f"{_DEFAULTS} AS total_defaults", _RATE, _CHANCE),
    "vw_default_by_purpose": _grouped("l.purpose", _EXPOSURE, f"{_DEFAULTS} AS total_defaults", _RATE, _CHANCE),
    "vw_default_by_employment": _grouped("l.employment_length", f"{_DEFAULTS} AS total_defaults", _RATE, _CHANCE),
    "vw_applicant_detail": f"""
        SELECT l.loan_id, l.loan_amount, l.term, l.installment, l.grade AS checking_status, l.sub_grade AS credit_history,
               l.employment_length, l.home_ownership, l.purpose, l.open_accounts AS existing_credits, l.loan_status,
               if({_DEFAULT}, 1, 0) AS is_default, s.default_probability,
               CAST(100 * s.default_probability AS DECIMAL(5,2)) AS default_prob_pct, s.risk_tier, s.scored_at
        FROM {{loans}} l JOIN {{scores}} s ON l.loan_id = s.loan_id""",
}


def create_kpi_views(store: TableStore, scores: str = PUBLISHED) -> list[str]:
    """Create or replace the permanent KPI views over the stored loans and ``scores``."""
    for name, sql in VIEW_SQL.items():
        text = sql.format(loans=store.view("loans"), scores=store.view(scores))
        store.spark.sql(f"CREATE OR REPLACE VIEW {store.view(name)} AS {text}")
    return list(VIEW_SQL)


def judged_scores(scores: DataFrame, loans: DataFrame) -> DataFrame:
    """Every score row with its verdict, worked out in so many tasks that each one holds few loans."""
    parts = -(-(scores.count() + loans.count()) // ROWS_PER_TASK) or 1
    return audits.score_verdicts(scores.repartition(parts, "loan_id"),
                                 loans.select("loan_id").repartition(parts, "loan_id"))


def publish_scores(store: TableStore) -> DataFrame:
    """Publish one current score per loan from the stored score rows; returns every row's verdict.

    The other rows go to ``set_aside_scores`` with their verdict. Readers of
    ``published_scores`` and of the KPI views see the old scores until all new ones are
    there, so a stop at any point leaves a complete set. A rerun changes nothing.
    """
    judged = stored(judged_scores(store.read("risk_scores"), store.read("loans")), "score-verdicts")
    out = F.col("verdict") == "published"
    store.overwrite(SET_ASIDE, judged.where(~out))
    store.overwrite(PUBLISHED, judged.where(out).select(*schemas.SCORE_COLUMNS))
    create_kpi_views(store)
    return (store.read(PUBLISHED, schemas.RISK_SCORES).withColumn("verdict", F.lit("published"))
            .unionByName(store.read(SET_ASIDE, judged.schema)))


# What the running KPIs are derived from, and the KPIs after each batch of changes.
KPI_LOANS, KPI_SCORES, KPI_TOTALS = "kpi_loans", "kpi_scores", "kpi_totals"
_BATCH = "batch long"
_KPI_LOANS = f"member_id long, loan_id long, loan_amount decimal(12,2), loan_status string, purpose string, employment_length string, {_BATCH}"
_KPI_SCORES = f"loan_id long, default_probability decimal(5,4), risk_tier string, scored_at timestamp, {_BATCH}"
_KPI_TOTALS = f"segment_type string, segment string, {', '.join(f'{s} decimal(38,0)' for s in kpi_changes.SUMS)}, {_BATCH}"


def refresh_kpis(store: TableStore, batch: int, loans: DataFrame, scores: DataFrame) -> None:
    """Add one batch of new loans and scores to the running KPIs.

    Batches are numbered upwards. Each one reads only what earlier ones stored, and all
    its rows carry its number, so after a stop the same batch can simply run again.
    """
    earlier = F.col("batch") < batch
    held_loans = store.read(KPI_LOANS, _KPI_LOANS).where(earlier).drop("batch")
    held_scores = store.read(KPI_SCORES, _KPI_SCORES).where(earlier).drop("batch")
    new_loans, new_scores = loans.select(*held_loans.columns), scores.select(*held_scores.columns)
    change = kpi_changes.kpi_change(held_loans, held_scores, new_loans, new_scores)
    totals = kpi_changes.added(_totals_after(store, batch - 1), change)
    number = F.lit(batch).cast("long").alias("batch")
    store.append(KPI_TOTALS, totals.select("*", number))
    store.append(KPI_LOANS, new_loans.select("*", number))
    store.append(KPI_SCORES, new_scores.select("*", number))


def running_kpis(store: TableStore, batch: int | None = None) -> DataFrame:
    """The KPIs after a batch of changes, the last one by default."""
    return kpi_changes.segment_kpis(_totals_after(store, batch))


def _totals_after(store: TableStore, batch: int | None) -> DataFrame:
    totals = store.read(KPI_TOTALS, _KPI_TOTALS)
    if batch is not None:
        totals = totals.where(F.col("batch") <= batch)
    last = totals.agg(F.max("batch")).first()[0]
    # A batch that ran twice has stored its totals twice.
    return totals.where(F.col("batch") == F.lit(last).cast("long")).drop("batch").dropDuplicates(kpi_changes.SEGMENT)


def portfolio_on_past_dates(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """The portfolio per risk tier as it stood on every date on which it changed.

    Also keeps the ``score_history`` in the store, from which ``history.tiers_on`` answers
    for any other date."""
    store = TableStore(spark, store_root or run_folder(spark, "score-history"))
    loans = tables.loans(spark, root)
    store.overwrite("score_history", history.score_periods(loans, tables.risk_scores(spark, root)))
    return history.tiers_over_time(loans, store.read("score_history", history.PERIODS_SCHEMA))


def recalibrate_scores(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """Every stored score with the default probability observed on loans that no model learned from.

    Also writes ``calibration_error`` to the store: the squared errors before and after, on
    the loans that were not used here."""
    store = TableStore(spark, store_root or run_folder(spark, "recalibration"))
    loans, scores = tables.loans(spark, root), tables.risk_scores(spark, root)
    unseen = features.stratified_split(features.labelled_loans(loans)).where("in_test").select("loan_id")
    model = recalibration.fit_calibration(loans.join(unseen, "loan_id", "left_semi"), scores)
    others = loans.join(unseen, "loan_id", "left_anti")
    store.overwrite("calibration_error", recalibration.squared_errors(others, scores, model))
    return recalibration.calibrate(scores, model)
