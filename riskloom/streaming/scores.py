"""Streaming KPI maintenance and scoring of newly appended loans.

* The tier summary is a native stateful streaming aggregation: score rows arrive as a
  file stream, join the stored loan book (a static table) on ``loan_id`` and update
  per-tier running sums whose state lives in the query checkpoint. Each trigger
  rewrites the small summary table, so a restart resumes from the saved state without
  losing or recounting score rows.
* New loans are scored with the model the last scoring run kept and its category
  encoding. Their scores join ``risk_scores``; a loan that has one there is left out, so
  a repeated micro-batch adds nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from riskloom import schemas
from riskloom.functions import columns as C
from riskloom.operators import models
from riskloom.sources.store import TableStore
from riskloom.sources.tables import file_stream

TIER_STATE = "stream_tier_state"


def score_rows(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    return file_stream(spark, schemas.RISK_SCORES, landing_dir, max_files_per_trigger)


def start_tier_summary(spark: SparkSession, landing_dir: str, loans: DataFrame, store: TableStore,
                       checkpoint: str, available_now: bool = True,
                       max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Maintain per-tier running sums of score rows joined to the loan book."""
    loan_side = loans.select("loan_id", "loan_amount", C.default_flag("loan_status").alias("_default"))
    pairs = score_rows(spark, landing_dir, max_files_per_trigger).join(loan_side, "loan_id", "inner")
    cents = C.amount_cents("loan_amount")
    state = pairs.groupBy("risk_tier").agg(
        F.count(F.lit(1)).alias("total_loans"),
        F.sum(cents).alias("_cents"),
        F.count("loan_amount").alias("_amount_n"),
        F.sum("_default").alias("total_defaults"),
        F.sum(C.probability_points("default_probability")).alias("_bp_sum"),
        F.count("default_probability").alias("_bp_n"))

    def publish(df: DataFrame, batch_id: int) -> None:
        store.overwrite(TIER_STATE, df)

    writer = (state.writeStream.outputMode("complete").foreachBatch(publish)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


TIER_STATE_SCHEMA = T.StructType([
    T.StructField("risk_tier", T.StringType()),
    T.StructField("total_loans", T.LongType()),
    T.StructField("_cents", T.DecimalType(38, 0)),
    T.StructField("_amount_n", T.LongType()),
    T.StructField("total_defaults", T.LongType()),
    T.StructField("_bp_sum", T.LongType()),
    T.StructField("_bp_n", T.LongType()),
])


def tier_summary(store: TableStore) -> DataFrame:
    """The current per-tier summary, with the columns and rounding of the batch view."""
    s = store.read(TIER_STATE, TIER_STATE_SCHEMA)
    return s.select(
        "risk_tier", F.col("total_loans").cast("bigint"),
        C.cents_to_amount("_cents").alias("total_exposure"),
        C.mean_amount("_cents", "_amount_n").alias("avg_loan_amount"),
        F.col("total_defaults").cast("bigint"),
        C.rate_pct("total_defaults", "total_loans").alias("default_rate_pct"),
        C.mean_points_pct("_bp_sum", "_bp_n").alias("avg_default_prob_pct"))


def appended_loans(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    return file_stream(spark, schemas.LOANS, landing_dir, max_files_per_trigger)


def start_scoring(spark: SparkSession, landing_dir: str, model, encoding: DataFrame,
                  store: TableStore, checkpoint: str, available_now: bool = True,
                  max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Score each micro-batch of appended loans with ``model`` and store the scores."""
    def score(df: DataFrame, batch_id: int) -> None:
        first, last = df.agg(F.min("loan_id"), F.max("loan_id")).first()
        scored = store.read("risk_scores").where(F.col("loan_id").between(first, last)).select("loan_id")
        new = df.join(scored, "loan_id", "left_anti").select(*df.columns)
        store.append("risk_scores", models.score_all(model, new, encoding, as_of=dt.datetime.now(dt.timezone.utc)))

    writer = (appended_loans(spark, landing_dir, max_files_per_trigger).writeStream
              .foreachBatch(score).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
