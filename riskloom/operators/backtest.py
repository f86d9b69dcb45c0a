"""Walk-forward test of a default model: each month is predicted from earlier months only.

The model is naive Bayes: every attribute value moves the log-odds of default by what it
did to earlier applicants. It needs nothing but counts per month and value, whose running
sums are the models of all months. So one pass over the applicants trains them all, however
many months there are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions import columns as C
from riskloom.operators import evaluation, intake
from riskloom.operators.features import LABEL
from riskloom.operators.profile import ATTRIBUTES
from riskloom.session import stored

#: Measures are read in bands; amounts double every second band.
BANDS = {"credit_amount": "floor(2 * log2(credit_amount + 1))",
         "duration_months": "least(duration_months div 6, 12)",
         "age": "least(age div 5, 15)"}
#: A value counts as if so many more applicants with the average default rate had it.
PRIOR_APPLICANTS = 5
PREDICTIONS_SCHEMA = f"file_name string, line_no bigint, month date, {LABEL} int, trained_on bigint, probability double"


def predict_forward(lines: DataFrame) -> DataFrame:
    """``(file_name, line_no, month, is_default, trained_on, probability)`` per applicant.

    ``month`` is that of the landed file's business date. Months are left out until earlier
    ones hold both defaults and paid loans, and so are applicants without a month.
    ``trained_on`` counts the earlier applicants with a known outcome.
    """
    values = [F.expr(BANDS.get(a, a)).cast("string").alias(a) for a in ATTRIBUTES]
    applicants = stored(
        intake.parse_applicant_lines(lines).where(C.business_date("file_name").isNotNull())
        .select(*intake.LINE_KEY, F.trunc(C.business_date("file_name"), "month").alias("month"),
                C.default_from_target("default_label").alias(LABEL), *values), "dated-applicants")
    known = [F.count(LABEL).alias("n"), F.count_if(F.col(LABEL) == 1).alias("bad")]
    earlier = lambda *keys: Window.partitionBy(*keys).orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    before = lambda count, *keys: F.sum(count).over(earlier(*keys))

    # One row per month.
    months = (applicants.groupBy("month").agg(*known)
              .select("month", before("n").alias("trained_on"), before("bad").alias("trained_bad"))
              .where("trained_bad > 0 and trained_bad < trained_on")
              .select("month", "trained_on", (F.col("trained_bad") / F.col("trained_on")).alias("rate")))
    pairs = F.array(*[F.struct(F.lit(a).alias("attribute"), F.col(a).alias("value")) for a in ATTRIBUTES])
    counts = applicants.select("month", LABEL, F.inline(pairs)).groupBy("attribute", "value", "month").agg(*known)
    group = ["attribute", "value"]
    rate = (F.col("bad") + PRIOR_APPLICANTS * F.col("rate")) / (F.col("n") + PRIOR_APPLICANTS)
    # Read back from a table, whose size Spark knows when it chooses the joins.
    weights = stored(
        counts.select(*group, "month", before("n", *group).alias("n"), before("bad", *group).alias("bad"))
        .where("n > 0").join(months, "month")
        .select(*group, "month", (_log_odds(rate) - _log_odds(F.col("rate"))).alias("weight")), "value-weights")

    # There is one row per month, so applicants need not be gathered by month.
    scored = applicants.join(F.broadcast(months), "month")
    for a in ATTRIBUTES:
        own = weights.where(F.col("attribute") == a).select("month", F.col("value").alias(a), F.col("weight").alias(f"_{a}"))
        scored = scored.join(own, ["month", a], "left")
    log_odds = sum((F.coalesce(f"_{a}", F.lit(0.0)) for a in ATTRIBUTES), _log_odds(F.col("rate")))
    return scored.select(*intake.LINE_KEY, "month", LABEL, "trained_on", (1 / (1 + F.exp(-log_odds))).alias("probability"))


def _log_odds(p: Column) -> Column:
    return F.ln(p / (1 - p))


def quality_by_month(predictions: DataFrame) -> DataFrame:
    """AUC, mean probability and default rate of every tested month's known outcomes.

    AUC compares probabilities rounded to four places, so a month has few distinct ones.
    It is NULL where a month holds one class only.
    """
    known = predictions.where(F.col(LABEL).isNotNull())
    counts = known.groupBy("month", F.round("probability", 4).alias("probability")).agg(
        F.sum(LABEL).alias("pos"), F.sum(1 - F.col(LABEL)).alias("neg"))
    auc = evaluation.auc_from_counts(counts, "probability", ["month"], fail_on_one_class=False)
    return auc.join(known.groupBy("month").agg(F.avg("probability").alias("mean_probability"),
                                               F.avg(LABEL).alias("default_rate")), "month")
