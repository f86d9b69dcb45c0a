"""A default model on all attributes that applicants state, not only those in the loan book.

Attributes are hashed into a vector of fixed length, so unknown codes need no code book
and drop nobody. Missing a default costs several times as much as a false alarm, and the
cut on the probability follows from that.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom import schemas
from riskloom.functions import columns as C
from riskloom.operators import evaluation, intake
from riskloom.operators.features import LABEL, stratified_folds
from riskloom.session import stored

ATTRIBUTES = [name for name in schemas.FIELD_NAMES if name != "default_label"]
#: Attributes that are measured; the others have few values, each with its own weight.
MEASURES = ["credit_amount", "duration_months", "age"]
#: One applicant in so many is kept for the test.
TEST_EVERY = 5
#: False alarms that cost as much as one missed default.
MISSED_COST = 5
HASHED_FEATURES = 1 << 12
#: Applicants whose vectors one task holds while the model is fitted.
ROWS_PER_TASK = 250_000
SCORES_SCHEMA = (f"file_name string, line_no bigint, {LABEL} int, in_test boolean, probability double, "
                 "predicted_default int")


def score_profiles(lines: DataFrame, missed_cost: float = MISSED_COST, keep: list[str] | None = None) -> DataFrame:
    """``(file_name, line_no, is_default, in_test, probability, predicted_default)`` per valid line.

    Applicants without a known outcome are scored, but have no ``in_test``. The attributes
    in ``keep`` are returned as well.
    """
    parsed = intake.parse_applicant_lines(lines).withColumn(LABEL, C.default_from_target("default_label"))
    applicants = stored(parsed.drop("default_label"), "profiles")
    fold = stratified_folds(applicants, TEST_EVERY, F.concat_ws(":", "line_no", "file_name"))
    rows = applicants.select("*", (fold == 1).alias("in_test"),
                             *[F.log1p(a).alias(f"log_{a}") for a in MEASURES])
    hasher = FeatureHasher(inputCols=[*ATTRIBUTES, *[f"log_{a}" for a in MEASURES]], outputCol="features",
                           categoricalCols=[a for a in ATTRIBUTES if a not in MEASURES],
                           numFeatures=HASHED_FEATURES)
    model = Pipeline(stages=[hasher, LogisticRegression(labelCol=LABEL, regParam=1e-4)])
    p = vector_to_array("probability")[1]
    return (model.fit(_spread(rows.where(~F.col("in_test")), applicants.count())).transform(rows)
            .select(*intake.LINE_KEY, LABEL, "in_test", p.alias("probability"),
                    (p * missed_cost > 1 - p).cast("int").alias("predicted_default"), *(keep or [])))


def _spread(rows: DataFrame, applicants: int) -> DataFrame:
    """``rows`` in so many parts that a task holds few: stored compactly, they take far more memory as vectors."""
    parts = -(-applicants // ROWS_PER_TASK)
    return rows.repartition(parts, *intake.LINE_KEY) if parts > rows.rdd.getNumPartitions() else rows


def held_out_quality(scored: DataFrame, missed_cost: float = MISSED_COST) -> tuple[DataFrame, DataFrame]:
    """The classification report of the test rows, and one row with their AUC and cost.

    ``constant_cost`` is what the cheaper of the two constant predictions would cost."""
    tested = scored.where("in_test")
    report = evaluation.classification_report(tested, LABEL, "predicted_default")
    defaults = F.col(LABEL) == 1
    predicted = F.col("predicted_default") == 1
    costs = tested.agg(
        F.lit(evaluation.model_auc(tested, label=LABEL)).alias("auc"),
        (F.count_if(defaults & ~predicted) * missed_cost + F.count_if(~defaults & predicted)).alias("cost"),
        F.least(F.count_if(defaults) * missed_cost, F.count_if(~defaults)).alias("constant_cost"))
    return report, costs
