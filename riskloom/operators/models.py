"""Default models: penalised logistic regression and gradient-boosted trees (Spark ML).

Both are fitted on the training rows of the stratified split, compared by exact test
AUC (a tie keeps boosting), and the kept model scores every loan. The encoded rows are
written once to a compact table, which both fits and their evaluation read; boosting
checkpoints its intermediate state to the cluster's checkpoint folder every few trees,
so a lost executor does not replay the whole ensemble.
"""

from __future__ import annotations

import datetime as dt
import math
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier, LogisticRegression
from pyspark.ml.feature import Bucketizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions import columns as C
from riskloom.operators import evaluation
from riskloom.operators.features import FEATURES, LABEL, build_feature_matrix, in_test, labelled_loans
from riskloom.session import checkpoint_root, stored

LOGISTIC, BOOSTING = "logistic", "boosting"

# Model settings of the scoring job.
LOGISTIC_MAX_ITER = 1000
LOGISTIC_C = 1.0
GBT_TREES = 200
GBT_STEP = 0.05
GBT_DEPTH = 4
GBT_SEED = 42
GBT_MAX_BINS = 32
# Rows per training partition: enough work per task to amortise the per-tree jobs.
ROWS_PER_TRAIN_PARTITION = 25_000
# Growing a tree takes many short jobs: tasks of fewer rows cost more than they save, and
# with more rows each, the distinct rows of a large book leave most cores idle.
ROWS_PER_TREE_PARTITION = 100_000


def assemble(matrix: DataFrame) -> DataFrame:
    """Add the ``features`` vector (plain numbers, no categorical metadata)."""
    return VectorAssembler(inputCols=FEATURES, outputCol="features",
                           handleInvalid="keep").transform(
        matrix.withColumn("label", F.col(LABEL).cast("double")))


@dataclass
class SplitData:
    train: DataFrame
    test: DataFrame
    rows: DataFrame
    n_train: int
    persisted: list

    def release(self) -> None:
        """Unpersist every frame this split cached."""
        for frame in self.persisted:
            frame.unpersist()


def prepare(loans: DataFrame, seed: str = "42", test_fraction: float = 0.2) -> SplitData:
    """Feature matrix and split, encoded once and read back from a table in the shared folder.

    The training rows are not cached: the logistic fit keeps its own blocks of them, and
    trees are grown on grouped ones."""
    is_test = in_test(labelled_loans(loans), test_fraction, seed)
    data = assemble(stored(build_feature_matrix(loans).withColumn("in_test", is_test), "feature-matrix"))
    train = data.where(~F.col("in_test"))
    n_train = train.count()
    return SplitData(for_training(train, n_train), data.where(F.col("in_test")), data, n_train, [])


def for_training(train: DataFrame, n_train: int, rows_per_part: int = ROWS_PER_TRAIN_PARTITION) -> DataFrame:
    """``train`` in no more partitions than give each task a useful amount of work."""
    parts = max(2, min(train.rdd.getNumPartitions(), -(-n_train // rows_per_part)))
    return train.coalesce(parts)


def fit_logistic(train: DataFrame, n_train: int, c: float = LOGISTIC_C,
                 max_iter: int = LOGISTIC_MAX_ITER):
    """L2-penalised logistic regression on unscaled features.

    Minimises sum(log loss) + ||w||^2 / (2C) with an unpenalised intercept. Spark
    averages the loss, so the same minimiser has regParam = 1 / (C * n_train);
    standardisation only conditions the solver (the penalty stays on raw weights)."""
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=max_iter,
                            regParam=1.0 / (c * max(1, n_train)), elasticNetParam=0.0,
                            standardization=False, fitIntercept=True, tol=1e-12)
    return lr.fit(train)


def fit_gbt(train: DataFrame, trees: int = GBT_TREES, step: float = GBT_STEP,
            depth: int = GBT_DEPTH, seed: int = GBT_SEED, max_bins: int = GBT_MAX_BINS) -> PipelineModel:
    """Boosted regression trees with log loss and no subsampling.

    Trees see a feature in ``max_bins`` bins at most, so rows with the same bins and label
    are alike to them. Those are trained as one row that weighs as much as all of them,
    and a tree costs what the bins in use do, however many loans share them."""
    checkpoint_root(train.sparkSession)
    *cutting, assembler = _binning(train, max_bins)
    # Grouped as plain numbers; only the groups are made into vectors.
    bins = PipelineModel(cutting).transform(train).groupBy(*assembler.getInputCols(), "label")
    alike = (assembler.transform(bins.agg(F.count(F.lit(1)).cast("double").alias("weight")))
             .select("binned", "label", "weight").persist(StorageLevel.MEMORY_AND_DISK))
    gbt = GBTClassifier(featuresCol="binned", labelCol="label", weightCol="weight", maxIter=trees, stepSize=step,
                        maxDepth=depth, seed=seed, subsamplingRate=1.0, lossType="logistic",
                        maxBins=max_bins, checkpointInterval=10)
    try:
        return PipelineModel([*cutting, assembler, gbt.fit(for_training(alike, alike.count(), ROWS_PER_TREE_PARTITION))])
    finally:
        alike.unpersist()


def _binning(train: DataFrame, max_bins: int) -> list:
    """Stages that add ``binned``: the features, those with many values cut at their quantiles."""
    distinct = train.agg(*[F.approx_count_distinct(f).alias(f) for f in FEATURES]).first()
    wide = [f for f in FEATURES if distinct[f] > max_bins]
    if not wide:
        return [VectorAssembler(inputCols=FEATURES, outputCol="binned", handleInvalid="keep")]
    shares = [k / max_bins for k in range(1, max_bins)]
    cuts = [sorted(set(c)) for c in train.approxQuantile(wide, shares, 0.1 / max_bins)]
    bins = {f: f"{f}_bin" for f in wide}
    return [Bucketizer(splitsArray=[[-math.inf, *c, math.inf] for c in cuts], inputCols=wide,
                       outputCols=list(bins.values()), handleInvalid="keep"),
            VectorAssembler(inputCols=[bins.get(f, f) for f in FEATURES], outputCol="binned", handleInvalid="keep")]


def coefficients(model) -> list[tuple[str, float]]:
    """(term, coefficient) for the eight features in matrix order, then the intercept."""
    ws = [float(x) for x in model.coefficients.toArray()]
    return list(zip(FEATURES, ws)) + [("intercept", float(model.intercept))]


def predict(model, df: DataFrame, cut: float = 0.5) -> DataFrame:
    """loan_id, probability of default and the 0/1 prediction (probability > cut)."""
    out = model.transform(df)
    p = vector_to_array(F.col("probability")).getItem(1)
    return out.select("loan_id", p.alias("probability"),
                      F.when(p > F.lit(cut), 1).otherwise(0).alias("prediction"),
                      F.col(LABEL))


@dataclass
class FittedModels:
    data: SplitData
    models: dict
    test_predictions: dict
    test_auc: dict

    @property
    def selected(self) -> str:
        return BOOSTING if self.test_auc[BOOSTING] >= self.test_auc[LOGISTIC] else LOGISTIC


def fit_both(loans: DataFrame, trees: int = GBT_TREES) -> FittedModels:
    """Encode, split, fit both models and evaluate them on the test rows."""
    data = prepare(loans)
    models = {LOGISTIC: fit_logistic(data.train, data.n_train),
              BOOSTING: fit_gbt(data.train, trees=trees)}
    preds = {}
    aucs = {}
    for name, m in models.items():
        p = predict(m, data.test).persist(StorageLevel.MEMORY_AND_DISK)
        data.persisted.append(p)
        preds[name] = p
        aucs[name] = evaluation.model_auc(p, label=LABEL, score="probability")
    return FittedModels(data, models, preds, aucs)


def model_comparison(fitted: FittedModels) -> DataFrame:
    spark = fitted.data.train.sparkSession
    rows = [(name, fitted.test_auc[name], name == fitted.selected) for name in (LOGISTIC, BOOSTING)]
    return spark.createDataFrame(rows, "model string, test_auc double, selected boolean")


def holdout_predictions(fitted: FittedModels) -> DataFrame:
    parts = [fitted.test_predictions[name].select(
        F.lit(name).alias("model"), "loan_id", "probability",
        F.col("prediction").cast("int").alias("prediction")) for name in (LOGISTIC, BOOSTING)]
    return parts[0].unionByName(parts[1])


def holdout_reports(fitted: FittedModels) -> DataFrame:
    parts = []
    for name in (LOGISTIC, BOOSTING):
        obs = fitted.test_predictions[name].select(
            F.col(LABEL).alias("actual"), F.col("prediction").alias("predicted"))
        parts.append(evaluation.classification_report(obs).select(F.lit(name).alias("model"), "*"))
    return parts[0].unionByName(parts[1])


def score_all(model, loans: DataFrame, encoding: DataFrame | None = None,
              as_of: dt.datetime | None = None) -> DataFrame:
    """Score every feature-matrix row with ``model`` (training rows included).

    ``default_probability`` is rounded half to even to four places; the tier comes
    from the unrounded probability; ``scored_at`` is one run time for all rows (a naive
    ``as_of`` is read as UTC)."""
    as_of = as_of or dt.datetime.now(dt.timezone.utc)
    if as_of.tzinfo is None:
        as_of = as_of.replace(tzinfo=dt.timezone.utc)
    matrix = build_feature_matrix(loans, encoding)
    scored = model.transform(assemble(matrix))
    p = vector_to_array(F.col("probability")).getItem(1)
    return scored.select(
        "loan_id",
        C.round_probability(p).alias("default_probability"),
        C.risk_tier(p).alias("risk_tier"),
        F.lit(as_of).cast("timestamp").alias("scored_at"))
