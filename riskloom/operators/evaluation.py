"""Score quality: ROC AUC, classification reports and calibration bands.

Exact AUC uses the rank-sum identity on counts per distinct score: with ``pos(s)``
and ``neg(s)`` observations at score ``s``,

    AUC = sum_s pos(s) * (neg(< s) + neg(s) / 2) / (P * N)

Stored probabilities are decimal(5,4), so the per-score table has at most 199,999
rows whatever the book size; it is built with a map-side combined ``groupBy`` and
the running sum runs on that small table. Model scores are arbitrary doubles, so their
running sum is taken range by range.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions import columns as C

ONE_CLASS_ERROR = "AUC is undefined: the observations hold only one class"


def score_observations(loans: DataFrame, scores: DataFrame, keys: list[str] | None = None,
                       ) -> DataFrame:
    """Observation counts per (``keys``, stored probability): ``pos`` and ``neg``.

    Observations are loan-score pairs with a non-NULL probability; the label is 1 for
    a status of exactly 'Charged Off'. Scores are combined per (loan, probability)
    before the join so a heavily rescored loan is one row on each side.
    """
    keys = list(keys or [])
    s = (scores.where(F.col("default_probability").isNotNull())
         .groupBy("loan_id", "default_probability").agg(F.count(F.lit(1)).alias("_n")))
    l = loans.select("loan_id", *keys, C.default_flag("loan_status").alias("_y"))
    pairs = l.join(s, "loan_id", "inner")
    return (pairs.groupBy(*keys, "default_probability")
            .agg(F.sum(F.col("_n") * F.col("_y")).alias("pos"),
                 F.sum(F.col("_n") * (F.lit(1) - F.col("_y"))).alias("neg")))


def auc_from_counts(counts: DataFrame, score: str = "default_probability",
                    keys: list[str] | None = None, fail_on_one_class: bool = True) -> DataFrame:
    """Exact AUC (ties count one half) per ``keys`` from per-score ``pos``/``neg``."""
    keys = list(keys or [])
    w = Window.orderBy(score).rowsBetween(Window.unboundedPreceding, -1)
    if keys:
        w = Window.partitionBy(*keys).orderBy(score).rowsBetween(Window.unboundedPreceding, -1)
    below = F.coalesce(F.sum("neg").over(w), F.lit(0))
    ranked = counts.withColumn(
        "_num", F.col("pos").cast("decimal(38,0)")
        * (below.cast("decimal(38,0)") * 2 + F.col("neg").cast("decimal(38,0)")))
    agg = ranked.groupBy(*keys).agg(F.sum("pos").cast("bigint").alias("positives"),
                                    F.sum("neg").cast("bigint").alias("negatives"),
                                    F.sum("_num").alias("_num"))
    both = (F.col("positives") > 0) & (F.col("negatives") > 0)
    value = (F.col("_num").cast("double")
             / (F.lit(2.0) * F.col("positives").cast("double") * F.col("negatives").cast("double")))
    if fail_on_one_class:
        auc = F.when(both, value).otherwise(F.raise_error(F.lit(ONE_CLASS_ERROR)).cast("double"))
    else:
        auc = F.when(both, value)
    return agg.select(*keys, auc.alias("auc"), "positives", "negatives")


def stored_score_auc(loans: DataFrame, scores: DataFrame) -> DataFrame:
    """Exact ROC AUC of stored probabilities against loan outcomes; fails on one class."""
    return auc_from_counts(score_observations(loans, scores))


def auc_by_purpose(loans: DataFrame, scores: DataFrame) -> DataFrame:
    """Exact AUC within each purpose (NULL its own group); NULL when a class is missing."""
    counts = score_observations(loans, scores, ["purpose"])
    out = auc_from_counts(counts, keys=["purpose"], fail_on_one_class=False)
    return out.select("purpose", "positives", "negatives", "auc")


def binned_roc_auc(loans: DataFrame, scores: DataFrame, max_thresholds: int = 1000) -> DataFrame:
    """Approximate AUC of stored scores from at most ``max_thresholds`` thresholds;
    ``positives``/``negatives`` are exact.

    Each bin takes neighbouring scores with about 1/``max_thresholds`` of the observations
    (one score with more is a bin alone), so pairs that share a bin, the only
    approximation, are a small fraction of all."""
    counts = score_observations(loans, scores).withColumn("n", F.col("pos") + F.col("neg"))
    upward = Window.orderBy("default_probability").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    share = F.coalesce(F.sum("n").over(upward), F.lit(0)) / F.sum("n").over(everything)
    bins = (counts.withColumn("bin", F.floor(share * max_thresholds))
            .groupBy("bin").agg(F.sum("pos").alias("pos"), F.sum("neg").alias("neg")))
    return auc_from_counts(bins, score="bin").select("auc", "positives", "negatives")


def misclassification_cost_by_cut(loans: DataFrame, scores: DataFrame, missed_cost: int = 5) -> DataFrame:
    """Cost of classing loans as bad above each probability cut, a missed default costing
    ``missed_cost`` false alarms. Cuts are 0 and every stored probability; all cuts with
    the least cost are marked. No observations give no rows."""
    zero = F.struct(F.lit(0).cast("decimal(5,4)").alias("cut"), F.lit(0).alias("pos"), F.lit(0).alias("neg"))
    own = F.struct(F.col("default_probability").alias("cut"), "pos", "neg")
    counts = (score_observations(loans, scores).select(F.explode(F.array(own, zero)).alias("c"))
              .groupBy("c.cut").agg(F.sum("c.pos").alias("pos"), F.sum("c.neg").alias("neg")))
    # Stored probabilities have four places, so these windows see a table of fixed size.
    upward = Window.orderBy("cut").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    everything = Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    missed = F.sum("pos").over(upward)
    alarms = F.sum("neg").over(everything) - F.sum("neg").over(upward)
    costs = (counts.withColumn("missed_defaults", missed).withColumn("false_alarms", alarms)
             .withColumn("total_cost", F.col("missed_defaults") * missed_cost + F.col("false_alarms"))
             .withColumn("n", F.sum(F.col("pos") + F.col("neg")).over(everything)))
    return costs.select(
        "cut", "missed_defaults", "false_alarms", "total_cost", (F.col("total_cost") / F.col("n")).alias("cost_per_loan"),
        (F.col("total_cost") == F.min("total_cost").over(everything)).alias("is_cheapest"))


def model_auc(predictions: DataFrame, label: str = "label", score: str = "probability") -> float:
    """Exact AUC of a model's probabilities, by the rank-sum identity.

    Distinct scores are dealt out by range, so each task ranks its own; the few sums of
    every range are then put together. Raises ``ValueError`` when the rows hold only one class."""
    positive = F.col(label).cast("double") > 0.5
    counts = (predictions.groupBy(F.col(score).cast("double").alias("_score"))
              .agg(F.count_if(positive).alias("pos"), F.count_if(~positive).alias("neg")))
    below = Window.partitionBy("_range").orderBy("_score").rowsBetween(Window.unboundedPreceding, -1)
    ranges = (counts.repartitionByRange("_score").withColumn("_range", F.spark_partition_id())
              .withColumn("_below", F.coalesce(F.sum("neg").over(below), F.lit(0)))
              .groupBy("_range").agg(F.sum("pos").alias("pos"), F.sum("neg").alias("neg"),
                                     F.sum(F.col("pos") * (F.col("_below") + F.col("neg") / 2)).alias("won"))
              .orderBy("_range").collect())
    won = positives = negatives = 0
    for r in ranges:
        won += r["won"] + r["pos"] * negatives
        positives += r["pos"]
        negatives += r["neg"]
    if not positives or not negatives:
        raise ValueError(ONE_CLASS_ERROR)
    return won / (positives * negatives)


CLASS_NAMES = ("No Default", "Default")


def classification_report(obs: DataFrame, actual: str = "actual", predicted: str = "predicted",
                          weight: str | None = None) -> DataFrame:
    """Precision, recall, F1 and support per class plus accuracy, macro and weighted
    averages, from one aggregation of the confusion cells (0/0 gives 0)."""
    w = F.col(weight) if weight else F.lit(1)
    a, p = F.col(actual), F.col(predicted)
    cells = obs.agg(
        F.coalesce(F.sum(F.when((a == 1) & (p == 1), w).otherwise(0)), F.lit(0)).cast("bigint").alias("tp"),
        F.coalesce(F.sum(F.when((a == 0) & (p == 1), w).otherwise(0)), F.lit(0)).cast("bigint").alias("fp"),
        F.coalesce(F.sum(F.when((a == 1) & (p == 0), w).otherwise(0)), F.lit(0)).cast("bigint").alias("fn"),
        F.coalesce(F.sum(F.when((a == 0) & (p == 0), w).otherwise(0)), F.lit(0)).cast("bigint").alias("tn"))

    def ratio(x, y):
        return F.when(y > 0, x.cast("double") / y.cast("double")).otherwise(F.lit(0.0))

    def f1(pr, rc):
        return F.when(pr + rc > 0, 2 * pr * rc / (pr + rc)).otherwise(F.lit(0.0))

    tp, fp, fn, tn = (F.col(c) for c in ("tp", "fp", "fn", "tn"))
    total = tp + fp + fn + tn
    p1, r1 = ratio(tp, tp + fp), ratio(tp, tp + fn)
    p0, r0 = ratio(tn, tn + fn), ratio(tn, tn + fp)
    s1, s0 = tp + fn, tn + fp
    metrics = cells.select(
        p0.alias("p0"), r0.alias("r0"), s0.alias("s0"),
        p1.alias("p1"), r1.alias("r1"), s1.alias("s1"),
        ratio(tp + tn, total).alias("acc"), total.alias("n"))
    m = {c: F.col(c) for c in ("p0", "r0", "s0", "p1", "r1", "s1", "acc", "n")}
    f0, f1_ = f1(m["p0"], m["r0"]), f1(m["p1"], m["r1"])

    def weighted(x0, x1):
        return ratio(x0 * m["s0"] + x1 * m["s1"], m["n"])

    null = F.lit(None).cast("double")
    rows = F.array(
        F.struct(F.lit(CLASS_NAMES[0]).alias("label"), m["p0"].alias("precision"),
                 m["r0"].alias("recall"), f0.alias("f1"), m["s0"].alias("support")),
        F.struct(F.lit(CLASS_NAMES[1]).alias("label"), m["p1"].alias("precision"),
                 m["r1"].alias("recall"), f1_.alias("f1"), m["s1"].alias("support")),
        F.struct(F.lit("accuracy").alias("label"), null.alias("precision"),
                 null.alias("recall"), m["acc"].alias("f1"), m["n"].alias("support")),
        F.struct(F.lit("macro avg").alias("label"), ((m["p0"] + m["p1"]) / 2).alias("precision"),
                 ((m["r0"] + m["r1"]) / 2).alias("recall"), ((f0 + f1_) / 2).alias("f1"),
                 m["n"].alias("support")),
        F.struct(F.lit("weighted avg").alias("label"),
                 weighted(m["p0"], m["p1"]).alias("precision"),
                 weighted(m["r0"], m["r1"]).alias("recall"),
                 weighted(f0, f1_).alias("f1"), m["n"].alias("support")),
    )
    return (metrics.select(F.explode(rows).alias("r"))
            .select("r.label", "r.precision", "r.recall", "r.f1",
                    F.col("r.support").cast("bigint").alias("support")))


def stored_score_classification_report(loans: DataFrame, scores: DataFrame,
                                       cut: float = 0.5) -> DataFrame:
    """Classification report of stored scores cut at ``cut`` (predicted 1 when p > cut)."""
    counts = score_observations(loans, scores)
    pred = F.when(F.col("default_probability") > F.lit(cut), 1).otherwise(0)
    obs = (counts.select(F.lit(1).alias("actual"), pred.alias("predicted"), F.col("pos").alias("w"))
           .unionByName(counts.select(F.lit(0).alias("actual"), pred.alias("predicted"),
                                      F.col("neg").alias("w"))))
    return classification_report(obs, weight="w")


def calibration_by_score_band(loans: DataFrame, scores: DataFrame, bands: int = 10) -> DataFrame:
    """Observed default rate against mean stored probability in equal-width bands
    (a probability of exactly 1 falls in the top band)."""
    counts = score_observations(loans, scores)
    p = F.col("default_probability")
    band = F.when(p == 1, F.lit(bands - 1)).otherwise(F.floor(p * bands)).cast("int")
    n = F.col("pos") + F.col("neg")
    return (counts.withColumn("band", band)
            .groupBy("band")
            .agg(F.sum(n).cast("bigint").alias("observations"),
                 F.sum(p * n).alias("_psum"), F.sum("pos").alias("_pos"))
            .where(F.col("observations") > 0)
            .select("band", "observations",
                    (F.col("_psum").cast("double") / F.col("observations")).alias("avg_probability"),
                    (F.col("_pos").cast("double") / F.col("observations")).alias("default_rate")))
