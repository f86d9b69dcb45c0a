"""Confidence intervals for score metrics by a Poisson bootstrap.

Redrawing observations with replacement gives each a weight that is close to a Poisson
number with mean 1, and so equal observations together one with their count as mean.
Observations are therefore counted per tier, stored probability and outcome once; every
replicate then draws new counts for that small table instead of reading the book again.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions import columns as C
from riskloom.operators import audits, evaluation

REPLICATES = 1000
_CELL = ["risk_tier", "default_probability"]


def score_metric_intervals(loans: DataFrame, scores: DataFrame, replicates: int = REPLICATES, seed: int = 42) -> DataFrame:
    """AUC of current scores and default rate per tier, each with its 95% interval.

    Exact values, and bounds from ``replicates`` redrawn sets of observations; the same
    ``seed`` gives the same bounds. A metric without observations of both outcomes, or of
    any for a rate, is NULL."""
    current = audits.latest_score_per_loan(scores).where("default_probability is not null")
    label = C.default_flag("loan_status")
    cells = (loans.select("loan_id", label.alias("label")).join(current, "loan_id").groupBy(*_CELL)
             .agg(F.sum("label").alias("pos"), F.sum(1 - F.col("label")).alias("neg")))
    # Probabilities have four places, so there are some thousands of cells at any size of the book.
    held = cells.orderBy("default_probability", "risk_tier").toPandas()
    table = loans.sparkSession.createDataFrame(held, cells.schema) if len(held) else cells
    auc = evaluation.auc_from_counts(table.groupBy("default_probability").agg(F.sum("pos").alias("pos"), F.sum("neg").alias("neg")),
                                     fail_on_one_class=False)
    values = auc.select(F.lit("auc").alias("metric"), F.lit(None).cast("string").alias("segment"),
                        F.coalesce(F.col("positives") + F.col("negatives"), F.lit(0)).alias("observations"), F.col("auc").alias("value"))
    n = F.sum(F.col("pos") + F.col("neg"))
    rates = table.groupBy("risk_tier").agg(n.alias("observations"), (F.sum("pos") / n).alias("value"))
    values = values.unionByName(rates.select(F.lit("default_rate").alias("metric"), F.col("risk_tier").alias("segment"),
                                             "observations", "value"))
    tiers = held.risk_tier.astype(object).where(held.risk_tier.notna(), None)
    names = sorted(set(tiers), key=str)
    tier = np.array([names.index(t) for t in tiers], int)
    points = (held.default_probability.astype(float) * 10000).round().to_numpy(int)
    counts = held[["pos", "neg"]].to_numpy(float)

    def redraw(batches):
        for batch in batches:
            for replicate in batch.id:
                pos, neg = np.random.default_rng([seed, replicate]).poisson(counts).T.astype(float)
                found = [("auc", None, auc_of(points, pos, neg))]
                ones, all_ = (np.bincount(tier, w, minlength=len(names)) for w in (pos, pos + neg))
                found += [("default_rate", name, ones[i] / all_[i] if all_[i] else None) for i, name in enumerate(names)]
                yield pd.DataFrame(found, columns=["metric", "segment", "redrawn"])

    auc_of = _auc
    redrawn = loans.sparkSession.range(replicates if len(held) else 0).mapInPandas(
        redraw, "metric string, segment string, redrawn double")
    ends = redrawn.groupBy(F.col("metric").alias("of"), F.col("segment").alias("part")).agg(
        F.percentile("redrawn", F.lit(0.025)).alias("lower"), F.percentile("redrawn", F.lit(0.975)).alias("upper"))
    known = F.col("value").isNotNull()
    return (values.join(ends, (F.col("metric") == F.col("of")) & F.col("segment").eqNullSafe(F.col("part")), "left")
            .select("metric", "segment", F.col("observations").cast("bigint"), "value",
                    F.when(known, F.col("lower")).alias("lower"), F.when(known, F.col("upper")).alias("upper")))


def _auc(points: np.ndarray, pos: np.ndarray, neg: np.ndarray) -> float | None:
    """AUC from counts in order of their score; ties count one half."""
    pos, neg = (np.bincount(points, w) for w in (pos, neg))
    pairs = pos.sum() * neg.sum()
    return float((pos * (np.cumsum(neg) - neg / 2)).sum() / pairs) if pairs else None
