"""Bounded training samples and the small optimiser behind the text classifiers."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def balanced_sample(rows: DataFrame, label: str, size: int, seed: int = 0) -> DataFrame:
    """About ``size`` rows of ``rows`` with equal shares for the values of ``label``.

    ``label`` names classes, so it has few values; null is none of them. Rows are chosen by
    a hash of ``doc_id``, so a rerun chooses the same ones. A class with fewer rows than
    its share gives them all.
    """
    counts = [r for r in rows.groupBy(label).agg(F.count(F.lit(1)).alias("rows")).collect() if r[0] is not None]
    chance = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 30)) / F.lit(float(1 << 30))
    share = F.lit(0.0)
    for value, n in counts:
        share = F.when(F.col(label) == value, size / len(counts) / n).otherwise(share)
    return rows.where(chance < share)


def minimise(gradient, start: np.ndarray, steps: int, rate: float) -> np.ndarray:
    """Adam with a falling rate; ``gradient`` is over the whole sample."""
    at, mean, square = start.copy(), np.zeros_like(start), np.zeros_like(start)
    for step in range(1, steps + 1):
        g = gradient(at)
        mean, square = 0.9 * mean + 0.1 * g, 0.999 * square + 0.001 * g * g
        at -= rate * (1 - step / (steps + 1)) * (mean / (1 - 0.9 ** step)) / (
            np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
    return at
