"""Combinations of applicant attributes that are common and default far more often than average.

Applicants are kept as bits, one per condition they can meet, so a combination is counted by
AND over whole words of them. Combinations grow by one condition in every pass over the bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom import schemas
from riskloom.session import stored

LEAST_SHARE, LEAST_LIFT = "0.05", "1.5"
#: Combinations counted in one go, which bounds a task's memory.
COUNTED_TOGETHER = 256
RESULT_SCHEMA = "conditions array<string>, applicants bigint, defaults bigint, default_rate double, lift double"


def risky_combinations(applicants: DataFrame, least_share: str = LEAST_SHARE, least_lift: str = LEAST_LIFT) -> DataFrame:
    """Sets of conditions ``attribute=label`` with their applicants, defaults, default rate and lift.

    ``applicants`` are decoded; those of unknown outcome and NULL labels do not count. A set
    is listed if at least ``least_share`` of all applicants meet it and their default rate
    is ``least_lift`` times the average or more, both compared exactly.

    A set that qualifies has at least the product of both limits as its share of the defaults.
    No larger set meets a limit that one of its parts misses, so only sets whose parts all
    meet both are counted. How many there are depends on the limits, not on the applicants.
    """
    share, lift = Fraction(least_share), Fraction(least_lift)
    known = stored(applicants.where("is_default is not null").select(*schemas.CODED_FIELDS, "is_default"), "known-outcomes")
    total, defaults = known.agg(F.count(F.lit(1)), F.coalesce(F.sum("is_default"), F.lit(0))).first()
    found: dict[tuple, tuple[int, int]] = {}
    if defaults:
        enough = lambda n, d: n >= share * total and d >= share * lift * defaults
        single = (known.unpivot(["is_default"], schemas.CODED_FIELDS, "attribute", "label").where("label is not null")
                  .groupBy("attribute", "label").agg(F.count(F.lit(1)).alias("n"), F.sum("is_default").alias("d"))
                  .where((F.col("n") >= float(share * total) * (1 - 1e-9))).collect())
        conditions = sorted((r["attribute"], r["label"]) for r in single if enough(r["n"], r["d"]))
        places = {c: k for k, c in enumerate(conditions)}
        level = {(places[r["attribute"], r["label"]],): (r["n"], r["d"]) for r in single if enough(r["n"], r["d"])}
        bits = _as_bits(known, conditions) if level else None
        while level:
            found |= level
            sets = _larger(level, [attribute for attribute, _ in conditions])
            level = {s: c for s, c in _counted(bits, sets, len(conditions)).items() if enough(*c)} if sets else {}
    rows = [(sorted("=".join(conditions[k]) for k in s), n, d, d / n, d / n / (defaults / total))
            for s, (n, d) in found.items() if d * total >= lift * n * defaults]
    return applicants.sparkSession.createDataFrame(rows, RESULT_SCHEMA)


def _larger(level: dict, attributes: list[str]) -> list[tuple]:
    """Sets with one condition more, of another attribute, whose parts are all in ``level``."""
    following: dict[tuple, list[int]] = {}
    for s in sorted(level):
        following.setdefault(s[:-1], []).append(s[-1])
    joined = ((*start, a, b) for start, ends in following.items() for a, b in combinations(ends, 2)
              if attributes[a] != attributes[b])
    return [s for s in joined if all(part in level for part in combinations(s, len(s) - 1))]


def _as_bits(known: DataFrame, conditions: list[tuple[str, str]]) -> DataFrame:
    """Batches of applicants, each as one row of bits: who meets each condition, then who defaulted."""
    flags = [F.coalesce(F.col(a) == F.lit(label), F.lit(False)).alias(f"c{k}") for k, (a, label) in enumerate(conditions)]

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            met = np.pad(batch.to_numpy(dtype=bool), ((0, -len(batch) % 64), (0, 0)))
            yield pd.DataFrame({"bits": [np.packbits(met.T, axis=1).tobytes()]})

    return stored(known.select(*flags, (F.col("is_default") == 1).alias("defaulted")).mapInPandas(pack, "bits binary"),
                  "condition-bits")


def _counted(bits: DataFrame, sets: list[tuple], conditions: int) -> dict[tuple, tuple[int, int]]:
    """Applicants and defaults of every set."""
    members = np.array(sets)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros((2, len(members)), np.int64)
        for batch in batches:
            for packed in batch["bits"]:
                words = np.frombuffer(packed, np.uint64).reshape(conditions + 1, -1)
                for start in range(0, len(members), COUNTED_TOGETHER):
                    part = slice(start, start + COUNTED_TOGETHER)
                    met = words[members[part, 0]]
                    for k in range(1, members.shape[1]):
                        met &= words[members[part, k]]
                    counts[0, part] += np.bitwise_count(met).sum(axis=1, dtype=np.int64)
                    counts[1, part] += np.bitwise_count(met & words[-1]).sum(axis=1, dtype=np.int64)
        yield pd.DataFrame({"place": np.arange(len(members)), "n": counts[0], "d": counts[1]})

    rows = (bits.mapInPandas(count, "place long, n long, d long").groupBy("place")
            .agg(F.sum("n").alias("n"), F.sum("d").alias("d")).collect())
    return {sets[r["place"]]: (r["n"], r["d"]) for r in rows}
