import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskloom.llm import top_scores as ts


@pytest.mark.parametrize("spread", [1.0, 0.01, 300.0])
def test_equals_sorting_all_scores(spark, monkeypatch, spread):
    monkeypatch.setattr(ts, "CANDIDATE_BLOCK", 64)
    monkeypatch.setattr(ts, "QUERY_BLOCK", 8)
    rng = np.random.default_rng(0)
    rows = [(i, (rng.normal(size=6) * spread).astype(np.float32).tolist(), 1) for i in range(400)]
    rows += [(i, rows[7][1], 1) for i in range(400, 620)]  # one common vector: ties beyond k
    rows += [(900, None, 1), (901, [], 1), (902, [1.0] * 5 + [None], 1), (903, [math.nan] * 6, 1),
             (904, [math.inf] * 6, 1), (None, [1.0] * 6, 1), (1000, [1.0, 2.0], 1), (1001, [0.5, 0.5], 1)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>, score int")
    got = sorted(map(tuple, ts.top_scores(vectors, vectors.where("vec_id % 25 = 0")).collect()))
    units = {i: np.floor(256 * np.array(x, np.float32).astype(float)) for i, x, _ in rows if i is not None and i not in range(900, 905)}
    expected = []
    for q in (i for i in units if i % 25 == 0):
        scores = sorted((-int(units[q] @ x), i) for i, x in units.items() if i != q and len(x) == len(units[q]))
        expected += [(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:5], 1)]
    assert got == sorted(expected)


def test_no_vectors(spark):
    none = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert ts.top_scores(none, none).collect() == []


@pytest.mark.parametrize("size", [1e6, 1e9, 1e13])
def test_one_huge_vector_leaves_all_scores_exact(spark, size):
    rng = np.random.default_rng(1)
    rows = [(i, rng.normal(size=4).tolist()) for i in range(40)] + [(40, [size, -size / 3, 1.0, size / 7])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = sorted(map(tuple, ts.top_scores(vectors, vectors.where("vec_id % 10 = 0")).collect()))
    units = {i: [math.floor(256 * v) for v in x] for i, x in rows}
    expected = []
    for q in range(0, 41, 10):
        scores = sorted((-sum(a * b for a, b in zip(units[q], x)), i) for i, x in units.items() if i != q)
        expected += [(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:5], 1)]
    assert got == sorted(expected)


def test_the_kth_scores_decide(spark, monkeypatch):
    rows = [(i, [float(i), 1.0]) for i in range(60)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = lambda: ts.top_scores(vectors, vectors.where("vec_id = 7")).count()
    assert found() == 5
    edges = ts._kth_edges
    higher = F.transform("lows", lambda low: low + 1)
    monkeypatch.setattr(ts, "_kth_edges", lambda bins, k: edges(bins, k).withColumn("lows", higher))
    assert found() == 4
