"""Exact top-k inner products by distributed selection of the k-th score.

Vectors are packed into blocks, and every block of queries meets every block of
candidates. A first pass counts each query's scores in a coarse histogram. The bin that
holds the k-th score is split again, until it is one score wide. A last pass then keeps
the scores that reach it, so ties are settled by id and nothing is estimated.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.session import checkpointed

SCALE = 256
TOP = 5
QUERY_BLOCK = 512
CANDIDATE_BLOCK = 4096
BINS = 1024
NEVER = np.iinfo(np.int64).min

_BLOCK = "size int, dims int, norm double, ids binary, units binary"


def top_scores(vectors: DataFrame, queries: DataFrame, k: int = TOP, scale: int = SCALE) -> DataFrame:
    """The ``k`` best candidates of every query: ``query_id, rank, vec_id, score``.

    Both inputs have ``vec_id`` (long) and ``embedding`` (array of numbers). Components
    become ``floor(scale * x)``, and a score is their integer inner product. Ties go to
    the smaller ``vec_id``; a candidate with the query's own id is left out. Vectors that
    are null or empty, hold null or non-finite components or have no id take no part.
    Vectors of different lengths have no score. A query with fewer than ``k`` candidates
    gets them all. A repeated candidate row counts each time it occurs; repeated queries
    are answered once. Other columns are ignored. Fails if a score does not fit a long.
    """
    queries = _packed(queries.dropDuplicates(["vec_id"]), QUERY_BLOCK, scale)
    queries = checkpointed(queries.withColumn("block", F.monotonically_increasing_id()))
    candidates = checkpointed(_packed(vectors, CANDIDATE_BLOCK, scale))
    reach = (queries.agg(F.max("norm")).first()[0] or 0.0) * (candidates.agg(F.max("norm")).first()[0] or 0.0)
    # A little more than the norms say, as they are rounded, but no more than a long holds.
    reach = min(int(min(reach * (1 + 1e-9), 2.0 ** 63)), 2 ** 63 - 2)
    # Every k-th score lies in a range from its query's ``low``; BINS bins split the range.
    low, step = -reach - 1, 1
    while step * BINS < 2 * reach + 3:
        step *= BINS
    queries = queries.withColumn("lows", F.array_repeat(F.lit(low).cast("long"), F.col("size")))
    while step:
        bins = _score_blocks(queries, candidates, _histogram(k, step), "block long, query int, edge long, n long")
        queries = queries.drop("lows").join(_kth_edges(bins, k), "block")
        step //= BINS
    found = _score_blocks(queries, candidates, _reaching(k), "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def _kth_edges(bins: DataFrame, k: int) -> DataFrame:
    """Per block of queries, the lower edges of the bins that hold their k-th scores."""
    down = Window.partitionBy("block", "query").orderBy(F.desc("edge"))
    kth = (bins.groupBy("block", "query", "edge").agg(F.sum("n").alias("n"))
           .withColumn("reached", F.sum("n").over(down))
           .groupBy("block", "query")
           .agg(F.coalesce(F.max(F.when(F.col("reached") >= k, F.col("edge"))), F.min("edge")).alias("low")))
    # A list per block has QUERY_BLOCK entries at most.
    lows = F.array_sort(F.collect_list(F.struct("query", "low")))
    return checkpointed(kth.groupBy("block").agg(lows.alias("lows")).select("block", F.col("lows.low").alias("lows")))


def _packed(vectors: DataFrame, rows: int, scale: int) -> DataFrame:
    """Blocks of up to ``rows`` vectors of one length."""
    usable = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("x")).where(
        F.col("vec_id").isNotNull() & (F.size("x") > 0)
        & F.forall("x", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))))

    def pack(batches):
        held: dict[int, list] = {}
        for batch in batches:
            for dims, group in batch.groupby(batch.x.map(len)):
                units = np.floor(np.stack(group.x.to_numpy()) * scale)
                ids, old = held.pop(dims, (np.empty(0, np.int64), np.empty((0, dims))))
                ids, units = np.r_[ids, group.vec_id.to_numpy(np.int64)], np.r_[old, units]
                while len(ids) >= rows:
                    yield _block(ids[:rows], units[:rows])
                    ids, units = ids[rows:], units[rows:]
                held[dims] = ids, units
        for ids, units in held.values():
            if len(ids):
                yield _block(ids, units)

    return usable.mapInPandas(pack, _BLOCK)


def _block(ids: np.ndarray, units: np.ndarray) -> pd.DataFrame:
    norm = float(np.sqrt((units ** 2).sum(1)).max())
    return pd.DataFrame([(len(ids), units.shape[1], norm, ids.tobytes(), units.tobytes())],
                        columns=["size", "dims", "norm", "ids", "units"])


def _score_blocks(queries: DataFrame, candidates: DataFrame, work, schema: str) -> DataFrame:
    """Score every block of queries against every block of candidates.

    The join pairs blocks, each pair worth millions of scores; scores are never rows.
    """
    def score(batches):
        for batch in batches:
            # Compared here: a join on the length would gather all blocks in one task.
            for pair in batch[batch.dims == batch.other_dims].itertuples():
                query_ids, ids = np.frombuffer(pair.query_ids, np.int64), np.frombuffer(pair.ids, np.int64)
                a, b = (np.frombuffer(units).reshape(-1, pair.dims) for units in (pair.query_units, pair.units))
                scores = _products(a, b, query_ids[:, None] == ids)
                yield work(pair.block, query_ids, ids, scores, np.asarray(pair.lows)[:, None])

    left = queries.select("block", "lows", "dims", F.col("ids").alias("query_ids"), F.col("units").alias("query_units"))
    right = candidates.select("ids", "units", F.col("dims").alias("other_dims"))
    return left.crossJoin(right).mapInPandas(score, schema)


def _products(a: np.ndarray, b: np.ndarray, own: np.ndarray) -> np.ndarray:
    """Exact inner products of the rows of ``a`` and ``b``; ``NEVER`` where ``own`` is set."""
    near, norms = a @ b.T, [np.sqrt((x ** 2).sum(1)) for x in (a, b)]
    largest = norms[0].max() * norms[1].max()
    if largest < 2.0 ** 53:
        scores = near.astype(np.int64)
    else:  # doubles would round; integers are exact unless they wrap around, which the doubles show
        scores = a.astype(np.int64) @ b.T.astype(np.int64)
        beyond = ((np.abs(scores - near) >= 2.0 ** 62) | (np.outer(*norms) >= 2.0 ** 100)
                  | (np.maximum.outer(*norms) >= 2.0 ** 63))
        if (beyond & ~own).any():
            raise ValueError("a score exceeds the range of a long; choose a smaller scale")
    scores[own] = NEVER
    return scores


def _countable(scores: np.ndarray, lows: np.ndarray, k: int) -> np.ndarray:
    """Where a score reaches its query's ``low`` and the k-th best of this block.

    What ranks below the k-th of one block cannot be the k-th of all, so histograms need not count it.
    """
    kth = min(k, scores.shape[1])
    own = np.partition(scores, -kth, axis=1)[:, [-kth]]
    return (scores >= np.maximum(own, lows)) & (scores > NEVER)


def _histogram(k: int, step: int):
    def count(block, query_ids, ids, scores, lows):
        query, at = np.nonzero(_countable(scores, lows, k))
        low = lows[query, 0]
        # Two longs can be further apart than a signed one holds.
        above = (scores[query, at] - low).view(np.uint64) // np.uint64(step)
        edges = low + (np.minimum(above, np.uint64(BINS)) * np.uint64(step)).view(np.int64)
        bins, n = np.unique(np.stack([query, edges]), axis=1, return_counts=True)
        return pd.DataFrame({"block": block, "query": bins[0].astype(np.int32), "edge": bins[1], "n": n})

    return count


def _reaching(k: int):
    def keep(block, query_ids, ids, scores, lows):
        query, at = np.nonzero((scores >= lows) & (scores > NEVER))
        found = pd.DataFrame({"query_id": query_ids[query], "vec_id": ids[at], "score": scores[query, at]})
        # Very many candidates may tie with the k-th; this block's k first by id are enough.
        return found.sort_values(["score", "vec_id"], ascending=[False, True]).groupby("query_id").head(k)

    return keep
