"""Removal of line runs that an earlier document, or an earlier place, already holds.

Every line has an id made from its content, and a document is a sequence of line ids.
Prefix doubling names every stretch of 1, 2, 4, ... lines from the names of its halves;
since a name depends on content alone, tasks agree on names without exchanging any, and
two overlapping names identify a stretch of any length. The suffix array holds the
suffixes of all documents, each cut where it reaches the least length of a run in words,
range-sorted over the cluster. Neighbours with one name form an interval of common
prefixes at least that long. Its first member is the original, the others later copies.
Runs that end in a document are covered from their last line backwards in the same way,
so the removed lines are exactly those of all maximal repeated runs of that length.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from riskloom.llm.columns import beside
from riskloom.session import checkpointed, stored

#: A run shorter than this is no passage: headings, sign-offs and licence lines stay.
MIN_RUN_WORDS = 50

_MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F], np.uint64)
_PLACE = ["a", "b", "doc_id", "digest", "first"]


def remove_repeated_runs(docs: DataFrame, min_words: int = MIN_RUN_WORDS) -> DataFrame:
    """``docs`` with later copies of repeated runs cut from ``text``, plus what was cut.

    A run is a stretch of whole consecutive lines with ``min_words`` words or more. The
    copy with the smallest ``(doc_id, line)`` stays; null ids come first. Adds
    ``n_lines`` and ``n_removed``. A text that loses all lines becomes empty. Null and
    empty texts are returned as they are. Rows with equal ``doc_id`` and ``text`` are the
    same document, not copies. Columns named ``n_lines`` or ``n_removed`` are replaced.
    """
    return beside(docs, lambda own: _without_runs(own, min_words), ["n_lines", "n_removed"])


def _without_runs(docs: DataFrame, min_words: int) -> DataFrame:
    found = repeated_stretches(docs, min_words)
    spans = (found.groupBy(F.col("doc_id").alias("_id"), F.col("digest").alias("_digest"))
             .agg(F.collect_list(F.struct("first", "last")).alias("_spans")))
    same = docs.doc_id.eqNullSafe(spans._id) & (F.xxhash64(docs.text) == spans._digest)
    cut = _without_lines(F.col("text"), F.col("_spans.first"), F.col("_spans.last"))
    lines = lambda text: F.when(F.col("text").isNull(), 0).otherwise(F.size(F.split(text, "\n")))
    joined = docs.join(spans, same, "left").withColumn(
        "_cut", F.when(F.col("_spans").isNotNull(), cut))
    return (joined.withColumn("n_lines", lines("text"))
            .withColumn("n_removed", F.coalesce(F.col("_cut.n_removed"), F.lit(0)))
            .withColumn("text", F.coalesce(F.col("_cut.text"), F.col("text"))))


def repeated_stretches(docs: DataFrame, min_words: int = MIN_RUN_WORDS) -> DataFrame:
    """Stretches of lines that occur earlier: ``(doc_id, digest, first, last)``, ``last`` exclusive.

    ``digest`` is the hash of the document's text.
    """
    if min_words < 1:
        raise ValueError("a run has at least one word")
    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = f"a long, b long, doc_id {id_type}, digest long, first int, last int"
    suffixes = (docs.where("text is not null")
                .select("doc_id", F.xxhash64("text").alias("digest"), "text")
                .mapInArrow(lambda batches: _named_suffixes(batches, min_words), schema))
    # Sorting by range reads its input twice, first to find the bounds.
    suffixes = stored(suffixes, "line-suffixes")
    n = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # The position is part of the sort key, so a passage that very many documents share
    # spreads over several tasks. Both passes below must see the same partitions.
    array = checkpointed(suffixes.repartitionByRange(n, *_PLACE).sortWithinPartitions(*_PLACE)
                         .withColumn("place", F.xxhash64("doc_id", "digest", "first")))
    before = _carried(array.select("a", "b", "place").mapInArrow(
        _partition_ends, "part int, a long, b long, last_a long, last_b long, place long").collect())
    return array.mapInArrow(lambda batches: _later_copies(batches, before),
                            f"doc_id {id_type}, digest long, first int, last int")


def _named_suffixes(batches, min_words: int):
    for batch in batches:
        names, firsts, lasts, rows = [], [], [], []
        for row, text in enumerate(batch.column("text")):
            name, first, last = stretches(text.as_py(), min_words)
            names.append(name)
            firsts.append(first)
            lasts.append(last)
            rows.append(np.full(len(first), row))
        if rows:
            at, name = pa.array(np.concatenate(rows)), np.concatenate(names).view(np.int64)
            yield pa.record_batch([
                pa.array(name[:, 0]), pa.array(name[:, 1]), batch.column("doc_id").take(at),
                batch.column("digest").take(at), pa.array(np.concatenate(firsts).astype(np.int32)),
                pa.array(np.concatenate(lasts).astype(np.int32))],
                names=["a", "b", "doc_id", "digest", "first", "last"])


def stretches(text: str, min_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Names (128 bits), first and last line of the shortest stretches with ``min_words`` words.

    One begins at every line and one ends at every line, as far as the words reach.
    """
    lines = text.encode("utf-8", "surrogatepass").split(b"\n")
    ends = np.cumsum([0, *(len(line.split()) for line in lines)])
    last = np.searchsorted(ends, ends[:-1] + min_words)
    first = np.searchsorted(ends, ends[1:] - min_words, "right") - 1
    forward = np.flatnonzero(last <= len(lines))
    backward = np.flatnonzero(first >= 0)
    found = np.unique(np.concatenate([np.stack([forward, last[forward]], 1),
                                      np.stack([first[backward], backward + 1], 1)]), axis=0)
    if not len(found):
        return np.empty((0, 2), np.uint64), found[:, 0], found[:, 1]
    ids = np.frombuffer(b"".join(map(xxhash.xxh3_128_digest, lines)), np.uint64).reshape(-1, 2)
    length = found[:, 1] - found[:, 0]
    names, level, size = np.empty((len(found), 2), np.uint64), ids, 1
    while True:
        own = (length >= size) & (length < 2 * size)
        begin, end = found[own].T
        names[own] = _joined(_joined(level[begin], level[end - size]),
                             np.repeat(length[own], 2).reshape(-1, 2).astype(np.uint64))
        if 2 * size > length.max():
            return names, found[:, 0], found[:, 1]
        level, size = _joined(level[:-size], level[size:]), 2 * size


def _joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The name of two stretches in a row."""
    mixed = (left * _MIX) ^ (right + (left >> np.uint64(29)))
    mixed = (mixed ^ (mixed >> np.uint64(32))) * _MIX[::-1]
    return mixed ^ (mixed >> np.uint64(29))


def _partition_ends(batches):
    """First and last name of a partition, and the place where its last name begins."""
    first = last = place = None
    for batch in batches:
        a, b, places = (batch.column(c).to_numpy() for c in ("a", "b", "place"))
        if not len(a):
            continue
        first = first or (a[0], b[0])
        begins = np.flatnonzero((a == a[-1]) & (b == b[-1]))[0]
        if begins or last != (a[-1], b[-1]):
            place = places[begins]
        last = (a[-1], b[-1])
    if first:
        yield pa.record_batch([pa.array([v]) for v in (
            np.int32(TaskContext.get().partitionId()), *first, *last, place)],
            names=["part", "a", "b", "last_a", "last_b", "place"])


def _carried(ends: list) -> dict[int, tuple]:
    """For each partition, the name that the one before it ends with and where that name began.

    Takes one row per partition of the suffix array.
    """
    carried, now = {}, None
    for end in sorted(ends, key=lambda e: e.part):
        carried[end.part] = now
        if now is None or now[:2] != (end.last_a, end.last_b):
            now = (end.last_a, end.last_b, end.place)
    return carried


def _later_copies(batches, before: dict[int, tuple]):
    """Rows whose name began at another place of the suffix array."""
    now = before.get(TaskContext.get().partitionId())
    for batch in batches:
        if not batch.num_rows:
            continue
        a, b, place = (batch.column(c).to_numpy() for c in ("a", "b", "place"))
        new = np.r_[now is None or (a[0], b[0]) != now[:2], (a[1:] != a[:-1]) | (b[1:] != b[:-1])]
        begins = np.maximum.accumulate(np.where(new, np.arange(len(a)), -1))
        origin = np.where(begins < 0, now[2] if now else 0, place[begins])
        now = (a[-1], b[-1], origin[-1])
        yield batch.filter(pa.array(place != origin)).select(["doc_id", "digest", "first", "last"])


@F.pandas_udf(StructType().add("text", "string").add("n_removed", "integer"))
def _without_lines(texts: pd.Series, firsts: pd.Series, lasts: pd.Series) -> pd.DataFrame:
    out = []
    for text, first, last in zip(texts, firsts, lasts):
        if text is None or first is None:
            out.append((text, 0))
            continue
        lines = text.split("\n")
        change = np.zeros(len(lines) + 1, np.int64)
        np.add.at(change, first, 1)
        np.add.at(change, last, -1)
        kept = [line for line, inside in zip(lines, np.cumsum(change)) if not inside]
        out.append(("\n".join(kept), len(lines) - len(kept)))
    return pd.DataFrame(out, columns=["text", "n_removed"])
