"""Near-duplicate documents by SimHash, searched through the anchors of a covering code.

A document's 64-bit fingerprint takes, at every bit, the majority of its shingles'
hashes. Fingerprints a few bits apart belong to near-copies. To find all of them
without comparing everything, points of a covering code serve as anchors: every bit
string lies within one bit of exactly one word of a Hamming code. Two strings one bit
apart therefore meet at the anchor of either, if each is also sent to all anchors
within two bits (the code's covering radius plus the distance sought). Cutting a
fingerprint into parts so that one part differs by at most one bit keeps the copies per
fingerprint few (about 17 for a distance of 3) and the anchors many (2^26 per part).
"""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.columns import beside
from riskloom.llm.components import smallest_reachable
from riskloom.session import checkpointed

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42
BITS = 64
#: Fingerprints compared at once; an anchor with more is dealt out in pairs of such cells.
CELL_ROWS = 4096


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                    max_distance: int = MAX_DISTANCE) -> DataFrame:
    """``(doc_id, fingerprint, component_id)``, one row per row of ``docs(doc_id, text)``.

    Documents whose fingerprints differ by ``max_distance`` bits or fewer are linked;
    ``component_id`` is the smallest ``doc_id`` reachable over links, the document itself
    included. Null, empty and blank texts have fingerprint zero and link like any other.
    Repeated rows keep their number and share a component. A null ``doc_id`` never names
    a component unless its fingerprint has no other document. Other columns are ignored.
    """
    prints = checkpointed(docs.select("doc_id", _fingerprint(shingle_words)("text").alias("bits")))
    distinct = checkpointed(prints.groupBy("bits").agg(F.min("doc_id").alias("first_id")))
    links = close_pairs(distinct.select("bits"), max_distance)
    joined = smallest_reachable(links)
    reach = joined.join(distinct, joined.node == distinct.bits).select("bits", "component", "first_id")
    smallest = reach.groupBy("component").agg(F.min("first_id").alias("component_id"))
    linked = reach.join(smallest, "component").select("bits", "component_id")
    named = (distinct.join(linked, "bits", "left")
             .select("bits", F.coalesce("component_id", "first_id").alias("component_id")))
    return (prints.join(named, "bits")
            .select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"),
                    "component_id"))


def keep_one_per_group(docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                       max_distance: int = MAX_DISTANCE) -> DataFrame:
    """``docs`` with one document of each near-duplicate group, the one with the smallest id.

    Groups are told apart by their fingerprints, so documents without an id, or with one
    that others have too, stay unless they are near-copies. A null id counts as the largest.
    """
    return beside(docs, lambda own: _one_per_group(own, shingle_words, max_distance))


def _one_per_group(docs: DataFrame, shingle_words: int, max_distance: int) -> DataFrame:
    # The text is part of the key because ids may be null or repeated.
    key = F.concat_ws("-", F.coalesce(F.sha2("text", 256), F.lit("")), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    keyed = docs.withColumn("_key", key)
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "_key")).alias("first")
    prints = keyed.select("doc_id", "_key", _fingerprint(shingle_words)("text").alias("bits"))
    distinct = checkpointed(prints.groupBy("bits").agg(first))
    linked = smallest_reachable(close_pairs(distinct.select("bits"), max_distance))
    kept = (distinct.join(linked.withColumnRenamed("node", "bits"), "bits", "left")
            .groupBy(F.coalesce("component", "bits")).agg(F.min("first").alias("first")).select("first._key"))
    return keyed.dropDuplicates(["_key"]).join(kept, "_key", "left_semi").drop("_key")


def _fingerprint(shingle_words: int):
    @F.pandas_udf("long")
    def fingerprint(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(t, shingle_words) for t in texts], dtype="int64")

    return fingerprint


def simhash(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The fingerprint as a signed 64-bit number; zero for a text without words."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    width = min(shingle_words, len(words))
    total, ones = len(words) - width + 1, np.zeros(BITS, np.int64)
    for start in range(0, total, 1 << 16):  # bounds the memory that a very long text needs
        part = words[start:start + (1 << 16) + width - 1]
        shingles = map(b" ".join, zip(*(part[i:] for i in range(width))))
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1,
                              bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > total, bitorder="little").view("<i8")[0])


def close_pairs(prints: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Links ``(a, b)`` that join distinct fingerprints ``bits`` exactly as all close pairs would.

    Every two fingerprints up to ``max_distance`` bits apart end up connected, and no
    others; a dense cell yields a spanning set of its links, not every pair.
    """
    parts = max_distance // 2 + 1
    width = BITS // parts
    if width < 3:
        raise ValueError(f"a distance of {max_distance} leaves no room for anchors")
    sent = prints.mapInPandas(lambda batches: _to_anchors(batches, parts, width),
                              "part int, anchor long, home boolean, bits long")
    crowded = (sent.groupBy("part", "anchor").agg(F.count(F.lit(1)).alias("n"))
               .where(F.col("n") > CELL_ROWS)
               .select("part", "anchor", F.ceil(F.col("n") / CELL_ROWS).cast("int").alias("cells")))
    dealt = (sent.join(crowded, ["part", "anchor"], "left")
             .withColumn("cells", F.coalesce("cells", F.lit(1)))
             .withColumn("own", F.pmod(F.xxhash64("bits"), "cells").cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("cells") - 1)))
             .withColumn("x", F.least("own", "other")).withColumn("y", F.greatest("own", "other")))
    key = ["part", "anchor", "x", "y"]
    return (dealt.repartition(*key).sortWithinPartitions(*key)
            .select(*key, "home", "bits")
            .mapInPandas(lambda batches: _compare(batches, max_distance), "a long, b long"))


def _hamming_length(width: int) -> int:
    """The longest length 2^r - 1 of a Hamming code that fits into ``width`` bits."""
    return (1 << (width + 1).bit_length() - 1) - 1


def _to_anchors(batches, parts: int, width: int):
    """Send each fingerprint to its own anchor and to the smaller-numbered ones within reach.

    Of two strings with different anchors, each can reach the other's; meeting at the
    smaller one is enough.
    """
    length = _hamming_length(width)
    positions = np.arange(1, length + 1, dtype=np.int64)
    for batch in batches:
        bits = batch.bits.to_numpy(np.int64)
        for part in range(parts):
            word = bits.view(np.uint64) >> np.uint64(part * width) & np.uint64((1 << length) - 1)
            syndrome = np.zeros(len(bits), np.int64)
            for p in positions:  # the syndrome names the one bit in which a string leaves the code
                syndrome ^= np.where(word >> np.uint64(p - 1) & np.uint64(1), p, 0)
            flip = np.where(syndrome > 0, np.uint64(1) << (np.maximum(syndrome, 1) - 1).astype(np.uint64),
                            np.uint64(0))
            home = word ^ flip
            yield _rows(part, home, True, bits)
            for p in positions:  # code words two bits away flip p and the position that completes it
                q = syndrome ^ p
                near = (syndrome > 0) & (q > p)
                anchor = word[near] ^ np.uint64(1 << int(p) - 1) ^ (np.uint64(1) << (q[near] - 1).astype(np.uint64))
                lower = anchor < home[near]
                if lower.any():
                    yield _rows(part, anchor[lower], False, bits[near][lower])


def _rows(part: int, anchor: np.ndarray, home: bool, bits: np.ndarray) -> pd.DataFrame:
    return pd.DataFrame({"part": np.int32(part), "anchor": anchor.view(np.int64), "home": home, "bits": bits})


def _compare(batches, max_distance: int):
    """Compare the fingerprints of every cell; rows arrive sorted, so a cell is a run of rows."""
    rest = None
    for batch in batches:
        rows = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
        keys = rows[["part", "anchor", "x", "y"]].to_numpy(np.int64)
        starts = np.flatnonzero(np.r_[True, (keys[1:] != keys[:-1]).any(1)])
        yield from _cells(rows, starts, max_distance)
        rest = rows.iloc[starts[-1]:]
    if rest is not None:
        yield from _cells(rest, np.array([0, len(rest)]), max_distance)


def _cells(rows: pd.DataFrame, starts: np.ndarray, max_distance: int):
    home, bits = rows.home.to_numpy(bool), rows.bits.to_numpy(np.int64)
    homes = np.add.reduceat(home, starts[:-1], dtype=np.int64) if len(starts) > 1 else []
    found = []
    for k in np.flatnonzero((np.diff(starts) > 1) & (np.asarray(homes) > 0)):
        cell = slice(starts[k], starts[k + 1])
        found.append(_spanning_links(bits[cell][home[cell]], bits[cell], max_distance))
    if found:
        links = np.concatenate(found)
        yield pd.DataFrame({"a": links[:, 0], "b": links[:, 1]})


def _spanning_links(left: np.ndarray, right: np.ndarray, max_distance: int) -> np.ndarray:
    """Links between ``left`` and ``right`` that connect what all their close pairs connect.

    Walks each group outward from one member, so a group of n fingerprints gives n - 1 links.
    """
    right = np.unique(right)
    is_left = np.isin(right, left)
    open_, links = np.ones(len(right), bool), []
    for seed in np.flatnonzero(is_left):
        if not open_[seed]:
            continue
        open_[seed], front = False, [seed]
        while front:
            at = front.pop()
            # A pair counts where one side is at home here.
            reachable = open_ if is_left[at] else open_ & is_left
            near = np.flatnonzero(reachable)
            near = near[np.bitwise_count(right[near].view(np.uint64) ^ right[at].view(np.uint64)) <= max_distance]
            open_[near] = False
            links += [(right[at], right[n]) for n in near]
            front.extend(near)
    return np.array(links, np.int64).reshape(-1, 2)
