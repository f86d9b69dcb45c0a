"""Benchmark passages in training text, found with one Aho-Corasick automaton.

A passage is a window of consecutive words of a normalised test item. Every window holds a
whole block of half its length, so the automaton knows the items' blocks only, a tenth of
what all windows would take. It reads each normalised document once, word by word. Where
it meets a block, the words around it are compared with those of the item. Matches are
mapped back to word numbers and to character offsets of the original text.
"""

from __future__ import annotations

import re
from array import array
from bisect import bisect_right
from itertools import repeat

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.columns import beside
from riskloom.session import checkpointed

WINDOW_WORDS = 10
#: Text of test items behind one automaton, which takes about twenty times its size in memory.
#: What exceeds this is sought by further ones, in turn.
AUTOMATON_BYTES = 24 << 20

#: A word is a run of ASCII digits and letters and of anything beyond ASCII.
_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
_TO_WORDS = bytes(ord(chr(c).lower()) if c > 127 or chr(c).isalnum() else 32 for c in range(128)) \
    + bytes(range(128, 256))
_FOUND = ("struct<n_words:bigint,spans:array<struct<start:int,stop:int,first:int,last:int>>,"
          "items:array<string>>")
ADDED = ["n_words", "n_hit", "items", "spans", "contaminated"]


def benchmark_overlap(docs: DataFrame, items: DataFrame, window: int = WINDOW_WORDS,
                      automaton_bytes: int = AUTOMATON_BYTES) -> DataFrame:
    """``docs`` with the passages and test items ``(item_id, text)`` that each text repeats.

    Words are compared without regard to case (A-Z) and punctuation. A window is
    ``window`` consecutive words of an item; a shorter item is one window, an item
    without words has none. Adds ``n_words``, ``n_hit`` (words inside occurring windows),
    ``items`` (their items' ids as sorted strings), ``spans`` (hit passages as code point
    offsets ``start`` and ``stop`` and word numbers ``first`` and ``last``, ends
    exclusive) and ``contaminated``, in place of columns with these names. Null texts
    have no words; items with null id or text are left out; repeated items count once.

    The items' text goes through the driver, at most about ``automaton_bytes`` at a time.
    """
    items = items.where("item_id is not null and text is not null").select(
        F.col("item_id").cast("string").alias("item_id"), "text").distinct()
    return beside(docs, lambda own: _overlap(own, items, window, automaton_bytes), ADDED)


def _overlap(docs: DataFrame, items: DataFrame, window: int, automaton_bytes: int) -> DataFrame:
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    rounds = size // automaton_bytes + 1
    found = docs.withColumn("found", F.lit(None).cast(_FOUND))
    for k in range(rounds):
        if k:
            found = checkpointed(found)  # one automaton in a worker's memory at a time
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(rounds)) == k).collect()
        scan = _scanner(docs.sparkSession, [(i.item_id, i.text) for i in part], window)
        found = found.withColumn("found", scan("text", "found"))
    hit = F.aggregate("found.spans", F.lit(0).cast("long"), lambda n, s: n + s["last"] - s["first"])
    return (found.withColumns({"n_words": F.col("found.n_words"), "n_hit": hit,
                               "items": F.array_sort("found.items"), "spans": F.col("found.spans")})
            .withColumn("contaminated", F.col("n_hit") > 0))


def items_digest(items: str) -> Column:
    """SHA-256 of a column of item ids, joined with commas."""
    return F.sha2(F.array_join(items, ",").cast("binary"), 256)


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").translate(_TO_WORDS).split()


def _scanner(spark: SparkSession, items: list[tuple[str, str]], window: int):
    """A function of a text and of what earlier automata found in it."""
    shipped = spark.sparkContext.broadcast({"items": items})

    @F.pandas_udf(_FOUND)
    def scan(texts: pd.Series, earlier: pd.DataFrame) -> pd.DataFrame:
        held = shipped.value  # stays with the worker, so its later tasks find the automaton built
        if "items" in held:
            held["passages"] = Passages(held.pop("items"), window)
        rows = [_find(text, spans, ids, held["passages"]) for text, spans, ids in zip(texts, earlier["spans"], earlier["items"])]
        return pd.DataFrame(rows, columns=["n_words", "spans", "items"])

    return scan


class Passages:
    """The words of all items, and an automaton over their blocks."""

    def __init__(self, items: list[tuple[str, str]], window: int):
        self.window, self.block = window, (window + 1) // 2
        self.numbers: dict[bytes, int] = {}
        self.book = array("i", [-1])  # the items' words, parted by -1
        self.starts, self.ids = array("q"), []
        automaton = ahocorasick.Automaton(ahocorasick.STORE_ANY, ahocorasick.KEY_SEQUENCE)
        for item_id, text in items:
            words = array("i", (self.numbers.setdefault(w, len(self.numbers) + 1) for w in words_of(text)))
            if not words:
                continue
            start = len(self.book)
            self.starts.append(start)
            self.ids.append(item_id)
            self.book.extend(words)
            self.book.append(-1)
            # An item shorter than a window is a single block.
            size = self.block if len(words) >= window else len(words)
            for at in range(0, len(words) - size + 1, size):
                block = tuple(words[at:at + size])
                known = automaton.get(block, None)
                if known is None:
                    automaton.add_word(block, (size, array("q", [start + at])))
                else:
                    known[1].append(start + at)
        automaton.make_automaton()
        self.automaton = automaton if self.ids else None

    def hits(self, words: tuple[int, ...]):
        """Stretches of ``words`` made of windows of one item, and the item's id."""
        book = self.book
        for end, (size, places) in self.automaton.iter(words):
            start, more = end + 1 - size, self.window - self.block
            for place in places:
                item = bisect_right(self.starts, place) - 1
                left = right = 0
                if place == self.starts[item] and book[place + size] == -1:
                    yield start, end + 1, self.ids[item]  # a whole short item
                    continue
                while left < min(more, start) and book[place - left - 1] == words[start - left - 1]:
                    left += 1
                while right < more and end + right + 1 < len(words) and book[place + size + right] == words[end + right + 1]:
                    right += 1
                if left + size + right >= self.window:
                    yield start - left, end + 1 + right, self.ids[item]


def _find(text: str | None, spans, ids, passages: Passages) -> tuple:
    words = words_of(text)
    hits, ids = set(), set(() if ids is None else ids)
    if passages.automaton is not None and words:
        for first, last, item_id in passages.hits(tuple(map(passages.numbers.get, words, repeat(0)))):
            hits.add((first, last))
            ids.add(item_id)
    if not hits:
        return len(words), [] if spans is None else spans, sorted(ids)
    hits = [*hits, *((s["first"], s["last"]) for s in (() if spans is None else spans))]
    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, [h[0] for h in hits], 1)
    np.add.at(change, [h[1] for h in hits], -1)
    inside = np.r_[False, np.cumsum(change) > 0]
    edges = np.flatnonzero(inside[1:] != inside[:-1]).reshape(-1, 2)
    at = [m.span() for m in _WORD.finditer(text)]
    merged = [{"start": at[a][0], "stop": at[b - 1][1], "first": int(a), "last": int(b)} for a, b in edges]
    return len(words), merged, sorted(ids)
