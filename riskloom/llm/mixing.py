"""Mixing sources to target weights, down to the exact word.

Every document gets a random but repeatable key from a hash of its id and text. Within a
source, documents in key order are cut where the running total of their words reaches the
source's target; a target above the source's size repeats whole passes over it first. The
cut is found from totals per key range: the range that holds it is split again until one
key is left. A cut per source then says for every document how much of it is taken, so no
source is sorted by one task and no text is moved.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.operators.ordering import dense_positions
from riskloom.session import checkpointed

WEIGHTS = (5.0, 2.0, 1.0)
TOTAL_SHARE = 1.5
MAX_REPEATS = 2.0
#: Bits of the key by which a range is split at a time.
SPLIT_BITS = 8
#: More sources than this are joined by a shuffle.
BROADCAST_SOURCES = 100_000
WORD = r"[^\x20\x09-\x0D]+"


def word_takes(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, total_share: float = TOTAL_SHARE,
               max_repeats: float = MAX_REPEATS, seed: int = 0) -> DataFrame:
    """How many words a mix takes of every row of ``docs(doc_id, text, source)``.

    The mix has ``total_share`` times the words of all documents. Sources in code point
    order, null last, have the ``weights``, repeated in turn. No target exceeds
    ``max_repeats`` times its source's words; what is cut off goes to the other sources
    by weight. Returns ``doc_id, source, size, source_size, target, taken``: words of the
    document and of its source, the source's target and the words taken, repeats
    counted. The takes of a source add up to its target, rounded down; the document at
    the cut gives its first words only. Null and blank texts have size 0 and give
    nothing. Repeated rows count as often as they occur. The same input and ``seed`` give
    the same mix. Other columns are ignored.
    """
    sized = checkpointed(docs.select("doc_id", "source", _size().alias("size"), _key(seed).alias("key")))
    cuts = _cuts(sized, weights, total_share, max_repeats)
    return _per_source(sized, cuts, _few(cuts)).select("doc_id", "source", "size", "source_size", "target", _taken().alias("taken"))


def mixed_documents(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, total_share: float = TOTAL_SHARE,
                    max_repeats: float = MAX_REPEATS, seed: int = 0) -> DataFrame:
    """The mix itself: ``docs`` with a row for every pass that takes a document.

    Adds ``epoch``, from 1, in place of a column with this name. A document at its source's
    cut keeps its first words in its last pass, white space included. Options, and what
    becomes of null or repeated ids and rows, are those of :func:`word_takes`. Documents
    that the mix does not take, those without words among them, are left out.
    """
    # The documents' own columns stay apart, so none can clash with what is worked out here.
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"), "source", _size().alias("size"),
                       _key(seed).alias("key"))
    cuts = _cuts(checkpointed(rows.select("source", "size", "key")), weights, total_share, max_repeats)
    taken = _per_source(rows, cuts, _few(cuts)).withColumn("taken", _taken()).where("taken > 0")
    passes = taken.withColumn("epoch", F.explode(F.sequence(F.lit(1).cast("long"), F.ceil(F.col("taken") / F.col("size")))))
    left = F.least(F.col("size"), F.col("taken") - (F.col("epoch") - 1) * F.col("size")).cast("int")
    text = F.when(left < F.col("size"), _first_words(F.col("doc.text"), left)).otherwise(F.col("doc.text"))
    return passes.select(*[(text if c == "text" else F.col(f"doc.`{c}`")).alias(c) for c in docs.columns if c != "epoch"],
                         "epoch")


def _size() -> Column:
    return F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")


def _key(seed: int) -> Column:
    return F.xxhash64("doc_id", F.xxhash64("text"), F.lit(seed))


def _taken() -> Column:
    """Words taken of a row: whole passes, and the last one up to the cut."""
    # Equal rows share a key; at the cut they share what is left.
    shared = F.expr("cast(size as decimal(19,0)) * (rest - before) div at_cut")
    last = F.when(F.col("key") < F.col("cut"), F.col("size")).when(F.col("key") == F.col("cut"), shared).otherwise(0)
    return F.coalesce(F.col("passes") * F.col("size") + last, F.lit(0)).cast("long")


def _few(sources: DataFrame) -> bool:
    return sources.limit(BROADCAST_SOURCES + 1).count() <= BROADCAST_SOURCES


def _per_source(rows: DataFrame, sources: DataFrame, few: bool) -> DataFrame:
    """``rows`` with what ``sources`` says of their source; ``few`` sources are broadcast."""
    of = sources.withColumnRenamed("source", "of")
    return rows.join(F.broadcast(of) if few else of, F.col("source").eqNullSafe(F.col("of"))).drop("of")


def _cuts(sized: DataFrame, weights: tuple[float, ...], total_share: float, max_repeats: float) -> DataFrame:
    """One row per source: its target, the whole passes, and the key where the last one ends.

    ``before`` counts the words of smaller keys and ``at_cut`` those at the cut; ``rest`` is
    what the last pass takes of both. A source without words has no cut.
    """
    passes = F.floor(F.col("target") / F.greatest("source_size", F.lit(1)))
    targets = _targets(sized, weights, total_share, max_repeats).select(
        "source", "source_size", "target", passes.alias("passes"),
        (F.floor("target") - passes * F.col("source_size")).alias("rest"))
    zero, few = F.lit(0).cast("long"), _few(targets)
    cuts = targets.select("source", "rest", zero.alias("cut"), zero.alias("before"), zero.alias("at_cut"))
    for shift in range(64 - SPLIT_BITS, -1, -SPLIT_BITS):
        inside = _per_source(sized.select("source", "size", "key"), cuts, few)
        if shift + SPLIT_BITS < 64:
            inside = inside.where(F.shiftright("key", shift + SPLIT_BITS) == F.shiftright("cut", shift + SPLIT_BITS))
        # At most 2 to the power of SPLIT_BITS ranges per source.
        reached = F.col("before") + F.sum("words").over(Window.partitionBy("source").orderBy("range"))
        ranges = (inside.groupBy("source", "rest", "before", F.shiftright("key", shift).alias("range"))
                  .agg(F.sum("size").alias("words")).withColumn("reached", reached).where("reached > rest"))
        cuts = checkpointed(ranges.groupBy("source", "rest").agg(F.min(F.struct("range", "reached", "words")).alias("first"))
                            .select("source", "rest", F.shiftleft("first.range", shift).alias("cut"),
                                    (F.col("first.reached") - F.col("first.words")).alias("before"),
                                    F.col("first.words").alias("at_cut")))
    cuts = cuts.select(F.col("source").alias("of"), "cut", "before", "at_cut")
    return checkpointed(targets.join(cuts, F.col("source").eqNullSafe(F.col("of")), "left").drop("of"))


def _first_words(text: Column, n: Column) -> Column:
    words = F.regexp_extract_all(text, F.lit(rf"[\x20\x09-\x0D]*{WORD}"), F.lit(0))
    return F.array_join(F.slice(words, 1, n), "")


def _targets(sized: DataFrame, weights: tuple[float, ...], total_share: float, max_repeats: float) -> DataFrame:
    """One row per source: its size and its target."""
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    # A null source sorts behind every string.
    cached = []
    sources = dense_positions(sources.withColumn("missing", F.col("source").isNull()),
                              ["missing", "source"], position="rank", cached=cached)
    weight = F.array(*map(F.lit, weights))[F.pmod(F.col("rank") - 1, F.lit(len(weights))).cast("int")]
    most = F.col("source_size") * F.lit(float(max_repeats))
    sources = checkpointed(sources.select(
        "source", "source_size", weight.alias("weight"), most.alias("most")))
    cached[0].unpersist()
    # Share the total by weight; sources that this lifts above their limit stay at it and
    # the others share what is left, until no further source is lifted.
    level, full = 0.0, -1
    while True:
        over = F.col("weight") * F.lit(level) >= F.col("most")
        fixed, free, now, size = sources.agg(
            F.sum(F.when(over, F.col("most")).otherwise(0.0)), F.sum(F.when(over, 0.0).otherwise(F.col("weight"))),
            F.count_if(over), F.sum("source_size")).first()
        if now == full or not free:
            break
        full, level = now, max(level, (total_share * size - fixed) / free)
    return sources.withColumn("target", F.least("most", F.col("weight") * F.lit(level))).drop("weight", "most")
