"""A Merkle manifest of a data set, with a proof for every row that it is included.

The rows of each group are the leaves of a hash tree, and the groups' roots are the
leaves of one more tree above them. Leaves are dealt into blocks of consecutive ones. A
block holds a whole subtree, so together its proofs lack few nodes: those beside its
ancestors. The block names their coordinates, gets them in one join, derives the nodes
that its leaves share, and spells out every proof by itself.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskloom.session import checkpointed

#: Levels of the subtree that one task holds; a block has two to this power of nodes.
BLOCK_LEVELS = 10
#: A proof lists, level by level, the hashes to put before and after the node so far.
PROOF = "array<struct<before:string,after:string>>"
_NODE = "tree string, height int, level int, place long, node string"
_ROW_BITS = 33  # monotonically_increasing_id keeps a partition's row number in so many bits


def leaf_hash(*values: Column | str) -> Column:
    """The leaf of a row with these values, each told apart from the next by its length."""
    text = [F.col(v).cast("string") if isinstance(v, str) else v.cast("string") for v in values]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in text]
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def fold(leaf: Column, proof: Column) -> Column:
    """The root that follows from a leaf and its proof."""
    return F.aggregate(proof, leaf, lambda node, step: F.sha2(
        F.concat(step["before"], node, step["after"]).cast("binary"), 256))


def siblings_digest(proof: Column) -> Column:
    """One hash over all hashes that a proof lists."""
    listed = F.transform(proof, lambda step: F.concat(step["before"], step["after"]))
    return F.sha2(F.array_join(listed, "").cast("binary"), 256)


def inclusion_proofs(leaves: DataFrame) -> DataFrame:
    """``leaves(group, id, leaf, ...)`` with ``subroot``, ``root`` and ``proof``.

    In a group, leaves ascend by ``id``, then ``leaf``; groups ascend by their bytes;
    nulls come first. While a level has several nodes, every two consecutive ones are
    hashed into one, a last single one by itself. A repeated row is a leaf of its own.
    Further columns pass through. No leaves give no rows.
    """
    tree = F.coalesce(F.concat(F.lit("="), F.col("group")), F.lit("")).alias("tree")
    placed = _placed(leaves.select(tree, "id", "leaf", F.struct(*leaves.columns).alias("row")))
    nodes = _grown(placed)
    subroots = nodes.where("level = height").select("tree", "node")
    groups = _placed(subroots.select(F.lit("").alias("tree"), F.col("tree").alias("id"), F.col("node").alias("leaf"),
                                     F.struct("tree", F.col("node").alias("subroot")).alias("row")))
    above = _grown(groups)
    root = above.where("level = height").select("tree", F.struct(F.col("node").alias("root")).alias("roots"))
    group_proofs = _spelled(groups, _paths(groups, above).join(root, "tree"))
    upper = group_proofs.select("row.tree", F.struct("row.subroot", "roots.root").alias("roots"), F.col("proof").alias("upper"))
    paths = _paths(placed, nodes).join(upper, "tree").withColumn("path", F.concat("path", "upper")).drop("upper")
    return _spelled(placed, paths).select("row.*", "roots.*", "proof")


def _placed(leaves: DataFrame) -> DataFrame:
    """``leaves`` with their ``place`` in their tree, its ``height`` and their ``block``."""
    n = int(leaves.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = ["tree", "id", "leaf"]
    rows = checkpointed(leaves.repartitionByRange(n, *order).sortWithinPartitions(*order)
                        .withColumn("number", F.monotonically_increasing_id())
                        .withColumn("part", F.shiftright("number", _ROW_BITS)))
    # A row per part and tree in it: the leaves of a tree that earlier parts hold.
    whole = Window.partitionBy("tree")
    size = F.sum("n").over(whole)
    starts = rows.groupBy("tree", "part").agg(F.min("number").alias("first"), F.count(F.lit(1)).alias("n")).select(
        "tree", "part", (F.sum("n").over(whole.orderBy("part")) - F.col("n") - F.col("first")).alias("shift"),
        F.when(size > 1, F.length(F.bin(size - 1))).otherwise(0).alias("height"))
    return (rows.join(starts, ["tree", "part"]).withColumn("place", F.col("number") + F.col("shift"))
            .withColumn("block", F.shiftright("place", BLOCK_LEVELS)).drop("number", "part", "shift", "id"))


def _grown(placed: DataFrame) -> DataFrame:
    """The nodes above the blocks of leaves: each block's top and all its ancestors."""
    deepest = placed.agg(F.max("height")).first()[0] or 0
    front, found = placed.select("tree", "height", "place", "block", F.col("leaf").alias("node")), None
    for level in range(0, max(deepest, 1), BLOCK_LEVELS):
        nodes = checkpointed(front.groupBy("tree", "block").applyInArrow(_ancestors(level), _NODE))
        found = nodes if found is None else found.unionByName(nodes)
        front = (nodes.where((F.col("level") == level + BLOCK_LEVELS) & (F.col("height") > F.col("level")))
                 .withColumn("block", F.shiftright("place", BLOCK_LEVELS)))
    return found


def _paths(placed: DataFrame, nodes: DataFrame) -> DataFrame:
    """Per block, the proof of its top node: the nodes that no leaf of the block can derive."""
    blocks = placed.select("tree", "block", "height").distinct()
    asked = (blocks.where(F.col("height") > BLOCK_LEVELS)
             .withColumn("level", F.explode(F.sequence(F.lit(BLOCK_LEVELS), F.col("height") - 1)))
             .withColumn("own", F.expr(f"shiftright(block, level - {BLOCK_LEVELS})"))
             .withColumn("place", F.col("own").bitwiseXOR(F.lit(1).cast("long"))))
    known, odd = F.coalesce("node", F.lit("")), F.col("own") % 2 == 1
    step = F.struct("level", F.when(odd, known).otherwise("").alias("before"), F.when(odd, "").otherwise(known).alias("after"))
    got = (asked.join(nodes.select("tree", "level", "place", "node"), ["tree", "level", "place"], "left")
           .groupBy("tree", "block").agg(F.sort_array(F.collect_list(step)).alias("steps")))
    path = F.transform("steps", lambda s: F.struct(s["before"].alias("before"), s["after"].alias("after")))
    return blocks.join(got, ["tree", "block"], "left").select(
        "tree", "block", F.coalesce(path, F.array().cast(PROOF)).alias("path"))


def _spelled(placed: DataFrame, paths: DataFrame) -> DataFrame:
    """``(row, roots, proof)`` of every leaf from its block and the block's path."""
    schema = T.StructType([placed.schema["row"], paths.schema["roots"], T.StructField("proof", T.DataType.fromDDL(PROOF))])
    # Both sides stem from the same rows, so one gets names of its own.
    paths = paths.select(F.col("tree").alias("of_tree"), F.col("block").alias("of_block"), "path", "roots")
    return (placed.groupBy("tree", "block").cogroup(paths.groupBy("of_tree", "of_block"))
            .applyInArrow(_proofs, schema))


def _subtree(nodes: list[str], levels: int) -> list[list[str]]:
    """The nodes and the given number of levels above them."""
    grown = [nodes]
    for _ in range(levels):
        below = grown[-1]
        grown.append([hashlib.sha256("".join(below[i:i + 2]).encode()).hexdigest() for i in range(0, len(below), 2)])
    return grown


def _ancestors(level: int):
    """What grows the nodes above one block of nodes at ``level``."""
    def grow(block: pa.Table) -> pa.Table:
        block = block.sort_by("place")
        height, first = block["height"][0].as_py(), block["place"][0].as_py()
        levels = _subtree(block["node"].to_pylist(), min(BLOCK_LEVELS, height - level))
        # What lies inside a block of leaves is derived again where it is needed.
        rows = [(level + up, (first >> up) + i, node) for up, nodes in enumerate(levels)
                for i, node in enumerate(nodes) if (up == len(levels) - 1 if level == 0 else up > 0)]
        up, places, nodes = zip(*rows)
        tree = pa.array([block["tree"][0].as_py()] * len(rows), pa.string())
        return pa.table([tree, pa.array([height] * len(rows), pa.int32()), pa.array(up, pa.int32()),
                         pa.array(places, pa.int64()), pa.array(nodes, pa.string())],
                        names=["tree", "height", "level", "place", "node"])

    return grow


def _proofs(leaves: pa.Table, shared: pa.Table) -> pa.Table:
    leaves = leaves.sort_by("place")
    path, n = shared["path"][0].as_py(), len(leaves)
    levels = _subtree(leaves["leaf"].to_pylist(), min(BLOCK_LEVELS, leaves["height"][0].as_py()))[:-1]
    nodes, before, after = [""], [], []  # node 0 stands for none
    for up, level in enumerate(levels):
        own = np.arange(n) >> up
        beside = np.where((own ^ 1) < len(level), len(nodes) + (own ^ 1), 0)
        before.append(np.where(own % 2, beside, 0))
        after.append(np.where(own % 2, 0, beside))
        nodes += level
    for step in path:
        before.append(np.full(n, len(nodes)))
        after.append(np.full(n, len(nodes) + 1))
        nodes += [step["before"], step["after"]]
    nodes, steps = pa.array(nodes, pa.string()), len(before)
    sides = [nodes.take(pa.array(np.array(side, np.int64).reshape(steps, n).T.ravel())) for side in (before, after)]
    proof = pa.ListArray.from_arrays(pa.array(np.arange(n + 1, dtype=np.int32) * steps),
                                     pa.StructArray.from_arrays(sides, ["before", "after"]))
    roots = shared["roots"].combine_chunks().take(pa.array(np.zeros(n, np.int64)))
    return pa.table([leaves["row"], roots, proof], names=["row", "roots", "proof"])
