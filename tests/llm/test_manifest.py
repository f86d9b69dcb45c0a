import hashlib

from pyspark.sql import functions as F

from riskloom.llm import manifest


def h(text):
    return hashlib.sha256(text.encode()).hexdigest()


def plain_leaf(*values):
    return h("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def plain_tree(nodes):
    """Root of a list of nodes, and the hashes before and after every node on its way up."""
    steps, places, level = [[] for _ in nodes], list(range(len(nodes))), list(nodes)
    while len(level) > 1:
        for leaf, p in enumerate(places):
            other = level[p ^ 1] if p ^ 1 < len(level) else ""
            steps[leaf].append((other, "") if p % 2 else ("", other))
        level = [h("".join(level[i:i + 2])) for i in range(0, len(level), 2)]
        places = [p // 2 for p in places]
    return level[0], steps


def plain_proofs(rows):
    """``rows`` of (group, id, leaf)."""
    key = lambda v: (v is not None, v if v is not None else 0)
    groups = sorted({r[0] for r in rows}, key=lambda g: (g is not None, (g or "").encode()))
    members = {g: sorted((r for r in rows if r[0] == g), key=lambda r: (key(r[1]), r[2])) for g in groups}
    trees = {g: plain_tree([r[2] for r in members[g]]) for g in groups}
    root, above = plain_tree([trees[g][0] for g in groups])
    return sorted(str((*r, trees[g][0], root, trees[g][1][i] + above[k]))
                  for k, g in enumerate(groups) for i, r in enumerate(members[g]))


def proofs(leaves):
    return sorted(str((*r[:3], r.subroot, r.root, [tuple(s) for s in r.proof]))
                  for r in manifest.inclusion_proofs(leaves).collect())


def test_proofs_equal_a_plain_tree(spark, monkeypatch):
    monkeypatch.setattr(manifest, "BLOCK_LEVELS", 2)  # several rounds of blocks at few leaves
    rows = [(g, i, h(f"{g}{i}")) for g, n in (("big", 77), ("é", 16), ("z", 5), ("one", 1), ("", 3), (None, 9)) for i in range(n)]
    rows += [("big", 5, h("big5")), ("z", None, h("none")), ("z", None, h("none")), ("z", 2, h("other"))]
    leaves = spark.createDataFrame(rows, "group string, id long, leaf string")
    assert proofs(leaves) == plain_proofs(rows)
    assert proofs(leaves.where("group = 'big'")) == plain_proofs([r for r in rows if r[0] == "big"])
    assert proofs(leaves.where("group = 'one'")) == plain_proofs([("one", 0, h("one0"))])
    assert manifest.inclusion_proofs(leaves.limit(0)).collect() == []


def test_leaves_and_folding_expose_a_change(spark):
    rows = [(1, None, "ä"), (2, "x", ""), (3, "12:", None), (4, "y", "text " * 50_000)]
    docs = spark.createDataFrame(rows, "id long, source string, text string")
    leaves = docs.select(F.lit("g").alias("group"), "id", manifest.leaf_hash("id", "source", "text").alias("leaf"), "source")
    got = manifest.inclusion_proofs(leaves).withColumn("same", manifest.fold(F.col("leaf"), F.col("proof"))).withColumn(
        "changed", manifest.fold(F.sha2("leaf", 256), F.col("proof"))).withColumn("digest", manifest.siblings_digest("proof"))
    for r in got.collect():
        assert r.leaf == plain_leaf(*rows[r.id - 1]) and r.source == rows[r.id - 1][1]
        assert r.same == r.root != r.changed
        assert r.digest == h("".join(s.before + s.after for s in r.proof))
