import itertools

import numpy as np
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from riskloom.llm import simhash
from riskloom.llm.components import smallest_reachable


def groups(nodes, links):
    """Smallest member of each node's group, by plain union-find."""
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {n: find(n) for n in nodes}


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@settings(max_examples=30, deadline=None)
@given(st.text("ab \t\nÄé", max_size=60))
def test_fingerprint_is_the_majority_of_shingle_hashes(text):
    assert simhash.simhash(text) % (1 << 64) == plain_fingerprint(text)


def test_components_of_paths_stars_and_loops(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (300, 301), (301, 300)]
    got = smallest_reachable(spark.createDataFrame(links, "a long, b long")).collect()
    nodes = {n for link in links for n in link}
    assert {r.node: r.component for r in got} == groups(nodes, links) and len(got) == len(nodes)


def test_close_pairs_connect_exactly_what_all_pairs_do(spark, monkeypatch):
    monkeypatch.setattr(simhash, "CELL_ROWS", 16)  # makes crowded anchors split
    rng = np.random.default_rng(1)
    bits = set(rng.integers(-1 << 63, 1 << 63, 100).tolist())
    for centre in list(bits)[:12]:
        for flips in range(1, 7):
            for _ in range(6):
                mask = sum(1 << int(b) for b in rng.choice(64, flips, replace=False))
                bits.add(int(np.uint64(centre % (1 << 64) ^ mask).astype(np.int64)))
    frame = spark.createDataFrame([(b,) for b in bits], "bits long")
    for distance in (0, 1, 3, 5):
        close = [(a, b) for a, b in itertools.combinations(sorted(bits), 2)
                 if ((a ^ b) % (1 << 64)).bit_count() <= distance]
        got = [tuple(r) for r in simhash.close_pairs(frame, distance).collect()]
        assert all(((a ^ b) % (1 << 64)).bit_count() <= distance for a, b in got)
        assert groups(bits, got) == groups(bits, close)


def test_odd_documents(spark):
    text = " ".join(f"word{i}" for i in range(300))
    rows = [(5, text, "x"), (3, text.upper(), "x"), (9, text.replace("word7 ", "other "), "x"), (1, None, None),
            (2, "", "x"), (4, " \n\t", "x"), (6, "alone", "x"), (6, "alone", "x"), (None, text, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string")
    got = simhash.near_duplicates(docs).collect()
    assert len(got) == len(rows)
    of = {r.doc_id: r.component_id for r in got}
    assert of[5] == of[3] == of[None] == 3 and of[1] == of[2] == of[4] == 1 and of[6] == 6
    assert {r.fingerprint for r in got if r.doc_id in (1, 2, 4)} == {"0" * 16}
    kept = simhash.keep_one_per_group(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect() if r.doc_id != 9) == [1, 3, 6]
    assert simhash.near_duplicates(docs.limit(0)).collect() == []


def test_one_of_each_group_stays_whatever_the_ids(spark):
    text = {name: " ".join(f"{name}{i}" for i in range(300)) for name in "abcdef"}
    rows = [(None, text["a"]), (None, text["b"]), (None, text["b"]), (None, text["b"].upper()), (7, text["c"]),
            (7, text["d"]), (7, text["d"]), (None, text["e"]), (8, text["e"]), (2, text["f"]), (7, text["f"]), (None, None)]
    kept = simhash.keep_one_per_group(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    got = sorted((r.text or "").lower()[:1] + str(r.doc_id) for r in kept)
    assert got == ["None", "aNone", "bNone", "c7", "d7", "e8", "f2"]
