import re
from collections import defaultdict

import pytest

from riskloom.llm import mixing

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def targets(sizes, weights=(5, 2, 1)):
    """Share 150 % of all words by weight; what exceeds twice a source is shared again."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    full = {s for s in order if not sizes[s]}
    while True:
        left = 1.5 * sum(sizes.values()) - sum(2 * sizes[s] for s in full)
        free = sum(weight[s] for s in order if s not in full)
        share = {s: 2 * sizes[s] if s in full else left * weight[s] / free for s in order}
        over = {s for s in order if share[s] > 2 * sizes[s]}
        if not over:
            return share
        full |= over


def test_sources_meet_their_targets_to_the_word(spark, monkeypatch):
    monkeypatch.setattr(mixing, "SPLIT_BITS", 32)
    rows = [(i, " ".join(["w"] * (i * 37 % 90)) + "\n", s, "x")
            for i, s in enumerate((["big"] * 40 + ["b", "a", None, "é", "Z", ""]) * 9)]
    rows += [(9000, None, "a", "x"), (9001, "", "none", "x"), (0, "w " * 5, "big", "x"), (None, "w " * 5, "b", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size string")
    got = mixing.word_takes(docs).collect()
    sizes, taken = defaultdict(int), defaultdict(int)
    for _, text, source, _ in rows:
        sizes[source] += len(WORD.findall(text or ""))
    expected = targets(sizes)
    assert len(got) == len(rows)
    for r in got:
        taken[r.source] += r.taken
        assert r.source_size == sizes[r.source] and r.target == pytest.approx(expected[r.source])
        assert 0 <= r.taken <= 2 * r.size
    assert all(abs(taken[s] - expected[s]) < 1.001 for s in sizes)
    assert sorted(map(str, got)) == sorted(map(str, mixing.word_takes(docs.repartition(5)).collect()))


def test_the_mix_holds_the_words_taken(spark):
    docs = spark.createDataFrame([(i, f" a{i}\n b  c\td e " * (i % 5), "xyz"[i % 3]) for i in range(60)],
                                 "doc_id long, text string, source string")
    takes = {r.doc_id: r.taken for r in mixing.word_takes(docs).collect()}
    mix, held = mixing.mixed_documents(docs).collect(), defaultdict(int)
    texts = {r.doc_id: r.text for r in docs.collect()}
    for r in mix:
        held[r.doc_id] += len(WORD.findall(r.text))
        assert texts[r.doc_id].startswith(r.text)
    assert dict(held) == {d: n for d, n in takes.items() if n}


def test_no_documents_and_no_words(spark):
    docs = spark.createDataFrame([(1, None, None), (2, " ", "a")], "doc_id long, text string, source string")
    assert {(r.doc_id, r.taken, r.target) for r in mixing.word_takes(docs).collect()} == {(1, 0, 0.0), (2, 0, 0.0)}
    assert mixing.mixed_documents(docs).collect() == [] == mixing.word_takes(docs.limit(0)).collect()


def test_null_repeated_and_shared_ids_do_not_multiply_documents(spark):
    rows = [(None if i % 2 else i, f"w{i} " * (i % 9), "ab"[i % 2]) for i in range(100)]
    rows += [(7, "the same row again", "a")] * 20 + [(8, f"one id {i}", "b") for i in range(20)]
    docs = spark.createDataFrame([(*r, 1, "x", 2, 3) for r in rows],
                                 "doc_id long, text string, source string, _id int, size string, taken int, `a.b` int")
    mix = mixing.mixed_documents(docs)
    assert mix.columns == docs.columns + ["epoch"]
    held = sum(len(WORD.findall(r.text)) for r in mix.collect())
    taken = sum(r.taken for r in mixing.word_takes(docs).collect())
    assert held == taken
    assert abs(taken - 1.5 * sum(len(WORD.findall(t)) for _, t, _ in rows)) <= 40
