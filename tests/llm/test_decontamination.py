import hashlib
import random
import re

import pytest

from riskloom.llm.decontamination import benchmark_overlap, items_digest

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain(text, items, window):
    doc, hit, found = words(text), set(), set()
    for item_id, item in items:
        item = words(item)
        for i in range(max(1, len(item) - window + 1) if item else 0):
            part = item[i:i + window]
            for at in range(len(doc) - len(part) + 1):
                if doc[at:at + len(part)] == part:
                    hit |= set(range(at, at + len(part)))
                    found.add(str(item_id))
    return len(doc), len(hit), sorted(found)


@pytest.mark.parametrize("automaton_bytes", [1 << 20, 60])
def test_finds_what_comparing_every_window_finds(spark, automaton_bytes):
    rng = random.Random(5)
    text = lambda n: "".join(rng.choice(["a", "B", "é", "1"]) + rng.choice([" ", ", ", "\n", "--"]) for _ in range(n))
    items = [(i, text(rng.randint(0, 12))) for i in range(12)] + [(3, None), (None, "a b"), (70, "?!")]
    docs = [(d, text(rng.randint(0, 60)), "x") for d in range(40)] + [(90, None, "x"), (91, "", None)]
    got = benchmark_overlap(spark.createDataFrame(docs, "doc_id long, text string, items string"),
                            spark.createDataFrame(items, "item_id long, text string"), 5, automaton_bytes)
    known = [i for i in items if None not in i]
    for row in got.withColumn("digest", items_digest("items")).collect():
        n_words, n_hit, ids = plain(row.text, known, 5)
        assert (row.n_words, row.n_hit, row["items"], row.contaminated) == (n_words, n_hit, ids, n_hit > 0)
        assert row.digest == hashlib.sha256(",".join(ids).encode()).hexdigest()
        assert sum((words(row.text[s.start:s.stop]) for s in row.spans), []) == [
            w for s in row.spans for w in words(row.text)[s.first:s.last]]


def test_no_items_and_no_documents(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([], "item_id long, text string")
    assert [(r.n_words, r.contaminated) for r in benchmark_overlap(docs, items).collect()] == [(2, False)]
    assert benchmark_overlap(docs.limit(0), items).collect() == []


def test_own_columns_stay_and_common_blocks_are_told_apart(spark):
    # Made-up questions that share their opening words.
    items = spark.createDataFrame([(i, f"which of the following is a number like {i} or {i + 1} or {i + 2}") for i in range(40)],
                                  "item_id long, text string")
    docs = spark.createDataFrame([(1, "Which of the following is a good idea?", 5, "u"),
                                  (2, "Which of the following is: a number like 7 or 9?", 6, "v")],
                                 "doc_id long, text string, found int, _found string")
    got = {r.doc_id: r for r in benchmark_overlap(docs, items).collect()}
    assert (got[1].n_hit, got[1].found, got[1]._found) == (0, 5, "u")
    assert (got[2].n_hit, got[2]["items"], got[2].found) == (10, ["7"], 6)
