import random

from riskloom.llm.line_runs import remove_repeated_runs


def plain(docs, min_words):
    """Removed lines per document: every earlier place is compared with every later one."""
    lines = [(d, i, line) for d, text in sorted(docs) for i, line in enumerate(text.split("\n"))]
    gone = set()
    for later in range(len(lines)):
        for earlier in range(later):
            n = 0
            while (later + n < len(lines) and lines[later + n][0] == lines[later][0]
                   and lines[earlier + n][0] == lines[earlier][0] and lines[earlier + n][2] == lines[later + n][2]):
                n += 1
            if sum(len(line[2].split()) for line in lines[later:later + n]) >= min_words:
                gone |= {lines[later + k][:2] for k in range(n)}
    return {d: "\n".join(line for e, i, line in lines if e == d and (e, i) not in gone) for d, _ in docs}


def test_removes_exactly_the_later_copies_of_all_long_runs(spark):
    rng = random.Random(3)
    pool = ["a b c", "d", "", "e f", "g h i j k"]
    for min_words in (1, 4, 9):
        docs = [(d, "\n".join(rng.choices(pool, k=rng.randint(1, 14)))) for d in range(25)]
        got = remove_repeated_runs(spark.createDataFrame(docs, "doc_id long, text string"), min_words).collect()
        assert {r.doc_id: r.text for r in got} == plain(docs, min_words)


def test_a_passage_in_most_documents_stays_once(spark):
    passage = "\n".join(f"line {i} of a passage that very many documents share word for word" for i in range(6))
    docs = [(d, f"own text {d}\n{passage}\nend {d}") for d in range(600)]
    got = remove_repeated_runs(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert {r.doc_id for r in got if r.n_removed == 0} == {0}
    assert all(r.text == f"own text {r.doc_id}\nend {r.doc_id}" for r in got if r.doc_id)


def test_odd_documents(spark):
    long = " ".join(["word"] * 60)
    rows = [(None, long, 1), (1, long, 2), (2, None, 3), (3, "", 4), (4, "short\nshort", 5), (5, "new " + long, 6),
            (5, "new " + long, 6)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_removed int")
    got = remove_repeated_runs(docs)
    assert got.columns == ["doc_id", "text", "n_lines", "n_removed"]
    assert sorted(map(tuple, got.collect()), key=str) == sorted([
        (None, long, 1, 0), (1, "", 1, 1), (2, None, 0, 0), (3, "", 1, 0), (4, "short\nshort", 2, 0),
        (5, "new " + long, 1, 0), (5, "new " + long, 1, 0)], key=str)
    assert remove_repeated_runs(docs.limit(0)).collect() == []
