import pytest

import corpus_pipeline

GOOD = "Some words of a plain sentence number {i}, and then some more of them for page {i}.\n"


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    """Made-up tables: plain texts are good, symbols are bad, and one item is to be found."""
    folder = str(tmp_path_factory.mktemp("corpus"))
    rows = [(i, "".join(GOOD.format(i=i * 10 + k) for k in range(3)) if i % 2 else "$$ %% " * (i + 1)) for i in range(80)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, i % 2) for i, _ in rows], "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([("q1", "what is the name of the very first of all the questions here")],
                          "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


OWN = "score double, predicted string, n_words int, items string, _id string, _key int, _found int, rest int, `a.b` int"


@pytest.fixture(scope="module")
def docs(spark):
    passage = "\n".join(f"this is line {i} of a passage that two of the documents share word for word" for i in range(6))
    texts = [(1, GOOD.format(i=1) + "apples and pears are fruit that grows on trees in many gardens"),
             (2, f"before it\n{passage}"), (3, f"{passage}\nafter it comes something else about ships and the sea"),
             (None, "a text without an id that speaks of trains and of stations"),
             (None, "another text without an id about cooking soup with beans"),
             (4, "What is the name of the very first of all the questions here?"), (5, None), (6, ""),
             (7, "the same row twice about rivers and lakes"), (7, "the same row twice about rivers and lakes")]
    own = (0.5, "p", 3, "i", "d", 4, 5, 6, 7)
    return spark.createDataFrame([(*t, "web", *own) for t in texts], f"doc_id long, text string, source string, {OWN}")


@pytest.mark.parametrize("name,stage", corpus_pipeline.STAGES)
def test_stages_leave_own_columns_alone(spark, root, docs, name, stage):
    out = stage(spark, docs, root)
    added = ["epoch"] if name == "mix" else []
    assert out.columns == docs.columns + added
    rows = out.collect()
    assert rows and {tuple(r)[3:12] for r in rows} == {(0.5, "p", 3, "i", "d", 4, 5, 6, 7)}
    ids = sorted((r.doc_id or 0) for r in rows)
    if name == "line_dedup":
        assert ids == sorted((r.doc_id or 0) for r in docs.collect())
        assert {r.text for r in rows if r.doc_id == 3} == {"after it comes something else about ships and the sea"}
    if name == "near_dedup":
        assert ids.count(0) == 2 and ids.count(7) == 1
    if name == "decontamination":
        assert 4 not in ids and len(ids) == 9
    assert stage(spark, docs.limit(0), root).collect() == []
