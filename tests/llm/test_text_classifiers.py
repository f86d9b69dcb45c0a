import itertools

import numpy as np
from pyspark.sql import functions as F

from riskloom.llm import jobs, language, line_crf


def test_held_out_languages(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    got = jobs.document_languages(spark, f"{data_dir}/sf0.01").where("held_out").join(docs, "doc_id")
    assert got.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97


def test_the_language_is_the_codeword_with_the_least_loss():
    rng = np.random.default_rng(4)
    for n in (2, 3, 4, 7, 30):
        codes = language.codewords(n)
        assert len({tuple(c) for c in codes}) == n and (np.abs(codes.sum(0)) < n).all()
        bits = codes.shape[1]
        model = language.LanguageModel([f"l{i:02}" for i in range(n)], codes,
                                       rng.normal(size=(language.BUCKETS + 1, bits)), rng.uniform(0.1, 1, bits))
        for text in ("one two", "drei vier fünf", "x" * 300):
            losses = []
            for code in codes:
                margins = [sum(p * w for p, w in zip(language.profile(text), column)) + column[-1] for column in model.weights.T]
                losses.append(sum(t * np.log1p(np.exp(-c * m)) for t, c, m in zip(model.trust, code, margins)))
            best, second = np.argsort(losses)[:2]
            name, score, runner_up, ambiguous = language.decode(text, model, 0.9)
            assert (name, runner_up) == (model.languages[best], model.languages[second])
            assert np.isclose(score, 1 / np.exp(min(losses) - np.array(losses)).sum()) and ambiguous == (score < 0.9)


def test_odd_texts_have_a_language_or_none(spark):
    words = {"aa": "lorem ipsum dolor ", "bb": "xyz zyx qwq ", "cc": "ñandú año niño "}
    rows = [(i, text * (1 + i % 3), lang, "x") for i in range(60) for lang, text in words.items()]
    known = spark.createDataFrame(rows + [(99, None, "aa", "x"), (98, "lorem", None, "x")],
                                  "doc_id long, text string, lang string, score string")
    model = language.fit_languages(known)
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 !?"), (4, "AÑO " * 50_000), (5, "q"), (None, "zyx")],
                                "doc_id long, text string")
    got = {r.doc_id: r for r in language.identify(odd, model).collect()}
    assert [got[i].lang_pred for i in (1, 2, 3)] == ["und"] * 3 and got[4].lang_pred == "cc"
    assert got[None].lang_pred == "bb" and all(0 <= r.score <= 1 for r in got.values())
    nothing = language.fit_languages(known.limit(0))
    assert {r.lang_pred for r in language.identify(odd, nothing).collect()} == {"und"}
    assert language.identify(odd.limit(0), model).collect() == []


def test_codewords_differ_enough_to_correct_errors():
    for n in range(2, 60, 7):
        code = language.codewords(n)
        least = min((a != b).sum() for a, b in itertools.combinations(code, 2))
        assert least >= (1 if n == 2 else 2 if n == 3 else 3)


def test_held_out_quality(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    labels = spark.read.parquet(f"{root}/labels.parquet")
    got = jobs.document_quality(spark, root).where("held_out").join(labels, "doc_id")
    assert got.agg(F.avg((F.col("quality") == F.col("predicted")).cast("int"))).first()[0] > 0.95


def test_marginals_are_those_of_all_labellings():
    rng = np.random.default_rng(0)
    lengths, steps = np.array([3, 1, 5]), rng.normal(size=(2, 2))
    pull, begin = rng.normal(size=9), 0
    p, pairs = line_crf.marginals(pull, lengths, steps, line_crf._by_length(lengths), np.ones(9))
    expected = np.zeros((2, 2))
    for n in lengths:
        u, total, good = pull[begin:begin + n], 0, np.zeros(n)
        moves = np.zeros((2, 2))
        for labels in itertools.product((0, 1), repeat=int(n)):
            weight = np.exp(u @ labels + sum(steps[a, b] for a, b in itertools.pairwise(labels)))
            total, good = total + weight, good + weight * np.array(labels)
            for a, b in itertools.pairwise(labels):
                moves[a, b] += weight
        assert np.allclose(p[begin:begin + n], good / total)
        expected, begin = expected + moves / total, begin + n
    assert np.allclose(pairs, expected)


def test_odd_texts_have_a_quality(spark):
    good = "Some words of a plain sentence, and then some more.\n"
    rows = [(i, good * (1 + i % 4), 1, "x") for i in range(40)] + [(i, "$$ %% " * i, 0, "x") for i in range(40, 80)]
    known = spark.createDataFrame(rows + [(90, None, 1, "x"), (91, good, None, "x")],
                                  "doc_id long, text string, quality int, score string")
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "\n\n\n"), (4, good * 20_000), (5, "$$ %% " * 9), (None, good)],
                                "doc_id long, text string")
    for field in (line_crf.fit_line_field(known, known), line_crf.fit_line_field(known, known.limit(0))):
        got = {r.doc_id: r for r in line_crf.score_quality(odd, field).collect()}
        assert len(got) == 6 and all(0 <= r.score <= 1 for r in got.values())
    field = line_crf.fit_line_field(known, known)
    got = {r.doc_id: r.predicted for r in line_crf.score_quality(odd, field).collect()}
    assert got[4] == got[None] == 1 and got[5] == 0
    assert line_crf.score_quality(odd.limit(0), field).collect() == []


def test_long_texts_are_learned_from_neighbouring_lines(spark, monkeypatch):
    seen = []

    def spy(pull, lengths, *rest):
        seen.append(lengths)
        return marginals(pull, lengths, *rest)

    marginals = line_crf.marginals
    monkeypatch.setattr(line_crf, "marginals", spy)
    monkeypatch.setattr(line_crf, "minimise", lambda gradient, start, **_: start + 0 * gradient(start))
    # Every line is longer than the one before, so a line's size tells its place.
    text = "\n".join("x" * i for i in range(1, 201))
    docs = spark.createDataFrame([(1, text, 1), (2, "short\ntext", 0)], "doc_id long, text string, quality int")
    line_crf.fit_line_field(docs, docs, sample_rows=1000)
    assert sorted(seen[0]) == [2, 10, 10, 10, 10, 10]
    sizes = line_crf.line_features([text])[1]
    begins = [s.start for s in line_crf._stretches(200)]
    assert begins[0] == 0 and begins[-1] == 190
    assert all((np.diff(sizes[s]) == 1).all() for s in line_crf._stretches(200))
