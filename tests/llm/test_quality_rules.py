import re
from collections import Counter

from riskloom.llm import quality_rules as rules


def slow_measures(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    runs = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    times, hit = Counter(runs), set()
    for i, run in enumerate(runs):
        if times[run] > 1:
            hit |= {i, i + 1, i + 2}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines),
            sum(x in lines[:i] for i, x in enumerate(lines)), len(hit))


TEXTS = [None, "", " \n\t", "one", "a b c", "a b c a b c", "a a a a", "x y\nx y\n x y\n\n\nx y",
         "é ß 漢字\x1c# <b> $%& | *   z", "w " * 5000, "a b a b c d\r\nc d a b c",
         " ".join(f"word{i}" for i in range(60)), " ".join(f"w{i}&&&" for i in range(60)),
         "\n".join(["the same line here"] + [f"line number {i} of many" for i in range(15)]),
         " ".join("abcdefghijklmnop"[:12] + str(i) for i in range(60))]


def test_ledger_equals_plain_counting(spark):
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in enumerate(TEXTS)] + [(None, "a b", 2, "y"), (3, "one", 1, "x")],
                                 "doc_id long, text string, n_words int, failures string")
    got = rules.rule_ledger(docs).collect()
    assert len(got) == len(TEXTS) + 2
    for r in got:
        m = dict(zip(rules.MEASURES, slow_measures("a b" if r.doc_id is None else TEXTS[r.doc_id])))
        assert {k: r[k] for k in rules.MEASURES} == m
        failed = {name for name, fails in rules.RULES.items() if eval(fails, {}, m)}
        assert {name for i, name in enumerate(rules.RULES) if r.failures >> i & 1} == failed
    assert rules.rule_ledger(docs.limit(0)).collect() == []


def test_policies_and_ablation_count_from_the_ledger(spark):
    ledger = rules.rule_ledger(spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string"))
    rows = ledger.collect()
    for policy, names in rules.POLICIES.items():
        failed = [{n for i, n in enumerate(rules.RULES) if r.failures >> i & 1} & set(names) for r in rows]
        kept = sum(not f for f in failed)
        assert ledger.where(rules.passes(policy)).count() == kept
        assert {tuple(r) for r in rules.ablation(ledger, policy).collect()} == {
            (n, sum(n in f for f in failed), sum(f == {n} for f in failed), kept, kept + sum(f == {n} for f in failed))
            for n in names}
    empty = rules.ablation(ledger.limit(0), "v2").collect()
    assert len(empty) == 6 and all(tuple(r)[1:] == (0, 0, 0, 0) for r in empty)
