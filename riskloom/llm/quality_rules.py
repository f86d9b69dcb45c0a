"""Rule-based document quality through a ledger of failed rules.

Texts are read once: :func:`rule_ledger` stores what it measures and, per document, one
bit for every rule that fails. Policies are named sets of rules, so judging by another
policy, or asking what a single rule costs, reads the small ledger and no text.
"""

from __future__ import annotations

import re
from operator import itemgetter

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskloom.session import stored

#: Every rule and when it fails. A rule keeps its bit, so new ones go to the end.
RULES = {
    "few_words": "n_words < 50",
    "repeated_words": "100 * n_repeat_words > 50 * n_words",
    "many_symbols": "10 * n_symbols > n_words",
    "repeated_lines": "2 * n_dup_lines > n_lines",
    "short_words": "word_chars < 3 * n_words",
    "long_words": "word_chars > 10 * n_words",
}
#: Versions of the policy; a document that fails none of a version's rules is kept.
POLICIES = {
    "base": ("few_words", "repeated_words"),
    "v1": ("few_words", "repeated_words", "many_symbols", "repeated_lines"),
    "v2": ("few_words", "repeated_words", "many_symbols", "repeated_lines", "short_words", "long_words"),
}
MEASURES = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words")
_WORD = re.compile(rb"[^\x20\x09-\x0D]+")
_SYMBOLS = b"#*$%&|<>"
#: White space, and the bytes that continue a character.
_NO_CHARACTER = b" \t\n\v\f\r" + bytes(range(0x80, 0xC0))


def rule_ledger(docs: DataFrame) -> DataFrame:
    """``(doc_id, *MEASURES, failures)`` for every row of ``docs(doc_id, text)``, stored.

    Words are runs of anything but white space. ``word_chars`` counts their characters,
    ``n_lines`` the lines with a word, ``n_dup_lines`` those equal to an earlier one and
    ``n_repeat_words`` the words inside runs of three that the text holds more than once.
    Bit i of ``failures`` is set where the i-th of ``RULES`` fails. A null or empty text
    has no words and measures zero. Repeated rows and null ids are kept as they are.
    Other columns are ignored.
    """
    measured = docs.select("doc_id", _measures(F.col("text").cast("binary")).alias("found")).select("doc_id", "found.*")
    bits = [F.expr(f"if({fails}, {1 << i}L, 0L)") for i, fails in enumerate(RULES.values())]
    return stored(measured.withColumn("failures", sum(bits, F.lit(0).cast("long"))), "rule-ledger")


def passes(policy: str) -> Column:
    """Whether a row of the ledger fails none of the policy's rules."""
    return F.col("failures").bitwiseAND(F.lit(_mask(policy))) == 0


def ablation(ledger: DataFrame, policy: str) -> DataFrame:
    """What each rule of a policy costs: ``(rule, failed, failed_alone, kept, kept_without)``.

    ``failed_alone`` counts the documents that only this rule rejects; without it the
    policy would keep ``kept_without`` instead of ``kept`` documents. An empty ledger
    gives zeros.
    """
    mask = _mask(policy)
    # Few sets of failed rules occur, so all counts come from one small table.
    sets = ledger.groupBy(F.col("failures").bitwiseAND(F.lit(mask)).alias("failed_set")).agg(
        F.count(F.lit(1)).alias("n"))
    count = lambda chosen: F.coalesce(F.sum(F.when(chosen, F.col("n"))), F.lit(0))
    counts = [F.struct(F.lit(rule).alias("rule"), count(F.col("failed_set").bitwiseAND(F.lit(1 << i)) > 0).alias("failed"),
                       count(F.col("failed_set") == F.lit(1 << i)).alias("failed_alone"))
              for i, rule in enumerate(RULES) if rule in POLICIES[policy]]
    return (sets.agg(count(F.col("failed_set") == 0).alias("kept"), F.array(*counts).alias("rules"))
            .select("kept", F.inline("rules"))
            .select("rule", "failed", "failed_alone", "kept", (F.col("kept") + F.col("failed_alone")).alias("kept_without")))


def _mask(policy: str) -> int:
    return sum(1 << i for i, rule in enumerate(RULES) if rule in POLICIES[policy])


@F.pandas_udf(T.StructType([T.StructField(m, T.LongType()) for m in MEASURES]))
def _measures(texts: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([measure(t) for t in texts], columns=MEASURES, dtype="int64")


def measure(text: bytes | None) -> tuple[int, ...]:
    """The ``MEASURES`` of one UTF-8 text."""
    text = text or b""
    known: dict[bytes, int] = {}
    words = np.fromiter((known.setdefault(w, len(known)) for w in map(itemgetter(0), _WORD.finditer(text))), np.int64)
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (len(words), len(text.translate(None, _NO_CHARACTER)), len(text) - len(text.translate(None, _SYMBOLS)),
            len(lines), len(lines) - len(set(lines)), _repeated(words, len(known)))


def _repeated(words: np.ndarray, n_known: int) -> int:
    """How many words lie inside a run of three that occurs more than once."""
    if len(words) < 4:
        return 0
    pairs = np.unique(words[:-1] * n_known + words[1:], return_inverse=True)[1]
    _, runs, times = np.unique(pairs[:-1] * n_known + words[2:], return_inverse=True, return_counts=True)
    again = np.zeros(len(words) + 2, bool)
    again[2:-2] = times[runs] > 1
    return int((again[2:] | again[1:-1] | again[:-2]).sum())
