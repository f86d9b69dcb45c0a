"""Language identification with error-correcting output codes.

Each language has a codeword of bits. For every bit, a binary classifier over hashed
character n-grams says which side a text is on. The language whose codeword costs the
classifiers least, each weighted by how reliable it proved, wins: single wrong bits are
outvoted, and a close second marks the text as ambiguous.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from riskloom.llm.columns import beside
from riskloom.llm.sampling import balanced_sample, minimise

UNDETERMINED = "und"
#: Labelled rows that the classifiers are fitted on.
SAMPLE_ROWS = 2000
BUCKETS = 4096
#: A best language less likely than this is ambiguous.
CLEAR = 0.8
_PREDICTION = "lang_pred string, score double, runner_up string, ambiguous boolean"
_LETTERS = bytes(c if c > 127 or chr(c).isalpha() else 32 for c in range(256))


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    codes: np.ndarray    # languages x bits, -1 or 1
    weights: np.ndarray  # (buckets + 1) x bits
    trust: np.ndarray    # bits


def fit_languages(rows: DataFrame, sample_rows: int = SAMPLE_ROWS) -> LanguageModel:
    """Fit on about ``sample_rows`` rows of ``rows(doc_id, text, lang)``, equally many per language.

    Rows without language or letters teach nothing. Only n-gram profiles of whole texts,
    16 KB each, reach the driver.
    """
    usable = rows.select("doc_id", "text", "lang").where(F.col("text").rlike(r"\p{L}"))
    sample = balanced_sample(usable, "lang", sample_rows).select("lang", _profiles("text").alias("profile")).toPandas()
    languages = sorted(sample.lang.unique())
    codes = codewords(len(languages))
    if not codes.shape[1]:
        return LanguageModel(languages, codes, np.zeros((BUCKETS + 1, 0)), np.zeros(0))
    x = np.stack([np.frombuffer(p, np.float32) for p in sample.profile])
    x = np.c_[x, np.ones(len(x), np.float32)]
    y = codes[np.searchsorted(languages, sample.lang)].astype(np.float32)

    def gradient(w):
        pull = -y / (1 + np.exp(np.clip(y * (x @ w), -30, 30)))
        return (x.T @ pull) / np.float32(len(x)) + np.float32(1e-4) * w

    weights = minimise(gradient, np.zeros((BUCKETS + 1, codes.shape[1]), np.float32), steps=100, rate=0.3)
    error = ((x @ weights) * y <= 0).mean(0)
    return LanguageModel(languages, codes, weights.astype(np.float32), 1 - 2 * np.minimum(error, 0.49))


def identify(docs: DataFrame, model: LanguageModel, clear: float = CLEAR) -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` (0 to 1), ``runner_up`` and ``ambiguous``.

    A text that is null, empty or has no letter is ``und`` with score 0, and so is every
    text if the model knows no language. Existing columns of these names are replaced.
    """
    @F.pandas_udf(_PREDICTION)
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([decode(t, model, clear) for t in texts],
                            columns=["lang_pred", "score", "runner_up", "ambiguous"])

    lettered = F.when(F.col("text").rlike(r"\p{L}"), F.col("text"))
    return beside(docs, lambda own: own.withColumn("found", predict(lettered)).select("*", "found.*"),
                  ["lang_pred", "score", "runner_up", "ambiguous"])


def decode(text: str | None, model: LanguageModel, clear: float) -> tuple:
    if text is None or not model.languages:
        return UNDETERMINED, 0.0, None, True
    margins = profile(text) @ model.weights[:-1] + model.weights[-1]
    loss = np.logaddexp(0, -model.codes * margins) @ model.trust
    likely = np.exp(loss.min() - loss)
    likely /= likely.sum()
    order = np.argsort(-likely, kind="stable")
    best = float(likely[order[0]])
    return (model.languages[order[0]], best, model.languages[order[1]] if len(order) > 1 else None, best < clear)


def codewords(languages: int) -> np.ndarray:
    """A row of -1 and 1 per language; every column splits the languages in another way.

    Columns are drawn at random, and of 64 codes the one whose closest rows differ most is
    taken. Its length grows with the logarithm of the number of languages.
    """
    if languages < 2:
        return np.zeros((languages, 0))
    bits, random = int(np.ceil(10 * np.log2(languages))), np.random.default_rng(0)
    codes = []
    for _ in range(64):
        # A column that is the same for all languages would tell nothing.
        code = random.choice([-1.0, 1.0], (languages, 4 * bits))
        code = code[:, np.abs(code.sum(0)) < languages][:, :bits]
        codes.append(((code @ code.T - np.eye(languages) * 2 * bits).max(), len(codes), code))
    return min(codes)[2]


def profile(text: str) -> np.ndarray:
    """Hashed 1- to 3-grams of the letters' bytes, as square roots of their shares."""
    a = np.frombuffer(text.lower().encode("utf-8", "replace").translate(_LETTERS), np.uint8).astype(np.uint32)
    counts = np.zeros(BUCKETS)
    for grams in (a, a[1:] * 257 + a[:-1] + 7, (a[2:] * 257 + a[1:-1]) * 263 + a[:-2] + 11):
        counts += np.bincount((grams * np.uint32(2654435761)) >> np.uint32(20), minlength=BUCKETS)
    return np.sqrt(counts / max(1.0, counts.sum())).astype(np.float32)


@F.pandas_udf(BinaryType())
def _profiles(texts: pd.Series) -> pd.Series:
    return pd.Series([profile(t).tobytes() for t in texts], dtype=object)
