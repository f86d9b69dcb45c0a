"""Document quality from a linear-chain conditional random field over lines.

Every line is good or bad. Its own features and those of the lines around it speak for
one or the other, and neighbours tend to agree; the field weighs both. Forward-backward
gives each line's probability of being good, and a document's quality is their mean,
weighted by line length.

Labels are known for documents only. A line inherits its document's label for fitting.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType

from riskloom.llm.columns import beside
from riskloom.llm.sampling import balanced_sample, minimise

#: Labelled rows that the field is fitted on, and the lines of each that take part. Of a
#: longer text, evenly spaced stretches of consecutive lines do, so that every step between
#: lines is one that the text has. Scoring always uses every line.
SAMPLE_ROWS = 2000
SAMPLE_LINES = 50
STRETCH_LINES = 10
#: Documents that score lower are predicted to be bad.
GOOD = 0.7
#: Text that is turned into features at once, in bytes.
CHUNK_BYTES = 4 << 20

#: Kinds of bytes whose shares describe a line.
_KINDS = [b"abcdefghijklmnopqrstuvwxyz" + bytes(range(128, 256)), b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789",
          b" \t\r\x0b\x0c", b".,;:'\"-", b"!?", b"#$%&*@^~+=", b"|<>{}[]()\\/_`"]
_KIND_OF = np.full(256, len(_KINDS), np.uint8)
for _number, _bytes in enumerate(_KINDS):
    _KIND_OF[list(_bytes)] = _number
_OWN = len(_KINDS) + 1 + 6
#: Random odd factors that name a word by its pairs of bytes.
_MIX = np.random.default_rng(0).integers(0, 1 << 31, 256, np.uint32) * np.uint32(2) + np.uint32(1)


@dataclass(frozen=True)
class LineField:
    weights: np.ndarray  # of a line's features, for good against bad
    steps: np.ndarray    # 2 x 2, from one line's state to the next's
    middle: np.ndarray   # mean and spread of the features
    spread: np.ndarray


def fit_line_field(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> LineField:
    """Fit on about ``sample_rows`` documents ``(doc_id, text)``, half of them good.

    ``labels(doc_id, quality)`` has 1 for good and 0 for bad; other values and nulls teach
    nothing. Only line features, ``SAMPLE_LINES`` lines a document at most, reach the driver.
    """
    chosen = balanced_sample(labels.select("doc_id", "quality").where("quality in (0, 1)"), "quality", sample_rows)
    # The chosen labels are as few as the sample, so the texts stay where they are.
    known = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    sample = known.select("quality", _features("text").alias("f")).toPandas()
    x = [np.frombuffer(f, np.float32).reshape(-1, 3 * _OWN) for stretches in sample.f for f in stretches]
    if not x:
        return LineField(np.zeros(3 * _OWN + 1), np.zeros((2, 2)), np.zeros(3 * _OWN), np.ones(3 * _OWN))
    lengths, x = np.array([len(f) for f in x]), np.concatenate(x)
    middle, spread = x.mean(0), x.std(0) + 1e-3
    x = np.c_[np.clip((x - middle) / spread, -5, 5), np.ones(len(x))]
    document = np.repeat(np.arange(len(sample)), sample.f.map(len))
    quality = sample.quality.to_numpy(int)[document]
    good = np.repeat(quality.astype(float), lengths)
    # Documents count alike, however many lines they have.
    weight = 1 / np.bincount(document, weights=lengths)[document]
    share = np.repeat(weight, lengths)
    order = _by_length(lengths)
    same = np.diag(np.bincount(quality, weights=(lengths - 1) * weight, minlength=2))

    def gradient(at):
        steps = at[-4:].reshape(2, 2)
        p, pairs = marginals(x @ at[:-4], lengths, steps, order, share)
        return np.r_[x.T @ ((p - good) * share), (pairs - same).ravel()] / len(sample) + 1e-4 * at

    at = minimise(gradient, np.zeros(x.shape[1] + 4), steps=300, rate=0.1)
    return LineField(at[:-4], at[-4:].reshape(2, 2), middle, spread)


def score_quality(docs: DataFrame, field: LineField, good: float = GOOD) -> DataFrame:
    """``docs`` with ``score`` (0 to 1, higher is better) and ``predicted`` (1 from ``good`` on).

    Null and empty texts are scored as one empty line. Existing columns of these names
    are replaced.
    """
    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(document_scores(texts.fillna("").tolist(), field))

    return beside(docs, lambda own: own.withColumn("score", score("text")).withColumn(
        "predicted", (F.col("score") >= good).cast("int")), ["score", "predicted"])


def document_scores(texts: list[str], field: LineField) -> np.ndarray:
    scores = []
    for chunk in _chunks(texts):
        features, sizes, lengths = line_features(chunk)
        x = np.clip((features - field.middle) / field.spread, -5, 5)
        p, _ = marginals(x @ field.weights[:-1] + field.weights[-1], lengths, field.steps, _by_length(lengths))
        begins = np.r_[0, np.cumsum(lengths)[:-1]]
        scores.append(np.add.reduceat(p * sizes, begins) / np.add.reduceat(sizes, begins))
    return np.clip(np.concatenate(scores), 0, 1) if scores else np.zeros(0)


def _chunks(texts: list[str]):
    chunk, size = [], 0
    for text in texts:
        chunk.append(text)
        size += len(text)
        if size > CHUNK_BYTES:
            yield chunk
            chunk, size = [], 0
    if chunk:
        yield chunk


def line_features(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of every line with its neighbours', line sizes, and lines per text."""
    data = np.frombuffer(("\n".join(texts) + "\n").encode("utf-8", "replace"), np.uint8)
    ends = np.flatnonzero(data == 10)
    begins = np.r_[0, ends[:-1] + 1]
    lengths = np.array([t.count("\n") + 1 for t in texts])
    size = (ends - begins + 1).astype(float)
    kind = _KIND_OF[data]
    totals = np.stack([np.add.reduceat(kind == k, begins, dtype=np.int64) for k in range(len(_KINDS) + 1)], 1)
    totals[:, -1] -= 1  # the line's own end
    blank = (kind == 3) | (data == 10)
    word_ends = blank[1:] & ~blank[:-1]
    words = np.add.reduceat(np.r_[False, word_ends], begins, dtype=np.int64) + 0.0
    stops = np.add.reduceat(np.r_[False, word_ends & (kind[:-1] >= 4)], begins, dtype=np.int64)
    again = np.add.reduceat(_repeats_word_before(data, blank), begins, dtype=np.int64)
    own = np.c_[totals / size[:, None], np.log(size), np.log1p(words), size / (words + 1) / 10,
                stops / (words + 1), again / (words + 1), size == 1]
    first = np.zeros(len(size), bool)
    first[np.r_[0, np.cumsum(lengths)[:-1]]] = True
    before = np.where(first[:, None], own, np.roll(own, 1, 0))
    after = np.where(np.roll(first, -1)[:, None], own, np.roll(own, -1, 0))
    return np.c_[own, before, after], size, lengths


def _repeats_word_before(data: np.ndarray, blank: np.ndarray) -> np.ndarray:
    """Where a word starts that equals the one before it."""
    starts = np.flatnonzero(~blank & np.r_[True, blank[:-1]])
    repeats = np.zeros(len(data), bool)
    if len(starts):
        mixed = _MIX[data] * np.where(blank, 0, np.r_[np.uint32(1), _MIX[data[:-1]]]).astype(np.uint32)
        names = np.add.reduceat(mixed, starts)
        repeats[starts[1:][names[1:] == names[:-1]]] = True
    return repeats


def _by_length(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First lines of the texts, longest text first, and how many texts have a t-th line."""
    order = np.argsort(-lengths, kind="stable")
    begins = np.r_[0, np.cumsum(lengths)[:-1]][order]
    return begins, len(lengths) - np.searchsorted(np.sort(lengths), np.arange(lengths.max()), "right")


def marginals(pull: np.ndarray, lengths: np.ndarray, steps: np.ndarray, order: tuple,
              share: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Each line's probability of being good by forward-backward, all texts in step.

    With two states, a message is one number: the log-odds of good against bad. With
    ``share``, also returns the expected number of each step, weighted by line.
    """
    begins, alive = order
    forward, backward = np.array(pull, float), np.zeros(len(pull))
    for t in range(1, len(alive)):
        at = begins[:alive[t]] + t
        f = forward[at - 1]
        forward[at] += np.logaddexp(steps[0, 1], steps[1, 1] + f) - np.logaddexp(steps[0, 0], steps[1, 0] + f)
    for t in range(len(alive) - 1, 0, -1):
        at = begins[:alive[t]] + t
        b = pull[at] + backward[at]
        backward[at - 1] = np.logaddexp(steps[1, 0], steps[1, 1] + b) - np.logaddexp(steps[0, 0], steps[0, 1] + b)
    p = 1 / (1 + np.exp(-np.clip(forward + backward, -500, 500)))
    pairs = np.zeros((2, 2))
    if share is not None and len(pull) > 1:
        inner = np.ones(len(pull), bool)
        inner[begins] = False
        at = np.flatnonzero(inner)
        f, b = forward[at - 1], pull[at] + backward[at]
        joint = np.stack([np.full(len(at), steps[0, 0]), steps[0, 1] + b, steps[1, 0] + f, steps[1, 1] + f + b])
        joint = np.exp(joint - joint.max(0, initial=-np.inf))
        pairs = (joint / joint.sum(0) * share[at]).sum(1).reshape(2, 2)
    return p, pairs


@F.pandas_udf(ArrayType(BinaryType()))
def _features(texts: pd.Series) -> pd.Series:
    """Line features of each text, one entry per stretch of consecutive lines."""
    out = []
    for text in texts:
        x = line_features([text or ""])[0].astype(np.float32)
        out.append([x[lines].tobytes() for lines in _stretches(len(x))])
    return pd.Series(out, dtype=object)


def _stretches(lines: int) -> list[slice]:
    """The whole text, or stretches from its first line to its last when it is long."""
    if lines <= SAMPLE_LINES:
        return [slice(0, lines)]
    begins = np.linspace(0, lines - STRETCH_LINES, SAMPLE_LINES // STRETCH_LINES).astype(int)
    return [slice(b, b + STRETCH_LINES) for b in begins.tolist()]
