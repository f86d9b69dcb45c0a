"""Token counts of whole texts without building token ids for them.

A word tokeniser drops white space and never joins words across it, so a text has as
many tokens as its white-space separated pieces have together. Each distinct piece is
tokenised once; its count is joined to how often each document holds the piece.

The most frequent pieces, a table of bounded size, are looked up inside the task that
reads the text. They make up most of every text and all of the skew. The other pieces
are shuffled, each with the documents that hold it.
"""

from __future__ import annotations

from collections import Counter
from itertools import repeat

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from riskloom.session import checkpointed

#: Most pieces whose counts travel to every task, and the number of rows that they are
#: chosen from. The choice decides what is shuffled, never a result.
FREQUENT_PIECES = 300_000
CHOICE_ROWS = 20_000


def token_counts(docs: DataFrame, tokenizer_file: str, frequent: int = FREQUENT_PIECES) -> DataFrame:
    """``(doc_id, n_bytes, n_tokens)``, one row per row of ``docs(doc_id, text)``.

    Counts are those of the ``tokenizers`` library for ``tokenizer_file``, without tokens
    that it would add around a text. The string of a special token inside a text counts
    as that token, the library's default. Null texts are empty. ``n_bytes`` is the length
    in UTF-8. Other columns are ignored.

    Raises ``ValueError`` for a tokeniser whose tokens depend on white space.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()
    _require_word_tokenizer(Tokenizer.from_str(definition))
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    known = docs.sparkSession.sparkContext.broadcast(_frequent_counts(docs, definition, frequent))

    row = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, digest long, n_bytes long, n_rows long, n long"
    pieces = (docs.withColumn("digest", F.xxhash64("text")).withColumn("n_bytes", F.octet_length("text").cast("long"))
              .mapInArrow(lambda batches: _look_up(batches, known), f"{row}, piece string"))
    # A document's own row has no piece and may go anywhere.
    met = (pieces.repartition(F.coalesce("piece", F.col("digest").cast("string")))
           .sortWithinPartitions("piece").mapInArrow(lambda batches: _count(batches, definition), row))
    # Equal rows were added up under one key; each gets its share back.
    return (met.groupBy("doc_id", "digest")
            .agg(F.max("n_bytes").alias("n_bytes"), F.sum("n_rows").alias("n_rows"), F.sum("n").alias("n"))
            .withColumn("_row", F.explode(F.sequence(F.lit(1).cast("long"), "n_rows")))
            .select("doc_id", "n_bytes", F.expr("n div n_rows").alias("n_tokens")))


def _require_word_tokenizer(tokenizer: Tokenizer) -> None:
    count = lambda text: len(tokenizer.encode(text, add_special_tokens=False).ids)
    special = [t.content for t in tokenizer.get_added_tokens_decoder().values()]
    if count(" \n\t ") or count("one, two\n\tthree ") != count("one,") + count("two") + count("three") \
            or any(s.split() != [s] for s in special):
        raise ValueError("the tokeniser's tokens depend on white space")


def _frequent_counts(docs: DataFrame, definition: str, most: int) -> dict[bytes, int]:
    """Token counts of up to ``most`` pieces, the most frequent of about ``CHOICE_ROWS`` rows."""
    share = min(1.0, CHOICE_ROWS / max(1, docs.count()))
    # A share of the range of a 63-bit hash, so that it can be as small as the input is large.
    chosen = docs.where(F.shiftrightunsigned(F.xxhash64("doc_id", F.lit("choice")), 1) <= min(int(share * 2.0 ** 63), 2 ** 63 - 1))
    seen = checkpointed(
        chosen.select(F.explode(F.split("text", r"[ \t\n\x0B\f\r]+")).alias("piece"))
        .where("piece <> ''").groupBy("piece").agg(F.count(F.lit(1)).alias("n")))
    least, total = None, 0
    for n, pieces in sorted(seen.groupBy("n").count().collect(), reverse=True):
        total += pieces
        if total > most:
            break
        least = n
    if least is None:
        return {}

    @F.pandas_udf("int")
    def tokens(pieces: pd.Series) -> pd.Series:
        return pd.Series(_encode(pieces, Tokenizer.from_str(definition)), dtype="int32")

    rows = seen.where(F.col("n") >= least).select("piece", tokens("piece").alias("n")).toPandas()
    return dict(zip((p.encode() for p in rows.piece), rows.n.tolist()))


def _encode(pieces, tokenizer: Tokenizer) -> list[int]:
    return [len(tokenizer.encode(p, add_special_tokens=False).ids) for p in pieces]


def _look_up(batches, known):
    """A row with the tokens of a document's known pieces, and one for each other piece."""
    counts = known.value.get
    for batch in batches:
        at, own, n, pieces = [], [], [], []
        for row, text in enumerate(batch.column("text")):
            words = text.as_py().encode("utf-8", "surrogatepass").split()
            found = list(map(counts, words, repeat(-1)))
            rest = Counter(w for w, c in zip(words, found) if c < 0)
            at += [row] * (1 + len(rest))
            own += [1] + [0] * len(rest)
            n += [sum(found) + rest.total(), *rest.values()]
            pieces += [None, *rest]
        at = pa.array(at, pa.int64())
        yield pa.record_batch([*(batch.column(c).take(at) for c in ("doc_id", "digest", "n_bytes")),
                               pa.array(own, pa.int64()), pa.array(n, pa.int64()),
                               pa.array(pieces, pa.binary()).cast(pa.string())],
                              names=["doc_id", "digest", "n_bytes", "n_rows", "n", "piece"])


def _count(batches, definition: str):
    """Turn the frequency of a piece into tokens; equal pieces arrive one after the other."""
    tokenizer, last = Tokenizer.from_str(definition), {None: 1}
    for batch in batches:
        column = pc.dictionary_encode(batch.column("piece"), null_encoding="encode")
        pieces = column.dictionary.to_pylist()
        tokens = {p: last[p] if p in last else _encode([p], tokenizer)[0] for p in pieces}
        if pieces:
            last = {None: 1, pieces[-1]: tokens[pieces[-1]]}
            each = np.array([tokens[p] for p in pieces])[column.indices.to_numpy()]
            n = pa.array(batch.column("n").to_numpy() * each)
            yield pa.record_batch([batch.column(c) for c in ("doc_id", "digest", "n_bytes", "n_rows")] + [n],
                                  names=["doc_id", "digest", "n_bytes", "n_rows", "n"])
