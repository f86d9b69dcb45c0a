"""Runs of the corpus operators over a folder of tables.

Each takes ``(spark, root)``, where ``root`` holds ``documents``, ``labels``,
``benchmark`` and ``embeddings`` as Parquet, and returns one table of results. Models are
fitted on three quarters of the documents, chosen by a hash of the id; the rest is
marked ``held_out`` and measures them.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm import (decontamination, language, line_crf, line_runs, manifest, mixing, quality_rules,
                          simhash, token_counts, top_scores)

TOKENIZER = "word_bpe_49k.json"
TOKEN_LIMIT = 2048
#: One vector in so many asks for its nearest others.
QUERY_EVERY = 50


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def held_out() -> Column:
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """SimHash fingerprint of every document and the group of near-copies it is in."""
    return simhash.near_duplicates(table(spark, root, "documents"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five best inner products of every fiftieth vector with all others."""
    vectors = table(spark, root, "embeddings")
    return top_scores.top_scores(vectors, vectors.where(F.col("vec_id") % QUERY_EVERY == 0))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Words that a weighted mix of sources takes of every document."""
    return mixing.word_takes(table(spark, root, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "source")


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from those that name one."""
    docs = table(spark, root, "documents").select("doc_id", "text", "lang")
    model = language.fit_languages(docs.where(~held_out()))
    return language.identify(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score", "runner_up", "ambiguous")


def repeated_line_runs(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the passages that an earlier one holds, and how many lines went."""
    return line_runs.remove_repeated_runs(table(spark, root, "documents").select("doc_id", "text"))


def document_tokens(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a model's context.

    ``tokenizer_dir`` defaults to the environment variable ``TOKENIZER_DIR``.
    """
    file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER)
    return token_counts.token_counts(table(spark, root, "documents"), file).withColumn(
        "over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document repeats test items, and which."""
    docs = table(spark, root, "documents").select("doc_id", "text")
    found = decontamination.benchmark_overlap(docs, table(spark, root, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        decontamination.items_digest("items").alias("items_sha256"), "contaminated", "spans")


def quality_field(docs: DataFrame, labels: DataFrame) -> line_crf.LineField:
    """The line field, learned from the labelled documents that are not held out."""
    return line_crf.fit_line_field(docs, labels.where(~held_out()))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """The quality of every document, learned from the labelled ones."""
    docs = table(spark, root, "documents").select("doc_id", "text")
    field = quality_field(docs, table(spark, root, "labels"))
    return line_crf.score_quality(docs, field).select("doc_id", held_out().alias("held_out"), "score", "predicted")


def rule_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """What the quality rules measure in every document, which of them fail, and whether it is kept."""
    ledger = quality_rules.rule_ledger(table(spark, root, "documents"))
    return ledger.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         (~quality_rules.passes("base")).alias("base_failed"), quality_rules.passes("v2").alias("kept"),
                         "failures")


def verified_documents(docs: DataFrame, stated_n_chars: str = "n_chars") -> DataFrame:
    """The hash tree over all documents, and whether a copy of each belongs to it.

    The copy of a document has the length that the column ``stated_n_chars`` gives and is
    equal otherwise. ``folded_root`` is what follows from the copy and the document's proof.
    """
    leaf = lambda n_chars: manifest.leaf_hash("doc_id", "source", "lang", n_chars, "text")
    differs = ~F.col(stated_n_chars).eqNullSafe(F.col("n_chars"))
    proofs = manifest.inclusion_proofs(docs.select(
        F.col("lang").alias("group"), F.col("doc_id").alias("id"), leaf("n_chars").alias("leaf"),
        F.when(differs, leaf(stated_n_chars)).alias("other_leaf")))
    return proofs.select(
        F.col("id").alias("doc_id"), "leaf", "subroot", "root", manifest.siblings_digest("proof").alias("proof_sha256"),
        manifest.fold(F.coalesce("other_leaf", "leaf"), F.col("proof")).alias("folded_root")).withColumn(
        "verified", F.col("folded_root") == F.col("root"))
