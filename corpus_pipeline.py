"""From raw documents to a training mix: filter, de-duplicate, decontaminate, weigh.

``STAGES`` lists the steps in order. Each takes ``(spark, docs, root)``, where ``root``
holds the tables that the step needs beside ``docs``, and returns a DataFrame to be
written and read again as the next step's ``docs``.

``docs`` has ``doc_id``, ``text`` and, for the mix, ``source``. Whatever other columns it
has come out as they are, whatever their names. Ids may be null or repeated, and repeated
rows are documents of their own unless a step removes copies. A null text counts as empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm import decontamination, jobs, line_crf, line_runs, mixing, simhash
from riskloom.llm.columns import beside
from riskloom.session import run_folder


def keep_good(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    field = jobs.quality_field(jobs.table(spark, root, "documents"), jobs.table(spark, root, "labels"))
    return beside(docs, lambda own: line_crf.score_quality(own, field).where("predicted = 1"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without passages of earlier ones; those with nothing else go.

    Where there is an ``n_chars``, it follows the text.
    """
    def cut(own: DataFrame) -> DataFrame:
        left = line_runs.remove_repeated_runs(own).where("n_removed = 0 or text rlike '[^ \\t-\\r]'")
        if "n_chars" not in docs.columns:
            return left
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        return left.withColumn("rest", F.when(F.col("n_removed") > 0, F.col("rest").withField("n_chars", length))
                               .otherwise(F.col("rest")))

    return beside(docs, cut)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of every group of near-copies."""
    return simhash.keep_one_per_group(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that repeat no benchmark passage."""
    items = jobs.table(spark, root, "benchmark")
    return beside(docs, lambda own: decontamination.benchmark_overlap(own, items).where("not contaminated"))


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The training mix: a row for every pass over a document, numbered by ``epoch``."""
    return mixing.mixed_documents(docs)


STAGES = [
    ("quality", keep_good),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", keep_one_of_near_copies),
    ("decontamination", drop_contaminated),
    ("mix", mix_sources),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to ``documents``; each one's result is stored in the shared folder."""
    folder = run_folder(spark, "corpus")
    docs = jobs.table(spark, root, "documents")
    for name, stage in STAGES:
        stage(spark, docs, root).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
