"""Declared-schema readers for the input tables.

Every table is read with its schema declared up front (no inference), so scans prune
to the columns a job selects and push its filters into the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from riskloom import schemas


def table_path(root: str, name: str) -> str:
    """Location of a table in a folder of Parquet tables (``<root>/<name>.parquet``)."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan a whole stored table with its declared schema."""
    schema = schemas.TABLE_SCHEMAS[name]
    return spark.read.schema(schema).parquet(table_path(root, name))


def snapshot(df: DataFrame) -> tuple[int, int]:
    """Identity of the files a DataFrame scans: their number and a hash of their paths, sizes
    and modification times. Changes whenever a file is added, replaced or rewritten."""
    files = df.select(*[F.col(f"_metadata.file_{f}") for f in ("path", "size", "modification_time")]).distinct()
    return tuple(files.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64(*files.columns))).first())


def applicant_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "applicant_lines")


def code_book(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "code_book")


def loans(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "loans")


def risk_scores(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "risk_scores")


# Landed data that one micro-batch takes: enough to outweigh the fixed cost of a batch.
BYTES_PER_TRIGGER = 256 << 20


def file_stream(spark: SparkSession, schema: StructType, landing_dir: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of landed Parquet files, oldest first.

    A micro-batch takes ``max_files_per_trigger`` files. By default it takes files up to a
    fixed size instead, so that many small files do not need a batch each."""
    limit = (("maxBytesPerTrigger", BYTES_PER_TRIGGER) if max_files_per_trigger is None
             else ("maxFilesPerTrigger", max_files_per_trigger))
    return spark.readStream.schema(schema).option(*limit).parquet(landing_dir)


def read_landed_text(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Read raw landed text files into the ``applicant_lines`` shape.

    Each file line becomes one row with ``file_name`` (the file's path), its 1-based
    ``line_no`` and ``landed_at`` (the file's modification time). Line numbers are
    exact across splits: every split is numbered from its byte offset inside the
    file, so nothing is funnelled through one task.
    """
    from riskloom.operators.ordering import dense_positions

    raw = (spark.read.text(paths)
           .select(F.col("value").alias("line"),
                   F.col("_metadata.file_path").alias("file_name"),
                   F.col("_metadata.file_block_start").alias("block_start"),
                   F.col("_metadata.file_modification_time").alias("landed_at"))
           .withColumn("seq_in_split", F.monotonically_increasing_id()))
    numbered = dense_positions(raw, ["file_name", "block_start", "seq_in_split"],
                               partition_by=["file_name"], position="line_no")
    return numbered.select("file_name", "line_no", "line", "landed_at")
