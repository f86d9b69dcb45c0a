"""Continuous intake of landed applicant files with Structured Streaming.

Landed files are read as a file stream with the declared ``applicant_lines`` schema.
Each micro-batch appends its valid lines to the stored loan book and its invalid ones to
the quarantine, leaving out lines that a table already holds. Only files named like those
of the batch can hold them, so the look-up skips most of the table. That makes a batch
safe to repeat after a stop, and no line is too late to count.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from riskloom import schemas
from riskloom.functions import columns as C
from riskloom.operators import intake
from riskloom.plans import refresh
from riskloom.sources.store import TableStore
from riskloom.sources.tables import file_stream

BATCH = "batch_id"
INTAKE_COUNTS = "intake_counts"
INTAKE_LEDGER = "intake_ledger"


def landed_lines(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of landed applicant-line files (Parquet), oldest file first."""
    return file_stream(spark, schemas.APPLICANT_LINES, landing_dir, max_files_per_trigger)


def start_ingest(spark: SparkSession, landing_dir: str, code_book: DataFrame, store: TableStore,
                 checkpoint: str, available_now: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start the continuous ingest into ``loans`` and ``quarantine``; progress is kept in
    ``checkpoint``."""
    def ingest(batch: DataFrame, batch_id: int) -> None:
        refresh.append_applicants(batch, code_book, store)
        refresh.append_quarantine(batch, store)

    writer = (landed_lines(spark, landing_dir, max_files_per_trigger).writeStream
              .foreachBatch(ingest).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def landed_loans(store: TableStore) -> DataFrame:
    """The stored loans that came from landed files, with their source file and line."""
    return (store.read_loans_with_lineage().where("source_file is not null")
            .select(F.col("source_file").alias("file_name"), F.col("source_line").alias("line_no"),
                    *schemas.LOAN_COLUMNS))


# ---------------------------------------------------------------------------
# Running intake counts per business date
# ---------------------------------------------------------------------------

COUNTS = ["rows", "distinct_lines", "valid_lines", "defaulted_lines"]
COUNTS_SCHEMA = f"business_date date, {', '.join(f'{c} bigint' for c in COUNTS)}, {BATCH} bigint"
LEDGER_SCHEMA = f"file_name string, line_no bigint, landed_on date, {BATCH} bigint"


def count_batch(batch: DataFrame, batch_id: int, store: TableStore) -> None:
    """Store what one micro-batch adds to the counts of each business date.

    A line counts when it lands first. All copies of a line carry the same landing time,
    so earlier ones are in the ledger under the landing dates of this batch. A repeated
    batch adds the same rows again, which :func:`intake_counts` takes once.
    """
    lines = batch.withColumn("landed_on", F.to_date("landed_at"))
    dates = [r[0] for r in lines.select("landed_on").distinct().collect()]
    seen = (store.read(INTAKE_LEDGER, LEDGER_SCHEMA)
            .where(F.col("landed_on").isin(dates) & (F.col(BATCH) < batch_id)).select(*intake.LINE_KEY))
    valid = intake.is_valid_line("line")
    defaulted = valid & (F.substring_index(F.col("line"), " ", -1).try_cast("int") == F.lit(2))
    # Judged before they are compared, so that the texts themselves are not shuffled.
    judged = lines.select(*intake.LINE_KEY, "landed_on", valid.alias("valid"), defaulted.alias("defaulted"))
    first = (judged.dropDuplicates(intake.LINE_KEY).join(seen, intake.LINE_KEY, "left_anti")
             .persist(StorageLevel.MEMORY_AND_DISK))
    one = lambda *flags: [F.coalesce(F.lit(f) if isinstance(f, bool) else f, F.lit(False)).cast("long").alias(c)
                          for c, f in zip(COUNTS, flags)]
    day = C.business_date("file_name").alias("business_date")
    counts = (lines.select(day, *one(True, False, False, False))
              .unionByName(first.select(day, *one(False, True, F.col("valid"), F.col("defaulted"))))
              .groupBy("business_date").agg(*[F.sum(c).alias(c) for c in COUNTS]))
    number = F.lit(batch_id).cast("bigint")
    try:
        store.append(INTAKE_COUNTS, counts.withColumn(BATCH, number))
        store.append(INTAKE_LEDGER, first.select(*intake.LINE_KEY, "landed_on", number.alias(BATCH)))
    finally:
        first.unpersist()


def start_intake_counts(spark: SparkSession, landing_dir: str, store: TableStore, checkpoint: str,
                        available_now: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep the intake counts per business date current; progress is kept in ``checkpoint``."""
    writer = (landed_lines(spark, landing_dir, max_files_per_trigger).writeStream
              .foreachBatch(lambda batch, batch_id: count_batch(batch, batch_id, store))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def intake_counts(store: TableStore) -> DataFrame:
    """Current totals per business date (NULL date its own group)."""
    return (store.read(INTAKE_COUNTS, COUNTS_SCHEMA).dropDuplicates(["business_date", BATCH]).groupBy("business_date")
            .agg(*[F.sum(c).alias(c) for c in COUNTS]))
