"""Jobs that write the loan book and its scores in a :class:`TableStore`.

Refresh rules of the loan book:

* scores are emptied before loans are replaced, so no score outlives its loan;
* loans are overwritten, never appended, by a full load;
* a replaced table's rows stay until the new ones are complete, so a job may read the
  table that it replaces;
* numbering is deterministic (file, then line order), so a rerun after a stop
  rebuilds the same tables, and appends skip lines already in the book.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom import schemas
from riskloom.operators import audits, intake, kpis
from riskloom.operators.ordering import dense_positions
from riskloom.session import run_folder, stored
from riskloom.sources import tables
from riskloom.sources.store import TableStore, loans_frame


def load_applicants(lines: DataFrame, code_book: DataFrame, store: TableStore) -> dict:
    """Full load: quarantine invalid lines, empty ``risk_scores``, overwrite ``loans``
    with the decoded, numbered valid lines, then verify the stored book."""
    checked = intake.checked_lines(lines).persist(StorageLevel.MEMORY_AND_DISK)
    cached = [checked]
    try:
        store.overwrite("quarantine", checked.where(F.col("reason").isNotNull()))
        rows = intake.applicants_to_loans(checked, code_book, checked=True, cached=cached)
        store.truncate("risk_scores")
        store.overwrite("loans", rows)
        valid = checked.where(F.col("reason").isNull()).count()
    finally:
        for frame in cached:
            frame.unpersist()
    check = audits.verify_loans_load(store.read("loans")).first()
    if check["total_loans"] != valid:
        raise RuntimeError(f"{check['total_loans']} loans are stored for {valid} valid lines")
    return {"verification": check}


def ingest_applicants(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """Whole ingest job over the landed lines in ``root``; returns the stored loans."""
    store = TableStore(spark, store_root or run_folder(spark, "ingest"))
    load_applicants(tables.applicant_lines(spark, root), tables.code_book(spark, root), store)
    return store.read("loans")


def reload_loans(lines: DataFrame, code_book: DataFrame, store: TableStore) -> DataFrame:
    """Full refresh of a store's loan book; returns stored row counts read back."""
    load_applicants(lines, code_book, store)
    return store.row_counts(["loans", "risk_scores"])


def replace_risk_scores(store: TableStore) -> DataFrame:
    """Replace every stored score by each loan's latest score; loans stay untouched."""
    latest = audits.latest_score_per_loan(store.read("risk_scores"))
    store.overwrite("risk_scores", latest)
    return store.row_counts(["risk_scores", "loans"])


def purge_orphan_scores(store: TableStore) -> DataFrame:
    """Keep only stored scores whose loan still exists; returns the stored scores."""
    kept = audits.purge_orphan_scores(store.read("risk_scores"), store.read("loans"))
    store.overwrite("risk_scores", kept)
    return store.read("risk_scores")


def append_applicants(lines: DataFrame, code_book: DataFrame, store: TableStore) -> DataFrame:
    """Append newly landed valid applicants to the stored loan book.

    Lines already in the book (by source file and line) are skipped, so a rerun after
    a stop appends each line once. New rows are numbered after the largest stored
    ``member_id`` and ``loan_id`` in file, then line order. Returns the appended rows.
    """
    existing = store.read_loans_with_lineage()
    bounds = existing.agg(F.coalesce(F.max("member_id"), F.lit(0)).alias("m"),
                          F.coalesce(F.max("loan_id"), F.lit(0)).alias("l")).first()
    seen = existing.select(F.col("source_file").alias("file_name"), F.col("source_line").alias("line_no"))
    fresh = _not_in(intake.parse_applicant_lines(lines), seen, lines)
    cached: list = []
    numbered = dense_positions(fresh, intake.LINE_KEY, position="member_id", cached=cached)
    rows = intake.to_loans(intake.decode_codes(numbered, code_book), id_offset=int(bounds["m"]), loan_id_offset=int(bounds["l"]))
    try:
        store.append("loans", rows)
    finally:
        for frame in cached:
            frame.unpersist()
    return loans_frame(store.read("loans").where(F.col("member_id") > F.lit(int(bounds["m"]))))


def append_quarantine(lines: DataFrame, store: TableStore) -> None:
    """Add the invalid lines among ``lines`` to the quarantine, each once."""
    store.append("quarantine", _not_in(intake.quarantine_bad_lines(lines), store.read("quarantine"), lines)
                 .select(*schemas.QUARANTINE.fieldNames()))


def mend_quarantine(code_book: DataFrame, store: TableStore) -> DataFrame:
    """Load the quarantined lines whose only fault is white space or number notation.

    They are appended to ``loans``, and the other lines stay in ``quarantine``. Returns
    every line that was quarantined with its ``reason``, its ``mended_line`` and the
    ``loan_id`` it got, both NULL where it could not be mended. A rerun after a stop
    appends each line once.
    """
    lines = stored(store.read("quarantine").withColumn("mended_line", intake.mended_line("line")), "mended-lines")
    mended = lines.where(F.col("mended_line").isNotNull())
    append_applicants(mended.select(*intake.LINE_KEY, F.col("mended_line").alias("line")), code_book, store)
    ids = store.read_loans_with_lineage().select(
        F.col("source_file").alias("file_name"), F.col("source_line").alias("line_no"), "loan_id")
    outcome = lines.join(ids, intake.LINE_KEY, "left").select(*intake.LINE_KEY, "reason", "mended_line", "loan_id")
    store.overwrite("quarantine", lines.where(F.col("mended_line").isNull()).select(*schemas.QUARANTINE.fieldNames()))
    return outcome


def _not_in(rows: DataFrame, held: DataFrame, lines: DataFrame) -> DataFrame:
    """``rows`` whose file and line are not in ``held``.

    Files between the first and the last name in ``lines`` are all that matter, so file
    statistics let the scan of ``held`` skip the others.
    """
    first, last = lines.agg(F.min("file_name"), F.max("file_name")).first()
    near = held.where(F.col("file_name").between(F.lit(first), F.lit(last))).select(*intake.LINE_KEY)
    return rows.join(near, intake.LINE_KEY, "left_anti")


CURRENT_SCORES = "current_scores"


def merge_scores(store: TableStore, updates: DataFrame, target: str = CURRENT_SCORES) -> None:
    """Upsert score rows into ``target`` keyed by ``loan_id``: a newer score replaces
    the held one; at equal time the higher probability (NULL lowest), then the greater
    tier wins. Replaying a batch changes nothing, and a merge that is stopped leaves the
    held scores as they were.

    Every merge writes the table anew, so gather small updates into large batches."""
    held = store.read(target, schemas.RISK_SCORES)
    store.overwrite(target, audits.latest_score_per_loan(held.unionByName(updates.select(*schemas.SCORE_COLUMNS))))


def current_scores(store: TableStore, target: str = CURRENT_SCORES) -> DataFrame:
    return store.read(target, schemas.RISK_SCORES)


def merge_scores_upsert(spark: SparkSession, root: str, store_root: str | None = None,
                        period: str = "quarter") -> DataFrame:
    """Apply the stored score rows as update batches, one per ``period`` of scoring in time
    order, to an initially empty current-scores table; returns that table."""
    store = TableStore(spark, store_root or run_folder(spark, "merge-scores"))
    scores = tables.risk_scores(spark, root)
    starts = [r["start"] for r in scores.select(F.date_trunc(period, "scored_at").alias("start"))
              .distinct().orderBy("start").collect()]
    for start, following in zip(starts, [*starts[1:], None]):
        # Ranges of the stored column, so that the scan skips other periods' row groups.
        batch = scores.where(F.col("scored_at") >= F.lit(start))
        merge_scores(store, batch if following is None else batch.where(F.col("scored_at") < F.lit(following)))
    return current_scores(store)


def end_to_end_refresh(spark: SparkSession, root: str, store_root: str | None = None,
                       trees: int | None = None) -> DataFrame:
    """Nightly chain: ingest the landed lines, score them with freshly fitted models,
    then register the KPI views over the refreshed store; returns the views' row
    counts."""
    from riskloom.operators import models
    from riskloom.plans.modeling import run_scoring

    store = TableStore(spark, store_root or run_folder(spark, "nightly"))
    load_applicants(tables.applicant_lines(spark, root), tables.code_book(spark, root), store)
    result = run_scoring(store.read("loans"), store, trees=trees or models.GBT_TREES)
    result["fitted"].data.release()
    return kpis.view_row_counts(spark, store.read("loans"), store.read("risk_scores"))
