"""The tables that the jobs read from and write to, kept in Spark's catalog.

Each table is reached through a view of its own name. Replacing a table writes a new one
beside it and then points the view there, so a write that fails or is stopped leaves the
old rows in force, a job may read the table that it replaces, and whatever is built on the
view follows by itself. Appends add to the table behind the view.

The loan book and its scores are bucketed by loan, so they join without a shuffle.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskloom import schemas

# Extra columns the store keeps on loans rows so that a repeated load of the same
# landed line can be recognised; the view of the loan book leaves them out.
LINEAGE = T.StructType([
    T.StructField("source_file", T.StringType()),
    T.StructField("source_line", T.LongType()),
])
LOANS_WITH_LINEAGE = T.StructType(schemas.LOANS.fields + LINEAGE.fields)

#: What the tables are bucketed by, and into how many parts; both stay for a table's life.
BUCKET_KEYS = {name: "loan_id" for name in ("loans", "risk_scores", "current_scores", "published_scores", "score_history")}
BUCKETS = 16


class TableStore:
    """Tables of one catalog schema, whose files lie under ``root``.

    They outlive the session where its catalog does. ``schema`` names the schema for use
    in SQL; by default the name follows from ``root``.
    """

    def __init__(self, spark: SparkSession, root: str, schema: str | None = None, buckets: int = BUCKETS):
        self.spark, self.root, self.buckets = spark, root.rstrip("/"), buckets
        self.schema = schema or f"store_{hashlib.sha256(self.root.encode()).hexdigest()[:12]}"
        self._written: dict[str, list[str]] = {}
        location = self.root.replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(f"CREATE SCHEMA IF NOT EXISTS {self.schema} LOCATION '{location}'")

    def path(self, name: str) -> str:
        """A place for files that are no table."""
        return f"{self.root}/{name}"

    def view(self, name: str) -> str:
        """The name of a table in SQL; it stays valid when the table is replaced."""
        return f"{self.schema}.{name}"

    def _table(self, name: str) -> str | None:
        """The table behind a view, which the view's comment names."""
        if not self.spark.catalog.tableExists(self.view(name)):
            return None
        return f"{self.schema}.{self.spark.catalog.getTable(self.view(name)).description}"

    def exists(self, name: str) -> bool:
        return self._table(name) is not None

    def read(self, name: str, schema: T.StructType | str | None = None) -> DataFrame:
        """The rows that a table has now, with its declared columns; a missing table reads as empty.

        The result keeps to these rows until the table has been replaced twice.
        """
        schema = schema or schemas.TABLE_SCHEMAS[name]
        if isinstance(schema, str):
            schema = T.StructType.fromDDL(schema)
        table = self._table(name)
        if table is None:
            return empty_frame(self.spark, schema)
        self.spark.catalog.refreshTable(table)  # another session, such as a stream's, may have appended
        return self.spark.table(table).select(*schema.fieldNames())

    def read_loans_with_lineage(self) -> DataFrame:
        return self.read("loans", LOANS_WITH_LINEAGE)

    def count(self, name: str) -> int:
        return self.read(name).count()

    def _writer(self, name: str, df: DataFrame) -> DataFrameWriter:
        if name == "loans":
            df = df.select(*[F.col(c) if c in df.columns else F.lit(None).cast(t.dataType).alias(c)
                             for c, t in zip(LOANS_WITH_LINEAGE.names, LOANS_WITH_LINEAGE.fields)])
        key = BUCKET_KEYS.get(name)
        if key is None:
            return df.write
        # A task gets whole buckets, so there are few files; a very large bucket is split over tasks.
        return df.hint("rebalance", self.buckets, F.col(key)).write.bucketBy(self.buckets, key)

    def overwrite(self, name: str, df: DataFrame) -> None:
        """Replace the whole table with ``df``, which may read it."""
        table = f"{name}_{uuid.uuid4().hex[:12]}"
        self._writer(name, df).saveAsTable(f"{self.schema}.{table}")
        columns = ", ".join(f"`{c}`" for c in (schemas.LOAN_COLUMNS if name == "loans" else df.columns))
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.view(name)} COMMENT '{table}' AS "
                       f"SELECT {columns} FROM {self.schema}.{table}")
        # Frames may still read the table just replaced. Tables of other runs are left alone.
        written = self._written.setdefault(name, [])
        written.append(table)
        while len(written) > 2:
            self.spark.sql(f"DROP TABLE {self.schema}.{written.pop(0)}")

    def append(self, name: str, df: DataFrame) -> None:
        """Add the rows of ``df`` to the table, creating it when missing."""
        table = self._table(name)
        if table is None:
            self.overwrite(name, df)
        else:
            self._writer(name, df).mode("append").saveAsTable(table)

    def truncate(self, name: str) -> None:
        """Empty a table, keeping its schema."""
        table = self._table(name)
        schema = schemas.TABLE_SCHEMAS.get(name) or self.spark.table(table).schema
        self.overwrite(name, empty_frame(self.spark, schema))

    def row_counts(self, names: list[str]) -> DataFrame:
        """One row per table: ``table_name`` and its stored row count, read back."""
        counts = [(n, self.count(n)) for n in names]
        return self.spark.createDataFrame(
            counts, "table_name string, rows bigint")


def empty_frame(spark: SparkSession, schema: T.StructType) -> DataFrame:
    """An empty DataFrame with ``schema``, built in the JVM (no Python rows)."""
    return spark.range(0, numPartitions=1).select(
        *[F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields])


def loans_frame(df: DataFrame) -> DataFrame:
    """The 22 loan-book columns of a frame, in stored order."""
    return df.select(*[F.col(c) for c in schemas.LOAN_COLUMNS])
