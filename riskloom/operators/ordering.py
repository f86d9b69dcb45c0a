"""Dense 1..n positions in a total order, computed without a single-task window.

A global ``row_number()`` over an un-partitioned window pulls every row into one
task. Instead the rows are range-partitioned on the ordering key (Spark samples the
key to pick balanced boundaries, so one hot file or value is split across many
tasks), sorted inside each partition and tagged with their index in it. The per
partition counts -- one row per partition, a size fixed by the partition count --
give each partition's starting offset, which is broadcast back.

The tagged rows are written to the shared folder before they are counted and joined,
so both uses read the same rows and nothing stays cached. A job that can free them itself
has them persisted instead. Recomputing a lost partition is then deterministic: the range
bounds are fixed once per exchange, a partition always receives the same key range, and
the sort on a unique key fixes the order, so a retried task reproduces the same ids.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.session import stored

_ROW_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def dense_positions(df: DataFrame, order_by: list[str], partition_by: list[str] | None = None,
                    position: str = "position", num_partitions: int | None = None,
                    cached: list | None = None) -> DataFrame:
    """Add ``position``: 1-based rank of each row by ``order_by`` within ``partition_by``.

    With a list as ``cached``, the intermediate rows are persisted and added to it, for
    the job to ``unpersist`` once it has written the result.

    The ordering key must be unique within each ``partition_by`` group (ties get
    distinct but arbitrary positions otherwise).
    """
    spark = df.sparkSession
    partition_by = list(partition_by or [])
    keys = partition_by + list(order_by)
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))

    tagged = (df.repartitionByRange(n, *keys)
              .sortWithinPartitions(*keys)
              .withColumn("_rid", F.monotonically_increasing_id())
              .withColumn("_part", F.shiftright("_rid", _ROW_BITS)))
    if cached is None:
        tagged = stored(tagged, "numbering")
    else:
        tagged = tagged.persist(StorageLevel.MEMORY_AND_DISK)
        cached.append(tagged)

    group = ["_part"] + partition_by
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    if partition_by:
        earlier = (Window.partitionBy(*partition_by).orderBy("_part")
                   .rowsBetween(Window.unboundedPreceding, -1))
    offsets = (tagged.groupBy(*group)
               .agg(F.count(F.lit(1)).alias("_n"), F.min("_rid").alias("_first"))
               .withColumn("_offset", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
               .drop("_n"))
    if not partition_by:
        # One row per range partition: bounded by the partition count.
        offsets = F.broadcast(offsets)
    numbered = tagged.join(offsets, group)
    return (numbered
            .withColumn(position, (F.col("_offset") + F.col("_rid") - F.col("_first") + 1)
                        .cast("bigint"))
            .drop("_rid", "_part", "_first", "_offset"))
