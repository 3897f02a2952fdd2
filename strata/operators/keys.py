"""Dense surrogate keys 1..n in a global sort order, without a single-task sort.

``row_number()`` over a window without PARTITION BY moves every row into one task.
Here the rows are range-partitioned on the sort order instead (many tasks, one
shuffle), sorted inside each partition, given their position inside the partition,
and materialised with ``checkpoint()`` so that the partition layout used for counting
is exactly the one used for numbering, even if executors are lost and tasks rerun.
The only data that reaches the driver is one count per partition.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.operators.ranking import range_partitioned
from strata.session import checkpoint_dir


@dataclass
class Numbered:
    """A numbered DataFrame (materialised) and its row count."""

    df: DataFrame
    rows: int


def surrogate_key(df: DataFrame, order: Sequence[Column], name: str,
                  partitions: int | None = None) -> Numbered:
    """Add ``name`` = 1..n following ``order``; ties follow the rest of ``order``.

    ``order`` holds sort expressions (e.g. ``F.col('id').asc_nulls_last()``) and should
    end with tie-breakers that make it total, so the numbering is repeatable.
    ``partitions`` fixes the number of ranges; by default AQE sizes them from the data.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)

    # The range partitioner samples its input in a job of its own before the shuffle;
    # keeping the input (memory, spilling to disk) lets the write reuse that pass.
    source = df.persist(StorageLevel.MEMORY_AND_DISK)
    ranged = (range_partitioned(source, order, partitions)
                .sortWithinPartitions(*order)
                .withColumn("_part", F.spark_partition_id())
                .withColumn("_pos", F.monotonically_increasing_id()
                            - F.shiftleft(F.spark_partition_id().cast("bigint"), 33)))
    stored = ranged.checkpoint(eager=True)
    source.unpersist()
    counts = sorted((r["_part"], r["count"]) for r in stored.groupBy("_part").count().collect())
    offsets, running = [], 0
    for part, count in counts:
        offsets.append((part, running))
        running += count
    offset_df = spark.createDataFrame(offsets or [(0, 0)], "_part int, _offset bigint")
    numbered = (stored.join(F.broadcast(offset_df), "_part")
                      .withColumn(name, F.col("_offset") + F.col("_pos") + F.lit(1))
                      .drop("_part", "_pos", "_offset"))
    return Numbered(numbered, running)


def numbered_plain(df: DataFrame, order: Sequence[Column], name: str) -> DataFrame:
    """The same numbering with one global window; for tests and tiny tables only."""
    from pyspark.sql import Window

    return df.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("bigint"))
