"""Global ranks over a whole table without gathering it into one task.

A window with ORDER BY but no PARTITION BY is executed by a single task. Here the rows
are range-partitioned on the order (equal values always land in the same range), the
layout is materialised with ``checkpoint()``, and each row's global rank is its rank
inside its range plus the number of rows in all earlier ranges. Only one count per
range reaches the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.session import checkpoint_dir

_FUNCS = {"rank": F.rank, "row_number": F.row_number}


def global_rank(df: DataFrame, order: Sequence[Column], name: str, method: str = "rank",
                partitions: int | None = None) -> DataFrame:
    """Add ``name`` = ``rank()`` (1 + rows strictly before) or ``row_number()`` over
    the whole DataFrame in ``order``."""
    spark = df.sparkSession
    checkpoint_dir(spark)

    stored = (range_partitioned(df, order, partitions)
                .withColumn("_part", F.spark_partition_id())
                .checkpoint(eager=True))
    counts = sorted((r["_part"], r["count"]) for r in stored.groupBy("_part").count().collect())
    offsets, running = [], 0
    for part, count in counts:
        offsets.append((part, running))
        running += count
    offset_df = spark.createDataFrame(offsets or [(0, 0)], "_part int, _offset bigint")
    local = _FUNCS[method]().over(Window.partitionBy("_part").orderBy(*order))
    return (stored.join(F.broadcast(offset_df), "_part")
                  .withColumn(name, (F.col("_offset") + local).cast("bigint"))
                  .drop("_part", "_offset"))


def count_strictly_below(df: DataFrame, value: str, name: str, descending: bool = False) -> DataFrame:
    """Add ``name`` = number of rows whose ``value`` is strictly smaller (or strictly
    larger with ``descending``); NULL values rank last.

    Rows are counted per distinct value first, so only distinct values are sorted and a value
    that many rows share costs one row.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)

    key = F.col("_value").desc_nulls_last() if descending else F.col("_value").asc_nulls_last()
    counts = df.groupBy(F.col(value).alias("_value")).agg(F.count(F.lit(1)).alias("_n"))
    stored = (range_partitioned(counts, [key], None)
                .withColumn("_part", F.spark_partition_id())
                .checkpoint(eager=True))
    offsets, running = [], 0
    for part, rows in sorted(stored.groupBy("_part").agg(F.sum("_n")).collect()):
        offsets.append((part, running))
        running += rows
    offset_df = spark.createDataFrame(offsets, "_part int, _offset bigint")
    before = Window.partitionBy("_part").orderBy(key).rowsBetween(Window.unboundedPreceding, -1)
    below = (stored.withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0)))
                   .join(F.broadcast(offset_df), "_part")
                   .select("_value", (F.col("_offset") + F.col("_before")).alias(name)))
    return df.join(below, df[value].eqNullSafe(below["_value"])).drop("_value")


def running_by_key(df: DataFrame, key: str, order: Sequence[Column], value: str, date: str,
                   seq_name: str, total_name: str, previous_name: str,
                   partitions: int | None = None) -> DataFrame:
    """Per ``key``, in ``order``: the row's position (1, 2, ...), the running sum of
    ``value`` (NULL as 0) and the previous row's ``date`` (NULL for the first row).

    The same as a window partitioned by ``key``, but a key with very many rows does not
    land in one task: rows are range-partitioned on (key, order), so a hot key spans
    consecutive ranges; each range computes its part with a window, and the count, sum
    and last date of the same key in earlier ranges are added in. Only keys at range
    boundaries carry anything, so at most two rows per range reach the driver.
    ``order`` must start with ``date`` ascending and should be total within a key.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)

    full_order = [F.col(key).asc(), *order]
    stored = (range_partitioned(df, full_order, partitions)
                .withColumn("_part", F.spark_partition_id())
                .checkpoint(eager=True))
    edges = stored.groupBy("_part").agg(F.min(key).alias("_lo"), F.max(key).alias("_hi"))
    bounds = sorted((r["_part"], r["_lo"], r["_hi"]) for r in edges.collect())
    edge_keys = edges.select("_part", F.col("_lo").alias("_k")).unionByName(
        edges.select("_part", F.col("_hi").alias("_k"))).distinct()
    stats = (stored.join(F.broadcast(edge_keys), (stored["_part"] == edge_keys["_part"])
                         & (stored[key] == edge_keys["_k"]), "left_semi")
                   .groupBy("_part", key)
                   .agg(F.count(F.lit(1)).alias("n"),
                        F.sum(F.coalesce(F.col(value), F.lit(0))).alias("s"),
                        F.max(date).alias("d"))
                   .collect())
    per = {(r["_part"], r[key]): (r["n"], r["s"], r["d"]) for r in stats}
    carries, running = [], {}
    for part, lo, hi in bounds:
        for k in {lo, hi}:
            n, s, d = running.get(k, (0, 0, None))
            if n:
                carries.append((part, k, n, s, d))
        for k in {lo, hi}:
            add = per.get((part, k))
            if add is not None:
                n, s, d = running.get(k, (0, 0, None))
                running[k] = (n + add[0], s + (add[1] or 0), add[2] if add[2] is not None else d)
    key_type = df.schema[key].dataType.simpleString()
    carry_df = spark.createDataFrame(
        carries, f"_part int, _ck {key_type}, _cn bigint, _cs bigint, _cd date")
    w = Window.partitionBy("_part", key).orderBy(*order)
    running_sum = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    joined = stored.join(F.broadcast(carry_df), (stored["_part"] == carry_df["_part"])
                         & (stored[key] == carry_df["_ck"]), "left").drop(carry_df["_part"])
    first_in_range = F.row_number().over(w) == 1
    return joined.select(
        *[F.col(c) for c in df.columns],
        (F.row_number().over(w) + F.coalesce(F.col("_cn"), F.lit(0))).cast("int").alias(seq_name),
        (F.sum(F.coalesce(F.col(value), F.lit(0))).over(running_sum)
         + F.coalesce(F.col("_cs"), F.lit(0))).cast("bigint").alias(total_name),
        F.when(first_in_range, F.col("_cd")).otherwise(F.lag(date).over(w)).alias(previous_name),
    )


def range_partitioned(df: DataFrame, order: Sequence[Column], partitions: int | None) -> DataFrame:
    """Range-partition ``df`` on ``order``. Without an explicit count AQE sizes the ranges
    from the data (it only merges neighbouring ranges, so range order is kept)."""
    if partitions:
        return df.repartitionByRange(partitions, *order)
    return df.repartitionByRange(*order)
