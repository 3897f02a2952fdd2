"""Tables numbered 1..n in key order, where an update renumbers only what it touches.

The rows lie in ranges of a numeric key, one folder each, and store their position in their range:

    <root>/<layer>/<table>/ranges/<version>/_range=<n>/
    <root>/<layer>/<table>/ranges/index/     (Parquet: one row per range and revision)

The index says where each range begins and how many rows it has. A row's number is its position plus
the rows of all earlier ranges. An update writes the ranges its keys fall into anew; rows of later ranges
move because the index changes, while their files stay as they are. Readers take the newest revision of
the index, which is one file, so they see the table as it was before an update or after it.
"""

from __future__ import annotations

import json
import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from strata.sources import files
from strata.sources.publish import new_version, table_root

RANGE, FOLDER, POSITION = "_range", "_folder", "_position"
#: A range that would have more rows is split, so that one task can sort it.
ROWS_PER_RANGE = 1_000_000
INDEX_SCHEMA = "revision bigint, low double, folder string, row_count bigint, columns string"


@dataclass(frozen=True)
class Range:
    """Rows whose key is ``low`` or more, up to where the next range begins."""

    low: float
    folder: str
    row_count: int


@dataclass(frozen=True)
class Ranges:
    """A table's ranges by key, its columns, and the number of the update that wrote them."""

    ranges: tuple[Range, ...]
    columns: StructType
    revision: int


def _path(root: str, layer: str, table: str) -> str:
    return f"{table_root(root, layer, table)}/ranges"


def _current(spark: SparkSession, path: str) -> Ranges | None:
    if not files.exists(spark, f"{path}/index"):
        return None
    log = spark.read.schema(INDEX_SCHEMA).parquet(f"{path}/index")
    revision = log.agg(F.max("revision")).first()[0]
    rows = log.where(F.col("revision") == revision).orderBy("low").collect()
    return Ranges(tuple(Range(r["low"], r["folder"], r["row_count"]) for r in rows),
                  StructType.fromJson(json.loads(rows[0]["columns"])), revision)


def _read(spark: SparkSession, path: str, columns: StructType, ranges: Sequence[Range]) -> DataFrame:
    stored = StructType(list(columns.fields)).add(FOLDER, "string").add(POSITION, "long")
    folders = [f"{path}/{r.folder}" for r in ranges if r.row_count]
    return spark.read.schema(stored).parquet(*folders) if folders else spark.createDataFrame([], stored)


def _located(rows: DataFrame, key: str, lows: Sequence[float]) -> DataFrame:
    """Add the number of the range that each row's key falls into. NULL keys are in the last range."""
    if len(lows) == 1:
        return rows.withColumn(RANGE, F.lit(0))
    find = Bucketizer(splits=[-math.inf, *lows[1:], math.inf], inputCol="_value", outputCol=RANGE)
    value = F.coalesce(F.col(key).cast("double"), F.lit(math.inf))
    return find.transform(rows.withColumn("_value", value)).withColumn(RANGE, F.col(RANGE).cast("int")).drop("_value")


def _split(rows: DataFrame, key: str, lows: Sequence[float], limit: int) -> set[float]:
    """Where to cut ranges with more than ``limit`` rows, so that their parts are about equal."""
    sizes = {r[RANGE]: r["count"] for r in rows.groupBy(RANGE).count().collect()}
    parts = {n: math.ceil(size / limit) for n, size in sizes.items() if size > limit}
    if not parts:
        return set()
    most = max(parts.values())
    cuts = (rows.where(F.col(RANGE).isin(list(parts))).groupBy(RANGE)
            .agg(F.percentile_approx(F.col(key).cast("double"), [i / most for i in range(1, most)],
                                     max(10_000, 20 * most)).alias("at")).collect())
    return {r["at"][round(i * most / parts[r[RANGE]]) - 1] for r in cuts if r["at"]
            for i in range(1, parts[r[RANGE]])}


def update_numbered(rows: DataFrame, keys: DataFrame, key: str, order: Sequence[Column], root: str, layer: str,
                    table: str, rows_per_range: int = ROWS_PER_RANGE) -> None:
    """Replace what the table holds for ``keys`` (one column, NULL allowed) by ``rows``, or make the table.

    ``rows`` has rows of these keys only; keys without any are removed. ``key`` is an integer column and
    ``order`` sorts by it first, NULL last, then by further columns. Rows with the same key stay in one range,
    which one task sorts. One update at a time may run on a table. The same update applied again
    leaves the same table.
    """
    spark, path = rows.sparkSession, _path(root, layer, table)
    known = _current(spark, path) or Ranges((), rows.schema, 0)
    lows = [r.low for r in known.ranges] or [-math.inf]
    keys = keys.select(F.col(keys.columns[0]).alias("_key")).distinct().persist(StorageLevel.MEMORY_AND_DISK)
    merged = None
    try:
        touched = {r[0] for r in _located(keys, "_key", lows).select(RANGE).distinct().collect()}
        if not touched and known.revision:
            return
        stored = _read(spark, path, known.columns, [r for n, r in enumerate(known.ranges) if n in touched])
        others = stored.drop(FOLDER, POSITION).join(keys, F.col(key).eqNullSafe(F.col("_key")), "left_anti")
        merged = _located(others.unionByName(rows), key, lows).persist(StorageLevel.MEMORY_AND_DISK)
        lows = sorted({*lows, *_split(merged, key, lows, rows_per_range)})

        version = new_version()
        inside = Window.partitionBy(RANGE).orderBy(*order)
        (_located(merged.drop(RANGE), key, lows)
         .withColumn(POSITION, F.row_number().over(inside).cast("long"))
         .withColumn(FOLDER, F.concat(F.lit(f"{version}/{RANGE}="), F.col(RANGE)))
         .write.partitionBy(RANGE).parquet(f"{path}/{version}"))
    finally:
        keys.unpersist()
        if merged is not None:
            merged.unpersist()
    written = [Range(lows[int(name.split("=")[1])], f"{version}/{name}", 0)
               for name in files.names(spark, f"{path}/{version}") if name.startswith(RANGE)]
    counts = {r[FOLDER]: r["count"] for r in _read(
        spark, path, known.columns, [Range(r.low, r.folder, 1) for r in written]).groupBy(FOLDER).count().collect()}
    ranges = [r for n, r in enumerate(known.ranges) if n not in touched]
    ranges += [Range(r.low, r.folder, counts[r.folder]) for r in written]
    index = [(known.revision + 1, r.low, r.folder, r.row_count, known.columns.json())
             for r in ranges or [Range(-math.inf, "", 0)]]
    spark.createDataFrame(index, INDEX_SCHEMA).coalesce(1).write.mode("append").parquet(f"{path}/index")


def read_numbered(spark: SparkSession, root: str, layer: str, table: str, name: str) -> DataFrame:
    """The table's current rows with their number 1..n as the first column ``name``."""
    path = _path(root, layer, table)
    known = _current(spark, path)
    if known is None:
        raise FileNotFoundError(f"{layer}.{table} has never been published under {root}")
    starts, before = [], 0
    for r in known.ranges:
        starts.append((r.folder, before))
        before += r.row_count
    starts = spark.createDataFrame(starts, f"{FOLDER} string, _before long")
    rows = _read(spark, path, known.columns, known.ranges).join(F.broadcast(starts), FOLDER)
    return rows.select((F.col("_before") + F.col(POSITION)).alias(name), *[F.col(f"`{c}`") for c in known.columns.names])
