"""Publishing that never exposes a half-written or lost table.

``df.write.mode('overwrite')`` deletes the old files before writing the new ones, so a
failed load leaves no table at all. Instead rows are first staged in a new folder

    <root>/<layer>/<table>/v=<version>/

which nobody reads yet. Publishing appends one file to the warehouse's pointer log

    <root>/_pointer/p=<version>/    (Parquet: layer, table_name, version, parts, batch_id,
                                     row_count, published_at, sequence)

with a row for each table that changes, so several tables change together or not at all.
``parts`` names the folders whose rows make up the table: one after a full load, more where later
loads only added rows. Readers take the row with the highest sequence number of their table. The log
is also the record by which a restarted batch skips the tables it already finished.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from strata.sources import files

POINTER_SCHEMA = ("layer string, table_name string, version string, "
                  "parts array<struct<version: string, row_count: bigint>>, batch_id string, "
                  "row_count bigint, published_at timestamp_ntz, sequence bigint")


def utc_now() -> dt.datetime:
    """The clock time in UTC, the same for every time zone and free of daylight saving."""
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def new_version() -> str:
    """A unique folder name that begins with the UTC time."""
    return f"{utc_now():%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"


def table_root(root: str, layer: str, table: str) -> str:
    return f"{root.rstrip('/')}/{layer}/{table}"


def pointer_path(root: str) -> str:
    return f"{root.rstrip('/')}/_pointer"


@dataclass(frozen=True)
class Published:
    """The content of a table: its folders with their row counts."""

    layer: str
    table: str
    version: str
    parts: tuple[tuple[str, int], ...]
    batch_id: str | None = None

    @property
    def row_count(self) -> int:
        return sum(rows for _, rows in self.parts)


#: Folders that this process has written and is done with: published, refused or failed.
_own_folders: set[str] = set()


def stage(df: DataFrame, root: str, layer: str, table: str,
          kept: Sequence[tuple[str, int]] = ()) -> Published:
    """Write ``df`` to a new folder without showing it to readers. The table will consist of
    the parts ``kept`` and this one."""
    version = new_version()
    path = f"{table_root(root, layer, table)}/v={version}"
    obs = Observation(f"rows_{table}_{uuid.uuid4().hex[:6]}")
    try:
        df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists").parquet(path, compression="zstd")
    except Exception:
        _own_folders.add(path)
        raise
    return Published(layer, table, version, (*kept, (version, int(obs.get["rows"]))))


def forget(root: str, staged: Sequence[Published]) -> None:
    """Give up staged contents; the next clean-up may remove them."""
    _own_folders.update(f"{table_root(root, s.layer, s.table)}/v={s.version}" for s in staged)


def publish(spark: SparkSession, root: str, staged: Sequence[Published], batch_id: str) -> None:
    """Make all of ``staged`` current at once, by one file in the pointer log."""
    log = pointers(spark, root)
    latest = log.agg(F.max("sequence")).first()[0] if log is not None else None
    rows = [(s.layer, s.table, s.version, list(s.parts), batch_id, s.row_count, utc_now(), (latest or 0) + 1)
            for s in staged]
    # A folder of its own keeps loads that publish at the same time apart.
    spark.createDataFrame(rows, POINTER_SCHEMA).coalesce(1).write.parquet(f"{pointer_path(root)}/p={new_version()}")
    forget(root, staged)


def write_version(df: DataFrame, root: str, layer: str, table: str, batch_id: str) -> Published:
    """Write ``df`` as the table's new content and make it current. Raises if the write fails,
    in which case the previous content stays current."""
    staged = stage(df, root, layer, table)
    publish(df.sparkSession, root, [staged], batch_id)
    return staged


def pointers(spark: SparkSession, root: str) -> DataFrame | None:
    """The pointer log of a warehouse, or None if nothing was ever published."""
    if not files.exists(spark, pointer_path(root)):
        return None
    return spark.read.schema(POINTER_SCHEMA).parquet(pointer_path(root))


def current_versions(spark: SparkSession, root: str, upto: int | None = None) -> dict[tuple[str, str], Published]:
    """What readers see now, by layer and table; with ``upto`` what they saw at that sequence number."""
    log = pointers(spark, root)
    if log is None:
        return {}
    if upto is not None:
        log = log.where(F.col("sequence") <= upto)
    order = F.struct("sequence", "published_at", "version")
    newest = log.groupBy("layer", "table_name").agg(
        F.max_by(F.struct("version", "parts", "batch_id"), order).alias("at"))
    return {(r["layer"], r["table_name"]): Published(
        r["layer"], r["table_name"], r["at"]["version"], tuple(map(tuple, r["at"]["parts"])), r["at"]["batch_id"])
        for r in newest.collect()}


def current(spark: SparkSession, root: str, layer: str, table: str) -> Published | None:
    """The content of one table that readers see now."""
    return current_versions(spark, root).get((layer, table))


def published_in_batch(spark: SparkSession, root: str, layer: str, table: str,
                       batch_id: str) -> Published | None:
    """The content of ``table`` if batch ``batch_id`` published it and it is still current."""
    cur = current(spark, root, layer, table)
    return cur if cur is not None and cur.batch_id == batch_id else None


def read_parts(spark: SparkSession, root: str, content: Published, with_part: bool = False) -> DataFrame:
    """The rows of a table's content; ``with_part`` adds the folder of each row as ``v``."""
    folder = table_root(root, content.layer, content.table)
    reader = spark.read.option("basePath", folder) if with_part else spark.read
    return reader.parquet(*[f"{folder}/v={version}" for version, _ in content.parts])


def read_current(spark: SparkSession, root: str, layer: str, table: str) -> DataFrame:
    """Read the current content of a published table."""
    cur = current(spark, root, layer, table)
    if cur is None:
        raise FileNotFoundError(f"{layer}.{table} has never been published under {root}")
    return read_parts(spark, root, cur)


def remove_superseded(spark: SparkSession, root: str) -> list[tuple[str, str, int, int, int]]:
    """Remove table contents that readers no longer see, and what failed or refused loads left.

    Only folders that this process wrote are removed; others stay and are counted. Run it while no
    query still reads an older content. Returns per table: layer, table, contents left, rows
    readers see, bytes freed.
    """
    out = []
    for (layer, table), seen in sorted(current_versions(spark, root).items()):
        folder = table_root(root, layer, table)
        used = {f"v={version}" for version, _ in seen.parts}
        stale = [name for name in files.names(spark, folder) if name.startswith("v=") and name not in used]
        own = [name for name in stale if f"{folder}/{name}" in _own_folders]
        freed = sum(files.remove(spark, f"{folder}/{name}") for name in own)
        out.append((layer, table, 1 + len(stale) - len(own), seen.row_count, freed))
    return out


# --- Bucketed tables: merges that rewrite only what they touch -------------------------
#
# A table updated by many small merges (streaming upserts) would cost a full rewrite per
# merge as a versioned table. Instead it is split by a hash of its key into buckets. A merge
# reads the buckets its incoming keys fall into and writes their new rows to a folder of its own,
#
#     <root>/<layer>/<table>/buckets/<version>/_bucket=<n>/
#
# and then appends one file to the pointer log that names the new version of each of these
# buckets. Old folders stay untouched, so a failure at any moment leaves the table as it was
# before the merge or as it is after it.
#
# The number of buckets belongs to the table: it is set when the table is made and stored with
# every pointer. ``split_buckets`` changes it, by writing all rows anew.

BUCKET = "_bucket"
#: ``buckets`` is the table's number of buckets and ``since`` the merge from which it holds.
BUCKET_POINTER_SCHEMA = "bucket int, merge bigint, version string, buckets int, since bigint"


@dataclass(frozen=True)
class Buckets:
    """The current buckets of a table: (number of the merge, version) by bucket."""

    versions: dict[int, tuple[int, str]]
    buckets: int = 0
    since: int = 0

    @property
    def next_merge(self) -> int:
        return 1 + max((merged for merged, _ in self.versions.values()), default=0)


def bucket_of(keys: list[str], buckets: int) -> Column:
    """The bucket of a row: a hash of its key columns (NULL keys hash to one bucket)."""
    return F.pmod(F.xxhash64(*keys), F.lit(buckets)).cast("int")


def _buckets_path(root: str, layer: str, table: str) -> str:
    return f"{table_root(root, layer, table)}/buckets"


def _current_buckets(spark: SparkSession, root: str, layer: str, table: str) -> Buckets:
    """The newest rows of every bucket: one entry per bucket."""
    path = f"{_buckets_path(root, layer, table)}/pointer"
    if not files.exists(spark, path):
        return Buckets({})
    log = spark.read.schema(BUCKET_POINTER_SCHEMA).parquet(path)
    newest = (log.groupBy("since", "buckets", "bucket").agg(F.max(F.struct("merge", "version")).alias("at"))
              .collect())
    since = max(r["since"] for r in newest)
    rows = [r for r in newest if r["since"] == since]
    return Buckets({r["bucket"]: (r["at"]["merge"], r["at"]["version"]) for r in rows}, rows[0]["buckets"], since)


def _read_versions(spark: SparkSession, path: str, versions: dict[int, tuple[int, str]]) -> DataFrame | None:
    folders = [f"{path}/{version}/{BUCKET}={n}" for n, (_, version) in sorted(versions.items())]
    return spark.read.option("recursiveFileLookup", True).parquet(*folders) if folders else None


def read_buckets(spark: SparkSession, root: str, layer: str, table: str) -> DataFrame | None:
    """Current rows of a bucketed table; None if nothing was written yet."""
    return _read_versions(spark, _buckets_path(root, layer, table),
                          _current_buckets(spark, root, layer, table).versions)


def _write_buckets(rows: DataFrame, keys: list[str], path: str, number: int, buckets: int, since: int,
                   touched: list[int] | None = None) -> None:
    """Write rows by bucket and make them current; ``touched`` names their buckets if known."""
    spark = rows.sparkSession
    version = f"{number:08d}-{uuid.uuid4().hex[:8]}"
    (rows.withColumn(BUCKET, bucket_of(keys, buckets)).repartition(BUCKET)
     .write.partitionBy(BUCKET).parquet(f"{path}/{version}"))
    if touched is None:
        touched = [int(n.split("=")[1]) for n in files.names(spark, f"{path}/{version}") if n.startswith(BUCKET)]
    spark.createDataFrame([(n, number, version, buckets, since) for n in touched], BUCKET_POINTER_SCHEMA) \
        .coalesce(1).write.mode("append").parquet(f"{path}/pointer")


def merge_buckets(incoming: DataFrame, keys: list[str], buckets: int, root: str, layer: str,
                  table: str, merge) -> None:
    """Apply ``merge(stored, incoming) -> rows`` to the buckets that ``incoming``'s keys
    fall into; ``stored`` holds those buckets' current rows, or is None if they have none.
    ``merge`` keeps at least one row for every key. One merge at a time may run on a table.

    ``buckets`` is the number of buckets for a new table; a table that exists keeps its own.
    Only the touched buckets and their versions go to the driver: one entry per bucket.
    """
    spark = incoming.sparkSession
    path = _buckets_path(root, layer, table)
    known = _current_buckets(spark, root, layer, table)
    buckets = known.buckets or buckets
    # Kept for the two passes below (touched buckets, then the merge); lost blocks are
    # recomputed from the batch's own input.
    incoming = incoming.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        touched = [r[0] for r in incoming.select(bucket_of(keys, buckets)).distinct().collect()]
        if touched:
            stored = _read_versions(spark, path, {n: known.versions[n] for n in touched if n in known.versions})
            _write_buckets(merge(stored, incoming), keys, path, known.next_merge, buckets,
                           known.since or known.next_merge, touched)
    finally:
        incoming.unpersist()


def split_buckets(spark: SparkSession, root: str, layer: str, table: str, keys: list[str], buckets: int) -> None:
    """Give a bucketed table another number of buckets. Each bucket is written by one task, so a table
    that has grown needs more of them. No merge may run at the same time."""
    known = _current_buckets(spark, root, layer, table)
    rows = _read_versions(spark, _buckets_path(root, layer, table), known.versions)
    if rows is not None and buckets != known.buckets:
        _write_buckets(rows, keys, _buckets_path(root, layer, table), known.next_merge, buckets, known.next_merge)
