"""Tables loaded batch by batch, where reloading a batch replaces that batch's rows.

Each batch has its own versioned folder

    <root>/<layer>/<table>/batch=<n>/v=<version>/

and one shared pointer log ``<root>/<layer>/<table>/_batches`` records, per publish,
the batch number and its new version. The table is the union of the newest version of
every batch, so replacing a batch is one pointer append after a complete write: atomic
and idempotent, and readers never see a batch half replaced or counted twice.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from strata.sources.publish import new_version, table_root, utc_now

BATCH_POINTER_SCHEMA = ("batch int, version string, row_count bigint, "
                        "published_at timestamp_ntz, sequence bigint")


def _pointer(root: str, layer: str, table: str) -> str:
    return f"{table_root(root, layer, table)}/_batches"


def _log(spark: SparkSession, root: str, layer: str, table: str) -> DataFrame | None:
    try:
        return spark.read.schema(BATCH_POINTER_SCHEMA).parquet(_pointer(root, layer, table))
    except AnalysisException as exc:  # a table without batches has no pointer log yet
        if exc.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def _version_path(root: str, layer: str, table: str, batch: int, version: str) -> str:
    return f"{table_root(root, layer, table)}/batch={batch}/v={version}"


def replace_batch(df: DataFrame, root: str, layer: str, table: str, batch: int) -> int:
    """Write ``df`` as the new content of ``batch`` and make it current; returns rows."""
    spark = df.sparkSession
    version = new_version()
    obs = Observation(f"batch_rows_{uuid.uuid4().hex[:6]}")
    (df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists")
       .parquet(_version_path(root, layer, table, batch, version)))
    rows = int(obs.get["rows"])
    log = _log(spark, root, layer, table)
    latest = log.agg(F.max("sequence")).first()[0] if log is not None else None
    spark.createDataFrame([(batch, version, rows, utc_now(), (latest or 0) + 1)], BATCH_POINTER_SCHEMA) \
        .coalesce(1).write.mode("append").parquet(_pointer(root, layer, table))
    return rows


def read_batches(spark: SparkSession, root: str, layer: str, table: str,
                 batch_column: str = "batch") -> DataFrame:
    """The current rows of every batch, with the batch number as a column.

    Only the newest version of each batch is resolved on the driver; one scan reads them all.
    """
    log = _log(spark, root, layer, table)
    if log is None:
        raise FileNotFoundError(f"{layer}.{table} has no batches under {root}")
    newest = log.groupBy("batch").agg(F.max_by("version", F.struct("sequence", "published_at", "version"))
                                      .alias("version")).collect()
    rows = (spark.read.option("basePath", table_root(root, layer, table))
            .parquet(*[_version_path(root, layer, table, r["batch"], r["version"]) for r in newest]))
    return rows.select(F.col("batch").cast("int").alias(batch_column),
                       *[c for c in rows.columns if c not in ("batch", "v")])
