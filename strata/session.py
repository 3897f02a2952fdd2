"""Session helpers: the shared checkpoint folder and scratch locations under it."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def checkpoint_dir(spark: SparkSession) -> str:
    """The cluster-wide checkpoint folder named by ``spark.checkpoint.dir``.

    The same folder is registered as the SparkContext checkpoint directory so that
    ``DataFrame.checkpoint()`` writes there.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    configured = spark.conf.get(CHECKPOINT_CONF, None) or sc.getConf().get(CHECKPOINT_CONF, None)
    if configured:
        if current is None:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if current is not None:
        return current.rstrip("/")
    raise RuntimeError(
        "spark.checkpoint.dir is not set: name a folder that every executor can reach")


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder path under the checkpoint folder for one run's tables."""
    return f"{checkpoint_dir(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def sized(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written to a scratch folder and read again. Spark then knows its size, and sends it
    to all tasks of a join only while it is under the broadcast threshold."""
    path = scratch_path(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
