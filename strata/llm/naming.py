"""Telling the rows of a corpus apart when a stage drops some of them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.session import sized


def row_key() -> Column:
    """The ``doc_id`` of a row as text, or a digest of its text, language and source where that is NULL."""
    content = F.to_json(F.struct("text", "lang", "source"))
    return F.coalesce(F.col("doc_id").cast("string"), F.concat(F.lit("#"), F.sha2(content, 256)))


def without(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose key is not in ``keys`` (key). The texts are not shuffled while the keys
    fit a broadcast."""
    dropped = sized(keys.select(F.col("key").alias("_dropped")).distinct(), "dropped")
    return docs.join(dropped, row_key() == F.col("_dropped"), "left_anti")
