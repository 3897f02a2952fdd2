"""Training text from raw documents: filter, de-duplicate, decontaminate, redact, tokenize.

Every stage takes (spark, docs, source_dir), where ``docs`` has the columns of ``documents``,
and works on what its predecessor kept. All but the last return these columns again, and any
others that the rows have. Empty and NULL texts have no words and fail the quality rules. Rows with the
same ``doc_id`` are copies, of which one stays; rows without one are judged by what they hold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import bytepairs, decontaminate, near_duplicates, quality, secrets
from strata.session import scratch_path
from strata.sources.tables import table_path


def passing(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Rows that pass the quality rules of their language and source."""
    return quality.passing_documents(docs)


def distinct(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One row of every group of near duplicates."""
    return near_duplicates.distinct_documents(docs)


def uncontaminated(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Rows without passages of ``benchmark``."""
    return decontaminate.clean_documents(docs, spark.read.parquet(table_path(source_dir, "benchmark")))


def redacted(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """All rows, with secrets replaced in their texts."""
    return secrets.redact_secrets(docs)


def tokenized(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Token ids of every row, and the text as it decodes from them."""
    return (bytepairs.encode_and_decode(docs, bytepairs.load_coder())
            .withColumns({"n_tokens": F.size("ids").cast("long"), "text": F.decode("bytes", "UTF-8")})
            .drop("bytes"))


STAGES = [("quality rules", passing), ("near duplicates", distinct), ("decontamination", uncontaminated),
          ("secret scan", redacted), ("byte-pair encoding", tokenized)]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """The last stage's result over ``documents``; each stage is written and read again, so a
    lost executor repeats part of one stage only."""
    docs = spark.read.parquet(table_path(source_dir, "documents"))
    for _, stage in STAGES:
        path = scratch_path(spark, "corpus")
        stage(spark, docs, source_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
