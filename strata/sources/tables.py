"""Reading raw source tables delivered as Parquet files, one file or folder per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.schemas import BRONZE


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a raw table, cast to its declared schema when the table is a known source.

    Casting by name keeps the declared column order and types even if a delivery
    widens a type; scans still prune columns and push filters into Parquet.
    """
    df = spark.read.parquet(table_path(folder, name))
    schema = BRONZE.get(name)
    if schema is None:
        return df
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema])
