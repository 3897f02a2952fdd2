"""What the raw source tables hold, column by column, before they are loaded."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegralType, StringType

from strata.schemas import BRONZE
from strata.sources.tables import read_table


def _size(name: str, kind) -> F.Column:
    """What a value is ordered by before its text: integers and dates by size, texts only as text."""
    if isinstance(kind, IntegralType):
        return F.col(f"`{name}`").cast("bigint")
    if isinstance(kind, DateType):
        return F.unix_date(f"`{name}`").cast("bigint")
    if isinstance(kind, StringType):
        return F.when(F.col(f"`{name}`").isNotNull(), F.lit(0).cast("bigint"))
    raise TypeError(f"column {name} is neither integer, date nor text")


def column_profile(df: DataFrame) -> DataFrame:
    """One row per column of ``df`` (integers, dates and texts): rows, missing and blank values, distinct
    values, the extremes and the most frequent value, the least one among ties.

    Equal values are counted first, in each task and then together, so one value on most rows is a single
    row afterwards. An empty table has a row of zeros per column.
    """
    kinds = {f.name: f.dataType for f in df.schema}
    values = df.select(F.inline(F.array(*[
        F.struct(F.lit(n).alias("column_name"), F.lit(isinstance(kind, StringType)).alias("is_text"),
                 _size(n, kind).alias("size"), F.col(f"`{n}`").cast("string").alias("value"))
        for n, kind in kinds.items()])))
    counts = values.groupBy("column_name", "is_text", "size", "value").agg(F.count(F.lit(1)).alias("rows"))
    every = df.sparkSession.createDataFrame([(n, 0) for n in kinds], "column_name string, rows long")
    known, place = F.col("value").isNotNull(), F.struct("size", "value")

    def total(condition: F.Column) -> F.Column:
        return F.coalesce(F.sum(F.when(condition, F.col("rows"))), F.lit(0)).cast("bigint")

    top = F.min(F.when(known, F.struct((-F.col("rows")).alias("rows"), "size", "value")))
    return (counts.unionByName(every, allowMissingColumns=True).groupBy("column_name").agg(
        F.sum("rows").alias("total"), total(~known).alias("nulls"),
        total(F.col("is_text") & F.col("value").rlike("^ *\\z")).alias("blanks"),
        F.count("value").alias("distinct_values"), F.min(F.when(known, place)).alias("least"),
        F.max(F.when(known, place)).alias("most"), top.alias("top"))
        .select("column_name", "total", "nulls", "blanks", "distinct_values", F.col("least.value").alias("min_value"),
                F.col("most.value").alias("max_value"), F.col("top.value").alias("top_value"),
                F.coalesce(-F.col("top.rows"), F.lit(0)).cast("bigint").alias("top_rows")))


def source_column_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """The profile of every column of the six source tables, read as they are."""
    return reduce(DataFrame.unionByName, [
        column_profile(read_table(spark, source_dir, table)).select(F.lit(table).alias("table_name"), "*")
        for table in sorted(BRONZE)])
