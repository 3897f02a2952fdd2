"""SQL names for the published tables: ``SELECT * FROM gold.fact_sales``.

A name is a view that looks up the table's current folders in the pointer log whenever it is
queried, so it is created once and follows every later refresh. The folder is a partition
column, which the look-up prunes before any row is read.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from strata.plans.pipeline import GOLD_TABLES
from strata.schemas import BRONZE, SILVER
from strata.sources.publish import pointer_path, table_root

TABLES = {"bronze": tuple(BRONZE), "silver": tuple(SILVER), "gold": GOLD_TABLES}


def create_names(spark: SparkSession, root: str) -> list[str]:
    """Create the schemas bronze, silver and gold with a view for each table under ``root``, and
    return the names. Every table must have been published once; existing views are replaced.
    """
    names = []
    for layer, tables in TABLES.items():
        spark.sql(f"CREATE SCHEMA IF NOT EXISTS {layer}")
        for table in tables:
            spark.sql(f"""
                CREATE OR REPLACE VIEW {layer}.{table} AS
                SELECT * EXCEPT (v) FROM parquet.`{table_root(root, layer, table)}`
                WHERE array_contains((SELECT max_by(parts.version, struct(sequence, published_at, version))
                                      FROM parquet.`{pointer_path(root)}`
                                      WHERE layer = '{layer}' AND table_name = '{table}'), v)""")
            names.append(f"{layer}.{table}")
    return names
