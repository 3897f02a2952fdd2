"""A customer dimension that follows changes of single customers, without being rebuilt.

Its rows and keys equal those of a full build over the changed sources: ``customer_key`` runs from 1
without gaps in customer order. Only the changed customers are cleansed and joined again, and only
the key ranges that hold them are written.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.plans import gold, silver
from strata.sources.numbered import ROWS_PER_RANGE, read_numbered, update_numbered

TABLE = ("gold", "customers_by_range")


def update_customer_dimension(root: str, changed: DataFrame, records: DataFrame, erp: DataFrame, locations: DataFrame,
                              rows_per_range: int = ROWS_PER_RANGE) -> None:
    """Bring the dimension under ``root`` in line with the sources for the ids in ``changed``.

    ``changed`` has one column: ids of customers that were added, changed or removed, NULL for records
    without an id. ``records`` (raw CRM customers), ``erp`` and ``locations`` (raw) are the sources after
    the change. The first call makes the dimension. Applying a change again changes nothing.
    """
    loaded_at = dt.datetime.now().replace(microsecond=0)
    ids = changed.select(F.col(changed.columns[0]).alias("_id")).distinct()
    concerned = records.join(ids, F.col("cst_id").eqNullSafe(F.col("_id")), "left_semi")
    rows = gold.dim_customer_rows(silver.silver_customers(concerned, loaded_at),
                                  silver.silver_erp_customers(erp, loaded_at),
                                  silver.silver_locations(locations, loaded_at))
    update_numbered(rows, ids, "customer_id", gold.customer_order(), root, *TABLE, rows_per_range)


def customer_dimension(spark: SparkSession, root: str) -> DataFrame:
    """The dimension as of its last update, with the columns of ``dim_customers``."""
    return read_numbered(spark, root, *TABLE, "customer_key")
