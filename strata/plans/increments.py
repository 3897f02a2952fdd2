"""Bringing a warehouse up to date with new customer records and sales lines.

A full refresh reads all sources. An increment only touches what its rows can change:

* new lines are added to the sales tables, whose stored rows stay as they are;
* customer records are merged into the customer table and the dimension;
* a stored sales line changes only if its customer now has another number of dimension rows, which
  repeat it in the fact. Those customers are found by comparing the counts of the increment's
  ids before and after, and only their lines are brought in line.

All tables change at once. An increment has a name, and one that was applied is not applied again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.keys import Numbered
from strata.plans import gold, silver
from strata.plans.changes import Change, was_published
from strata.plans.history import merge_latest_customers
from strata.plans.pipeline import batch_time
from strata.session import checkpoint_dir


def _repeats(dimension: DataFrame, ids: DataFrame, name: str) -> DataFrame:
    """How often the fact repeats the lines of each of ``ids``: once, or once per dimension row."""
    return (ids.join(dimension.select("customer_id"), "customer_id").groupBy("customer_id")
            .agg(F.count(F.lit(1)).alias(name)))


def changed_repeats(before: DataFrame, after: DataFrame, ids: DataFrame) -> DataFrame:
    """(customer_id, before, after) of the ``ids`` whose lines are now repeated another number of times."""
    one = F.lit(1).cast("long")
    return (ids.join(_repeats(before, ids, "before"), "customer_id", "left")
            .join(_repeats(after, ids, "after"), "customer_id", "left")
            .select("customer_id", F.coalesce("before", one).alias("before"), F.coalesce("after", one).alias("after"))
            .where("before <> after"))


def apply_increment(spark: SparkSession, root: str, batch_id: str, customers: DataFrame, sales: DataFrame) -> bool:
    """Apply raw customer records and sales lines to the warehouse under ``root``.

    ``batch_id`` names the increment and holds its load time. Returns False, and changes nothing, if it
    was applied before. Silver and gold must have been published; bronze tables are updated if they were.
    The result equals a full refresh over all rows (sales dates read leniently).
    """
    checkpoint_dir(spark)
    if was_published(spark, root, batch_id):
        return False
    loaded_at = batch_time(batch_id)
    with Change(spark, root, batch_id) as change:
        for table, rows in (("crm_cust_info", customers), ("crm_sales_details", sales)):
            if change.has("bronze", table):
                change.add("bronze", table, rows)
        old_dimension, old_lines = change.read("gold", "dim_customers"), change.read("silver", "crm_sales_details")
        change.replace("silver", "crm_cust_info",
                       merge_latest_customers(change.read("silver", "crm_cust_info"), customers, loaded_at))
        new_lines = silver.silver_sales(sales, loaded_at)
        change.add("silver", "crm_sales_details", new_lines)
        change.replace("gold", "dim_customers", gold.dim_customers(
            *[change.read("silver", t) for t in ("crm_cust_info", "erp_cust_az12", "erp_loc_a101")]).df)

        dimension = Numbered(change.read("gold", "dim_customers"), None)
        products = Numbered(change.read("gold", "dim_products"), None)
        ids = customers.select(F.col("cst_id").alias("customer_id")).where("customer_id IS NOT NULL").distinct()
        moved = changed_repeats(old_dimension, dimension.df, ids).checkpoint()
        # Lines that now stand too often are taken out and written anew; others get the missing copies.
        change.remove("gold", "fact_sales", "customer_id", moved.where("after < before").select("customer_id"))
        copies = F.when(F.col("after") > F.col("before"), F.col("after") - F.col("before")).otherwise(F.col("after"))
        repeated = (old_lines.join(moved, F.col("sls_cust_id") == F.col("customer_id"))
                    .withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), copies)))
                    .select(*old_lines.columns))
        change.add("gold", "fact_sales", gold.fact_sales(new_lines, products, dimension).unionByName(
            gold.fact_sales(repeated, products, None)))
    return True
