"""Erasing the personal data of inactive customers from every layer of the warehouse.

Their records go from all customer tables; their sales lines stay without the customer id. All
tables change at once, and the older contents that still held the data are removed afterwards.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.cleanse import parse_int_date, remove_all, strip_prefix
from strata.operators.joins import counted
from strata.operators.keys import Numbered
from strata.plans import gold
from strata.plans.changes import Change
from strata.session import checkpoint_dir
from strata.sources.publish import remove_superseded

CUSTOMERS, SALES = "crm_cust_info", "crm_sales_details"
#: How a customer key is written in the ERP tables of each layer.
ERP_KEYS = {("bronze", "erp_cust_az12"): lambda: strip_prefix("cid", "NAS"),
            ("bronze", "erp_loc_a101"): lambda: remove_all("cid", "-"),
            ("silver", "erp_cust_az12"): lambda: F.col("cid"), ("silver", "erp_loc_a101"): lambda: F.col("cid")}


def _folded(key: Column) -> Column:
    return F.upper(F.trim(key))


def inactive_customers(customers: DataFrame, sales: DataFrame, cutoff: dt.date) -> DataFrame:
    """Ids (cst_id) whose records and sales lines (raw) are all dated before ``cutoff``; a missing date
    counts as active."""
    def old(date: Column) -> Column:
        return F.coalesce(date < F.lit(cutoff), F.lit(False))

    quiet = (customers.where(F.col("cst_id").isNotNull()).groupBy("cst_id")
             .agg(F.bool_and(old(F.col("cst_create_date"))).alias("quiet")).where("quiet"))
    buying = sales.where(~old(parse_int_date("sls_order_dt"))).select(F.col("sls_cust_id").alias("cst_id"))
    return quiet.select("cst_id").join(buying, "cst_id", "left_anti")


def erase_inactive_customers(spark: SparkSession, root: str, batch_id: str,
                             cutoff: dt.date) -> list[tuple[str, int, int, int, int]]:
    """Erase the customers without a record or sales line since ``cutoff``.

    ERP rows go too, if their key is that of an erased record and of no other, in any case and ignoring
    outer spaces. Returns for every bronze table concerned: name, rows before, rows removed, lines that
    lost their customer id, rows after. Extracts in quarantine are not searched. Contents that other
    processes wrote stay stored, see ``remove_superseded``.
    """
    checkpoint_dir(spark)
    with Change(spark, root, batch_id) as change:
        before = {table: content.row_count for (layer, table), content in change.contents.items() if layer == "bronze"}
        records = change.read("bronze", CUSTOMERS)
        gone = counted(inactive_customers(records, change.read("bronze", SALES), cutoff), "inactive")
        key = _folded(F.col("cst_key")).alias("key")
        kept = records.join(gone, "cst_id", "left_anti").select(key)
        keys = records.join(gone, "cst_id", "left_semi").select(key).join(kept, "key", "left_anti").distinct().checkpoint()

        for (layer, table), erp_key in ERP_KEYS.items():
            change.remove(layer, table, _folded(erp_key()), keys)
        nobody = F.lit(None).cast("bigint")
        for layer in ("bronze", "silver"):
            change.remove(layer, CUSTOMERS, "cst_id", gone)
            lines = change.remove(layer, SALES, "sls_cust_id", gone).withColumn("sls_cust_id", nobody)
            if layer == "bronze":
                anonymised = before[SALES] - change.contents[layer, SALES].row_count
            if (layer, SALES) in change.changed:
                change.add(layer, SALES, lines)
        if change.changed:
            change.replace("gold", "dim_customers", gold.dim_customers(
                *[change.read("silver", t) for t in (CUSTOMERS, "erp_cust_az12", "erp_loc_a101")]).df)
            change.remove("gold", "fact_sales", "customer_id", gone)
            if ("gold", "fact_sales") in change.changed:
                products = Numbered(change.read("gold", "dim_products"), None)
                change.add("gold", "fact_sales", gold.fact_sales(lines, products, None))
        after = {table: content.row_count for (layer, table), content in change.contents.items() if layer == "bronze"}
    remove_superseded(spark, root)
    tables = (CUSTOMERS, "erp_cust_az12", "erp_loc_a101", SALES)
    return [(t, before[t], before[t] - after[t], anonymised if t == SALES else 0, after[t]) for t in tables]
