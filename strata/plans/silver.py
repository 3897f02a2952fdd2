"""Silver layer: cleansed, conformed copies of the six raw tables.

Each builder takes the raw (bronze) DataFrame and the batch load time and returns the
silver DataFrame in declared column order. Every builder reads only its own raw table,
so the six can load independently. All cleansing is Column expressions in a single
projection; the only shuffles are the per-key windows of customers and products.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions import cleanse as C
from strata.operators.rows import close_validity, dedupe_latest
from strata.schemas import SILVER, STAMP

MARITAL_STATUS = {"S": "Bachelor", "M": "Married"}
CRM_GENDER = {"F": "Female", "M": "Male"}
PRODUCT_LINE = {"M": "Mountain", "R": "Road", "S": "Other Sales", "T": "Touring"}
ERP_GENDER_PREFIX = {"M": "Male", "F": "Female"}

BRONZE_CUSTOMERS_DDL = ("cst_id bigint, cst_key string, cst_firstname string, cst_lastname string, "
                        "cst_marital_status string, cst_gndr string, cst_create_date date")


def _ordered(df: DataFrame, table: str) -> DataFrame:
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in SILVER[table]])


def customer_latest_order() -> list[F.Column]:
    """Newest create date first (NULL newest), then the other columns as tie-breakers."""
    return [F.col("cst_create_date").desc_nulls_first()] + [
        F.col(c).asc_nulls_first() for c in
        ("cst_key", "cst_firstname", "cst_lastname", "cst_marital_status", "cst_gndr")]


def latest_customers(cleansed: DataFrame, extra_order: list[F.Column] | None = None) -> DataFrame:
    """Latest cleansed record per cst_id (NULL ids one group); a NULL create date counts
    as the latest. Ties on the date are broken on the other columns, so a full rebuild
    and an incremental merge keep the same row."""
    return dedupe_latest(cleansed, ["cst_id"], customer_latest_order() + (extra_order or []))


def cleanse_customer_columns(df: DataFrame, stamp: F.Column) -> DataFrame:
    return _ordered(df.select(
        "cst_id", "cst_key",
        C.trim_spaces("cst_firstname").alias("cst_firstname"),
        C.trim_spaces("cst_lastname").alias("cst_lastname"),
        C.decode("cst_marital_status", MARITAL_STATUS).alias("cst_marital_status"),
        C.decode("cst_gndr", CRM_GENDER).alias("cst_gndr"),
        "cst_create_date",
        stamp.alias(STAMP),
    ), "crm_cust_info")


def silver_customers(raw: DataFrame, loaded_at: dt.datetime) -> DataFrame:
    """One row per customer id: the latest record, names trimmed, codes decoded."""
    return latest_customers(cleanse_customer_columns(raw, C.batch_stamp(loaded_at)))


def silver_products(raw: DataFrame, loaded_at: dt.datetime) -> DataFrame:
    """Product versions: key split into category id and product number, missing cost 0,
    line decoded, and end dates rebuilt from the next version's start (per raw key)."""
    key = F.col("prd_key")
    cleansed = raw.select(
        "prd_id",
        F.upper(F.trim(F.replace(F.substring(key, 1, 5), F.lit("-"), F.lit("_")))).alias("cat_id"),
        F.upper(F.trim(F.substr(key, F.lit(7)))).alias("_product_number"),
        key.alias("_raw_key"),
        "prd_nm",
        F.coalesce(F.col("prd_cost"), F.lit(0)).alias("prd_cost"),
        C.decode("prd_line", PRODUCT_LINE).alias("prd_line"),
        "prd_start_dt",
    )
    closed = close_validity(cleansed, ["_raw_key"], "prd_start_dt", "prd_end_dt",
                            tie_breakers=[F.col("prd_id").asc_nulls_last()])
    return _ordered(closed.withColumnRenamed("_product_number", "prd_key")
                          .withColumn(STAMP, C.batch_stamp(loaded_at)), "crm_prd_info")


def silver_sales(raw: DataFrame, loaded_at: dt.datetime, strict: bool = False) -> DataFrame:
    """Sales lines: integer dates read as dates, amount and price repaired from each
    other (both from the original values). ``strict`` fails on impossible dates."""
    s, q, p = F.col("sls_sales"), F.col("sls_quantity"), F.col("sls_price")
    return _ordered(raw.select(
        "sls_ord_num", "sls_prd_key", "sls_cust_id",
        C.parse_int_date("sls_order_dt", strict).alias("sls_order_dt"),
        C.parse_int_date("sls_ship_dt", strict).alias("sls_ship_dt"),
        C.parse_int_date("sls_due_dt", strict).alias("sls_due_dt"),
        C.repaired_sales(s, q, p).alias("sls_sales"),
        q.alias("sls_quantity"),
        C.repaired_price(s, q, p).alias("sls_price"),
        C.batch_stamp(loaded_at).alias(STAMP),
    ), "crm_sales_details")


def silver_erp_customers(raw: DataFrame, loaded_at: dt.datetime,
                         as_of: dt.datetime | None = None) -> DataFrame:
    """ERP customer facts: NAS prefix stripped, future birthdates nulled, gender decoded
    by its first letter (no trimming)."""
    return _ordered(raw.select(
        C.strip_prefix("cid", "NAS").alias("cid"),
        C.null_if_after("bdate", as_of or loaded_at).alias("bdate"),
        C.decode_prefix("gen", ERP_GENDER_PREFIX).alias("gen"),
        C.batch_stamp(loaded_at).alias(STAMP),
    ), "erp_cust_az12")


def silver_locations(raw: DataFrame, loaded_at: dt.datetime) -> DataFrame:
    """Customer locations: dashes removed from the key, country names normalised."""
    return _ordered(raw.select(
        C.remove_all("cid", "-").alias("cid"),
        C.canonical_country("cntry").alias("cntry"),
        C.batch_stamp(loaded_at).alias(STAMP),
    ), "erp_loc_a101")


def silver_categories(raw: DataFrame, loaded_at: dt.datetime) -> DataFrame:
    """Category catalogue copied unchanged, with the load stamp."""
    return _ordered(raw.select("id", "cat", "subcat", "maintenance",
                               C.batch_stamp(loaded_at).alias(STAMP)), "erp_px_cat_g1v2")


BUILDERS = {
    "crm_cust_info": silver_customers,
    "crm_prd_info": silver_products,
    "crm_sales_details": silver_sales,
    "erp_cust_az12": silver_erp_customers,
    "erp_loc_a101": silver_locations,
    "erp_px_cat_g1v2": silver_categories,
}


def build(table: str, raw: DataFrame, loaded_at: dt.datetime, strict: bool = False,
          as_of: dt.datetime | None = None) -> DataFrame:
    """Silver DataFrame of one table from its raw DataFrame."""
    if table == "crm_sales_details":
        return silver_sales(raw, loaded_at, strict)
    if table == "erp_cust_az12":
        return silver_erp_customers(raw, loaded_at, as_of)
    return BUILDERS[table](raw, loaded_at)
