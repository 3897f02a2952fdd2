"""Declared schemas of the warehouse tables.

Every column is nullable. Text columns are limited to 50 characters by the warehouse
design; the limit is checked as a data-quality rule rather than enforced on read.
"""

from __future__ import annotations

from pyspark.sql.types import (
    LongType,
    DateType,
    DoubleType,
    IntegerType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT_LIMIT = 50


def _struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S, I, L, D, TS = StringType(), IntegerType(), LongType(), DateType(), TimestampNTZType()

# Raw (bronze) tables, column order as delivered by the source systems.
BRONZE = {
    "crm_cust_info": _struct(
        ("cst_id", L), ("cst_key", S), ("cst_firstname", S), ("cst_lastname", S),
        ("cst_marital_status", S), ("cst_gndr", S), ("cst_create_date", D),
    ),
    "crm_prd_info": _struct(
        ("prd_id", L), ("prd_key", S), ("prd_nm", S), ("prd_cost", I), ("prd_line", S),
        ("prd_start_dt", D), ("prd_end_dt", D),
    ),
    "crm_sales_details": _struct(
        ("sls_ord_num", S), ("sls_prd_key", S), ("sls_cust_id", L), ("sls_order_dt", I),
        ("sls_ship_dt", I), ("sls_due_dt", I), ("sls_sales", I), ("sls_quantity", I),
        ("sls_price", I),
    ),
    "erp_cust_az12": _struct(("cid", S), ("bdate", D), ("gen", S)),
    "erp_loc_a101": _struct(("cid", S), ("cntry", S)),
    "erp_px_cat_g1v2": _struct(("id", S), ("cat", S), ("subcat", S), ("maintenance", S)),
}

# Customer records parsed from CSV extracts keep their file position.
BRONZE_CUSTOMER_EXTRACT = _struct(
    ("file_name", S), ("line_no", I), ("cst_id", L), ("cst_key", S), ("cst_firstname", S),
    ("cst_lastname", S), ("cst_marital_status", S), ("cst_gndr", S), ("cst_create_date", D),
)

STAMP = "dwh_create_date"

# Cleansed (silver) tables: bronze columns, typed dates for sales, plus the load stamp.
SILVER = {
    "crm_cust_info": _struct(*[(f.name, f.dataType) for f in BRONZE["crm_cust_info"]], (STAMP, TS)),
    "crm_prd_info": _struct(
        ("prd_id", L), ("cat_id", S), ("prd_key", S), ("prd_nm", S), ("prd_cost", I),
        ("prd_line", S), ("prd_start_dt", D), ("prd_end_dt", D), (STAMP, TS),
    ),
    "crm_sales_details": _struct(
        ("sls_ord_num", S), ("sls_prd_key", S), ("sls_cust_id", L), ("sls_order_dt", D),
        ("sls_ship_dt", D), ("sls_due_dt", D), ("sls_sales", I), ("sls_quantity", I),
        ("sls_price", I), (STAMP, TS),
    ),
    "erp_cust_az12": _struct(("cid", S), ("bdate", D), ("gen", S), (STAMP, TS)),
    "erp_loc_a101": _struct(("cid", S), ("cntry", S), (STAMP, TS)),
    "erp_px_cat_g1v2": _struct(
        ("id", S), ("cat", S), ("subcat", S), ("maintenance", S), (STAMP, TS),
    ),
}

# One row per table load, appended to the load-log history.
LOAD_LOG = _struct(
    ("batch_id", S), ("layer", S), ("table_name", S), ("status", S), ("row_count", L),
    ("started_at", TS), ("ended_at", TS), ("duration_s", DoubleType()), ("sqlstate", S),
    ("error", S),
)

TABLES = list(BRONZE)
