"""Gold layer: a star schema of two dimensions and one sales fact.

* ``dim_customers`` - silver customers left-joined with ERP facts and locations (exact
  key text, so duplicates multiply rows), gender from CRM unless unknown, numbered
  1..n by customer id.
* ``dim_products`` - current product versions (open validity) with their category,
  numbered 1..n by product number and start date.
* ``fact_sales`` - silver sales lines left-joined to both dimensions; a sale meets the
  *current* product version.

Numbering uses the distributed dense key operator, which also materialises the
dimension, so its keys are fixed for every reader in the same run.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions.cleanse import prefer
from strata.operators.joins import counted, left_join
from strata.operators.keys import Numbered, surrogate_key

DIM_CUSTOMERS_COLUMNS = ["customer_key", "customer_id", "customer_number", "first_name",
                         "last_name", "country", "marital_status", "gender", "birthdate",
                         "create_date"]
DIM_PRODUCTS_COLUMNS = ["product_key", "product_id", "product_number", "product_name",
                        "category_id", "category", "sub-category", "maintainence", "cost",
                        "product_line", "start_date"]
FACT_SALES_COLUMNS = ["order_number", "product_key", "customer_id", "order_date",
                      "shipping_date", "dur_date", "sales_amount", "sales_quantity", "price"]


def customers_joined(customers: DataFrame, erp: DataFrame, locations: DataFrame) -> DataFrame:
    """Silver customers with ERP facts and locations (left joins on the exact key)."""
    e = erp.select(F.col("cid").alias("_erp_cid"), "bdate", "gen")
    loc = locations.select(F.col("cid").alias("_loc_cid"), "cntry")
    with_erp = left_join(customers, e, customers["cst_key"] == e["_erp_cid"])
    return left_join(with_erp, loc, with_erp["cst_key"] == loc["_loc_cid"])


def dim_customer_rows(customers: DataFrame, erp: DataFrame, locations: DataFrame) -> DataFrame:
    """Customer dimension rows without the surrogate key."""
    j = customers_joined(customers, erp, locations)
    return j.select(
        F.col("cst_id").alias("customer_id"),
        F.col("cst_key").alias("customer_number"),
        F.col("cst_firstname").alias("first_name"),
        F.col("cst_lastname").alias("last_name"),
        F.col("cntry").alias("country"),
        F.col("cst_marital_status").alias("marital_status"),
        prefer("cst_gndr", "gen").alias("gender"),
        F.col("bdate").alias("birthdate"),
        F.col("cst_create_date").alias("create_date"),
    )


def customer_order() -> list[F.Column]:
    """By customer id, NULL last; ties by the other columns, so that the order is repeatable."""
    return [F.col("customer_id").asc_nulls_last()] + [F.col(c).asc_nulls_first() for c in DIM_CUSTOMERS_COLUMNS[2:]]


def dim_customers(customers: DataFrame, erp: DataFrame, locations: DataFrame) -> Numbered:
    """Customer dimension numbered 1..n in customer order."""
    rows = dim_customer_rows(customers, erp, locations)
    numbered = surrogate_key(rows, customer_order(), "customer_key")
    return Numbered(numbered.df.select(*DIM_CUSTOMERS_COLUMNS), numbered.rows)


def dim_product_rows(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Current product versions with their category, without the surrogate key.

    The current-version filter runs before any numbering and reaches the scan."""
    current = products.where(F.col("prd_end_dt").isNull())
    cat = categories.select(F.col("id").alias("_cat_id"), "cat", "subcat", "maintenance")
    j = left_join(current, cat, current["cat_id"] == cat["_cat_id"])
    return j.select(
        F.col("prd_id").alias("product_id"),
        F.col("prd_key").alias("product_number"),
        F.col("prd_nm").alias("product_name"),
        F.col("cat_id").alias("category_id"),
        F.col("cat").alias("category"),
        F.col("subcat").alias("sub-category"),
        F.col("maintenance").alias("maintainence"),
        F.col("prd_cost").alias("cost"),
        F.col("prd_line").alias("product_line"),
        F.col("prd_start_dt").alias("start_date"),
    )


def dim_products(products: DataFrame, categories: DataFrame) -> Numbered:
    """Product dimension numbered 1..n by product number and start date."""
    rows = dim_product_rows(products, categories)
    order = [F.col("product_number").asc_nulls_last(), F.col("start_date").asc_nulls_last(),
             F.col("product_id").asc_nulls_last()] + [
        F.col(f"`{c}`").asc_nulls_first() for c in
        ("product_name", "category_id", "category", "sub-category", "maintainence", "cost",
         "product_line")]
    numbered = surrogate_key(rows, order, "product_key")
    return Numbered(numbered.df.select(*[F.col(f"`{c}`") for c in DIM_PRODUCTS_COLUMNS]),
                    numbered.rows)


def _fact_columns(extra: tuple[str, ...], keyed: bool) -> list:
    return [
        F.col("sls_ord_num").alias("order_number"),
        *([F.col("product_key")] if keyed else []),
        F.col("sls_cust_id").alias("customer_id"),
        F.col("sls_order_dt").alias("order_date"),
        F.col("sls_ship_dt").alias("shipping_date"),
        F.col("sls_due_dt").alias("dur_date"),
        F.col("sls_sales").alias("sales_amount"),
        F.col("sls_quantity").alias("sales_quantity"),
        F.col("sls_price").alias("price"),
        *[F.col(f"`{c}`") for c in extra],
    ]


def fact_sales(sales: DataFrame, products: Numbered, customers: Numbered | None,
               extra_product_columns: tuple[str, ...] = ()) -> DataFrame:
    """Sales lines with the product key of the current version and the customer id.

    ``extra_product_columns`` carries further dimension columns (e.g. category) along
    the same product join for reports; product_key is unique, so this equals a second
    join on product_key. Without ``customers`` no line is repeated for its customer's rows.

    Only customers with several dimension rows change the number of lines, so the lines are
    joined with these alone.
    """
    p = products.df.select(F.col("product_key"), F.col("product_number").alias("_pn"),
                           *[F.col(f"`{c}`") for c in extra_product_columns])
    j = left_join(sales, p, sales["sls_prd_key"] == p["_pn"])
    if customers is not None:
        several = repeats(customers.df, "customer_id", "rows").where("rows > 1")
        c = counted(several.select("rows_of", F.explode(F.sequence(F.lit(1).cast("long"), "rows"))), "repeated")
        j = left_join(j, c, j["sls_cust_id"] == c["rows_of"])
    return j.select(*_fact_columns(extra_product_columns, keyed=True))


def fact_lines(sales: DataFrame, product_rows: DataFrame, customer_rows: DataFrame,
               extra_product_columns: tuple[str, ...] = ()) -> DataFrame:
    """The fact's rows without product_key, joined against un-numbered dimension rows.

    Same rows and multiplicities as ``fact_sales`` (the dimensions differ only by the
    key), but the plan needs no numbering, so Catalyst prunes every dimension column a
    report does not read - for the customer side only the id and the joins that can
    multiply it remain.
    """
    p = product_rows.select(F.col("product_number").alias("_pn"),
                            *[F.col(f"`{c}`") for c in extra_product_columns])
    c = customer_rows.select(F.col("customer_id").alias("_cid"))
    j = left_join(sales, p, sales["sls_prd_key"] == p["_pn"])
    j = left_join(j, c, j["sls_cust_id"] == c["_cid"])
    return j.select(*_fact_columns(extra_product_columns, keyed=False))


def repeats(rows: DataFrame, key: str, name: str) -> DataFrame:
    """How many of ``rows`` hold each value of ``key``, as ``name``: what a join on it multiplies by."""
    return rows.where(F.col(key).isNotNull()).groupBy(F.col(key).alias(f"{name}_of")).agg(F.count(F.lit(1)).alias(name))


def weighted_lines(sales: DataFrame, product_rows: DataFrame, customer_rows: DataFrame) -> DataFrame:
    """Sales lines with the numbers of their product's and customer's dimension rows, at least 1 each.

    The fact holds a line as often as ``per_product * per_customer`` says. Sums and counts over the
    fact follow from these numbers without writing the repeated lines.
    """
    p = repeats(product_rows, "product_number", "per_product")
    c = repeats(customer_rows, "customer_id", "per_customer")
    j = left_join(sales, p, sales["sls_prd_key"] == p["per_product_of"])
    j = left_join(j, c, j["sls_cust_id"] == c["per_customer_of"])
    one = F.lit(1).cast("long")
    return j.select(*sales.columns, F.coalesce("per_product", one).alias("per_product"),
                    F.coalesce("per_customer", one).alias("per_customer"))
