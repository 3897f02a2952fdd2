"""The CRM/ERP warehouse model assembled from raw tables in a folder.

``Warehouse`` builds silver DataFrames lazily from the raw tables and the gold star on
top of them, caching nothing implicitly: the dimensions are materialised once by the
dense-key operator and reused by the fact and every report that needs them.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.keys import Numbered
from strata.plans import gold, silver
from strata.sources.tables import read_table


class Warehouse:
    """Silver and gold views of one folder of raw tables.

    ``strict`` applies to the sales dates (fail on impossible 8-digit dates);
    ``as_of`` is the check time for future birthdates (default: the load time).
    """

    def __init__(self, spark: SparkSession, source_dir: str, strict: bool = False,
                 loaded_at: dt.datetime | None = None, as_of: dt.datetime | None = None):
        self.spark = spark
        self.source_dir = source_dir
        self.strict = strict
        self.loaded_at = loaded_at or dt.datetime.now().replace(microsecond=0)
        self.as_of = as_of or self.loaded_at

    def raw(self, table: str) -> DataFrame:
        return read_table(self.spark, self.source_dir, table)

    def silver(self, table: str) -> DataFrame:
        return silver.build(table, self.raw(table), self.loaded_at, self.strict, self.as_of)

    @property
    def customers(self) -> DataFrame:
        return self.silver("crm_cust_info")

    @property
    def products(self) -> DataFrame:
        return self.silver("crm_prd_info")

    @property
    def sales(self) -> DataFrame:
        return self.silver("crm_sales_details")

    @property
    def erp_customers(self) -> DataFrame:
        return self.silver("erp_cust_az12")

    @property
    def locations(self) -> DataFrame:
        return self.silver("erp_loc_a101")

    @property
    def categories(self) -> DataFrame:
        return self.silver("erp_px_cat_g1v2")

    @cached_property
    def dim_customers(self) -> Numbered:
        return gold.dim_customers(self.customers, self.erp_customers, self.locations)

    @cached_property
    def dim_products(self) -> Numbered:
        return gold.dim_products(self.products, self.categories)

    @property
    def dim_customer_rows(self) -> DataFrame:
        return gold.dim_customer_rows(self.customers, self.erp_customers, self.locations)

    @property
    def dim_product_rows(self) -> DataFrame:
        return gold.dim_product_rows(self.products, self.categories)

    def numbered_dimensions(self) -> tuple[Numbered, Numbered]:
        """Both numbered dimensions (customers, products), built at the same time.

        Numbering a dimension is a few Spark jobs (sample, write, count); submitting the
        two from separate driver threads lets their jobs share the cluster instead of
        waiting for each other."""
        with ThreadPoolExecutor(max_workers=2) as pool:
            c = pool.submit(lambda: self.dim_customers)
            p = pool.submit(lambda: self.dim_products)
            return c.result(), p.result()

    def fact_sales(self, *extra_product_columns: str) -> DataFrame:
        customers, products = self.numbered_dimensions()
        return gold.fact_sales(self.sales, products, customers, extra_product_columns)

    def fact_lines(self, *extra_product_columns: str) -> DataFrame:
        """Fact rows without product_key, for reports that never read the keys."""
        return gold.fact_lines(self.sales, self.dim_product_rows, self.dim_customer_rows,
                               extra_product_columns)

    def weighted_fact(self) -> DataFrame:
        """The fact's columns that need no product, each line once, with ``copies``, how often the
        fact holds it."""
        lines = gold.weighted_lines(self.sales, self.dim_product_rows, self.dim_customer_rows)
        return lines.select(F.col("sls_ord_num").alias("order_number"), F.col("sls_cust_id").alias("customer_id"),
                            F.col("sls_order_dt").alias("order_date"), F.col("sls_sales").alias("sales_amount"),
                            F.col("sls_quantity").alias("sales_quantity"),
                            (F.col("per_product") * F.col("per_customer")).alias("copies"))
