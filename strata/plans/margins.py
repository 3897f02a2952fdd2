"""Reports that account for amounts: gross margins, how raw sales become those of the fact, what drives a
category's revenue, and how monthly revenue grew with later deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions.cleanse import month_start, parse_int_date, repaired_sales
from strata.operators.rows import latest_version
from strata.plans import gold
from strata.plans.model import Warehouse
from strata.sources.tables import read_table


def product_margin(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue, cost and gross margin per product, at the product cost of each order date.

    Lines are summed by product and day first, so even a product on most lines has one row a day to be
    matched with its versions. Lines without a version, amount or quantity are only counted.
    """
    w = Warehouse(spark, source_dir)
    complete = F.col("sls_sales").isNotNull() & F.col("sls_quantity").isNotNull()
    zero = F.lit(0).cast("bigint")

    def total(value: F.Column, condition: F.Column) -> F.Column:
        return F.coalesce(F.sum(F.when(condition, value)), zero).cast("bigint")

    days = w.sales.groupBy("sls_prd_key", "sls_order_dt").agg(
        total(F.col("sls_sales"), complete).alias("revenue"), total(F.col("sls_quantity"), complete).alias("units"),
        F.count_if(complete).alias("complete"), F.count(F.lit(1)).alias("lines"))
    matched = latest_version(days, w.products.select("prd_key", "prd_start_dt", "prd_id", "prd_cost"), "sls_prd_key",
                             "sls_order_dt", "prd_key", "prd_start_dt",
                             [F.col("prd_id").desc_nulls_last(), F.col("prd_cost").desc_nulls_last()])
    costed = F.col("version").isNotNull()
    sums = matched.groupBy(F.col("sls_prd_key").alias("product_number")).agg(
        total(F.col("revenue"), costed).alias("revenue"),
        total(F.col("units") * F.col("version.prd_cost"), costed).alias("cost"),
        total(F.col("complete"), costed).alias("costed_lines"), F.sum("lines").alias("lines"))
    margin = F.col("revenue") - F.col("cost")
    return sums.select("product_number", "revenue", "cost", margin.alias("margin"),
                       F.when(F.col("revenue") != 0, margin / F.col("revenue")).alias("margin_share"),
                       "costed_lines", (F.col("lines") - F.col("costed_lines")).alias("uncosted_lines"))


def sales_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """How the lines and revenue of the raw extract become those of the sales fact, step by step.

    Steps 1 to 4 come from each line once, weighted by the dimension rows it meets. Step 5 counts the
    fact itself, so that the steps add up to it only if nothing was lost.
    """
    w = Warehouse(spark, source_dir)
    raw = w.raw("crm_sales_details").select(F.col("sls_sales").alias("raw_amount"), F.lit(1).alias("raw_lines"))
    lines = gold.weighted_lines(w.sales, w.dim_product_rows, w.dim_customer_rows).select(
        F.col("sls_sales").alias("amount"), "per_product", "per_customer")

    def total(value: F.Column) -> F.Column:
        return F.coalesce(F.sum(value), F.lit(0)).cast("bigint")

    one = F.when(F.col("per_product").isNotNull(), 1)
    product, customer = F.col("per_product") - 1, F.col("per_product") * (F.col("per_customer") - 1)
    sums = lines.unionByName(raw, allowMissingColumns=True).agg(
        total(F.col("raw_lines")).alias("l1"), total(F.col("raw_amount")).alias("a1"),
        total(one).alias("l2"), total(F.col("amount")).alias("a2"),
        total(product).alias("l3"), total(F.col("amount") * product).alias("a3"),
        total(customer).alias("l4"), total(F.col("amount") * customer).alias("a4"))

    def step(number: int, name: str, count: F.Column, amount: F.Column) -> F.Column:
        return F.struct(F.lit(number).alias("step_no"), F.lit(name).alias("step"), count.alias("lines"),
                        amount.alias("amount"))

    steps = sums.select(F.inline(F.array(
        step(1, "source", F.col("l1"), F.col("a1")),
        step(2, "repair", F.col("l2") - F.col("l1"), F.col("a2") - F.col("a1")),
        step(3, "product_matches", F.col("l3"), F.col("a3")),
        step(4, "customer_matches", F.col("l4"), F.col("a4")))))
    fact = w.fact_lines().agg(F.count(F.lit(1)).alias("lines"), total(F.col("sales_amount")).alias("amount"))
    return steps.unionByName(fact.select(F.lit(5).alias("step_no"), F.lit("gold").alias("step"), "lines", "amount"))


def revenue_change_drivers(spark: SparkSession, source_dir: str) -> DataFrame:
    """What changed each category's revenue from the year before: units, prices, or other products.

    A product sold in both years contributes a volume effect (more units at the old price) and a price
    effect (the new price on all units); every other product counts as assortment. The effects add up to the
    change. Each product's year stands once as this year and once as the year before the next, so
    that grouping brings both years together without a join.
    """
    fact = (Warehouse(spark, source_dir).fact_lines("category", "product_number")
            .where(F.col("order_date").isNotNull()))

    def total(value: F.Column) -> F.Column:
        return F.coalesce(F.sum(value), F.lit(0)).cast("bigint")

    yearly = fact.groupBy(F.year("order_date").alias("year"), "category", "product_number").agg(
        total(F.col("sales_amount")).alias("revenue"), total(F.col("sales_quantity")).alias("units"))
    sides = yearly.select("category", "product_number", F.inline(F.array(
        F.struct("year", "revenue", "units", F.lit(None).cast("bigint").alias("prev_revenue"),
                 F.lit(None).cast("bigint").alias("prev_units")),
        F.struct((F.col("year") + 1).alias("year"), F.lit(None).cast("bigint").alias("revenue"),
                 F.lit(None).cast("bigint").alias("units"), F.col("revenue").alias("prev_revenue"),
                 F.col("units").alias("prev_units")))))
    names = ("revenue", "units", "prev_revenue", "prev_units")
    products = sides.groupBy("year", "category", "product_number").agg(*[F.sum(n).alias(n) for n in names])
    comparable = F.coalesce((F.col("units") > 0) & (F.col("prev_units") > 0), F.lit(False))
    price, prev_price = F.try_divide("revenue", "units"), F.try_divide("prev_revenue", "prev_units")
    zero = F.lit(0)

    def effect(value: F.Column) -> F.Column:
        return F.coalesce(F.sum(F.when(comparable, value)), F.lit(0.0))

    change = F.coalesce("revenue", zero) - F.coalesce("prev_revenue", zero)
    return (products.groupBy("year", "category").agg(
        F.sum("prev_revenue").alias("prev_revenue"), F.sum("revenue").alias("revenue"),
        effect((F.col("units") - F.col("prev_units")) * prev_price).alias("volume_effect"),
        effect((price - prev_price) * F.col("units")).alias("price_effect"),
        total(F.when(~comparable, change)).alias("assortment_effect"))
        .where("revenue IS NOT NULL AND prev_revenue IS NOT NULL"))


def revenue_restatements(spark: SparkSession, source_dir: str) -> DataFrame:
    """How each order month's revenue grew with every delivery of shop sales, and its share of the final figure.

    Lines dated after their delivery, or without a date, are left out.
    """
    amount = repaired_sales("sls_sales", "sls_quantity", "sls_price")
    lines = read_table(spark, source_dir, "sales_feed").select(
        "delivered_on", parse_int_date("sls_order_dt").alias("ordered"), amount.alias("amount"))
    added = (lines.where(F.col("ordered") <= F.col("delivered_on"))
             .groupBy(month_start("ordered").alias("order_month"), "delivered_on")
             .agg(F.count(F.lit(1)).alias("lines"),
                  F.coalesce(F.sum("amount"), F.lit(0)).cast("bigint").alias("revenue_added")))
    month = Window.partitionBy("order_month")
    final = F.sum("revenue_added").over(month)
    return (added.withColumn("revenue_to_date", F.sum("revenue_added").over(month.orderBy("delivered_on")))
            .select("order_month", "delivered_on", "lines", "revenue_added", "revenue_to_date",
                    F.datediff("delivered_on", F.last_day("order_month")).alias("days_after_month_end"),
                    F.try_divide(F.col("revenue_to_date"), final).alias("share_of_final")))


PRODUCT_MARGIN_SQL = """
WITH line AS (SELECT row_number() OVER () AS n, * FROM s_sales),
     costed AS (
       SELECT l.n, l.sls_sales AS revenue, l.sls_quantity::BIGINT * p.prd_cost AS cost
       FROM line l JOIN s_products p ON p.prd_key = l.sls_prd_key AND p.prd_start_dt <= l.sls_order_dt
       WHERE l.sls_sales IS NOT NULL AND l.sls_quantity IS NOT NULL
       QUALIFY row_number() OVER (PARTITION BY l.n ORDER BY p.prd_start_dt DESC, p.prd_id DESC NULLS LAST,
                                  p.prd_cost DESC NULLS LAST) = 1)
SELECT sls_prd_key AS product_number, coalesce(sum(revenue), 0)::BIGINT AS revenue, coalesce(sum(cost), 0)::BIGINT AS cost,
       coalesce(sum(revenue) - sum(cost), 0)::BIGINT AS margin,
       CASE WHEN sum(revenue) <> 0 THEN (sum(revenue) - sum(cost)) / sum(revenue)::DOUBLE END AS margin_share,
       count(c.n) AS costed_lines, count(*) - count(c.n) AS uncosted_lines
FROM line l LEFT JOIN costed c ON c.n = l.n GROUP BY ALL"""

SALES_RECONCILIATION_SQL = """
WITH matched AS (SELECT s.sls_sales AS amount FROM s_sales s LEFT JOIN dim_products p ON p.product_number = s.sls_prd_key),
     total AS (SELECT 1 AS step_no, 'source' AS step, count(*) AS lines, coalesce(sum(sls_sales), 0) AS amount FROM crm_sales_details
               UNION ALL SELECT 2, 'repair', count(*), coalesce(sum(sls_sales), 0) FROM s_sales
               UNION ALL SELECT 3, 'product_matches', count(*), coalesce(sum(amount), 0) FROM matched
               UNION ALL SELECT 4, 'customer_matches', count(*), coalesce(sum(sales_amount), 0) FROM fact_sales)
SELECT step_no, step, (lines - lag(lines, 1, 0) OVER (ORDER BY step_no))::BIGINT AS lines,
       (amount - lag(amount, 1, 0) OVER (ORDER BY step_no))::BIGINT AS amount FROM total
UNION ALL SELECT 5, 'gold', lines, amount::BIGINT FROM total WHERE step_no = 4"""

REVENUE_CHANGE_DRIVERS_SQL = """
WITH f AS (SELECT year(s.sls_order_dt) AS y, p.category AS c, p.product_number AS n, sls_sales AS r, sls_quantity AS q
           FROM s_sales s LEFT JOIN dim_products p ON p.product_number = s.sls_prd_key
           LEFT JOIN dim_customers k ON k.customer_id = s.sls_cust_id WHERE s.sls_order_dt IS NOT NULL),
     t AS (SELECT y, c, n, coalesce(sum(r), 0) AS r, coalesce(sum(q), 0) AS q FROM f GROUP BY ALL),
     pair AS (SELECT coalesce(a.y, b.y + 1) AS year, CASE WHEN a.y IS NULL THEN b.c ELSE a.c END AS category,
                     a.r AS r, a.q AS q, b.r AS pr, b.q AS pq, coalesce(a.q > 0 AND b.q > 0, false) AS same
              FROM t a FULL JOIN t b ON a.y = b.y + 1 AND a.c IS NOT DISTINCT FROM b.c AND a.n IS NOT DISTINCT FROM b.n)
SELECT year::INT AS year, category, sum(pr)::BIGINT AS prev_revenue, sum(r)::BIGINT AS revenue,
       coalesce(sum((q - pq) * (pr / pq)) FILTER (same), 0)::DOUBLE AS volume_effect,
       coalesce(sum((r / q - pr / pq) * q) FILTER (same), 0)::DOUBLE AS price_effect,
       coalesce(sum(coalesce(r, 0) - coalesce(pr, 0)) FILTER (NOT same), 0)::BIGINT AS assortment_effect
FROM pair GROUP BY ALL HAVING count(r) > 0 AND count(pr) > 0"""
