"""Sales reports over the star schema and the silver sales lines.

Every report is a declarative DataFrame plan: grouped aggregations (partial aggregation
map-side), equi-joins against the dimensions, and windows partitioned by the report's own grouping. Each job
takes ``(spark, source_dir)``; ``*_SQL`` constants state the same result in SQL over the
raw tables, using the silver and gold tables as common table expressions.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions.cleanse import month_start
from strata.operators.joins import left_join
from strata.operators.ranking import count_strictly_below, running_by_key
from strata.operators.rows import versions_valid_on
from strata.plans import gold
from strata.plans.model import Warehouse


def _sum(c: str) -> F.Column:
    return F.sum(F.col(c)).cast("bigint")


def _sum0(c: str) -> F.Column:
    return F.coalesce(F.sum(F.col(c)), F.lit(0)).cast("bigint")


def _weighted(c: str) -> F.Column:
    """The sum over the fact, from lines that stand for ``copies`` of its rows each."""
    return F.sum(F.col(c) * F.col("copies")).cast("bigint")


def fact_with_customers(w: Warehouse, *product_columns: str) -> DataFrame:
    """Fact lines joined again with every customer-dimension row of their customer id
    (country, gender, birthdate, names), as a report query over the two gold tables
    would; lines without a match keep NULL attributes."""
    fact = w.fact_lines(*product_columns)
    attrs = w.dim_customer_rows.select(F.col("customer_id").alias("_dim_cid"), "country",
                                       "gender", "birthdate")
    return left_join(fact, attrs, fact["customer_id"] == attrs["_dim_cid"])


# --- Calendar and category reports ---------------------------------------------------

def monthly_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    fact = Warehouse(spark, source_dir).weighted_fact().where(F.col("order_date").isNotNull())
    return (fact.groupBy(month_start("order_date").alias("month"))
                .agg(_weighted("sales_amount").alias("revenue"), _weighted("sales_quantity").alias("units"),
                     F.countDistinct("order_number").alias("orders"),
                     F.countDistinct("customer_id").alias("customers"),
                     F.sum("copies").alias("lines")))


def category_yearly_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    fact = (Warehouse(spark, source_dir).fact_lines("category", "sub-category")
            .where(F.col("order_date").isNotNull()))
    return (fact.groupBy(F.year("order_date").alias("year"), "category",
                         F.col("`sub-category`").alias("subcategory"))
                .agg(_sum("sales_amount").alias("revenue"), _sum("sales_quantity").alias("units"),
                     F.count(F.lit(1)).alias("lines")))


def country_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    rows = fact_with_customers(Warehouse(spark, source_dir))
    return (rows.groupBy("country")
                .agg(_sum("sales_amount").alias("revenue"),
                     F.countDistinct("order_number").alias("orders"),
                     F.countDistinct("customer_id").alias("customers")))


def lifetime(fact: DataFrame) -> DataFrame:
    """Per customer id of the weighted fact: first and last order, orders, units, revenue."""
    agg = (fact.where(F.col("customer_id").isNotNull()).groupBy("customer_id")
               .agg(F.min("order_date").alias("first_order"), F.max("order_date").alias("last_order"),
                    F.countDistinct("order_number").alias("orders"),
                    _weighted("sales_quantity").alias("units"), _weighted("sales_amount").alias("revenue")))
    return agg.withColumn(
        "avg_order_value",
        F.when(F.col("orders") > 0, F.col("revenue").cast("double") / F.col("orders")))


def customer_lifetime(spark: SparkSession, source_dir: str) -> DataFrame:
    return lifetime(Warehouse(spark, source_dir).weighted_fact())


def top_products_per_category(spark: SparkSession, source_dir: str, top: int = 10) -> DataFrame:
    fact = (Warehouse(spark, source_dir).fact_sales("product_number", "category")
            .where(F.col("product_key").isNotNull()))
    per_product = (fact.groupBy("product_key", "product_number", "category")
                       .agg(_sum0("sales_amount").alias("revenue")))
    w = Window.partitionBy("category").orderBy(F.col("revenue").desc())
    ranked = per_product.withColumn("rank", F.rank().over(w).cast("int"))
    return (ranked.where(F.col("rank") <= top)
                  .select("category", "product_key", "product_number", "revenue", "rank"))


def top_customers(spark: SparkSession, source_dir: str, top: int = 100) -> DataFrame:
    w = Warehouse(spark, source_dir)
    fact = w.weighted_fact().where(F.col("customer_id").isNotNull())
    per_customer = (fact.groupBy("customer_id")
                        .agg(F.coalesce(_weighted("sales_amount"), F.lit(0).cast("bigint")).alias("revenue"),
                             F.countDistinct("order_number").alias("orders")))
    ranked = per_customer.withColumn(
        "rank", F.rank().over(Window.orderBy(F.col("revenue").desc())).cast("int"))
    best = ranked.where(F.col("rank") <= top)
    # The dimension row that would get the smallest surrogate key of the id: the key
    # order after customer_id, as a struct (NULL fields first).
    key_order = F.struct(*[F.col(c) for c in gold.DIM_CUSTOMERS_COLUMNS[2:]])
    names = (w.dim_customer_rows.where(F.col("customer_id").isNotNull())
             .groupBy(F.col("customer_id").alias("_cid"))
             .agg(F.min_by(F.struct("first_name", "last_name", "country"), key_order)
                  .alias("_n")))
    out = best.join(names, best["customer_id"] == names["_cid"], "left")
    return out.select("customer_id", "revenue", "orders", "rank",
                      F.col("_n.first_name").alias("first_name"),
                      F.col("_n.last_name").alias("last_name"),
                      F.col("_n.country").alias("country"))


# --- Order-level reports over silver sales -------------------------------------------

def orders_of(sales: DataFrame) -> DataFrame:
    """Sales lines rolled up to order numbers (exact text; NULL one group)."""
    return (sales.groupBy(F.col("sls_ord_num").alias("order_number"))
                 .agg(F.min("sls_cust_id").alias("customer_id"),
                      F.min("sls_order_dt").alias("order_date"),
                      F.max("sls_ship_dt").alias("ship_date"),
                      F.count(F.lit(1)).alias("lines"),
                      _sum("sls_quantity").alias("units"),
                      _sum("sls_sales").alias("total")))


def order_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    return orders_of(Warehouse(spark, source_dir).sales)


def shipping_lag_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    sales = Warehouse(spark, source_dir).sales.where(
        F.col("sls_order_dt").isNotNull() & F.col("sls_ship_dt").isNotNull())
    lag = F.datediff("sls_ship_dt", "sls_order_dt")
    return (sales.select(month_start("sls_order_dt").alias("month"), lag.alias("lag"))
                 .groupBy("month")
                 .agg(F.count(F.lit(1)).alias("lines"), F.avg("lag").alias("avg_lag"),
                      F.max("lag").cast("int").alias("max_lag"),
                      F.avg((F.col("lag") > 7).cast("double")).alias("late_share"),
                      F.count_if(F.col("lag") < 0).alias("negative")))


def sales_with_product_version(spark: SparkSession, source_dir: str) -> DataFrame:
    w = Warehouse(spark, source_dir)
    sales = w.sales.select("sls_ord_num", "sls_prd_key", "sls_order_dt", "sls_sales")
    versions = w.products.select("prd_key", "prd_id", "prd_cost", "prd_start_dt", "prd_end_dt")
    out = versions_valid_on(sales, versions, "sls_prd_key", "sls_order_dt", "prd_key",
                            "prd_start_dt", "prd_end_dt",
                            [F.col("prd_start_dt").desc(), F.col("prd_id").desc()])
    return out.select("sls_ord_num", "sls_prd_key", "sls_order_dt", "sls_sales", "prd_id",
                      "prd_cost", "prd_start_dt", "prd_end_dt")


def cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    sales = Warehouse(spark, source_dir).sales.where(
        F.col("sls_cust_id").isNotNull() & F.col("sls_order_dt").isNotNull())
    active = sales.select(F.col("sls_cust_id").alias("c"),
                          month_start("sls_order_dt").alias("m")).distinct()
    first = active.groupBy("c").agg(F.min("m").alias("cohort"))
    sizes = first.groupBy("cohort").agg(F.count(F.lit(1)).alias("cohort_size"))
    months = (F.year("m") - F.year("cohort")) * 12 + F.month("m") - F.month("cohort")
    counts = (active.join(first, "c").groupBy("cohort", months.cast("int").alias("months_since"))
                    .agg(F.count(F.lit(1)).alias("active")))
    return (counts.join(sizes, "cohort")
                  .select("cohort", "months_since", "cohort_size", "active",
                          (F.col("active") / F.col("cohort_size")).alias("retention")))


def repeat_purchase_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    sales = Warehouse(spark, source_dir).sales.where(
        F.col("sls_cust_id").isNotNull() & F.col("sls_ord_num").isNotNull()
        & F.col("sls_order_dt").isNotNull())
    order_year = sales.groupBy("sls_ord_num").agg(F.year(F.min("sls_order_dt")).alias("year"))
    per_customer = (sales.select("sls_ord_num", "sls_cust_id").distinct()
                         .join(order_year, "sls_ord_num")
                         .groupBy("year", "sls_cust_id").agg(F.count(F.lit(1)).alias("orders")))
    return (per_customer.groupBy("year")
                        .agg(F.count(F.lit(1)).alias("customers"),
                             F.count_if(F.col("orders") >= 2).alias("repeaters"))
                        .withColumn("rate", F.col("repeaters") / F.col("customers")))


def rfm_segments(spark: SparkSession, source_dir: str,
                 as_of: dt.date = dt.date(2026, 7, 1)) -> DataFrame:
    sales = Warehouse(spark, source_dir).sales.where(
        F.col("sls_cust_id").isNotNull() & (F.col("sls_order_dt") <= F.lit(as_of)))
    per = (sales.groupBy(F.col("sls_cust_id").alias("customer_id"))
                .agg(F.datediff(F.lit(as_of), F.max("sls_order_dt")).alias("recency_days"),
                     F.countDistinct("sls_ord_num").alias("frequency"),
                     _sum0("sls_sales").alias("monetary")))
    n = per.count()
    scored = count_strictly_below(per, "recency_days", "_r_worse", descending=True)
    scored = count_strictly_below(scored, "frequency", "_f_worse")
    scored = count_strictly_below(scored, "monetary", "_m_worse")

    def score(c: str) -> F.Column:
        return (F.lit(1) + F.floor(F.lit(5) * F.col(c) / F.lit(max(n, 1)))).cast("int")

    return (scored.select("customer_id", "recency_days", "frequency", "monetary",
                          score("_r_worse").alias("r_score"), score("_f_worse").alias("f_score"),
                          score("_m_worse").alias("m_score"))
                  .withColumn("segment", F.concat(F.col("r_score").cast("string"),
                                                  F.col("f_score").cast("string"),
                                                  F.col("m_score").cast("string"))))


def category_yoy_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    fact = (Warehouse(spark, source_dir).fact_lines("category")
            .where(F.col("order_date").isNotNull()))
    yearly = fact.groupBy(F.year("order_date").alias("year"), "category").agg(
        _sum("sales_amount").alias("revenue"))
    prev = yearly.select((F.col("year") + 1).alias("_y"), F.col("category").alias("_c"),
                         F.col("revenue").alias("prev_revenue"))
    j = yearly.join(prev, (yearly["year"] == prev["_y"])
                    & yearly["category"].eqNullSafe(prev["_c"]), "left")
    growth = F.when(F.col("prev_revenue") != 0,
                    (F.col("revenue") - F.col("prev_revenue")) / F.col("prev_revenue"))
    return j.select("year", "category", "revenue", "prev_revenue", growth.alias("growth"))


def customer_running_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per customer, in order-date sequence: order number, running total, days since
    the previous order. A customer with a large share of all orders is spread over
    several tasks by the segmented running-total operator."""
    orders = orders_of(Warehouse(spark, source_dir).sales).where(
        F.col("customer_id").isNotNull() & F.col("order_date").isNotNull()).select(
        "customer_id", "order_number", "order_date", "total")
    seq = running_by_key(orders, "customer_id",
                         [F.col("order_date").asc(), F.col("order_number").asc_nulls_last()],
                         "total", "order_date", "order_seq", "cumulative_total", "_prev")
    return seq.select("customer_id", "order_number", "order_date", "order_seq", "total",
                      "cumulative_total",
                      F.datediff("order_date", "_prev").alias("days_since_previous"))


def age_band(age: F.Column) -> F.Column:
    return (F.when(age < 20, "<20").when(age < 30, "20-29").when(age < 40, "30-39")
             .when(age < 50, "40-49").when(age < 60, "50-59").otherwise("60+"))


def completed_years(born: F.Column, on: F.Column) -> F.Column:
    """Whole years completed between two dates."""
    before_birthday = ((F.month(on) < F.month(born))
                       | ((F.month(on) == F.month(born)) & (F.dayofmonth(on) < F.dayofmonth(born))))
    return F.year(on) - F.year(born) - before_birthday.cast("int")


def age_band_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    rows = fact_with_customers(Warehouse(spark, source_dir))
    unmatched = F.col("_dim_cid").isNull()
    known = ~unmatched & F.col("birthdate").isNotNull() & F.col("order_date").isNotNull()
    band = F.when(known, age_band(completed_years(F.col("birthdate"), F.col("order_date")))
                  ).otherwise(F.lit("unknown"))
    gender = F.when(unmatched, F.lit("N/A")).otherwise(F.col("gender"))
    return (rows.groupBy(band.alias("age_band"), gender.alias("gender"))
                .agg(_sum0("sales_amount").alias("revenue"),
                     F.countDistinct("customer_id").alias("customers"),
                     F.count(F.lit(1)).alias("lines")))


def sales_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    rows = fact_with_customers(Warehouse(spark, source_dir), "category")
    g = rows.cube("country", "category").agg(
        F.grouping_id().alias("_g"), _sum0("sales_amount").alias("revenue"),
        F.count(F.lit(1)).alias("lines"))
    level = (F.when(F.col("_g") == 0, "country_category").when(F.col("_g") == 1, "country")
              .when(F.col("_g") == 2, "category").otherwise("all"))
    return g.select(level.alias("level"), "country", "category", "revenue", "lines")


def product_cost_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    versions = (Warehouse(spark, source_dir).products.drop("dwh_create_date", "prd_end_dt").distinct()
                .where(F.col("prd_start_dt").isNotNull()))
    w = Window.partitionBy("cat_id", "prd_key").orderBy("prd_start_dt", "prd_id")
    prev = versions.withColumn("prev_cost", F.lag("prd_cost").over(w)).withColumn(
        "_has_prev", F.row_number().over(w) > 1)
    change = F.col("prd_cost") - F.col("prev_cost")
    return (prev.where(F.col("_has_prev"))
                .select("cat_id", "prd_key", "prd_id", "prd_start_dt", "prd_cost", "prev_cost",
                        change.alias("change"),
                        F.when(F.col("prev_cost") != 0, change / F.col("prev_cost"))
                         .alias("change_pct")))


def customer_360(spark: SparkSession, source_dir: str) -> DataFrame:
    w = Warehouse(spark, source_dir)
    fact = w.fact_lines("category")
    life = lifetime(fact.withColumn("copies", F.lit(1))).select(
        F.col("customer_id").alias("_lc"), "first_order", "last_order", "orders", "revenue")
    by_cat = (fact.where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull()
                         & F.col("category").isNotNull())
                  .groupBy("customer_id", "category").agg(_sum("sales_amount").alias("rev")))
    ranked = by_cat.withColumn("_r", F.row_number().over(
        Window.partitionBy("customer_id").orderBy(F.col("rev").desc_nulls_last(),
                                                  F.col("category").asc())))
    top = ranked.where(F.col("_r") == 1).select(F.col("customer_id").alias("_tc"),
                                                F.col("category").alias("top_category"))
    dim = w.dim_customer_rows.where(F.col("customer_id").isNotNull())
    out = dim.join(life, dim["customer_id"] == life["_lc"], "left").join(
        top, dim["customer_id"] == top["_tc"], "left")
    bought = F.coalesce(F.col("orders"), F.lit(0)) > 0
    return out.select(
        "customer_id", "first_name", "last_name", "country", "gender", "birthdate",
        F.when(bought, F.col("first_order")).alias("first_order"),
        F.when(bought, F.col("last_order")).alias("last_order"),
        F.coalesce(F.col("orders"), F.lit(0)).cast("bigint").alias("orders"),
        F.when(bought, F.coalesce(F.col("revenue"), F.lit(0))).otherwise(0).cast("bigint")
         .alias("revenue"), "top_category")


def daily_revenue(sales: DataFrame) -> DataFrame:
    return (sales.where(F.col("sls_order_dt").isNotNull())
                 .groupBy(F.col("sls_order_dt").alias("order_day"))
                 .agg(_sum0("sls_sales").alias("revenue"), F.count(F.lit(1)).alias("lines")))


def daily_revenue_anomalies(spark: SparkSession, source_dir: str, window_days: int = 28,
                            threshold: float = 3.0) -> DataFrame:
    """Days whose revenue lies more than ``threshold`` population standard deviations from
    the mean of the ``window_days`` preceding calendar days (days without lines count 0).

    The calendar has one row per day between the first and last order day, so the one
    ordered window over it is bounded by the date range, not by the number of lines.
    """
    daily = daily_revenue(Warehouse(spark, source_dir).sales)
    span = daily.agg(F.min("order_day").alias("a"), F.max("order_day").alias("b"))
    calendar = span.select(F.explode(F.sequence("a", "b")).alias("order_day"))
    full = calendar.join(daily, "order_day", "left").select(
        "order_day", F.coalesce(F.col("revenue"), F.lit(0)).cast("bigint").alias("revenue"))
    w = Window.orderBy("order_day").rowsBetween(-window_days, -1)
    stats = full.select("order_day", "revenue",
                        F.count(F.lit(1)).over(w).alias("_n"),
                        F.avg("revenue").over(w).alias("mean"),
                        F.stddev_pop("revenue").over(w).alias("sd"))
    z = F.when(F.col("sd") != 0, (F.col("revenue") - F.col("mean")) / F.col("sd"))
    return (stats.where(F.col("_n") == window_days).withColumn("z", z)
                 .where(F.abs(F.col("z")) > threshold)
                 .select("order_day", "revenue", "mean", "sd", "z"))


# --- The same reports in SQL ---------------------------------------------------------

FACT_WITH_PRODUCTS = """
fp AS (SELECT f.*, p.product_number, p.category, p."sub-category" AS subcategory
       FROM fact_sales f LEFT JOIN dim_products p ON f.product_key = p.product_key)"""

MONTHLY_SALES_SQL = ("""
SELECT CAST(date_trunc('month', order_date) AS DATE) AS month,
       CAST(sum(sales_amount) AS BIGINT) AS revenue, CAST(sum(sales_quantity) AS BIGINT) AS units,
       count(DISTINCT order_number) AS orders, count(DISTINCT customer_id) AS customers,
       count(*) AS lines
FROM fact_sales WHERE order_date IS NOT NULL GROUP BY 1""")

CATEGORY_YEARLY_SALES_SQL = (f"""WITH {FACT_WITH_PRODUCTS}
SELECT CAST(year(order_date) AS INTEGER) AS year, category, subcategory,
       CAST(sum(sales_amount) AS BIGINT) AS revenue, CAST(sum(sales_quantity) AS BIGINT) AS units,
       count(*) AS lines
FROM fp WHERE order_date IS NOT NULL GROUP BY ALL""")

COUNTRY_SALES_SQL = ("""
SELECT c.country, CAST(sum(f.sales_amount) AS BIGINT) AS revenue,
       count(DISTINCT f.order_number) AS orders, count(DISTINCT f.customer_id) AS customers
FROM fact_sales f LEFT JOIN dim_customers c ON f.customer_id = c.customer_id
GROUP BY c.country""")

CUSTOMER_LIFETIME_SQL = ("""
SELECT customer_id, min(order_date) AS first_order, max(order_date) AS last_order,
       count(DISTINCT order_number) AS orders, CAST(sum(sales_quantity) AS BIGINT) AS units,
       CAST(sum(sales_amount) AS BIGINT) AS revenue,
       CASE WHEN count(DISTINCT order_number) > 0
            THEN CAST(sum(sales_amount) AS DOUBLE) / count(DISTINCT order_number) END
         AS avg_order_value
FROM fact_sales WHERE customer_id IS NOT NULL GROUP BY customer_id""")

TOP_PRODUCTS_PER_CATEGORY_SQL = (f"""WITH {FACT_WITH_PRODUCTS},
pp AS (SELECT product_key, product_number, category,
              CAST(coalesce(sum(sales_amount), 0) AS BIGINT) AS revenue
       FROM fp WHERE product_key IS NOT NULL GROUP BY ALL),
rk AS (SELECT *, CAST(rank() OVER (PARTITION BY category ORDER BY revenue DESC) AS INTEGER)
              AS rank FROM pp)
SELECT category, product_key, product_number, revenue, rank FROM rk WHERE rank <= 10""")

TOP_CUSTOMERS_SQL = ("""WITH pc AS (SELECT customer_id, CAST(coalesce(sum(sales_amount), 0) AS BIGINT) AS revenue,
                count(DISTINCT order_number) AS orders
         FROM fact_sales WHERE customer_id IS NOT NULL GROUP BY customer_id),
rk AS (SELECT *, CAST(rank() OVER (ORDER BY revenue DESC) AS INTEGER) AS rank FROM pc),
nm AS (SELECT customer_id, first_name, last_name, country FROM (
         SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY customer_key) AS rn
         FROM dim_customers WHERE customer_id IS NOT NULL) t WHERE rn = 1)
SELECT rk.customer_id, revenue, orders, rank, nm.first_name, nm.last_name, nm.country
FROM rk LEFT JOIN nm ON rk.customer_id = nm.customer_id WHERE rank <= 100""")

ORDER_TOTALS_SQL = ("""
SELECT sls_ord_num AS order_number, min(sls_cust_id) AS customer_id,
       min(sls_order_dt) AS order_date, max(sls_ship_dt) AS ship_date, count(*) AS lines,
       CAST(sum(sls_quantity) AS BIGINT) AS units, CAST(sum(sls_sales) AS BIGINT) AS total
FROM s_sales GROUP BY sls_ord_num""")

SHIPPING_LAG_MONTHLY_SQL = ("""
SELECT CAST(date_trunc('month', sls_order_dt) AS DATE) AS month, count(*) AS lines,
       avg(sls_ship_dt - sls_order_dt) AS avg_lag,
       CAST(max(sls_ship_dt - sls_order_dt) AS INTEGER) AS max_lag,
       avg(CASE WHEN sls_ship_dt - sls_order_dt > 7 THEN 1.0 ELSE 0.0 END) AS late_share,
       count_if(sls_ship_dt - sls_order_dt < 0) AS negative
FROM s_sales WHERE sls_order_dt IS NOT NULL AND sls_ship_dt IS NOT NULL GROUP BY 1""")

SALES_WITH_PRODUCT_VERSION_SQL = ("""WITH pairs AS (SELECT DISTINCT sls_prd_key AS k, sls_order_dt AS d FROM s_sales
            WHERE sls_prd_key IS NOT NULL AND sls_order_dt IS NOT NULL),
m AS (SELECT k, d, prd_id, prd_cost, prd_start_dt, prd_end_dt,
             row_number() OVER (PARTITION BY k, d ORDER BY prd_start_dt DESC, prd_id DESC) AS rn
      FROM pairs JOIN s_products p ON p.prd_key = k AND p.prd_start_dt <= d
           AND (p.prd_end_dt IS NULL OR p.prd_end_dt >= d))
SELECT s.sls_ord_num, s.sls_prd_key, s.sls_order_dt, s.sls_sales, m.prd_id, m.prd_cost,
       m.prd_start_dt, m.prd_end_dt
FROM s_sales s LEFT JOIN m ON m.k = s.sls_prd_key AND m.d = s.sls_order_dt AND m.rn = 1""")

COHORT_RETENTION_SQL = ("""WITH act AS (SELECT DISTINCT sls_cust_id AS c, CAST(date_trunc('month', sls_order_dt) AS DATE) AS m
          FROM s_sales WHERE sls_cust_id IS NOT NULL AND sls_order_dt IS NOT NULL),
fst AS (SELECT c, min(m) AS cohort FROM act GROUP BY c),
sz AS (SELECT cohort, count(*) AS cohort_size FROM fst GROUP BY cohort),
cnt AS (SELECT cohort, CAST((year(m) - year(cohort)) * 12 + month(m) - month(cohort) AS INTEGER)
               AS months_since, count(*) AS active
        FROM act JOIN fst USING (c) GROUP BY ALL)
SELECT cohort, months_since, cohort_size, active, active / cohort_size AS retention
FROM cnt JOIN sz USING (cohort)""")

REPEAT_PURCHASE_RATE_SQL = ("""WITH s AS (SELECT * FROM s_sales WHERE sls_cust_id IS NOT NULL AND sls_ord_num IS NOT NULL
        AND sls_order_dt IS NOT NULL),
oy AS (SELECT sls_ord_num, CAST(year(min(sls_order_dt)) AS INTEGER) AS year FROM s GROUP BY 1),
pc AS (SELECT year, sls_cust_id, count(*) AS orders
       FROM (SELECT DISTINCT sls_ord_num, sls_cust_id FROM s) d JOIN oy USING (sls_ord_num)
       GROUP BY ALL)
SELECT year, count(*) AS customers, count_if(orders >= 2) AS repeaters,
       count_if(orders >= 2) / count(*) AS rate
FROM pc GROUP BY year""")

RFM_SEGMENTS_SQL = ("""WITH per AS (SELECT sls_cust_id AS customer_id,
                 CAST(DATE '2026-07-01' - max(sls_order_dt) AS INTEGER) AS recency_days,
                 count(DISTINCT sls_ord_num) AS frequency,
                 CAST(coalesce(sum(sls_sales), 0) AS BIGINT) AS monetary
          FROM s_sales WHERE sls_cust_id IS NOT NULL AND sls_order_dt <= DATE '2026-07-01'
          GROUP BY 1),
n AS (SELECT count(*) AS n FROM per),
sc AS (SELECT per.*,
         CAST(1 + floor(5 * (rank() OVER (ORDER BY recency_days DESC) - 1) / n.n) AS INTEGER) AS r_score,
         CAST(1 + floor(5 * (rank() OVER (ORDER BY frequency ASC) - 1) / n.n) AS INTEGER) AS f_score,
         CAST(1 + floor(5 * (rank() OVER (ORDER BY monetary ASC) - 1) / n.n) AS INTEGER) AS m_score
       FROM per, n)
SELECT *, CAST(r_score AS VARCHAR) || CAST(f_score AS VARCHAR) || CAST(m_score AS VARCHAR)
          AS segment FROM sc""")

CATEGORY_YOY_GROWTH_SQL = (f"""WITH {FACT_WITH_PRODUCTS},
y AS (SELECT CAST(year(order_date) AS INTEGER) AS year, category,
             CAST(sum(sales_amount) AS BIGINT) AS revenue
      FROM fp WHERE order_date IS NOT NULL GROUP BY ALL)
SELECT a.year, a.category, a.revenue, b.revenue AS prev_revenue,
       CASE WHEN b.revenue <> 0 THEN (a.revenue - b.revenue) / b.revenue END AS growth
FROM y a LEFT JOIN y b ON b.year = a.year - 1 AND b.category IS NOT DISTINCT FROM a.category""")

CUSTOMER_RUNNING_REVENUE_SQL = ("""WITH o AS (SELECT sls_ord_num AS order_number, min(sls_cust_id) AS customer_id,
               min(sls_order_dt) AS order_date, CAST(sum(sls_sales) AS BIGINT) AS total
        FROM s_sales GROUP BY sls_ord_num)
SELECT customer_id, order_number, order_date,
       CAST(row_number() OVER w AS INTEGER) AS order_seq, total,
       CAST(sum(coalesce(total, 0)) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
            AS BIGINT) AS cumulative_total,
       CAST(order_date - lag(order_date) OVER w AS INTEGER) AS days_since_previous
FROM o WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
WINDOW w AS (PARTITION BY customer_id ORDER BY order_date, order_number NULLS LAST)""")

AGE_BAND_SALES_SQL = ("""WITH j AS (SELECT f.*, c.customer_id AS dim_cid, c.birthdate, c.gender
        FROM fact_sales f LEFT JOIN dim_customers c ON f.customer_id = c.customer_id),
a AS (SELECT *, year(order_date) - year(birthdate)
                - CASE WHEN month(order_date) < month(birthdate)
                         OR (month(order_date) = month(birthdate)
                             AND day(order_date) < day(birthdate)) THEN 1 ELSE 0 END AS age
      FROM j)
SELECT CASE WHEN dim_cid IS NULL OR birthdate IS NULL OR order_date IS NULL THEN 'unknown'
            WHEN age < 20 THEN '<20' WHEN age < 30 THEN '20-29' WHEN age < 40 THEN '30-39'
            WHEN age < 50 THEN '40-49' WHEN age < 60 THEN '50-59' ELSE '60+' END AS age_band,
       CASE WHEN dim_cid IS NULL THEN 'N/A' ELSE gender END AS gender,
       CAST(coalesce(sum(sales_amount), 0) AS BIGINT) AS revenue,
       count(DISTINCT customer_id) AS customers, count(*) AS lines
FROM a GROUP BY ALL""")

SALES_ROLLUP_SQL = (f"""WITH {FACT_WITH_PRODUCTS},
j AS (SELECT fp.*, c.country FROM fp LEFT JOIN dim_customers c ON fp.customer_id = c.customer_id)
SELECT CASE grouping(country, category) WHEN 0 THEN 'country_category' WHEN 1 THEN 'country'
            WHEN 2 THEN 'category' ELSE 'all' END AS level,
       country, category, CAST(coalesce(sum(sales_amount), 0) AS BIGINT) AS revenue,
       count(*) AS lines
FROM j GROUP BY CUBE (country, category)""")

PRODUCT_COST_CHANGES_SQL = ("""WITH v AS (SELECT DISTINCT * EXCLUDE (prd_end_dt) FROM s_products WHERE prd_start_dt IS NOT NULL),
l AS (SELECT *, lag(prd_cost) OVER w AS prev_cost, row_number() OVER w AS rn
      FROM v WINDOW w AS (PARTITION BY cat_id, prd_key ORDER BY prd_start_dt, prd_id))
SELECT cat_id, prd_key, prd_id, prd_start_dt, prd_cost, prev_cost,
       prd_cost - prev_cost AS change,
       CASE WHEN prev_cost <> 0 THEN (prd_cost - prev_cost) / prev_cost END AS change_pct
FROM l WHERE rn > 1""")

CUSTOMER_360_SQL = (f"""WITH {FACT_WITH_PRODUCTS},
life AS (SELECT customer_id, min(order_date) AS first_order, max(order_date) AS last_order,
                count(DISTINCT order_number) AS orders, sum(sales_amount) AS revenue
         FROM fact_sales WHERE customer_id IS NOT NULL GROUP BY 1),
bc AS (SELECT customer_id, category, sum(sales_amount) AS rev FROM fp
       WHERE customer_id IS NOT NULL AND order_date IS NOT NULL AND category IS NOT NULL
       GROUP BY ALL),
tc AS (SELECT customer_id, category AS top_category FROM (
         SELECT *, row_number() OVER (PARTITION BY customer_id
                                      ORDER BY rev DESC NULLS LAST, category) AS r FROM bc) t
       WHERE r = 1)
SELECT d.customer_id, d.first_name, d.last_name, d.country, d.gender, d.birthdate,
       CASE WHEN coalesce(l.orders, 0) > 0 THEN l.first_order END AS first_order,
       CASE WHEN coalesce(l.orders, 0) > 0 THEN l.last_order END AS last_order,
       CAST(coalesce(l.orders, 0) AS BIGINT) AS orders,
       CAST(CASE WHEN coalesce(l.orders, 0) > 0 THEN coalesce(l.revenue, 0) ELSE 0 END AS BIGINT)
         AS revenue, tc.top_category
FROM dim_customers d LEFT JOIN life l ON d.customer_id = l.customer_id
LEFT JOIN tc ON d.customer_id = tc.customer_id
WHERE d.customer_id IS NOT NULL""")

DAILY_REVENUE_ANOMALIES_SQL = ("""WITH dr AS (SELECT sls_order_dt AS order_day, coalesce(sum(sls_sales), 0) AS revenue
         FROM s_sales WHERE sls_order_dt IS NOT NULL GROUP BY 1),
cal AS (SELECT CAST(unnest(generate_series(min(order_day), max(order_day), INTERVAL 1 DAY))
                    AS DATE) AS order_day FROM dr),
f AS (SELECT cal.order_day, CAST(coalesce(dr.revenue, 0) AS BIGINT) AS revenue
      FROM cal LEFT JOIN dr USING (order_day)),
s AS (SELECT *, count(*) OVER w AS n, avg(revenue) OVER w AS mean,
             stddev_pop(revenue) OVER w AS sd
      FROM f WINDOW w AS (ORDER BY order_day ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING)),
z AS (SELECT order_day, revenue, mean, sd,
             CASE WHEN sd <> 0 THEN (revenue - mean) / sd END AS z FROM s WHERE n = 28)
SELECT * FROM z WHERE abs(z) > 3""")
