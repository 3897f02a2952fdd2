"""Customer history and change tracking: validity ranges, incremental merges, stable
surrogate keys, change capture between refreshes and cross-source key links."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions import cleanse as C
from strata.operators.keys import surrogate_key
from strata.operators.rows import dedupe_latest
from strata.plans import silver
from strata.plans.model import Warehouse
from strata.schemas import STAMP
from strata.sources.publish import current, read_current, write_version
from strata.sources.tables import read_table

CUSTOMER_COLUMNS = ["cst_key", "cst_firstname", "cst_lastname", "cst_marital_status",
                    "cst_gndr", "cst_create_date"]


# --- Slowly changing history ---------------------------------------------------------

def customer_versions(raw: DataFrame) -> DataFrame:
    """Every distinct cleansed version of each customer with a validity range."""
    cleansed = silver.cleanse_customer_columns(raw, F.lit(None)).drop(STAMP)
    rows = cleansed.where(F.col("cst_id").isNotNull() & F.col("cst_create_date").isNotNull())
    order = [F.col(c).desc_nulls_last() for c in
             ("cst_key", "cst_firstname", "cst_lastname", "cst_marital_status", "cst_gndr")]
    one = dedupe_latest(rows, ["cst_id", "cst_create_date"], order)
    w = Window.partitionBy("cst_id").orderBy("cst_create_date")
    valid_to = F.date_sub(F.lead("cst_create_date").over(w), 1)
    return one.select("cst_id", "cst_key", "cst_firstname", "cst_lastname",
                      "cst_marital_status", "cst_gndr",
                      F.col("cst_create_date").alias("valid_from"),
                      valid_to.alias("valid_to")).withColumn(
        "is_current", F.col("valid_to").isNull())


def customer_history_validity(spark: SparkSession, source_dir: str) -> DataFrame:
    return customer_versions(read_table(spark, source_dir, "crm_cust_info"))


# --- Incremental merge of customer records -------------------------------------------

def merge_latest_customers(target: DataFrame, increment_raw: DataFrame,
                           loaded_at: dt.datetime) -> DataFrame:
    """The silver customer table after merging a batch of raw records into it.

    Per cst_id the row kept is the one a full rebuild over all records would keep.
    On a complete tie the existing row stays, so merging the same increment again
    changes nothing, load stamps included.
    """
    incoming = silver.cleanse_customer_columns(increment_raw, C.batch_stamp(loaded_at))
    both = (target.withColumn("_src", F.lit(0))
                  .unionByName(incoming.withColumn("_src", F.lit(1))))
    return silver.latest_customers(both, [F.col("_src").asc()]).drop("_src")


def upsert_customers(spark: SparkSession, root: str, increment_raw: DataFrame,
                     batch_id: str, loaded_at: dt.datetime | None = None) -> DataFrame:
    """Merge raw customer records into the published silver customer table under
    ``root`` and publish the result as its new version (first load: build it)."""
    loaded_at = loaded_at or dt.datetime.now().replace(microsecond=0)
    if current(spark, root, "silver", "crm_cust_info") is None:
        merged = silver.silver_customers(increment_raw, loaded_at)
    else:
        merged = merge_latest_customers(read_current(spark, root, "silver", "crm_cust_info"),
                                        increment_raw, loaded_at)
    write_version(merged, root, "silver", "crm_cust_info", batch_id)
    return read_current(spark, root, "silver", "crm_cust_info")


# --- Stable surrogate keys -----------------------------------------------------------

KEY_MAP = "customer_key_map"


def assign_stable_keys(spark: SparkSession, root: str, ids: DataFrame, refresh: int,
                       batch_id: str) -> DataFrame:
    """Keys for the distinct non-NULL ``customer_id`` values of ``ids``.

    Ids already in the persisted key map keep their key; new ids get the next keys
    after the previous maximum, in ascending id order. The extended map is published
    before it is returned, so a key never changes and never belongs to two ids.
    """
    distinct_ids = ids.select("customer_id").where(F.col("customer_id").isNotNull()).distinct()
    if current(spark, root, "gold", KEY_MAP) is None:
        known = spark.createDataFrame([], "customer_id bigint, customer_key bigint, first_seen int")
        top = 0
    else:
        known = read_current(spark, root, "gold", KEY_MAP)
        top = known.agg(F.max("customer_key")).first()[0] or 0
    new = distinct_ids.join(known.select("customer_id"), "customer_id", "left_anti")
    numbered = surrogate_key(new, [F.col("customer_id").asc()], "_n")
    fresh = numbered.df.select("customer_id", (F.col("_n") + F.lit(top)).alias("customer_key"),
                               F.lit(refresh).alias("first_seen"))
    write_version(known.unionByName(fresh), root, "gold", KEY_MAP, batch_id)
    key_map = read_current(spark, root, "gold", KEY_MAP)
    return key_map.join(distinct_ids, "customer_id", "left_semi")


# --- Change capture ------------------------------------------------------------------

def change_capture(old: DataFrame, new: DataFrame, key: str,
                   columns: Sequence[str]) -> DataFrame:
    """Keys added, removed or changed between two snapshots; NULL equals NULL.

    ``changed_columns`` lists the differing columns in the given order (empty for added
    and removed keys). Rows with a NULL key are left out.
    """
    o = old.where(F.col(key).isNotNull()).select(
        F.col(key).alias("_ok"), *[F.col(c).alias(f"_o_{c}") for c in columns])
    n = new.where(F.col(key).isNotNull()).select(
        F.col(key).alias("_nk"), *[F.col(c).alias(f"_n_{c}") for c in columns])
    j = o.join(n, F.col("_ok") == F.col("_nk"), "full_outer")
    diffs = F.filter(F.array(*[F.when(~F.col(f"_o_{c}").eqNullSafe(F.col(f"_n_{c}")), F.lit(c))
                               for c in columns]), lambda x: x.isNotNull())
    change = (F.when(F.col("_ok").isNull(), F.lit("added"))
               .when(F.col("_nk").isNull(), F.lit("removed"))
               .when(F.size(diffs) > 0, F.lit("changed")))
    empty = F.array().cast("array<string>")
    return (j.select(F.coalesce("_nk", "_ok").alias(key), change.alias("change"),
                     F.when(F.col("_ok").isNotNull() & F.col("_nk").isNotNull(), diffs)
                      .otherwise(empty).alias("changed_columns"))
             .where(F.col("change").isNotNull()))


# --- Cross-source key links ----------------------------------------------------------

def normalised_key(c: str) -> F.Column:
    """Upper case, spaces and dashes removed, then a leading NAS removed."""
    k = F.replace(F.replace(F.upper(F.col(c)), F.lit(" "), F.lit("")), F.lit("-"), F.lit(""))
    return F.when(F.startswith(k, F.lit("NAS")), F.substr(k, F.lit(4))).otherwise(k)


def _flag(keys: DataFrame, key_col: str, other: DataFrame, other_col: F.Column,
          name: str) -> DataFrame:
    hits = other.select(other_col.alias("_hit")).where(F.col("_hit").isNotNull()).distinct()
    j = keys.join(hits, keys[key_col] == hits["_hit"], "left")
    return j.withColumn(name, F.col("_hit").isNotNull()).drop("_hit")


def customer_identity_links(spark: SparkSession, source_dir: str) -> DataFrame:
    w = Warehouse(spark, source_dir)
    keys = (w.raw("crm_cust_info").select("cst_key").where(F.col("cst_key").isNotNull())
            .distinct().withColumn("_norm", normalised_key("cst_key")))
    out = _flag(keys, "cst_key", w.erp_customers, F.col("cid"), "erp_exact")
    out = _flag(out, "_norm", w.raw("erp_cust_az12"), normalised_key("cid"), "erp_norm")
    out = _flag(out, "cst_key", w.locations, F.col("cid"), "loc_exact")
    out = _flag(out, "_norm", w.raw("erp_loc_a101"), normalised_key("cid"), "loc_norm")
    return out.select("cst_key", "erp_exact", "erp_norm", "loc_exact", "loc_norm")


# --- The same in SQL -----------------------------------------------------------------

def _norm_sql(c: str) -> str:
    k = f"replace(replace(upper({c}), ' ', ''), '-', '')"
    return f"(CASE WHEN starts_with({k}, 'NAS') THEN substring({k}, 4) ELSE {k} END)"


CUSTOMER_IDENTITY_LINKS_SQL = (f"""WITH k AS (SELECT DISTINCT cst_key FROM crm_cust_info WHERE cst_key IS NOT NULL)
SELECT cst_key,
       cst_key IN (SELECT cid FROM s_erp_customers WHERE cid IS NOT NULL) AS erp_exact,
       {_norm_sql('cst_key')} IN (SELECT {_norm_sql('cid')} FROM erp_cust_az12
                                  WHERE cid IS NOT NULL) AS erp_norm,
       cst_key IN (SELECT cid FROM s_locations WHERE cid IS NOT NULL) AS loc_exact,
       {_norm_sql('cst_key')} IN (SELECT {_norm_sql('cid')} FROM erp_loc_a101
                                  WHERE cid IS NOT NULL) AS loc_norm
FROM k""")
