"""Changes to several tables at once: increments, returns to older contents, clean-up."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from strata.operators.joins import counted
from strata.operators.keys import Numbered
from strata.plans import changes, gold, increments, pipeline
from strata.plans.changes import Change
from strata.plans.erasure import erase_inactive_customers
from strata.plans.gate import load_checked_sales
from strata.schemas import BRONZE
from strata.sources.publish import current_versions, read_current, remove_superseded, stage, write_version

D = dt.date


def sales(*rows):
    """Lines (order, product, customer) with plain dates and amounts."""
    return [(order, product, customer, 20200301, 20200302, 20200303, 6, 2, 3) for order, product, customer in rows]


#: Customer 1 matches two ERP rows until a newer record changes its key; customer 2 comes later and matches
#: two; customer 3 goes from one match to two.
FIRST = {
    "crm_cust_info": [(1, "A", "An", "Lee", "M", "F", D(2020, 1, 1)), (3, "C", "Cy", None, None, None, D(2020, 1, 1))],
    "crm_prd_info": [(10, "AA-BB-P1", "One", 3, "R ", D(2019, 1, 1), None), (11, "AA-CC-P1", "Same", 3, "R ", D(2019, 1, 1), None)],
    "crm_sales_details": sales(("S1", "P1", 1), ("S1", "P1", 1), ("S2", "P1", 2), ("S3", "P9", 3), ("S4", "P1", None)),
    "erp_cust_az12": [("A", None, "Male"), ("A", None, "M"), ("B", None, None), ("NASB", None, "F"), ("D", None, "M"), ("D", None, "F")],
    "erp_loc_a101": [("A", "DE")],
    "erp_px_cat_g1v2": [("AA_BB", "Bikes", "Road", "Yes")],
}
LATER = {
    "crm_cust_info": [(1, "X", "An", "Lee", "M", "F", D(2021, 1, 1)), (2, "B", "Bo", None, None, None, None),
                      (3, "D", "Cy", None, None, None, D(2021, 1, 1)), (None, "A", "No", "Id", None, None, None)],
    "crm_sales_details": sales(("S5", "P1", 1), ("S6", "P1", 2), ("S7", "P1", 3), ("S7", "P1", 3)),
}


def load(spark, root, tables):
    batch = pipeline.new_batch_id()
    for name in BRONZE:
        write_version(spark.createDataFrame(tables[name], BRONZE[name]), root, "bronze", name, batch)
    pipeline.load_silver(spark, root, batch, strict=False)
    pipeline.publish_gold(spark, root, batch)
    return batch


def rows(spark, root, layer, table):
    return sorted((tuple(r) for r in read_current(spark, root, layer, table).drop("dwh_create_date").collect()), key=str)


@pytest.fixture(scope="module")
def loaded(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("warehouse"))
    return root, load(spark, root, FIRST)


def test_increment_equals_full_load_and_can_be_undone(spark, loaded, scratch):
    root, first = loaded
    before = {k: rows(spark, root, *k) for k in current_versions(spark, root)}
    new = [spark.createDataFrame(LATER[t], BRONZE[t]) for t in ("crm_cust_info", "crm_sales_details")]
    increment = pipeline.new_batch_id()
    assert increments.apply_increment(spark, root, increment, *new)
    load(spark, scratch, {t: FIRST[t] + LATER.get(t, []) for t in BRONZE})
    after = current_versions(spark, root)
    for key in after:
        assert rows(spark, root, *key) == rows(spark, scratch, *key)
    assert not increments.apply_increment(spark, root, increment, *new)
    assert current_versions(spark, root) == after
    log = pipeline.read_load_log(spark, root).where(F.col("batch_id") == increment)
    assert {r["status"] for r in log.collect()} == {"ok"}

    changed = changes.roll_back(spark, root, first)
    assert "gold.fact_sales" in changed and "silver.erp_cust_az12" not in changed
    assert {k: rows(spark, root, *k) for k in before} == before
    assert changes.roll_back(spark, root, first) == []


def test_failure_halfway_changes_no_table(spark, loaded):
    root, _ = loaded
    before = current_versions(spark, root)
    customers = spark.createDataFrame(LATER["crm_cust_info"], BRONZE["crm_cust_info"])
    broken = (spark.createDataFrame(LATER["crm_sales_details"], BRONZE["crm_sales_details"])
              .withColumn("sls_price", F.when(F.col("sls_ord_num") == "S7", F.raise_error(F.lit("lost"))).otherwise(1)))
    increment = pipeline.new_batch_id()
    with pytest.raises(Exception, match="lost"):
        increments.apply_increment(spark, root, increment, customers, broken)
    assert current_versions(spark, root) == before
    log = pipeline.read_load_log(spark, root).where(F.col("batch_id") == increment).collect()
    assert log and all(r["status"] == "failed" and "lost" in r["error"] for r in log)


def test_refused_extract_is_never_seen(spark, scratch):
    def extract(n, bad):
        lines = [(f"S{i}", "P", 1, 20200301, 20200302, 20200303, 6, 2, 3 if i >= bad else None) for i in range(n)]
        return spark.createDataFrame(lines, BRONZE["crm_sales_details"])

    first = load_checked_sales(spark, scratch, pipeline.new_batch_id(), extract(10, 1), 0.1)
    assert {(r[0], r[1], *r[2:]) for r in first} == {("order_date_invalid", 0, 10, True, 10),
                                                    ("sales_values_invalid", 1, 10, True, 10),
                                                    ("silver_sales_residue", 0, 10, True, 10)}
    refused = pipeline.new_batch_id()
    assert {r[3:] for r in load_checked_sales(spark, scratch, refused, extract(20, 3), 0.1)} == {(False, 10)}
    log = pipeline.read_load_log(spark, scratch).where(F.col("batch_id") == refused).collect()
    assert {r["status"] for r in log} == {"failed"} and "sales_values_invalid: 3 of 20" in log[0]["error"]
    assert {r[3:] for r in load_checked_sales(spark, scratch, pipeline.new_batch_id(), extract(0, 0), 0.1)} == {(True, 0)}


def test_erasure_reaches_every_layer_and_older_content(spark, scratch):
    # Made-up customers: 1 buys late, 2 and 4 are inactive, 3 has an undated record; 3 and 4 share a key.
    tables = dict(FIRST)
    tables["crm_cust_info"] = [(i, key, "Made", "Up", None, None, made) for i, key, made in (
        (1, "A", D(2019, 1, 1)), (2, " b", D(2019, 1, 1)), (2, "B2", D(2020, 1, 1)), (3, "C", None), (4, "c", D(2019, 1, 1)),
        (None, "N", D(2019, 1, 1)))]
    tables["crm_sales_details"] = [(o, "P1", c, day, 0, 0, 6, 2, 3) for o, c, day in (
        ("S1", 1, 20220101), ("S2", 2, 20200101), ("S3", 4, 20190101), ("S3", 4, 20190101), ("S4", None, 20190101))]
    tables["erp_cust_az12"] = [("NASB", None, "M"), ("B2", None, "M"), ("B2", None, "F"), ("C", None, "M"), ("A", None, "M")]
    tables["erp_loc_a101"] = [("B-", "DE"), ("A", "US")]
    load(spark, scratch, tables)
    lines = read_current(spark, scratch, "gold", "fact_sales").count()
    erased = erase_inactive_customers(spark, scratch, pipeline.new_batch_id(), D(2021, 7, 1))
    assert erased == [("crm_cust_info", 6, 3, 0, 3), ("erp_cust_az12", 5, 3, 0, 2), ("erp_loc_a101", 2, 1, 0, 1),
                      ("crm_sales_details", 5, 0, 3, 5)]
    for layer, table in current_versions(spark, scratch):
        folder = f"{scratch}/{layer}/{table}"
        for rows in (read_current(spark, scratch, layer, table), spark.read.parquet(folder)):
            for column in {"cst_id", "customer_id", "sls_cust_id"} & set(rows.columns):
                assert rows.where(F.col(column).isin(2, 4)).count() == 0
    # The line of customer 2 stood twice for its two ERP rows; it has no customer now.
    assert read_current(spark, scratch, "gold", "fact_sales").count() == lines - 2
    again = erase_inactive_customers(spark, scratch, pipeline.new_batch_id(), D(2021, 7, 1))
    assert all(removed == anonymised == 0 for _, _, removed, anonymised, _ in again)


def test_sales_lines_stay_in_place_when_compared_with_few_customers(spark, scratch):
    lines = spark.createDataFrame(sales(("S1", "P1", 1), ("S2", "P1", 2), ("S3", "P1", 3), ("S4", "P1", None)),
                                  BRONZE["crm_sales_details"])
    products = Numbered(F.broadcast(spark.createDataFrame([(7, "P1")], "product_key long, product_number string")), None)
    customers = Numbered(spark.createDataFrame([(1,), (1,), (2,), (None,), (None,)], "customer_id long"), None)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        fact = gold.fact_sales(lines, products, customers)
        assert sorted(r["order_number"] for r in fact.collect()) == ["S1", "S1", "S2", "S3", "S4"]
        assert "Exchange hashpartitioning" not in fact._jdf.queryExecution().toString()
        ids = spark.createDataFrame([(1,), (3,)], "sls_cust_id long")
        for few, moved in ((2, False), (1, True)):
            rest = lines.join(counted(ids, "ids", few), "sls_cust_id", "left_anti")
            assert sorted(r["sls_ord_num"] for r in rest.collect()) == ["S2", "S4"]
            assert ("SortMergeJoin" in rest._jdf.queryExecution().toString()) == moved
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_clean_up_removes_only_own_unread_folders(spark, scratch):
    one = spark.createDataFrame([(1,)], "x int")
    write_version(one, scratch, "gold", "t", "b1")
    write_version(one.union(one), scratch, "gold", "t", "b2")
    with Change(spark, scratch, "b3") as change:
        change.add("gold", "t", one)
    in_progress = stage(one, scratch, "gold", "t")
    foreign = f"{scratch}/gold/t/v=made-elsewhere"
    one.write.parquet(foreign)
    [(_, _, left, seen, freed)] = remove_superseded(spark, scratch)
    assert (left, seen) == (3, 3) and freed > 0
    assert os.path.isdir(foreign) and os.path.isdir(f"{scratch}/gold/t/v={in_progress.version}")
    assert read_current(spark, scratch, "gold", "t").count() == 3
    assert remove_superseded(spark, scratch) == [("gold", "t", 3, 3, 0)]
    with pytest.raises(FileNotFoundError):
        changes.roll_back(spark, scratch, "b1")
    assert read_current(spark, scratch, "gold", "t").count() == 3
