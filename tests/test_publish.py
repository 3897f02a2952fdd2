"""Staged publishing: a failed load keeps the previous table; batches replace themselves."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from strata.plans import pipeline
from strata.sources.batches import read_batches, replace_batch
from strata.sources.publish import current, read_current, write_version


def test_failed_write_keeps_previous_version(spark, scratch):
    good = spark.createDataFrame([(1,), (2,)], "x int")
    write_version(good, scratch, "silver", "t", "b1")
    bad = spark.createDataFrame([(0,)], "x int").select(
        F.when(F.col("x") == 0, F.raise_error(F.lit("boom"))).otherwise(F.col("x")).alias("x"))
    with pytest.raises(Exception, match="boom"):
        write_version(bad, scratch, "silver", "t", "b2")
    assert sorted(r["x"] for r in read_current(spark, scratch, "silver", "t").collect()) == [1, 2]
    assert current(spark, scratch, "silver", "t").row_count == 2


def test_new_version_replaces_old(spark, scratch):
    write_version(spark.createDataFrame([(1,)], "x int"), scratch, "gold", "t", "b1")
    write_version(spark.createDataFrame([(7,), (8,), (9,)], "x int"), scratch, "gold", "t", "b2")
    assert read_current(spark, scratch, "gold", "t").count() == 3


def test_batch_reload_is_idempotent(spark, scratch):
    one = spark.createDataFrame([(1,), (1,)], "x int")
    two = spark.createDataFrame([(2,)], "x int")
    replace_batch(one, scratch, "silver", "s", 1)
    replace_batch(two, scratch, "silver", "s", 2)
    replace_batch(two, scratch, "silver", "s", 2)
    got = sorted(tuple(r) for r in read_batches(spark, scratch, "silver", "s").collect())
    assert got == [(1, 1), (1, 1), (2, 2)]


def test_failed_table_is_logged_and_others_load(spark, small_dir, scratch):
    batch = pipeline.new_batch_id(dt.datetime(2026, 1, 1, 8, 0, 0))
    first = pipeline.load_silver(spark, scratch, batch, strict=False, bronze_dir=small_dir)
    assert {r["status"] for r in first.collect()} == {"ok"}
    before = current(spark, scratch, "silver", "crm_sales_details")
    log = {r["table_name"]: r for r in pipeline.load_silver(
        spark, scratch, pipeline.new_batch_id(), strict=True, bronze_dir=small_dir).collect()}
    assert log["crm_sales_details"]["status"] == "failed"
    assert log["crm_sales_details"]["row_count"] is None and log["crm_sales_details"]["error"]
    assert all(r["status"] == "ok" for t, r in log.items() if t != "crm_sales_details")
    after = current(spark, scratch, "silver", "crm_sales_details")
    assert after.version == before.version
    stamps = read_current(spark, scratch, "silver", "crm_sales_details").select(
        "dwh_create_date").distinct().collect()
    assert [r[0] for r in stamps] == [dt.datetime(2026, 1, 1, 8, 0, 0)]
    history = pipeline.read_load_log(spark, scratch)
    assert history.where(F.col("table_name") == pipeline.BATCH_ROW).count() == 2


def test_refresh_counts_match_tables_and_resume_reuses(spark, small_dir, scratch):
    batch = pipeline.new_batch_id()
    pipeline.refresh(spark, small_dir, scratch, batch_id=batch, layers=("bronze", "silver"))
    resumed = {(r["layer"], r["table_name"]): r for r in
               pipeline.refresh(spark, small_dir, scratch, batch_id=batch, resume=True).collect()}
    assert len(resumed) == 15
    assert {r["status"] for (layer, _), r in resumed.items() if layer != "gold"} == {"reused"}
    assert {r["status"] for (layer, _), r in resumed.items() if layer == "gold"} == {"ok"}
    for (layer, table), r in resumed.items():
        assert read_current(spark, scratch, layer, table).count() == r["row_count"]


def test_bucket_merge_rewrites_only_touched_buckets(spark, tmp_path):
    import os

    from strata.sources.publish import bucket_of, merge_buckets, read_buckets

    root = str(tmp_path / "root")
    folder = f"{root}/silver/kv/buckets"

    def upsert(stored, incoming):
        if stored is None:
            return incoming
        return stored.join(incoming.select("k"), "k", "left_anti").unionByName(incoming)

    def listing():
        return {v: {d for d in os.listdir(f"{folder}/{v}") if d.startswith("_bucket=")}
                for v in os.listdir(folder) if v != "pointer"}

    first = spark.createDataFrame([(k, f"v{k}") for k in range(40)] + [(None, "null key")],
                                  "k int, v string")
    merge_buckets(first, ["k"], 8, root, "silver", "kv", upsert)
    before = listing()
    change = spark.createDataFrame([(5, "new"), (None, "null again"), (99, "added")],
                                   "k int, v string")
    for _ in range(2):   # a replayed batch leaves the same rows
        merge_buckets(change, ["k"], 8, root, "silver", "kv", upsert)
    touched = {f"_bucket={r[0]}" for r in change.select(bucket_of(["k"], 8)).distinct().collect()}
    after = listing()
    assert all(after[v] == before[v] for v in before)
    assert [after[v] for v in after if v not in before] == [touched, touched]
    # A merge that stopped between its write and its pointer leaves no trace in the table.
    first.write.parquet(f"{folder}/00000009-stopped/_bucket=0")
    want = {k: f"v{k}" for k in range(40)} | {5: "new", None: "null again", 99: "added"}
    got = {r["k"]: r["v"] for r in read_buckets(spark, root, "silver", "kv").collect()}
    assert got == want


def test_clock_set_back_does_not_hide_a_new_version(spark, scratch, monkeypatch):
    from strata.sources import batches, publish

    old, new = (spark.createDataFrame([(x,)], "x int") for x in (1, 2))
    write_version(old, scratch, "gold", "t", "b1")
    replace_batch(old, scratch, "gold", "s", 1)
    for module in (publish, batches):
        monkeypatch.setattr(module, "utc_now", lambda: dt.datetime(2001, 1, 1))
    write_version(new, scratch, "gold", "t", "b2")
    replace_batch(new, scratch, "gold", "s", 1)
    assert read_current(spark, scratch, "gold", "t").first()["x"] == 2
    assert read_batches(spark, scratch, "gold", "s").first()["x"] == 2


def test_sql_names_follow_later_versions(spark, small_dir, scratch):
    from strata.plans.names import create_names

    pipeline.refresh(spark, small_dir, scratch)
    names = create_names(spark, scratch)
    assert len(names) == 15
    lines = spark.table("gold.fact_sales")
    assert lines.count() == read_current(spark, scratch, "gold", "fact_sales").count()
    assert lines.columns == read_current(spark, scratch, "gold", "fact_sales").columns
    write_version(lines.limit(3), scratch, "gold", "fact_sales", "later")
    assert spark.sql("SELECT count(*) FROM gold.fact_sales").first()[0] == 3

def test_another_bucket_count_loses_nothing(spark, scratch):
    from strata.sources.publish import merge_buckets, read_buckets, split_buckets

    def newest(stored, fresh):
        return fresh if stored is None else stored.join(fresh, "k", "left_anti").unionByName(fresh)

    def merge(keys, value, buckets):
        merge_buckets(spark.range(*keys).selectExpr("id AS k", f"{value} AS v"), ["k"], buckets, scratch, "s", "t", newest)

    def totals():
        rows = read_buckets(spark, scratch, "s", "t")
        return rows.count(), rows.select("k").distinct().count(), rows.where("v = 2").count()

    merge((0, 1000), 1, 16)
    merge((0, 50), 2, 40)
    assert totals() == (1000, 1000, 50)
    split_buckets(spark, scratch, "s", "t", ["k"], 40)
    merge((900, 1010), 2, 16)
    assert totals() == (1010, 1010, 160)
    split_buckets(spark, scratch, "s", "t", ["k"], 16)
    assert totals() == (1010, 1010, 160)
