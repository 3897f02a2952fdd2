"""Streaming jobs over several micro-batches, stopped and restarted from their
checkpoints, end with the same rows as the batch jobs."""

from __future__ import annotations

import datetime as dt
import os
import shutil

import pyarrow.parquet as pq

from strata.plans import reports, silver
from strata.plans.model import Warehouse
from strata.sources.publish import read_buckets, read_current
from strata.sources.tables import read_table
from strata.streaming import jobs


def _split(src_dir: str, name: str, out_dir: str, parts: int) -> list[str]:
    table = pq.read_table(os.path.join(src_dir, f"{name}.parquet"))
    step = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(out_dir, f"{name}-{i:03d}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        paths.append(path)
    return paths


def _rows(df, drop=()):
    return sorted((tuple(r) for r in df.drop(*drop).collect()), key=repr)


def test_sales_ingest_restart_loses_and_repeats_nothing(spark, odd_dir, tmp_path):
    incoming = tmp_path / "in"
    incoming.mkdir()
    staged = tmp_path / "staged"
    staged.mkdir()
    paths = _split(odd_dir, "crm_sales_details", str(staged), 4)
    target, ck = str(tmp_path / "silver_sales"), str(tmp_path / "ck")
    for batch in (paths[:2], paths[2:]):
        for p in batch:
            shutil.copy(p, incoming / os.path.basename(p))
        lines = jobs.stream_table(spark, str(incoming), "crm_sales_details", files_per_batch=1)
        jobs._run(jobs.start_sales_ingest(lines, target, ck))
    got = spark.read.parquet(target)
    want = silver.silver_sales(read_table(spark, odd_dir, "crm_sales_details"), dt.datetime.now())
    assert _rows(got, ["dwh_create_date"]) == _rows(want, ["dwh_create_date"])


def test_daily_revenue_and_monitor_match_batch(spark, small_dir, tmp_path):
    incoming = tmp_path / "in"
    incoming.mkdir()
    _split(small_dir, "crm_sales_details", str(incoming), 3)
    root = str(tmp_path / "root")
    lines = jobs.stream_table(spark, str(incoming), "crm_sales_details", files_per_batch=1)
    jobs._run(jobs.start_daily_revenue(lines, root, str(tmp_path / "ck1")))
    daily = read_buckets(spark, root, "gold", "daily_revenue")
    assert _rows(daily) == _rows(reports.daily_revenue(Warehouse(spark, small_dir).sales))
    lines = jobs.stream_table(spark, str(incoming), "crm_sales_details", files_per_batch=1)
    jobs._run(jobs.start_quality_monitor(lines, root, str(tmp_path / "ck2")))
    monitor = read_current(spark, root, "monitor", "sales_rule_counts")
    assert _rows(monitor) == _rows(jobs.batch_rule_counts(
        read_table(spark, small_dir, "crm_sales_details")))


def test_customer_latest_in_any_arrival_order(spark, odd_dir, tmp_path):
    incoming, staged = tmp_path / "in", tmp_path / "staged"
    incoming.mkdir()
    staged.mkdir()
    paths = _split(odd_dir, "crm_cust_info", str(staged), 3)
    for i, p in enumerate([paths[2], paths[0], paths[1]]):
        shutil.copy(p, incoming / f"crm_cust_info-{i:03d}.parquet")
    root = str(tmp_path / "root")
    records = jobs.stream_table(spark, str(incoming), "crm_cust_info", files_per_batch=1)
    jobs._run(jobs.start_customer_latest(records, root, str(tmp_path / "ck")))
    got = read_buckets(spark, root, "silver", "crm_cust_info")
    want = silver.silver_customers(read_table(spark, odd_dir, "crm_cust_info"), dt.datetime.now())
    assert _rows(got, ["dwh_create_date"]) == _rows(want, ["dwh_create_date"])


def test_late_lines_flag_against_earlier_batches(spark, small_dir, tmp_path):
    incoming = tmp_path / "in"
    parts = incoming / "crm_sales_details.parquet"   # a table stored as a folder of part files
    parts.mkdir(parents=True)
    _split(small_dir, "crm_sales_details", str(parts), 3)
    root = str(tmp_path / "root")
    lines = jobs.stream_table(spark, str(incoming), "crm_sales_details", files_per_batch=1)
    jobs._run(jobs.start_late_lines(lines, root, str(tmp_path / "ck")))
    out = spark.read.parquet(f"{root}/lines")
    assert out.count() == read_table(spark, small_dir, "crm_sales_details").count()
    first = out.where("batch_id = 0")
    assert first.where("is_late").count() == 0
    for r in out.where("is_late").collect():
        assert r["sls_order_dt"] < r["latest_before"] - dt.timedelta(days=30)


def test_late_lines_judge_a_delivery_of_several_files_as_one(spark, small_dir, tmp_path):
    rows, root = read_table(spark, small_dir, "crm_sales_details"), str(tmp_path / "root")
    for i in range(2):
        rows.repartition(3).write.parquet(str(tmp_path / f"in/crm_sales_details-{i}.parquet"))
        out = jobs.late_lines(spark, str(tmp_path / "in"), root=root)
    n = rows.count()
    assert {r["batch_id"]: r["count"] for r in out.groupBy("batch_id").count().collect()} == {0: n, 1: n}
    latest = [r[0] for r in out.select("latest_before").where("batch_id = 1").distinct().collect()]
    seen = silver.silver_sales(rows, dt.datetime.now()).where("sls_order_dt <= current_date()")
    assert latest == [seen.agg({"sls_order_dt": "max"}).first()[0]]
