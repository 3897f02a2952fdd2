"""Structured Streaming loads of the sales and customer tables.

Raw tables are read as file streams (new Parquet files are new rows). Each job keeps
its progress in a checkpoint folder, so a stopped and restarted query resumes where
it committed: the sales ingest uses the exactly-once file sink; the others update
their target table from ``foreachBatch`` so that a replayed micro-batch rewrites the
same result instead of adding to it. The upserting jobs (daily revenue, latest
customer) keep bucketed tables and rewrite only the buckets a micro-batch touches.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from strata.plans import silver
from strata.plans.checks import sales_rules
from strata.plans.history import merge_latest_customers
from strata.operators.quality import rule_counts
from strata.schemas import BRONZE
from strata.session import scratch_path
from strata.sources.publish import merge_buckets, read_buckets, read_current, write_version

# Buckets of new tables that the streaming upserts keep; a micro-batch rewrites only the
# buckets its keys fall into. ``publish.split_buckets`` gives a grown table more.
DEFAULT_BUCKETS = 64


def stream_table(spark: SparkSession, folder: str, name: str,
                 files_per_batch: int | None = None) -> DataFrame:
    """A file stream of the raw table ``name`` with its declared schema. The table is stored
    in ``folder`` as one or more files ``<name>*.parquet``, or folders of part files."""
    reader = spark.readStream.schema(BRONZE[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(f"{folder.rstrip('/')}/{name}*.parquet")


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# --- Sales ingest: append cleansed lines, exactly once --------------------------------

def start_sales_ingest(lines: DataFrame, target: str, checkpoint: str, available_now: bool = True):
    """Cleanse streamed sales lines (lenient dates) and append them to ``target``; the
    load stamp is the micro-batch time."""
    cleansed = silver.silver_sales(lines, F.localtimestamp(), strict=False)
    writer = (cleansed.writeStream.format("parquet").option("checkpointLocation", checkpoint)
                      .outputMode("append"))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start(target)


def streaming_sales_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    base = scratch_path(spark, "stream-sales")
    _run(start_sales_ingest(stream_table(spark, source_dir, "crm_sales_details"),
                            f"{base}/silver_sales", f"{base}/_checkpoint"))
    return spark.read.parquet(f"{base}/silver_sales")


# --- Daily revenue, updated as late lines arrive ---------------------------------------

def _merge_days(root: str, updates: DataFrame, buckets: int) -> None:
    fresh = updates.select("order_day", "revenue", "lines")

    def replace_days(stored: DataFrame | None, fresh: DataFrame) -> DataFrame:
        if stored is None:
            return fresh
        return stored.join(fresh.select("order_day"), "order_day", "left_anti").unionByName(fresh)

    merge_buckets(fresh, ["order_day"], buckets, root, "gold", "daily_revenue", replace_days)


def start_daily_revenue(lines: DataFrame, root: str, checkpoint: str, available_now: bool = True,
                        buckets: int = DEFAULT_BUCKETS):
    """Running revenue and line count per order day, kept in streaming state (no
    watermark, so late lines still update their day); each micro-batch's changed days
    replace their rows in the bucketed daily table, rewriting only the buckets those
    days fall into. A replayed micro-batch carries the same totals, so it rewrites the
    same rows."""
    cleansed = silver.silver_sales(lines, F.localtimestamp(), strict=False)
    daily = (cleansed.where(F.col("sls_order_dt").isNotNull())
                     .groupBy(F.col("sls_order_dt").alias("order_day"))
                     .agg(F.coalesce(F.sum("sls_sales"), F.lit(0)).cast("bigint").alias("revenue"),
                          F.count(F.lit(1)).alias("lines")))
    writer = (daily.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
                   .foreachBatch(lambda df, bid: _merge_days(root, df, buckets)))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def streaming_daily_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    base = scratch_path(spark, "stream-daily")
    _run(start_daily_revenue(stream_table(spark, source_dir, "crm_sales_details"), base,
                             f"{base}/_checkpoint"))
    return read_buckets(spark, base, "gold", "daily_revenue")


# --- Quality monitor: rule failure counts per micro-batch ------------------------------

def start_quality_monitor(lines: DataFrame, root: str, checkpoint: str,
                          available_now: bool = True):
    """Running failure counts of the sales rules; every micro-batch publishes the
    updated counts (one row per rule) as the monitor table's new version."""
    spark = lines.sparkSession
    rules = sales_rules()
    totals = lines.agg(*[F.count_if(F.coalesce(r.predicate, F.lit(False))).alias(f"_f{i}")
                         for i, r in enumerate(rules)], F.count(F.lit(1)).alias("total"))

    def publish(df: DataFrame, batch_id: int) -> None:
        rows = F.array(*[F.struct(F.lit(r.name).alias("rule"),
                                  F.col(f"_f{i}").cast("bigint").alias("failing"))
                         for i, r in enumerate(rules)])
        out = df.select(F.inline(rows), F.col("total").cast("bigint").alias("total"))
        write_version(out, root, "monitor", "sales_rule_counts", str(batch_id))

    writer = (totals.writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
                    .foreachBatch(publish))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def streaming_quality_monitor(spark: SparkSession, source_dir: str) -> DataFrame:
    base = scratch_path(spark, "stream-quality")
    _run(start_quality_monitor(stream_table(spark, source_dir, "crm_sales_details"), base,
                               f"{base}/_checkpoint"))
    return read_current(spark, base, "monitor", "sales_rule_counts")


def batch_rule_counts(sales_raw: DataFrame) -> DataFrame:
    """The same counts over a static table, for comparison."""
    return rule_counts(sales_raw, sales_rules(), "crm_sales_details").drop("table_name")


# --- Late lines: order date far behind what earlier micro-batches saw ------------------

LATE_SCHEMA = "batch_id bigint, latest_order_dt date"


def start_late_lines(lines: DataFrame, root: str, checkpoint: str, days: int = 30,
                     available_now: bool = True):
    """Flag every line whose order date is more than ``days`` before the latest order
    date seen in earlier micro-batches. Dates after the day of arrival are mistyped and do not count
    as seen. The latest date after each micro-batch is recorded by batch id, so a replayed
    micro-batch is judged against the same past."""
    spark = lines.sparkSession
    cleansed = silver.silver_sales(lines, F.localtimestamp(), strict=False)

    def judge(df: DataFrame, batch_id: int) -> None:
        marks_path = f"{root}/_latest_by_batch"
        try:
            marks = spark.read.schema(LATE_SCHEMA).parquet(marks_path)
            before = marks.where(F.col("batch_id") < batch_id).agg(
                F.max("latest_order_dt")).first()[0]
        except Exception as exc:  # no micro-batch has recorded a date yet
            if "PATH_NOT_FOUND" not in str(exc):
                raise
            before = None
        # Taken while the lines are written, so that they are read and cleansed once.
        seen = Observation()
        past = F.when(F.col("sls_order_dt") <= F.current_date(), F.col("sls_order_dt"))
        flagged = df.observe(seen, F.max(past).alias("latest")).select(
            F.lit(batch_id).cast("bigint").alias("batch_id"), "sls_ord_num", "sls_prd_key",
            "sls_order_dt", F.lit(before).cast("date").alias("latest_before"),
            F.coalesce(F.col("sls_order_dt") < F.date_sub(F.lit(before).cast("date"), days),
                       F.lit(False)).alias("is_late"))
        flagged.write.mode("overwrite").parquet(f"{root}/lines/batch={batch_id}")
        latest = max([d for d in (before, seen.get["latest"]) if d is not None], default=None)
        spark.createDataFrame([(batch_id, latest)], LATE_SCHEMA).write.mode("append") \
            .parquet(marks_path)

    writer = (cleansed.writeStream.option("checkpointLocation", checkpoint).foreachBatch(judge))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def late_lines(spark: SparkSession, source_dir: str, files_per_batch: int | None = None,
               root: str | None = None) -> DataFrame:
    """Every sales line of the files in ``source_dir``, judged as they arrive. Called again with the same
    ``root``, it judges the files that came since, by the dates seen before."""
    base = root or scratch_path(spark, "stream-late")
    _run(start_late_lines(stream_table(spark, source_dir, "crm_sales_details", files_per_batch), base,
                          f"{base}/_checkpoint"))
    return spark.read.parquet(f"{base}/lines").drop("batch")


# --- Customers: keep the latest cleansed record per id ---------------------------------

def start_customer_latest(records: DataFrame, root: str, checkpoint: str,
                          available_now: bool = True, buckets: int = DEFAULT_BUCKETS):
    """Upsert each micro-batch of raw customer records into the bucketed silver customer
    table under ``root`` (latest record per id, as the batch rebuild keeps it). Only the
    buckets holding the batch's ids are read and rewritten, so a micro-batch costs in
    proportion to the ids it touches, not to the whole table."""

    def upsert(df: DataFrame, batch_id: int) -> None:
        loaded_at = dt.datetime.now().replace(microsecond=0)

        def latest(stored: DataFrame | None, raw: DataFrame) -> DataFrame:
            if stored is None:
                return silver.silver_customers(raw, loaded_at)
            return merge_latest_customers(stored, raw, loaded_at)

        merge_buckets(df, ["cst_id"], buckets, root, "silver", "crm_cust_info", latest)

    writer = records.writeStream.option("checkpointLocation", checkpoint).foreachBatch(upsert)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def streaming_customer_latest(spark: SparkSession, source_dir: str) -> DataFrame:
    base = scratch_path(spark, "stream-customers")
    _run(start_customer_latest(stream_table(spark, source_dir, "crm_cust_info"), base,
                               f"{base}/_checkpoint"))
    return read_buckets(spark, base, "silver", "crm_cust_info")

