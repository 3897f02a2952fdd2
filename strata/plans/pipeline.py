"""The warehouse refresh: bronze load, silver rebuild and gold publish, with a load log.

Every table is a full refresh published through ``strata.sources.publish``: the new
version is written completely before it becomes current, so a failed table keeps its
previous content and the refresh goes on with the next table. Each table load appends
one row to the load log (``<root>/_load_log``, Parquet, queryable history): batch id,
layer, table, status, rows written, start, end, duration, SQLSTATE and error text.

A batch id carries the batch load time; re-running a batch with ``resume=True`` reuses
every table that batch already published and builds only the rest, with the same load
stamp, so a stopped run finishes with the same tables as an uninterrupted one.
"""

from __future__ import annotations

import datetime as dt
import time
import uuid
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import cache, reduce

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.operators.keys import Numbered
from strata.plans import gold, silver
from strata.schemas import BRONZE, LOAD_LOG
from strata.session import scratch_path
from strata.sources import extract
from strata.sources.csv_files import malformed_records, read_csv_table
from strata.sources.publish import published_in_batch, read_current, write_version
from strata.sources.tables import read_table

LAYERS = ("bronze", "silver", "gold")
GOLD_TABLES = ("dim_customers", "dim_products", "fact_sales")
BATCH_ROW = "(batch)"


def new_batch_id(loaded_at: dt.datetime | None = None) -> str:
    loaded_at = loaded_at or dt.datetime.now()
    return f"{loaded_at:%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"


def batch_time(batch_id: str) -> dt.datetime:
    """The load time a batch id was made from (also the silver load stamp)."""
    return dt.datetime.strptime(batch_id.split("-")[0], "%Y%m%dT%H%M%S")


def load_log_path(root: str) -> str:
    return f"{root.rstrip('/')}/_load_log"


def log_row(batch_id: str, layer: str, table: str, count: int | None, started: dt.datetime, seconds: float,
            error: BaseException | None = None, status: str = "ok") -> tuple:
    """A row of the load log for one table."""
    return (batch_id, layer, table, "failed" if error else status, None if error else count, started,
            started + dt.timedelta(seconds=seconds), seconds,
            error.getSqlState() if isinstance(error, PySparkException) else None,
            f"{type(error).__name__}: {error}" if error else None)


def append_log(spark: SparkSession, root: str, rows: list[tuple]) -> None:
    spark.createDataFrame(rows, LOAD_LOG).coalesce(1).write.mode("append").parquet(load_log_path(root))


class _Run:
    """Runs table loads one by one, isolating failures and collecting log rows."""

    def __init__(self, spark: SparkSession, root: str, batch_id: str, layer: str,
                 resume: bool):
        self.spark, self.root, self.batch_id, self.layer = spark, root, batch_id, layer
        self.resume = resume
        self.rows: list[tuple] = []
        self.t0 = dt.datetime.now()

    def table(self, name: str, build: Callable[[], DataFrame]) -> None:
        started = dt.datetime.now()
        clock = time.monotonic()
        status, count, error = "ok", None, None
        try:
            done = (published_in_batch(self.spark, self.root, self.layer, name, self.batch_id)
                    if self.resume else None)
            if done is not None:
                status, count = "reused", done.row_count
            else:
                count = write_version(build(), self.root, self.layer, name,
                                      self.batch_id).row_count
        except Exception as exc:  # one table's failure must not stop the others
            error = exc
        self.rows.append(log_row(self.batch_id, self.layer, name, count, started, time.monotonic() - clock,
                                 error, status))

    def tables(self, builders: dict[str, Callable[[], DataFrame]], workers: int = 6) -> None:
        """Load independent tables concurrently: each is its own Spark job, submitted
        from a driver thread, so small tables do not wait for each other."""
        with ThreadPoolExecutor(max_workers=max(1, min(workers, len(builders)))) as pool:
            list(pool.map(lambda item: self.table(*item), builders.items()))
        order = list(builders)
        self.rows.sort(key=lambda r: order.index(r[2]) if r[2] in order else len(order))

    def finish(self) -> DataFrame:
        """Append this run's rows (plus a batch total row) to the log; return the rows
        of the tables."""
        ended = dt.datetime.now()
        ok = [r for r in self.rows if r[3] != "failed"]
        status = "ok" if len(ok) == len(self.rows) else "failed"
        total = sum(r[4] or 0 for r in self.rows)
        summary = (self.batch_id, self.layer, BATCH_ROW, status, total, self.t0, ended,
                   (ended - self.t0).total_seconds(), None, None)
        append_log(self.spark, self.root, self.rows + [summary])
        return self.spark.createDataFrame(self.rows, LOAD_LOG)


# --- Bronze ---------------------------------------------------------------------------

QUARANTINE = "quarantine"


def _load_extracts(spark: SparkSession, source_dir: str, root: str, batch_id: str, resume: bool,
                   others: Sequence[str]) -> DataFrame:
    """Load the customer table from extract records, and ``others`` unchanged. Records of rejected
    files go to quarantine. The records are parsed once, for both."""
    @cache
    def records() -> DataFrame:
        path = scratch_path(spark, "records")
        extract.parse_customer_records(read_table(spark, source_dir, "extract_lines")).write.parquet(path)
        return spark.read.parquet(path)

    run = _Run(spark, root, batch_id, "bronze", resume)
    run.tables({"crm_cust_info": lambda: extract.accepted_customer_rows(records())} |
               {t: (lambda t=t: read_table(spark, source_dir, t)) for t in others})
    quarantine = _Run(spark, root, batch_id, QUARANTINE, resume)
    quarantine.table("crm_cust_info", lambda: extract.rejected_files(records()))
    quarantine.finish()
    return run.finish()


def load_bronze(spark: SparkSession, source_dir: str, root: str, batch_id: str | None = None,
                resume: bool = False) -> DataFrame:
    """Reload all six bronze tables; rejected customer files go to quarantine."""
    return _load_extracts(spark, source_dir, root, batch_id or new_batch_id(), resume,
                          [t for t in BRONZE if t != "crm_cust_info"])


def load_customer_extract(spark: SparkSession, source_dir: str, root: str,
                          batch_id: str | None = None) -> DataFrame:
    """Load only the bronze customer table from the CSV extract records."""
    return _load_extracts(spark, source_dir, root, batch_id or new_batch_id(), False, [])


def load_bronze_csv(spark: SparkSession, csv_dir: str, root: str, batch_id: str | None = None,
                    resume: bool = False, multiline: bool = True) -> DataFrame:
    """Reload all six bronze tables from CSV files ``<csv_dir>/<table>.csv``.

    A table with a malformed record keeps its previous content, and its malformed records are listed
    in the quarantine table ``csv_records``. Without ``multiline`` large files are read by several tasks,
    but texts may not hold line breaks.
    """
    run = _Run(spark, root, batch_id or new_batch_id(), "bronze", resume)
    run.tables({t: (lambda t=t: read_csv_table(spark, csv_dir, t, multiline)) for t in BRONZE})
    failed = [row[2] for row in run.rows if row[3] == "failed"]
    if failed:
        quarantine = _Run(spark, root, run.batch_id, QUARANTINE, resume)
        quarantine.table("csv_records", lambda: reduce(
            DataFrame.unionByName, [malformed_records(spark, csv_dir, t, multiline) for t in failed]))
        quarantine.finish()
    return run.finish()


# --- Silver ---------------------------------------------------------------------------

def load_silver(spark: SparkSession, root: str, batch_id: str | None = None,
                strict: bool = True, as_of: dt.datetime | None = None,
                bronze_dir: str | None = None, resume: bool = False) -> DataFrame:
    """Rebuild the six silver tables with one load stamp (the batch time).

    Bronze rows come from the current bronze tables under ``root``, or, with
    ``bronze_dir``, from raw tables in that folder.
    """
    batch_id = batch_id or new_batch_id()
    loaded_at = batch_time(batch_id)
    run = _Run(spark, root, batch_id, "silver", resume)

    def builder(t: str) -> Callable[[], DataFrame]:
        def build() -> DataFrame:
            raw = (read_table(spark, bronze_dir, t) if bronze_dir
                   else read_current(spark, root, "bronze", t))
            return silver.build(t, raw, loaded_at, strict, as_of)
        return build

    run.tables({t: builder(t) for t in BRONZE})
    return run.finish()


# --- Gold -----------------------------------------------------------------------------

def publish_gold(spark: SparkSession, root: str, batch_id: str | None = None,
                 resume: bool = False) -> DataFrame:
    """Materialise dim_customers, dim_products and then fact_sales from current silver.

    The fact reads the dimensions as published, so its keys are the published keys.
    """
    batch_id = batch_id or new_batch_id()
    run = _Run(spark, root, batch_id, "gold", resume)

    def s(t: str) -> DataFrame:
        return read_current(spark, root, "silver", t)

    run.tables({
        "dim_customers": lambda: gold.dim_customers(
            s("crm_cust_info"), s("erp_cust_az12"), s("erp_loc_a101")).df,
        "dim_products": lambda: gold.dim_products(s("crm_prd_info"), s("erp_px_cat_g1v2")).df,
    })

    def fact() -> DataFrame:
        counts = {r[2]: r[4] for r in run.rows}
        dc = read_current(spark, root, "gold", "dim_customers")
        dp = read_current(spark, root, "gold", "dim_products")
        return gold.fact_sales(s("crm_sales_details"), Numbered(dp, counts.get("dim_products")),
                               Numbered(dc, counts.get("dim_customers")))
    run.table("fact_sales", fact)
    return run.finish()


# --- Whole refresh --------------------------------------------------------------------

def refresh(spark: SparkSession, source_dir: str, root: str, strict: bool = False,
            as_of: dt.datetime | None = None, batch_id: str | None = None,
            resume: bool = False, layers: Sequence[str] = LAYERS, from_csv: bool = False,
            multiline: bool = True) -> DataFrame:
    """Load bronze, rebuild silver, publish gold - one batch id - and return the load
    log rows of this run (one per table). With ``from_csv`` the folder ``source_dir`` holds
    one CSV file or folder per table, whose texts may hold line breaks if ``multiline``."""
    batch_id = batch_id or new_batch_id()
    logs = []
    if "bronze" in layers:
        logs.append(load_bronze_csv(spark, source_dir, root, batch_id, resume, multiline) if from_csv
                    else load_bronze(spark, source_dir, root, batch_id, resume))
    if "silver" in layers:
        logs.append(load_silver(spark, root, batch_id, strict, as_of, resume=resume))
    if "gold" in layers:
        logs.append(publish_gold(spark, root, batch_id, resume))
    out = logs[0]
    for log in logs[1:]:
        out = out.unionByName(log)
    return out


def read_load_log(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(LOAD_LOG).parquet(load_log_path(root))


def load_attempts(log: DataFrame) -> DataFrame:
    """The table loads of a log, each once, with ``attempt``: 1 until a run stopped, 2 after it was
    resumed under the same batch id, and so on. A run resumes where a table comes up again. Loads
    without a batch id count as first attempts."""
    loads = log.where(F.col("table_name") != BATCH_ROW).distinct()
    by_table = Window.partitionBy("batch_id", "layer", "table_name").orderBy("started_at", "status")
    so_far = Window.partitionBy("batch_id").orderBy("started_at", "layer", "table_name", "_time")
    return (loads.withColumn("_time", F.row_number().over(by_table))
            .withColumn("attempt", F.when(F.col("batch_id").isNull(), 1).otherwise(F.max("_time").over(so_far)))
            .drop("_time"))


def load_log_summary(log: DataFrame) -> DataFrame:
    """Per layer and table: loads and failures, loads that a resumed run made or reused, average and
    worst duration, rows after the latest good load, and when that began.

    A load that a resumed run found finished is no load of its own, and has no duration.
    """
    status = F.col("status")
    loaded, good = status != "reused", status == "ok"
    return (load_attempts(log).groupBy("layer", "table_name")
            .agg(F.count_if(loaded).alias("runs"), F.count_if(status == "failed").alias("failures"),
                 F.count_if(loaded & (F.col("attempt") > 1)).alias("resumed"), F.count_if(~loaded).alias("reused"),
                 F.avg(F.when(loaded, F.col("duration_s"))).alias("avg_duration_s"),
                 F.max(F.when(loaded, F.col("duration_s"))).alias("max_duration_s"),
                 F.max_by("row_count", F.when(good, F.col("started_at"))).alias("last_row_count"),
                 F.max(F.when(good, F.col("started_at"))).alias("last_good_start")))


# --- Jobs over a folder of raw tables, publishing under the shared checkpoint folder ----

def bronze_customer_extract_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the customer CSV extracts into bronze and return the published table."""
    root = scratch_path(spark, "warehouse")
    load_customer_extract(spark, source_dir, root)
    return read_current(spark, root, "bronze", "crm_cust_info")


def bronze_extract_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Malformed customer CSV records with the reason they were rejected."""
    return extract.rejected_records(read_table(spark, source_dir, "extract_lines"))


def bronze_full_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    return load_bronze(spark, source_dir, scratch_path(spark, "warehouse"))


def silver_full_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Strict silver rebuild with the raw tables of ``source_dir`` as bronze."""
    return load_silver(spark, scratch_path(spark, "warehouse"), strict=True,
                       bronze_dir=source_dir)


def gold_publish(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish gold over a (non-strict) silver rebuild of the raw tables."""
    root = scratch_path(spark, "warehouse")
    batch_id = new_batch_id()
    load_silver(spark, root, batch_id, strict=False, bronze_dir=source_dir)
    return publish_gold(spark, root, batch_id)


def warehouse_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    return refresh(spark, source_dir, scratch_path(spark, "warehouse"), strict=False)


def warehouse_restart(spark: SparkSession, source_dir: str) -> DataFrame:
    """A refresh that stopped after silver, resumed under the same batch id: bronze and
    silver are reused, gold is built; returns the resumed run's load log."""
    root = scratch_path(spark, "warehouse")
    batch_id = new_batch_id()
    refresh(spark, source_dir, root, batch_id=batch_id, layers=("bronze", "silver"))
    return refresh(spark, source_dir, root, batch_id=batch_id, resume=True)


def load_log_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Summary of the load-log history in ``load_log``."""
    return load_log_summary(read_table(spark, source_dir, "load_log"))


LOAD_LOG_REPORT_SQL = """
WITH loads AS (SELECT DISTINCT * FROM load_log WHERE table_name <> '(batch)'),
     timed AS (SELECT *, row_number() OVER (PARTITION BY batch_id, layer, table_name ORDER BY started_at NULLS FIRST, status NULLS FIRST) AS nth FROM loads),
     attempts AS (SELECT *, CASE WHEN batch_id IS NULL THEN 1 ELSE max(nth) OVER (
                PARTITION BY batch_id ORDER BY started_at NULLS FIRST, layer NULLS FIRST, table_name NULLS FIRST, nth) END AS attempt
              FROM timed)
SELECT layer, table_name, count(*) FILTER (status <> 'reused') AS runs, count(*) FILTER (status = 'failed') AS failures,
       count(*) FILTER (status <> 'reused' AND attempt > 1) AS resumed, count(*) FILTER (status = 'reused') AS reused,
       avg(duration_s) FILTER (status <> 'reused') AS avg_duration_s, max(duration_s) FILTER (status <> 'reused') AS max_duration_s,
       arg_max(row_count, started_at) FILTER (status = 'ok') AS last_row_count, max(started_at) FILTER (status = 'ok') AS last_good_start
FROM attempts GROUP BY ALL"""
