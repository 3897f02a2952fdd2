"""Changes to several warehouse tables that readers see together, or not at all.

    with Change(spark, root, batch_id) as change:
        change.add("silver", "crm_sales_details", new_lines)
        change.replace("gold", "dim_customers", dimension)

All contents are written first and published by one commit at the end. If anything fails before,
no table changes. Either way each step gets its row in the load log.
"""

from __future__ import annotations

import datetime as dt
import time
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.plans.pipeline import append_log, log_row, new_batch_id
from strata.sources import files
from strata.sources.publish import (Published, current_versions, forget, pointers, publish, read_parts, stage,
                                    table_root)


class Change:
    def __init__(self, spark: SparkSession, root: str, batch_id: str):
        self.spark, self.root, self.batch_id = spark, root, batch_id
        self.contents = current_versions(spark, root)
        self.changed: dict[tuple[str, str], Published] = {}
        self.written: list[Published] = []
        #: (layer, table, rows, start, seconds) of every finished step.
        self.steps: list[tuple] = []
        self.step: tuple = ("", "", dt.datetime.now(), time.monotonic())

    def __enter__(self) -> Change:
        return self

    def __exit__(self, kind, error, trace) -> None:
        """Publish everything, or nothing after an error, which is then raised."""
        if error is None and self.changed:
            try:
                publish(self.spark, self.root, list(self.changed.values()), self.batch_id)
            except Exception as exc:
                self._log(exc)
                raise
        self._log(error)

    def _log(self, error: BaseException | None) -> None:
        forget(self.root, self.written)
        undone = RuntimeError(f"not published, since a later step failed: {error}") if error else None
        rows = [log_row(self.batch_id, *step, undone) for step in self.steps]
        if error is not None:
            layer, table, started, clock = self.step
            rows.append(log_row(self.batch_id, layer, table, None, started, time.monotonic() - clock, error))
        if rows:
            append_log(self.spark, self.root, rows)

    def has(self, layer: str, table: str) -> bool:
        return (layer, table) in self.contents

    def read(self, layer: str, table: str) -> DataFrame:
        """The table as it will be after the steps so far."""
        return read_parts(self.spark, self.root, self.contents[layer, table])

    def replace(self, layer: str, table: str, rows: DataFrame) -> None:
        """Give the table new content."""
        self._write(layer, table, rows, ())

    def add(self, layer: str, table: str, rows: DataFrame) -> None:
        """Add rows; what the table holds is not written again."""
        known = self.contents.get((layer, table))
        self._write(layer, table, rows, known.parts if known else ())

    def remove(self, layer: str, table: str, column: Column | str, values: DataFrame) -> DataFrame:
        """Remove the rows whose ``column`` has one of ``values`` (one column), and return them. Only the
        folders that hold such rows are written again."""
        content = self.contents[layer, table]
        keys = values.select(F.col(values.columns[0]).alias("_key")).where(F.col("_key").isNotNull())

        def keyed(rows: DataFrame) -> DataFrame:
            return rows.withColumn("_key", F.col(column) if isinstance(column, str) else column)

        found = keyed(read_parts(self.spark, self.root, content, with_part=True)).join(keys, "_key", "left_semi")
        touched = {r["v"] for r in found.select("v").distinct().collect()}
        if touched:
            old = replace(content, parts=tuple(p for p in content.parts if p[0] in touched))
            rest = keyed(read_parts(self.spark, self.root, old)).join(keys, "_key", "left_anti").drop("_key")
            self._write(layer, table, rest, tuple(p for p in content.parts if p[0] not in touched))
        return found.drop("v", "_key")

    def restore(self, content: Published) -> None:
        """Return a table to a content it had before."""
        self.step = (content.layer, content.table, dt.datetime.now(), time.monotonic())
        folder = table_root(self.root, content.layer, content.table)
        for version, _ in content.parts:
            if not files.exists(self.spark, f"{folder}/v={version}"):
                raise FileNotFoundError(f"{folder}/v={version} is no longer stored")
        self._done(content)

    def _write(self, layer: str, table: str, rows: DataFrame, kept: tuple[tuple[str, int], ...]) -> None:
        self.step = (layer, table, dt.datetime.now(), time.monotonic())
        content = stage(rows, self.root, layer, table, kept)
        self.written.append(content)
        self._done(content)

    def _done(self, content: Published) -> None:
        layer, table, started, clock = self.step
        self.contents[layer, table] = self.changed[layer, table] = content
        self.steps.append((layer, table, content.row_count, started, time.monotonic() - clock))


def was_published(spark: SparkSession, root: str, batch_id: str) -> bool:
    """Whether a batch has ever published a table."""
    log = pointers(spark, root)
    return log is not None and not log.where(F.col("batch_id") == batch_id).isEmpty()


def roll_back(spark: SparkSession, root: str, batch_id: str) -> list[str]:
    """Return all tables to what readers saw when batch ``batch_id`` had finished; names the tables
    that changed. Tables first published later keep their content. Nothing is copied: the older
    contents must still be stored."""
    log = pointers(spark, root)
    last = log.where(F.col("batch_id") == batch_id).agg(F.max("sequence")).first()[0] if log is not None else None
    if last is None:
        raise ValueError(f"batch {batch_id} has published nothing under {root}")
    with Change(spark, root, new_batch_id()) as change:
        for key, content in sorted(current_versions(spark, root, upto=last).items()):
            if content.version != change.contents[key].version:
                change.restore(content)
    return [f"{layer}.{table}" for layer, table in change.changed]
