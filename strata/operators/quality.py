"""Data-quality rules evaluated in one pass over a table.

A rule is a named boolean Column; NULL counts as "not failing". ``rule_counts``
computes every rule's failures with one aggregation (``count_if`` per rule, partial
aggregation map-side), and ``violations`` tags failing rows with the names of all rules
they break.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    name: str
    predicate: Column
    table: str = ""


def _fails(rule: Rule) -> Column:
    return F.coalesce(rule.predicate, F.lit(False))


def rule_counts(df: DataFrame, rules: Sequence[Rule], table: str | None = None) -> DataFrame:
    """One row per rule: rule, table_name, failing, total - in a single scan."""
    aggs = [F.count_if(_fails(r)).alias(f"_f{i}") for i, r in enumerate(rules)]
    counted = df.agg(*aggs, F.count(F.lit(1)).alias("_total"))
    rows = F.array(*[
        F.struct(F.lit(r.name).alias("rule"), F.lit(table or r.table).alias("table_name"),
                 F.col(f"_f{i}").cast("bigint").alias("failing"))
        for i, r in enumerate(rules)
    ])
    return (counted.select(F.inline(rows), F.col("_total").cast("bigint").alias("total")))


def violations(df: DataFrame, rules: Sequence[Rule], name: str = "rules") -> DataFrame:
    """Rows failing at least one rule, with an array of the failed rule names in rule
    order."""
    tags = F.array(*[F.when(_fails(r), F.lit(r.name)) for r in rules])
    tagged = df.withColumn(name, F.filter(tags, lambda x: x.isNotNull()))
    return tagged.where(F.size(F.col(name)) > 0)


def failing_rows(df: DataFrame, rule: Rule) -> DataFrame:
    """Rows for which one rule holds."""
    return df.where(_fails(rule))


def duplicate_keys(df: DataFrame, keys: Sequence[str], count_name: str = "n") -> DataFrame:
    """Keys (NULL as one value) that occur in more than one row, with their counts."""
    return (df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_name))
              .where(F.col(count_name) > 1))


def domain(df: DataFrame, columns: Sequence[str], count_name: str = "n") -> DataFrame:
    """Distinct value combinations (NULL as one value) with their row counts."""
    return df.groupBy(*columns).agg(F.count(F.lit(1)).alias(count_name))


def unmatched_share(left: DataFrame, left_key: Column | str, right: DataFrame,
                    right_key: str, relationship: str) -> DataFrame:
    """rows, unmatched and share for one join: left rows with no equal right key.

    The right side is reduced to its distinct keys first, so duplicates on the right
    never multiply left rows; NULL keys never match.
    """
    lk = F.col(left_key) if isinstance(left_key, str) else left_key
    keys = right.select(F.col(right_key).alias("_rk")).where(F.col("_rk").isNotNull()).distinct()
    flagged = left.select(lk.alias("_lk")).join(
        keys.withColumn("_hit", F.lit(True)), F.col("_lk") == F.col("_rk"), "left")
    return flagged.agg(
        F.lit(relationship).alias("relationship"),
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("_hit").isNull()).alias("unmatched"),
    ).withColumn("share", F.when(F.col("rows") > 0, F.col("unmatched") / F.col("rows")))
