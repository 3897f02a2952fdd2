"""Joins that leave the choice of strategy to measured sizes.

``left_join`` marks no side for broadcast. Adaptive query execution decides from the measured bytes
of a side's shuffle output: under ``spark.sql.adaptive.autoBroadcastJoinThreshold`` the join becomes
a broadcast join, above it stays a sort-merge join whose skewed partitions are split.

``counted`` is for a list of ids that is much smaller than the rows it is compared with. These rows
then stay where they are, also with lists above that threshold.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.session import sized

#: Ids that every task may hold: some 150 MB.
FEW = 1 << 22


def left_join(left: DataFrame, right: DataFrame, on: Column | list[str] | str) -> DataFrame:
    """Left outer join that keeps every left row (multiplied by duplicate right keys)."""
    return left.join(right, on, "left")


def counted(ids: DataFrame, purpose: str, few: int = FEW) -> DataFrame:
    """Numeric ids, stored and counted. Joins send them to all tasks if there are at most ``few``;
    with more, Spark chooses the strategy."""
    stored = sized(ids, purpose)
    return F.broadcast(stored) if stored.count() <= few else stored
