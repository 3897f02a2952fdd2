"""Row-selection operators over keyed versions: latest row per key and validity ranges."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.cleanse import ColumnLike, col


def dedupe_latest(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
                  rank_name: str = "_rank") -> DataFrame:
    """Keep one whole row per key: the first one in ``order``.

    Rows whose key is NULL form one group. ``order`` should end with tie-breakers so
    that the result is repeatable. Catalyst plans ``row_number() = 1`` with a partial
    group limit before the shuffle, so a hot key sends at most one row per map task.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return (df.withColumn(rank_name, F.row_number().over(w))
              .where(F.col(rank_name) == 1)
              .drop(rank_name))


def close_validity(df: DataFrame, keys: Sequence[str], start: str, end_name: str,
                   tie_breakers: Sequence[Column] = ()) -> DataFrame:
    """Set ``end_name`` to the next version's start minus one day, per key.

    Versions are ordered by ``start`` ascending with NULL starts last; the last version
    of each key is open (NULL end).
    """
    w = Window.partitionBy(*keys).orderBy(F.col(start).asc_nulls_last(), *tie_breakers)
    return df.withColumn(end_name, F.date_sub(F.lead(F.col(start)).over(w), 1))


def versions_valid_on(left: DataFrame, versions: DataFrame, left_key: str, left_date: str,
                      version_key: str, start: str, end: str,
                      prefer_order: Sequence[Column]) -> DataFrame:
    """Attach to each left row the columns of the version valid on its date.

    A version matches when its key equals ``left_key``, ``start <= left_date`` and
    ``end`` is NULL or ``>= left_date``; among several matches the first in
    ``prefer_order`` wins. Every left row is kept; unmatched rows get NULLs.

    The range match runs once per distinct (key, date) pair rather than per row, so a
    product on a tenth of all lines costs one partial-aggregated pair per day; the
    chosen version is then joined back on the pair with a plain equi-join.
    """
    pairs = (left.select(F.col(left_key).alias("_k"), F.col(left_date).alias("_d"))
                 .where(F.col("_k").isNotNull() & F.col("_d").isNotNull()).distinct())
    cond = ((pairs["_k"] == versions[version_key]) & (versions[start] <= pairs["_d"])
            & (versions[end].isNull() | (versions[end] >= pairs["_d"])))
    picked = dedupe_latest(pairs.join(versions, cond, "inner"), ["_k", "_d"], prefer_order)
    picked = picked.drop(version_key) if version_key != left_key else picked
    out = left.join(picked, (left[left_key] == picked["_k"]) & (left[left_date] == picked["_d"]),
                    "left")
    return out.drop("_k", "_d")


def latest_version(left: DataFrame, versions: DataFrame, left_key: str, left_date: str, version_key: str,
                   start: str, order: Sequence[Column], name: str = "version") -> DataFrame:
    """Attach to each left row, as the struct ``name``, the version of its key that started last before
    or on its date; NULL if there is none. End dates play no part.

    Among versions that start together the first in ``order`` counts. Rows and versions are sorted
    together by date and the last version is carried forward, so no row meets every version of
    its key. All rows of a key are sorted in one task: aggregate them by day first where a key may be hot.
    """
    first = dedupe_latest(versions.where(F.col(version_key).isNotNull() & F.col(start).isNotNull()),
                          [version_key, start], order)
    carried = F.struct(*[F.col(c) for c in versions.columns])
    both = (left.select(F.col(left_key).alias("_k"), F.col(left_date).alias("_d"), F.lit(1).alias("_is_row"),
                        F.struct(*[F.col(f"`{c}`") for c in left.columns]).alias("_row"), F.lit(None).alias(name))
            .unionByName(first.select(F.col(version_key).alias("_k"), F.col(start).alias("_d"),
                                      F.lit(0).alias("_is_row"), F.lit(None).alias("_row"), carried.alias(name))))
    so_far = Window.partitionBy("_k").orderBy(F.col("_d").asc_nulls_first(), "_is_row").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return (both.withColumn(name, F.last(name, ignorenulls=True).over(so_far)).where("_is_row = 1")
            .select("_row.*", name))
