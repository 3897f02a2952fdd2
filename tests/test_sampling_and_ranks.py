"""Samples that do not depend on file splits, and ranks among many equal values."""

from __future__ import annotations

from strata.operators.ranking import count_strictly_below


def test_rows_strictly_below_with_ties_and_nulls(spark):
    values = [5] * 40 + [1, 1, 9, None, None]
    df = spark.createDataFrame([(v,) for v in values], "v int")
    for descending in (False, True):
        got = {(r["v"], r["n"]) for r in count_strictly_below(df, "v", "n", descending).collect()}
        assert got == ({(9, 0), (5, 1), (1, 41), (None, 43)} if descending
                       else {(1, 0), (5, 2), (9, 42), (None, 43)})
    assert count_strictly_below(df.where("v > 99"), "v", "n").count() == 0
