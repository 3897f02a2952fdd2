"""Tables that stay numbered without gaps while keys come and go."""

from __future__ import annotations

import os
import random

from pyspark.sql import functions as F

from strata.sources.numbered import read_numbered, update_numbered

SCHEMA = "id long, text string"


def _update(spark, root, table, changed):
    """Apply {id: texts} to the stored table and to its copy in memory."""
    rows = [(i, text) for i, texts in changed.items() for text in texts]
    order = [F.col("id").asc_nulls_last(), F.col("text").asc_nulls_first()]
    update_numbered(spark.createDataFrame(rows, SCHEMA), spark.createDataFrame([(i,) for i in changed], "id long"), "id",
                    order, root, "gold", "t", rows_per_range=20)
    table.update(changed)
    rows = [(i is None, i or 0, text or "", i, text) for i, texts in table.items() for text in texts]
    return [(n, *row[3:]) for n, row in enumerate(sorted(rows), 1)]


def test_random_changes_equal_full_numbering(spark, scratch):
    chance, table = random.Random(5), {}
    ids = [None, -7, 0, 2**60, 2**60 + 1, *range(10, 300, 3)]
    for count in (60, 30, 10, 1):
        changed = {i: [chance.choice(["a", "b", None]) for _ in range(chance.choice([0, 1, 1, 2]))]
                   for i in chance.sample(ids, count)}
        want = _update(spark, scratch, table, changed)
        assert sorted(map(tuple, read_numbered(spark, scratch, "gold", "t", "n").collect())) == want
        assert _update(spark, scratch, table, changed) == want
        assert sorted(map(tuple, read_numbered(spark, scratch, "gold", "t", "n").collect())) == want
    assert _update(spark, scratch, table, {i: [] for i in ids}) == []
    assert read_numbered(spark, scratch, "gold", "t", "n").collect() == []
    want = _update(spark, scratch, table, {5: ["back"]})
    assert list(map(tuple, read_numbered(spark, scratch, "gold", "t", "n").collect())) == want


def test_only_the_range_of_a_new_key_is_written(spark, scratch):
    table = {}
    _update(spark, scratch, table, {i: ["x"] for i in range(100, 300)})
    before = set(os.listdir(f"{scratch}/gold/t/ranges"))
    want = _update(spark, scratch, table, {1: ["first"]})
    [new] = set(os.listdir(f"{scratch}/gold/t/ranges")) - before
    assert spark.read.parquet(f"{scratch}/gold/t/ranges/{new}").count() <= 41
    assert sorted(map(tuple, read_numbered(spark, scratch, "gold", "t", "n").collect())) == want


def test_empty_table(spark, scratch):
    assert _update(spark, scratch, {}, {}) == []
    assert read_numbered(spark, scratch, "gold", "t", "n").columns == ["n", "id", "text"]
