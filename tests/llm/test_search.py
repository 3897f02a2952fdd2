"""Ranked search against scoring every document for every query."""

from __future__ import annotations

import math
import re
from collections import Counter

from strata.llm import search
from tests.llm.samples import ODD, lowered, prose


def every_score(docs: list[tuple], items: list[tuple], best: int) -> list[tuple]:
    def terms(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lowered(text))

    counted = [(i, Counter(terms(text))) for i, text in docs]
    n = sum(1 for _, c in counted if c)
    total = sum(c.total() for _, c in counted)
    holding = Counter(t for _, c in counted for t in c)
    out = []
    for item, text in items:
        scored = []
        for i, c in counted:
            damping = 100 - 25 + (25 * c.total() * n) // max(total, 1)
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * holding[t] + 1)))
                        * ((1000000000 * c[t]) // (1000 * c[t] + 12 * damping)) for t in terms(text) if c[t])
            if score > 0:
                scored.append((-score, i))
        out += [(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scored)[:best], 1)]
    return out


def test_equals_scoring_everything(spark, monkeypatch):
    texts = [prose(s % 90, 5 + 7 * (s % 13)) for s in range(300)] + ODD + [prose(3, 4000)]
    docs = [(i * 37 % 1009, text) for i, text in enumerate(texts)]
    items = [(i, prose(i * 3, 12) + " " + prose(i * 3, 4)) for i in range(25)] + [(100 + i, t) for i, t in enumerate(ODD)]
    rows = spark.createDataFrame(docs, "id long, text string").repartition(5)
    queries = spark.createDataFrame(items, "id long, text string")
    for chars in (search.BLOCK_CHARS, 500):
        monkeypatch.setattr(search, "BLOCK_CHARS", chars)
        found = [tuple(r) for r in search.search(rows, queries, 7).collect()]
        assert sorted(found) == sorted(every_score(docs, items, 7))


def test_later_batches_of_a_task(spark):
    docs = [(i, prose(i % 60, 10 + i % 30)) for i in range(400)]
    items = [(i, prose(i, 15)) for i in range(10)]
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "30")
    try:
        found = search.search(spark.createDataFrame(docs, "id long, text string").coalesce(1),
                              spark.createDataFrame(items, "id long, text string")).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert sorted(map(tuple, found)) == sorted(every_score(docs, items, 20))


def test_ties_empty_tables_and_text_ids(spark):
    same = spark.createDataFrame([("b", "one two"), ("a", "one two"), (None, "one two"), ("c", None)],
                                 "id string, text string")
    item = spark.createDataFrame([("q", "Two")], "id string, text string")
    assert [r["id"] for r in search.search(same, item, 3).orderBy("rank").collect()] == ["a", "b", None]
    assert search.search(same.limit(0), item).count() == 0
    assert search.search(same, item.limit(0)).count() == 0
