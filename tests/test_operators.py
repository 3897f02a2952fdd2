"""Operators against brute-force versions on small hand-made rows."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
from pyspark.sql import Window
from pyspark.sql import functions as F

from strata.operators.graph import (connected_components, incidence_pagerank, pair_counts,
                                   star_edges)
from strata.operators.keys import numbered_plain, surrogate_key
from strata.operators.quality import Rule, rule_counts, violations
from strata.operators.ranking import global_rank
from strata.operators.rows import close_validity, versions_valid_on
from strata.plans import silver

D = dt.date


def test_latest_customer_rules(spark):
    # Hand-made customer versions; names and codes are invented for the test.
    rows = [
        (1, "A1", " Ann ", "Lee ", "s", " f", D(2025, 1, 1)),
        (1, "A1", "Ann", "Lee", " S ", "F", D(2025, 2, 1)),
        (2, "A2", "Bo", "Ray", "m", "x", D(2025, 1, 1)),
        (2, "A2", "Bo", "Ray", "M", None, None),
        (None, "A3", "Q", "Q", None, None, D(2025, 1, 1)),
        (None, "A4", "R", "R", "", "M", D(2025, 3, 1)),
    ]
    raw = spark.createDataFrame(rows, silver.BRONZE_CUSTOMERS_DDL)
    got = {r["cst_id"]: r for r in silver.silver_customers(raw, dt.datetime(2026, 1, 1)).collect()}
    assert len(got) == 3
    assert (got[1]["cst_marital_status"], got[1]["cst_gndr"]) == ("Bachelor", "Female")
    assert got[2]["cst_create_date"] is None and got[2]["cst_marital_status"] == "Married"
    assert got[2]["cst_gndr"] == "N/A"
    assert got[None]["cst_key"] == "A4" and got[None]["cst_gndr"] == "Male"


def test_close_validity_chains_versions_per_key(spark):
    rows = [("k", 1, D(2011, 7, 1)), ("k", 2, D(2012, 7, 1)), ("k", 3, D(2013, 7, 1)),
            ("j", 4, D(2012, 1, 1)), ("j", 5, None)]
    df = spark.createDataFrame(rows, "k string, id int, start date")
    got = {r["id"]: r["end"] for r in close_validity(df, ["k"], "start", "end").collect()}
    assert got == {1: D(2012, 6, 30), 2: D(2013, 6, 30), 3: None, 4: None, 5: None}


def _random_rows(n, seed=7):
    rnd = random.Random(seed)
    return [(rnd.choice([None] + list(range(40))), rnd.choice(["a", "b", "é", None, "Z"]), i)
            for i in range(n)]


def test_dense_key_equals_single_window(spark):
    df = spark.createDataFrame(_random_rows(3000), "k int, s string, i int").repartition(13)
    order = [F.col("k").asc_nulls_last(), F.col("s").asc_nulls_first(), F.col("i").asc()]
    numbered = surrogate_key(df, order, "key", partitions=7)
    plain = {r["i"]: r["key"] for r in numbered_plain(df, order, "key").collect()}
    got = {r["i"]: r["key"] for r in numbered.df.collect()}
    assert numbered.rows == 3000 and got == plain
    assert sorted(got.values()) == list(range(1, 3001))


def test_dense_key_of_empty_frame(spark):
    df = spark.createDataFrame([], "k int")
    numbered = surrogate_key(df, [F.col("k").asc()], "key")
    assert numbered.rows == 0 and numbered.df.count() == 0


def test_global_rank_equals_single_window(spark):
    df = spark.createDataFrame(_random_rows(2000, 3), "k int, s string, i int")
    got = {r["i"]: r["r"] for r in global_rank(df, [F.col("k").desc_nulls_last()], "r",
                                               partitions=5).collect()}
    want = {r["i"]: r["r"] for r in df.withColumn(
        "r", F.rank().over(Window.orderBy(F.col("k").desc_nulls_last()))).collect()}
    assert got == want


def test_rule_counts_agree_with_violations(spark):
    df = spark.createDataFrame([(1,), (-1,), (None,), (5,), (0,)], "x int")
    rules = [Rule("negative", F.col("x") < 0), Rule("not_positive", F.col("x") <= 0),
             Rule("missing", F.col("x").isNull())]
    counts = {r["rule"]: (r["failing"], r["total"]) for r in rule_counts(df, rules, "t").collect()}
    assert counts == {"negative": (1, 5), "not_positive": (2, 5), "missing": (1, 5)}
    tagged = violations(df, rules).collect()
    for rule in rules:
        assert sum(rule.name in r["rules"] for r in tagged) == counts[rule.name][0]
    assert [r["rules"] for r in tagged if r["x"] == -1] == [["negative", "not_positive"]]


def test_version_valid_on_date(spark):
    versions = spark.createDataFrame(
        [("p", 1, D(2020, 1, 1), D(2020, 12, 31)), ("p", 2, D(2021, 1, 1), None),
         ("p", 3, D(2021, 1, 1), None), ("q", 4, D(2022, 1, 1), None)],
        "prd_key string, prd_id int, prd_start_dt date, prd_end_dt date")
    lines = spark.createDataFrame(
        [("p", D(2020, 6, 1)), ("p", D(2021, 6, 1)), ("p", D(2019, 1, 1)), ("q", None),
         ("p", D(2020, 6, 1))], "k string, d date")
    out = versions_valid_on(lines, versions, "k", "d", "prd_key", "prd_start_dt", "prd_end_dt",
                            [F.col("prd_start_dt").desc(), F.col("prd_id").desc()])
    got = sorted((r["k"], str(r["d"]), r["prd_id"]) for r in out.collect())
    assert got == sorted([("p", "2020-06-01", 1), ("p", "2020-06-01", 1),
                          ("p", "2021-06-01", 3), ("p", "2019-01-01", None), ("q", "None", None)])


def _union_find(nodes, groups):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for members in groups.values():
        members = sorted(members)
        for m in members[1:]:
            a, b = find(members[0]), find(m)
            if a != b:
                parent[max(a, b)] = min(a, b)
    return {n: min(m for m in nodes if find(m) == find(n)) for n in nodes}


def _incidences(seed=11, orders=120, products=60):
    rnd = random.Random(seed)
    inc = []
    for o in range(orders):
        for _ in range(rnd.randint(1, 4)):
            inc.append((f"o{o}", f"p{rnd.randrange(products):02d}"))
    return inc


def test_components_equal_union_find(spark):
    inc = _incidences()
    nodes = sorted({p for _, p in inc} | {"zz-isolated"})
    groups = {}
    for o, p in inc:
        groups.setdefault(o, set()).add(p)
    want = _union_find(nodes, groups)
    inc_df = spark.createDataFrame(inc, "g string, node string")
    nodes_df = spark.createDataFrame([(n,) for n in nodes], "node string")
    got = {r["node"]: r["component"] for r in
           connected_components(nodes_df, star_edges(inc_df, "g", "node")).collect()}
    assert got == want


def test_pagerank_equals_dense_power_iteration(spark):
    inc = _incidences(5, orders=80, products=30)
    nodes = sorted({p for _, p in inc} | {"zz-isolated"})
    idx = {n: i for i, n in enumerate(nodes)}
    groups = {}
    for o, p in inc:
        groups.setdefault(o, set()).add(p)
    n = len(nodes)
    w = np.zeros((n, n))
    for members in groups.values():
        for a in members:
            for b in members:
                if a != b:
                    w[idx[a], idx[b]] += 1
    s = np.full(n, 1.0 / n)
    for _ in range(2000):
        out = w.sum(axis=1)
        flow = np.zeros(n)
        for q in range(n):
            if out[q] > 0:
                flow += s[q] * w[q] / out[q]
        s_new = 0.15 / n + 0.85 * (flow + s[out == 0].sum() / n)
        if np.abs(s_new - s).sum() < 1e-15:
            s = s_new
            break
        s = s_new
    inc_df = spark.createDataFrame(inc, "g string, node string")
    nodes_df = spark.createDataFrame([(x,) for x in nodes], "node string")
    got = {r["node"]: r["s"] for r in incidence_pagerank(inc_df, "g", "node", nodes_df).collect()}
    assert abs(sum(got.values()) - 1) < 1e-9
    for node, value in got.items():
        assert abs(value - s[idx[node]]) <= 1e-6 * s[idx[node]]
    assert incidence_pagerank(inc_df.limit(0), "g", "node", nodes_df.limit(0)).count() == 0


def test_walk_settles_in_few_steps_on_groups_that_mix_slowly(spark):
    # A chain of nodes; repeating the walk itself takes about twice as many steps.
    pairs = spark.range(12).selectExpr("inline(array(struct(id AS g, id AS node), struct(id AS g, id + 1 AS node)))")
    scores = incidence_pagerank(pairs, "g", "node", spark.range(13).toDF("node"), damping=0.6, max_iter=22)
    got = [r["s"] for r in scores.orderBy("node").collect()]
    assert abs(sum(got) - 1) < 1e-7 and abs(got[0] - got[-1]) < 1e-7 and got[0] < got[1]


def test_pair_counts_equal_brute_force_with_a_sharded_group(spark):
    from collections import Counter
    from itertools import combinations

    rnd = random.Random(3)
    inc = set()
    for g in range(80):
        for _ in range(rnd.randrange(1, 6)):
            inc.add((f"g{g:02d}", f"p{rnd.randrange(30):02d}"))
    inc |= {("hot", f"p{p:02d}") for p in range(30)}   # one group holding every node
    inc.add(("solo", "p00"))
    groups = {}
    for g, p in inc:
        groups.setdefault(g, []).append(p)
    want = Counter(pair for nodes in groups.values() for pair in combinations(sorted(nodes), 2))
    df = spark.createDataFrame(sorted(inc), "g string, p string")
    for block, min_count in ((4, 1), (1000, 1), (4, 3)):
        got = {(r["node_a"], r["node_b"]): r["together"]
               for r in pair_counts(df, "g", "p", min_count, block).collect()}
        assert got == {k: v for k, v in want.items() if v >= min_count}


def test_running_by_key_equals_window_with_a_hot_key(spark):
    from strata.operators.ranking import running_by_key

    rnd = random.Random(5)
    rows = []
    for i in range(3000):
        k = 7 if i % 3 == 0 else rnd.randrange(50)
        rows.append((k, f"o{i:05d}", D(2020, 1, 1) + dt.timedelta(days=rnd.randrange(900)),
                     rnd.choice([None, 5, 10, 250])))
    df = spark.createDataFrame(rows, "k int, o string, d date, v int")
    order = [F.col("d").asc(), F.col("o").asc()]
    got = {r["o"]: (r["seq"], r["cum"], r["prev"]) for r in
           running_by_key(df, "k", order, "v", "d", "seq", "cum", "prev", partitions=9).collect()}
    w = Window.partitionBy("k").orderBy(*order)
    want = {r["o"]: (r["seq"], r["cum"], r["prev"]) for r in df.select(
        "o", F.row_number().over(w).alias("seq"),
        F.sum(F.coalesce("v", F.lit(0))).over(
            w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("cum"),
        F.lag("d").over(w).alias("prev")).collect()}
    assert got == want
