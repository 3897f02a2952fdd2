"""Graph operators over DataFrames: connected components and a damped random-walk score.

Both work on *incidences* (group, node) - e.g. (order, product) - instead of the
clique of all node pairs inside each group, so a group with very many nodes costs rows
in proportion to its size, not its square.

* Connected components: every node of a group is linked to the group's smallest node
  (a star with the same connectivity as the clique), then the alternating large-star /
  small-star rounds of Kiveris et al. (2014) contract each component into a star around
  its smallest node. Each round is a few aggregations and joins; the edge set is
  checkpointed every round, so lineage stays short and lost executors cost one round.
* Random-walk score (PageRank with edge weight = number of shared groups): the sum over
  neighbours q of s(q) * w(q, p) / W(q) equals, per node p, the sum over its groups of
  that group's total of s(q) / W(q), minus p's own share once per group - so one
  iteration sums over the incidences, never over node pairs. Weights are symmetric, so the
  walk has real eigenvalues and Chebyshev steps reach the limit in about a third of the
  iterations that repeating the walk takes.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F

from strata.session import checkpoint_dir, sized


def _symmetric(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    return both.where(F.col("u") != F.col("v")).distinct()


def _large_star(e: DataFrame) -> DataFrame:
    """Links (u, v), v < u, of every larger neighbour to the smallest node around; may repeat."""
    m = e.groupBy("u").agg(F.least(F.col("u"), F.min("v")).alias("m"))
    return e.join(m, "u").where(F.col("v") > F.col("u")).select(F.col("v").alias("u"), F.col("m").alias("v"))


def _small_star(lower: DataFrame) -> DataFrame:
    """Edges of every node's smaller neighbours, and of itself, to the smallest of them."""
    m = lower.groupBy("u").agg(F.min("v").alias("m"))
    out = (lower.join(m, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
                .unionByName(m.select("u", F.col("m").alias("v"))))
    return _symmetric(out)


def _stored(e: DataFrame) -> tuple[DataFrame, tuple]:
    """The edges, checkpointed, and their number and fingerprint, taken while they are written."""
    seen = Observation()
    edges = e.observe(seen, F.count(F.lit(1)).alias("n"),
                      F.bit_xor(F.xxhash64("u", "v")).alias("mark")).checkpoint(eager=True)
    return edges, (seen.get["n"], seen.get["mark"])


def star_edges(incidence: DataFrame, group: str, node: str) -> DataFrame:
    """Edges (u, v) linking each node of a group to the group's smallest node."""
    inc = incidence.select(F.col(group).alias("g"), F.col(node).alias("u")).where(
        F.col("g").isNotNull() & F.col("u").isNotNull()).distinct()
    low = inc.groupBy("g").agg(F.min("u").alias("v"))
    return _symmetric(inc.join(low, "g").select("u", "v"))


def connected_components(nodes: DataFrame, edges: DataFrame, max_rounds: int = 100) -> DataFrame:
    """(node, component) for every node; component = smallest node of its component.

    ``nodes`` has one column ``node``; ``edges`` has columns ``u``, ``v`` (either
    direction). Isolated nodes are their own component.
    """
    checkpoint_dir(nodes.sparkSession)
    e, previous = _stored(_symmetric(edges.select("u", "v")))
    for _ in range(max_rounds):
        e, now = _stored(_small_star(_large_star(e)))
        if now == previous:
            break
        previous = now
    else:
        raise RuntimeError("connected components did not converge")
    root = e.groupBy("u").agg(F.least(F.col("u"), F.min("v")).alias("component"))
    out = nodes.join(root, nodes["node"] == root["u"], "left")
    return out.select("node", F.coalesce(F.col("component"), F.col("node")).alias("component"))


def incidence_pagerank(incidence: DataFrame, group: str, node: str, nodes: DataFrame,
                       damping: float = 0.85, precision: float = 1e-7, max_iter: int = 1000) -> DataFrame:
    """(node, score) of the damped random walk on the co-membership graph.

    Edge weight between two nodes = number of groups holding both. A node without
    neighbours spreads its score evenly over all nodes; scores sum to 1. Every score is within
    ``precision`` of its limit, relative to itself. Groups and nodes are numbered once, so an
    iteration moves numbers only.
    """
    checkpoint_dir(nodes.sparkSession)
    inc = incidence.select(F.col(group).alias("g"), F.col(node).alias("node")).where(
        F.col("g").isNotNull() & F.col("node").isNotNull()).distinct()
    number = F.monotonically_increasing_id()
    # A group of one node has no edges.
    groups = (inc.groupBy("g").agg(F.count(F.lit(1)).alias("k")).where("k > 1")
                 .withColumn("gid", number).checkpoint(eager=True))
    ids = nodes.select("node", number.alias("id")).checkpoint(eager=True)
    inc = inc.join(groups, "g").join(ids, "node").select("gid", "id", "k").checkpoint(eager=True)
    weights = inc.groupBy("id").agg(F.sum(F.col("k") - 1).alias("w"))
    info = ids.select("id").join(weights, "id", "left").select("id", F.coalesce("w", F.lit(0)).alias("w"))
    n, alone = info.agg(F.count(F.lit(1)), F.count_if(F.col("w") == 0)).first()
    if n == 0:
        return ids.select("node", F.lit(0.0).alias("s"))
    # What every node gets from the jumps and from the nodes without neighbours, whose score it is.
    base = (1.0 - damping) / (n - damping * alone)
    # The distance to the limit is at most damping / (1 - damping) times the last change, and no
    # score is below (1 - damping) / n.
    tol = precision * (1 - damping) ** 2 / (damping * n)

    # Kept by group, so that no iteration has to bring the groups' nodes together again.
    parts = max(nodes.sparkSession.sparkContext.defaultParallelism, inc.count() // 2_000_000 + 1)
    links = (inc.select("gid", "id").repartition(parts, "gid").sortWithinPartitions("gid")
                .persist(StorageLevel.MEMORY_AND_DISK))
    try:
        walked = _settled(links, info, n, base, damping, tol, max_iter)
    finally:
        links.unpersist()
    return ids.join(walked, "id").select("node", "s")


def _settled(links: DataFrame, info: DataFrame, n: int, base: float, damping: float, tol: float,
             max_iter: int) -> DataFrame:
    """(id, s) when a step of the walk over ``links`` (gid, id) changes the scores by less than ``tol``."""
    score = sized(info.select("id", "w", F.lit(1.0 / n).alias("s"), F.lit(0.0).alias("before")), "scores")
    pace = 1.0
    for i in range(max_iter):
        x = score.where("w > 0").select("id", (F.col("s") / F.col("w")).alias("x"))
        others = F.sum("x").over(Window.partitionBy("gid")) - F.col("x")
        received = (links.join(x, "id").select("id", others.alias("r"))
                       .groupBy("id").agg(F.sum("r").alias("r")))
        walked = score.join(received, "id", "left").withColumn(
            "walked", F.lit(base) + F.lit(damping) * F.coalesce("r", F.lit(0.0)))
        change = Observation()
        score = sized(walked.observe(change, F.sum(F.abs(F.col("walked") - F.col("s"))).alias("sum")).select(
            "id", "w", (F.lit(pace) * (F.col("walked") - F.col("before")) + F.col("before")).alias("s"),
            F.col("s").alias("before"), "walked"), "scores")
        if change.get["sum"] < tol:
            return score.select("id", F.col("walked").alias("s"))
        pace = 1 / (1 - damping ** 2 * (pace / 4 if i else 1 / 2))
    raise RuntimeError(f"scores did not settle within {max_iter} iterations")


def pair_counts(incidence: DataFrame, group: str, node: str, min_count: int = 1,
                block: int = 1000) -> DataFrame:
    """(node_a, node_b, together) for unordered pairs node_a < node_b that share at
    least ``min_count`` groups; ``incidence`` holds distinct non-NULL (group, node) rows.

    Unlike the operators above, the answer is itself about pairs, so each group's pairs
    are formed - but never all in one task. A group with k nodes is cut into
    ceil(k / ``block``) shards by a hash of the node, and every (shard, shard) pair of a
    group is its own join key: a pair (a, b) meets exactly once, under
    (group, shard(a), shard(b)), and no key forms more than about ``block``^2 pairs.
    Small groups keep one shard and are not replicated. Pair counts are partially
    aggregated in each task before the shuffle on the pair.
    """
    sizes = incidence.groupBy(group).agg(F.count(F.lit(1)).alias("_k"))
    shards = F.greatest(F.lit(1), F.ceil(F.col("_k") / F.lit(block))).cast("int")
    inc = (incidence.join(sizes, group)
                    .withColumn("_s", shards)
                    .withColumn("_h", F.pmod(F.xxhash64(node), F.col("_s")).cast("int")))
    every = F.explode(F.sequence(F.lit(0), F.col("_s") - 1))
    a = inc.select(group, F.col("_h").alias("_ha"), every.alias("_hb"),
                   F.col(node).alias("node_a"))
    b = inc.select(group, every.alias("_ha"), F.col("_h").alias("_hb"),
                   F.col(node).alias("node_b"))
    return (a.join(b, [group, "_ha", "_hb"])
             .where(F.col("node_a") < F.col("node_b"))
             .groupBy("node_a", "node_b").agg(F.count(F.lit(1)).alias("together"))
             .where(F.col("together") >= min_count))
