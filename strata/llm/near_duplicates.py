"""Groups of near-duplicate documents from an LSH forest over MinHash signatures.

A document is its set of distinct shingles, runs of ``SHINGLE`` words unless a caller names another
length; two documents are linked when they share at least 80 of every 100 shingles of their union.
Groups are the connected components.

* Documents with equal sets form one class, which one member stands for from then on.
* Every class gets a label in each of ``TREES`` trees: its smallest shingle hashes under the
  tree's hash functions, in a fixed order. Classes whose labels agree in the first ``DEPTH``
  values of a tree form a region. Two linked classes miss each other in one tree with
  probability 1 - 0.8^DEPTH at most, in all trees in 3 of a million cases.
* Inside a region classes are sorted by the rest of their labels. Neighbours, which have the
  longest common prefixes, are compared first, on full sets. Then the region is searched at
  its least depth, but only between classes that are not connected yet: a region of copies
  costs about one comparison each, and a mixed region is compared in full.
* A region that is too large for one task is cut into blocks, which are searched in a few trees.
  Members that the links found so far leave outside the region's main group are then compared
  with every other member, once for all cut regions that share this group, so no link is lost
  to the cut.

Only verified links reach the graph; regions with the same members are searched once.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.bytepairs import spread
from strata.llm.naming import without
from strata.llm.words import SPACE, Words, grams, mix, pieces
from strata.operators.graph import connected_components
from strata.session import checkpoint_dir, sized
from strata.sources.tables import table_path

#: Words in a shingle. Shorter ones call texts alike that differ in several scattered words.
SHINGLE = 5
TREES = 32
DEPTH = 5
#: Classes of a region that one task compares; larger regions are cut into blocks.
BLOCK = 512
#: Trees in which the blocks of a cut region are searched before the outsiders are.
CUT_TREES = 8
#: Links need at least this share of the union, in hundredths.
LEAST_SHARE = 80

_FACTORS = (mix(np.arange(1000, 1000 + TREES * DEPTH, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
_SALTS = (mix(np.arange(5000, 5000 + TREES * DEPTH, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32)


def shingle_sets(texts: pa.Array, length: int = SHINGLE) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of every text, end to end, and where each text begins.

    A text of fewer than ``length`` words is one shingle; one without words has none.
    """
    words = Words(texts, SPACE)
    hashes, counts = words.hashes(), np.diff(words.first)
    if not len(hashes):
        return hashes, np.zeros(len(counts) + 1, np.int64)
    sizes = np.where(counts > 0, np.maximum(counts - length + 1, 1), 0)
    first = np.r_[0, np.cumsum(sizes)]
    padded = np.append(hashes, np.zeros(length - 1, np.uint64))
    shingles = grams(padded, length)[spread(words.first[:-1], sizes)]
    for n in range(1, length):
        short = np.flatnonzero(counts == n)
        shingles[first[short]] = mix(grams(padded, n)[words.first[short]])
    for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
        shingles[a:b].sort()
    fresh = np.ones(len(shingles), bool)
    fresh[1:] = shingles[1:] != shingles[:-1]
    fresh[first[:-1][sizes > 0]] = True
    return shingles[fresh], np.r_[0, np.cumsum(fresh)][first]


def _lists(bounds: pa.Array, values: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(bounds, pa.array(np.ascontiguousarray(values).view(np.int64).reshape(-1)))


def _signatures(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for batch in pieces(whole, "text"):
            sets, first = shingle_sets(batch.column("text"), length)
            sizes = np.diff(first)
            some = sizes > 0
            starts = first[:-1][some]
            least = np.zeros((batch.num_rows, TREES * DEPTH), np.uint32)
            one, two = np.zeros((2, batch.num_rows), np.uint64)
            if len(sets):
                one[some] = np.add.reduceat(mix(sets), starts)
                two[some] = np.add.reduceat(mix(~sets), starts)
                short = (sets >> np.uint64(32)).astype(np.uint32)
                for i, (factor, salt) in enumerate(zip(_FACTORS, _SALTS)):
                    least[some, i] = np.minimum.reduceat((short ^ salt) * factor, starts)
            trees = least.reshape(-1, TREES, DEPTH).astype(np.uint64)
            region = np.broadcast_to(np.arange(TREES, dtype=np.uint64), trees.shape[:2])
            for level in range(DEPTH):
                region = mix(region ^ trees[:, :, level])
            following = np.roll(trees, -1, axis=1)
            rest = (following[:, :, 0] << np.uint64(31)) | (following[:, :, 1] >> np.uint64(1))
            bounds = pa.array(np.arange(batch.num_rows + 1, dtype=np.int32) * TREES)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(sizes), pa.array(one.view(np.int64)),
                 pa.array(two.view(np.int64)), _lists(bounds, region), _lists(bounds, rest)],
                ["id", "size", "one", "two", "regions", "rests"])


class _Region:
    """Classes of one region, compared until every link is known or implied."""

    def __init__(self, sets: list[np.ndarray]):
        self.sets = sets
        self.group = np.arange(len(sets))
        self.links: list[tuple[int, int]] = []

    def join(self, a: int, b: int) -> None:
        if self.group[a] != self.group[b]:
            self.group[self.group == self.group[b]] = self.group[a]
            self.links.append((a, b))

    def near(self, a: int, b: int) -> bool:
        x, y = self.sets[a], self.sets[b]
        if 100 * min(len(x), len(y)) < LEAST_SHARE * max(len(x), len(y)):
            return False
        both = np.concatenate([x, y])
        both.sort()
        shared = int(np.count_nonzero(both[1:] == both[:-1]))
        return 100 * shared >= LEAST_SHARE * (len(both) - shared)

    def search(self) -> list[tuple[int, int]]:
        for a in range(len(self.sets) - 1):
            if self.near(a, a + 1):
                self.join(a, a + 1)
        if len(self.sets) > 2 and len(np.unique(self.group)) > 1:
            self.compare_rest()
        return self.links

    def compare_rest(self) -> None:
        """Every class outside the largest group against all others at once."""
        sizes = np.array([len(s) for s in self.sets])
        starts = np.r_[0, np.cumsum(sizes)[:-1]]
        values, at = np.unique(np.concatenate(self.sets), return_inverse=True)
        main = np.bincount(self.group).argmax()
        marked = np.zeros(len(values), bool)
        for a in np.flatnonzero(self.group != main).tolist():
            if (self.group == self.group[a]).all():
                return
            own = at[starts[a]:starts[a] + sizes[a]]
            marked[own] = True
            shared = np.add.reduceat(marked[at], starts, dtype=np.int64)
            marked[own] = False
            for b in np.flatnonzero(100 * shared >= LEAST_SHARE * (sizes + sizes[a] - shared)).tolist():
                self.join(a, b)


def _links(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Links among rows (region, block, rest, id, text) that come sorted by these columns."""
    key, ids, sets = None, [], []

    def done() -> pa.RecordBatch | None:
        links = _Region(sets).search() if len(ids) > 1 else []
        if not links:
            return None
        return pa.RecordBatch.from_arrays([pa.array([ids[a] for a, _ in links], pa.int64()),
                                           pa.array([ids[b] for _, b in links], pa.int64())], ["u", "v"])

    for whole in batches:
        for batch in pieces(whole, "text"):
            flat, first = shingle_sets(batch.column("text"), length)
            keys = zip(batch.column("region").to_pylist(), batch.column("block").to_pylist())
            for i, (now, one) in enumerate(zip(keys, batch.column("id").to_pylist())):
                if now != key:
                    if (out := done()) is not None:
                        yield out
                    key, ids, sets = now, [], []
                if not ids or ids[-1] != one:
                    ids.append(one)
                    sets.append(flat[first[i]:first[i + 1]].copy())
    if (out := done()) is not None:
        yield out


def _search(members: DataFrame, texts: DataFrame, length: int) -> DataFrame:
    """Links (u, v) inside every (region, block) of ``members`` (region, block, rest, id).

    The ids of the members are written first. Spark knows their size then: while it is under the broadcast
    threshold, only the members' texts are shuffled.
    """
    wanted = texts.join(sized(members.select("id").distinct(), "members"), "id", "left_semi")
    return (members.join(wanted, "id").select("region", "block", "rest", "id", "text")
            .repartition("region", "block").sortWithinPartitions("region", "block", "rest", "id")
            .mapInArrow(partial(_links, length=length), "u long, v long"))


def _outside_main(cut: DataFrame, groups: DataFrame) -> DataFrame:
    """Members (region, block, rest, id) that put every class of a cut region that is not in the
    region's main group together with all other classes of the region.

    Cut regions with the same main group are searched as one, so a group that fills a region
    in every tree is read once and not once per tree.
    """
    placed = cut.join(groups.withColumnRenamed("node", "id"), "id")
    main = (placed.groupBy("region", "component").agg(F.count("id").alias("n"))
            .groupBy("region").agg(F.max_by("component", "n").alias("main")))
    merged = (placed.join(main, "region").groupBy("main", "id")
              .agg(F.min("rest").alias("rest"), F.first("component").alias("component"))
              .withColumn("outside", F.col("component") != F.col("main")))
    sizes = (merged.groupBy("main")
             .agg(F.ceil(F.count_if("outside") / BLOCK).cast("long").alias("parts"),
                  F.ceil(F.count("id") / BLOCK).cast("long").alias("blocks")).where("parts > 0"))
    merged = merged.join(sizes, "main").select(
        "*", F.pmod(F.xxhash64("id"), "blocks").alias("block"),
        F.pmod(F.xxhash64("id", "rest"), "parts").alias("part")).checkpoint()
    every = merged.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
    outside = merged.where("outside").withColumn(
        "block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    return every.unionByName(outside).select(
        F.col("main").alias("region"), (F.col("part") * F.col("blocks") + F.col("block")).alias("block"),
        "rest", "id").distinct()


def _merged(groups: DataFrame, links: DataFrame) -> DataFrame:
    """The groups (node, component) after links between their nodes; only linked groups are searched."""
    ends = [groups.select(F.col("node").alias(end), F.col("component").alias(f"{end}_group")) for end in ("u", "v")]
    between = (links.join(ends[0], "u").join(ends[1], "v").where("u_group <> v_group")
               .select(F.col("u_group").alias("u"), F.col("v_group").alias("v")).distinct().checkpoint())
    if between.isEmpty():
        return groups
    linked = between.select(F.explode(F.array("u", "v")).alias("node")).distinct()
    merged = connected_components(linked, between).select(F.col("node").alias("component"), F.col("component").alias("whole"))
    return groups.join(merged, "component", "left").select("node", F.coalesce("whole", "component").alias("component"))


def near_duplicates(docs: DataFrame, length: int = SHINGLE) -> DataFrame:
    """(id, n_shingles, component_id, kept) for every row of ``docs`` (id long, text).

    Texts are compared by shingles of ``length`` words. ``component_id`` is the smallest id of the row's group and ``kept`` marks the row that has
    it. Documents without words are linked with nothing. Rows that share an id are one
    document each and must have the same text; rows without an id are never linked, have no
    group and are kept.
    """
    checkpoint_dir(docs.sparkSession)
    signed = docs.mapInArrow(partial(_signatures, length=length), "id long, size long, one long, two long, "
                                                                  "regions array<long>, rests array<long>").checkpoint()
    same = ["size", "one", "two"]
    classes = (signed.where("size > 0 AND id IS NOT NULL").groupBy(*same)
               .agg(F.min("id").alias("rep")))
    labels = (signed.join(classes.select(F.col("rep").alias("id")), "id", "left_semi")
              .select("id", F.posexplode(F.arrays_zip("regions", "rests")).alias("tree", "at"))
              .select("id", "tree", F.col("at.regions").alias("region"), F.col("at.rests").alias("rest")))
    regions = (labels.groupBy("region")
               .agg(F.count("id").alias("n"), F.sum(F.xxhash64("id").cast("decimal(20,0)")).alias("who"))
               .where("n > 1").groupBy("n", "who").agg(F.min("region").alias("region")).drop("who"))
    blocks = F.ceil(F.col("n") / BLOCK).cast("long")
    members = labels.join(regions, "region").select(
        "region", F.pmod(F.xxhash64("id", "region"), blocks).alias("block"), "rest", "id",
        "tree", blocks.alias("blocks")).distinct().checkpoint()
    texts = docs.where("id IS NOT NULL")
    links = _search(members.where((F.col("blocks") == 1) | (F.col("tree") < CUT_TREES)), texts, length).checkpoint()
    nodes = classes.select(F.col("rep").alias("node"))
    groups = connected_components(nodes, links)

    cut = members.where("blocks > 1")
    if not cut.isEmpty():
        groups = groups.checkpoint()
        late = _search(_outside_main(cut, groups).checkpoint(), texts, length).checkpoint()
        groups = _merged(groups, late)

    named = classes.join(groups, F.col("rep") == F.col("node")).select(*same, "component")
    out = signed.select("id", *same).join(named, same, "left")
    component = F.when(F.col("id").isNotNull(), F.coalesce("component", "id"))
    return out.select("id", F.col("size").alias("n_shingles"), component.alias("component_id"),
                      F.coalesce(F.col("id") == component, F.lit(True)).alias("kept"))


def document_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """The near-duplicate group of every row of ``documents``, by two-word shingles."""
    docs = spark.read.parquet(table_path(source_dir, "documents")).selectExpr("doc_id AS id", "text")
    return near_duplicates(docs, 2).withColumnRenamed("id", "doc_id")


def distinct_documents(docs: DataFrame, length: int = SHINGLE) -> DataFrame:
    """One row of every near-duplicate group of ``docs``, with the columns of ``docs``.

    Rows that share ``doc_id`` must have the same text; one of them stays. Rows without one are all kept.
    """
    dropped = near_duplicates(docs.selectExpr("doc_id AS id", "text"), length).where("NOT kept")
    kept = without(docs, dropped.select(F.col("id").cast("string").alias("key")))
    repeated = sized(docs.where("doc_id IS NOT NULL").groupBy(F.col("doc_id").alias("_repeated")).count()
                     .where("count > 1").select("_repeated"), "repeated")
    again = F.col("doc_id") == F.col("_repeated")
    return kept.join(repeated, again, "left_anti").unionByName(
        kept.join(repeated, again, "left_semi").dropDuplicates(["doc_id"]))
