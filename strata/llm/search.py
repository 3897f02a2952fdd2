"""Ranked lexical search: the best documents for every query, by weighted term counts.

Terms are lower-cased alphanumeric words. A term weighs more the fewer documents hold it, counts
less the more often a document repeats it, and less in documents longer than the average. All
scores are whole numbers, so they do not depend on the order of additions.

Documents stay where they are: each task indexes its rows batch by batch and evaluates every query
term at a time, rarest first. As soon as the remaining terms together could not lift a new
document to the k-th best score known, no further document is taken up, and those taken up
receive the rest of their exact scores. What a task has found so far raises the bar for its next
batches. Only each batch's best rows leave it.

Queries travel to the tasks in blocks of limited size, each with the counts of its own terms.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.words import NOT_ALNUM, Words, pieces
from strata.sources.tables import table_path

#: Documents returned for a query.
BEST = 20
#: Characters of query text sent to the tasks at once; a longer single query is sent alone.
BLOCK_CHARS = 4_000_000

_DOCUMENTS, _WORDS = -1, -2


@dataclass
class Queries:
    """A block of queries over a list of distinct terms.

    Query q has the terms ``term[first[q]:first[q + 1]]``, each ``times`` often.
    """

    ids: pa.Array
    terms: np.ndarray
    first: np.ndarray
    term: np.ndarray
    times: np.ndarray


@dataclass
class Statistics:
    """What scores need to know of all documents: (number with a term, their terms), and the
    number of documents and the weight of every query term."""

    documents: int
    words: int
    holding: np.ndarray
    weight: np.ndarray


def _queries(ids: list, texts: list[str | None], kind: pa.DataType) -> Queries:
    words = Words(pa.array(texts, pa.string()), NOT_ALNUM)
    terms, which = np.unique(words.hashes(), return_inverse=True)
    pairs, times = np.unique(words.text * max(len(terms), 1) + which, return_counts=True)
    first = np.searchsorted(pairs, np.arange(len(texts) + 1) * max(len(terms), 1))
    return Queries(pa.array(ids, kind), terms, first, pairs % max(len(terms), 1), times)


def _query_blocks(items: DataFrame) -> Iterator[Queries]:
    kind = pa.string() if items.schema["id"].dataType.typeName() == "string" else pa.int64()
    ids, texts, size = [], [], 0
    for row in items.select("id", "text").toLocalIterator():
        if ids and size + len(row["text"] or "") > BLOCK_CHARS:
            yield _queries(ids, texts, kind)
            ids, texts, size = [], [], 0
        ids.append(row["id"])
        texts.append(row["text"])
        size += len(row["text"] or "")
    if ids:
        yield _queries(ids, texts, kind)


def _postings(batch: pa.RecordBatch, terms: np.ndarray) -> tuple[np.ndarray, ...]:
    """Number of terms of every row, and (term, row, times) of the query terms, by term."""
    lengths, keys, row = [], [], 0
    for piece in pieces(batch, "text"):
        words = Words(piece.column("text"), NOT_ALNUM)
        hashes = words.hashes()
        at = np.minimum(np.searchsorted(terms, hashes), len(terms) - 1)
        known = terms[at] == hashes
        lengths.append(np.diff(words.first))
        keys.append(at[known] * batch.num_rows + words.text[known] + row)
        row += piece.num_rows
    key, times = np.unique(np.concatenate(keys), return_counts=True)
    return np.concatenate(lengths), key // batch.num_rows, key % batch.num_rows, times


def _statistics(docs: DataFrame, queries: Queries) -> Statistics:
    shared = docs.sparkSession.sparkContext.broadcast(queries.terms)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        holding, documents, words = np.zeros(len(shared.value), np.int64), 0, 0
        for batch in batches:
            if batch.num_rows:
                lengths, term, _, _ = _postings(batch, shared.value)
                holding += np.bincount(term, minlength=len(holding))
                documents += int(np.count_nonzero(lengths))
                words += int(lengths.sum())
        held = np.flatnonzero(holding)
        yield pa.RecordBatch.from_arrays([pa.array(np.r_[_DOCUMENTS, _WORDS, held]),
                                          pa.array(np.r_[documents, words, holding[held]])], ["term", "n"])

    sums = dict(docs.select("text").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n")).collect())
    documents = sums.get(_DOCUMENTS, 0)
    holding = np.array([sums.get(i, 0) for i in range(len(queries.terms))], np.int64)
    weight = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * df + 1))) for df in holding.tolist()],
                      np.int64)
    return Statistics(documents, sums.get(_WORDS, 0), holding, weight)


class _Search:
    """The queries of a block over the batches of one task."""

    def __init__(self, queries: Queries, known: Statistics, best: int):
        self.queries, self.known, self.best = queries, known, best
        #: The best scores found for every query, ascending; 0 stands for none.
        self.top = np.zeros((len(queries.ids), best), np.int64)
        self.plans = []
        for a, b in zip(queries.first[:-1].tolist(), queries.first[1:].tolist()):
            term, times = queries.term[a:b], queries.times[a:b]
            rare_first = np.argsort(known.holding[term], kind="stable")
            self.plans.append((term[rare_first], (times * known.weight[term])[rare_first]))

    def scan(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        """The rows of the batch that may be among the best of a query."""
        lengths, term, row, times = _postings(batch, self.queries.terms)
        damping = 75 + (25 * lengths * self.known.documents) // max(self.known.words, 1)
        gain = (1_000_000_000 * times) // (1000 * times + 12 * damping[row])
        first = np.searchsorted(term, np.arange(len(self.queries.terms) + 1))
        held = np.flatnonzero(np.diff(first))
        peak = np.zeros(len(self.queries.terms), np.int64)
        if len(held):
            peak[held] = np.maximum.reduceat(gain, first[held])
        order = np.empty(batch.num_rows, np.int64)
        order[pc.sort_indices(batch.column("id")).to_numpy()] = np.arange(batch.num_rows)
        found = []
        for q, (terms, weights) in enumerate(self.plans):
            some = peak[terms] * weights > 0
            scores, least = self._scores(terms[some], weights[some], first, row, gain, peak, batch.num_rows,
                                         int(self.top[q, 0]))
            rows = np.flatnonzero((scores > 0) & (scores >= least))
            rows = rows[np.lexsort([order[rows], -scores[rows]])[:self.best]]
            if len(rows):
                self.top[q] = np.sort(np.r_[self.top[q], scores[rows]])[-self.best:]
                found.append((np.full(len(rows), q), rows, scores[rows]))
        query, rows, scores = (np.concatenate([f[i] for f in found] or [np.empty(0, np.int64)]) for i in range(3))
        return pa.RecordBatch.from_arrays(
            [pa.array(query), self.queries.ids.take(pa.array(query)), batch.column("id").take(pa.array(rows)),
             pa.array(scores)], ["query", "item", "id", "score"])

    def _scores(self, terms: np.ndarray, weights: np.ndarray, first: np.ndarray, row: np.ndarray,
                gain: np.ndarray, peak: np.ndarray, n: int, least: int) -> tuple[np.ndarray, int]:
        """Scores of all rows that can reach ``least``, and the k-th best score known."""
        scores = np.zeros(n, np.int64)
        remaining = np.cumsum((peak[terms] * weights)[::-1])[::-1]
        taking_up = True
        for t, weight, bound in zip(terms.tolist(), weights.tolist(), remaining.tolist()):
            taking_up = taking_up and bound >= least
            rows, gains = row[first[t]:first[t + 1]], gain[first[t]:first[t + 1]]
            if not taking_up:
                live = scores[rows] > 0
                rows, gains = rows[live], gains[live]
            scores[rows] += weight * gains
            if taking_up and n >= self.best:
                least = max(least, int(np.partition(scores, n - self.best)[n - self.best]))
        return scores, least


def search(docs: DataFrame, items: DataFrame, best: int = BEST) -> DataFrame:
    """(item, rank, id, score) of the ``best`` highest-scoring rows of ``docs`` (id, text) for every
    row of ``items`` (id, text); fewer where fewer score above 0.

    Equal scores rank by ascending id, a NULL id last. NULL or wordless texts are never found and find
    nothing. Repeated rows are documents, or queries, of their own. Ids are longs or strings.
    """
    kinds = {f.name: f.dataType.simpleString() for f in docs.schema}
    item_kind = "string" if items.schema["id"].dataType.typeName() == "string" else "bigint"
    schema = f"query bigint, item {item_kind}, id {kinds['id']}, score bigint"
    context = docs.sparkSession.sparkContext
    results = []
    for queries in _query_blocks(items):
        if len(queries.terms):
            shared = context.broadcast((queries, _statistics(docs, queries)))

            def scan(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
                task = _Search(*shared.value, best)
                for batch in batches:
                    if batch.num_rows:
                        yield task.scan(batch)

            order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("id"))
            results.append(docs.select("id", "text").mapInArrow(scan, schema)
                           .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best))
    found = reduce(DataFrame.unionByName, results) if results else (
        docs.sparkSession.createDataFrame([], schema).withColumn("rank", F.lit(0)))
    return found.select("item", "rank", "id", "score")


def benchmark_matches(spark: SparkSession, source_dir: str) -> DataFrame:
    """The documents most like every row of ``benchmark``."""
    docs = spark.read.parquet(table_path(source_dir, "documents")).selectExpr("doc_id AS id", "text")
    items = spark.read.parquet(table_path(source_dir, "benchmark")).selectExpr("item_id AS id", "text")
    return search(docs, items).selectExpr("item AS item_id", "rank", "id AS doc_id", "score")
