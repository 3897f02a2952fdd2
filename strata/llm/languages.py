"""Language identification by prediction by partial matching.

For every language, training texts give counts of each byte after its 0 to ``ORDER``
preceding bytes, frozen once learned. A byte costs its code length in the longest context
that has seen it, plus an escape for every longer context that has not. The language whose
statistics encode a text in the fewest bits is predicted. Contexts start at the blank before a
word, so a word costs the same wherever it stands and each distinct word of a run of texts is
scored once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.bytepairs import spread
from strata.llm.words import NOT_ALNUM, Words, pieces
from strata.session import sized
from strata.sources.tables import table_path

ORDER = 4
#: About how many texts of each language are learned from.
TEXTS_PER_LANGUAGE = 2000
UNKNOWN = "und"

#: Words of letters: digits separate as well.
_SEPARATORS = NOT_ALNUM.copy()
_SEPARATORS[ord("0"):ord("9") + 1] = True


def _padded(words: Words, which: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bytes of the words with a blank on both sides, their word, and each one's offset in it."""
    sizes = (words.end - words.start)[which] + 2
    data = words.data[np.clip(spread(words.start[which] - 1, sizes), 0, len(words.data) - 1)].copy()
    ends = np.cumsum(sizes)
    data[ends - 1] = data[ends - sizes] = 0x20
    return data, np.repeat(np.arange(len(which)), sizes), spread(np.zeros(len(which), np.int64), sizes)


def _contexts(data: np.ndarray, offset: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each order: positions that have such a context, and context and byte in one number."""
    key = data.astype(np.int64)
    for order in range(ORDER + 1):
        if order:
            key = key.copy()
            key[order:] |= data[:-order].astype(np.int64) << (8 * order)
        at = np.flatnonzero(offset >= max(order, 1))
        yield order, at, key[at] | (order << 56)


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for batch in pieces(whole, "text"):
            words = Words(batch.column("text"), _SEPARATORS)
            langs = pc.dictionary_encode(batch.column("lang"))
            of_text = langs.indices.to_numpy(zero_copy_only=False)
            for number, lang in enumerate(langs.dictionary.to_pylist()):
                mine = np.flatnonzero(of_text[words.text] == number)
                if len(mine):
                    data, _, offset = _padded(words, mine)
                    keys, n = np.unique(np.concatenate([k for _, _, k in _contexts(data, offset)]),
                                        return_counts=True)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([lang] * len(keys), pa.string()), pa.array(keys), pa.array(n)],
                        ["lang", "key", "n"])


class ContextTrees:
    """Frozen statistics of all languages; sizes follow from the texts learned from."""

    def __init__(self, langs: np.ndarray, keys: np.ndarray, counts: np.ndarray):
        self.langs, lang = np.unique(langs.astype(str), return_inverse=True)
        self.keys, at = np.unique(keys, return_inverse=True)
        seen = np.zeros((len(self.keys), len(self.langs)), np.float64)
        seen[at, lang] = counts
        self.contexts, parent = np.unique(self.keys >> 8, return_inverse=True)
        total, kinds = np.zeros((2, len(self.contexts), len(self.langs)))
        np.add.at(total, parent, seen)
        np.add.at(kinds, parent, seen > 0)
        with np.errstate(divide="ignore", invalid="ignore"):
            self.escape = np.where(total > 0, np.log2((total + kinds) / kinds), 0)
            cost = np.log2((total + kinds)[parent] / seen)
        order = self.keys >> 56
        shorter = np.searchsorted(self.keys, self._shorter(self.keys, order))
        for k in range(ORDER + 1):
            at = np.flatnonzero(order == k)
            below = cost[shorter[at]] if k else 8.0
            cost[at] = np.where(seen[at] > 0, cost[at], self.escape[parent[at]] + below)
        self.cost = cost

    @staticmethod
    def _shorter(keys: np.ndarray, order: np.ndarray) -> np.ndarray:
        """The same bytes without the first, one order lower."""
        less = np.maximum(order - 1, 0)
        return (keys & ((np.int64(1) << (8 * (less + 1))) - 1)) | (less << 56)

    @staticmethod
    def _find(table: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = np.minimum(np.searchsorted(table, wanted), len(table) - 1)
        return at, table[at] == wanted

    def word_bits(self, words: Words, which: np.ndarray) -> np.ndarray:
        """Code length of each word in every language."""
        data, word, offset = _padded(words, which)
        bits = np.zeros((len(data), len(self.langs)), np.float32)
        open_ = offset >= 1
        for order, at, keys in reversed(list(_contexts(data, offset))):
            left = open_[at]
            at, keys = at[left], keys[left]
            entry, known = self._find(self.keys, keys)
            bits[at[known]] += self.cost[entry[known]]
            open_[at[known]] = False
            at, keys = at[~known], keys[~known]
            context, known = self._find(self.contexts, keys >> 8)
            bits[at[known]] += self.escape[context[known]]
        bits[open_] += 8
        return np.add.reduceat(bits, np.flatnonzero(offset == 0))


def learn(labelled: DataFrame, per_language: int = TEXTS_PER_LANGUAGE) -> ContextTrees | None:
    """Statistics from about ``per_language`` texts of each language of ``labelled``
    (id, text, lang), chosen by a hash of the id; None without any text.

    Only counts of short byte strings of these texts reach the driver.
    """
    usable = labelled.where("text IS NOT NULL AND lang IS NOT NULL")
    # One row a language, sent to the texts, since a few languages hold most of them.
    share = sized(usable.groupBy(F.col("lang").alias("known"))
                  .agg((per_language / F.count("lang")).alias("share")), "shares")
    chosen = (usable.join(share, F.col("lang") == F.col("known"))
              .where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < F.col("share") * 1_000_000))
    found = (chosen.select("text", "lang").mapInArrow(_counts, "lang string, key long, n long")
             .groupBy("lang", "key").agg(F.sum("n").alias("n")).toPandas())
    return ContextTrees(found["lang"].to_numpy(), found["key"].to_numpy(), found["n"].to_numpy()) if len(found) else None


def identify(docs: DataFrame, trees: ContextTrees | None) -> DataFrame:
    """(id, lang_pred, score) for every row of ``docs`` (id, text).

    ``score`` is the share of the predicted language when the code lengths per byte are read
    as probabilities. Texts that are NULL or have no letter are ``und`` with score 0, as is
    every text if nothing was learned.
    """
    shared = docs.sparkSession.sparkContext.broadcast(trees)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees = shared.value
        for whole in batches:
            for batch in pieces(whole, "text"):
                texts = batch.column("text")
                lettered = pc.fill_null(pc.match_substring_regex(texts, r"\p{L}"), False).to_numpy(zero_copy_only=False)
                names, scores = np.full(batch.num_rows, UNKNOWN, object), np.zeros(batch.num_rows)
                if trees is not None and lettered.any():
                    words = Words(texts, _SEPARATORS)
                    _, sample, which = np.unique(words.hashes(), return_index=True, return_inverse=True)
                    bits = trees.word_bits(words, sample)[which].astype(np.float64)
                    sums = np.r_[np.zeros((1, bits.shape[1])), np.cumsum(bits, axis=0)]
                    total = sums[words.first[1:]] - sums[words.first[:-1]]
                    best = total.argmin(axis=1)
                    size = np.maximum(np.diff(words.bounds), 1)[:, None]
                    weight = np.exp2((total.min(axis=1, keepdims=True) - total) * 20 / size)
                    names[lettered] = trees.langs[best][lettered]
                    scores[lettered] = (1 / weight.sum(axis=1))[lettered]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id"), pa.array(names, pa.string()), pa.array(scores)],
                    ["id", "lang_pred", "score"])

    kind = docs.schema["id"].dataType.simpleString()
    return docs.select("id", "text").mapInArrow(scan, f"id {kind}, lang_pred string, score double")


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The predicted language of every row of ``documents``; a third of the ids is held out."""
    docs = spark.read.parquet(table_path(source_dir, "documents")).withColumnRenamed("doc_id", "id")
    held_out = F.crc32(F.col("id").cast("string").cast("binary")) % 3 == 1
    found = identify(docs, learn(docs.where(~held_out)))
    return found.select(F.col("id").alias("doc_id"), held_out.alias("held_out"), "lang_pred", "score")
