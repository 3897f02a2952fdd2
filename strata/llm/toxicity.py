"""Toxicity scores from a subsequence string kernel and a support vector machine.

Two strings are alike by the three-letter subsequences they share, where skipped letters
weaken a match (``DECAY`` for each). Words keep letters and digits only, so an insult still
matches its landmark with characters put in between, or with another ending. Letters that
stand alone one after another are read as one word, so a spelled-out insult matches too.

Landmarks are the short strings most typical of toxic training texts. A text's features are,
for each landmark, its most similar word; the Nyström map turns them into coordinates in the
kernel's space, where a linear machine separates the labelled texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.bytepairs import spread
from strata.llm.words import NOT_ALNUM, SPACE, Words, pieces
from strata.sources.tables import table_path

#: Labelled texts that are learned from at most.
TRAINING_TEXTS = 20_000
LANDMARKS = 96
STEM = 5
DECAY = 0.5
GAP = 2
#: Similarities up to here say nothing and count as 0.
FLOOR = 0.5
WORDS_AT_ONCE = 1000

#: 64 symbols: 0 is a word's edge, then a-z, 0-9, and what a longer code point ends with.
_SYMBOL = np.zeros(256, np.int64)
_SYMBOL[97:123] = np.arange(1, 27)
_SYMBOL[48:58] = np.arange(27, 37)
_SYMBOL[128:192] = 37 + np.arange(64) % 27
_DROPPED = NOT_ALNUM.copy()
_DROPPED[192:] = True
_STEPS = [(a, b) for a in range(1, GAP + 2) for b in range(1, GAP + 2)]


def _joined(texts: pa.Array) -> Words:
    """The texts' words, where words of one letter that follow each other are one word."""
    words = Words(texts, SPACE)
    letters = np.r_[0, np.cumsum(~_DROPPED[words.data])]
    short = letters[words.end] - letters[words.start] <= 1
    head = np.ones(len(words), bool)
    head[1:] = ~(short[1:] & short[:-1] & (words.text[1:] == words.text[:-1]))
    words.start, words.end = words.start[head], words.end[np.r_[head[1:], True][:len(head)]]
    words.text = words.text[head]
    words.first = np.r_[0, np.cumsum(head)][words.first]
    return words


def _letters(words: Words, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Symbols of the words with an edge on both sides, and the word of each."""
    sizes = (words.end - words.start)[which]
    data = words.data[spread(words.start[which], sizes)]
    keep = ~_DROPPED[data]
    word = np.repeat(np.arange(len(which)), sizes)[keep]
    edge = np.arange(len(which))
    owner = np.concatenate([edge, word, edge])
    order = np.argsort(owner, kind="stable")
    none = np.zeros(len(which), np.int64)
    return np.concatenate([none, _SYMBOL[data[keep]], none])[order], owner[order]


def _triples(symbols: np.ndarray, word: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
    """Subsequences of three symbols as numbers, their words and weights, by letters skipped."""
    for a, b in _STEPS:
        n = len(symbols) - a - b
        if n > 0:
            inside = np.flatnonzero(word[:n] == word[a + b:])
            code = (symbols[inside] << 12) | (symbols[inside + a] << 6) | symbols[inside + a + b]
            yield code, word[inside], DECAY ** (a + b - 2)


def _stems(symbols: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every run of ``STEM`` symbols of a word as a number, and its word."""
    n = len(symbols) - STEM + 1
    if n <= 0:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    inside = np.flatnonzero(word[:n] == word[STEM - 1:])
    code = np.zeros(len(inside), np.int64)
    for i in range(STEM):
        code = (code << 6) | symbols[inside + i]
    return code, word[inside]


class Landmarks:
    """Kernel values between words and a fixed list of stems."""

    def __init__(self, stems: np.ndarray):
        symbols = np.array([(int(s) >> (6 * (STEM - 1 - i))) & 63 for s in stems for i in range(STEM)], np.int64)
        stem = np.repeat(np.arange(len(stems)), STEM)
        found = [(c, o, np.full(len(c), w)) for c, o, w in _triples(symbols, stem)]
        codes, at = np.unique(np.concatenate([c for c, _, _ in found]), return_inverse=True)
        #: For each subsequence of any stem its number, else -1; and its weight in every stem.
        self.number = np.full(1 << 18, -1, np.int32)
        self.number[codes] = np.arange(len(codes))
        self.table = np.zeros((len(codes), len(stems)), np.float32)
        np.add.at(self.table, (at, np.concatenate([o for _, o, _ in found])), np.concatenate([w for _, _, w in found]))
        self.table /= (self.table ** 2).sum(axis=0)
        self.most = np.append(self.table.max(axis=1), 0).astype(np.float32)
        raw = self._similar(symbols, stem, len(stems))
        values, vectors = np.linalg.eigh((raw + raw.T) / 2)
        self.whiten = (vectors / np.sqrt(np.maximum(values, 0.05))) @ vectors.T

    def _similar(self, symbols: np.ndarray, word: np.ndarray, n: int) -> np.ndarray:
        """Kernel values of n words, whose symbols come sorted by word, with every landmark."""
        out = np.zeros((n, self.table.shape[1]), np.float32)
        for a in range(0, n, WORDS_AT_ONCE):
            b = min(a + WORDS_AT_ONCE, n)
            some = slice(*np.searchsorted(word, [a, b]))
            places, weights = [], []
            for code, owner, weight in _triples(symbols[some], word[some]):
                number = self.number[code]
                known = np.flatnonzero(number >= 0)
                places.append((owner[known] - a) * len(self.table) + number[known])
                weights.append(np.full(len(known), weight))
            if not places:
                continue
            counts = np.bincount(np.concatenate(places), np.concatenate(weights), (b - a) * len(self.table))
            out[a:b] = counts.astype(np.float32).reshape(b - a, -1) @ self.table
        return np.maximum(np.minimum(out, 1) - FLOOR, 0) / (1 - FLOOR)

    def features(self, words: Words, texts: int) -> np.ndarray:
        """For each text and landmark the similarity of the text's most similar word.

        A word's similarity to any landmark is at most the sum over its subsequences of the
        largest table entry, so words whose sum stays under ``FLOOR`` are left out unseen.
        """
        out = np.zeros((texts, self.table.shape[1]), np.float32)
        if not len(words):
            return out
        _, sample, which = np.unique(words.hashes(), return_index=True, return_inverse=True)
        symbols, word = _letters(words, sample)
        bound = np.zeros(len(sample))
        for code, owner, weight in _triples(symbols, word):
            bound += np.bincount(owner, self.most[self.number[code]] * weight, len(sample))
        near = np.flatnonzero(bound > FLOOR)
        place = np.full(len(sample), -1)
        place[near] = np.arange(len(near))
        mine = place[word] >= 0
        similar = self._similar(symbols[mine], place[word[mine]], len(near))
        told = np.append(similar.any(axis=1), False)
        at = np.flatnonzero(told[place[which]])
        if len(at):
            heads = np.flatnonzero(np.r_[True, np.diff(words.text[at]) > 0])
            out[words.text[at[heads]]] = np.maximum.reduceat(similar[place[which[at]]], heads)
        return out


@dataclass
class Model:
    landmarks: Landmarks
    weights: np.ndarray
    bias: float

    def score(self, words: Words, texts: int) -> np.ndarray:
        margin = self.landmarks.features(words, texts) @ self.weights + self.bias
        return 1 / (1 + np.exp(-np.clip(margin, -30, 30)))


def _stem_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many toxic and other texts of a run each stem stands."""
    for whole in batches:
        for batch in pieces(whole, "text"):
            words = _joined(batch.column("text"))
            if not len(words):
                continue
            _, sample, which = np.unique(words.hashes(), return_index=True, return_inverse=True)
            code, word = _stems(*_letters(words, sample))
            first = np.searchsorted(word, np.arange(len(sample) + 1))
            counts = np.diff(first)[which]
            pairs = np.unique((code[spread(first[which], counts)] << 24) | np.repeat(words.text, counts))
            toxic = batch.column("toxic").to_numpy(zero_copy_only=False)[pairs & 0xFFFFFF] == 1
            stems, at = np.unique(pairs >> 24, return_inverse=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(stems), pa.array(np.bincount(at, toxic).astype(np.int64)),
                 pa.array(np.bincount(at, ~toxic).astype(np.int64))], ["stem", "toxic", "other"])


def _separate(x: np.ndarray, y: np.ndarray, penalty: float = 1e-3) -> tuple[np.ndarray, float]:
    """Weights and bias of a linear machine with squared hinge loss, by Newton steps."""
    x = np.c_[x, np.ones(len(x))]
    w = np.zeros(x.shape[1])
    ridge = penalty * len(x) * np.eye(len(w))
    ridge[-1, -1] = 1e-6
    for _ in range(30):
        inside = y * (x @ w) < 1
        some = x[inside]
        new = np.linalg.solve(some.T @ some + ridge, some.T @ y[inside])
        if np.allclose(new, w, atol=1e-9):
            break
        w = new
    return w[:-1], w[-1]


def _calibrate(margin: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Slope and offset that turn margins into probabilities."""
    x, w = np.c_[margin, np.ones(len(margin))], np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        curve = (x * (p * (1 - p))[:, None]).T @ x + 1e-2 * np.eye(2)
        w = w + np.linalg.solve(curve, x.T @ (toxic - p) - 1e-2 * w)
    return w[0], w[1]


def learn(labelled: DataFrame) -> Model | None:
    """A model from rows (text, toxic) with toxic 0 or 1; None unless both labels occur.

    ``labelled`` holds ``TRAINING_TEXTS`` rows at most; its features reach the driver.
    """
    totals = {r["toxic"]: r["n"] for r in labelled.groupBy("toxic").agg(F.count("toxic").alias("n")).collect()}
    bad, good = totals.get(1, 0), totals.get(0, 0)
    if not bad or not good:
        return None
    expected = (F.col("toxic") + F.col("other")) * (bad / (bad + good))
    stems = (labelled.mapInArrow(_stem_counts, "stem long, toxic long, other long")
             .groupBy("stem").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))
             .orderBy(((F.col("toxic") - expected) / F.sqrt(expected + 1)).desc(), "stem").limit(LANDMARKS).collect())
    landmarks = Landmarks(np.array([r["stem"] for r in stems]))
    shared = labelled.sparkSession.sparkContext.broadcast(landmarks)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in pieces(whole, "text"):
                found = shared.value.features(_joined(batch.column("text")), batch.num_rows)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("toxic"), pa.array([row.tobytes() for row in found], pa.binary())], ["toxic", "x"])

    kind = labelled.schema["toxic"].dataType.simpleString()
    rows = labelled.mapInArrow(scan, f"toxic {kind}, x binary").toPandas()
    x = np.frombuffer(b"".join(rows["x"]), np.float32).reshape(len(rows), -1) @ landmarks.whiten
    toxic = rows["toxic"].to_numpy() == 1
    weights, bias = _separate(x, np.where(toxic, 1.0, -1.0))
    slope, offset = _calibrate(x @ weights + bias, toxic)
    return Model(landmarks, landmarks.whiten @ weights * slope, bias * slope + offset)


def toxicity(docs: DataFrame, model: Model | None) -> DataFrame:
    """(id, score, predicted) for every row of ``docs`` (id, text).

    NULL and empty texts score as texts without any toxic word; without a model all score 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in pieces(whole, "text"):
                score = (shared.value.score(_joined(batch.column("text")), batch.num_rows)
                         if shared.value else np.zeros(batch.num_rows))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id"), pa.array(score.astype(np.float64)),
                     pa.array((score >= 0.5).astype(np.int32))], ["id", "score", "predicted"])

    kind = docs.schema["id"].dataType.simpleString()
    return docs.select("id", "text").mapInArrow(scan, f"id {kind}, score double, predicted int")


def document_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity of every row of ``documents``, learned from ``labels``; a fifth is held out."""
    docs = spark.read.parquet(table_path(source_dir, "documents")).withColumnRenamed("doc_id", "id")
    held_out = F.crc32(F.col("id").cast("string").cast("binary")) % 5 == 0
    chosen = (spark.read.parquet(table_path(source_dir, "labels")).selectExpr("doc_id AS id", "toxic")
              .where(F.col("toxic").isin(0, 1) & ~held_out).orderBy(F.xxhash64("id")).limit(TRAINING_TEXTS))
    labelled = docs.select("id", "text").join(F.broadcast(chosen), "id").select("text", "toxic")
    return toxicity(docs, learn(labelled)).select(F.col("id").alias("doc_id"), held_out.alias("held_out"), "score", "predicted")
