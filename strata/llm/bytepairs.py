"""Byte-level byte-pair encoding of whole texts, and decoding.

A rank file lists byte pieces in the order in which they were learned; a piece's rank is its
id. Texts are split into words; ranked merges are then folded over the byte arrays of all
distinct words of a run of texts at once, and every occurrence takes its word's ids. Ids are
those that merging the lowest-ranked neighbours one by one, leftmost first, gives. Decoding
concatenates the pieces.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, StructField, StructType

from strata.llm.words import SPACE, Words, pieces
from strata.sources.tables import table_path

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
#: How texts are cut into words before merging, as the rank files expect it.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_WHITE, _LETTER, _DIGIT, _OTHER, _UNCLEAR = range(5)
_CLASS = np.full(256, _UNCLEAR, np.uint8)
_CLASS[:128] = [_LETTER if chr(b).isalpha() else _DIGIT if chr(b).isdigit() else _OTHER for b in range(128)]
_CLASS[SPACE] = _WHITE
_CLASS[ord("'")] = _UNCLEAR
_NONE = np.int64(1 << 40)
#: Bytes of text encoded at once when ids are written; the work arrays are many times larger.
ENCODE_BYTES = 1_000_000


def read_ranks(path: str) -> list[bytes]:
    """The pieces of a rank file, by id."""
    with open(path, "rb") as file:
        rows = [line.split() for line in file if line.strip()]
    ranks = {int(rank): base64.b64decode(piece) for piece, rank in rows}
    return [ranks[i] for i in range(len(ranks))]


@dataclass
class Encoded:
    """Ids of a run of texts: text t has ``ids[first[t]:first[t + 1]]``."""

    ids: np.ndarray
    first: np.ndarray


class BytePairs:
    """An encoder for one list of pieces. Its tables have a size set by the vocabulary."""

    def __init__(self, vocabulary: list[bytes]):
        self.vocabulary = vocabulary
        self.lengths = np.array([len(p) for p in vocabulary], np.int64)
        known = {piece: i for i, piece in enumerate(vocabulary)}
        self.single = np.array([known[bytes([b])] for b in range(256)], np.int64)
        merges = [(known[p[:k]], known[p[k:]], i) for i, p in enumerate(vocabulary)
                  for k in range(1, len(p)) if p[:k] in known and p[k:] in known]
        #: Pieces that only later pieces extend: all their merges may be done at once, since the
        #: pairs that arise rank after them.
        self.steady = np.ones(len(vocabulary), bool)
        self.steady[[part for a, b, i in merges for part in (a, b) if part > i]] = False
        self._place(merges)

    def _place(self, merges: list[tuple[int, int, int]]) -> None:
        """One table for all pairs: pair (a, b) is at ``shift[a] + b``, owned by a."""
        rows: dict[int, list[tuple[int, int]]] = {}
        for a, b, i in merges:
            rows.setdefault(a, []).append((b, i))
        size = len(self.vocabulary)
        self.shift = np.zeros(size, np.int64)
        owner = np.full(size + 4 * len(merges) + size, -1, np.int64)
        merged = np.full(len(owner), _NONE)
        draw = np.random.default_rng(0)
        for a, row in sorted(rows.items(), key=lambda x: -len(x[1])):
            right = np.array([b for b, _ in row])
            shift = 0
            while (owner[shift + right] >= 0).any():
                shift = int(draw.integers(len(owner) - size))
            self.shift[a] = shift
            owner[shift + right] = a
            merged[shift + right] = [i for _, i in row]
        self.owner, self.merged = owner, merged

    @cached_property
    def _split(self) -> regex.Pattern:
        return regex.compile(SPLIT)

    def _cuts(self, words: Words) -> np.ndarray:
        """Where the words of all texts begin, and the separators after each text."""
        data, bounds = words.data, words.bounds
        kind = _CLASS[data]
        after = np.roll(data, -1)
        lead = (data == 0xC3) & (after >= 0x80) & (after != 0x97) & (after != 0xB7)
        kind[lead] = _LETTER
        kind[1:][lead[:-1]] = _LETTER
        ends = bounds[1:] - 1
        kind[ends] = _OTHER + 2
        unclear = np.add.reduceat(kind == _UNCLEAR, bounds[:-1], dtype=np.int64) if len(data) else []
        before = np.roll(kind, 1)
        start = kind != before
        start[bounds[:-1]] = True
        white = kind == _WHITE
        solid_next = np.roll(~white & (kind != _OTHER + 2), -1)
        last = white & solid_next
        last[-1:] = False
        start |= last
        joined = last & (data == 0x20)
        start[1:][joined[:-1]] = False
        for t in np.flatnonzero(unclear).tolist():
            a, b = int(bounds[t]), int(ends[t])
            lengths = [len(w.encode()) for w in self._split.findall(data[a:b].tobytes().decode())]
            start[a:b] = False
            start[a + np.cumsum([0, *lengths[:-1]])] = True
        return np.flatnonzero(start)

    def _merge(self, data: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids and their words, sorted by word, for bytes that come sorted by word."""
        ids, done_ids, done_words = self.single[data], [], []
        while len(ids):
            rank = np.full(len(ids), _NONE)
            at = self.shift[ids[:-1]] + ids[1:]
            rank[:-1] = np.where((word[:-1] == word[1:]) & (self.owner[at] == ids[:-1]), self.merged[at], _NONE)
            heads = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
            lowest = np.minimum.reduceat(rank, heads)
            lowest = np.repeat(lowest, np.diff(np.r_[heads, len(ids)]))
            over = lowest == _NONE
            done_ids.append(ids[over])
            done_words.append(word[over])
            here = np.flatnonzero((rank == lowest) & ~over)
            if not len(here):
                break
            fresh = np.r_[True, np.diff(here) > 1]
            run = np.flatnonzero(fresh)[np.cumsum(fresh) - 1]
            apart = (np.arange(len(here)) - run) % 2 == 0
            leftmost = np.r_[True, word[here[1:]] != word[here[:-1]]]
            here = here[leftmost | (apart & self.steady[lowest[here]])]
            ids[here] = rank[here]
            keep = ~over
            keep[here + 1] = False
            ids, word = ids[keep], word[keep]
        ids, word = np.concatenate([*done_ids, ids[:0]]), np.concatenate([*done_words, word[:0]])
        order = np.argsort(word, kind="stable")
        return ids[order], word[order]

    def encode(self, texts: pa.Array, lower: bool = False) -> Encoded:
        """Ids of whole texts; NULL is empty. ``lower`` puts A-Z in lower case first."""
        words = Words(texts, SPACE, lower=lower)
        if not len(words.data):
            return Encoded(np.empty(0, np.int64), np.zeros(len(texts) + 1, np.int64))
        start = self._cuts(words)
        end = np.r_[start[1:], len(words.data)]
        text = np.searchsorted(words.bounds, start, side="right") - 1
        real = start < words.bounds[text + 1] - 1
        start, end, text = start[real], end[real], text[real]
        if not len(start):
            return Encoded(np.empty(0, np.int64), np.zeros(len(texts) + 1, np.int64))
        words.start, words.end = start, end
        _, sample, which = np.unique(words.hashes(), return_index=True, return_inverse=True)
        sizes = (end - start)[sample]
        ids, owner = self._merge(words.data[spread(start[sample], sizes)], np.repeat(np.arange(len(sample)), sizes))
        first = np.searchsorted(owner, np.arange(len(sample) + 1))
        counts = np.diff(first)[which]
        total = np.r_[0, np.cumsum(counts)]
        return Encoded(ids[spread(first[which], counts)],
                       total[np.searchsorted(text, np.arange(len(texts) + 1))])

    def decode(self, ids: list[int]) -> bytes:
        return b"".join([self.vocabulary[i] for i in ids])


def spread(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers start, start + 1, ... of every run, end to end."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + sizes, sizes)


def _encoded(batches: Iterator[pa.RecordBatch], coder: BytePairs, rest: list[str]) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for batch in pieces(whole, "text", ENCODE_BYTES):
            found = coder.encode(batch.column("text"))
            ids = pa.ListArray.from_arrays(pa.array(found.first.astype(np.int32)), pa.array(found.ids.astype(np.int32)))
            yield pa.RecordBatch.from_arrays([*[batch.column(name) for name in rest], ids], [*rest, "ids"])


def _decoded(batches: Iterator[pa.RecordBatch], vocabulary: list[bytes]) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for a in range(0, whole.num_rows, 500):
            batch = whole.slice(a, 500)
            texts = [b"".join([vocabulary[i] for i in ids or []]) for ids in batch.column("ids").to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.binary())],
                                             [*batch.schema.names, "bytes"])


def _without(docs: DataFrame, *names: str) -> list[StructField]:
    return [f for f in docs.schema if f.name not in names]


_IDS, _BYTES = StructField("ids", ArrayType(IntegerType())), StructField("bytes", BinaryType())


def encode_texts(docs: DataFrame, coder: BytePairs) -> DataFrame:
    """``docs`` with ``ids`` (array<int>) in place of ``text``; NULL text has no ids."""
    shared, rest = docs.sparkSession.sparkContext.broadcast(coder), _without(docs, "text", "ids")
    names = [f.name for f in rest]
    return docs.mapInArrow(lambda batches: _encoded(batches, shared.value, names), StructType([*rest, _IDS]))


def decode_texts(encoded: DataFrame, coder: BytePairs) -> DataFrame:
    """``encoded`` with ``bytes``, the decoded text as UTF-8, in place of any column of that name;
    NULL ids decode to nothing."""
    encoded = encoded.drop("bytes")
    shared = encoded.sparkSession.sparkContext.broadcast(coder.vocabulary)
    return encoded.mapInArrow(lambda batches: _decoded(batches, shared.value), StructType([*encoded.schema, _BYTES]))


def encode_and_decode(docs: DataFrame, coder: BytePairs) -> DataFrame:
    """The same as encoding and then decoding, in one Python process a task instead of two."""
    shared, rest = docs.sparkSession.sparkContext.broadcast(coder), _without(docs, "text", "ids", "bytes")
    names = [f.name for f in rest]
    return docs.mapInArrow(lambda batches: _decoded(_encoded(batches, shared.value, names), shared.value.vocabulary),
                           StructType([*rest, _IDS, _BYTES]))


def load_coder(folder: str | None = None, name: str = RANK_FILE) -> BytePairs:
    """The encoder of a rank file; the folder defaults to the setting TOKENIZER_DIR."""
    return BytePairs(read_ranks(os.path.join(folder or os.environ["TOKENIZER_DIR"], name)))


def document_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """Token counts and round-trip digests of every row of ``documents``."""
    coder = load_coder()
    docs = spark.read.parquet(table_path(source_dir, "documents")).select("doc_id", "text")
    return decode_texts(encode_texts(docs, coder), coder).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("bytes", 256).alias("decoded_sha256"))
