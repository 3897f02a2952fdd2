"""How two tokenizers cut the same texts, and which of their tokens correspond.

Both tokenizers cover a text's bytes, so their tokens can be compared by byte ranges. Offsets
where both end a token cut the text into groups; a token of one is linked with every token of the
other whose range it overlaps. A pair of ids is the more telling the more documents hold it linked.

Copies are common in raw text, so the work is done once per distinct text: documents are
shuffled by their whole text, every distinct text is tokenized and aligned once, its id pairs count
as often as it has copies, and the measures are joined back to the documents by a digest of the text.

The counts of the most frequent pairs, a table of limited size, travel to the tasks; what rarer pairs
remain is joined with the full counts.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from functools import cached_property
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.bytepairs import BytePairs, Encoded, load_coder, spread
from strata.llm.words import pieces
from strata.session import checkpoint_dir
from strata.sources.tables import table_path

RANK_FILE = "byte_bpe_50k.tiktoken"
PIECE_FILE = "piece_bpe_32k.model"
#: Id pairs whose counts are sent to the tasks, the most frequent ones.
FREQUENT_PAIRS = 2_000_000


class Pieces:
    """A sentence-piece tokenizer, which puts a space before every text."""

    def __init__(self, model: bytes):
        self.model = model
        coder = sentencepiece.SentencePieceProcessor(model_proto=model)
        names = [coder.id_to_piece(i) for i in range(coder.get_piece_size())]
        byte = re.compile("<0x([0-9A-F]{2})>")
        #: The bytes that a token stands for, by id.
        self.vocabulary = [bytes([int(m[1], 16)]) if (m := byte.fullmatch(name)) else
                           name.replace("▁", " ").encode() for name in names]
        self.lengths = np.array([len(p) for p in self.vocabulary], np.int64)
        self.bytes = np.frombuffer(b"".join(self.vocabulary), np.uint8)
        self.starts = np.cumsum(self.lengths) - self.lengths

    @cached_property
    def _coder(self) -> sentencepiece.SentencePieceProcessor:
        return sentencepiece.SentencePieceProcessor(model_proto=self.model)

    def encode(self, texts: pa.Array) -> Encoded:
        ids = self._coder.encode(texts.to_pylist(), num_threads=1)
        first = np.cumsum([0, *map(len, ids)])
        return Encoded(np.fromiter(chain.from_iterable(ids), np.int64, first[-1]), first)

    def joined(self, ids: np.ndarray) -> np.ndarray:
        """The bytes of a run of tokens."""
        return self.bytes[spread(self.starts[ids], self.lengths[ids])]


def load_pieces(folder: str | None = None, name: str = PIECE_FILE) -> Pieces:
    """The tokenizer of a model file; the folder defaults to the setting TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return Pieces(file.read())


def _of_texts(tokens: Encoded, keep: np.ndarray) -> Encoded:
    """The tokens of the texts to keep; the others have none."""
    counts = np.diff(tokens.first)
    return Encoded(tokens.ids[np.repeat(keep, counts)], np.r_[0, np.cumsum(counts * keep)])


def _covered(texts: pa.Array, tokens: Encoded, coder: Pieces) -> np.ndarray:
    """Which texts, with a space before them, are just what their tokens join to."""
    spaced = pc.binary_join_element_wise(pa.scalar(" "), texts, pa.scalar("")).cast(pa.large_binary())
    _, offsets, data = spaced.buffers()
    bounds = np.frombuffer(offsets, np.int64)[spaced.offset:spaced.offset + len(spaced) + 1]
    ends = np.r_[0, np.cumsum(coder.lengths[tokens.ids])][tokens.first]
    sizes = np.diff(bounds)
    good = (sizes > 1) & (np.diff(ends) == sizes)
    ours = np.frombuffer(data, np.uint8)[spread(bounds[:-1][good], sizes[good])]
    theirs = coder.joined(_of_texts(tokens, good).ids)
    wrong = np.repeat(np.flatnonzero(good), sizes[good])[ours != theirs]
    good[wrong] = False
    return good


def _digits(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Decimal digits of the numbers below ``size``, with room for a separator, and their lengths."""
    width = len(str(size)) + 1
    cells = np.array([str(i).ljust(width) for i in range(size)], f"S{width}").view(np.uint8).reshape(size, width)
    return cells, np.char.str_len(np.arange(size).astype(str))


class Aligner:
    """Aligns the tokens of a byte-pair coder with those of a sentence-piece tokenizer."""

    def __init__(self, ours: BytePairs, theirs: Pieces):
        self.ours, self.theirs = ours, theirs
        self.cells, self.widths = _digits(max(len(ours.vocabulary), len(theirs.vocabulary)))

    def align(self, texts: pa.Array) -> pa.RecordBatch:
        """Measures of every text, and its distinct linked id pairs with how often each occurs."""
        texts = pc.fill_null(texts.cast(pa.string()), "")
        b = self.theirs.encode(texts)
        good = _covered(texts, b, self.theirs)
        b = _of_texts(b, good)
        a = _of_texts(self.ours.encode(pc.binary_join_element_wise(pa.scalar(" "), texts, pa.scalar(""))), good)
        end_a, end_b = np.cumsum(self.ours.lengths[a.ids]), np.cumsum(self.theirs.lengths[b.ids])
        stops_a, stops_b = np.zeros((2, (end_a[-1] if len(end_a) else 0) + 1), bool)
        stops_a[end_a], stops_b[end_b] = True, True

        # Between neighbouring ends lies the overlap of exactly one pair of tokens.
        cuts = np.flatnonzero(stops_a | stops_b)
        at_a, at_b = (np.cumsum(s)[cuts] - s[cuts] for s in (stops_a, stops_b))
        text = np.repeat(np.arange(len(texts)), np.diff(a.first))
        link_text = text[at_a]
        pair = a.ids[at_a] * len(self.theirs.vocabulary) + b.ids[at_b]
        order = np.lexsort([pair, link_text])
        fresh = np.flatnonzero(np.r_[True, (np.diff(pair[order]) != 0) | (np.diff(link_text[order]) != 0)][:len(pair)])
        times = np.diff(np.r_[fresh, len(pair)])
        bounds = pa.array(np.searchsorted(link_text[order][fresh], np.arange(len(texts) + 1)).astype(np.int32))

        shared = stops_a & stops_b
        group = np.cumsum(shared) - shared
        n_groups = np.bincount(text[np.flatnonzero(shared[end_a])], minlength=len(texts))
        digests = self._digests(a, b, group[end_a], group[end_b])
        links = pa.StructArray.from_arrays([pa.array(pair[order][fresh]), pa.array(times)], ["pair", "times"])
        return pa.RecordBatch.from_arrays(
            [pa.array(np.diff(a.first)), pa.array(np.diff(b.first)), pa.array(n_groups),
             pa.array(np.bincount(link_text, minlength=len(texts))), pa.array(digests, pa.string()),
             pa.ListArray.from_arrays(bounds, links)],
            ["n_a", "n_b", "n_groups", "n_links", "groups_sha256", "links"])

    def _digests(self, a: Encoded, b: Encoded, group_a: np.ndarray, group_b: np.ndarray) -> list[str]:
        """Digests of ``a1,a2|b1;a3|b2,b3``, the ids of every text by group; empty without tokens."""
        place_a = np.arange(len(a.ids)) + np.searchsorted(group_b, group_a)
        place_b = np.arange(len(b.ids)) + np.searchsorted(group_a, group_b, side="right")
        ids = np.empty(len(a.ids) + len(b.ids), np.int64)
        after = np.empty(len(ids), np.uint8)
        for place, tokens, group, last in ((place_a, a, group_a, "|"), (place_b, b, group_b, ";")):
            ids[place] = tokens.ids
            closes = np.r_[group[1:] != group[:-1], True][:len(group)]
            after[place] = np.where(closes, ord(last), ord(","))
        cells, widths = self.cells[ids], self.widths[ids]
        cells[np.arange(len(ids)), widths] = after
        written = cells[np.arange(cells.shape[1]) <= widths[:, None]]
        ends = np.r_[0, np.cumsum(widths + 1)][a.first + b.first]
        return [hashlib.sha256(written[i:j - 1]).hexdigest() if j > i else ""
                for i, j in zip(ends[:-1].tolist(), ends[1:].tolist())]


_MEASURES = "n_a long, n_b long, n_groups long, n_links long, groups_sha256 string"


def _aligned(texts: DataFrame, aligner: Aligner) -> DataFrame:
    """Rows (digest, copies, text) with the measures and links of their text in place of the text."""
    shared = texts.sparkSession.sparkContext.broadcast(aligner)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in pieces(whole, "text"):
                found = shared.value.align(batch.column("text"))
                yield pa.RecordBatch.from_arrays([batch.column("digest"), batch.column("copies"), *found.columns],
                                                 ["digest", "copies", *found.schema.names])

    return texts.select("digest", "copies", "text").mapInArrow(
        scan, f"digest string, copies long, {_MEASURES}, links array<struct<pair: long, times: long>>")


def _frequent(counts: DataFrame, limit: int) -> pa.Table:
    """The most frequent pairs of ``counts`` (pair, n, best), by pair; at most ``limit``."""
    step = F.floor(F.log2("n") * 8)
    sizes = sorted(counts.groupBy(step.alias("step")).count().collect(), reverse=True)
    total, least = 0, None
    for at, n in sizes:
        total += n
        if total > limit:
            break
        least = at
    return counts.where(step >= least if least is not None else F.lit(False)).toArrow().sort_by("pair")


def _weighed(aligned: DataFrame, counts: DataFrame, limit: int) -> DataFrame:
    """(digest, n_best, count_sum) of every distinct text."""
    table = _frequent(counts, limit)
    shared = aligned.sparkSession.sparkContext.broadcast(
        tuple(table.column(c).to_numpy() for c in ("pair", "n", "best")))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, counted, best = shared.value
        for batch in batches:
            links = batch.column("links")
            text = np.repeat(np.arange(batch.num_rows), links.value_lengths().to_numpy(zero_copy_only=False))
            pair, times = (f.to_numpy(zero_copy_only=False) for f in links.flatten().flatten())
            at = np.searchsorted(pairs, pair)
            known = np.zeros(len(pair), bool)
            if len(pairs):
                at = np.minimum(at, len(pairs) - 1)
                known = pairs[at] == pair
            sums = np.zeros((2, batch.num_rows), np.int64)
            np.add.at(sums[0], text[known], times[known] * best[at[known]])
            np.add.at(sums[1], text[known], times[known] * counted[at[known]])
            rest = pa.StructArray.from_arrays([pa.array(pair[~known]), pa.array(times[~known])], ["pair", "times"])
            bounds = np.searchsorted(text[~known], np.arange(batch.num_rows + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("digest"), pa.array(sums[0]), pa.array(sums[1]),
                 pa.ListArray.from_arrays(pa.array(bounds), rest)], ["digest", "n_best", "count_sum", "rest"])

    summed = aligned.select("digest", "links").mapInArrow(
        scan, "digest string, n_best long, count_sum long, rest array<struct<pair: long, times: long>>")
    if table.num_rows == counts.count():
        return summed.drop("rest")
    summed = summed.checkpoint()
    rare = (summed.select("digest", F.inline("rest")).join(counts, "pair")
            .select("digest", (F.col("times") * F.col("best").cast("long")).alias("n_best"),
                    (F.col("times") * F.col("n")).alias("count_sum")))
    return (summed.drop("rest").unionByName(rare).groupBy("digest")
            .agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum")))


def align_tokenizers(docs: DataFrame, ours: BytePairs, theirs: Pieces,
                     frequent: int = FREQUENT_PAIRS) -> DataFrame:
    """How two tokenizers agree on every row of ``docs`` (id, text).

    Returns id, n_a and n_b (tokens of either), n_groups, n_links, n_best (links whose pair is the most
    frequent one of its first id, ties included), count_sum (documents that hold a link's pair,
    summed over the links) and groups_sha256, a digest of the grouped ids. A text that is NULL, empty or not exactly
    what its tokens join to has no tokens: zeros and an empty digest. Repeated rows are
    documents of their own.
    """
    checkpoint_dir(docs.sparkSession)
    digest = F.sha2("text", 256)
    texts = (docs.where("text <> ''").groupBy("text").agg(F.count(F.lit(1)).alias("copies"))
             .withColumn("digest", digest))
    aligned = _aligned(texts, Aligner(ours, theirs)).checkpoint()
    counts = (aligned.select("copies", F.explode("links.pair").alias("pair"))
              .groupBy("pair").agg(F.sum("copies").alias("n")).checkpoint())
    owner = F.floor(F.col("pair") / len(theirs.vocabulary))
    # One row for each id of the first vocabulary.
    highest = counts.groupBy(owner.alias("a")).agg(F.max("n").alias("highest"))
    counts = (counts.withColumn("a", owner).join(F.broadcast(highest), "a")
              .select("pair", "n", (F.col("n") == F.col("highest")).alias("best")).checkpoint())
    measures = aligned.drop("copies", "links").join(_weighed(aligned, counts, frequent), "digest")
    out = docs.select("id", digest.alias("digest")).join(measures, "digest", "left").drop("digest")
    numbers = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]
    return out.select("id", *[F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in numbers],
                      F.coalesce("groups_sha256", F.lit("")).alias("groups_sha256"))


def document_alignment(spark: SparkSession, source_dir: str) -> DataFrame:
    """How a byte-pair and a sentence-piece tokenizer agree on every row of ``documents``."""
    docs = spark.read.parquet(table_path(source_dir, "documents")).selectExpr("doc_id AS id", "text")
    return align_tokenizers(docs, load_coder(name=RANK_FILE), load_pieces()).withColumnRenamed("id", "doc_id")
