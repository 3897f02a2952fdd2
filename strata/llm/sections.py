"""Token counts of the sections of a text, from one encoding of the whole text.

Encoding each section alone would count other tokens than a model sees, since merges cross
section ends. Here the whole text is encoded once and each token's character span is joined to
the sections' spans. A token that reaches over a boundary belongs to the section of its first
character; ``n_shared`` tells how many of a section's tokens do so. Counts of a text's
sections therefore add up to the tokens of the text.

Sections are lines, each with the line break that ends it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from strata.llm.bytepairs import BytePairs, load_coder
from strata.llm.words import pieces
from strata.sources.tables import table_path


def _bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts end to end, and where each text begins."""
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    texts = pa.concat_arrays([texts, pa.array([b" "], pa.large_binary())])
    _, offsets, data = texts.buffers()
    first = np.frombuffer(offsets, np.int64)[:len(texts)]
    return np.frombuffer(data, np.uint8)[first[0]:first[-1]], first - first[0]


def section_tokens(docs: DataFrame, coder: BytePairs) -> DataFrame:
    """(id, section, start, end, n_tokens, n_shared) for every line of ``docs`` (id, text).

    ``section`` counts from 0; ``start`` and ``end`` are code points, end exclusive. A NULL or
    empty text has one empty section, and a text that ends with a line break has none after it.
    """
    shared = docs.sparkSession.sparkContext.broadcast(coder)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in pieces(whole, "text"):
                data, first = _bytes(batch.column("text"))
                found = shared.value.encode(batch.column("text"))
                ends = np.cumsum(shared.value.lengths[found.ids])
                starts = ends - shared.value.lengths[found.ids]
                after = np.flatnonzero(data == 0x0A) + 1
                inner = np.setdiff1d(after, first)
                begin = np.concatenate([first[:-1], inner])
                text = np.concatenate([np.arange(batch.num_rows), np.searchsorted(first, inner, side="right") - 1])
                order = np.lexsort([begin, text])
                begin, text = begin[order], text[order]
                stop = np.minimum(np.r_[begin[1:], len(data)], first[text + 1])
                place = np.searchsorted(starts, begin)
                n = np.searchsorted(starts, stop) - place
                last = np.minimum(place + n, len(ends)) - 1
                crossing = (n > 0) & (np.r_[ends, 0][last] > stop)
                chars = np.r_[0, np.cumsum((data & 0xC0) != 0x80)]
                heads = np.searchsorted(text, np.arange(batch.num_rows))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").take(pa.array(text)), pa.array(np.arange(len(text)) - heads[text]),
                     pa.array(chars[begin] - chars[first[text]]), pa.array(chars[stop] - chars[first[text]]),
                     pa.array(n), pa.array(crossing.astype(np.int64))],
                    ["id", "section", "start", "end", "n_tokens", "n_shared"])

    kind = docs.schema["id"].dataType.simpleString()
    return docs.select("id", "text").mapInArrow(
        scan, f"id {kind}, section long, start long, end long, n_tokens long, n_shared long")


def document_sections(spark: SparkSession, source_dir: str) -> DataFrame:
    """Token counts of every line of every row of ``documents``."""
    docs = spark.read.parquet(table_path(source_dir, "documents")).withColumnRenamed("doc_id", "id")
    return section_tokens(docs, load_coder()).withColumnRenamed("id", "doc_id")
