"""Benchmark passages in documents, found by winnowing.

Texts are sequences of lower-cased alphanumeric words. Of every window of consecutive k-word
hashes the smallest is kept as a fingerprint, so two texts that share a span of ``SPAN``
words always share a fingerprint inside it. Fingerprints of documents and benchmark items are
joined, and each hit is extended word by word to both sides; it counts if the agreement
reaches a whole window. Items shorter than ``SPAN`` words are one window of their own length
and get fingerprints for that length.

Most document fingerprints match nothing. A bit table of fixed size, filled from the
benchmark's fingerprints, drops these before the join; those it lets through by chance fail
in the join. Words are compared by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.naming import row_key, without
from strata.llm.words import NOT_ALNUM, Words, grams, mix, pieces
from strata.session import checkpoint_dir
from strata.sources.tables import table_path

SPAN = 10
#: Bits of the table that screens document fingerprints (2 MB).
SCREEN_BITS = 1 << 24

_HITS = "hits array<struct<span: int, seed: long, place: long, around: array<long>>>"


def _winnow(words: Words, hashes: np.ndarray, span: int) -> tuple[np.ndarray, np.ndarray]:
    """First words and hashes of the fingerprints for shared spans of ``span`` words."""
    k = (span + 1) // 2
    if len(hashes) < span:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    seeds = mix(grams(hashes, k) ^ np.uint64(span))
    whole = np.flatnonzero(words.text[:len(hashes) - span + 1] == words.text[span - 1:])
    best = whole.copy()
    for i in range(1, span - k + 1):
        best = np.where(seeds[whole + i] < seeds[best], whole + i, best)
    places = np.unique(best)
    return places, seeds[places]


def _around(words: Words, hashes: np.ndarray, places: np.ndarray, span: int) -> np.ndarray:
    """Hashes of the fingerprint's words and its neighbours; 0 outside the text."""
    reach = span - (span + 1) // 2
    at = places[:, None] + np.arange(-reach, span)
    text = words.text[places]
    inside = (at >= words.first[text][:, None]) & (at < words.first[text + 1][:, None])
    return np.where(inside, hashes[np.clip(at, 0, len(hashes) - 1)], np.uint64(0))


def _fingerprints(rows: DataFrame, spans: list[int], screen: np.ndarray | None) -> DataFrame:
    """Per row (id, text): id, n_words and its fingerprints; with ``screen`` only those in it.

    Without ``screen`` a text shorter than ``SPAN`` words is fingerprinted for its own length.
    """
    shared = rows.sparkSession.sparkContext.broadcast(screen) if screen is not None else None

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in pieces(whole, "text"):
                words = Words(batch.column("text"), NOT_ALNUM)
                hashes, counts = words.hashes(), np.diff(words.first)
                parts = []
                for span in spans:
                    places, seeds = _winnow(words, hashes, span)
                    if shared is None:
                        keep = np.minimum(counts[words.text[places]], SPAN) == span
                    else:
                        bit = seeds & np.uint64(SCREEN_BITS - 1)
                        keep = (shared.value[bit >> np.uint64(6)] >> (bit & np.uint64(63))) & np.uint64(1) == 1
                    places, seeds = places[keep], seeds[keep]
                    around = _around(words, hashes, places, span)
                    parts.append((words.text[places], np.full(len(places), span, np.int32), seeds,
                                  places - words.first[words.text[places]], around))
                text = np.concatenate([p[0] for p in parts])
                order = np.argsort(text, kind="stable")
                widths = np.concatenate([np.full(len(p[0]), p[4].shape[1]) for p in parts])
                flat = [row for p in parts for row in p[4]] if len(parts) > 1 else parts[0][4]
                joined = (np.concatenate([flat[i] for i in order]) if len(parts) > 1 and len(order)
                          else np.asarray(flat, np.uint64).reshape(-1))
                widths_in_words, seeds, places = (np.concatenate([p[i] for p in parts])[order] for i in (1, 2, 3))
                around = pa.ListArray.from_arrays(
                    pa.array(np.r_[0, np.cumsum(widths[order])].astype(np.int32)),
                    pa.array(joined.view(np.int64)))
                hits = pa.StructArray.from_arrays(
                    [pa.array(widths_in_words), pa.array(seeds.view(np.int64)),
                     pa.array(places.astype(np.int64)), around],
                    ["span", "seed", "place", "around"])
                ends = np.searchsorted(text[order], np.arange(batch.num_rows + 1))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id"), pa.array(counts.astype(np.int64)),
                     pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), hits)],
                    ["id", "n_words", "hits"])

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(scan, f"id {kind}, n_words long, {_HITS}")


def _screen(fingerprints: DataFrame) -> np.ndarray:
    """The bit table; at most SCREEN_BITS / 64 numbers reach the driver."""
    bit = F.col("seed").bitwiseAND(F.lit(SCREEN_BITS - 1))
    rows = (fingerprints.groupBy(F.shiftright(bit, 6).alias("at"))
            .agg(F.bit_or(F.expr(f"shiftleft(1L, CAST(seed & 63 AS INT))")).alias("bits")).collect())
    table = np.zeros(SCREEN_BITS // 64, np.int64)
    for row in rows:
        table[row["at"]] = row["bits"]
    return table.view(np.uint64)


def _agreeing(same: Column) -> Column:
    """How many leading elements of an array of booleans are true."""
    return F.array_position(F.concat(same, F.array(F.lit(False))), False) - 1


def find_passages(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Benchmark passages in each row of ``docs`` (id, text), for ``items`` (id, text).

    Returns per document row: id, n_words, n_hit (words inside any occurrence of a window),
    items (sorted distinct item ids as text). NULL or wordless texts have no words and no
    windows. Repeated document rows are judged each for itself; an item without an id marks
    words but is not listed.
    """
    spark = docs.sparkSession
    checkpoint_dir(spark)
    wanted = (_fingerprints(items, list(range(1, SPAN + 1)), None)
              .select(F.col("id").cast("string").alias("item"), F.inline("hits"))
              .drop("place").distinct().checkpoint())
    spans = sorted(r["span"] for r in wanted.select("span").distinct().collect()) or [SPAN]
    scanned = (_fingerprints(docs, spans, _screen(wanted))
               .withColumn("row", F.monotonically_increasing_id()).checkpoint())
    hits = (scanned.where(F.size("hits") > 0).select("row", F.inline("hits"))
            .join(wanted.withColumnRenamed("around", "theirs"), ["seed", "span"]))
    reach = (F.col("span") - F.floor((F.col("span") + 1) / 2)).cast("int")
    same = F.zip_with("around", "theirs", lambda a, b: (a == b) & (a != 0))
    runs = (hits.withColumns({"same": same, "reach": reach})
            .withColumns({
                "left": _agreeing(F.reverse(F.slice("same", F.lit(1), F.col("reach")))),
                "right": _agreeing(F.slice("same", F.col("reach") + 1, F.col("span")))})
            .where(F.col("left") + F.col("right") >= F.col("span"))
            .select("row", "item", F.struct((F.col("place") - F.col("left")).alias("start"),
                                            (F.col("place") + F.col("right")).alias("end")).alias("run")))
    start = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("end"))
    covered = F.aggregate(F.sort_array("runs"), start, lambda a, r: F.struct(
        (a["n"] + F.greatest(r["end"] - F.greatest(r["start"], a["end"]), F.lit(0).cast("long"))).alias("n"),
        F.greatest(r["end"], a["end"]).alias("end")), lambda a: a["n"])
    found = (runs.groupBy("row").agg(F.collect_set("run").alias("runs"), F.collect_set("item").alias("items"))
             .select("row", covered.alias("n_hit"), F.sort_array("items").alias("items")))
    return (scanned.drop("hits").join(found, "row", "left").select(
        "id", "n_words", F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items")))


def contaminated_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much of every row of ``documents`` stands in ``benchmark``, and in which items."""
    docs = spark.read.parquet(table_path(source_dir, "documents")).selectExpr("doc_id AS id", "text")
    items = spark.read.parquet(table_path(source_dir, "benchmark")).selectExpr("item_id AS id", "text")
    return find_passages(docs, items).select(
        F.col("id").alias("doc_id"), "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"))


def clean_documents(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The rows of ``docs`` without benchmark passages, with their columns.

    ``docs`` and ``items`` have the columns of ``documents`` and ``benchmark``. Rows that share ``doc_id``
    go together; rows without one are judged by their text.
    """
    found = find_passages(docs.select(row_key().alias("id"), "text"), items.selectExpr("item_id AS id", "text"))
    return without(docs, found.where("n_hit > 0").select(F.col("id").alias("key")))
