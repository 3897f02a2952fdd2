"""The main text of web pages, found by deducing the template that the pages of a site share.

Elements and text blocks are a page's tokens. Tokens that occur equally often on every page of a host
have the same occurrence vector and form a class. The class of the page itself, whose tokens stand
exactly once on each page, is the template's frame; its elements nest by their paths. What the
frame leaves open are slots: their text differs from page to page. Text in the frame (a notice
that every page repeats) is part of the template, not of an article.

An article is read from the slots inside the elements named as such. Where a page has none, it is the
innermost element of the frame that holds most of the text outside menus and the like.

Vectors are never built: a token's pages are folded into one number, so a host of any size costs
one row per token and task. Templates are joined to the pages by host; Spark sends them to the
tasks only while their stored size is under its broadcast threshold.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.markup import Page, path_hash, read_page
from strata.llm.words import mix
from strata.session import scratch_path
from strata.sources.tables import table_path

#: A text block belongs to the template only if the host has at least this many pages.
LEAST_PAGES = 5
#: Pages read at once.
ROWS = 1000

_TOKENS = "host string, token long, parent long, is_text boolean, pages long, vector long, chars long, linked long"


class _Tokens:
    """Tokens of one host among the pages of a batch."""

    def __init__(self):
        self.pages = 0
        #: By token: parent, is_text, pages, vector, characters and those inside links.
        self.seen: dict[int, list] = {}

    def add(self, row: int, page: Page) -> None:
        self.pages += 1
        found: dict[int, list] = {}
        for element in page.elements:
            if not element.beside:
                found.setdefault(element.path, [element.parents[-1] if element.parents else 0, False, 0, 0, 0])[2] += 1
        for element, text, linked in page.blocks:
            if not element.beside:
                block = found.setdefault(path_hash(element.path, text), [element.path, True, 0, 0, 0])
                block[2] += 1
                block[3] += len(text)
                for path in {*element.parents, element.path}:
                    found[path][3] += len(text)
                    found[path][4] += linked
        times = np.array([t[2] for t in found.values()], np.uint64)
        marks = mix(mix(np.array([row], np.uint64)) + times).view(np.int64).tolist()
        for (token, (parent, is_text, _, chars, linked)), mark in zip(found.items(), marks):
            known = self.seen.get(token)
            if known is None:
                # Text that an earlier page of the host lacks is not in the template.
                if is_text and self.pages > 1:
                    continue
                known = self.seen[token] = [parent, is_text, 0, 0, 0, 0]
            known[2] += 1
            known[3] ^= mark
            known[4] += chars
            known[5] += linked

    def rows(self) -> Iterator[tuple]:
        for token, (parent, is_text, pages, vector, chars, linked) in self.seen.items():
            if not is_text or pages == self.pages:
                yield token, parent, is_text, pages, vector, chars, linked


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for a in range(0, whole.num_rows, ROWS):
            batch = whole.slice(a, ROWS)
            hosts: dict[str, _Tokens] = {}
            for row, host, html in zip(*(c.to_pylist() for c in batch.columns)):
                hosts.setdefault(host, _Tokens()).add(row, read_page(html))
            rows = [(host, *row) for host, tokens in hosts.items() for row in tokens.rows()]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)],
                                             [c.split()[0] for c in _TOKENS.split(", ")])


def site_templates(pages: DataFrame) -> DataFrame:
    """The frame of every host of ``pages`` (row, host, html): host, frame.

    ``frame`` holds the tokens that stand exactly once on each page, no more than a page has.
    """
    tokens = (pages.select("row", "host", "html").mapInArrow(_scan, _TOKENS).groupBy("host", "token")
              .agg(F.first("parent").alias("parent"), F.first("is_text").alias("is_text"),
                   F.sum("pages").alias("pages"), F.bit_xor("vector").alias("vector"),
                   F.sum("chars").alias("chars"), F.sum("linked").alias("linked")))
    classes = tokens.groupBy("host", "vector", "pages").agg(
        F.collect_list(F.struct("token", "parent", "is_text", "chars", "linked")).alias("frame"))
    return classes.where(F.exists("frame", lambda t: (t["token"] == 0) & ~t["is_text"])).select("host", "pages", "frame")


@dataclass
class Template:
    """What a host's pages share: repeated texts, and the element that holds the articles."""

    texts: frozenset[int]
    body: int

    @staticmethod
    def of(pages: int | None, frame: list[dict] | None) -> Template:
        frame = frame or []
        whole = sum(t["chars"] for t in frame if t["token"] == 0 and not t["is_text"])
        texts = [t for t in frame if t["is_text"]]
        # Where most of the text never changes, the pages are copies and not built around it.
        varied = (pages or 0) >= LEAST_PAGES and 2 * sum(t["chars"] for t in texts) < whole
        body, free = 0, whole
        while True:
            inner = max((t for t in frame if t["parent"] == body and t["token"] and not t["is_text"]),
                        key=lambda t: t["chars"] - t["linked"], default=None)
            if inner is None or 2 * (inner["chars"] - inner["linked"]) <= free:
                return Template(frozenset(t["token"] for t in texts) if varied else frozenset(), body)
            body, free = inner["token"], inner["chars"]

    def article(self, page: Page) -> str:
        """The text of the page's slots that belong to an article."""
        named = any(e.main and not e.beside for e in page.elements)
        placed = any(e.path == self.body for e in page.elements)
        return " ".join(
            text for element, text, _ in page.blocks
            if not element.beside
            and (element.main if named else not placed or self.body in (*element.parents, element.path))
            and not (self.texts and path_hash(element.path, text) in self.texts))


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    host, template = None, None
    for whole in batches:
        for a in range(0, whole.num_rows, ROWS):
            batch = whole.slice(a, ROWS)
            found = []
            for name, html, at in zip(batch.column("host").to_pylist(), batch.column("html").to_pylist(), range(ROWS)):
                if template is None or name != host:
                    host = name
                    template = Template.of(batch.column("pages")[at].as_py(), batch.column("frame")[at].as_py())
                found.append(template.article(read_page(html)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("url"), pa.array(found, pa.string()),
                 pa.array([len(text) for text in found], pa.int64())], ["id", "url", "text", "n_chars"])


def main_texts(pages: DataFrame) -> DataFrame:
    """(id, url, text, n_chars) of every row of ``pages`` (id, url, html).

    ``text`` is the article without menus, headers, footers, adverts, comments and markup: its blocks in
    page order, white space turned into single spaces; empty if there is none. A NULL page is empty.
    Pages without a valid URL count as one host; repeated rows are pages of their own.
    """
    kind = pages.schema["id"].dataType.simpleString()
    hosted = pages.select("id", "url", "html", F.coalesce(F.lower(F.try_parse_url("url", F.lit("HOST"))), F.lit("")).alias("host"))
    path = scratch_path(pages.sparkSession, "templates")
    site_templates(hosted.withColumn("row", F.monotonically_increasing_id())).write.parquet(path)
    templates = pages.sparkSession.read.parquet(path)
    return (hosted.join(templates, "host", "left").select("id", "url", "html", "host", "pages", "frame")
            .mapInArrow(_extract, f"id {kind}, url string, text string, n_chars long"))


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The main text of every row of ``pages``."""
    pages = spark.read.parquet(table_path(source_dir, "pages")).selectExpr("page_id AS id", "url", "html")
    return main_texts(pages).withColumnRenamed("id", "page_id")
