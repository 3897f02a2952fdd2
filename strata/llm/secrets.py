"""Credentials in texts: a keyword automaton first, regular expressions only at its hits.

One Aho-Corasick automaton finds every keyword in one pass over a text. A pattern is then
matched anchored at the keyword that it starts with, so texts without keywords never meet a
regular expression. Long hexadecimal runs have no keyword; they are found with one scan for
the run itself. Kinds whose format embeds a checksum are reported only if it holds.
"""

from __future__ import annotations

import base64
import binascii
import hashlib
import json
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import ahocorasick
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from strata.sources.tables import table_path

BASE62 = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"


def crc_suffix_holds(token: str) -> bool:
    """Whether the last six characters are the base-62 CRC-32 of the rest after the prefix."""
    body, given = token[token.index("_") + 1:-6], token[-6:]
    value, digits = binascii.crc32(body.encode()), ""
    for _ in range(6):
        value, digit = divmod(value, 62)
        digits = BASE62[digit] + digits
    return digits == given


def header_is_json(token: str) -> bool:
    """Whether the first part of a signed web token decodes to a JSON object with ``alg``."""
    head = token.split(".")[0]
    try:
        found = json.loads(base64.urlsafe_b64decode(head + "=" * (-len(head) % 4)))
    except ValueError:
        return False
    return isinstance(found, dict) and "alg" in found


@dataclass(frozen=True)
class Kind:
    """One sort of secret: keywords in lower case, the pattern that starts with one of them,
    and what a match must fulfil."""

    name: str
    keywords: tuple[str, ...]
    pattern: re.Pattern
    holds: Callable[[re.Match], bool]


#: In the order in which spans with the same start are listed.
KINDS = (
    Kind("assign", ("password", "passwd", "secret", "token", "apikey", "api_key"),
         re.compile(r"(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)",
                    re.ASCII | re.IGNORECASE),
         lambda m: len(m[2]) >= 8),
    Kind("access", ("akia",), re.compile(r"AKIA[A-Z0-9]+"), lambda m: len(m[0]) >= 16),
    Kind("hex", (), re.compile(r"[0-9a-f]{32,}"), lambda m: True),
    Kind("checked", ("ghp_", "gho_", "ghu_", "ghs_", "ghr_", "npm_"),
         re.compile(r"(?:gh[pousr]|npm)_[A-Za-z0-9]{36}(?![A-Za-z0-9])"),
         lambda m: crc_suffix_holds(m[0])),
    Kind("webtoken", ("eyj",), re.compile(r"eyJ[\w-]+\.eyJ[\w-]+\.[\w-]+", re.ASCII),
         lambda m: header_is_json(m[0])),
    Kind("private", ("-----begin ",),
         re.compile(r"-----BEGIN (?:[A-Z]+ )?PRIVATE KEY-----[A-Za-z0-9+/=\s]+-----END (?:[A-Z]+ )?PRIVATE KEY-----"),
         lambda m: True),
)
BASE_KINDS = ("assign", "access", "hex")


def _automaton() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    by_word: dict[str, list[int]] = {}
    for k, kind in enumerate(KINDS):
        for word in kind.keywords:
            by_word.setdefault(word, []).append(k)
    for word, kinds in by_word.items():
        found.add_word(word, (len(word), kinds))
    found.make_automaton()
    return found


def find_secrets(text: str, lowered: str, automaton: ahocorasick.Automaton) -> list[tuple[int, int, int]]:
    """(start, kind number, end) of every secret, sorted; ``lowered`` has A-Z in lower case.

    Matches of a kind are leftmost and do not overlap; one that its kind refuses still
    uses up its characters.
    """
    spans, free = [], [0] * len(KINDS)
    for last, (length, kinds) in automaton.iter(lowered):
        start = last + 1 - length
        for k in kinds:
            if start >= free[k] and (m := KINDS[k].pattern.match(text, start)):
                free[k] = m.end()
                if KINDS[k].holds(m):
                    spans.append((start, k, m.end()))
    for k, kind in enumerate(KINDS):
        if not kind.keywords:
            spans += [(m.start(), k, m.end()) for m in kind.pattern.finditer(text)]
    return sorted(spans)


def _each(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[str], list[list]]]:
    automaton = _automaton()
    for whole in batches:
        for a in range(0, whole.num_rows, 500):
            batch = whole.slice(a, 500)
            column = pc.fill_null(batch.column("text"), "")
            texts = column.to_pylist()
            lowered = pc.ascii_lower(column).to_pylist()
            yield batch, texts, [find_secrets(t, low, automaton) for t, low in zip(texts, lowered)]


def _listed(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[k].name}:{start}:{end}" for start, k, end in spans)


def secret_spans(docs: DataFrame, key: str = "doc_id") -> DataFrame:
    """Per row of ``docs``: its key, counts of the base kinds and all spans.

    Spans are written ``kind:start:end`` in code points, end exclusive. NULL text is empty.
    """
    def scan(batches):
        for batch, _, found in _each(batches):
            counts = {name: [sum(KINDS[k].name == name for _, k, _ in s) for s in found]
                      for name in BASE_KINDS}
            base = [_listed([x for x in s if KINDS[x[1]].name in BASE_KINDS]) for s in found]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), *[pa.array(c, pa.int64()) for c in counts.values()],
                 pa.array([hashlib.sha256(x.encode()).hexdigest() for x in base], pa.string()),
                 pa.array([_listed(s) for s in found], pa.string())],
                ["id", *counts, "base_sha256", "spans"])

    rows = docs.selectExpr(f"`{key}` AS id", "text")
    kind = rows.schema["id"].dataType.simpleString()
    out = rows.mapInArrow(scan, f"id {kind}, assign long, access long, hex long, "
                                "base_sha256 string, spans string")
    return out.toDF(key, "n_assign", "n_access", "n_hex", "base_sha256", "spans")


def redact_secrets(docs: DataFrame, mark: str = "[secret removed]") -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mark``; other rows and columns stay.

    Overlapping secrets are replaced as one. ``n_chars``, if there, follows the new text.
    """
    def clean(text: str, spans: list[tuple[int, int, int]]) -> str:
        out, done = [], 0
        for start, _, end in spans:
            if start >= done:
                out += [text[done:start], mark]
            done = max(done, end)
        return "".join([*out, text[done:]])

    def scan(batches):
        for batch, texts, found in _each(batches):
            given = batch.column("text").is_valid().to_pylist()
            fresh = [clean(t, s) if ok else None for t, s, ok in zip(texts, found, given)]
            columns = dict(zip(batch.schema.names, batch.columns))
            columns["text"] = pa.array(fresh, batch.schema.field("text").type)
            if "n_chars" in columns:
                n = pa.array([len(f) if s else None for f, s in zip(fresh, found)],
                             columns["n_chars"].type)
                columns["n_chars"] = pc.coalesce(n, columns["n_chars"])
            yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))

    return docs.mapInArrow(scan, docs.schema)


def document_secrets(spark: SparkSession, source_dir: str) -> DataFrame:
    """The secrets in every row of ``documents``."""
    return secret_spans(spark.read.parquet(table_path(source_dir, "documents")))
