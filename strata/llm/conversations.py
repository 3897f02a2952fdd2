r"""Conversations as single training texts, with masks of what the model should learn to say.

A turn is written ``### role: text</turn>`` and a line break. Control strings inside roles and
texts are escaped with a backslash, so any text comes back unchanged. The whole conversation
is encoded once; sorted spans of the assistant's texts are intersected with the sorted token
spans by binary search.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.bytepairs import BytePairs

LEARNED_ROLE = "assistant"
_START, _END = "### ", "</turn>"
#: Escape letters and what they stand for.
_ESCAPES = {"\\": "\\", "s": "###", "e": _END, "c": ":"}
_TURN = re.compile(re.escape(_START) + "(.*?): (.*?)" + re.escape(_END) + "\n", re.DOTALL)


def escape(text: str) -> str:
    return text.replace("\\", "\\\\").replace("###", "\\s").replace(_END, "\\e")


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", lambda m: _ESCAPES[m[1]], text, flags=re.DOTALL)


def render(turns: list[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
    """The formatted conversation and the spans of the texts to learn, in code points."""
    parts, size, learned = [], 0, []
    for role, text in turns:
        head = f"{_START}{escape(role).replace(':', chr(92) + 'c')}: "
        body = escape(text)
        if role == LEARNED_ROLE and body:
            learned.append((size + len(head), size + len(head) + len(body)))
        parts += [head, body, _END, "\n"]
        size += len(head) + len(body) + len(_END) + 1
    return "".join(parts), learned


def parse(formatted: str) -> list[tuple[str, str]]:
    """The (role, text) turns of a formatted conversation."""
    return [(unescape(m[1]), unescape(m[2])) for m in _TURN.finditer(formatted)]


def format_conversations(turns: DataFrame, coder: BytePairs) -> DataFrame:
    """(conv_id, formatted, ids, learn, spans) per conversation of ``turns``.

    ``turns`` has conv_id, turn, role and text; turns come in the order of ``turn``, then role
    and text, NULL first, and repeated rows stay. NULL roles and texts are empty. ``learn``
    marks tokens of which any part is in an assistant's text; ``spans`` are the code points of
    these texts that the marked tokens cover.
    """
    shared = turns.sparkSession.sparkContext.broadcast(coder)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for a in range(0, whole.num_rows, 200):
                batch = whole.slice(a, 200)
                done = [render([(t["role"] or "", t["text"] or "") for t in row])
                        for row in batch.column("turns").to_pylist()]
                found = shared.value.encode(pa.array([text for text, _ in done], pa.string()))
                ids, masks, spans = [], [], []
                for i, (text, learned) in enumerate(done):
                    own = found.ids[found.first[i]:found.first[i + 1]]
                    data = np.frombuffer(text.encode(), np.uint8)
                    heads = np.flatnonzero((data & 0xC0) != 0x80)
                    offset = np.r_[heads, len(data)]
                    end = np.cumsum(shared.value.lengths[own])
                    start = end - shared.value.lengths[own]
                    mask, covered = np.zeros(len(own), bool), []
                    for low, high in learned:
                        first = np.searchsorted(end, offset[low], side="right")
                        last = np.searchsorted(start, offset[high], side="left")
                        mask[first:last] = True
                        reach = np.searchsorted(heads, [max(start[first], offset[low]), min(end[last - 1], offset[high])])
                        covered.append({"start": int(reach[0]), "end": int(reach[1])})
                    ids.append(own)
                    masks.append(mask)
                    spans.append(covered)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("conv_id"), pa.array([text for text, _ in done], pa.string()),
                     pa.array(ids, pa.list_(pa.int32())), pa.array(masks, pa.list_(pa.bool_())),
                     pa.array(spans, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))],
                    ["conv_id", "formatted", "ids", "learn", "spans"])

    kind = turns.schema["conv_id"].dataType.simpleString()
    grouped = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("turns"))
    return grouped.mapInArrow(scan, f"conv_id {kind}, formatted string, ids array<int>, learn array<boolean>, "
                                    "spans array<struct<start: int, end: int>>")


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """What a formatted conversation holds when read back: its turns and the text to learn."""
    def digest(parts: list[str]) -> str:
        return hashlib.sha256("".join(parts).encode()).hexdigest()

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, spans in zip(batch.column("formatted").to_pylist(), batch.column("spans").to_pylist()):
                turns = parse(text)
                learned = [unescape(text[s["start"]:s["end"]]) for s in spans]
                rows.append((len(turns), digest([f"{role}\n{said}\n" for role, said in turns]),
                             sum(map(len, learned)), digest(learned), len(text)))
            names = ["n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
            kinds = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("conv_id"), *[pa.array([r[i] for r in rows], k) for i, k in enumerate(kinds)]],
                ["conv_id", *names])

    kind = formatted.schema["conv_id"].dataType.simpleString()
    return formatted.select("conv_id", "formatted", "spans").mapInArrow(
        scan, f"conv_id {kind}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
              "formatted_chars long")
