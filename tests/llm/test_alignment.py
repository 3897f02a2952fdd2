"""Tokenizer alignment against walking over all pairs of token ranges."""

from __future__ import annotations

import hashlib
import os
from collections import Counter

from tokenizers import Tokenizer

import sentencepiece
from strata.llm.alignment import RANK_FILE, align_tokenizers, load_pieces
from strata.llm.bytepairs import load_coder
from tests.llm.samples import ODD, prose

FOLDER = os.environ.get("TOKENIZER_DIR", "")

#: The letters by which a byte-level vocabulary writes bytes that do not print.
LETTERS = {}


def as_bytes(token: str) -> bytes:
    if not LETTERS:
        plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        hidden = [b for b in range(256) if b not in plain]
        LETTERS.update({chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(hidden)})
    return bytes(LETTERS[c] for c in token)


def ranges(parts: list[bytes]) -> list[tuple[int, int]]:
    ends = [0]
    for part in parts:
        ends.append(ends[-1] + len(part))
    return list(zip(ends, ends[1:]))


def expected(docs: list[tuple]) -> dict:
    ours = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    ours.encode_special_tokens = True
    theirs = sentencepiece.SentencePieceProcessor(model_file=os.path.join(FOLDER, "piece_bpe_32k.model"))
    found = {}
    for i, text in docs:
        a = ours.encode(" " + (text or ""), add_special_tokens=False)
        b = theirs.encode(text or "")
        names = [theirs.id_to_piece(t) for t in b]
        bytes_b = [bytes([int(n[3:5], 16)]) if n.startswith("<0x") and len(n) == 6 else
                   n.replace("▁", " ").encode() for n in names]
        bytes_a = [as_bytes(t) for t in a.tokens]
        whole = (" " + (text or "")).encode()
        if not text or b"".join(bytes_a) != whole or b"".join(bytes_b) != whole:
            found[i] = None
            continue
        ra, rb = ranges(bytes_a), ranges(bytes_b)
        links = [(a.ids[x], b[y]) for x, (p, q) in enumerate(ra) for y, (r, s) in enumerate(rb) if p < s and r < q]
        stops = sorted({q for _, q in ra} & {s for _, s in rb})
        groups = [",".join(str(t) for t, (_, q) in zip(a.ids, ra) if lo < q <= hi) + "|" +
                  ",".join(str(t) for t, (_, s) in zip(b, rb) if lo < s <= hi)
                  for lo, hi in zip([0, *stops], stops)]
        found[i] = (len(ra), len(rb), len(groups), links, hashlib.sha256(";".join(groups).encode()).hexdigest())
    counts = Counter(pair for f in found.values() if f for pair in set(f[3]))
    best = Counter()
    for (x, _), n in counts.items():
        best[x] = max(best[x], n)
    return {i: (*f[:3], len(f[3]), sum(counts[p] == best[p[0]] for p in f[3]), sum(counts[p] for p in f[3]), f[4])
            if f else (0, 0, 0, 0, 0, 0, "") for i, f in found.items()}


def test_equals_all_ranges(spark):
    texts = [prose(s % 30, 8 + s) for s in range(60)] + ODD + [
        "two  spaces", " lead", "▁mark", "<0x41><s></s><unk><|endoftext|>", "你好 \U0001F600", "a\x00b", "it's 12,5 %"]
    docs = list(enumerate(texts + texts[:20]))
    rows = spark.createDataFrame(docs, "id long, text string").repartition(4)
    coders = load_coder(name=RANK_FILE), load_pieces()
    want = expected(docs)
    for frequent in (10**6, 300, 0):
        found = align_tokenizers(rows, *coders, frequent).collect()
        assert {r[0]: tuple(r)[1:] for r in found} == want
        assert len(found) == len(docs)


def test_empty_table(spark):
    rows = spark.createDataFrame([], "id long, text string")
    assert align_tokenizers(rows, load_coder(name=RANK_FILE), load_pieces()).count() == 0
