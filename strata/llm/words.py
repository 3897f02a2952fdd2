"""Words of whole texts as flat numpy arrays, for Arrow batches inside Spark tasks.

A batch of texts is laid end to end in one byte array and cut into words by a table of
separator bytes, so every step costs a few vector operations per byte whatever the
number or length of the texts. UTF-8 makes this exact: separators are ASCII, and every
byte of a longer code point is 0x80 or above.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text handled at once; a longer single text makes a piece of its own.
PIECE_BYTES = 2_000_000

#: Separator bytes of words split by white space: space and \t \n \v \f \r.
SPACE = np.zeros(256, bool)
SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

#: Separators of alphanumeric words: every ASCII byte but 0-9, A-Z and a-z.
NOT_ALNUM = np.zeros(256, bool)
NOT_ALNUM[:128] = [not chr(b).isalnum() for b in range(128)]

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

_GOLDEN = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit integers that spreads every input bit (splitmix64)."""
    x = x.astype(np.uint64, copy=True)
    x += _GOLDEN
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_BYTE_CODE = mix(np.arange(1, 257, dtype=np.uint64))
_BASE = 0x5851F42D4C957F2D
_powers: dict[str, np.ndarray] = {}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of the odd hash base and of its inverse, modulo 2^64."""
    if len(_powers.get("up", ())) < n:
        n = max(n, PIECE_BYTES + PIECE_BYTES // 8)
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 2**64))):
            steps = np.full(n, base, np.uint64)
            steps[0] = 1
            _powers[name] = np.multiply.accumulate(steps)
    return _powers["up"], _powers["down"]


class Words:
    """Words of a run of texts.

    ``data`` holds the bytes; word i is ``data[start[i]:end[i]]`` and belongs to text
    ``text[i]``; the words of text t are numbers ``first[t]`` to ``first[t + 1]``.
    """

    def __init__(self, texts: pa.Array, separators: np.ndarray, lower: bool = True):
        texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
        spaced = pc.binary_join_element_wise(texts, pa.scalar(b" ", pa.large_binary()),
                                             pa.scalar(b"", pa.large_binary()))
        _, offsets, data = spaced.buffers()
        bounds = np.frombuffer(offsets, np.int64)[spaced.offset:spaced.offset + len(spaced) + 1]
        raw = np.frombuffer(data, np.uint8)[bounds[0]:bounds[-1]] if data else np.empty(0, np.uint8)
        self.bounds = bounds - bounds[0]
        self.data = _LOWER[raw] if lower else raw
        inside = np.empty(len(raw) + 1, bool)
        inside[0] = False
        np.logical_not(separators[self.data], out=inside[1:])
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        self.start, self.end = edges[::2], edges[1::2]
        self.first = np.searchsorted(self.start, self.bounds)
        self.text = np.repeat(np.arange(len(spaced)), np.diff(self.first))

    def __len__(self) -> int:
        return len(self.start)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of every word's bytes."""
        up, down = _power_tables(len(self.data) + 1)
        sums = np.zeros(len(self.data) + 1, np.uint64)
        np.cumsum(_BYTE_CODE[self.data] * up[:len(self.data)], out=sums[1:])
        return mix((sums[self.end] - sums[self.start]) * down[self.start])

    def word(self, i: int) -> bytes:
        return self.data[self.start[i]:self.end[i]].tobytes()


def pieces(batch: pa.RecordBatch, column: str, size: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batch cut into runs of rows with about ``size`` bytes of text each."""
    lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    part = np.cumsum(lengths, dtype=np.int64) // size
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
    for a, b in zip(cuts, cuts[1:]):
        if b > a:
            yield batch.slice(a, b - a)


def grams(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash of every n consecutive hashes, by first position; n - 1 fewer than given."""
    out = hashes[:len(hashes) - n + 1].copy()
    for i in range(1, n):
        out = mix(out * _GOLDEN + hashes[i:len(hashes) - n + 1 + i])
    return out
