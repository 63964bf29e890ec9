"""Words of whole Arrow batches as NumPy arrays.

Texts are scanned as one UTF-8 byte buffer: a table of 256 flags says which
bytes belong to words, so no Python object is made per word. Every word gets a
64-bit hash of its bytes, and runs of words get a hash of their word hashes.
Two different runs agree by chance with a probability of 2**-64 a pair.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PIECE_BYTES = 2 << 20  # text scanned at a time; a longer text makes a piece of its own

WHITE_SPACE = b" \t\n\v\f\r"
#: Bytes of words that white space separates.
PLAIN = np.ones(256, bool)
PLAIN[list(WHITE_SPACE)] = False
#: Bytes of words made of digits, lower-case letters and everything beyond ASCII.
NORMAL = np.zeros(256, bool)
NORMAL[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True

LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 0x20

_U = np.uint64
_BASE = 0x9E3779B97F4A7C15
_BYTE_CODES = np.random.RandomState(7).randint(1, 2**62, 256).astype(_U) * _U(2) + _U(1)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    h = h ^ (h >> _U(32))
    h *= _U(0xD6E8FEB86659FD93)
    h ^= h >> _U(32)
    h *= _U(0xD6E8FEB86659FD93)
    h ^= h >> _U(32)
    return h


class Powers:
    """Powers of the hash base and of its inverse modulo 2**64, as long as needed."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, _U)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, 1 << 20)
            self.up, self.down = (np.multiply.accumulate(np.concatenate([np.ones(1, _U), np.full(size, b, _U)]))
                                  for b in (_BASE, pow(_BASE, -1, 2**64)))
        return self.up[:n], self.down[:n]


_POWERS = Powers()


class Words:
    """The words of a run of texts.

    ``data``: all bytes; ``start`` and ``end``: byte positions of each word;
    ``first``: for each text the index of its first word, and one entry more.
    """

    def __init__(self, texts: pa.Array, kept: np.ndarray = PLAIN, lower: bool = False) -> None:
        texts = texts.cast(pa.large_string()).fill_null("")
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
        raw = texts.buffers()[2]
        data = np.frombuffer(raw, np.uint8)[offsets[0]:offsets[-1]] if raw else np.zeros(0, np.uint8)
        self.offsets = offsets - offsets[0]
        self.data = LOWER[data] if lower else data
        inside = kept[self.data]
        edge = np.zeros(len(data) + 1, bool)
        edge[self.offsets] = True
        start, end = inside.copy(), inside.copy()
        start[1:] &= ~inside[:-1] | edge[1:-1]
        end[:-1] &= ~inside[1:] | edge[1:-1]
        self.start, self.end = np.flatnonzero(start), np.flatnonzero(end) + 1
        self.first = np.searchsorted(self.start, self.offsets)

    @property
    def counts(self) -> np.ndarray:
        """Number of words of each text."""
        return np.diff(self.first)

    def text_of(self) -> np.ndarray:
        """Index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)

    def hashes(self) -> np.ndarray:
        out = np.empty(len(self.start), _U)
        for a in range(0, len(out), 1 << 16):  # some words at a time, which keeps the arrays in the cache
            start, end = self.start[a:a + (1 << 16)], self.end[a:a + (1 << 16)]
            data = self.data[start[0]:end[-1]]
            up, down = _POWERS.upto(len(data) + 1)
            total = np.zeros(len(data) + 1, _U)
            np.cumsum(_BYTE_CODES[data] * up[:-1], out=total[1:])
            out[a:a + (1 << 16)] = mix((total[end - start[0]] - total[start - start[0]]) * down[start - start[0]])
        return out

    def joined(self, keep: np.ndarray) -> list[bytes]:
        """For each text its words marked in ``keep``, joined by one space."""
        picked = np.flatnonzero(keep)
        step = np.zeros(len(self.data) + 1, np.int8)
        step[self.start[picked]] += 1
        step[self.end[picked]] -= 1
        chosen = np.cumsum(step, dtype=np.int8)[:-1].astype(bool)
        data = self.data.copy()
        owner = np.searchsorted(self.first, picked, side="right")
        gap = self.end[picked[:-1][owner[1:] == owner[:-1]]]  # another kept word of the text follows
        chosen[gap], data[gap] = True, 0x20
        upto = np.concatenate([[0], np.cumsum(chosen)])[self.offsets]
        out = data[chosen].tobytes()
        return [out[i:j] for i, j in zip(upto[:-1].tolist(), upto[1:].tolist())]


def windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash for each run of ``size`` consecutive words, at the run's first word.
    Runs may cross texts: see :func:`whole_windows`."""
    n = max(0, len(hashes) - size + 1)
    out = np.zeros(n, _U)
    for k in range(size):
        out *= _U(_BASE)
        out += hashes[k:n + k]
    return mix(out)


def whole_windows(first: np.ndarray, size: int) -> np.ndarray:
    """Marks the runs of :func:`windows` that lie within one text."""
    n = max(0, int(first[-1]) - size + 1)
    inside = np.ones(n + size, bool)
    for back in range(1, size):  # a run that starts fewer than ``size`` words before a text's end leaves it
        at = first[1:] - back
        inside[at[(at >= first[:-1]) & (at < n)]] = False
    return inside[:n]


def covered(starts: np.ndarray, size: int, n: int) -> np.ndarray:
    """Marks the words, of ``n``, that runs of ``size`` words from ``starts`` cover."""
    step = np.zeros(n + size + 1, np.int32)
    np.add.at(step, starts, 1)
    np.add.at(step, starts + size, -1)
    return np.cumsum(step)[:n] > 0


def pieces(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[pa.RecordBatch]:
    """Cuts batches into runs of rows with about ``PIECE_BYTES`` of text, to bound memory."""
    for batch in batches:
        if not batch.num_rows:
            continue
        size = np.cumsum(pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False).astype(np.int64))
        at = 0
        while at < batch.num_rows:
            done = size[at - 1] if at else 0
            upto = max(at + 1, int(np.searchsorted(size, done + PIECE_BYTES, side="right")))
            yield batch.slice(at, upto - at)
            at = upto


def split_of(ids: pa.Array, parts: int) -> np.ndarray:
    """crc32 of each id written as text, modulo ``parts``; -1 for a null id."""
    return np.array([-1 if x is None else zlib.crc32(str(x).encode()) % parts for x in ids.to_pylist()], np.int64)
