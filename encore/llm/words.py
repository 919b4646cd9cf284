"""Vectorised word scanning of Arrow string columns.

A word is a longest run of bytes other than space, tab, newline, vertical tab, form feed and
carriage return. Everything here works on the UTF-8 buffer of many texts at once, so the cost per
character is a few numpy passes and no Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Texts are scanned in groups of about this many bytes, which bounds the memory of a task.
SCAN_BYTES = 2_000_000

_ODD = np.uint64(0x9E3779B97F4A7C15)
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers one to one, so that any bits of the result are evenly spread."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_BYTE = mix(np.arange(1, 257, dtype=np.uint64) * _ODD)
_LOWER = np.arange(256)
_LOWER[65:91] += 32
_BYTE_LOWER = _BYTE[_LOWER]


def run_hashes(codes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash of consecutive runs of byte codes: their sum, each times a power of an odd number."""
    if not len(lengths):
        return np.empty(0, dtype=np.uint64)
    powers = np.full(int(lengths.max()) + 1, _ODD, dtype=np.uint64)
    powers[0] = 1
    powers = np.multiply.accumulate(powers)
    heads = np.concatenate([[0], np.cumsum(lengths)[:-1]])
    place = np.arange(len(codes)) - np.repeat(heads, lengths)
    return mix(np.add.reduceat(codes * powers[place], heads) + lengths.astype(np.uint64))


def byte_codes(data: np.ndarray) -> np.ndarray:
    """A spread 64-bit code for each byte, the input of `run_hashes`."""
    return _BYTE[data]


class Words:
    """The words of a run of texts: hash, byte range and text number of each, in order.

    `starts` and `ends` index `data`; `first[i]:first[i + 1]` are the words of text i.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray, lower: bool = True):
        self.data, self.offsets = data, offsets
        solid = ~_SPACE[data]
        before = np.empty_like(solid)
        before[:1] = False
        before[1:] = solid[:-1]
        inner = offsets[(offsets < len(data))]
        before[inner] = False
        self.starts = np.flatnonzero(solid & ~before)
        after = np.empty_like(solid)
        after[-1:] = False
        after[:-1] = solid[1:]
        after[inner[inner > 0] - 1] = False
        self.ends = np.flatnonzero(solid & ~after) + 1
        self.first = np.searchsorted(self.starts, offsets)
        self.hash = self._hashes(_BYTE_LOWER if lower else _BYTE)

    def _hashes(self, table: np.ndarray) -> np.ndarray:
        lengths = self.ends - self.starts
        spots = np.flatnonzero(~_SPACE[self.data])
        return run_hashes(table[self.data[spots]], lengths)

    def lines(self) -> tuple[np.ndarray, np.ndarray]:
        """Start and end of each line, split at newlines and between texts."""
        breaks = np.flatnonzero(self.data == 10)
        starts = np.unique(np.concatenate([self.offsets[:-1], breaks + 1]))
        starts = starts[starts < len(self.data)]
        ends = np.append(starts[1:], len(self.data))
        return starts, ends

    def count(self, which: np.ndarray) -> np.ndarray:
        """Bytes of each text for which the 256-entry table `which` is true."""
        sums = np.concatenate([[0], np.cumsum(which[self.data])])
        return np.diff(sums[self.offsets])

    def owner(self) -> np.ndarray:
        """The text number of each word."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def scan(texts: pa.Array, lower: bool = True, scan_bytes: int = SCAN_BYTES) -> Iterator[tuple[int, int, Words]]:
    """Yield (from, to, words) for consecutive groups of texts; a null text has no words."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    _, where, chars = texts.buffers()
    offsets = np.frombuffer(where, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    chars = np.frombuffer(chars, dtype=np.uint8) if chars is not None and chars.size else np.empty(0, dtype=np.uint8)
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + scan_bytes, side="right")) - 1)
        yield at, to, Words(chars[offsets[at] : offsets[to]], offsets[at : to + 1] - offsets[at], lower)
        at = to


def windows(words: Words, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, text number and first word of every run of `size` words within one text."""
    owner = words.owner()
    n = len(words.hash) - size + 1
    if n <= 0:
        return np.empty(0, dtype=np.uint64), np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64)
    sums = np.zeros(n, dtype=np.uint64)
    for i in range(size):
        sums = sums * _ODD + words.hash[i : i + n]
    at = np.flatnonzero(owner[:n] == owner[size - 1 :])
    return mix(sums[at]), owner[at], at
