"""Hashes of words and word runs, computed for whole Arrow text columns at once.

A text column arrives in a task as one byte buffer.  The functions below find
and hash all its words with a few numpy passes instead of a Python loop per
word.  Work proceeds in slices of some megabytes, so memory does not depend on
the batch or on the longest text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 4 << 20
_WINDOW = 1 << 17
_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64


def _powers(base: int) -> np.ndarray:
    out = np.empty(_WINDOW + 1, np.uint64)
    value = 1
    for i in range(len(out)):
        out[i] = value
        value = value * base % (1 << 64)
    return out


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's bytes and the offsets of its texts in them; null counts as empty."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    if data is None or at[-1] == at[0]:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[at[0] : at[-1]], at - at[0]


def slices(column: pa.Array) -> Iterator[tuple[int, int]]:
    """Row ranges of about SLICE_BYTES of text each; a longer text stands alone."""
    _, offsets = text_buffer(column)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + SLICE_BYTES, "right")) - 1
        last = min(max(last, first + 1), len(column))
        yield first, last
        first = last


class WordHasher:
    """Finds maximal runs of word bytes and hashes each; A-Z count as a-z.

    ``word_bytes`` are the byte values that belong to words.  Bytes from 0x80 on
    only occur inside characters beyond ASCII, so byte classes equal character
    classes as long as those characters are all in or all out.
    """

    def __init__(self, word_bytes: np.ndarray):
        self.is_word = np.zeros(256, bool)
        self.is_word[word_bytes] = True
        self.lower = np.arange(256, dtype=np.uint8)
        self.lower[65:91] += 32
        self.value = mix(self.lower.astype(np.uint64) + np.uint64(1))
        self.power = _powers(_BASE)
        self.inverse = _powers(pow(_BASE, -1, 1 << 64))

    def spans(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Byte starts and ends of all words, and the index of each text's first word."""
        word = self.is_word[data]
        texts = offsets[:-1][offsets[:-1] < len(data)]
        cut = np.ones(len(data) + 1, bool)
        cut[1:-1] = ~word[:-1]
        cut[texts] = True
        starts = np.flatnonzero(word & cut[:-1])
        cut[:-1] = ~word
        cut[texts] = True
        ends = np.flatnonzero(word & cut[1:]) + 1
        return starts, ends, np.searchsorted(starts, offsets)

    def hashes(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A 64-bit hash of each word, the same wherever the word stands."""
        out = np.empty(len(starts), np.uint64)
        first = 0
        while first < len(starts):
            base = starts[first]
            last = int(np.searchsorted(ends, base + _WINDOW, "right"))
            if last == first:  # one word longer than the window
                word = self.lower[data[base : ends[first]]].tobytes()
                out[first] = int.from_bytes(hashlib.blake2b(word, digest_size=8).digest(), "little")
                first += 1
                continue
            block = data[base : ends[last - 1]]
            total = np.zeros(len(block) + 1, np.uint64)
            np.cumsum(self.value[block] * self.power[: len(block)], out=total[1:])
            at = starts[first:last] - base
            out[first:last] = (total[ends[first:last] - base] - total[at]) * self.inverse[at]
            first = last
        return mix(out)


def runs(words: np.ndarray, length: int) -> np.ndarray:
    """A hash for each run of ``length`` consecutive words."""
    count = max(len(words) - length + 1, 0)
    out = words[:count].copy()
    for i in range(1, length):
        out = out * np.uint64(_BASE) + words[i : i + count]
    return mix(out + np.uint64(length))


#: Words between ASCII whitespace.
SPACED = WordHasher(np.setdiff1d(np.arange(256), [32, *range(9, 14)]))
#: Words of ASCII letters and digits and all characters beyond ASCII.
ALPHANUMERIC = WordHasher(np.r_[48:58, 65:91, 97:123, 128:256])
