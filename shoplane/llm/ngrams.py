"""Hashed character n-grams of whole Arrow text columns."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BUCKETS = 1 << 15


def _folded(keep_symbols: bool) -> np.ndarray:
    """What each character of the first plane counts as: its small letter, itself, or a space."""
    out = np.full(1 << 16, 32, np.uint32)
    for i in range(1 << 16):
        c = chr(i)
        if c.isalpha():
            out[i] = ord(c.lower()) if len(c.lower()) == 1 else i
        elif keep_symbols:
            out[i] = i
    return out


class Grams:
    """Cuts texts into overlapping runs of ``length`` characters and hashes each to a bucket.

    Texts get a space at both ends, so that first and last letters count as such.
    Letters count as small.  Other characters count as spaces, unless
    ``keep_symbols`` is set.
    """

    def __init__(self, length: int, keep_symbols: bool = False):
        self.length = length
        self.folded = _folded(keep_symbols)

    def buckets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """A bucket for each character and the index of each text's first.

        Where a run would leave its text the bucket is BUCKETS, which stands for nothing.
        """
        padded = pc.binary_join_element_wise("", pc.fill_null(texts, ""), "", " ").cast(pa.large_string())
        sizes = pc.utf8_length(padded).to_numpy(zero_copy_only=False).astype(np.int64)
        ends = np.cumsum(sizes)
        joined = "".join(padded.to_pylist()).encode("utf-32-le", "surrogatepass")
        codes = np.frombuffer(joined, np.uint32)
        codes = np.where(codes < len(self.folded), self.folded[np.minimum(codes, len(self.folded) - 1)], codes)
        mixed = codes.copy()
        for i in range(1, self.length):
            mixed[:-i] = mixed[:-i] * np.uint32(0x01000193) ^ codes[i:]
        mixed = (mixed * np.uint32(0x9E3779B1)) >> np.uint32(17)
        starts = ends - sizes
        for i in range(1, self.length):
            mixed[np.maximum(ends - i, starts)] = BUCKETS
        return mixed, starts
