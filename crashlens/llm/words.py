"""Words of many texts at once, as numpy arrays.

A word is a run of bytes other than ASCII white space (space, tab, LF, VT, FF,
CR).  Texts stay in the Arrow buffer they arrived in; words are byte ranges of
it, and hashes are computed for a whole batch without a Python loop.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WHITE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
# Upper-case letters to lower case, and punctuation to a space.
PLAIN = np.array([ord(chr(c).lower()) if chr(c).isalnum() else 32 for c in range(128)] + [*range(128, 256)], np.uint8)
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)
_HASH_BLOCK = 1 << 18


class Words(NamedTuple):
    """``data[start[i]:end[i]]`` is word i; text t has words ``first[t]`` up to
    ``first[t + 1]`` and bytes ``offset[t]`` up to ``offset[t + 1]``."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray
    offset: np.ndarray

    @property
    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def text_slices(batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of rows with about ``limit`` bytes of text, so that
    memory follows the longest text and not the number of rows in a batch."""
    for batch in batches:
        size = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        total = np.cumsum(size, dtype=np.int64)
        low = 0
        while low < len(total):
            before = total[low - 1] if low else 0
            high = max(low + 1, int(np.searchsorted(total, before + limit, side="right")))
            yield batch.slice(low, high - low)
            low = high


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts; text t has bytes ``offset[t]`` up to
    ``offset[t + 1]``.  A null text has none."""
    texts = pc.fill_null(texts, "").cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offset = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    low, high = int(offset[0]), int(offset[-1])
    data = np.frombuffer(data, np.uint8)[low:high] if high > low else np.empty(0, np.uint8)
    return data, offset - low


def split_words(texts: pa.Array, plain: bool = False) -> Words:
    """Words of each text; a null text has none.  ``plain`` ignores ASCII case
    and punctuation."""
    data, offset = text_bytes(texts)
    if plain:
        data = PLAIN[data]
    inside = ~WHITE[data]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    filled = offset[:-1] < offset[1:]
    head, tail = offset[:-1][filled], offset[1:][filled] - 1
    begins[head], ends[tail] = inside[head], inside[tail]
    start = np.flatnonzero(begins)
    return Words(data, start, np.flatnonzero(ends) + 1, np.searchsorted(start, offset), offset)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers (the finalizer of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


def hash_words(words: Words) -> np.ndarray:
    """A 64-bit hash of each word that depends on its bytes alone."""
    out = np.empty(len(words.start), np.uint64)
    for a in range(0, len(out), _HASH_BLOCK):
        start, end = words.start[a : a + _HASH_BLOCK], words.end[a : a + _HASH_BLOCK]
        low, n = start[0], end[-1] - start[0]
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum((words.data[low : low + n].astype(np.uint64) + np.uint64(1)) * _powers(_BASE, n), out=sums[1:])
        value = (sums[end - low] - sums[start - low]) * _powers(_INVERSE, n)[start - low]
        out[a : a + _HASH_BLOCK] = mix(value + (end - start).astype(np.uint64))
    return out


def hash_windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of every ``size`` consecutive words; entry i starts at word i.
    Windows that run over the end of a text are for the caller to leave out."""
    n = max(0, len(hashes) - size + 1)
    out = np.zeros(n, np.uint64)
    for j in range(size):
        out = out * np.uint64(_BASE) + hashes[j : j + n]
    return mix(out)


def covered(n: int, start: np.ndarray, length: np.ndarray | int) -> np.ndarray:
    """Which of n positions lie in a span ``start`` to ``start + length``."""
    change = np.bincount(start, minlength=n + 1) - np.bincount(start + length, minlength=n + 1)
    return np.cumsum(change[:n]) > 0


def sums_by_text(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of ``flags`` between each two bounds."""
    total = np.concatenate(([0], np.cumsum(flags, dtype=np.int64)))
    return total[bounds[1:]] - total[bounds[:-1]]
