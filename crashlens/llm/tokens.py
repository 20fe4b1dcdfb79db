"""Token ids of many texts with the ``tokenizers`` library.

Most words of a corpus come back again and again.  Pre-tokenizers start a new
piece at a space or line feed before a visible character, after such a line feed,
at a line feed after a visible character, and at a comma or full stop after a letter
or digit.  They then give the same ids for a text as for its parts cut there, so each
distinct part is encoded once per worker process and then looked up.  Whether a
tokenizer behaves so is tried when its file is loaded; if not, texts are encoded
whole.

Texts are cut where they lie in their Arrow buffer, and Arrow finds the distinct
parts, so that Python handles each of them once for many texts.
"""

from __future__ import annotations

import sys
import types
from array import array

import numpy as np
import pyarrow as pa

from crashlens.llm.words import sums_by_text, text_bytes

_PROBES = (
    "It's a  cut, of\n 12 345 parts \t <b>x</b> déjà -- vu. ",
    "It's one, of 12.\nNew 3,5 parts.Well, déjà vu?\n(yes) \"so\" ends.\n",
    "One ends.\n\nTwo (2)\n\n  begins\n\n",
)
_BYTES = np.arange(256)
_VISIBLE = (_BYTES > 32) & (_BYTES < 127)
_ALPHANUMERIC = np.array([c < 128 and chr(c).isalnum() for c in range(256)])
_MARKS = _VISIBLE & ~_ALPHANUMERIC
# White space beyond ASCII: its UTF-8 bytes as one number, two bytes with a zero.
_WIDE_SPACES = [int.from_bytes(chr(c).encode().ljust(3, b"\0")) for c in range(128, 0x3001) if chr(c).isspace()]
# About how much memory the parts of one worker process may take.
MOST_BYTES = 64 << 20
_PART_BYTES = 150
_AT_ONCE = 10_000


class _Parts(dict):
    """Numbers parts in the order in which they are first looked up."""

    def __missing__(self, part):
        self[part] = number = len(self)
        return number


def _visible_at(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Whether a visible character begins at each of these places."""
    first = data[at]
    visible = _VISIBLE[first]
    wide = np.flatnonzero(first >= 0xC2)
    code = data[at[wide][:, None] + np.arange(3)] @ np.array([1 << 16, 1 << 8, 1])
    visible[wide] = ~np.isin(np.where(first[wide] < 0xE0, code & 0xFFFF00, code), _WIDE_SPACES)
    return visible


def _parts(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """The parts of all texts; text t has parts ``bounds[t]`` up to ``bounds[t + 1]``."""
    data, offset = text_bytes(texts)
    size, filled = len(data), offset[:-1] < offset[1:]
    # What lies before the first byte or after the last one is not visible.
    data = np.concatenate((data, np.zeros(4, np.uint8)))
    begins = np.zeros(size + 1, bool)
    lines, marks = np.flatnonzero(data == 10), np.flatnonzero((data == 44) | (data == 46))
    gaps = np.flatnonzero((data == 32) | (data == 10))
    # A special token may begin with a mark; white space in groups before it stays whole.
    gaps = gaps[_visible_at(data, gaps + 1) & (_VISIBLE[data[gaps - 1]] | ~_MARKS[data[gaps + 1]])]
    begins[gaps] = True
    begins[gaps[data[gaps] == 10] + 1] = True
    # White space that ends a text stands before no character of it.
    last = offset[1:][filled] - 1
    begins[last[data[last] <= 32]] = False
    begins[lines[_VISIBLE[data[lines - 1]]]] = True
    begins[marks[_ALPHANUMERIC[data[marks - 1]]]] = True
    begins[offset[:-1][filled]] = True
    begins[size] = True
    starts = np.flatnonzero(begins)
    parts = pa.LargeStringArray.from_buffers(len(starts) - 1, pa.py_buffer(starts), pa.py_buffer(data))
    return parts.dictionary_encode(), np.searchsorted(starts, offset)


class Encoder:
    def __init__(self, path: str):
        import os

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self._clear()
        self.cuts = True
        self.cuts = all(self.encode(pa.array([x]))[0].tolist() == self._whole([x])[0] for x in _PROBES)
        self._clear()

    def _clear(self) -> None:
        self.parts, self.ids, self.begin = _Parts(), array("I"), array("q", [0])
        self.seen, self.bytes = np.zeros(0, np.int64), 0

    def _whole(self, texts: list[str]) -> list[list[int]]:
        return [x.ids for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, fresh: list[str]) -> None:
        """Encode parts that were not seen before."""
        for low in range(0, len(fresh), _AT_ONCE):
            texts = fresh[low : low + _AT_ONCE]
            for ids in self._whole(texts):
                self.ids.extend(ids)
                self.begin.append(len(self.ids))
            self.bytes += sum(map(len, texts)) + _PART_BYTES * len(texts)

    def _forget(self) -> None:
        """Keep the half of the parts that came up most."""
        kept = np.sort(np.argsort(-self.seen, kind="stable")[: len(self.seen) // 2])
        begin, ids, names = np.array(self.begin), np.array(self.ids), list(self.parts)
        length = np.diff(begin)[kept]
        ends = np.cumsum(length)
        seen, share = self.seen[kept], self.bytes // 2
        self._clear()
        self.parts.update((names[x], i) for i, x in enumerate(kept.tolist()))
        self.ids.frombytes(ids[np.repeat(begin[kept] - (ends - length), length) + np.arange(length.sum())].tobytes())
        self.begin.frombytes(ends.tobytes())
        self.seen, self.bytes = seen, share

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in one array, and how many each text has.  A null
        text counts as empty."""
        if not self.cuts:
            ids = self._whole([x or "" for x in texts.to_pylist()])
            return np.array([y for x in ids for y in x], np.uint32), np.array([len(x) for x in ids], np.int64)
        if self.bytes > MOST_BYTES:
            self._forget()
        parts, bounds = _parts(texts)
        known, names = len(self.parts), parts.dictionary.to_pylist()
        numbers = np.fromiter(map(self.parts.__getitem__, names), np.int64, len(names))
        self._learn([names[i] for i in np.flatnonzero(numbers >= known)])
        wanted = numbers[parts.indices.to_numpy()]
        seen = np.bincount(wanted, minlength=len(self.parts))
        seen[:known] += self.seen
        self.seen = seen
        begin, ids = np.frombuffer(self.begin, np.int64), np.frombuffer(self.ids, np.uint32) if self.ids else np.empty(0, np.uint32)
        at = begin[wanted]
        length = begin[wanted + 1] - at
        ends = np.cumsum(length)
        picked = np.repeat(at - (ends - length), length) + np.arange(ends[-1] if len(ends) else 0)
        return ids[picked], sums_by_text(length, bounds)


def encoder(path: str) -> Encoder:
    """This worker process's encoder for a tokenizer file.  It is held outside
    this module, whose own globals are shipped anew with each task."""
    held = sys.modules.setdefault("_text_encoders", types.ModuleType("_text_encoders")).__dict__
    if path not in held:
        held[path] = Encoder(path)
    return held[path]
