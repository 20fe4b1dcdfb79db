"""Find benchmark items inside documents, also where they were edited.

An item of which at most k words may differ is cut into k + 1 pieces.  Wherever a
document holds the item, the edits cannot touch every piece, so at least one
stands there unchanged.  Places that hold a piece are looked up by hash; no match
is missed.  Of these places, those with too few of the item's words around them
are dropped, and the others are verified by their exact edit distance in words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.llm.words import hash_windows, hash_words, split_words, text_slices

_BITS = 22


class Pieces:
    """The pieces of ``size`` words of all items."""

    def __init__(self, size: int, pieces: list[tuple[int, int, int]]):
        keys, items, offsets = (np.array(x, t) for x, t in zip(zip(*pieces, strict=True), (np.uint64, np.int64, np.int64), strict=True))
        order = np.argsort(keys, kind="stable")
        self.size, self.keys, self.items, self.offsets = size, keys[order], items[order], offsets[order]
        # Whether a phrase may be a piece, by some bits of its hash.
        self.maybe = np.zeros(1 << _BITS, bool)
        self.maybe[keys >> np.uint64(64 - _BITS)] = True

    def places(self, hashes: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Items that have a piece in common with a text, and where they would
        begin if nothing before the piece was edited."""
        phrases = hash_windows(hashes, self.size)
        at = np.flatnonzero(self.maybe[phrases >> np.uint64(64 - _BITS)])
        at = at[text[at] == text[at + self.size - 1]]
        first, last = (np.searchsorted(self.keys, phrases[at], side=x) for x in ("left", "right"))
        count = last - first
        piece = np.repeat(first, count) + np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        return self.items[piece], np.repeat(at, count) - self.offsets[piece]


def cut_pieces(items: list[np.ndarray], allowed: list[int]) -> list[Pieces]:
    """Cut each item into one piece more than it may have edits."""
    by_size: dict[int, list[tuple[int, int, int]]] = {}
    for i, (item, most) in enumerate(zip(items, allowed, strict=True)):
        ends = np.arange(most + 2) * len(item) // (most + 1)
        for start, end in zip(ends.tolist(), ends[1:].tolist(), strict=False):
            if start < end:
                by_size.setdefault(end - start, []).append((int(hash_windows(item[start:end], end - start)[0]), i, start))
    return [Pieces(size, pieces) for size, pieces in by_size.items()]


def edits(item: np.ndarray, window: np.ndarray) -> np.ndarray:
    """For each place in ``window``, its end included, the fewest words to insert,
    delete or replace to turn ``item`` into words that begin there."""
    place, window = np.arange(len(window) + 1), window[::-1]
    row = np.zeros(len(place), np.int64)
    for i, word in enumerate(item[::-1], 1):
        change = np.minimum(row[1:] + 1, row[:-1] + (window != word))
        row = np.minimum.accumulate(np.concatenate(([i], change)) - place) + place
    return row[::-1]


def benchmark_matches(docs: DataFrame, items: DataFrame, similarity: float = 0.8, min_words: int = 8, block: int = 10_000) -> DataFrame:
    """``doc_id, item_id, start, n_edits``: each document that holds an item.

    An item of n words counts as held from ``start`` (in words) on if at most
    ``(1 - similarity) * n`` words differ; the best place is returned.  Case and
    ASCII punctuation are ignored.  Items under ``min_words`` words are found only
    where no word differs; null ones and those without words, nowhere.  Items are taken ``block`` at a time, all
    documents being read once for each block.

    Repeated rows of a document or an item count once; so do rows with the same
    id, as one document.  Documents without id are reported together.
    """
    items = items.selectExpr("cast(item_id as bigint) item_id", "text").where("text is not null")
    blocks = -(-items.count() // block) or 1
    rows = docs.selectExpr("cast(doc_id as bigint) doc_id", "text")
    found = None
    for number in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == number).collect()
        matches = rows.mapInArrow(_finder(part, similarity, min_words), "doc_id bigint, item_id bigint, start bigint, n_edits bigint")
        found = matches if found is None else found.union(matches)
    best = F.min(F.struct("n_edits", "start")).alias("best")
    return found.groupBy("doc_id", "item_id").agg(best).select("doc_id", "item_id", "best.start", "best.n_edits")


def _finder(part: list, similarity: float, min_words: int):
    split = split_words(pa.array([x.text for x in part], pa.string()), plain=True)
    hashes = hash_words(split)
    filled = np.flatnonzero(np.diff(split.first)).tolist()
    own = [hashes[split.first[i] : split.first[i + 1]] for i in filled]
    item_ids = [part[i].item_id for i in filled]
    allowed = [int((1 - similarity) * len(x) + 1e-9) if len(x) >= min_words else 0 for x in own]

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = cut_pieces(own, allowed)
        for batch in text_slices(batches, limit=1 << 21):
            words = split_words(batch.column("text"), plain=True)
            hashes, text = hash_words(words), words.text_of_word
            found = [np.stack(x.places(hashes, text)) for x in tables if len(hashes) >= x.size]
            found = np.unique(np.concatenate(found, axis=1), axis=1) if found else np.empty((2, 0), np.int64)
            out = []
            bounds = np.flatnonzero(np.diff(found[0], prepend=-1, append=-1)) if found.size else []
            for low, high in zip(bounds, bounds[1:], strict=False):
                i = int(found[0, low])
                out += [(t, item_ids[i], start, n) for t, start, n in _verified(own[i], allowed[i], found[1, low:high], hashes, text, words.first)]
            doc, *rest = zip(*out, strict=True) if out else ((), (), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(doc, pa.int64())), *(pa.array(x, pa.int64()) for x in rest)],
                names=["doc_id", "item_id", "start", "n_edits"],
            )

    return find


def _verified(
    item: np.ndarray, allowed: int, starts: np.ndarray, hashes: np.ndarray, text: np.ndarray, first: np.ndarray
) -> Iterator[tuple[int, int, int]]:
    """Text, start in it and edits of the item, for each of the places that hold it."""
    if not allowed:
        # The one piece is the whole item; its first place in each text will do.
        texts, places = np.unique(text[starts], return_index=True)
        yield from zip(texts.tolist(), (starts[places] - first[texts]).tolist(), [0] * len(texts), strict=True)
        return
    known, span = np.sort(item), np.arange(-allowed, len(item) + allowed)
    step = max(1, (1 << 20) // len(span))
    for low in range(0, len(starts), step):
        around = hashes[np.clip(starts[low : low + step, None] + span, 0, len(hashes) - 1)]
        shared = known[np.minimum(np.searchsorted(known, around), len(known) - 1)] == around
        for start in starts[low : low + step][shared.sum(axis=1) >= len(item) - allowed].tolist():
            # The words around a place may belong to more than one text.
            for t in range(text[max(0, start - allowed)], text[min(len(text), start + len(item) + allowed) - 1] + 1):
                begin, end = max(int(first[t]), start - allowed), min(int(first[t + 1]), start + len(item) + allowed)
                if end - begin >= len(item) - allowed:
                    n = edits(item, hashes[begin:end])
                    if n.min() <= allowed:
                        yield t, begin + int(n.argmin()) - int(first[t]), int(n.min())
