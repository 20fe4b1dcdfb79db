"""Reject documents that are too short or repeat themselves.

Repetition is measured on the suffix array of each document's words.  The
longest common prefix of neighbouring suffixes gives the maximal repeated
substrings; the union of their spans is the repeated part of the document.  One
suffix array serves a whole batch: words carry their document's number, so no
repeat is found across documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from crashlens.llm.words import WHITE, covered, hash_words, mix, split_words, sums_by_text, text_slices

SCHEMA = """doc_id bigint, n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint,
    n_repeat_words bigint, base_failed boolean, kept boolean, n_repeated bigint, longest_repeat bigint"""
_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))


def longest_repeats(codes: np.ndarray, least: int) -> np.ndarray:
    """For each position, the length of the longest substring that starts there
    and also starts elsewhere; 0 where that is under ``least``.

    Suffixes are sorted by doubling the compared prefix; only ties are sorted
    again.  The ranks of each step are kept, and from them the longest common
    prefix of each two neighbours follows in as many steps.
    """
    n = len(codes)
    if n < 2:
        return np.zeros(n, np.int64)
    order = np.argsort(codes, kind="stable")
    place = np.arange(n)
    fresh = np.concatenate(([True], codes[order][1:] != codes[order][:-1]))
    rank = np.empty(n, np.int64)
    rank[order] = np.maximum.accumulate(np.where(fresh, place, 0))
    ranks, width = [rank], 1
    tied = order[~(fresh & np.append(fresh[1:], True))]
    while len(tied):
        after = np.where(tied + width < n, rank[np.minimum(tied + width, n - 1)], -1)
        by = np.lexsort((after, rank[tied]))
        tied, after = tied[by], after[by]
        old = rank[tied]
        first_old = np.concatenate(([True], old[1:] != old[:-1]))
        first_new = first_old | np.concatenate(([True], after[1:] != after[:-1]))
        i = place[: len(tied)]
        rank = rank.copy()
        rank[tied] = old + np.maximum.accumulate(np.where(first_new, i, 0)) - np.maximum.accumulate(np.where(first_old, i, 0))
        ranks.append(rank)
        width *= 2
        tied = tied[~(first_new & np.append(first_new[1:], True))]
    suffixes = np.empty(n, np.int64)
    suffixes[rank] = place
    level = min(len(ranks) - 1, least.bit_length() - 1)
    pair = np.flatnonzero(ranks[level][suffixes[1:]] == ranks[level][suffixes[:-1]])
    a, b = suffixes[pair], suffixes[pair + 1]
    common = np.zeros(len(pair), np.int64)
    for step in range(len(ranks) - 1, -1, -1):
        x, y = a + common, b + common
        same = (x < n) & (y < n) & (ranks[step][np.minimum(x, n - 1)] == ranks[step][np.minimum(y, n - 1)])
        common += same.astype(np.int64) << step
    out = np.zeros(n, np.int64)
    np.maximum.at(out, a, common)
    np.maximum.at(out, b, common)
    return np.where(out >= least, out, 0)


def _repeated_lines(text: str | None) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [x for x in (text or "").encode().split(b"\n") if x.strip()]
    return len(lines) - len(set(lines))


class Rules(NamedTuple):
    """Limits beyond which a document is rejected.

    A document fails the base rules with under ``min_words`` words, or if words
    in ``window``-word windows that occur twice or more in it make up over
    ``max_window_percent`` of its words.  Otherwise it is kept unless maximal
    repeated substrings of ``min_repeat`` words or more cover over
    ``max_repeated`` of its words, or one of them is longer than ``max_repeat``.
    """

    min_words: int = 20
    window: int = 8
    max_window_percent: int = 30
    min_repeat: int = 4
    max_repeated: float = 0.4
    max_repeat: int = 50


def _measure(batch: pa.RecordBatch, rules: Rules) -> pa.RecordBatch:
    texts = batch.column("text")
    words = split_words(texts)
    n, text = np.diff(words.first), words.text_of_word
    codes = mix(hash_words(words) + text.astype(np.uint64) * np.uint64(0xD1342543DE82EF95))
    repeat = longest_repeats(codes, min(rules.window, rules.min_repeat))
    in_windows = sums_by_text(covered(len(codes), np.flatnonzero(repeat >= rules.window), rules.window), words.first)
    at = np.flatnonzero(repeat >= rules.min_repeat)
    repeated = sums_by_text(covered(len(codes), at, repeat[at]), words.first)
    longest = np.zeros(len(n), np.int64)
    np.maximum.at(longest, text, repeat)
    chars = ((words.data & 0xC0) != 0x80) & ~WHITE[words.data]
    failed = (n < rules.min_words) | (100 * in_windows > rules.max_window_percent * n)
    columns = {
        "n_words": n,
        "word_chars": sums_by_text(chars, words.offset),
        "n_symbols": sums_by_text(_SYMBOL[words.data], words.offset),
        "n_dup_lines": np.array([_repeated_lines(x) for x in texts.to_pylist()], np.int64),
        "n_repeat_words": in_windows,
        "base_failed": failed,
        "kept": ~failed & (repeated <= rules.max_repeated * n) & (longest <= rules.max_repeat),
        "n_repeated": repeated,
        "longest_repeat": longest,
    }
    return pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id")} | columns)


def quality_rules(docs: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """One row per document with its measures and whether it is kept.

    ``n_repeated`` counts the words in maximal repeated substrings and
    ``longest_repeat`` is the longest of these, in words.

    A null text counts as empty, so it fails; a null ``doc_id`` is passed on;
    repeated rows are judged one by one; other columns are ignored.
    """

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            yield _measure(batch, rules)

    return docs.selectExpr("cast(doc_id as bigint) doc_id", "text").mapInArrow(measure, SCHEMA)


def drop_rejected(docs: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """The documents that the rules keep, with all their columns."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            yield batch.filter(_measure(batch, rules).column("kept"))

    return docs.mapInArrow(keep, docs.schema)
