"""Tell the language of a text with a small convolutional network over its bytes.

Each byte becomes a few numbers, filters of several widths slide over them, and
each filter reports only its strongest match in a window.  These matches decide
between the languages (softmax).  The network is trained in numpy, on the driver,
on a bounded sample of labelled texts, and then sent to the executors, which apply
it to all windows of every whole text.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crashlens.llm.words import PLAIN, text_slices

WINDOW = 256
WIDTHS, FILTERS, NUMBERS = (2, 3, 4), 16, 4
UNKNOWN = "und"
_AT_ONCE = 8
_STEPS, _BATCH, _RATE = 400, 64, 0.01


class Network(NamedTuple):
    languages: list[str]
    numbers: np.ndarray  # of each byte value; those of byte 0, which fills up windows, are 0
    filters: list[np.ndarray]
    weights: np.ndarray
    offset: np.ndarray


def _patches(network: Network, windows: np.ndarray, width: int) -> np.ndarray:
    """The numbers of each ``width`` bytes in a row, for every place in each window
    where the widest filter fits."""
    numbers = network.numbers[windows]
    n, size, each = numbers.shape
    steps = numbers.strides
    shape, strides = (n, size - max(WIDTHS) + 1, width * each), (steps[0], steps[1], steps[2])
    return np.ascontiguousarray(np.lib.stride_tricks.as_strided(numbers, shape, strides))


def _softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(axis=1, keepdims=True))
    return x / x.sum(axis=1, keepdims=True)


def window_probabilities(network: Network, windows: np.ndarray) -> np.ndarray:
    """The probability of each language for each row of bytes.

    What a byte adds to a filter depends on its value and its place under the
    filter alone, so it is looked up.
    """
    adds = np.zeros((max(WIDTHS), 256, len(WIDTHS), FILTERS), np.float32)
    for i, (width, filters) in enumerate(zip(WIDTHS, network.filters, strict=True)):
        adds[:width, :, i] = network.numbers @ filters.reshape(width, NUMBERS, FILTERS)
    adds = adds.reshape(max(WIDTHS), 256, -1)
    out = []
    for low in range(0, len(windows), _AT_ONCE):
        part = windows[low : low + _AT_ONCE].T
        places = len(part) - len(adds) + 1
        matches = adds[0].take(part[:places], axis=0)
        for j in range(1, len(adds)):
            matches += adds[j].take(part[j : places + j], axis=0)
        out.append(_softmax(np.maximum(matches.max(axis=0), 0) @ network.weights + network.offset))
    return np.concatenate(out) if out else np.empty((0, len(network.languages)), np.float32)


def _gradients(network: Network, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
    """Gradients of the mean log loss, in the order of the network's arrays."""
    rows = np.arange(len(windows))[:, None]
    best, places, patches = [], [], []
    for width, filters in zip(WIDTHS, network.filters, strict=True):
        patches.append(_patches(network, windows, width))
        matches = patches[-1] @ filters
        places.append(matches.argmax(axis=1))
        best.append(np.take_along_axis(matches, places[-1][:, None], axis=1)[:, 0])
    pooled = np.maximum(np.concatenate(best, axis=1), 0)
    loss = _softmax(pooled @ network.weights + network.offset)
    loss[rows[:, 0], labels] -= 1
    loss /= len(windows)
    back = np.split((loss @ network.weights.T) * (pooled > 0), len(WIDTHS), axis=1)
    numbers, filters = np.zeros_like(network.numbers), []
    for width, own, at, patch, passed in zip(WIDTHS, network.filters, places, patches, back, strict=True):
        # Only the place of each filter's best match takes part.
        filters.append(np.einsum("bf,bfk->kf", passed, patch[rows, at]))
        share = (passed[:, :, None] * own.T[None]).reshape(len(windows), FILTERS, width, NUMBERS)
        for j in range(width):
            np.add.at(numbers, windows[rows, at + j], share[:, :, j])
    numbers[0] = 0
    return [numbers, *filters, pooled.T @ loss, loss.sum(axis=0)]


def train(texts: list[str], labels: list[str], seed: int = 0) -> Network:
    """Fit a network to windows of labelled texts, cut to different lengths so that
    short texts are known too."""
    rng = np.random.default_rng(seed)
    languages = sorted(set(labels))
    target = np.array([languages.index(x) for x in labels])
    data = [PLAIN[np.frombuffer(x.encode(), np.uint8)] for x in texts]
    by_language = [np.flatnonzero(target == i) for i in range(len(languages))]
    arrays = [rng.normal(0, 0.5, (256, NUMBERS)), *(rng.normal(0, 1 / np.sqrt(w * NUMBERS), (w * NUMBERS, FILTERS)) for w in WIDTHS)]
    arrays += [rng.normal(0, 0.1, (len(WIDTHS) * FILTERS, len(languages))), np.zeros(len(languages))]
    arrays = [x.astype(np.float32) for x in arrays]
    arrays[0][0] = 0
    mean, spread = ([np.zeros_like(x) for x in arrays] for _ in range(2))

    def network() -> Network:
        return Network(languages, arrays[0], arrays[1:-2], arrays[-2], arrays[-1])

    for step in range(1, _STEPS + 1):
        windows, chosen = np.zeros((_BATCH, WINDOW), np.uint8), rng.integers(0, len(languages), _BATCH)
        picked = np.array([rng.choice(by_language[x]) for x in chosen])
        for row, i in enumerate(picked):
            size = int(WINDOW * rng.random() ** 2) + 16
            start = rng.integers(0, max(1, len(data[i]) - size))
            part = data[i][start : start + min(size, WINDOW)]
            windows[row, : len(part)] = part
        # Adam, with a rate that falls to zero.
        rate = _RATE * (1 - step / (_STEPS + 1))
        for x, g, m, s in zip(arrays, _gradients(network(), windows, target[picked]), mean, spread, strict=True):
            m += 0.1 * (g - m)
            s += 0.01 * (g * g - s)
            x -= rate * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.99**step)) + 1e-6)
    return network()


def learn_languages(labelled: DataFrame, per_language: int = 1000, most: int = 20_000, characters: int = 1000) -> Network | None:
    """Train on the ``text`` and ``lang`` of labelled documents.

    At most ``per_language`` texts of each language and ``most`` in all are taken,
    and of each a piece of at most ``characters``; which ones depends on a hash of
    the text.  Rows without letters or language are left out.  With none left,
    there is no network.
    """
    draw = F.xxhash64("text")
    start = F.pmod(draw, F.greatest(F.length("text") - characters, F.lit(1))).cast("int") + 1
    rows = labelled.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    rows = rows.select("lang", draw.alias("draw"), F.substr("text", start, F.lit(characters)).alias("piece"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("draw", "piece"))
    sample = rows.withColumn("rank", rank).where(F.col("rank") <= per_language).orderBy("rank", "lang").limit(most).collect()
    return train([r.piece for r in sample], [r.lang for r in sample]) if sample else None


def _windows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All windows of all texts, the text of each and its number of bytes."""
    raw = pc.fill_null(texts, "").cast(pa.large_binary())
    _, offsets, data = raw.buffers()
    offset = np.frombuffer(offsets, np.int64)[raw.offset : raw.offset + len(raw) + 1]
    size = np.diff(offset)
    count = -(-size // WINDOW)
    text = np.repeat(np.arange(len(size)), count)
    start = (np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count)) * WINDOW
    filled = np.minimum(size[text] - start, WINDOW)
    place = (offset[text] + start)[:, None] + np.arange(WINDOW)
    there = np.arange(WINDOW) < filled[:, None]
    windows = np.zeros((len(text), WINDOW), np.uint8)
    if len(text):
        windows[there] = PLAIN[np.frombuffer(data, np.uint8)[place[there]]]
    return windows, text, filled


def predict_languages(docs: DataFrame, network: Network | None) -> DataFrame:
    """``doc_id, lang_pred, score`` of each document, from its whole text.

    The score is the probability of the language, from the mean log probabilities
    of the text's windows.  A text that is null or has no letter, and every text if
    there is no network, is ``und`` with score 0.  Repeated rows and null ids are
    treated like any other row.
    """

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, limit=1 << 20):
            windows, text, filled = _windows(batch.column("text"))
            logs = np.log(window_probabilities(network, windows) + 1e-9) * filled[:, None]
            sums = np.zeros((len(batch), len(network.languages)))
            np.add.at(sums, text, logs)
            chances = _softmax(sums / np.maximum(np.bincount(text, filled, len(batch)), 1)[:, None])
            named = batch.column("lettered").to_numpy(zero_copy_only=False).astype(bool)
            best = chances.argmax(axis=1)
            languages = [network.languages[x] if there else UNKNOWN for x, there in zip(best, named, strict=True)]
            score = np.where(named, chances[np.arange(len(best)), best], 0.0)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(languages, pa.string()), pa.array(score)], names=["doc_id", "lang_pred", "score"])

    lettered = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    if network is None:
        return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text", lettered.alias("lettered"))
    return rows.mapInArrow(predict, "doc_id bigint, lang_pred string, score double")
