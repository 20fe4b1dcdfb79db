"""Language detection on held-out texts and odd rows."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from crashlens.llm import language as L


@pytest.fixture(scope="module")
def labelled(spark):
    return spark.read.parquet(f"{os.environ['TEST_DATA_DIR']}/sf0.01/documents.parquet").select("doc_id", "text", "lang")


def test_held_out_documents_are_told_apart(spark, labelled, documents):
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    network = L.learn_languages(labelled.where(~held_out), per_language=300)
    assert network.languages == ["de", "en", "es", "fr"]
    rows = L.predict_languages(labelled.where(held_out), network).join(labelled, "doc_id").collect()
    assert len(rows) > 200
    assert np.mean([r.lang == r.lang_pred for r in rows]) > 0.97
    assert all(0 <= r.score <= 1 for r in rows)
    odd = L.predict_languages(documents, network)
    texts = documents.select("doc_id", F.xxhash64("text").alias("x"), "text").collect()
    assert odd.count() == len(texts)
    unknown = {r.doc_id for r in texts if not any(c.isalpha() for c in r.text or "")}
    assert {r.doc_id for r in odd.where("lang_pred = 'und'").collect()} == unknown
    again = L.learn_languages(labelled.where(~held_out).repartition(7), per_language=300)
    assert all(np.array_equal(x, y) for x, y in zip(network.filters, again.filters, strict=True))


def test_without_labels_nothing_is_known(spark, documents, nothing):
    assert L.learn_languages(nothing) is None
    assert {r.lang_pred for r in L.predict_languages(documents, None).collect()} == {"und"}
    assert L.predict_languages(nothing, None).count() == 0


def test_gradients_follow_the_loss(spark):
    rng = np.random.default_rng(4)
    network = L.train(["aaa bbb", "ccc ddd"] * 3, ["x", "y"] * 3)
    arrays = [x.astype(np.float64) for x in (network.numbers, *network.filters, network.weights, network.offset)]
    windows, labels = rng.integers(97, 101, (6, L.WINDOW)).astype(np.uint8), np.array([0, 1, 0, 1, 1, 0])

    def loss() -> float:
        chances = L.window_probabilities(L.Network(["x", "y"], arrays[0], arrays[1:-2], arrays[-2], arrays[-1]), windows)
        return -np.mean(np.log(chances[np.arange(6), labels]))

    found = L._gradients(L.Network(["x", "y"], arrays[0], arrays[1:-2], arrays[-2], arrays[-1]), windows, labels)
    for array, gradient in zip(arrays, found, strict=True):
        at = np.unravel_index(np.abs(gradient).argmax(), array.shape)
        before, step = array[at], 1e-3
        array[at] = before + step
        up = loss()
        array[at] = before - step
        down = loss()
        array[at] = before
        assert abs((up - down) / (2 * step) - gradient[at]) < 0.05 * abs(gradient[at]) + 1e-4
