"""Groups of near-duplicate documents by order MinHash.

A document is seen as its phrases of five words, each labelled with how often it
has occurred before.  For each of several hash functions, the three phrases with
the lowest hashes are taken and kept in text order.  Two documents agree on such
a sample if they share those phrases in the same order, which is likely only if
few edits lead from one to the other.  Documents that agree on a sample are
compared by an alignment within the band that the required similarity leaves.

Copies of a text are represented by one of them.  Among documents that agree,
each is first compared with one pivot per round; what a pivot has united needs no
further comparison.  Where documents that agree are still apart after the last
round, all their pairs from different groups are compared, in blocks of bounded
size, so no link between groups is missed.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.operators.components import connected_components
from crashlens.llm.words import hash_windows, hash_words, mix, split_words, text_slices

PHRASE_WORDS = 5
SAMPLES, SAMPLE_SIZE = 16, 3
_MULTIPLIERS = mix(np.arange(1, SAMPLES + 1, dtype=np.uint64)) | np.uint64(1)
_LARGE = 1 << 17
_BLOCK = 512


def labelled_phrases(hashes: np.ndarray) -> np.ndarray:
    """Hash of each phrase with its occurrence number; a text shorter than a
    phrase is one phrase."""
    if not len(hashes):
        return hashes
    phrases = hash_windows(hashes, min(PHRASE_WORDS, len(hashes)))
    order = np.argsort(phrases, kind="stable")
    fresh = np.append(True, phrases[order][1:] != phrases[order][:-1])
    if fresh.all():
        return phrases
    place = np.arange(len(order))
    occurrence = np.empty(len(order), np.uint64)
    occurrence[order] = place - np.maximum.accumulate(np.where(fresh, place, 0))
    return np.where(occurrence > 0, mix(phrases + occurrence), phrases)


def sample(phrases: np.ndarray) -> np.ndarray:
    """The document's samples, one number each."""
    size = min(SAMPLE_SIZE, len(phrases))
    out = np.zeros(SAMPLES, np.uint64)
    step = SAMPLES if len(phrases) < _LARGE else 1
    for low in range(0, SAMPLES, step):
        order = phrases[None, :] * _MULTIPLIERS[low : low + step, None]
        lowest = np.sort(np.argpartition(order, size - 1, axis=1)[:, :size], axis=1)
        for j in range(size):
            out[low : low + step] = mix(out[low : low + step] + phrases[lowest[:, j]])
    return mix(out + np.arange(SAMPLES, dtype=np.uint64))


def aligned_similarity(a: np.ndarray, b: np.ndarray, least: float) -> float:
    """Phrases that a and b share in the same order, of all phrases of both; 0 if
    under ``least``.

    Phrases that are further apart than the similarity allows are not aligned.
    Labelled phrases are distinct, so the longest alignment is the longest rising
    sequence of their places.
    """
    needed = least * (len(a) + len(b)) / (1 + least)
    if min(len(a), len(b)) < needed:
        return 0.0
    _, i, j = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    near = np.abs(i - j) <= max(len(a), len(b)) - needed
    i, j = i[near], j[near]
    if len(i) < needed:
        return 0.0
    j = j[np.argsort(i)]
    common = len(j)
    if (np.diff(j) < 0).any():
        tops: list[int] = []
        for x in j.tolist():
            at = bisect_left(tops, x)
            tops[at : at + 1] = [x]
        common = len(tops)
    similarity = common / (len(a) + len(b) - common)
    return similarity if similarity >= least else 0.0


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches):
        words = split_words(batch.column("text"))
        hashes = hash_words(words)
        samples, phrases = [], []
        for a, b in zip(words.first, words.first[1:], strict=False):
            own = labelled_phrases(hashes[a:b])
            samples.append(sample(own).view(np.int64) if len(own) else None)
            phrases.append((own >> np.uint64(32)).astype("<u4").tobytes())
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(samples, pa.list_(pa.int64())), pa.array(phrases, pa.binary())], names=["doc_id", "samples", "phrases"]
        )


def _comparer(least: float):
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, y = (batch.column(c).to_pylist() for c in ("x", "y"))
            near = [aligned_similarity(np.frombuffer(p, "<u4"), np.frombuffer(q, "<u4"), least) > 0 for p, q in zip(x, y, strict=True)]
            yield batch.select(["a", "b"]).filter(pa.array(near, pa.bool_()))

    return compare


def _uniter(least: float):
    def unite(cell: pa.Table) -> pa.Table:
        """Links between groups among the documents of one or two blocks."""
        cell = cell.sort_by("doc_id")
        bucket, across = cell["bucket"][0].as_py(), cell["low"][0].as_py() != cell["high"][0].as_py()
        doc_ids, block, group = (cell[x].to_pylist() for x in ("doc_id", "block", "group"))
        samples = np.array(cell["samples"].to_pylist(), np.int64)
        phrases = [np.frombuffer(x, "<u4") for x in cell["phrases"].to_pylist()]
        parent = {x: x for x in group}

        def root(x: int) -> int:
            while parent[x] != x:
                parent[x] = x = parent[parent[x]]
            return x

        links, block = [], np.array(block)
        for x in range(len(doc_ids)):
            same = samples[x + 1 :] == samples[x]
            # A pair that agrees on several samples is compared for the first of them.
            wanted = samples[x][same.argmax(axis=1)] == bucket if len(same) else np.empty(0, bool)
            if across:
                wanted &= block[x + 1 :] != block[x]
            for y in (np.flatnonzero(wanted) + x + 1).tolist():
                a, b = root(group[x]), root(group[y])
                if a != b and aligned_similarity(phrases[x], phrases[y], least):
                    parent[a] = b
                    links.append((doc_ids[x], doc_ids[y]))
        return pa.table({"a": pa.array([x for x, _ in links], pa.int64()), "b": pa.array([y for _, y in links], pa.int64())})

    return unite


def _links_left(held: DataFrame, sketches: DataFrame, similarity: float) -> DataFrame:
    """Links between different groups within the same bucket."""
    split = held.groupBy("bucket").agg(F.count("*").alias("n"), F.min("group").alias("least"), F.max("group").alias("most"))
    split = split.where("least < most").select("bucket", F.ceil(F.col("n") / _BLOCK).cast("int").alias("blocks"))
    rows = held.join(split, "bucket").withColumn("block", F.pmod(F.xxhash64("b"), F.col("blocks")).cast("int"))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    rows = rows.select("bucket", F.col("b").alias("doc_id"), "group", "block", other)
    rows = rows.withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")}).drop("other")
    return rows.join(sketches, "doc_id").groupBy("bucket", "low", "high").applyInArrow(_uniter(similarity), "a bigint, b bigint")


def near_duplicates(docs: DataFrame, folder: str, similarity: float = 0.8, rounds: int = 1) -> DataFrame:
    """``doc_id, class_id``: documents that equal or nearly equal each other,
    directly or through others, share a class named by its smallest ``doc_id``.

    ``similarity`` is the share of five-word phrases that two documents have in
    common in the same order.  Steps are written below ``folder``.  A null text
    counts as empty, and empty texts equal each other.  Rows without ``doc_id``
    have no class.
    """
    spark = docs.sparkSession

    def written(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.schema(rows.schema).parquet(f"{folder}/{name}")

    text = F.coalesce("text", F.lit(""))
    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.unhex(F.md5(text.cast("binary"))).alias("digest"), text.alias("text"))
    named = rows.where("doc_id is not null")
    copies = written(named.groupBy("digest").agg(F.min("doc_id").alias("first")), "copies")
    firsts = named.join(copies, ["digest"]).where("doc_id = first").select("doc_id", "text")
    sketches = written(firsts.mapInArrow(_sketch, "doc_id bigint, samples array<bigint>, phrases binary"), "sketches")
    every = sketches.select("doc_id", F.explode("samples").alias("bucket")).distinct()
    shared = every.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    buckets = written(every.join(shared, "bucket").select("bucket", "doc_id"), "buckets")
    phrases = sketches.select("doc_id", "phrases")

    links, labels = None, None
    for turn in range(rounds + 1):
        held = buckets.select("bucket", F.col("doc_id").alias("b"), F.col("doc_id").alias("group"))
        if labels is not None:
            held = held.drop("group").join(labels.select(F.col("node").alias("b"), F.col("component").alias("group")), "b", "left")
            held = held.withColumn("group", F.coalesce("group", "b"))
        if turn == rounds:
            found = _links_left(held, sketches, similarity)
        else:
            # First the oldest document, as copies are closer to it than to each
            # other; then another one in each bucket.
            order = F.xxhash64("b", "bucket", F.lit(turn)) if turn else F.col("b")
            pivot = F.min(F.struct(order.alias("order"), F.col("b").alias("a"), F.col("group").alias("other")))
            pivots = held.groupBy("bucket").agg(pivot.alias("pivot")).select("bucket", "pivot.a", "pivot.other")
            pairs = held.join(pivots, "bucket").where("group <> other")
            pairs = pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
            pairs = pairs.join(phrases.toDF("a", "x"), "a").join(phrases.toDF("b", "y"), "b").select("a", "b", "x", "y")
            found = pairs.mapInArrow(_comparer(similarity), "a bigint, b bigint")
        found = written(found, f"links-{turn}")
        links = found if links is None else links.union(found)
        labels = connected_components(links, f"{folder}/components-{turn}")

    first = rows.join(copies, "digest", "left").select("doc_id", F.when(F.col("doc_id").isNotNull(), F.col("first")).alias("first"))
    group = labels.select(F.col("node").alias("first"), "component")
    return first.join(group, "first", "left").select("doc_id", F.coalesce("component", "first").alias("class_id"))
