"""Pack documents into token sequences of fixed size.

What is packed is decided on the histogram of piece lengths, which has at most
one entry per length however large the corpus is.  All patterns of one to three
lengths that fill a sequence exactly are enumerated, and their repeat counts are
fitted to the histogram by non-negative least squares and rounded.  Lengths left
over are packed best-fit, longest first, again as counts.  Pieces are then
numbered within their length on the executors, and each number names a place.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crashlens.llm.tokens import encoder
from crashlens.llm.words import text_slices

PIECE_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"
NAMES = [x.split()[0] for x in PIECE_SCHEMA.split(", ")]
_BUCKETS = 256
_STEPS = 200

# How often a sequence is made, and the lengths that it holds.
Pattern = tuple[int, tuple[int, ...]]


def exact_patterns(present: np.ndarray, size: int) -> np.ndarray:
    """Rows of three lengths in falling order that add up to ``size``; 0: none."""
    there = np.zeros(size + 1, bool)
    there[present] = True
    a, b = np.meshgrid(np.append(present, 0), np.append(present, 0), indexing="ij")
    a, b = a.ravel(), b.ravel()
    c = size - a - b
    good = (a >= b) & (c >= 0) & (c <= b) & (there[np.maximum(c, 0)] | (c == 0)) & (a > 0)
    return np.stack([a[good], b[good], c[good]], axis=1)


def fit_counts(patterns: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    """Repeat counts x >= 0 that bring the lengths used close to the histogram:
    projected gradient steps, scaled by how many patterns share a length."""
    used = (patterns > 0).astype(float)
    shared = np.bincount(patterns.ravel(), used.ravel(), len(histogram))
    scale = 1 / np.maximum(shared, 1)
    per_pattern = used.sum(axis=1)
    x = np.zeros(len(patterns))
    for _ in range(_STEPS):
        made = np.bincount(patterns.ravel(), (used * x[:, None]).ravel(), len(histogram))
        rest = (histogram - made) * scale
        x = np.maximum(0, x + (used * rest[patterns]).sum(axis=1) / per_pattern)
    return x


def best_fit(histogram: np.ndarray, size: int) -> list[Pattern]:
    """Best-fit decreasing over counts: equal sequences are filled together."""
    groups: dict[int, list[Pattern]] = defaultdict(list)
    free = np.zeros(size + 1, bool)

    def put(space: int, group: Pattern) -> None:
        groups[space].append(group)
        free[space] = True

    for length in range(size, 0, -1):
        left = int(histogram[length])
        while left:
            space = length + int(np.argmax(free[length:]))
            if free[space]:
                count, held = groups[space].pop()
                free[space] = bool(groups[space])
            else:
                space, held, count = size, (), -(-left // (size // length))
            fits = space // length
            full = min(count, left // fits)
            rest = left - full * fits if full < count else 0
            partly = 1 if rest else 0
            for n, copies in ((full, fits), (partly, rest), (count - full - partly, 0)):
                if n:
                    put(space - copies * length, (n, held + (length,) * copies))
            left -= full * fits + rest
    return [x for held in groups.values() for x in held]


def plan_sequences(histogram: np.ndarray, size: int) -> list[Pattern]:
    """Patterns that hold every length as often as the histogram says."""
    left = histogram.astype(np.int64).copy()
    plan: list[Pattern] = [(int(left[size]), (size,))] if left[size] else []
    left[size] = 0
    patterns = exact_patterns(np.flatnonzero(left), size)
    if len(patterns):
        x = np.rint(fit_counts(patterns, left.astype(float))).astype(np.int64)
        for i in np.argsort(-x, kind="stable")[: np.count_nonzero(x)]:
            lengths = tuple(int(n) for n in patterns[i] if n)
            count = min(int(x[i]), *(int(left[n]) // lengths.count(n) for n in lengths))
            if count:
                plan.append((count, lengths))
                for n in lengths:
                    left[n] -= count
    return plan + best_fit(left, size)


def pieces(docs: DataFrame, tokenizer: str, end_id: int, size: int) -> DataFrame:
    """The ids of each document and ``end_id``, cut only where longer than ``size``."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            found, n = encoder(tokenizer).encode(batch.column("text"))
            ids = np.insert(found, np.cumsum(n), end_id).astype("<u4")
            n = n + 1
            count = -(-n // size)
            row = np.repeat(np.arange(len(n)), count)
            piece = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
            start = piece * size
            length = np.minimum(size, n[row] - start)
            at = (np.cumsum(n) - n)[row] + start
            sums = [zlib.crc32(ids[a : a + b].tobytes()) for a, b in zip(at, length, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(row)), pa.array(piece, pa.int32()), pa.array(start), pa.array(length), pa.array(sums, pa.int64())],
                names=["doc_id", "piece", "start", "length", "ids_crc32"],
            )

    return docs.selectExpr("cast(doc_id as bigint) doc_id", "text").mapInArrow(cut, PIECE_SCHEMA)


def pack_sequences(docs: DataFrame, path: str, tokenizer: str, end_id: int, size: int = 2048) -> DataFrame:
    """``doc_id, piece, start, length, ids_crc32, sequence_id, offset``: where
    each piece of each document goes.

    Pieces are written to ``path`` once and read back, so texts are encoded
    once.  A null text counts as empty and takes one id; repeated rows and null
    ids are packed like any other row.  An empty table gives no rows.
    """
    spark = docs.sparkSession
    pieces(docs, tokenizer, end_id, size).write.parquet(path)
    rows = spark.read.schema(PIECE_SCHEMA).parquet(path)
    # Copies share a length, so a length is numbered in buckets.
    bucket = F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(_BUCKETS)).cast("int")
    rows = rows.withColumn("bucket", bucket)
    sizes = rows.groupBy("length", "bucket").count()
    # At most ``size`` lengths, whatever the input.
    histogram = np.zeros(size + 1, np.int64)
    for length, count in sizes.groupBy("length").agg(F.sum("count")).collect():
        histogram[length] = count

    runs, sequence, taken = [], 0, np.zeros(size + 1, np.int64)
    for count, lengths in plan_sequences(histogram, size):
        offset = 0
        for length in lengths:
            runs.append((length, int(taken[length]), sequence, offset))
            taken[length] += count
            offset += length
        sequence += count
    runs = np.array(sorted(runs), np.int64).reshape(-1, 4)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = (runs[:, 0] << 48) + runs[:, 1]
        for batch in batches:
            length, number = (batch.column(x).to_numpy() for x in ("length", "number"))
            _, first, sequence, offset = runs[np.searchsorted(key, (length << 48) + number, side="right") - 1].T
            kept = [batch.column(x) for x in NAMES]
            yield pa.RecordBatch.from_arrays([*kept, pa.array(sequence + number - first), pa.array(offset)], names=[*NAMES, "sequence_id", "offset"])

    before = F.sum("count").over(Window.partitionBy("length").orderBy("bucket")) - F.col("count")
    within = F.row_number().over(Window.partitionBy("length", "bucket").orderBy("doc_id", "piece", "ids_crc32")) - 1
    numbered = rows.withColumn("within", within).join(sizes.select("length", "bucket", before.alias("before")), ["length", "bucket"])
    return numbered.select(*NAMES, (F.col("before") + F.col("within")).alias("number")).mapInArrow(
        place, f"{PIECE_SCHEMA}, sequence_id bigint, offset bigint"
    )
