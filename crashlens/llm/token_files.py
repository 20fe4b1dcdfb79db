"""Token ids of a corpus as compressed binary files.

A file holds whole documents.  Its ids are cut into blocks of fixed size, and
each block is transposed: first the lowest byte of every id, then the second,
and so on.  Each of these planes is compressed with zstandard on its own, which
leaves almost nothing of the high ones.  The file's head lists the size of every
compressed plane, so that a range of ids is read without the rest.

Layout, little-endian: ``PLN1``; the number of ids (8 bytes), ids per block (4)
and documents (4); the size of each plane (4 each, four to a block); the sizes of
the two document lists (4 each); the planes; then the compressed lists of
document ids (8 each, the lowest number for null) and of their lengths (8 each).

Files are the ``data`` column of a Parquet table: Spark commits them as a whole,
to any store that it can write, and a lost executor costs only its own tasks.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crashlens.llm.tokens import encoder
from crashlens.llm.words import text_slices

MAGIC = b"PLN1"
NO_ID = -(2**63)
FILE_SCHEMA = "part int, file int, part_start bigint, n_ids bigint, data binary"


def pack(ids: np.ndarray, doc_ids: np.ndarray, lengths: np.ndarray, block: int = 1 << 16) -> bytes:
    """One file: the ids of documents one after the other."""
    import zstandard

    squeeze = zstandard.ZstdCompressor(level=3).compress
    planes = []
    for low in range(0, len(ids), block):
        rows = ids[low : low + block].astype("<u4").view(np.uint8).reshape(-1, 4)
        planes += [squeeze(np.ascontiguousarray(rows[:, k]).tobytes()) for k in range(4)]
    lists = [squeeze(np.asarray(x, "<i8").tobytes()) for x in (doc_ids, lengths)]
    head = MAGIC + struct.pack("<QII", len(ids), block, len(doc_ids))
    return head + np.array([len(x) for x in planes + lists], "<u4").tobytes() + b"".join(planes + lists)


def _head(data: bytes) -> tuple[int, int, np.ndarray]:
    if data[:4] != MAGIC:
        raise ValueError("not a file of token ids")
    n, block, _ = struct.unpack_from("<QII", data, 4)
    count = 4 * -(-n // block) + 2
    sizes = np.frombuffer(data, "<u4", count, 20).astype(np.int64)
    return n, block, 20 + 4 * count + np.concatenate(([0], np.cumsum(sizes)))


def read_ids(data: bytes, start: int = 0, stop: int | None = None) -> np.ndarray:
    """Ids ``start`` up to ``stop``; only the blocks that hold them are unpacked."""
    import zstandard

    n, block, at = _head(data)
    stop = n if stop is None else min(stop, n)
    if start >= stop:
        return np.empty(0, np.uint32)
    expand = zstandard.ZstdDecompressor().decompress
    first, out = start // block, []
    for b in range(first, (stop - 1) // block + 1):
        planes = [np.frombuffer(expand(data[at[4 * b + k] : at[4 * b + k + 1]]), np.uint8) for k in range(4)]
        out.append(np.stack(planes, axis=1).reshape(-1).view("<u4"))
    return np.concatenate(out)[start - first * block : stop - first * block]


def read_documents(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The ids and lengths of a file's documents, in their order."""
    import zstandard

    at = _head(data)[2]
    expand = zstandard.ZstdDecompressor().decompress
    return tuple(np.frombuffer(expand(data[at[k] : at[k + 1]]), "<i8") for k in (-3, -2))


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int, file_ids: int = 1 << 20) -> None:
    """Encode ``text`` of all documents and write it in ascending ``doc_id``
    order, each document followed by ``end_id``.

    A file ends with the first document that brings it to ``file_ids`` ids.  A
    null text counts as empty; documents without id come first; rows with the
    same id are ordered by text.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        part, file, before = TaskContext.get().partitionId(), 0, 0
        ids, names, lengths, size = [], [], [], 0

        def flush() -> pa.RecordBatch:
            data = pack(np.concatenate(ids), np.concatenate(names), np.concatenate(lengths))
            columns = [pa.array([x], t) for x, t in ((part, pa.int32()), (file, pa.int32()), (before, pa.int64()), (size, pa.int64()), (data, pa.binary()))]
            return pa.RecordBatch.from_arrays(columns, names=["part", "file", "part_start", "n_ids", "data"])

        for batch in text_slices(batches):
            found, n = encoder(tokenizer).encode(batch.column("text"))
            found, doc_ids = np.insert(found, np.cumsum(n), end_id), batch.column("doc_id").fill_null(NO_ID).to_numpy()
            ends, low, at = np.cumsum(n + 1), 0, 0
            while low < len(ends):
                # The first document that fills the file, or the last one here.
                last = int(np.searchsorted(ends, at + file_ids - size))
                high = min(last + 1, len(ends))
                ids.append(found[at : ends[high - 1]])
                names.append(doc_ids[low:high])
                lengths.append(n[low:high] + 1)
                size += len(ids[-1])
                low, at = high, int(ends[high - 1])
                if size >= file_ids:
                    yield flush()
                    file, before = file + 1, before + size
                    ids, names, lengths, size = [], [], [], 0
        if size:
            yield flush()

    rows = docs.selectExpr("cast(doc_id as bigint) doc_id", "text")
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(write, FILE_SCHEMA).write.option("compression", "none").parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` of each document, from the files.

    ``start`` counts the ids of all documents before it.  ``ids_crc32`` is the
    checksum of its ids as little-endian 32-bit numbers.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, before, data in zip(*(batch.column(x).to_pylist() for x in ("part", "part_start", "data")), strict=True):
                ids, (names, lengths) = read_ids(data), read_documents(data)
                ends = np.cumsum(lengths)
                sums = [zlib.crc32(ids[a:b].tobytes()) for a, b in zip(ends - lengths, ends, strict=True)]
                columns = [pa.array(np.full(len(names), part, np.int32)), pa.array(names, mask=names == NO_ID), pa.array(before + ends - lengths), pa.array(lengths), pa.array(sums, pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, names=["part", "doc_id", "part_offset", "n_tokens", "ids_crc32"])

    files = spark.read.schema(FILE_SCHEMA).parquet(path)
    # One row per writing task: the ids of all parts before it.
    parts = files.groupBy("part").agg(F.sum("n_ids").alias("n")).select(
        "part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before")
    )
    documents = files.select("part", "part_start", "data").mapInArrow(read, "part int, doc_id bigint, part_offset bigint, n_tokens bigint, ids_crc32 bigint")
    return documents.join(parts, "part").select("doc_id", (F.col("before") + F.col("part_offset")).alias("start"), "n_tokens", "ids_crc32")
