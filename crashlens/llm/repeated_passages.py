"""Remove passages that an earlier document already holds.

A passage counts as repeated from 13 words on.  Every window of 13 words is reduced
to a 64-bit code, and windows with equal codes meet in one of many buckets, where
each learns whether a document with a smaller id has it.  The bucket follows from a
second hash of the window.  So codes are compared only where that agrees too, which
rules out chance matches the more, the larger the corpus is; and a phrase that is
common in varying surroundings is spread over all buckets.  A task first settles repeats within its own documents, so a passage found
everywhere is sent once per task and not once per document.

Codes travel packed: all that a slice of documents has for one bucket is one row of
plain arrays, about 9 bytes a window.  What comes back are the places of repeated
windows, from which each document's words are cut.  They travel packed too, one row
for all that a bucket found in a group of documents: a document with long repeats has
windows in every bucket, and a row from each would be documents times buckets.  Only
documents with repeats then meet their places; the texts of all others stay where they are.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from crashlens.llm.words import covered, hash_windows, hash_words, mix, split_words, text_slices
from crashlens.sources.sinks import write_and_reread
from crashlens.storage import run_scratch

# Text whose windows one bucket holds, and which a task has in memory at a time.
BUCKET_BYTES = 16 << 20
# Text of the documents whose places are put together at a time.
GROUP_BYTES = 64 << 20
# Most bits that mark the documents with repeats.  With more documents than that
# can tell apart, some without repeats are shuffled too.
MOST_MARKS = 1 << 27
_BITMAP_BITS = 1 << 15
_WORD = re.compile(r"[^ \t-\r]+")
# A row has the windows of a slice for one bucket or, once settled, places in a group of documents.
ROW_SCHEMA = "bucket bigint, codes binary, steps binary, docs binary, group bigint, found binary, places binary"
GROUP_SCHEMA = "group bigint, found binary, places binary"
PLACE_SCHEMA = "doc_id bigint, row bigint, places binary"
_STEP = np.dtype("<i4")
_DOCUMENT = np.dtype([("doc_id", "<i8"), ("row", "<i8"), ("first", "<i4")])
_FOUND = np.dtype([("doc_id", "<i8"), ("row", "<i8"), ("count", "<i4")])


def _first_by_key(keys: np.ndarray) -> np.ndarray:
    """For each entry, the lowest index that has the same key."""
    order = np.argsort(keys, kind="stable")
    fresh = np.append(True, keys[order][1:] != keys[order][:-1])
    first = np.empty(len(keys), np.int64)
    first[order] = order[np.maximum.accumulate(np.where(fresh, np.arange(len(keys)), 0))]
    return first


def _pieces(values: np.ndarray, ends: np.ndarray) -> pa.Array:
    """One binary value for each run of ``values``; runs end at ``ends``."""
    offsets = (np.append(0, ends) * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(ends), [None, pa.py_buffer(offsets.tobytes()), pa.py_buffer(values.tobytes())])


def _places(doc_id: np.ndarray, row: np.ndarray, place: np.ndarray, groups: int) -> dict[str, pa.Array]:
    """``group, found, places``: the places of windows, packed by groups of documents."""
    group = (mix(doc_id.astype(np.uint64) ^ row.astype(np.uint64)) % np.uint64(groups)).astype(np.int64)
    order = np.lexsort((row, doc_id, group))
    doc_id, row, place, group = (x[order] for x in (doc_id, row, place, group))
    ends = np.flatnonzero(np.append((np.diff(row) != 0) | (np.diff(doc_id) != 0), True)) + 1
    found = np.empty(len(ends), _FOUND)
    found["doc_id"], found["row"], found["count"] = doc_id[ends - 1], row[ends - 1], np.diff(ends, prepend=0)
    last = np.flatnonzero(np.append(np.diff(group[ends - 1]) != 0, True))
    return {"group": pa.array(group[ends[last] - 1]), "found": _pieces(found, last + 1), "places": _pieces(place.astype("<i4"), ends[last])}


def _planes(values: np.ndarray) -> bytes:
    """First the lowest byte of every value, then the second, and so on: the high ones
    are mostly zero, which Spark's compression of shuffled data then takes out."""
    return np.ascontiguousarray(values.view(np.uint8).reshape(-1, values.itemsize).T).tobytes()


def _from_planes(data: pa.Buffer, kind: np.dtype) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(kind.itemsize, -1).T).reshape(-1).view(kind)


def _filled(columns: dict[str, pa.Array], schema: str) -> pa.RecordBatch:
    """A batch of the given columns, null in all others of the schema."""
    n, kinds = len(next(iter(columns.values()))), {"bigint": pa.int64(), "binary": pa.binary()}
    fields = [x.split() for x in schema.split(", ")]
    return pa.RecordBatch.from_arrays([columns.get(x, pa.nulls(n, kinds[kind])) for x, kind in fields], names=[x for x, _ in fields])


def _windows(size: int, buckets: int, groups: int):
    """Deal the windows of documents over buckets."""

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            batch = batch.take(pc.sort_indices(batch, [("doc_id", "ascending")]))
            doc_ids, rows = (batch.column(x).to_numpy() for x in ("doc_id", "row"))
            words = split_words(batch.column("text"))
            hashes = hash_words(words)
            n = len(hashes) - size + 1
            if n < 1:
                continue
            text = words.text_of_word
            inside = np.flatnonzero(text[:n] == text[size - 1 :])
            if not len(inside):
                continue
            codes = hash_windows(hashes, size)[inside]
            half = hash_windows(hashes, size // 2)
            bucket = mix(half[inside] + np.uint64(3) * half[inside + size - size // 2]) % np.uint64(buckets)
            text = text[inside]
            docs = doc_ids[text]
            known = docs[_first_by_key(codes)] < docs
            if known.any():
                at = text[known]
                yield _filled(_places(doc_ids[at], rows[at], inside[known] - words.first[at], groups), ROW_SCHEMA)
            order = np.flatnonzero(~known)
            if not len(order):
                continue
            order = order[np.argsort(bucket[order], kind="stable")]
            inside, codes, text, bucket = (x[order] for x in (inside, codes, text, bucket))
            ends = np.flatnonzero(np.append(np.diff(bucket) != 0, True)) + 1
            begins = np.append(0, ends[:-1])
            # Words are numbered through the slice, so steps between windows are small.
            steps = np.diff(inside, prepend=0)
            steps[begins] = inside[begins]
            # Documents of each bucket, by the number of their first word.
            fresh = np.append(True, np.diff(text) != 0)
            fresh[begins] = True
            held = np.empty(int(fresh.sum()), _DOCUMENT)
            held["doc_id"], held["row"], held["first"] = doc_ids[text[fresh]], rows[text[fresh]], words.first[text[fresh]]
            columns = {
                "bucket": pa.array(bucket[begins].astype(np.int64)),
                "codes": _pieces(codes.astype("<u8"), ends),
                "steps": pa.array([_planes(x) for x in np.split(steps.astype(_STEP), ends[:-1])], pa.binary()),
                "docs": pa.array([_planes(x) for x in np.split(held, np.cumsum(fresh)[ends[:-1] - 1])], pa.binary()),
            }
            yield _filled(columns, ROW_SCHEMA)

    return deal


def _match(rows: list[dict], groups: int) -> pa.RecordBatch | None:
    """Places of the windows of a bucket that a smaller document has."""
    codes = np.concatenate([np.frombuffer(r["codes"], "<u8") for r in rows])
    held = [_from_planes(r["docs"], _DOCUMENT) for r in rows]
    docs = np.concatenate(held)
    # Numbers of 32 bits, as a bucket has millions of windows.
    document, place = np.empty(len(codes), np.int32), np.empty(len(codes), np.int32)
    at = before = 0
    for r, own in zip(rows, held, strict=True):
        words = np.cumsum(_from_planes(r["steps"], _STEP), dtype=np.int32)
        number = np.searchsorted(own["first"], words, side="right") - 1
        document[at : at + len(words)] = number + before
        place[at : at + len(words)] = words - own["first"][number]
        at, before = at + len(words), before + len(own)
    rank = np.unique(docs["doc_id"], return_inverse=True)[1].astype(np.int32)
    order = np.argsort(codes, kind="stable")
    codes = codes[order]
    begins = np.flatnonzero(np.append(True, codes[1:] != codes[:-1]))
    del codes
    ranks = rank[document[order]]
    least = np.repeat(np.minimum.reduceat(ranks, begins), np.diff(np.append(begins, len(ranks))))
    found = order[least < ranks]
    if not len(found):
        return None
    own = docs[document[found]]
    return _filled(_places(own["doc_id"], own["row"], place[found], groups), GROUP_SCHEMA)


def _repeats(groups: int):
    """Settle one bucket after the other; rows arrive sorted by bucket."""

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[dict] = []
        for batch in batches:
            settled = pc.is_null(batch.column("bucket"))
            yield batch.filter(settled).select(["group", "found", "places"])
            batch = batch.filter(pc.invert(settled))
            for i, bucket in enumerate(batch.column("bucket").to_pylist()):
                # The arrays stay in the batch that they came in.
                r = {"bucket": bucket} | {x: batch.column(x)[i].as_buffer() for x in ("codes", "steps", "docs")}
                if held and held[0]["bucket"] != r["bucket"]:
                    found, held = _match(held, groups), []
                    if found is not None:
                        yield found
                held.append(r)
        found = _match(held, groups) if held else None
        if found is not None:
            yield found

    return settle


def _gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All places of each document in one row; rows arrive sorted by group."""
    rows = (row for batch in batches for row in zip(batch.column("group").to_pylist(), batch.column("found"), batch.column("places"), strict=True))
    for _, held in groupby(rows, itemgetter(0)):
        _, found, places = zip(*held, strict=True)
        docs = np.concatenate([np.frombuffer(x.as_buffer(), _FOUND) for x in found])
        place = np.concatenate([np.frombuffer(x.as_buffer(), "<i4") for x in places])
        doc_id, row = (np.repeat(docs[x], docs["count"]) for x in ("doc_id", "row"))
        order = np.lexsort((row, doc_id))
        doc_id, row = doc_id[order], row[order]
        ends = np.flatnonzero(np.append((np.diff(row) != 0) | (np.diff(doc_id) != 0), True)) + 1
        yield _filled({"doc_id": pa.array(doc_id[ends - 1]), "row": pa.array(row[ends - 1]), "places": _pieces(place[order], ends)}, PLACE_SCHEMA)


def _marked(rows: DataFrame, places: DataFrame) -> tuple[DataFrame, Column]:
    """``rows`` and a condition that holds for all that have places and few others."""
    bits = min(-(-16 * max(places.count(), 1) // _BITMAP_BITS) * _BITMAP_BITS, MOST_MARKS)
    mark = F.pmod(F.xxhash64("doc_id", "row"), F.lit(bits)) + 1
    part, position = F.bitmap_bucket_number(mark), F.bitmap_bit_position(mark).cast("int")
    bitmaps = places.groupBy(part.alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(mark)).alias("marks"))
    byte = F.conv(F.hex(F.substring("marks", F.floor(position / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    marked = F.coalesce(F.getbit(byte, position % 8) == 1, F.lit(False))
    return rows.join(F.broadcast(bitmaps), part == F.col("part"), "left"), marked


def _cut(text: str, gone: np.ndarray) -> str:
    """The text without the words that are gone and the white space between them."""
    spans = [x.span() for x in _WORD.finditer(text)]
    edges = np.flatnonzero(np.diff(gone, prepend=False, append=False)).tolist()
    kept, at = [], 0
    for first, end in zip(edges[::2], edges[1::2], strict=True):
        kept.append(text[at : spans[first][0]])
        at = spans[end - 1][1]
    return "".join([*kept, text[at:]])


def _remover(size: int, carried: list[str]):
    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, limit=1 << 20):
            counts, removed, kept, cut = [], [], [], []
            for text, places in zip(batch.column("text").to_pylist(), batch.column("places").to_pylist(), strict=True):
                words, gone = (text or "").encode().split(), None
                if places:
                    gone = covered(len(words), np.frombuffer(places, "<i4").astype(np.int64), size)
                counts.append(len(words))
                removed.append(0 if gone is None else int(gone.sum()))
                kept.append(b" ".join(words if gone is None else [w for w, x in zip(words, gone.tolist(), strict=True) if not x]).decode())
                if carried:
                    cut.append(text if gone is None else _cut(text, gone))
            more = {"cut_text": pa.array(cut, pa.string())} | {x: batch.column(x) for x in carried} if carried else {}
            columns = [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())]
            yield pa.RecordBatch.from_arrays([*columns, *more.values()], names=["doc_id", "n_words", "n_removed", "kept_text", *more])

    return remove


def remove_repeated_passages(docs: DataFrame, size: int = 13, carry: bool = False) -> DataFrame:
    """``doc_id, n_words, n_removed, kept_text`` of each document.

    A word goes if a window of ``size`` words covers it whose words also stand
    in a document with a smaller ``doc_id``; windows are judged on the input.
    The kept words are joined by one space.  With ``carry``, ``cut_text`` is
    the text as it came with only the passages cut out, and a struct ``carried``
    holds the document's other columns.

    A null text has no words.  Rows without ``doc_id`` keep all their words and
    take none from others.  Rows with the same id are one document: they take
    nothing from each other.
    """
    others = [F.struct(*(docs[x] for x in docs.columns if x != "text")).alias("carried")] if carry else []
    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text", F.xxhash64("text").alias("row"), *others)
    names = rows.columns
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 1
    buckets, groups = -(-total // BUCKET_BYTES), -(-total // GROUP_BYTES)
    dealt = rows.select("doc_id", "text", "row").where("doc_id is not null").mapInArrow(_windows(size, buckets, groups), ROW_SCHEMA)
    # Settled rows only pass through; they are spread evenly.
    met = dealt.repartition(F.coalesce("bucket", F.xxhash64("group", "found"))).sortWithinPartitions("bucket")
    found = met.mapInArrow(_repeats(groups), GROUP_SCHEMA).repartition("group").sortWithinPartitions("group")
    places = write_and_reread(found.mapInArrow(_gathered, PLACE_SCHEMA), run_scratch(docs.sparkSession, "repeated-passages"))
    schema = StructType.fromDDL("doc_id bigint, n_words bigint, n_removed bigint, kept_text string")
    if carry:
        schema = schema.add("cut_text", "string").add(rows.schema["carried"])
    remove, (rows, marked) = _remover(size, ["carried"] * carry), _marked(rows, places)
    whole = rows.where(~marked).select(*names, F.lit(None).cast("binary").alias("places"))
    repeating = rows.where(marked).select(*names).join(places, ["doc_id", "row"], "left")
    return whole.mapInArrow(remove, schema).union(repeating.mapInArrow(remove, schema))
