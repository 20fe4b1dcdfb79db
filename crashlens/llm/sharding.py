"""Split a corpus into shards of nearly equal size, copies kept together.

Texts are ordered by hash, so equal texts lie side by side, and the order is cut
into contiguous shards.  The cuts minimise the largest shard: a binary search
finds the smallest capacity with which filling shards one after the other
suffices.  It runs on the sizes of 65,536 ranges of hashes, a fixed number, so a
shard is at most one such range and one group of copies from the optimum.
"""

from __future__ import annotations

from bisect import bisect_right
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_RANGE_BITS = 16
_BUCKETS = 256


def _greedy(total: list[int], capacity: int, shards: int, start: int = 0) -> list[int]:
    """Where shards end that are filled up to ``capacity`` one after the other.
    ``total`` holds running sums of the group sizes, from 0."""
    ends = []
    while len(ends) < shards and start < len(total) - 1:
        start = bisect_right(total, total[start] + capacity) - 1
        ends.append(start)
    return ends


def cut_groups(sizes: list[int], shards: int) -> list[int]:
    """Cut ordered groups into contiguous shards with the smallest largest one.

    Returns where each shard ends.  Among the cuts that keep to the smallest
    capacity, each shard takes about an equal part of what is left.
    """
    total = [0, *accumulate(sizes)]
    n = len(sizes)
    low, high = max(sizes, default=0), total[-1]
    while low < high:
        middle = (low + high) // 2
        ends = _greedy(total, middle, shards)
        if ends and ends[-1] == n:
            high = middle
        else:
            low = middle + 1
    # A group above the fair share fills a shard of its own; the others share the rest.
    light, heavy = total[-1], 0
    for size in sorted(sizes, reverse=True)[: shards - 1]:
        if size * (shards - heavy) <= light:
            break
        light, heavy = light - size, heavy + 1
    fair = light / (shards - heavy)
    light_left = [0, *accumulate(0 if x > fair else x for x in reversed(sizes))][::-1]
    heavy_left = [0, *accumulate(int(x > fair) for x in reversed(sizes))][::-1]
    # Filled from the right: the first place where the remaining shards can take the rest.
    latest = _greedy([0, *accumulate(reversed(sizes))], low, shards)
    earliest = [n, *(n - x for x in latest), *[0] * shards]
    ends, start = [], 0
    for left in range(shards, 0, -1):
        goal = total[start] + light_left[start] / max(1, left - heavy_left[start])
        end = bisect_right(total, goal) - 1
        if end < n and total[end + 1] - goal < goal - total[end]:
            end += 1
        end = max(end, min(start + 1, n), earliest[left - 1])
        start = min(end, bisect_right(total, total[start] + low) - 1)
        ends.append(start)
    return ends


def shard_by_bytes(docs: DataFrame, shards: int = 16) -> DataFrame:
    """``doc_id, size, text_crc32, law, shard, slot, grown_shard`` of each row.

    ``size`` is the text's UTF-8 bytes plus 1.  Shards are near equal in it,
    except that a group of equal texts is never divided.  ``slot`` numbers the
    rows of a shard from 0.  A null text counts as empty; null ids and repeated
    rows are placed like any other.  ``law`` is always ``bytes``, under which
    another number of shards moves rows freely, so ``grown_shard`` is null.
    """
    text = F.coalesce("text", F.lit(""))
    hashed = F.xxhash64(text)
    rows = docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        (F.octet_length(text) + 1).cast("bigint").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        (F.shiftright(hashed, 64 - _RANGE_BITS) + 2 ** (_RANGE_BITS - 1)).cast("int").alias("range"),
    )
    # At most 2 ** _RANGE_BITS rows, whatever the input.
    ranges = sorted(rows.groupBy("range").agg(F.sum("size")).collect())
    ends = cut_groups([x[1] for x in ranges], shards)
    firsts = [ranges[end][0] if end < len(ranges) else 2**_RANGE_BITS for end in ends[:-1]]
    shard = sum(((F.col("range") >= x).cast("int") for x in firsts), F.lit(0))
    # Rows of a shard are numbered in buckets, so that no task holds a shard.
    bucket = F.pmod(F.xxhash64("doc_id", "text_crc32"), F.lit(_BUCKETS)).cast("int")
    placed = rows.select("doc_id", "size", "text_crc32", shard.alias("shard"), bucket.alias("bucket"))
    sizes = placed.groupBy("shard", "bucket").count()
    before = F.sum("count").over(Window.partitionBy("shard").orderBy("bucket")) - F.col("count")
    within = F.row_number().over(Window.partitionBy("shard", "bucket").orderBy("doc_id", "text_crc32", "size")) - 1
    numbered = placed.withColumn("within", within).join(sizes.select("shard", "bucket", before.alias("before")), ["shard", "bucket"])
    return numbered.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
        (F.col("before") + F.col("within")).alias("slot"), F.lit(None).cast("int").alias("grown_shard"),
    )
