"""Circumstances that occur together in crashes."""

from __future__ import annotations

import math
import sys
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from fractions import Fraction
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.functions.predicates import known_value
from crashlens.schema import IGNORE_CODES
from crashlens.sources.sinks import write_and_reread

KEY = "CRASH_ID"
CIRCUMSTANCES: dict[str, tuple[str, ...]] = {
    "units": ("VEH_BODY_STYL_ID", "FIN_RESP_TYPE_ID"),
    "persons": ("PRSN_TYPE_ID", "PRSN_INJRY_SEV_ID", "PRSN_AIRBAG_ID", "PRSN_ALC_RSLT_ID", "DRVR_LIC_CLS_ID"),
    "charges": ("CHARGE",),
    "damages": ("DAMAGED_PROPERTY",),
}
RESULT_SCHEMA = "circumstances array<string>, crashes bigint, lift double"
# Sets counted in one step of a task, which bounds its memory.
SETS_AT_ONCE = 4096


def crash_circumstances(tables: Mapping[str, DataFrame], codes: Sequence[str] = IGNORE_CODES) -> DataFrame:
    """Each crash with each of its circumstances once, as ``COLUMN=value``.  Every
    crash also has one row with NULL."""

    def of(name: str, columns: Sequence[str]) -> DataFrame:
        values = (F.when(known_value(c, codes), F.concat(F.lit(f"{c}="), c)) for c in columns)
        found = F.explode(F.array_distinct(F.array(F.lit(None).cast("string"), *values)))
        return tables[name].select(KEY, found.alias("circumstance"))

    return reduce(DataFrame.union, (of(*x) for x in CIRCUMSTANCES.items())).distinct()


def _bit_rows(n_items: int):
    """Turn crashes into blocks: for each circumstance, a bit per crash."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            items = batch.column("items")
            has = np.zeros((n_items, -(-len(items) // 64) * 64), np.bool_)
            has[items.flatten().to_numpy(), pc.list_parent_indices(items).to_numpy()] = True
            yield pa.RecordBatch.from_arrays([pa.array([np.packbits(has, axis=1).tobytes()], pa.binary())], names=["bits"])

    return pack


def _crash_counter(sets: np.ndarray, n_items: int):
    """How many crashes of each task have each of ``sets`` (one per row) in full."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(sets), np.int64)
        for batch in batches:
            for block in batch.column("bits"):
                bits = np.frombuffer(block.as_buffer(), np.uint64).reshape(n_items, -1)
                for at in range(0, len(sets), SETS_AT_ONCE):
                    some = sets[at : at + SETS_AT_ONCE]
                    both = bits[some[:, 0]]
                    for column in some.T[1:]:
                        both &= bits[column]
                    counts[at : at + len(some)] += np.bitwise_count(both).sum(axis=1, dtype=np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(sets))), pa.array(counts)], names=["number", "crashes"])

    return count


def _larger_sets(sets: list[tuple[int, ...]]) -> list[tuple[int, ...]]:
    """Sets with one more member of which every part is among ``sets``."""
    known, ends = set(sets), defaultdict(list)
    for s in sorted(sets):
        ends[s[:-1]].append(s[-1])
    pairs = ((*start, a, b) for start, last in ends.items() for a, b in combinations(last, 2))
    return [s for s in pairs if all(s[:i] + s[i + 1 :] in known for i in range(len(s) - 2))]


def frequent_circumstances(
    tables: Mapping[str, DataFrame], folder: str, least_share: str = "0.02", codes: Sequence[str] = IGNORE_CODES
) -> DataFrame:
    """Sets of circumstances that at least ``least_share`` of all crashes have in
    full, with the number of those crashes and the lift: how many times more
    frequent the set is than if its circumstances were independent.

    ``least_share`` is decimal text, so that the limit is exact.  Rare values go
    before a crash's circumstances are gathered, so a crash with very many rows
    gathers no more than the frequent values.  Crashes are kept as one bit per
    frequent value, and sets are counted on these bits, all of one size at a time.
    Only the sets and their counts are held in one place, never crashes.  ``folder``
    takes intermediate tables.
    """
    # Ship this module's code with the tasks, so executors need no install.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    spark = tables["units"].sparkSession
    found = write_and_reread(crash_circumstances(tables, codes), f"{folder}/found")
    n = found.where("circumstance is null").count()
    least = max(1, math.ceil(Fraction(least_share) * n))
    single = found.where("circumstance is not null").groupBy("circumstance").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least)
    # Python orders text by character code, as the result asks.
    frequent = sorted((r.circumstance, r.n) for r in single.collect())
    if not frequent:
        return spark.createDataFrame([], RESULT_SCHEMA)
    numbered = spark.createDataFrame([(x, i) for i, (x, _) in enumerate(frequent)], "circumstance string, item int")
    baskets = found.join(F.broadcast(numbered), "circumstance").groupBy(KEY).agg(F.collect_list("item").alias("items"))
    blocks = write_and_reread(baskets.select("items").mapInArrow(_bit_rows(len(frequent)), "bits binary"), f"{folder}/blocks")

    counts = {(i,): crashes for i, (_, crashes) in enumerate(frequent)}
    sets = _larger_sets(list(counts))
    while sets:
        counted = blocks.mapInArrow(_crash_counter(np.array(sets), len(frequent)), "number bigint, crashes bigint")
        enough = counted.groupBy("number").agg(F.sum("crashes").alias("crashes")).where(F.col("crashes") >= least).collect()
        larger = {sets[r.number]: r.crashes for r in enough}
        counts |= larger
        sets = _larger_sets(list(larger))
    shares = [crashes / n for _, crashes in frequent]
    rows = [([frequent[i][0] for i in s], crashes, crashes / n / math.prod(shares[i] for i in s)) for s, crashes in counts.items()]
    return spark.createDataFrame(rows, RESULT_SCHEMA)
