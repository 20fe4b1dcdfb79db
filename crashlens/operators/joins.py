"""Joins on the crash key that stay balanced when one crash is huge.

``CRASH_ID`` is the only join key, no side is unique on it, and one crash
may hold a large share of all rows.  Three tools cover the crash queries:

* ``joined_count``: the number of joined rows per group, computed by counting
  each side per (key, group columns) first and multiplying the counts.  The
  join itself is never built, and map-side partial aggregation collapses a hot
  key before any shuffle.
* ``salted_join``: when the joined rows themselves are the result, each key is
  spread over as many tasks as the rows that it will produce ask for.
* ``bounded_semi_join``: a semi join against a set whose size is bounded by
  construction (a top-k list), broadcast so the big side is not shuffled.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import mul

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Joined rows that one task should write for a key: a few hundred MB of crash rows.
ROWS_PER_TASK = 1_000_000
# Words of 64 bits that say which keys a side may hold: 4 MB, however many keys it has.
KEY_WORDS = 1 << 19


def joined_count(
    sides: Sequence[tuple[DataFrame, Sequence[str]]],
    key: str | Sequence[str] = "CRASH_ID",
    name: str = "count",
) -> DataFrame:
    """Rows of the inner join of all ``sides`` on ``key``, counted per group.

    ``key`` is one column or several; NULL keys never match.

    Each side is ``(frame, group columns taken from it)``; group column names
    must differ between sides.  The result has one row per combination of
    group values that occurs in the join, with its row count in ``name``; with
    no group columns at all it is a single row (0 when the join is empty).
    Repeated rows multiply exactly as they would in the join.
    """
    counted = joined_counts_per_key(sides, key, name)
    groups = [c for _, by in sides for c in by]
    if groups:
        return counted.groupBy(*groups).agg(F.sum(name).alias(name))
    return counted.agg(F.coalesce(F.sum(name), F.lit(0).cast("bigint")).alias(name))


def joined_counts_per_key(
    sides: Sequence[tuple[DataFrame, Sequence[str]]],
    key: str | Sequence[str] = "CRASH_ID",
    name: str = "count",
) -> DataFrame:
    """As ``joined_count``, but with a count for each key and its groups."""
    keys = [key] if isinstance(key, str) else list(key)
    counted = None
    for i, (df, by) in enumerate(sides):
        side = df.groupBy(*keys, *by).agg(F.count(F.lit(1)).alias(f"_rows{i}"))
        counted = side if counted is None else counted.join(side, keys, "inner")
    product = reduce(mul, (F.col(f"_rows{i}") for i in range(len(sides))))
    return counted.select(*keys, *(c for _, by in sides for c in by), product.alias(name))


def _salts(big: DataFrame, small: DataFrame, key: str, weight: str | None, rows_per_task: int) -> DataFrame:
    """Keys whose joined rows are too many for one task, with the number of salts
    on each side (``_big``, ``_small``).

    Each of them stands for at least ``rows_per_task`` joined rows, so this table is
    small whatever the size of the sides, and is broadcast: looking a row's key up
    moves no rows.
    """
    # Both sides are counted in one grouping.  Joining two lists of counts would sort
    # them too, and bare keys shrink so much in a shuffle that one task gets very many.
    ones, none = F.lit(1).cast("bigint"), F.lit(0).cast("bigint")
    sides = big.select(key, ones.alias("_n"), none.alias("_m")).union(small.select(key, none, F.col(weight) if weight else ones))
    counts = sides.where(F.col(key).isNotNull()).groupBy(key).agg(F.sum("_n").alias("_n"), F.sum("_m").alias("_m"))
    wanted = F.ceil(F.col("_n").cast("double") * F.col("_m") / rows_per_task)
    heavy = counts.withColumn("_wanted", wanted).where("_wanted > 1")
    heavy = heavy.withColumn("_big", F.least("_n", "_wanted").cast("int"))
    return F.broadcast(heavy.select(key, "_big", F.ceil(F.col("_wanted") / F.col("_big")).cast("int").alias("_small")))


def deal_rows(side: DataFrame, salts: DataFrame, key: str, own: str, other: str) -> DataFrame:
    """The rows of ``side`` whose key is listed in ``salts``, dealt over the key's
    ``own`` salts and copied to each of its ``other`` ones.

    A salt follows from the row's own values alone, so a task that runs again
    gives each row the salt it had before, in whatever order its rows arrive.
    Identical rows stay one row with a count: ``<own>_copies`` says how many of
    them have the salts ``<own>_salt`` and ``<other>_salt``.
    """
    columns = side.columns
    equal = side.join(salts, key).groupBy(*columns, own, other).agg(F.count(F.lit(1)).alias("_copies"))
    turn = F.explode(F.sequence(F.lit(0), F.least(F.col("_copies"), F.col(own)).cast("int") - 1))
    dealt = equal.withColumn("_turn", turn)
    return dealt.select(
        *columns,
        F.pmod(F.xxhash64(*columns) + F.col("_turn"), F.col(own)).cast("int").alias(f"{own}_salt"),
        F.ceil((F.col("_copies") - F.col("_turn")) / F.col(own)).alias(f"{own}_copies"),
        F.explode(F.sequence(F.lit(0), F.col(other) - 1)).alias(f"{other}_salt"),
    )


def split_by_partner(big: DataFrame, small: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """The rows of ``big`` whose key may be in ``small``, and those whose key is not.

    Each key of ``small`` sets one bit, chosen by hash, and the bits are broadcast.
    So the second part is found without moving a row.  Keys that share their bit with
    one of ``small`` are in the first part, the more of them the more keys ``small`` has.
    """
    code = F.xxhash64(key)
    word, place = code.bitwiseAND(F.lit(KEY_WORDS - 1)), F.shiftrightunsigned(code, 58).cast("int")
    bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), place)
    bits = small.where(F.col(key).isNotNull()).groupBy(word.alias("_word")).agg(F.bit_or(bit).alias("_bits"))
    marked = big.withColumn("_word", word).join(F.broadcast(bits), "_word", "left")
    may_match = F.coalesce(F.getbit("_bits", place) == 1, F.lit(False))
    return marked.where(may_match).drop("_word", "_bits"), marked.where(~may_match).drop("_word", "_bits")


def _with_nulls(rows: DataFrame, key: str, others: StructType) -> DataFrame:
    """``rows`` as a left join on ``key`` returns them where nothing matches."""
    nulls = [F.lit(None).cast(f.dataType).alias(f.name) for f in others.fields if f.name != key]
    return rows.select(key, *(c for c in rows.columns if c != key), *nulls)


def salted_join(
    big: DataFrame,
    small: DataFrame,
    key: str = "CRASH_ID",
    how: str = "inner",
    weight: str | None = None,
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Equi-join on ``key`` (``inner`` or ``left``) with heavy keys spread out.

    Output equals ``big.join(small, key, how)``: ``key`` once, then the
    other columns of ``big``, then those of ``small``.  A key that yields more
    than ``rows_per_task`` rows is joined apart from the others: each row takes one
    of its own side's salts and is copied to all of the other side's, so each pair
    meets exactly once (see ``deal_rows``).  ``weight`` names a column of ``small``
    by which its rows are repeated after the join.  Which keys are salted changes
    only the balance, never the rows.  Columns must be of types that can be
    grouped by.  In a left join, rows without a partner stay where they are, but for
    a few (see ``split_by_partner``).
    """
    if how not in ("inner", "left"):
        raise ValueError(f"unsupported join type {how!r}")
    alone = None
    if how == "left":
        big, alone = split_by_partner(big, small, key)
    salts = _salts(big, small, key, weight, rows_per_task)
    # Merged and not broadcast: a side that is small on disk can be large in memory.
    light = big.join(salts, key, "left_anti").join(small.join(salts, key, "left_anti").hint("merge"), key, how)
    # Heavy keys have rows on both sides, so a left join is an inner one here.  Both
    # sides are shuffled by salt even where one is small, as copies unfold afterwards.
    left, right = deal_rows(big, salts, key, "_big", "_small"), deal_rows(small, salts, key, "_small", "_big")
    pairs = left.join(right.hint("merge"), [key, "_big_salt", "_small_salt"])
    copies = F.sequence(F.lit(1), (F.col("_big_copies") * F.col("_small_copies")).cast("int"))
    heavy = pairs.withColumn("_copy", F.explode(copies)).drop("_big_salt", "_small_salt", "_big_copies", "_small_copies", "_copy")
    joined = light.union(heavy)
    return joined.union(_with_nulls(alone, key, small.schema)) if alone is not None else joined


def bounded_semi_join(df: DataFrame, allowed: DataFrame, column: str, allowed_column: str | None = None) -> DataFrame:
    """Rows of ``df`` whose ``column`` is among the values of ``allowed``.

    ``allowed`` must be bounded by construction (a top-k list), which is what
    makes broadcasting it safe.  NULL never matches, as in an ``IN`` list
    without NULL.  Columns keep their order.
    """
    values = allowed.select(F.col(allowed_column or column).alias(column))
    return df.join(F.broadcast(values), column, "left_semi").select(*df.columns)


def prefix_clashing_columns(frames: Mapping[str, DataFrame], key: str) -> dict[str, DataFrame]:
    """Rename columns other than ``key`` found in more than one frame.

    A clashing column ``UNIT_NBR`` of the frame named ``persons`` becomes
    ``persons_UNIT_NBR``, so the joined result can be written to any format.
    """
    seen: dict[str, int] = {}
    for df in frames.values():
        for c in df.columns:
            if c != key:
                seen[c] = seen.get(c, 0) + 1
    out = {}
    for name, df in frames.items():
        out[name] = df.select(
            *[F.col(c).alias(f"{name}_{c}") if c != key and seen[c] > 1 else F.col(c) for c in df.columns]
        )
    return out
