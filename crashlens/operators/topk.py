"""Deterministic top-k and rank slices.

Ranking is by a measure, highest first with NULL measures last; ties are
broken by the key, ascending with NULL last, so that every run (and every
re-execution of a plan) returns the same rows.  ``orderBy(...).limit(k)``
plans as ``TakeOrderedAndProject``: each task keeps its own top k and one task
merges k rows per input partition, so no full sort or global shuffle happens.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def ranked_order(measure: str, key: str) -> list[Column]:
    return [F.col(measure).desc_nulls_last(), F.col(key).asc_nulls_last()]


def top_k(df: DataFrame, measure: str, key: str, k: int) -> DataFrame:
    """The k rows with the highest ``measure``, ties broken by ``key``."""
    return df.orderBy(*ranked_order(measure, key)).limit(k)


def rank_slice(df: DataFrame, measure: str, key: str, first: int, last: int) -> DataFrame:
    """Rows at positions ``first`` to ``last`` (1-based, inclusive) of the ranking.

    Planned as one bounded ``TakeOrderedAndProject`` with an offset, instead of
    the difference of two top-k results.
    """
    if first < 1 or last < first:
        raise ValueError(f"bad rank slice {first}..{last}")
    return df.orderBy(*ranked_order(measure, key)).offset(first - 1).limit(last - first + 1)
