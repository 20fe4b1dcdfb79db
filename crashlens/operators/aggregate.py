"""Grouped counts and sums with the crash analyses' NULL rules.

All are plain ``groupBy().agg()`` calls, which Spark plans as a partial
aggregate before the shuffle and a final one after it, so a hot key is
collapsed on the map side and never sends its rows through the exchange.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def group_count(df: DataFrame, *keys: str, name: str = "count") -> DataFrame:
    """Rows per key combination; NULL is a group, repeated rows count again."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def having_more_than(df: DataFrame, column: str, threshold: int) -> DataFrame:
    """Keep groups whose ``column`` is strictly greater than ``threshold``."""
    return df.where(F.col(column) > F.lit(threshold))


def group_pair_sum(df: DataFrame, key: str, a: str, b: str, name: str) -> DataFrame:
    """Per ``key``, the sum of ``a + b`` as bigint.

    A row with either value NULL adds nothing; a group whose rows are all such
    rows sums to NULL.  No ``coalesce`` is applied on purpose.
    """
    return df.groupBy(key).agg(F.sum(F.col(a) + F.col(b)).cast("bigint").alias(name))
