"""Top item per group, ties kept."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def top_per_group(
    counts: DataFrame,
    group: str,
    item: str,
    measure: str,
    rank_name: str = "Rank",
) -> DataFrame:
    """Rows of ``counts`` whose ``measure`` is the highest in their ``group``,
    every tied item kept, each with rank 1.  NULL is a group like any other.

    Written as ``rank() == 1`` over a window partitioned by ``group``, which
    Spark plans with a partial ``WindowGroupLimit`` before the shuffle: each
    task forwards only the rows tied for the top of each group it holds, so
    neither the shuffle nor the final window ever carries a whole group.
    """
    order = Window.partitionBy(group).orderBy(F.col(measure).desc())
    ranked = counts.select(group, item, measure, F.rank().over(order).alias(rank_name))
    return ranked.where(F.col(rank_name) == 1)
