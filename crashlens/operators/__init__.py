"""Domain-free DataFrame operators the crash queries are built from."""

from crashlens.operators.aggregate import group_count, group_pair_sum, having_more_than
from crashlens.operators.joins import (
    bounded_semi_join,
    joined_count,
    prefix_clashing_columns,
    salted_join,
)
from crashlens.operators.ranking import top_per_group
from crashlens.operators.topk import rank_slice, ranked_order, top_k

__all__ = [
    "bounded_semi_join",
    "group_count",
    "group_pair_sum",
    "having_more_than",
    "joined_count",
    "prefix_clashing_columns",
    "rank_slice",
    "ranked_order",
    "salted_join",
    "top_k",
    "top_per_group",
]
