"""The generic operators against brute-force versions on small tables with
NULL keys, repeated rows and one crash holding most of the rows."""

from __future__ import annotations

import random
from collections import Counter

from pyspark.sql import functions as F
from support import rows_of

from crashlens.operators import (
    bounded_semi_join,
    joined_count,
    prefix_clashing_columns,
    rank_slice,
    salted_join,
    top_k,
    top_per_group,
)
from crashlens.operators.joins import split_by_partner


def _skewed(spark, n, seed, cols):
    """Made-up rows: 40% on one crash, NULL keys, repeats."""
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        key = 7 if rnd.random() < 0.4 else rnd.choice([1, 2, 3, None])
        rows.append((key, *[rnd.choice(["a", "b", None]) for _ in cols], i % 3))
    rows += rows[:10]
    return spark.createDataFrame(rows, ["CRASH_ID", *cols, "n"])


def test_joined_count_equals_counting_the_join(spark):
    left = _skewed(spark, 120, 1, ["x"])
    right = _skewed(spark, 90, 2, ["y"])
    third = _skewed(spark, 60, 3, ["z"])
    got = joined_count([(left, ["x"]), (right, ["y"]), (third, [])], "CRASH_ID")
    brute = (
        left.select("CRASH_ID", "x")
        .join(right.select("CRASH_ID", "y"), "CRASH_ID")
        .join(third.select("CRASH_ID"), "CRASH_ID")
        .groupBy("x", "y")
        .count()
    )
    assert rows_of(got.select("x", "y", "count")) == rows_of(brute)
    total = joined_count([(left, []), (right, [])], "CRASH_ID").first()[0]
    assert total == left.join(right.select("CRASH_ID"), "CRASH_ID").count()


def test_joined_count_of_empty_join_is_zero(spark):
    left = spark.createDataFrame([(1,)], ["CRASH_ID"])
    right = spark.createDataFrame([(2,)], ["CRASH_ID"])
    assert joined_count([(left, []), (right, [])], "CRASH_ID").first()[0] == 0


def test_salted_join_equals_plain_join_when_every_key_is_hot(spark):
    big = _skewed(spark, 200, 4, ["x"])
    small = _skewed(spark, 50, 5, ["y"]).drop("n")
    for how in ("inner", "left"):
        plain = big.join(small, "CRASH_ID", how)
        for hot_rows in (1, 10**9):
            salted = salted_join(big, small, "CRASH_ID", rows_per_task=hot_rows, how=how)
            assert salted.columns == plain.columns
            assert rows_of(salted) == rows_of(plain)


def test_top_per_group_keeps_ties_and_null_groups(spark):
    counts = spark.createDataFrame(
        [("s", "a", 3), ("s", "b", 3), ("s", "c", 1), (None, "a", 2), (None, None, 5), ("t", None, 1)],
        "g string, item string, n long",
    )
    got = top_per_group(counts, "g", "item", "n")
    assert rows_of(got) == Counter({("s", "a", 3, 1): 1, ("s", "b", 3, 1): 1, (None, None, 5, 1): 1, ("t", None, 1, 1): 1})


def test_top_k_and_rank_slice_order(spark):
    rnd = random.Random(9)
    data = [(f"k{i}", rnd.choice([1, 2, 3, None])) for i in range(40)] + [(None, 3)]
    df = spark.createDataFrame(data, "key string, m long")

    def order(r):
        return (r[1] is None, -(r[1] or 0), r[0] is None, r[0] or "")

    expected = sorted(data, key=order)
    assert [tuple(r) for r in top_k(df, "m", "key", 5).collect()] == expected[:5]
    assert [tuple(r) for r in rank_slice(df, "m", "key", 3, 7).collect()] == expected[2:7]


def test_bounded_semi_join_never_matches_null(spark):
    df = spark.createDataFrame([("a",), ("b",), (None,)], "v string")
    allowed = spark.createDataFrame([("a",), (None,)], "v string")
    assert rows_of(bounded_semi_join(df, allowed, "v")) == Counter({("a",): 1})


def test_prefix_clashing_columns(spark):
    a = spark.createDataFrame([(1, 2, 3)], "CRASH_ID long, UNIT_NBR int, A int")
    b = spark.createDataFrame([(1, 2)], "CRASH_ID long, UNIT_NBR int")
    out = prefix_clashing_columns({"units": a, "persons": b}, "CRASH_ID")
    assert out["units"].columns == ["CRASH_ID", "units_UNIT_NBR", "A"]
    assert out["persons"].columns == ["CRASH_ID", "persons_UNIT_NBR"]


def test_results_do_not_depend_on_partitioning(spark):
    left = _skewed(spark, 150, 11, ["x"])
    right = _skewed(spark, 80, 12, ["y"])
    a = joined_count([(left, ["x"]), (right, [])], "CRASH_ID")
    b = joined_count([(left.repartition(7, F.col("x")), ["x"]), (right.coalesce(1), [])], "CRASH_ID")
    assert rows_of(a) == rows_of(b)


def test_rows_without_partner_stay_where_they_are(spark):
    big = spark.range(2000).select(F.when(F.col("id") % 50 > 0, F.col("id")).alias("CRASH_ID"), F.lit("a").alias("x"))
    big = big.union(big.where("CRASH_ID < 20"))
    small = spark.createDataFrame([(3, 1), (3, 2), (1999, 3), (-5, 4), (None, 5)], "CRASH_ID bigint, y int")
    maybe, alone = split_by_partner(big, small, "CRASH_ID")
    assert rows_of(maybe.union(alone)) == rows_of(big)
    assert maybe.count() < 10 and alone.where("CRASH_ID in (3, 1999)").isEmpty()
    alone.collect()
    assert "Exchange hashpartitioning(CRASH_ID" not in alone._jdf.queryExecution().toString()
    joined = salted_join(big, small, "CRASH_ID", how="left")
    assert joined.columns == ["CRASH_ID", "x", "y"]
    assert rows_of(joined) == rows_of(big.join(small, "CRASH_ID", "left"))
