"""A crash holding most of the rows, and a group of identical copies: the
results stay whole and exact, and the hot crash's rows are spread over many
tasks instead of landing in one."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F
from support import rows_of, table

from crashlens.operators import joins
from crashlens.operators import joined_count, salted_join
from crashlens.operators.joins import deal_rows
from crashlens.plans.delivery import version_history

HOT = 42


@pytest.fixture(autouse=True)
def tasks_stay_apart(spark):
    """These rows are so few that Spark would otherwise join them in one task."""
    name = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(name, "false")
    yield
    spark.conf.unset(name)


def _sides(spark):
    # Made up for the test: one hot crash with 6,000 identical copies of a row
    # plus 2,000 varied rows, and 1,000 ordinary crashes with one row each.
    big = spark.range(9000).select(
        F.when(F.col("id") < 8000, F.lit(HOT)).otherwise(F.col("id")).alias("CRASH_ID"),
        F.when(F.col("id") < 6000, F.lit("copy")).otherwise(F.concat(F.lit("row"), F.col("id").cast("string"))).alias("x"),
    )
    small = spark.range(20).select(
        F.when(F.col("id") < 5, F.lit(HOT)).otherwise(F.col("id") + 8000).alias("CRASH_ID"),
        F.col("id").alias("y"),
    )
    return big, small


def test_salted_join_is_exact_and_spreads_the_hot_crash(spark):
    big, small = _sides(spark)
    plain = big.join(small, "CRASH_ID")
    salted = salted_join(big, small, "CRASH_ID", rows_per_task=5000)
    assert rows_of(salted) == rows_of(plain)
    tasks = salted.where(F.col("CRASH_ID") == HOT).select(F.spark_partition_id().alias("p")).distinct().count()
    assert tasks >= 4


def test_one_row_that_meets_many_is_spread_too(spark):
    """Each side is small; the product of the hot crash is not."""
    big, small = _sides(spark)
    joined = salted_join(small, big, "CRASH_ID", rows_per_task=2000)
    assert rows_of(joined) == rows_of(small.join(big, "CRASH_ID"))
    per_task = joined.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
    assert per_task < 0.7 * joined.count()
    left = salted_join(big, small.where("y < 3"), "CRASH_ID", how="left", rows_per_task=2000)
    assert rows_of(left) == rows_of(big.join(small.where("y < 3"), "CRASH_ID", "left"))


def test_salts_do_not_depend_on_the_order_of_rows(spark):
    big, _ = _sides(spark)
    salts = spark.createDataFrame([(HOT, 7, 2)], "CRASH_ID bigint, _big int, _small int")
    big = big.withColumn("CRASH_ID", F.col("CRASH_ID").cast("bigint"))

    def dealt(rows):
        return rows_of(deal_rows(rows, salts, "CRASH_ID", "_big", "_small"))

    once = dealt(big)
    for seed in (1, 2):
        assert dealt(big.repartition(5 + seed).orderBy(F.rand(seed))) == once
    # Each of the 8,000 rows is copied to both of the other side's salts.
    assert sum(n * copies for (*_, copies, _), n in once.items()) == 2 * 8000
    # Identical rows are spread over all seven salts.
    per_salt = [copies for (_, x, _, copies, _) in once if x == "copy"]
    assert len(per_salt) == 14 and max(per_salt) - min(per_salt) <= 1


def test_counting_the_hot_crash_needs_no_pairs(spark):
    big, small = _sides(spark)
    counts = joined_count([(big, ["x"]), (small, [])], "CRASH_ID")
    expected = big.join(small.select("CRASH_ID"), "CRASH_ID").groupBy("x").count()
    assert rows_of(counts.select("x", "count")) == rows_of(expected)
    plan = counts._jdf.queryExecution().executedPlan().toString()
    assert "partial_count" in plan


def test_neither_side_is_held_whole_in_one_place(spark):
    """Both sides are merged, however small they look; only the list of heavy keys is broadcast."""
    big, small = _sides(spark)
    plan = salted_join(big, small)._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"SortMergeJoin \[CRASH_ID#\d+L?\], \[CRASH_ID#\d+L?\], Inner", plan)
    assert len(re.findall(r"BroadcastHashJoin \[CRASH_ID#\d+L?\], \[CRASH_ID#\d+L?\], LeftAnti", plan)) == 2
    # The list itself comes from counts of every key, which are merged too.
    assert not re.search(r"BroadcastHashJoin \[CRASH_ID#\d+L?\], \[CRASH_ID#\d+L?\], Inner, BuildRight, \(", plan)


def test_versions_of_all_crashes_are_merged(spark):
    units = table(spark, "units", [{"CRASH_ID": 1}])
    records = units.withColumns({"source_path": F.lit("a.zip"), "modificationTime": F.lit("2026-01-01").cast("timestamp")})
    records = spark.createDataFrame(records.collect(), records.schema)
    history = version_history(units, records)
    assert history.count() == 2
    assert re.search(r"SortMergeJoin \[CRASH_ID#\d+L?, source_path#\d+\]", history._jdf.queryExecution().executedPlan().toString())


def test_heavy_keys_are_counted_in_one_grouping(spark):
    big = spark.createDataFrame([(1,)] * 6 + [(2,)] * 3 + [(3,)] * 9 + [(None,)] * 9, "CRASH_ID bigint")
    small = spark.createDataFrame([(1, 2), (1, None), (2, 1), (None, 9), (4, 50)], "CRASH_ID bigint, times int")
    salts = joins._salts(big, small, "CRASH_ID", "times", 4)
    assert [tuple(r) for r in salts.collect()] == [(1, 3, 1)]
    # Joining two lists of counts would hold and sort both in one task.
    assert "Join" not in salts._jdf.queryExecution().optimizedPlan().toString()
