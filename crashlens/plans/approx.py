"""Approximate summaries with stated error bounds.

Distinct crashes per make or licence state use HyperLogLog sketches: each task
keeps one sketch per group and only sketches cross the shuffle, instead of every
distinct (group, crash) pair.  With 2**14 registers the standard error is below
1%, and a sketch of few crashes lists them, so small groups are counted exactly
or nearly so.

Age quantiles per make use KLL sketches, one per delivery and make.  Merged, they
answer for all deliveries without reading the archives again.  With k = 800 an
estimate's rank is off by about 0.35%, well below the 1% that is promised.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.operators.topk import top_k

KEY = "CRASH_ID"
SKETCH_BITS = 14


def approx_distinct_crashes(df: DataFrame, group: str, bits: int = SKETCH_BITS) -> DataFrame:
    """Estimated distinct crashes per value of ``group`` (NULL is a group)."""
    return df.groupBy(group).agg(F.hll_sketch_estimate(F.hll_sketch_agg(KEY, bits)).cast("double").alias("approx_crashes"))


def approx_distinct_crashes_by_make(units: DataFrame) -> DataFrame:
    return approx_distinct_crashes(units, "VEH_MAKE_ID")


def approx_crashes_by_licence_state(persons: DataFrame) -> DataFrame:
    return approx_distinct_crashes(persons, "DRVR_LIC_STATE_ID")


def approx_top_makes(units: DataFrame, k: int = 10) -> DataFrame:
    """The k commonest makes by unit rows with their counts.

    A grouped count costs no more than a frequency sketch here: the partial
    aggregate already keeps one counter per make in each task and only those
    counters are shuffled.  The counts are therefore exact, which meets any
    error bound.
    """
    counts = units.groupBy("VEH_MAKE_ID").agg(F.count(F.lit(1)).cast("double").alias("est_rows"))
    return top_k(counts, "est_rows", "VEH_MAKE_ID", k)


# Exact values the estimates are checked against.
EXACT_DISTINCT_CRASHES_BY_MAKE_SQL = (
    "SELECT VEH_MAKE_ID, count(DISTINCT CRASH_ID) AS crashes FROM units GROUP BY VEH_MAKE_ID"
)
EXACT_CRASHES_BY_LICENCE_STATE_SQL = (
    "SELECT DRVR_LIC_STATE_ID, count(DISTINCT CRASH_ID) AS crashes FROM persons GROUP BY DRVR_LIC_STATE_ID"
)
EXACT_MAKE_ROWS_SQL = "SELECT VEH_MAKE_ID, count(*) AS rows FROM units GROUP BY VEH_MAKE_ID"

# The ten commonest makes with their exact counts, which the estimates equal.
TOP_MAKE_ROWS_SQL = """
SELECT VEH_MAKE_ID, CAST(count(*) AS DOUBLE) AS est_rows FROM units
GROUP BY VEH_MAKE_ID ORDER BY est_rows DESC, VEH_MAKE_ID ASC NULLS LAST LIMIT 10
"""


AGE_SUMMARY_SCHEMA = "source_path string, VEH_MAKE_ID string, persons bigint, ages binary"
AGE_SKETCH_SIZE = 800


def age_summaries(persons: DataFrame, units: DataFrame) -> DataFrame:
    """Per delivery and make: how many persons of known age its vehicles held, and a
    sketch of their ages.

    Both tables are delivered records with ``source_path``.  A person counts once
    for each make that its vehicle has in the same delivery; crash and unit number
    must match, and NULL never does.
    """
    keys = ["source_path", KEY, "UNIT_NBR"]
    makes = units.select(*keys, "VEH_MAKE_ID").distinct()
    ages = persons.where(F.col("PRSN_AGE").isNotNull()).select(*keys, F.col("PRSN_AGE").cast("bigint").alias("age"))
    return ages.join(makes, keys).groupBy("source_path", "VEH_MAKE_ID").agg(
        F.count(F.lit(1)).alias("persons"), F.kll_sketch_agg_bigint("age", AGE_SKETCH_SIZE).alias("ages")
    )


def age_quantiles(summaries: DataFrame) -> DataFrame:
    """Persons and estimated age quartiles per make, from stored summaries."""
    merged = summaries.groupBy("VEH_MAKE_ID").agg(F.sum("persons").alias("persons"), F.kll_merge_agg_bigint("ages", AGE_SKETCH_SIZE).alias("ages"))
    quartiles = (F.kll_sketch_get_quantile_bigint("ages", F.lit(q / 100)).cast("double").alias(f"age_p{q}") for q in (25, 50, 75))
    return merged.select("VEH_MAKE_ID", "persons", *quartiles)
