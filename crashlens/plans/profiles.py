"""Crash profiles beyond the ten analyses.

They use the tables the analyses load but never query (licence endorsements
and restrictions), and read the fatality data per vehicle (crash and unit
matched) rather than per crash.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.operators.joins import joined_count
from crashlens.plans.analyses import DRIVER, KILLED

UNIT_KEY = ["CRASH_ID", "UNIT_NBR"]


def licence_detail_by_class(persons: DataFrame, endorsements: DataFrame, restrictions: DataFrame) -> DataFrame:
    """Per driver licence class (NULL a class): driver rows, and the
    endorsement and restriction rows of those drivers' units (same crash and
    unit number; NULL unit numbers never match), counted per pair.

    Every count is taken per (crash, unit) first and multiplied, so neither
    repeated rows nor a crash with many units build pairs.
    """
    drivers = persons.where(F.col("PRSN_TYPE_ID") == DRIVER)
    cls = "DRVR_LIC_CLS_ID"
    base = drivers.groupBy(cls).agg(F.count(F.lit(1)).alias("drivers"))
    endorsed = joined_count([(drivers, [cls]), (endorsements, [])], UNIT_KEY, "endorsements")
    restricted = joined_count([(drivers, [cls]), (restrictions, [])], UNIT_KEY, "restrictions")
    out = base
    for part, name in ((endorsed, "endorsements"), (restricted, "restrictions")):
        part = part.select(F.col(cls).alias("_cls"), name)
        out = out.join(part, out[cls].eqNullSafe(part["_cls"]), "left").drop("_cls")
    return out.select(
        cls,
        "drivers",
        F.coalesce("endorsements", F.lit(0)).cast("bigint").alias("endorsements"),
        F.coalesce("restrictions", F.lit(0)).cast("bigint").alias("restrictions"),
    )


LICENCE_DETAIL_BY_CLASS_SQL = """
WITH d AS (SELECT * FROM persons WHERE PRSN_TYPE_ID = 'DRIVER')
SELECT DRVR_LIC_CLS_ID, count(*) AS drivers,
  coalesce((SELECT count(*) FROM d d2 JOIN endorsements e ON e.CRASH_ID = d2.CRASH_ID AND e.UNIT_NBR = d2.UNIT_NBR
            WHERE d2.DRVR_LIC_CLS_ID IS NOT DISTINCT FROM d.DRVR_LIC_CLS_ID), 0) AS endorsements,
  coalesce((SELECT count(*) FROM d d2 JOIN restrictions r ON r.CRASH_ID = d2.CRASH_ID AND r.UNIT_NBR = d2.UNIT_NBR
            WHERE d2.DRVR_LIC_CLS_ID IS NOT DISTINCT FROM d.DRVR_LIC_CLS_ID), 0) AS restrictions
FROM d GROUP BY DRVR_LIC_CLS_ID
"""


def crash_severity_by_make(persons: DataFrame, units: DataFrame) -> DataFrame:
    """Per make of the vehicle a person was in (same crash and unit): person
    rows, and how many of them were killed.  NULL makes are a make."""
    counts = joined_count(
        [(units, ["VEH_MAKE_ID"]), (persons, ["PRSN_INJRY_SEV_ID"])], UNIT_KEY, "_pairs"
    )
    return counts.groupBy("VEH_MAKE_ID").agg(
        F.sum("_pairs").cast("bigint").alias("persons"),
        F.coalesce(F.sum(F.when(F.col("PRSN_INJRY_SEV_ID") == KILLED, F.col("_pairs"))), F.lit(0)).cast("bigint").alias("killed"),
    )


CRASH_SEVERITY_BY_MAKE_SQL = """
SELECT VEH_MAKE_ID, count(*) AS persons, count(*) FILTER (WHERE PRSN_INJRY_SEV_ID = 'KILLED') AS killed
FROM persons p JOIN units u ON u.CRASH_ID = p.CRASH_ID AND u.UNIT_NBR = p.UNIT_NBR
GROUP BY VEH_MAKE_ID
"""
