"""Tables with one row per crash, size or plate state, built from counts and
flags per crash: a crash is reduced within each task before it is shuffled, so
its size does not matter."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashlens.schema import IGNORE_CODES

KEY = "CRASH_ID"


def crash_size_profile(units: DataFrame, persons: DataFrame, charges: DataFrame) -> DataFrame:
    """How many crashes have how many rows in each table, and in their join."""
    names = ("units", "persons", "charges")
    rows = reduce(DataFrame.union, [df.select(KEY, F.lit(n).alias("name")) for n, df in zip(names, (units, persons, charges), strict=True)])
    sizes = rows.groupBy(KEY).agg(*(F.count_if(F.col("name") == n).alias(n) for n in names))
    sizes = sizes.withColumn("joined", F.col("units") * F.col("persons") * F.col("charges"))
    long = sizes.unpivot([], [*names, "joined"], "measure", "rows_per_crash")
    return long.groupBy("measure", "rows_per_crash").agg(F.count("*").alias("crashes"))


CRASH_SIZE_PROFILE_SQL = """
WITH ids AS (SELECT CRASH_ID FROM units UNION SELECT CRASH_ID FROM persons UNION SELECT CRASH_ID FROM charges),
sizes AS (
  SELECT coalesce(u.n, 0) AS units, coalesce(p.n, 0) AS persons, coalesce(c.n, 0) AS charges FROM ids
  LEFT JOIN (SELECT CRASH_ID, count(*) AS n FROM units GROUP BY 1) u USING (CRASH_ID)
  LEFT JOIN (SELECT CRASH_ID, count(*) AS n FROM persons GROUP BY 1) p USING (CRASH_ID)
  LEFT JOIN (SELECT CRASH_ID, count(*) AS n FROM charges GROUP BY 1) c USING (CRASH_ID))
SELECT 'units' AS measure, units AS rows_per_crash, count(*) AS crashes FROM sizes GROUP BY units
UNION ALL SELECT 'persons', persons, count(*) FROM sizes GROUP BY persons
UNION ALL SELECT 'charges', charges, count(*) FROM sizes GROUP BY charges
UNION ALL SELECT 'joined', units * persons * charges, count(*) FROM sizes GROUP BY units * persons * charges
"""


def _known_state(column: str) -> Column:
    """The state in capitals without surrounding spaces; NULL for placeholders."""
    state = F.upper(F.trim(F.col(column)))
    return F.when(state.rlike("[A-Z]") & ~state.isin([x.upper() for x in IGNORE_CODES]), state)


def unit_licence_mismatch(units: DataFrame, persons: DataFrame) -> DataFrame:
    """Per plate state, the vehicles with a driver of known licence state, and
    those with a driver from another state."""
    unit = [KEY, "UNIT_NBR"]
    vehicles = units.select(*unit, _known_state("VEH_LIC_STATE_ID").alias("VEH_LIC_STATE_ID")).dropna().distinct()
    licences = persons.where("PRSN_TYPE_ID = 'DRIVER'").select(*unit, _known_state("DRVR_LIC_STATE_ID").alias("licence")).dropna()
    # Another state among the drivers shows in the least or greatest of them.
    drivers = licences.groupBy(*unit).agg(F.min("licence").alias("low"), F.max("licence").alias("high"))
    other = F.count_if((F.col("low") != F.col("VEH_LIC_STATE_ID")) | (F.col("high") != F.col("VEH_LIC_STATE_ID")))
    return vehicles.join(drivers, unit).groupBy("VEH_LIC_STATE_ID").agg(
        F.count("*").alias("compared_units"), other.alias("mismatched_units")
    )


_STATE_SQL = """CASE WHEN regexp_matches(upper(trim({0}, ' ')), '[A-Z]') AND upper(trim({0}, ' ')) NOT IN
  ('NA', 'UNKNOWN', 'OTHER', 'UN', 'NULL', 'NOT REPORTED', 'OTHER  (EXPLAIN IN NARRATIVE)') THEN upper(trim({0}, ' ')) END"""
UNIT_LICENCE_MISMATCH_SQL = f"""
WITH v AS (SELECT DISTINCT CRASH_ID, UNIT_NBR, {_STATE_SQL.format("VEH_LIC_STATE_ID")} AS state FROM units),
d AS (SELECT CRASH_ID, UNIT_NBR, {_STATE_SQL.format("DRVR_LIC_STATE_ID")} AS licence FROM persons WHERE PRSN_TYPE_ID = 'DRIVER'),
m AS (SELECT CRASH_ID, UNIT_NBR, state, bool_or(state <> licence) AS other FROM v JOIN d USING (CRASH_ID, UNIT_NBR)
      WHERE state IS NOT NULL AND licence IS NOT NULL GROUP BY 1, 2, 3)
SELECT state AS VEH_LIC_STATE_ID, count(*) AS compared_units, count(*) FILTER (other) AS mismatched_units FROM m GROUP BY 1
"""


def crash_summary(units: DataFrame, persons: DataFrame, charges: DataFrame, damages: DataFrame) -> DataFrame:
    """One row per crash: its vehicles, persons and deaths, and whether the
    circumstances that the analyses ask about occur in it.

    Each table is counted per crash on its own, so nothing multiplies.  A missing
    unit or person number counts as one number.
    """
    vehicles = units.groupBy(KEY, "UNIT_NBR").agg(F.max(F.col("VEH_BODY_STYL_ID").contains("MOTORCYCLE")).alias("motorcycle"))
    vehicles = vehicles.groupBy(KEY).agg(F.count("*").alias("units"), F.max("motorcycle").alias("motorcycle"))
    people = persons.groupBy(KEY, "UNIT_NBR", "PRSN_NBR").agg(
        F.max(F.col("PRSN_INJRY_SEV_ID") == "KILLED").alias("killed"), F.max(F.col("PRSN_ALC_RSLT_ID") == "Positive").alias("alcohol")
    )
    people = people.groupBy(KEY).agg(F.count("*").alias("persons"), F.count_if(F.col("killed")).alias("killed"), F.max("alcohol").alias("alcohol"))
    charged = charges.groupBy(KEY).agg(
        F.max(F.col("CHARGE").contains("SPEED")).alias("speeding"), F.max(F.col("CHARGE").contains("HIT AND RUN")).alias("hit_and_run")
    )
    damaged = damages.groupBy(KEY).agg(F.max(F.col("DAMAGED_PROPERTY") == "NONE").alias("no_property_damage"))
    joined = reduce(lambda a, b: a.join(b, KEY, "full"), [vehicles, people, charged, damaged])
    numbers, flags = ["units", "persons", "killed"], ["motorcycle", "alcohol", "speeding", "hit_and_run", "no_property_damage"]
    return joined.fillna(0, numbers).fillna(False, flags).select(KEY, *numbers, *flags)


CRASH_SUMMARY_SQL = """
WITH ids AS (SELECT CRASH_ID FROM units UNION SELECT CRASH_ID FROM persons UNION SELECT CRASH_ID FROM charges UNION SELECT CRASH_ID FROM damages),
u AS (SELECT CRASH_ID, count(DISTINCT coalesce(UNIT_NBR::VARCHAR, '-')) AS units, bool_or(contains(VEH_BODY_STYL_ID, 'MOTORCYCLE')) AS motorcycle FROM units GROUP BY 1),
p AS (SELECT CRASH_ID, count(DISTINCT concat(coalesce(UNIT_NBR::VARCHAR, '-'), '/', coalesce(PRSN_NBR::VARCHAR, '-'))) AS persons,
        count(DISTINCT concat(coalesce(UNIT_NBR::VARCHAR, '-'), '/', coalesce(PRSN_NBR::VARCHAR, '-'))) FILTER (PRSN_INJRY_SEV_ID = 'KILLED') AS killed,
        bool_or(PRSN_ALC_RSLT_ID = 'Positive') AS alcohol FROM persons GROUP BY 1),
c AS (SELECT CRASH_ID, bool_or(contains(CHARGE, 'SPEED')) AS speeding, bool_or(contains(CHARGE, 'HIT AND RUN')) AS hit_and_run FROM charges GROUP BY 1),
d AS (SELECT CRASH_ID, bool_or(DAMAGED_PROPERTY = 'NONE') AS no_property_damage FROM damages GROUP BY 1)
SELECT CRASH_ID, coalesce(units, 0) AS units, coalesce(persons, 0) AS persons, coalesce(killed, 0) AS killed,
  coalesce(motorcycle, false) AS motorcycle, coalesce(alcohol, false) AS alcohol, coalesce(speeding, false) AS speeding,
  coalesce(hit_and_run, false) AS hit_and_run, coalesce(no_property_damage, false) AS no_property_damage
FROM ids LEFT JOIN u USING (CRASH_ID) LEFT JOIN p USING (CRASH_ID) LEFT JOIN c USING (CRASH_ID) LEFT JOIN d USING (CRASH_ID)
"""
