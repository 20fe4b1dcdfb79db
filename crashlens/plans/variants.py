"""Variants of the analyses and the building blocks behind them.

The variants change one rule of an analysis (which placeholders are
excluded, which licence counts, how far a ranking goes); the building blocks
expose an intermediate of an analysis as a query of its own (a full ranking,
a filter list, a distinct count).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.functions.predicates import known_value, strictly_licensed_class
from crashlens.operators.joins import joined_count, prefix_clashing_columns, salted_join
from crashlens.operators.topk import top_k
from crashlens.plans.analyses import (
    CASUALTY_TOTAL,
    DRIVER,
    IGNORE_CODES_SQL,
    KEY,
    MAKE_CASUALTY_TOTALS_SQL,
    TOP_MAKES_FATAL_NO_AIRBAG_SQL,
    _insured_severe_sql,
    _top_ethnicity_sql,
    _top_zips_sql,
    fatal_driver_make_counts,
    fatal_drivers,
    hit_and_run_charges,
    insured_severe_no_property_damage,
    insured_severe_units,
    is_motorcycle,
    licensed_drivers,
    make_casualty_totals,
    no_property_damage,
    top_alcohol_zips,
    top_ethnicity_per_body_style,
)
from crashlens.schema import IGNORE_CODES

# ----------------------------------------------------------------- variants


def top_makes_fatal_other_airbag(persons: DataFrame, units: DataFrame, k: int = 5) -> DataFrame:
    """Top makes in crashes where a driver died and the airbag state was
    present and anything but ``NOT DEPLOYED``; no make is excluded."""
    counts = fatal_driver_make_counts(persons, units, airbag_not_deployed=False, make_codes=None)
    return top_k(counts, "count", "VEH_MAKE_ID", k).select("VEH_MAKE_ID")


TOP_MAKES_FATAL_OTHER_AIRBAG_SQL = """
SELECT VEH_MAKE_ID FROM (
  SELECT VEH_MAKE_ID, count(*) AS count FROM persons JOIN units USING (CRASH_ID)
  WHERE PRSN_AIRBAG_ID <> 'NOT DEPLOYED' AND PRSN_INJRY_SEV_ID = 'KILLED' AND PRSN_TYPE_ID = 'DRIVER'
  GROUP BY VEH_MAKE_ID ORDER BY count DESC, VEH_MAKE_ID ASC NULLS LAST LIMIT 5)
"""

HIT_AND_RUN_CHARGES_SQL = "SELECT * FROM charges WHERE contains(CHARGE, 'HIT AND RUN')"


def strictly_licensed_drivers(persons: DataFrame) -> DataFrame:
    """Driver rows whose licence class is a real class: present and not
    ``NA``, ``UNKNOWN`` or ``UNLICENSED``."""
    return persons.where((F.col("PRSN_TYPE_ID") == DRIVER) & strictly_licensed_class())


STRICTLY_LICENSED_DRIVERS_SQL = """
SELECT * FROM persons WHERE PRSN_TYPE_ID = 'DRIVER' AND DRVR_LIC_CLS_ID NOT IN ('NA', 'UNKNOWN', 'UNLICENSED')
"""


def occupational_licences(persons: DataFrame) -> DataFrame:
    """Person rows of any type holding an ``OCCUPATIONAL`` licence."""
    return persons.where(F.col("DRVR_LIC_TYPE_ID") == "OCCUPATIONAL")


OCCUPATIONAL_LICENCES_SQL = "SELECT * FROM persons WHERE DRVR_LIC_TYPE_ID = 'OCCUPATIONAL'"


def strict_hit_and_run_count(charges: DataFrame, persons: DataFrame, units: DataFrame) -> DataFrame:
    """Number of (hit-and-run charge, strictly licensed driver, vehicle)
    combinations sharing a crash, counted per crash and summed."""
    return joined_count(
        [(hit_and_run_charges(charges), []), (strictly_licensed_drivers(persons), []), (units, [])], KEY
    )


STRICT_HIT_AND_RUN_COUNT_SQL = """
SELECT count(*) AS count
FROM charges c JOIN persons p USING (CRASH_ID) JOIN units u USING (CRASH_ID)
WHERE contains(CHARGE, 'HIT AND RUN') AND PRSN_TYPE_ID = 'DRIVER'
  AND DRVR_LIC_CLS_ID NOT IN ('NA', 'UNKNOWN', 'UNLICENSED')
"""


def hit_and_run_detail(units: DataFrame, charges: DataFrame, persons: DataFrame) -> DataFrame:
    """The licensed hit-and-run combinations with every column of all three
    tables; names found in more than one table get the table name as prefix
    (``units_UNIT_NBR``, ``charges_PRSN_NBR``, ...)."""
    frames = prefix_clashing_columns(
        {"units": units, "charges": hit_and_run_charges(charges), "persons": licensed_drivers(persons)}, KEY
    )
    pairs = salted_join(frames["persons"], frames["charges"], KEY)
    rows = salted_join(frames["units"], pairs, KEY)
    order = [KEY] + [c for name in ("units", "charges", "persons") for c in frames[name].columns if c != KEY]
    return rows.select(*order)


HIT_AND_RUN_DETAIL_SQL = """
SELECT u.CRASH_ID, u.UNIT_NBR AS units_UNIT_NBR,
       u.* EXCLUDE (CRASH_ID, UNIT_NBR),
       c.UNIT_NBR AS charges_UNIT_NBR, c.PRSN_NBR AS charges_PRSN_NBR, c.CHARGE, c.CITATION_NBR,
       p.UNIT_NBR AS persons_UNIT_NBR, p.PRSN_NBR AS persons_PRSN_NBR,
       p.* EXCLUDE (CRASH_ID, UNIT_NBR, PRSN_NBR)
FROM units u JOIN charges c ON c.CRASH_ID = u.CRASH_ID JOIN persons p ON p.CRASH_ID = u.CRASH_ID
WHERE contains(c.CHARGE, 'HIT AND RUN') AND p.PRSN_TYPE_ID = 'DRIVER' AND p.DRVR_LIC_CLS_ID <> 'UNLICENSED'
"""


def fatal_unknown_make_rows(persons: DataFrame, units: DataFrame, make: str = "NA") -> DataFrame:
    """Killed drivers whose airbag state is present and not ``NOT DEPLOYED``,
    paired with each vehicle of make ``NA`` in their crash.  ``UNIT_NBR`` of
    both sides is kept, as ``persons_UNIT_NBR`` and ``units_UNIT_NBR``."""
    frames = prefix_clashing_columns(
        {"persons": fatal_drivers(persons, airbag_not_deployed=False), "units": units.where(F.col("VEH_MAKE_ID") == make)},
        KEY,
    )
    rows = salted_join(frames["persons"], frames["units"], KEY)
    return rows.select(KEY, *[c for c in frames["persons"].columns if c != KEY], *[c for c in frames["units"].columns if c != KEY])


FATAL_UNKNOWN_MAKE_ROWS_SQL = """
SELECT p.CRASH_ID, p.UNIT_NBR AS persons_UNIT_NBR, p.* EXCLUDE (CRASH_ID, UNIT_NBR),
       u.UNIT_NBR AS units_UNIT_NBR, u.* EXCLUDE (CRASH_ID, UNIT_NBR)
FROM persons p JOIN units u ON u.CRASH_ID = p.CRASH_ID
WHERE p.PRSN_AIRBAG_ID <> 'NOT DEPLOYED' AND p.PRSN_INJRY_SEV_ID = 'KILLED' AND p.PRSN_TYPE_ID = 'DRIVER'
  AND u.VEH_MAKE_ID = 'NA'
"""


def top_makes_casualties(units: DataFrame, k: int = 5) -> DataFrame:
    """Top five makes by injuries plus deaths, placeholders and NULL included."""
    return top_k(make_casualty_totals(units), CASUALTY_TOTAL, "VEH_MAKE_ID", k)


TOP_MAKES_CASUALTIES_SQL = f"""
{MAKE_CASUALTY_TOTALS_SQL}
ORDER BY TOT_INJRY_DEATH_CNT_AGG DESC NULLS LAST, VEH_MAKE_ID ASC NULLS LAST LIMIT 5
"""


def top_ethnicity_all_body_styles(units: DataFrame, persons: DataFrame) -> DataFrame:
    """Top ethnicity per body style with NULL and placeholder styles kept."""
    return top_ethnicity_per_body_style(units, persons, codes=None)


TOP_ETHNICITY_ALL_BODY_STYLES_SQL = _top_ethnicity_sql("")


def top_alcohol_zips_raw(persons: DataFrame) -> DataFrame:
    """Top alcohol-positive ZIP values with no ZIP excluded, NULL included."""
    return top_alcohol_zips(persons, excluded=None)


TOP_ALCOHOL_ZIPS_RAW_SQL = _top_zips_sql("")


def top_alcohol_zips_present(persons: DataFrame) -> DataFrame:
    """Top alcohol-positive ZIPs, excluding only NULL and the text ``NULL``."""
    return top_alcohol_zips(persons, excluded=("NULL",))


TOP_ALCOHOL_ZIPS_PRESENT_SQL = _top_zips_sql("AND DRVR_ZIP <> 'NULL'")

# Alcohol-positive person rows per ZIP, every ZIP kept: the running counts'
# final state.
ALCOHOL_ZIP_COUNTS_SQL = """
SELECT DRVR_ZIP, count(*) AS ZIP_CODE_COUNT FROM persons WHERE PRSN_ALC_RSLT_ID = 'Positive' GROUP BY DRVR_ZIP
"""

# Damage-scale values the stricter variant excludes.
VALID_SCALE_EXCLUDED: tuple[str, ...] = ("NA", "NO DAMAGE", "INVALID VALUE")


def insured_severe_valid_scale(damages: DataFrame, units: DataFrame) -> DataFrame:
    """``insured_severe_no_property_damage`` excluding only ``NA``, ``NO DAMAGE``
    and ``INVALID VALUE`` scales, so ``UNKNOWN`` can qualify."""
    return insured_severe_no_property_damage(damages, units, VALID_SCALE_EXCLUDED)


INSURED_SEVERE_VALID_SCALE_SQL = _insured_severe_sql("'NA', 'NO DAMAGE', 'INVALID VALUE'")

# ---------------------------------------------------------- building blocks


def licence_class_values(persons: DataFrame) -> DataFrame:
    """Distinct licence class values, exact text, NULL one of them."""
    return persons.select("DRVR_LIC_CLS_ID").distinct()


LICENCE_CLASS_VALUES_SQL = "SELECT DISTINCT DRVR_LIC_CLS_ID FROM persons"


def fatal_no_airbag_make_counts(persons: DataFrame, units: DataFrame) -> DataFrame:
    """The full per-make count behind ``top_makes_fatal_no_airbag``."""
    return fatal_driver_make_counts(persons, units, True, IGNORE_CODES)


def two_wheeler_crash_count(units: DataFrame) -> DataFrame:
    """Distinct crashes with at least one motorcycle unit (0 if none)."""
    return units.where(is_motorcycle()).agg(F.count_distinct(KEY).alias("crashes"))


TWO_WHEELER_CRASH_COUNT_SQL = (
    "SELECT count(DISTINCT CRASH_ID) AS crashes FROM units WHERE contains(VEH_BODY_STYL_ID, 'MOTORCYCLE')"
)


def insured_severe_crash_count(damages: DataFrame, units: DataFrame) -> DataFrame:
    """Distinct crashes with a ``NONE`` property entry and an insured unit
    damaged above level 4 (0 if none)."""
    crashes = no_property_damage(damages).select(KEY).distinct()
    severe = insured_severe_units(units).select(KEY).distinct()
    return crashes.join(severe, KEY, "left_semi").agg(F.count(F.lit(1)).alias("crashes"))


INSURED_SEVERE_CRASH_COUNT_SQL = f"""
SELECT count(DISTINCT CRASH_ID) AS crashes FROM ({_insured_severe_sql(IGNORE_CODES_SQL + ", 'NO DAMAGE'")})
"""


def hit_and_run_licensed_units(units: DataFrame, charges: DataFrame, persons: DataFrame) -> DataFrame:
    """Vehicles (CRASH_ID, UNIT_NBR) whose own licensed driver was charged with
    hit and run, matched on crash and unit; each vehicle once."""
    keys = [KEY, "UNIT_NBR"]
    drivers = licensed_drivers(persons).select(*keys).distinct()
    charged = hit_and_run_charges(charges).select(*keys).distinct()
    vehicles = units.select(*keys).where(F.col("UNIT_NBR").isNotNull()).distinct()
    return vehicles.join(drivers, keys, "left_semi").join(charged, keys, "left_semi")


HIT_AND_RUN_LICENSED_UNITS_SQL = """
SELECT DISTINCT u.CRASH_ID, u.UNIT_NBR FROM units u
WHERE EXISTS (SELECT 1 FROM persons p WHERE p.CRASH_ID = u.CRASH_ID AND p.UNIT_NBR = u.UNIT_NBR
              AND p.PRSN_TYPE_ID = 'DRIVER' AND p.DRVR_LIC_CLS_ID <> 'UNLICENSED')
  AND EXISTS (SELECT 1 FROM charges c WHERE c.CRASH_ID = u.CRASH_ID AND c.UNIT_NBR = u.UNIT_NBR
              AND contains(c.CHARGE, 'HIT AND RUN'))
"""


def top_makes_fatal_no_airbag_own_vehicle(persons: DataFrame, units: DataFrame, k: int = 5) -> DataFrame:
    """Top makes of the drivers' own vehicles (same crash and unit) where the
    driver died without the airbag deploying."""
    vehicles = units.where(known_value("VEH_MAKE_ID", IGNORE_CODES))
    counts = joined_count(
        [(fatal_drivers(persons, True), []), (vehicles, ["VEH_MAKE_ID"])], [KEY, "UNIT_NBR"]
    )
    return top_k(counts.select("VEH_MAKE_ID", "count"), "count", "VEH_MAKE_ID", k)


# The fatal no-airbag top makes once per output format, as read back after
# two writes.
RESULT_WRITE_OVERWRITE_SQL = "\nUNION ALL ".join(
    f"SELECT '{fmt}' AS format, VEH_MAKE_ID, count FROM ({TOP_MAKES_FATAL_NO_AIRBAG_SQL})"
    for fmt in ("parquet", "csv", "json", "orc")
)

TOP_MAKES_FATAL_NO_AIRBAG_OWN_VEHICLE_SQL = f"""
SELECT VEH_MAKE_ID, count(*) AS count FROM persons p JOIN units u ON u.CRASH_ID = p.CRASH_ID AND u.UNIT_NBR = p.UNIT_NBR
WHERE PRSN_AIRBAG_ID = 'NOT DEPLOYED' AND PRSN_INJRY_SEV_ID = 'KILLED' AND PRSN_TYPE_ID = 'DRIVER'
  AND VEH_MAKE_ID NOT IN ({IGNORE_CODES_SQL})
GROUP BY VEH_MAKE_ID ORDER BY count DESC, VEH_MAKE_ID ASC NULLS LAST LIMIT 5
"""
