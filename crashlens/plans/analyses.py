"""The ten crash analyses.

Each function takes the crash tables it reads and returns a lazy DataFrame;
nothing is collected or written here.  Rows are counted by these rules,
which are not always what the titles suggest:

* joins match on ``CRASH_ID`` only, never on ``UNIT_NBR``, so every vehicle of
  a crash is paired with every person or charge of that crash and repeated
  rows multiply;
* text tests are exact (case, spaces), and the placeholder list is applied
  only where stated;
* top-k results break ties by the key, ascending with NULL last.

Counts over joins are computed with ``joined_count`` (count each side per
crash, multiply) so a crash with millions of rows never becomes a single
task holding their product.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashlens.functions.predicates import (
    damage_above,
    is_integer_text,
    known_value,
    licence_type_in,
    licensed_class,
)
from crashlens.operators.aggregate import group_count, group_pair_sum, having_more_than
from crashlens.operators.joins import bounded_semi_join, joined_count, prefix_clashing_columns, salted_join
from crashlens.operators.ranking import top_per_group
from crashlens.operators.topk import rank_slice, top_k
from crashlens.schema import IGNORE_CODES

KEY = "CRASH_ID"

# Fixed texts the analyses test for.
MALE, KILLED, DRIVER, NOT_DEPLOYED = "MALE", "KILLED", "DRIVER", "NOT DEPLOYED"
FEMALE, ALCOHOL_POSITIVE = "FEMALE", "Positive"
MOTORCYCLE, HIT_AND_RUN, SPEED = "MOTORCYCLE", "HIT AND RUN", "SPEED"
NO_PROPERTY_DAMAGE, LIABILITY_INSURANCE = "NONE", "PROOF OF LIABILITY INSURANCE"
DAMAGE_THRESHOLD = "DAMAGED 4"


def _codes_sql(codes: Sequence[str]) -> str:
    return ", ".join("'" + c.replace("'", "''") + "'" for c in codes)


IGNORE_CODES_SQL = _codes_sql(IGNORE_CODES)


# ---------------------------------------------------------------- analysis 1
def killed_males(persons: DataFrame) -> DataFrame:
    return persons.where((F.col("PRSN_GNDR_ID") == MALE) & (F.col("PRSN_INJRY_SEV_ID") == KILLED))


def male_fatality_crashes(persons: DataFrame, min_deaths_exclusive: int = 2) -> DataFrame:
    """Crashes with more than two person rows that are male and killed.

    ``count`` is the number of such person rows per ``CRASH_ID``; repeated
    rows count again and ``Male`` is not ``MALE``.
    """
    return having_more_than(group_count(killed_males(persons).select(KEY), KEY), "count", min_deaths_exclusive)


MALE_FATALITY_CRASHES_SQL = """
SELECT CRASH_ID, count(*) AS count FROM persons
WHERE PRSN_GNDR_ID = 'MALE' AND PRSN_INJRY_SEV_ID = 'KILLED'
GROUP BY CRASH_ID HAVING count(*) > 2
"""


# ---------------------------------------------------------------- analysis 2
def is_motorcycle() -> Column:
    """Body style naming a motorcycle (case-sensitive substring)."""
    return F.col("VEH_BODY_STYL_ID").contains(MOTORCYCLE)


def two_wheelers(units: DataFrame) -> DataFrame:
    """Unit rows, repeats included, whose body style contains ``MOTORCYCLE``."""
    return units.where(is_motorcycle())


TWO_WHEELERS_SQL = "SELECT * FROM units WHERE contains(VEH_BODY_STYL_ID, 'MOTORCYCLE')"


# ---------------------------------------------------------------- analysis 3
def fatal_drivers(persons: DataFrame, airbag_not_deployed: bool = True) -> DataFrame:
    """Killed drivers whose airbag was (or, with False, was reported as anything
    but) not deployed.  With False a NULL airbag state does not qualify."""
    airbag = F.col("PRSN_AIRBAG_ID")
    airbag_test = airbag == NOT_DEPLOYED if airbag_not_deployed else airbag != NOT_DEPLOYED
    return persons.where(
        airbag_test & (F.col("PRSN_INJRY_SEV_ID") == KILLED) & (F.col("PRSN_TYPE_ID") == DRIVER)
    )


def fatal_driver_make_counts(
    persons: DataFrame,
    units: DataFrame,
    airbag_not_deployed: bool = True,
    make_codes: Sequence[str] | None = IGNORE_CODES,
) -> DataFrame:
    """Pairs of a killed driver and a vehicle of the same crash, per make.

    With ``make_codes`` None no make is excluded; otherwise NULL makes and the
    listed codes are dropped.
    """
    vehicles = units if make_codes is None else units.where(known_value("VEH_MAKE_ID", make_codes))
    return joined_count(
        [(fatal_drivers(persons, airbag_not_deployed), []), (vehicles, ["VEH_MAKE_ID"])],
        KEY,
    ).select("VEH_MAKE_ID", "count")


def top_makes_fatal_no_airbag(
    persons: DataFrame, units: DataFrame, codes: Sequence[str] = IGNORE_CODES, k: int = 5
) -> DataFrame:
    """Top five makes in crashes where a driver died without the airbag deploying.

    Every vehicle of such a crash is credited, not only the driver's own.
    """
    return top_k(fatal_driver_make_counts(persons, units, True, codes), "count", "VEH_MAKE_ID", k)


FATAL_NO_AIRBAG_MAKE_COUNTS_SQL = f"""
SELECT VEH_MAKE_ID, count(*) AS count FROM persons p JOIN units u USING (CRASH_ID)
WHERE PRSN_AIRBAG_ID = 'NOT DEPLOYED' AND PRSN_INJRY_SEV_ID = 'KILLED' AND PRSN_TYPE_ID = 'DRIVER'
  AND VEH_MAKE_ID NOT IN ({IGNORE_CODES_SQL})
GROUP BY VEH_MAKE_ID
"""

TOP_MAKES_FATAL_NO_AIRBAG_SQL = f"""
{FATAL_NO_AIRBAG_MAKE_COUNTS_SQL}
ORDER BY count DESC, VEH_MAKE_ID ASC NULLS LAST LIMIT 5
"""


# ---------------------------------------------------------------- analysis 4
def hit_and_run_charges(charges: DataFrame) -> DataFrame:
    """Charge rows whose text contains ``HIT AND RUN`` (case-sensitive)."""
    return charges.where(F.col("CHARGE").contains(HIT_AND_RUN))


def licensed_drivers(persons: DataFrame) -> DataFrame:
    """Driver rows whose licence class is present and not ``UNLICENSED``."""
    return persons.where((F.col("PRSN_TYPE_ID") == DRIVER) & licensed_class())


def licensed_hit_and_run(units: DataFrame, charges: DataFrame, persons: DataFrame) -> DataFrame:
    """Every (vehicle, hit-and-run charge, licensed driver) combination of a crash.

    Columns: ``CRASH_ID``, the charge's columns, then the driver's columns
    other than the key and its unit and person numbers.  The vehicle adds
    only multiplicity, so units are counted per crash and each
    (charge, driver) pair is repeated that many times; the pairs themselves
    are built with a salted join so a hot crash is spread over many tasks.
    """
    vehicles = units.groupBy(KEY).agg(F.count(F.lit(1)).alias("_vehicles"))
    sides = {"charges": hit_and_run_charges(charges), "persons": licensed_drivers(persons).drop("UNIT_NBR", "PRSN_NBR")}
    charged, drivers = prefix_clashing_columns(sides, KEY).values()
    pairs = salted_join(drivers, charged.join(vehicles, KEY, "inner"), KEY, weight="_vehicles")
    charge_cols, person_cols = ([c for c in side.columns if c != KEY] for side in (charged, drivers))
    return pairs.select(
        KEY, *charge_cols, *person_cols, F.explode(F.sequence(F.lit(1), F.col("_vehicles"))).alias("_copy")
    ).drop("_copy")


LICENSED_HIT_AND_RUN_SQL = """
SELECT c.*, p.* EXCLUDE (CRASH_ID, UNIT_NBR, PRSN_NBR)
FROM units u JOIN charges c ON c.CRASH_ID = u.CRASH_ID JOIN persons p ON p.CRASH_ID = u.CRASH_ID
WHERE contains(c.CHARGE, 'HIT AND RUN') AND p.PRSN_TYPE_ID = 'DRIVER' AND p.DRVR_LIC_CLS_ID <> 'UNLICENSED'
"""


def licensed_hit_and_run_count(units: DataFrame, charges: DataFrame, persons: DataFrame) -> DataFrame:
    """Row count of ``licensed_hit_and_run`` without building its rows."""
    return joined_count(
        [(hit_and_run_charges(charges), []), (licensed_drivers(persons), []), (units, [])], KEY
    )


# ---------------------------------------------------------------- analysis 5
def top_state_non_female(persons: DataFrame, k: int = 1) -> DataFrame:
    """Licence state with the most person rows whose gender is present and not
    ``FEMALE``.  Unknown genders count; the state's NULL is a group."""
    rows = persons.where(F.col("PRSN_GNDR_ID") != FEMALE)
    return top_k(group_count(rows, "DRVR_LIC_STATE_ID"), "count", "DRVR_LIC_STATE_ID", k)


TOP_STATE_NON_FEMALE_SQL = """
SELECT DRVR_LIC_STATE_ID, count(*) AS count FROM persons WHERE PRSN_GNDR_ID <> 'FEMALE'
GROUP BY DRVR_LIC_STATE_ID ORDER BY count DESC, DRVR_LIC_STATE_ID ASC NULLS LAST LIMIT 1
"""


# ---------------------------------------------------------------- analysis 6
CASUALTY_TOTAL = "TOT_INJRY_DEATH_CNT_AGG"


def make_casualty_totals(units: DataFrame) -> DataFrame:
    """Injuries plus deaths per make; NULL and placeholder makes are makes.

    A row with either count NULL adds nothing; all-NULL makes total NULL.
    """
    return group_pair_sum(units, "VEH_MAKE_ID", "TOT_INJRY_CNT", "DEATH_CNT", CASUALTY_TOTAL)


def makes_casualties_3rd_to_5th(units: DataFrame, first: int = 3, last: int = 5) -> DataFrame:
    """Makes placed third to fifth by injuries plus deaths (NULL totals last)."""
    return rank_slice(make_casualty_totals(units), CASUALTY_TOTAL, "VEH_MAKE_ID", first, last)


MAKE_CASUALTY_TOTALS_SQL = """
SELECT VEH_MAKE_ID, CAST(sum(TOT_INJRY_CNT + DEATH_CNT) AS BIGINT) AS TOT_INJRY_DEATH_CNT_AGG
FROM units GROUP BY VEH_MAKE_ID
"""

MAKES_CASUALTIES_3RD_TO_5TH_SQL = f"""
{MAKE_CASUALTY_TOTALS_SQL}
ORDER BY TOT_INJRY_DEATH_CNT_AGG DESC NULLS LAST, VEH_MAKE_ID ASC NULLS LAST LIMIT 3 OFFSET 2
"""


# ---------------------------------------------------------------- analysis 7
def top_ethnicity_per_body_style(
    units: DataFrame, persons: DataFrame, codes: Sequence[str] | None = IGNORE_CODES
) -> DataFrame:
    """Most frequent ethnicity among persons of the crashes of each body style.

    Every vehicle is paired with every person of its crash; ``ETHNICITY_COUNT``
    counts those pairs per (style, ethnicity).  Styles that are NULL or a
    placeholder are dropped unless ``codes`` is None.  Ties are all kept, each
    with ``Rank`` 1.
    """
    vehicles = units if codes is None else units.where(known_value("VEH_BODY_STYL_ID", codes))
    counts = joined_count(
        [(vehicles, ["VEH_BODY_STYL_ID"]), (persons, ["PRSN_ETHNICITY_ID"])], KEY, "ETHNICITY_COUNT"
    )
    return top_per_group(counts, "VEH_BODY_STYL_ID", "PRSN_ETHNICITY_ID", "ETHNICITY_COUNT")


def _top_ethnicity_sql(style_filter: str) -> str:
    return f"""
SELECT * FROM (
  SELECT VEH_BODY_STYL_ID, PRSN_ETHNICITY_ID, count(*) AS ETHNICITY_COUNT,
         CAST(rank() OVER (PARTITION BY VEH_BODY_STYL_ID ORDER BY count(*) DESC) AS INTEGER) AS Rank
  FROM units JOIN persons USING (CRASH_ID)
  {style_filter}
  GROUP BY VEH_BODY_STYL_ID, PRSN_ETHNICITY_ID) t
WHERE Rank = 1
"""


TOP_ETHNICITY_PER_BODY_STYLE_SQL = _top_ethnicity_sql(f"WHERE VEH_BODY_STYL_ID NOT IN ({IGNORE_CODES_SQL})")


# ---------------------------------------------------------------- analysis 8
def top_alcohol_zips(persons: DataFrame, excluded: Sequence[str] | None = IGNORE_CODES, k: int = 5) -> DataFrame:
    """Top driver ZIPs by person rows with alcohol result exactly ``Positive``.

    Any person type counts.  ZIPs that are NULL or in ``excluded`` are dropped;
    with ``excluded`` None every ZIP, NULL included, competes.
    """
    rows = persons.where(F.col("PRSN_ALC_RSLT_ID") == ALCOHOL_POSITIVE)
    if excluded is not None:
        rows = rows.where(known_value("DRVR_ZIP", excluded))
    return top_k(group_count(rows, "DRVR_ZIP", name="ZIP_CODE_COUNT"), "ZIP_CODE_COUNT", "DRVR_ZIP", k)


def _top_zips_sql(zip_filter: str) -> str:
    return f"""
SELECT DRVR_ZIP, count(*) AS ZIP_CODE_COUNT FROM persons
WHERE PRSN_ALC_RSLT_ID = 'Positive' {zip_filter}
GROUP BY DRVR_ZIP ORDER BY ZIP_CODE_COUNT DESC, DRVR_ZIP ASC NULLS LAST LIMIT 5
"""


TOP_ALCOHOL_ZIPS_SQL = _top_zips_sql(f"AND DRVR_ZIP NOT IN ({IGNORE_CODES_SQL})")


# ---------------------------------------------------------------- analysis 9
SEVERE_DAMAGE_EXCLUDED: tuple[str, ...] = (*IGNORE_CODES, "NO DAMAGE")


def insured_severe_units(units: DataFrame, excluded: Sequence[str] = SEVERE_DAMAGE_EXCLUDED) -> DataFrame:
    """Insured units with either damage scale above level 4 (text order)."""
    return units.where(
        (F.col("FIN_RESP_TYPE_ID") == LIABILITY_INSURANCE)
        & (
            damage_above("VEH_DMAG_SCL_1_ID", DAMAGE_THRESHOLD, excluded)
            | damage_above("VEH_DMAG_SCL_2_ID", DAMAGE_THRESHOLD, excluded)
        )
    )


def no_property_damage(damages: DataFrame) -> DataFrame:
    return damages.where(F.col("DAMAGED_PROPERTY") == NO_PROPERTY_DAMAGE)


def insured_severe_no_property_damage(
    damages: DataFrame, units: DataFrame, excluded: Sequence[str] = SEVERE_DAMAGE_EXCLUDED
) -> DataFrame:
    """Pairs of a ``NONE`` damage entry and an insured, severely damaged unit
    of the same crash; repeats multiply, so this is not a count of crashes.

    The filtered entries are joined as they are: with no aggregate between the
    shuffle and the join, adaptive execution splits a crash with many units.
    """
    sides = {"damages": no_property_damage(damages).drop("DAMAGED_PROPERTY"), "units": insured_severe_units(units, excluded)}
    entries, severe = prefix_clashing_columns(sides, KEY).values()
    entry_cols, unit_cols = ([c for c in side.columns if c != KEY] for side in (entries, severe))
    return severe.join(entries, KEY, "inner").select(
        KEY, F.lit(NO_PROPERTY_DAMAGE).alias("DAMAGED_PROPERTY"), *entry_cols, *unit_cols
    )


def _insured_severe_sql(excluded_sql: str) -> str:
    return f"""
SELECT CRASH_ID, DAMAGED_PROPERTY, u.* EXCLUDE (CRASH_ID) FROM damages d JOIN units u USING (CRASH_ID)
WHERE DAMAGED_PROPERTY = 'NONE' AND FIN_RESP_TYPE_ID = 'PROOF OF LIABILITY INSURANCE'
  AND ((VEH_DMAG_SCL_1_ID > 'DAMAGED 4' AND VEH_DMAG_SCL_1_ID NOT IN ({excluded_sql}))
    OR (VEH_DMAG_SCL_2_ID > 'DAMAGED 4' AND VEH_DMAG_SCL_2_ID NOT IN ({excluded_sql})))
"""


INSURED_SEVERE_NO_PROPERTY_DAMAGE_SQL = _insured_severe_sql(_codes_sql(SEVERE_DAMAGE_EXCLUDED))


def insured_severe_pair_count(damages: DataFrame, units: DataFrame) -> DataFrame:
    """Row count of ``insured_severe_no_property_damage`` without its rows."""
    return joined_count([(no_property_damage(damages), []), (insured_severe_units(units), [])], KEY)


# --------------------------------------------------------------- analysis 10
def top_plate_states(units: DataFrame, k: int = 25) -> DataFrame:
    """The k commonest plate states that are not integers (NULL is a state)."""
    rows = units.where(~is_integer_text("VEH_LIC_STATE_ID"))
    return top_k(group_count(rows, "VEH_LIC_STATE_ID"), "count", "VEH_LIC_STATE_ID", k)


def top_vehicle_colours(units: DataFrame, codes: Sequence[str] = IGNORE_CODES, k: int = 10) -> DataFrame:
    """The k commonest colours, NULL and placeholders excluded."""
    rows = units.where(known_value("VEH_COLOR_ID", codes))
    return top_k(group_count(rows, "VEH_COLOR_ID"), "count", "VEH_COLOR_ID", k)


def top_speeding_makes(
    charges: DataFrame,
    persons: DataFrame,
    units: DataFrame,
    codes: Sequence[str] = IGNORE_CODES,
    k_states: int = 25,
    k_colours: int = 10,
    k: int = 5,
) -> DataFrame:
    """Top makes over (speeding charge, licensed person, vehicle) combinations
    of a crash, counting only vehicles in one of the ten commonest colours and
    the 25 commonest non-numeric plate states.

    The two lists are bounded top-k results, broadcast into semi joins; the
    combinations are counted per crash and multiplied, never built.  A NULL
    state can take one of the 25 places but never matches a vehicle.
    """
    vehicles = bounded_semi_join(units, top_vehicle_colours(units, codes, k_colours), "VEH_COLOR_ID")
    vehicles = bounded_semi_join(vehicles, top_plate_states(units, k_states), "VEH_LIC_STATE_ID")
    speeding = charges.where(F.col("CHARGE").contains(SPEED))
    licensed = persons.where(licence_type_in())
    counts = joined_count([(speeding, []), (licensed, []), (vehicles, ["VEH_MAKE_ID"])], KEY)
    return top_k(counts.select("VEH_MAKE_ID", "count"), "count", "VEH_MAKE_ID", k)


# Plate-state test: text that is not an integer (sign, digits, spaces around).
_NOT_INTEGER_SQL = r"NOT coalesce(regexp_full_match(VEH_LIC_STATE_ID, '\s*[+-]?[0-9]+\s*'), false)"

TOP_PLATE_STATES_SQL = f"""
SELECT VEH_LIC_STATE_ID, count(*) AS count FROM units WHERE {_NOT_INTEGER_SQL}
GROUP BY VEH_LIC_STATE_ID ORDER BY count DESC, VEH_LIC_STATE_ID ASC NULLS LAST LIMIT 25
"""

TOP_VEHICLE_COLOURS_SQL = f"""
SELECT VEH_COLOR_ID, count(*) AS count FROM units WHERE VEH_COLOR_ID NOT IN ({IGNORE_CODES_SQL})
GROUP BY VEH_COLOR_ID ORDER BY count DESC, VEH_COLOR_ID ASC NULLS LAST LIMIT 10
"""

TOP_SPEEDING_MAKES_SQL = f"""
WITH states AS ({TOP_PLATE_STATES_SQL}), colours AS ({TOP_VEHICLE_COLOURS_SQL})
SELECT VEH_MAKE_ID, count(*) AS count
FROM charges c JOIN persons p USING (CRASH_ID) JOIN units u USING (CRASH_ID)
WHERE contains(CHARGE, 'SPEED') AND DRVR_LIC_TYPE_ID IN ('DRIVER LICENSE', 'COMMERCIAL DRIVER LIC.')
  AND VEH_COLOR_ID IN (SELECT VEH_COLOR_ID FROM colours)
  AND VEH_LIC_STATE_ID IN (SELECT VEH_LIC_STATE_ID FROM states)
GROUP BY VEH_MAKE_ID ORDER BY count DESC, VEH_MAKE_ID ASC NULLS LAST LIMIT 5
"""
