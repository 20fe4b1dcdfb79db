"""Single-operator queries.

Each query applies one of the operators the analyses are built from to the
columns the analyses apply it to, over whole tables: a projection, a filter,
a join, a grouping, an ordering.  They let each operator be checked and
timed on its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.functions.predicates import is_integer_text, known_value, licence_type_in
from crashlens.operators.aggregate import group_count
from crashlens.operators.joins import bounded_semi_join, joined_count, salted_join
from crashlens.operators.topk import ranked_order, top_k
from crashlens.plans.analyses import (
    ALCOHOL_POSITIVE,
    CASUALTY_TOTAL,
    DAMAGE_THRESHOLD,
    FEMALE,
    IGNORE_CODES_SQL,
    KEY,
    MAKE_CASUALTY_TOTALS_SQL,
    insured_severe_units,
    make_casualty_totals,
    top_vehicle_colours,
)
from crashlens.schema import IGNORE_CODES
from crashlens.sources.tables import TABLE_NAMES, CrashTables


def unit_crash_ids(units: DataFrame) -> DataFrame:
    """The crash number of every unit row (a one-column projection)."""
    return units.select(KEY)


UNIT_CRASH_IDS_SQL = "SELECT CRASH_ID FROM units"


def persons_without_unit_numbers(persons: DataFrame) -> DataFrame:
    """Person rows without their unit and person numbers, as joined in the
    hit-and-run analysis."""
    return persons.drop("PRSN_NBR", "UNIT_NBR")


PERSONS_WITHOUT_UNIT_NUMBERS_SQL = "SELECT * EXCLUDE (UNIT_NBR, PRSN_NBR) FROM persons"


def units_with_casualties(units: DataFrame) -> DataFrame:
    """Unit rows with injuries plus deaths added (NULL if either is NULL)."""
    return units.withColumn("TOT_INJRY_DEATH_CNT", F.col("TOT_INJRY_CNT") + F.col("DEATH_CNT"))


UNITS_WITH_CASUALTIES_SQL = "SELECT *, TOT_INJRY_CNT + DEATH_CNT AS TOT_INJRY_DEATH_CNT FROM units"


def alcohol_positive_persons(persons: DataFrame) -> DataFrame:
    """Person rows whose alcohol result is exactly ``Positive``."""
    return persons.where(F.col("PRSN_ALC_RSLT_ID") == ALCOHOL_POSITIVE)


ALCOHOL_POSITIVE_PERSONS_SQL = "SELECT * FROM persons WHERE PRSN_ALC_RSLT_ID = 'Positive'"


def non_female_persons(persons: DataFrame) -> DataFrame:
    """Person rows whose gender is present and not ``FEMALE``."""
    return persons.where(F.col("PRSN_GNDR_ID") != FEMALE)


NON_FEMALE_PERSONS_SQL = "SELECT * FROM persons WHERE PRSN_GNDR_ID <> 'FEMALE'"


INSURED_SEVERE_UNITS_SQL = f"""
SELECT * FROM units WHERE FIN_RESP_TYPE_ID = 'PROOF OF LIABILITY INSURANCE'
  AND ((VEH_DMAG_SCL_1_ID > 'DAMAGED 4' AND VEH_DMAG_SCL_1_ID NOT IN ({IGNORE_CODES_SQL}, 'NO DAMAGE'))
    OR (VEH_DMAG_SCL_2_ID > 'DAMAGED 4' AND VEH_DMAG_SCL_2_ID NOT IN ({IGNORE_CODES_SQL}, 'NO DAMAGE')))
"""


def licensed_type_persons(persons: DataFrame) -> DataFrame:
    """Person rows with a driver or commercial driver licence type."""
    return persons.where(licence_type_in())


LICENSED_TYPE_PERSONS_SQL = (
    "SELECT * FROM persons WHERE DRVR_LIC_TYPE_ID IN ('DRIVER LICENSE', 'COMMERCIAL DRIVER LIC.')"
)


def units_with_known_make(units: DataFrame) -> DataFrame:
    """Unit rows whose make is neither NULL nor a placeholder code."""
    return units.where(known_value("VEH_MAKE_ID", IGNORE_CODES))


UNITS_WITH_KNOWN_MAKE_SQL = f"SELECT * FROM units WHERE VEH_MAKE_ID NOT IN ({IGNORE_CODES_SQL})"


def units_damaged_above_level_4(units: DataFrame) -> DataFrame:
    """Unit rows whose first damage scale sorts after ``DAMAGED 4`` as text."""
    return units.where(F.col("VEH_DMAG_SCL_1_ID") > F.lit(DAMAGE_THRESHOLD))


UNITS_DAMAGED_ABOVE_LEVEL_4_SQL = "SELECT * FROM units WHERE VEH_DMAG_SCL_1_ID > 'DAMAGED 4'"


def units_with_non_numeric_plate_state(units: DataFrame) -> DataFrame:
    """Unit rows whose plate state is not integer text (NULL included)."""
    return units.where(~is_integer_text("VEH_LIC_STATE_ID"))


UNITS_WITH_NON_NUMERIC_PLATE_STATE_SQL = (
    r"SELECT * FROM units WHERE NOT coalesce(regexp_full_match(VEH_LIC_STATE_ID, '\s*[+-]?[0-9]+\s*'), false)"
)


def body_style_ethnicity_pairs(units: DataFrame, persons: DataFrame) -> DataFrame:
    """Every (unit, person) pair of a crash with the unit's body style and the
    person's ethnicity; hot crashes are salted across tasks."""
    return salted_join(
        persons.select(KEY, "PRSN_ETHNICITY_ID"), units.select(KEY, "VEH_BODY_STYL_ID"), KEY
    ).select(KEY, "VEH_BODY_STYL_ID", "PRSN_ETHNICITY_ID")


BODY_STYLE_ETHNICITY_PAIRS_SQL = """
SELECT CRASH_ID, VEH_BODY_STYL_ID, PRSN_ETHNICITY_ID FROM units JOIN persons USING (CRASH_ID)
"""


def units_in_top_colours(units: DataFrame, k: int = 10) -> DataFrame:
    """Unit rows whose colour is among the k commonest known colours, by a
    semi join against the broadcast top-k list."""
    return bounded_semi_join(units, top_vehicle_colours(units, IGNORE_CODES, k), "VEH_COLOR_ID")


UNITS_IN_TOP_COLOURS_SQL = f"""
SELECT * FROM units WHERE VEH_COLOR_ID IN (
  SELECT VEH_COLOR_ID FROM units WHERE VEH_COLOR_ID NOT IN ({IGNORE_CODES_SQL})
  GROUP BY VEH_COLOR_ID ORDER BY count(*) DESC, VEH_COLOR_ID ASC NULLS LAST LIMIT 10)
"""


def person_rows_per_zip(persons: DataFrame) -> DataFrame:
    """Person rows per driver ZIP, NULL one group."""
    return group_count(persons, "DRVR_ZIP")


PERSON_ROWS_PER_ZIP_SQL = "SELECT DRVR_ZIP, count(*) AS count FROM persons GROUP BY DRVR_ZIP"


def body_style_ethnicity_counts(units: DataFrame, persons: DataFrame) -> DataFrame:
    """(unit, person) pairs of a crash per (body style, ethnicity), counted
    per crash and multiplied, without building the pairs."""
    return joined_count(
        [(units, ["VEH_BODY_STYL_ID"]), (persons, ["PRSN_ETHNICITY_ID"])], KEY, "ETHNICITY_COUNT"
    )


BODY_STYLE_ETHNICITY_COUNTS_SQL = """
SELECT VEH_BODY_STYL_ID, PRSN_ETHNICITY_ID, count(*) AS ETHNICITY_COUNT
FROM units JOIN persons USING (CRASH_ID) GROUP BY VEH_BODY_STYL_ID, PRSN_ETHNICITY_ID
"""


def table_row_counts(tables: CrashTables) -> DataFrame:
    """Rows and columns of each loaded crash table."""
    parts = [
        tables.table(n).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(n).alias("table_name"), F.lit(len(tables.table(n).columns)).alias("columns"), "rows"
        )
        for n in TABLE_NAMES
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


_COLUMN_COUNTS = {"units": 15, "persons": 14, "charges": 5, "damages": 2, "endorsements": 3, "restrictions": 3}
TABLE_ROW_COUNTS_SQL = "\nUNION ALL ".join(
    f"SELECT '{n}' AS table_name, {_COLUMN_COUNTS[n]} AS columns, count(*) AS rows FROM {n}" for n in TABLE_NAMES
)


def unit_row_count(units: DataFrame) -> DataFrame:
    """The number of unit rows, as a one-row table."""
    return units.agg(F.count(F.lit(1)).alias("count"))


UNIT_ROW_COUNT_SQL = "SELECT count(*) AS count FROM units"


def makes_by_casualties(units: DataFrame) -> DataFrame:
    """Every make with its casualty total, highest first, NULL totals last."""
    return make_casualty_totals(units).orderBy(*ranked_order(CASUALTY_TOTAL, "VEH_MAKE_ID"))


MAKES_BY_CASUALTIES_SQL = f"""
{MAKE_CASUALTY_TOTALS_SQL}
ORDER BY TOT_INJRY_DEATH_CNT_AGG DESC NULLS LAST, VEH_MAKE_ID ASC NULLS LAST
"""


def makes_3rd_to_5th_by_difference(units: DataFrame) -> DataFrame:
    """Casualty positions 3 to 5 as the distinct difference of the top five
    and the top two (NULL equal to NULL)."""
    totals = make_casualty_totals(units)
    return top_k(totals, CASUALTY_TOTAL, "VEH_MAKE_ID", 5).subtract(top_k(totals, CASUALTY_TOTAL, "VEH_MAKE_ID", 2))


MAKES_3RD_TO_5TH_BY_DIFFERENCE_SQL = f"""
({MAKE_CASUALTY_TOTALS_SQL} ORDER BY TOT_INJRY_DEATH_CNT_AGG DESC NULLS LAST, VEH_MAKE_ID ASC NULLS LAST LIMIT 5)
EXCEPT
({MAKE_CASUALTY_TOTALS_SQL} ORDER BY TOT_INJRY_DEATH_CNT_AGG DESC NULLS LAST, VEH_MAKE_ID ASC NULLS LAST LIMIT 2)
"""


__all__ = [
    "alcohol_positive_persons",
    "body_style_ethnicity_counts",
    "body_style_ethnicity_pairs",
    "insured_severe_units",
    "licensed_type_persons",
    "makes_3rd_to_5th_by_difference",
    "makes_by_casualties",
    "non_female_persons",
    "person_rows_per_zip",
    "persons_without_unit_numbers",
    "table_row_counts",
    "unit_crash_ids",
    "unit_row_count",
    "units_damaged_above_level_4",
    "units_in_top_colours",
    "units_with_casualties",
    "units_with_known_make",
    "units_with_non_numeric_plate_state",
]
