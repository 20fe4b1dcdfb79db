"""All ten analysis answers in one table.

Analyses 1, 2, 4 and 9 answer with a row count and give one row each.  The
ranked analyses give one row per result row: the key in ``label`` and the
measure in ``value``; analysis 7 puts the ethnicity in ``detail``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from crashlens.plans import analyses as A
from crashlens.schema import IGNORE_CODES
from crashlens.sources.tables import CrashTables

REPORT_SCHEMA = StructType(
    [
        StructField("analysis", IntegerType(), True),
        StructField("label", StringType(), True),
        StructField("detail", StringType(), True),
        StructField("value", LongType(), True),
    ]
)

# Which analyses answer with a row count, and which columns the ranked ones
# report as (label, detail, value).
COUNT_ANSWERS = (1, 2, 4, 9)
RANKED_ANSWERS: dict[int, tuple[str, str | None, str]] = {
    3: ("VEH_MAKE_ID", None, "count"),
    5: ("DRVR_LIC_STATE_ID", None, "count"),
    6: ("VEH_MAKE_ID", None, "TOT_INJRY_DEATH_CNT_AGG"),
    7: ("VEH_BODY_STYL_ID", "PRSN_ETHNICITY_ID", "ETHNICITY_COUNT"),
    8: ("DRVR_ZIP", None, "ZIP_CODE_COUNT"),
    10: ("VEH_MAKE_ID", None, "count"),
}


def _row(number: int, label=None, detail=None, value=None) -> list:
    return [
        F.lit(number).cast("int").alias("analysis"),
        (label if label is not None else F.lit(None)).cast("string").alias("label"),
        (detail if detail is not None else F.lit(None)).cast("string").alias("detail"),
        (value if value is not None else F.lit(None)).cast("bigint").alias("value"),
    ]


def count_answer(number: int, rows: DataFrame) -> DataFrame:
    """One report row holding the row count of ``rows``."""
    return rows.agg(*_row(number, value=F.count(F.lit(1))))


def precounted_answer(number: int, count: DataFrame, column: str = "count") -> DataFrame:
    """One report row from a one-row count that was computed without rows."""
    return count.select(*_row(number, value=F.col(column)))


def ranked_answer(number: int, result: DataFrame) -> DataFrame:
    label, detail, value = RANKED_ANSWERS[number]
    return result.select(*_row(number, F.col(label), F.col(detail) if detail else None, F.col(value)))


def assemble_report(parts: Sequence[DataFrame]) -> DataFrame:
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def report_from_results(results: Mapping[int, DataFrame]) -> DataFrame:
    """The report over already computed (typically written) analysis results."""
    parts = []
    for number in sorted(results):
        df = results[number]
        parts.append(count_answer(number, df) if number in COUNT_ANSWERS else ranked_answer(number, df))
    return assemble_report(parts)


def analysis_report(tables: CrashTables, codes: Sequence[str] = IGNORE_CODES) -> DataFrame:
    """The combined report computed straight from the tables.

    Row-count answers over joins are counted per crash and multiplied rather
    than built row by row.  Ties resolve exactly as in the analyses, so the
    report agrees with their written results.
    """
    units, persons, charges, damages = tables.units, tables.persons, tables.charges, tables.damages
    return assemble_report(
        [
            count_answer(1, A.male_fatality_crashes(persons)),
            count_answer(2, A.two_wheelers(units)),
            ranked_answer(3, A.top_makes_fatal_no_airbag(persons, units, codes)),
            precounted_answer(4, A.licensed_hit_and_run_count(units, charges, persons)),
            ranked_answer(5, A.top_state_non_female(persons)),
            ranked_answer(6, A.makes_casualties_3rd_to_5th(units)),
            ranked_answer(7, A.top_ethnicity_per_body_style(units, persons, codes)),
            ranked_answer(8, A.top_alcohol_zips(persons, codes)),
            precounted_answer(9, A.insured_severe_pair_count(damages, units)),
            ranked_answer(10, A.top_speeding_makes(charges, persons, units, codes)),
        ]
    )


ANALYSIS_REPORT_SQL = f"""
SELECT 1 AS analysis, NULL::VARCHAR AS label, NULL::VARCHAR AS detail, count(*)::BIGINT AS value FROM ({A.MALE_FATALITY_CRASHES_SQL})
UNION ALL SELECT 2, NULL, NULL, count(*) FROM ({A.TWO_WHEELERS_SQL})
UNION ALL SELECT 3, VEH_MAKE_ID, NULL, count FROM ({A.TOP_MAKES_FATAL_NO_AIRBAG_SQL})
UNION ALL SELECT 4, NULL, NULL, count(*) FROM ({A.LICENSED_HIT_AND_RUN_SQL})
UNION ALL SELECT 5, DRVR_LIC_STATE_ID, NULL, count FROM ({A.TOP_STATE_NON_FEMALE_SQL})
UNION ALL SELECT 6, VEH_MAKE_ID, NULL, TOT_INJRY_DEATH_CNT_AGG FROM ({A.MAKES_CASUALTIES_3RD_TO_5TH_SQL})
UNION ALL SELECT 7, VEH_BODY_STYL_ID, PRSN_ETHNICITY_ID, ETHNICITY_COUNT FROM ({A.TOP_ETHNICITY_PER_BODY_STYLE_SQL})
UNION ALL SELECT 8, DRVR_ZIP, NULL, ZIP_CODE_COUNT FROM ({A.TOP_ALCOHOL_ZIPS_SQL})
UNION ALL SELECT 9, NULL, NULL, count(*) FROM ({A.INSURED_SEVERE_NO_PROPERTY_DAMAGE_SQL})
UNION ALL SELECT 10, VEH_MAKE_ID, NULL, count FROM ({A.TOP_SPEEDING_MAKES_SQL})
"""
