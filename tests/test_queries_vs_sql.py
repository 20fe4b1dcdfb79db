"""Every query with a SQL statement of its result, against DuckDB on the
same tables: the regular tables and the copy with extra nulls and repeats."""

from __future__ import annotations

import pytest
from support import assert_matches_sql, data_dir, duck

from crashlens import jobs
from crashlens.plans import analyses as A
from crashlens.plans import approx as X
from crashlens.plans import blocks as B
from crashlens.plans import profiles as P
from crashlens.plans import quality as Q
from crashlens.plans import report as R
from crashlens.plans import variants as V

CASES = {
    "male_fatality_crashes": (jobs.male_fatality_crashes, A.MALE_FATALITY_CRASHES_SQL),
    "two_wheelers": (jobs.two_wheelers, A.TWO_WHEELERS_SQL),
    "top_makes_fatal_no_airbag": (jobs.top_makes_fatal_no_airbag, A.TOP_MAKES_FATAL_NO_AIRBAG_SQL),
    "licensed_hit_and_run": (jobs.licensed_hit_and_run, A.LICENSED_HIT_AND_RUN_SQL),
    "top_state_non_female": (jobs.top_state_non_female, A.TOP_STATE_NON_FEMALE_SQL),
    "makes_casualties_3rd_to_5th": (jobs.makes_casualties_3rd_to_5th, A.MAKES_CASUALTIES_3RD_TO_5TH_SQL),
    "top_ethnicity_per_body_style": (jobs.top_ethnicity_per_body_style, A.TOP_ETHNICITY_PER_BODY_STYLE_SQL),
    "top_alcohol_zips": (jobs.top_alcohol_zips, A.TOP_ALCOHOL_ZIPS_SQL),
    "insured_severe_no_property_damage": (jobs.insured_severe_no_property_damage, A.INSURED_SEVERE_NO_PROPERTY_DAMAGE_SQL),
    "top_speeding_makes": (jobs.top_speeding_makes, A.TOP_SPEEDING_MAKES_SQL),
    "analysis_report": (jobs.analysis_report, R.ANALYSIS_REPORT_SQL),
    "licence_class_values": (jobs.licence_class_values, V.LICENCE_CLASS_VALUES_SQL),
    "top_plate_states": (jobs.top_plate_states, A.TOP_PLATE_STATES_SQL),
    "top_vehicle_colours": (jobs.top_vehicle_colours, A.TOP_VEHICLE_COLOURS_SQL),
    "make_casualty_totals": (jobs.make_casualty_totals, A.MAKE_CASUALTY_TOTALS_SQL),
    "fatal_no_airbag_make_counts": (jobs.fatal_no_airbag_make_counts, A.FATAL_NO_AIRBAG_MAKE_COUNTS_SQL),
    "two_wheeler_crash_count": (jobs.two_wheeler_crash_count, V.TWO_WHEELER_CRASH_COUNT_SQL),
    "insured_severe_crash_count": (jobs.insured_severe_crash_count, V.INSURED_SEVERE_CRASH_COUNT_SQL),
    "hit_and_run_licensed_units": (jobs.hit_and_run_licensed_units, V.HIT_AND_RUN_LICENSED_UNITS_SQL),
    "top_makes_fatal_no_airbag_own_vehicle": (
        jobs.top_makes_fatal_no_airbag_own_vehicle,
        V.TOP_MAKES_FATAL_NO_AIRBAG_OWN_VEHICLE_SQL,
    ),
    "top_makes_fatal_other_airbag": (jobs.top_makes_fatal_other_airbag, V.TOP_MAKES_FATAL_OTHER_AIRBAG_SQL),
    "hit_and_run_charges": (jobs.hit_and_run_charges, V.HIT_AND_RUN_CHARGES_SQL),
    "strictly_licensed_drivers": (jobs.strictly_licensed_drivers, V.STRICTLY_LICENSED_DRIVERS_SQL),
    "occupational_licences": (jobs.occupational_licences, V.OCCUPATIONAL_LICENCES_SQL),
    "strict_hit_and_run_count": (jobs.strict_hit_and_run_count, V.STRICT_HIT_AND_RUN_COUNT_SQL),
    "hit_and_run_detail": (jobs.hit_and_run_detail, V.HIT_AND_RUN_DETAIL_SQL),
    "fatal_unknown_make_rows": (jobs.fatal_unknown_make_rows, V.FATAL_UNKNOWN_MAKE_ROWS_SQL),
    "top_makes_casualties": (jobs.top_makes_casualties, V.TOP_MAKES_CASUALTIES_SQL),
    "top_ethnicity_all_body_styles": (jobs.top_ethnicity_all_body_styles, V.TOP_ETHNICITY_ALL_BODY_STYLES_SQL),
    "top_alcohol_zips_raw": (jobs.top_alcohol_zips_raw, V.TOP_ALCOHOL_ZIPS_RAW_SQL),
    "insured_severe_valid_scale": (jobs.insured_severe_valid_scale, V.INSURED_SEVERE_VALID_SCALE_SQL),
    "top_alcohol_zips_present": (jobs.top_alcohol_zips_present, V.TOP_ALCOHOL_ZIPS_PRESENT_SQL),
    "code_value_counts": (jobs.code_value_counts, Q.CODE_VALUE_COUNTS_SQL),
    "repeated_row_counts": (jobs.repeated_row_counts, Q.REPEATED_ROW_COUNTS_SQL),
    "orphan_child_rows": (jobs.orphan_child_rows, Q.ORPHAN_CHILD_ROWS_SQL),
    "approx_top_makes": (jobs.approx_top_makes, X.TOP_MAKE_ROWS_SQL),
    "csv_round_trip": (jobs.csv_round_trip, "SELECT * FROM units"),
    "result_write_overwrite": (jobs.result_write_overwrite, V.RESULT_WRITE_OVERWRITE_SQL),
    "unit_crash_ids": (jobs.unit_crash_ids, B.UNIT_CRASH_IDS_SQL),
    "persons_without_unit_numbers": (jobs.persons_without_unit_numbers, B.PERSONS_WITHOUT_UNIT_NUMBERS_SQL),
    "units_with_casualties": (jobs.units_with_casualties, B.UNITS_WITH_CASUALTIES_SQL),
    "alcohol_positive_persons": (jobs.alcohol_positive_persons, B.ALCOHOL_POSITIVE_PERSONS_SQL),
    "non_female_persons": (jobs.non_female_persons, B.NON_FEMALE_PERSONS_SQL),
    "insured_severe_units": (jobs.insured_severe_units, B.INSURED_SEVERE_UNITS_SQL),
    "licensed_type_persons": (jobs.licensed_type_persons, B.LICENSED_TYPE_PERSONS_SQL),
    "units_with_known_make": (jobs.units_with_known_make, B.UNITS_WITH_KNOWN_MAKE_SQL),
    "units_damaged_above_level_4": (jobs.units_damaged_above_level_4, B.UNITS_DAMAGED_ABOVE_LEVEL_4_SQL),
    "units_with_non_numeric_plate_state": (
        jobs.units_with_non_numeric_plate_state,
        B.UNITS_WITH_NON_NUMERIC_PLATE_STATE_SQL,
    ),
    "body_style_ethnicity_pairs": (jobs.body_style_ethnicity_pairs, B.BODY_STYLE_ETHNICITY_PAIRS_SQL),
    "units_in_top_colours": (jobs.units_in_top_colours, B.UNITS_IN_TOP_COLOURS_SQL),
    "person_rows_per_zip": (jobs.person_rows_per_zip, B.PERSON_ROWS_PER_ZIP_SQL),
    "body_style_ethnicity_counts": (jobs.body_style_ethnicity_counts, B.BODY_STYLE_ETHNICITY_COUNTS_SQL),
    "table_row_counts": (jobs.table_row_counts, B.TABLE_ROW_COUNTS_SQL),
    "unit_row_count": (jobs.unit_row_count, B.UNIT_ROW_COUNT_SQL),
    "makes_by_casualties": (jobs.makes_by_casualties, B.MAKES_BY_CASUALTIES_SQL),
    "makes_3rd_to_5th_by_difference": (jobs.makes_3rd_to_5th_by_difference, B.MAKES_3RD_TO_5TH_BY_DIFFERENCE_SQL),
    "licence_detail_by_class": (jobs.licence_detail_by_class, P.LICENCE_DETAIL_BY_CLASS_SQL),
    "crash_severity_by_make": (jobs.crash_severity_by_make, P.CRASH_SEVERITY_BY_MAKE_SQL),
}

# Results that may legitimately be empty on the copy with odd rows.
MAY_BE_EMPTY = {"orphan_child_rows"}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return data_dir(request.param)


@pytest.fixture(scope="module")
def con(folder):
    return duck(folder)


@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_sql(spark, folder, con, name):
    job, sql = CASES[name]
    assert_matches_sql(job(spark, folder), con, sql, nonempty=name not in MAY_BE_EMPTY)
