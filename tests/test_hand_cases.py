"""Small hand-built tables for the counting rules the analyses depend on.

All rows are made up for the tests.
"""

from __future__ import annotations

from support import rows_of, table

from crashlens.plans import analyses as A
from crashlens.plans import variants as V

KILLED_DRIVER = dict(PRSN_TYPE_ID="DRIVER", PRSN_INJRY_SEV_ID="KILLED", PRSN_AIRBAG_ID="NOT DEPLOYED")


def test_more_than_two_killed_males(spark):
    killed = dict(PRSN_GNDR_ID="MALE", PRSN_INJRY_SEV_ID="KILLED")
    persons = table(
        spark,
        "persons",
        [dict(CRASH_ID=1, **killed)] * 3
        + [dict(CRASH_ID=2, **killed)] * 2
        + [dict(CRASH_ID=3, PRSN_GNDR_ID="Male", PRSN_INJRY_SEV_ID="KILLED")] * 3,
    )
    assert rows_of(A.male_fatality_crashes(persons)) == {(1, 3): 1}


def test_every_vehicle_of_the_crash_is_credited(spark):
    persons = table(spark, "persons", [dict(CRASH_ID=1, UNIT_NBR=1, **KILLED_DRIVER)])
    units = table(spark, "units", [dict(CRASH_ID=1, UNIT_NBR=1, VEH_MAKE_ID="X"), dict(CRASH_ID=1, UNIT_NBR=2, VEH_MAKE_ID="Y")])
    assert rows_of(A.top_makes_fatal_no_airbag(persons, units)) == {("X", 1): 1, ("Y", 1): 1}
    own = V.top_makes_fatal_no_airbag_own_vehicle(persons, units)
    assert rows_of(own) == {("X", 1): 1}


def test_hit_and_run_combinations_multiply(spark):
    units = table(spark, "units", [dict(CRASH_ID=1, UNIT_NBR=1), dict(CRASH_ID=1, UNIT_NBR=2)])
    charges = table(
        spark,
        "charges",
        [dict(CRASH_ID=1, UNIT_NBR=1, CHARGE="HIT AND RUN"), dict(CRASH_ID=1, UNIT_NBR=2, CHARGE="DAMAGE, HIT AND RUN")],
    )
    persons = table(
        spark,
        "persons",
        [dict(CRASH_ID=1, UNIT_NBR=1, PRSN_TYPE_ID="DRIVER", DRVR_LIC_CLS_ID="CLASS C"),
         dict(CRASH_ID=1, UNIT_NBR=2, PRSN_TYPE_ID="DRIVER", DRVR_LIC_CLS_ID="UNKNOWN")],
    )
    assert A.licensed_hit_and_run(units, charges, persons).count() == 8
    assert A.licensed_hit_and_run_count(units, charges, persons).first()[0] == 8
    # UNKNOWN is licensed for the analysis but not a real class for the strict count.
    assert V.strict_hit_and_run_count(charges, persons, units).first()[0] == 4
    assert V.hit_and_run_detail(units, charges, persons).count() == 8


def test_motorcycle_is_case_sensitive(spark):
    units = table(
        spark,
        "units",
        [dict(CRASH_ID=1, VEH_BODY_STYL_ID=s) for s in ("MOTORCYCLE", "POLICE MOTORCYCLE", "Motorcycle", None)],
    )
    assert A.two_wheelers(units).count() == 2
    assert V.two_wheeler_crash_count(units).first()[0] == 1


def test_non_female_counts_unknown_genders(spark):
    persons = table(
        spark,
        "persons",
        [dict(CRASH_ID=1, DRVR_LIC_STATE_ID="TX", PRSN_GNDR_ID=g) for g in ("MALE", "FEMALE", "UNKNOWN", None)],
    )
    assert rows_of(A.top_state_non_female(persons)) == {("TX", 2): 1}
    only_female = table(spark, "persons", [dict(CRASH_ID=1, DRVR_LIC_STATE_ID="TX", PRSN_GNDR_ID="FEMALE")])
    assert A.top_state_non_female(only_female).count() == 0


def test_insured_severe_pairs_are_not_distinct_crashes(spark):
    damages = table(spark, "damages", [dict(CRASH_ID=1, DAMAGED_PROPERTY="NONE")] * 2)
    severe = dict(FIN_RESP_TYPE_ID="PROOF OF LIABILITY INSURANCE", VEH_DMAG_SCL_1_ID="DAMAGED 5")
    units = table(
        spark, "units", [dict(CRASH_ID=1, UNIT_NBR=1, **severe), dict(CRASH_ID=1, UNIT_NBR=2, **severe), dict(CRASH_ID=2, **severe)]
    )
    rows = A.insured_severe_no_property_damage(damages, units)
    assert rows.count() == 4
    assert {r.CRASH_ID for r in rows.collect()} == {1}
    assert V.insured_severe_crash_count(damages, units).first()[0] == 1


def test_damage_scale_is_compared_as_text(spark):
    damages = table(spark, "damages", [dict(CRASH_ID=1, DAMAGED_PROPERTY="NONE")])
    insured = dict(CRASH_ID=1, FIN_RESP_TYPE_ID="PROOF OF LIABILITY INSURANCE")
    units = table(
        spark,
        "units",
        [
            dict(UNIT_NBR=1, VEH_DMAG_SCL_1_ID="INVALID VALUE", **insured),
            dict(UNIT_NBR=2, VEH_DMAG_SCL_1_ID="DAMAGED 4", **insured),
            dict(UNIT_NBR=3, VEH_DMAG_SCL_2_ID="UNKNOWN", **insured),
            dict(UNIT_NBR=4, VEH_DMAG_SCL_1_ID="DAMAGED 10", **insured),
        ],
    )
    assert {r.UNIT_NBR for r in A.insured_severe_no_property_damage(damages, units).collect()} == {1}
    assert {r.UNIT_NBR for r in V.insured_severe_valid_scale(damages, units).collect()} == {3}


def test_rank_slice_breaks_ties_by_make(spark):
    units = table(spark, "units", [dict(VEH_MAKE_ID=m, TOT_INJRY_CNT=1, DEATH_CNT=0) for m in "FEDCBA"])
    assert [r.VEH_MAKE_ID for r in A.makes_casualties_3rd_to_5th(units).collect()] == ["C", "D", "E"]


def test_tied_ethnicities_are_all_kept(spark):
    units = table(spark, "units", [dict(CRASH_ID=1, VEH_BODY_STYL_ID="PICKUP"), dict(CRASH_ID=2, VEH_BODY_STYL_ID=None)])
    persons = table(
        spark,
        "persons",
        [dict(CRASH_ID=1, PRSN_ETHNICITY_ID="A"), dict(CRASH_ID=1, PRSN_ETHNICITY_ID="B"), dict(CRASH_ID=2, PRSN_ETHNICITY_ID=None)],
    )
    assert rows_of(A.top_ethnicity_per_body_style(units, persons)) == {("PICKUP", "A", 1, 1): 1, ("PICKUP", "B", 1, 1): 1}
    assert rows_of(V.top_ethnicity_all_body_styles(units, persons)) == {
        ("PICKUP", "A", 1, 1): 1,
        ("PICKUP", "B", 1, 1): 1,
        (None, None, 1, 1): 1,
    }


def test_placeholder_make_only_where_excluded(spark):
    persons = table(spark, "persons", [dict(CRASH_ID=1, **KILLED_DRIVER)])
    units = table(
        spark,
        "units",
        [dict(CRASH_ID=1, VEH_MAKE_ID="NA", TOT_INJRY_CNT=5, DEATH_CNT=5)] * 3
        + [dict(CRASH_ID=1, VEH_MAKE_ID="X", TOT_INJRY_CNT=1, DEATH_CNT=0)],
    )
    assert [r.VEH_MAKE_ID for r in A.top_makes_fatal_no_airbag(persons, units).collect()] == ["X"]
    assert V.top_makes_casualties(units).first().VEH_MAKE_ID == "NA"


def test_plate_states_drop_only_integers(spark):
    units = table(spark, "units", [dict(VEH_LIC_STATE_ID=s) for s in ("TX", "98", "1.5", None, " 99 ", " TX")])
    kept = {r.VEH_LIC_STATE_ID for r in A.top_plate_states(units).collect()}
    assert kept == {"TX", "1.5", None, " TX"}


def test_null_state_takes_a_place_but_never_matches(spark):
    # 26 plate-state groups; NULL is the commonest, so 24 real states remain.
    states = [None] * 5 + [f"S{i:02d}" for i in range(25)]
    units = table(
        spark, "units", [dict(CRASH_ID=i, VEH_LIC_STATE_ID=s, VEH_COLOR_ID="BLK", VEH_MAKE_ID=f"M{i:02d}") for i, s in enumerate(states)]
    )
    top = A.top_plate_states(units)
    assert top.count() == 25
    charges = table(spark, "charges", [dict(CRASH_ID=i, CHARGE="SPEEDING") for i in range(len(states))])
    persons = table(spark, "persons", [dict(CRASH_ID=i, DRVR_LIC_TYPE_ID="DRIVER LICENSE") for i in range(len(states))])
    makes = A.top_speeding_makes(charges, persons, units, k=100)
    assert makes.count() == 24


def test_null_casualty_count_discards_the_row(spark):
    units = table(
        spark,
        "units",
        [dict(VEH_MAKE_ID="X", TOT_INJRY_CNT=None, DEATH_CNT=3), dict(VEH_MAKE_ID="X", TOT_INJRY_CNT=1, DEATH_CNT=1),
         dict(VEH_MAKE_ID="Y", TOT_INJRY_CNT=None, DEATH_CNT=1)],
    )
    assert rows_of(V.top_makes_casualties(units)) == {("X", 2): 1, ("Y", None): 1}


def test_orphans_of_empty_and_keyless_children(spark):
    from crashlens.plans.quality import orphan_child_rows
    from crashlens.sources.tables import CrashTables

    frames = {
        "units": table(spark, "units", [dict(CRASH_ID=1, UNIT_NBR=1)]),
        "persons": table(spark, "persons", [dict(CRASH_ID=1, UNIT_NBR=1), dict(CRASH_ID=1, UNIT_NBR=None), dict(CRASH_ID=2, UNIT_NBR=1)]),
        "charges": table(spark, "charges", []),
        "damages": table(spark, "damages", [dict(CRASH_ID=1), dict(CRASH_ID=3)]),
        "endorsements": table(spark, "endorsements", [dict(CRASH_ID=1, UNIT_NBR=1)] * 2),
        "restrictions": table(spark, "restrictions", []),
    }
    got = rows_of(orphan_child_rows(CrashTables.from_frames(spark, frames)))
    assert got == {
        ("persons", 3, 2): 1,
        ("charges", 0, 0): 1,
        ("endorsements", 2, 0): 1,
        ("restrictions", 0, 0): 1,
        ("damages", 2, 1): 1,
    }
