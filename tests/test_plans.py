"""Physical plans of the analyses: no Python on the row path, no cartesian
products, filters and column pruning pushed into the Parquet scans, and no
job started while a plan is only being built."""

from __future__ import annotations

import pytest
from support import data_dir

from crashlens.plans import analyses as A
from crashlens.plans import report as R
from crashlens.plans import variants as V
from crashlens.sources.tables import load_tables

PLANS = {
    "male_fatality_crashes": lambda t: A.male_fatality_crashes(t.persons),
    "top_makes_fatal_no_airbag": lambda t: A.top_makes_fatal_no_airbag(t.persons, t.units),
    "licensed_hit_and_run": lambda t: A.licensed_hit_and_run(t.units, t.charges, t.persons),
    "top_ethnicity_per_body_style": lambda t: A.top_ethnicity_per_body_style(t.units, t.persons),
    "insured_severe_no_property_damage": lambda t: A.insured_severe_no_property_damage(t.damages, t.units),
    "top_speeding_makes": lambda t: A.top_speeding_makes(t.charges, t.persons, t.units),
    "hit_and_run_detail": lambda t: V.hit_and_run_detail(t.units, t.charges, t.persons),
    "analysis_report": lambda t: R.analysis_report(t),
}


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(PLANS))
def test_no_python_and_no_cartesian(spark, name):
    plan = _plan(PLANS[name](load_tables(spark, data_dir("sf0.001"))))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, bad


def test_filters_and_columns_reach_the_scan(spark):
    df = A.top_state_non_female(load_tables(spark, data_dir("sf0.001")).persons)
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(PRSN_GNDR_ID), Not(EqualTo(PRSN_GNDR_ID,FEMALE))]" in plan
    assert "ReadSchema: struct<PRSN_GNDR_ID:string,DRVR_LIC_STATE_ID:string>" in plan


def test_only_bounded_sides_are_broadcast(spark):
    t = load_tables(spark, data_dir("sf0.001"))
    plan = A.top_speeding_makes(t.charges, t.persons, t.units)._jdf.queryExecution().optimizedPlan().toString()
    # The two broadcast hints sit on top-k lists (a Limit under each hint).
    assert plan.count("broadcast") == 2


def test_building_a_plan_runs_no_job(spark):
    tracker = spark.sparkContext.statusTracker()
    t = load_tables(spark, data_dir("sf0.001"))
    for name in ("units", "persons", "charges", "damages"):
        t.table(name)  # binding a Parquet table reads its footer schema
    spark.sparkContext.setJobGroup("plan-only", "building plans")
    for build in PLANS.values():
        build(t)
    assert tracker.getJobIdsForGroup("plan-only") == []
    spark.sparkContext.setJobGroup("other", "after plans")


def test_top_per_group_limits_before_the_shuffle(spark):
    t = load_tables(spark, data_dir("sf0.001"))
    plan = A.top_ethnicity_per_body_style(t.units, t.persons)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan and "Partial" in plan
