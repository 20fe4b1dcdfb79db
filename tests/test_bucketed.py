"""Crash tables bucketed by crash number give the same answers with no
shuffle on the crash key."""

from __future__ import annotations

import os

from support import assert_matches_sql, data_dir, duck

from crashlens.plans import analyses as A
from crashlens.plans import variants as V
from crashlens.sources.bucketed import load_bucketed, save_bucketed
from crashlens.sources.tables import load_tables


def test_bucketed_tables_answer_without_crash_shuffles(spark, scratch):
    save_bucketed(load_tables(spark, data_dir("sf0.01")), os.path.join(scratch, "bucketed"), "crash_test", buckets=8)
    t = load_bucketed(spark, "crash_test")
    con = duck(data_dir("sf0.01"))
    counts = V.fatal_no_airbag_make_counts(t.persons, t.units)
    assert_matches_sql(counts, con, A.FATAL_NO_AIRBAG_MAKE_COUNTS_SQL)
    assert_matches_sql(V.strict_hit_and_run_count(t.charges, t.persons, t.units), con, V.STRICT_HIT_AND_RUN_COUNT_SQL)
    plan = counts._jdf.queryExecution().executedPlan().toString()
    crash_shuffles = [ln for ln in plan.splitlines() if "Exchange hashpartitioning(CRASH_ID" in ln]
    assert crash_shuffles == []
