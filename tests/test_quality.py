"""Summaries of repeated rows on made-up tables."""

from __future__ import annotations

from support import table

from crashlens.plans.quality import conflicting_records, repeated_row_counts
from crashlens.sources.tables import TABLE_NAMES, CrashTables


def test_rows_are_told_apart_by_a_short_digest(spark):
    texts = [None, "", "null", "NULL", '"', '\\"', "a", "a ", "A", "a"]
    rows = [{"CRASH_ID": 1, "DAMAGED_PROPERTY": x} for x in texts]
    frames = {t: table(spark, t, rows if t == "damages" else []) for t in TABLE_NAMES}
    counts = repeated_row_counts(CrashTables.from_frames(spark, frames))
    assert {tuple(r) for r in counts.collect()} == {(t, 10, 9) if t == "damages" else (t, 0, 0) for t in TABLE_NAMES}
    assert "hashpartitioning(CRASH_ID" not in counts._jdf.queryExecution().executedPlan().toString()


def test_only_repeated_records_are_compared(spark):
    units = table(spark, "units", [{"CRASH_ID": i, "UNIT_NBR": 1, "VIN": x} for i, x in ((1, "A"), (2, "A"), (2, None), (2, None), (3, "B"), (3, "B"))])
    found = conflicting_records(units, table(spark, "persons", []))
    assert {(r.CRASH_ID, r.column_name, r.value, r.rows) for r in found.collect()} == {(2, "VIN", "A", 1), (2, "VIN", None, 2)}
    assert "LeftSemi" in found._jdf.queryExecution().executedPlan().toString()
