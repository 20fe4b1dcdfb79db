"""Per-crash tables equal their SQL, also over repeated and missing values."""

from __future__ import annotations

import pytest
from support import assert_matches_sql, data_dir, duck

from crashlens import jobs
from crashlens.plans import crashes as C
from crashlens.plans import quality as Q


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (jobs.crash_size_profile, C.CRASH_SIZE_PROFILE_SQL),
        (jobs.unit_licence_mismatch, C.UNIT_LICENCE_MISMATCH_SQL),
        (jobs.crash_summary, C.CRASH_SUMMARY_SQL),
        (jobs.conflicting_records, Q.CONFLICTING_RECORDS_SQL),
    ],
)
def test_per_crash_tables(spark, folder, job, sql):
    assert_matches_sql(job(spark, data_dir(folder)), duck(data_dir(folder)), sql)
