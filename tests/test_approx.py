"""Approximate summaries stay within their stated error bounds."""

from __future__ import annotations

import pytest
from support import data_dir, duck, sql_rows

from crashlens.plans import approx as X
from crashlens.sources.tables import load_tables


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_crash_estimates_within_five_percent(spark, folder):
    tables, con = load_tables(spark, data_dir(folder)), duck(data_dir(folder))
    for df, sql in (
        (X.approx_distinct_crashes_by_make(tables.units), X.EXACT_DISTINCT_CRASHES_BY_MAKE_SQL),
        (X.approx_crashes_by_licence_state(tables.persons), X.EXACT_CRASHES_BY_LICENCE_STATE_SQL),
    ):
        _, exact = sql_rows(con, sql)
        exact = dict(exact.keys())
        got = {r[0]: r[1] for r in df.collect()}
        assert set(got) == set(exact)
        for key, n in exact.items():
            assert abs(got[key] - n) <= 0.05 * n, key


def test_thousands_of_rare_makes_are_within_five_percent(spark):
    units = spark.range(75_000).selectExpr("id AS CRASH_ID", "concat('M', id % 5000) AS VEH_MAKE_ID")
    assert X.approx_distinct_crashes_by_make(units).where("abs(approx_crashes - 15) > 0.75").count() == 0


def test_top_makes_within_one_percent_of_all_rows(spark):
    tables, con = load_tables(spark, data_dir("sf0.01")), duck(data_dir("sf0.01"))
    _, counts = sql_rows(con, X.EXACT_MAKE_ROWS_SQL)
    counts = dict(counts.keys())
    total = sum(counts.values())
    c10 = sorted(counts.values(), reverse=True)[9]
    got = {r.VEH_MAKE_ID: r.est_rows for r in X.approx_top_makes(tables.units).collect()}
    assert len(got) == 10
    assert all(m in got for m, c in counts.items() if c > c10 + 0.01 * total)
    assert all(counts[m] >= c10 - 0.01 * total and abs(est - counts[m]) <= 0.01 * total for m, est in got.items())
