"""Results do not depend on row order or partitioning, and the wide detail
results can be written as Parquet (no clashing column names)."""

from __future__ import annotations

import os

from pyspark.sql import functions as F
from support import data_dir, rows_of

from crashlens.plans import analyses as A
from crashlens.plans import report as R
from crashlens.plans import variants as V
from crashlens.sources.tables import TABLE_NAMES, CrashTables, load_tables


def _reshuffled(spark, tables: CrashTables) -> CrashTables:
    frames = {}
    for i, name in enumerate(TABLE_NAMES):
        df = tables.table(name)
        frames[name] = df.repartition(3 + i, F.rand(i)).orderBy(F.rand(100 + i))
    return CrashTables.from_frames(spark, frames)


def test_report_ignores_row_order_and_partitioning(spark):
    tables = load_tables(spark, data_dir("odd"))
    shuffled = _reshuffled(spark, tables)
    assert rows_of(R.analysis_report(shuffled)) == rows_of(R.analysis_report(tables))
    for build in (
        lambda t: V.top_makes_casualties(t.units),
        lambda t: V.top_ethnicity_all_body_styles(t.units, t.persons),
        lambda t: A.insured_severe_no_property_damage(t.damages, t.units),
    ):
        assert rows_of(build(shuffled)) == rows_of(build(tables))


def test_detail_results_write_as_parquet(spark, scratch):
    t = load_tables(spark, data_dir("sf0.001"))
    for name, df in (
        ("licensed", A.licensed_hit_and_run(t.units, t.charges, t.persons)),
        ("detail", V.hit_and_run_detail(t.units, t.charges, t.persons)),
        ("unknown", V.fatal_unknown_make_rows(t.persons, t.units)),
    ):
        assert len(set(df.columns)) == len(df.columns)
        path = os.path.join(scratch, f"detail-{name}")
        df.write.parquet(path)
        assert spark.read.parquet(path).count() == df.count()
