"""Answers kept up to date by shares, against the analyses over merged tables."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest
from support import data_dir, rows_of

from crashlens import jobs
from crashlens.plans import delivery as D
from crashlens.plans.analyses import make_casualty_totals
from crashlens.plans.report import analysis_report
from crashlens.schema import column_names
from crashlens.sources import archives as AR
from crashlens.sources.sinks import write_and_reread
from crashlens.sources.tables import TABLE_NAMES, CrashTables, load_tables

TABLES_READ = ("units", "persons", "charges", "damages")


def _folder(tmp_path, source: str, archives) -> str:
    """The crash tables of ``source`` beside the given archive listing."""
    for t in TABLE_NAMES:
        os.symlink(f"{source}/{t}.parquet", tmp_path / f"{t}.parquet")
    pq.write_table(archives, tmp_path / "archives.parquet")
    return str(tmp_path)


@pytest.mark.parametrize("name", ["odd"])
def test_history_equals_analyses_of_each_state(spark, tmp_path, name):
    source = data_dir(name)
    listing = pq.read_table(f"{source}/archives.parquet")
    # The last archives to be taken up are not the last to have arrived.
    folder = _folder(tmp_path, source, listing.slice(3))
    jobs.analysis_history(spark, folder)
    pq.write_table(listing, tmp_path / "archives.parquet")
    got = rows_of(jobs.analysis_history(spark, folder))
    assert rows_of(jobs.analysis_history(spark, folder)) == got

    staged = AR.stage_archives(AR.read_archives(spark, f"{source}/archives.parquet"), str(tmp_path / "staged"))
    units = AR.typed_table(staged, "units", with_time=True)
    order = sorted(tuple(r) for r in units.select("modificationTime", "source_path").distinct().collect())
    assert {r[:2] for r in got} == {(None, None), *((p, t) for t, p in order)}
    tables = load_tables(spark, source)
    assert {r[2:]: n for r, n in got.items() if r[0] is None} == dict(rows_of(analysis_report(tables)))
    for last in (len(order) // 2, len(order)):
        time, path = order[last - 1]
        latest = D.latest_delivery(units.where(units.source_path.isin([p for _, p in order[:last]])))
        latest = write_and_reread(latest, str(tmp_path / f"latest{last}"))
        merged = {}
        for t in TABLES_READ:
            table = D.merge_deliveries(tables.table(t), AR.typed_table(staged, t), column_names(t), latest)
            merged[t] = write_and_reread(table, str(tmp_path / f"{t}{last}"))
        expected = rows_of(analysis_report(CrashTables.from_frames(spark, merged)))
        assert {r[2:]: n for r, n in got.items() if r[:2] == (path, time)} == dict(expected)


def test_casualties_take_back_corrected_crashes(spark, tmp_path):
    source = data_dir("odd")
    listing = pq.read_table(f"{source}/archives.parquet").sort_by([("modificationTime", "descending")])
    folder = _folder(tmp_path, source, listing.slice(0, 3))
    jobs.corrected_casualties_stream(spark, folder)
    # Older deliveries arrive late, and in a file of their own.
    pq.write_table(listing.slice(3), tmp_path / "archives-2.parquet")
    got = rows_of(jobs.corrected_casualties_stream(spark, folder))
    assert got == rows_of(make_casualty_totals(jobs.crash_delivery_merge(spark, source)))
    assert rows_of(jobs.corrected_casualties_stream(spark, folder)) == got
