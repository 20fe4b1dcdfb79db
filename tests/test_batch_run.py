"""The whole batch: results and report written, failures isolated, and
archives read straight from zip files with Spark's binaryFile source."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F
from support import data_dir, duck, rows_of, sql_rows

from crashlens import jobs
from crashlens.plans.report import ANALYSIS_REPORT_SQL, REPORT_SCHEMA
from crashlens.sources import archives as AR
from crashlens.sources.sinks import read_result
from crashlens.sources.tables import load_tables


def test_report_and_results_are_written(spark, scratch):
    out = os.path.join(scratch, "batch-ok")
    report = jobs.run_analyses(spark, load_tables(spark, data_dir("sf0.01")), out)
    _, expected = sql_rows(duck(data_dir("sf0.01")), ANALYSIS_REPORT_SQL)
    assert rows_of(report) == expected
    assert rows_of(read_result(spark, f"{out}/report", REPORT_SCHEMA)) == expected
    written3 = spark.read.parquet(f"{out}/analysis3").select(F.col("VEH_MAKE_ID"), F.col("count"))
    in_report = report.where("analysis = 3").select("label", "value")
    assert rows_of(written3) == rows_of(in_report)


def test_a_failing_analysis_does_not_stop_the_others(spark, scratch):
    tables = load_tables(spark, data_dir("sf0.01"))
    # A charges table whose text fails when read, made up for the test.
    broken = F.raise_error(F.lit("unreadable charge text")).cast("string")
    tables._frames["charges"] = tables.charges.withColumn("CHARGE", broken)
    report = jobs.run_analyses(spark, tables, os.path.join(scratch, "batch-failing"))
    assert {r.analysis for r in report.select("analysis").distinct().collect()} == {1, 2, 3, 5, 6, 7, 8, 9}


def test_report_in_other_formats(spark, scratch):
    out = os.path.join(scratch, "batch-csv")
    report = jobs.run_analyses(spark, load_tables(spark, data_dir("sf0.01")), out, fmt="csv")
    assert rows_of(read_result(spark, f"{out}/report", REPORT_SCHEMA, "csv")) == rows_of(report)


def test_archives_from_a_folder_of_zip_files(spark, scratch):
    folder = os.path.join(scratch, "landing")
    os.makedirs(folder)
    for row in pq.read_table(f"{data_dir('sf0.01')}/archives.parquet").to_pylist():
        with open(os.path.join(folder, os.path.basename(row["path"])), "wb") as f:
            f.write(row["content"])
    listing = AR.read_archives(spark, folder, fmt="binaryFile")
    from_files = AR.typed_table(AR.unpack_archives(listing, ["units"]), "units").drop("source_path")
    from_table = AR.typed_table(
        AR.unpack_archives(AR.read_archives(spark, f"{data_dir('sf0.01')}/archives.parquet"), ["units"]), "units"
    ).drop("source_path")
    assert rows_of(from_files) == rows_of(from_table)


def test_staging_folders_are_dropped_and_nothing_else_is(spark, scratch):
    import glob

    import pytest

    from crashlens.storage import remove_run_folder

    runs = os.path.join(spark.conf.get("spark.checkpoint.dir").removeprefix("file:"), "crashlens-runs")
    staged_before = set(glob.glob(os.path.join(runs, "*", "part=*")))
    report = jobs.archive_load_report(spark, data_dir("sf0.001"))
    assert report.count() > 0
    assert set(glob.glob(os.path.join(runs, "*", "part=*"))) == staged_before
    with pytest.raises(ValueError):
        remove_run_folder(spark, scratch)
    assert os.path.isdir(scratch)


def test_returned_results_survive_a_second_run(spark):
    """A job run twice: the first result still reads, and equals the second."""
    for job in (
        jobs.archive_units_load,
        jobs.archive_load_report,
        jobs.crash_delivery_merge,
        jobs.csv_round_trip,
        jobs.result_write_overwrite,
        jobs.top_speeding_makes,
        jobs.crash_analysis_run,
    ):
        first = job(spark, data_dir("sf0.001"))
        second = job(spark, data_dir("sf0.001"))
        assert rows_of(first) == rows_of(second), job.__name__


def test_two_merges_keep_both_corrections(spark):
    archives = jobs.AR.read_archives(spark, f"{data_dir('sf0.001')}/archives.parquet")
    units = jobs.load_tables(spark, data_dir("sf0.001")).units
    early, late = (archives.where(f"modificationTime {x} timestamp'2026-04-01'") for x in ("<", ">="))
    assert early.count() and late.count()
    both = jobs.merge_deliveries(spark, jobs.merge_deliveries(spark, units, early), late)
    assert rows_of(both) == rows_of(jobs.merge_deliveries(spark, units, archives))


def test_batch_over_unpacked_csv_tables(spark, scratch):
    folder = os.path.join(scratch, "csv-tables")
    tables = jobs.load_tables(spark, data_dir("sf0.001"))
    for name in jobs.TABLE_NAMES:
        jobs.write_result(tables.table(name), f"{folder}/{name}.csv", "csv")
    report = jobs.run_analyses(spark, jobs.load_tables(spark, folder, fmt="csv"), os.path.join(scratch, "csv-run"))
    assert rows_of(report) == rows_of(jobs.analysis_report(spark, data_dir("sf0.001")))
