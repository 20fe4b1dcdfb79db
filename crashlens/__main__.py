"""Run the whole crash batch from the command line.

    python -m crashlens DATA_FOLDER --output OUT [--format parquet] [--ignore-codes NA,UNKNOWN,...]

DATA_FOLDER holds ``archives.parquet`` (a listing of delivered zip files, as
Spark's binaryFile source reads it); with ``--zip-folder``, the zip files
themselves; with ``--tables parquet`` or ``--tables csv``, the six crash tables
already unpacked, as ``<table>.parquet`` or ``<table>.csv``.  Archives are
unpacked first.  The ten analyses run, and every result and the combined report
are written under OUT; the report is printed.
"""

from __future__ import annotations

import argparse
import logging

from pyspark.sql import SparkSession

from crashlens import jobs
from crashlens.schema import IGNORE_CODES
from crashlens.session import configure
from crashlens.sources import archives as AR
from crashlens.sources.sinks import OUTPUT_FORMATS
from crashlens.sources.tables import load_tables
from crashlens.storage import OUTPUT_DIR_CONF, result_path


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="crashlens", description="Run the crash analyses over delivered archives.")
    parser.add_argument("data", help="folder with archives.parquet, or of zip files with --zip-folder")
    parser.add_argument("--output", required=True, help="folder for results (shared storage on a cluster)")
    parser.add_argument("--format", default="parquet", choices=OUTPUT_FORMATS)
    parser.add_argument("--ignore-codes", default=",".join(IGNORE_CODES), help="comma-separated placeholder codes")
    source = parser.add_mutually_exclusive_group()
    source.add_argument("--zip-folder", action="store_true", help="read zip files from DATA with binaryFile")
    source.add_argument("--tables", choices=("parquet", "csv"), help="read the six unpacked tables from DATA")
    parser.add_argument("--shuffle-partitions", type=int, default=2000)
    args = parser.parse_args(argv)

    logging.basicConfig(level=logging.INFO)
    builder = SparkSession.builder.appName("crashlens").config(OUTPUT_DIR_CONF, args.output)
    spark = configure(builder, args.shuffle_partitions).getOrCreate()
    codes = [c for c in args.ignore_codes.split(",") if c]
    if args.tables:
        tables = load_tables(spark, args.data, fmt=args.tables, keep_others=True)
        report = jobs.run_analyses(spark, tables, result_path(spark, "crash_analysis_run"), codes, args.format)
    elif args.zip_folder:
        report = jobs.run_archives(spark, AR.read_archives(spark, args.data, fmt="binaryFile"), codes, args.format)
    else:
        report = jobs.crash_analysis_run(spark, args.data, codes, args.format)
    # Ten analyses with bounded answers: the report is small.
    report.orderBy("analysis", "label", "detail").show(report.count(), truncate=False)
    spark.stop()


if __name__ == "__main__":
    main()
