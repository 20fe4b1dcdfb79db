"""The analyses over extracted CSV tables."""

from __future__ import annotations

from pyspark.sql import functions as F
from support import data_dir, duck, rows_of, sql_rows

from crashlens import jobs
from crashlens.plans.report import ANALYSIS_REPORT_SQL
from crashlens.schema import ARCHIVE_MEMBERS
from crashlens.sources.sinks import write_result
from crashlens.sources.tables import load_tables
from crashlens.storage import result_path


def _export(spark, source: str, folder: str, skip: str | None = None) -> None:
    """CSV tables with their columns in reverse and one more, ``NOTE``."""
    tables = load_tables(spark, source)
    for table, path in ARCHIVE_MEMBERS.items():
        if table != skip:
            df = tables.table(table)
            write_result(df.select(F.lit(f"of {table}").alias("NOTE"), *reversed(df.columns)), f"{folder}/{path}", "csv")


def test_report_and_undeclared_columns(spark, tmp_path):
    source = data_dir("sf0.01")
    _export(spark, source, str(tmp_path))
    report = jobs.csv_tables_analysis_run(spark, str(tmp_path))
    assert rows_of(report) == sql_rows(duck(source), ANALYSIS_REPORT_SQL)[1]

    def written(number: int):
        return spark.read.parquet(f"{result_path(spark, 'csv_tables_analysis_run')}/analysis{number}")

    notes = {2: ["NOTE"], 4: ["charges_NOTE", "persons_NOTE"], 9: ["damages_NOTE", "units_NOTE"]}
    for number, names in notes.items():
        df = written(number)
        assert [c for c in df.columns if "NOTE" in c] == names
        tables = ["units"] if number == 2 else [n.removesuffix("_NOTE") for n in names]
        assert set(df.select(names).distinct().collect()) == {tuple(f"of {t}" for t in tables)}


def test_missing_table_stops_only_its_analyses(spark, tmp_path):
    _export(spark, data_dir("sf0.001"), str(tmp_path), skip="damages")
    report = jobs.csv_tables_analysis_run(spark, str(tmp_path))
    assert {r.analysis for r in report.collect()} == set(range(1, 11)) - {9}
