"""Reading and writing tables: CSV by header, round trips, overwrites."""

from __future__ import annotations

import os

from support import data_dir, rows_of

from crashlens.sources.sinks import OUTPUT_FORMATS, read_result, write_result
from crashlens.sources.tables import load_tables, read_table


def test_csv_binds_by_header_and_keeps_text(spark, scratch):
    folder = os.path.join(scratch, "csv-in")
    os.makedirs(folder)
    # Made-up rows: columns out of order, an extra column, NA in a count.
    with open(os.path.join(folder, "persons.csv"), "w", encoding="utf-8") as f:
        f.write('DRVR_ZIP,EXTRA,CRASH_ID,PRSN_AGE,DRVR_LIC_STATE_ID\n')
        f.write('01234,x,1,NA," TX"\n')
        f.write('"75001, suite ""B""",y,2,41,\n')
    persons = read_table(spark, os.path.join(folder, "persons.csv"), "persons", fmt="csv")
    got = {(r.CRASH_ID, r.DRVR_ZIP, r.PRSN_AGE, r.DRVR_LIC_STATE_ID, r.UNIT_NBR) for r in persons.collect()}
    assert got == {(1, "01234", None, " TX", None), (2, '75001, suite "B"', 41, None, None)}


def test_csv_round_trip_keeps_every_row(spark, scratch):
    units = load_tables(spark, data_dir("odd")).units
    path = os.path.join(scratch, "units-csv")
    write_result(units, path, "csv")
    back = read_table(spark, path, "units", fmt="csv")
    assert back.dtypes == units.dtypes
    assert rows_of(back) == rows_of(units)


def test_second_write_replaces_the_first(spark, scratch):
    first = spark.createDataFrame([("A", 1), ("B", 2)], "VEH_MAKE_ID string, count long")
    second = spark.createDataFrame([("C", 3)], "VEH_MAKE_ID string, count long")
    for fmt in OUTPUT_FORMATS:
        path = os.path.join(scratch, f"overwrite-{fmt}")
        write_result(first, path, fmt)
        write_result(second, path, fmt)
        back = read_result(spark, path, second.schema, fmt)
        assert back.dtypes == second.dtypes
        assert rows_of(back) == rows_of(second), fmt


def test_tables_stored_with_other_types_are_converted_by_name(spark, scratch):
    path = os.path.join(scratch, "units-as-text")
    units = load_tables(spark, data_dir("odd")).units
    as_text = units.select([units[c].cast("string").alias(c) for c in reversed(units.columns)])
    as_text.write.parquet(path)
    back = read_table(spark, path, "units", infer=True)
    assert back.dtypes == units.dtypes
    assert rows_of(back) == rows_of(units)
