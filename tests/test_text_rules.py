"""Text rules against plain Python versions, on generated and odd strings."""

from __future__ import annotations

import os
import random
import re

from support import rows_of, table

from crashlens.functions.predicates import is_integer_text
from crashlens.sources.sinks import write_result
from crashlens.sources.tables import read_table

# ASCII whitespace only, as the JVM pattern's \s.
_INTEGER = re.compile(r"[ \t\n\x0b\f\r]*[+-]?[0-9]+[ \t\n\x0b\f\r]*")


def test_integer_text_matches_a_python_pattern(spark):
    rnd = random.Random(5)
    alphabet = ["1", "2", "0", "9", " ", "+", "-", ".", "e", "T", "X", "\t", " ", "١"]
    values = ["".join(rnd.choice(alphabet) for _ in range(rnd.randint(0, 6))) for _ in range(400)]
    values += ["98", " 99 ", "+5", "-0", "1.5", "", "TX", " TX", "99999999999", "1e3", None]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = {(r.v, r.ok) for r in df.select("v", is_integer_text("v").alias("ok")).collect()}
    expected = {(v, v is not None and _INTEGER.fullmatch(v) is not None) for v in values}
    assert got == expected


def test_csv_round_trip_keeps_awkward_text(spark, scratch):
    # Made-up unit rows with line breaks, quotes, commas, edge spaces and
    # non-ASCII letters in text columns.
    rows = [
        dict(CRASH_ID=1, UNIT_NBR=1, VEH_MAKE_ID='SAY "HI", THEN\nLEAVE', VIN="  padded  ", VEH_MOD_ID="Ñandú"),
        dict(CRASH_ID=2, UNIT_NBR=None, VEH_MAKE_ID="line\r\nbreak", VIN="00123", TOT_INJRY_CNT=3),
        dict(CRASH_ID=3, VEH_MAKE_ID=",", VIN='"', DEATH_CNT=0),
    ]
    units = table(spark, "units", rows)
    path = os.path.join(scratch, "awkward-csv")
    write_result(units, path, "csv")
    back = read_table(spark, path, "units", fmt="csv")
    assert back.dtypes == units.dtypes
    assert rows_of(back) == rows_of(units)
