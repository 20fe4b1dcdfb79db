"""CSV files read in many small blocks against the same files read by one task each."""

from __future__ import annotations

import csv
import random

import pytest
from support import rows_of

from crashlens.sources import csv_records as CR
from crashlens.sources.tables import read_csv_text


@pytest.fixture()
def small_blocks(spark):
    name = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(name)
    spark.conf.set(name, "300b")
    yield
    spark.conf.set(name, before)


def _one_task(spark, path: str):
    options = {"header": True, "escape": '"', "multiLine": True, "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
    return spark.read.options(**options).csv(path)


def _write(path, rows, end: str = "\n") -> None:
    with open(path, "w", encoding="utf-8", newline="") as f:
        csv.writer(f, lineterminator=end).writerows(rows)


@pytest.mark.parametrize("end", ["\n", "\r\n"])
def test_line_breaks_in_fields_survive_many_blocks(spark, tmp_path, small_blocks, end):
    rng = random.Random(8)
    # Made-up fields of quotes, commas and line breaks; some are longer than a block.
    bits = ["a", "b c", '"', '""', ",", "\n", "\n\n", " ", "é", "x" * 40, '",', ',"', '"\n', '\n"', "\n,"]

    def field() -> str:
        return "".join(rng.choices(bits, k=rng.choice([0, 1, 2, 3, 8, 90 if rng.random() < 0.05 else 1])))

    for name in ("one", "two"):
        rows = [[i, field(), field(), rng.choice(["", "z"])] for i in range(400)]
        _write(tmp_path / f"{name}.csv", [["id", "first, of two", 'the "second"', "last"], *rows], end)
    got, expected = read_csv_text(spark, str(tmp_path)), _one_task(spark, str(tmp_path))
    assert got.columns == expected.columns
    assert rows_of(got) == rows_of(expected)
    assert sum(rows_of(got).values()) == 800
    lines = spark.read.text(str(tmp_path))
    assert lines.rdd.getNumPartitions() > 20


def test_loose_quotes_and_odd_lines(spark, tmp_path, small_blocks):
    # Made-up lines that no careful writer would produce.
    lines = ["id,a,b", '1,5" pipe,x', "", '2,"said "no" twice",y', '3,"two', 'lines",z', '4, "not quoted,w', "5,short", '6,"a"b,c', '7,"","x,""y"', "  ", '8,"q""",""']
    (tmp_path / "odd.csv").write_text("\n".join([lines[0], *(lines[1:] * 30)]) + "\n", encoding="utf-8")
    assert rows_of(read_csv_text(spark, str(tmp_path / "odd.csv"))) == rows_of(_one_task(spark, str(tmp_path / "odd.csv")))


def test_header_alone_and_a_field_never_closed(spark, tmp_path, small_blocks):
    (tmp_path / "head.csv").write_text("a,b\n", encoding="utf-8")
    assert read_csv_text(spark, str(tmp_path / "head.csv")).count() == 0
    (tmp_path / "open.csv").write_text('a,b\n1,x\n2,"' + "long\n" * 300, encoding="utf-8")
    got = read_csv_text(spark, str(tmp_path / "open.csv")).collect()
    assert sorted((r.a, r.b[:5]) for r in got) == [("1", "x"), ("2", "long\n")]


def test_only_blocks_that_cut_a_record_are_read_again(spark, tmp_path, small_blocks):
    path = str(tmp_path / "long.csv")
    # Made-up rows; one field has line breaks and is longer than two blocks.
    rows = [[i, "a, b"] for i in range(400)]
    rows[200][1] = "x\n" * 400
    _write(path, [["id", "text"], *rows])
    lines = CR._lines(spark, path)
    cut = {r.block: r.inside for r in CR._cut_blocks(lines).collect()}
    assert 3 <= len(cut) <= 5 < lines.select("block").distinct().count()
    assert not cut[min(cut)] and all(cut[b] for b in cut if b > min(cut))
    assert rows_of(read_csv_text(spark, path)) == rows_of(_one_task(spark, path))
