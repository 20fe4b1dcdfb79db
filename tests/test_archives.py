"""Unpacking delivered archives: hand-built zips with every kind of dirt, and a
brute-force reader over the test archives.  All archive contents are made up
for the tests."""

from __future__ import annotations

import csv
import datetime as dt
import io
import zipfile
from collections import Counter

import pyarrow.parquet as pq
import pytest
from support import data_dir, rows_of, table

from crashlens.plans.delivery import daily_delivery_counts, merge_unit_deliveries
from crashlens.schema import ARCHIVE_MEMBERS, ARCHIVES, TABLE_SCHEMAS
from crashlens.sources import archives as AR
from crashlens.sources.tables import TABLE_NAMES

UNITS_CSV = (
    'VEH_MAKE_ID,CRASH_ID,UNIT_NBR,EXTRA_COL,TOT_INJRY_CNT,VEH_BODY_STYL_ID\r\n'
    '"KESTREL",101,1,x,2,"CAR, 4-DOOR"\r\n'
    '"SAY ""HI""",102,NA,y,,MOTORCYCLE\r\n'
    'VEH_MAKE_ID,CRASH_ID,UNIT_NBR,EXTRA_COL,TOT_INJRY_CNT,VEH_BODY_STYL_ID\r\n'
    '103,1\r\n'
    '"  padded ",104,99999999999,z,+3,"multi\nline"\r\n'
    'X,not-a-number,1,z,1,Y\r\n'
)
PERSONS_CSV = "CRASH_ID,UNIT_NBR,DRVR_ZIP\n101,1,01234\n102,1,\n"


def _zip(members: dict[str, str]) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        for name, text in members.items():
            zf.writestr(name, text.encode("utf-8"))
    return buf.getvalue()


def _archives(spark):
    t = dt.datetime(2026, 3, 1, 23, 30, tzinfo=dt.timezone.utc)
    rows = [
        ("a/extract_1.zip", t, 0, _zip({"Data/Units_use.csv": UNITS_CSV, "Data/Primary_Person_use.csv": PERSONS_CSV, "Data/readme.txt": "notes"})),
        ("a/extract_2.zip", t + dt.timedelta(hours=1), 0, b"this is not a zip file"),
        ("a/extract_3.zip", t + dt.timedelta(days=1), 0, _zip({"Data/Units_use.csv": "CRASH_ID,UNIT_NBR\n101,7\n"})),
    ]
    return spark.createDataFrame([(p, m, len(c), c) for p, m, _, c in rows], ARCHIVES)


def test_units_member_typed_by_header_name(spark):
    staged = AR.unpack_archives(_archives(spark))
    units = AR.typed_table(staged, "units")
    assert units.columns == ["source_path", *TABLE_SCHEMAS["units"].fieldNames()]
    got = {(r.source_path, r.CRASH_ID, r.UNIT_NBR, r.VEH_MAKE_ID, r.TOT_INJRY_CNT, r.VEH_BODY_STYL_ID, r.VIN) for r in units.collect()}
    assert got == {
        ("a/extract_1.zip", 101, 1, "KESTREL", 2, "CAR, 4-DOOR", None),
        ("a/extract_1.zip", 102, None, 'SAY "HI"', None, "MOTORCYCLE", None),
        ("a/extract_1.zip", 104, None, "  padded ", 3, "multi\nline", None),
        ("a/extract_3.zip", 101, 7, None, None, None, None),
    }


def test_rejected_records_keep_their_text_and_line(spark):
    staged = AR.unpack_archives(_archives(spark))
    got = {tuple(r) for r in AR.rejected_records(staged).collect()}
    assert got == {
        ("a/extract_1.zip", "Data/Units_use.csv", 4, "VEH_MAKE_ID,CRASH_ID,UNIT_NBR,EXTRA_COL,TOT_INJRY_CNT,VEH_BODY_STYL_ID"),
        ("a/extract_1.zip", "Data/Units_use.csv", 5, "103,1"),
        ("a/extract_1.zip", "Data/Units_use.csv", 8, "X,not-a-number,1,z,1,Y"),
    }


def test_persons_keep_leading_zeros(spark):
    persons = AR.typed_table(AR.unpack_archives(_archives(spark), ["persons"]), "persons")
    assert {(r.CRASH_ID, r.DRVR_ZIP) for r in persons.collect()} == {(101, "01234"), (102, None)}


def test_load_report_covers_absent_members_and_unreadable_archives(spark):
    report = {tuple(r) for r in AR.load_report(AR.unpack_archives(_archives(spark))).collect()}
    expected = set()
    for path, counts in (
        ("a/extract_1.zip", {"units": (3, 3), "persons": (2, 0)}),
        ("a/extract_3.zip", {"units": (1, 0)}),
    ):
        for table, member in ARCHIVE_MEMBERS.items():
            expected.add((path, member, True, *counts.get(table, (0, 0))))
    expected.add(("a/extract_2.zip", None, False, None, None))
    assert report == expected


def test_daily_counts_use_utc_arrival_date(spark):
    counts = daily_delivery_counts(AR.unpack_archives(_archives(spark), ["units"]))
    assert {tuple(r) for r in counts.collect()} == {
        (dt.date(2026, 3, 1), 1, 0, 3),
        (dt.date(2026, 3, 2), 2, 1, 1),
    }


def test_latest_delivery_replaces_a_crash(spark, scratch):
    staged = AR.unpack_archives(_archives(spark), ["units"])
    records = AR.typed_table(staged, "units", with_time=True)
    units = table(spark, "units", [dict(CRASH_ID=101, UNIT_NBR=9)] * 2 + [dict(CRASH_ID=500, UNIT_NBR=1)])
    merged = merge_unit_deliveries(units, records)
    got = Counter((r.CRASH_ID, r.UNIT_NBR) for r in merged.collect())
    assert got == Counter({(500, 1): 1, (101, 7): 1, (102, None): 1, (104, None): 1})
    again = merge_unit_deliveries(merged, records)
    assert rows_of(again) == rows_of(merged)


def _brute_force_tables(folder: str) -> dict[str, Counter]:
    """Read the test archives with nothing but zipfile and csv."""
    out = {t: Counter() for t in TABLE_NAMES}
    for row in pq.read_table(f"{folder}/archives.parquet").to_pylist():
        try:
            zf = zipfile.ZipFile(io.BytesIO(row["content"]))
            names = set(zf.namelist())
        except zipfile.BadZipFile:
            continue
        for table, member in ARCHIVE_MEMBERS.items():
            if member not in names:
                continue
            records = list(csv.reader(io.StringIO(zf.read(member).decode("utf-8"), newline="")))
            header, body = records[0], records[1:]
            schema = TABLE_SCHEMAS[table]
            for rec in body:
                if not rec:
                    continue
                if len(rec) != len(header):
                    continue
                values = dict(zip(header, rec))
                try:
                    int(values["CRASH_ID"])
                except ValueError:
                    continue
                typed = [row["path"]]
                for f in schema.fields:
                    v = values.get(f.name) or None
                    if v is not None and f.dataType.simpleString() in ("int", "bigint"):
                        try:
                            v = int(v)
                        except ValueError:
                            v = None
                    typed.append(v)
                out[table][tuple(typed)] += 1
    return out


def test_typed_tables_match_a_brute_force_reader(spark, scratch):
    folder = data_dir("sf0.01")
    staged = AR.stage_archives(AR.read_archives(spark, f"{folder}/archives.parquet"), f"{scratch}/staged-sf0.01")
    expected = _brute_force_tables(folder)
    for table in TABLE_NAMES:
        got = rows_of(AR.typed_table(staged, table))
        assert got == expected[table], table
        assert sum(got.values()) > 0


@pytest.mark.parametrize("piece_chars", [1, 200])
def test_small_pieces_parse_like_whole_members(spark, piece_chars):
    """Cutting members into small pieces parsed by other tasks gives exactly the
    staged rows of parsing each member in one piece."""
    archives = _archives(spark).unionByName(AR.read_archives(spark, f"{data_dir('odd')}/archives.parquet"))
    assert rows_of(AR.unpack_archives(archives, piece_chars=piece_chars)) == rows_of(AR.unpack_archives(archives))


def _one_archive(spark, members: dict[str, bytes], damage: bytes | None = None):
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_STORED) as zf:
        for name, text in members.items():
            zf.writestr(name, text)
    content = buf.getvalue()
    if damage:
        content = content.replace(damage, b"#" * len(damage), 1)
    time = dt.datetime(2026, 4, 1, tzinfo=dt.timezone.utc)
    return spark.createDataFrame([("b/one.zip", time, len(content), content)], ARCHIVES)


@pytest.mark.parametrize("piece_chars", [1, 1 << 20])
def test_no_record_stops_or_splits_the_load(spark, piece_chars):
    """A very long field, quotes inside plain fields, a bare carriage return and a
    quote never closed (all made up for the test)."""
    long = "x" * 200_000
    text = f'CRASH_ID,DAMAGED_PROPERTY\n1,{long}\n2,5" PIPE\r\n3,"NOTE\n9,B"\n4,A\rB\n5,"C\rD"\n6,E\r\n7,"open\n8,F\n'
    staged = AR.unpack_archives(_one_archive(spark, {"Data/Damages_use.csv": text.encode()}), ["damages"], piece_chars)
    got = {(r.CRASH_ID, r.DAMAGED_PROPERTY) for r in AR.typed_table(staged, "damages").collect()}
    assert got == {(1, long), (2, '5" PIPE'), (3, "NOTE\n9,B"), (4, "A\rB"), (5, "C\rD"), (6, "E"), (7, "open\n8,F")}
    assert sorted(r.line_number for r in AR.member_records(staged, "damages").collect()) == [2, 3, 4, 6, 7, 8, 9]


def test_a_corrupt_member_leaves_the_others(spark):
    """The charges member is damaged on purpose."""
    members = {"Data/Units_use.csv": b"CRASH_ID,UNIT_NBR\n1,1\n2,1\n", "Data/Charges_use.csv": b"CRASH_ID,CHARGE\n1,SPEEDING\n"}
    archives = _one_archive(spark, members, damage=b"SPEEDING")
    for tables in (["units"], ["units", "charges"]):
        staged = AR.unpack_archives(archives, tables)
        assert {r.CRASH_ID for r in AR.typed_table(staged, "units").collect()} == {1, 2}
    assert AR.typed_table(staged, "charges").count() == 0
    assert [(r.path, r.member) for r in AR.unreadable_archives(staged).collect()] == [("b/one.zip", "Data/Charges_use.csv")]
    assert {(r.member, r.readable, r.records) for r in AR.load_report(staged).collect()} == {
        ("Data/Units_use.csv", True, 2), ("Data/Charges_use.csv", True, 0)
    }


def test_member_edge_cases(spark):
    """Header-only and empty members, a byte-order mark, bytes that are not
    UTF-8 and a CRLF inside a quoted field (all made up for the test)."""
    t = dt.datetime(2026, 4, 1, tzinfo=dt.timezone.utc)
    bom_units = "\ufeffCRASH_ID,UNIT_NBR,VEH_MAKE_ID\r\n7,1,\"A\r\nB\"\r\n8,2,OK\r\n"
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        zf.writestr("Data/Units_use.csv", bom_units.encode("utf-8"))
        zf.writestr("Data/Charges_use.csv", b"CRASH_ID,UNIT_NBR,PRSN_NBR,CHARGE,CITATION_NBR\n")
        zf.writestr("Data/Damages_use.csv", b"")
        zf.writestr("Data/Endorse_use.csv", b"CRASH_ID,UNIT_NBR,DRVR_LIC_ENDORS_ID\n9,1,\xff\xfeX\n")
    content = buf.getvalue()
    archives = spark.createDataFrame([("b/edge.zip", t, len(content), content)], ARCHIVES)
    staged = AR.unpack_archives(archives)
    units = {(r.CRASH_ID, r.UNIT_NBR, r.VEH_MAKE_ID) for r in AR.typed_table(staged, "units").collect()}
    assert units == {(7, 1, "A\r\nB"), (8, 2, "OK")}
    endorsed = [r.DRVR_LIC_ENDORS_ID for r in AR.typed_table(staged, "endorsements").collect()]
    assert endorsed == ["\ufffd\ufffdX"]
    report = {(r.member, r.records, r.rejected) for r in AR.load_report(staged).collect()}
    assert ("Data/Charges_use.csv", 0, 0) in report and ("Data/Damages_use.csv", 0, 0) in report
    lines = {r.line_number for r in AR.member_records(staged, "units").collect()}
    assert lines == {2, 4}


def test_pieces_are_parsed_one_at_a_time(spark, monkeypatch):
    """However many pieces a task has, the parser never holds two of them."""

    def row_counts(members):
        def count(given):
            import pyarrow as pa

            n, nothing = given.num_rows, pa.array([None])
            values = {"path": pa.array(["p"]), "kind": pa.array(["k"]), "line_number": pa.array([n])}
            return pa.table({f.name: values.get(f.name, nothing).cast(f.type) for f in AR._arrow_schema()})

        return count

    monkeypatch.setattr(AR, "_piece_parser", row_counts)
    text = "CRASH_ID\n" + "".join(f"{i}\n" for i in range(200))
    staged = AR.unpack_archives(_one_archive(spark, {"Data/Damages_use.csv": text.encode()}), ["damages"], piece_chars=50).coalesce(1)
    handed = [r.line_number for r in staged.collect()]
    assert len(handed) > 10 and set(handed) == {1}
