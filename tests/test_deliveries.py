"""Delivery queries against a brute-force reader that uses nothing but
zipfile, csv and pyarrow, on the test archives."""

from __future__ import annotations

import csv
import io
import zipfile
from collections import Counter

import duckdb
import pyarrow.parquet as pq
import pytest
from support import data_dir, rows_of, sql_rows

from crashlens import jobs
from crashlens.plans.report import ANALYSIS_REPORT_SQL
from crashlens.schema import ARCHIVE_MEMBERS, TABLE_SCHEMAS
from crashlens.storage import result_path


def _is_int(text: str) -> bool:
    try:
        int(text)
        return True
    except ValueError:
        return False


def _read(folder: str):
    """Per archive: readable flag, and per member its (accepted, rejected rows)."""
    out = []
    for row in pq.read_table(f"{folder}/archives.parquet").to_pylist():
        try:
            zf = zipfile.ZipFile(io.BytesIO(row["content"]))
            names = set(zf.namelist())
        except zipfile.BadZipFile:
            out.append((row, None))
            continue
        members = {}
        for member in ARCHIVE_MEMBERS.values():
            if member not in names:
                members[member] = ([], [])
                continue
            text = zf.read(member).decode("utf-8")
            lines = text.splitlines(keepends=True)
            reader = csv.reader(io.StringIO(text, newline=""))
            header = next(reader)
            accepted, rejected = [], []
            prev = reader.line_num
            for rec in reader:
                start, end = prev + 1, reader.line_num
                prev = end
                if not rec:
                    continue
                values = dict(zip(header, rec))
                if len(rec) == len(header) and _is_int(values.get("CRASH_ID", "")):
                    accepted.append(values)
                else:
                    raw = "".join(lines[start - 1 : end]).rstrip("\r\n")
                    rejected.append((start, raw))
            members[member] = (accepted, rejected)
        out.append((row, members))
    return out


@pytest.fixture(scope="module")
def brute():
    return {f: _read(data_dir(f)) for f in ("sf0.01", "odd")}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_load_report(spark, brute, folder):
    expected = Counter()
    for row, members in brute[folder]:
        if members is None:
            expected[(row["path"], None, False, None, None)] += 1
        else:
            for member, (acc, rej) in members.items():
                expected[(row["path"], member, True, len(acc), len(rej))] += 1
    assert rows_of(jobs.archive_load_report(spark, data_dir(folder))) == expected


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_rejected_records(spark, brute, folder):
    expected = Counter()
    for row, members in brute[folder]:
        for member, (_, rej) in (members or {}).items():
            for start, raw in rej:
                expected[(row["path"], member, start, raw)] += 1
    got = rows_of(jobs.archive_rejected_records(spark, data_dir(folder)))
    assert got == expected and sum(got.values()) > 0


def test_daily_counts(spark, brute):
    expected = Counter()
    per_day: dict = {}
    for row, members in brute["sf0.01"]:
        day = row["modificationTime"].date()
        a, u, r = per_day.get(day, (0, 0, 0))
        units = len(members[ARCHIVE_MEMBERS["units"]][0]) if members else 0
        per_day[day] = (a + 1, u + (members is None), r + units)
    for day, (a, u, r) in per_day.items():
        expected[(day, a, u, r)] += 1
    assert rows_of(jobs.delivery_daily_counts(spark, data_dir("sf0.01"))) == expected


def _typed(values: dict, schema) -> tuple:
    out = []
    for f in schema.fields:
        v = values.get(f.name) or None
        if v is not None and f.dataType.simpleString() in ("int", "bigint"):
            v = int(v) if _is_int(v) and abs(int(v)) < 2**31 else None
        out.append(v)
    return tuple(out)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_delivery_merge(spark, brute, folder):
    schema = TABLE_SCHEMAS["units"]
    latest: dict[int, tuple] = {}
    records = []
    for row, members in brute[folder]:
        if members is None:
            continue
        for values in members[ARCHIVE_MEMBERS["units"]][0]:
            rec = _typed(values, schema)
            version = (row["modificationTime"], row["path"])
            records.append((version, rec))
            latest[rec[0]] = max(latest.get(rec[0], version), version)
    expected = Counter(
        tuple(r[f.name] for f in schema.fields)
        for r in pq.read_table(f"{data_dir(folder)}/units.parquet").to_pylist()
        if r["CRASH_ID"] not in latest
    )
    for version, rec in records:
        if latest[rec[0]] == version:
            expected[rec] += 1
    merged = jobs.crash_delivery_merge(spark, data_dir(folder))
    assert merged.columns == schema.fieldNames()
    assert rows_of(merged) == expected


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_delivery_correction_counts(spark, brute, folder):
    known = {r["CRASH_ID"] for r in pq.read_table(f"{data_dir(folder)}/units.parquet", columns=["CRASH_ID"]).to_pylist()}
    deliveries = []
    for row, members in brute[folder]:
        if members is None:
            continue
        crashes = {int(v["CRASH_ID"]) for v in members[ARCHIVE_MEMBERS["units"]][0]}
        if crashes:
            deliveries.append(((row["modificationTime"], row["path"]), crashes))
    deliveries.sort(key=lambda d: d[0])
    seen = set(known)
    expected = Counter()
    for (mtime, path), crashes in deliveries:
        new = len(crashes - seen)
        # The session time zone is UTC, so Spark returns the arrival time naive.
        expected[(path, mtime.replace(tzinfo=None), len(crashes), new, len(crashes) - new)] += 1
        seen |= crashes
    got = rows_of(jobs.delivery_correction_counts(spark, data_dir(folder)))
    assert got == expected


def _stored(folder: str, table: str) -> list[tuple]:
    names = TABLE_SCHEMAS[table].fieldNames()
    return [tuple(r[n] for n in names) for r in pq.read_table(f"{data_dir(folder)}/{table}.parquet").to_pylist()]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_units_version_history(spark, brute, folder):
    records, versions = [], {}
    for row, members in brute[folder]:
        version = (row["modificationTime"].replace(tzinfo=None), row["path"])
        for values in (members or {}).get(ARCHIVE_MEMBERS["units"], ([], []))[0]:
            rec = _typed(values, TABLE_SCHEMAS["units"])
            records.append((version, rec))
            versions.setdefault(rec[0], set()).add(version)
    expected = Counter()
    for rec in _stored(folder, "units"):
        expected[(*rec, None, None, min(versions[rec[0]])[0] if rec[0] in versions else None)] += 1
    for version, rec in records:
        later = [v for v in versions[rec[0]] if v > version]
        expected[(*rec, version[1], version[0], min(later)[0] if later else None)] += 1
    history = jobs.units_version_history(spark, data_dir(folder))
    assert history.columns == [*TABLE_SCHEMAS["units"].fieldNames(), "source_path", "valid_from", "valid_to"]
    assert rows_of(history) == expected


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_corrected_analysis_run(spark, brute, folder):
    latest: dict[int, tuple] = {}
    for row, members in brute[folder]:
        for values in (members or {}).get(ARCHIVE_MEMBERS["units"], ([], []))[0]:
            version, crash = (row["modificationTime"], row["path"]), int(values["CRASH_ID"])
            latest[crash] = max(latest.get(crash, version), version)
    report = jobs.corrected_analysis_run(spark, data_dir(folder))
    con = duckdb.connect()
    for table, schema in TABLE_SCHEMAS.items():
        expected = Counter(rec for rec in _stored(folder, table) if rec[0] not in latest)
        for row, members in brute[folder]:
            for values in (members or {}).get(ARCHIVE_MEMBERS[table], ([], []))[0]:
                if latest.get(int(values["CRASH_ID"])) == (row["modificationTime"], row["path"]):
                    expected[_typed(values, schema)] += 1
        written = result_path(spark, f"corrected_analysis_run/tables/{table}")
        assert rows_of(spark.read.parquet(written)) == expected
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{written}/*.parquet')")
    assert rows_of(report) == sql_rows(con, ANALYSIS_REPORT_SQL)[1]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_casualty_history(spark, folder):
    versions = jobs.units_version_history(spark, data_dir(folder)).select("VEH_MAKE_ID", "TOT_INJRY_CNT", "DEATH_CNT", "valid_from", "valid_to").collect()
    moments = [None, *sorted({r.valid_from for r in versions if r.valid_from})]
    states: dict = {}
    for i, moment in enumerate(moments):
        for r in versions:
            begun = r.valid_from is None or (moment is not None and r.valid_from <= moment)
            if begun and (r.valid_to is None or (moment is None or r.valid_to > moment)):
                held = states.setdefault(r.VEH_MAKE_ID, {}).setdefault(i, [])
                if r.TOT_INJRY_CNT is not None and r.DEATH_CNT is not None:
                    held.append(r.TOT_INJRY_CNT + r.DEATH_CNT)
    expected = Counter()
    for make, held in states.items():
        totals = [(i in held, sum(held[i]) if held.get(i) else None) for i in range(len(moments))]
        begins = [i for i in range(len(moments)) if i == 0 or totals[i] != totals[i - 1]]
        for i, following in zip(begins, [*begins[1:], None], strict=True):
            if totals[i][0]:
                expected[make, moments[i], None if following is None else moments[following], totals[i][1]] += 1
    got = jobs.make_casualty_history(spark, data_dir(folder))
    assert got.columns == ["VEH_MAKE_ID", "valid_from", "valid_to", "TOT_INJRY_DEATH_CNT_AGG"]
    assert rows_of(got) == expected


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_delivery_changes(spark, brute, folder):
    stored = {t: _stored(folder, t) for t in ("units", "persons")}
    known = {r[0] for r in stored["units"]}
    now = {t: {} for t in stored}
    for t, rows in stored.items():
        for r in rows:
            now[t].setdefault(r[0], []).append(r)
    expected = Counter()
    for row, members in sorted(brute[folder], key=lambda x: (x[0]["modificationTime"], x[0]["path"])):
        records = {t: [_typed(v, TABLE_SCHEMAS[t]) for v in (members or {}).get(ARCHIVE_MEMBERS[t], ([], []))[0]] for t in stored}
        for crash in {r[0] for r in records["units"]}:
            for t, n_keys in (("units", 2), ("persons", 3)):
                names = TABLE_SCHEMAS[t].fieldNames()
                new, old = [r for r in records[t] if r[0] == crash], now[t].get(crash, [])
                for key in {r[:n_keys] for r in new + old} if crash in known else ():
                    for i, column in enumerate(names[n_keys:], n_keys):
                        sides = [sorted({None if r[i] is None else str(r[i]) for r in side if r[:n_keys] == key}, key=lambda x: (x is not None, x or "")) for side in (old, new)]
                        if sides[0] != sides[1]:
                            expected[row["path"], t, *key, *([None] * (3 - n_keys)), column, *map(tuple, sides)] += 1
                now[t][crash] = new
            known.add(crash)
    changes = jobs.delivery_changes(spark, data_dir(folder))
    assert sum(expected.values()) > 0
    assert rows_of(changes) == expected


def test_age_quantiles_by_make(spark, brute, tmp_path):
    """Ranks within 1%, also where the archives arrive in two parts."""
    ages: dict = {}
    for _, members in brute["sf0.01"]:
        units, persons = ([_typed(v, TABLE_SCHEMAS[t]) for v in (members or {}).get(ARCHIVE_MEMBERS[t], ([], []))[0]] for t in ("units", "persons"))
        makes: dict = {}
        for r in units:
            makes.setdefault(r[:2], set()).add(r[TABLE_SCHEMAS["units"].fieldNames().index("VEH_MAKE_ID")])
        for r in persons:
            age = r[TABLE_SCHEMAS["persons"].fieldNames().index("PRSN_AGE")]
            for make in makes.get(r[:2], ()) if age is not None and r[1] is not None else ():
                ages.setdefault(make, []).append(age)
    table = pq.read_table(f"{data_dir('sf0.01')}/archives.parquet")
    half = len(table) // 2
    for rows in (table.slice(half), table):
        pq.write_table(rows, tmp_path / "archives.parquet")
        spark.catalog.refreshByPath(str(tmp_path))
        got = jobs.age_quantiles_by_make(spark, str(tmp_path)).collect()
    assert {r.VEH_MAKE_ID: r.persons for r in got} == {make: len(x) for make, x in ages.items()}
    for r in got:
        own = ages[r.VEH_MAKE_ID]
        for q, estimate in ((0.25, r.age_p25), (0.5, r.age_p50), (0.75, r.age_p75)):
            assert sum(x <= estimate for x in own) >= (q - 0.01) * len(own)
            assert sum(x >= estimate for x in own) >= (1 - q - 0.01) * len(own)
