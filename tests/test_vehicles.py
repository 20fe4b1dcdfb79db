"""Vehicles and crashes connected over the years, against a search over all pairs."""

from __future__ import annotations

import random
import re
from collections import defaultdict

import pytest
from support import data_dir, rows_of

from crashlens import jobs
from crashlens.plans.vehicles import linked_crashes, one_slip_links, vehicle_histories
from crashlens.schema import EARLIER_UNITS
from crashlens.sources.tables import load_tables


def _one_slip(a: str, b: str) -> bool:
    if len(a) == len(b):
        at = [i for i in range(len(a)) if a[i] != b[i]]
        return len(at) == 1 or (len(at) == 2 and at[1] == at[0] + 1 and a[at[0]] == b[at[1]] and a[at[1]] == b[at[0]])
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def _groups(nodes, links) -> dict:
    """Each node's smallest connected node."""
    around, name = defaultdict(list), {}
    for a, b in links:
        around[a].append(b)
        around[b].append(a)
    for node in sorted(nodes):
        stack = [node]
        while stack:
            x = stack.pop()
            if x not in name:
                name[x] = node
                stack += around[x]
    return name


def _compared(vin: str | None, sizes: str) -> str | None:
    vin = re.sub("[a-z]", lambda x: x[0].upper(), (vin or "").strip(" "))
    return vin if re.fullmatch(f"[A-Z0-9]{{{sizes}}}", vin) else None


def _expected_histories(rows) -> dict:
    crashes = defaultdict(set)
    for crash, vin in rows:
        if _compared(vin, "16,18"):
            crashes[_compared(vin, "16,18")].add(crash)
    vins = sorted(crashes)
    links = [(a, b) for i, a in enumerate(vins) for b in vins[i + 1 :] if _one_slip(a, b)]
    out = defaultdict(lambda: (set(), set()))
    for vin, first in _groups(vins, links).items():
        out[first][0].add(vin)
        out[first][1].update(crashes[vin])
    return {first: (sorted(a), len(b)) for first, (a, b) in out.items()}


def _expected_links(rows) -> dict:
    by_vin, links = {}, []
    for crash, vin in rows:
        if _compared(vin, "17"):
            links.append((crash, by_vin.setdefault(_compared(vin, "17"), crash)))
    name = _groups({x for x, _ in rows}, links)
    sizes = defaultdict(int)
    for first in name.values():
        sizes[first] += 1
    return {crash: (first, sizes[first]) for crash, first in name.items()}


@pytest.fixture(scope="module")
def made_up(spark):
    """Vehicle numbers made up for the test, mistyped in chains, and odd ones."""
    rng = random.Random(12)
    rows = []
    for _ in range(25):
        vin = "".join(rng.choices("AB1", k=17))
        for _ in range(rng.randint(1, 9)):
            i = rng.randrange(len(vin) - 1)
            vin = rng.choice([vin, vin[:i] + rng.choice("AB1") + vin[i + 1 :], vin[:i] + vin[i + 1] + vin[i] + vin[i + 2 :], vin[:i] + vin[i + 1 :], vin[:i] + "Z" + vin[i:]])
            rows.append((rng.randint(1, 150), rng.choice([vin, vin.lower(), f" {vin} "])))
    return rows + [(151, None), (152, "UNKNOWN"), (153, "A" * 15), (1, "\u0130" * 17), (200, "X" * 17), (201, "x" * 17)]


def test_made_up_vehicles(spark, made_up, tmp_path):
    tables = [spark.createDataFrame([(c, 1, v, None, None, None, None) for c, v in part], EARLIER_UNITS) for part in (made_up[::2], made_up[1::2])]
    got = {r.VIN: (r.spellings, r.crashes) for r in vehicle_histories(tables, str(tmp_path / "a")).collect()}
    assert got == _expected_histories(made_up)
    assert max(len(x) for x, _ in got.values()) > 3
    links = {r.CRASH_ID: (r.group_id, r.crashes) for r in linked_crashes(tables, str(tmp_path / "b")).collect()}
    assert links == _expected_links(made_up)
    empty = [t.limit(0) for t in tables]
    assert vehicle_histories(empty, str(tmp_path / "c")).count() == linked_crashes(empty, str(tmp_path / "d")).count() == 0


@pytest.mark.parametrize("folder", ["sf0.001"])
def test_given_tables(spark, folder):
    earlier = spark.read.parquet(f"{data_dir(folder)}/earlier_units.parquet")
    rows = [tuple(r) for t in (load_tables(spark, data_dir(folder)).units, earlier) for r in t.select("CRASH_ID", "VIN").collect()]
    links = jobs.linked_crashes(spark, data_dir(folder))
    assert {r.CRASH_ID: (r.group_id, r.crashes) for r in links.collect()} == _expected_links(rows)
    histories = jobs.vehicle_histories(spark, data_dir(folder))
    got = rows_of(histories)
    assert {vin: (list(spellings), n) for vin, spellings, n in got} == _expected_histories(rows)


def test_vehicle_numbers_are_sent_once(spark):
    """Slips are spelled out where the numbers already are, not sent through the cluster."""
    vins = spark.createDataFrame([("ABCDEFGH123456789",), ("ABCDEFGH213456789",), ("ABCDEFGH12345678",)], "VIN string")
    links = one_slip_links(vins)
    assert {r.a for r in links.collect()} | {r.b for r in links.collect()} == {r.VIN for r in vins.collect()}
    assert links._jdf.queryExecution().sparkPlan().toString().count("Window") > 1
    assert links._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[-1].count("Exchange hashpartitioning") == 1
