"""Frequent circumstances against a search over all sets."""

from __future__ import annotations

import math
from collections import defaultdict
from fractions import Fraction

import pyarrow.parquet as pq
import pytest
from support import data_dir, table

from crashlens import jobs
from crashlens.plans.circumstances import CIRCUMSTANCES, frequent_circumstances
from crashlens.schema import IGNORE_CODES


def _search(folder: str, least_share: str) -> dict[tuple, tuple[int, float]]:
    crashes, having = set(), defaultdict(set)
    for name, columns in CIRCUMSTANCES.items():
        for row in pq.read_table(f"{folder}/{name}.parquet", columns=["CRASH_ID", *columns]).to_pylist():
            crashes.add(row["CRASH_ID"])
            for c in columns:
                if row[c] is not None and row[c] not in IGNORE_CODES:
                    having[f"{c}={row[c]}"].add(row["CRASH_ID"])
    n = len(crashes)
    least = math.ceil(Fraction(least_share) * n)
    single = sorted(x for x in having if len(having[x]) >= least)
    found, open_sets = {}, [((x,), having[x], i) for i, x in enumerate(single)]
    while open_sets:
        items, held, last = open_sets.pop()
        found[items] = len(held), len(held) / n / math.prod(len(having[x]) / n for x in items)
        for i in range(last + 1, len(single)):
            both = held & having[single[i]]
            if len(both) >= least:
                open_sets.append(((*items, single[i]), both, i))
    return found


@pytest.mark.parametrize(("folder", "share"), [("odd", "0.1"), ("sf0.001", "0.05")])
def test_frequent_circumstances(spark, folder, share):
    expected = _search(data_dir(folder), share)
    got = {tuple(r.circumstances): (r.crashes, r.lift) for r in jobs.frequent_circumstances(spark, data_dir(folder), share).collect()}
    assert got.keys() == expected.keys() and max(map(len, got)) > 2
    for items, (crashes, lift) in expected.items():
        assert got[items] == (crashes, pytest.approx(lift))


def test_no_circumstances(spark, tmp_path):
    tables = {t: table(spark, t, [{"CRASH_ID": 1}]) for t in CIRCUMSTANCES}
    assert frequent_circumstances(tables, str(tmp_path / "a")).count() == 0
    none = {t: x.limit(0) for t, x in tables.items()}
    assert frequent_circumstances(none, str(tmp_path / "b")).count() == 0


def test_crashes_are_counted_as_bits(spark, tmp_path):
    """Made-up crashes that share many circumstances: all 8,191 sets are counted, on a few rows."""
    places = [{"CRASH_ID": i, "DAMAGED_PROPERTY": f"PLACE {k:02}"} for i in range(70) for k in range(13) if i != k]
    tables = {t: table(spark, t, places if t == "damages" else []) for t in CIRCUMSTANCES}
    got = {tuple(r.circumstances): r.crashes for r in frequent_circumstances(tables, str(tmp_path), "0.5").collect()}
    assert len(got) == 2**13 - 1 and all(n == 70 - len(items) for items, n in got.items())
    assert spark.read.parquet(f"{tmp_path}/blocks").count() <= 8
