"""Helpers for comparing Spark results with DuckDB and building small tables.

The folder holding the test tables (sf0.001, sf0.01, sf0.1 and odd) comes from
the environment variable TEST_DATA_DIR.
"""

from __future__ import annotations

import math
import os
from collections import Counter

import duckdb

from crashlens.schema import TABLE_SCHEMAS

TABLES = ("units", "persons", "charges", "damages", "endorsements", "restrictions")


def data_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


def _cell(v):
    if v is None or (isinstance(v, float) and math.isnan(v)):
        return None
    if isinstance(v, float) and v == int(v):
        return int(v)
    if hasattr(v, "item"):
        return _cell(v.item())
    if isinstance(v, list):
        return tuple(_cell(x) for x in v)
    return v


def rows_of(df) -> Counter:
    return Counter(tuple(_cell(v) for v in r) for r in df.collect())


def sql_rows(con, sql: str) -> tuple[list[str], Counter]:
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, Counter(tuple(_cell(v) for v in r) for r in rel.fetchall())


def assert_matches_sql(df, con, sql: str, nonempty: bool = True) -> None:
    cols, expected = sql_rows(con, sql)
    assert df.columns == cols
    got = rows_of(df)
    if nonempty:
        assert sum(got.values()) > 0
    assert got == expected


def table(spark, name: str, rows: list[dict]):
    """A crash table of the given rows; columns not given are NULL."""
    schema = TABLE_SCHEMAS[name]
    data = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    return spark.createDataFrame(data, schema)
