"""Data-quality summaries of the crash tables.

They measure the dirt the analyses have to live with: placeholder codes
beside real NULLs, repeated rows, and child rows without a parent.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from crashlens.schema import IGNORE_CODES
from crashlens.sources.tables import TABLE_NAMES, CrashTables

KEY = "CRASH_ID"


def _union(parts: Sequence[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def code_value_counts(tables: CrashTables, codes: Sequence[str] = IGNORE_CODES) -> DataFrame:
    """Per table, text column and distinct value: how many rows hold it.

    Each table is unpivoted into (column, value) pairs of its string columns
    and counted with one grouped aggregation; the partial aggregate before
    the shuffle collapses the small code domains on the map side.
    ``is_placeholder`` is true for the placeholder codes, false otherwise
    (NULL included).
    """
    parts = []
    for name in TABLE_NAMES:
        df = tables.table(name)
        text_cols = [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]
        if not text_cols:
            continue
        pairs = df.select(
            F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in text_cols])).alias("p")
        ).select(F.lit(name).alias("table_name"), "p.column_name", "p.value")
        parts.append(pairs)
    counted = _union(parts).groupBy("table_name", "column_name", "value").agg(F.count(F.lit(1)).alias("rows"))
    return counted.withColumn("is_placeholder", F.coalesce(F.col("value").isin(list(codes)), F.lit(False)))


def repeated_row_counts(tables: CrashTables) -> DataFrame:
    """Per table: rows, and distinct whole rows (NULL equal to NULL).

    One grouped count gives both numbers: the groups are the distinct rows and
    their sizes add up to the row count.  Rows are grouped by the SHA-256 digest of
    their JSON text, which tells NULL from any text and is much shorter than a row.
    Copies of a row are merged by the partial aggregate before they are shuffled.
    """
    parts = []
    for name in TABLE_NAMES:
        df = tables.table(name)
        text = F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"})
        groups = df.groupBy(F.unhex(F.sha2(text, 256)).alias("_row")).agg(F.count(F.lit(1)).alias("_copies"))
        parts.append(
            groups.agg(
                F.coalesce(F.sum("_copies"), F.lit(0)).cast("bigint").alias("rows"),
                F.count(F.lit(1)).alias("distinct_rows"),
            ).select(F.lit(name).alias("table_name"), "rows", "distinct_rows")
        )
    return _union(parts)


# Child tables that point to a unit (crash and unit number), and those that
# point only to a crash.
UNIT_CHILDREN: tuple[str, ...] = ("persons", "charges", "endorsements", "restrictions")
CRASH_CHILDREN: tuple[str, ...] = ("damages",)


def orphan_child_rows(tables: CrashTables) -> DataFrame:
    """Per dependent table: its rows, and how many have no matching unit
    (same crash and unit number; NULL unit numbers never match) or, for
    damages, no unit row of the same crash.

    The keys of all children are counted together, per (table, key), so a
    crash repeated a million times is one row after the map side; each
    parent key set is made distinct once; and one join per key kind matches
    the counts.  Orphan rows are the counts of unmatched keys.
    """
    marker = F.lit(True).alias("_parent")
    by_unit = _union(
        [tables.table(n).select(F.lit(n).alias("table_name"), KEY, "UNIT_NBR") for n in UNIT_CHILDREN]
    )
    by_crash = _union([tables.table(n).select(F.lit(n).alias("table_name"), KEY) for n in CRASH_CHILDREN])
    unit_keys = tables.units.select(KEY, "UNIT_NBR").where(F.col("UNIT_NBR").isNotNull()).distinct().select(KEY, "UNIT_NBR", marker)
    crash_keys = tables.units.select(KEY).distinct().select(KEY, marker)
    parts = []
    for children, keys, parents in ((by_unit, [KEY, "UNIT_NBR"], unit_keys), (by_crash, [KEY], crash_keys)):
        counts = children.groupBy("table_name", *keys).agg(F.count(F.lit(1)).alias("_rows"))
        matched = counts.join(parents, keys, "left")
        parts.append(
            matched.groupBy("table_name").agg(
                F.sum("_rows").cast("bigint").alias("rows"),
                F.coalesce(F.sum(F.when(F.col("_parent").isNull(), F.col("_rows"))), F.lit(0)).cast("bigint").alias("orphan_rows"),
            )
        )
    # Every dependent table gets its row, an empty one included.
    names = tables.spark.range(1).select(
        F.explode(F.array(*[F.lit(n) for n in UNIT_CHILDREN + CRASH_CHILDREN])).alias("table_name")
    )
    return names.join(F.broadcast(_union(parts)), "table_name", "left").select(
        "table_name",
        F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce("orphan_rows", F.lit(0)).cast("bigint").alias("orphan_rows"),
    )


def _text_columns_sql() -> str:
    from crashlens.schema import TABLE_SCHEMAS

    selects = []
    for name in TABLE_NAMES:
        for f in TABLE_SCHEMAS[name].fields:
            if isinstance(f.dataType, StringType):
                selects.append(f"SELECT '{name}' AS table_name, '{f.name}' AS column_name, {f.name} AS value FROM {name}")
    return "\nUNION ALL ".join(selects)


_CODES = ", ".join("'" + c + "'" for c in IGNORE_CODES)

CODE_VALUE_COUNTS_SQL = f"""
SELECT table_name, column_name, value, count(*) AS rows,
       coalesce(value IN ({_CODES}), false) AS is_placeholder
FROM ({_text_columns_sql()}) GROUP BY ALL
"""

REPEATED_ROW_COUNTS_SQL = "\nUNION ALL ".join(
    f"SELECT '{n}' AS table_name, (SELECT count(*) FROM {n}) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM {n})) AS distinct_rows"
    for n in TABLE_NAMES
)

ORPHAN_CHILD_ROWS_SQL = "\nUNION ALL ".join(
    [
        f"""SELECT '{n}' AS table_name, count(*) AS rows,
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM units u WHERE u.CRASH_ID = c.CRASH_ID AND u.UNIT_NBR = c.UNIT_NBR)) AS orphan_rows
FROM {n} c"""
        for n in UNIT_CHILDREN
    ]
    + [
        """SELECT 'damages' AS table_name, count(*) AS rows,
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM units u WHERE u.CRASH_ID = d.CRASH_ID)) AS orphan_rows
FROM damages d"""
    ]
)


# What identifies a record of a table.
RECORD_KEYS = {"units": ("CRASH_ID", "UNIT_NBR"), "persons": ("CRASH_ID", "UNIT_NBR", "PRSN_NBR")}


def _conflicts(df: DataFrame, name: str) -> DataFrame:
    keys = RECORD_KEYS[name]
    rows = df.dropna(subset=list(keys))
    # Most records stand once, which their numbers alone tell.
    repeated = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows")).where("_rows > 1")
    rows = rows.join(repeated, list(keys), "left_semi")
    others = [c for c in df.columns if c not in keys]

    def disagree(c: str) -> Column:
        some_null = (F.count(c) > 0) & (F.count(c) < F.count(F.lit(1)))
        return F.when(some_null | (F.min(c) != F.max(c)), F.lit(c))

    columns = F.array_compact(F.array(*map(disagree, others)))
    conflicts = rows.groupBy(*keys).agg(columns.alias("_columns")).where(F.size("_columns") > 0)
    cells = F.array(*(F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in others))
    cell = F.explode(F.filter(cells, lambda x: F.array_contains("_columns", x["column_name"]))).alias("cell")
    # Grouped by one struct, values are counted before they are shuffled again.
    counted = rows.join(conflicts, list(keys)).select(F.struct(*keys).alias("record"), cell)
    counted = counted.groupBy("record", "cell").agg(F.count(F.lit(1)).alias("rows"))
    person = F.col("record.PRSN_NBR") if "PRSN_NBR" in keys else F.lit(None).cast("int")
    return counted.select(
        F.lit(name).alias("table_name"), "record.CRASH_ID", "record.UNIT_NBR", person.alias("PRSN_NBR"), "cell.column_name", "cell.value", "rows"
    )


def conflicting_records(units: DataFrame, persons: DataFrame) -> DataFrame:
    """Vehicle and person records that occur more than once with different content.

    One row per record, column it disagrees on and distinct value (as text), with
    the number of the record's rows that hold it.  NULL is a value.  Rows without a
    complete identifier are left out; identical repeats are no conflict.
    """
    return _conflicts(units, "units").unionByName(_conflicts(persons, "persons"))


def _conflicts_sql(name: str) -> str:
    keys = ", ".join(RECORD_KEYS[name])
    known = " AND ".join(f"{k} IS NOT NULL" for k in RECORD_KEYS[name])
    person = "PRSN_NBR" if name == "persons" else "NULL::INTEGER AS PRSN_NBR"
    return f"""
SELECT '{name}' AS table_name, CRASH_ID, UNIT_NBR, {person}, column_name, value, count(*) AS rows
FROM (SELECT {keys}, COLUMNS(* EXCLUDE ({keys}))::VARCHAR FROM {name} WHERE {known})
     UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE ({keys}))))
GROUP BY {keys}, column_name, value
QUALIFY count(*) OVER (PARTITION BY {keys}, column_name) > 1
"""


CONFLICTING_RECORDS_SQL = f"{_conflicts_sql('units')} UNION ALL {_conflicts_sql('persons')}"
