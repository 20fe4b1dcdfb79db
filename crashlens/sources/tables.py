"""Loading the six crash tables.

Each table is one lazy ``spark.read`` with its declared column types.
Parquet and ORC are read with the declared schema, so binding a table starts
no schema-inference job; with ``infer=True`` the stored schema is read
instead and columns are converted by name, for tables stored with other
types.  CSV is read by header name as text and converted by name, so a ZIP
code keeps its leading zeros and a stray ``NA`` in a count column becomes
NULL instead of turning the whole column into text.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from crashlens.schema import TABLE_SCHEMAS
from crashlens.sources.csv_records import csv_record_texts, parse_records

TABLE_NAMES: tuple[str, ...] = tuple(TABLE_SCHEMAS)


def conform(df: DataFrame, schema: StructType, keep_others: bool = False) -> DataFrame:
    """Select the declared columns by name, converting types where needed.

    Text that is not a valid number becomes NULL (``try_cast``); a declared
    column missing from ``df`` is NULL; columns not declared are dropped, or with
    ``keep_others`` follow the declared ones as they are.
    """
    have = {f.name: f.dataType for f in df.schema.fields}
    cols = []
    for f in schema.fields:
        if f.name not in have:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
        elif have[f.name].simpleString() == f.dataType.simpleString():
            cols.append(F.col(f.name))
        elif isinstance(f.dataType, StringType):
            cols.append(F.col(f.name).cast("string").alias(f.name))
        else:
            cols.append(F.col(f.name).try_cast(f.dataType).alias(f.name))
    others = [F.col(f"`{c}`") for c in df.columns if keep_others and c not in schema.fieldNames()]
    return df.select(*cols, *others)


def read_csv_text(spark: SparkSession, path: str, multiline: bool = True) -> DataFrame:
    """CSV with a header, every column as text, quotes doubled inside fields.

    Whitespace is kept as stored; an empty field is NULL.  Large files are
    split across tasks.  With ``multiline`` a quoted line break stays inside
    its record (see ``csv_records``), for which the lines are read twice.  Without
    it each file is read once, which is right only where no field holds a line
    break.  Where a folder holds several files, all have the first one's columns.
    """
    options = {
        "header": True,
        "inferSchema": False,
        "escape": '"',
        "multiLine": multiline,
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
        "mode": "PERMISSIVE",
    }
    table = spark.read.options(**options).csv(path)
    return parse_records(csv_record_texts(spark, path), table.columns, options) if multiline else table


def read_table(
    spark: SparkSession, path: str, table: str, fmt: str = "parquet", infer: bool = False, multiline: bool = True, keep_others: bool = False
) -> DataFrame:
    """Read one crash table from ``path`` with its declared column types;
    ``multiline`` as in ``read_csv_text``, ``keep_others`` as in ``conform``."""
    schema = TABLE_SCHEMAS[table]
    if fmt == "csv":
        return conform(read_csv_text(spark, path, multiline), schema, keep_others)
    if infer or keep_others:
        return conform(spark.read.format(fmt).load(path), schema, keep_others)
    return spark.read.schema(schema).format(fmt).load(path)


class CrashTables:
    """The six crash tables as lazy DataFrames, each read on first use."""

    def __init__(
        self, spark: SparkSession, paths: Mapping[str, str], fmt: str = "parquet", infer: bool = False, multiline: bool = True, keep_others: bool = False
    ):
        self.spark = spark
        self.paths = dict(paths)
        self.fmt = fmt
        self.infer = infer
        self.multiline = multiline
        self.keep_others = keep_others
        self._frames: dict[str, DataFrame] = {}

    @classmethod
    def from_frames(cls, spark: SparkSession, frames: Mapping[str, DataFrame]) -> "CrashTables":
        tables = cls(spark, {}, "parquet")
        tables._frames = {name: conform(df, TABLE_SCHEMAS[name]) for name, df in frames.items()}
        return tables

    def table(self, name: str) -> DataFrame:
        if name not in self._frames:
            if name not in self.paths:
                raise KeyError(f"no path for table {name}")
            self._frames[name] = read_table(self.spark, self.paths[name], name, self.fmt, self.infer, self.multiline, self.keep_others)
        return self._frames[name]

    units = property(lambda self: self.table("units"))
    persons = property(lambda self: self.table("persons"))
    charges = property(lambda self: self.table("charges"))
    damages = property(lambda self: self.table("damages"))
    endorsements = property(lambda self: self.table("endorsements"))
    restrictions = property(lambda self: self.table("restrictions"))


def load_tables(
    spark: SparkSession, root: str, fmt: str = "parquet", suffix: str | None = None, infer: bool = False, multiline: bool = True, keep_others: bool = False
) -> CrashTables:
    """The crash tables stored as ``<root>/<table>.<suffix>`` (suffix = format)."""
    ext = fmt if suffix is None else suffix
    root = root.rstrip("/")
    return CrashTables(spark, {name: f"{root}/{name}.{ext}" for name in TABLE_NAMES}, fmt, infer, multiline, keep_others)
