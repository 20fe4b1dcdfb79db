"""Writing results and reading them back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from crashlens.sources.tables import conform, read_csv_text

# Output formats a result can be written in.
OUTPUT_FORMATS: tuple[str, ...] = ("parquet", "csv", "json", "orc")


def write_result(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Write ``df`` to ``path``, replacing whatever an earlier write left there.

    CSV gets a header line and keeps leading and trailing spaces.
    """
    if fmt not in OUTPUT_FORMATS:
        raise ValueError(f"unsupported output format {fmt!r}")
    writer = df.write.mode("overwrite").format(fmt)
    if fmt == "csv":
        writer = (
            writer.option("header", True)
            .option("escape", '"')
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
        )
    writer.save(path)


def read_result(spark: SparkSession, path: str, schema: StructType, fmt: str = "parquet") -> DataFrame:
    """Read a written result back with its column names and types."""
    if fmt == "csv":
        return conform(read_csv_text(spark, path), schema)
    if fmt == "json":
        return conform(spark.read.schema(schema).json(path), schema)
    return conform(spark.read.format(fmt).load(path), schema)


def write_and_reread(df: DataFrame, path: str, fmt: str = "parquet") -> DataFrame:
    """Write ``df`` and return the written copy, a lineage-free DataFrame."""
    schema = df.schema
    write_result(df, path, fmt)
    return read_result(df.sparkSession, path, schema, fmt)
