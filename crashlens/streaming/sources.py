"""Streaming readers of the crash tables and archive listings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crashlens.schema import ARCHIVES, TABLE_SCHEMAS


def table_stream(spark: SparkSession, path: str, table: str, files_per_batch: int | None = None) -> DataFrame:
    """New Parquet files of ``table`` arriving under ``path`` as a stream.

    ``path`` may be a pattern such as ``<folder>/units*.parquet``, which matches
    single files and folders of part files alike.
    """
    reader = spark.readStream.schema(TABLE_SCHEMAS[table])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def archive_stream(spark: SparkSession, path: str, fmt: str = "binaryFile", files_per_batch: int | None = None) -> DataFrame:
    """Archives arriving under ``path``, a folder or pattern: zip files read with
    ``binaryFile``, or Parquet files of archive listings with ``fmt="parquet"``."""
    reader = spark.readStream.format(fmt)
    reader = reader.option("pathGlobFilter", "*.zip") if fmt == "binaryFile" else reader.schema(ARCHIVES)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.load(path)
