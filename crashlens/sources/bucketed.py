"""The crash tables stored bucketed by crash number.

Every crash query joins or counts on ``CRASH_ID``.  Written once with
``bucketBy(n, "CRASH_ID")`` into a catalog, the tables arrive already
hash-partitioned and sorted by crash: counting per crash and joining the
counted sides then needs no shuffle at all, for any number of later queries.
The one shuffle happens at write time.  A crash with a large share of all
rows lands in one bucket, so per-crash work on it stays in one task; the
crash queries only stream over such a bucket (count, semi join), never hold
it.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from crashlens.sources.tables import TABLE_NAMES, CrashTables

KEY = "CRASH_ID"


def save_bucketed(tables: CrashTables, location: str, database: str = "crashlens", buckets: int = 512) -> None:
    """Write the six tables as external tables ``database.<table>`` under
    ``location``, bucketed and sorted by ``CRASH_ID``, replacing earlier ones.

    Each table is shuffled once into ``buckets`` partitions first, so every
    task writes one file per bucket instead of one per bucket per task.
    """
    spark = tables.spark
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    for name in TABLE_NAMES:
        (
            tables.table(name)
            .repartition(buckets, KEY)
            .write.mode("overwrite")
            .format("parquet")
            .option("path", f"{location.rstrip('/')}/{name}")
            .bucketBy(buckets, KEY)
            .sortBy(KEY)
            .saveAsTable(f"{database}.{name}")
        )


def load_bucketed(spark: SparkSession, database: str = "crashlens") -> CrashTables:
    """The six tables from the catalog, keeping their bucketing."""
    return CrashTables.from_frames(spark, {name: spark.table(f"{database}.{name}") for name in TABLE_NAMES})
