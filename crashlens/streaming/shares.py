"""Stored shares of crash versions, taken up delivery by delivery.

Each delivery batch writes its shares, rejected records and unreadable archives
into folders of its own number, and last the list of its archives.  Only listed
archives count as taken up, so a batch that was stopped half-way is written again
in place and nothing counts twice.  Batch 0 holds the given tables.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.plans.history import ARCHIVES_SCHEMA, GIVEN, SHARES_SCHEMA
from crashlens.sources import archives as AR
from crashlens.storage import remove_run_folder, run_scratch

Derive = Callable[[dict[str, DataFrame]], DataFrame]


def taken_up(spark: SparkSession, home: str) -> DataFrame | None:
    """The archives taken up so far with their ``batch_id``; None before the start."""
    try:
        return spark.read.schema(f"{ARCHIVES_SCHEMA}, batch_id int").parquet(f"{home}/archives")
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def stored_shares(spark: SparkSession, home: str) -> DataFrame:
    return spark.read.schema(SHARES_SCHEMA).parquet(f"{home}/shares")


def _store(home: str, batch: int, shares: DataFrame, archives: DataFrame) -> None:
    shares.write.mode("overwrite").parquet(f"{home}/shares/batch_id={batch}")
    archives.write.mode("overwrite").parquet(f"{home}/archives/batch_id={batch}")


def start(spark: SparkSession, home: str, tables: dict[str, DataFrame], derive: Derive) -> None:
    """Store the shares of the given tables, unless that was done before."""
    known = taken_up(spark, home)
    if known is None or known.where("batch_id = 0").isEmpty():
        given = {name: table.withColumn("source_path", F.lit(GIVEN)) for name, table in tables.items()}
        _store(home, 0, derive(given), spark.createDataFrame([(GIVEN, None)], ARCHIVES_SCHEMA))


def take_up(archives: DataFrame, home: str, batch: int, names: list[str], derive: Derive) -> None:
    """Unpack a batch of archives once and store what it adds."""
    spark = archives.sparkSession
    run = run_scratch(spark, f"shares-batch-{batch}")
    staged = AR.stage_archives(archives, run, names)
    AR.rejected_records(staged, names).write.mode("overwrite").parquet(f"{home}/rejected/batch_id={batch}")
    AR.unreadable_archives(staged).write.mode("overwrite").parquet(f"{home}/unreadable/batch_id={batch}")
    tables = {name: AR.typed_table(staged, name) for name in names}
    _store(home, batch, derive(tables), AR.archive_status(staged).select(F.col("path").alias("source_path"), "modificationTime"))
    remove_run_folder(spark, run)


def take_up_new(archives: DataFrame, home: str, names: list[str], derive: Derive) -> None:
    """Take up those of ``archives`` that no earlier batch has."""
    known = taken_up(archives.sparkSession, home)
    fresh = archives.join(known.select(F.col("source_path").alias("path")), "path", "left_anti")
    if not fresh.select("path").isEmpty():
        take_up(fresh, home, known.agg(F.max("batch_id")).first()[0] + 1, names, derive)


def take_up_stream(archives: DataFrame, home: str, names: list[str], derive: Derive) -> None:
    """Take up all archives that a stream has ready.  Its micro-batches count from 0,
    and each rewrites its own folders when it is replayed after a stop."""
    writer = archives.writeStream.option("checkpointLocation", f"{home}/checkpoint")
    writer = writer.foreachBatch(lambda batch, number: take_up(batch, home, number + 1, names, derive))
    writer.trigger(availableNow=True).start().awaitTermination()
