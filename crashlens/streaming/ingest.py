"""Incremental ingest of delivered archives.

Each micro-batch of newly arrived archives is unpacked once into a staging
folder of its own (dropped when the batch is written), then split into the
six crash tables, the rejected records and the unreadable archives.  Every
output folder is partitioned by ``batch_id`` and a batch overwrites only its
own partition, so when Spark replays a batch after a stop its output replaces
the partial one: each archive's records appear exactly once.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.plans.delivery import daily_delivery_counts
from crashlens.schema import ARCHIVE_MEMBERS
from crashlens.sources.archives import (
    rejected_records,
    stage_archives,
    typed_table,
    unreadable_archives,
)
from crashlens.storage import remove_run_folder, run_scratch

REJECTED, UNREADABLE = "_rejected", "_unreadable"


# Outputs of one micro-batch written at the same time.
PARALLEL_WRITES = 4


def ingest_batch(batch: DataFrame, batch_id: int, out_root: str, tables: Sequence[str]) -> None:
    """Unpack one micro-batch once, then write its tables, rejected records
    and unreadable archives into their ``batch_id`` partitions, a few at once."""
    part = f"batch_id={batch_id}"
    spark = batch.sparkSession
    run = run_scratch(spark, f"ingest-batch-{batch_id}")
    staged = stage_archives(batch, run, tables)
    outputs = [(typed_table(staged, t), f"{out_root}/{t}/{part}") for t in tables]
    outputs.append((rejected_records(staged, tables), f"{out_root}/{REJECTED}/{part}"))
    outputs.append((unreadable_archives(staged), f"{out_root}/{UNREADABLE}/{part}"))

    def write(item: tuple[DataFrame, str]) -> None:
        item[0].write.mode("overwrite").parquet(item[1])

    with ThreadPoolExecutor(max_workers=PARALLEL_WRITES) as pool:
        list(pool.map(write, outputs))
    remove_run_folder(spark, run)


def ingest_archives(
    archives: DataFrame,
    out_root: str,
    checkpoint: str,
    tables: Sequence[str] = tuple(ARCHIVE_MEMBERS),
    available_now: bool = True,
):
    """Start (and with ``available_now`` finish) the ingest of an archive stream."""
    tables = list(tables)
    writer = (
        archives.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(lambda batch, batch_id: ingest_batch(batch, batch_id, out_root, tables))
    )
    if available_now:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return query
    return writer.start()


def ingested_table(spark: SparkSession, out_root: str, table: str) -> DataFrame:
    """Everything ingested so far into ``table``, without the batch column."""
    return spark.read.parquet(f"{out_root}/{table}").drop("batch_id")


def counts_batch(batch: DataFrame, batch_id: int, out_root: str) -> None:
    """Per-day counts of one micro-batch of archives, in its own partition."""
    part = f"batch_id={batch_id}"
    spark = batch.sparkSession
    run = run_scratch(spark, f"counts-batch-{batch_id}")
    staged = stage_archives(batch, run, ["units"])
    daily_delivery_counts(staged).write.mode("overwrite").parquet(f"{out_root}/partial/{part}")
    remove_run_folder(spark, run)


def delivery_counts_stream(archives: DataFrame, out_root: str, checkpoint: str, available_now: bool = True):
    """Keep per-day delivery counts over an archive stream: each micro-batch
    adds its own partial counts; a replayed batch rewrites its partition."""
    writer = (
        archives.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(lambda batch, batch_id: counts_batch(batch, batch_id, out_root))
    )
    if available_now:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return query
    return writer.start()


def delivery_counts(spark: SparkSession, out_root: str) -> DataFrame:
    """Per-day counts over everything the stream has processed so far."""
    partial = spark.read.parquet(f"{out_root}/partial")
    return partial.groupBy("delivery_date").agg(
        F.sum("archives").cast("bigint").alias("archives"),
        F.sum("unreadable").cast("bigint").alias("unreadable"),
        F.sum("unit_records").cast("bigint").alias("unit_records"),
    )
