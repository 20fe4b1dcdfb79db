"""Running totals over crash rows arriving as a stream.

The aggregation state lives in the checkpoint's state store; every
micro-batch writes the complete, updated result table.  Both results are
keyed by a small code domain (make, ZIP), so the complete table stays small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.plans.analyses import ALCOHOL_POSITIVE, make_casualty_totals


def running_make_casualties(units: DataFrame) -> DataFrame:
    """Injuries plus deaths per make, NULL rules as in the batch totals."""
    return make_casualty_totals(units)


def running_alcohol_zip_counts(persons: DataFrame) -> DataFrame:
    """Alcohol-positive person rows per driver ZIP (exact text, NULL a value)."""
    rows = persons.where(F.col("PRSN_ALC_RSLT_ID") == ALCOHOL_POSITIVE)
    return rows.groupBy("DRVR_ZIP").agg(F.count(F.lit(1)).alias("ZIP_CODE_COUNT"))


def run_complete(aggregate: DataFrame, table_path: str, checkpoint: str, available_now: bool = True):
    """Run a streaming aggregation, rewriting ``table_path`` with the complete
    result after each micro-batch.  With ``available_now`` it processes what
    has arrived and stops; otherwise it keeps running and is returned."""

    def write_snapshot(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(table_path)

    writer = (
        aggregate.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(write_snapshot)
    )
    if available_now:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return query
    return writer.start()
