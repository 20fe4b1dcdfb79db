"""Streaming jobs stopped and restarted give the batch result, each row once."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
from support import data_dir, rows_of

from crashlens import jobs
from crashlens.plans.analyses import make_casualty_totals
from crashlens.plans.delivery import daily_delivery_counts
from crashlens.sources import archives as AR
from crashlens.streaming import aggregates as S
from crashlens.streaming import ingest as I
from crashlens.streaming.sources import archive_stream, table_stream


def _split(src: str, dst: str, prefix: str, parts: int) -> list[str]:
    """Write ``src`` as ``parts`` Parquet files, returned in arrival order."""
    t = pq.read_table(src)
    step = -(-t.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(dst, f"{prefix}_{i}.parquet")
        pq.write_table(t.slice(i * step, step), path)
        paths.append(path)
    return paths


def _arrive(paths: list[str], folder: str) -> None:
    os.makedirs(folder, exist_ok=True)
    for p in paths:
        os.link(p, os.path.join(folder, os.path.basename(p)))


def test_running_totals_survive_a_restart(spark, scratch):
    base = os.path.join(scratch, "stream-units")
    staging, landing = os.path.join(base, "staging"), os.path.join(base, "landing")
    os.makedirs(staging)
    parts = _split(f"{data_dir('odd')}/units.parquet", staging, "units", 3)
    table, checkpoint = os.path.join(base, "table"), os.path.join(base, "checkpoint")

    def run():
        stream = table_stream(spark, f"{landing}/units_*.parquet", "units", files_per_batch=1)
        S.run_complete(S.running_make_casualties(stream), table, checkpoint)

    _arrive(parts[:1], landing)
    run()
    _arrive(parts[1:], landing)
    run()
    run()
    expected = make_casualty_totals(spark.read.parquet(f"{data_dir('odd')}/units.parquet"))
    assert rows_of(spark.read.parquet(table)) == rows_of(expected)


def test_archive_ingest_is_exactly_once(spark, scratch):
    base = os.path.join(scratch, "stream-archives")
    staging, landing = os.path.join(base, "staging"), os.path.join(base, "landing")
    os.makedirs(staging)
    src = f"{data_dir('sf0.01')}/archives.parquet"
    parts = _split(src, staging, "archives", 3)
    out, checkpoint = os.path.join(base, "tables"), os.path.join(base, "checkpoint")

    def run():
        stream = archive_stream(spark, f"{landing}/archives_*.parquet", fmt="parquet", files_per_batch=1)
        I.ingest_archives(stream, out, checkpoint)

    _arrive(parts[:2], landing)
    run()
    # A batch replayed after a stop rewrites its own output instead of adding to it.
    I.ingest_batch(spark.read.parquet(parts[0]), 0, out, ["units"])
    _arrive(parts[2:], landing)
    run()
    batch = AR.typed_table(AR.unpack_archives(AR.read_archives(spark, src), ["units"]), "units")
    assert rows_of(I.ingested_table(spark, out, "units")) == rows_of(batch)
    persons = AR.typed_table(AR.unpack_archives(AR.read_archives(spark, src), ["persons"]), "persons")
    assert rows_of(I.ingested_table(spark, out, "persons")) == rows_of(persons)


def test_daily_counts_survive_a_restart(spark, scratch):
    base = os.path.join(scratch, "stream-counts")
    staging, landing = os.path.join(base, "staging"), os.path.join(base, "landing")
    os.makedirs(staging)
    src = f"{data_dir('sf0.01')}/archives.parquet"
    parts = _split(src, staging, "archives", 3)
    out, checkpoint = os.path.join(base, "counts"), os.path.join(base, "checkpoint")

    def run():
        stream = archive_stream(spark, f"{landing}/archives_*.parquet", fmt="parquet", files_per_batch=1)
        I.delivery_counts_stream(stream, out, checkpoint)

    _arrive(parts[:1], landing)
    run()
    I.counts_batch(spark.read.parquet(parts[0]), 0, out)
    _arrive(parts[1:], landing)
    run()
    staged = AR.unpack_archives(AR.read_archives(spark, src), ["units"])
    assert rows_of(I.delivery_counts(spark, out)) == rows_of(daily_delivery_counts(staged))


def test_tables_may_be_folders_of_part_files(spark, scratch):
    folder = os.path.join(scratch, "stream-folders")
    for name in ("units", "persons", "archives"):
        spark.read.parquet(f"{data_dir('sf0.001')}/{name}.parquet").repartition(3).write.parquet(f"{folder}/{name}.parquet")
    units = spark.read.parquet(f"{folder}/units.parquet")
    assert rows_of(jobs.streaming_make_casualties(spark, folder)) == rows_of(make_casualty_totals(units))
    assert jobs.streaming_alcohol_zip_counts(spark, folder).count() > 0
    loaded = rows_of(jobs.archive_units_load(spark, folder))
    assert rows_of(jobs.archive_incremental_ingest(spark, folder)) == loaded
    units.limit(50).write.mode("append").parquet(f"{folder}/units.parquet")
    again = spark.read.parquet(f"{folder}/units.parquet")
    assert rows_of(jobs.streaming_make_casualties(spark, folder)) == rows_of(make_casualty_totals(again))
