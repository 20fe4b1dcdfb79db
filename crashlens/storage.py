"""Where results and intermediate tables are written.

Results go under the folder named by the session setting
``spark.crashlens.outputDir``.  When that is unset they go under
``<spark.checkpoint.dir>/crashlens``, the shared folder the cluster names for
checkpoints.  With neither set, a job that writes stops with an error, since any
other folder might lie on one machine.
Intermediate tables that cut a long lineage (unpacked archive records, the
six loaded tables of a batch run) go under the checkpoint folder too (or the
results folder if none is set), in a folder unique to the run.  Nothing here
ever points at a machine-local temporary folder.
"""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import SparkSession

OUTPUT_DIR_CONF = "spark.crashlens.outputDir"

log = logging.getLogger("crashlens")


def _checkpoint_dir(spark: SparkSession) -> str | None:
    value = spark.conf.get("spark.checkpoint.dir", None)
    return value.rstrip("/") if value else None


def output_root(spark: SparkSession) -> str:
    """Folder that holds the written results of the crash queries."""
    value = spark.conf.get(OUTPUT_DIR_CONF, None)
    if value:
        return value.rstrip("/")
    base = _checkpoint_dir(spark)
    if not base:
        raise ValueError(f"set {OUTPUT_DIR_CONF} or spark.checkpoint.dir to a folder that all executors share")
    return f"{base}/crashlens"


def result_path(spark: SparkSession, name: str) -> str:
    """Stable folder of one result; rewriting it replaces the earlier output."""
    return f"{output_root(spark)}/results/{name}"


# Folders this process created with run_scratch; only these may be removed.
_MADE: set[str] = set()


def run_scratch(spark: SparkSession, purpose: str) -> str:
    """A fresh folder for this run's intermediates: under the checkpoint
    folder, or under the results folder when no checkpoint folder is set."""
    base = _checkpoint_dir(spark)
    root = f"{base}/crashlens-runs" if base else f"{output_root(spark)}/runs"
    path = f"{root}/{purpose}-{uuid.uuid4().hex}"
    _MADE.add(path)
    return path


def remove_run_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that ``run_scratch`` made in this run, once nothing
    reads it any more.  Any other path is refused.  Deleting is best effort:
    where the session offers no file-system access (a remote session) the
    folder is left and a warning logged, so a finished job never fails here.
    """
    if path not in _MADE:
        raise ValueError(f"not a folder made by this run: {path}")
    try:
        jvm_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        fs = jvm_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        fs.delete(jvm_path, True)
        _MADE.discard(path)
    except Exception:
        log.warning("could not remove run folder %s; leaving it", path, exc_info=True)
