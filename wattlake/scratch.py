"""Scratch storage that is shared by all executors and survives executor loss."""

from __future__ import annotations

import functools
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR = "spark.checkpoint.dir"


@functools.cache
def _local_root() -> tempfile.TemporaryDirectory[str]:
    """Return a temporary directory that is created on first use and removed at process exit."""
    return tempfile.TemporaryDirectory(prefix="wattlake-", ignore_cleanup_errors=True)


def _get_shared_root(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR, None) or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        return _local_root().name
    raise RuntimeError(
        f"set {CHECKPOINT_DIR} to a folder that every executor can reach"
    )


def new_scratch_path(spark: SparkSession) -> str:
    """An unused path in the shared folder that ``spark.checkpoint.dir`` names."""
    return f"{_get_shared_root(spark)}/wattlake-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to shared storage as Parquet and read them back.

    This truncates the lineage in a way that survives executor loss. Unlike an RDD checkpoint, the
    result supports column pruning and has size statistics that Spark uses to pick join strategies.
    """
    path = new_scratch_path(rows.sparkSession)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
