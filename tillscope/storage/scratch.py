"""Checkpoints and scratch space in the shared directory set by ``spark.checkpoint.dir``.

Data stored there survives executor loss, so a job never has to recompute it from its input.
"""

from __future__ import annotations

import re
import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_CONFIG_LOCK = threading.Lock()


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode, without separate executors."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to a temporary one in local mode only."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local_mode(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillscope-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark).rstrip('/')}/tillscope/{purpose}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a reliable checkpoint so they can be reused without recomputation.

    Upstream shuffle files are never read again, so they are deleted immediately. The checkpoint
    itself is left to Spark's cleaner; see :class:`Checkpoints` for short-lived checkpoints.
    """
    spark = rows.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(get_checkpoint_dir(spark))
    with _CONFIG_LOCK:
        # A DataFrame captures this setting when it is created, not when it is executed.
        previous_value = spark.conf.get(_SHUFFLE_CLEANUP)
        spark.conf.set(_SHUFFLE_CLEANUP, "true")
        try:
            cleanup_enabled_df = rows.select("*")
        finally:
            spark.conf.set(_SHUFFLE_CLEANUP, previous_value)
    return cleanup_enabled_df.checkpoint()


class Checkpoints:
    """Context manager that tracks temporary checkpoints and deletes them on exit."""

    def __init__(self) -> None:
        self._kept: list[DataFrame] = []

    def __enter__(self) -> Checkpoints:
        return self

    def __exit__(self, *_: object) -> None:
        self.release(*self._kept)

    def keep(self, rows: DataFrame) -> DataFrame:
        """Checkpoint ``rows`` with :func:`materialize`. The result is only valid in this context."""
        self._kept.append(materialize(rows))
        return self._kept[-1]

    def release(self, *dfs: DataFrame) -> None:
        """Delete checkpoints from :meth:`keep` early, such as those of a previous iteration."""
        for df in dfs:
            self._kept.remove(df)
            checkpoint_file = (
                df._jdf.queryExecution().logical().rdd().getCheckpointFile()
            )
            _delete_checkpoint_dir(df.sparkSession, checkpoint_file.get())


@contextmanager
def spooled(rows: DataFrame) -> Iterator[DataFrame]:
    """Stage ``rows`` as Parquet in a scratch directory that is deleted on exit.

    Use this instead of :func:`materialize` for data as large as the raw log.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, "spool")
    rows.write.parquet(path)
    try:
        yield spark.read.schema(rows.schema).parquet(path)
    finally:
        _delete_checkpoint_dir(spark, path)


@contextmanager
def working_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Yield a path from :func:`new_scratch_path` and delete it on exit."""
    path = new_scratch_path(spark, purpose)
    try:
        yield path
    finally:
        _delete_checkpoint_dir(spark, path)


def _delete_checkpoint_dir(spark: SparkSession, path: str) -> None:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(
        hadoop_path, True
    )
