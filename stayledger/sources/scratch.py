"""Utilities for materializing intermediate results on shared storage to survive executor loss."""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from stayledger.sources.files import Files

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_shared_folder_lock = threading.Lock()
_workspace: ContextVar[list[Files] | None] = ContextVar("workspace", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the shared folder accessible to all executors.

    The folder must be configured except in local mode, which falls back to a temporary folder.
    """
    sc = spark.sparkContext
    with _shared_folder_lock:
        folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
        if not folder:
            if sc.master.partition("[")[0] != "local":
                raise RuntimeError(
                    f"set {SHARED_FOLDER_SETTING} to a folder on shared storage"
                )
            folder = tempfile.mkdtemp(prefix="stayledger-")
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def truncate_lineage(rows: DataFrame) -> DataFrame:
    """Eagerly materialize ``rows`` to a reliable checkpoint."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def scratch_table(rows: DataFrame, compression: str | None = None) -> DataFrame:
    """Eagerly materialize ``rows`` to Parquet so Spark has accurate size statistics.

    A checkpoint inherits its plan's size estimate. After a join, the estimate is too high to
    broadcast even a few changed rows, and it grows without bound in iterative self-joins. The table
    is deleted when its :func:`workspace` exits, or at application exit if there is no workspace.
    """
    return _materialize_to_parquet(rows, compression, _workspace.get())


def write_persistent_table(rows: DataFrame) -> DataFrame:
    """Write a scratch table that outlives any :func:`workspace`, for results needed afterwards."""
    return _materialize_to_parquet(rows, None, None)


@contextmanager
def workspace() -> Iterator[None]:
    """Track the scratch tables created in this context and delete only those on exit."""
    scratch_dirs: list[Files] = []
    token = _workspace.set(scratch_dirs)
    try:
        yield
    finally:
        _workspace.reset(token)
        for scratch_dir in scratch_dirs:
            scratch_dir.remove()


@contextmanager
def dropping_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup at the end of each action.

    Shuffle files otherwise remain until garbage collection and accumulate across a job's steps.
    Steps that materialize their results never reuse them.
    """
    if spark.conf.get(SHUFFLE_CLEANUP_SETTING) == "true":
        yield
        return
    spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_SETTING, "false")


def _materialize_to_parquet(
    rows: DataFrame, compression: str | None, scratch_dirs: list[Files] | None
) -> DataFrame:
    path = new_scratch_path(rows.sparkSession, "scratch")
    rows.write.parquet(path, compression=compression)
    scratch_dir = Files(rows.sparkSession, path)
    scratch_dir.remove_at_exit()
    if scratch_dirs is not None:
        scratch_dirs.append(scratch_dir)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
