"""Tables and files that jobs of this package keep in the cluster's shared folder."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from tidewater.session import state_root


_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def bound_batches(spark: SparkSession) -> None:
    """Hand texts to Python 4 MB at a time instead of Spark's default of 64 MB; a session's own bound stays.

    Each running task holds several copies of a batch, in the JVM and in Python.
    """
    if spark.conf.get(_BATCH_BYTES) == f"{64 << 20}b":
        spark.conf.set(_BATCH_BYTES, "4m")


_KEPT: dict = {}


def kept_in_worker(key: object = None, make: Callable[[], object] = lambda: None) -> object:
    """A large object that this Python worker keeps for its next tasks.

    Workers outlive jobs, so only the last such object stays in memory; a job
    that needs none frees it by calling this without arguments.
    """
    if key not in _KEPT:
        _KEPT.clear()
        _KEPT[key] = make()
    return _KEPT[key]


def new_folder(spark: SparkSession, label: str) -> str:
    """A path under the shared folder that no other run uses."""
    return f"{state_root(spark)}/tidewater-llm/{label}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write a table to the shared folder and read it back, which cuts its lineage."""
    path = new_folder(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def open_folder(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder's URI and the folder's path in it, created if missing."""
    uri = folder if "://" in folder else "file://" + folder.removeprefix("file:")
    store, path = fs.FileSystem.from_uri(uri)
    store.create_dir(path, recursive=True)
    return store, path


def attempt_name(prefix: str) -> str:
    """A file name that only this attempt of this task uses, so retries never clash."""
    task = TaskContext.get()
    return f"{prefix}-{task.partitionId():05d}-{task.taskAttemptId()}"
