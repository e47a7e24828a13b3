"""Scratch space on cluster-wide shared storage, so that intermediate data survives executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from regatlas.session import is_local
from regatlas.storage.folders import OwnedFolder
from regatlas.storage.scans import scan_by_rows

SHARED_FOLDER_CONF = "spark.checkpoint.dir"

_current_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may go without one."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_CONF, None) or sc.getCheckpointDir()
    if folder:
        return folder
    if not is_local(spark):
        raise ValueError(
            f"set {SHARED_FOLDER_CONF} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="regatlas-"))
    return sc.getCheckpointDir()


def create_output_folder(spark: SparkSession, label: str) -> str:
    """Create an empty, persistent folder on shared storage for a job that was given no output path."""
    return OwnedFolder(spark, get_shared_folder(spark), label).uri()


def new_scratch_path(spark: SparkSession, lasting: bool = False) -> str:
    """Return a unique path, deleted when the enclosing `scratch_scope` exits.

    Outside a scope, or if `lasting` is set, it is deleted when the application exits.
    """
    scope = None if lasting else _current_scope.get()
    return f"{scope or _get_application_folder(spark, get_shared_folder(spark))}/{uuid.uuid4().hex}"


def materialize(df: DataFrame, lasting: bool = False) -> DataFrame:
    """Write `df` to Parquet at a `new_scratch_path` and read it back, so that it is computed only once.

    This truncates the lineage and gives Spark accurate size statistics for planning the next join.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, lasting)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_dense(df: DataFrame) -> DataFrame:
    """Like `materialize`, for rows that compress to a few bytes each. Read partitions are sized by row count."""
    path = new_scratch_path(df.sparkSession)
    df.write.parquet(path)
    return scan_by_rows(
        df.sparkSession,
        path,
        lambda session: session.read.schema(df.schema).parquet(path),
    )


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch data on exit, so that it doesn't accumulate in long-running streams."""
    with OwnedFolder(spark, get_shared_folder(spark), "scratch") as folder:
        token = _current_scope.set(folder)
        try:
            yield
        finally:
            _current_scope.reset(token)


@cache
def _get_application_folder(spark: SparkSession, parent: str) -> str:
    folder = OwnedFolder(spark, parent, "scratch")
    folder.remove_at_exit()
    return folder.uri()
