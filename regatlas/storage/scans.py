"""Scans of highly compressed tables, partitioned by row count.

Spark sizes input partitions by bytes on disk, so one task can get ten million register rows. Before a wide
shuffle or an aggregation, that task holds its entire output in memory.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from regatlas.session import get_task_count_for_rows
from regatlas.storage.folders import Location

# A scan task holds one copy of each row while a sort task holds several, so scan tasks can take more rows.
SCAN_SHARES = 2


def scan_by_rows(
    spark: SparkSession, path: str, read_fn: Callable[[SparkSession], DataFrame]
) -> DataFrame:
    """Read the Parquet files under `path` using `read_fn`, with a task count proportional to the row count.

    The session's limit on bytes per partition still applies. Row groups are never split across tasks.
    """
    df = read_fn(spark)
    location = Location(spark, path)
    num_cores = spark.sparkContext.defaultParallelism
    # Skip the count if one task per core would be enough even at one byte per row.
    if (
        not location.exists()
        or get_task_count_for_rows(spark, location.size() / SCAN_SHARES, num_cores)
        == num_cores
    ):
        return df
    num_tasks = get_task_count_for_rows(spark, df.count() / SCAN_SHARES, num_cores)
    if num_tasks == num_cores:
        return df

    # File splits follow the config of the reading session, so a new session leaves the caller's config unchanged.
    scan_session = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if spark.conf.isModifiable(key) or not key.startswith("spark."):
            scan_session.conf.set(key, value)
    scan_session.conf.set("spark.sql.files.minPartitionNum", num_tasks)
    scan_session.conf.set("spark.sql.files.openCostInBytes", "64k")
    # The union with an empty DataFrame costs nothing and keeps downstream operations in the caller's session.
    return df.limit(0).union(read_fn(scan_session))
