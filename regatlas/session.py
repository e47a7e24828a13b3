"""SparkSession configuration and task sizing helpers."""

import math

from pyspark.sql import SparkSession

SHUFFLE_PARTITIONS_CONF = "spark.sql.shuffle.partitions"
ROWS_PER_TASK_CONF = "spark.regatlas.rowsPerTask"
DEFAULT_ROWS_PER_TASK = 250_000

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # One workbook can hold a third of all rows, so splitting skewed partitions is worth an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Register rows compress about 10x, so even a file of a few megabytes benefits from multiple tasks.
    "spark.sql.files.openCostInBytes": "512k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # A single job or micro-batch generates more classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Plans are wide, so avoid capturing each column's call site and building a verbose plan string after every stage.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    # The streams accept arbitrarily late data, so keep their state on disk rather than on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession configured with `SETTINGS`. Query results do not depend on these settings."""
    builder = SparkSession.builder.appName("regatlas").config(
        map=SETTINGS | (settings or {})
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    spark.conf.set(
        SHUFFLE_PARTITIONS_CONF,
        spark.conf.get(SHUFFLE_PARTITIONS_CONF, None) or get_default_task_count(spark),
    )
    return spark


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode, in a single process."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_default_task_count(spark: SparkSession) -> int:
    """Return the task count for stages whose input size is a poor predictor of their cost."""
    cores = spark.sparkContext.defaultParallelism
    # Spark's default of 200 shuffle partitions is meant for clusters.
    if is_local(spark) and spark.conf.get(SHUFFLE_PARTITIONS_CONF, None) is None:
        return cores
    return max(int(spark.conf.get(SHUFFLE_PARTITIONS_CONF)), cores)


def get_task_count_for_rows(
    spark: SparkSession, n_rows: float, min_tasks: int | None = None
) -> int | None:
    """Return the task count that keeps rows per task within `ROWS_PER_TASK_CONF`, rounded up to a multiple of the cores.

    Spark sizes tasks by compressed bytes, but sorting and grouping register rows takes 10-50x that size.
    If `n_rows` fits in one task, return `min_tasks`; None leaves the partitioning to Spark.
    """
    required_tasks = math.ceil(
        n_rows / int(spark.conf.get(ROWS_PER_TASK_CONF, str(DEFAULT_ROWS_PER_TASK)))
    )
    if required_tasks <= 1:
        return min_tasks
    cores = spark.sparkContext.defaultParallelism
    return max(math.ceil(required_tasks / cores) * cores, min_tasks or 0)
