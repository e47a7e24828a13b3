"""Helpers for starting streaming queries and replaying stored tables as streams."""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from regatlas.session import SHUFFLE_PARTITIONS_CONF, get_default_task_count
from regatlas.sources.store import read_table
from regatlas.storage.folders import Location
from regatlas.storage.scratch import new_scratch_path, scratch_scope

# Large batches are split into multiple files so that they can be read in parallel.
ROWS_PER_FILE = 250_000
# Initial bucket count for a stream's history table. It grows as commits are compacted.
HISTORY_BUCKETS = 16


def replay_table(
    spark: SparkSession,
    folder: str,
    name: str,
    columns: Sequence[str] = ("*",),
    batches: int = 3,
) -> DataFrame:
    """Replay a store's table as a stream of at least `batches` micro-batches, in storage order.

    A plain Parquet folder with enough files is streamed in place, and files added later are picked
    up. Any other table is first copied to scratch space and split into enough files.
    """
    df = read_table(spark, folder, name).select(*columns)
    path = f"{folder}/{name}.parquet"
    if len(df.inputFiles()) < batches or not Location(spark, path).exists():
        path = new_scratch_path(spark)
        rows_per_batch = math.ceil(df.count() / batches)
        rows_per_file = math.ceil(
            rows_per_batch / max(math.ceil(rows_per_batch / ROWS_PER_FILE), 1)
        )
        df.write.option("maxRecordsPerFile", rows_per_file).parquet(path)
    num_files = len(spark.read.schema(df.schema).parquet(path).inputFiles())
    reader = spark.readStream.schema(df.schema).option(
        "maxFilesPerTrigger", max(num_files // batches, 1)
    )
    return reader.parquet(path)


def start(
    spark: SparkSession, writer: DataStreamWriter, output: str, interval: str | None
) -> StreamingQuery:
    """Start a query triggered every `interval`, such as "1 minute". If None, process available data and stop."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = writer.option("checkpointLocation", f"{output}/_checkpoint").trigger(
        **trigger
    )
    if spark.conf.get(SHUFFLE_PARTITIONS_CONF, None):
        return writer.start()
    # State partitions are never coalesced, so override Spark's default. The query captures the setting at startup.
    spark.conf.set(SHUFFLE_PARTITIONS_CONF, get_default_task_count(spark))
    try:
        return writer.start()
    finally:
        spark.conf.unset(SHUFFLE_PARTITIONS_CONF)


def start_foreach_batch(
    stream_df: DataFrame,
    handler: Callable[[DataFrame], None],
    output: str,
    interval: str | None,
) -> StreamingQuery:
    """Start an update-mode query that passes the new or changed rows of each micro-batch to `handler`."""

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        with scratch_scope(batch_df.sparkSession):
            handler(batch_df)

    writer = stream_df.writeStream.outputMode("update").foreachBatch(process_batch)
    return start(stream_df.sparkSession, writer, output, interval)
