"""Helpers for running Python functions inside Spark tasks on batches of bounded size."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby, islice
from operator import itemgetter
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import StructType

from regatlas.llm.frames import valid_text
from regatlas.session import get_default_task_count

BLOCK_BYTES = 1 << 18
BLOCK_ROWS = 1024
ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
ARROW_BATCH_BYTES = 8 * BLOCK_BYTES


class WorkerSingleton:
    """An object built lazily from broadcast arguments, once per Python worker, and reused across tasks."""

    def __init__(
        self, spark: SparkSession, factory: Callable[..., Any], *arguments: Any
    ):
        self._build = factory
        self._shared = spark.sparkContext.broadcast({"arguments": arguments})

    def get(self) -> Any:
        state = self._shared.value
        if "built" not in state:
            state["built"] = self._build(*state["arguments"])
        return state["built"]


def map_texts(
    column: str, schema: str, func: Callable[[list[bytes]], Iterable[tuple]]
) -> Column:
    """Map a text column to a struct of `schema`. `func` takes a batch of UTF-8 texts and returns one tuple per text."""
    struct_type = StructType.fromDDL(schema)
    arrow_type = to_arrow_type(struct_type)

    @F.arrow_udf(struct_type)
    def run(texts: pa.Array) -> pa.Array:
        values = (text.as_py() for text in texts)
        return pa.array(
            [result for batch in blocks(values, len) for result in func(batch)],
            arrow_type,
        )

    return run(valid_text(column).cast("binary"))


def map_records(
    df: DataFrame,
    schema: StructType | str,
    func: Callable[[Iterator[dict]], Iterable[dict]],
) -> DataFrame:
    """Stream each partition's rows through `func` as dictionaries, producing rows of `schema`."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(struct_type)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch.slice(offset, BLOCK_ROWS)
            for batch in batches
            for offset in range(0, len(batch), BLOCK_ROWS)
        )
        for results in iter_batches(
            func(record for chunk in chunks for record in chunk.to_pylist()), BLOCK_ROWS
        ):
            yield pa.RecordBatch.from_pylist(results, arrow_schema)

    # Several copies of each batch are held off-heap, so lower Spark's 64 MB default unless the user has set a value.
    conf = df.sparkSession.conf
    conf.set(
        ARROW_BATCH_SETTING,
        conf.get(ARROW_BATCH_SETTING, None) or str(ARROW_BATCH_BYTES),
    )
    return df.mapInArrow(run, struct_type)


def map_groups(
    df: DataFrame,
    key: str,
    schema: StructType | str,
    func: Callable[[Iterator[dict]], Iterable[dict]],
    order: Sequence[str] = (),
) -> DataFrame:
    """Like `map_records`, but call `func` once per integer `key`. Consecutive keys go to different partitions.

    Unlike `applyInArrow`, this has negligible per-group overhead and streams each group's rows.
    """

    def apply_per_group(records: Iterator[dict]) -> Iterator[dict]:
        for _, group in groupby(records, itemgetter(key)):
            yield from func(group)

    num_partitions = get_default_task_count(df.sparkSession)
    partitioned = df.repartitionById(
        num_partitions, F.pmod(key, F.lit(num_partitions)).cast("int")
    )
    return map_records(
        partitioned.sortWithinPartitions(key, *order), schema, apply_per_group
    )


def blocks(items: Iterable, size_of: Callable[[Any], int]) -> Iterator[list]:
    """Yield consecutive batches of items, flushing each once it reaches `BLOCK_BYTES` or `BLOCK_ROWS`."""
    batch, batch_bytes = [], 0
    for item in items:
        batch.append(item)
        batch_bytes += size_of(item)
        if batch_bytes >= BLOCK_BYTES or len(batch) == BLOCK_ROWS:
            yield batch
            batch, batch_bytes = [], 0
    if batch:
        yield batch


def iter_batches(items: Iterable, batch_size: int) -> Iterator[list]:
    """Yield consecutive batches of at most `batch_size` items."""
    items = iter(items)
    while batch := list(islice(items, batch_size)):
        yield batch
