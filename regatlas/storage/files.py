"""Distributed reads and writes of named files of any size, performed on the executors."""

from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import accumulate

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from regatlas.functions.columns import with_sql_columns
from regatlas.operators.joins import union
from regatlas.session import get_default_task_count
from regatlas.storage import file_tasks
from regatlas.storage.folders import Location, OwnedFolder
from regatlas.storage.scratch import materialize

# Pickle the task functions by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(file_tasks)

# A multiple of every page and stripe size in use, so that no two tasks write to the same page or stripe.
SPLICE_BYTES = 256 * 2**20

_LISTING_SCHEMA = "name STRING, size BIGINT, changed_ns BIGINT"


def write_documents(
    fragments: DataFrame, folder: str, keep_identical: bool = False
) -> None:
    """Write sorted fragments to files that appear under their final names only when complete.

    `fragments` must be sorted within and across partitions. The first fragment of a file carries its
    `name`, the last has `ends` set, and each has some `text`. Existing files with the same name are
    overwritten; with `keep_identical`, files whose contents are unchanged are left untouched.

    In-progress files go to a staging folder next to `folder`, which is removed when the job ends or fails.
    It is left behind only if the application is killed.
    """
    spark = fragments.sparkSession
    target = Location(spark, folder)
    target.make_folder()
    _, path = file_tasks.resolve(target.uri())
    with OwnedFolder(spark, target.uri().rpartition("/")[0], "_unfinished") as staging:
        write_task = partial(
            file_tasks.write_runs,
            folder=path,
            staging=staging,
            keep_identical=keep_identical,
        )
        # Safe to collect: each task returns at most two small rows.
        parts = sorted(
            fragments.mapInArrow(
                write_task, "place BIGINT, name STRING, file STRING, size BIGINT"
            ).collect()
        )
        if parts:
            _concat_part_files(spark, parts, path, staging, keep_identical)


def supports_atomic_folder_move(spark: SparkSession, folder: str) -> bool:
    """Return whether the file system can move a folder atomically. Object stores copy its files one by one."""
    filesystem, _ = file_tasks.resolve(Location(spark, folder).uri())
    return filesystem.type_name in ("local", "hdfs")


def publish_folders(names: DataFrame, source: str, target: str) -> None:
    """Move the subfolders in the single-column `names` from `source` to `target`, and mark each as complete.

    If `supports_atomic_folder_move` is false, write the subfolders in place and pass the same folder as `source`
    and `target`. They are then published by their completion markers alone.
    """
    spark = names.sparkSession
    Location(spark, target).make_folder()
    source = Location(spark, source).uri()
    target = Location(spark, target).uri()
    task = partial(file_tasks.publish_folders, source=source, target=target)
    names.toDF("name").repartition(
        get_default_task_count(spark), "name"
    ).distinct().mapInArrow(task, "name STRING").count()


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return the `name`, `size` and `changed_ns` of every file under a folder, recursively.

    The tree is listed breadth-first, with the folders of each level distributed across tasks.
    """
    task = partial(file_tasks.list_folders, folder=Location(spark, folder).uri())
    levels = [
        materialize(spark.sql("SELECT '' AS name").mapInArrow(task, _LISTING_SCHEMA))
    ]
    while not (subfolders := levels[-1].where("size IS NULL").select("name")).isEmpty():
        levels.append(
            materialize(
                subfolders.repartition(
                    get_default_task_count(spark), "name"
                ).mapInArrow(task, _LISTING_SCHEMA)
            )
        )
    return union(levels).where("size IS NOT NULL")


def find_files(names: DataFrame, folder: str) -> DataFrame:
    """Look up the files in the single-column `names` in parallel, returning the same columns as `list_files`."""
    return names.mapInArrow(
        partial(file_tasks.look_up, folder=Location(names.sparkSession, folder).uri()),
        _LISTING_SCHEMA,
    )


def with_contents(files: DataFrame, folder: str) -> DataFrame:
    """Add a `content` column to a file listing. A file is opened only if the query needs that column for its row."""
    uri = Location(files.sparkSession, folder).uri()
    read_files = partial(file_tasks.read_whole, folder=uri)

    @F.arrow_udf("BINARY")
    def content(names: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return read_files(names)

    return files.withColumn("content", content("name"))


def read_chunks(
    files: DataFrame, folder: str, opening: bytes, cut: bytes, chunk_bytes: int
) -> DataFrame:
    """Read listed files in chunks of about `chunk_bytes`. See `file_tasks.read_chunks` for the split patterns."""
    spark = files.sparkSession
    ranges = files.selectExpr(
        "name",
        f"explode(sequence(0L, greatest(size - 1, 0L), {chunk_bytes}L)) AS start",
    )
    ranges = with_sql_columns(ranges, stop=f"start + {chunk_bytes}").repartition(
        get_default_task_count(spark), "name", "start"
    )
    task = partial(
        file_tasks.read_chunks,
        folder=Location(spark, folder).uri(),
        opening=opening,
        cut=cut,
    )
    chunk_schema = "name STRING, opening STRING, starts_at STRING, stops_at STRING, offset BIGINT, content BINARY"
    return ranges.mapInArrow(task, chunk_schema)


def _concat_part_files(
    spark: SparkSession,
    parts: Sequence[Row],
    folder: str,
    staging: str,
    keep_identical: bool,
) -> None:
    """Concatenate and publish files written by multiple tasks. The driver handles only names and sizes.

    Native concat is used where the storage supports it. On a mounted file system, tasks write to one file in parallel.
    Any other storage accepts only a single stream per file, so one task copies all of that file's parts.
    """

    def run_tasks(task: Callable, work_items: list[dict], **options: str) -> set[str]:
        if not work_items:
            return set()
        work_df, task = spark.createDataFrame(
            pa.Table.from_pylist(work_items)
        ), partial(task, staging=staging, **options)
        return {row.name for row in work_df.mapInArrow(task, "name STRING").collect()}

    start_indices = [index for index, part in enumerate(parts) if part.name is not None]
    part_groups = [
        parts[start:end]
        for start, end in zip(start_indices, [*start_indices[1:], len(parts)])
    ]
    if keep_identical:
        changed_names = run_tasks(
            file_tasks.compare,
            [span for group in part_groups for span in _spans(group, SPLICE_BYTES)],
            folder=folder,
        )
        part_groups = [group for group in part_groups if group[0].name in changed_names]

    full_spans = [span for group in part_groups for span in _spans(group, None)]
    if isinstance(file_tasks.resolve(staging)[0], fs.LocalFileSystem):
        run_tasks(
            file_tasks.splice,
            [span for group in part_groups for span in _spans(group, SPLICE_BYTES)],
        )
    elif Location(spark, staging).can_join_files():
        for group, full_span in zip(part_groups, full_spans):
            Location(spark, staging).join_files([part.file for part in group])
            full_span["target"] = group[0].file
    else:
        run_tasks(file_tasks.splice, full_spans)
    run_tasks(file_tasks.publish_files, full_spans, folder=folder)


def _spans(parts: Sequence[Row], span_bytes: int | None) -> Iterator[dict]:
    """Split a file into spans of `span_bytes` (one span if None), each with its byte `ranges` in the part files."""
    part_offsets = [0, *accumulate(part.size for part in parts)]
    file_info = {
        "name": parts[0].name,
        "target": f"{parts[0].file}.joined",
        "size": part_offsets[-1],
    }
    step = span_bytes or part_offsets[-1]
    for offset in range(0, part_offsets[-1], step):
        end = min(offset + step, part_offsets[-1])
        ranges = []
        for index in range(
            bisect_right(part_offsets, offset) - 1, bisect_left(part_offsets, end)
        ):
            range_start = max(offset, part_offsets[index])
            range_end = min(end, part_offsets[index + 1])
            ranges.append(
                {
                    "file": parts[index].file,
                    "start": range_start - part_offsets[index],
                    "size": range_end - range_start,
                }
            )
        yield file_info | {"offset": offset, "ranges": ranges}
