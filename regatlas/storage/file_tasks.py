"""Executor-side file operations on workbook and document folders.

Each document must be named after its workbook, and every workbook must be discovered. However, Spark's
writers generate their own file names, and its readers skip empty files and names that begin with a dot
or an underscore. These tasks therefore access shared storage through Arrow instead.
"""

import os
import re
import uuid
from collections.abc import Iterable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext

Batches = Iterator[pa.RecordBatch]

COPY_BUFFER_BYTES = 2**20
NAMES_PER_BATCH = 10_000
# Empty marker file indicating that a published folder is complete.
SUCCESS_MARKER = "_SUCCESS"
# Maximum number of bytes a delimiter pattern may need to match, including lookahead.
_MAX_DELIMITER_BYTES = 2**13


def resolve(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style URI to an Arrow file system and path."""
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), "/" + uri.removeprefix("file:").lstrip("/")
    root, path = re.fullmatch(
        r"(\w+://[^/]*)(.*)", re.sub(r"^s3[an]:", "s3:", uri), re.DOTALL
    ).groups()
    system, base_path = fs.FileSystem.from_uri(root)
    return system, base_path.rstrip("/") + path


def write_runs(
    batches: Batches, folder: str, staging: str, keep_identical: bool
) -> Batches:
    """Write the sorted fragments of one partition, publishing complete documents immediately.

    The partition may begin or end mid-document. The resulting part files (at most two) stay in `staging` and
    their metadata is yielded. Every attempt uses unique file names, so a retry can't collide with a lost task.
    """
    system, staging_path = resolve(staging)
    parts, part, stream = [], None, None
    for name, text, is_document_end in _iter_document_segments(batches):
        if stream is None:
            part = {"name": name, "file": uuid.uuid4().hex, "size": 0}
            stream = system.open_output_stream(f"{staging_path}/{part['file']}")
        part["size"] += stream.write(text)
        if is_document_end:
            stream.close()
            stream = None
            staged_file = f"{staging_path}/{part['file']}"
            destination = f"{folder}/{part['name']}"
            if part["name"] is None:
                parts.append(part)
            elif not (
                keep_identical
                and _content_matches(
                    system, destination, part["size"], 0, _blocks(system, staged_file)
                )
            ):
                _publish(system, staged_file, destination)
    if stream is not None:
        stream.close()
        parts.append(part)
    first_part_idx = 2 * TaskContext.get().partitionId()
    schema = pa.schema(
        {
            "place": pa.int64(),
            "name": pa.string(),
            "file": pa.string(),
            "size": pa.int64(),
        }
    )
    yield pa.RecordBatch.from_pylist(
        [
            part | {"place": part_idx}
            for part_idx, part in enumerate(parts, first_part_idx)
        ],
        schema,
    )


def compare(batches: Batches, folder: str, staging: str) -> Batches:
    """Yield the `name` of each published file whose `size`, or content at `offset`, differs from the staged data."""
    system, path = resolve(staging)
    for task in _iter_records(batches):
        if not _content_matches(
            system,
            f"{folder}/{task['name']}",
            task["size"],
            task["offset"],
            _read_byte_ranges(system, path, task),
        ):
            yield pa.record_batch({"name": [task["name"]]})


def splice(batches: Batches, staging: str) -> Batches:
    """Copy the given byte ranges of part files into each `target` file, starting at `offset`."""
    system, path = resolve(staging)
    for task in _iter_records(batches):
        if isinstance(system, fs.LocalFileSystem):
            target = open(
                os.open(f"{path}/{task['target']}", os.O_WRONLY | os.O_CREAT, 0o666),
                "wb",
            )
            target.seek(task["offset"])
        else:
            target = system.open_output_stream(f"{path}/{task['target']}")
        with target:
            target.writelines(_read_byte_ranges(system, path, task))
        yield pa.record_batch({"name": [task["name"]]})


def publish_files(batches: Batches, folder: str, staging: str) -> Batches:
    """Move each staged `target` file to its final `name`, unless an earlier task attempt already did."""
    system, path = resolve(staging)
    for task in _iter_records(batches):
        staged_file = f"{path}/{task['target']}"
        destination = f"{folder}/{task['name']}"
        if (
            _exists(system, staged_file)
            or system.get_file_info(destination).size != task["size"]
        ):
            _publish(system, staged_file, destination)
        yield pa.record_batch({"name": [task["name"]]})


def publish_folders(batches: Batches, source: str, target: str) -> Batches:
    """Move each named folder from `source` to `target` unless it already exists, then write its success marker."""
    (system, source), (_, target) = resolve(source), resolve(target)
    for batch in batches:
        for name in batch.column(0).to_pylist():
            if not _exists(system, f"{target}/{name}"):
                system.move(f"{source}/{name}", f"{target}/{name}")
            system.open_output_stream(f"{target}/{name}/{SUCCESS_MARKER}").close()
        yield batch


def list_folders(batches: Batches, folder: str) -> Batches:
    """List each subfolder non-recursively. Folders have a trailing slash in `name` and a null `size`."""
    system, path = resolve(folder)
    entries = (
        entry
        for task in _iter_records(batches)
        for entry in _entries(system, f"{path}/{task['name']}")
    )
    while entry_batch := list(islice(entries, NAMES_PER_BATCH)):
        yield _build_listing_batch(
            [
                entry
                for entry in entry_batch
                if entry.type in (fs.FileType.File, fs.FileType.Directory)
            ],
            path,
        )


def look_up(batches: Batches, folder: str) -> Batches:
    """Yield the name, size and modification time of each named file that exists in the folder."""
    system, path = resolve(folder)
    for batch in batches:
        entries = system.get_file_info(
            [f"{path}/{name}" for name in batch.column(0).to_pylist()]
        )
        yield _build_listing_batch([entry for entry in entries if entry.is_file], path)


def read_whole(batches: Iterator[pa.Array], folder: str) -> Iterator[pa.Array]:
    """Yield the content of each named file, flushing whenever the buffer fills to limit memory usage."""
    system, path = resolve(folder)
    for names in batches:
        contents, buffered_bytes = [], 0
        for n_read, name in enumerate(names.to_pylist(), 1):
            with system.open_input_file(f"{path}/{name}") as file:
                contents.append(file.read())
            buffered_bytes += len(contents[-1])
            if buffered_bytes >= COPY_BUFFER_BYTES or n_read == len(names):
                yield pa.array(contents, pa.binary())
                contents, buffered_bytes = [], 0


def read_chunks(batches: Batches, folder: str, opening: bytes, cut: bytes) -> Batches:
    """Read byte ranges of files, advancing both boundaries to the end of the next match of the `cut` delimiter.

    Each chunk has its `content`, plus the delimiter's capture group at each boundary in `starts_at` and `stops_at`
    (null at the start and end of the file). It also carries the file's first match of `opening`, whose capture
    group is substituted for every `%(opening)b` in `cut`.
    """
    system, path = resolve(folder)
    string_fields = dict.fromkeys(
        ("name", "opening", "starts_at", "stops_at"), pa.string()
    )
    schema = pa.schema(string_fields | {"offset": pa.int64(), "content": pa.binary()})
    chunks, buffered_bytes = [], 0
    for task in _iter_records(batches):
        with system.open_input_file(f"{path}/{task['name']}") as file:
            _, opening_match = _find_next_match(file, 0, opening)
            pattern = cut % {
                b"opening": re.escape(opening_match[1] if opening_match else b"")
            }
            start, start_match = (
                _find_next_match(file, task["start"], pattern)
                if task["start"]
                else (0, None)
            )
            stop, stop_match = _find_next_match(file, task["stop"], pattern)
            if start < stop or not task["start"]:
                match_groups = ((opening_match, 0), (start_match, 1), (stop_match, 1))
                captures = (
                    match and match[group].decode(errors="replace")
                    for match, group in match_groups
                )
                chunks.append(
                    dict(
                        zip(
                            schema.names,
                            (
                                task["name"],
                                *captures,
                                start,
                                file.read_at(stop - start, start),
                            ),
                        )
                    )
                )
                buffered_bytes += stop - start
        if buffered_bytes >= COPY_BUFFER_BYTES:
            yield pa.RecordBatch.from_pylist(chunks, schema)
            chunks, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(chunks, schema)


def _iter_records(batches: Batches) -> Iterator[dict]:
    return (record for batch in batches for record in batch.to_pylist())


def _iter_document_segments(
    batches: Batches,
) -> Iterator[tuple[str | None, pa.Buffer, bool]]:
    """Yield each contiguous run of one document's fragments as a zero-copy `(name, bytes, is_document_end)` tuple."""
    for batch in batches:
        texts = batch["text"].cast(pa.large_string())
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, np.int64)[texts.offset :]
        is_document_end = batch["ends"].to_numpy(zero_copy_only=False)
        boundaries = sorted(
            {0, *(np.flatnonzero(is_document_end) + 1).tolist(), len(batch)}
        )
        for start, stop in zip(boundaries, boundaries[1:]):
            yield batch["name"][start].as_py(), data[
                offsets[start] : offsets[stop]
            ], is_document_end[stop - 1]


def _publish(system: fs.FileSystem, staged_file: str, destination: str) -> None:
    """Move a staged file to its destination in a single operation, overwriting any existing file."""
    system.create_dir(destination.rpartition("/")[0])
    system.move(staged_file, destination)


def _exists(system: fs.FileSystem, path: str) -> bool:
    return system.get_file_info(path).type != fs.FileType.NotFound


def _blocks(
    system: fs.FileSystem, path: str, start: int = 0, size: int | None = None
) -> Iterator[bytes]:
    with system.open_input_file(path) as file:
        stop = file.size() if size is None else start + size
        for offset in range(start, stop, COPY_BUFFER_BYTES):
            yield file.read_at(min(COPY_BUFFER_BYTES, stop - offset), offset)


def _read_byte_ranges(
    system: fs.FileSystem, folder: str, task: dict
) -> Iterator[bytes]:
    for byte_range in task["ranges"]:
        yield from _blocks(
            system,
            f"{folder}/{byte_range['file']}",
            byte_range["start"],
            byte_range["size"],
        )


def _content_matches(
    system: fs.FileSystem, path: str, size: int, offset: int, blocks: Iterable[bytes]
) -> bool:
    """Return whether the file exists, has the given `size` and matches `blocks` starting at `offset`."""
    if system.get_file_info(path).size != size:
        return False
    with system.open_input_file(path) as file:
        file.seek(offset)
        return all(block == file.read(len(block)) for block in blocks)


def _entries(system: fs.FileSystem, folder: str) -> Iterator[fs.FileInfo]:
    if isinstance(system, fs.LocalFileSystem):
        # Unlike Arrow's directory listing, `os.scandir` streams its entries.
        with os.scandir(folder) as entries:
            yield from (system.get_file_info(entry.path) for entry in entries)
    else:
        yield from system.get_file_info(fs.FileSelector(folder.removesuffix("/")))


def _build_listing_batch(entries: list[fs.FileInfo], folder: str) -> pa.RecordBatch:
    names = [
        entry.path[len(folder) + 1 :] + ("" if entry.is_file else "/")
        for entry in entries
    ]
    return pa.record_batch(
        {
            "name": pa.array(names, pa.string()),
            "size": pa.array(
                [entry.size if entry.is_file else None for entry in entries], pa.int64()
            ),
            "changed_ns": pa.array([entry.mtime_ns for entry in entries], pa.int64()),
        }
    )


def _find_next_match(
    file: pa.NativeFile, position: int, pattern: bytes
) -> tuple[int, re.Match | None]:
    """Return `(end_offset, match)` for the next match of a pattern, or `(file_size, None)` if there is none."""
    for start in range(position, file.size(), 2**16):
        if match := re.search(
            pattern, file.read_at(2**16 + _MAX_DELIMITER_BYTES, start)
        ):
            return start + match.end(), match
    return file.size(), None
