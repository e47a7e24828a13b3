"""Tests for the distributed file sink, independent of XML rendering."""

import os
from pathlib import Path

import pytest
from pyarrow import fs
from pyspark import TaskContext
from pyspark.errors import PythonException

from regatlas.storage import file_tasks, files, folders
from regatlas.storage.files import (
    list_files,
    supports_atomic_folder_move,
    publish_folders,
    write_documents,
)
from regatlas.storage.folders import Location
from tests.support.frames import collect_rows, setting

EXPECTED = {
    "a": "0é",
    "b": "".join(f"{n}é" for n in range(1, 90)),
    "c": "".join(f"{n}é" for n in range(90, 100)),
}


@pytest.fixture
def fragments(spark):
    """Yield fragments of three files in five multi-batch partitions. The second file spans all partitions."""
    name_expr = "CASE id WHEN 0 THEN 'a' WHEN 1 THEN 'b' WHEN 90 THEN 'c' END AS name"
    with setting(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        yield spark.range(0, 100, 1, 5).selectExpr(
            name_expr, "id IN (0, 89, 99) AS ends", "concat(id, 'é') AS text"
        )


def read_folder_contents(folder):
    return {
        str(path.relative_to(folder)): path.read_text("utf-8")
        for path in folder.rglob("*")
        if path.is_file()
    }


def inject_task_failures(monkeypatch, num_failures):
    """Fail the first `num_failures` attempts of every task after they have written a few fragments."""
    write_runs = file_tasks.write_runs

    def fail_mid_write(batches):
        if TaskContext.get().attemptNumber() < num_failures:
            yield next(batches).slice(0, 3)
            raise OSError("a lost executor, made up for the test")
        yield from batches

    monkeypatch.setattr(
        file_tasks,
        "write_runs",
        lambda batches, **options: write_runs(fail_mid_write(batches), **options),
    )


def test_retried_tasks_write_each_file_once(fragments, tmp_path, monkeypatch):
    inject_task_failures(monkeypatch, 1)
    monkeypatch.setattr(files, "SPLICE_BYTES", 32)
    write_documents(fragments, str(tmp_path / "out"))
    assert read_folder_contents(tmp_path) == {
        f"out/{name}": text for name, text in EXPECTED.items()
    }


def test_failed_job_leaves_no_partial_file_and_preserves_existing_file(
    fragments, tmp_path, monkeypatch
):
    (tmp_path / "out").mkdir()
    (tmp_path / "out/b").write_text("old")
    inject_task_failures(monkeypatch, 99)
    with pytest.raises(PythonException):
        write_documents(fragments, str(tmp_path / "out"))
    assert read_folder_contents(tmp_path / "out") in (
        {"b": "old"},
        {"a": EXPECTED["a"], "b": "old"},
    )


@pytest.fixture
def remote_storage(monkeypatch):
    """Simulate unmounted remote storage using the local file system."""

    def resolve_as_remote(uri):
        return fs.SubTreeFileSystem(os.sep, fs.LocalFileSystem()), uri.removeprefix(
            "file:/"
        )

    monkeypatch.setattr(file_tasks, "resolve", resolve_as_remote)
    monkeypatch.setattr(files, "SPLICE_BYTES", 32)


@pytest.mark.usefixtures("remote_storage")
def test_stream_only_storage_produces_same_files(fragments, tmp_path):
    write_documents(fragments, str(tmp_path / "out"))
    assert read_folder_contents(tmp_path / "out") == EXPECTED


@pytest.mark.usefixtures("remote_storage")
def test_tasks_do_not_copy_parts_when_storage_supports_concat(
    fragments, tmp_path, monkeypatch
):
    class FakeConcatFileSystem:
        """Fake Hadoop file system that supports native concat, as HDFS does."""

        def __init__(self, system):
            self.system = system

        def __getattr__(self, name):
            return {"hasPathCapability": lambda *_: True}.get(name) or getattr(
                self.system, name
            )

        def concat(self, target, sources):
            assert len(sources) <= folders.FILES_PER_JOIN
            with open(target.toUri().getPath(), "ab") as target_file:
                target_file.writelines(
                    Path(source.toUri().getPath()).read_bytes() for source in sources
                )

    def init_with_concat(location, spark, path, original_init=Location.__init__):
        original_init(location, spark, path)
        location._system = FakeConcatFileSystem(location._system)

    monkeypatch.setattr(Location, "__init__", init_with_concat)
    monkeypatch.setattr(folders, "FILES_PER_JOIN", 3)
    monkeypatch.delattr(file_tasks, "splice")
    write_documents(fragments, str(tmp_path / "out"))
    assert read_folder_contents(tmp_path / "out") == EXPECTED


def test_documents_are_compared_on_executors_and_not_rewritten_if_identical(
    fragments, tmp_path, monkeypatch
):
    original_blocks = file_tasks._blocks

    def read_blocks_on_executor(*args):
        assert TaskContext.get()
        return original_blocks(*args)

    monkeypatch.setattr(file_tasks, "_blocks", read_blocks_on_executor)
    monkeypatch.setattr(files, "SPLICE_BYTES", 32)
    output_dir = tmp_path / "out"

    def write_and_get_replaced_files():
        inodes_before = {path.name: path.stat().st_ino for path in output_dir.iterdir()}
        write_documents(fragments, str(output_dir), keep_identical=True)
        assert read_folder_contents(output_dir) == EXPECTED
        return {
            path.name
            for path in output_dir.iterdir()
            if path.stat().st_ino != inodes_before[path.name]
        }

    write_documents(fragments, str(output_dir))
    assert write_and_get_replaced_files() == set()
    (output_dir / "b").write_text(EXPECTED["b"].replace("77", "00"), "utf-8")
    assert write_and_get_replaced_files() == {"b"}


def test_directory_tree_is_listed_by_multiple_tasks(spark, tmp_path, monkeypatch):
    root = tmp_path / "tree"
    original_entries = file_tasks._entries
    names = ["top", *(f"team{n}/project{m}/file" for n in range(4) for m in range(3))]
    for name in names:
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_text(name)

    def list_and_record_partition(filesystem, folder):
        Path(tmp_path, f"task-{TaskContext.get().partitionId()}").touch()
        return original_entries(filesystem, folder)

    monkeypatch.setattr(file_tasks, "_entries", list_and_record_partition)
    assert dict(collect_rows(list_files(spark, str(root)), "name", "size")) == {
        name: len(name) for name in names
    }
    assert len(list(tmp_path.glob("task-*"))) > 1


@pytest.mark.usefixtures("remote_storage")
def test_publish_writes_success_marker_when_atomic_move_is_unsupported(spark, tmp_path):
    for name in ("done", "unfinished"):
        (tmp_path / name).mkdir()
        (tmp_path / name / "a").write_text(name)
    assert not supports_atomic_folder_move(spark, str(tmp_path))
    publish_folders(spark.sql("SELECT 'done'"), str(tmp_path), str(tmp_path))
    assert dict(collect_rows(list_files(spark, str(tmp_path)), "name", "size")) == {
        "done/a": 4,
        "done/_SUCCESS": 0,
        "unfinished/a": 10,
    }
