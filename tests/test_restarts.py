"""Tests that tables, merges and streaming queries produce the same results after a failure and restart."""

import time
from dataclasses import replace
from datetime import timedelta
from functools import partial
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from regatlas.jobs.catalog import FieldCatalog
from regatlas.jobs.convert import IncrementalConverter
from regatlas.sources.store import SCHEMAS, Store
from regatlas.storage import tables
from regatlas.storage.folders import Location
from regatlas.storage.scratch import scratch_scope, get_shared_folder, materialize
from regatlas.storage.tables import KeyedTable, LogTable, Table
from regatlas.streaming import intake, publishing, rows
from regatlas.streaming.runner import replay_table
from tests.support.frames import assert_same_rows, run_duckdb_query, collect_rows
from tests.support.model import expected_folder, read_folder
from tests.support.stops import InjectedFailure, stop_after_commit, stop_before_commit
from tests.support.workbooks import (
    START_TIME,
    UART,
    Workbook,
    to_arrow_table,
    write_store,
)


class StreamInput:
    """File stream source for one table. Each `deliver` call adds one micro-batch."""

    def __init__(self, spark, parent_dir, table):
        self.table = table
        self.folder = parent_dir / f"inbox-{table}"
        self.folder.mkdir()
        self.stream = (
            spark.readStream.schema(SCHEMAS[table])
            .option("maxFilesPerTrigger", 1)
            .parquet(str(self.folder))
        )

    def deliver(self, *records):
        staging_path = self.folder / "_incoming"
        pq.write_table(to_arrow_table(self.table, records), staging_path)
        staging_path.rename(self.folder / f"{len(list(self.folder.iterdir()))}.parquet")


def run_with_failure_and_restart(start_query, table, nth=1):
    """Fail a query between a table commit and its checkpoint commit, then restart it to replay the micro-batch."""
    with pytest.raises(StreamingQueryException), stop_after_commit(table, nth):
        start_query().awaitTermination()
    start_query().awaitTermination()


def test_replaced_table_exposes_only_new_rows_to_all_readers(spark, tmp_path):
    table = Table(spark, str(tmp_path / "numbers"))
    table.replace(spark.range(2))
    with pytest.raises(InjectedFailure), stop_before_commit("numbers"):
        table.replace(spark.range(50))
    assert table.read().count() == 2
    table.replace(table.read().selectExpr("id + 7 AS id"))
    for result in (
        table.read(),
        spark.read.parquet(table.path),
        pq.read_table(table.path),
    ):
        assert sorted(collect_rows(result, "id")) == [(7,), (8,)]


def test_log_table_writes_are_atomic(spark, tmp_path):
    table = LogTable(spark, str(tmp_path / "numbers"), "id BIGINT", ["id"])
    assert table.read().count() == 0
    first_snapshot_df = table.replace(spark.range(2))
    with pytest.raises(InjectedFailure), stop_before_commit("numbers"):
        table.replace(spark.range(50))
    table.append(spark.range(1))
    assert sorted(
        collect_rows(LogTable(spark, table.path, "id BIGINT", ["id"]).read())
    ) == [(0,), (0,), (1,)]
    assert table.replace(spark.range(5)).count() == 5
    assert first_snapshot_df.count() == 2
    assert spark.read.schema("id BIGINT").parquet(table.path).count() == 0


def test_compacting_small_commits_preserves_base_files_and_tombstones(
    spark, tmp_path, monkeypatch
):
    def make_df(start, end):
        return spark.range(start, end).selectExpr(
            "id", f"sha2(string(id + {end}), 256) AS value"
        )

    monkeypatch.setattr(tables, "MAX_LIVE_COMMITS", 2)
    table = KeyedTable(
        spark, str(tmp_path), ["id"], "id BIGINT, value STRING", buckets=4
    )
    base_files = set(table.replace(make_df(0, 5000)).inputFiles())
    table.upsert(make_df(0, 1), withdraw=make_df(9, 10))
    table.upsert(make_df(0, 2))
    assert len(table.live_commits()) == 2 and base_files < set(
        table.read().inputFiles()
    )
    assert_same_rows(
        table.read(), make_df(2, 5000).where("id <> 9").union(make_df(0, 2))
    )


def test_bucket_count_grows_with_log_table_and_lookups_find_all_rows(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "MAX_LIVE_COMMITS", 2)
    monkeypatch.setattr(tables, "BUCKET_BYTES", 1000)
    table = LogTable(spark, str(tmp_path), "id BIGINT", ["id"], buckets=2)
    for _ in range(4):
        table.append(spark.range(200))
    compacted_commit, latest_commit = table.live_commits()
    assert (
        compacted_commit.buckets > latest_commit.buckets == 2
        and table.read().count() == 800
    )
    pruned_df = table.read(near=spark.range(7, 8))
    assert pruned_df.where("id = 7").count() == 4 and pruned_df.count() < 300


def test_keyed_table_upserts_and_deletes_by_key_across_compaction(
    spark, tmp_path, monkeypatch
):
    def make_df(*pairs):
        return spark.createDataFrame(pairs, "key STRING, value INT")

    monkeypatch.setattr(tables, "MAX_LIVE_COMMITS", 2)
    table = KeyedTable(spark, str(tmp_path), ["key"], "key STRING, value INT")
    table.upsert(make_df(("a", 1), ("a", 2), ("b", 3), ("c", 4), (None, 5)))
    table.upsert(make_df(("a", 6), (None, 7)), withdraw=make_df(("a", 0), ("b", 0)))
    assert_same_rows(table.read(), [("a", 6), ("c", 4), (None, 7)])
    table.upsert(make_df(("c", 8)))
    assert len(table.live_commits()) == 1
    assert_same_rows(table.read(), [("a", 6), ("c", 8), (None, 7)])


def test_materialized_data_is_stored_in_shared_folder_until_scope_exits(spark):
    with scratch_scope(spark):
        staged_file = Location(spark, materialize(spark.range(3)).inputFiles()[0])
        assert staged_file.exists() and staged_file.uri().startswith(
            Location(spark, get_shared_folder(spark)).uri()
        )
    assert not staged_file.exists()


def test_cluster_without_shared_folder_raises():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(cluster_session)


def test_interrupted_or_repeated_merge_matches_full_catalog_rebuild(spark, tmp_path):
    hour = timedelta(hours=1)
    originals = [
        Workbook(n, path=path)
        for n, path in enumerate(["shrinks", "empties", "breaks", "overtaken"])
    ]
    changes = [
        {"sheets": {"uart": UART[:2]}},
        {"sheets": {}},
        {"blocks": []},
        {"sheets": {}, "saved": -hour},
    ]
    updates = [
        replace(workbook, **{"id": workbook.id + 10, "saved": hour, **change})
        for workbook, change in zip(originals, changes)
    ]
    store_dir = write_store(tmp_path / "store", originals + updates)
    store = Store.read(spark, store_dir)
    catalog = FieldCatalog(spark, str(tmp_path / "out"))
    batch_df = store.workbooks.where("workbook_id >= 10")

    catalog.rebuild(store.only(store.workbooks.where("workbook_id < 10")))
    with pytest.raises(InjectedFailure), stop_after_commit("fields"):
        catalog.merge(store, batch_df)
    for _ in range(2):
        catalog.merge(store, batch_df)
        assert_same_rows(
            catalog.fields.read(),
            collect_rows(run_duckdb_query(store_dir, "build_field_catalog")),
        )
        assert_same_rows(
            catalog.status(),
            collect_rows(run_duckdb_query(store_dir, "catalog_freshness")),
        )


def test_restarted_conversion_stream_matches_full_conversion(
    spark, odd_store, tmp_path
):
    stream = replay_table(spark, odd_store, "workbook_files", batches=2)
    run_with_failure_and_restart(
        lambda: publishing.start_conversion(stream, str(tmp_path)), "quarantine", nth=2
    )
    assert read_folder(tmp_path / "xml") == expected_folder(odd_store)

    manifest = run_duckdb_query(odd_store, "export_components").to_pylist()
    expected = []
    for name in {row["xml_name"] for row in manifest}:
        entries = [row for row in manifest if row["xml_name"] == name]
        written_entry = next((row for row in entries if row["status"] == "written"), {})
        n_rejected = sum(row["status"] == "rejected" for row in entries)
        expected.append(
            (
                name,
                written_entry.get("workbook_id"),
                len(entries) - n_rejected,
                n_rejected,
                written_entry.get("n_registers"),
                written_entry.get("n_fields"),
            )
        )
    converter = IncrementalConverter(spark, str(tmp_path))
    assert_same_rows(converter.status(), expected)
    assert converter.quarantine.read().count() == sum(row[3] for row in expected)


def test_restarted_catalog_stream_matches_full_catalog_rebuild(
    spark, odd_store, tmp_path
):
    workbook_stream = replay_table(spark, odd_store, "workbooks", batches=2)
    store = Store.read(spark, odd_store)
    run_with_failure_and_restart(
        lambda: publishing.start_catalog(workbook_stream, store, str(tmp_path)),
        "versions",
    )
    catalog = FieldCatalog(spark, str(tmp_path))
    assert_same_rows(
        catalog.fields.read(),
        collect_rows(run_duckdb_query(odd_store, "build_field_catalog")),
    )
    assert_same_rows(
        catalog.status(), collect_rows(run_duckdb_query(odd_store, "catalog_freshness"))
    )


def test_late_row_can_reduce_sheet_totals(spark, tmp_path):
    source = StreamInput(spark, tmp_path, "register_rows")
    output_dir = str(tmp_path)
    array_row = (1, "s", 2, "0x0", "r{n}, n=0~3", "f", "[7:0]", "8")
    source.deliver(array_row, (1, "other", 1, "0x0", "a", "f", "[0]", "1"))
    rows.start_register_totals(source.stream, output_dir).awaitTermination()
    assert_same_rows(
        rows.get_totals_table(spark, output_dir).read(),
        [(1, "s", 1, 2, 4, 4, 32), (1, "other", 1, 1, 1, 1, 1)],
    )

    source.deliver(array_row, (1, "s", 1, "0x0", "plain", "rsvd", "[15:8]", "8"))
    run_with_failure_and_restart(
        lambda: rows.start_register_totals(source.stream, output_dir), "rows"
    )
    assert_same_rows(
        rows.get_totals_table(spark, output_dir).read(),
        [(1, "s", 2, 2, 1, 1, 16), (1, "other", 1, 1, 1, 1, 1)],
    )


def test_late_row_triggers_read_of_only_its_sheet_bucket(spark, tmp_path):
    source = StreamInput(spark, tmp_path, "register_rows")
    output_dir = str(tmp_path)
    source.deliver(
        *(
            (workbook_id, "s", 1, "0x0", "r", "f", "[0]", "1")
            for workbook_id in range(40)
        )
    )
    rows.start_register_totals(source.stream, output_dir).awaitTermination()
    received_table = rows.get_received_rows_table(spark, output_dir)
    bucket_files = received_table.read(
        near=spark.sql("SELECT 0L AS workbook_id, 's' AS sheet")
    ).inputFiles()
    other_files = set(received_table.read().inputFiles()) - set(bucket_files)
    assert len(other_files) > 8 * len(bucket_files)
    # Corrupt the other buckets so that any attempt to read them fails.
    for file in other_files:
        Path(urlparse(file).path).write_text("no Parquet")

    source.deliver((0, "s", 2, None, None, "g", "[1]", "1"))
    rows.start_register_totals(source.stream, output_dir).awaitTermination()
    assert collect_rows(
        rows.get_totals_table(spark, output_dir).read().where("n_fields = 2")
    ) == [(0, "s", 2, 2, 1, 2, 2)]


def test_late_matching_row_clears_mapping_warning(spark, tmp_path):
    block_source = StreamInput(spark, tmp_path, "address_rows")
    sheet_source = StreamInput(spark, tmp_path, "sheets")

    def start_query():
        return rows.start_block_mapping(
            block_source.stream, sheet_source.stream, str(tmp_path)
        )

    def read_mapping():
        return rows.get_mapping_table(spark, str(tmp_path)).read()

    block_source.deliver((1, 1, "uart"), (1, 2, None))
    sheet_source.deliver((1, "spi", 1), (1, "version", 2))
    start_query().awaitTermination()
    warnings_df = read_mapping().where("warning IS NOT NULL").select("name", "warning")
    assert_same_rows(
        warnings_df,
        [("uart", "unmapped_block"), (None, "unmapped_block"), ("spi", "orphan_sheet")],
    )

    block_source.deliver((1, 1, "uart"), (1, 3, "spi"))
    sheet_source.deliver((1, "uart", 3), (1, "spi", 1))
    run_with_failure_and_restart(start_query, "mapping")
    assert collect_rows(rows.aggregate_mapping_counts(read_mapping())) == [(1, 2, 1, 0)]


def test_alerts_are_deduplicated_across_restart(spark, tmp_path):
    source = StreamInput(spark, tmp_path, "register_rows")
    invalid_row = (1, "s", 1, None, None, None, None, "8.0", "R")
    padding_row = (1, "s", 2, None, None, "rsvd", None, "", "R")
    for batch in ([invalid_row, invalid_row], [invalid_row, padding_row]):
        source.deliver(*batch)
        rows.start_cell_alerts(source.stream, str(tmp_path)).awaitTermination()
    assert_same_rows(
        rows.read_stored_alerts(spark, str(tmp_path)),
        [
            (1, "s", 1, "bad_width", "8.0"),
            (1, "s", 1, "unknown_attribute", "R"),
            (1, "s", 2, "bad_width", ""),
        ],
    )


def test_polling_stream_processes_new_rows_while_running(spark, tmp_path):
    source = StreamInput(spark, tmp_path, "register_rows")
    query = rows.start_cell_alerts(
        source.stream, str(tmp_path), interval="100 milliseconds"
    )
    try:
        for row_idx in (1, 2):
            source.deliver((1, "s", row_idx, None, None, None, None, "wide"))
            deadline = time.monotonic() + 120
            while rows.read_stored_alerts(spark, str(tmp_path)).count() < row_idx:
                assert query.isActive and time.monotonic() < deadline
                query.processAllAvailable()
    finally:
        query.stop()


def test_late_save_merges_sessions_and_is_counted_by_event_date(spark, tmp_path):
    def make_save_event(workbook_id, minutes, delay=timedelta()):
        modified_at = START_TIME + timedelta(minutes=minutes)
        return workbook_id, "team/a.xlsx", modified_at, modified_at + delay

    source = StreamInput(spark, tmp_path, "workbooks")
    jobs = {
        "sessions": intake.start_save_sessions,
        "intake": intake.start_intake_counts,
    }
    source.deliver(make_save_event(1, 0), make_save_event(2, 60))
    for table, start_query in jobs.items():
        start_query(source.stream, f"{tmp_path}/{table}").awaitTermination()
    assert intake.get_sessions_table(spark, f"{tmp_path}/sessions").read().count() == 2

    source.deliver(make_save_event(3, 30, delay=timedelta(days=50)))
    for table, start_query in jobs.items():
        run_with_failure_and_restart(
            partial(start_query, source.stream, f"{tmp_path}/{table}"), table
        )
    sessions_df = intake.get_sessions_table(spark, f"{tmp_path}/sessions").read()
    assert collect_rows(sessions_df) == [
        ("team/a.xlsx", START_TIME, START_TIME + timedelta(hours=1), 3, 2)
    ]
    counts_df = intake.get_intake_table(spark, f"{tmp_path}/intake").read()
    assert collect_rows(counts_df) == [("team", START_TIME.date(), 3, 0, 1, 50 * 86400)]
