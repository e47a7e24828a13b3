"""End-to-end tests for converting spreadsheet files to XML documents."""

from dataclasses import replace
from datetime import timedelta

import pytest

from regatlas.cli import main
from regatlas.jobs import convert
from regatlas.jobs.convert import IncrementalConverter, convert_folders_strict
from regatlas.operators.versions import newest_arrivals
from regatlas.plans import components, files, streams
from regatlas.sources.store import Store
from regatlas.sources.workbooks import load_store
from regatlas.storage.tables import Table
from tests.support.frames import assert_same_rows, run_duckdb_query, collect_rows
from tests.support.model import expected_folder, read_folder
from tests.support.workbooks import (
    START_TIME,
    UART,
    Workbook,
    make_files_df,
    write_store,
)

HOUR = timedelta(hours=1)
TRUNCATED_SHEETS = {"uart": UART[:3]}
# The last two workbooks produce invalid output file names: one is too long and one contains a NUL character.
EDGE_CASE_PATH_WORKBOOKS = [
    Workbook(1, path="a/sound.xlsx"),
    Workbook(2, path=f"b/{'寄' * 90}.xlsx"),
    Workbook(3, path="c/\0.xlsx"),
]


def test_file_conversion_matches_duckdb_on_loaded_tables(spark, odd_store, tmp_path):
    manifest_df = files.convert_workbooks(spark, odd_store, str(tmp_path))
    assert_same_rows(
        manifest_df.drop("path", "error_codes"),
        collect_rows(run_duckdb_query(odd_store, "export_components")),
    )
    assert read_folder(tmp_path / "xml") == expected_folder(odd_store)

    issues_df = Table(spark, f"{tmp_path}/issues").read()
    assert_same_rows(
        issues_df.where("severity <> 'note'"),
        collect_rows(run_duckdb_query(odd_store, "all_issues")),
    )
    expected_unmapped = collect_rows(
        run_duckdb_query(odd_store, "unmapped_blocks"), "workbook_id", "row_idx"
    )
    assert_same_rows(
        issues_df.where("code = 'unmapped_block'").select("workbook_id", "row_idx"),
        expected_unmapped,
    )
    expected_rejected = [
        row
        for row in collect_rows(
            run_duckdb_query(odd_store, "validate_workbooks"),
            "workbook_id",
            "error_codes",
        )
        if row[1]
    ]
    assert_same_rows(
        Table(spark, f"{tmp_path}/quarantine")
        .read()
        .select("workbook_id", "error_codes"),
        expected_rejected,
    )


def test_sample_files_round_trip_without_differences(spark, sample_store, tmp_path):
    fields_df = files.read_back_documents(spark, sample_store, str(tmp_path))
    assert (
        fields_df.count()
        == sum(
            path.read_text().count("<ipxact:field>")
            for path in (tmp_path / "xml").iterdir()
        )
        > 0
    )
    assert Table(spark, f"{tmp_path}/differences").read().collect() == []


def test_update_rewrites_only_changed_documents(spark, tmp_path):
    first_batch = [
        Workbook(n, path=name)
        for n, name in enumerate(["resaved", "edited", "broken", "overtaken"])
    ]
    resaved, edited, broken, out_of_order = first_batch
    second_batch = [
        replace(resaved, id=10, saved=3 * HOUR, sheets=TRUNCATED_SHEETS),
        replace(resaved, id=11, saved=4 * HOUR),
        replace(edited, id=12, saved=3 * HOUR, sheets=TRUNCATED_SHEETS),
        replace(broken, id=13, saved=3 * HOUR, blocks=[]),
        replace(
            out_of_order, id=14, saved=-HOUR, delay=9 * HOUR, sheets=TRUNCATED_SHEETS
        ),
        Workbook(15, path="new", saved=3 * HOUR),
    ]
    converter = IncrementalConverter(spark, str(tmp_path / "out"))
    xml_dir = tmp_path / "out/xml"

    def get_file_stats():
        return {
            path.name: (path.stat().st_ino, path.stat().st_mtime_ns)
            for path in xml_dir.iterdir()
        }

    converter.update(make_files_df(spark, first_batch))
    previous_df = converter.documents()
    stats_before = get_file_stats()
    # Files processed in the first run are skipped, so making them unreadable has no effect.
    converter.update(
        make_files_df(
            spark,
            [
                *(replace(workbook, unreadable=True) for workbook in first_batch),
                *second_batch,
            ],
        )
    )
    assert_same_rows(
        converter.changes_since(previous_df),
        [
            ("resaved.xml", 11, 0, "unchanged", 6),
            ("edited.xml", 12, 1, "replaced", 2),
            ("broken.xml", 2, 2, "kept", 6),
            ("overtaken.xml", 3, 3, "kept", 6),
            ("new.xml", 15, None, "created", 6),
        ],
    )
    stats_after = get_file_stats()
    assert {
        name for name in stats_after if stats_after[name] != stats_before.get(name)
    } == {"edited.xml", "new.xml"}
    assert read_folder(xml_dir) == expected_folder(
        write_store(tmp_path / "store", first_batch + second_batch)
    )

    converter.update(make_files_df(spark, first_batch + second_batch))
    assert get_file_stats() == stats_after
    assert converter.ledger.read().count() == len(first_batch + second_batch)


def test_update_limits_scans_of_input_and_derived_tables(spark, tmp_path, monkeypatch):
    scan_counts = {}

    def track_scans(name, df):
        accumulator = scan_counts[name] = spark.sparkContext.accumulator(0)

        def record_scan(batches):
            accumulator.add(1)
            return batches

        return df.coalesce(1).mapInArrow(record_scan, df.schema)

    def load_tracked_store(batch_df):
        store = load_store(batch_df)
        return Store(lambda name: track_scans(name, getattr(store, name)))

    converter = IncrementalConverter(spark, str(tmp_path))
    converter.update(make_files_df(spark, [Workbook(1)]))
    monkeypatch.setattr(convert, "load_store", load_tracked_store)
    monkeypatch.setattr(
        convert,
        "newest_arrivals",
        lambda *args: track_scans("documents", newest_arrivals(*args)),
    )
    converter.update(
        track_scans(
            "files",
            make_files_df(
                spark, [Workbook(1), Workbook(2, saved=HOUR, sheets=TRUNCATED_SHEETS)]
            ),
        )
    )

    scanned_once = dict.fromkeys(
        ["workbooks", "sheets", "vendor_rows", "address_rows", "documents"], 1
    )
    assert {name: accumulator.value for name, accumulator in scan_counts.items()} == {
        "files": 6,
        "register_rows": 4,
        **scanned_once,
    }
    assert collect_rows(converter.status()) == [("soc.xml", 2, 2, 0, 1, 2)]


def test_update_handles_empty_batches_nulls_and_duplicate_ids(spark, tmp_path):
    workbooks = [
        Workbook(5, path="twice"),
        Workbook(5, path="twice"),
        Workbook(None, path="no_id"),
        Workbook(6, path=None),
    ]
    edge_case_df = make_files_df(spark, [None, b"", *workbooks])
    converter = IncrementalConverter(spark, str(tmp_path))
    converter.update(make_files_df(spark, []))
    assert not converter.ledger.exists()

    for batch_df in (
        make_files_df(spark, [Workbook(9)]),
        edge_case_df,
        edge_case_df.where("file_id IS NOT NULL"),
        make_files_df(spark, []),
    ):
        converter.update(batch_df)
    assert len(converter.ledger.live_commits()) == 2
    assert set(read_folder(tmp_path / "xml")) == {"soc.xml", "twice.xml"}
    # Duplicate IDs within a batch fan out in the digest join: each copy matches every copy's digest.
    assert_same_rows(
        converter.status(),
        [
            ("soc.xml", 9, 1, 2, 3, 6),
            ("twice.xml", 5, 4, 0, 3, 6),
            (None, None, 0, 1, None, None),
        ],
    )


def test_strict_conversion_skips_only_folders_with_failures(spark, tmp_path):
    workbooks = [
        *(
            Workbook(n, path=path)
            for n, path in enumerate(
                ["a/x.xlsx", "a/y.xlsx", "a/b/x.xlsx", "top.xlsx", "../x.xlsx"]
            )
        ),
        Workbook(10, path="a/y.xlsx", saved=-HOUR, unreadable=True),
        Workbook(11, path="faulty/fine.xlsx"),
        Workbook(12, path="faulty/z.xlsx", saved=-HOUR),
        Workbook(13, path="faulty/z.xlsx", vendor=[], blocks=[]),
        Workbook(14, path="twins/x.xlsx"),
        Workbook(15, path="twins/x.XLSX"),
    ]
    assert_same_rows(
        convert_folders_strict(make_files_df(spark, workbooks), str(tmp_path)).drop(
            "subfolder"
        ),
        [
            ("a", 0, 2, 0, 2, None, None),
            *((folder, 0, 1, 0, 1, None, None) for folder in ("a/b", "", "..")),
            ("faulty", 1, 2, 1, 0, "faulty/z.xlsx", "missing_blocks,missing_vendor"),
            ("twins", 1, 2, 2, 0, "twins/x.XLSX", "duplicate_name"),
        ],
    )
    published_files = {
        str(path.relative_to(tmp_path / "release-1"))
        for path in tmp_path.rglob("*.xml")
    }
    assert published_files == {
        "folder=a/x.xml",
        "folder=a/y.xml",
        "folder=a%2Fb/x.xml",
        "folder=/top.xml",
        "folder=../x.xml",
    }
    assert sorted(
        collect_rows(Table(spark, f"{tmp_path}/failures").read(), "file_id")
    ) == [(13,), (14,), (15,)]


def test_strict_conversion_publishes_deep_folders_and_isolates_invalid_file_names(
    spark, tmp_path
):
    deep_path = "/".join(["twenty characters .."] * 15)
    workbooks = [
        *EDGE_CASE_PATH_WORKBOOKS[:2],
        *(Workbook(n, path=f"{deep_path}/{n}/x.xlsx") for n in (4, 5)),
        Workbook(6, path="\0/x"),
    ]
    result_df = convert_folders_strict(make_files_df(spark, workbooks), str(tmp_path))
    assert_same_rows(
        result_df.select("folder", "n_written", "error_codes"),
        [
            ("b", 0, "unwritable_name"),
            *(
                (folder, 1, None)
                for folder in ("a", f"{deep_path}/4", f"{deep_path}/5", "\0")
            ),
        ],
    )
    published_dirs = {
        str(marker.parent.relative_to(tmp_path))
        for marker in tmp_path.glob("release-1/*/_SUCCESS")
    }
    assert len(published_dirs) == 4 and {None, *published_dirs} == {
        name for (name,) in collect_rows(result_df, "subfolder")
    }


@pytest.mark.parametrize(
    "job",
    [
        files.convert_workbooks,
        files.convert_changed_files,
        components.export_components,
        components.resume_export,
    ],
    ids=lambda job: job.__name__,
)
def test_invalid_file_name_fails_only_its_workbook(spark, tmp_path, job):
    job(spark, write_store(tmp_path / "store", EDGE_CASE_PATH_WORKBOOKS), str(tmp_path))
    assert list(read_folder(tmp_path / "xml")) == ["sound.xml"]
    if job is not components.resume_export:
        manifest = Table(spark, f"{tmp_path}/manifest")
        status_table = (
            manifest
            if manifest.exists()
            else IncrementalConverter(spark, tmp_path).ledger
        )
        error_codes_by_id = dict(
            collect_rows(status_table.read(), "workbook_id", "error_codes")
        )
        assert error_codes_by_id == {
            1: None,
            2: "unwritable_name",
            3: "unwritable_name",
        }


def test_streaming_conversion_skips_invalid_names_and_keeps_latest_valid_version(
    spark, tmp_path
):
    workbooks = [
        *EDGE_CASE_PATH_WORKBOOKS,
        replace(EDGE_CASE_PATH_WORKBOOKS[0], id=4, saved=HOUR, sheets=TRUNCATED_SHEETS),
    ]
    assert_same_rows(
        streams.stream_convert_workbooks(spark, write_store(tmp_path, workbooks)),
        [
            ("sound.xml", 4, 2, 0, 1, 2),
            *((f"{name}.xml", None, 0, 1, None, None) for name in ("寄" * 90, "\0")),
        ],
    )


def test_first_incremental_run_processes_files_that_arrived_before_cutoff(
    spark, tmp_path
):
    time_to_cutoff = files.MIDYEAR - START_TIME
    workbooks = [
        Workbook(1, path="a", delay=time_to_cutoff - timedelta(microseconds=1)),
        Workbook(2, path="b", delay=time_to_cutoff),
        Workbook(3, path="c", saved=time_to_cutoff + HOUR, delay=-2 * HOUR),
    ]
    assert_same_rows(
        files.convert_changed_files(spark, write_store(tmp_path, workbooks)),
        [
            ("a.xml", 1, 1, "kept", 6),
            ("b.xml", 2, None, "created", 6),
            ("c.xml", 3, 3, "kept", 6),
        ],
    )


def test_workbook_with_lock_file_is_converted_with_note(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in/soc.xlsm").write_bytes(Workbook(1).content())
    (tmp_path / "in/~$soc.xlsm").write_text("a made-up lock file")
    assert (
        main(["convert", str(tmp_path / "in"), str(tmp_path), "--on-error", "fail"])
        == 0
    )
    assert list(read_folder(tmp_path / "xml")) == ["soc.xml"]
    assert ("lock_file", "note") in collect_rows(
        spark.read.parquet(f"{tmp_path}/issues"), "code", "severity"
    )


@pytest.mark.usefixtures("spark")
def test_cli_converts_folder_with_custom_sheet_names(tmp_path, capsys):
    input_dir = tmp_path / "in"
    input_dir.mkdir()
    sheet_renames = {"version": "info", "address_map": "memory map"}
    (input_dir / "soc.xlsx").write_bytes(Workbook(1).content(sheet_renames))
    (input_dir / "bad.xlsx").write_bytes(Workbook(2, blocks=[]).content(sheet_renames))
    command = [
        "convert",
        str(input_dir),
        str(tmp_path / "out"),
        "--vendor-sheet",
        "info",
        "--address-sheet",
        "memory map",
    ]

    assert main([*command, "--on-error", "fail"]) == 1
    assert "bad.xlsx: missing_blocks" in capsys.readouterr().err
    assert not (tmp_path / "out/xml").exists()

    assert main(command) == 0
    assert capsys.readouterr().out == "status rejected: 1\nstatus written: 1\n"
    assert read_folder(tmp_path / "out/xml") == expected_folder(
        write_store(tmp_path / "store", [Workbook(1)])
    )
