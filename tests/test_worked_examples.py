"""Tests of the analysis queries on small workbooks, with hand-computed expected results."""

from datetime import timedelta

import pytest

from regatlas.plans import collection, quality
from tests.support.frames import assert_same_rows
from tests.support.workbooks import START_TIME, Workbook, write_store

HOUR = timedelta(hours=1)
CTRL_ROW = ("0x0", "ctrl", "en", "[0]", "32", "RW", "0")
MOVED_CTRL_ROW = ("0x8", *CTRL_ROW[1:])
STAT_ROW = ("0x4", "stat", "busy", "[0]", "16", "RO", "0")


@pytest.fixture(scope="module")
def saves(tmp_path_factory):
    """A store with eight hourly revisions of one path. IDs decrease over time, so queries cannot rely on ID order."""

    def make_revision(hour, rows, version="1.0", **options):
        vendor = [("example.com", "ip", "soc", version)]
        options = {
            "blocks": [("uart", "0x0", "0x100")],
            "sheets": {"uart": rows},
            "vendor": vendor,
        } | options
        return Workbook(100 - hour, path="soc.xlsx", saved=hour * HOUR, **options)

    workbooks = [
        make_revision(0, [CTRL_ROW]),
        make_revision(1, [CTRL_ROW, STAT_ROW]),
        make_revision(2, [CTRL_ROW], blocks=[]),
        make_revision(3, [CTRL_ROW], unreadable=True),
        make_revision(4, [MOVED_CTRL_ROW]),
        make_revision(
            5,
            [None, STAT_ROW, MOVED_CTRL_ROW],
            "2.0",
            blocks=[("uart", "0x1000", "0x100")],
        ),
        make_revision(
            6,
            [(*MOVED_CTRL_ROW[:5], "rw", "0"), STAT_ROW],
            "2.0",
            blocks=[("uart", "0x1000", "0x200")],
        ),
        make_revision(7, [CTRL_ROW], vendor=[]),
    ]
    return write_store(tmp_path_factory.mktemp("saves"), workbooks)


def test_breaking_changes(spark, saves):
    assert_same_rows(
        collection.breaking_changes(spark, saves).drop("path"),
        [
            (99, 100, "1.0", "1.0", 1, 0, 0, 0, "extended", False),
            (96, 99, "1.0", "1.0", 0, 1, 1, 0, "breaking", True),
            (95, 96, "1.0", "2.0", 1, 0, 0, 1, "breaking", False),
            (94, 95, "2.0", "2.0", 0, 0, 0, 0, "same", False),
        ],
    )


def test_register_history(spark, saves):
    assert_same_rows(
        collection.register_history(spark, saves).drop("path", "sheet"),
        [
            (100, "ctrl", "0x0", 32, "en", START_TIME, START_TIME + 4 * HOUR, 2),
            (96, "ctrl", "0x8", 32, "en", START_TIME + 4 * HOUR, None, 3),
            (
                99,
                "stat",
                "0x4",
                16,
                "busy",
                START_TIME + HOUR,
                START_TIME + 4 * HOUR,
                1,
            ),
            (95, "stat", "0x4", 16, "busy", START_TIME + 5 * HOUR, None, 2),
        ],
    )


def test_time_to_repair(spark, saves):
    assert_same_rows(
        collection.time_to_repair(spark, saves).drop("path"),
        [
            (98, START_TIME + 2 * HOUR, "missing_blocks", 2, 96, 7200),
            (93, START_TIME + 7 * HOUR, "missing_vendor", 1, None, None),
        ],
    )


def test_free_address_ranges(spark, tmp_path):
    def make_register_row(addr, width):
        return addr, f"at {addr}", "f", "[0]", width, "RW", "0"

    # The first three registers occupy bytes 4-7, 6-8 and 30-33. The last has no valid address and occupies none.
    register_rows = [
        make_register_row("0x4", "32"),
        make_register_row("6", "17"),
        make_register_row("0X1E", "32"),
        make_register_row("TBD", "32"),
    ]
    blocks = [
        ("uart", "0", "0x20"),
        ("uart", "0", "5"),
        ("memory", "0", "1_000"),
        ("uart", "0", "4K"),
        ("full", "0", "4"),
    ]
    store = write_store(
        tmp_path,
        [
            Workbook(
                1,
                blocks=blocks,
                sheets={"uart": register_rows, "full": [make_register_row("0", "32")]},
            )
        ],
    )
    assert_same_rows(
        quality.free_address_ranges(spark, store).select(
            "block_row", "gap_start", "gap_bytes"
        ),
        [(1, 0, 4), (1, 9, 21), (2, 0, 4), (3, 0, 1000)],
    )


def test_register_reset_words(spark, tmp_path):
    register_rows = [
        ("0x0", "mixed", "low", "[3:0]", "4", "RW", "0x13"),
        (None, None, "overlap", "[4:1]", "4", "RO", "4'h9"),
        (None, None, "top", "[63]", "1", "W1C", "1"),
        (None, None, "beyond", "[64:63]", "2", "RW", "n/a"),
        ("0x8", "unknown", "f", "[9:8]", "2", "RO", "n/a"),
        ("0x10", "unplaced", "f", "9:8", "2", "RW", "1"),
    ]
    store = write_store(tmp_path, [Workbook(1, sheets={"uart": register_rows})])
    assert_same_rows(
        quality.register_reset_words(spark, store).drop("workbook_id", "sheet"),
        [
            (
                "mixed",
                "0x8000000000000013",
                "0x800000000000001F",
                "0x800000000000000F",
                1,
            ),
            ("unknown", None, "0x300", "0x0", 0),
            ("unplaced", "0x0", "0x0", "0x0", 1),
        ],
    )
