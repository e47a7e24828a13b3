"""Tests for register sheet normalization rules, using small inputs with hand-computed expected results."""

import pytest

from regatlas.functions import access, cells, numbers, paths
from regatlas.operators.normalize import forward_fill, normalize_registers
from regatlas.operators.registers import field_records, group_registers
from regatlas.operators.validation import row_issues
from tests.support.frames import assert_same_rows, collect_rows
from tests.support.workbooks import UART, to_arrow_table


def make_row(
    addr=None, reg=None, field="f", bits="[7:0]", width="8", attribute="RW", reset="0"
):
    return addr, reg, field, bits, width, attribute, reset


# Each case holds the input rows, expected registers as (name, address, size, fields) and issues as (code, header).
CASES = {
    "addresses compare as text": (
        [make_row("0x4", "a"), make_row("0x04", "b")],
        [("a", "0x4", 8, "f"), ("b", "0x04", 8, "f")],
        [],
    ),
    "a stride below one byte stacks the elements": (
        [make_row("0x8", "r{n}, n=0~1", width="4")],
        [("r_0", "0x8", 4, "f"), ("r_1", "0x8", 4, "f")],
        [],
    ),
    "elements count from index zero and lose their suffix": (
        [make_row("0x10", "ch{n}_ctl, n=2~3", width="32")],
        [("ch_2", "0x18", 32, "f"), ("ch_3", "0x1C", 32, "f")],
        [],
    ),
    "elements keep numeric order": (
        [make_row("0x0", "r{n}, n=0~11")],
        [(f"r_{n}", f"0x{n:X}", 8, "f") for n in range(12)],
        [],
    ),
    "arrays without a usable range vanish": (
        [make_row("0x0", "r{n}"), make_row("0x4", "s{n}, n=3~1")],
        [],
        [],
    ),
    "only arrays need a parsable address": (
        [make_row("0X10", "r{n}, n=0~0"), make_row("16", "plain")],
        [("r_0", None, 8, "f"), ("plain", "16", 8, "f")],
        [("missing_value", "ADDR")],
    ),
    "padding is matched exactly and still counts toward the size": (
        [
            make_row("0x0", "a", "rsvd"),
            make_row(field="reserved12"),
            make_row(field="RSVD"),
            make_row(field="rsvd_1"),
        ],
        [("a", "0x0", 32, "RSVD,rsvd_1")],
        [],
    ),
    "one name at two addresses is one register": (
        [make_row("0x0", "a", "x"), make_row("0x2", "b"), make_row("0x4", "a", "y")],
        [("a", "0x0", 8, "x,y"), ("b", "0x2", 8, "f")],
        [],
    ),
    "two names at one address share the size": (
        [make_row("0x0", "a"), make_row(reg="b")],
        [("a", "0x0", 16, "f"), ("b", "0x0", 16, "f")],
        [],
    ),
    "the first name at an address makes all its rows an array": (
        [make_row("0x0", "r{n}, n=1~1", "x"), make_row(reg="other", field="y")],
        [("r_1", "0x2", 16, "x,y")],
        [],
    ),
    "an unknown code is an error": (
        [make_row("0x0", "a", attribute="XX")],
        [("a", "0x0", 8, "f")],
        [("unknown_attribute", "ATTRIBUTE")],
    ),
    "padding may have any code": (
        [make_row("0x0", "a", "rsvd", attribute="XX")],
        [],
        [],
    ),
    "padding needs a proper width": (
        [make_row("0x0", "a", "rsvd", width="wide")],
        [],
        [("bad_width", "WIDTH")],
    ),
    "a vast range is an error": (
        [make_row("0x0", "r{n}, n=0~65536")],
        [],
        [("bad_range", "REG")],
    ),
}


def sheets(spark, **rows_by_sheet):
    rows = [
        (1, name, row_idx, *values)
        for name, sheet in rows_by_sheet.items()
        for row_idx, values in enumerate(sheet, 1)
    ]
    return spark.createDataFrame(to_arrow_table("register_rows", reversed(rows)))


@pytest.fixture(scope="module")
def outcomes(spark):
    df = sheets(spark, **{name: sheet for name, (sheet, _, _) in CASES.items()})
    return (
        sorted(group_registers(df).collect(), key=lambda register: register.reg_pos),
        row_issues(df).collect(),
    )


@pytest.mark.parametrize("case", CASES)
def test_sheet_produces_expected_registers_and_issues(outcomes, case):
    registers, issues = outcomes
    assert [
        (r.reg, r.addr, r.reg_width, r.field_names)
        for r in registers
        if r.sheet == case
    ] == CASES[case][1]
    assert [
        (issue.code, issue.header) for issue in issues if issue.sheet == case
    ] == CASES[case][2]


def test_field_records_for_typical_sheet(spark):
    assert_same_rows(
        field_records(sheets(spark, uart=UART)).drop("workbook_id", "sheet", "row_idx"),
        [
            ("ctrl", 1, "0x0", 32, "mode", "1", "7", "read-write", None, None, "0x3"),
            ("ctrl", 2, "0x0", 32, "en", "0", "1", "read-write", None, None, "0x3"),
            (
                "ch_1",
                1,
                "0x14",
                32,
                "data",
                "16",
                "16",
                "read-write",
                "oneToClear",
                None,
                "0x0",
            ),
            (
                "ch_1",
                2,
                "0x14",
                32,
                "stat",
                "0",
                "16",
                "read-write",
                None,
                "clear",
                "0xFF",
            ),
            (
                "ch_2",
                1,
                "0x18",
                32,
                "data",
                "16",
                "16",
                "read-write",
                "oneToClear",
                None,
                "0x0",
            ),
            (
                "ch_2",
                2,
                "0x18",
                32,
                "stat",
                "0",
                "16",
                "read-write",
                None,
                "clear",
                "0xFF",
            ),
        ],
    )


def test_forward_fill_is_idempotent_and_does_not_cross_sheets(spark):
    filled_df = forward_fill(sheets(spark, uart=UART, void=[(None,) * 7]))
    assert_same_rows(forward_fill(filled_df), filled_df)
    assert collect_rows(filled_df.where("sheet = 'void'")) == [
        (1, "void", 1, *(None,) * 7)
    ]


def test_max_length_array_is_fully_expanded(spark):
    sheet = [
        make_row("0x0", "r{n}, n=0~65535", "a"),
        make_row(field="b"),
        make_row(field="c"),
    ]
    summary_df = normalize_registers(sheets(spark, wide=sheet)).selectExpr(
        "count(*)", "max_by(addr, n)"
    )
    assert collect_rows(summary_df) == [(3 * 65536, f"0x{3 * 65535:X}")]


@pytest.mark.parametrize(
    ("rule", "expected"),
    [
        (
            numbers.int32,
            {
                "+8": 8,
                "-007": -7,
                "2147483648": None,
                "8.0": None,
                " 8": None,
                "8\n": None,
                "": None,
            },
        ),
        (
            numbers.address_number,
            {
                " 0X4_0 ": 64,
                "010": 10,
                "4K": None,
                hex(2**63 - 1): 2**63 - 1,
                hex(2**63): None,
            },
        ),
        (
            numbers.base_address,
            {
                "0x1000_0000": 4096,
                "0X10": None,
                "0x 0x2": 2,
                f"0x1{'0' * 16} 0x2": None,
            },
        ),
        (
            numbers.reset_bits,
            {
                "8'hFF": 255,
                "1_0": 10,
                str(2**64 - 1): -1,
                str(2**64): None,
                "2'b01": None,
            },
        ),
        (
            cells.bit_offset,
            {
                "[7:1]": "1",
                "[0:7]": "7",
                "[15:08]": "08",
                "[3]": "3",
                "7:0": None,
                "[7 : 0]": None,
            },
        ),
        (cells.base_name, {"ch{n}_ctl{n}": "ch", "note\nr_{n}": "r_", "plain": ""}),
        (cells.start_bound, {"r{n}, len=7, n=0~9": 7, "r{n} n = 02": 2, "N=1": None}),
        (
            paths.xml_name,
            {"a/b.c/d.v2.XLSX": "d.v2.xml", "a.b/c": "c.xml", "a/": ".xml"},
        ),
        (access.is_known_code, {"w1C": True, "RW ": False, "": False, None: False}),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_cell_expression_returns_expected_values(spark, rule, expected):
    input_df = spark.createDataFrame([(text,) for text in expected], "text STRING")
    assert (
        dict(collect_rows(input_df.selectExpr("text", f"{rule('text')} AS result")))
        == expected
    )
