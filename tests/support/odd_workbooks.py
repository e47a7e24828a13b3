"""Generate workbooks with edge-case cell values. All values, including deliberately corrupted ones, are synthetic."""

import random
from dataclasses import replace
from datetime import timedelta

from regatlas.functions.access import ACCESS_CODES
from tests.support.workbooks import Rows, Workbook

PATHS = [
    "a/x/regs.xlsx",
    "a/y/regs.XLSX",
    "a/x/regs.xls",
    "b/x/_top 100%.v2.xlsx",
    "验证/x/寄存器 [a]:1+.xlsx",
    "bare",
    "/.xlsx",
    "a/x/d.e/io",
]
COMPONENTS = ["soc", "bus", "io", "cpu"]
SHEETS = [
    "uart",
    "Uart ",
    "uart1",
    "spi",
    "a<b>&",
    "模块",
    "Version",
    "a_rather_long_name_for_a_sheet_7",
]
BLOCKS = [
    *COMPONENTS,
    "UART",
    "urt",
    "spii ",
    "模",
    "",
    " ",
    None,
    "version",
    "a_rather_long_nme_for_a_sheet_77",
    "xa_rather_long_name_for_a_sheet_",
]
NUMBERS = [
    *(
        "0x0",
        "0x4",
        "0x04",
        "0X10",
        "16",
        "10h",
        " 0x8 ",
        "0x1000_0000",
        "_ 12",
        "0x",
        "",
        "-4",
        "0xg 0x2",
        "0x3\n",
        "٣",
    ),
    *(
        "0x7FFFFFFFFFFFFFFF",
        "0x7FFFFFFFFFFFFFFC",
        "0x8000000000000000",
        "0x1FFFFFFFFFFFFFFFF",
        "0x" + "0" * 70 + "c",
    ),
    *("9223372036854775807", "9223372036854775808", "0" * 30 + "6", None),
]
REGISTERS = [
    *(
        "ctrl",
        "stat",
        "r_1",
        "2go",
        "",
        "a b",
        "ch{n}_ctl, n=2~3",
        "r{n}, n=0~11",
        "r_{n} (n = 1 ~ 1)",
        "{n}n=0~1",
    ),
    *(
        "x\ny{n}\nn=0~2",
        "q{n}, len=1, n=0~2",
        "r{n}",
        "r{n}, n=3~1",
        "r{n}, N=0~1",
        "r{n}, n=0～3",
        "p, n=0~99999",
        None,
    ),
    "top{n}, n=2147483646~2147483647",
]
BAD_REGISTERS = [
    "r{n}, n=0~65536",
    "r{n}, n=0~2147483648",
    "plain ~ " + "9" * 30,
    "r{n}, n=" + "9" * 12 + "~1",
]
FIELDS = [
    "en",
    "EN",
    "mode",
    "rsvd",
    "reserved12",
    "RSVD",
    "rsvd_1",
    "rsvd\n",
    "rsvd٣",
    "",
    " ",
    "a<1>&]]>",
    "x\r\ny",
    "😀",
    "9",
    None,
]
BITS = [
    "[0]",
    "[7:0]",
    "[0:7]",
    "[15:08]",
    "7:0",
    "[7 : 0]",
    " [3:2] ",
    "[63:60]",
    "[999999999:5]",
    "[99999999999]",
    "x[4]",
    "",
    None,
]
WIDTHS = ["1", "4", "8", "12", "32", "64", "+8", "-9", "0", "007", "2147483647", None]
BAD_WIDTHS = ["8.0", " 8", "8\n", "", "wide", "2147483648", "８"]
CODES = [*ACCESS_CODES, "rw", "w1C"]
BAD_CODES = ["XX", "RW ", "", "ＲＷ"]
RESETS = [
    *(
        "0",
        "0x0",
        "0XfF",
        "3",
        "8'hFF",
        "'H1_0",
        "2'b01",
        "",
        "n/a",
        " 1 ",
        "-1",
        "0xFFFFFFFFFFFFFFFF",
        "0x8000000000000000",
    ),
    *(
        "0x10000000000000000",
        "18446744073709551615",
        "18446744073709551616",
        "0" * 25 + "1",
        None,
    ),
]
HEADER_ROWS = [
    None,
    [],
    [
        "ADDRESS",
        " addr",
        "Addr ",
        None,
        "REG",
        "FIELD",
        "BITS",
        "WIDTH",
        "ATTRIBUTE",
        "DEFAULT",
    ],
]
SAVE_INTERVALS = [
    timedelta(),
    timedelta(minutes=30),
    timedelta(minutes=30, microseconds=1),
    timedelta(seconds=61.5),
    timedelta(hours=2),
]
ARRIVAL_DELAYS = [
    timedelta(),
    timedelta(minutes=-3),
    timedelta(hours=24),
    timedelta(hours=24, microseconds=1),
    timedelta(days=40),
]


def generate_edge_case_workbooks(seed: int, count: int = 48) -> list[Workbook]:
    """Generate several workbook versions per path. Most are edits of an earlier one; about a third have an error."""
    rng = random.Random(seed)
    workbooks, clean_workbooks = [], []
    save_offsets = dict.fromkeys(PATHS, timedelta())
    for workbook_id in rng.sample(range(1, 10 * count), count):
        path = rng.choice(PATHS + PATHS[:1] * 3)
        save_offsets[path] += rng.choice(SAVE_INTERVALS)
        edit_candidates = [
            workbook for workbook in clean_workbooks if workbook.path == path
        ][-1:] or clean_workbooks
        workbook = (
            _apply_random_edit(rng, rng.choice(edit_candidates))
            if edit_candidates and rng.random() < 0.65
            else _make_random_workbook(rng)
        )
        clean_workbooks.append(
            replace(
                workbook,
                id=workbook_id,
                path=path,
                saved=save_offsets[path],
                delay=rng.choice(ARRIVAL_DELAYS),
            )
        )
        workbooks.append(
            _inject_fault(rng, clean_workbooks[-1])
            if rng.random() < 0.3
            else clean_workbooks[-1]
        )
    return [*workbooks, _make_borderline_consensus_workbook(10 * count)]


def _make_borderline_consensus_workbook(workbook_id: int) -> Workbook:
    """Build a workbook with field names whose access types are exactly at or just below the consensus thresholds."""
    access_counts = {"exactly": (18, 2), "too_few": (18, 1), "too_mixed": (26, 3)}
    rows = [
        ("0x0", "votes", field_name, "[0]", "1", code, "0")
        for name, (n_majority, n_minority) in access_counts.items()
        for field_name, code in [(name, "RW")] * n_majority
        + [(name.upper(), "RO")] * n_minority
    ]
    return Workbook(
        workbook_id,
        path="votes.xlsx",
        vendor=[("w", "ip", "votes", "1")],
        sheets={"uart": rows},
    )


def _make_random_workbook(rng: random.Random) -> Workbook:
    sheets = {
        name: _make_random_sheet(rng) for name in rng.sample(SHEETS, rng.randint(1, 3))
    }
    block_names = [
        *rng.choices(list(sheets), k=len(sheets) + 1),
        *rng.choices(BLOCKS + COMPONENTS, k=rng.randint(0, 5)),
    ]
    sizes = ["0x10", "0x40", "4096", "1", "0", *NUMBERS]
    blocks = [
        (name, rng.choice(NUMBERS), rng.choice(rng.choice([sizes[:3], sizes])))
        for name in block_names
    ]
    vendor_row = (
        rng.choice(["v", "v", "V<&>"]),
        rng.choice(["ip", ""]),
        rng.choice(COMPONENTS),
        rng.choice(["1.0", " 2"]),
    )
    history_rows = rng.choice([[], [("old", None, "name", "0.9")]])
    return Workbook(
        0,
        vendor=[None, vendor_row, *history_rows],
        blocks=[None, *rng.sample(blocks, len(blocks))],
        sheets=sheets,
    )


def _make_random_sheet(rng: random.Random) -> Rows:
    rows = [
        tuple(rng.choice([None, text]) for text in (None, "early", "f", "[1]", "1"))
        + ("RO", None)
    ]
    for register_idx in range(rng.randint(0, 6)):
        if rng.random() < 0.2:
            indices = rng.sample(["0", "1", "2", "3", "04", "5", "6"], 6)
            rows += [
                (
                    hex(64 + 2 * int(index)),
                    f"lane{index}",
                    "v",
                    "[15:0]",
                    "16",
                    "RW",
                    "0",
                )
                for index in indices
            ]
        register_cells = (
            rng.choice([hex(4 * register_idx), rng.choice(NUMBERS)]),
            rng.choice(REGISTERS),
        )
        for _ in range(rng.randint(1, 4)):
            rows.append(
                (
                    *register_cells,
                    *map(
                        rng.choice,
                        (FIELDS, BITS, WIDTHS + WIDTHS[:4], [None, *CODES], RESETS),
                    ),
                )
            )
            register_cells = (None, rng.choice([None] * 6 + ["twin"]))
        rows += rng.choice([[], [], [None], [(None,) * 7]])
    return rows


def _apply_random_edit(rng: random.Random, workbook: Workbook) -> Workbook:
    for _ in range(rng.randint(0, 2)):
        column_idx, values = rng.choice(
            list(enumerate((NUMBERS, REGISTERS, FIELDS, BITS, WIDTHS, CODES, RESETS)))
        )
        workbook = _set_random_cell(rng, workbook, column_idx, values)
    other = _make_random_workbook(rng)
    changes = [
        {},
        {},
        {"vendor": other.vendor},
        {"blocks": [*other.blocks, *workbook.blocks]},
        {"sheets": other.sheets | workbook.sheets},
    ]
    return replace(workbook, **rng.choice(changes))


def _inject_fault(rng: random.Random, workbook: Workbook) -> Workbook:
    faulty_variants = [
        replace(workbook, unreadable=True),
        replace(
            workbook,
            vendor=rng.choice([[], [("v", "ip", None, "1"), ("v", "ip", "soc", "1")]]),
        ),
        replace(workbook, blocks=[]),
        replace(
            workbook,
            sheets={**workbook.sheets, "notes": []},
            headers={"notes": rng.choice(HEADER_ROWS)},
        ),
        replace(
            workbook,
            sheets={**workbook.sheets, "notes": []},
            headers={"notes": HEADER_ROWS[-1]},
        ),
        _set_random_cell(rng, workbook, 1, BAD_REGISTERS),
        _set_random_cell(
            rng, _set_random_cell(rng, workbook, 4, BAD_WIDTHS), 1, BAD_REGISTERS
        ),
        _set_random_cell(rng, workbook, 5, BAD_CODES),
    ]
    return rng.choice(faulty_variants)


def _set_random_cell(
    rng: random.Random, workbook: Workbook, column_idx: int, values: list[str | None]
) -> Workbook:
    sheet_name = rng.choice(list(workbook.sheets))
    rows = list(workbook.sheets[sheet_name])
    row_idx = rng.randrange(len(rows))
    cells = list(rows[row_idx] or (None,) * 7)
    cells[column_idx] = rng.choice(values)
    if column_idx == 1:
        cells[0] = cells[0] or "0x800"
    rows[row_idx] = tuple(cells)
    return replace(workbook, sheets={**workbook.sheets, sheet_name: rows})
