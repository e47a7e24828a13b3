"""Helpers for defining test workbooks in Python and writing them to a Parquet store."""

import random
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from regatlas.sources.store import HEADERS, SCHEMAS
from tests.support.spreadsheets import members, make_sheet_xml, zip_parts

START_TIME = datetime(2025, 6, 30, 22, tzinfo=UTC)

_ARROW_TYPES = {
    "BIGINT": pa.int64(),
    "INT": pa.int32(),
    "STRING": pa.string(),
    "BINARY": pa.binary(),
    "TIMESTAMP": pa.timestamp("us", "UTC"),
    "ARRAY<STRING>": pa.list_(pa.string()),
}

# A sheet's rows, starting at `row_idx` 1. None represents a blank row.
Rows = Sequence[Sequence[str | None] | None]

UART: Rows = [
    ("0x0", "ctrl", "rsvd0", "[31:8]", "24", "RO", "0x0"),
    (None, None, "mode", "[7:1]", "7", "rw", "0x3"),
    (None, None, "en", "[0]", "1", None, None),
    ("0x10", "ch{n}, n=1~2", "data", "[31:16]", "16", "W1C", "0x0"),
    (None, None, "stat", "[15:0]", "16", "RC", "0xFF"),
    ("0x20", "pad", "reserved", "[31:0]", "32", "RO", "0x0"),
]


@dataclass
class Workbook:
    """A test workbook, by default valid with one mapped block. `headers` overrides the header row per sheet."""

    id: int
    path: str = "team/project/soc.xlsx"
    saved: timedelta = timedelta()
    delay: timedelta = timedelta()
    vendor: Rows = (("example.com", "ip", "soc", "1.0"),)
    blocks: Rows = (("uart", "0x1000", "0x100"), ("spare", "0x2000", "0x100"))
    sheets: Mapping[str, Rows] = field(default_factory=lambda: {"uart": UART})
    headers: Mapping[str, Sequence[str | None] | None] = field(default_factory=dict)
    unreadable: bool = False

    @property
    def modified_at(self) -> datetime:
        return START_TIME + self.saved

    def tabs(
        self,
    ) -> Iterable[
        tuple[str, str, Sequence[str | None] | None, dict[int, Sequence[str | None]]]
    ]:
        """Yield each sheet as `(name, role, headers, rows by row_idx)`."""
        metadata_sheets = [
            ("version", "vendor", self.vendor),
            ("address_map", "address", self.blocks),
        ]
        for name, role, rows in [
            *metadata_sheets,
            *((name, "register", rows) for name, rows in self.sheets.items()),
        ]:
            rows_by_idx = {
                row_idx: row for row_idx, row in enumerate(rows, 1) if row is not None
            }
            yield name, role, self.headers.get(name, list(HEADERS[role])), rows_by_idx

    def content(self, sheet_renames: Mapping[str, str] | None = None) -> bytes:
        """Serialize the workbook to `.xlsx` bytes. Each row ends with a remark cell so all-null rows aren't blank."""
        if self.unreadable:
            return b"made-up bytes that are no spreadsheet"
        sheet_bodies = {}
        for name, _, headers, rows in self.tabs():
            data_rows = {row_idx + 1: (*row, "remark") for row_idx, row in rows.items()}
            sheet_bodies[(sheet_renames or {}).get(name, name)] = make_sheet_xml(
                {1: headers or ["NOTES"], **data_rows}
            )
        return zip_parts(members(sheet_bodies))


def table_rows(workbooks: Iterable[Workbook]) -> dict[str, list[tuple]]:
    """Build the rows of each store table for the given workbooks. Trailing null columns are omitted."""
    tables = {name: [] for name in SCHEMAS}
    for workbook in workbooks:
        file_metadata = (
            workbook.id,
            workbook.path,
            workbook.modified_at,
            workbook.modified_at + workbook.delay,
        )
        tables["workbook_files"].append(
            (*file_metadata, None, None, workbook.content())
        )
        tables["workbooks"].append(
            (*file_metadata, "not a zip file" if workbook.unreadable else None)
        )
        for sheet_idx, (name, role, headers, rows) in enumerate(
            () if workbook.unreadable else workbook.tabs(), 1
        ):
            tables["sheets"].append((workbook.id, name, sheet_idx, headers))
            parent_key = (workbook.id, name) if role == "register" else (workbook.id,)
            tables[f"{role}_rows"].extend(
                (*parent_key, row_idx, *row) for row_idx, row in rows.items()
            )
    return tables


def to_arrow_table(table_name: str, rows: Iterable[tuple]) -> pa.Table:
    schema = pa.schema(
        (column, _ARROW_TYPES[sql_type])
        for column, sql_type in map(str.split, SCHEMAS[table_name].split(", "))
    )
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def write_store(
    folder: Path,
    workbooks: Iterable[Workbook],
    on_top_of: str | None = None,
    **extra_rows: list[tuple],
) -> str:
    """Write a Parquet store with rows in random order, adding duplicate rows to the tables that allow them."""
    rng = random.Random(0)
    folder.mkdir(parents=True, exist_ok=True)
    for name, rows in table_rows(workbooks).items():
        rows += extra_rows.get(name, [])
        if not name.startswith("workbook"):
            rows += rows[::7]
        rng.shuffle(rows)
        table = to_arrow_table(name, rows)
        if on_top_of:
            table = pa.concat_tables(
                [table, pq.read_table(f"{on_top_of}/{name}.parquet").cast(table.schema)]
            )
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def make_files_df(
    spark: SparkSession,
    contents: Iterable[Workbook | bytes | None],
    vendor_sheet: str | None = None,
) -> DataFrame:
    """Create a `workbook_files` DataFrame. Raw bytes and None entries use their zero-based index as the file ID."""
    rows = []
    for index, item in enumerate(contents):
        workbook, content = (
            (item, item.content())
            if isinstance(item, Workbook)
            else (Workbook(index), item)
        )
        rows.append(
            (
                workbook.id,
                workbook.path,
                workbook.modified_at,
                workbook.modified_at + workbook.delay,
                vendor_sheet,
                None,
                content,
            )
        )
    return spark.createDataFrame(to_arrow_table("workbook_files", rows))
