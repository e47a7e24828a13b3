"""Decode `.xlsx` bytes into rows of text cells during the workbook scan.

Only operations that need the whole file happen here: unzipping, resolving shared strings and clearing merged cells.
Archive members are streamed. Rows are buffered in compressed form until the whole file is validated, so a task's
memory usage is roughly the zipped file plus its shared strings, regardless of the uncompressed sheet size.
"""

import io
import marshal
import posixpath
import re
import zipfile
import zlib
from collections.abc import Callable, Iterator
from decimal import Decimal
from functools import cache
from itertools import groupby, islice
from operator import itemgetter
from xml.etree.ElementTree import Element, TreeBuilder, XMLParser

import pyarrow as pa

READ_BYTES = 2**17
ROWS_PER_BATCH = 2048

_FILE_FIELDS = {
    "file_id": pa.int64(),
    "vendor_sheet": pa.string(),
    "address_sheet": pa.string(),
}
_POSITION_FIELDS = {
    "sheet_idx": pa.int32(),
    "sheet": pa.string(),
    "row_idx": pa.int64(),
}
_CELL_FIELDS = {
    "col_idxs": pa.list_(pa.int32()),
    "headers": pa.list_(pa.string()),
    "texts": pa.list_(pa.string()),
}
RECORD_SCHEMA = pa.schema(
    _FILE_FIELDS
    | _POSITION_FIELDS
    | _CELL_FIELDS
    | {"n_rows": pa.int64(), "error": pa.string()}
)

Rows = Iterator[tuple[int, dict[int, str]]]

_CELL_REF_PATTERN = re.compile(r"\$?([A-Z]{1,3})\$?([0-9]+)")
_NUMBER_PATTERN = re.compile(
    r"[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]{1,3})?"
)
_ESCAPED_CHAR_PATTERN = re.compile(r"_x(?![dD][89a-fA-F])([0-9a-fA-F]{4})_")


def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Decode files into records: one per sheet, with `row_idx` 0, and one per row below the header.

    An unreadable file yields a single record with `error` set.
    """
    records = (
        record
        for batch in batches
        for file in batch.to_pylist()
        for record in _iter_file_records(**file)
    )
    while chunk := list(islice(records, ROWS_PER_BATCH)):
        yield pa.record_batch(
            [
                pa.array(values, field.type)
                for values, field in zip(zip(*chunk), RECORD_SCHEMA)
            ],
            RECORD_SCHEMA,
        )


def _iter_file_records(
    file_id: int, vendor_sheet: str, address_sheet: str, content: bytes | None
) -> Iterator[tuple]:
    file_metadata = (file_id, vendor_sheet, address_sheet)
    try:
        sheets = _read_sheets(content or b"")
    except MemoryError:
        raise
    except Exception as error:
        # Corrupt archives raise many exception types, and one bad file must not block the others.
        yield *file_metadata, 0, None, 0, None, None, None, None, f"{type(error).__name__}: {error}"
        return
    for sheet_idx, (sheet, rows) in enumerate(sheets.items(), 1):
        header_row_num, header = next(rows, (0, {}))
        header, n_rows = dict(sorted(header.items())), 0
        # Emit the leftmost column of a duplicate header even when blank, or lookups would match a later duplicate.
        first_column_by_header = {
            text: column for column, text in reversed(header.items())
        }
        required_columns = {
            first_column_by_header[text]
            for column, text in header.items()
            if first_column_by_header[text] != column
        }
        for n_rows, (row_num, cells) in enumerate(rows, 1):
            columns = sorted(required_columns.union(cells))
            headers = list(map(header.get, columns))
            texts = list(map(cells.get, columns))
            yield *file_metadata, sheet_idx, sheet, row_num - header_row_num, columns, headers, texts, None, None
        yield *file_metadata, sheet_idx, sheet, 0, list(header), list(
            header.values()
        ), None, n_rows, None


def _read_sheets(content: bytes) -> dict[str, Rows]:
    with _Archive(content) as archive:
        workbook_path = (
            "xl/workbook.xml"
            if "xl/workbook.xml" in archive.unread
            else archive.links("")["officeDocument"]
        )
        relationships = archive.links(workbook_path)

        @cache
        def get_shared_strings() -> list[str]:
            parts = archive.parts(
                relationships.get("sharedStrings", "xl/sharedStrings.xml"), "si"
            )
            return [
                _read_rich_text(item, ns)
                for ns, part in parts
                for item in part.iter(f"{ns}si")
            ]

        sheets = {}
        for sheet_attrs in archive.attributes(workbook_path, "sheet"):
            if sheet_attrs["name"] in sheets:
                raise ValueError(f"sheet {sheet_attrs['name']!r} is listed twice")
            sheets[sheet_attrs["name"]] = _read_rows(
                archive.parts(relationships[sheet_attrs["id"]], "row"),
                get_shared_strings,
            )
        if not sheets:
            raise ValueError("the workbook lists no sheet")
        for member in sorted(archive.unread):
            sum(map(len, archive.blocks(member)))
        return sheets


class _Archive(zipfile.ZipFile):
    def __init__(self, content: bytes):
        super().__init__(io.BytesIO(content))
        self.unread = set(self.namelist())

    def blocks(self, member: str) -> Iterator[bytes]:
        """Yield a member's bytes in blocks, followed by an empty block once its checksum is verified."""
        self.unread.discard(member)
        with self.open(member) as stream:
            yield from iter(lambda: stream.read(READ_BYTES), b"")
        yield b""

    def parts(self, member: str, whole: str) -> Iterator[tuple[str, Element]]:
        """Yield the root namespace and the elements completed by each block. Elements named `whole` are never split."""
        builder = TreeBuilder()
        document = builder.start("document", {})
        parser = XMLParser(target=builder)
        for block in self.blocks(member):
            parser.feed(block) if block else parser.close()
            ns = "".join(document[0].tag.rpartition("}")[:2]) if len(document) else ""
            # Only the last child at each level can still be open.
            completed, parent = Element("finished"), document
            while block and len(parent) and parent.tag != ns + whole:
                completed.extend(parent[:-1])
                del parent[:-1]
                parent = parent[0]
            yield ns, completed if block else document

    def attributes(self, member: str, name: str) -> Iterator[dict[str, str]]:
        for ns, part in self.parts(member, name):
            for element in part.iter(ns + name):
                yield {key.rpartition("}")[2]: value for key, value in element.items()}

    def links(self, member: str) -> dict[str, str]:
        """Return a member's relationship targets, keyed by both relationship ID and relationship type."""
        (folder, name), targets = posixpath.split(member), {}
        for rel in self.attributes(
            posixpath.join(folder, "_rels", f"{name}.rels"), "Relationship"
        ):
            target = posixpath.normpath(
                posixpath.join(folder, rel.get("Target", ""))
            ).lstrip("/")
            targets[rel.get("Id")] = targets[rel.get("Type", "").rpartition("/")[2]] = (
                target
            )
        return targets


def _read_rows(
    parts: Iterator[tuple[str, Element]], get_shared_strings: Callable[[], list[str]]
) -> Rows:
    """Parse a whole sheet eagerly. The returned rows are decompressed lazily and can't raise parse errors."""
    compressed_batches = []
    merged_ranges = []
    row_num = 0
    is_sorted = True
    column_number = cache(_column_number)
    for ns, part in parts:
        rows = []
        for row in part.iter(f"{ns}row"):
            prev_row_num = row_num
            row_num = int(row.get("r", row_num + 1))
            cells = {}
            column = 0
            if abs(row_num) >= 2**62:
                raise ValueError(f"there is no row {row_num}")
            is_sorted &= prev_row_num <= row_num
            for cell in row.findall(f"{ns}c"):
                cell_ref = cell.get("r")
                column = (
                    column_number(cell_ref.rstrip("0123456789"))
                    if cell_ref
                    else column + 1
                )
                if (text := _read_cell_text(cell, ns, get_shared_strings)) is not None:
                    cells[column] = text
            rows.append((row_num, cells))
        compressed_batches.append(zlib.compress(marshal.dumps(rows), 1))
        for merge_cell in part.iter(f"{ns}mergeCell"):
            corners = [
                (int(r), column_number(c))
                for c, r in _CELL_REF_PATTERN.findall(merge_cell.get("ref", ""))
            ]
            merged_ranges.append((*corners[0], *corners[-1]))
    rows = (
        row
        for batch in compressed_batches
        for row in marshal.loads(zlib.decompress(batch))
    )
    return _filled_rows(
        rows if is_sorted else sorted(rows, key=itemgetter(0)),
        sorted(merged_ranges, reverse=True),
    )


def _filled_rows(rows: Rows, merged_ranges: list[tuple[int, int, int, int]]) -> Rows:
    """Clear all but the top-left cell of each merged range and yield non-empty rows. Ranges must be reverse-sorted."""
    active_ranges = []
    for row_num, row_group in groupby(rows, itemgetter(0)):
        cells = {
            column: text
            for _, row_cells in row_group
            for column, text in row_cells.items()
        }
        while merged_ranges and merged_ranges[-1][0] <= row_num:
            active_ranges.append(merged_ranges.pop())
        active_ranges = [bounds for bounds in active_ranges if bounds[2] >= row_num]
        for top, left, _, right in active_ranges:
            cells = {
                column: text
                for column, text in cells.items()
                if not left + (row_num == top) <= column <= right
            }
        if cells:
            yield row_num, cells


def _read_cell_text(
    cell: Element, ns: str, get_shared_strings: Callable[[], list[str]]
) -> str | None:
    cell_type = cell.get("t", "n")
    if cell_type == "inlineStr":
        item = cell.find(f"{ns}is")
        return None if item is None else _read_rich_text(item, ns)
    value = cell.findtext(f"{ns}v")
    if cell_type == "str" and value is not None:
        return _unescape(value)
    if not value or cell_type == "e":
        return None
    if cell_type == "s":
        if int(value) < 0:
            raise IndexError(f"there is no shared string {value}")
        return get_shared_strings()[int(value)]
    if cell_type == "b":
        return "true" if value.strip() in ("1", "true") else "false"
    if (
        cell_type == "n"
        and _NUMBER_PATTERN.fullmatch(value)
        and (decimal_value := Decimal(value)) == int(decimal_value)
    ):
        return str(int(decimal_value))
    return value


def _read_rich_text(item: Element, ns: str) -> str:
    """Return the text of a string item, concatenating its rich text runs and ignoring phonetic hints."""
    text = item.findtext(f"{ns}t", "")
    for run in item.findall(f"{ns}r"):
        text += run.findtext(f"{ns}t", "")
    return _unescape(text)


def _unescape(text: str) -> str:
    """Decode the `_x000D_`-style escape sequences that XLSX uses for control characters."""
    return (
        _ESCAPED_CHAR_PATTERN.sub(lambda match: chr(int(match[1], 16)), text)
        if "_x" in text
        else text
    )


def _column_number(letters: str) -> int:
    if not _CELL_REF_PATTERN.fullmatch(f"{letters}1"):
        raise ValueError(f"{letters!r} is no column")
    number = 0
    for letter in letters.strip("$"):
        number = number * 26 + ord(letter) - ord("A") + 1
    return number
