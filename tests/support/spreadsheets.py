"""A minimal `.xlsx` writer that produces test input for the workbook scan."""

import io
import zipfile
from collections.abc import Mapping, Sequence
from xml.sax.saxutils import escape, quoteattr

MAIN_NAMESPACE = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
RELATIONSHIPS_NAMESPACE = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)


def make_sheet_xml(rows: Mapping[int, Sequence[str | None]]) -> str:
    """Build a worksheet's `sheetData` XML with inline string cells from rows keyed by row number."""

    def render_cell(row_number: int, column_idx: int, text: str) -> str:
        content = escape(text, {"\r": "&#13;"})
        return f'<c r="{chr(65 + column_idx)}{row_number}" t="inlineStr"><is><t xml:space="preserve">{content}</t></is></c>'

    def render_row(row_number: int, values: Sequence[str | None]) -> str:
        cells = (
            render_cell(row_number, column_idx, text)
            for column_idx, text in enumerate(values)
            if text is not None
        )
        return f'<row r="{row_number}">{"".join(cells)}</row>'

    return f"<sheetData>{''.join(render_row(row_number, values) for row_number, values in sorted(rows.items()))}</sheetData>"


def members(
    sheets: Mapping[str, str], shared_strings: str | None = None
) -> dict[str, str]:
    """Build a workbook's ZIP archive members, keyed by path, from a mapping of sheet name to XML body."""
    sheet_elements = "".join(
        f'<sheet name={quoteattr(name)} sheetId="{n}" r:id="rId{n}"/>'
        for n, name in enumerate(sheets, 1)
    )
    relationships = [
        f'<Relationship Id="strings" Type="{RELATIONSHIPS_NAMESPACE}/sharedStrings" Target="/xl/strings.xml"/>'
    ]
    parts = {
        "xl/workbook.xml": f'<workbook xmlns="{MAIN_NAMESPACE}" xmlns:r="{RELATIONSHIPS_NAMESPACE}"><sheets>{sheet_elements}</sheets></workbook>'
    }
    for n, body in enumerate(sheets.values(), 1):
        relationships.append(
            f'<Relationship Id="rId{n}" Type="{RELATIONSHIPS_NAMESPACE}/worksheet" Target="worksheets/sheet{n}.xml"/>'
        )
        parts[f"xl/worksheets/sheet{n}.xml"] = (
            f'<worksheet xmlns="{MAIN_NAMESPACE}">{body}</worksheet>'
        )
    parts["xl/_rels/workbook.xml.rels"] = (
        f"<Relationships>{''.join(relationships)}</Relationships>"
    )
    if shared_strings is not None:
        parts["xl/strings.xml"] = (
            f'<sst xmlns="{MAIN_NAMESPACE}">{shared_strings}</sst>'
        )
    return parts


def zip_parts(parts: Mapping[str, str]) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, text in parts.items():
            archive.writestr(zipfile.ZipInfo(name), text)
    return buffer.getvalue()
