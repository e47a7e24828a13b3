"""Tests for reading spreadsheet files. The corrupt files used here are synthetic."""

import io
import os
import tracemalloc
import zipfile

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from regatlas.jobs.ingest import ingest_workbooks, union_role_tables
from regatlas.plans import components, files
from regatlas.sources import xlsx
from regatlas.sources.store import HEADERS, Store, get_ingested_table, read_table
from regatlas.sources.workbooks import (
    decode_files,
    list_sheets,
    load_workbook_files,
    read_cells,
    route_rows,
)
from tests.support.frames import assert_same_rows, run_duckdb_query, collect_rows
from tests.support.spreadsheets import (
    MAIN_NAMESPACE,
    members,
    make_sheet_xml,
    zip_parts,
)
from tests.support.stops import InjectedFailure, stop_before_commit
from tests.support.workbooks import Workbook, make_files_df, write_store

SHARED_STRINGS_XML = (
    "<si><t>NAME</t></si>"
    '<si><r><rPr><b/></rPr><t xml:space="preserve"> ri</t></r><r><t>ch\n</t></r><rPh><t>hint</t></rPh></si>'
    "<si><t/></si>"
)
ALL_CELL_TYPES_XML = """<sheetData>
    <row r="1"><c r="A1"/><c r="B1" t="e"><v>#REF!</v></c></row>
    <row r="3"><c r="B3" t="s"><v>0</v></c><c r="C3"><v>7.0</v></c></row>
    <row r="4"><c r="B4" t="s"><v>1</v></c><c r="C4" t="s"><v>2</v></c><c r="AB4" t="b"><v>1</v></c></row>
    <row r="6"><c r="A6"><v>1E3</v></c><c><v>1.50</v></c><c t="str"><f>X()</f><v>a_x000D_b</v></c></row>
    <row><c r="A7"><f>1+1</f><v>2</v></c><c r="B7" t="b"><v>0</v></c><c r="C7"><v>5</v></c></row>
    <row r="8"><c r="B8"><v>6</v></c><c r="D8"><f>1/0</f></c></row>
    <row r="9"><c r="A9"><v>12345678901234567890.0</v></c><c r="B9" t="str"><f>""</f><v/></c></row>
</sheetData><mergeCells><mergeCell ref="B7:C8"/><mergeCell ref="F10:XFD1048576"/></mergeCells>"""
VALID_MEMBERS = members(
    {"kinds ": ALL_CELL_TYPES_XML, "empty": "<sheetData/>"}, SHARED_STRINGS_XML
)


def zip_without_member(member):
    return zip_parts(
        {name: text for name, text in VALID_MEMBERS.items() if name != member}
    )


CORRUPT_FILES = {
    "null": None,
    "empty": b"",
    "another format": b"ADDR,REG\n0x0,ctrl\n",
    "cut short": zip_parts(VALID_MEMBERS)[:-40],
    "wrong checksum": zip_parts(VALID_MEMBERS).replace(b"NAME", b"GAME"),
    "no workbook": zip_without_member("xl/workbook.xml"),
    "no sheet list": zip_parts(VALID_MEMBERS | {"xl/workbook.xml": "<html/>"}),
    "no second sheet": zip_without_member("xl/worksheets/sheet2.xml"),
    "no shared strings": zip_without_member("xl/strings.xml"),
    "too few shared strings": zip_parts(
        members({"kinds": ALL_CELL_TYPES_XML}, "<si><t>NAME</t></si>")
    ),
    "damage in an unused member": zip_parts(
        VALID_MEMBERS | {"xl/styles.xml": "<styles/>"}
    ).replace(b"<styles", b"<stales"),
    "impossible row": zip_parts(
        members({"sheet": make_sheet_xml({1: ["H"], 10**20: ["x"]})})
    ),
    "broken second sheet": zip_parts(
        VALID_MEMBERS | {"xl/worksheets/sheet2.xml": "<worksheet><sheetData>"}
    ),
}


def test_cells_are_read_as_text(spark):
    assert_same_rows(
        collect_rows(
            read_cells(make_files_df(spark, [zip_parts(VALID_MEMBERS)])),
            "row_idx",
            "col_idx",
            "header",
            "cell_text",
        ),
        [
            *((1, 2, "NAME", " rich\n"), (1, 3, "7", ""), (1, 28, None, "true")),
            *((3, 1, None, "1000"), (3, 2, "NAME", "1.50"), (3, 3, "7", "a\rb")),
            *((4, 1, None, "2"), (4, 2, "NAME", "false")),
            *((6, 1, None, "12345678901234567890"), (6, 2, "NAME", "")),
        ],
    )


def test_corrupt_file_yields_one_error_and_no_cells(spark):
    files_df = make_files_df(spark, [zip_parts(VALID_MEMBERS), *CORRUPT_FILES.values()])
    sheets_df = list_sheets(files_df).selectExpr(
        "* EXCEPT (error)", "error IS NOT NULL"
    )
    valid_rows = [
        (0, 1, "kinds ", True, "NAME|7", 4, False),
        (0, 2, "empty", True, None, 0, False),
    ]
    assert_same_rows(
        sheets_df,
        [
            *valid_rows,
            *(
                (file_id, 0, None, False, None, None, True)
                for file_id in range(1, len(CORRUPT_FILES) + 1)
            ),
        ],
    )
    assert set(collect_rows(read_cells(files_df), "file_id")) == {(0,)}


def decode_content(content):
    file_record = {
        "file_id": 1,
        "vendor_sheet": "",
        "address_sheet": "",
        "content": content,
    }
    return xlsx.decode_batches([pa.RecordBatch.from_pylist([file_record])])


def decode(content):
    records = (
        record for batch in decode_content(content) for record in batch.to_pylist()
    )
    return sorted(records, key=lambda record: (record["sheet_idx"], record["row_idx"]))


@pytest.mark.parametrize("read_bytes", [1, 7, 100])
def test_decoding_is_independent_of_read_chunk_size(monkeypatch, read_bytes):
    single_chunk_records = decode(zip_parts(VALID_MEMBERS))
    monkeypatch.setattr(xlsx, "READ_BYTES", read_bytes)
    assert decode(zip_parts(VALID_MEMBERS)) == single_chunk_records
    assert decode(CORRUPT_FILES["broken second sheet"])[0]["error"].startswith(
        "ParseError"
    )


@pytest.mark.parametrize("padding", [0, 9 * 2**20])
def test_foreign_namespace_elements_are_ignored_regardless_of_sheet_size(padding):
    foreign_merge_xml = '<other:mergeCell xmlns:other="urn:other" ref="A2:B2"/>'
    sheet_xml = (
        make_sheet_xml({1: ["A", "B"], 2: ["x", "y"]})
        + " " * padding
        + foreign_merge_xml
    )
    assert decode(zip_parts(members({"sheet": sheet_xml})))[1]["texts"] == ["x", "y"]


def test_decodes_out_of_order_and_split_rows():
    sheet_xml = "".join(
        make_sheet_xml(rows) for rows in ({5: ["x"]}, {2: ["A", "B"]}, {5: [None, "y"]})
    )
    header, row = decode(zip_parts(members({"sheet": sheet_xml})))
    assert (header["headers"], header["n_rows"], row["row_idx"], row["texts"]) == (
        ["A", "B"],
        1,
        3,
        ["x", "y"],
    )


def test_large_workbook_peak_memory_is_below_one_uncompressed_sheet():
    sheets = dict.fromkeys("abcd", "")
    n_rows = 12_000
    buffer = io.BytesIO()
    rows_xml = "".join(
        f'<row><c t="str"><v>{n:01000}</v></c></row>' for n in range(n_rows)
    )
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, text in members(sheets).items():
            is_sheet = "worksheets/" in name
            archive.writestr(
                name,
                (
                    f'<worksheet xmlns="{MAIN_NAMESPACE}">{rows_xml}</worksheet>'
                    if is_sheet
                    else text
                ),
            )

    tracemalloc.start()
    n_records = sum(map(len, decode_content(buffer.getvalue())))
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert n_records == len(sheets) * n_rows
    assert peak_bytes < len(rows_xml), "not even one of the sheets is held whole"


TEXTS = st.none() | st.text(
    st.characters(min_codepoint=32, exclude_categories=["Cs", "Cn"])
    | st.sampled_from("\t\r\n")
)


@settings(max_examples=60, deadline=None, database=None, derandomize=True)
@given(st.dictionaries(st.integers(2, 30), st.lists(TEXTS, max_size=5), max_size=6))
def test_arbitrary_cell_text_round_trips(rows):
    records = decode(zip_parts(members({"sheet": make_sheet_xml({1: ["H"], **rows})})))[
        1:
    ]
    decoded_cells = {
        (r["row_idx"] + 1, column): text
        for r in records
        for column, text in zip(r["col_idxs"], r["texts"])
    }
    assert decoded_cells == {
        (n, c): text
        for n, texts in rows.items()
        for c, text in enumerate(texts, 1)
        if text is not None
    }


def test_rows_are_routed_by_sheet_name_and_leftmost_header(spark):
    sheet_xml = make_sheet_xml(
        {
            1: ["NAME", "REG", "BLOCK", "REG", "reg"],
            2: ["n", None, "b", "twin", "x"],
            3: [None, "r", None, "twin"],
        }
    )
    content = zip_parts(
        members(dict.fromkeys(["info", "version", "address_map"], sheet_xml))
    )
    routed_df = route_rows(
        decode_files(make_files_df(spark, [content], vendor_sheet="info"))
    )
    assert_same_rows(
        routed_df.select("sheet", "row_idx", "role", "name", "block", "reg"),
        [
            *(
                ("info", 1, "vendor", "n", None, None),
                ("info", 2, "vendor", None, None, None),
            ),
            *(
                ("version", 1, "register", None, None, None),
                ("version", 2, "register", None, None, "r"),
            ),
            *(
                ("address_map", 1, "address", None, "b", None),
                ("address_map", 2, "address", None, None, None),
            ),
        ],
    )


def test_read_template_headers_extracts_vendor_fields(spark, tmp_path):
    def make_template(*rows, sheet="vendor"):
        return zip_parts(members({sheet: make_sheet_xml(dict(enumerate(rows, 1)))}))

    header = ("TAG", "VALUE")
    tag_rows = list(zip(HEADERS["vendor"], ["v", "", "n", "1"]))
    templates = [
        make_template(header, *tag_rows, ("NAME", "later")),
        make_template(header, ("NAME", None), *tag_rows),
        make_template(header),
        make_template(("TAG",)),
        make_template(header, sheet="Vendor"),
    ]
    store = write_store(
        tmp_path,
        [Workbook(9)],
        workbook_files=collect_rows(make_files_df(spark, templates)),
    )
    assert_same_rows(
        files.read_template_headers(spark, store),
        [
            (0, "v", "", "n", "1", True),
            (1, "v", "", None, "1", False),
            (2, None, None, None, None, False),
        ],
    )


def test_file_queries_are_consistent_on_sample_store(spark, sample_store):
    sheets_df = (
        files.list_sheets(spark, sample_store)
        .where("n_rows > 0")
        .select("file_id", "sheet", "n_rows")
    )
    row_keys_df = (
        files.read_workbooks(spark, sample_store)
        .select("file_id", "sheet", "row_idx")
        .distinct()
    )
    assert_same_rows(row_keys_df.groupBy("file_id", "sheet").count(), sheets_df)
    assert_same_rows(
        files.ingest_workbooks(spark, sample_store),
        files.route_sheets(spark, sample_store),
    )


def test_loads_all_workbooks_in_directory_with_relative_paths(spark, tmp_path):
    input_dir = tmp_path / "in 100%+"
    names = [
        "top.xlsx",
        "team/a b+c%20.XLSX",
        "验证/x/寄存器.xlsx",
        "_drafts/.a:b[1].xlsx",
        "~$x/macros.xlsm",
    ]
    for name in [*names, "notes.txt"]:
        (input_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (input_dir / name).write_bytes(Workbook(1).content())
    (input_dir / "empty.xlsx").touch()
    files_df = load_workbook_files(spark, str(input_dir))
    assert dict(collect_rows(files_df, "path", "content")) == dict.fromkeys(
        names, Workbook(1).content()
    ) | {"empty.xlsx": b""}
    original_file_ids = dict(collect_rows(files_df, "path", "file_id"))

    os.utime(input_dir / "top.xlsx", (0, 1))
    [(path, file_id)] = collect_rows(
        load_workbook_files(spark, str(input_dir / "top.xlsx")), "path", "file_id"
    )
    assert path == "top.xlsx" and file_id != original_file_ids[path]


def test_lock_file_is_skipped_and_marks_workbook_as_locked(spark, tmp_path):
    (tmp_path / "team").mkdir()
    for name in ("a.xlsx", "team/a.xlsx", "team/~$a.xlsx", "~$gone.xlsx"):
        (tmp_path / name).touch()
    assert dict(
        collect_rows(load_workbook_files(spark, str(tmp_path)), "path", "locked")
    ) == {"a.xlsx": False, "team/a.xlsx": True}
    assert collect_rows(
        load_workbook_files(spark, f"{tmp_path}/team/a.xlsx"), "path", "locked"
    ) == [("a.xlsx", True)]


def test_ingest_is_idempotent_after_failure_before_commit(spark, odd_store, tmp_path):
    files_df = read_table(spark, odd_store, "workbook_files")
    output_dir = str(tmp_path)
    ingest_workbooks(files_df.where("file_id < 200"), output_dir)
    with pytest.raises(InjectedFailure), stop_before_commit("workbooks"):
        ingest_workbooks(files_df, output_dir)
    ingest_workbooks(files_df, output_dir)
    store = ingest_workbooks(files_df, output_dir)

    expected_store = Store.read(spark, odd_store)
    assert_same_rows(store.register_rows, expected_store.register_rows.distinct())
    assert_same_rows(union_role_tables(store), files.route_sheets(spark, odd_store))
    quarantined_df = (
        get_ingested_table(spark, output_dir, "quarantine").read().select("workbook_id")
    )
    assert_same_rows(
        quarantined_df,
        expected_store.workbooks.where("read_error IS NOT NULL").select("workbook_id"),
    )
    assert_same_rows(
        components.workbook_issues(spark, output_dir),
        collect_rows(run_duckdb_query(odd_store, "workbook_issues")),
    )
