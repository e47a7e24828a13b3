"""Build a store's expected XML documents as trees from the DuckDB reference queries, and parse XML to compare."""

from collections import defaultdict
from pathlib import Path
from xml.etree import ElementTree

from regatlas.functions.markup import NAMESPACE
from tests.support.frames import run_duckdb_query

Tree = tuple[str, "str | list[Tree]"]


def parse_xml_tree(xml: str | bytes) -> Tree:
    """Parse XML into nested `(tag, text)` or `(tag, children)` tuples. All tags must be in the IP-XACT namespace."""

    def to_tree(element: ElementTree.Element) -> Tree:
        assert element.tag.startswith(f"{{{NAMESPACE}}}")
        return (
            element.tag.rpartition("}")[2],
            [to_tree(child) for child in element] or element.text or "",
        )

    return to_tree(ElementTree.fromstring(xml))


def read_folder(folder: str | Path) -> dict[str, Tree]:
    """Parse every file in a folder as XML, including hidden files, and return the trees by file name."""
    return {
        path.name: parse_xml_tree(path.read_bytes()) for path in Path(folder).iterdir()
    }


def expected_blocks(folder: str) -> dict[int, list[Tree]]:
    """Return the expected address blocks in document order, keyed by workbook ID."""
    fields = defaultdict(list)
    for row in sorted(
        run_duckdb_query(folder, "field_records").to_pylist(),
        key=lambda row: row["field_pos"],
    ):
        leaves = _build_leaves(
            row, name="field", bitOffset="bit_offset", bitWidth="width", access="access"
        )
        effects = _build_leaves(
            row, modifiedWriteValue="write_effect", readAction="read_effect"
        )
        resets = ("resets", [("reset", _build_leaves(row, value="reset_value") or "")])
        fields[row["workbook_id"], row["sheet"], row["reg"]].append(
            ("field", [*leaves, *effects, resets])
        )

    blocks = defaultdict(list)
    for row in sorted(
        run_duckdb_query(folder, "attach_registers").to_pylist(),
        key=lambda row: (row["block_row"], row["reg_pos"]),
    ):
        workbook_blocks = blocks[row["workbook_id"]]
        if row["reg_pos"] <= 1:
            leaves = _build_leaves(
                row, name="block", baseAddress="block_offset", range="block_range"
            )
            workbook_blocks.append(("addressBlock", [*leaves, ("width", "32")]))
        if row["reg_pos"] >= 1:
            leaves = _build_leaves(
                row, name="reg", addressOffset="addr", size="reg_width"
            )
            workbook_blocks[-1][1].append(
                (
                    "register",
                    leaves + fields[row["workbook_id"], row["block"], row["reg"]],
                )
            )
    return blocks


def expected_components(folder: str) -> dict[int, Tree]:
    """Return the expected document for each workbook that has a component header, keyed by workbook ID."""
    blocks = expected_blocks(folder)
    components = {}
    for row in run_duckdb_query(folder, "component_headers").to_pylist():
        memory_map = ("memoryMap", [("name", row["name"]), *blocks[row["workbook_id"]]])
        vlnv = _build_leaves(
            row, vendor="vendor", library="library", name="name", version="version"
        )
        components[row["workbook_id"]] = (
            "component",
            [*vlnv, ("memoryMaps", [memory_map])],
        )
    return components


def expected_folder(folder: str) -> dict[str, Tree]:
    """Return the documents that a full export of the store should write, keyed by file name."""
    components = expected_components(folder)
    manifest = run_duckdb_query(folder, "export_components").to_pylist()
    return {
        row["xml_name"]: components[row["workbook_id"]]
        for row in manifest
        if row["status"] == "written"
    }


def count_elements(tree: Tree, tag: str | None = None) -> int:
    name, content = tree
    children = content if isinstance(content, list) else []
    return (tag in (None, name)) + sum(count_elements(child, tag) for child in children)


def _build_leaves(row: dict, **columns_by_tag: str) -> list[Tree]:
    return [
        (tag, str(row[column]))
        for tag, column in columns_by_tag.items()
        if row[column] is not None
    ]
