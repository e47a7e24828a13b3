"""Tests for IP-XACT conformance checks. The invalid documents are synthetic."""

import re

import pytest

from regatlas.analysis.conformance import check_conformance
from regatlas.analysis.structure import check_structure
from regatlas.functions.markup import NAMESPACE
from regatlas.plans import quality
from regatlas.sources.documents import parse_documents, summarize_documents
from tests.support.documents import component
from tests.support.frames import assert_same_rows, collect_rows
from tests.support.workbooks import Workbook, write_store

BLOCKS_XML = """
    <addressBlock><name>b1</><baseAddress>0x100</><range>0x10</><width>32</>
        <register><name>r1</><addressOffset>0x0</><size>32</>
            <field><name>f1</><bitOffset>0</><resets><reset><value>'hF</></reset></resets><bitWidth>4</></field>
            <field><name>f2</><bitOffset>04</><bitWidth>28</><access> read-writeOnce </><readAction>set</></field>
        </register>
        <register><name>r2</><description/><dim>1</><dim>1</><addressOffset>0xE</><size>16</>
            <field><name>f1</><bitOffset>1</><bitWidth>2</></field>
            <parameters><parameter><name>p</><value>1</></parameter></parameters>
            <vendorExtensions><anything><access>goes</></anything></vendorExtensions>
        </register>
    </addressBlock>
    <addressBlock><name>b2</><baseAddress>0x110</><range>8</><width>32</><usage>memory</></addressBlock>"""
VALID_DOCUMENT = component(BLOCKS_XML)


def replace_in_blocks(old, new):
    assert old in BLOCKS_XML
    return component(BLOCKS_XML.replace(old, new))


def with_prefix(xml, prefix):
    return xml.replace("xmlns:ipxact", f"xmlns:{prefix}".rstrip(":")).replace(
        "ipxact:", prefix
    )


VALID_VARIANTS = {
    "usual": VALID_DOCUMENT,
    "another prefix": with_prefix(VALID_DOCUMENT, "spirit:"),
    "no prefix": with_prefix(VALID_DOCUMENT, ""),
    "two prefixes": VALID_DOCUMENT.replace("ipxact:size", "b:size").replace(
        " xmlns:xsi", f" xmlns:b='{NAMESPACE}' xmlns:xsi"
    ),
    "another instance prefix": VALID_DOCUMENT.replace("xsi", "instance"),
    "comments": "<!-- <a> -->"
    + VALID_DOCUMENT.replace("<ipxact:size>", "<!-- <ipxact:colour/> --><ipxact:size>"),
}
# (rule, document) pairs. Each document violates only that rule, exactly once.
VIOLATIONS = [
    ("well_formed", VALID_DOCUMENT.replace("</ipxact:memoryMaps>", "")),
    ("root_in_namespace", VALID_DOCUMENT.replace(f'"{NAMESPACE}"', '"urn:other"')),
    (
        "schema_location_given",
        re.sub(' xsi:schemaLocation="[^"]*"', "", VALID_DOCUMENT),
    ),
    ("vendor_is_name", VALID_DOCUMENT.replace(">example.com<", ">two words<")),
    ("version_is_token", VALID_DOCUMENT.replace(">1.0<", "><")),
    (
        "resets_precede_bit_width",
        replace_in_blocks(">2</>", ">2</><resets><reset><value>0</></reset></resets>"),
    ),
    (
        "elements_in_order",
        replace_in_blocks(
            "<addressOffset>0x0</><size>32</>", "<size>32</><addressOffset>0x0</>"
        ),
    ),
    (
        "elements_in_order",
        replace_in_blocks("<description/>", "<description/><description/>"),
    ),
    ("element_is_known", replace_in_blocks("<size>16</>", "<size>16</><colour>red</>")),
    ("element_is_known", replace_in_blocks("<usage>memory</>", "<bitWidth>1</>")),
    (
        "element_is_known",
        VALID_DOCUMENT.replace(
            "<ipxact:description/>", '<x:description xmlns:x="urn:other"/>'
        ),
    ),
    ("wrapper_has_child", replace_in_blocks("<reset><value>'hF</></reset>", "")),
    ("value_is_allowed", replace_in_blocks(" read-writeOnce ", "banana")),
    ("value_is_allowed", replace_in_blocks("<readAction>set</>", "<readAction/>")),
    ("value_is_allowed", replace_in_blocks(">memory<", ">Memory<")),
    ("block_name_unique", replace_in_blocks(">b2<", ">b1<")),
    ("block_overlaps_no_other", replace_in_blocks(">0x110<", ">0x10F<")),
    ("block_has_range", replace_in_blocks("<range>8</>", "")),
    ("block_has_width", replace_in_blocks("<width>32</><usage>", "<usage>")),
    (
        "block_width_is_positive",
        replace_in_blocks("<width>32</><usage>", "<width>0</><usage>"),
    ),
    ("base_address_is_number", replace_in_blocks(">0x110<", ">TBD<")),
    ("register_has_name", replace_in_blocks(">r2<", ">2r<")),
    ("register_name_unique", replace_in_blocks(">r2<", ">r1<")),
    ("register_overlaps_no_other", replace_in_blocks(">0xE<", ">3<")),
    ("register_within_block", replace_in_blocks(">0xE<", ">0xF<")),
    ("size_within_block_width", replace_in_blocks("size>32<", "size>64<")),
    ("field_name_unique", replace_in_blocks(">f2<", ">f1<")),
    ("field_overlaps_no_other", replace_in_blocks(">04<", ">3<")),
    ("field_within_register", replace_in_blocks(">28<", ">29<")),
    ("bit_offset_is_number", replace_in_blocks(">04<", ">??<")),
    ("bit_width_is_positive", replace_in_blocks(">28<", ">0<")),
    ("reset_has_value", replace_in_blocks(">'hF<", "><")),
    ("reset_is_number", replace_in_blocks(">'hF<", ">n/a<")),
    ("reset_within_field", replace_in_blocks(">'hF<", ">16<")),
]


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    folder = tmp_path_factory.mktemp("documents")
    for name, xml in [
        *VALID_VARIANTS.items(),
        *enumerate(xml for _, xml in VIOLATIONS),
    ]:
        (folder / str(name)).write_text(xml)
    return str(folder)


def test_reports_each_rule_violation(spark, folder, tmp_path):
    report_df = check_conformance(spark, folder, str(tmp_path))
    assert_same_rows(
        report_df.select("xml_name", "rule", "n_violations"),
        [
            *((name, None, 0) for name in VALID_VARIANTS),
            *((str(n), rule, 1) for n, (rule, _) in enumerate(VIOLATIONS)),
        ],
    )
    location_df = report_df.where("rule = 'field_within_register'").select(
        "block_pos", "reg_pos", "field_pos", "example"
    )
    assert collect_rows(location_df) == [(1, 1, 2, "f2")]
    assert {("register: addressOffset after size",), ("field: access banana",)} <= set(
        collect_rows(report_df, "example")
    )


def test_chunked_parsing_reports_same_violations(spark, folder):
    unchunked_df, chunked_df = (
        parse_documents(spark, folder, chunk_size).where("xml_name <> '0'")
        for chunk_size in (10**6, 150)
    )
    assert chunked_df.count() >= 4 * unchunked_df.count()
    assert_same_rows(check_structure(chunked_df), check_structure(unchunked_df))
    assert_same_rows(summarize_documents(chunked_df), summarize_documents(unchunked_df))


def test_checks_conformance_of_exported_workbooks(spark, tmp_path):
    workbooks = [
        Workbook(1, path="plain", sheets={}),
        Workbook(2, path="tight", blocks=[("uart", "0x0", "0x1A")]),
    ]
    assert_same_rows(
        quality.check_standard_conformance(
            spark, write_store(tmp_path, workbooks)
        ).select("xml_name", "rule", "example"),
        [
            ("plain.xml", None, None),
            ("tight.xml", "register_within_block", "ch_2"),
            ("tight.xml", "reset_within_field", "0x3"),
            ("tight.xml", "resets_precede_bit_width", "field: resets after access"),
        ],
    )
