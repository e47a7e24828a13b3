"""Render IP-XACT XML for fields, blocks and whole components.

The XML of a full chip is too large for a single column value, so a document is never built as one.
Instead it is a sorted sequence of fragments, one per field, and may span any number of partitions.
"""

from pyspark.sql import DataFrame

from regatlas.functions.columns import with_sql_columns, aliased_exprs
from regatlas.functions.markup import (
    NAMESPACE,
    NAMESPACE_PREFIX,
    SCHEMA_LOCATION,
    XSI_NAMESPACE,
    end_tag,
    leaf_element,
    start_tag,
    text_elements,
)
from regatlas.operators.blocks import (
    get_address_blocks,
    get_complete_identities,
    add_block_positions,
)
from regatlas.operators.joins import lookup_join, union
from regatlas.operators.lanes import Lane
from regatlas.operators.registers import (
    REGISTER_ORDER,
    decode_access,
    fields_in_registers,
)
from regatlas.operators.sheets import SHEET_KEY, filter_sheets
from regatlas.session import get_task_count_for_rows
from regatlas.sources.store import Store
from regatlas.storage.scratch import materialize, materialize_dense

_COMPONENT_START = f"""concat(
    '<?xml version="1.0" encoding="UTF-8"?>\n',
    '<{NAMESPACE_PREFIX}:component xmlns:{NAMESPACE_PREFIX}="{NAMESPACE}" xmlns:xsi="{XSI_NAMESPACE}"',
    ' xsi:schemaLocation="{SCHEMA_LOCATION}">',
    {text_elements(vendor="vendor", library="library", name="name", version="version")},
    '{start_tag("memoryMaps", "memoryMap")}',
    {text_elements(name="name")}
)"""
_COMPONENT_END = f"'{end_tag('memoryMap', 'memoryMaps', 'component')}\n'"

_BLOCK_START = f"""concat(
    '{start_tag("addressBlock")}',
    {text_elements(name="block", baseAddress="block_offset", range="block_range")},
    {leaf_element("width", "block_width")}
)"""
_BLOCK_END = f"'{end_tag('addressBlock')}'"

_REGISTER_START = f"""concat(
    '{start_tag("register")}',
    {text_elements(name="reg", addressOffset="addr")},
    {leaf_element("size", "CAST(reg_width AS STRING)")}
)"""
_FIELD_XML = f"""concat(
    if(opens, {_REGISTER_START}, ''),
    '{start_tag("field")}',
    {text_elements(name="field")},
    {leaf_element("bitOffset", "bit_offset")},
    {text_elements(bitWidth="width")},
    {leaf_element("access", "access")},
    {leaf_element("modifiedWriteValue", "write_effect")},
    {leaf_element("readAction", "read_effect")},
    '{start_tag("resets", "reset")}',
    {text_elements(value="reset_value")},
    '{end_tag("reset", "resets", "field")}',
    if(closes, '{end_tag("register")}', '')
)"""

_FIELD_ORDER = (*REGISTER_ORDER, "row_idx")
# Sort position of a fragment relative to the content of its component or block.
_START, _INSIDE, _END = 0, 1, 2


def render_blocks(store: Store, workbooks_df: DataFrame) -> DataFrame:
    """Return the `addressBlock` XML and its element count for every block of the given workbooks."""
    blocks_df = add_block_positions(get_address_blocks(store.address_rows))
    blocks_df = materialize(
        lookup_join(blocks_df, workbooks_df.select("workbook_id"), "workbook_id")
    )

    def render_block_bodies(sheets: Lane) -> DataFrame:
        fields_df = with_sql_columns(
            decode_access(fields_in_registers(sheets)), text=_FIELD_XML
        )
        sorted_fields_sql = (
            f"sort_array(collect_list(struct({', '.join(_FIELD_ORDER)}, text)))"
        )
        bodies_df = fields_df.groupBy(*SHEET_KEY).agg(
            *aliased_exprs(body=f"array_join({sorted_fields_sql}.text, '')")
        )
        return sheets.join(bodies_df, blocks_df, "right")

    rendered_df = store.register_sheets.only(blocks_df).each(render_block_bodies)
    # A standalone element must declare its own namespace prefix.
    namespaced_tag = (
        f'<{NAMESPACE_PREFIX}:addressBlock xmlns:{NAMESPACE_PREFIX}="{NAMESPACE}">'
    )
    block_start_sql = (
        f"replace({_BLOCK_START}, '{start_tag('addressBlock')}', '{namespaced_tag}')"
    )
    rendered_df = with_sql_columns(
        rendered_df, xml=f"concat({block_start_sql}, coalesce(body, ''), {_BLOCK_END})"
    )
    end_tag_count_sql = (
        "(octet_length(xml) - octet_length(replace(xml, '</', ''))) DIV 2"
    )
    return rendered_df.selectExpr(
        "workbook_id", "block_pos", f"{end_tag_count_sql} AS n_elements", "xml"
    )


def render_documents(store: Store, documents_df: DataFrame) -> DataFrame:
    """Return the fragments of one document per `workbook_id` and `xml_name`, partitioned and sorted for `write_documents`.

    Range partitioning ignores document boundaries, so even a very large document is distributed
    evenly. Fields are rendered to XML only after the shuffle, which keeps the shuffled rows small.
    """
    components_df = documents_df.select("workbook_id", "xml_name").join(
        get_complete_identities(store.vendor_rows), "workbook_id"
    )
    blocks_df = materialize(
        get_address_blocks(
            lookup_join(store.address_rows, components_df, "workbook_id", "left_semi")
        )
    )
    sort_keys_df = blocks_df.selectExpr(
        *SHEET_KEY, f"{_INSIDE} AS in_component", "block_row", f"{_INSIDE} AS in_block"
    )

    component_tags_sql = f"stack(2, {_START}, {_COMPONENT_START}, xml_name, {_END}, {_COMPONENT_END}, NULL)"
    component_tags_df = components_df.selectExpr(
        "workbook_id", f"{component_tags_sql} AS (in_component, tags, name)"
    )
    block_tags_df = blocks_df.selectExpr(
        "workbook_id",
        f"{_INSIDE} AS in_component",
        "block_row",
        f"stack(2, {_START}, {_BLOCK_START}, {_END}, {_BLOCK_END}) AS (in_block, tags)",
    )
    fields_df = filter_sheets(store.register_sheets, sort_keys_df).each(
        lambda lane: lane.join(fields_in_registers(lane), sort_keys_df)
    )
    # Range partitioning reads the input twice. Materializing is far cheaper than normalizing again, and gives a row count.
    fragments_df = materialize_dense(
        union([component_tags_df, block_tags_df, fields_df.drop("sheet")])
    )
    num_partitions = get_task_count_for_rows(
        fragments_df.sparkSession, fragments_df.count()
    )

    sort_cols = ("workbook_id", "in_component", "block_row", "in_block", *_FIELD_ORDER)
    partitioned_df = (
        fragments_df.repartitionByRange(num_partitions, *sort_cols)
        if num_partitions
        else fragments_df.repartitionByRange(*sort_cols)
    )
    fragments_df = decode_access(partitioned_df.sortWithinPartitions(*sort_cols))
    return fragments_df.selectExpr(
        "name",
        f"in_component = {_END} AS ends",
        f"coalesce(tags, {_FIELD_XML}) AS text",
    )
