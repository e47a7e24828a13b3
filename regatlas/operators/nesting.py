"""Build a nested component table, in which blocks contain registers and registers contain fields."""

from pyspark.sql import DataFrame

from regatlas.functions.columns import with_sql_columns, aliased_exprs
from regatlas.operators.blocks import (
    BLOCK_COLUMNS,
    IDENTITY_COLUMNS,
    get_address_blocks,
    get_complete_identities,
    add_block_positions,
)
from regatlas.operators.joins import lookup_join
from regatlas.operators.lanes import Lane
from regatlas.operators.normalize import normalize_registers
from regatlas.operators.registers import (
    decode_access,
    add_register_positions,
    aggregate_registers,
)
from regatlas.operators.sheets import SHEET_KEY
from regatlas.sources.store import Store

_BLOCK_COLUMNS = (
    "workbook_id",
    "block_pos",
    *IDENTITY_COLUMNS,
    "memory_map",
    *BLOCK_COLUMNS,
    "block_width",
)
_REGISTER_STRUCT = "struct(reg_pos, reg, addr, reg_width, n_fields, fields)"
_FIELD_STRUCT = """struct(row_idx, field, bit_offset, width, access, write_effect, read_effect,
                   array(struct(reset_value AS value)) AS resets)"""


def nest_components(store: Store) -> DataFrame:
    """Return one row per address block of each component with a complete identity, with ordered `registers` and `fields`."""
    blocks_df = lookup_join(
        add_block_positions(get_address_blocks(store.address_rows)),
        get_complete_identities(store.vendor_rows),
        "workbook_id",
    )
    blocks_df = with_sql_columns(blocks_df, memory_map="name")
    nested_df = store.register_sheets.each(
        lambda lane: lane.join(_nest_sheets(lane), blocks_df, "right")
    )
    return nested_df.selectExpr(
        *_BLOCK_COLUMNS, "coalesce(registers, array()) AS registers"
    )


def summarize_components(nested_df: DataFrame) -> DataFrame:
    """Return one flat row per block with its counts and its first and last register, without reading the nested `fields`."""
    return nested_df.selectExpr(
        *_BLOCK_COLUMNS,
        "bigint(array_size(registers.reg)) AS n_registers",
        "aggregate(registers.n_fields, 0L, (total, n) -> total + n) AS n_fields",
        "try_element_at(registers.reg, 1) AS first_reg",
        "try_element_at(registers.reg, -1) AS last_reg",
    )


def _nest_sheets(sheets: Lane) -> DataFrame:
    fields_df = decode_access(normalize_registers(sheets))
    registers_df = add_register_positions(
        sheets,
        aggregate_registers(
            fields_df, fields=f"sort_array(collect_list({_FIELD_STRUCT}))"
        ),
    )
    return registers_df.groupBy(*SHEET_KEY).agg(
        *aliased_exprs(registers=f"sort_array(collect_list({_REGISTER_STRUCT}))")
    )
