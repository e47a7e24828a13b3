"""Components, their address blocks, and the register sheets that the blocks reference."""

from pyspark.sql import DataFrame

from regatlas.functions.columns import with_sql_columns, aliased_exprs
from regatlas.operators.joins import lookup_join
from regatlas.operators.lanes import Lane, running, total
from regatlas.operators.registers import add_register_positions, registers, sheet_totals
from regatlas.operators.sheets import SHEET_KEY, filter_sparse_sheets
from regatlas.sources.store import Store
from regatlas.storage.scratch import materialize

IDENTITY_COLUMNS = ("vendor", "library", "name", "version")
HAS_IDENTITY = " AND ".join(f"{column} IS NOT NULL" for column in IDENTITY_COLUMNS)
BLOCK_COLUMNS = ("block", "block_offset", "block_range")

# The bus width that every address block declares.
BLOCK_WIDTH = "32"


def component_headers(vendor_rows: DataFrame) -> DataFrame:
    """Return each workbook's identity from the first row of its vendor sheet. Later rows are history and are ignored."""
    first_row_sql = f"min(struct(row_idx, {', '.join(IDENTITY_COLUMNS)}))"
    grouped = vendor_rows.groupBy("workbook_id").agg(
        *aliased_exprs(header=first_row_sql, n_ignored="count(DISTINCT row_idx) - 1")
    )
    headers = grouped.select("workbook_id", "header.*", "n_ignored")
    return headers.selectExpr(
        "workbook_id", *IDENTITY_COLUMNS, f"{HAS_IDENTITY} AS complete", "n_ignored"
    )


def get_complete_identities(vendor_rows: DataFrame) -> DataFrame:
    """Return the identity columns of the workbooks where all four are non-null."""
    return (
        component_headers(vendor_rows)
        .where("complete")
        .select("workbook_id", *IDENTITY_COLUMNS)
    )


def get_address_blocks(address_rows: DataFrame) -> DataFrame:
    """Return one block per address row, with raw values. `sheet` copies its name as the join key to its registers."""
    blocks = address_rows.selectExpr(
        "workbook_id", "row_idx AS block_row", *BLOCK_COLUMNS
    ).distinct()
    return with_sql_columns(blocks, block_width=f"'{BLOCK_WIDTH}'", sheet="block")


def add_block_positions(blocks: DataFrame) -> DataFrame:
    """Add `block_pos`, the position of each block in its memory map."""
    return running(blocks, ["workbook_id"], ["block_row"], block_pos=total("1"))


def get_referenced_sheets(address_rows: DataFrame) -> DataFrame:
    """Return the distinct sheet names referenced by each workbook's address map."""
    return (
        address_rows.where("block IS NOT NULL")
        .selectExpr("workbook_id", "block AS sheet")
        .distinct()
    )


def list_register_sheets(store: Store) -> DataFrame:
    """Return the register sheets of each workbook, including empty ones."""
    return store.sheets.where("role = 'register'").select(*SHEET_KEY).distinct()


def unmapped_blocks(store: Store) -> DataFrame:
    """Return the address blocks with no matching register sheet in their workbook."""
    unmapped = lookup_join(
        get_address_blocks(store.address_rows),
        list_register_sheets(store),
        SHEET_KEY,
        "left_anti",
    )
    return unmapped.selectExpr("workbook_id", "block_row AS row_idx", *BLOCK_COLUMNS)


def find_unused_sheets(store: Store) -> DataFrame:
    """Return the register sheets that no address block references."""
    return list_register_sheets(store).join(
        get_referenced_sheets(store.address_rows), list(SHEET_KEY), "left_anti"
    )


def summarize_unused_sheets(store: Store) -> DataFrame:
    """Return the unused sheets, with counts of the registers and fields omitted from the export as a result."""
    unused = materialize(find_unused_sheets(store))
    return with_sheet_totals(
        unused, sheet_totals(filter_sparse_sheets(store.register_sheets, unused))
    )


def count_block_registers(store: Store) -> DataFrame:
    """Count the registers of each address block that has a matching sheet."""
    mapped = lookup_join(
        get_address_blocks(store.address_rows),
        list_register_sheets(store),
        SHEET_KEY,
        "left_semi",
    )
    with_counts = with_sheet_totals(mapped, sheet_totals(store.register_sheets))
    return with_counts.selectExpr(
        "workbook_id", "block_row AS row_idx", "block", "n_registers"
    )


def with_sheet_totals(df: DataFrame, totals: DataFrame) -> DataFrame:
    """Add `n_registers` and `n_fields` for each row's sheet, defaulting to zero."""
    return lookup_join(df, totals, SHEET_KEY, "left").fillna(
        0, ["n_registers", "n_fields"]
    )


def attach_registers(store: Store) -> DataFrame:
    """Join each block to the registers of its sheet. A block with no registers keeps one row, at position 0."""
    blocks = get_address_blocks(store.address_rows)

    def join_registers(lane: Lane) -> DataFrame:
        return lane.join(add_register_positions(lane, registers(lane)), blocks, "right")

    joined = store.register_sheets.each(join_registers).fillna(
        0, ["reg_pos", "n_fields"]
    )
    return joined.select(
        "workbook_id",
        "block_row",
        "reg_pos",
        *BLOCK_COLUMNS,
        "reg",
        "addr",
        "reg_width",
        "n_fields",
    )
