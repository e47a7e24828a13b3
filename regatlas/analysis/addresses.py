"""Resolve and validate register and block addresses, which the conversion copies as text without checking."""

from pyspark.sql import DataFrame

from regatlas.functions.columns import with_sql_columns
from regatlas.functions.numbers import (
    INT64_MAX,
    address_number,
    format_hex,
    bits_to_bytes_ceil,
)
from regatlas.operators.blocks import get_address_blocks
from regatlas.operators.intervals import (
    count_overlaps,
    find_address_gaps,
    find_overlapping_pairs,
)
from regatlas.operators.lanes import Lane
from regatlas.operators.registers import REGISTER_ORDER, registers
from regatlas.operators.sheets import SHEET_KEY, per_sheet
from regatlas.sources.store import Store

STANDARD_REGISTER_WIDTHS = (8, 16, 32, 64)


def compute_absolute_addresses(store: Store) -> DataFrame:
    """Compute each mapped register's address as block base plus offset. Unresolved addresses are kept as null."""
    resolved = with_sql_columns(
        _get_mapped_registers(store), address="try_add(base_address, reg_offset)"
    )
    columns = (
        "workbook_id",
        "block_row",
        "reg",
        "block",
        "base_address",
        "reg_offset",
        "address",
    )
    return resolved.selectExpr(*columns, f"{format_hex('address')} AS address_hex")


def find_misplaced_registers(store: Store) -> DataFrame:
    """Find mapped registers that extend past their block, have a nonstandard width or aren't aligned to their size."""
    flagged = _get_mapped_registers(store).selectExpr(
        *("workbook_id", "block_row", "reg", "block", "addr", "reg_width"),
        "coalesce(reg_width > 0 AND n_bytes > block_bytes - reg_offset, false) AS outside_block",
        f"reg_width NOT IN {STANDARD_REGISTER_WIDTHS} AS odd_size",
        f"if(reg_width IN {STANDARD_REGISTER_WIDTHS}, coalesce(reg_offset % n_bytes > 0, false), false) AS misaligned",
    )
    return flagged.where("outside_block OR odd_size OR misaligned")


def find_overlapping_blocks(address_rows: DataFrame) -> DataFrame:
    """Return each pair of overlapping blocks in a memory map, with the start and size of the overlap."""
    blocks = _to_ranges(
        _parse_block_extents(address_rows), "base_address", "block_bytes"
    )
    blocks = blocks.selectExpr(
        "workbook_id",
        "struct(block_row, block) AS listing",
        "first",
        "last",
        "block_bytes",
    )
    pairs = find_overlapping_pairs(blocks, ["workbook_id"], "listing")
    pairs = with_sql_columns(
        pairs,
        a="least(earlier.listing, later.listing)",
        b="greatest(earlier.listing, later.listing)",
    )
    return pairs.selectExpr(
        "workbook_id",
        "a.block_row AS row_a",
        "b.block_row AS row_b",
        "a.block AS block_a",
        "b.block AS block_b",
        "later.first AS overlap_start",
        "least(later.block_bytes, earlier.block_bytes - (later.first - earlier.first)) AS overlap_bytes",
    )


@per_sheet
def overlapping_registers(sheets: Lane) -> DataFrame:
    """Find registers that overlap others in their sheet, with the overlap count and the first overlapping register."""
    ranges = _to_ranges(_parse_register_extents(sheets), "reg_offset", "n_bytes")
    sort_key = f"struct({', '.join(REGISTER_ORDER)}, reg)"
    ranges = ranges.selectExpr(
        *SHEET_KEY, f"{sort_key} AS register", "first", "last", "n_bytes"
    )
    return count_overlaps(sheets, ranges, "register").selectExpr(
        *SHEET_KEY,
        "register.reg",
        "first AS reg_offset",
        "n_bytes",
        "n_overlaps",
        "first_other.reg AS first_other",
    )


def find_free_address_ranges(store: Store) -> DataFrame:
    """Find the byte ranges within each block that no register uses."""
    blocks = _parse_block_extents(store.address_rows).where("block_bytes > 0")

    def find_block_gaps(sheets: Lane) -> DataFrame:
        ranges = _to_ranges(_parse_register_extents(sheets), "reg_offset", "n_bytes")
        return sheets.join(
            find_address_gaps(sheets, ranges, REGISTER_ORDER), blocks, "right"
        )

    gaps = (
        store.register_sheets.each(find_block_gaps)
        .fillna(-1, ["after"])
        .where("after < block_bytes - 1")
    )
    return gaps.selectExpr(
        "workbook_id",
        "block_row",
        "after + 1 AS gap_start",
        "block",
        "least(before, block_bytes) - (after + 1) AS gap_bytes",
    )


def _parse_block_extents(address_rows: DataFrame) -> DataFrame:
    blocks = get_address_blocks(address_rows)
    return with_sql_columns(
        blocks,
        base_address=address_number("block_offset"),
        block_bytes=address_number("block_range"),
    )


def _parse_register_extents(sheets: Lane) -> DataFrame:
    return with_sql_columns(
        registers(sheets),
        reg_offset=address_number("addr"),
        n_bytes=bits_to_bytes_ceil("reg_width"),
    )


def _get_mapped_registers(store: Store) -> DataFrame:
    blocks = _parse_block_extents(store.address_rows)
    return store.register_sheets.each(
        lambda sheets: sheets.join(_parse_register_extents(sheets), blocks)
    )


def _to_ranges(df: DataFrame, start_col: str, size_col: str) -> DataFrame:
    # No range starts above the maximum BIGINT, so clamping the end to it can't hide an overlap.
    valid_df = df.where(f"{start_col} IS NOT NULL AND {size_col} > 0")
    return with_sql_columns(
        valid_df,
        first=start_col,
        last=f"coalesce(try_add({start_col}, {size_col} - 1), {INT64_MAX})",
    )
