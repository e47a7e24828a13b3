"""Analyze the bit layout and reset values of registers."""

from pyspark.sql import DataFrame

from regatlas.functions import cells, numbers
from regatlas.functions.columns import with_sql_columns, aliased_exprs
from regatlas.operators.lanes import Lane, total
from regatlas.operators.normalize import (
    describe_rows,
    forward_fill,
    normalize_registers,
    yielding_rows,
)
from regatlas.operators.registers import decode_access
from regatlas.operators.sheets import REGISTER_KEY, ROW_KEY, SHEET_KEY, per_sheet

WORD_BITS = 64


@per_sheet
def bit_range_faults(sheets: Lane) -> DataFrame:
    """Find forward-filled rows whose bit range is malformed, reversed or inconsistent with the declared width."""
    left, right = cells.parse_bit_range("bits")
    rows = with_sql_columns(
        forward_fill(sheets).where("bits IS NOT NULL"), span=f"{left} - {right}"
    )
    fault_expr = f"""CASE
        WHEN span IS NULL THEN 'malformed'
        WHEN span < 0 THEN 'reversed'
        WHEN span + 1 <> {numbers.int32("width")} THEN 'width_mismatch'
    END"""
    flagged = rows.selectExpr(
        *ROW_KEY,
        "field",
        "bits",
        "width",
        "abs(span) + 1 AS range_width",
        f"{fault_expr} AS fault",
    )
    return flagged.where("fault IS NOT NULL")


@per_sheet
def register_bit_coverage(sheets: Lane) -> DataFrame:
    """Find address groups with overlapping fields or undeclared bits, which make the summed field width unreliable.

    A sweep line over the two endpoints of each field detects both cases, regardless of field width.
    """
    left, right = cells.parse_bit_range("bits")
    group_cols = (*SHEET_KEY, "first_row", "lead_reg", "reg_width")
    endpoints = with_sql_columns(
        describe_rows(sheets), left=left, right=right
    ).selectExpr(
        *group_cols,
        "stack(2, least(left, right), 1, greatest(left, right) + 1, -1) AS (bit, change)",
    )
    endpoints = (
        endpoints.where("bit IS NOT NULL")
        .groupBy(*group_cols, "bit")
        .agg(*aliased_exprs(change="sum(change)"))
        .where("change <> 0")
    )
    depths = sheets.running(
        endpoints, [*SHEET_KEY, "first_row"], ["bit"], depth=total("change")
    )

    def covered_bits_expr(min_depth: int) -> str:
        # Sum the interval lengths by adding each end position and subtracting each start position.
        return f"sum(bit * (int(depth - change >= {min_depth}) - int(depth >= {min_depth})))"

    agg_exprs = aliased_exprs(
        top_bit="max(bit) - 1",
        covered_bits=covered_bits_expr(1),
        overlap_bits=covered_bits_expr(2),
    )
    coverage = with_sql_columns(
        depths.groupBy(*group_cols).agg(*agg_exprs),
        gap_bits="top_bit + 1 - covered_bits",
    )
    return coverage.where("overlap_bits > 0 OR gap_bits > 0")


@per_sheet
def reset_value_faults(sheets: Lane) -> DataFrame:
    """Find exported rows whose reset value is not numeric or doesn't fit the field width."""
    rows = yielding_rows(sheets).where("reset_value IS NOT NULL")
    rows = with_sql_columns(
        rows, needed_bits=f"length(bin({numbers.reset_bits('reset_value')}))"
    )
    fault_expr = """CASE
        WHEN needed_bits IS NULL THEN 'not_a_number'
        WHEN width_bits > 0 AND needed_bits > width_bits THEN 'too_large'
    END"""
    flagged = rows.selectExpr(
        *ROW_KEY,
        "field",
        "width",
        "reset_value",
        f"{fault_expr} AS fault",
        "needed_bits",
    )
    return flagged.where("fault IS NOT NULL")


@per_sheet
def register_reset_words(sheets: Lane) -> DataFrame:
    """Compute each register's reset word and the masks of its implemented and writable bits.

    Fields without a valid bit range within a 64-bit word are skipped and counted in `n_skipped`.
    """
    fields = with_sql_columns(
        decode_access(normalize_registers(sheets)),
        shift="try_cast(bit_offset AS INT)",
        size=numbers.int32("width"),
        reset=numbers.reset_bits("reset_value"),
    )
    width_mask = f"shiftrightunsigned(-1L, {WORD_BITS} - size)"
    fields = with_sql_columns(
        fields,
        mask=f"CASE WHEN size > 0 AND size <= {WORD_BITS} - shift THEN shiftleft({width_mask}, shift) END",
    )

    def bit_or_hex(bits_expr: str) -> str:
        return numbers.format_hex(f"coalesce(bit_or({bits_expr}), 0)")

    return fields.groupBy(*REGISTER_KEY).agg(
        *aliased_exprs(
            reset_word=f"if(any(mask IS NOT NULL AND reset IS NULL), NULL, {bit_or_hex('shiftleft(reset, shift) & mask')})",
            field_mask=bit_or_hex("mask"),
            write_mask=bit_or_hex("if(access <> 'read-only', mask, NULL)"),
            n_skipped="count_if(mask IS NULL)",
        )
    )
