"""Normalize raw register sheets into one flat row per implemented bit field.

The rows of a sheet with the same address text form an *address group*. Its first row determines
whether it is a plain register or an array, and the sum of its widths is the size of the register.
Every step operates within a sheet, so non-skewed sheets need only one shuffle for all of them.
"""

from pyspark.sql import DataFrame

from regatlas.functions import cells, numbers
from regatlas.functions.columns import with_sql_columns
from regatlas.operators.lanes import Lane, least, total
from regatlas.operators.sheets import CELL_COLUMNS, ROW_KEY, SHEET_KEY, per_sheet

ADDRESS_GROUP_KEY = (*SHEET_KEY, "addr")
FIELD_COLUMNS = (
    "reg",
    "n",
    "addr",
    "reg_width",
    "field",
    "bit_offset",
    "width",
    "attribute",
    "reset_value",
)

# SQL expressions over the output of `describe_rows`.
ELEMENT_COUNT = "if(kind = 'array', n_end - n_start + 1, 1)"
IS_COMPLETE = (
    "(field IS NOT NULL AND (kind = 'array' OR (kind = 'plain' AND field <> '')))"
)
YIELDS_FIELDS = f"({IS_COMPLETE} AND NOT {cells.is_reserved('field')})"


@per_sheet
def forward_fill(sheets: Lane) -> DataFrame:
    """Fill each blank cell with the nearest value above it in its sheet, and drop duplicate rows."""
    return sheets.fill_down("row_idx", **{column: column for column in CELL_COLUMNS})


@per_sheet
def describe_rows(sheets: Lane) -> DataFrame:
    """Return the forward-filled rows, enriched with the attributes of their address group.

    These are `first_row`, `n_rows`, `reg_width`, `stride` in bytes, `lead_reg`, and the values parsed from
    that name: `kind`, `base_name`, `n_start` and `n_end`. `width_bits` is the row's own width, if valid.
    """
    rows = with_sql_columns(
        forward_fill(sheets),
        width_bits=numbers.int32("width"),
        n_start=cells.start_bound("reg"),
        n_end=cells.parse_end_index("reg"),
    )
    kind_sql = cells.classify_declaration("reg", "n_start", "n_end")
    rows = sheets.totals(
        rows,
        ADDRESS_GROUP_KEY,
        weight=f"count(*) * max(if({kind_sql} = 'array', n_end - n_start + 1, 1))",
        leader=least(f"struct(row_idx, reg, n_start, n_end, {kind_sql} AS kind)"),
        n_rows=total("1"),
        reg_width=total("coalesce(width_bits, 0)"),
    )
    return with_sql_columns(
        rows,
        first_row="leader.row_idx",
        lead_reg="leader.reg",
        stride=numbers.bits_to_bytes_floor("reg_width"),
        kind="leader.kind",
        base_name=cells.base_name("leader.reg"),
        n_start=f"CASE WHEN leader.n_start <= {numbers.INT32_MAX} THEN leader.n_start END",
        n_end=f"CASE WHEN leader.n_end <= {numbers.INT32_MAX} THEN leader.n_end END",
    ).drop("leader")


@per_sheet
def address_groups(sheets: Lane) -> DataFrame:
    """Return one row per address group, with its attributes and `base_addr`."""
    first_rows_df = (
        describe_rows(sheets).where("row_idx = first_row").transform(base_addresses)
    )
    attribute_cols = (
        "lead_reg",
        "n_rows",
        "reg_width",
        "stride",
        "kind",
        "base_name",
        "n_start",
        "n_end",
        "base_addr",
    )
    return first_rows_df.select(*SHEET_KEY, "first_row", "addr", *attribute_cols)


def base_addresses(rows: DataFrame, where: str = "true") -> DataFrame:
    """Add `base_addr`, the numeric base address for an array at the row's address."""
    return with_sql_columns(
        rows, base_addr=f"CASE WHEN {where} THEN {numbers.base_address('addr')} END"
    )


def bit_offsets(rows: DataFrame) -> DataFrame:
    """Add `bit_offset`, the lowest bit of the field as entered in the sheet."""
    return with_sql_columns(rows, bit_offset=cells.bit_offset("bits"))


def drop_incomplete(rows: DataFrame) -> DataFrame:
    """Drop rows from `describe_rows` that lack a field name, a register name or a valid array range."""
    return rows.where(IS_COMPLETE)


def drop_reserved(rows: DataFrame) -> DataFrame:
    """Drop reserved (padding) and unnamed fields."""
    return rows.where(f"NOT {cells.is_reserved('field')}")


def repeat_per_element(rows: DataFrame) -> DataFrame:
    """Explode each array row into one row per index `n` in its range. Other rows are kept once, with a null `n`."""
    return with_sql_columns(
        rows,
        n="explode_outer(CASE WHEN kind = 'array' THEN sequence(n_start, n_end) END)",
    )


def element_addresses(rows: DataFrame) -> DataFrame:
    """Set each array element's address to `base_addr + n * stride`, regardless of the start index."""
    return with_sql_columns(
        rows,
        addr=f"if(n IS NULL, addr, {cells.element_address('base_addr', 'n', 'stride')})",
    )


def element_names(rows: DataFrame) -> DataFrame:
    """Name each array element `<base>_<n>`."""
    return with_sql_columns(
        rows, reg=f"if(n IS NULL, reg, {cells.element_name('base_name', 'n')})"
    )


def expand_rows(rows: DataFrame) -> DataFrame:
    """Expand each array row from `describe_rows` into one row per element, with that element's name and address."""
    return (
        rows.transform(base_addresses, where="kind = 'array'")
        .transform(repeat_per_element)
        .transform(element_addresses)
        .transform(element_names)
    )


@per_sheet
def expand_arrays(sheets: Lane) -> DataFrame:
    """Return one row per element of each register array, with its name and address."""
    elements_df = expand_rows(
        describe_rows(sheets).where("kind = 'array' AND row_idx = first_row")
    )
    return elements_df.select(
        *SHEET_KEY, "first_row", "n", "reg", "addr", "reg_width", "stride"
    )


@per_sheet
def normalize_registers(sheets: Lane) -> DataFrame:
    """Return one row per implemented field, with blanks filled, registers sized, arrays expanded and padding removed.

    Widths are summed before filtering, so padding counts toward `reg_width`. The fields of a sheet are
    ordered by `row_idx`, then `n`.
    """
    rows = (
        describe_rows(sheets)
        .transform(drop_incomplete)
        .transform(drop_reserved)
        .transform(bit_offsets)
    )
    return expand_rows(rows).select(*ROW_KEY, *FIELD_COLUMNS)


@per_sheet
def yielding_rows(sheets: Lane) -> DataFrame:
    """Return the rows from `describe_rows` that produce fields, with the count in `n_elements`. Arrays are not expanded."""
    return with_sql_columns(
        describe_rows(sheets).where(YIELDS_FIELDS), n_elements=ELEMENT_COUNT
    )


@per_sheet
def dropped_rows(sheets: Lane) -> DataFrame:
    """Return every row that `normalize_registers` filters out, with the reason."""
    reason_sql = f"""CASE
        WHEN kind NOT IN ('plain', 'array') THEN kind
        WHEN {IS_COMPLETE} THEN 'reserved'
        ELSE 'no_field'
    END"""
    return (
        describe_rows(sheets)
        .where(f"NOT {YIELDS_FIELDS}")
        .selectExpr(*ROW_KEY, "reg", "field", f"{reason_sql} AS reason")
    )
