"""Decode the access behaviour of fields and aggregate them into registers."""

from pyspark.sql import DataFrame

from regatlas.functions import access
from regatlas.functions.columns import with_sql_columns, aliased_exprs
from regatlas.operators.lanes import Lane, greatest, least, total
from regatlas.operators.normalize import normalize_registers
from regatlas.operators.sheets import REGISTER_KEY, ROW_KEY, SHEET_KEY, per_sheet

FIELD_VALUE_COLUMNS = (
    "field",
    "bit_offset",
    "width",
    *access.BEHAVIOUR_COLUMNS,
    "reset_value",
)

# A register's position in the sheet, address and size come from its first field.
_FIRST_FIELD_STRUCT = (
    "struct(row_idx AS reg_row, coalesce(n, -1) AS reg_n, addr, reg_width)"
)
REGISTER_ORDER = ("reg_row", "reg_n")
FIELD_NAMES = "array_join(sort_array(collect_list(struct(row_idx, field))).field, ',')"


def decode_access(df: DataFrame) -> DataFrame:
    """Add `access`, `write_effect` and `read_effect` for the code in `attribute`."""
    return with_sql_columns(df, **access.decode_access_code("attribute"))


def count_access_codes(register_rows: DataFrame) -> DataFrame:
    """Return each distinct value of the ATTRIBUTE column with its row count and decoded behaviour.

    Duplicate rows count once. Each row sets one bit in the bitmap for its 64-row bucket of the sheet, and a
    duplicate sets the same bit. This shuffles one record per bucket and value rather than one per row.
    """
    attributes_df = with_sql_columns(
        register_rows.where("attribute IS NOT NULL"), place="int(pmod(row_idx, 64))"
    )
    buckets = attributes_df.groupBy(
        *SHEET_KEY, "attribute", *aliased_exprs(start="row_idx - place")
    )
    # Rows with a null `row_idx` set no bit. They are duplicates of one another, and count as one.
    bucket_counts_df = buckets.agg(
        *aliased_exprs(n_rows="coalesce(bit_count(bit_or(shiftleft(1L, place))), 1)")
    )
    return decode_access(
        bucket_counts_df.groupBy("attribute").agg(*aliased_exprs(n_rows="sum(n_rows)"))
    )


@per_sheet
def numbered_fields(sheets: Lane) -> DataFrame:
    """Return the normalized fields with `field_pos`, their position within the register."""
    return sheets.running(
        normalize_registers(sheets), REGISTER_KEY, ["row_idx"], field_pos=total("1")
    )


@per_sheet
def field_records(sheets: Lane) -> DataFrame:
    """Return every implemented field with its register, address and access behaviour."""
    fields = decode_access(numbered_fields(sheets))
    return fields.select(
        *REGISTER_KEY, "field_pos", "row_idx", "addr", "reg_width", *FIELD_VALUE_COLUMNS
    )


def aggregate_registers(fields: DataFrame, /, **aggregates: str) -> DataFrame:
    """Group normalized fields by register name, so one name at two addresses is one register.

    Gives `addr`, `reg_width`, `n_fields`, the sort keys `REGISTER_ORDER` and any further aggregates.
    """
    registers_df = fields.groupBy(*REGISTER_KEY).agg(
        *aliased_exprs(
            opening=f"min({_FIRST_FIELD_STRUCT})", n_fields="count(*)", **aggregates
        )
    )
    return _unpack_first_field(registers_df)


@per_sheet
def registers(sheets: Lane, **aggregates: str) -> DataFrame:
    """Apply `aggregate_registers` to each normalized sheet, for callers that do not need register positions."""
    return aggregate_registers(normalize_registers(sheets), **aggregates)


@per_sheet
def group_registers(sheets: Lane) -> DataFrame:
    """Return the registers of each sheet, numbered in sheet order, with their field names."""
    registers_df = add_register_positions(
        sheets, registers(sheets, field_names=FIELD_NAMES)
    )
    return registers_df.select(
        *REGISTER_KEY, "reg_pos", "addr", "reg_width", "n_fields", "field_names"
    )


def add_register_positions(sheets: Lane, registers_df: DataFrame) -> DataFrame:
    """Add `reg_pos`, the position of each register within its sheet."""
    return sheets.running(registers_df, SHEET_KEY, REGISTER_ORDER, reg_pos=total("1"))


@per_sheet
def fields_in_registers(sheets: Lane) -> DataFrame:
    """Return one row per field for rendering, without collecting any register into a single value.

    Each row has the `addr`, `reg_width` and `REGISTER_ORDER` of its register. `opens` and `closes` flag
    the register's first and last field. Document order is `REGISTER_ORDER`, then `row_idx`.
    """
    fields = normalize_registers(sheets)
    fields = sheets.totals(
        fields,
        REGISTER_KEY,
        opening=least(_FIRST_FIELD_STRUCT),
        last_row=greatest("row_idx"),
    )
    return with_sql_columns(
        _unpack_first_field(fields),
        opens="row_idx = reg_row",
        closes="row_idx = last_row",
    ).drop("n", "last_row")


@per_sheet
def sheet_totals(sheets: Lane) -> DataFrame:
    """Return `n_registers` and `n_fields` for each sheet with at least one register."""
    count_exprs = aliased_exprs(n_registers="count(*)", n_fields="sum(n_fields)")
    return registers(sheets).groupBy(*SHEET_KEY).agg(*count_exprs)


def _unpack_first_field(df: DataFrame) -> DataFrame:
    return df.drop("addr", "reg_width").selectExpr("* EXCEPT (opening)", "opening.*")
