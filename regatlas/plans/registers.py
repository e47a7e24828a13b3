"""Queries that expose each step of transforming raw register rows into fields and registers."""

from pyspark.sql import DataFrame, SparkSession

from regatlas.operators import normalize, registers
from regatlas.operators.sheets import ROW_KEY, SHEET_KEY
from regatlas.sources.store import read_table

_GROUP_KEY = (*SHEET_KEY, "first_row")


def forward_fill(spark: SparkSession, folder: str) -> DataFrame:
    """Forward-fill the blank and merged cells in the register rows."""
    return normalize.forward_fill(_rows(spark, folder))


def register_widths(spark: SparkSession, folder: str) -> DataFrame:
    """Return the register width, byte stride and first register name for each address in a sheet."""
    groups = normalize.address_groups(_rows(spark, folder))
    return groups.select(
        *_GROUP_KEY, "addr", "lead_reg", "n_rows", "reg_width", "stride"
    )


def lead_register_names(spark: SparkSession, folder: str) -> DataFrame:
    """Return each forward-filled row with the first register name at its address, which determines array membership."""
    return normalize.describe_rows(_rows(spark, folder)).select(
        *ROW_KEY, "addr", "reg", "lead_reg"
    )


def array_specs(spark: SparkSession, folder: str) -> DataFrame:
    """Parse and classify the register declaration at each address, including those that cannot be expanded."""
    groups = normalize.address_groups(_rows(spark, folder))
    return groups.select(
        *_GROUP_KEY, "kind", "base_name", "n_start", "n_end", "base_addr"
    )


def base_addresses(spark: SparkSession, folder: str) -> DataFrame:
    """Parse each forward-filled row's address into the numeric base address used for array expansion."""
    return normalize.base_addresses(forward_fill(spark, folder)).select(
        *ROW_KEY, "addr", "base_addr"
    )


def bit_offsets(spark: SparkSession, folder: str) -> DataFrame:
    """Return each forward-filled row's bit range and parsed bit offset."""
    return normalize.bit_offsets(forward_fill(spark, folder)).select(
        *ROW_KEY, "bits", "bit_offset"
    )


def drop_incomplete(spark: SparkSession, folder: str) -> DataFrame:
    """Keep the forward-filled rows that define a field of a plain register or valid array, including reserved fields."""
    return normalize.drop_incomplete(
        normalize.describe_rows(_rows(spark, folder))
    ).select(*ROW_KEY, "kind", "reg", "field")


def drop_reserved(spark: SparkSession, folder: str) -> DataFrame:
    """Return the forward-filled rows, excluding reserved (padding) fields."""
    return normalize.drop_reserved(forward_fill(spark, folder))


def expand_arrays(spark: SparkSession, folder: str) -> DataFrame:
    """Expand each register array into its elements, with their names and addresses."""
    return normalize.expand_arrays(_rows(spark, folder))


def element_addresses(spark: SparkSession, folder: str) -> DataFrame:
    """Return each field's final address: computed for array elements, otherwise the source value."""
    return normalize_registers(spark, folder).select(*ROW_KEY, "n", "addr")


def element_names(spark: SparkSession, folder: str) -> DataFrame:
    """Return each field's final register name: indexed for array elements, otherwise the source value."""
    return normalize_registers(spark, folder).select(*ROW_KEY, "n", "reg")


def normalize_registers(spark: SparkSession, folder: str) -> DataFrame:
    """Build flat field rows: forward-fill, compute register widths, expand arrays and drop reserved fields."""
    return normalize.normalize_registers(_rows(spark, folder))


def dropped_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return every row that the conversion silently drops, with the reason."""
    return normalize.dropped_rows(_rows(spark, folder))


def decode_access_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each distinct access code spelling in use, with its access type and side effects."""
    return registers.count_access_codes(_rows(spark, folder))


def access_types(spark: SparkSession, folder: str) -> DataFrame:
    """Return each forward-filled row's access code and access type."""
    return registers.decode_access(forward_fill(spark, folder)).select(
        *ROW_KEY, "attribute", "access"
    )


def write_effects(spark: SparkSession, folder: str) -> DataFrame:
    """Return each forward-filled row's access code and write side effect."""
    return registers.decode_access(forward_fill(spark, folder)).select(
        *ROW_KEY, "attribute", "write_effect"
    )


def read_effects(spark: SparkSession, folder: str) -> DataFrame:
    """Return each forward-filled row's access code and read side effect."""
    return registers.decode_access(forward_fill(spark, folder)).select(
        *ROW_KEY, "attribute", "read_effect"
    )


def field_records(spark: SparkSession, folder: str) -> DataFrame:
    """Return every implemented bit field with its register, address and access behaviour."""
    return registers.field_records(_rows(spark, folder))


def group_registers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the registers of each sheet in sheet order, with their field names."""
    return registers.group_registers(_rows(spark, folder))


def _rows(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "register_rows")
