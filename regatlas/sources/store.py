"""Schemas and readers for the workbook store tables."""

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from regatlas.operators.joins import build_id_filter
from regatlas.operators.lanes import Lanes
from regatlas.operators.sheets import split_sheets_by_skew, profile_sheets
from regatlas.storage.scans import scan_by_rows
from regatlas.storage.tables import KeyedTable

# Default vendor and address sheet names, and the header-to-column mapping for each sheet role.
VENDOR_SHEET = "version"
ADDRESS_SHEET = "address_map"
HEADERS = {
    "vendor": {
        "VENDOR": "vendor",
        "LIBRARY": "library",
        "NAME": "name",
        "VERSION": "version",
    },
    "address": {"BLOCK": "block", "OFFSET": "block_offset", "RANGE": "block_range"},
    "register": {
        "ADDR": "addr",
        "REG": "reg",
        "FIELD": "field",
        "BIT": "bits",
        "WIDTH": "width",
        "ATTRIBUTE": "attribute",
        "DEFAULT": "reset_value",
    },
}


def _string_columns_ddl(role: str) -> str:
    return ", ".join(f"{column} STRING" for column in HEADERS[role].values())


_SAVE_SCHEMA = "path STRING, modified_at TIMESTAMP, arrived_at TIMESTAMP"
ROW_SCHEMA = "workbook_id BIGINT, sheet STRING, row_idx BIGINT"
SCHEMAS = {
    "workbook_files": f"file_id BIGINT, {_SAVE_SCHEMA}, vendor_sheet STRING, address_sheet STRING, content BINARY",
    "workbooks": f"workbook_id BIGINT, {_SAVE_SCHEMA}, read_error STRING",
    "sheets": "workbook_id BIGINT, sheet STRING, sheet_idx INT, headers ARRAY<STRING>",
    "vendor_rows": f"workbook_id BIGINT, row_idx BIGINT, {_string_columns_ddl('vendor')}",
    "address_rows": f"workbook_id BIGINT, row_idx BIGINT, {_string_columns_ddl('address')}, description STRING",
    "register_rows": f"{ROW_SCHEMA}, {_string_columns_ddl('register')}, description STRING",
}
# Files can override the vendor and address sheet names, so ingested tables also store sheet names and roles.
_INGESTED_SCHEMAS = {
    "workbooks": SCHEMAS["workbooks"],
    "quarantine": SCHEMAS["workbooks"],
    "sheets": f"{SCHEMAS['sheets']}, role STRING",
    "vendor_rows": f"{SCHEMAS['vendor_rows']}, sheet STRING",
    "address_rows": f"{SCHEMAS['address_rows']}, sheet STRING",
    "register_rows": SCHEMAS["register_rows"],
}

# Sort key that orders the saved versions of a workbook from oldest to newest.
SAVE_ORDER = ("modified_at", "workbook_id")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a store table from `folder`, preferring the ingested table and falling back to `<name>.parquet`."""
    is_ingested = (
        name in _INGESTED_SCHEMAS and get_ingested_table(spark, folder, name).exists()
    )
    path = f"{folder}/{name}" if is_ingested else f"{folder}/{name}.parquet"

    def read(session: SparkSession) -> DataFrame:
        if is_ingested:
            return get_ingested_table(session, folder, name).read()
        return session.read.schema(SCHEMAS[name]).parquet(path)

    return scan_by_rows(spark, path, read) if name == "register_rows" else read(spark)


def get_ingested_table(spark: SparkSession, folder: str, name: str) -> KeyedTable:
    return KeyedTable(
        spark, f"{folder}/{name}", ["workbook_id"], _INGESTED_SCHEMAS[name]
    )


def sheet_role_sql(
    vendor_sheet: str = f"'{VENDOR_SHEET}'", address_sheet: str = f"'{ADDRESS_SHEET}'"
) -> str:
    """Return SQL for the role of `sheet`, given SQL expressions for the vendor and address sheet names."""
    return f"CASE sheet WHEN {vendor_sheet} THEN 'vendor' WHEN {address_sheet} THEN 'address' ELSE 'register' END"


def with_roles(sheets: DataFrame) -> DataFrame:
    """Add a `role` column derived from the default sheet names, unless the column already exists."""
    return (
        sheets
        if "role" in sheets.columns
        else sheets.selectExpr("*", f"{sheet_role_sql()} AS role")
    )


class Store:
    """Workbook cell data in five tables, each loaded lazily on first access.

    `sheets` and the three row tables may contain exact duplicates, as well as orphan rows whose
    workbook is not yet in `workbooks`.
    """

    def __init__(self, open_table: Callable[[str], DataFrame]):
        self._open = open_table

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> "Store":
        return cls(lambda name: read_table(spark, folder, name))

    @classmethod
    def of(cls, **tables: DataFrame) -> "Store":
        return cls(tables.__getitem__)

    @cached_property
    def workbooks(self) -> DataFrame:
        return self._open("workbooks")

    @cached_property
    def sheets(self) -> DataFrame:
        return with_roles(self._open("sheets"))

    @cached_property
    def vendor_rows(self) -> DataFrame:
        return self._open("vendor_rows")

    @cached_property
    def address_rows(self) -> DataFrame:
        return self._open("address_rows")

    @cached_property
    def register_rows(self) -> DataFrame:
        return self._open("register_rows")

    @cached_property
    def register_sheets(self) -> Lanes:
        """Register rows split by sheet skew, computed once and reused by every step of a job."""
        return split_sheets_by_skew(self.register_rows)

    def sheets_where(self, condition: str) -> DataFrame:
        """Return the register sheets whose raw rows meet an aggregate condition, profiling skew in the same pass."""
        self.register_sheets, sheets = profile_sheets(self.register_rows, condition)
        return sheets

    def only(self, workbooks: DataFrame) -> "Store":
        """Return a store filtered to a batch of workbooks, given as rows of the `workbooks` table."""
        filter_to_batch = build_id_filter(workbooks, "workbook_id")
        return Store(
            lambda name: (
                workbooks if name == "workbooks" else filter_to_batch(self._open(name))
            )
        )
