"""Read spreadsheet files into DataFrames of sheets, cells and rows routed by sheet role.

`files` is a DataFrame with the `workbook_files` schema. Zip archives are not splittable, so decoding
is parallelized per file; Spark can distribute all downstream processing at row level.
"""

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from regatlas.functions.columns import with_sql_columns, aliased_exprs
from regatlas.operators.blocks import HAS_IDENTITY
from regatlas.session import get_default_task_count
from regatlas.sources import xlsx
from regatlas.sources.store import (
    ADDRESS_SHEET,
    HEADERS,
    SCHEMAS,
    VENDOR_SHEET,
    Store,
    sheet_role_sql,
)
from regatlas.storage.files import find_files, list_files, with_contents
from regatlas.storage.folders import Location
from regatlas.storage.scratch import materialize

# Pickle the decoder by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(xlsx)

# The vendor sheet of the form template stores one key-value pair per row under these two headers.
FORM_SHEET = "vendor"
FORM_TAG = "TAG"
FORM_VALUE = "VALUE"

# Workbooks with and without macros use the same container format.
EXTENSIONS = (".xlsx", ".xlsm")
# While a workbook is open, the editor keeps a `~$`-prefixed lock file in the same folder.
_LOCK_FILE_PATTERN = r"(?<![^/])~\$(?=[^/]*\z)"


def load_workbook_files(spark: SparkSession, source: str) -> DataFrame:
    """Load workbook files from a Parquet table (a path ending in `.parquet`), a folder or a single file.

    Files in a folder get a relative path and an ID that changes on every save. Lock files are excluded
    from the result and flag the corresponding workbook as `locked`.
    """
    source = str(source).rstrip("/")
    if source.endswith(".parquet"):
        return spark.read.schema(SCHEMAS["workbook_files"]).parquet(source)
    return _scan_folder(spark, source)


def with_default_sheet_names(
    files: DataFrame,
    vendor_sheet: str = VENDOR_SHEET,
    address_sheet: str = ADDRESS_SHEET,
) -> DataFrame:
    """Fill null vendor and address sheet names with the given defaults."""
    return files.fillna({"vendor_sheet": vendor_sheet, "address_sheet": address_sheet})


def decode_files(files: DataFrame) -> DataFrame:
    """Decode files with `xlsx.decode_batches` and add the `role` of each sheet.

    A row's cells are stored in three parallel arrays: `col_idxs`, `headers` and `texts`.
    """
    spark = files.sparkSession
    contents = with_default_sheet_names(files).select(
        "file_id", "vendor_sheet", "address_sheet", "content"
    )
    if len(files.inputFiles()) < spark.sparkContext.defaultParallelism:
        # Decoding is expensive relative to input size, so repartition small scans to avoid idle cores.
        contents = contents.repartition(get_default_task_count(spark), "file_id")
    records = contents.mapInArrow(
        xlsx.decode_batches, from_arrow_schema(xlsx.RECORD_SCHEMA)
    )
    return with_sql_columns(
        records, role=sheet_role_sql("vendor_sheet", "address_sheet")
    ).drop("vendor_sheet", "address_sheet")


def list_sheets(files: DataFrame) -> DataFrame:
    """Return one row per sheet with its headers and row count, or a single error row for an unreadable file."""
    sheets = decode_files(files).where("row_idx = 0")
    headers_expr = (
        "CASE WHEN size(headers) > 0 THEN array_join(headers, '|') END AS headers"
    )
    return sheets.selectExpr(
        "file_id",
        "sheet_idx",
        "sheet",
        "error IS NULL AS readable",
        headers_expr,
        "n_rows",
        "error",
    )


def read_cells(files: DataFrame) -> DataFrame:
    """Return every non-null cell below the header row as text, with its position and header."""
    cells_expr = (
        "inline(arrays_zip(col_idxs, headers, texts)) AS (col_idx, header, cell_text)"
    )
    rows = decode_files(files).where("row_idx > 0")
    return rows.selectExpr("file_id", "sheet", "row_idx", cells_expr).where(
        "cell_text IS NOT NULL"
    )


def route_rows(records: DataFrame) -> DataFrame:
    """Map the cells of each decoded row to the columns of its sheet role; columns of other roles are null."""
    cell_exprs = [
        f"CASE WHEN role = '{role}' THEN {_cell_by_header_sql(header)} END AS {column}"
        for role, headers in HEADERS.items()
        for header, column in headers.items()
    ]
    return records.where("row_idx > 0").selectExpr(
        "file_id", "sheet", "row_idx", "role", *cell_exprs
    )


def load_store(files: DataFrame, descriptions: bool = False) -> Store:
    """Decode the files once and return a `Store` that uses `file_id` as the `workbook_id`.

    The DESCRIPTION column is large and unused by the conversion, so it is null unless `descriptions` is set.
    """
    cell_exprs = {
        column: _cell_by_header_sql(header)
        for headers in HEADERS.values()
        for header, column in headers.items()
    }
    cell_exprs["description"] = (
        _cell_by_header_sql("DESCRIPTION") if descriptions else "CAST(NULL AS STRING)"
    )
    records = with_sql_columns(decode_files(files), **cell_exprs).withColumnRenamed(
        "file_id", "workbook_id"
    )
    records = materialize(
        with_sql_columns(
            records, headers="CASE WHEN row_idx = 0 THEN headers END"
        ).drop("col_idxs", "texts")
    )

    def select_role_rows(role: str) -> DataFrame:
        rows = records.where(f"role = '{role}' AND row_idx > 0")
        return rows.select(
            "workbook_id", "sheet", "row_idx", *HEADERS[role].values(), "description"
        )

    read_errors = records.where("error IS NOT NULL").selectExpr(
        "workbook_id", "error AS read_error"
    )
    metadata_columns = (
        name
        for name in ("path", "modified_at", "arrived_at", "locked")
        if name in files.columns
    )
    file_metadata = files.selectExpr("file_id AS workbook_id", *metadata_columns)
    sheets = records.where("row_idx = 0 AND error IS NULL")
    return Store.of(
        workbooks=file_metadata.join(read_errors, "workbook_id", "left"),
        sheets=sheets.select("workbook_id", "sheet", "sheet_idx", "headers", "role"),
        vendor_rows=select_role_rows("vendor"),
        address_rows=select_role_rows("address"),
        register_rows=select_role_rows("register"),
    )


def read_form_headers(files: DataFrame) -> DataFrame:
    """Read the component identity from form template workbooks, whose vendor sheet lists tag-value pairs."""
    records = decode_files(files).where(f"sheet = '{FORM_SHEET}'")
    entries = with_sql_columns(
        records,
        tag=_cell_by_header_sql(FORM_TAG),
        value=_cell_by_header_sql(FORM_VALUE),
    )
    is_form = f"any(row_idx = 0 AND array_contains(headers, '{FORM_TAG}') AND array_contains(headers, '{FORM_VALUE}'))"
    identity_exprs = {
        column: f"min_by(value, row_idx) FILTER (WHERE tag = '{tag}')"
        for tag, column in HEADERS["vendor"].items()
    }
    forms = (
        entries.groupBy("file_id")
        .agg(*aliased_exprs(is_form=is_form, **identity_exprs))
        .where("is_form")
    )
    return forms.selectExpr("file_id", *identity_exprs, f"{HAS_IDENTITY} AS complete")


def _cell_by_header_sql(header: str) -> str:
    return f"get(texts, CAST(array_position(headers, '{header}') AS INT) - 1)"


def _scan_folder(spark: SparkSession, source: str) -> DataFrame:
    location = Location(spark, source)
    if not location.exists():
        raise FileNotFoundError(source)
    if source.lower().endswith(EXTENSIONS):
        folder, _, name = location.uri().rpartition("/")
        listing = find_files(
            spark.sql("SELECT explode(array(:name, '~$' || :name))", {"name": name}),
            folder,
        )
    else:
        folder = source
        listing = list_files(spark, folder).where(
            f"lower(right(name, 5)) IN {EXTENSIONS}"
        )
    is_lock_file = f"name RLIKE r'{_LOCK_FILE_PATTERN}'"
    locks = listing.where(is_lock_file).selectExpr(
        f"regexp_replace(name, r'{_LOCK_FILE_PATTERN}', '') AS name", "true AS locked"
    )
    listing = (
        listing.where(f"NOT {is_lock_file}")
        .join(locks, "name", "left")
        .fillna(False, ["locked"])
    )
    # Materialize the listing so that every step of a job sees the same snapshot, even if new files arrive.
    listing = materialize(
        listing.repartition(get_default_task_count(spark), "name"), lasting=True
    )
    return with_contents(listing, folder).selectExpr(
        "xxhash64(name, changed_ns, size) AS file_id",
        "name AS path",
        "timestamp_micros(changed_ns DIV 1000) AS modified_at",
        "timestamp_micros(changed_ns DIV 1000) AS arrived_at",
        "CAST(NULL AS STRING) AS vendor_sheet",
        "CAST(NULL AS STRING) AS address_sheet",
        "content",
        "locked",
    )
