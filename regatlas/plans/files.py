"""Queries on the raw spreadsheet files in the `workbook_files` table."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from regatlas.jobs import audit, convert, export, ingest
from regatlas.sources import workbooks
from regatlas.sources.store import read_table
from regatlas.storage.scratch import create_output_folder, scratch_scope

# Default cutoff that two-phase queries use to split workbooks into earlier and later batches.
MIDYEAR = datetime(2025, 7, 1, tzinfo=UTC)


def list_sheets(spark: SparkSession, folder: str) -> DataFrame:
    """List the sheets and headers of every file, and report unreadable files."""
    return workbooks.list_sheets(_read_workbook_files(spark, folder))


def read_workbooks(spark: SparkSession, folder: str) -> DataFrame:
    """Read every cell of every file as a string, with its position and header."""
    return workbooks.read_cells(_read_workbook_files(spark, folder))


def route_sheets(spark: SparkSession, folder: str) -> DataFrame:
    """Tag every row of every file with a role derived from its sheet name, without writing any tables."""
    return workbooks.route_rows(
        workbooks.decode_files(_read_workbook_files(spark, folder))
    )


def read_template_headers(spark: SparkSession, folder: str) -> DataFrame:
    """Read the component identity from files using the template layout, whose vendor sheet the conversion rejects."""
    return workbooks.read_form_headers(_read_workbook_files(spark, folder))


def ingest_workbooks(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Load the files into one table per sheet role, and return the stored rows."""
    return ingest.union_role_tables(
        ingest.ingest_workbooks(
            _read_workbook_files(spark, folder),
            output or create_output_folder(spark, "ingest"),
        )
    )


def convert_workbooks(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Convert the files to IP-XACT documents and return each file's status. Failures are isolated per file."""
    manifest = convert.convert_workbooks(
        spark,
        _read_workbook_files(spark, folder),
        output or create_output_folder(spark, "convert"),
    )
    return manifest.select(
        "file_id",
        "path",
        "xml_name",
        "status",
        "error_codes",
        *export.ELEMENT_COUNT_COLUMNS
    )


def convert_changed_files(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    cutoff: datetime = MIDYEAR,
) -> DataFrame:
    """Convert the files that arrived before `cutoff`, incrementally convert the rest, and return the changes."""
    files = _read_workbook_files(spark, folder)
    converter = convert.IncrementalConverter(
        spark, output or create_output_folder(spark, "convert")
    )
    converter.update(files.where(files.arrived_at < cutoff))
    previous_documents = converter.documents()
    converter.update(files)
    return converter.changes_since(previous_documents)


def convert_folders_strict(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Convert each project folder in strict mode: any error blocks publishing of all its documents."""
    results = convert.convert_folders_strict(
        _read_workbook_files(spark, folder),
        output or create_output_folder(spark, "release"),
    )
    return results.drop("subfolder")


def read_back_documents(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Convert the files, parse the documents back into field rows, and record any mismatches with the source."""
    output = output or create_output_folder(spark, "audit")
    with scratch_scope(spark):
        store = workbooks.load_store(_read_workbook_files(spark, folder))
        export.export_components(store, output)
        return audit.audit_export(store, output)


def _read_workbook_files(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "workbook_files")
