"""Queries that assemble loaded workbooks into components, then validate and publish them."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from regatlas.jobs import export, validate
from regatlas.jobs.catalog import FieldCatalog
from regatlas.operators import blocks, nesting, render, validation
from regatlas.plans.files import MIDYEAR
from regatlas.sources.store import Store, read_table
from regatlas.storage.files import find_files
from regatlas.storage.scratch import create_output_folder, scratch_scope, materialize
from regatlas.storage.tables import Table


def component_headers(spark: SparkSession, folder: str) -> DataFrame:
    """Return each workbook's component identity, read from the first row of its vendor sheet."""
    return blocks.component_headers(read_table(spark, folder, "vendor_rows"))


def address_blocks(spark: SparkSession, folder: str) -> DataFrame:
    """Return one block per address map row, with its name, base address, range and bus width."""
    return blocks.get_address_blocks(read_table(spark, folder, "address_rows")).drop(
        "sheet"
    )


def attach_registers(spark: SparkSession, folder: str) -> DataFrame:
    """Join each address block to the registers of the sheet it references."""
    return blocks.attach_registers(Store.read(spark, folder))


def block_register_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the registers in each address block that has a register sheet."""
    return blocks.count_block_registers(Store.read(spark, folder))


def unmapped_blocks(spark: SparkSession, folder: str) -> DataFrame:
    """Find address blocks with no matching register sheet in their workbook."""
    return blocks.unmapped_blocks(Store.read(spark, folder))


def orphan_sheets(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the register sheets that no block references, and how much data the export omits as a result."""
    return blocks.summarize_unused_sheets(Store.read(spark, folder))


def workbook_issues(spark: SparkSession, folder: str) -> DataFrame:
    """Find the structural issues in every workbook."""
    return validation.workbook_issues(Store.read(spark, folder))


def row_issues(spark: SparkSession, folder: str) -> DataFrame:
    """Find register row issues: invalid widths and ranges, unknown access codes and missing values."""
    return validation.row_issues(read_table(spark, folder, "register_rows"))


def validate_workbooks(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Validate the workbooks for conversion, persist all issues and quarantine the rejected workbooks."""
    validated = validate.validate_workbooks(
        Store.read(spark, folder), output or create_output_folder(spark, "validate")
    )
    return validated.select(
        "workbook_id",
        "path",
        "accepted",
        "n_errors",
        "n_warnings",
        "n_unmapped",
        "error_codes",
    )


def assemble_components(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write the nested `components` table and return a summary of each block."""
    table = Table(
        spark, f"{output or create_output_folder(spark, 'assemble')}/components"
    )
    with scratch_scope(spark):
        return nesting.summarize_components(
            table.replace(nesting.nest_components(Store.read(spark, folder)))
        )


def render_xml(spark: SparkSession, folder: str) -> DataFrame:
    """Render each address block of the accepted workbooks as an IP-XACT element."""
    store = Store.read(spark, folder)
    return render.render_blocks(
        store, validation.screen_workbooks(store).where("accepted")
    )


def export_components(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write one IP-XACT file per XML name, regardless of size, and return each workbook's export status."""
    manifest = export.export_components(
        Store.read(spark, folder), output or create_output_folder(spark, "export")
    )
    return manifest.select(
        "workbook_id", "xml_name", "status", *export.ELEMENT_COUNT_COLUMNS
    )


def write_xml(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Write the IP-XACT files without counting their elements, and return their names and sizes."""
    store = Store.read(spark, folder)
    output = output or create_output_folder(spark, "export")
    documents = materialize(
        export.get_latest_per_xml_name(export.validate_exports(store))
    )
    export.write_components(store, documents, output)
    files = find_files(
        documents.select("xml_name"), export.get_xml_folder(output)
    ).withColumnRenamed("name", "xml_name")
    return documents.join(files, "xml_name").selectExpr(
        "xml_name", "workbook_id", "size AS n_bytes"
    )


def resume_export(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Run a partial export, resume it, and return a summary of each file with the run that wrote it."""
    store = Store.read(spark, folder)
    output = output or create_output_folder(spark, "export")
    partial_export = export.ResumableExport(store, output)
    min_id, max_id = (
        partial_export.due()
        .selectExpr("coalesce(min(workbook_id), 0)", "coalesce(max(workbook_id), 0)")
        .first()
    )
    partial_export.run(only=f"workbook_id < {(min_id + max_id + 1) // 2}")
    resumed_export = export.ResumableExport(store, output)
    resumed_export.run()
    return resumed_export.report().select(
        "xml_name", *blocks.IDENTITY_COLUMNS, *export.ELEMENT_COUNT_COLUMNS, "run_no"
    )


def build_field_catalog(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Publish a catalog of all fields in the latest accepted version of each workbook."""
    return FieldCatalog(
        spark, output or create_output_folder(spark, "catalog")
    ).rebuild(Store.read(spark, folder))


def upsert_field_catalog(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    cutoff: datetime = MIDYEAR,
) -> DataFrame:
    """Build the catalog from workbooks that arrived before `cutoff`, upsert the rest, and return the changes."""
    store = Store.read(spark, folder)
    before_cutoff = store.workbooks.arrived_at < cutoff
    catalog = FieldCatalog(spark, output or create_output_folder(spark, "catalog"))
    catalog.rebuild(store.only(store.workbooks.where(before_cutoff)))
    previous_status = catalog.status()
    catalog.merge(store, store.workbooks.where(~before_cutoff))
    return catalog.changes_since(previous_status)
