"""Queries that replay stored tables through a streaming job and return its final output."""

from pyspark.sql import DataFrame, SparkSession

from regatlas.jobs.catalog import FieldCatalog
from regatlas.jobs.convert import IncrementalConverter
from regatlas.operators.sheets import CELL_COLUMNS, ROW_KEY, SHEET_KEY
from regatlas.sources.store import Store
from regatlas.storage.scratch import create_output_folder
from regatlas.streaming import intake, publishing, rows
from regatlas.streaming.runner import replay_table


def stream_convert_workbooks(spark: SparkSession, folder: str) -> DataFrame:
    """Convert files as they arrive, keeping the latest accepted version of each XML name in the output folder."""
    output = create_output_folder(spark, "convert")
    publishing.start_conversion(
        replay_table(spark, folder, "workbook_files"), output
    ).awaitTermination()
    return IncrementalConverter(spark, output).status()


def stream_field_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Update the field catalog as versions arrive, and report entries that are stale due to a rejected version."""
    output = create_output_folder(spark, "catalog")
    workbook_stream = replay_table(spark, folder, "workbooks")
    publishing.start_catalog(
        workbook_stream, Store.read(spark, folder), output
    ).awaitTermination()
    return FieldCatalog(spark, output).status()


def stream_register_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally update each sheet's register and field totals as its rows arrive."""
    output = create_output_folder(spark, "totals")
    rows.start_register_totals(
        replay_table(spark, folder, "register_rows", (*ROW_KEY, *CELL_COLUMNS)), output
    ).awaitTermination()
    return rows.get_totals_table(spark, output).read()


def stream_block_mapping(spark: SparkSession, folder: str) -> DataFrame:
    """Match blocks to sheets across both streams, retracting a warning when the matching record arrives late."""
    output = create_output_folder(spark, "mapping")
    address_rows = replay_table(
        spark, folder, "address_rows", ("workbook_id", "row_idx", "block")
    )
    rows.start_block_mapping(
        address_rows, replay_table(spark, folder, "sheets", SHEET_KEY), output
    ).awaitTermination()
    return rows.aggregate_mapping_counts(rows.get_mapping_table(spark, output).read())


def stream_cell_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Emit alerts for invalid widths and access codes as rows arrive, deduplicated per cell."""
    output = create_output_folder(spark, "alerts")
    register_rows = replay_table(
        spark, folder, "register_rows", (*ROW_KEY, "field", "width", "attribute")
    )
    rows.start_cell_alerts(register_rows, output).awaitTermination()
    return rows.read_stored_alerts(spark, output)


def stream_intake_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count saves, unreadable files and late arrivals per team and day."""
    output = create_output_folder(spark, "intake")
    intake.start_intake_counts(
        replay_table(spark, folder, "workbooks"), output
    ).awaitTermination()
    return intake.get_intake_table(spark, output).read()


def stream_save_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Sessionize save events, so that only the latest version in each session needs to be converted."""
    output = create_output_folder(spark, "sessions")
    intake.start_save_sessions(
        replay_table(spark, folder, "workbooks"), output
    ).awaitTermination()
    return intake.get_sessions_table(spark, output).read()
