"""Export loaded workbooks as IP-XACT files, one per file name."""

from pyspark.sql import Column, DataFrame

from regatlas.functions import paths
from regatlas.functions.columns import with_sql_columns, aliased_exprs
from regatlas.jobs.steps import run_concurrently
from regatlas.operators.blocks import get_address_blocks, with_sheet_totals
from regatlas.operators.joins import lookup_join
from regatlas.operators.registers import sheet_totals
from regatlas.operators.render import render_documents
from regatlas.operators.validation import find_file_name_issues, screen_workbooks
from regatlas.operators.versions import get_latest_versions
from regatlas.sources.documents import (
    SUMMARY_SCHEMA,
    parse_documents,
    summarize_documents,
)
from regatlas.sources.store import SAVE_ORDER, Store
from regatlas.storage.files import find_files, write_documents
from regatlas.storage.scratch import scratch_scope, materialize
from regatlas.storage.tables import LogTable, Table

ELEMENT_COUNT_COLUMNS = ("n_blocks", "n_registers", "n_fields")


def get_xml_folder(output: str) -> str:
    """Return the folder for a job's XML documents. Nothing else is ever written there."""
    return f"{output}/xml"


def export_components(store: Store, output: str) -> DataFrame:
    """Validate the workbooks and export them with `export_validated`."""
    with scratch_scope(store.workbooks.sparkSession):
        return export_validated(store, materialize(validate_exports(store)), output)


def validate_exports(store: Store) -> DataFrame:
    """Return each workbook's validation status. Invalid file names are rejected so they can't block other exports."""
    return screen_workbooks(store, find_file_name_issues(store))


def export_validated(store: Store, validated: DataFrame, output: str) -> DataFrame:
    """Write the latest accepted workbook for each file name to the XML folder of `output`.

    Returns the `manifest` table, which is written last and lists every workbook with its status and
    element counts. `validated` is read several times, so it should be stored or materialized.
    """
    spark = validated.sparkSession
    manifest, _ = run_concurrently(
        spark,
        lambda: materialize(count_elements(store, resolve_name_conflicts(validated))),
        lambda: write_components(store, get_latest_per_xml_name(validated), output),
    )
    return Table(spark, f"{output}/manifest").replace(manifest)


def write_components(store: Store, documents: DataFrame, output: str) -> None:
    """Write each `workbook_id` of `documents` under its `xml_name` to the XML folder of `output`."""
    with scratch_scope(documents.sparkSession):
        write_documents(render_documents(store, documents), get_xml_folder(output))


def get_latest_per_xml_name(validated: DataFrame) -> DataFrame:
    """Return the latest accepted workbook for each `xml_name`."""
    accepted = validated.where("accepted").selectExpr(
        f"{paths.xml_name('path')} AS xml_name", "path", *SAVE_ORDER
    )
    return get_latest_versions(accepted, "xml_name")


def resolve_name_conflicts(validated: DataFrame) -> DataFrame:
    """Add `xml_name` and a `status` that assigns each name to exactly one accepted workbook.

    The latest is `written`. The others are `superseded` (a later version of the same path is written),
    `duplicate_name` (a different path is written under that name) or `rejected`.
    """
    versions = with_sql_columns(validated, xml_name=paths.xml_name("path"))
    latest = get_latest_per_xml_name(validated).selectExpr(
        "xml_name", "workbook_id AS owner_id", "path AS owner_path"
    )
    status_expr = """CASE
        WHEN NOT accepted THEN 'rejected'
        WHEN workbook_id = owner_id THEN 'written'
        WHEN path = owner_path THEN 'superseded'
        ELSE 'duplicate_name'
    END"""
    return with_sql_columns(
        lookup_join(versions, latest, "xml_name", "left"), status=status_expr
    ).drop("owner_id", "owner_path")


def count_elements(store: Store, validated: DataFrame) -> DataFrame:
    """Add block, register and field counts for each accepted workbook. Rejected workbooks are not expanded."""
    blocks = get_address_blocks(
        lookup_join(
            store.address_rows, validated.where("accepted"), "workbook_id", "left_semi"
        )
    )
    blocks = with_sheet_totals(blocks, sheet_totals(store.register_sheets.only(blocks)))
    element_counts = blocks.groupBy("workbook_id").agg(
        *aliased_exprs(
            n_blocks="count(*)",
            n_registers="sum(n_registers)",
            n_fields="sum(n_fields)",
        )
    )
    joined = validated.join(element_counts, "workbook_id", "left")
    return with_sql_columns(
        joined,
        **{
            column: f"CASE WHEN accepted THEN {column} END"
            for column in ELEMENT_COUNT_COLUMNS
        },
    )


class ResumableExport:
    """An export that can be interrupted at any point and resumed by a later run on the same folder.

    The first run stores the export plan in the `due` table. Each run then logs the missing documents
    to the `progress` table before writing any. A document is complete once its file exists and is not
    the one that was there at planning time, so there is no failure window between writing a file and
    recording its completion. A run that finds all documents complete rebuilds the plan, and so exports
    the workbooks that have since been added or changed.
    """

    def __init__(self, store: Store, output: str):
        self.store = store
        self.spark = store.workbooks.sparkSession
        self.output = output
        self.folder = get_xml_folder(output)
        self._due = Table(self.spark, f"{output}/due")
        progress_schema = "workbook_id BIGINT, xml_name STRING, run_no INT"
        self._progress = LogTable(
            self.spark, f"{output}/progress", progress_schema, ["xml_name"]
        )

    def due(self) -> DataFrame:
        """Return the planned documents. The plan is reused while any is missing, so a restart skips validation."""
        if not self._due.exists() or self._missing(self._due.read()).isEmpty():
            self._settle()
        return self._due.read()

    def run(self, only: Column | str = "true") -> None:
        """Write the documents that are still missing, limited to those matching the `only` condition."""
        missing = self._missing(self.due())
        run_no = (
            1 + self._progress.read().selectExpr("coalesce(max(run_no), 0)").first()[0]
        )
        self._progress.append(
            missing.selectExpr("workbook_id", "xml_name", f"{run_no} AS run_no")
        )
        write_components(
            self.store,
            self._progress.read().where(f"run_no = {run_no}").where(only),
            self.output,
        )

    def report(self) -> DataFrame:
        """Summarize each completed file, with the `run_no` of the run that completed it."""
        last_attempts = (
            self._progress.read()
            .groupBy("xml_name")
            .agg(*aliased_exprs(run_no="max(run_no)"))
        )
        parsed = parse_documents(
            self.spark,
            self.folder,
            names=last_attempts.select("xml_name"),
            schema=SUMMARY_SCHEMA,
        )
        return summarize_documents(parsed).join(last_attempts, "xml_name")

    def _settle(self) -> None:
        with scratch_scope(self.spark):
            planned = with_sql_columns(
                self._with_files(
                    materialize(get_latest_per_xml_name(validate_exports(self.store)))
                ),
                stale_ns="changed_ns",
            )
            if self._due.exists():
                # Files completed under the previous plan are up to date, so don't mark them as stale.
                finished = self._due.read().selectExpr(
                    "workbook_id", "xml_name", "true AS finished"
                )
                planned = planned.join(finished, ["workbook_id", "xml_name"], "left")
                planned = with_sql_columns(
                    planned, stale_ns="if(finished, NULL, stale_ns)"
                )
            self._due.replace(planned.select("workbook_id", "xml_name", "stale_ns"))

    def _missing(self, planned: DataFrame) -> DataFrame:
        return self._with_files(planned).where(
            "changed_ns IS NULL OR changed_ns = stale_ns"
        )

    def _with_files(self, documents: DataFrame) -> DataFrame:
        existing_files = find_files(
            documents.select("xml_name"), self.folder
        ).selectExpr("name AS xml_name", "changed_ns")
        return documents.join(existing_files, "xml_name", "left")
