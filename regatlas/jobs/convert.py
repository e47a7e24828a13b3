"""Convert spreadsheet files to IP-XACT files in batch, incremental or per-folder mode."""

from pyspark.sql import DataFrame, SparkSession

from regatlas.functions import paths
from regatlas.functions.columns import with_sql_columns, aliased_exprs
from regatlas.jobs.export import (
    count_elements,
    export_validated,
    validate_exports,
    get_xml_folder,
)
from regatlas.jobs.ingest import filter_new_files
from regatlas.jobs.steps import run_concurrently
from regatlas.jobs.validate import validate_workbooks
from regatlas.operators.joins import build_id_filter, lookup_join
from regatlas.operators.render import render_documents
from regatlas.operators.validation import (
    all_issues,
    find_file_name_issues,
    add_validation_status,
)
from regatlas.operators.versions import get_latest_versions, newest_arrivals
from regatlas.sources.store import ADDRESS_SHEET, VENDOR_SHEET, Store
from regatlas.sources.workbooks import (
    load_store,
    load_workbook_files,
    with_default_sheet_names,
)
from regatlas.storage.files import (
    find_files,
    supports_atomic_folder_move,
    publish_folders,
    write_documents,
)
from regatlas.storage.folders import Location, OwnedFolder
from regatlas.storage.scratch import scratch_scope, materialize
from regatlas.storage.tables import KeyedTable, LogTable, Table

_VALIDATION_COLUMNS = ("workbook_id", "path", "modified_at", "error_codes")
_SOURCE_DIGEST = (
    "concat(sha2(content, 256), to_json(struct(vendor_sheet, address_sheet)))"
)


class ConversionError(Exception):
    """Raised when a workbook fails validation and `on_error` is "fail"."""


def convert_workbooks(
    spark: SparkSession,
    source: str | DataFrame,
    output: str,
    vendor_sheet: str = VENDOR_SHEET,
    address_sheet: str = ADDRESS_SHEET,
    on_error: str = "skip",
) -> DataFrame:
    """Convert workbook files to documents in `output/xml` and return the manifest, one row per file.

    `source` is a DataFrame of files or a path for `load_workbook_files`. The sheet names are defaults for files
    that don't specify their own. Validation results are written by `validate_workbooks`. Invalid workbooks are
    skipped; with `on_error="fail"`, `ConversionError` is raised before any document is written.
    """
    if on_error not in ("skip", "fail"):
        raise ValueError(f"on_error must be 'skip' or 'fail', not {on_error!r}")
    files = (
        source if isinstance(source, DataFrame) else load_workbook_files(spark, source)
    )
    with scratch_scope(spark):
        store = load_store(with_default_sheet_names(files, vendor_sheet, address_sheet))
        validated = validate_workbooks(store, output, find_file_name_issues(store))
        if on_error == "fail" and (
            first_rejected := validated.where("NOT accepted")
            .orderBy("path", "workbook_id")
            .first()
        ):
            raise ConversionError(
                f"{first_rejected.path}: {first_rejected.error_codes}; all findings are in {output}/issues"
            )
        return export_validated(store, validated, output).withColumnRenamed(
            "workbook_id", "file_id"
        )


class IncrementalConverter:
    """Incrementally maintain a folder with the latest valid document for each name as new files arrive.

    The `ledger` table records every processed file, `issues` their validation issues and `quarantine`
    the rejected files. The ledger is written last, so an interrupted update can safely be retried.
    """

    def __init__(self, spark: SparkSession, output: str):
        self.spark = spark
        self.folder = get_xml_folder(output)
        file_schema = (
            "workbook_id BIGINT, path STRING, modified_at TIMESTAMP, error_codes STRING"
        )
        document_schema = "accepted BOOLEAN, xml_name STRING, n_blocks BIGINT, n_registers BIGINT, n_fields BIGINT"
        issue_schema = "workbook_id BIGINT, code STRING, sheet STRING, row_idx BIGINT, header STRING, severity STRING"
        self.ledger = LogTable(
            spark,
            f"{output}/ledger",
            f"{file_schema}, {document_schema}, source_digest STRING",
            ["xml_name"],
        )
        self.issues = KeyedTable(
            spark, f"{output}/issues", ["workbook_id"], issue_schema
        )
        self.quarantine = KeyedTable(
            spark, f"{output}/quarantine", ["workbook_id"], file_schema
        )

    def update(self, files: DataFrame) -> None:
        """Convert the files that aren't in the ledger yet. Byte-identical documents are not rewritten."""
        with scratch_scope(self.spark):
            processed = self.ledger.read(
                near=with_sql_columns(files, xml_name=paths.xml_name("path"))
            )
            files = (
                filter_new_files(files, processed) if self.ledger.exists() else files
            )
            digests = materialize(
                files.selectExpr(
                    "file_id AS workbook_id", f"{_SOURCE_DIGEST} AS source_digest"
                )
            )
            if digests.isEmpty():
                return
            store = _stage_small_tables(load_store(files))
            issues = materialize(all_issues(store, find_file_name_issues(store)))
            validated = materialize(
                add_validation_status(store.workbooks, issues).select(
                    *_VALIDATION_COLUMNS, "accepted"
                )
            )
            validated = with_sql_columns(validated, xml_name=paths.xml_name("path"))
            documents = materialize(newest_arrivals(processed, validated, "xml_name"))
            ledger_entries, *_ = run_concurrently(
                self.spark,
                lambda: materialize(
                    count_elements(store, validated).join(digests, "workbook_id")
                ),
                lambda: write_documents(
                    render_documents(store, documents), self.folder, keep_identical=True
                ),
                lambda: self.issues.upsert(issues),
                lambda: self.quarantine.upsert(
                    validated.where("NOT accepted").select(*_VALIDATION_COLUMNS)
                ),
            )
            self.ledger.append(ledger_entries)

    def documents(self) -> DataFrame:
        """Return the ledger entry for the source file of each document currently in the folder."""
        return get_latest_versions(self.ledger.read().where("accepted"), "xml_name")

    def changes_since(self, earlier: DataFrame) -> DataFrame:
        """Classify how each document has changed since `earlier`, a snapshot returned by `documents`."""
        previous = earlier.selectExpr(
            "xml_name", "workbook_id AS previous_id", "source_digest AS previous_digest"
        )
        action_expr = """CASE
            WHEN previous_id IS NULL THEN 'created'
            WHEN previous_id = workbook_id THEN 'kept'
            WHEN previous_digest = source_digest THEN 'unchanged'
            ELSE 'replaced'
        END"""
        joined = self.documents().join(previous, "xml_name", "left")
        return joined.selectExpr(
            "xml_name",
            "workbook_id AS file_id",
            "previous_id",
            f"{action_expr} AS action",
            "n_fields",
        )

    def status(self) -> DataFrame:
        """Return the accepted and rejected file counts and the current source file for each document name."""
        latest_accepted_expr = "max(struct(modified_at, workbook_id, n_registers, n_fields)) FILTER (WHERE accepted)"
        agg_exprs = aliased_exprs(
            live=latest_accepted_expr,
            n_accepted="count_if(accepted)",
            n_rejected="count_if(NOT accepted)",
        )
        stats_by_name = self.ledger.read().groupBy("xml_name").agg(*agg_exprs)
        return stats_by_name.selectExpr(
            "xml_name",
            "live.workbook_id AS file_id",
            "n_accepted",
            "n_rejected",
            "live.n_registers",
            "live.n_fields",
        )


def convert_folders_strict(files: DataFrame, output: str) -> DataFrame:
    """Publish each project folder all-or-nothing, skipping it if the latest version of any of its files fails.

    Each run creates `output/release-N`, with a `folder=<name>` subfolder for every folder that passed. Executors move
    each into place and then write a `_SUCCESS` marker; object stores can't move folders, so there the marker
    alone commits it. The `failures` table lists each failed file and its cause. Returns the `folders` table,
    which has the outcome per folder and, if it passed, its `subfolder` relative to `output`.
    """
    spark = files.sparkSession
    with scratch_scope(spark), OwnedFolder(
        spark, output, "_unreleased"
    ) as staging_folder:
        latest = get_latest_versions(
            files.selectExpr("path", "modified_at", "file_id AS workbook_id"), "path"
        )
        store = load_store(
            build_id_filter(
                materialize(latest.selectExpr("workbook_id AS file_id")), "file_id"
            )(files)
        )
        validated = materialize(
            _with_failure_cause(validate_exports(store), store.workbooks)
        )
        failed_files = validated.where("cause IS NOT NULL").selectExpr(
            "folder", "workbook_id AS file_id", "path", "cause"
        )
        failures = Table(spark, f"{output}/failures").replace(failed_files)

        subfolder_expr = paths.folder_to_file_name("folder")
        publishable = lookup_join(
            validated, failures.select("folder").distinct(), "folder", "left_anti"
        )
        documents = publishable.selectExpr(
            "workbook_id", f"concat({subfolder_expr}, '/', xml_name) AS xml_name"
        )
        release_name = f"release-{Location(spark, output).next_number('release-')}"
        release_path = f"{output}/{release_name}"
        write_path = (
            get_xml_folder(staging_folder)
            if supports_atomic_folder_move(spark, output)
            else release_path
        )
        write_documents(render_documents(store, documents), write_path)
        publish_folders(
            publishable.selectExpr(subfolder_expr), write_path, release_path
        )

        published_files = find_files(
            documents.select("xml_name"), release_path
        ).selectExpr("name AS xml_name")
        written = documents.join(published_files, "xml_name").selectExpr(
            "workbook_id", "true AS written"
        )
        agg_exprs = aliased_exprs(
            exit_status="int(count(cause) > 0)",
            n_files="count(*)",
            n_failed="count(cause)",
            n_written="count(written)",
            failed_path="min(path) FILTER (WHERE cause IS NOT NULL)",
            error_codes="min_by(cause, path) FILTER (WHERE cause IS NOT NULL)",
        )
        folders = (
            validated.join(written, "workbook_id", "left")
            .groupBy("folder")
            .agg(*agg_exprs)
        )
        folders = with_sql_columns(
            folders,
            subfolder=f"CASE WHEN exit_status = 0 THEN '{release_name}/' || {subfolder_expr} END",
        )
        return Table(spark, f"{output}/folders").replace(folders)


def _stage_small_tables(store: Store) -> Store:
    """Return the store with its small tables materialized, to avoid rescanning all decoded rows on each use."""
    small_tables = {
        name: materialize(getattr(store, name))
        for name in ("workbooks", "sheets", "vendor_rows", "address_rows")
    }
    return Store.of(register_rows=store.register_rows, **small_tables)


def _with_failure_cause(validated: DataFrame, workbooks: DataFrame) -> DataFrame:
    key_exprs = {
        "folder": paths.parent_folder("path"),
        "xml_name": paths.xml_name("path"),
    }
    duplicate_names = (
        workbooks.groupBy(*aliased_exprs(**key_exprs))
        .agg(*aliased_exprs(n_uses="count(*)"))
        .where("n_uses > 1")
    )
    joined = lookup_join(
        with_sql_columns(validated, **key_exprs),
        duplicate_names,
        list(key_exprs),
        "left",
    )
    return with_sql_columns(
        joined,
        cause="coalesce(error_codes, CASE WHEN n_uses > 1 THEN 'duplicate_name' END)",
    )
