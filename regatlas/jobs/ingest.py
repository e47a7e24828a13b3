"""Load spreadsheet files into row tables, so that downstream jobs don't need to decode them again."""

from functools import partial

from pyspark.sql import DataFrame

from regatlas.jobs.steps import run_concurrently
from regatlas.operators.joins import build_id_filter, union
from regatlas.operators.versions import filter_new_versions
from regatlas.sources.store import HEADERS, Store, get_ingested_table
from regatlas.sources.workbooks import load_store
from regatlas.storage.scratch import scratch_scope


def ingest_workbooks(files: DataFrame, output: str) -> Store:
    """Upsert the files that haven't been ingested yet into the tables in `output`, and return those as a store.

    Writes one table per role, plus `sheets`, `quarantine` (unreadable files with their `read_error`)
    and `workbooks`. The `workbooks` table is written last and marks a file as loaded; after an
    interruption the file is reloaded and overwrites any partially written rows.
    """
    spark = files.sparkSession
    workbooks_table = get_ingested_table(spark, output, "workbooks")
    with scratch_scope(spark):
        batch = load_store(
            (
                filter_new_files(files, workbooks_table.read())
                if workbooks_table.exists()
                else files
            ),
            descriptions=True,
        )
        rows_by_table = {
            name: getattr(batch, name)
            for name in ("vendor_rows", "address_rows", "register_rows", "sheets")
        }
        rows_by_table["quarantine"] = batch.workbooks.where("read_error IS NOT NULL")
        run_concurrently(
            spark,
            *(
                partial(
                    get_ingested_table(spark, output, name).upsert, rows_by_table[name]
                )
                for name in rows_by_table
            ),
        )
        workbooks_table.upsert(batch.workbooks)
    return Store.read(spark, output)


def filter_new_files(files: DataFrame, processed: DataFrame) -> DataFrame:
    """Return the files whose id is not a `workbook_id` in `processed`. Compares only ids, to avoid shuffling content."""
    new_ids = filter_new_versions(
        files.selectExpr("file_id AS workbook_id"), processed
    ).withColumnRenamed("workbook_id", "file_id")
    return build_id_filter(new_ids, "file_id")(files)


def union_role_tables(store: Store) -> DataFrame:
    """Union the three row tables of an ingested store, tagging each row with its `role`."""
    return union(
        getattr(store, f"{role}_rows").selectExpr(
            "workbook_id AS file_id",
            "sheet",
            "row_idx",
            f"'{role}' AS role",
            *headers.values(),
        )
        for role, headers in HEADERS.items()
    )
