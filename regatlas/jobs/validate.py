"""Validate workbooks for conversion and persist the results."""

from pyspark.sql import DataFrame

from regatlas.operators.validation import all_issues, add_validation_status
from regatlas.sources.store import Store
from regatlas.storage.tables import Table


def validate_workbooks(
    store: Store, output: str, *extra_issues: DataFrame
) -> DataFrame:
    """Return the `workbooks` table with each workbook's validation status, taking `extra_issues` into account.

    Overwrites three tables in `output`: `issues` has every error, warning and unmapped block,
    `verdicts` the returned rows, and `quarantine` the rejected workbooks with their error codes.
    """
    spark = store.workbooks.sparkSession
    issues = Table(spark, f"{output}/issues").replace(all_issues(store, *extra_issues))
    validated = Table(spark, f"{output}/verdicts").replace(
        add_validation_status(store.workbooks, issues)
    )
    rejected = validated.where("NOT accepted").select(
        "workbook_id", "path", "modified_at", "error_codes", "read_error"
    )
    Table(spark, f"{output}/quarantine").replace(rejected)
    return validated
