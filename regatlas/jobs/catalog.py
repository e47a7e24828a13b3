"""A queryable table of every implemented field in the latest accepted version of each workbook."""

from pyspark.sql import DataFrame, SparkSession

from regatlas.functions.columns import with_sql_columns, aliased_exprs
from regatlas.operators.blocks import (
    IDENTITY_COLUMNS,
    get_complete_identities,
    get_referenced_sheets,
)
from regatlas.operators.joins import lookup_join
from regatlas.operators.registers import FIELD_VALUE_COLUMNS, field_records
from regatlas.operators.sheets import REGISTER_KEY
from regatlas.operators.validation import screen_workbooks
from regatlas.operators.versions import (
    get_latest_versions,
    newest_arrivals,
    filter_new_versions,
)
from regatlas.sources.store import SAVE_ORDER, Store
from regatlas.storage.scratch import scratch_scope, materialize
from regatlas.storage.tables import KeyedTable, LogTable

CATALOG_COLUMNS = (
    *REGISTER_KEY,
    "field_pos",
    "path",
    *IDENTITY_COLUMNS,
    "addr",
    "reg_width",
    *FIELD_VALUE_COLUMNS,
)
_NUMERIC_COLUMNS = ("workbook_id", "field_pos", "reg_width")


def get_latest_accepted_workbooks(validation_results: DataFrame) -> DataFrame:
    """Return the latest accepted (live) version of each path. A newer rejected version does not supersede it."""
    return get_latest_versions(
        validation_results.where("accepted").select("path", *SAVE_ORDER), "path"
    )


def catalog_rows(store: Store, live_workbooks: DataFrame) -> DataFrame:
    """Build catalog rows for the given workbooks. Only sheets referenced by an address block are normalized."""
    workbook_identities = live_workbooks.select("workbook_id", "path").join(
        get_complete_identities(store.vendor_rows), "workbook_id"
    )
    referenced_sheets = materialize(
        lookup_join(
            get_referenced_sheets(store.address_rows),
            workbook_identities,
            "workbook_id",
        )
    )
    rows = store.register_sheets.only(referenced_sheets).each(
        lambda sheets: sheets.join(field_records(sheets), referenced_sheets)
    )
    return rows.select(*CATALOG_COLUMNS)


class FieldCatalog:
    """The persisted catalog: a `fields` table, and a `versions` log of each processed version's validation result.

    `versions` is written last, and a version counts as unprocessed until then. An interrupted merge
    can therefore be rerun safely, as it overwrites the rows of the same paths.
    """

    def __init__(self, spark: SparkSession, output: str):
        self.spark = spark
        fields_schema = ", ".join(
            f"{name} {'BIGINT' if name in _NUMERIC_COLUMNS else 'STRING'}"
            for name in CATALOG_COLUMNS
        )
        versions_schema = "workbook_id BIGINT, path STRING, modified_at TIMESTAMP, accepted BOOLEAN, error_codes STRING"
        self.fields = KeyedTable(spark, f"{output}/fields", ["path"], fields_schema)
        self.versions = LogTable(spark, f"{output}/versions", versions_schema, ["path"])

    def rebuild(self, store: Store) -> DataFrame:
        """Rebuild the whole catalog from `store` and return its rows."""
        with scratch_scope(self.spark):
            validation_results = materialize(screen_workbooks(store))
            rows = self.fields.replace(
                catalog_rows(store, get_latest_accepted_workbooks(validation_results))
            )
            self.versions.replace(validation_results)
        return rows

    def merge(self, store: Store, workbooks: DataFrame | None = None) -> None:
        """Upsert accepted versions, replacing all rows for their path unless a newer version is already live.

        `workbooks` is a subset of the store's `workbooks` table and defaults to all of it. Previously
        merged versions are skipped without being read, and only changed paths are written.
        """
        with scratch_scope(self.spark):
            workbooks = store.workbooks if workbooks is None else workbooks
            processed_versions = self.versions.read(near=workbooks)
            batch = store.only(filter_new_versions(workbooks, processed_versions))
            validation_results = materialize(screen_workbooks(batch))
            new_live_versions = newest_arrivals(
                processed_versions, validation_results, "path"
            )
            self.fields.upsert(
                catalog_rows(batch, new_live_versions), withdraw=new_live_versions
            )
            self.versions.append(validation_results)

    def status(self) -> DataFrame:
        """Return a snapshot of each path's version count, latest and live versions, freshness and stored row count."""
        version_order = f"struct({', '.join(SAVE_ORDER)})"
        version_aggs = aliased_exprs(
            n_versions="count(*)",
            latest_id=f"max_by(workbook_id, {version_order})",
            live_id=f"max_by(workbook_id, {version_order}) FILTER (WHERE accepted)",
        )
        freshness = "CASE WHEN live_id IS NULL THEN 'missing' WHEN live_id = latest_id THEN 'current' ELSE 'stale' END"
        path_status = with_sql_columns(
            self.versions.read().groupBy("path").agg(*version_aggs), freshness=freshness
        )
        field_counts = (
            self.fields.read().groupBy("path").agg(*aliased_exprs(n_fields="count(*)"))
        )
        return path_status.join(field_counts, "path", "left").fillna(0, ["n_fields"])

    def changes_since(self, previous_status: DataFrame) -> DataFrame:
        """Classify each live path as `inserted`, `kept` or `replaced` relative to an earlier `status` snapshot."""
        before = previous_status.selectExpr(
            "path", "live_id AS previous_id", "n_fields AS n_before"
        )
        action = """CASE
            WHEN previous_id IS NULL THEN 'inserted'
            WHEN previous_id = live_id THEN 'kept'
            ELSE 'replaced'
        END"""
        joined = (
            self.status()
            .where("live_id IS NOT NULL")
            .join(before, "path", "left")
            .fillna(0, ["n_before"])
        )
        return joined.selectExpr(
            "path",
            "live_id AS workbook_id",
            "previous_id",
            f"{action} AS action",
            "n_before",
            "n_fields AS n_after",
        )
