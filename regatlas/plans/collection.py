"""Cross-workbook queries: revision history, reuse, hierarchy, statistics and ML models."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from regatlas.analysis import hierarchy, reuse, revisions, statistics
from regatlas.jobs.catalog import catalog_rows, get_latest_accepted_workbooks
from regatlas.learning import access_codes, clusters, outliers
from regatlas.operators.validation import screen_workbooks
from regatlas.plans.files import MIDYEAR
from regatlas.sources.store import Store
from regatlas.storage.scratch import create_output_folder, scratch_scope
from regatlas.storage.tables import Table


def revision_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Return the field-level changes between consecutive accepted versions of each workbook."""
    return revisions.revision_diff(Store.read(spark, folder))


def breaking_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Find versions that break existing software, flagging those that keep the same version number."""
    return revisions.breaking_changes(Store.read(spark, folder))


def register_history(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write the `history` table, which tracks each register's address, size and fields over time."""
    table = Table(spark, f"{output or create_output_folder(spark, 'history')}/history")
    with scratch_scope(spark):
        return table.replace(
            revisions.build_register_history(Store.read(spark, folder))
        )


def time_to_repair(spark: SparkSession, folder: str) -> DataFrame:
    """Compute how long each workbook stayed invalid and how many saves it took to fix."""
    return revisions.compute_time_to_repair(Store.read(spark, folder))


def issue_trends(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate issue types by team and month, with the share of versions affected."""
    return statistics.compute_issue_trends(Store.read(spark, folder))


def access_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the access types of published registers by vendor and library, with subtotals."""
    store = Store.read(spark, folder)
    return statistics.summarize_access_types(
        catalog_rows(store, get_latest_accepted_workbooks(screen_workbooks(store)))
    )


def distinct_name_estimates(spark: SparkSession, folder: str) -> DataFrame:
    """Return approximate distinct counts of register and field names, per vendor and overall."""
    return statistics.estimate_distinct_names(Store.read(spark, folder))


def sheet_size_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute quantiles of the field count per register block for each library."""
    return statistics.compute_sheet_size_quantiles(Store.read(spark, folder))


def frequent_field_names(spark: SparkSession, folder: str) -> DataFrame:
    """Find the most frequent field names, including placeholders that the reserved-field filter misses."""
    return statistics.find_frequent_field_names(Store.read(spark, folder).register_rows)


def identical_blocks(spark: SparkSession, folder: str) -> DataFrame:
    """Find register sheets that define identical blocks."""
    return reuse.find_identical_blocks(Store.read(spark, folder).register_rows)


def similar_blocks(spark: SparkSession, folder: str) -> DataFrame:
    """Find pairs of near-duplicate register blocks that are candidates for merging."""
    return reuse.similar_blocks(Store.read(spark, folder).register_rows)


def block_families(spark: SparkSession, folder: str) -> DataFrame:
    """Group copied and edited blocks into families, to trace where a bug may have propagated."""
    return reuse.block_families(Store.read(spark, folder).register_rows)


def flatten_subsystems(spark: SparkSession, folder: str) -> DataFrame:
    """Return every nested component instance, at any depth, with its base address."""
    return hierarchy.flatten_subsystems(Store.read(spark, folder))


def component_lineage(spark: SparkSession, folder: str) -> DataFrame:
    """Trace each design's lineage across file moves, copies and renames."""
    return hierarchy.compute_component_lineage(Store.read(spark, folder))


def suggest_access_codes(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    cutoff: datetime = MIDYEAR,
) -> DataFrame:
    """Train on workbooks saved before `cutoff` and predict an access code for each field in later ones."""
    return access_codes.suggest_access_codes(
        Store.read(spark, folder),
        output or create_output_folder(spark, "codes"),
        cutoff,
    )


def cluster_blocks(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Group the register blocks into eight clusters by access profile."""
    return clusters.cluster_blocks(
        Store.read(spark, folder).register_rows,
        output or create_output_folder(spark, "clusters"),
    )


def rank_unusual_registers(spark: SparkSession, folder: str) -> DataFrame:
    """Rank every register design by outlier score, with the contributing reasons."""
    return outliers.rank_outlier_registers(Store.read(spark, folder).register_rows)
