"""Workbook version selection. Results are independent of arrival order."""

from pyspark.sql import DataFrame

from regatlas.functions.columns import with_sql_columns, aliased_exprs
from regatlas.operators.joins import build_id_filter, lookup_join
from regatlas.sources.store import SAVE_ORDER
from regatlas.storage.scratch import materialize


def get_latest_versions(versions: DataFrame, *keys: str) -> DataFrame:
    """Return the latest version per group, with all its columns. Uses partial aggregation before the shuffle."""
    value_columns = [
        column for column in versions.columns if column not in (*keys, *SAVE_ORDER)
    ]
    latest_expr = f"max(struct({', '.join([*SAVE_ORDER, *value_columns])}))"
    return (
        versions.groupBy(*keys)
        .agg(*aliased_exprs(last=latest_expr))
        .select(*keys, "last.*")
    )


def filter_new_versions(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Materialize the `incoming` rows with a new `workbook_id`. A small batch never shuffles all of `existing`."""
    return materialize(
        incoming.join(
            build_id_filter(incoming, "workbook_id")(existing),
            "workbook_id",
            "left_anti",
        )
    )


def newest_arrivals(existing: DataFrame, incoming: DataFrame, key: str) -> DataFrame:
    """Return the `incoming` versions that are the latest accepted version for their `key` across both DataFrames."""
    columns = (key, *SAVE_ORDER)
    candidates = incoming.where("accepted").select(*columns)
    existing_matches = lookup_join(
        existing.where("accepted").select(*columns),
        candidates.select(key).distinct(),
        key,
        "left_semi",
    )
    versions = with_sql_columns(candidates, arrived="true").unionByName(
        with_sql_columns(existing_matches, arrived="false")
    )
    return get_latest_versions(versions, key).where("arrived").drop("arrived")
