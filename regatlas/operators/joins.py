"""Join and union helpers for data with heavily skewed keys."""

from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regatlas.functions.columns import aliased_exprs
from regatlas.functions.hashing import row_hash
from regatlas.storage.scratch import materialize

MAX_BROADCAST_ROWS = 100_000
MAX_BROADCAST_IDS = 1_000_000
FILTER_BUCKETS = 1_000_000


def lookup_join(
    df: DataFrame, one: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `df` to the lookup table `one` using null-safe equality on the join keys.

    Adaptive query execution splits a skewed key across tasks only if both sides come directly from a
    shuffle and nothing depends on the output partitioning. Null-safe keys guarantee both, since
    they never match the partitioning of an aggregate or window adjacent to the join.
    """
    keys = [on] if isinstance(on, str) else on
    aliases = {key: f"_other_{key}" for key in keys}
    condition = F.expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in aliases.items())
    )
    return df.join(one.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def materialize_for_join(df: DataFrame) -> tuple[DataFrame, bool]:
    """Evaluate a DataFrame that is expected to be small, and return it with a join hint and whether it has any rows.

    It is broadcast if it has at most `MAX_BROADCAST_ROWS` rows. Otherwise it is materialized for a sort-merge join.
    """
    collected = df.limit(MAX_BROADCAST_ROWS + 1).toArrow()
    if collected.num_rows > MAX_BROADCAST_ROWS:
        return materialize(df, lasting=True).hint("merge"), True
    return (
        F.broadcast(df.sparkSession.createDataFrame(collected, df.schema)),
        collected.num_rows > 0,
    )


def build_id_filter(batch: DataFrame, column: str) -> Callable[[DataFrame], DataFrame]:
    """Return a function that filters large tables to the integer IDs in `batch`.

    The ID range is pushed down to the scan, which skips data written long before the batch. The IDs
    are counted and, if there are few enough, broadcast to avoid shuffling the tables.
    """
    ids = batch.select(column)
    min_id, max_id, count = ids.selectExpr(
        f"min({column})", f"max({column})", "count(*)"
    ).first()
    in_range = F.col(column).between(min_id, max_id)
    lookup_ids = F.broadcast(ids) if count <= MAX_BROADCAST_IDS else ids
    return lambda table: lookup_join(
        table.where(in_range), lookup_ids, column, "left_semi"
    )


def prefilter_by_keys(
    df: DataFrame, wanted: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Prefilter `df` without shuffling it, keeping all rows whose keys are in `wanted` plus some false positives.

    Use this ahead of an exact join. `wanted` is reduced to the min and max key hash in each of `FILTER_BUCKETS`
    buckets, so at most that many rows are broadcast regardless of its size. With `FILTER_BUCKETS` keys, the false
    positive rate is about 10%.
    """
    key_hash = row_hash(*keys)
    bucket = f"pmod({key_hash}, {FILTER_BUCKETS})"
    hash_ranges = wanted.groupBy(*aliased_exprs(_bucket=bucket)).agg(
        *aliased_exprs(_lowest=f"min({key_hash})", _highest=f"max({key_hash})")
    )
    in_range = F.expr(f"{bucket} = _bucket AND {key_hash} BETWEEN _lowest AND _highest")
    return df.join(F.broadcast(hash_ranges), in_range, "left_semi")


def union(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
