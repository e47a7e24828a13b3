"""Skew-aware window computations that stay parallel when one group holds much of a table.

A Spark window runs each group in one task. That is the cheapest plan for regular groups, but it
does not scale to a group with a third of all rows. `split_by_skew` estimates the size (weight) of
each group and routes it to one of two execution paths, or lanes, with the same interface:

* `Lane` handles the non-skewed groups. They are shuffled once, and every later window, aggregation
  and join on their key reuses that partitioning.
* `SkewedLane` handles the skewed groups, if there are any. It splits them into slices, processes
  each slice independently, and carries one partial aggregate row from slice to slice.

A computation is written once, against `Lane`, and `Lanes.each` runs it on both. Each lane's task count
is proportional to its weight, so a larger table produces more tasks rather than larger ones.
"""

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regatlas.functions.columns import with_sql_columns, aliased_exprs
from regatlas.operators.joins import lookup_join, materialize_for_join, union
from regatlas.session import get_default_task_count, get_task_count_for_rows
from regatlas.storage.scratch import materialize, materialize_dense

SKEW_THRESHOLD_CONF = "spark.regatlas.heavyGroupRows"
DEFAULT_SKEW_THRESHOLD = 250_000
ROW_COUNT = "count(*)"

_FRAME_THROUGH_CURRENT_ROW = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
_FRAME_BEFORE_CURRENT_ROW = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


@dataclass(frozen=True)
class Fold:
    """An aggregate of `value` that can be computed by merging partial results.

    `aggregate` is a SQL template with one argument. `combine` is a SQL template that merges the result
    for the preceding slices of a group (`{earlier}`) with the result for the current slice (`{own}`).
    """

    value: str
    aggregate: str
    combine: str
    frame: str = _FRAME_THROUGH_CURRENT_ROW
    needs_order: bool = False

    def before(self) -> "Fold":
        """Return this running aggregate with the current row excluded. It is null on the first row of a group."""
        return replace(self, frame=_FRAME_BEFORE_CURRENT_ROW)

    def running(self, partition_cols: Sequence[str], order: Sequence[str]) -> str:
        window = f"PARTITION BY {', '.join(partition_cols)} ORDER BY {', '.join(order)} {self.frame}"
        return f"{self.aggregate.format(self.value)} OVER ({window})"

    def summary(self, order: Sequence[str] = ()) -> str:
        """Return SQL that aggregates a whole group, independent of input row order."""
        if self.needs_order:
            return f"max_by({self.value}, ({', '.join(order)})) FILTER (WHERE {self.value} IS NOT NULL)"
        return self.aggregate.format(self.value)


def total(value: str) -> Fold:
    """Return a sum aggregate. A running `total("1")` gives the row number."""
    return Fold(value, "sum({})", "coalesce({earlier} + {own}, {earlier}, {own})")


def least(value: str) -> Fold:
    return Fold(value, "min({})", "least({earlier}, {own})")


def greatest(value: str) -> Fold:
    return Fold(value, "max({})", "greatest({earlier}, {own})")


def latest(value: str) -> Fold:
    """Return an aggregate for the last non-null value. Only meaningful as a running aggregate."""
    return Fold(value, "last({}, true)", "coalesce({own}, {earlier})", needs_order=True)


@dataclass(frozen=True)
class Lane:
    """Execution path for groups that each fit in one task. `heavy` holds the skewed keys, if there are any.

    The `partition_cols` of an operation must be the lane's `keys` or a superset of them. Spark sizes
    the single shuffle by data volume unless `tasks` is set.
    """

    source: DataFrame
    keys: Sequence[str]
    heavy: DataFrame | None = None
    tasks: int | None = None

    sliced = False

    @property
    def rows(self) -> DataFrame:
        """The lane's rows, partitioned for its other operations."""
        return repartition_by_keys(self.source, self.keys, self.tasks)

    def fill_down(self, position_col: str, **source_cols: str) -> DataFrame:
        """Forward-fill the lane's rows, setting each named column to the last non-null value of its source column.

        Rows of a group with the same integer `position_col` are duplicates, and only one of them is kept.
        """
        folds = {name: latest(source_col) for name, source_col in source_cols.items()}
        df = self.running(
            self.rows,
            self.keys,
            [position_col],
            _previous=greatest(position_col).before(),
            **folds,
        )
        return df.where(f"NOT _previous <=> {position_col}").drop("_previous")

    def running(
        self,
        df: DataFrame,
        partition_cols: Sequence[str],
        order: Sequence[str],
        **folds: Fold,
    ) -> DataFrame:
        """Set one column per fold to its running aggregate within the group. `order` must have no ties."""
        return with_sql_columns(
            df,
            **{
                name: fold.running(partition_cols, order)
                for name, fold in folds.items()
            },
        )

    def totals(
        self,
        df: DataFrame,
        partition_cols: Sequence[str],
        weight: str = ROW_COUNT,
        **folds: Fold,
    ) -> DataFrame:
        """Add one column per fold, with its aggregate over all rows of the group.

        If the next step explodes rows, `weight` should be an aggregate for the group's resulting row count.
        """
        window = f"OVER (PARTITION BY {', '.join(partition_cols)})"
        return with_sql_columns(
            df, **{name: f"{fold.summary()} {window}" for name, fold in folds.items()}
        )

    def join(self, df: DataFrame, other_df: DataFrame, how: str = "inner") -> DataFrame:
        """Join on the lane's keys. `how` must be `inner` or `right`."""
        if how == "right" and self.heavy is not None:
            other_df = lookup_join(other_df, self.heavy, self.keys, "left_anti")
        # The rows are already partitioned for a sort-merge join. Spark's size estimate misses their growth
        # since the scan, so it might otherwise broadcast them.
        return df.hint("merge").join(other_df, list(self.keys), how)

    def only(self, groups_df: DataFrame) -> "Lane | None":
        """Filter the lane to the keys in `groups_df`. A small key set is applied before the shuffle."""
        keys_df = groups_df.select(*self.keys)
        if self.tasks:
            # A join with a large key set inherits its partitioning, so make that match the lane's shuffle.
            keys_df = repartition_by_keys(keys_df, self.keys, self.tasks).distinct()
        return replace(
            self, source=self.source.join(keys_df, list(self.keys), "left_semi")
        )


@dataclass(frozen=True)
class SkewedLane(Lane):
    """Execution path for groups that are too large for one task.

    Their subgroups, such as the registers of a very large sheet, are mostly small. An operation on
    subgroups therefore checks those for skew too, and slices only the ones that are still skewed.
    `small_by` names columns already known to give small subgroups, which skips that check.
    """

    small_by: Collection[str] = ()

    sliced = True

    @property
    def rows(self) -> DataFrame:
        return self.source

    def fill_down(self, position_col: str, **source_cols: str) -> DataFrame:
        # Positions are dense, so bucketing consecutive ones gives balanced slices without sampling.
        spark = self.source.sparkSession
        skew_threshold = heavy_rows(spark)
        bucket_keys = [*self.keys, "_band"]
        df = with_sql_columns(
            self.source,
            _band=f"{position_col} DIV {max(skew_threshold // 16, 2)}",
            **source_cols,
        )
        # Aggregating strings forces a sort and aggregating numbers does not, so find each bucket's last rows by position.
        last_positions_sql = ", ".join(
            f"max({position_col}) FILTER (WHERE {name} IS NOT NULL)"
            for name in (position_col, *source_cols)
        )
        buckets_df, _ = materialize_for_join(
            df.groupBy(*bucket_keys).agg(
                *aliased_exprs(
                    _size="count(*)",
                    _last=f"array_distinct(array({last_positions_sql}))",
                )
            )
        )
        last_positions_df = buckets_df.selectExpr(
            *self.keys, f"explode(_last) AS {position_col}"
        )
        last_rows_df = materialize_dense(
            lookup_join(df, last_positions_df, [*self.keys, position_col], "left_semi")
        )
        last_values = {
            name: latest(name).summary([position_col]) for name in source_cols
        }
        n_rows, max_bucket_size = buckets_df.selectExpr(
            "coalesce(sum(_size), 0)", "coalesce(max(_size), 0)"
        ).first()
        if max_bucket_size > skew_threshold:
            # Only duplicates can make a bucket this large, so deduplicate before the shuffle.
            df = df.distinct()
        # Seed each bucket with a row of values from the preceding buckets. Its position is null, so the fill drops it.
        carry_folds = {name: latest(name).before() for name in source_cols}
        seed_rows_df = running(
            last_rows_df.groupBy(*bucket_keys).agg(*aliased_exprs(**last_values)),
            self.keys,
            ["_band"],
            **carry_folds,
        )
        # The lane's weight includes rows that later steps may add. The fill adds none, so size it by the actual row count.
        bucketed_lane = Lane(
            union([df, seed_rows_df]),
            bucket_keys,
            tasks=get_task_count_for_rows(spark, n_rows, get_default_task_count(spark)),
        )
        return bucketed_lane.fill_down(
            position_col, **{name: name for name in source_cols}
        ).drop("_band")

    def running(
        self,
        df: DataFrame,
        partition_cols: Sequence[str],
        order: Sequence[str],
        **folds: Fold,
    ) -> DataFrame:
        if len(partition_cols) > len(self.keys):
            return self._subgroups(df, partition_cols).each(
                lambda lane: lane.running(lane.rows, partition_cols, order, **folds)
            )

        # Sampled range partitioning balances the slices for any ordering. Materializing pins them for both uses below.
        slice_keys = [*partition_cols, "_slice"]
        value_exprs = {f"_value_{name}": fold.value for name, fold in folds.items()}
        sliced_df = with_sql_columns(
            df.repartitionByRange(self.tasks, *partition_cols, *order),
            _slice="spark_partition_id()",
            **value_exprs,
        )
        partial_df = materialize(
            super().running(
                sliced_df.repartitionById(self.tasks, "_slice"),
                slice_keys,
                order,
                **folds,
            )
        )

        carry_folds = {
            f"_earlier_{name}": replace(fold, value=f"_value_{name}")
            for name, fold in folds.items()
        }
        slice_totals_df = partial_df.groupBy(*slice_keys).agg(
            *aliased_exprs(
                **{name: fold.summary(order) for name, fold in carry_folds.items()}
            )
        )
        prefix_folds = {
            name: replace(fold, value=name).before()
            for name, fold in carry_folds.items()
        }
        carry_df = super().running(
            slice_totals_df,
            partition_cols,
            ["_slice"],
            _n_earlier=total("1").before(),
            **prefix_folds,
        )
        # Only the first group of a slice can continue from an earlier slice, so this broadcasts at most one row per slice.
        carry_df = F.broadcast(carry_df.where("_n_earlier > 0").drop("_n_earlier"))
        merge_exprs = {
            name: fold.combine.format(earlier=f"_earlier_{name}", own=name)
            for name, fold in folds.items()
        }
        return with_sql_columns(
            lookup_join(partial_df, carry_df, slice_keys, "left"), **merge_exprs
        ).drop("_slice", *value_exprs, *carry_folds)

    def totals(
        self,
        df: DataFrame,
        partition_cols: Sequence[str],
        weight: str = ROW_COUNT,
        **folds: Fold,
    ) -> DataFrame:
        if len(partition_cols) > len(self.keys):
            return self._subgroups(df, partition_cols, weight).each(
                lambda lane: lane.totals(lane.rows, partition_cols, **folds)
            )
        totals_df, _ = materialize_for_join(
            df.groupBy(*partition_cols).agg(
                *aliased_exprs(**{name: fold.summary() for name, fold in folds.items()})
            )
        )
        return lookup_join(df.repartition(self.tasks), totals_df, partition_cols)

    def join(self, df: DataFrame, other_df: DataFrame, how: str = "inner") -> DataFrame:
        other_df, _ = materialize_for_join(
            lookup_join(other_df, self.heavy, self.keys, "left_semi")
        )
        matched_df = lookup_join(df, other_df, self.keys)
        if how == "inner":
            return matched_df
        return union(
            [
                matched_df,
                lookup_join(
                    other_df, df.select(*self.keys).distinct(), self.keys, "left_anti"
                ),
            ]
        )

    def only(self, groups_df: DataFrame) -> "Lane | None":
        keys_df, has_keys = materialize_for_join(
            lookup_join(
                groups_df.select(*self.keys), self.heavy, self.keys, "left_semi"
            ).distinct()
        )
        return (
            replace(
                self, source=lookup_join(self.source, keys_df, self.keys, "left_semi")
            )
            if has_keys
            else None
        )

    def _subgroups(
        self, df: DataFrame, partition_cols: Sequence[str], weight: str = ROW_COUNT
    ) -> "Lanes":
        if any(column in self.small_by for column in partition_cols):
            return Lanes([Lane(df, partition_cols, tasks=self.tasks)])
        return split_by_skew(df, partition_cols, weight, self.tasks)


@dataclass(frozen=True)
class Lanes:
    """A table split into one or two lanes by group size. `tasks` is the partition count for shuffling the whole table."""

    lanes: Sequence[Lane]
    tasks: int | None = None

    def each(self, transform: Callable[[Lane], DataFrame]) -> DataFrame:
        """Apply a transform to each lane and union the results. It must process each group independently."""
        return union(transform(lane) for lane in self.lanes)

    def only(self, groups_df: DataFrame) -> "Lanes":
        """Filter to the keys in `groups_df`. The skewed lane is dropped if none of those keys is skewed."""
        return replace(
            self,
            lanes=[
                filtered_lane
                for lane in self.lanes
                if (filtered_lane := lane.only(groups_df))
            ],
        )


def split_by_skew(
    df: DataFrame,
    keys: Sequence[str],
    weight: str = ROW_COUNT,
    num_tasks: int | None = None,
) -> Lanes:
    """Assign each group to a lane by its weight, computed in one partially aggregated pass over only the columns needed."""
    return deal(
        df, keys, df.groupBy(*keys).agg(*aliased_exprs(weight=weight)), num_tasks
    )


def deal(
    df: DataFrame,
    keys: Sequence[str],
    weights_df: DataFrame,
    num_tasks: int | None = None,
) -> Lanes:
    """Assign groups to lanes and size the lanes using the `weight` column of `weights_df`, which must list all groups.

    The non-skewed lane gets at least `num_tasks` tasks.
    """
    spark = df.sparkSession
    # Aggregate to one row per skewed group and one for all the others. The cast lets a struct key be null in Arrow.
    column_types = dict(weights_df.dtypes)
    flagged_df = with_sql_columns(
        weights_df, is_heavy=f"(weight > {heavy_rows(spark)}) IS TRUE"
    )
    flagged_df = with_sql_columns(
        flagged_df,
        **{
            key: f"CASE WHEN is_heavy THEN CAST({key} AS {column_types[key]}) END"
            for key in keys
        },
    )
    totals_df, _ = materialize_for_join(
        flagged_df.groupBy("is_heavy", *keys).agg(*aliased_exprs(weight="sum(weight)"))
    )
    regular_weight = sum(
        row.weight or 0 for row in totals_df.where("NOT is_heavy").collect()
    )
    num_tasks = get_task_count_for_rows(spark, regular_weight, num_tasks)
    totals_df = totals_df.where("is_heavy")
    if totals_df.isEmpty():
        return Lanes([Lane(df, keys, tasks=num_tasks)], num_tasks)
    skewed_keys_df = totals_df.select(*keys)
    skewed_weight = totals_df.selectExpr("sum(weight)").first()[0]
    regular_lane = Lane(
        lookup_join(df, skewed_keys_df, keys, "left_anti"),
        keys,
        skewed_keys_df,
        num_tasks,
    )
    # Rows of a skewed group are similar and compress well, so sizing by bytes would give too few tasks.
    num_slices = get_task_count_for_rows(
        spark, skewed_weight, get_default_task_count(spark)
    )
    skewed_lane = SkewedLane(
        lookup_join(df, skewed_keys_df, keys, "left_semi"),
        keys,
        skewed_keys_df,
        num_slices,
    )
    return Lanes(
        [regular_lane, skewed_lane],
        get_task_count_for_rows(spark, regular_weight + skewed_weight),
    )


def repartition_by_keys(
    df: DataFrame, keys: Sequence[str], num_partitions: int | None
) -> DataFrame:
    """Hash-partition by `keys` into `num_partitions` partitions. If unset, Spark picks the count from the data size."""
    return (
        df.repartition(num_partitions, *keys)
        if num_partitions
        else df.repartition(*keys)
    )


def running(
    df: DataFrame, partition_cols: Sequence[str], order: Sequence[str], **folds: Fold
) -> DataFrame:
    """Compute running aggregates over groups of any size. `df` is read twice, so it should be cheap or materialized."""
    return split_by_skew(df, partition_cols).each(
        lambda lane: lane.running(lane.rows, partition_cols, order, **folds)
    )


def heavy_rows(spark: SparkSession) -> int:
    """Return the weight above which a group is treated as skewed. It affects performance only, never results."""
    return int(spark.conf.get(SKEW_THRESHOLD_CONF, str(DEFAULT_SKEW_THRESHOLD)))
