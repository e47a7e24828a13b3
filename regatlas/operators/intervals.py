"""Overlap detection for address ranges, without an all-pairs comparison within each group.

A range runs from column `first` to column `last`, inclusive. A *cell* of level L is a dyadic interval:
an aligned run of 2^L addresses. Every range is the exact union of at most two cells per level, and every
address lies in one cell per level. Two ranges overlap if and only if one contains the other's first address,
so overlap detection reduces to an equi-join or aggregation on `(level, cell)`, with no false positives.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from regatlas.functions.columns import with_sql_columns, aliased_exprs, collect_matching
from regatlas.operators.joins import lookup_join
from regatlas.operators.lanes import Lane, greatest, least, total
from regatlas.storage.scratch import materialize

_MAX_LEVEL_EXPR = "length(bin(last - first + 1)) - 1"
# The first and last cells of a level that are fully contained in a range, computed without overflow.
_FIRST_BUCKET_EXPR = "shiftright(first - 1, level) + 1"
_LAST_CELL = "shiftright(last, level) - int((last | shiftleft(-1L, level)) <> -1)"
# Only these two cells can have a sibling outside the range; all others merge into cells of the next level.
_COVERING_CELLS = (
    (
        f"{_FIRST_BUCKET_EXPR} <= {_LAST_CELL} AND ({_FIRST_BUCKET_EXPR}) % 2 = 1",
        f"struct({_FIRST_BUCKET_EXPR} AS cell, true AS covers)",
    ),
    (
        f"{_FIRST_BUCKET_EXPR} <= {_LAST_CELL} AND ({_LAST_CELL}) % 2 = 0",
        f"struct({_LAST_CELL} AS cell, true AS covers)",
    ),
)
_STARTING_CELL = "shiftright(first, level)"


def find_overlapping_pairs(
    ranges: DataFrame, group_cols: Sequence[str], id_col: str
) -> DataFrame:
    """Return each pair of overlapping ranges in a group once, as the structs `earlier` and `later`.

    `id_col` uniquely identifies a range within its group. The cost is proportional to the number of pairs found.
    """
    range_struct = f"struct({', '.join(column for column in ranges.columns if column not in group_cols)})"
    covering_cells = with_sql_columns(
        ranges, level=f"explode(sequence(0, {_MAX_LEVEL_EXPR}))"
    ).selectExpr(
        *group_cols,
        f"{range_struct} AS earlier",
        "level",
        f"inline({collect_matching(_COVERING_CELLS)})",
    )
    levels = covering_cells.groupBy(*group_cols).agg(
        *aliased_exprs(levels="collect_set(level)")
    )
    starting_cells = with_sql_columns(
        lookup_join(ranges, levels, group_cols), level="explode(levels)"
    )
    starting_cells = starting_cells.selectExpr(
        *group_cols, f"{range_struct} AS later", "level", f"{_STARTING_CELL} AS cell"
    )
    is_ordered = f"(earlier.first, earlier.{id_col}) < (later.first, later.{id_col})"
    pairs = covering_cells.hint("merge").join(
        starting_cells, [*group_cols, "level", "cell"]
    )
    return pairs.where(is_ordered).select(*group_cols, "earlier", "later")


def count_overlaps(lane: Lane, ranges: DataFrame, id_col: str) -> DataFrame:
    """Return the ranges that overlap others in their group, with `n_overlaps` and `first_other`.

    `first_other` is the smallest `id_col` among the other overlapping ranges. Pairs are never generated, so the cost
    stays linear even when many ranges share an address.
    """
    columns = ranges.columns
    group_cols = list(lane.keys)
    cell_keys = [*lane.keys, "level", "cell"]
    if lane.sliced:
        # Materialize because each step below reads a skewed group more than once.
        ranges = materialize(ranges)
    else:
        # Most ranges have no overlaps, so filter those out with one window pass over the sorted ranges.
        prev_max_last = greatest("last").before().running(group_cols, ["first"])
        next_first = (
            f"lead(first) OVER (PARTITION BY {', '.join(group_cols)} ORDER BY first)"
        )
        ranges = with_sql_columns(
            ranges, touched=f"{prev_max_last} >= first OR {next_first} <= last"
        ).where("touched")

    ranges = lane.totals(ranges, group_cols, top_level=greatest(_MAX_LEVEL_EXPR))
    cells_sql = collect_matching(
        [
            *_COVERING_CELLS,
            ("true", f"struct({_STARTING_CELL} AS cell, false AS covers)"),
        ]
    )
    range_cells = with_sql_columns(
        ranges, level="explode(sequence(0, top_level))"
    ).selectExpr(*columns, "level", f"inline({cells_sql})")
    range_cells = lane.totals(
        range_cells,
        cell_keys,
        n_covering=total("int(covers)"),
        n_starting=total("int(NOT covers)"),
        covering=least(f"if(covers, {id_col}, NULL)"),
        starting=least(f"if(covers, NULL, {id_col})"),
    )
    # The smallest ID in a cell may be the range's own, so the second smallest is needed as well.
    range_cells = lane.totals(
        range_cells,
        cell_keys,
        next_covering=least(f"if(covers AND {id_col} > covering, {id_col}, NULL)"),
        next_starting=least(f"if(NOT covers AND {id_col} > starting, {id_col}, NULL)"),
    )
    other_id_sql = f"""CASE
        WHEN covers THEN if(starting = {id_col}, next_starting, starting)
        ELSE if(covering = {id_col}, next_covering, covering)
    END"""
    # Avoid double counting: ranges with the same first address, including the range itself, match in both directions.
    match_count_sql = (
        "if(covers, n_starting, n_covering - if(level = 0, n_starting, 0))"
    )
    overlap_counts = range_cells.groupBy(*columns).agg(
        *aliased_exprs(
            n_overlaps=f"sum({match_count_sql}) - 1", first_other=f"min({other_id_sql})"
        )
    )
    return overlap_counts.where("n_overlaps > 0")


def find_address_gaps(
    lane: Lane, ranges: DataFrame, tiebreak_cols: Sequence[str]
) -> DataFrame:
    """Return the address gaps, starting from 0, that no range in a group covers.

    A gap lies strictly between `after` and `before`. The last gap is unbounded and has a null `before`.
    `tiebreak_cols` orders ranges that start at the same address.
    """
    with_bounds = lane.running(
        ranges, lane.keys, ["first", *tiebreak_cols], reach=greatest("last").before()
    )
    with_bounds = lane.totals(
        with_bounds.where("reach IS NULL OR last > reach"),
        lane.keys,
        end=greatest("last"),
    )
    gap_cases = [
        (
            "first - 1 > coalesce(reach, -1)",
            "struct(coalesce(reach, -1) AS after, first AS before)",
        ),
        ("reach IS NULL", "struct(end AS after, CAST(NULL AS BIGINT) AS before)"),
    ]
    return with_bounds.selectExpr(*lane.keys, f"inline({collect_matching(gap_cases)})")
