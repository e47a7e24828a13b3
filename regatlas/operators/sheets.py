"""Partition and filter register rows by sheet, the unit of work."""

from collections.abc import Callable
from dataclasses import replace
from functools import wraps

from pyspark.sql import DataFrame

from regatlas.functions import cells
from regatlas.functions.columns import with_sql_columns, aliased_exprs
from regatlas.functions.hashing import row_hash
from regatlas.operators.joins import (
    MAX_BROADCAST_IDS,
    build_id_filter,
    prefilter_by_keys,
)
from regatlas.operators.lanes import Lane, Lanes, deal, heavy_rows
from regatlas.storage.scratch import materialize, materialize_dense

SHEET_KEY = ("workbook_id", "sheet")
ROW_KEY = (*SHEET_KEY, "row_idx")
REGISTER_KEY = (*SHEET_KEY, "reg")
CELL_COLUMNS = ("addr", "reg", "field", "bits", "width", "attribute", "reset_value")

RegisterRows = DataFrame | Lanes | Lane

# Maximum ratio of a sheet's expanded row count to its estimate (its weight).
WEIGHT_TOLERANCE = 8


def split_sheets_by_skew(register_rows: DataFrame) -> Lanes:
    """Assign sheets to lanes by their estimated row count after array expansion."""
    return _assign_sheet_lanes(
        register_rows,
        register_rows.groupBy(*SHEET_KEY).agg(*aliased_exprs(weight=_expanded_rows())),
    )


def profile_sheets(register_rows: DataFrame, condition: str) -> tuple[Lanes, DataFrame]:
    """Like `split_sheets_by_skew`, but the same pass also returns the materialized keys of sheets that meet an aggregate condition."""
    sheets = register_rows.groupBy(*SHEET_KEY).agg(
        *aliased_exprs(weight=_expanded_rows(), wanted=condition)
    )
    sheets = materialize(sheets)
    return _assign_sheet_lanes(register_rows, sheets), materialize(
        sheets.where("wanted").select(*SHEET_KEY)
    )


def filter_sheets(sheets: Lanes, wanted: DataFrame) -> Lanes:
    """Filter to the materialized sheet keys in `wanted`. Even if it is too large to broadcast, its workbook ids seldom are."""
    regular_lane, *skewed_lanes = sheets.lanes
    if not regular_lane.tasks:
        return sheets.only(wanted)
    workbook_filter = build_id_filter(
        wanted.select("workbook_id").distinct(), "workbook_id"
    )
    regular_lane = replace(regular_lane, source=workbook_filter(regular_lane.source))
    regular_lane, *skewed_lanes = (
        replace(sheets, lanes=[regular_lane, *skewed_lanes]).only(wanted).lanes
    )
    # Materialize skewed sheets: their rows may span every file in the store, and slicing reads them more than once.
    return replace(
        sheets,
        lanes=[
            regular_lane,
            *(
                replace(lane, source=materialize_dense(lane.source))
                for lane in skewed_lanes
            ),
        ],
    )


def prefilter_sheets(sheets: Lanes, wanted: DataFrame) -> Lanes:
    """Prefilter by the hashes of the materialized sheet keys in `wanted`. A later `Lane.join` with it drops hash collisions.

    Rows of all other sheets are never sorted, and are not shuffled as long as the hashes are few enough to broadcast.
    """
    if wanted.count() > MAX_BROADCAST_IDS:
        return sheets.only(wanted.hint("shuffle_hash"))
    regular_lane, *skewed_lanes = sheets.lanes
    key_hash_filter = build_id_filter(
        with_sql_columns(wanted, _key=row_hash(*SHEET_KEY)), "_key"
    )
    regular_lane = replace(
        regular_lane,
        source=key_hash_filter(
            with_sql_columns(regular_lane.source, _key=row_hash(*SHEET_KEY))
        ).drop("_key"),
    )
    return replace(
        sheets, lanes=[regular_lane, *Lanes(skewed_lanes).only(wanted).lanes]
    )


def filter_sparse_sheets(sheets: Lanes, wanted: DataFrame) -> Lanes:
    """Filter to a materialized, highly selective set of sheet keys. Most other sheets are dropped before the shuffle."""
    regular_lane, *skewed_lanes = sheets.lanes
    regular_lane = replace(
        regular_lane, source=prefilter_by_keys(regular_lane.source, wanted, SHEET_KEY)
    )
    return replace(sheets, lanes=[regular_lane, *skewed_lanes]).only(wanted)


def per_sheet(step: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a transform on one `Lane` of sheets so that it also accepts `Lanes` or a DataFrame of register rows."""

    @wraps(step)
    def wrapper(sheets: RegisterRows, *args, **kwargs) -> DataFrame:
        if isinstance(sheets, Lane):
            return step(sheets, *args, **kwargs)
        lanes = sheets if isinstance(sheets, Lanes) else split_sheets_by_skew(sheets)
        return lanes.each(lambda lane: step(lane, *args, **kwargs))

    return wrapper


def _assign_sheet_lanes(register_rows: DataFrame, weights_df: DataFrame) -> Lanes:
    sheets = deal(register_rows.select(*ROW_KEY, *CELL_COLUMNS), SHEET_KEY, weights_df)
    regular_lane, *skewed_lanes = sheets.lanes
    return replace(
        sheets, lanes=[regular_lane, *map(_prepare_skewed_lane, skewed_lanes)]
    )


def _prepare_skewed_lane(lane: Lane) -> Lane:
    """Set `small_by` and add a workbook id range filter, so that the repeated scans in slicing skip most other rows."""
    workbook_id_col = lane.source.workbook_id
    min_id, max_id = lane.heavy.selectExpr(
        "min(workbook_id)", "max(workbook_id)"
    ).first()
    source_df = lane.source.where(
        workbook_id_col.isNull() | workbook_id_col.between(min_id, max_id)
    )
    return replace(lane, source=source_df, small_by=_find_unskewed_columns(source_df))


def _expanded_rows() -> str:
    """Return a SQL aggregate that estimates the field count of unfilled rows as row count times mean array length.

    Many plain registers would mask one long array in that mean. The estimate is therefore never less than a fixed
    fraction of the upper bound, in which every row belongs to the longest array.
    """
    index_span = f"{cells.parse_end_index('reg')} - {cells.start_bound('reg')}"
    extra_elements = f"CASE WHEN {index_span} BETWEEN 0 AND {cells.MAX_ARRAY_ELEMENTS - 1} THEN {index_span} END"
    mean_length = f"1 + try_divide(sum({extra_elements}), count(reg))"
    max_length = f"1 + max({extra_elements})"
    return f"count(*) * greatest(1, {mean_length}, ({max_length}) / {WEIGHT_TOLERANCE})"


def _find_unskewed_columns(skewed_sheets_df: DataFrame) -> set[str]:
    """Return which of `addr` and `reg` have no value near the skew threshold, estimated without forward-filling.

    Each bucket of 128 rows is attributed to one of its values, sampled at random. Buckets with only nulls
    would be forward-filled, so they all count toward a single value.
    """
    columns = ("addr", "reg")
    sample_exprs = {
        name: f"min_by(xxhash64({name}), hash(row_idx)) FILTER (WHERE {name} IS NOT NULL)"
        for name in columns
    }
    buckets = skewed_sheets_df.groupBy(
        *SHEET_KEY, *aliased_exprs(stretch="row_idx DIV 128")
    )
    buckets = buckets.agg(*aliased_exprs(weight=_expanded_rows(), **sample_exprs))
    values_df = buckets.unpivot([*SHEET_KEY, "weight"], columns, "name", "value")
    weights_df = values_df.groupBy(*SHEET_KEY, "name", "value").agg(
        *aliased_exprs(weight="sum(weight)")
    )
    skewed_columns_df = (
        weights_df.where(f"2 * weight > {heavy_rows(skewed_sheets_df.sparkSession)}")
        .select("name")
        .distinct()
    )
    return set(columns) - {row.name for row in skewed_columns_df.collect()}
