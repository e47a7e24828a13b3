"""Collection-wide statistics. Where only counts are needed, arrays are weighted by size instead of exploded."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from regatlas.functions import access, paths
from regatlas.functions.columns import (
    with_sql_columns,
    aliased_exprs,
    string_array_literal,
)
from regatlas.operators.blocks import component_headers
from regatlas.operators.joins import lookup_join, union
from regatlas.operators.lanes import Lane
from regatlas.operators.normalize import (
    ELEMENT_COUNT,
    YIELDS_FIELDS,
    describe_rows,
    normalize_registers,
    yielding_rows,
)
from regatlas.operators.sheets import SHEET_KEY, RegisterRows, per_sheet
from regatlas.operators.validation import row_issues, workbook_issues
from regatlas.sources.store import Store

# 2^14 buckets give the distinct counts a standard error of 0.8 percent.
HLL_PRECISION_BITS = 14


def compute_issue_trends(store: Store) -> DataFrame:
    """Return the issue count and the share of workbook versions affected, per team, month and issue type."""
    group_keys = ["team", "month_start"]
    month_start = f"trunc({paths.utc_date('modified_at')}, 'MM')"
    versions = with_sql_columns(
        store.workbooks, team=paths.extract_team("path"), month_start=month_start
    )
    issues = union([workbook_issues(store), row_issues(store.register_sheets)])
    version_counts = (
        issues.groupBy("workbook_id", "code", "severity")
        .agg(*aliased_exprs(n="count(*)"))
        .join(versions, "workbook_id")
    )
    issue_counts = version_counts.groupBy(*group_keys, "code", "severity").agg(
        *aliased_exprs(n_issues="sum(n)", n_affected="count(*)")
    )
    trends = issue_counts.join(
        versions.groupBy(*group_keys).agg(*aliased_exprs(n_workbooks="count(*)")),
        group_keys,
    )
    return with_sql_columns(trends, affected_share="n_affected / n_workbooks")


def summarize_access_types(catalog: DataFrame) -> DataFrame:
    """Count the catalog's registers, fields, access types and side effects per library, per vendor and in total."""
    count_exprs = {
        "n_registers": "count_if(field_pos = 1)",
        "n_fields": "count(*)",
        "n_read_only": "count_if(access = 'read-only')",
        "n_read_write": "count_if(access = 'read-write')",
        "n_write_only": "count_if(access = 'write-only')",
        "n_write_once": "count_if(access = 'writeOnce')",
        "n_side_effects": f"count_if({access.has_side_effect()})",
    }
    workbook_counts = catalog.groupBy("vendor", "library", "workbook_id").agg(
        *aliased_exprs(**count_exprs)
    )
    sum_exprs = {name: f"coalesce(sum({name}), 0)" for name in count_exprs}
    return _rollup_with_total(
        workbook_counts,
        ["vendor", "library"],
        n_workbooks="count(workbook_id)",
        **sum_exprs,
    )


def estimate_distinct_names(store: Store) -> DataFrame:
    """Estimate the number of distinct register and field names per vendor and in total.

    Each sheet is pre-aggregated into two HyperLogLog sketches, so only the sketches are shuffled afterwards.
    """
    vendors = (
        component_headers(store.vendor_rows)
        .where("vendor IS NOT NULL")
        .select("workbook_id", "vendor")
    )
    sheet_sketches = lookup_join(
        _build_name_sketches(store.register_sheets), vendors, "workbook_id"
    )
    merge_aggs = aliased_exprs(
        n="sum(n)", reg="hll_union_agg(reg)", field="hll_union_agg(field)"
    )
    return _rollup_with_total(
        sheet_sketches.groupBy("vendor").agg(*merge_aggs),
        ["vendor"],
        n_fields="coalesce(sum(n), 0)",
        register_names="hll_sketch_estimate(hll_union_agg(reg))",
        field_names="hll_sketch_estimate(hll_union_agg(field))",
    )


def compute_sheet_size_quantiles(
    store: Store, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Return the maximum and approximate percentiles (0.01 percent rank error) of fields per sheet, by library."""
    libraries = (
        component_headers(store.vendor_rows)
        .where("library IS NOT NULL")
        .select("workbook_id", "library")
    )
    sizes = lookup_join(
        _compute_sheet_sizes(store.register_sheets), libraries, "workbook_id"
    )
    quantiles = f"approx_percentile(size, array({', '.join(str(percentile / 100) for percentile in percentiles)}), 10000)"
    summary = sizes.groupBy("library").agg(
        *aliased_exprs(n_sheets="count(*)", max_fields="max(size)", quantiles=quantiles)
    )
    explode_expr = f"inline(arrays_zip(array({', '.join(map(str, percentiles))}), quantiles)) AS (pct, n_fields)"
    return summary.selectExpr("*", explode_expr).select(
        "library", "pct", "n_sheets", "max_fields", "n_fields"
    )


def find_frequent_field_names(
    register_rows: RegisterRows, min_share: float = 0.005
) -> DataFrame:
    """Return the field names that make up at least `min_share` of all fields. The counts are exact."""
    counts = (
        yielding_rows(register_rows)
        .groupBy("field")
        .agg(*aliased_exprs(n_estimate="sum(n_elements)"))
    )
    counts = counts.withColumn("n_total", counts.selectExpr("sum(n_estimate)").scalar())
    return counts.where(f"n_estimate >= {min_share} * n_total")


@per_sheet
def _build_name_sketches(sheets: Lane) -> DataFrame:
    # Hash the names first, because the sketch ignores empty strings.
    sketches = {
        name: f"hll_sketch_agg(xxhash64({name}), {HLL_PRECISION_BITS})"
        for name in ("reg", "field")
    }
    return (
        normalize_registers(sheets)
        .groupBy(*SHEET_KEY)
        .agg(*aliased_exprs(n="count(*)", **sketches))
    )


@per_sheet
def _compute_sheet_sizes(sheets: Lane) -> DataFrame:
    return (
        describe_rows(sheets)
        .groupBy(*SHEET_KEY)
        .agg(*aliased_exprs(size=f"sum(if({YIELDS_FIELDS}, {ELEMENT_COUNT}, 0))"))
    )


def _rollup_with_total(
    df: DataFrame, levels: Sequence[str], **aggregates: str
) -> DataFrame:
    """Roll up by `levels`, with each row's finest level in `grain`. Unlike `rollup`, empty input yields a total row."""
    grains = ("total", *levels)
    level_exprs = {
        level: f"if(depth >= {depth}, {level}, NULL)"
        for depth, level in enumerate(levels, 1)
    }
    exploded = with_sql_columns(
        df.selectExpr(
            "*", f"posexplode({string_array_literal(grains)}) AS (depth, grain)"
        ),
        **level_exprs,
    )
    total_placeholder = df.sparkSession.sql("SELECT 'total' AS grain")
    return (
        union([exploded, total_placeholder])
        .groupBy("grain", *levels)
        .agg(*aliased_exprs(**aggregates))
    )
