"""Workbook validation. An error rejects only the workbook it occurs in; warnings never cause rejection."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from regatlas.functions import access, cells, numbers, paths
from regatlas.functions.columns import (
    with_sql_columns,
    aliased_exprs,
    string_array_literal,
    collect_matching,
)
from regatlas.operators.blocks import HAS_IDENTITY, unmapped_blocks
from regatlas.operators.joins import lookup_join, union
from regatlas.operators.lanes import Lane
from regatlas.operators.normalize import YIELDS_FIELDS, describe_rows
from regatlas.operators.sheets import ROW_KEY, SHEET_KEY, filter_sheets, per_sheet
from regatlas.sources.store import ADDRESS_SHEET, HEADERS, Store

ISSUE_COLUMNS = ("workbook_id", "code", "sheet", "row_idx", "header", "severity")


class Check(NamedTuple):
    """A validation rule that reports an issue in column `header` for every row matching `condition`."""

    severity: str
    code: str
    header: str
    condition: str


def _missing_address_sql() -> str:
    # Addresses are monotonic within an array, so checking the first and last elements is sufficient.
    first, last = (
        cells.element_address(numbers.base_address("addr"), n, "stride")
        for n in ("n_start", "n_end")
    )
    return f"if(kind = 'array', {first} IS NULL OR {last} IS NULL, addr IS NULL)"


ROW_ERRORS = (
    Check("error", "bad_width", "WIDTH", "width IS NOT NULL AND width_bits IS NULL"),
    Check("error", "bad_range", "REG", "kind = 'bad_range'"),
    Check(
        "error",
        "unknown_attribute",
        "ATTRIBUTE",
        f"NOT {access.is_known_code('attribute')} AND {YIELDS_FIELDS}",
    ),
)
ROW_WARNINGS = (
    Check(
        "warning",
        "missing_value",
        "ADDR",
        f"{_missing_address_sql()} AND {YIELDS_FIELDS}",
    ),
    Check(
        "warning",
        "missing_value",
        "BIT",
        f"{cells.bit_offset('bits')} IS NULL AND {YIELDS_FIELDS}",
    ),
    Check("warning", "missing_value", "WIDTH", f"width IS NULL AND {YIELDS_FIELDS}"),
    Check(
        "warning",
        "missing_value",
        "DEFAULT",
        f"reset_value IS NULL AND {YIELDS_FIELDS}",
    ),
)
BLOCK_WARNINGS = tuple(
    Check("warning", "missing_value", header, f"{column} IS NULL")
    for header, column in HEADERS["address"].items()
)


@per_sheet
def row_issues(
    sheets: Lane, checks: Sequence[Check] = ROW_ERRORS + ROW_WARNINGS
) -> DataFrame:
    """Return the issues in the forward-filled register rows. Arrays are validated without being expanded."""
    return _apply_checks(describe_rows(sheets), checks)


def find_missing_columns(sheets: DataFrame) -> DataFrame:
    """Return one row per sheet and missing required `header`, along with the sheet's actual `headers`."""
    required_cases = " ".join(
        f"WHEN '{role}' THEN {string_array_literal(headers)}"
        for role, headers in HEADERS.items()
    )
    missing_expr = f"explode(array_except(CASE role {required_cases} END, coalesce(headers, array())))"
    return sheets.selectExpr(
        "workbook_id", "sheet", "headers", f"{missing_expr} AS header"
    ).distinct()


def get_readable_workbooks(store: Store) -> DataFrame:
    return store.workbooks.where("read_error IS NULL").select("workbook_id")


def workbook_issues(store: Store) -> DataFrame:
    """Find structural issues: unreadable files, missing identity, blocks or columns, and blank block cells."""
    address_rows = store.address_rows
    if "sheet" not in address_rows.columns:
        address_rows = with_sql_columns(address_rows, sheet=f"'{ADDRESS_SHEET}'")
    sheet_issues = [
        find_missing_columns(store.sheets).selectExpr(
            *SHEET_KEY, "header", "'missing_column' AS code", "'error' AS severity"
        ),
        # A literal severity lets the optimizer prune this branch when filtering for errors.
        with_sql_columns(
            _apply_checks(address_rows, BLOCK_WARNINGS).distinct(), severity="'warning'"
        ),
    ]
    issues = [
        _find_missing_parts(store),
        lookup_join(union(sheet_issues), get_readable_workbooks(store), "workbook_id"),
    ]
    return union(issues).select(*ISSUE_COLUMNS)


def find_file_name_issues(store: Store) -> DataFrame:
    """Return an error for each workbook whose XML file name would be invalid. Only relevant to exports."""
    unwritable = store.workbooks.where(
        f"{paths.is_valid_file_name(paths.xml_name('path'))} IS NOT TRUE"
    )
    return unwritable.selectExpr(
        "workbook_id", "'unwritable_name' AS code", "'error' AS severity"
    )


def all_issues(store: Store, *extra_issues: DataFrame) -> DataFrame:
    """Return the errors and warnings for the workbooks in `store.workbooks`, plus any `extra_issues`.

    Also emits notes for unmapped blocks and for files locked by an editor, which may have unsaved changes.
    """
    if "locked" in store.workbooks.columns:
        locked = store.workbooks.where("locked")
        extra_issues += (
            locked.selectExpr(
                "workbook_id", "'lock_file' AS code", "'note' AS severity"
            ),
        )
    notes = unmapped_blocks(store).selectExpr(
        "workbook_id",
        "'unmapped_block' AS code",
        "block AS sheet",
        "row_idx",
        "'BLOCK' AS header",
        "'note' AS severity",
    )
    workbook_ids = store.workbooks.select("workbook_id")
    row_level_issues = lookup_join(
        union([row_issues(store.register_sheets), notes]), workbook_ids, "workbook_id"
    )
    return union([workbook_issues(store), row_level_issues, *extra_issues])


def add_validation_status(workbooks: DataFrame, issues: DataFrame) -> DataFrame:
    """Add the `accepted` flag, issue counts and `error_codes` to each workbook."""
    issue_counts = issues.groupBy("workbook_id").agg(
        *aliased_exprs(
            n_errors="count_if(severity = 'error')",
            n_warnings="count_if(severity = 'warning')",
            n_unmapped="count_if(code = 'unmapped_block')",
            codes="sort_array(collect_set(code) FILTER (WHERE severity = 'error'))",
        )
    )
    joined = workbooks.join(issue_counts, "workbook_id", "left").fillna(
        0, ["n_errors", "n_warnings", "n_unmapped"]
    )
    return with_sql_columns(
        joined,
        accepted="n_errors = 0",
        error_codes="nullif(array_join(codes, ','), '')",
    ).drop("codes")


def screen_workbooks(store: Store, *extra_issues: DataFrame) -> DataFrame:
    """Return each workbook with `accepted` and `error_codes` but no issue counts, factoring in any `extra_issues`.

    Only the few sheets that may contain errors are normalized.
    """
    suspect_sheets = find_suspect_sheets(store)
    row_errors = row_issues(
        filter_sheets(store.register_sheets, suspect_sheets), ROW_ERRORS
    )
    errors = union(
        [workbook_issues(store).where("severity = 'error'"), row_errors, *extra_issues]
    )
    return add_validation_status(store.workbooks, errors).select(
        "workbook_id", "path", "modified_at", "accepted", "error_codes"
    )


def find_suspect_sheets(store: Store) -> DataFrame:
    """Find the sheets that may contain any of the `ROW_ERRORS`, without sorting or shuffling rows.

    Forward fill only copies values, so an error requires either an invalid raw cell or a first row with no access code.
    """
    kind = cells.classify_declaration(
        "reg", cells.start_bound("reg"), cells.parse_end_index("reg")
    )
    has_invalid_cell = f"""(width IS NOT NULL AND {numbers.int32("width")} IS NULL)
        OR (attribute IS NOT NULL AND NOT {access.is_known_code("attribute")})
        OR {kind} = 'bad_range'"""
    return store.sheets_where(
        f"any({has_invalid_cell}) OR min_by(attribute IS NULL, row_idx)"
    )


def _find_missing_parts(store: Store) -> DataFrame:
    """Find workbook-level errors, using one aggregation over a union of three tables to avoid two joins."""
    flag_dfs = [
        store.workbooks.selectExpr("workbook_id", "read_error IS NULL AS readable"),
        store.vendor_rows.selectExpr(
            "workbook_id", "row_idx", f"{HAS_IDENTITY} AS identified"
        ),
        store.address_rows.selectExpr("workbook_id", "true AS has_blocks"),
    ]
    agg_exprs = aliased_exprs(
        readable="any(readable)",
        identified="min_by(identified, row_idx)",
        has_blocks="any(has_blocks)",
    )
    error_rules = [
        ("NOT readable", "'unreadable'"),
        ("readable AND identified IS NOT TRUE", "'missing_vendor'"),
        ("readable AND has_blocks IS NOT TRUE", "'missing_blocks'"),
    ]
    workbooks = union(flag_dfs).groupBy("workbook_id").agg(*agg_exprs)
    return workbooks.selectExpr(
        "workbook_id",
        f"explode({collect_matching(error_rules)}) AS code",
        "'error' AS severity",
    )


def _apply_checks(rows: DataFrame, checks: Sequence[Check]) -> DataFrame:
    issues_expr = collect_matching(
        (
            check.condition,
            f"struct('{check.code}' AS code, '{check.header}' AS header, '{check.severity}' AS severity)",
        )
        for check in checks
    )
    return rows.selectExpr(*ROW_KEY, f"inline({issues_expr})")
