"""Detect name collisions and invalid identifiers."""

from pyspark.sql import DataFrame

from regatlas.functions.columns import with_sql_columns, aliased_exprs, collect_matching
from regatlas.functions.hashing import set_fingerprint
from regatlas.operators.blocks import (
    IDENTITY_COLUMNS,
    get_address_blocks,
    get_complete_identities,
)
from regatlas.operators.joins import build_id_filter, lookup_join, union
from regatlas.operators.lanes import Lane
from regatlas.operators.normalize import normalize_registers
from regatlas.operators.sheets import REGISTER_KEY, per_sheet
from regatlas.operators.versions import get_latest_versions
from regatlas.sources.store import SAVE_ORDER, Store
from regatlas.storage.scratch import materialize

_CONTENT_COLUMNS = (
    "sheet",
    "reg",
    "addr",
    "field",
    "bit_offset",
    "width",
    "attribute",
    "reset_value",
)


def name_clashes(store: Store) -> DataFrame:
    """Find block, register and field names repeated within a scope, which the conversion duplicates or merges."""
    blocks = (
        get_address_blocks(store.address_rows)
        .where("block IS NOT NULL")
        .groupBy("workbook_id", "block")
    )
    blocks = blocks.agg(
        *aliased_exprs(kind="'block'", n_uses="count(*)", first_row="min(block_row)")
    )
    name_counts = union(
        [
            blocks,
            _count_name_occurrences(store.register_sheets).withColumnRenamed(
                "sheet", "block"
            ),
        ]
    )
    return name_counts.where("n_uses > 1").select(
        "workbook_id", "kind", "block", "reg", "field", "n_uses", "first_row"
    )


def invalid_names(store: Store) -> DataFrame:
    """Find exported names that aren't valid identifiers, each with a sanitized name and its workbook count."""

    def select_invalid(df: DataFrame, **columns_by_kind: str) -> DataFrame:
        cases = (
            (
                rf"NOT {column} RLIKE r'^[A-Za-z_][A-Za-z0-9_]*\z'",
                f"struct('{kind}' AS kind, {column} AS name)",
            )
            for kind, column in columns_by_kind.items()
        )
        return df.selectExpr("workbook_id", f"inline({collect_matching(cases)})")

    fields = normalize_registers(store.register_sheets)
    invalid_names = union(
        [
            select_invalid(store.address_rows, block="block"),
            select_invalid(fields, register="reg", field="field"),
        ]
    )
    safe_name = r"regexp_replace(regexp_replace(name, '[^A-Za-z0-9_]', '_'), r'^(?=[0-9]|\z)', '_')"
    return invalid_names.groupBy("kind", "name").agg(
        *aliased_exprs(
            safe_name=safe_name,
            n_workbooks="count(DISTINCT workbook_id)",
            first_workbook_id="min(workbook_id)",
        )
    )


def find_identity_conflicts(store: Store) -> DataFrame:
    """Find identities shared by the latest versions of multiple paths, and flag those whose registers differ."""
    latest = get_latest_versions(store.workbooks.select("path", *SAVE_ORDER), "path")
    identities = latest.join(get_complete_identities(store.vendor_rows), "workbook_id")
    duplicates = (
        identities.groupBy(*IDENTITY_COLUMNS)
        .agg(*aliased_exprs(n_paths="count(*)"))
        .where("n_paths > 1")
    )
    candidates = materialize(
        lookup_join(identities, duplicates, IDENTITY_COLUMNS, "left_semi")
    )

    fields = _get_distinct_fields(
        build_id_filter(candidates, "workbook_id")(store.register_rows)
    )
    fingerprints = fields.groupBy("workbook_id").agg(
        *aliased_exprs(content=set_fingerprint(*_CONTENT_COLUMNS))
    )
    # Wrap in a struct so that count(DISTINCT) includes the null fingerprint of a workbook without fields.
    agg_exprs = aliased_exprs(
        n_paths="count(*)",
        first_path="min(path)",
        n_contents="count(DISTINCT struct(content))",
    )
    conflicts = (
        candidates.join(fingerprints, "workbook_id", "left")
        .groupBy(*IDENTITY_COLUMNS)
        .agg(*agg_exprs)
    )
    return with_sql_columns(conflicts, conflicting="n_contents > 1")


@per_sheet
def _count_name_occurrences(sheets: Lane) -> DataFrame:
    """Count the distinct addresses per register name and the rows per duplicate field name in a single pass."""
    unpivot_expr = (
        "stack(2, 'register', NULL, addr, 'field', field, NULL) AS (kind, field, addr)"
    )
    occurrences = normalize_registers(sheets).selectExpr(
        *REGISTER_KEY, "row_idx", unpivot_expr
    )
    row_counts = occurrences.groupBy(*REGISTER_KEY, "kind", "field", "addr").agg(
        *aliased_exprs(n_rows="count(*)", first_row="min(row_idx)")
    )
    agg_exprs = aliased_exprs(
        n_uses="if(kind = 'register', count(addr), sum(n_rows))",
        first_row="min(first_row)",
    )
    return (
        row_counts.where("kind = 'register' OR n_rows > 1")
        .groupBy(*REGISTER_KEY, "kind", "field")
        .agg(*agg_exprs)
    )


@per_sheet
def _get_distinct_fields(sheets: Lane) -> DataFrame:
    return (
        with_sql_columns(normalize_registers(sheets), attribute="upper(attribute)")
        .select("workbook_id", *_CONTENT_COLUMNS)
        .distinct()
    )
