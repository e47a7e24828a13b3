"""Track changes between workbook versions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from regatlas.functions.columns import with_sql_columns, aliased_exprs, collect_matching
from regatlas.functions.hashing import row_hash
from regatlas.functions.paths import micros_between
from regatlas.operators.blocks import get_complete_identities
from regatlas.operators.joins import lookup_join
from regatlas.operators.lanes import (
    Lane,
    split_by_skew,
    latest,
    running,
    repartition_by_keys,
    total,
)
from regatlas.operators.normalize import normalize_registers
from regatlas.operators.registers import FIELD_NAMES, registers
from regatlas.operators.sheets import (
    CELL_COLUMNS,
    REGISTER_KEY,
    SHEET_KEY,
    prefilter_sheets,
)
from regatlas.operators.validation import screen_workbooks
from regatlas.sources.store import SAVE_ORDER, Store
from regatlas.storage.scratch import materialize

DIFF_COLUMNS = ("addr", "bit_offset", "width", "attribute", "reset_value")
REGISTER_STATE_COLUMNS = ("addr", "reg_width", "field_names")


def pair_consecutive_versions(store: Store) -> DataFrame:
    """Pair each accepted version with the previous accepted version of its path (`previous_id`), skipping the first."""
    versions = running(
        _get_accepted_versions(store),
        ["path"],
        SAVE_ORDER,
        previous_id=latest("workbook_id").before(),
    )
    return versions.where("previous_id IS NOT NULL").select(
        "workbook_id", "previous_id", "path"
    )


def revision_diff(store: Store, pairs: DataFrame | None = None) -> DataFrame:
    """Return the fields added, removed or changed between `previous_id` and `workbook_id` for each version pair.

    `pairs` defaults to the result of `pair_consecutive_versions`. A rename is reported as a removal and an addition.
    Most sheets are unchanged between versions, so only the changed ones are normalized and compared.
    """
    pairs = pair_consecutive_versions(store) if pairs is None else pairs
    changed_sheets = materialize(_find_changed_sheets(store.register_rows, pairs))
    lanes = prefilter_sheets(store.register_sheets, changed_sheets)
    fields = lanes.each(
        lambda sheets: sheets.join(_deduplicate_fields(sheets), changed_sheets)
    )
    keys = ("sheet", "reg", "field")
    compared = _align_old_and_new(
        repartition_by_keys(fields, ("later_id", "previous_id", *keys), lanes.tasks),
        keys,
        DIFF_COLUMNS,
    )
    changed_cols = collect_matching(
        (f"NOT old.{column} <=> new.{column}", f"'{column}'") for column in DIFF_COLUMNS
    )
    changes = compared.selectExpr(
        *("workbook_id", "sheet", "reg", "field", "previous_id"),
        "CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed' ELSE 'changed' END AS change_kind",
        f"CASE WHEN old IS NOT NULL AND new IS NOT NULL THEN array_join({changed_cols}, ',') END AS changed_columns",
        "old.addr AS old_addr",
        "new.addr AS new_addr",
    )
    return changes.where("NOT changed_columns <=> ''")


def breaking_changes(store: Store) -> DataFrame:
    """Classify each new accepted version by backward compatibility, flagging breaking changes without a version bump."""
    pairs = pair_consecutive_versions(store)
    count_exprs = {
        f"n_{kind}": f"count_if(change_kind = '{kind}')"
        for kind in ("added", "removed", "changed")
    }
    field_counts = (
        revision_diff(store, pairs)
        .groupBy("workbook_id")
        .agg(*aliased_exprs(**count_exprs))
    )
    blocks = lookup_join(
        store.address_rows.where("block IS NOT NULL"),
        _explode_version_pairs(pairs),
        "workbook_id",
    )
    blocks = _align_old_and_new(blocks, ("block",), ("block_offset",))
    moved_count = "count_if(old IS NOT NULL AND (new IS NULL OR NOT old.block_offset <=> new.block_offset))"
    identities = get_complete_identities(store.vendor_rows)

    count_cols = [*count_exprs, "n_moved_blocks"]
    compared = (
        pairs.join(field_counts, "workbook_id", "left")
        .join(
            blocks.groupBy("workbook_id").agg(
                *aliased_exprs(n_moved_blocks=moved_count)
            ),
            "workbook_id",
            "left",
        )
        .join(
            identities.selectExpr("workbook_id", "version AS new_version"),
            "workbook_id",
        )
        .join(
            identities.selectExpr(
                "workbook_id AS previous_id", "version AS old_version"
            ),
            "previous_id",
        )
        .fillna(0, count_cols)
    )
    is_breaking = "n_removed + n_changed + n_moved_blocks > 0"
    return compared.selectExpr(
        *(
            "workbook_id",
            "previous_id",
            "path",
            "old_version",
            "new_version",
            *count_cols,
        ),
        f"CASE WHEN {is_breaking} THEN 'breaking' WHEN n_added > 0 THEN 'extended' ELSE 'same' END AS verdict",
        f"{is_breaking} AND old_version = new_version AS unannounced",
    )


def build_register_history(store: Store) -> DataFrame:
    """Build an SCD Type 2 history of each register's address, size and fields over the accepted versions of its path."""
    states = registers(store.register_sheets, field_names=FIELD_NAMES)
    state_key = ["path", "sheet", "reg", *REGISTER_STATE_COLUMNS]

    def build_validity_periods(paths: Lane) -> DataFrame:
        versions = paths.running(
            paths.rows, ["path"], SAVE_ORDER, version_no=total("1")
        )
        next_versions = versions.selectExpr(
            "path", "version_no - 1 AS version_no", "modified_at AS replaced_at"
        )
        snapshots = lookup_join(
            states,
            materialize(
                lookup_join(versions, next_versions, ["path", "version_no"], "left")
            ),
            "workbook_id",
        )
        # Gaps and islands: version_no minus the running count is constant across consecutive versions in one state.
        snapshots = paths.running(snapshots, state_key, ["version_no"], seen=total("1"))
        return snapshots.groupBy(
            *state_key, *aliased_exprs(run="version_no - seen")
        ).agg(
            *aliased_exprs(
                workbook_id="min_by(workbook_id, version_no)",
                valid_from="min(modified_at)",
                valid_to="max_by(replaced_at, version_no)",
                n_versions="count(*)",
            )
        )

    history = split_by_skew(_get_accepted_versions(store), ["path"]).each(
        build_validity_periods
    )
    return history.select(
        "workbook_id",
        "sheet",
        "reg",
        "path",
        *REGISTER_STATE_COLUMNS,
        "valid_from",
        "valid_to",
        "n_versions",
    )


def compute_time_to_repair(store: Store) -> DataFrame:
    """Return the start time, error codes and time to repair for each streak of rejected versions of a path."""
    validated = materialize(screen_workbooks(store))
    # A streak of rejected versions and the version that fixes it all share the same previous accepted version.
    versions = running(
        validated,
        ["path"],
        SAVE_ORDER,
        last_good=latest("if(accepted, workbook_id, NULL)").before(),
    )
    streaks = versions.groupBy("path", "last_good").agg(
        *aliased_exprs(
            broken="min(struct(modified_at, workbook_id, error_codes))",
            repair="max(struct(modified_at, workbook_id)) FILTER (WHERE accepted)",
            n_rejected="count_if(NOT accepted)",
        )
    )
    return streaks.where("n_rejected > 0").selectExpr(
        "broken.workbook_id",
        "path",
        "broken.modified_at AS broken_at",
        "broken.error_codes",
        "n_rejected",
        "repair.workbook_id AS repaired_by",
        f"{micros_between('broken.modified_at', 'repair.modified_at')} DIV 1000000 AS repair_seconds",
    )


def _get_accepted_versions(store: Store) -> DataFrame:
    return materialize(
        screen_workbooks(store).where("accepted").select("path", *SAVE_ORDER)
    )


def _explode_version_pairs(pairs: DataFrame, *extra_cols: str) -> DataFrame:
    """Explode each pair into one row per version's `workbook_id`. `later_id` and `previous_id` identify the pair."""
    explode_expr = "explode(array(workbook_id, previous_id)) AS workbook_id"
    return pairs.selectExpr(
        "workbook_id AS later_id", "previous_id", *extra_cols, explode_expr
    )


def _find_changed_sheets(register_rows: DataFrame, pairs: DataFrame) -> DataFrame:
    """Return both sides of each sheet whose stored rows differ within a pair, using order-independent checksums."""
    # Use sums rather than XOR, where duplicate rows would cancel out.
    checksum = "array(try_sum(shiftright(hash, 32)), try_sum(hash & 4294967295))"
    hashed = with_sql_columns(register_rows, hash=row_hash("row_idx", *CELL_COLUMNS))
    sheets = lookup_join(
        hashed.groupBy(*SHEET_KEY).agg(*aliased_exprs(checksum=checksum)),
        _explode_version_pairs(pairs),
        "workbook_id",
    )
    is_unchanged = (
        "count(checksum[0]) + count(checksum[1]) = 4 AND min(checksum) = max(checksum)"
    )
    compared = sheets.groupBy("later_id", "previous_id", "sheet").agg(
        *aliased_exprs(same=is_unchanged)
    )
    return _explode_version_pairs(
        compared.where("NOT same").withColumnRenamed("later_id", "workbook_id"), "sheet"
    )


def _deduplicate_fields(sheets: Lane) -> DataFrame:
    """Keep the first row per register and field name, so that a heavily repeated name can't skew downstream tasks."""
    fields = with_sql_columns(normalize_registers(sheets), attribute="upper(attribute)")
    first_rows = fields.groupBy(*REGISTER_KEY, "field").agg(
        *aliased_exprs(first=f"min(struct(row_idx, {', '.join(DIFF_COLUMNS)}))")
    )
    return first_rows.select(*REGISTER_KEY, "field", "first.*")


def _align_old_and_new(
    df: DataFrame, keys: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """For each version pair and key, return the first row's values from each version as `old` and `new` structs."""
    first_row_template = f"min(struct(row_idx, {', '.join(value_cols)})) FILTER (WHERE workbook_id = {{}})"
    agg_exprs = aliased_exprs(
        old=first_row_template.format("previous_id"),
        new=first_row_template.format("later_id"),
    )
    return (
        df.groupBy("later_id", "previous_id", *keys)
        .agg(*agg_exprs)
        .withColumnRenamed("later_id", "workbook_id")
    )
