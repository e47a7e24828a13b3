"""Streaming checks and aggregations over workbook rows that may be late, out of order or duplicated."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from regatlas.functions import access, cells, numbers
from regatlas.functions.columns import with_sql_columns, aliased_exprs, collect_matching
from regatlas.operators.joins import build_id_filter, lookup_join, union
from regatlas.operators.lanes import Lane
from regatlas.operators.normalize import YIELDS_FIELDS, describe_rows, expand_rows
from regatlas.operators.registers import aggregate_registers
from regatlas.operators.sheets import CELL_COLUMNS, ROW_KEY, SHEET_KEY, per_sheet
from regatlas.sources.store import ROW_SCHEMA, with_roles
from regatlas.storage.scratch import materialize
from regatlas.storage.tables import KeyedTable, LogTable
from regatlas.streaming.runner import HISTORY_BUCKETS, start, start_foreach_batch


def detect_cell_alerts(register_rows: DataFrame) -> DataFrame:
    """Return deduplicated alerts for invalid width and access cells.

    Rows are validated without forward filling, so no row has to wait for another to arrive.
    """
    is_invalid_width = f"width IS NOT NULL AND {numbers.int32('width')} IS NULL"
    is_reserved = f"coalesce({cells.is_reserved('field')}, false)"
    is_unknown_attribute = f"attribute IS NOT NULL AND NOT {access.is_known_code('attribute')} AND NOT {is_reserved}"
    alerts = collect_matching(
        [
            (is_invalid_width, "struct('bad_width' AS code, width AS cell_text)"),
            (
                is_unknown_attribute,
                "struct('unknown_attribute' AS code, attribute AS cell_text)",
            ),
        ]
    )
    return register_rows.selectExpr(*ROW_KEY, f"inline({alerts})").dropDuplicates(
        [*ROW_KEY, "code"]
    )


def start_cell_alerts(
    register_rows: DataFrame, output: str, interval: str | None = None
) -> StreamingQuery:
    """Append the results of `detect_cell_alerts` to a table. The state holds only invalid cells, not every row."""
    writer = (
        detect_cell_alerts(register_rows)
        .writeStream.format("parquet")
        .option("path", f"{output}/alerts")
    )
    return start(register_rows.sparkSession, writer, output, interval)


def read_stored_alerts(spark: SparkSession, output: str) -> DataFrame:
    return spark.read.schema(f"{ROW_SCHEMA}, code STRING, cell_text STRING").parquet(
        f"{output}/alerts"
    )


@per_sheet
def register_totals(sheets: Lane) -> DataFrame:
    """Count the rows, registers, fields and bits per sheet, including sheets that yield no registers."""
    # Group rows that yield no fields under a null register, so that all counts are computed in a single pass.
    rows = with_sql_columns(
        describe_rows(sheets),
        reg=f"if({YIELDS_FIELDS}, reg, NULL)",
        kind=f"if({YIELDS_FIELDS}, kind, NULL)",
    )
    registers = aggregate_registers(
        expand_rows(rows),
        n_rows="count_if(n IS NULL OR n = n_start)",
        end="max(row_idx)",
    )
    return registers.groupBy(*SHEET_KEY).agg(
        *aliased_exprs(
            n_rows="sum(n_rows)",
            last_row="max(end)",
            n_registers="count(reg)",
            n_fields="sum(if(reg IS NULL, 0, n_fields))",
            total_bits="sum(if(reg IS NULL, 0, reg_width))",
        )
    )


def start_register_totals(
    register_rows: DataFrame, output: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain a table of `register_totals`, recomputing only the sheets affected by each batch.

    A late row can change every row below it, so all rows are retained. They are stored in a table rather than
    the state store, where even the largest sheet would be a single value. Each batch reads only its own buckets.
    """

    def upsert_totals(batch_df: DataFrame) -> None:
        spark = batch_df.sparkSession
        received_table = get_received_rows_table(spark, output)
        received_table.append(batch_df)
        affected_sheets = materialize(batch_df.select(*SHEET_KEY).distinct())
        affected_rows = lookup_join(
            build_id_filter(affected_sheets, "workbook_id")(
                received_table.read(near=affected_sheets)
            ),
            affected_sheets,
            SHEET_KEY,
            "left_semi",
        )
        get_totals_table(spark, output).upsert(
            register_totals(materialize(affected_rows))
        )

    return start_foreach_batch(
        register_rows.select(*ROW_KEY, *CELL_COLUMNS), upsert_totals, output, interval
    )


def get_received_rows_table(spark: SparkSession, output: str) -> LogTable:
    schema = ", ".join([ROW_SCHEMA, *(f"{column} STRING" for column in CELL_COLUMNS)])
    return LogTable(spark, f"{output}/rows", schema, SHEET_KEY, HISTORY_BUCKETS)


def get_totals_table(spark: SparkSession, output: str) -> KeyedTable:
    metrics_schema = "n_rows BIGINT, last_row BIGINT, n_registers BIGINT, n_fields BIGINT, total_bits BIGINT"
    return KeyedTable(
        spark,
        f"{output}/totals",
        SHEET_KEY,
        f"workbook_id BIGINT, sheet STRING, {metrics_schema}",
    )


def match_blocks_to_sheets(address_rows: DataFrame, sheets: DataFrame) -> DataFrame:
    """Return the block count, whether a register sheet exists, and any open `warning` per workbook and name.

    A stream-stream outer join could never retract a warning. Aggregating both sides by the same
    key can: a late-arriving match updates the row and resets its warning to null.
    """
    block_names = address_rows.selectExpr(
        "workbook_id", "block AS name", "row_idx", "false AS is_sheet"
    )
    sheet_names = with_roles(sheets).selectExpr(
        "workbook_id", "sheet AS name", "role = 'register' AS is_sheet"
    )
    all_names = union(
        [block_names.dropDuplicates(["workbook_id", "row_idx"]), sheet_names]
    )
    mapping_df = all_names.groupBy("workbook_id", "name").agg(
        *aliased_exprs(n_blocks="count(row_idx)", has_sheet="any(is_sheet)")
    )
    warning_expr = """CASE
        WHEN n_blocks > 0 AND NOT has_sheet THEN 'unmapped_block'
        WHEN n_blocks = 0 AND has_sheet THEN 'orphan_sheet'
    END"""
    return mapping_df.selectExpr("*", f"{warning_expr} AS warning")


def start_block_mapping(
    address_rows: DataFrame, sheets: DataFrame, output: str, interval: str | None = None
) -> StreamingQuery:
    """Upsert the results of `match_blocks_to_sheets` over two streams into a table."""
    table = get_mapping_table(sheets.sparkSession, output)
    return start_foreach_batch(
        match_blocks_to_sheets(address_rows, sheets), table.upsert, output, interval
    )


def get_mapping_table(spark: SparkSession, output: str) -> KeyedTable:
    """Return the block-to-sheet mapping table. Rows with a non-null `warning` are the open warnings."""
    schema = "workbook_id BIGINT, name STRING, n_blocks BIGINT, has_sheet BOOLEAN, warning STRING"
    return KeyedTable(spark, f"{output}/mapping", ["workbook_id", "name"], schema)


def aggregate_mapping_counts(mapping_df: DataFrame) -> DataFrame:
    """Count mapped blocks, unmapped blocks and orphan sheets per workbook."""
    agg_exprs = aliased_exprs(
        n_mapped="sum(if(has_sheet, n_blocks, 0))",
        n_unmapped="sum(if(warning <=> 'unmapped_block', n_blocks, 0))",
        n_orphans="count_if(warning = 'orphan_sheet')",
    )
    return mapping_df.groupBy("workbook_id").agg(*agg_exprs)
