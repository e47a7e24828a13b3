"""Streaming metrics on workbook saves and arrival delays."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from regatlas.functions import paths
from regatlas.functions.columns import with_sql_columns, aliased_exprs
from regatlas.operators.joins import lookup_join
from regatlas.operators.lanes import Lane, split_by_skew, greatest
from regatlas.storage.scratch import materialize
from regatlas.storage.tables import KeyedTable
from regatlas.streaming.runner import HISTORY_BUCKETS, start_foreach_batch

_MICROS_PER_SECOND = 1_000_000
LATE_AFTER_MICROS = 24 * 3600 * _MICROS_PER_SECOND
SESSION_GAP_MICROS = 30 * 60 * _MICROS_PER_SECOND

_SESSION_SCHEMA = "path STRING, first_saved_at TIMESTAMP, last_saved_at TIMESTAMP, n_saves BIGINT, last_workbook_id BIGINT"


def aggregate_intake_counts(workbooks: DataFrame) -> DataFrame:
    """Count saves, unreadable files and late arrivals per team and UTC save date."""
    saves = with_sql_columns(
        workbooks,
        team=paths.extract_team("path"),
        save_day=paths.utc_date("modified_at"),
        delay=f"greatest({paths.micros_between('modified_at', 'arrived_at')}, 0)",
    )
    agg_exprs = aliased_exprs(
        n_workbooks="count(*)",
        n_unreadable="count(read_error)",
        n_late=f"count_if(delay > {LATE_AFTER_MICROS})",
        max_delay_seconds=f"max(delay) DIV {_MICROS_PER_SECOND}",
    )
    return saves.groupBy("team", "save_day").agg(*agg_exprs)


def start_intake_counts(
    workbooks: DataFrame, output: str, interval: str | None = None
) -> StreamingQuery:
    """Upsert the results of `aggregate_intake_counts` into a table. The state holds one row per team and day."""
    table = get_intake_table(workbooks.sparkSession, output)
    return start_foreach_batch(
        aggregate_intake_counts(workbooks), table.upsert, output, interval
    )


def get_intake_table(spark: SparkSession, output: str) -> KeyedTable:
    metrics_schema = "n_workbooks BIGINT, n_unreadable BIGINT, n_late BIGINT, max_delay_seconds BIGINT"
    return KeyedTable(
        spark,
        f"{output}/intake",
        ["team", "save_day"],
        f"team STRING, save_day DATE, {metrics_schema}",
    )


def aggregate_save_bursts(workbooks: DataFrame) -> DataFrame:
    """Aggregate saves per path and tumbling window (`slot`).

    Each window is one session gap long, so its saves always belong to the same session.
    """
    windowed_df = with_sql_columns(
        workbooks,
        slot=f"floor(unix_seconds(modified_at) / {SESSION_GAP_MICROS // _MICROS_PER_SECOND})",
    )
    return windowed_df.groupBy("path", "slot").agg(
        *aliased_exprs(
            first_saved_at="min(modified_at)",
            last_saved_at="max(modified_at)",
            n_saves="count(*)",
            last_workbook_id="max_by(workbook_id, struct(modified_at, workbook_id))",
        )
    )


def sessionize_bursts(bursts: DataFrame) -> DataFrame:
    """Merge each path's bursts into sessions. A gap of exactly `SESSION_GAP_MICROS` doesn't end a session."""

    def assign_session_ids(lane: Lane) -> DataFrame:
        df = lane.running(
            lane.rows, ["path"], ["slot"], previous=greatest("last_saved_at").before()
        )
        is_same_session = f"{paths.micros_between('previous', 'first_saved_at')} <= {SESSION_GAP_MICROS}"
        return lane.running(
            df,
            ["path"],
            ["slot"],
            session=greatest(f"if({is_same_session}, NULL, slot)"),
        )

    agg_exprs = aliased_exprs(
        first_saved_at="min(first_saved_at)",
        last_saved_at="max(last_saved_at)",
        n_saves="sum(n_saves)",
        last_workbook_id="max_by(last_workbook_id, slot)",
    )
    return (
        split_by_skew(bursts, ["path"])
        .each(assign_session_ids)
        .groupBy("path", "session")
        .agg(*agg_exprs)
        .drop("session")
    )


def start_save_sessions(
    workbooks: DataFrame, output: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain a table of save sessions per path, including when a late save merges two sessions.

    Without a watermark, Spark's session windows rewrite all sessions in every batch. Instead, the
    stream aggregates bursts, and sessions are recomputed only for paths with an updated burst.
    """

    def upsert_sessions(updated_bursts: DataFrame) -> None:
        spark = updated_bursts.sparkSession
        updated_bursts = materialize(updated_bursts)
        bursts_table = KeyedTable(
            spark,
            f"{output}/bursts",
            ["path", "slot"],
            f"slot BIGINT, {_SESSION_SCHEMA}",
            HISTORY_BUCKETS,
        )
        bursts_table.upsert(updated_bursts)
        affected_bursts = lookup_join(
            bursts_table.read(near=updated_bursts),
            updated_bursts.select("path").distinct(),
            "path",
            "left_semi",
        )
        get_sessions_table(spark, output).upsert(
            sessionize_bursts(materialize(affected_bursts))
        )

    return start_foreach_batch(
        aggregate_save_bursts(workbooks), upsert_sessions, output, interval
    )


def get_sessions_table(spark: SparkSession, output: str) -> KeyedTable:
    return KeyedTable(spark, f"{output}/sessions", ["path"], _SESSION_SCHEMA)
