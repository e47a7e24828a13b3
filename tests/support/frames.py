"""Helpers for comparing DataFrames and inspecting their query plans."""

from collections import Counter
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from regatlas.plans.statements import build_query_sql
from regatlas.sources.store import SCHEMAS


def collect_rows(df: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    table = df.toArrow() if isinstance(df, DataFrame) else df
    return list(
        zip(*(table[name].to_pylist() for name in columns or table.column_names))
    )


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: DataFrame | Iterable[tuple]
) -> None:
    """Assert that both inputs contain the same rows, including duplicate counts, ignoring order."""
    actual, expected = (
        Counter(collect_rows(rows) if isinstance(rows, DataFrame) else rows)
        for rows in (actual, expected)
    )
    extra = list(actual - expected)
    missing = list(expected - actual)
    assert (
        not extra and not missing
    ), f"{len(extra)} extra: {extra[:3]}; {len(missing)} missing: {missing[:3]}"


def run_duckdb_query(folder: str, query_name: str) -> pa.Table:
    """Run the named query in DuckDB against the store in `folder` and return the result."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table in SCHEMAS:
            connection.execute(
                f"CREATE TABLE {table} AS SELECT * FROM '{folder}/{table}.parquet'"
            )
        return pa.table(connection.sql(build_query_sql(query_name)))


def get_physical_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def shuffled_rows(df: DataFrame) -> int:
    """Execute the DataFrame and return the total number of shuffle records written."""

    def count_records_written(node) -> int:
        if node.nodeName().endswith("QueryStage"):
            return count_records_written(node.plan())
        node_records = (
            node.metrics().apply("shuffleRecordsWritten").value()
            if node.nodeName() == "Exchange"
            else 0
        )
        return node_records + sum(
            count_records_written(node.children().apply(i))
            for i in range(node.children().size())
        )

    df.collect()
    return count_records_written(df._jdf.queryExecution().executedPlan().executedPlan())


@contextmanager
def setting(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
