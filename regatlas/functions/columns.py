"""Helpers for building named columns from SQL expressions."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def aliased_exprs(**expressions: str) -> list[Column]:
    """Return one aliased column for each `name=sql` pair, for use in `select` and `agg`."""
    return [F.expr(f"{sql} AS `{name}`") for name, sql in expressions.items()]


def with_sql_columns(df: DataFrame, **expressions: str) -> DataFrame:
    """Add or replace one column for each `name=sql` pair."""
    return df.withColumns({name: F.expr(sql) for name, sql in expressions.items()})


def collect_matching(cases: Iterable[tuple[str, str]]) -> str:
    """Build a SQL array containing the value of each `(condition, value)` pair whose condition is true."""
    return f"concat({', '.join(f'if({condition}, array({value}), array())' for condition, value in cases)})"


def string_array_literal(values: Iterable[str]) -> str:
    """Build a SQL array literal of strings. The values are not escaped."""
    return "array({})".format(", ".join(f"'{value}'" for value in values))
