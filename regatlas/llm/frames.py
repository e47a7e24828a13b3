"""Column and DataFrame helpers shared by the corpus operators. None of them runs Python on executors."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regatlas.operators.graphs import connected_components, relabel
from regatlas.operators.joins import lookup_join

MAX_BROADCAST_ROWS_KEY = "spark.regatlas.maxBroadcastRows"
MAX_BROADCAST_ROWS = 500_000


def valid_text(column: str) -> Column:
    """Cast a column to a valid UTF-8 string, replacing nulls with empty strings."""
    return F.coalesce(F.make_valid_utf8(F.col(column).cast("string")), F.lit(""))


def fingerprint(value: Column) -> Column:
    """Return a 16-byte hash of a value of any size."""
    return F.unhex(
        F.format_string(
            "%016x%016x", F.xxhash64(F.lit(1), value), F.xxhash64(F.lit(2), value)
        )
    )


def hash_uniform(*cols: Column | str) -> Column:
    """Hash the columns to a deterministic, uniformly distributed value in the open interval (0, 1)."""
    return (F.shiftrightunsigned(F.xxhash64(*cols), 12) + 0.5) / float(2**52)


def numeric_array_literal(values: Iterable[float], kind: str = "double") -> Column:
    """Build a constant array of one or more numbers, encoded as a string so it is one literal at any length."""
    return F.split(F.lit(",".join(map(str, values))), ",").cast(f"array<{kind}>")


def unique_column_name(df: DataFrame, stem: str) -> str:
    """Return a temporary column name that does not collide with any column in `df`."""
    existing_names = {name.lower() for name in df.columns}
    while stem in existing_names:
        stem += "_"
    return stem


def expand_struct(df: DataFrame, struct_col: Column) -> DataFrame:
    """Evaluate a struct once per row, and add or replace a top-level column for each of its fields."""
    temp_col = unique_column_name(df, "result")
    df = df.withColumn(temp_col, struct_col)
    return df.withColumns(
        {field: F.col(temp_col)[field] for field in df.schema[temp_col].dataType.names}
    ).drop(temp_col)


def deterministic_sample(df: DataFrame, size: int) -> DataFrame:
    """Sample up to `size` distinct rows by content hash, so the result does not depend on partitioning."""
    row_hash = hash_uniform(*df.columns)
    fraction = 2 * size / max(df.count(), 1)
    return df.where(row_hash < fraction).distinct().orderBy(row_hash).limit(size)


def broadcast_if_small(df: DataFrame, row_count: int) -> DataFrame:
    """Broadcast `df` if `row_count` is within the limit, to avoid shuffling the corpus. Assumes small rows."""
    limit = int(
        df.sparkSession.conf.get(MAX_BROADCAST_ROWS_KEY, str(MAX_BROADCAST_ROWS))
    )
    return F.broadcast(df) if row_count <= limit else df


def label_duplicate_clusters(df: DataFrame, links: DataFrame) -> DataFrame:
    """Cluster `(id, node)` rows by the `(src, dst)` edges in `links`, adding each cluster's `class_size` and `leader`.

    `leader` is a struct with the `id` and `node` of the row that has the lowest id in the cluster, nulls last.
    """
    labelled = relabel(
        df.withColumn("label", F.col("node")), connected_components(links), "label"
    )
    clusters = labelled.groupBy("label").agg(
        F.min(F.struct(F.isnull("id"), "id", "node")).alias("leader"),
        F.count("*").alias("class_size"),
    )
    return lookup_join(labelled, clusters, "label").drop("label")
