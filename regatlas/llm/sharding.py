"""Assign rows to shards using weighted rendezvous hashing over a hierarchy of regions, racks and shards.

At each level, every child of the current node draws an exponential variate from a hash of the row key and its own
name, with its weight as the rate, and the smallest draw is selected (Schindelhauer and Schomaker, 2005; Weil,
Brandt, Miller and Maltzahn, 2006). Draws are independent of siblings, so changing a weight only moves rows into
or out of that subtree, and adding a region only moves rows into that region. No Python runs on executors.
"""

import zlib
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from regatlas.llm.frames import (
    MAX_BROADCAST_ROWS,
    numeric_array_literal,
    hash_uniform,
    unique_column_name,
)
from regatlas.operators.joins import lookup_join
from regatlas.session import get_default_task_count

RANGES_PER_TASK = 16


@dataclass(frozen=True)
class Shard:
    """A leaf in the shard topology. The weight of a rack or region is the sum of its shard weights."""

    number: int
    region: str
    rack: str
    weight: float = 1.0

    @property
    def path(self) -> tuple[str, str, int]:
        return self.region, self.rack, self.number


def build_uniform_topology(
    n_shards: int, shards_per_rack: int = 5, racks_per_region: int = 2
) -> list[Shard]:
    """Build equally weighted shards numbered from 0, filling racks and regions in order."""
    racks = (number // shards_per_rack for number in range(n_shards))
    return [
        Shard(number, f"region-{rack // racks_per_region}", f"rack-{rack}")
        for number, rack in enumerate(racks)
    ]


def shard_for_key(key: Column | str, topology: Sequence[Shard]) -> Column:
    """Return the shard number for a key. Equal keys map to the same shard, as do all null keys."""
    leaves = sorted(
        (shard for shard in topology if shard.weight > 0), key=lambda shard: shard.path
    )
    if not leaves or len({shard.number for shard in topology}) < len(topology):
        raise ValueError(
            "a tree needs shards with distinct numbers, at least one of positive weight"
        )

    node_index, parent_paths = F.lit(0), [()]
    for depth in (1, 2, 3):
        weights = {}
        for shard in leaves:
            weights[shard.path[:depth]] = (
                weights.get(shard.path[:depth], 0) + shard.weight
            )
        node_index = _select_weighted_child(key, node_index, parent_paths, weights)
        parent_paths = list(weights)
    return numeric_array_literal((shard.number for shard in leaves), "int")[node_index]


def assign_shards(
    df: DataFrame,
    topology: Sequence[Shard],
    key: str = "doc_id",
    tell_apart: Sequence[str] = (),
) -> DataFrame:
    """Add `shard` and `slot` columns. Slots are contiguous from 0, ordered by a hash of `key` and `tell_apart`.

    To avoid processing a whole shard in one task, shards are split into hash ranges that are counted first and then
    numbered independently. If many rows may share a key, including null, pass tiebreaker columns in `tell_apart`,
    which also reduces skew. Rows that match on all of these columns get consecutive slots in arbitrary order.

    Existing `shard` and `slot` columns are overwritten, and all other columns pass through. Empty input returns an
    empty DataFrame.
    """
    row_hash = hash_uniform(key, *tell_apart)
    n_ranges = max(
        min(
            RANGES_PER_TASK * get_default_task_count(df.sparkSession),
            MAX_BROADCAST_ROWS,
        )
        // len(topology),
        1,
    )
    range_col = unique_column_name(df, "part")
    offset_col = unique_column_name(df, "before")
    sharded = df.withColumns(
        {"shard": shard_for_key(key, topology), range_col: F.floor(row_hash * n_ranges)}
    )

    range_counts = sharded.groupBy("shard", range_col).count()
    preceding_count = F.sum("count").over(
        Window.partitionBy("shard").orderBy(range_col)
    ) - F.col("count")
    range_offsets = F.broadcast(
        range_counts.select("shard", range_col, preceding_count.alias(offset_col))
    )
    index_in_range = (
        F.row_number().over(
            Window.partitionBy("shard", range_col).orderBy(row_hash, key, *tell_apart)
        )
        - 1
    )
    with_offsets = lookup_join(sharded, range_offsets, ["shard", range_col], "left")
    return with_offsets.withColumn("slot", F.col(offset_col) + index_in_range).drop(
        range_col, offset_col
    )


def write_shards(assignments: DataFrame, path: str) -> None:
    """Write the output of `assign_shards` to a new directory as Parquet, partitioned by shard.

    Reading the files of a `shard=N` partition in filename order returns its rows in slot order.
    """
    ordered = assignments.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(path)


def _select_weighted_child(
    key: Column | str,
    parent_index: Column,
    parent_paths: list[tuple],
    weights: dict[tuple, float],
) -> Column:
    """Return the index of the selected child. Nodes must be sorted by path so that siblings are contiguous."""
    child_counts = dict.fromkeys(parent_paths, 0)
    for path in weights:
        child_counts[path[:-1]] += 1
    child_offsets = numeric_array_literal(
        accumulate(child_counts.values(), initial=0), "int"
    )
    salts = numeric_array_literal(
        (zlib.crc32(repr(path).encode()) for path in weights), "long"
    )
    rates = numeric_array_literal(weights.values())

    def select_child(node: Column) -> Column:
        def score_child(child: Column) -> Column:
            return F.struct(
                -F.log(hash_uniform(key, salts[child])) / rates[child],
                child.alias("child"),
            )

        return F.array_min(
            F.transform(
                F.sequence(child_offsets[node], child_offsets[node + 1] - 1),
                score_child,
            )
        )["child"]

    # Bind the parent index to a lambda variable so it is evaluated once, although `select_child` references it twice.
    return F.transform(F.array(parent_index), select_child)[0]
