"""Find near-duplicate embeddings with an exact, tiled cosine similarity search in principal-component space.

After rotation, the leading dimensions account for most of a dot product, and the remainder is bounded by the product
of the two suffix norms. Each tile accumulates a few dimensions at a time and prunes vectors that can no longer reach
the threshold with any candidate. Blocks are ordered by the first component, so distant blocks are never compared.
Tiles return link counts and a spanning forest instead of pairs. The cost is still quadratic in the number of
distinct vectors.
"""

import math
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regatlas.llm.frames import (
    deterministic_sample,
    fingerprint,
    label_duplicate_clusters,
    numeric_array_literal,
)
from regatlas.operators.graphs import union_edges
from regatlas.operators.joins import lookup_join, union
from regatlas.session import get_default_task_count
from regatlas.storage.scratch import materialize

NUM_STRIPS = 64
SUBTILE_ROWS = 512
CANDIDATE_FRACTION = 0.25
# Prevents floating-point error from pushing an upper bound below the true cosine similarity.
TOLERANCE = 1e-9


@dataclass(frozen=True)
class Rotation:
    """Rotation onto principal axes, with checkpoints for pruning.

    `axes` holds the principal axes as columns, by descending eigenvalue. `stops` holds the dimension counts
    after which upper bounds are checked.
    """

    axes: np.ndarray
    stops: list[int]

    @classmethod
    def fit(cls, vectors: np.ndarray, threshold: float) -> "Rotation":
        """Fit to a sample. The first stop is the earliest at which most vectors in a subtile have no false positives."""
        unit_vectors = _l2_normalize(vectors)
        axes = np.ascontiguousarray(
            np.linalg.eigh(unit_vectors.T @ unit_vectors)[1][:, ::-1]
        )
        subtile = unit_vectors[:SUBTILE_ROWS] @ axes
        num_dims = len(axes)
        is_dissimilar = subtile @ subtile.T < threshold

        def is_selective(stop: int) -> bool:
            reduced = np.column_stack(
                [subtile[:, :stop], np.linalg.norm(subtile[:, stop:], axis=1)]
            )
            return (is_dissimilar & (reduced @ reduced.T >= threshold)).any(
                axis=1
            ).mean() <= CANDIDATE_FRACTION

        stops = [bisect_left(range(num_dims), True, lo=1, key=is_selective)]
        while stops[-1] < num_dims:
            stops.append(min(2 * stops[-1], num_dims))
        return cls(axes, stops)

    def segments(self, vectors: np.ndarray) -> list[np.ndarray]:
        """Normalize and rotate the vectors, split them at each stop, and append the suffix norm to each segment."""
        rotated = _l2_normalize(vectors) @ self.axes
        return [
            np.column_stack(
                [rotated[:, start:stop], np.linalg.norm(rotated[:, stop:], axis=1)]
            )
            for start, stop in zip([0, *self.stops], self.stops)
        ]


def find_embedding_duplicates(
    df: DataFrame,
    key: str = "vec_id",
    vector: str = "embedding",
    threshold: float = 0.9,
    block_values: int = 1 << 21,
    sample_vectors: int = 4096,
) -> DataFrame:
    """Cluster near-duplicate embeddings and return `key`, `n_links`, `component_id` and `kept` for each row.

    Two rows are linked if their double-precision cosine similarity is at least `threshold`; `n_links` counts a row's
    links. Each connected component is identified by its lowest key (nulls last), and rows with that key are kept.
    Identical vectors are linked, including those in duplicate rows. Vectors that are null, empty, all zero, or contain
    a null or non-finite value have no links, and vectors of different lengths are never linked to each other.
    Only the `key` and `vector` columns are read. Empty input returns an empty DataFrame.

    Each task holds two blocks of up to about `block_values` values. The principal axes are fitted on a sample of
    `sample_vectors` vectors; they affect how early candidates are pruned, but never the result.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    values = F.col(vector)
    is_finite = F.forall(
        values, lambda value: F.coalesce(F.abs(value) < math.inf, F.lit(False))
    )
    valid_vector = F.when(
        is_finite & F.exists(values, lambda value: value != 0), values
    )
    keyed_df = df.select(F.col(key).alias("id"), valid_vector.alias("vector"))
    keyed_df = materialize(
        keyed_df.withColumn(
            "node", F.when(F.isnotnull("vector"), fingerprint(F.col("vector")))
        )
    )
    valid_df = keyed_df.where("node IS NOT NULL")
    nodes = materialize(
        valid_df.groupBy("node", "vector").agg(F.count("*").alias("copies"))
    )

    match_dfs = [
        nodes.where("copies > 1").selectExpr(
            "node", "node AS root", "copies - 1 AS links"
        )
    ]
    for num_dims, count in (
        nodes.groupBy(F.size("vector")).count().where("count > 1").collect()
    ):
        # Each vector is shuffled once per block, so use only enough blocks to give every task a tile.
        target_rows = max(
            math.ceil(count / math.isqrt(2 * get_default_task_count(df.sparkSession))),
            SUBTILE_ROWS,
        )
        block_rows = max(min(target_rows, block_values // num_dims), 1)
        match_dfs.append(
            _compare_tiles(
                nodes.where(F.size("vector") == num_dims),
                num_dims,
                threshold,
                block_rows,
                sample_vectors,
            )
        )
    matches = materialize(union(match_dfs))

    clusters = label_duplicate_clusters(
        valid_df.drop("vector"),
        matches.where("node <> root").selectExpr("node AS src", "root AS dst"),
    )
    with_counts = lookup_join(
        clusters,
        matches.groupBy("node").agg(F.sum("links").alias("links")),
        "node",
        "left",
    )
    clustered_df = with_counts.selectExpr(
        "id", "coalesce(links, 0) AS n_links", "leader.id AS component_id"
    )
    result = clustered_df.union(
        keyed_df.where("node IS NULL").selectExpr("id", "0", "id")
    )
    return result.withColumn(
        "kept", F.col("id").eqNullSafe(F.col("component_id"))
    ).withColumnRenamed("id", key)


def prune_candidates(
    left: list[np.ndarray], right: list[np.ndarray], threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the left and right indices whose upper bound with some candidate meets `threshold` at every stop.

    Both inputs are in the format returned by `Rotation.segments`.
    """
    left_idx = np.arange(len(left[0]))
    right_idx = np.arange(len(right[0]))
    partial_dots = None
    for left_segment, right_segment in zip(left, right):
        bounds = left_segment[left_idx] @ right_segment[right_idx].T
        if partial_dots is not None:
            bounds += partial_dots
        is_candidate = bounds >= threshold - TOLERANCE
        rows = np.flatnonzero(is_candidate.any(axis=1))
        columns = np.flatnonzero(is_candidate.any(axis=0))
        left_idx = left_idx[rows]
        right_idx = right_idx[columns]
        if not len(left_idx):
            break
        partial_dots = bounds[np.ix_(rows, columns)] - np.outer(
            left_segment[left_idx, -1], right_segment[right_idx, -1]
        )
    return left_idx, right_idx


def _compare_tiles(
    nodes: DataFrame,
    num_dims: int,
    threshold: float,
    block_rows: int,
    sample_vectors: int,
) -> DataFrame:
    """Return one row per tile and linked node, with its count of linked rows (`links`) and spanning tree `root`."""
    sample = (
        deterministic_sample(nodes.select("vector"), sample_vectors)
        .toArrow()["vector"]
        .combine_chunks()
    )
    rotation = Rotation.fit(_to_scaled_matrix(sample, num_dims), threshold)

    @F.arrow_udf("int")
    def assign_strip(vectors: pa.Array) -> pa.Array:
        first_component = (
            _l2_normalize(_to_scaled_matrix(vectors, num_dims)) @ rotation.axes[:, 0]
        )
        return pa.array(
            np.clip((first_component + 1) / 2 * NUM_STRIPS, 0, NUM_STRIPS - 1).astype(
                np.int32
            )
        )

    def link_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("side")
        sides = tile["side"].to_numpy()
        copies = tile["copies"].to_numpy()
        root = np.arange(len(tile))
        link_counts = np.zeros(len(tile), np.int64)
        vectors = _to_scaled_matrix(tile["vector"].combine_chunks(), num_dims)
        for left_idx, right_idx, is_match in _iter_subtile_matches(
            vectors, sides, rotation, threshold
        ):
            link_counts[left_idx] += is_match @ copies[right_idx]
            link_counts[right_idx] += copies[left_idx] @ is_match
            rows, columns = np.nonzero(
                is_match & (root[left_idx, None] != root[right_idx])
            )
            root = union_edges(root, left_idx[rows], right_idx[columns])
        return pa.table(
            {
                "node": tile["node"],
                "root": tile["node"].take(root),
                "links": link_counts,
            }
        ).filter(link_counts > 0)

    num_tasks = get_default_task_count(nodes.sparkSession)
    tiles = _assign_tiles(
        materialize(nodes.withColumn("strip", assign_strip("vector"))),
        threshold,
        block_rows,
    )
    # There are few tiles, all of similar cost, so assign them round-robin; hash partitioning would cause skew.
    assigned = tiles.withColumn(
        "task", F.expr(f"int((high * (high + 1) DIV 2 + low) % {num_tasks})")
    )
    grouped = assigned.repartitionById(num_tasks, "task").groupBy("task", "low", "high")
    return grouped.applyInArrow(link_tile, "node binary, root binary, links long")


def _assign_tiles(nodes: DataFrame, threshold: float, block_rows: int) -> DataFrame:
    """Partition nodes into balanced blocks in strip order, and replicate each to the tiles where it could match.

    Linked unit vectors are at most `sqrt(2 - 2 * threshold)` apart, which also bounds their distance on the first axis.
    """
    sizes = np.zeros(NUM_STRIPS, np.int64)
    for strip, size in nodes.groupBy("strip").count().collect():
        sizes[strip] = size
    ends = np.cumsum(sizes)
    starts = ends - sizes
    radius = math.floor(math.sqrt(2 - 2 * threshold + TOLERANCE) * NUM_STRIPS / 2) + 1
    strips = np.arange(NUM_STRIPS)
    first_block = starts[np.maximum(strips - radius, 0)] // block_rows
    last_block = (ends[np.minimum(strips + radius, NUM_STRIPS - 1)] - 1) // block_rows

    strip_lookups = (starts, sizes, first_block, last_block)
    start, size, first, last = (
        numeric_array_literal(values, "long")[F.col("strip")]
        for values in strip_lookups
    )
    block_id = F.floor((start + F.pmod(F.xxhash64("node"), size)) / block_rows)
    replicated = nodes.withColumn("own", block_id).withColumn(
        "other", F.explode(F.sequence(first, last))
    )
    tile_exprs = (
        "least(own, other) AS low",
        "greatest(own, other) AS high",
        "sign(own - other) AS side",
    )
    return replicated.selectExpr(*tile_exprs, "node", "copies", "vector")


def _iter_subtile_matches(
    vectors: np.ndarray, sides: np.ndarray, rotation: Rotation, threshold: float
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield each subtile's row and column indices after pruning, with a boolean matrix of the linked pairs.

    `sides` must be sorted. Side -1 is compared with side 1; if all sides are 0, the block is compared with itself.
    """
    segments = rotation.segments(vectors)
    norms = np.linalg.norm(vectors, axis=1)
    left_end = sides.searchsorted(0, "right")
    right_start = sides.searchsorted(0, "left")
    for row in range(0, left_end, SUBTILE_ROWS):
        left = [
            segment[row : min(row + SUBTILE_ROWS, left_end)] for segment in segments
        ]
        for column in range(max(row, right_start), len(vectors), SUBTILE_ROWS):
            left_idx, right_idx = prune_candidates(
                left,
                [segment[column : column + SUBTILE_ROWS] for segment in segments],
                threshold,
            )
            if len(left_idx):
                left_idx = left_idx + row
                right_idx = right_idx + column
                cosines = (
                    vectors[left_idx]
                    @ vectors[right_idx].T
                    / np.outer(norms[left_idx], norms[right_idx])
                )
                yield left_idx, right_idx, (cosines >= threshold) & (
                    left_idx[:, None] < right_idx
                )


def _to_scaled_matrix(vectors: pa.Array, num_dims: int) -> np.ndarray:
    """Convert to a float64 matrix, scaling each row by a power of two to avoid overflow without changing cosines."""
    matrix = vectors.flatten().cast(pa.float64()).to_numpy().reshape(-1, num_dims)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
