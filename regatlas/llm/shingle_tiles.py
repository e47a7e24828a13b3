"""Exact pairwise text comparison for groups of any size, partitioned into tiles of bounded size.

A *member* is a row `(group, node, label, load, kind)`. `node` identifies a text, nodes with the same `label` are
already known to be connected, and `load` is the member's size as a fraction of a block. A tile contains one or two
blocks and returns a spanning forest of its similar pairs rather than every pair.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regatlas.functions.columns import aliased_exprs
from regatlas.llm.probminhash import (
    WeightedSet,
    probability_jaccard,
    build_weight_matrix,
    similarity_upper_bound,
    build_weighted_shingles,
)
from regatlas.llm.tasks import map_groups, map_texts
from regatlas.operators.joins import lookup_join, materialize_for_join
from regatlas.session import get_default_task_count
from regatlas.storage.scratch import materialize

# Member kinds. Two CORE members of a group are already connected, and two WEAK members cannot be similar.
KINDS = PLAIN, CORE, WEAK = range(3)
SUBTILE_ROWS = 256
# Maximum number of smaller blocks that a block is split into when tasks would otherwise be idle.
MAX_BLOCK_SPLITS = 16
# Prevents floating-point rounding from dropping pairs that are exactly at the threshold.
TOLERANCE = 1e-9


@dataclass(frozen=True)
class SimilarityVerifier:
    """Compares `texts`, rows of `(node, text)`, by the probability Jaccard similarity of their shingles."""

    texts: DataFrame
    threshold: float
    shingle_words: int

    def link_groups(self, members: DataFrame) -> DataFrame:
        """Return edges `(src, dst)` connecting all similar members of each group. `members` is read several times."""
        return self.link_tiles(_deal(self._without_misfits(members)))

    def link_tiles(self, tiles: DataFrame) -> DataFrame:
        """Return edges among `(tile, side, node, label)` rows, comparing side -1 with side 1 or side 0 with itself."""
        threshold = self.threshold
        shingle_words = self.shingle_words

        def find_tile_edges(records: Iterator[dict]) -> Iterator[dict]:
            rows = [
                (
                    row["node"],
                    row["label"],
                    row["side"],
                    build_weighted_shingles(row["text"], shingle_words),
                )
                for row in records
            ]
            nodes, labels, sides, shingle_sets = zip(*rows)
            pairs = spanning_links(
                shingle_sets,
                np.unique(labels, return_inverse=True)[1],
                np.array(sides),
                threshold,
            )
            return ({"src": nodes[i], "dst": nodes[j]} for i, j in pairs)

        with_texts = lookup_join(
            tiles, self.texts.withColumn("text", F.col("text").cast("binary")), "node"
        )
        return map_groups(
            with_texts,
            "tile",
            "src binary, dst binary",
            find_tile_edges,
            order=["side", "node"],
        )

    def _without_misfits(self, members: DataFrame) -> DataFrame:
        """Prune groups with more than one block of PLAIN members, whose tile count would grow quadratically.

        Shingles unique to a text bound the `share` of its weight that it can have in common with another member.
        A text is weak if two texts with that share cannot reach the threshold. A weak text is dropped unless it could
        match a strong text of its group in the best case. This avoids generating pairs for filled-in templates and
        heavily edited copies.
        """
        plain_loads = (
            members.where(f"kind = {PLAIN}")
            .groupBy("group")
            .agg(F.sum("load").alias("load"))
        )
        large_groups, has_large_groups = materialize_for_join(
            plain_loads.where("load > 1").select("group")
        )
        if not has_large_groups:
            return members
        candidates = lookup_join(members, large_groups, "group", "left_semi")
        candidates = materialize(
            lookup_join(
                candidates, self._profiles(candidates.select("node").distinct()), "node"
            )
        )

        share = F.greatest("share", F.lit(TOLERANCE))
        min_similarity = self.threshold - TOLERANCE
        is_strong = similarity_upper_bound(share, share) >= min_similarity
        strong_by_group = candidates.where(is_strong).groupBy("group")
        strong_bounds = strong_by_group.agg(
            *aliased_exprs(least_weight="min(weight)", most_repeats="max(repeat_share)")
        )
        # The other text has weight 1 on each common shingle, plus at most all of its weight from repeated shingles.
        max_other_share = F.least(
            F.col("n_common") / F.col("least_weight") + F.col("most_repeats"),
            F.lit(1.0),
        )
        can_match = F.isnotnull("least_weight") & (
            similarity_upper_bound(share, max_other_share) >= min_similarity
        )
        kind = F.when((F.col("kind") == CORE) | is_strong, F.col("kind")).otherwise(
            WEAK
        )
        retained = (
            lookup_join(candidates, strong_bounds, "group", "left")
            .where(is_strong | can_match)
            .withColumn("kind", kind)
        )
        return materialize(
            lookup_join(members, large_groups, "group", "left_anti").union(
                retained.select(*members.columns)
            )
        )

    def _profiles(self, nodes: DataFrame) -> DataFrame:
        """Compute shingle statistics for each node.

        `weight` is the total shingle weight and `repeat_share` the fraction of it that comes from repeats.
        `n_common` and `share` are the count and weight fraction of the shingles that also occur in other nodes.
        """
        shingle_words = self.shingle_words

        def shingle_texts(texts: list[bytes]) -> Iterator[tuple]:
            for elements, weights in (
                build_weighted_shingles(text, shingle_words) for text in texts
            ):
                yield elements.view(np.int64), weights, len(weights), weights.sum()

        shingles_col = map_texts(
            "text",
            "elements array<long>, weights array<double>, n long, weight double",
            shingle_texts,
        )
        shingle_sets = lookup_join(self.texts, nodes, "node", "left_semi").select(
            "node", shingles_col.alias("set")
        )
        shingle_sets = materialize(shingle_sets.select("node", "set.*"))
        by_shingle = shingle_sets.selectExpr(
            "node", "inline(arrays_zip(elements, weights)) AS (element, weight)"
        ).groupBy("element")
        unique_shingles = by_shingle.agg(
            *aliased_exprs(holders="count(*)", node="min(node)", weight="min(weight)")
        ).where("holders = 1")
        unique_totals = unique_shingles.groupBy("node").agg(
            *aliased_exprs(n_own="count(*)", own="sum(weight)")
        )
        return shingle_sets.join(unique_totals, "node", "left").selectExpr(
            "node",
            "weight",
            "1 - n / weight AS repeat_share",
            "n - coalesce(n_own, 0) AS n_common",
            "1 - coalesce(own, 0) / weight AS share",
        )


def spanning_links(
    shingle_sets: list[WeightedSet],
    labels: np.ndarray,
    sides: np.ndarray,
    threshold: float,
) -> Iterator[tuple[int, int]]:
    """Yield the similar pairs of a tile that connect different `labels`, merging those labels in place.

    Only pairs whose similarity upper bound reaches the threshold are compared exactly.
    """
    weights = build_weight_matrix(shingle_sets)
    presence = np.sign(weights)
    left_end = sides.searchsorted(0, "right")
    right_start = sides.searchsorted(0, "left")
    for row_start in range(0, left_end, SUBTILE_ROWS):
        rows = slice(row_start, min(row_start + SUBTILE_ROWS, left_end))
        col_start = max(row_start, right_start)
        bounds = similarity_upper_bound(
            weights[rows] @ presence[col_start:].T + TOLERANCE,
            presence[rows] @ weights[col_start:].T + TOLERANCE,
        )
        for i, is_candidate in enumerate(bounds >= threshold - TOLERANCE, row_start):
            candidates = col_start + np.flatnonzero(is_candidate)
            while len(candidates := candidates[labels[candidates] != labels[i]]):
                j, candidates = candidates[0], candidates[1:]
                if (
                    probability_jaccard(shingle_sets[i], shingle_sets[j])
                    >= threshold - TOLERANCE
                ):
                    labels[labels == labels[j]] = labels[i]
                    yield i, j


def _deal(members: DataFrame) -> DataFrame:
    """Hash-partition each group's members into blocks by kind, and replicate each block to its tiles.

    A small group becomes a single tile.
    """
    total_load = members.agg(F.sum("load")).first()[0] or 1
    num_splits = min(
        math.ceil(get_default_task_count(members.sparkSession) / total_load),
        MAX_BLOCK_SPLITS,
    )
    block_counts_sql = ", ".join(
        f"bigint(ceil(sum(if(kind = {kind}, least({num_splits} * load, 1), 0))))"
        for kind in KINDS
    )
    groups = members.groupBy("group").agg(
        *aliased_exprs(
            is_light=f"{num_splits} * sum(load) <= 1",
            blocks=f"array({block_counts_sql})",
        )
    )
    # Blocks are numbered in order of kind. A member is compared with every block except the `skipped` blocks
    # starting at `first`, the first block of its own kind.
    with_tile_counts = lookup_join(members, groups, "group").selectExpr(
        "*",
        "aggregate(slice(blocks, 1, kind), 0L, (total, n) -> total + n) AS first",
        f"if(kind = {PLAIN}, 0, blocks[kind]) AS skipped",
        "if(is_light, 1, aggregate(blocks, 0L, (total, n) -> total + n) - skipped) AS n_tiles",
    )
    replicated = with_tile_counts.where("n_tiles > 0").withColumn(
        "n", F.expr("explode(sequence(0, n_tiles - 1))")
    )
    own_block = F.expr("if(is_light, 0, first + pmod(xxhash64(node), blocks[kind]))")
    other_block = F.expr("if(is_light OR n < first, n, n + skipped)")
    block_pairs = replicated.withColumns(
        {
            "low": F.least(own_block, other_block),
            "high": F.greatest(own_block, other_block),
            "side": F.sign(own_block - other_block),
        }
    )
    # Tiles whose IDs collide are processed as one tile, which does not drop any pairs.
    return block_pairs.selectExpr(
        "shiftright(group, 1) + high * (high + 1) DIV 2 + low AS tile",
        "side",
        "node",
        "label",
    )
