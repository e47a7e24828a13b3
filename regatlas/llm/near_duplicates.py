"""Cluster near-duplicate texts using ProbMinHash signatures, LSH banding and exact verification.

Identical texts map to one graph node. Nodes whose signatures match on a full band share an LSH bucket, and only
nodes in the same bucket are compared:

1. Each node is compared with the pivot (most central node) of each of its buckets. This connects a cluster of any
   size with about one comparison per member.
2. Buckets that still span multiple components are compared exhaustively by `shingle_tiles`, which never generates
   the pairs within their largest component.

Bucket sizes are therefore never capped, and the clusters match those from verifying every candidate pair.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regatlas.llm.frames import (
    broadcast_if_small,
    fingerprint,
    label_duplicate_clusters,
    unique_column_name,
    valid_text,
)
from regatlas.llm.probminhash import compute_signatures, build_weighted_shingles
from regatlas.llm.shingle_tiles import CORE, PLAIN, SimilarityVerifier
from regatlas.llm.tasks import map_texts
from regatlas.llm.words import splitmix64_mix
from regatlas.operators.graphs import connected_components, relabel
from regatlas.operators.joins import lookup_join
from regatlas.storage.scratch import materialize

BLOCK_TEXT_BYTES = 1 << 22


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    With the defaults, the false negative rate for a pair exactly at the threshold is about three in a million.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_registers: int = 5
    block_texts: int = 2048

    @property
    def registers(self) -> int:
        return self.bands * self.band_registers


def cluster_near_duplicates(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    similarity: SimilarityConfig = SimilarityConfig(),
) -> DataFrame:
    """Return each row's `key`, cluster ID (`class_id`), cluster row count (`class_size`) and `kept` flag.

    Two texts share an edge if the probability Jaccard similarity of their weighted word shingles meets the
    threshold. A cluster is a connected component. Its ID is its lowest key, and that row is kept. Null keys sort
    last. Texts with no words only match identical texts. Rows with the same key and text get the same result; if
    different texts share the lowest key of a cluster, only one of them is kept.

    Null text is treated as empty, and long texts are not truncated. No other columns are read. Empty input returns
    an empty DataFrame.
    """
    return _assign_clusters(docs, key, text, similarity).select(
        F.col("id").alias(key),
        F.col("leader.id").alias("class_id"),
        "class_size",
        "kept",
    )


def drop_near_duplicates(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    similarity: SimilarityConfig = SimilarityConfig(),
) -> DataFrame:
    """Keep exactly one row, with all its columns, from each cluster found by `cluster_near_duplicates`.

    Ties between kept rows with the same key and text are broken arbitrarily. When few rows are dropped, the filter
    uses a broadcast join and does not shuffle the text.
    """
    row_key_col = unique_column_name(docs, "row")
    cluster_members = _assign_clusters(docs, key, text, similarity).where(
        "class_size > 1"
    )
    row_counts = cluster_members.groupBy(
        F.struct("id", "node").alias(row_key_col), "kept"
    ).count()
    duplicates = materialize(row_counts.where("NOT kept OR count > 1"))
    n_duplicates, n_repeated = duplicates.selectExpr(
        "count(*)", "count_if(kept)"
    ).first()

    keyed_docs = docs.withColumn(
        row_key_col,
        F.struct(F.col(key).alias("id"), fingerprint(valid_text(text)).alias("node")),
    )
    deduplicated = keyed_docs.join(
        broadcast_if_small(duplicates.select(row_key_col), n_duplicates),
        row_key_col,
        "left_anti",
    )
    if n_repeated:
        repeated_keys = broadcast_if_small(
            duplicates.where("kept").select(row_key_col), n_repeated
        )
        deduplicated = deduplicated.union(
            keyed_docs.join(repeated_keys, row_key_col, "left_semi").dropDuplicates(
                [row_key_col]
            )
        )
    return deduplicated.drop(row_key_col)


def _assign_clusters(
    docs: DataFrame, key: str, text: str, similarity: SimilarityConfig
) -> DataFrame:
    def compute_batch_signatures(texts: list[bytes]) -> list[tuple]:
        shingle_sets = [
            build_weighted_shingles(content, similarity.shingle_words)
            for content in texts
        ]
        # Salt each register before truncating, otherwise single-shingle texts would differ in only 16 bits.
        salts = np.arange(similarity.registers, dtype=np.uint64)
        signatures = splitmix64_mix(
            compute_signatures(shingle_sets, similarity.registers) + salts
        ).astype("<u2")
        return [
            (row.tobytes() if len(shingles.elements) else None,)
            for row, shingles in zip(signatures, shingle_sets)
        ]

    texts = docs.select(F.col(key).alias("id"), valid_text(text).alias("text"))
    texts = texts.withColumn("node", fingerprint(F.col("text")))
    # Use decimals so that summed loads give the same block count regardless of summation order.
    load = F.greatest(
        F.octet_length("text") / BLOCK_TEXT_BYTES, F.lit(1 / similarity.block_texts)
    )
    load = load.cast("decimal(12, 8)")
    signature = map_texts("text", "signature binary", compute_batch_signatures)[
        "signature"
    ]
    sketches = materialize(
        texts.select("id", "node", load.alias("load"), signature.alias("signature"))
    )

    candidates = materialize(_find_lsh_candidates(sketches, similarity))
    candidate_texts = lookup_join(
        texts.drop("id"),
        broadcast_if_small(candidates.select("node"), candidates.count()),
        "node",
        "left_semi",
    )
    verifier = SimilarityVerifier(
        materialize(candidate_texts.dropDuplicates(["node"])),
        similarity.threshold,
        similarity.shingle_words,
    )

    edges = materialize(verifier.link_tiles(_build_pivot_tiles(candidates)))
    labelled_candidates = relabel(
        candidates.withColumn("label", F.col("node")),
        connected_components(edges),
        "label",
    )
    edges = edges.union(
        verifier.link_groups(
            materialize(_find_unresolved_buckets(labelled_candidates, similarity))
        )
    )

    clusters = label_duplicate_clusters(sketches.select("id", "node"), edges)
    return clusters.withColumn(
        "kept", F.expr("id <=> leader.id AND node = leader.node")
    )


def _find_lsh_candidates(
    sketches: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return each `node` that shares an LSH bucket, with its `load` and a `shared` array of `(bucket, size)`."""
    band_bytes = 2 * similarity.band_registers
    band_starts = range(1, similarity.bands * band_bytes, band_bytes)
    band_hashes = (
        F.xxhash64(F.lit(start), F.substring("signature", start, band_bytes))
        for start in band_starts
    )
    nodes = sketches.drop("id").dropna().distinct()
    members = nodes.select(
        "node", "load", F.explode(F.array(*band_hashes)).alias("bucket")
    )
    bucket_sizes = (
        members.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    )
    shared_buckets = F.collect_list(F.struct("bucket", "size")).alias("shared")
    return (
        lookup_join(members, bucket_sizes, "bucket")
        .groupBy("node", "load")
        .agg(shared_buckets)
    )


def _build_pivot_tiles(candidates: DataFrame) -> DataFrame:
    """Build one tile per node, pairing it with the pivots of its buckets.

    A bucket's pivot is the member whose buckets have the largest total size.
    """
    total_size_expr = (
        "aggregate(shared.size, 0L, (total, size) -> total + size) AS company"
    )
    members = candidates.selectExpr("node", "shared", total_size_expr).selectExpr(
        "node", "company", "inline(shared)"
    )
    pivots = members.groupBy("bucket").agg(
        F.max(F.struct("company", "node"))["node"].alias("pivot")
    )
    pivot_pairs = lookup_join(members, pivots, "bucket").where("node <> pivot")
    tiles = pivot_pairs.groupBy(F.col("node").alias("own")).agg(
        F.collect_set("pivot").alias("pivots")
    )
    tile_nodes = tiles.selectExpr("own", "explode(array_append(pivots, own)) AS node")
    return tile_nodes.selectExpr(
        "xxhash64(own) AS tile",
        "if(node = own, -1, 1) AS side",
        "node",
        "node AS label",
    )


def _find_unresolved_buckets(
    labelled_candidates: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the members of buckets that span multiple labels. A bucket's most frequent label is its core.

    Near duplicates produce almost the same bucket in every band, so buckets with the same core are merged into one
    group unless that would increase the number of pairs, as it does for chains of similar texts. Two-member buckets
    are skipped because the pivot comparison already resolved them.
    """
    members = labelled_candidates.selectExpr(
        "node", "load", "label", "inline(shared)"
    ).where("size > 2")
    label_counts = members.groupBy("bucket", "label").count().groupBy("bucket")
    buckets = label_counts.agg(
        F.max(F.struct("count", "label"))["label"].alias("core"),
        F.count("*").alias("n_labels"),
    )
    by_core = lookup_join(members, buckets.where("n_labels > 1"), "bucket").groupBy(
        "core", "node", "label", "load"
    )
    by_core = by_core.agg(
        F.collect_list("bucket").alias("buckets"),
        F.sum(F.col("size") * 1.0).alias("mates"),
    )
    should_merge = F.count("*") <= F.greatest(
        F.avg("mates"), F.lit(similarity.block_texts)
    )
    return lookup_join(
        by_core, by_core.groupBy("core").agg(should_merge.alias("merges")), "core"
    ).selectExpr(
        "explode(if(merges, array(xxhash64(core)), buckets)) AS group",
        *("node", "label", "load"),
        f"if(label = core, {CORE}, {PLAIN}) AS kind",
    )
