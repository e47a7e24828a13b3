"""Connected components by repeated local contraction (Łącki, Mirrokni and Włodarczyk, 2018)."""

import math
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from regatlas.functions.columns import with_sql_columns, aliased_exprs
from regatlas.operators.joins import lookup_join
from regatlas.storage.scratch import materialize

# Pickle the task function by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

EDGES_PER_TASK = 1_000_000


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label every `node` of the distinct edges `(src, dst)` with a `component`, identified by one of its nodes.

    Each iteration partitions the edges evenly, regardless of node degree. Every task finds the local
    components of its partition, and each node then merges into the lowest-ranked node it was connected
    to. Ranks are rehashed on each iteration, so even a long chain shrinks by a constant factor.
    Each iteration is materialized.
    """
    label_mappings = []
    while True:
        edges = materialize(edges)
        num_partitions = max(math.ceil(edges.count() / edges_per_task), 1)
        label_mappings.append(
            materialize(
                _contract_edges(edges, num_partitions, seed=len(label_mappings))
            )
        )
        if num_partitions == 1:
            break
        edges = relabel(
            relabel(edges, label_mappings[-1], "src"), label_mappings[-1], "dst"
        ).where("src <> dst")
        edges = edges.selectExpr(
            "least(src, dst) AS src", "greatest(src, dst) AS dst"
        ).distinct()

    labels = label_mappings.pop()
    while label_mappings:
        labels = relabel(label_mappings.pop(), labels, "component")
    return labels


def relabel(df: DataFrame, labels: DataFrame, column: str) -> DataFrame:
    """Replace the node in `column` with its component label. Nodes missing from `labels` are left unchanged."""
    labelled = lookup_join(
        df,
        labels.selectExpr(f"node AS {column}", "component AS _label"),
        column,
        "left",
    )
    return with_sql_columns(labelled, **{column: f"coalesce(_label, {column})"}).drop(
        "_label"
    )


def union_edges(root: np.ndarray, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Add edges to a task-local union-find forest in which `root[i]` is the lowest node connected to node `i`."""
    while (root[src] != root[dst]).any():
        np.minimum.at(
            root, np.maximum(root[src], root[dst]), np.minimum(root[src], root[dst])
        )
        while (root[root] != root).any():
            root = root[root]
    return root


def _contract_edges(edges: DataFrame, num_partitions: int, seed: int) -> DataFrame:
    def rank_sql(column: str) -> str:
        return f"xxhash64({column}, {seed})"

    ranked_edges = edges.selectExpr("src", "dst", rank_sql("src"), rank_sql("dst"))
    ranked_edges = (
        ranked_edges.repartition(num_partitions, "src", "dst")
        if num_partitions > 1
        else ranked_edges.coalesce(1)
    )
    local_labels = ranked_edges.mapInArrow(
        _label_partition, edges.selectExpr("src AS node", "dst AS component").schema
    )
    return local_labels.groupBy("node").agg(
        *aliased_exprs(component=f"min_by(component, {rank_sql('component')})")
    )


def _label_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Label each node in a partition of edges with the lowest-ranked node of its local component."""
    batches = list(batches)
    if not batches:
        return
    endpoints = pa.concat_arrays(
        [batch.column(col_idx) for col_idx in (0, 1) for batch in batches]
    ).dictionary_encode()
    codes = endpoints.indices.to_numpy()
    ranks = np.empty(len(endpoints.dictionary), np.int64)
    ranks[codes] = np.concatenate(
        [batch.column(col_idx).to_numpy() for col_idx in (2, 3) for batch in batches]
    )
    rank_order = np.argsort(ranks)
    src, dst = np.split(np.argsort(rank_order)[codes], 2)

    root = union_edges(np.arange(len(rank_order)), src, dst)
    nodes = endpoints.dictionary.take(rank_order)
    yield pa.record_batch({"node": nodes, "component": nodes.take(root)})
