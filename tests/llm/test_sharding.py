"""Tests for shard assignment by weighted hierarchical hashing."""

from collections import Counter, defaultdict
from dataclasses import replace

import pyarrow.parquet as pq
import pytest

from regatlas.llm import queries
from regatlas.llm.sharding import (
    Shard,
    assign_shards,
    build_uniform_topology,
    shard_for_key,
    write_shards,
)
from tests.llm.support import documents, uses_python_workers, with_placeholder_columns
from tests.support.frames import assert_same_rows, collect_rows, setting

NUM_ROWS = 40_000
TREE = build_uniform_topology(40)
MANY_TASKS_CONF = {
    "spark.sql.shuffle.partitions": "24",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def count_shard_moves(spark, old_topology, new_topology):
    """Count the rows that change shard, keyed by (old shard, new shard)."""
    assignments_df = spark.range(NUM_ROWS).select(
        shard_for_key("id", old_topology).alias("old"),
        shard_for_key("id", new_topology).alias("new"),
    )
    return Counter(collect_rows(assignments_df.where("old <> new")))


def test_shard_sizes_are_proportional_to_weights(spark):
    topology = [
        Shard(7, "a", "x", 4),
        Shard(3, "a", "x"),
        Shard(5, "a", "y", 2),
        Shard(9, "b", "x", 3),
        Shard(1, "c", "z", 0),
    ]
    sizes = dict(
        collect_rows(
            spark.range(NUM_ROWS)
            .groupBy(shard_for_key("id", topology).alias("shard"))
            .count()
        )
    )
    assert sizes == {
        shard.number: pytest.approx(NUM_ROWS * shard.weight / 10, rel=0.05)
        for shard in topology[:4]
    }


def test_adding_region_moves_proportional_share_only_to_new_region(spark):
    moves = count_shard_moves(spark, TREE, build_uniform_topology(41))
    assert set(moves) == {(old, 40) for old in range(40)}
    assert moves.total() == pytest.approx(NUM_ROWS / 41, rel=0.1)


def test_increasing_shard_weight_moves_rows_only_into_its_branch(spark):
    moves = count_shard_moves(spark, TREE, [replace(TREE[0], weight=3), *TREE[1:]])
    for old, new in moves:
        level = next(
            level
            for level in range(3)
            if TREE[old].path[level] != TREE[new].path[level]
        )
        assert TREE[new].path[: level + 1] == TREE[0].path[: level + 1]
    assert moves


def test_reweighting_within_rack_does_not_affect_other_racks(spark):
    moves = count_shard_moves(
        spark, TREE, [replace(TREE[0], weight=2), *TREE[2:]][::-1]
    )
    assert (
        moves
        and all(old == 1 or new == 0 for old, new in moves)
        and max(map(max, moves)) < 5
    )


def test_slots_are_contiguous_and_independent_of_partitioning(spark):
    topology = build_uniform_topology(2)
    assignments = collect_rows(assign_shards(spark.range(5_000), topology, "id"))
    for shard in (0, 1):
        slots = sorted(
            slot for _, shard_number, slot in assignments if shard_number == shard
        )
        assert slots == list(range(len(slots)))
    with setting(spark, MANY_TASKS_CONF):
        repartitioned_df = assign_shards(spark.range(0, 5_000, 1, 7), topology, "id")
        assert_same_rows(repartitioned_df, assignments)
        assert (
            max(
                Counter(
                    collect_rows(
                        repartitioned_df.selectExpr(
                            "spark_partition_id() AS task", "slot"
                        ),
                        "task",
                    )
                ).values()
            )
            < 500
        )


def test_hot_key_maps_to_one_shard_without_partition_skew(spark):
    skewed_df = spark.range(3_000).selectExpr(
        "id", "if(id % 3 = 0, NULL, id) AS source"
    )
    with setting(spark, MANY_TASKS_CONF):
        sharded_df = assign_shards(
            skewed_df, build_uniform_topology(2), "source", tell_apart=["id"]
        )
        rows = collect_rows(
            sharded_df.selectExpr("source", "shard", "spark_partition_id()", "slot")
        )
    assert len({shard for source, shard, _, _ in rows if source is None}) == 1
    assert max(Counter(partition_id for _, _, partition_id, _ in rows).values()) < 300


def test_written_shards_are_in_slot_order(spark, tmp_path):
    with setting(spark, MANY_TASKS_CONF):
        write_shards(
            assign_shards(spark.range(900), build_uniform_topology(3), "id"),
            f"{tmp_path}/out",
        )
    slots_by_shard = defaultdict(list)
    for file in sorted(tmp_path.glob("out/shard=*/*.parquet")):
        slots_by_shard[file.parent.name] += pq.read_table(file)["slot"].to_pylist()
    assert sum(map(len, slots_by_shard.values())) == 900 and all(
        slots == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_handles_edge_case_inputs(spark):
    docs = with_placeholder_columns(
        documents(spark, [None, "", "a", "a"], ids=[None, None, 4, 4]),
        "shard",
        "part",
        "before",
        "count",
    )
    sharded_df = assign_shards(docs, build_uniform_topology(1))
    assert sharded_df.columns == [*docs.columns, "slot"]
    assert sorted(collect_rows(sharded_df, "shard", "slot", "part", "before")) == [
        (0, n, "part", "before") for n in range(4)
    ]
    assert assign_shards(documents(spark, []), TREE).count() == 0
    for topology in ([], [Shard(0, "a", "x"), Shard(0, "b", "x")]):
        with pytest.raises(ValueError, match="distinct"):
            shard_for_key("doc_id", topology)


def test_sample_is_sharded_without_python_workers(spark, sample_store):
    sharded_df = queries.document_shards(spark, sample_store)
    assert not uses_python_workers(sharded_df)
    assert all(
        0 <= shard < 40 and grown_shard in (shard, 40)
        for shard, grown_shard in collect_rows(sharded_df, "shard", "grown_shard")
    )
