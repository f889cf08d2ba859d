import math
from collections import Counter, defaultdict

import pytest
import xxhash
from pyspark.sql.functions import col, lit

from tarmac.llm.sharding import assign_shards, regular_topology, shard_of, write_shards
from tests.llm.corpus import EDGE_CASE_TEXTS, documents
from tests.support import physical_plan

NUM_KEYS = 40_000


def count_shard_moves(spark, old_topology, new_topology):
    assignments_df = spark.range(NUM_KEYS).select(
        shard_of(col("id"), old_topology), shard_of(col("id"), new_topology)
    )
    return Counter(map(tuple, assignments_df.collect()))


def reference_shard_path(key, node, path=()):
    if not isinstance(node, dict):
        return path[-1]

    def sum_weights(subtree):
        return (
            sum(map(sum_weights, subtree.values()))
            if isinstance(subtree, dict)
            else subtree
        )

    def compute_rendezvous_score(name):
        # Spark's xxhash64 uses an initial seed of 42, and each value's hash seeds the next.
        seed = xxhash.xxh64_intdigest(key.to_bytes(8, "little", signed=True), 42)
        hash_value = (
            xxhash.xxh64_intdigest("/".join(map(str, (*path, name))).encode(), seed)
            >> 12
        )
        return -math.log((hash_value + 0.5) / 2**52) / sum_weights(node[name])

    selected_child = min(
        (name for name in node if sum_weights(node[name])), key=compute_rendezvous_score
    )
    return reference_shard_path(key, node[selected_child], (*path, selected_child))


@pytest.mark.parametrize(
    "tree",
    [
        regular_topology(1_024),
        {
            "east": {"a": {0: 1, 1: 3.5}, "b": {5: 0}},
            "west": {"c": {9: 2}, "d": {2: 1}},
        },
    ],
)
def test_shard_assignments_match_reference(spark, tree):
    session = spark.newSession()
    session.conf.set("spark.sql.codegen.fallback", "false")
    assignments_df = session.range(-200, 200).select("id", shard_of(col("id"), tree))
    assert dict(assignments_df.collect()) == {
        key: reference_shard_path(key, tree) for key in range(-200, 200)
    }


def test_shard_sizes_are_proportional_to_weights(spark):
    tree = {"east": {"a": {0: 1, 1: 3}, "b": {2: 2, 5: 0}}, "west": {"c": {3: 4}}}
    fractions = {
        shard: count / NUM_KEYS
        for (shard, _), count in count_shard_moves(spark, tree, tree).items()
    }
    assert fractions == pytest.approx({0: 0.1, 1: 0.3, 2: 0.2, 3: 0.4}, abs=0.01)


def test_adding_shard_in_new_region_moves_rows_only_to_that_shard(spark):
    counts = count_shard_moves(spark, regular_topology(16), regular_topology(17))
    moved = {
        (before, after): count
        for (before, after), count in counts.items()
        if before != after
    }
    assert {after for _, after in moved} == {16}
    assert sum(moved.values()) / NUM_KEYS == pytest.approx(1 / 17, abs=0.005)


def test_rows_move_only_into_subtree_with_increased_weight(spark):
    reweighted_topology = regular_topology(16)
    reweighted_topology["region-0"]["rack-0"][0] = 5.0
    for before, after in count_shard_moves(
        spark, regular_topology(16), reweighted_topology
    ):
        moved_into_region = before >= 8 > after
        moved_into_rack = before >= 4 > after
        assert before == after or moved_into_region or moved_into_rack or after == 0


def test_slots_are_contiguous_and_independent_of_partitioning(spark, tmp_path):
    texts = EDGE_CASE_TEXTS * 60
    ids = [None, 1, 1, *range(3, 360), *[7] * 180]
    input_dfs = [
        documents(spark, texts, ids, partitions).withColumn("slot", lit("old"))
        for partitions in (1, 5)
    ]
    result_dfs = [
        assign_shards(df, "doc_id", regular_topology(4), lanes_per_shard=8)
        for df in input_dfs
    ]
    assert "Python" not in physical_plan(result_dfs[0])
    first, second = (sorted(map(tuple, df.collect()), key=repr) for df in result_dfs)
    assert first == second and len(first) == len(texts)
    slots_by_shard = defaultdict(list)
    for *_, shard, slot in first:
        slots_by_shard[shard].append(slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    write_shards(result_dfs[0], str(tmp_path / "shards"), rows_per_file=50)
    assert spark.read.parquet(str(tmp_path / "shards")).filter(
        "shard = 2"
    ).count() == len(slots_by_shard[2])


def test_handles_empty_input_and_rejects_zero_weight_topology(spark):
    assert (
        assign_shards(documents(spark, []), "doc_id", regular_topology(1)).count() == 0
    )
    with pytest.raises(ValueError, match="positive weight"):
        shard_of(lit(1), {"r": {"a": {0: 0}}})
