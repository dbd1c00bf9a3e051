"""Tests for sharding with rendezvous hashing."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col

from countyweave.llm import queries, sharding
from countyweave.llm.sharding import uniform_shard_weights
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_clashing_columns_preserved,
    make_documents,
    with_clashing_columns,
)
from tests.support import assert_same_rows


def assert_contiguous_slots(rows):
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_shard_sizes_are_proportional_to_weights(spark):
    shard = sharding.rendezvous_shard(col("id"), {0: 1, 5: 2, 9: 5})
    counts = dict(spark.range(40_000).groupBy(shard).count().collect())
    assert counts == pytest.approx({0: 5_000, 5: 10_000, 9: 25_000}, rel=0.05)


def test_resharding_only_moves_documents_to_or_from_changed_shard(spark):
    docs = spark.range(20_000).toDF("doc_id")
    weights = uniform_shard_weights(9)
    moved_on_add = sharding.find_reassigned_documents(
        docs, weights, uniform_shard_weights(10)
    ).collect()
    assert {row.shard for row in moved_on_add} == {9} and len(
        moved_on_add
    ) == pytest.approx(2_000, rel=0.1)
    moved_on_remove = sharding.find_reassigned_documents(
        docs, weights, {i: 1 for i in weights if i != 4}
    ).collect()
    assert {row.old_shard for row in moved_on_remove} == {4}
    assert {
        row.shard
        for row in sharding.find_reassigned_documents(
            docs, weights, weights | {2: 3}
        ).collect()
    } == {2}


@pytest.mark.usefixtures("like_a_cluster")
def test_slots_are_contiguous_with_hot_key_and_edge_case_rows(spark):
    rows = [*((i, "hot" if i % 2 else str(i)) for i in range(400)), *EDGE_CASE_ROWS]
    sharded = sharding.assign_shards(
        with_clashing_columns(make_documents(spark, rows)),
        uniform_shard_weights(4),
        "text",
    ).collect()
    assert Counter(row[:2] for row in sharded) == Counter(rows)
    assert len({row.shard for row in sharded if row.text == "hot"}) == 1
    assert_contiguous_slots(sharded)
    assert_clashing_columns_preserved(sharded)


def test_slots_are_independent_of_partitioning(spark, conf):
    docs = spark.range(2_000).toDF("doc_id")
    expected = sharding.assign_shards(docs, uniform_shard_weights(3)).collect()
    conf({"spark.sql.shuffle.partitions": 3})
    assert_same_rows(
        sharding.assign_shards(docs.repartition(5), uniform_shard_weights(3)), expected
    )


def test_shards_round_trip_through_parquet(spark, tmp_path):
    docs = make_documents(spark, EDGE_CASE_ROWS)
    sharding.write_shards(docs, uniform_shard_weights(3), str(tmp_path / "shards"))
    expected = sharding.assign_shards(docs, uniform_shard_weights(3)).drop("slot")
    assert_same_rows(spark.read.parquet(str(tmp_path / "shards")), expected)


def test_job_reassigns_rows_only_to_added_shard(spark, data_root):
    rows = queries.shard_assignment(spark, str(data_root / "sf0.01")).collect()
    assert {row.shard for row in rows} == set(range(queries.NUM_SHARDS))
    assert {row.grown_shard for row in rows if row.grown_shard != row.shard} == {
        queries.NUM_SHARDS
    }
    assert_contiguous_slots(rows)


def test_empty_input(spark):
    assert sharding.assign_shards(
        make_documents(spark, []), uniform_shard_weights(2)
    ).isEmpty()


@pytest.mark.parametrize("weights", [{}, {0: 0}, {0: float("nan")}])
def test_rejects_invalid_weights(spark, weights):
    with pytest.raises(ValueError):
        sharding.assign_shards(make_documents(spark, []), weights)
