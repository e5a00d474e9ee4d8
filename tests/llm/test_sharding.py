"""Tests for consistent hashing: shard balance, clockwise overflow and minimal reassignment."""

from bisect import bisect_left
from collections import Counter

import pytest
from pyspark.sql.functions import lit, shiftrightunsigned, xxhash64

from tests.llm.corpora import to_multiset, collect_multiset, documents, edge_case_rows
from textlens.llm.sharding import RING_BITS, HashRing, assign_shards, write_shards

N_ROWS = 6_001


@pytest.fixture(scope="module")
def ids(spark):
    return spark.range(N_ROWS).toDF("doc_id")


@pytest.fixture(scope="module")
def assigned(ids):
    return assign_shards(ids, HashRing(4))


def assert_balanced_and_contiguous(rows, n_shards):
    sizes = Counter(row.shard for row in rows)
    assert len(sizes) == n_shards and max(sizes.values()) - min(sizes.values()) <= 1
    expected_slots = [
        (shard, slot) for shard in range(n_shards) for slot in range(sizes[shard])
    ]
    assert sorted((row.shard, row.slot) for row in rows) == expected_slots


def test_shards_are_balanced_and_independent_of_partitioning(ids, assigned):
    assert_balanced_and_contiguous(assigned.collect(), 4)
    assert collect_multiset(
        assign_shards(ids.repartition(3), HashRing(4))
    ) == collect_multiset(assigned)


def test_adding_a_shard_reassigns_a_bounded_fraction_of_rows(ids, assigned):
    resharded_df = assign_shards(ids, HashRing(5)).drop("slot")
    assert resharded_df.exceptAll(assigned.drop("slot")).count() < 0.3 * N_ROWS


def test_overflow_skips_only_full_shards(ids):
    ring = HashRing(5, virtual_nodes=2, slack=0.1)
    position = shiftrightunsigned(xxhash64("doc_id"), 64 - RING_BITS)
    rows = assign_shards(ids, ring).select(position, "shard").collect()
    sizes, (points, owners) = Counter(shard for _, shard in rows), zip(*ring.points())
    free_slots = [
        capacity - sizes[shard]
        for shard, capacity in enumerate(ring.capacities(N_ROWS))
    ]
    assert min(free_slots) == 0 < max(free_slots)
    for position, shard in rows:
        probe_order = (owners * 2)[bisect_left(points, position) :]
        assert not any(
            free_slots[skipped] for skipped in probe_order[: probe_order.index(shard)]
        )


def test_writes_edge_case_and_duplicate_rows_to_balanced_shards(spark, tmp_path):
    rows = edge_case_rows() + [(5, "copy")] * 40
    docs = documents(spark, rows).withColumns({"shard": lit("theirs"), "turn": lit(1)})
    assigned_df = assign_shards(docs, HashRing(3))
    write_shards(assigned_df, f"{tmp_path}/shards", rows_per_file=8)
    written_df = spark.read.parquet(f"{tmp_path}/shards")
    assert_balanced_and_contiguous(written_df.collect(), 3)
    assert collect_multiset(written_df, "doc_id", "text") == to_multiset(rows)


def test_empty_input_and_invalid_shard_count(no_documents):
    assert assign_shards(no_documents, HashRing(8)).collect() == []
    with pytest.raises(ValueError, match="needs a shard"):
        HashRing(0)
