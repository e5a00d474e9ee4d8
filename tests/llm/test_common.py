"""Tests for word hashing, row grouping, block shuffles and connected components."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tests.llm import brute_force
from tests.llm.corpora import edge_case_rows
from textlens.llm.common import graph
from textlens.llm.common.arrays import sorted_groups
from textlens.llm.common.blocks import (
    BlockTable,
    process_shard_requests,
    restore_request_order,
)
from textlens.llm.common.texts import (
    NON_WHITESPACE_PATTERN,
    TokenizedTexts,
    byte_window_hashes,
)
from textlens.llm.common.workspace import WRITE_SETTINGS, CheckpointWorkspace
from textlens.plans import partitioning
from textlens.plans.partitioning import run_in_parallel
from textlens.sources.paths import exists
from textlens.sources.small import create_local_dataframe


def assert_one_to_one(values, hashes):
    pairs = set(zip(values, hashes.tolist(), strict=True))
    assert len(pairs) == len(set(values)) == len(set(hashes.tolist()))


def test_words_map_one_to_one_to_hashes():
    texts = [text for _, text in edge_case_rows()] + [
        "abcdefgh abcdefgh\0 abcdefghI abcdefghi",
        "x",
    ]
    words = TokenizedTexts.split(
        pa.array(["skipped", *texts])[1:], NON_WHITESPACE_PATTERN
    )
    expected = [brute_force.split_words(text) for text in texts]
    assert words.counts.tolist() == [len(doc_words) for doc_words in expected]
    assert_one_to_one(
        [word for doc_words in expected for word in doc_words], words.hashes()
    )


@pytest.mark.parametrize("width", [3, 8, 9, 36, 50])
def test_byte_windows_map_one_to_one_to_hashes(width):
    data = bytes(random.Random(width).choices(b"\0\0\0\0\0\0\0\xff", k=20_000))
    hashes = byte_window_hashes(np.frombuffer(data, np.uint8), width)
    assert_one_to_one(brute_force.sliding_windows(data, width), hashes)


def test_sorted_groups_handles_columns_too_wide_for_one_key():
    rows = np.random.default_rng(0).choice([0, 7, 2**40, 2**62], (500, 4))
    distinct_indices, group_ids = sorted_groups(*rows.T)
    assert rows[distinct_indices].tolist() == np.unique(rows, axis=0).tolist()
    assert (rows[distinct_indices][group_ids] == rows).all()


def test_responses_preserve_request_order_without_shuffling_blocks(spark):
    def build_block(rows):
        return {"values": rows["id"].to_numpy()}

    def build_requests(block):
        return block["values"] % 7, [block["values"]]

    def attach_responses(block, response_batches):
        return block["values"], *restore_request_order(
            response_batches, block["values"] % 7
        )

    blocks = BlockTable.cut(
        spark.range(-500, 500).withColumn("text", lit("text")), build_block, 300
    )
    responses = process_shard_requests(
        blocks.send(build_requests),
        lambda shard, columns: [columns[0] * shard],
        max_entries=40,
    )
    result = blocks.meet(responses, attach_responses, "value long, answer long")
    assert result._jdf.queryExecution().executedPlan().toString().count("Exchange") == 2
    assert sorted(result.collect()) == [
        (value, value * (value % 7)) for value in range(-500, 500)
    ]
    assert not spark.catalog.listTables()


def test_workspace_restores_settings_and_deletes_files_after_concurrent_writes(spark):
    original_settings = list(map(spark.conf.get, WRITE_SETTINGS))
    with CheckpointWorkspace(spark) as workspace:
        tables = run_in_parallel(
            spark, lambda n: workspace.store(spark.range(n)), range(8)
        )
        checkpoint_file = tables[7].inputFiles()[0]
    assert list(
        map(spark.conf.get, WRITE_SETTINGS)
    ) == original_settings and not exists(spark, checkpoint_file)


def test_components_of_a_long_chain_and_a_hub(spark):
    chain = random.Random(0).sample(range(100), 100)
    edges = [*zip(chain, chain[1:]), *((399, node) for node in range(100, 399))]
    with CheckpointWorkspace(spark) as workspace:
        edges_df = create_local_dataframe(spark, edges, "high long, low long")
        components = sorted(graph.connected_components(edges_df, workspace).collect())
    expected_roots = brute_force.connected_components(400, edges)
    assert components == [
        (node, root) for node, root in enumerate(expected_roots) if node != root
    ]


def test_components_merge_across_edge_partitions(spark, monkeypatch):
    monkeypatch.setattr(graph, "EDGES_PER_MERGE", 20)
    test_components_of_a_long_chain_and_a_hub(spark)


def test_link_buckets_connects_all_matches_with_few_comparisons(spark, monkeypatch):
    monkeypatch.setattr(partitioning, "MAX_BROADCAST_ROWS", 0)
    values = [1_000, 1_002, 1_004, 2_000, 3_000, 3_001, 4, 2, *[0] * 600]
    members = [(0, node, value) for node, value in enumerate(values)]
    members = create_local_dataframe(
        spark, members, "bucket long, node long, traits long"
    )
    comparison_counts = []

    def verify_pairs(pairs):
        comparison_counts.append(pairs.count())
        joined_df = graph.with_both_sides(pairs, members.drop("bucket"))
        return joined_df.filter(F.abs(col("left") - col("right")) <= 2).select(
            "high", "low"
        )

    with CheckpointWorkspace(spark) as workspace:
        components = graph.link_buckets(
            members, lambda *_: lit(True), verify_pairs, workspace
        ).collect()
    pairs = combinations(range(len(values)), 2)
    edges = [
        (left, right) for left, right in pairs if abs(values[left] - values[right]) <= 2
    ]
    expected_roots = brute_force.connected_components(len(values), edges)
    assert sorted(components) == [
        (node, root) for node, root in enumerate(expected_roots) if node != root
    ]
    assert sum(comparison_counts) < 10 * len(values)


def test_link_buckets_needs_few_comparisons_when_representative_is_unmatched(spark):
    values = [*[0] * 300, *[10] * 300, 1_000]
    members = [(0, node, value) for node, value in enumerate(values)]
    members = create_local_dataframe(
        spark, members, "bucket long, node long, traits long"
    )
    comparison_counts = []

    def verify_pairs(pairs):
        comparison_counts.append(pairs.count())
        return pairs

    with CheckpointWorkspace(spark) as workspace:
        components = graph.link_buckets(
            members, lambda a, b: a == b, verify_pairs, workspace
        ).collect()
    assert sorted(components) == [
        (node, node // 300 * 300) for node in range(600) if node % 300
    ]
    assert sum(comparison_counts) < 10 * len(values)


def test_unmatched_node_comparisons_are_deduplicated_across_buckets(spark, monkeypatch):
    original_pair_fn = graph._stray_pairs
    membership_counts = []

    def counting_pair_fn(memberships, *args, **kwargs):
        membership_counts.append(memberships.count())
        return original_pair_fn(memberships, *args, **kwargs)

    def verify_pairs(pairs):
        return pairs.filter("low > 1 OR (low = 1 AND high = 7)")

    monkeypatch.setattr(graph, "_stray_pairs", counting_pair_fn)
    members = [(bucket, node, 0) for bucket in range(30) for node in range(50)]
    members = create_local_dataframe(
        spark, members, "bucket long, node long, traits long"
    )
    with CheckpointWorkspace(spark) as workspace:
        components = graph.link_buckets(
            members, lambda *_: lit(True), verify_pairs, workspace
        ).collect()
    assert sorted(components) == [(node, 1) for node in range(2, 50)]
    assert sum(membership_counts) == 50


def test_link_buckets_does_not_force_broadcast(spark, monkeypatch):
    broadcasts = []
    monkeypatch.setattr(F, "broadcast", lambda df: broadcasts.append(df) or df)
    members = [(0, node, node % 2) for node in range(4)]
    members = create_local_dataframe(
        spark, members, "bucket long, node long, traits long"
    )
    with CheckpointWorkspace(spark) as workspace:
        components_df = graph.link_buckets(
            members, lambda a, b: a == b, lambda pairs: pairs, workspace
        )
        assert sorted(components_df.collect()) == [(2, 0), (3, 1)]
    assert not broadcasts


def test_workspace_store_trims_driver_memory(spark, monkeypatch):
    trim_calls = []
    monkeypatch.setattr(
        "textlens.llm.common.workspace.trim_driver_memory", trim_calls.append
    )
    with CheckpointWorkspace(spark) as workspace:
        workspace.store(spark.range(3))
    assert trim_calls == [spark]
