"""Tests for the physical plans and materialization behaviour the library needs in order to scale."""

import re
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, exp, sin, spark_partition_id, when

from tests.support import (
    assert_matches_sql,
    assert_rows,
    collect_sorted_rows,
    load_reference_sql,
)
from textlens.models import bayes
from textlens.operators import profile
from textlens.plans import ordering, partitioning
from textlens.plans.ordering import running_totals, add_range_bucket
from textlens.plans.partitioning import spread, task_count
from textlens.plans.scratch import CHECKPOINT_SETTING, materialize, create_scratch_dir
from textlens.queries import catalog
from textlens.sources.tables import SCHEMAS, table_path

QUERIES = catalog()


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def create_session(spark, settings):
    session = spark.newSession()
    for name, value in settings.items():
        session.conf.set(name, value)
    return session


@pytest.fixture(scope="module")
def as_if_large(spark):
    """Return a session that simulates large tables: tiny partitions and no auto-broadcast joins."""
    settings = {
        "spark.sql.files.maxPartitionBytes": "16k",
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    return create_session(spark, settings)


@pytest.fixture(scope="module")
def split_dir(sample_dir, tmp_path_factory):
    """Write copies of the sample tables with many Parquet row groups to mimic large tables."""
    output_dir = tmp_path_factory.mktemp("split")
    for name in SCHEMAS:
        pq.write_table(
            pq.read_table(table_path(sample_dir, name)),
            table_path(output_dir, name),
            100,
        )
    return str(output_dir)


@pytest.mark.parametrize(
    ("name", "n_shuffles"),
    [
        ("tokenize_corpus", 0),
        ("document_stylometry", 0),
        ("sample_rows", 0),
        ("split_by_paper", 0),
        ("hashed_term_counts", 0),
        ("score_batch", 0),
        ("stage_counts", 1),
        ("style_by_class", 1),
        ("top_unigrams", 1),
        ("top_bigrams", 1),
        ("generated_share_by_feed", 1),
        ("compare_saved_detectors", 1),
        ("top_terms_by_source", 2),
        ("idf_weights", 2),
        ("approx_frequent_bigrams", 2),
    ],
)
def test_texts_are_tokenized_once_before_any_shuffle(
    as_if_large, split_dir, name, n_shuffles
):
    plan = get_executed_plan(QUERIES[name](as_if_large, split_dir))
    assert (plan.count("translate("), plan.count("regexp_extract_all(")) == (1, 1)
    assert plan.count("Exchange") == n_shuffles
    assert "Exchange" not in plan[plan.index("regexp_extract_all(") :]
    assert not re.search("Python|Arrow|Cartesian|NestedLoop", plan)


def test_prunes_unused_columns_and_pushes_down_filters(spark, sample_dir):
    plan = get_executed_plan(QUERIES["class_balance"](spark, sample_dir))
    assert "paper_id" not in plan and "regexp_replace" not in plan
    assert re.search(r"PushedFilters: \[.*In\(label", plan)


def test_top_terms_applies_window_group_limit_before_shuffle(spark, sample_dir):
    plan = get_executed_plan(QUERIES["top_terms_by_source"](spark, sample_dir))
    assert re.search("WindowGroupLimit .* 25, Partial", plan)


@pytest.mark.parametrize(
    "name",
    [
        "roc_curve",
        "long_word_histogram",
        "unseen_generator_recall",
        "attribute_generator",
    ],
)
def test_joins_match_reference_sql_with_broadcast_disabled(
    as_if_large, odd_dir, monkeypatch, name
):
    monkeypatch.setattr(partitioning, "MAX_BROADCAST_ROWS", 0)
    result_df = QUERIES[name](as_if_large, odd_dir)
    assert not re.search("Broadcast|Cartesian", get_executed_plan(result_df))
    assert_matches_sql(result_df.toArrow(), load_reference_sql(QUERIES[name]), odd_dir)


@pytest.fixture
def stored_tables(monkeypatch):
    """Capture the intermediate DataFrames that a query materializes."""
    captured = []
    for module in (bayes, ordering, profile):
        monkeypatch.setattr(
            module, "materialize", lambda df: captured.append(df) or materialize(df)
        )
    return captured


@pytest.mark.parametrize(
    "name",
    ["cross_validate_naive_bayes", "unseen_generator_recall", "attribute_generator"],
)
def test_naive_bayes_scores_without_joining_or_shuffling_documents(
    as_if_large, odd_dir, stored_tables, name
):
    result_df = QUERIES[name](as_if_large, odd_dir)
    plan = get_executed_plan(
        result_df if name == "attribute_generator" else stored_tables[-1]
    )
    assert "term_counts" in plan
    assert not re.search(r"Join|hashpartitioning\([^)]*(slot|doc_id)", plan)


def test_drift_materializes_only_aggregates(spark, odd_dir, stored_tables):
    QUERIES["incoming_style_drift"](spark, odd_dir)
    assert [
        ("count" in df.columns, "tokens" in df.columns) for df in stored_tables
    ] == [(True, False)] * 2


def test_quartile_counts_use_hash_aggregate(spark, odd_dir, stored_tables):
    result_df = QUERIES["approx_style_quantiles"](spark, odd_dir)
    (counts_df,) = stored_tables
    assert not re.search("Sort|ObjectHashAggregate", get_executed_plan(counts_df))
    assert "regexp_extract_all" not in get_executed_plan(result_df)


def test_range_buckets_are_balanced_on_skewed_data(spark):
    skewed_df = spark.range(32_000).select(exp(-col("id") / 50).alias("x"))
    sizes = [
        n
        for _, n in collect_sorted_rows(
            add_range_bucket(skewed_df, "x").groupBy("value_range").count()
        )
    ]
    assert len(sizes) >= 16 and max(sizes) <= 1.5 * 32_000 / len(sizes)


@pytest.mark.parametrize("descending", [False, True])
def test_running_totals_match_window_sums(spark, descending):
    key = when(col("id") % 3 > 0, col("id") % 3).alias("key")
    counts_df = spark.range(3_000).select(
        key, sin("id").alias("x"), (col("id") % 7).alias("n")
    )
    group_window = Window.partitionBy("key")
    ordered_window = group_window.orderBy(desc("x") if descending else "x")
    expected_df = counts_df.select(
        "*", F.sum("n").over(ordered_window), F.sum("n").over(group_window)
    )
    assert_rows(
        running_totals(counts_df, ["key"], "x", ["n"], descending),
        collect_sorted_rows(expected_df),
    )


def test_only_small_scans_are_repartitioned(spark):
    n_cores = spark.sparkContext.defaultParallelism
    partitioned_df = spark.range(100, numPartitions=n_cores)
    assert spread(partitioned_df) is partitioned_df
    assert spread(spark.range(100, numPartitions=1)).rdd.getNumPartitions() == n_cores
    assert [task_count(n, (10, 1000)) for n in (0, 25, 1000, 10**6)] == [1, 2, 8, 1000]


@pytest.mark.parametrize(
    ("row_group_size", "is_shuffled"), [(60_000, True), (5_000, False)]
)
def test_large_file_is_partitioned_across_all_cores(
    spark, tmp_path, row_group_size, is_shuffled
):
    table = pa.table(
        {"id": range(60_000), "text": [f"{n:0300}" for n in range(60_000)]}
    )
    path = f"{tmp_path}/large table.parquet"
    pq.write_table(
        table, path, row_group_size, compression="none", use_dictionary=False
    )
    df = spread(spark.read.parquet(path))
    n_nonempty_partitions = df.select(spark_partition_id()).distinct().count()
    assert (n_nonempty_partitions, "Exchange" in get_executed_plan(df)) == (
        partitioning.core_count(spark),
        is_shuffled,
    )


def test_materialize_writes_to_configured_checkpoint_dir(spark, tmp_path):
    session = create_session(
        spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": False}
    )
    session.conf.set(CHECKPOINT_SETTING, str(tmp_path))
    materialized_df = materialize(session.range(3))
    assert collect_sorted_rows(materialized_df) == [(0,), (1,), (2,)]
    assert all(str(tmp_path) in file for file in materialized_df.inputFiles())


def test_scratch_dir_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        create_scratch_dir(SimpleNamespace(sparkContext=context, conf={}))
