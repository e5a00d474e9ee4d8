"""Tests for reshaping, validating, sampling, splitting and storing a corpus."""

from dataclasses import replace

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.ml.classification import LogisticRegression
from pyspark.sql.functions import col, floor

from tests.support import assert_rows, collect_sorted_rows
from textlens.jobs import prepare as preparing
from textlens.jobs.prepare import (
    PrepareConfig,
    RawLayout,
    load_texts,
    prepare,
    prepare_features,
)
from textlens.models.feature_state import FeatureState
from textlens.operators.corpus import (
    REQUIRED_FIELDS,
    invalid_rows,
    melt,
    union_with_origin,
    valid_rows,
)
from textlens.operators.sampling import (
    capped_sample,
    sample,
    split_name,
    split_papers,
    split_rows,
)
from textlens.queries.inputs import Inputs
from textlens.rules import TextRules
from textlens.sources.corpus import read_corpus, read_corpus_rules, write_corpus
from textlens.sources.small import create_local_dataframe
from textlens.sources.tables import SCHEMAS, read_table
from textlens.sources.wide_csv import stage_csv

LABELED_SCHEMA = "text string, label int, model string, source string"


@pytest.fixture
def ids(spark):
    return spark.range(20_000).select(col("id").alias("doc_id"))


@pytest.fixture
def config(tmp_path):
    (tmp_path / "raw").mkdir()
    (tmp_path / "raw" / "journal.csv").write_text(
        "original_abstract,jais_generated_abstract\n"
        'aa bb cc,"aa lengthy\nlengthy dd"\n'
        "the the aa, \n"
    )
    rules = TextRules(stop_words=("the",), min_tokens=3, hash_slots=64)
    return PrepareConfig(f"{tmp_path}/raw", f"{tmp_path}/corpus", rules=rules)


def test_melt_skips_missing_columns_and_blank_cells(spark):
    schema = "id int, original_abstract string, new_generated_abstract string"
    wide_df = create_local_dataframe(
        spark, [(1, " NA ", "\xa0\x1f"), (2, None, "x")], schema
    )
    melted_df = melt(
        wide_df, ["new_generated_abstract", "absent_generated_abstract"], keep=["id"]
    )
    assert_rows(melted_df, [(1, " NA ", 0, "human"), (2, "x", 1, "new")])
    with pytest.raises(ValueError, match="None of the text columns"):
        melt(wide_df.select("id"))


def test_union_of_valid_and_invalid_rows_equals_input(spark, odd_dir):
    labeled_df = read_table(spark, odd_dir, "labeled_texts")
    valid_df = valid_rows(labeled_df)
    assert_rows(
        valid_df.union(invalid_rows(labeled_df).drop("problem")),
        collect_sorted_rows(labeled_df),
    )
    assert not any(valid_df.schema[name].nullable for name in REQUIRED_FIELDS)


@pytest.mark.parametrize("field", REQUIRED_FIELDS)
def test_strict_validation_fails_on_null_even_in_unused_column(spark, field):
    row = {"text": "aa", "label": 1, "model": "m", "source": "s", field: None}
    with pytest.raises(SparkRuntimeException, match=f"null {field}"):
        valid_rows(
            create_local_dataframe(spark, [tuple(row.values())], LABELED_SCHEMA),
            strict=True,
        ).count()


def test_strict_validation_drops_non_null_invalid_rows(spark):
    rows = [("aa", 1, "", ""), (" ", 1, "m", "s"), ("aa", 2, "m", "s")]
    assert (
        collect_sorted_rows(
            valid_rows(create_local_dataframe(spark, rows, LABELED_SCHEMA), strict=True)
        )
        == rows[:1]
    )


def test_corpora_are_unioned_by_column_name(spark):
    first_df = create_local_dataframe(spark, [("aa", 1)] * 2, "text string, label int")
    second_df = create_local_dataframe(spark, [(0, "bb")], "label int, text string")
    union_df = union_with_origin({"first": first_df, "second": second_df})
    assert_rows(union_df, [("first", "aa", 1), ("first", "aa", 1), ("second", "bb", 0)])


def test_samples_are_nested_and_independent_of_partitioning(ids):
    half_sample = set(collect_sorted_rows(sample(ids, 0.5, seed=7)))
    assert len(half_sample) == pytest.approx(10_000, rel=0.03)
    assert (
        set(collect_sorted_rows(sample(ids.repartition(7), 0.5, seed=7))) == half_sample
    )
    assert set(collect_sorted_rows(sample(ids, 0.1, seed=7))) < half_sample
    assert set(collect_sorted_rows(sample(ids, 0.5, seed=8))) != half_sample
    capped_rows = collect_sorted_rows(capped_sample(ids, 20, 0.5, seed=7))
    assert len(capped_rows) == 20 and set(capped_rows) < half_sample


def test_papers_do_not_leak_across_splits(ids):
    split_df = split_papers(ids.withColumn("paper_id", floor(col("doc_id") / 4)))
    assert split_df.select("paper_id", "split").distinct().count() == 5_000
    sizes = dict(collect_sorted_rows(split_df.groupBy("split").count()))
    assert sizes == pytest.approx(
        {"train": 14_000, "validation": 3_000, "test": 3_000}, rel=0.1
    )


def test_rejects_invalid_split_and_sample_fractions(ids):
    with pytest.raises(ValueError, match="add up to 1"):
        split_name(col("doc_id"), shares=(0.7, 0.2, 0.2))
    with pytest.raises(ValueError, match="from 0 to 1"):
        sample(ids, 1.5, seed=7)


def test_prepare_overwrites_partial_or_complete_corpus(spark, config, tmp_path):
    (tmp_path / "corpus" / "_temporary").mkdir(parents=True)
    first_rows = collect_sorted_rows(prepare(spark, config).corpus)
    prepared = prepare(spark, config)
    assert collect_sorted_rows(prepared.corpus) == first_rows
    assert (prepared.n_loaded, prepared.n_cleaned, prepared.n_reloaded) == (3, 2, 2)
    assert_rows(
        prepared.corpus.select(
            "source", "model", "label", "tokens", "long_word_ratio", "n_lines"
        ),
        [
            ("journal", "human", 0, ["aa", "bb", "cc"], 0.0, 1),
            ("journal", "jais", 1, ["aa", "lengthy", "lengthy", "dd"], 0.5, 2),
        ],
    )
    assert read_corpus_rules(spark, config.corpus_path) == config.rules


@pytest.mark.parametrize("layout", [RawLayout.FILES, RawLayout.UNIFORM])
def test_single_large_file_is_repartitioned_across_all_cores(
    spark, config, tmp_path, layout
):
    (tmp_path / "raw" / "journal.csv").write_text(
        "original_abstract\n" + "aa bb cc\n" * 4000
    )
    prepare(spark, replace(config, layout=layout))
    rows_per_file = (
        spark.read.parquet(config.corpus_path).groupBy("_metadata.file_path").count()
    )
    n_cores = spark.sparkContext.defaultParallelism
    assert [n for _, n in collect_sorted_rows(rows_per_file)] == pytest.approx(
        [4000 / n_cores] * n_cores, abs=3
    )


@pytest.mark.parametrize("layout", [RawLayout.FILES, RawLayout.UNIFORM])
def test_evenly_sized_files_are_neither_shuffled_nor_sorted(
    spark, config, tmp_path, layout
):
    for name in ("journal", *range(11)):
        (tmp_path / "raw" / f"{name}.csv").write_text(
            "original_abstract\n" + "aa bb cc\n" * 50
        )
    texts = load_texts(spark, replace(config, layout=layout))
    plan = texts._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "Sort" not in plan
    assert texts.count() == 600


@pytest.mark.parametrize("layout", [RawLayout.FILES, RawLayout.UNIFORM])
def test_ids_and_splits_are_independent_of_core_count(
    spark, config, tmp_path, monkeypatch, layout
):
    lines = "".join(f"aa bb w{index}\n" for index in range(1200))
    (tmp_path / "raw" / "journal.csv").write_text("original_abstract\n" + lines)
    runs = []
    for n_cores in (1, 3, 8):
        monkeypatch.setattr(preparing, "core_count", lambda _: n_cores)
        corpus = split_papers(prepare(spark, replace(config, layout=layout)).corpus)
        runs.append(collect_sorted_rows(corpus, "doc_id", "text", "split"))
    assert runs[0] == runs[1] == runs[2] and len({row[0] for row in runs[0]}) == 1200


def test_duplicate_texts_are_distributed_across_splits(spark, config, tmp_path):
    rows = [
        (n, "s", f"aa bb w{n % 3 and n}", None, None, None, None) for n in range(3000)
    ]
    stage_csv(
        create_local_dataframe(spark, rows, SCHEMAS["paper_abstracts"]),
        f"{tmp_path}/staged",
    )
    config = replace(config, raw_path=f"{tmp_path}/staged", layout=RawLayout.STAGED)
    sizes = dict(
        collect_sorted_rows(
            split_rows(prepare(spark, config).corpus).groupBy("split").count()
        )
    )
    assert sizes == pytest.approx(
        {"train": 2100, "validation": 450, "test": 450}, abs=75
    )


def test_failed_run_preserves_previous_corpus_and_next_run_succeeds(
    spark, config, tmp_path
):
    original_rows = collect_sorted_rows(prepare(spark, config).corpus, "doc_id", "text")
    null_source_rows = [(1, None, "original_abstract\naa bb cc")]
    create_local_dataframe(
        spark, null_source_rows, SCHEMAS["csv_exports"]
    ).write.parquet(f"{tmp_path}/bad")
    with pytest.raises(Exception, match="null source"):
        prepare(
            spark, replace(config, raw_path=f"{tmp_path}/bad", layout=RawLayout.TABLE)
        )
    assert (
        collect_sorted_rows(read_corpus(spark, config.corpus_path), "doc_id", "text")
        == original_rows
    )
    assert not list(tmp_path.glob("corpus.*"))

    assert prepare(spark, config).n_reloaded == 2
    (backup_path,) = tmp_path.glob("corpus.replaced-*")
    assert (
        collect_sorted_rows(read_corpus(spark, str(backup_path)), "doc_id", "text")
        == original_rows
    )


def test_prepare_refuses_to_overwrite_non_corpus_paths(spark, config, tmp_path):
    for non_corpus_path in (config.raw_path, f"{config.raw_path}/journal.csv"):
        with pytest.raises(FileExistsError, match="left alone"):
            prepare(spark, replace(config, corpus_path=non_corpus_path))
    assert (tmp_path / "raw" / "journal.csv").exists()


def test_feature_table_is_mllib_compatible_in_same_session(spark, config, tmp_path):
    features_df, _ = prepare_features(
        spark, config, f"{tmp_path}/table", f"{tmp_path}/state"
    )
    predictions_df = (
        LogisticRegression(maxIter=3).fit(features_df).transform(features_df)
    )
    assert collect_sorted_rows(predictions_df, "label", "prediction") == [
        (0, 0.0),
        (1, 1.0),
    ]


def test_feature_table_and_state_are_saved(spark, config, tmp_path):
    _, state = prepare_features(spark, config, f"{tmp_path}/table", f"{tmp_path}/state")
    rows = spark.read.parquet(f"{tmp_path}/table").collect()
    assert sorted((row.label, row.features.size) for row in rows) == [(0, 67), (1, 67)]
    assert FeatureState.load(spark, f"{tmp_path}/state") == state


def test_partitioned_corpus_round_trip(spark, odd_dir, tmp_path):
    inputs = Inputs(spark, odd_dir)
    write_corpus(inputs.corpus(), inputs.rules, f"{tmp_path}/corpus", ["label"])
    reloaded_df = read_corpus(spark, f"{tmp_path}/corpus")
    assert (tmp_path / "corpus" / "label=1").is_dir()
    assert_rows(reloaded_df, collect_sorted_rows(inputs.corpus(), *reloaded_df.columns))
