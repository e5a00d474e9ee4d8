"""Tests for feature hashing, fitting and scaling."""

import numpy as np
import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import IDF, StandardScaler, VectorAssembler
from pyspark.sql.functions import col, sin

from tests.support import assert_rows, collect_sorted_rows
from textlens.functions.moments import sample_stddev
from textlens.models.feature_state import FeatureState
from textlens.operators.features import (
    add_raw_features,
    add_token_slot,
    scale_stylometry,
    store_raw_features,
)
from textlens.operators.text import add_tokens
from textlens.queries.inputs import Inputs
from textlens.rules import STYLE_FEATURES, TextRules
from textlens.sources.small import create_local_dataframe


def build_raw_features(spark, *texts):
    texts_df = create_local_dataframe(
        spark, enumerate(texts), "doc_id int, text string"
    )
    return add_raw_features(add_tokens(texts_df, TextRules()), TextRules())


def test_tokens_hash_to_expected_slots(spark):
    expected_slots = {
        "ab": 3655,
        "abc": 3688,
        "data": 991,
        "spark": 1526,
        "\u0628\u062d\u062b": 2924,
    }
    tokens_df = create_local_dataframe(
        spark, [(token,) for token in expected_slots], "token string"
    )
    assert_rows(add_token_slot(tokens_df, TextRules()), expected_slots.items())


def test_vectors_and_nonzero_cells_match_mllib_idf_and_numpy_scaling(spark, odd_dir):
    inputs = Inputs(spark, odd_dir)
    raw_df = store_raw_features(inputs.corpus(), inputs.rules, "doc_id")
    state = FeatureState.fit(raw_df, inputs.rules)
    tfidf_df = (
        IDF(inputCol="term_counts", outputCol="tfidf").fit(raw_df).transform(raw_df)
    )
    rows = state.add_vectors(tfidf_df).collect()

    style = np.array([[row[name] for name in STYLE_FEATURES] for row in rows])
    expected = np.hstack(
        [[row.tfidf.toArray() for row in rows], style / style.std(axis=0, ddof=1)]
    )
    np.testing.assert_allclose([row.features.toArray() for row in rows], expected)
    expected_cells = [
        (rows[i].doc_id, int(j), float(expected[i, j]))
        for i, j in np.argwhere(expected)
    ]
    assert_rows(state.nonzero_cells(raw_df, "doc_id"), expected_cells)


def test_constant_features_scale_to_zero(spark):
    raw_df = build_raw_features(spark, *["aa bb lengthy"] * 7)
    assert FeatureState.fit(raw_df, TextRules()).nonzero_cells(raw_df).isEmpty()
    assert set(collect_sorted_rows(scale_stylometry(raw_df))) == {(0.0, 0.0, 0.0)}


def test_stddev_of_constant_values_is_zero_across_partitions(spark):
    df = spark.range(10_000, numPartitions=7).select(sin(col("id") % 97).alias("x"))
    assert set(
        collect_sorted_rows(
            df.groupBy("x").agg(sample_stddev(col("x")).alias("d")), "d"
        )
    ) == {(0.0,)}


def test_feature_state_from_pipeline_matches_mllib_vectors(spark):
    raw_df = build_raw_features(spark, "aa bb lengthy", "aa cc dd ee", "bb bb")
    stages = [
        IDF(inputCol="term_counts", outputCol="weighted"),
        VectorAssembler(inputCols=list(STYLE_FEATURES), outputCol="style"),
        StandardScaler(inputCol="style", outputCol="scaled"),
        VectorAssembler(inputCols=["weighted", "scaled"], outputCol="expected"),
    ]
    pipeline_model = Pipeline(stages=stages).fit(raw_df)
    state = FeatureState.from_pipeline(pipeline_model, TextRules())
    for row in state.add_vectors(pipeline_model.transform(raw_df)).collect():
        np.testing.assert_allclose(row.features.toArray(), row.expected.toArray())
    with pytest.raises(ValueError, match="StandardScaler"):
        FeatureState.from_pipeline(
            PipelineModel(pipeline_model.stages[:1]), TextRules()
        )


def test_style_features_scale_to_zero_for_single_document(spark):
    raw_df = build_raw_features(spark, "aa bb lengthy")
    assert FeatureState.fit(raw_df, TextRules()).factors[-3:] == (0.0, 0.0, 0.0)
    assert collect_sorted_rows(scale_stylometry(raw_df)) == [(0.0, 0.0, 0.0)]


def test_save_overwrites_existing_feature_state(spark, tmp_path):
    old_state = FeatureState(TextRules(hash_slots=1), (1.0, 2.0, 3.0, 4.0))
    rules = TextRules(("\u0641\u064a", "a\nb"), hash_slots=1)
    new_state = FeatureState(rules, (0.1, 1e-300, 0.0, 1 / 3))
    for state in (old_state, new_state):
        state.save(spark, f"{tmp_path}/state")
    assert FeatureState.load(spark, f"{tmp_path}/state") == new_state
