"""Queries for each stage of the 4,099-feature vector: hashed counts, IDF and scaled stylometry."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, inline

from textlens.functions.vectors import vector_entries
from textlens.models.feature_state import FeatureState, fit_scale_factors
from textlens.operators.features import (
    add_raw_features,
    add_term_counts,
    scale_stylometry,
    store_raw_features,
)
from textlens.operators.text import clean_texts
from textlens.operators.vocabulary import summarize_slots
from textlens.plans.scratch import create_scratch_dir
from textlens.queries.inputs import Inputs


def hashed_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each cleaned text's term counts across the 4,096 hash slots."""
    inputs = Inputs(spark, data_dir)
    return (
        add_term_counts(inputs.corpus(), inputs.rules)
        .select("doc_id", inline(vector_entries(col("term_counts"))))
        .select("doc_id", "slot", col("value").cast("int").alias("n_occurrences"))
    )


def idf_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the document frequency and IDF of each hash slot in the cleaned corpus."""
    inputs = Inputs(spark, data_dir)
    factors_df = fit_scale_factors(
        add_raw_features(inputs.corpus(), inputs.rules), inputs.rules
    )
    idf_df = factors_df.filter(col("slot") < inputs.rules.hash_slots)
    return idf_df.withColumnRenamed("factor", "idf")


def scaled_stylometry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale each cleaned text's three stylometric features by their corpus standard deviations."""
    return scale_stylometry(Inputs(spark, data_dir).corpus(), "doc_id")


def feature_vectors(
    spark: SparkSession, data_dir: str, save_to: str | None = None
) -> DataFrame:
    """Fit the feature state on the cleaned corpus, save it, and return non-zero values per text."""
    inputs = Inputs(spark, data_dir)
    raw_df = store_raw_features(inputs.corpus(), inputs.rules, "doc_id", "label")
    state = FeatureState.fit(raw_df, inputs.rules)
    state.save(spark, f"{save_to or create_scratch_dir(spark)}/state")
    return state.nonzero_cells(raw_df, "doc_id", "label").select(
        "doc_id", "slot", "label", "value"
    )


def apply_fitted_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the feature state on the corpus, save and reload it, then transform incoming texts."""
    inputs = Inputs(spark, data_dir)
    state_dir = f"{create_scratch_dir(spark)}/state"
    fitted_state = FeatureState.fit(
        add_raw_features(inputs.corpus(), inputs.rules), inputs.rules
    )
    fitted_state.save(spark, state_dir)

    state = FeatureState.load(spark, state_dir)
    incoming_df = clean_texts(inputs.texts("incoming_texts"), state.rules)
    return state.nonzero_cells(add_raw_features(incoming_df, state.rules), "record_id")


def slot_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the tokens in each hash slot, to interpret weights and assess hash collisions."""
    inputs = Inputs(spark, data_dir)
    return summarize_slots(inputs.corpus(), inputs.rules)
