"""Queries that profile corpus composition and stylometry by class and author."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from textlens.operators import distributions, profile
from textlens.operators.corpus import valid_rows
from textlens.operators.text import add_stylometry, clean_texts
from textlens.queries.inputs import Inputs
from textlens.rules import STYLE_FEATURES


def profile_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the cleaned corpus; report class balance, authors, type-token ratio and top n-grams."""
    return profile.corpus_report(Inputs(spark, data_dir).stored_corpus())


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and percentage of human and generated texts in the cleaned corpus."""
    return profile.label_shares(Inputs(spark, data_dir).corpus())


def source_model_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid texts before cleaning, grouped and sorted by source journal and author."""
    valid_df = valid_rows(Inputs(spark, data_dir).table("labeled_texts"))
    return profile.count_docs(valid_df, "source", "model").orderBy("source", "model")


def model_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cleaned texts per author (human or generator model), ranked by ascending count."""
    return profile.author_counts(Inputs(spark, data_dir).corpus())


def style_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean token count, long-word ratio, line count and type-token ratio per class."""
    return profile.mean_style(Inputs(spark, data_dir).corpus())


def token_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a per-class histogram of token counts with 50 equal-width bins."""
    return distributions.equal_width_histogram(
        Inputs(spark, data_dir).corpus(), "n_tokens", 50
    )


def long_word_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a per-class histogram of long-word ratios with 40 equal-width bins."""
    corpus_df = Inputs(spark, data_dir).corpus()
    return distributions.equal_width_histogram(corpus_df, "long_word_ratio", 40)


def line_count_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a per-class histogram with one bin per line count."""
    return distributions.count_histogram(Inputs(spark, data_dir).corpus(), "n_lines")


def describe_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize long-word ratio and line count by class: mean, stddev, range, exact quartiles."""
    return distributions.describe(
        Inputs(spark, data_dir).corpus(), ["long_word_ratio", "n_lines"]
    )


def approx_style_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute stylometric feature quartiles per journal and class, without sorting the texts."""
    corpus_df = Inputs(spark, data_dir).corpus()
    return distributions.nearest_rank_quartiles(
        corpus_df, ["source", "label"], STYLE_FEATURES
    )


def paired_style_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each generator's stylometric features with the human abstract of the same paper."""
    inputs = Inputs(spark, data_dir)
    return profile.style_gaps(inputs.texts("paper_abstracts"), inputs.rules)


def incoming_style_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure daily style and vocabulary drift of incoming texts against the cleaned corpus."""
    inputs = Inputs(spark, data_dir)
    incoming_df = clean_texts(inputs.texts("incoming_texts"), inputs.rules)
    return profile.daily_drift(
        add_stylometry(incoming_df, inputs.rules), inputs.corpus()
    )
