"""Text preprocessing queries over all labelled texts, valid or not, and vocabulary statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join

from textlens.operators import sketches, vocabulary
from textlens.operators.text import (
    add_bigrams,
    add_clean_text,
    add_stylometry,
    add_token_filter_counts,
    add_tokens,
)
from textlens.queries.inputs import Inputs
from textlens.rules import TextRules


def normalize_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize letter variants and remove diacritics, unsupported symbols and extra whitespace."""
    texts = Inputs(spark, data_dir).texts("labeled_texts")
    return add_clean_text(texts, TextRules()).select("doc_id", "clean_text")


def tokenize_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each text and count the single-character tokens and stop words removed."""
    inputs = Inputs(spark, data_dir)
    return add_token_filter_counts(inputs.texts("labeled_texts"), inputs.rules).select(
        "doc_id",
        array_join("tokens", " ").alias("tokens"),
        "n_tokens",
        "n_single",
        "n_stop",
    )


def stop_word_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tokens each stop word removes, or misses because the list is not normalized."""
    inputs = Inputs(spark, data_dir)
    texts = inputs.texts("labeled_texts")
    stop_words = inputs.table("stop_words")
    return vocabulary.count_stop_word_hits(texts, stop_words, TextRules())


def document_bigrams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text's bigrams in order."""
    inputs = Inputs(spark, data_dir)
    with_bigrams = add_bigrams(add_tokens(inputs.texts("labeled_texts"), inputs.rules))
    return with_bigrams.select(
        "doc_id", array_join("bigrams", " ").alias("bigrams"), "n_bigrams"
    )


def document_stylometry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each text's token count, long-word ratio, line count and type-token ratio."""
    inputs = Inputs(spark, data_dir)
    features = add_stylometry(
        add_tokens(inputs.texts("labeled_texts"), inputs.rules), inputs.rules
    )
    return features.select(
        "doc_id", "n_tokens", "long_word_ratio", "n_lines", "type_token_ratio"
    )


def top_unigrams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 25 most frequent tokens in the cleaned corpus."""
    return vocabulary.most_frequent_tokens(Inputs(spark, data_dir).corpus())


def top_bigrams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most frequent bigrams in the cleaned corpus."""
    return vocabulary.most_frequent_bigrams(Inputs(spark, data_dir).corpus())


def top_terms_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 25 most frequent tokens per journal, with their document frequencies."""
    return vocabulary.most_frequent_tokens_by(
        Inputs(spark, data_dir).corpus(), "source"
    )


def distinctive_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 25 most distinctive tokens for each class, generated and human."""
    return vocabulary.most_distinctive_tokens(Inputs(spark, data_dir).corpus())


def approx_vocabulary_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct token and bigram counts per author and overall, to size the hash space."""
    return sketches.estimate_vocabulary(Inputs(spark, data_dir).corpus())


def approx_frequent_bigrams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which bigrams account for at least 0.05% of each author's bigram occurrences."""
    return sketches.estimate_frequent_bigrams(Inputs(spark, data_dir).corpus())
