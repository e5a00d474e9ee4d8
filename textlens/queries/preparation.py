"""Queries that ingest raw data, clean it and split the resulting corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join

from textlens.jobs.prepare import PrepareConfig, RawLayout, prepare, prepare_features
from textlens.operators.corpus import (
    count_stages,
    invalid_rows,
    melt,
    union_with_origin,
    valid_rows,
)
from textlens.operators.features import summarize_vectors
from textlens.operators.sampling import capped_sample, sample, split_papers, split_rows
from textlens.plans.scratch import create_scratch_dir
from textlens.queries.inputs import Inputs
from textlens.sources.tables import table_path
from textlens.sources.wide_csv import parse_csv_files, read_staged_csv, stage_csv

_LABELED_COLUMNS = ("paper_id", "text", "label", "model", "source")


def _export_config(spark: SparkSession, data_dir: str, folder: str) -> PrepareConfig:
    raw_path = table_path(data_dir, "csv_exports")
    rules = Inputs(spark, data_dir).rules
    return PrepareConfig(raw_path, f"{folder}/corpus", RawLayout.TABLE, rules)


def stage_raw_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the wide table as CSV and read it back. Staging runs twice and is idempotent."""
    wide_df = Inputs(spark, data_dir).table("paper_abstracts")
    staging_dir = f"{create_scratch_dir(spark)}/raw"
    stage_csv(wide_df, staging_dir)
    stage_csv(wide_df, staging_dir)
    return read_staged_csv(spark, staging_dir)


def read_wide_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all CSV exports into one typed DataFrame, using each file's own header."""
    return parse_csv_files(Inputs(spark, data_dir).texts("csv_exports"))


def prepare_corpus(
    spark: SparkSession, data_dir: str, save_to: str | None = None
) -> DataFrame:
    """Build and save a cleaned corpus from the CSV exports, and return its texts and stylometry."""
    config = _export_config(spark, data_dir, save_to or create_scratch_dir(spark))
    return prepare(spark, config).corpus.select(
        "paper_id",
        "source",
        "model",
        "label",
        "clean_text",
        "n_tokens",
        "long_word_ratio",
        "n_lines",
    )


def prepare_feature_table(
    spark: SparkSession, data_dir: str, save_to: str | None = None
) -> DataFrame:
    """Build and save a training table from the CSV exports, and summarize each feature vector."""
    output_dir = save_to or create_scratch_dir(spark)
    config = _export_config(spark, data_dir, output_dir)
    features_df, state = prepare_features(
        spark, config, f"{output_dir}/features", f"{output_dir}/state"
    )
    return summarize_vectors(features_df, state.rules, "paper_id", "model", "label")


def melt_labeled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the wide table into one labelled row per non-blank abstract."""
    return melt(Inputs(spark, data_dir).table("paper_abstracts")).select(
        *_LABELED_COLUMNS
    )


def validate_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first validation error for each invalid labelled text."""
    return invalid_rows(Inputs(spark, data_dir).table("labeled_texts")).select(
        "doc_id", "problem"
    )


def union_corpora(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the unpivoted wide table with the valid labelled texts, without deduplicating."""
    valid_df = valid_rows(Inputs(spark, data_dir).table("labeled_texts")).select(
        *_LABELED_COLUMNS
    )
    return union_with_origin(
        {"paper_abstracts": melt_labeled(spark, data_dir), "labeled_texts": valid_df}
    )


def clean_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize and tokenize valid texts, then save and reload those with at least five tokens."""
    corpus_df = Inputs(spark, data_dir).stored_corpus()
    return corpus_df.withColumn("tokens", array_join("tokens", " "))


def sample_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a 50% sample of the cleaned corpus, seeded for reproducibility."""
    sample_df = sample(Inputs(spark, data_dir).corpus(), fraction=0.5, seed=7)
    return sample_df.select("doc_id", "label", "n_tokens")


def take_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic sample of up to 20 valid raw texts for spot checks."""
    valid_df = valid_rows(Inputs(spark, data_dir).table("labeled_texts"))
    return capped_sample(valid_df, cap=20, fraction=0.005, seed=11).select(
        "doc_id", "text", "label"
    )


def split_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the cleaned corpus by row into train, validation and test sets (about 70/15/15)."""
    return split_rows(Inputs(spark, data_dir).corpus()).select(
        "doc_id", "label", "split"
    )


def split_by_paper(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the cleaned corpus, keeping each paper and its generated versions in the same split."""
    corpus_df = Inputs(spark, data_dir).corpus()
    return split_papers(corpus_df).select("doc_id", "paper_id", "label", "split")


def stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row counts after loading, validation and cleaning, and for each split."""
    inputs = Inputs(spark, data_dir)
    return count_stages(inputs.texts("labeled_texts"), inputs.rules)
