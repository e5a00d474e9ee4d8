"""Queries for batch scoring with saved detectors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from textlens.models import reports
from textlens.queries.inputs import PREVIOUS_DETECTOR, Inputs


def score_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every labelled text of at least five tokens with the current detector."""
    inputs = Inputs(spark, data_dir)
    scored_df = inputs.detector().score(inputs.texts("labeled_texts"))
    return scored_df.select("doc_id", "label", "margin", "p_generated", "prediction")


def generated_share_by_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current detector's flag rate and highest-scoring record for each feed."""
    inputs = Inputs(spark, data_dir)
    return reports.flagged_by_feed(inputs.texts("incoming_texts"), inputs.detector())


def compare_saved_detectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the previous and current detectors' predictions on incoming records."""
    inputs = Inputs(spark, data_dir)
    previous = inputs.detector(PREVIOUS_DETECTOR)
    current = inputs.detector()
    return reports.count_prediction_changes(
        inputs.texts("incoming_texts"), previous, current
    )


def influential_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 tokens contributing most to the current detector's scores on incoming texts."""
    inputs = Inputs(spark, data_dir)
    return reports.most_influential_tokens(
        inputs.texts("incoming_texts"), inputs.detector()
    )
