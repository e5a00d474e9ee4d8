"""Reports on detector predictions for incoming records. Each takes one pass and one aggregation.

The hourly and per-feed reports support both batch and streaming DataFrames.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, struct, try_divide, when, window

from textlens.functions.metrics import accuracy, n_labelled, confusion_counts
from textlens.functions.vectors import double_array
from textlens.labels import GENERATED, HUMAN
from textlens.models.detectors import Detector, LinearDetector, score_with_detectors
from textlens.operators.features import add_raw_features, add_token_slot
from textlens.operators.text import add_tokens, clean_texts, is_long_enough
from textlens.operators.vocabulary import token_counts
from textlens.plans.ordering import top_k


def flagged_by_feed(records: DataFrame, detector: LinearDetector) -> DataFrame:
    """Return each feed's share of flagged texts and its record with the highest margin.

    Texts too short to score count towards `n_records` only. Ties on margin go to the lowest ID.
    """
    rules = detector.rules
    is_scored = is_long_enough(rules)
    is_flagged = is_scored & (col("prediction") == GENERATED)
    sort_key = when(is_scored, struct(-col("margin"), "record_id"))
    return (
        detector.classify(add_raw_features(add_tokens(records, rules), rules))
        .groupBy("feed")
        .agg(
            count("*").alias("n_records"),
            count_if(is_scored).alias("n_scored"),
            count_if(is_flagged).alias("n_flagged"),
            try_divide(count_if(is_flagged), count_if(is_scored)).alias(
                "flagged_share"
            ),
            F.min(sort_key)["record_id"].alias("top_record_id"),
        )
    )


def flagged_by_hour(records: DataFrame, detector: Detector) -> DataFrame:
    """Count flagged texts per UTC hour of `sent_at`, excluding records with a null timestamp.

    Streaming queries use no watermark, so late records are always counted. The aggregation state
    is two counts per hour.
    """
    n_flagged = count_if(col("prediction") == GENERATED)
    return (
        detector.score(records.filter(col("sent_at").isNotNull()))
        .groupBy(window("sent_at", "1 hour")["start"].alias("hour_start"))
        .agg(
            count("*").alias("n_scored"),
            n_flagged.alias("n_flagged"),
            (n_flagged / count("*")).alias("flagged_share"),
        )
    )


def errors_by_feed(records: DataFrame, detector: Detector) -> DataFrame:
    """Return each feed's scored record count, plus errors and accuracy on its labelled records."""
    return (
        detector.score(records)
        .groupBy("feed")
        .agg(count("*").alias("n_scored"), *confusion_counts())
        .select(
            "feed",
            "n_scored",
            n_labelled().alias("n_labelled"),
            "n_false_alarms",
            "n_missed",
            accuracy().alias("labelled_accuracy"),
        )
    )


def most_influential_tokens(
    records: DataFrame, detector: LinearDetector, k: int = 50
) -> DataFrame:
    """Return the top `k` tokens by absolute contribution to the margins of scorable records.

    A token's `contribution` is its slot's `weight` times its occurrence count. Positive values
    favour the "generated" class. Only distinct tokens are hashed.
    """
    rules = detector.rules
    tokens = (
        add_token_slot(token_counts(clean_texts(records, rules)), rules)
        .withColumn("weight", double_array(detector.weights)[col("slot")])
        .withColumn("contribution", col("weight") * col("n_occurrences"))
    )
    return top_k(tokens, k, F.abs("contribution").desc(), "token")


def count_prediction_changes(
    records: DataFrame, previous: Detector, current: Detector
) -> DataFrame:
    """Count records by label and both predictions to show a rollout's fixes and regressions."""
    label = col("label")
    label_name = when(label == HUMAN, "human").when(label == GENERATED, "generated")
    return (
        score_with_detectors(records, {"previous": previous, "current": current})
        .groupBy(
            label_name.otherwise("unknown").alias("truth"),
            col("previous.prediction").alias("previous_prediction"),
            col("current.prediction").alias("current_prediction"),
        )
        .agg(count("*").alias("n_records"))
    )
