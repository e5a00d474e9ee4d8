"""Model selection and threshold tuning on validation scores. Test scores are only reported."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    desc,
    explode,
    floor,
    lit,
    min_by,
    row_number,
    sequence,
    struct,
    when,
    zeroifnull,
)

from textlens.functions.metrics import CONFUSION_CELLS, round_metric, weighted_f1
from textlens.labels import GENERATED, HUMAN, TEST, VALIDATION
from textlens.operators.evaluation import METRICS, evaluate, roc_points
from textlens.plans.partitioning import broadcast_if_small
from textlens.plans.scratch import materialize


def _value_for_split(split: str, column: str) -> Column:
    """Return an aggregate expression that selects a group's single `column` value for `split`."""
    return F.max(when(col("split") == split, col(column)))


def leaderboard(scores: DataFrame) -> DataFrame:
    """Return each classifier's validation metrics, ranked by descending F1."""
    metrics = evaluate(scores.filter(col("split") == VALIDATION), ["classifier"])
    rank = row_number().over(Window.orderBy(desc("f1"), "classifier"))
    return metrics.select("classifier", rank.alias("place"), "n_rows", *METRICS)


def best_per_metric(scores: DataFrame) -> DataFrame:
    """Select the best classifier on validation for each metric and report its test value.

    Null values are ranked as 0, and ties are broken by ascending classifier name.
    """
    candidates = (
        evaluate(scores, ["classifier", "split"])
        .unpivot(["classifier", "split"], list(METRICS), "metric", "value")
        .groupBy("metric", "classifier")
        .agg(
            bool_or(col("split") == VALIDATION).alias("is_validated"),
            _value_for_split(VALIDATION, "value").alias("validation_value"),
            _value_for_split(TEST, "value").alias("test_value"),
        )
        .filter("is_validated")
    )
    sort_key = struct(-zeroifnull("validation_value"), "classifier")
    best = min_by(struct("classifier", "validation_value", "test_value"), sort_key)
    return (
        candidates.groupBy("metric")
        .agg(best.alias("winner"))
        .select("metric", "winner.*")
    )


def _f1_per_threshold(scores: DataFrame, n_steps: int) -> DataFrame:
    """Compute F1 per classifier and split at every threshold `step / n_steps` between 0 and 1."""
    # Pre-aggregate rows by the highest threshold they exceed, so that only the counts, rather than
    # individual rows, are exploded across all thresholds.
    score = col("p_generated")
    nearest = floor(score * n_steps + 0.5)
    last_exceeded = when(score > nearest / n_steps, nearest).otherwise(nearest - 1)
    counts = scores.groupBy(
        "classifier", "split", "label", last_exceeded.alias("last")
    ).count()

    prediction = (col("step") <= col("last")).cast("int")
    cells = (
        F.sum(
            when(
                (col("label") == label) & (prediction == pred), col("count")
            ).otherwise(0)
        )
        for label, pred in CONFUSION_CELLS.values()
    )
    return (
        counts.withColumn("step", explode(sequence(lit(1), lit(n_steps - 1))))
        .groupBy("classifier", "split", "step")
        .agg(
            *(
                cell.alias(name)
                for name, cell in zip(CONFUSION_CELLS, cells, strict=True)
            )
        )
        .select("classifier", "split", "step", round_metric(weighted_f1()).alias("f1"))
    )


def best_thresholds(scores: DataFrame, n_steps: int = 100) -> DataFrame:
    """Tune each classifier's threshold on validation F1 and compare it to the 0.5 default on test.

    Candidates are multiples of `1 / n_steps`. Ties are broken by distance to 0.5, then by the lower
    threshold.
    """
    if n_steps < 2 or n_steps % 2:
        raise ValueError(
            "The number of steps must be even, so that 0.5 is among the candidates"
        )
    distance = F.abs(col("step") - n_steps // 2)
    sort_key = struct(-col("validation_f1"), distance, "step")
    return (
        _f1_per_threshold(scores, n_steps)
        .groupBy("classifier", "step")
        .agg(
            _value_for_split(VALIDATION, "f1").alias("validation_f1"),
            _value_for_split(TEST, "f1").alias("test_f1"),
        )
        .filter(col("validation_f1").isNotNull())
        .groupBy("classifier")
        .agg(
            (min_by("step", sort_key) / n_steps).alias("threshold"),
            F.max("validation_f1").alias("validation_f1"),
            min_by("test_f1", sort_key).alias("test_f1"),
            min_by("test_f1", distance).alias("default_test_f1"),
        )
    )


def thresholds_at_max_fpr(scores: DataFrame, max_false_alarm_rate: float) -> DataFrame:
    """Find each classifier's lowest threshold whose false positive rate (FPR) is within the limit.

    Candidates are the validation scores, and a text is flagged at or above the threshold. If no
    candidate qualifies, nothing is flagged: the threshold is null, and recall and FPR are 0. The
    test columns show whether the limit holds on held-out data.
    """

    def mask_above_max_fpr(column: str) -> Column:
        return when(col("fpr") <= max_false_alarm_rate, col(column))

    thresholds = materialize(
        roc_points(scores.filter(col("split") == VALIDATION), ["classifier"])
        .groupBy("classifier")
        .agg(
            F.min(mask_above_max_fpr("threshold")).alias("threshold"),
            zeroifnull(F.max(mask_above_max_fpr("tpr"))).alias("validation_recall"),
            zeroifnull(F.max(mask_above_max_fpr("fpr"))).alias(
                "validation_false_alarm_rate"
            ),
        )
    )
    is_flagged = when(col("p_generated") >= col("threshold"), 1).otherwise(0)
    test_metrics = (
        scores.filter(col("split") == TEST)
        .join(broadcast_if_small(thresholds), "classifier")
        .groupBy("classifier")
        .agg(
            avg(when(col("label") == GENERATED, is_flagged)).alias("test_recall"),
            avg(when(col("label") == HUMAN, is_flagged)).alias("test_false_alarm_rate"),
        )
    )
    return thresholds.join(test_metrics, "classifier", "left")
