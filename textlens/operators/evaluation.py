"""Classifier evaluation metrics computed from `label`, `prediction` and `p_generated` columns.

The grouped metrics take a list of grouping keys, so any number of classifiers and splits can be
evaluated in a single pass.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    floor,
    greatest,
    inline,
    least,
    lit,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from textlens.functions.metrics import (
    CONFUSION_CELLS,
    accuracy,
    area_under_roc,
    n_correct,
    n_labelled,
    confusion_counts,
    round_metric,
    weighted_f1,
)
from textlens.labels import GENERATED, HUMAN, LABELS
from textlens.plans.ordering import running_totals

METRICS = ("accuracy", "f1", "auc")
# Inclusive lower bound of each length band, in tokens.
LENGTH_BANDS = (0, 5, 10, 20, 40, 80, 160, 320)


def _class_counts() -> list[Column]:
    return [
        count_if(col("label") == GENERATED).alias("n_generated"),
        count_if(col("label") == HUMAN).alias("n_human"),
    ]


def evaluate(scores: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute `n_rows`, the rounded `METRICS` and the four confusion matrix counts per group.

    The AUC is exact, and null if either class is missing. `scores` is read only once.
    """
    counts = scores.groupBy(*keys, "p_generated").agg(
        *_class_counts(), *confusion_counts()
    )
    return (
        running_totals(counts, keys, "p_generated", ["n_human"])
        .groupBy(*keys)
        .agg(
            area_under_roc().alias("auc"),
            *(F.sum(name).alias(name) for name in CONFUSION_CELLS),
        )
        .select(
            *keys,
            n_labelled().alias("n_rows"),
            round_metric(accuracy()).alias("accuracy"),
            round_metric(weighted_f1()).alias("f1"),
            round_metric(col("auc")).alias("auc"),
            *CONFUSION_CELLS,
        )
    )


def roc_points(scores: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute each group's ROC curve, with one point per distinct score, numbered highest first."""
    counts = scores.groupBy(*keys, col("p_generated").alias("threshold")).agg(
        *_class_counts(), lit(1).alias("n_points")
    )
    sum_cols = ["n_generated", "n_human", "n_points"]
    return running_totals(counts, keys, "threshold", sum_cols, descending=True).select(
        *keys,
        col("n_points_so_far").alias("point"),
        "threshold",
        col("n_generated_so_far").alias("true_positives"),
        col("n_human_so_far").alias("false_positives"),
        try_divide("n_generated_so_far", "n_generated_total").alias("tpr"),
        try_divide("n_human_so_far", "n_human_total").alias("fpr"),
    )


def compute_confusion_matrix(scores: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per group and true label, with a count for each predicted label."""
    cells = (count_if(col("prediction") == p).alias(f"predicted_{p}") for p in LABELS)
    return scores.groupBy(*keys, "label").agg(*cells)


def class_metrics(scores: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute per-class precision, recall and F1. A metric is 0.0 if its denominator is zero."""

    def build_class_struct(label: int, tp_col: str, fn_col: str, fp_col: str) -> Column:
        return struct(
            lit(label).alias("label"),
            (col(tp_col) + col(fn_col)).alias("n_true"),
            (col(tp_col) + col(fp_col)).alias("n_predicted"),
            col(tp_col).alias("n_correct"),
        )

    def safe_divide(numerator: Column, denominator: Column) -> Column:
        return numerator / greatest(denominator, lit(1))

    class_structs = array(
        build_class_struct(HUMAN, "n_cleared", "n_false_alarms", "n_missed"),
        build_class_struct(GENERATED, "n_caught", "n_missed", "n_false_alarms"),
    )
    correct = col("n_correct")
    actual = col("n_true")
    predicted = col("n_predicted")
    return (
        scores.groupBy(*keys)
        .agg(*confusion_counts())
        .select(*keys, inline(class_structs))
        .withColumns(
            {
                "precision_score": safe_divide(correct, predicted),
                "recall_score": safe_divide(correct, actual),
                "f1": safe_divide(2 * correct, actual + predicted),
            }
        )
    )


def calibration(scores: DataFrame, keys: Sequence[str], n_bins: int = 10) -> DataFrame:
    """Compute the mean score and actual generated fraction per non-empty, equal-width `bin`."""
    bin_index = least(floor(col("p_generated") * n_bins).cast("int"), lit(n_bins - 1))
    return scores.groupBy(*keys, bin_index.alias("bin")).agg(
        count("*").alias("n_rows"),
        avg("p_generated").alias("mean_p_generated"),
        avg("label").alias("generated_share"),
    )


def accuracy_per_author(
    scores: DataFrame, texts: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Compute accuracy and mean score per `model`, joined from `texts` ('unknown' if missing)."""
    is_correct = col("prediction") == col("label")
    return (
        scores.join(texts.select("doc_id", "model"), "doc_id", "left")
        .groupBy(*keys, coalesce("model", lit("unknown")).alias("model"))
        .agg(
            count("*").alias("n_rows"),
            count_if(is_correct).alias("n_correct"),
            (count_if(is_correct) / count("*")).alias("accuracy"),
            avg("p_generated").alias("mean_p_generated"),
        )
    )


def accuracy_per_length(
    scores: DataFrame,
    tokenized: DataFrame,
    keys: Sequence[str],
    bands: Sequence[int] = LENGTH_BANDS,
) -> DataFrame:
    """Compute accuracy and error counts per length band.

    Only ids and token counts are joined. A text missing from `tokenized` counts as 0 tokens.
    """
    n_tokens = zeroifnull("n_tokens")
    band = coalesce(
        *(when(n_tokens >= low, low) for low in sorted(bands, reverse=True))
    )
    return (
        scores.join(tokenized.select("doc_id", "n_tokens"), "doc_id", "left")
        .groupBy(*keys, band.alias("min_tokens"))
        .agg(*confusion_counts())
        .select(
            *keys,
            "min_tokens",
            n_labelled().alias("n_rows"),
            "n_false_alarms",
            "n_missed",
            accuracy().alias("accuracy"),
        )
    )


def audit(predictions: DataFrame) -> DataFrame:
    """Return a single-row accuracy summary for predictions whose labels may be missing.

    `accuracy` counts unlabelled records as incorrect and is 0.0 for empty input.
    `labelled_accuracy` excludes them and is null if there are no labelled records.
    """
    return predictions.agg(count("*").alias("n_rows"), *confusion_counts()).select(
        "n_rows",
        n_labelled().alias("n_labelled"),
        n_correct().alias("n_correct"),
        (n_correct() / greatest("n_rows", lit(1))).alias("accuracy"),
        accuracy().alias("labelled_accuracy"),
    )
