"""Classification metrics, mostly derived from confusion matrix counts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    exp,
    greatest,
    lit,
    log1p,
    try_divide,
    when,
)

from textlens.labels import GENERATED, HUMAN

METRIC_DECIMALS = 4

# Maps each confusion matrix cell to its (true label, predicted label).
CONFUSION_CELLS = {
    "n_cleared": (HUMAN, HUMAN),
    "n_false_alarms": (HUMAN, GENERATED),
    "n_missed": (GENERATED, HUMAN),
    "n_caught": (GENERATED, GENERATED),
}


def confusion_counts() -> list[Column]:
    """Return a count aggregate for each of `CONFUSION_CELLS`, ignoring rows with unknown labels."""
    return [
        count_if((col("label") == label) & (col("prediction") == predicted)).alias(name)
        for name, (label, predicted) in CONFUSION_CELLS.items()
    ]


def n_labelled() -> Column:
    """Return the total row count across the four confusion matrix cells."""
    return col("n_cleared") + col("n_false_alarms") + col("n_missed") + col("n_caught")


def n_correct() -> Column:
    """Return the number of rows whose prediction matches their label."""
    return col("n_cleared") + col("n_caught")


def accuracy() -> Column:
    """Return the fraction of labelled rows predicted correctly, or null with no labelled rows."""
    return try_divide(n_correct(), n_labelled())


def weighted_f1() -> Column:
    """Return the support-weighted mean F1 of both classes, or null if there are no rows.

    Uses a common denominator so that floating-point error from an intermediate division
    cannot make an exact halfway value round in the wrong direction.
    """
    tn, fp, fn, tp = (col(name).cast("double") for name in CONFUSION_CELLS)
    human_denom = greatest(2 * tn + fp + fn, lit(1.0))
    generated_denom = greatest(2 * tp + fp + fn, lit(1.0))
    human_term = (tn + fp) * 2 * tn * generated_denom
    generated_term = (tp + fn) * 2 * tp * human_denom
    return try_divide(
        human_term + generated_term, human_denom * generated_denom * n_labelled()
    )


def area_under_roc() -> Column:
    """Return an aggregate for ROC AUC, which is null if either class is missing.

    AUC is the probability that a generated text scores above a human one, with ties counting half.
    Expects one row per distinct score, with that score's `n_generated` and `n_human` counts and
    the cumulative `n_human_so_far` in ascending score order.
    """
    n_human_below = col("n_human_so_far") - col("n_human") / 2
    # Count pairs as doubles: a few billion rows of each class would overflow a long.
    n_pairs = F.sum("n_generated").cast("double") * F.sum("n_human")
    return try_divide(F.sum(col("n_generated") * n_human_below), n_pairs)


def logistic_loss(label: Column, margin: Column) -> Column:
    """Return the negative log-likelihood of a label, without overflowing for large margins."""
    neg_signed_margin = when(label == GENERATED, -margin).otherwise(margin)
    return greatest(neg_signed_margin, lit(0.0)) + log1p(exp(-F.abs(margin)))


def round_metric(metric: Column) -> Column:
    """Round a metric half up to four decimal places for reporting and comparison."""
    return F.round(metric, METRIC_DECIMALS)
