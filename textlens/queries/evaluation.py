"""Queries that evaluate classifiers on the held-out scores logged by a training run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from textlens.operators import evaluation, selection, sketches
from textlens.operators.text import add_tokens
from textlens.queries.inputs import Inputs

_PER_RUN = ("classifier", "split")


def _read_heldout_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return Inputs(spark, data_dir).table("heldout_scores")


def evaluate_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy, weighted F1 and exact ROC AUC for each classifier and split."""
    metrics_df = evaluation.evaluate(_read_heldout_scores(spark, data_dir), _PER_RUN)
    return metrics_df.select(*_PER_RUN, "n_rows", *evaluation.METRICS)


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix for each classifier and split."""
    return evaluation.compute_confusion_matrix(
        _read_heldout_scores(spark, data_dir), _PER_RUN
    )


def per_class_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-class precision, recall and F1 to expose errors on the minority human class."""
    return evaluation.class_metrics(_read_heldout_scores(spark, data_dir), _PER_RUN)


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all points on the exact ROC curve for each classifier and split."""
    return evaluation.roc_points(_read_heldout_scores(spark, data_dir), _PER_RUN)


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate ROC AUC in a single pass, for score tables too large to rank in full."""
    return sketches.estimate_auc(_read_heldout_scores(spark, data_dir), _PER_RUN)


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank classifiers by validation F1."""
    return selection.leaderboard(_read_heldout_scores(spark, data_dir))


def select_best_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the best classifier for each validation metric and report its test result."""
    return selection.best_per_metric(_read_heldout_scores(spark, data_dir))


def tune_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune each classifier's threshold on validation and compare it with the default on test."""
    return selection.best_thresholds(_read_heldout_scores(spark, data_dir))


def limit_false_positives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each classifier's recall with the validation false positive rate capped at 5%."""
    return selection.thresholds_at_max_fpr(
        _read_heldout_scores(spark, data_dir), max_false_alarm_rate=0.05
    )


def score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each classifier's calibration curve over ten score bins."""
    return evaluation.calibration(_read_heldout_scores(spark, data_dir), ["classifier"])


def accuracy_by_generator(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each classifier's accuracy per generator model and on human-written texts."""
    texts_df = Inputs(spark, data_dir).table("labeled_texts")
    return evaluation.accuracy_per_author(
        _read_heldout_scores(spark, data_dir), texts_df, ["classifier"]
    )


def accuracy_by_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each classifier's errors by text length, to assess the minimum token count."""
    inputs = Inputs(spark, data_dir)
    tokenized_df = add_tokens(inputs.texts("labeled_texts"), inputs.rules)
    return evaluation.accuracy_per_length(
        _read_heldout_scores(spark, data_dir), tokenized_df, ["classifier"]
    )
