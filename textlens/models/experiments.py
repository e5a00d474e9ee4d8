"""Compare classifiers, L2 penalties and feature sets on the validation split.

All models in an experiment are fitted in parallel on one featurized DataFrame, and their scores are
evaluated together.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import avg, col, desc, lit, row_number

from textlens.functions.metrics import CONFUSION_CELLS, logistic_loss
from textlens.labels import TRAIN, VALIDATION
from textlens.models.classifiers import (
    LOGISTIC_REGRESSION,
    UnknownClassifierError,
    fit_classifier,
)
from textlens.models.detectors import TrainedDetector
from textlens.models.training_data import TrainingData
from textlens.operators.evaluation import METRICS, evaluate
from textlens.plans.partitioning import run_in_parallel
from textlens.sources.small import create_local_dataframe

logger = logging.getLogger(__name__)

PENALTIES = (0.001, 0.01, 0.1, 1.0)


def fit_detector(
    name: str, data: TrainingData, params: Mapping[str, Any] | None = None
) -> TrainedDetector:
    """Fit the named classifier and pair it with the feature state that it was fitted on."""
    return TrainedDetector(data.state, fit_classifier(name, data, params))


def score_split(
    data: TrainingData,
    split: str,
    detectors: Mapping[Any, TrainedDetector],
    key_col: str,
) -> DataFrame:
    """Union the detectors' scores on a split, with each detector's mapping key in `key_col`."""
    scores = (
        detector.classify(data.raw_rows(split)).withColumn(key_col, lit(key))
        for key, detector in detectors.items()
    )
    return reduce(DataFrame.unionByName, scores)


def measure(
    data: TrainingData,
    split: str,
    detectors: Mapping[Any, TrainedDetector],
    key_col: str,
) -> DataFrame:
    """Return one `evaluate` row per detector. An empty split gives zero counts and null metrics."""
    metrics = evaluate(score_split(data, split, detectors, key_col), [key_col])
    if data.size(split):
        return metrics
    keys = create_local_dataframe(
        data.spark, [(key,) for key in detectors], metrics.select(key_col).schema
    )
    return keys.join(metrics, key_col, "left").fillna(0, ["n_rows", *CONFUSION_CELLS])


def validate_requests(
    data: TrainingData, requests: Mapping[str, Mapping[str, Any] | None]
) -> DataFrame:
    """Fit and validate each classifier in `requests`, which maps names to parameter overrides.

    An unknown name doesn't stop the others: it gets the status 'unknown_model' and null metrics.
    """

    def try_fit(name: str) -> TrainedDetector | None:
        try:
            return fit_detector(name, data, requests[name])
        except UnknownClassifierError as error:
            logger.warning("Skipping a request: %s", error)
            return None

    results = run_in_parallel(data.spark, try_fit, requests)
    trained = {name: detector for name, detector in results.items() if detector}
    if not trained:
        raise UnknownClassifierError(
            f"None of the requested classifiers exists: {list(requests)}"
        )
    statuses = [
        (name, "trained" if name in trained else "unknown_model") for name in requests
    ]
    return (
        create_local_dataframe(data.spark, statuses, "classifier string, status string")
        .join(measure(data, VALIDATION, trained, "classifier"), "classifier", "left")
        .select("classifier", "status", "n_rows", *METRICS)
    )


def compare_penalties(
    data: TrainingData, penalties: Sequence[float] = PENALTIES
) -> DataFrame:
    """Validate a logistic regression per L2 penalty and report its unregularized training loss.

    The best model has the highest F1. Ties go to the larger penalty, which is the simpler model.
    """

    def fit(penalty: float) -> TrainedDetector:
        return fit_detector(LOGISTIC_REGRESSION, data, {"regParam": penalty})

    detectors = run_in_parallel(data.spark, fit, penalties)
    loss = avg(logistic_loss(col("label"), col("raw_generated"))).alias("train_loss")
    train_losses = (
        score_split(data, TRAIN, detectors, "penalty").groupBy("penalty").agg(loss)
    )
    is_best = row_number().over(Window.orderBy(desc("f1"), desc("penalty"))) == 1
    return (
        measure(data, VALIDATION, detectors, "penalty")
        .join(train_losses, "penalty", "left")
        .select("penalty", "n_rows", "train_loss", *METRICS, is_best.alias("is_best"))
    )


def compare_feature_sets(data: TrainingData) -> DataFrame:
    """Validate a logistic regression on TF-IDF only, on style features only and on both."""
    rules = data.state.rules
    feature_sets = {
        "tfidf": range(rules.hash_slots),
        "stylometry": rules.style_slots,
        "all": range(rules.n_features),
    }

    def fit(feature_set: str) -> TrainedDetector:
        state = data.state.restricted_to(feature_sets[feature_set])
        return fit_detector(LOGISTIC_REGRESSION, data.with_state(state))

    detectors = run_in_parallel(data.spark, fit, feature_sets)
    feature_counts = [(name, len(slots)) for name, slots in feature_sets.items()]
    return (
        measure(data, VALIDATION, detectors, "feature_set")
        .join(
            create_local_dataframe(
                data.spark, feature_counts, "feature_set string, n_features int"
            ),
            "feature_set",
        )
        .select("feature_set", "n_features", "n_rows", *METRICS)
    )
