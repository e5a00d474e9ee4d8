"""Coefficients and feature importances of fitted classifiers as DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textlens.models.classifiers import LOGISTIC_REGRESSION, RANDOM_FOREST, Classifier
from textlens.models.detectors import TrainedDetector
from textlens.rules import STYLE_FEATURES
from textlens.sources.small import create_local_dataframe
from textlens.sources.tables import SCHEMAS

INTERCEPT_SLOT = -1
IMPORTANCE_PLACES = 5


def _require_kind(classifier: Classifier, expected_name: str) -> None:
    if classifier.name != expected_name:
        raise ValueError(f"This needs a {expected_name}, not a {classifier.name}")


def logistic_weights(spark: SparkSession, classifier: Classifier) -> DataFrame:
    """Return the logistic regression `weight` of each `slot`, with the intercept in slot -1."""
    _require_kind(classifier, LOGISTIC_REGRESSION)
    weights = [classifier.model.intercept, *classifier.model.coefficients.toArray()]
    return create_local_dataframe(
        spark, enumerate(weights, INTERCEPT_SLOT), "slot int, weight double"
    )


def linear_detector_tables(
    spark: SparkSession, detector: TrainedDetector, name: str
) -> tuple[DataFrame, DataFrame]:
    """Export a logistic detector as the two tables `LinearDetector.from_tables` loads by name."""
    _require_kind(detector.classifier, LOGISTIC_REGRESSION)
    model = detector.classifier.model
    pairs = zip(detector.state.factors, model.coefficients.toArray(), strict=True)
    slot_rows = [(name, slot, *pair) for slot, pair in enumerate(pairs)]
    return (
        create_local_dataframe(
            spark, [(name, model.intercept)], SCHEMAS["saved_detectors"]
        ),
        create_local_dataframe(spark, slot_rows, SCHEMAS["detector_slots"]),
    )


def style_importance(spark: SparkSession, classifier: Classifier) -> DataFrame:
    """Return each style feature's Gini importance in a forest, normalized over all features."""
    _require_kind(classifier, RANDOM_FOREST)
    importances = classifier.model.featureImportances.toArray()
    first_slot = len(importances) - len(STYLE_FEATURES)
    rows = [
        (name, slot, importances[slot])
        for slot, name in enumerate(STYLE_FEATURES, first_slot)
    ]
    df = create_local_dataframe(
        spark, rows, "feature string, slot int, importance double"
    )
    return df.withColumn("importance", F.round("importance", IMPORTANCE_PLACES))
