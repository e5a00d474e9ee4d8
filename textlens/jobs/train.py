"""Train all classifiers, select the best on the validation split, then test and save it."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession

from textlens.functions.metrics import CONFUSION_CELLS
from textlens.labels import SPLITS, TEST, VALIDATION
from textlens.models.classifiers import CLASSIFIERS
from textlens.models.detectors import TrainedDetector
from textlens.models.experiments import fit_detector, measure
from textlens.models.training_data import TrainingData
from textlens.operators.evaluation import METRICS
from textlens.plans.partitioning import run_in_parallel
from textlens.sources.paths import is_missing_or_empty
from textlens.sources.small import create_local_dataframe

logger = logging.getLogger(__name__)

_SUMMARY_SCHEMA = (
    "classifier string, split string, n_rows bigint, accuracy double, f1 double, auc double, "
    "is_best boolean, fit_seconds double"
)


@dataclass(frozen=True)
class TrainingReport:
    """Results of a training run.

    Attributes:
        winner: The detector that was selected and saved.
        split_sizes: Row count per split.
        fit_seconds: Fit time per classifier. Fits run concurrently, so the times are not additive.
        validation: The `evaluate` metrics row for each classifier, best first.
        test: Test metrics and confusion matrix for the selected detector.
        is_constant: Whether the training split was missing a class, making all scores identical.
    """

    winner: TrainedDetector
    split_sizes: dict[str, int]
    fit_seconds: dict[str, float]
    validation: list[Row]
    test: Row
    is_constant: bool

    def summary(self, spark: SparkSession) -> DataFrame:
        """Return `timed_summary` without the fit times, which vary between runs."""
        return self.timed_summary(spark).drop("fit_seconds")

    def timed_summary(self, spark: SparkSession) -> DataFrame:
        """Return validation and test metrics with fit times. `is_best` flags the selected model."""

        def to_record(split: str, row: Row) -> tuple:
            name = row.classifier
            metrics = (row.n_rows, row.accuracy, row.f1, row.auc)
            return (
                name,
                split,
                *metrics,
                name == self.winner.name,
                self.fit_seconds[name],
            )

        records = [
            *(to_record(VALIDATION, row) for row in self.validation),
            to_record(TEST, self.test),
        ]
        return create_local_dataframe(spark, records, _SUMMARY_SCHEMA)


def fit_all_detectors(data: TrainingData) -> dict[str, TrainedDetector]:
    """Fit one detector per classifier type in parallel."""
    return run_in_parallel(
        data.spark, lambda name: fit_detector(name, data), CLASSIFIERS
    )


def _log_metrics(split: str, row: Row) -> None:
    logger.info(
        "%s on %s: %s", row.classifier, split, {name: row[name] for name in METRICS}
    )


def train_and_select_best(
    data: TrainingData,
    detector_path: str,
    metric: str = "f1",
    allow_constant: bool = False,
) -> TrainingReport:
    """Fit all classifiers and select the one with the highest rounded validation `metric`.

    Ties are broken by order in `CLASSIFIERS`. Only the best detector is evaluated on the test
    split. It is saved without refitting, overwriting any existing detector at `detector_path`.

    Raises:
        ValueError: If the training split is missing a class and a detector already exists, unless
            `allow_constant` permits overwriting it with one that predicts a constant score.
    """
    if metric not in METRICS:
        raise ValueError(f"There is no metric {metric!r}; the known ones are {METRICS}")
    if not (
        data.has_both_labels
        or allow_constant
        or is_missing_or_empty(data.spark, detector_path)
    ):
        raise ValueError(
            f"The train rows lack a label, so {detector_path} is not replaced"
        )
    split_sizes = {split: data.size(split) for split in SPLITS}
    logger.info("Split sizes: %s", split_sizes)

    detectors = fit_all_detectors(data)
    validation_rows = sorted(
        measure(data, VALIDATION, detectors, "classifier").collect(),
        key=lambda row: (
            -(row[metric] or 0.0),
            list(CLASSIFIERS).index(row.classifier),
        ),
    )
    for row in validation_rows:
        _log_metrics(VALIDATION, row)

    best = detectors[validation_rows[0].classifier]
    (test_row,) = measure(data, TEST, {best.name: best}, "classifier").collect()
    _log_metrics(TEST, test_row)
    logger.info(
        "Confusion matrix on test: %s",
        {name: test_row[name] for name in CONFUSION_CELLS},
    )

    best.save(data.spark, detector_path)
    fit_seconds = {
        name: detector.classifier.fit_seconds for name, detector in detectors.items()
    }
    is_constant = not data.has_both_labels
    return TrainingReport(
        best, split_sizes, fit_seconds, validation_rows, test_row, is_constant
    )
