"""End-to-end pipeline under one base path: stage, prepare, train, save, reload, score and audit."""

from __future__ import annotations

import logging
from dataclasses import dataclass, fields

from pyspark.sql import DataFrame, Row

from textlens.jobs.prepare import PrepareConfig, RawLayout, prepare
from textlens.jobs.streams import FolderStreamConfig, audit_output, score_folder
from textlens.jobs.train import TrainingReport, train_and_select_best
from textlens.models.detectors import TrainedDetector
from textlens.models.training_data import TrainingData
from textlens.operators.sampling import split_rows
from textlens.rules import TextRules
from textlens.sources.paths import create_directory
from textlens.sources.predictions import read_predictions
from textlens.sources.wide_csv import stage_csv
from textlens.streaming.runner import AVAILABLE_NOW, TriggerConfig
from textlens.streaming.sources import FILES_PER_TRIGGER

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class DeploymentPaths:
    """Directory paths for a deployment."""

    raw: str
    corpus: str
    detector: str
    incoming: str
    predictions: str
    checkpoint: str

    @classmethod
    def under(cls, base_path: str) -> DeploymentPaths:
        """Build each path as a subdirectory of `base_path` named after its field."""
        return cls(**{field.name: f"{base_path}/{field.name}" for field in fields(cls)})

    def stream_config(
        self, trigger: TriggerConfig, files_per_trigger: int
    ) -> FolderStreamConfig:
        """Build the config for a stream that reads `incoming` and writes to `predictions`."""
        return FolderStreamConfig(
            self.incoming, self.predictions, self.checkpoint, trigger, files_per_trigger
        )


@dataclass(frozen=True)
class EndToEndReport:
    """The training report, all predictions written so far, and their audit summary.

    If `caught_up` is false, the predictions and audit cover only part of the stream's input.
    """

    training: TrainingReport
    predictions: DataFrame
    audit: Row
    caught_up: bool


def run_flow(
    wide_df: DataFrame,
    paths: DeploymentPaths,
    rules: TextRules,
    trigger: TriggerConfig = AVAILABLE_NOW,
    files_per_trigger: int = FILES_PER_TRIGGER,
    allow_constant: bool = False,
) -> EndToEndReport:
    """Train a detector from a wide table and score the JSON files in the `incoming` directory.

    Staging is skipped if the table is already staged. The stream uses the reloaded detector to
    verify that the saved artifacts are sufficient for deployment.
    """
    spark = wide_df.sparkSession
    stage_csv(wide_df, paths.raw)
    config = PrepareConfig(paths.raw, paths.corpus, RawLayout.STAGED, rules)
    data = TrainingData.build(
        split_rows(prepare(spark, config).corpus), rules, fit_on_all=True
    )
    training_report = train_and_select_best(
        data, paths.detector, allow_constant=allow_constant
    )

    detector = TrainedDetector.load(spark, paths.detector)
    create_directory(spark, paths.incoming)
    stream_result = score_folder(
        spark, detector, paths.stream_config(trigger, files_per_trigger)
    )
    audit_summary = audit_output(spark, paths.predictions).summary.first()
    logger.info("Stream output: %s", audit_summary.asDict())
    predictions_df = read_predictions(spark, paths.predictions)
    return EndToEndReport(
        training_report, predictions_df, audit_summary, stream_result.caught_up
    )
