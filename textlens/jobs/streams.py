"""Jobs for scoring file and broker streams, running streaming aggregations and auditing output."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from textlens.models.detectors import Detector
from textlens.operators.evaluation import audit
from textlens.operators.messages import decode, encode
from textlens.session import clone_session
from textlens.sources.predictions import to_prediction_records, read_predictions
from textlens.streaming.brokers import Broker
from textlens.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    StreamResult,
    run_stream,
)
from textlens.streaming.sinks import (
    console_sink,
    file_sink,
    read_latest_aggregates,
    snapshot_sink,
)
from textlens.streaming.sources import FILES_PER_TRIGGER, read_json_stream

logger = logging.getLogger(__name__)

# Every state store partition commits files in every micro-batch. The state is only a few counts per
# feed or hour, pre-aggregated within each task, so a few partitions are enough for any input size.
STATE_PARTITIONS = 4
FOLDER_SCHEDULE = TriggerConfig(time_limit_seconds=20)

DISPLAY_COLUMNS = ("record_id", "text", "label", "prediction", "p_generated")
OUTPUT_MESSAGE_SCHEMA = "topic string, msg_partition int, msg_offset bigint, prediction double, out_value string"


@dataclass(frozen=True)
class FolderStreamConfig:
    """Paths and trigger settings for scoring a stream of JSON files."""

    input_path: str
    output_path: str
    checkpoint_path: str
    schedule: TriggerConfig = FOLDER_SCHEDULE
    files_per_trigger: int = FILES_PER_TRIGGER


@dataclass(frozen=True)
class MessageStreamConfig:
    """Topics and trigger settings for scoring a stream of messages. `topics` is comma-separated."""

    topics: str
    output_topic: str
    checkpoint_path: str
    schedule: TriggerConfig = TriggerConfig()


@dataclass(frozen=True)
class OutputAudit:
    """The committed file count and a single-row accuracy summary for an output directory."""

    n_files: int
    summary: DataFrame


def score_folder(
    spark: SparkSession, detector: Detector, config: FolderStreamConfig
) -> StreamResult:
    """Score records arriving in the input directory and append predictions to the output directory.

    Restarting from the same checkpoint scores only files that were not fully processed. The query
    is stateless, so it can be restarted with a different detector.
    """
    records_df = read_json_stream(spark, config.input_path, config.files_per_trigger)
    predictions_df = to_prediction_records(detector.score(records_df), detector.name)
    sink = file_sink(predictions_df, config.output_path, "json")
    return run_stream(sink, config.checkpoint_path, config.schedule)


def score_folder_to_console(
    spark: SparkSession,
    detector: Detector,
    input_path: str,
    checkpoint_path: str,
    trigger: TriggerConfig = TriggerConfig(),
) -> StreamResult:
    """Score records arriving in a directory and print each batch to the console for debugging."""
    display_df = detector.score(read_json_stream(spark, input_path)).select(
        *DISPLAY_COLUMNS
    )
    return run_stream(console_sink(display_df), checkpoint_path, trigger)


def score_messages(
    spark: SparkSession, detector: Detector, broker: Broker, config: MessageStreamConfig
) -> StreamResult:
    """Publish one prediction for each scorable message on the subscribed topics."""
    scored_df = detector.score(decode(broker.subscribe(spark, config.topics)))
    output_df = encode(scored_df).select(
        *StructType.fromDDL(OUTPUT_MESSAGE_SCHEMA).names
    )
    sink = broker.publisher(output_df, config.output_topic)
    return run_stream(sink, config.checkpoint_path, config.schedule)


def _with_isolated_session(agg_df: DataFrame, state_partitions: int) -> DataFrame:
    """Bind the aggregation to a cloned session to isolate its shuffle partition setting."""
    session = clone_session(agg_df.sparkSession)
    view_name = f"textlens_{uuid.uuid4().hex}"
    session.conf.set("spark.sql.shuffle.partitions", state_partitions)
    agg_df.createGlobalTempView(view_name)
    try:
        return session.table(
            f"{session.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        session.catalog.dropGlobalTempView(view_name)


def run_streaming_aggregation(
    agg_df: DataFrame,
    keys: Sequence[str],
    output_path: str,
    trigger: TriggerConfig = AVAILABLE_NOW,
    state_partitions: int = STATE_PARTITIONS,
) -> DataFrame:
    """Run a streaming aggregation incrementally and return the latest aggregates.

    The aggregates and checkpoint are stored under `output_path`, so a later run can resume.
    """
    sink = snapshot_sink(
        _with_isolated_session(agg_df, state_partitions), keys, output_path
    )
    run_stream(sink, f"{output_path}/checkpoint", trigger)
    return read_latest_aggregates(agg_df.sparkSession, output_path, agg_df.schema, keys)


def audit_output(spark: SparkSession, output_path: str) -> OutputAudit:
    """Audit all committed output of a scoring stream. A missing directory is treated as empty."""
    predictions_df = read_predictions(spark, output_path)
    n_files = len(predictions_df.inputFiles())
    logger.info("Auditing %d prediction files in %s", n_files, output_path)
    return OutputAudit(n_files, audit(predictions_df))
