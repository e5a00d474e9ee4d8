"""Queries that replay stored records through the streaming jobs until all input is processed.

Each query runs a real checkpointed stream in a scratch directory and returns the committed output.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, percentile_approx

from textlens.jobs.end_to_end import DeploymentPaths, run_flow
from textlens.jobs.streams import (
    OUTPUT_MESSAGE_SCHEMA,
    DISPLAY_COLUMNS,
    MessageStreamConfig,
    audit_output,
    run_streaming_aggregation,
    score_folder,
    score_messages,
)
from textlens.models import reports
from textlens.operators import messages
from textlens.plans.partitioning import spread
from textlens.plans.scratch import create_scratch_dir
from textlens.queries.inputs import CURRENT_DETECTOR, PREVIOUS_DETECTOR, Inputs
from textlens.sources import predictions
from textlens.sources.paths import read_stream_output
from textlens.sources.tables import table_path
from textlens.streaming.brokers import TableBroker, parse_topics
from textlens.streaming.runner import AVAILABLE_NOW, run_stream
from textlens.streaming.sinks import console_sink, file_sink, read_batches
from textlens.streaming.sources import backlog_files_per_trigger

SUBSCRIBED_TOPICS = "abstracts,submissions"
OUTPUT_TOPIC = "predictions"
ROLLOUT_TIME = datetime(2025, 3, 4, tzinfo=timezone.utc)

_PREDICTION_COLUMNS = (
    "record_id",
    "text",
    "label",
    "prediction",
    "p_human",
    "p_generated",
)


def _write_stream_input(records: DataFrame, workspace: DeploymentPaths) -> None:
    """Append records to the stream's input directory as multiple JSON Lines files."""
    input_df = spread(records.select("record_id", "text", "label"))
    predictions.append_json_lines(input_df, workspace.incoming)


def _score_in_runs(inputs: Inputs, *runs: tuple[DataFrame | None, str]) -> DataFrame:
    """Append each run's records and score them with its detector, sharing one checkpoint."""
    spark = inputs.spark
    workspace = DeploymentPaths.under(create_scratch_dir(spark))
    config = workspace.stream_config(AVAILABLE_NOW, backlog_files_per_trigger(spark))
    for records, detector_name in runs:
        if records is not None:
            _write_stream_input(records, workspace)
        score_folder(spark, inputs.detector(detector_name), config)
    return predictions.read_predictions(spark, workspace.predictions)


def _restore_archived_predictions(inputs: Inputs) -> str:
    """Recreate a stream's JSON output directory from archived predictions and return its path."""
    output_dir = f"{create_scratch_dir(inputs.spark)}/predictions"
    predictions.append_json_lines(inputs.table("sink_predictions"), output_dir)
    return output_dir


def _table_broker(data_dir: str, scratch_dir: str) -> TableBroker:
    return TableBroker(table_path(data_dir, "topic_messages"), f"{scratch_dir}/topics")


def read_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read a previous stream's JSON predictions into a flat, typed DataFrame."""
    output_dir = _restore_archived_predictions(Inputs(spark, data_dir))
    return predictions.read_predictions(spark, output_dir).select(*_PREDICTION_COLUMNS)


def audit_stream_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the accuracy of a previous stream's JSON output, overall and on labelled records."""
    return audit_output(
        spark, _restore_archived_predictions(Inputs(spark, data_dir))
    ).summary


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the text and label from each broker message, returning nulls if it is malformed."""
    decoded = messages.decode(Inputs(spark, data_dir).table("topic_messages"))
    return decoded.select("topic", "msg_partition", "msg_offset", "text", "label")


def encode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each stored prediction as a JSON output message."""
    encoded = messages.encode(Inputs(spark, data_dir).table("sink_predictions"))
    return encoded.select("record_id", "out_value")


def run_detector_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score incoming records from a JSON file source and write them to a JSON file sink."""
    inputs = Inputs(spark, data_dir)
    scored = _score_in_runs(inputs, (inputs.table("incoming_texts"), CURRENT_DETECTOR))
    return scored.select(*_PREDICTION_COLUMNS)


def resume_detector_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the first half of the records, restart for the rest, then restart with no new input."""
    inputs = Inputs(spark, data_dir)
    records = inputs.table("incoming_texts")
    (median_id,) = records.agg(percentile_approx("record_id", 0.5)).first()
    is_first_half = col("record_id") <= median_id
    batches = (records.filter(is_first_half), records.filter(~is_first_half), None)
    scored = _score_in_runs(inputs, *((batch, CURRENT_DETECTOR) for batch in batches))
    return scored.select("record_id", "label", "prediction", "p_generated")


def swap_detector_on_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score with the previous detector until `ROLLOUT_TIME`, then restart with the current one."""
    inputs = Inputs(spark, data_dir)
    records = inputs.table("incoming_texts")
    is_before_rollout = col("sent_at").isNotNull() & (col("sent_at") < ROLLOUT_TIME)
    scored = _score_in_runs(
        inputs,
        (records.filter(is_before_rollout), PREVIOUS_DETECTOR),
        (records.filter(~is_before_rollout), CURRENT_DETECTOR),
    )
    return scored.select("record_id", "detector", "label", "prediction", "p_generated")


def run_message_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a prediction for each scorable message on `SUBSCRIBED_TOPICS`."""
    scratch_dir = create_scratch_dir(spark)
    broker = _table_broker(data_dir, scratch_dir)
    config = MessageStreamConfig(
        SUBSCRIBED_TOPICS, OUTPUT_TOPIC, f"{scratch_dir}/checkpoint", AVAILABLE_NOW
    )
    score_messages(spark, Inputs(spark, data_dir).detector(), broker, config)
    return read_stream_output(
        spark, broker.topic_path(OUTPUT_TOPIC), "parquet", OUTPUT_MESSAGE_SCHEMA
    )


def subscribe_broker_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the stored messages on `SUBSCRIBED_TOPICS` as a file stream and decode them."""
    scratch_dir = create_scratch_dir(spark)
    message_stream = Inputs(spark, data_dir).stream("topic_messages")
    decoded = messages.decode(
        message_stream.filter(col("topic").isin(parse_topics(SUBSCRIBED_TOPICS)))
    )
    records = decoded.select(
        "topic", "msg_partition", "msg_offset", "sent_at", "text", "label"
    )
    sink = file_sink(records, f"{scratch_dir}/records", "parquet")
    run_stream(sink, f"{scratch_dir}/checkpoint", AVAILABLE_NOW)
    return read_stream_output(
        spark, f"{scratch_dir}/records", "parquet", records.schema
    )


def publish_broker_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream stored predictions to a file sink as encoded messages and return the output."""
    scratch_dir = create_scratch_dir(spark)
    encoded = messages.encode(Inputs(spark, data_dir).stream("sink_predictions"))
    encoded = encoded.select("record_id", "out_value")
    sink = file_sink(encoded, f"{scratch_dir}/messages", "parquet")
    run_stream(sink, f"{scratch_dir}/checkpoint", AVAILABLE_NOW)
    return read_stream_output(
        spark, f"{scratch_dir}/messages", "parquet", encoded.schema
    )


def print_stream_to_console(spark: SparkSession, data_dir: str) -> DataFrame:
    """Print the first predictions of each micro-batch to the console and return all rows."""
    inputs = Inputs(spark, data_dir)
    scratch_dir = create_scratch_dir(spark)
    scored = (
        inputs.detector()
        .score(inputs.stream("incoming_texts"))
        .select(*DISPLAY_COLUMNS)
    )
    run_stream(
        console_sink(scored, keep_in=f"{scratch_dir}/batches"),
        f"{scratch_dir}/checkpoint",
        AVAILABLE_NOW,
    )
    return read_batches(spark, f"{scratch_dir}/batches", scored.schema).drop("batch_id")


def stream_intake_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute running counts of scorable and silently dropped messages per topic and partition."""
    inputs = Inputs(spark, data_dir)
    counts = messages.count_intake(inputs.stream("topic_messages"), inputs.rules)
    return run_streaming_aggregation(
        counts, ["topic", "msg_partition"], create_scratch_dir(spark), AVAILABLE_NOW
    )


def stream_running_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the current detector's running error counts and accuracy per feed."""
    inputs = Inputs(spark, data_dir)
    metrics = reports.errors_by_feed(inputs.stream("incoming_texts"), inputs.detector())
    return run_streaming_aggregation(
        metrics, ["feed"], create_scratch_dir(spark), AVAILABLE_NOW
    )


def stream_hourly_detections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute running counts of flagged texts per event-time hour, including late records."""
    inputs = Inputs(spark, data_dir)
    counts = reports.flagged_by_hour(inputs.stream("incoming_texts"), inputs.detector())
    return run_streaming_aggregation(
        counts, ["hour_start"], create_scratch_dir(spark), AVAILABLE_NOW
    )


def run_end_to_end(
    spark: SparkSession, data_dir: str, save_to: str | None = None
) -> DataFrame:
    """Train a detector from the wide table, save and reload it, and score the incoming stream."""
    inputs = Inputs(spark, data_dir)
    workspace = DeploymentPaths.under(save_to or create_scratch_dir(spark))
    _write_stream_input(inputs.table("incoming_texts"), workspace)
    report = run_flow(inputs.table("paper_abstracts"), workspace, inputs.rules)
    classifier = col("detector").alias("classifier")
    return report.predictions.select(
        "record_id", "label", classifier, "prediction", "p_generated"
    )
