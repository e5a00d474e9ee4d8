"""Test streams across micro-batches and restarts. The records and malformed lines are synthetic."""

import json
import time
from dataclasses import replace

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import coalesce, col, dayofmonth, lit, raise_error, when
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter

from tests.support import assert_rows, pairwise_auc, collect_sorted_rows
from textlens.cli import build_parser
from textlens.jobs.streams import (
    OUTPUT_MESSAGE_SCHEMA,
    FolderStreamConfig,
    MessageStreamConfig,
    audit_output,
    run_streaming_aggregation,
    score_folder_to_console,
    score_folder,
    score_messages,
)
from textlens.models import reports
from textlens.operators.messages import count_intake, decode, encode
from textlens.queries import streams
from textlens.queries.inputs import Inputs
from textlens.sources.paths import read_stream_output
from textlens.sources.predictions import read_predictions
from textlens.sources.small import create_local_dataframe
from textlens.sources.tables import SCHEMAS
from textlens.streaming.brokers import KafkaBroker, TableBroker, parse_topics
from textlens.streaming.runner import AVAILABLE_NOW, TriggerConfig
from textlens.streaming.sources import read_parquet_stream

TEXT = "aa bb cc dd ee"
# Placeholder address. The Kafka tests never invoke Spark's connector or contact a broker.
BOOTSTRAP_SERVERS = "broker.example:9092"
SECURITY_OPTIONS = {"kafka.security.protocol": "SSL"}


@pytest.fixture(scope="module")
def inputs(spark, odd_dir):
    return Inputs(spark, odd_dir)


@pytest.fixture(scope="module")
def detector(inputs):
    return inputs.detector()


@pytest.fixture
def inbox(tmp_path):
    (tmp_path / "in").mkdir()
    return tmp_path / "in"


@pytest.fixture
def config(inbox, tmp_path):
    return FolderStreamConfig(
        str(inbox), f"{tmp_path}/out", f"{tmp_path}/checkpoint", AVAILABLE_NOW
    )


def write_input_records(inbox, record_ids):
    for record_id in record_ids:
        record = {"record_id": record_id, "text": TEXT, "label": 1}
        (inbox / f"{record_id}.json").write_text(json.dumps(record))


def get_batch_sizes(run):
    return [
        batch.numInputRows for batch in run.query.recentProgress if batch.numInputRows
    ]


def test_restarts_score_only_new_files(spark, detector, inbox, config):
    write_input_records(inbox, range(12))
    assert get_batch_sizes(score_folder(spark, detector, config)) == [5, 5, 2]
    write_input_records(inbox, range(12, 15))
    assert get_batch_sizes(score_folder(spark, detector, config)) == [3]
    assert get_batch_sizes(score_folder(spark, detector, config)) == []
    output_df = read_predictions(spark, config.output_path)
    assert collect_sorted_rows(output_df, "record_id") == [
        (record_id,) for record_id in range(15)
    ]


def test_failed_batch_is_retried_without_duplicates(spark, detector, inbox, config):
    class FailingDetector(type(detector)):
        def classify(self, raw_df):
            failure_expr = when(col("record_id") == 7, raise_error("made-up outage"))
            return (
                super()
                .classify(raw_df)
                .withColumn("label", failure_expr.otherwise(col("label")))
            )

    write_input_records(inbox, range(12))
    with pytest.raises(StreamingQueryException, match="made-up outage"):
        score_folder(spark, FailingDetector(**vars(detector)), config)
    score_folder(spark, detector, config)
    output_df = read_predictions(spark, config.output_path)
    assert collect_sorted_rows(output_df, "record_id") == [
        (record_id,) for record_id in range(12)
    ]


def test_drops_malformed_lines(spark, detector, inbox, config):
    valid_line = json.dumps({"text": TEXT, "record_id": 1, "label": 1})
    wrong_type_line = json.dumps({"record_id": 2, "label": "1", "text": TEXT})
    malformed_lines = [valid_line[:length] for length in range(len(valid_line))] + [
        TEXT,
        "7",
    ]
    malformed_lines += [
        valid_line.replace("1}", suffix) for suffix in ("oops}", r'"\q}"}')
    ]
    (inbox / "mixed.json").write_bytes(
        "\n".join([valid_line, *malformed_lines, wrong_type_line]).encode() + b"\n\xff"
    )
    score_folder(spark, detector, config)
    output_df = read_predictions(spark, config.output_path)
    assert collect_sorted_rows(output_df, "record_id", "label") == [(1, 1), (2, None)]


def test_stream_runs_until_time_limit(spark, detector, inbox, config):
    write_input_records(inbox, range(3))
    start_time = time.monotonic()
    run = score_folder(spark, detector, replace(config, schedule=TriggerConfig(0.5, 3)))
    assert time.monotonic() - start_time >= 3 and not run.query.isActive
    score_folder(spark, detector, config)
    assert read_predictions(spark, config.output_path).count() == 3


def test_timeout_commits_in_flight_batch_and_reports_backlog(
    spark, detector, inbox, config
):
    write_input_records(inbox, range(12))
    short_timeout_config = replace(
        config, schedule=TriggerConfig(trigger_seconds=3600, time_limit_seconds=0.01)
    )
    for n_scored in (5, 10):
        assert not score_folder(spark, detector, short_timeout_config).caught_up
        assert read_predictions(spark, config.output_path).count() == n_scored
    assert score_folder(spark, detector, config).caught_up
    assert score_folder(spark, detector, short_timeout_config).caught_up


def test_only_folder_stream_has_default_time_limit():
    assert FolderStreamConfig("in", "out", "checkpoint").schedule == TriggerConfig(
        3, 20
    )
    assert MessageStreamConfig("in", "out", "checkpoint").schedule == TriggerConfig(
        3, None
    )
    commands = ("stream a b c d", "kafka a b c d e", "console a b c", "run a b")
    limits = [
        build_parser().parse_args(command.split()).time_limit for command in commands
    ]
    assert limits == [20, None, None, None]


def test_audit_skips_uncommitted_files(spark, detector, inbox, config, tmp_path):
    empty_audit = audit_output(spark, config.output_path)
    assert (empty_audit.n_files, collect_sorted_rows(empty_audit.summary)) == (
        0,
        [(0, 0, 0, 0.0, None)],
    )
    write_input_records(inbox, [1])
    score_folder(spark, detector, config)
    (tmp_path / "out" / "stray.json").write_text('{"label": 1, "prediction": 1.0}')
    audit = audit_output(spark, config.output_path)
    assert (audit.n_files, audit.summary.first().n_rows) == (1, 1)


def test_console_sink_prints_each_batch(spark, detector, inbox, config, capsys):
    write_input_records(inbox, range(7))
    score_folder_to_console(
        spark, detector, config.input_path, config.checkpoint_path, AVAILABLE_NOW
    )
    stdout = capsys.readouterr().out
    assert (stdout.count("Batch "), stdout.count(TEXT)) == (2, 7)


def split_into_batches(df):
    """Split a DataFrame into two batches of two partitions each, with the latest records first."""
    is_recent = coalesce(dayofmonth("sent_at") > 2, lit(False))
    return [
        df.filter(condition).repartition(2) for condition in (is_recent, ~is_recent)
    ]


@pytest.mark.parametrize(
    ("table", "keys", "summarize"),
    [
        ("incoming_texts", ["feed"], reports.errors_by_feed),
        ("incoming_texts", ["hour_start"], reports.flagged_by_hour),
        (
            "topic_messages",
            ["topic", "msg_partition"],
            lambda df, d: count_intake(df, d.rules),
        ),
    ],
    ids=["errors", "hours", "intake"],
)
def test_streaming_aggregation_matches_batch_result(
    inputs, detector, tmp_path, table, keys, summarize
):
    for batch_df in split_into_batches(inputs.table(table)):
        batch_df.write.mode("append").parquet(f"{tmp_path}/in")
        stream_df = read_parquet_stream(
            inputs.spark, f"{tmp_path}/in", SCHEMAS[table], bytes_per_core=1
        )
        agg_df = run_streaming_aggregation(
            summarize(stream_df, detector), keys, f"{tmp_path}/figures", AVAILABLE_NOW
        )
    assert (tmp_path / "figures" / "checkpoint" / "commits" / "3").exists()
    assert {file.split("/")[-2] for file in agg_df.inputFiles()} == {
        "snapshot-0",
        "snapshot-1",
    }
    assert_rows(agg_df, collect_sorted_rows(summarize(inputs.table(table), detector)))


def test_message_stream_scores_exactly_once_across_restarts(
    spark, inputs, detector, tmp_path
):
    messages_df = inputs.table("topic_messages")
    broker = TableBroker(f"{tmp_path}/in", f"{tmp_path}/out")
    config = MessageStreamConfig(
        "sandbox, abstracts", "replies", f"{tmp_path}/checkpoint", AVAILABLE_NOW
    )
    for batch_df in split_into_batches(messages_df):
        batch_df.write.mode("append").parquet(broker.messages_path)
        score_messages(spark, detector, broker, config)
    output_df = read_stream_output(
        spark, broker.topic_path("replies"), "parquet", OUTPUT_MESSAGE_SCHEMA
    )
    subscribed_df = messages_df.filter(col("topic").isin("sandbox", "abstracts"))
    assert_rows(
        output_df,
        collect_sorted_rows(
            encode(detector.score(decode(subscribed_df))), *output_df.columns
        ),
    )


def test_topic_replays_stream_full_tables_without_broker(spark, inputs, monkeypatch):
    monkeypatch.delattr(streams, "TableBroker")
    subscribed_df = inputs.table("topic_messages").filter(
        "topic IN ('abstracts', 'submissions')"
    )
    consumed_df = streams.subscribe_broker_topics(spark, inputs.data_dir)
    assert_rows(
        consumed_df, collect_sorted_rows(decode(subscribed_df), *consumed_df.columns)
    )
    published_df = streams.publish_broker_topic(spark, inputs.data_dir)
    assert_rows(
        published_df,
        collect_sorted_rows(
            encode(inputs.table("sink_predictions")), *published_df.columns
        ),
    )


def test_rejects_empty_topic_list():
    with pytest.raises(ValueError, match="No topic"):
        parse_topics(" , ")


def test_kafka_subscription_options_and_columns(spark, monkeypatch):
    schema = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp"
    calls = []

    def fake_load(_, **options):
        calls.append(options)
        return create_local_dataframe(spark, [(b"k", b"v", "a", 3, 9, None)], schema)

    monkeypatch.setattr(DataStreamReader, "load", fake_load)
    messages_df = KafkaBroker(
        BOOTSTRAP_SERVERS, "earliest", 500, SECURITY_OPTIONS
    ).subscribe(spark, "a, b")
    assert (
        messages_df.dtypes
        == create_local_dataframe(spark, [], SCHEMAS["topic_messages"]).dtypes
    )
    assert collect_sorted_rows(messages_df) == [(9, "a", 3, None, b"k", b"v")]
    assert calls == [
        {
            "format": "kafka",
            "kafka.bootstrap.servers": BOOTSTRAP_SERVERS,
            "subscribe": "a,b",
            "startingOffsets": "earliest",
            "maxOffsetsPerTrigger": "500",
            **SECURITY_OPTIONS,
        }
    ]


def test_kafka_publishes_values_without_keys(inputs, monkeypatch):
    captured = {}
    monkeypatch.setattr(
        DataStreamWriter, "format", lambda w, name: captured.update(format=name) or w
    )
    monkeypatch.setattr(
        DataStreamWriter, "options", lambda w, **options: captured.update(options) or w
    )
    encoded_df = encode(inputs.stream("sink_predictions"))
    writer = KafkaBroker(BOOTSTRAP_SERVERS, options=SECURITY_OPTIONS).publisher(
        encoded_df, "t"
    )
    assert captured == {
        "format": "kafka",
        "kafka.bootstrap.servers": BOOTSTRAP_SERVERS,
        "topic": "t",
        **SECURITY_OPTIONS,
    }
    assert writer._df.columns == ["value"]


def test_end_to_end_pipeline_meets_minimum_auc(spark, sample_dir):
    scores = streams.run_end_to_end(spark, sample_dir).toPandas()
    inputs = Inputs(spark, sample_dir)
    expected_ids = collect_sorted_rows(
        inputs.detector().score(inputs.table("incoming_texts")), "record_id"
    )
    assert [(record_id,) for record_id in sorted(scores.record_id)] == expected_ids
    assert scores.classifier.nunique() == 1
    assert (scores.prediction == (scores.p_generated > 0.5)).all()
    assert pairwise_auc(scores.label, scores.p_generated) >= 0.7
