"""Message brokers: Kafka, and a Parquet-backed broker for replaying archived topics offline."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter

from textlens.sources.tables import SCHEMAS
from textlens.streaming.sinks import file_sink
from textlens.streaming.sources import read_parquet_stream

MESSAGES_PER_TRIGGER = 1_000_000


def parse_topics(topics: str) -> list[str]:
    """Parse a comma-separated list of topic names."""
    names = [name.strip() for name in topics.split(",") if name.strip()]
    if not names:
        raise ValueError(f"No topic is named in {topics!r}")
    return names


class Broker(Protocol):
    """Interface for streaming reads from and writes to topics."""

    def subscribe(self, spark: SparkSession, topics: str) -> DataFrame:
        """Return a stream of the comma-separated topics, using the `topic_messages` schema."""

    def publisher(self, messages_df: DataFrame, topic: str) -> DataStreamWriter:
        """Return a writer that publishes each row's `out_value` to a topic, without a key."""


@dataclass(frozen=True)
class KafkaBroker:
    """Kafka-backed broker. Requires Spark's `spark-sql-kafka-0-10` package.

    Delivery is at least once: a batch that is retried after a failure is published again.

    Attributes:
        servers: The bootstrap servers.
        starting_offsets: 'latest' or 'earliest'. Ignored once a checkpoint exists.
        max_offsets_per_trigger: Maximum messages per micro-batch, so that a backlog is processed
            and committed incrementally. None reads all available messages.
        options: Additional connector options for reading and writing, such as `kafka.ssl.*`.
    """

    servers: str
    starting_offsets: str = "latest"
    max_offsets_per_trigger: int | None = MESSAGES_PER_TRIGGER
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def _connection(self) -> dict[str, str]:
        return {**self.options, "kafka.bootstrap.servers": self.servers}

    def subscribe(self, spark: SparkSession, topics: str) -> DataFrame:
        """Return a stream of the comma-separated topics, using the `topic_messages` schema."""
        options = {
            **self._connection(),
            "subscribe": ",".join(parse_topics(topics)),
            "startingOffsets": self.starting_offsets,
        }
        if self.max_offsets_per_trigger is not None:
            options["maxOffsetsPerTrigger"] = str(self.max_offsets_per_trigger)
        return spark.readStream.load(format="kafka", **options).select(
            col("offset").alias("msg_offset"),
            "topic",
            col("partition").alias("msg_partition"),
            col("timestamp").alias("sent_at"),
            col("key").alias("msg_key"),
            col("value").alias("msg_value"),
        )

    def publisher(self, messages_df: DataFrame, topic: str) -> DataStreamWriter:
        """Return a writer that publishes each row's `out_value` to a topic, without a key."""
        writer = messages_df.select(col("out_value").alias("value")).writeStream.format(
            "kafka"
        )
        return writer.options(**{**self._connection(), "topic": topic})


@dataclass(frozen=True)
class TableBroker:
    """Broker that replays a Parquet table from the start and writes one directory per topic."""

    messages_path: str
    outbox_path: str

    def subscribe(self, spark: SparkSession, topics: str) -> DataFrame:
        """Return a stream of the table's messages, filtered to the comma-separated topics."""
        messages_df = read_parquet_stream(
            spark, self.messages_path, SCHEMAS["topic_messages"]
        )
        return messages_df.filter(col("topic").isin(parse_topics(topics)))

    def topic_path(self, topic: str) -> str:
        """Return the output directory for a topic."""
        return f"{self.outbox_path}/{topic}"

    def publisher(self, messages_df: DataFrame, topic: str) -> DataStreamWriter:
        """Return a writer that appends messages exactly once, keeping all columns for tracing."""
        return file_sink(messages_df, self.topic_path(topic), "parquet")
