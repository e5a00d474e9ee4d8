"""Streaming query lifecycle: start, await termination and stop."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

logger = logging.getLogger(__name__)

POLL_SECONDS = 0.05


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger interval and time limit for a streaming query.

    Attributes:
        trigger_seconds: The interval between micro-batches. If None, the query processes the input
            available at startup in one or more micro-batches and then terminates.
        time_limit_seconds: How long to run, or None for no limit. The in-flight micro-batch still
            commits when the limit is reached, so every run makes progress.
    """

    trigger_seconds: float | None = 3
    time_limit_seconds: float | None = None


AVAILABLE_NOW = TriggerConfig(trigger_seconds=None)


@dataclass(frozen=True)
class StreamResult:
    """Result of a stopped query. `caught_up` is true if its last poll found no new input."""

    query: StreamingQuery
    caught_up: bool


def _await_running_batch(query: StreamingQuery) -> None:
    def get_last_progress_ts() -> str | None:
        progress = query.lastProgress
        return progress and progress.timestamp

    def is_busy() -> bool:
        status = query.status
        return status["isTriggerActive"] or status["message"].startswith("Initializing")

    initial_ts = get_last_progress_ts()
    while (
        not query.awaitTermination(POLL_SECONDS)
        and is_busy()
        and get_last_progress_ts() == initial_ts
    ):
        continue


def run_stream(
    writer: DataStreamWriter, checkpoint_path: str, config: TriggerConfig
) -> StreamResult:
    """Run a query from its checkpoint until it terminates, fails or reaches its time limit."""
    if config.trigger_seconds is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=f"{config.trigger_seconds} seconds")
    query = writer.option("checkpointLocation", checkpoint_path).start()
    try:
        if not query.awaitTermination(config.time_limit_seconds):
            _await_running_batch(query)
        caught_up = (
            query.awaitTermination(POLL_SECONDS) or not query.status["isDataAvailable"]
        )
    finally:
        query.stop()
    if caught_up:
        logger.info("Stopped stream %s, which has handled all its input", query.id)
    else:
        logger.warning(
            "Stream %s reached its time limit; input may be left over", query.id
        )
    return StreamResult(query, caught_up)
