"""Readers and declared schemas for the Parquet tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from textlens.labels import ABSTRACT_COLUMNS

SCHEMAS = {
    "labeled_texts": (
        "doc_id bigint, paper_id bigint, text string, label int, model string, source string"
    ),
    "paper_abstracts": (
        "paper_id bigint, source string, "
        + ", ".join(f"{c} string" for c in ABSTRACT_COLUMNS)
    ),
    "csv_exports": "file_id bigint, source string, csv_text string",
    "incoming_texts": "record_id bigint, feed string, sent_at timestamp, text string, label int",
    "topic_messages": (
        "msg_offset bigint, topic string, msg_partition int, sent_at timestamp, "
        "msg_key binary, msg_value binary"
    ),
    "sink_predictions": (
        "record_id bigint, text string, label int, prediction double, "
        "probability struct<type: int, values: array<double>>"
    ),
    "heldout_scores": (
        "doc_id bigint, classifier string, split string, label int, prediction double, "
        "p_generated double"
    ),
    "stop_words": "word string",
    "saved_detectors": "detector string, intercept double",
    "detector_slots": "detector string, slot int, factor double, coefficient double",
}

MAX_STOP_WORDS = 100_000


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table, which may be a single Parquet file or a directory."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the tables in `SCHEMAS`."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def collect_stop_words(
    words_df: DataFrame, max_words: int = MAX_STOP_WORDS
) -> tuple[str, ...]:
    """Collect a single-column DataFrame of stop words to the driver.

    The size is limited because the list is serialized with the tokenizer for every task.

    Raises:
        ValueError: If there are more than `max_words` distinct words. The list is never truncated.
    """
    non_null_df = words_df.dropna()
    rows = non_null_df.take(max_words + 1)
    if len(rows) > max_words:
        rows = non_null_df.distinct().take(max_words + 1)
    if len(rows) > max_words:
        raise ValueError(f"A stop list may hold at most {max_words:,} different words")
    return tuple(row[0] for row in rows)
