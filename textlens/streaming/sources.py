"""File-based streaming sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from textlens.functions.json_records import (
    PARSE_OPTIONS,
    CORRUPT_RECORD_FIELD,
    is_valid_json,
    with_corrupt_record_field,
)
from textlens.plans.partitioning import core_count, spread
from textlens.sources.paths import is_file
from textlens.sources.tables import SCHEMAS

FILES_PER_TRIGGER = 5
REPLAY_BYTES_PER_CORE = 32 * 1024 * 1024


def backlog_files_per_trigger(spark: SparkSession) -> int:
    """Return the files per trigger for a backlog: at least the default, scaled by core count."""
    return max(FILES_PER_TRIGGER, core_count(spark) // 2)


def read_json_stream(
    spark: SparkSession, folder: str, files_per_trigger: int = FILES_PER_TRIGGER
) -> DataFrame:
    """Stream records from JSON Lines files as they arrive.

    Missing fields and fields with mismatched types are null. Malformed lines are skipped.
    """
    reader = spark.readStream.schema(
        with_corrupt_record_field(SCHEMAS["incoming_texts"])
    )
    records_df = reader.options(
        **PARSE_OPTIONS, maxFilesPerTrigger=files_per_trigger
    ).json(folder)
    return records_df.filter(is_valid_json()).drop(CORRUPT_RECORD_FIELD)


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    schema: str,
    bytes_per_core: int = REPLAY_BYTES_PER_CORE,
) -> DataFrame:
    """Stream a Parquet table in place, oldest file first, in micro-batches sized by core count."""
    reader = spark.readStream.schema(schema)
    reader = reader.option("maxBytesPerTrigger", bytes_per_core * core_count(spark))
    # The file source requires a directory or a glob, so convert a single file's path to a glob.
    stream_df = reader.parquet(
        f"{path[:-1]}[{path[-1]}]" if is_file(spark, path) else path
    )
    return spread(stream_df, sized_like=spark.read.schema(schema).parquet(path))
