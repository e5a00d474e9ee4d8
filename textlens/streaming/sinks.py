"""Streaming sinks. Each sink function returns a writer for `run_stream` to start."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, max_by
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import LongType, StructField, StructType

from textlens.sources.paths import read_stream_output

CONSOLE_ROWS = 20
CONSOLE_CELL_WIDTH = 60


def file_sink(df: DataFrame, folder: str, file_format: str) -> DataStreamWriter:
    """Append rows to `folder`, with exactly-once semantics across restarts."""
    return df.writeStream.format(file_format).option("path", folder)


def _write_batch(batch_df: DataFrame, batch_id: int, folder: str) -> str:
    """Write a micro-batch to its own partition, overwriting it so that retries are idempotent."""
    path = f"{folder}/batch_id={batch_id}"
    batch_df.write.mode("overwrite").parquet(path)
    return path


def read_batches(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Read the rows written by `console_sink`, including their `batch_id`."""
    stored_schema = StructType([*schema, StructField("batch_id", LongType())])
    return read_stream_output(spark, folder, "parquet", stored_schema)


def console_sink(df: DataFrame, keep_in: str | None = None) -> DataStreamWriter:
    """Print the first rows of each micro-batch and, if `keep_in` is set, write all rows there.

    Spark's built-in console sink collects the entire batch to the driver before printing twenty
    rows. This sink collects only the rows it prints.
    """

    def show_batch(batch_df: DataFrame, batch_id: int) -> None:
        if keep_in is not None:
            path = _write_batch(batch_df, batch_id, keep_in)
            batch_df = batch_df.sparkSession.read.schema(batch_df.schema).parquet(path)
        print(f"Batch {batch_id}")
        batch_df.show(CONSOLE_ROWS, truncate=CONSOLE_CELL_WIDTH)

    return df.writeStream.foreachBatch(show_batch)


def _read_snapshot(
    spark: SparkSession, folder: str, batch_id: int, schema: StructType
) -> DataFrame:
    return read_batches(spark, f"{folder}/snapshot-{batch_id % 2}", schema)


def _get_latest_records(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    value_cols = [name for name in df.columns if name not in keys]
    return df.groupBy(*keys).agg(
        *(max_by(name, "batch_id").alias(name) for name in value_cols)
    )


def snapshot_sink(
    aggregates_df: DataFrame, keys: Sequence[str], folder: str
) -> DataStreamWriter:
    """Upsert the updated rows of a streaming aggregation into a snapshot on each micro-batch.

    Writes alternate between two snapshots, so the previous one survives a failed or retried batch.
    """

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        snapshot_df = batch_df.withColumn("batch_id", lit(batch_id).cast("long"))
        if batch_id > 0:
            previous_df = _read_snapshot(
                batch_df.sparkSession, folder, batch_id - 1, batch_df.schema
            )
            snapshot_df = _get_latest_records(
                snapshot_df.unionByName(previous_df), keys
            )
        snapshot_df.write.mode("overwrite").parquet(f"{folder}/snapshot-{batch_id % 2}")

    return aggregates_df.writeStream.outputMode("update").foreachBatch(upsert_batch)


def read_latest_aggregates(
    spark: SparkSession, folder: str, schema: StructType, keys: Sequence[str]
) -> DataFrame:
    """Read the latest aggregates from `snapshot_sink`. Cost is independent of the batch count."""
    even_df, odd_df = (
        _read_snapshot(spark, folder, parity, schema) for parity in (0, 1)
    )
    return _get_latest_records(even_df.unionByName(odd_df), keys).drop("batch_id")
